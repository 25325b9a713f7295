"""Models and estimates: question difficulty, score prediction, dropout and entity resolution."""
