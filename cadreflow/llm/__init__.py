"""Operators that clean, deduplicate and tokenize a text corpus for language-model training."""
