"""Assessment reports covering scores, retakes and question quality."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadreflow.functions.scoring import (
    ScoringMode,
    paper_fingerprint,
    paper_marks,
    paper_replies,
    paper_score,
)
from cadreflow.operators.enrich import get_latest_results
from cadreflow.operators.joins import union_all
from cadreflow.schemas import ASSESSMENTS, KEY, PAPER_TABLES, Assessment
from cadreflow.sources.tables import Source, read_tables

Measure = Callable[[Assessment], Column]


def _deduplicate_papers(
    papers: DataFrame, test: Assessment, **measures: Measure
) -> DataFrame:
    """Return the id, test_date and `measures` of each paper, dropping duplicate submissions.

    Measures and fingerprints are computed first so that only a few columns are shuffled, not 22.
    """
    measure_columns = (measure(test).alias(name) for name, measure in measures.items())
    projected = papers.select(
        "id", "test_date", paper_fingerprint(test).alias("content"), *measure_columns
    )
    return projected.distinct().drop("content")


def compute_paper_measures(
    spark: SparkSession, source: Source, **measures: Measure
) -> DataFrame:
    """Return test_name and `measures` for the deduplicated papers of all tests."""
    tables = read_tables(spark, source, PAPER_TABLES)
    return union_all(
        _deduplicate_papers(tables[test.table], test, **measures).selectExpr(
            f"'{test.table}' AS test_name", *measures
        )
        for test in ASSESSMENTS
    )


def _build_question_range(spark: SparkSession, column: str, first: int) -> DataFrame:
    """Generate a row per test_name and `column` value from `first` to the test's question count."""
    values_sql = ", ".join(
        f"('{test.table}', {test.questions})" for test in ASSESSMENTS
    )
    return spark.sql(
        f"SELECT test_name, explode(sequence({first}, questions)) AS {column} "
        f"FROM VALUES {values_sql} AS tests(test_name, questions)"
    )


def latest_attempt_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per registration with the latest result and attempt count for each test."""
    tables = read_tables(spark, source, ("registration", *PAPER_TABLES))
    scores_by_test = {
        test: _deduplicate_papers(tables[test.table], test, score=paper_score).toDF(
            KEY, test.date, test.score
        )
        for test in ASSESSMENTS
    }
    return get_latest_results(tables["registration"], scores_by_test)


def score_collation_difference(spark: SparkSession, source: Source) -> DataFrame:
    """Return papers that score higher under a collation that ignores case and trailing spaces."""
    tables = read_tables(spark, source, PAPER_TABLES)
    scores = union_all(
        tables[test.table].select(
            F.lit(test.table).alias("test_name"),
            F.col("id").alias(KEY),
            "test_date",
            paper_score(test).alias("exact_score"),
            paper_score(test, ScoringMode.IGNORE_CASE_AND_PADDING).alias("loose_score"),
        )
        for test in ASSESSMENTS
    )
    return scores.filter("exact_score <> loose_score")


def score_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count papers per test and possible score, with the pass rate at each score threshold."""
    score_counts = (
        compute_paper_measures(spark, source, score=paper_score)
        .groupBy("test_name", "score")
        .count()
    )
    test_window = Window.partitionBy("test_name")
    cumulative_count = F.sum("papers").over(test_window.orderBy(F.desc("score")))
    return (
        _build_question_range(spark, "score", first=0)
        .join(score_counts, ["test_name", "score"], "left")
        .selectExpr("test_name", "score", "coalesce(count, 0) AS papers")
        .withColumn(
            "share_at_least",
            F.try_divide(cumulative_count, F.sum("papers").over(test_window)),
        )
    )


def question_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each question's response counts, most common wrong answer and discrimination.

    ``discrimination`` is the item-rest correlation: correctness on the question against the score
    on the other questions. It uses integer sums, so zero variance reliably yields null.
    """
    response_stats = (
        compute_paper_measures(
            spark, source, score=paper_score, marks=paper_marks, replies=paper_replies
        )
        .selectExpr("test_name", "score", "replies", "posexplode(marks) AS (at, mark)")
        .selectExpr(
            "test_name",
            "score",
            "mark",
            "at + 1 AS question_no",
            "replies[at] AS reply",
        )
        .groupBy("test_name", "question_no", "reply", "mark")
        .agg(
            F.count("*").alias("n"),
            F.expr("sum(score - mark) AS rest"),
            F.expr("sum((score - mark) * (score - mark)) AS rest_squared"),
        )
    )
    question_stats = response_stats.groupBy("test_name", "question_no").agg(
        F.expr("sum(n) AS papers"),
        F.expr("sum(n * mark) AS correct"),
        F.expr("sum(if(reply IS NULL, n, 0)) AS unanswered"),
        F.expr(
            "min_by(reply, struct(-n, reply)) FILTER (WHERE mark = 0 AND reply IS NOT NULL)"
        ).alias("top_wrong_reply"),
        F.expr("CAST(sum(rest) AS DECIMAL(19)) AS rest"),
        F.expr("CAST(sum(rest * mark) AS DECIMAL(19)) AS rest_if_correct"),
        F.expr("CAST(sum(rest_squared) AS DECIMAL(19)) AS rest_squared"),
    )
    covariance = F.expr("double(papers * rest_if_correct - correct * rest)")
    mark_variance = F.expr("double(correct) * (papers - correct)")
    rest_variance = F.expr("double(papers * rest_squared - rest * rest)")
    correlation = F.try_divide(covariance, F.sqrt(mark_variance * rest_variance))
    count_columns = ["papers", "correct", "unanswered"]
    return (
        _build_question_range(spark, "question_no", first=1)
        .join(question_stats, ["test_name", "question_no"], "left")
        .withColumn("discrimination", correlation)
        .select(
            "test_name",
            "question_no",
            *count_columns,
            "top_wrong_reply",
            "discrimination",
        )
        .fillna(0, count_columns)
    )
