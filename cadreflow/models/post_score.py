"""Predict post-test scores from pre-test scores, with one linear regression per training type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.functions.text import clean_label
from cadreflow.operators.joins import lookup_join
from cadreflow.schemas import KEY, REPORTING_TABLE
from cadreflow.sources.tables import Source, read_table
from cadreflow.sources.workspace import resolve_output_folder, save


def _select_pretest_takers(records: DataFrame) -> DataFrame:
    return records.filter(
        "pretestdate IS NOT NULL AND pretestscore IS NOT NULL"
    ).withColumns(
        {
            "training_type": clean_label("training_type"),
            "in_training": F.expr(
                "posttestdate IS NOT NULL AND posttestscore IS NOT NULL"
            ),
        }
    )


def fit_linear_models(records: DataFrame) -> DataFrame:
    """Fit a least-squares intercept and slope per training type, on trainees who took both tests.

    If a type's pre-test scores are all equal, its model predicts the mean post-test score.
    """
    post_column = "posttestscore"
    pre_column = "pretestscore"
    return (
        _select_pretest_takers(records)
        .filter("in_training")
        .groupBy("training_type")
        .agg(
            F.coalesce(
                F.regr_intercept(post_column, pre_column), F.avg(post_column)
            ).alias("intercept"),
            F.coalesce(F.regr_slope(post_column, pre_column), F.lit(0.0)).alias(
                "slope"
            ),
            F.count("*").alias("trainees"),
        )
    )


def predict_post_scores(records: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Predict each pre-test taker's post-test score; null if the training type has no model."""
    # A cleaned type is never empty, so an empty string is a safe null sentinel in the join key.
    join_key = F.coalesce("training_type", F.lit("")).alias("group")
    joined_df = lookup_join(
        _select_pretest_takers(records).select("*", join_key),
        coefficients.select(join_key, "intercept", "slope"),
        "group",
    )
    return joined_df.selectExpr(
        KEY,
        "training_type",
        "in_training",
        "intercept + slope * pretestscore AS predicted_post",
    )


def post_score_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit and save the linear models, and predict the post-test score of every pre-test taker."""
    records = read_table(spark, source, REPORTING_TABLE)
    coefficients = save(
        fit_linear_models(records),
        resolve_output_folder(spark, output, "post_score_model"),
    )
    return predict_post_scores(records, coefficients)
