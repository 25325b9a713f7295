"""Predict dropout between pre-test and post-test by logistic regression on features known early."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.functions.text import clean_label, strict_integer
from cadreflow.schemas import KEY, PRE_TEST, REPORTING_TABLE
from cadreflow.sources.folders import Folder
from cadreflow.sources.tables import Source, read_table
from cadreflow.sources.workspace import cached, materialize, resolve_output_folder, save

log = logging.getLogger(__name__)

# Staff ids divisible by this form the holdout set used for evaluation.
HOLDOUT_MODULUS = 5

_CATEGORICAL_COLUMNS = ("training_type", "staff_type", "education", "used_smartcare")
# Feature hashing bounds the model size regardless of cardinality and handles unseen categories.
_NUM_HASH_FEATURES = 1 << 12
# Ridge (L2) penalty in units of trainees. Prevents large coefficients for rare categories.
_PENALTY = 3.0


def _build_feature_columns() -> dict[str, Column]:
    """Build the features. Numbers are centred; missing or out-of-range ones are imputed as 0."""

    def scale_numeric(
        value: Column, low: int, high: int, centre: int, scale: int
    ) -> Column:
        return F.when(value.between(low, high), (value - centre) / scale).otherwise(0.0)

    return {
        "x_score": scale_numeric(
            F.col(PRE_TEST.score), 0, PRE_TEST.questions, centre=5, scale=5
        ),
        "x_age": scale_numeric(
            strict_integer(F.col("age")), 15, 80, centre=35, scale=20
        ),
        **{f"x_{name}": clean_label(name) for name in _CATEGORICAL_COLUMNS},
    }


def fit_dropout(training_df: DataFrame) -> PipelineModel:
    """Fit the model to records with a boolean ``dropped_out``.

    Identical examples are aggregated into one weighted row, so each solver iteration reads few
    rows. A pseudocount of 0.5 per class keeps the fit finite if only one class is present.
    """
    features = _build_feature_columns()
    counts_df = (
        training_df.withColumns(features).groupBy(*features, "dropped_out").count()
    )
    prior_df = training_df.sparkSession.sql(
        "VALUES (true, 0.5D), (false, 0.5D) AS t(dropped_out, count)"
    )
    weighted_df = counts_df.unionByName(prior_df, allowMissingColumns=True).withColumn(
        "label", F.col("dropped_out").cast("double")
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    # Sort to fix the summation order, which makes the fit deterministic.
    with cached(
        hasher.transform(materialize(weighted_df.orderBy(*features, "label")))
    ) as examples:
        total_weight = examples.agg(F.sum("count")).first()[0]
        regression = LogisticRegression(
            weightCol="count", regParam=_PENALTY / total_weight, standardization=False
        )
        return PipelineModel([hasher, regression.fit(examples)])


def load_dropout_model(output: Folder) -> PipelineModel:
    """Load the model that `dropout_model` saved in `output`."""
    return PipelineModel.load((output / "model").path)


def with_risk(records: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each trainee's ``risk`` of dropping out."""
    scored_df = model.transform(records.withColumns(_build_feature_columns()))
    return scored_df.select(
        *records.columns, vector_to_array("probability")[1].alias("risk")
    )


def evaluate_holdout(scored_df: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of a simple baseline on the holdout set.

    The baseline is the training set's dropout rate for the same training type, or its overall
    rate if the type is null or unseen.
    """
    stats_by_type = scored_df.groupBy("training_type").agg(
        F.expr("count_if(NOT held_out) AS trained"),
        F.expr("count_if(NOT held_out AND dropped_out) AS trained_left"),
        F.expr("count_if(held_out) AS held"),
        F.expr("count_if(held_out AND dropped_out) AS held_left"),
        F.expr("sum(if(held_out, pow(risk - int(dropped_out), 2), 0)) AS squares"),
    )
    overall_rate = (
        scored_df.filter("NOT held_out").selectExpr("avg(int(dropped_out))").scalar()
    )
    type_rate = F.when(
        F.col("training_type").isNotNull(), F.try_divide("trained_left", "trained")
    )
    return stats_by_type.withColumn(
        "rate", F.coalesce(type_rate, overall_rate)
    ).selectExpr(
        "coalesce(sum(held), 0) AS held_out",
        "try_divide(sum(squares), sum(held)) AS model_error",
        "try_divide(sum(held_left * pow(1 - rate, 2) + (held - held_left) * pow(rate, 2)), "
        "sum(held)) AS baseline_error",
    )


def dropout_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit, save and evaluate the model, and return the dropout risk of every pre-test taker."""
    output_folder = resolve_output_folder(spark, output, "dropout_model")
    pretest_takers = (
        read_table(spark, source, REPORTING_TABLE)
        .filter("pretestdate IS NOT NULL")
        .selectExpr(
            KEY,
            PRE_TEST.score,
            "age",
            *_CATEGORICAL_COLUMNS,
            f"{KEY} % {HOLDOUT_MODULUS} = 0 AS held_out",
            "posttestdate IS NULL AS dropped_out",
        )
    )
    fit_dropout(pretest_takers.filter("NOT held_out")).save(
        (output_folder / "model").path
    )
    # Reload the model: a freshly fitted one references the session, which cannot always be
    # serialized to executors.
    model = load_dropout_model(output_folder)

    columns = [KEY, "held_out", "dropped_out", "risk"]
    scored_df = save(
        with_risk(pretest_takers, model).select(*columns, "training_type"),
        output_folder / "risks",
    )
    metrics = evaluate_holdout(scored_df).first()
    (output_folder / "evaluation.json").write_json(metrics.asDict())
    log.info("%d trainees held out: squared error %s, baseline %s", *metrics)
    return scored_df.select(*columns)
