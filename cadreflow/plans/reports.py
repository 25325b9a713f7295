"""Programme reports on training participation, coverage and outcomes.

A test that wasn't taken is stored with a score of 0, so a non-null date identifies tests taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadreflow.functions.text import clean_label
from cadreflow.functions.times import financial_year
from cadreflow.operators.joins import shuffled
from cadreflow.schemas import REPORTING_TABLE, TRACKS
from cadreflow.sources.tables import Source, read_table, read_tables

_BOTH_DATES = "{pre.date} IS NOT NULL AND {post.date} IS NOT NULL"


def _count_matching_any_track(condition: str) -> Column:
    """Count rows where any track matches `condition`, a SQL template over {pre} and {post}."""
    predicate = " OR ".join(
        f"({condition.format(pre=t.pre, post=t.post)})" for t in TRACKS
    )
    return F.count_if(F.expr(predicate))


def trainees_by_period_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count trainees, tests and facilities by year, quarter and province, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes subtotals from null values.
    """
    dimensions = ["financialyear", "quarters", "isocode"]
    aggregations = {
        "trainees": F.count("*"),
        "pre_tested": _count_matching_any_track("{pre.date} IS NOT NULL"),
        "post_tested": _count_matching_any_track("{post.date} IS NOT NULL"),
    }
    # Pre-aggregate by facility so that the rollup expands the aggregates, not every input row.
    return (
        read_table(spark, source, REPORTING_TABLE)
        .groupBy(*dimensions, "facility_name")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            *(F.sum(name).alias(name) for name in aggregations),
            F.count_distinct("facility_name").alias("facilities"),
        )
        .select("depth", *dimensions, *aggregations, "facilities")
    )


def learning_gain(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize pre-test to post-test score gains by track, province and training type."""
    stack_args = ", ".join(
        f"'{t.name}', {_BOTH_DATES.format(pre=t.pre, post=t.post)}, {t.pre.score}, {t.post.score}"
        for t in TRACKS
    )
    gain = F.col("post").cast("bigint") - F.col("pre")
    return (
        read_table(spark, source, REPORTING_TABLE)
        .selectExpr(
            "*", f"stack({len(TRACKS)}, {stack_args}) AS (track, dated, pre, post)"
        )
        .filter("dated AND pre IS NOT NULL AND post IS NOT NULL")
        .groupBy(
            "track", "isocode", clean_label("training_type").alias("training_type")
        )
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(gain > 0).alias("improved"),
            F.avg("pre").alias("mean_pre"),
            F.avg("post").alias("mean_post"),
            F.avg(gain).alias("mean_gain"),
            F.stddev_samp(gain).alias("sd_gain"),
        )
    )


def training_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count trainees who registered, started, completed and improved, by sponsor and year."""
    return (
        read_table(spark, source, REPORTING_TABLE)
        .groupBy("stakeholder_name", "financialyear")
        .agg(
            F.count("*").alias("registered"),
            _count_matching_any_track("{pre.date} IS NOT NULL").alias("started"),
            _count_matching_any_track(_BOTH_DATES).alias("completed"),
            _count_matching_any_track(
                _BOTH_DATES + " AND {post.score} > {pre.score}"
            ).alias("improved"),
        )
        .withColumn("completion_rate", F.try_divide("completed", "started"))
    )


def facility_ranking(
    spark: SparkSession, source: Source, places: int = 10, min_tested: int = 5
) -> DataFrame:
    """Rank each province's facilities by lowest mean post-test score, for follow-up training."""
    rank_window = Window.partitionBy("isocode").orderBy(
        "mean_post", F.desc("tested"), "facility_name"
    )
    return (
        read_table(spark, source, REPORTING_TABLE)
        .filter("isocode IS NOT NULL AND facility_name IS NOT NULL")
        .filter("posttestdate IS NOT NULL AND posttestscore IS NOT NULL")
        .groupBy("isocode", "facility_name")
        .agg(F.count("*").alias("tested"), F.avg("posttestscore").alias("mean_post"))
        .filter(F.col("tested") >= min_tested)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= places)
        .select("isocode", "rank_no", "facility_name", "tested", "mean_post")
    )


def facility_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count registrations, completions and system users per facility, including those with none."""
    table_names = ("facility", "registration", "post_test", "manager_post_test")
    facility, registration, post_test, manager_post_test = read_tables(
        spark, source, table_names
    ).values()
    post_tested_ids = (
        post_test.select("id").union(manager_post_test.select("id")).distinct()
    )
    aggregations = {
        "registrations": F.count("*"),
        "post_tested": F.count("finished"),
        "used_before": F.count_if(clean_label("used_smartcare") == "yes"),
        "using_now": F.count_if(clean_label("currently_using") == "yes"),
    }
    facility_stats = (
        registration.join(
            shuffled(post_tested_ids.withColumn("finished", F.lit(True))), "id", "left"
        )
        .groupBy("facility_id")
        .agg(
            *(expr.alias(name) for name, expr in aggregations.items()),
            F.max("reg_date").alias("last_reg_date"),
        )
    )
    facilities = facility.withColumnRenamed("id", "facility_id")
    return facilities.join(shuffled(facility_stats), "facility_id", "left").fillna(
        0, list(aggregations)
    )


def trainee_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly trainee counts and shares by sex, ten-year age band and education."""
    sex = clean_label("sex")
    sex_group = (
        F.when(sex.isin("f", "female"), "female")
        .when(sex.isin("m", "male"), "male")
        .otherwise("other_or_unknown")
    )
    age = F.when(
        F.col("age").rlike(r"\A *0*[0-9]{1,2} *\z"), F.col("age").try_cast("int")
    )
    trainees = read_table(spark, source, REPORTING_TABLE)
    group_counts = trainees.groupBy(
        "financialyear",
        sex_group.alias("sex_group"),
        (F.floor(age / 10) * 10).cast("int").alias("age_band"),
        clean_label("education").alias("education"),
    ).agg(F.count("*").alias("trainees"))
    yearly_totals = trainees.groupBy(F.col("financialyear").alias("year")).agg(
        F.count("*").alias("in_year")
    )
    return (
        group_counts.join(yearly_totals, F.expr("financialyear <=> year"))
        .withColumn("share_of_year", F.col("trainees") / F.col("in_year"))
        .drop("year", "in_year")
    )


def registration_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly registrations per province, with month-over-month change and financial YTD."""
    month = F.col("month_start")
    registrations = F.col("registrations")
    month_window = Window.partitionBy("isocode").orderBy(
        F.year(month) * 12 + F.month(month)
    )
    previous_month_count = F.sum(registrations).over(month_window.rangeBetween(-1, -1))
    ytd_window = Window.partitionBy("isocode", financial_year(month)).orderBy(month)
    return (
        read_table(spark, source, REPORTING_TABLE)
        .filter(F.col("reg_date").isNotNull())
        .groupBy(
            "isocode", F.trunc(F.to_date("reg_date"), "month").alias("month_start")
        )
        .agg(F.count("*").alias("registrations"))
        .withColumn(
            "month_change", registrations - F.coalesce(previous_month_count, F.lit(0))
        )
        .withColumn("year_to_date", F.sum(registrations).over(ytd_window))
    )
