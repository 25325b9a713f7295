"""Source table audits for data the export would duplicate, drop, mislabel or fail to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.functions.regions import province_code
from cadreflow.functions.times import financial_year, year_label
from cadreflow.operators.enrich import (
    combination_count,
    count_papers,
    select_staff_details,
)
from cadreflow.operators.joins import lookup_join, shuffled, union_all
from cadreflow.operators.sizing import fits_broadcast, repartition_if_small
from cadreflow.schemas import (
    KEY,
    LOOKUP_TABLES,
    LOOKUPS,
    PAPER_TABLES,
    REGISTRATION_SCHEMA,
    SOURCE_TABLES,
    TEXT,
    TEXT_LIMITS,
)
from cadreflow.sources.tables import Source, read_table, read_tables


def duplicate_test_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return staff ids with multiple attempts at a test, and their exported message counts."""
    tables = read_tables(spark, source, ("registration", *PAPER_TABLES))
    registered_df = tables["registration"].selectExpr(
        f"id AS {KEY}", "true AS registered"
    )
    return (
        count_papers(tables)
        .filter(F.greatest(*PAPER_TABLES) > 1)
        .join(shuffled(registered_df), KEY, "left")
        .select(
            KEY,
            F.col("pre_test").alias("pre_rows"),
            F.col("post_test").alias("post_rows"),
            F.col("manager_test").alias("mgr_pre_rows"),
            F.col("manager_post_test").alias("mgr_post_rows"),
            F.when(F.col("registered"), combination_count())
            .otherwise(0)
            .alias("export_rows"),
        )
    )


def _find_overlong_values(df: DataFrame, key: str) -> DataFrame:
    """Return one row, identified by `key`, per value that exceeds its column's length limit."""
    limits = {name: TEXT_LIMITS[name] for name in df.columns if name in TEXT_LIMITS}
    # Prefilter on byte length, which is a cheap upper bound on the number of code points.
    prefilter = " OR ".join(
        f"octet_length({name}) > {limit}" for name, limit in limits.items()
    )
    lengths = ", ".join(
        f"'{name}', char_length({name}), {limit}" for name, limit in limits.items()
    )
    stack_expr = (
        f"stack({len(limits)}, {lengths}) AS (field_name, actual_length, max_length)"
    )
    return (
        df.filter(prefilter)
        .selectExpr(key, stack_expr)
        .filter("actual_length > max_length")
    )


def export_preflight(spark: SparkSession, source: Source) -> DataFrame:
    """Find values too long for the reporting table, so they can be fixed before an export."""
    tables = read_tables(spark, source, ("registration", *LOOKUP_TABLES))
    staff_df = select_staff_details(tables["registration"])
    findings = [_find_overlong_values(staff_df, KEY)]
    for lookup in LOOKUPS:
        fk = lookup.foreign_key
        overlong_df = _find_overlong_values(
            tables[lookup.table].withColumnRenamed("id", fk), fk
        )
        findings.append(
            lookup_join(staff_df.select(KEY, fk), overlong_df, fk, "inner").drop(fk)
        )
    return union_all(findings)


def broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find unmatched foreign keys, including nulls, in each of the export's eight joins."""
    tables = read_tables(spark, source, SOURCE_TABLES)

    def find_orphans(
        child_tables: tuple[str, ...], column: str, parent: str
    ) -> DataFrame:
        refs_df = union_all(
            tables[name].selectExpr(
                f"'{name}' AS table_name",
                f"'{column}' AS column_name",
                f"{column} AS missing_id",
            )
            for name in child_tables
        )
        # Aggregate to one row per id first, so that hot keys cannot skew the join.
        counts_df = refs_df.groupBy(*refs_df.columns).agg(
            F.count("*").alias("row_count")
        )
        parent_df = (
            tables[parent]
            if fits_broadcast(tables[parent])
            else shuffled(tables[parent])
        )
        return counts_df.join(
            parent_df, F.col("missing_id") == F.col("id"), "left_anti"
        )

    lookup_orphans = [
        find_orphans(("registration",), lookup.foreign_key, lookup.table)
        for lookup in LOOKUPS
    ]
    return union_all(
        [*lookup_orphans, find_orphans(PAPER_TABLES, "id", "registration")]
    )


def unmapped_provinces(spark: SparkSession, source: Source) -> DataFrame:
    """Count registrations with no province code, by cause. Regional reports exclude them."""
    registration, province = read_tables(
        spark, source, ("registration", "province")
    ).values()
    counts_df = registration.groupBy("province_id").agg(
        F.count("*").alias("registrations")
    )
    cause = (
        F.when(F.col("province_id").isNull(), "no_id")
        .when(F.col("id").isNull(), "unknown_id")
        .when(F.col("province_name").isNull(), "no_name")
        .otherwise("unknown_name")
    )
    share = F.col("registrations") / registration.select(F.count("*")).scalar()
    return (
        counts_df.join(province, F.col("province_id") == F.col("id"), "left")
        .filter(province_code("province_name").isNull())
        .withColumns({"cause": cause, "share": share})
        .select("province_id", "province_name", "cause", "registrations", "share")
    )


def registration_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile registration text columns: null, blank and distinct counts, max length and mode."""
    columns = [field.name for field in REGISTRATION_SCHEMA if field.dataType == TEXT]
    value_counts_df = (
        repartition_if_small(read_table(spark, source, "registration"), "id")
        .unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholder_df = spark.range(1).select(
        F.explode(F.lit(columns)), F.lit(None), F.lit(0)
    )
    value_counts_df = value_counts_df.union(placeholder_df)
    return value_counts_df.groupBy("column_name").agg(
        F.expr("sum(if(value IS NULL, rows, 0)) AS null_count"),
        F.expr("sum(if(trim(value) = '', rows, 0)) AS blank_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(char_length(value)) AS max_length"),
        F.expr(
            "min_by(value, if(value IS NULL, NULL, struct(-rows, value))) AS top_value"
        ),
        F.expr("max(if(value IS NULL, 0, rows)) AS top_count"),
    )


def financial_year_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count registrations by hardcoded year label and actual financial year, and compare them."""
    reg_date = F.col("reg_date")
    return (
        read_table(spark, source, "registration")
        .groupBy(
            year_label(reg_date).alias("financialyear"),
            financial_year(reg_date).alias("actual_year"),
        )
        .agg(
            F.count("*").alias("registrations"),
            F.min(reg_date).alias("first_reg_date"),
            F.max(reg_date).alias("last_reg_date"),
        )
        .withColumn(
            "label_correct", F.expr("financialyear <=> CAST(actual_year AS STRING)")
        )
    )
