"""Build training records by joining registrations, lookup tables and test papers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cadreflow.functions.regions import province_code
from cadreflow.functions.scoring import ScoringMode, paper_score
from cadreflow.functions.text import full_name
from cadreflow.functions.times import quarter_label, year_label
from cadreflow.operators.joins import (
    NO_HOT_KEYS,
    HotKeys,
    collect_hot_key_rows,
    left_join_all,
    shuffled,
    union_all,
    with_lookups,
)
from cadreflow.operators.packing import pack_text_columns, unpack_text_columns
from cadreflow.operators.sizing import fits_broadcast, fits_broadcast_with_margin
from cadreflow.schemas import (
    ASSESSMENTS,
    FIELDS,
    KEY,
    LOOKUPS,
    PAPER_TABLES,
    PROFILE_FIELDS,
    SCORE_FIELDS,
    Assessment,
    Lookup,
)

Tables = Mapping[str, DataFrame]


def derived_columns() -> dict[str, Column]:
    """Return the record columns derived from reg_date and province_name."""
    return {
        "financialyear": year_label(F.col("reg_date")),
        "quarters": quarter_label(F.col("reg_date")),
        "isocode": province_code("province_name"),
    }


def select_staff_details(registration: DataFrame) -> DataFrame:
    """Map registration columns to the record schema, combining first and last names."""
    renamed_df = registration.withColumnsRenamed({"id": KEY, "role": "job_role"})
    staff = renamed_df.withColumn("fullname", full_name("first_name", "last_name"))
    return staff.drop("first_name", "last_name")


def _with_lookup_names(
    staff: DataFrame, tables: Tables, lookups: Iterable[Lookup]
) -> DataFrame:
    lookups_by_key = {
        lookup.foreign_key: tables[lookup.table].withColumnRenamed(
            "id", lookup.foreign_key
        )
        for lookup in lookups
    }
    return with_lookups(staff, lookups_by_key)


def build_joined_profiles(
    tables: Tables, join_fn: Callable[[DataFrame], DataFrame], *, pack: bool = False
) -> DataFrame:
    """Join registrations on staff id via `join_fn`, adding lookup names, periods and province code.

    Broadcast lookups and derived columns are added after `join_fn` to reduce its shuffle size.
    With `pack`, string columns are shuffled as one value, which suits callers that read them all.
    """
    small_lookups = [
        lookup for lookup in LOOKUPS if fits_broadcast(tables[lookup.table])
    ]
    large_lookups = [lookup for lookup in LOOKUPS if lookup not in small_lookups]
    staff = select_staff_details(tables["registration"])
    text_cols = [name for name, dtype in staff.dtypes if pack and dtype == "string"]
    joined_df = join_fn(
        _with_lookup_names(pack_text_columns(staff, text_cols), tables, large_lookups)
    )
    return _with_lookup_names(
        unpack_text_columns(joined_df, text_cols), tables, small_lookups
    ).withColumns(derived_columns())


def staff_profiles(tables: Tables) -> DataFrame:
    """Return one row per registration, with its lookup names, periods and province code."""
    return build_joined_profiles(tables, lambda staff: staff).selectExpr(
        *PROFILE_FIELDS
    )


def score_attempts(
    papers: DataFrame,
    assessment: Assessment,
    scoring_mode: ScoringMode = ScoringMode.EXACT,
) -> DataFrame:
    """Return each paper's staff id, date and score, so joins shuffle three columns instead of 22."""
    return papers.filter("id IS NOT NULL").select(
        F.col("id").alias(KEY),
        F.col("test_date").alias(assessment.date),
        paper_score(assessment, scoring_mode).alias(assessment.score),
    )


def count_papers(tables: Tables) -> DataFrame:
    """Count papers for each staff id that has any, in one column named after each test table."""
    indexed_tables = list(enumerate(PAPER_TABLES))
    ids = union_all(
        tables[name].selectExpr(f"id AS {KEY}", f"{i} AS test")
        for i, name in indexed_tables
    )
    count_exprs = (
        F.expr(f"count_if(test = {i}) AS {name}") for i, name in indexed_tables
    )
    return ids.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(*count_exprs)


def combination_count() -> Column:
    """Compute how many records a registration yields, using the columns from `count_papers`."""
    return F.expr(" * ".join(f"greatest({name}, 1L)" for name in PAPER_TABLES))


def find_skewed_staff(tables: Tables) -> list[Row]:
    """Collect the `count_papers` rows of skewed staff ids, with salt bucket counts in ``parts``."""
    return collect_hot_key_rows(
        count_papers(tables).withColumn("size", combination_count())
    )


def _group_hot_keys_by_test(skewed_staff: Iterable[Row]) -> dict[str, HotKeys]:
    """Assign each skewed staff id to the test table where it has the most papers."""
    hot_keys_by_table = {name: {} for name in PAPER_TABLES}
    for counts in skewed_staff:
        most_skewed_table = max(PAPER_TABLES, key=counts.asDict().get)
        hot_keys_by_table[most_skewed_table][counts[KEY]] = min(
            counts.parts, counts[most_skewed_table]
        )
    return hot_keys_by_table


def join_paper_results(
    tables: Tables,
    scoring_mode: ScoringMode = ScoringMode.EXACT,
    details: DataFrame | None = None,
    skewed_staff: Iterable[Row] | None = None,
) -> DataFrame:
    """Join each registration's id and date to every combination of its papers' dates and scores.

    A test that wasn't taken gets a null date and a score of 0. `details` supplies extra columns and
    must have the same id and date for every registration. Pass `skewed_staff` to reuse the result
    of `find_skewed_staff`.
    """
    results = tables["registration"].selectExpr(f"id AS {KEY}", "reg_date")
    scored_attempts = {
        test.table: score_attempts(tables[test.table], test, scoring_mode)
        for test in ASSESSMENTS
    }
    if all(fits_broadcast_with_margin(tables[name]) for name in PAPER_TABLES):
        results = results if details is None else details
        for papers in scored_attempts.values():
            results = results.join(F.broadcast(papers), KEY, "left")
    else:
        hot_keys_by_table = _group_hot_keys_by_test(
            find_skewed_staff(tables) if skewed_staff is None else skewed_staff
        )
        right_tables = [
            (scored_attempts[name], hot_keys_by_table[name]) for name in PAPER_TABLES
        ]
        if details is not None:
            # Each sort-merge join copies every row it processes, so join the wide table last.
            right_tables.append((details.drop("reg_date"), NO_HOT_KEYS))
        results = left_join_all(results, right_tables, KEY)
    return results.fillna(0, list(SCORE_FIELDS))


def training_records(
    tables: Tables, scoring_mode: ScoringMode = ScoringMode.EXACT
) -> DataFrame:
    """Build one 28-column record per registration and combination of its papers."""
    records = build_joined_profiles(
        tables, lambda staff: join_paper_results(tables, scoring_mode, staff)
    )
    return records.selectExpr(*FIELDS)


def get_latest_results(
    registration: DataFrame, scored_attempts: Mapping[Assessment, DataFrame]
) -> DataFrame:
    """Return each test's latest date, latest score and attempt count for every registration.

    `scored_attempts` maps each test to its `score_attempts` output. Ties on date use the higher score.
    """
    results = registration.selectExpr(f"id AS {KEY}")
    for assessment, papers in scored_attempts.items():
        count_col = f"{assessment.prefix}attempts"
        latest_df = papers.groupBy(KEY).agg(
            F.max(F.struct(assessment.date, assessment.score)).alias("latest"),
            F.count("*").alias(count_col),
        )
        joined_df = results.join(
            shuffled(latest_df.select(KEY, "latest.*", count_col)), KEY, "left"
        )
        results = joined_df.fillna(0, [assessment.score, count_col])
    return results


def filter_tables_by_ids(tables: Tables, ids: DataFrame) -> Tables:
    """Return the source tables, keeping only registrations whose ``id`` is in the stored table `ids`.

    If `ids` is small enough to broadcast, the paper tables are also filtered as they are scanned.
    """
    if fits_broadcast(ids):
        ids, tables_to_filter = F.broadcast(ids), ("registration", *PAPER_TABLES)
    else:
        ids, tables_to_filter = shuffled(ids), ("registration",)
    return {
        **tables,
        **{
            name: tables[name].join(ids, "id", "left_semi") for name in tables_to_filter
        },
    }
