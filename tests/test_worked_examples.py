"""Test reports and audits on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from cadreflow.plans import (
    assessments,
    history,
    message_audits,
    reports,
    source_audits,
    table_care,
)
from cadreflow.schemas import TABLE_SCHEMAS
from tests.builders import (
    DAY_ONE,
    DAY_TWO,
    DEFAULT_MESSAGE_TIME,
    make_dataframe,
    make_message,
    make_paper,
    make_raw_message,
    collect_sorted_rows,
)

CUTOFF = datetime(2024, 10, 1)
JUST_BEFORE_CUTOFF = CUTOFF - timedelta(microseconds=1)


@pytest.fixture(scope="module")
def run(spark):
    """Return a function that runs a job on the given rows, with all other tables empty."""
    empty_tables = {name: make_dataframe(spark, name, []) for name in TABLE_SCHEMAS}

    def run_job(job, settings=(), **tables):
        input_tables = {
            name: make_dataframe(spark, name, rows) for name, rows in tables.items()
        }
        return job(spark, empty_tables | input_tables, **dict(settings))

    return run_job


def make_staff_rows(*rows):
    return [{"staffid": staffid, **row} for staffid, row in enumerate(rows)]


def make_assessment_results(pre_score, post_score, track_prefix=""):
    dates = {
        f"{track_prefix}pretestdate": DAY_TWO,
        f"{track_prefix}posttestdate": DAY_ONE,
    }
    return dates | {
        f"{track_prefix}pretestscore": pre_score,
        f"{track_prefix}posttestscore": post_score,
    }


def test_training_funnel_counts_each_row_once_without_mixing_tracks(run):
    rows = make_staff_rows(
        {},
        {"pretestdate": DAY_ONE, "mgr_posttestdate": DAY_TWO},
        make_assessment_results(None, 9),
        make_assessment_results(1, 2) | make_assessment_results(1, 2, "mgr_"),
        {"stakeholder_name": "", "posttestdate": DAY_ONE},
    )
    assert collect_sorted_rows(
        run(reports.training_funnel, capacity_building=rows)
    ) == [
        (None, None, 4, 3, 2, 1, 2 / 3),
        ("", None, 1, 0, 0, 0, None),
    ]


def test_registration_trend_treats_missing_month_as_zero_and_resets_total_in_october(
    run,
):
    reg_dates = [
        None,
        datetime(2024, 7, 9),
        JUST_BEFORE_CUTOFF,
        JUST_BEFORE_CUTOFF,
        CUTOFF,
        datetime(2025, 1, 1),
    ]
    rows = make_staff_rows(*({"reg_date": reg_date} for reg_date in reg_dates))
    assert collect_sorted_rows(
        run(reports.registration_trend, capacity_building=rows).drop("isocode")
    ) == [
        (date(2024, 7, 1), 1, 1, 1),
        (date(2024, 9, 1), 2, 2, 3),
        (date(2024, 10, 1), 1, -1, 1),
        (date(2025, 1, 1), 1, 1, 2),
    ]


def test_learning_gain_requires_both_dates_and_scores(run):
    rows = make_staff_rows(
        make_assessment_results(2, 6) | {"training_type": " Class"},
        make_assessment_results(4, 2)
        | make_assessment_results(1, 1, "mgr_")
        | {"training_type": "class "},
        make_assessment_results(None, 5),
        {"pretestscore": 0, "posttestscore": 9, "posttestdate": DAY_ONE},
    )
    assert collect_sorted_rows(run(reports.learning_gain, capacity_building=rows)) == [
        ("manager", None, "class", 1, 0, 1.0, 1.0, 0.0, None),
        ("staff", None, "class", 2, 1, 3.0, 4.0, 1.0, pytest.approx(18**0.5)),
    ]


def test_facility_ranking_breaks_ties_by_size_then_name(run):
    names = "bb" + "aa" + "ccc" + "d"
    rows = make_staff_rows(
        *(
            make_assessment_results(0, 5) | {"isocode": "EP", "facility_name": name}
            for name in names
        )
    )
    ranking_df = run(
        reports.facility_ranking, {"min_tested": 2}, capacity_building=rows
    )
    assert collect_sorted_rows(ranking_df, "rank_no", "facility_name") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]


def test_rollup_distinguishes_subtotals_from_null_keys(run):
    rows = make_staff_rows(
        {"facility_name": "a"},
        {"facility_name": "a", "isocode": ""} | make_assessment_results(0, 0, "mgr_"),
    )
    totals_df = run(reports.trainees_by_period_region, capacity_building=rows)
    assert collect_sorted_rows(
        totals_df, "depth", "isocode", "trainees", "pre_tested", "facilities"
    ) == [
        *((depth, None, 2, 1, 1) for depth in (0, 1, 2)),
        (3, None, 1, 0, 1),
        (3, "", 1, 1, 1),
    ]


def test_demographics_assigns_age_bands_only_to_valid_ages(run):
    trainees = [(" F", " 034 "), ("female", "39"), ("M", "100"), (None, "9")]
    rows = make_staff_rows(*({"sex": sex, "age": age} for sex, age in trainees))
    demographics_df = run(reports.trainee_demographics, capacity_building=rows)
    assert collect_sorted_rows(
        demographics_df, "sex_group", "age_band", "share_of_year"
    ) == [
        ("female", 30, 0.5),
        ("male", None, 0.25),
        ("other_or_unknown", 0, 0.25),
    ]


def test_assessment_statistics_deduplicate_identical_papers(run):
    papers = [
        make_paper(1, None, 3),
        make_paper(1, None, 3),
        make_paper(2, None, 1) | {"question_2": "a"},
    ]
    papers += [make_paper(3, None, 1), make_paper(None, None, 1) | {"question_2": None}]
    analysis_df = run(assessments.question_analysis, pre_test=papers)
    assert analysis_df.count() == 36
    first_two_questions_df = analysis_df.filter(
        "test_name = 'pre_test' AND question_no <= 2"
    ).drop("test_name")
    assert collect_sorted_rows(first_two_questions_df) == [
        (1, 4, 4, 0, None, None),
        (2, 4, 1, 1, "B", pytest.approx(1)),
    ]
    scores_df = run(assessments.score_distribution, pre_test=papers).filter(
        "share_at_least > 0"
    )
    assert collect_sorted_rows(scores_df.drop("test_name")) == [
        (0, 0, 1),
        (1, 3, 1),
        (2, 0, 0.25),
        (3, 1, 0.25),
    ]


def test_overwrite_is_stale_only_if_strictly_older(run):
    later_time = DEFAULT_MESSAGE_TIME + timedelta(hours=1)
    messages = [
        *(
            make_message(1, 1, later_time, sex="x"),
            make_message(2, 1, later_time, sex="new"),
            make_message(3, 1, sex="old"),
        ),
        make_message(4, 2, later_time, reg_date="2025-01-01"),
        make_message(5, 2, reg_date="2025-01-01T00:00:00"),
        *(make_message(6, 3, sex="a"), make_message(7, 3, sex="b")),
        *(make_message(8, 4, later_time), make_message(9, 4, reg_date="rejected")),
    ]
    assert collect_sorted_rows(
        run(history.stale_overwrites, training_curated=messages)
    ) == [
        (1, 3, DEFAULT_MESSAGE_TIME, 2, later_time, True),
        (2, 5, DEFAULT_MESSAGE_TIME, 4, later_time, False),
    ]


def test_field_loss_counts_each_retained_message_once_per_field(run):
    payloads = [
        "{}",
        "[]",
        '{"staffid": "7", "age": 34}',
        '{"staffid": 7, "age": null}',
    ]
    payloads.append('{"staffid": 1, "staffid": 1.5, "Age": ""}')
    messages = [
        make_raw_message(*offset_and_payload)
        for offset_and_payload in enumerate(payloads)
    ]
    field_loss_df = run(message_audits.curation_field_loss, training_raw=messages)
    assert collect_sorted_rows(field_loss_df.filter("absent < 4")) == [
        ("age", 2, 1, 0, 1, 0),
        ("staffid", 1, 0, 1, 1, 1),
    ]
    assert field_loss_df.count() == 28


def test_rejections_by_reason_staff_batch_and_stage(run):
    messages = [
        make_message(1, 1),
        make_message(2, 1, reg_date="?", quarters="first"),
        make_message(3, 2, reg_date="?"),
        make_message(5, 2),
        make_message(6, "2"),
        make_message(8, 3, pretestscore="none"),
        make_raw_message(9, "{"),
    ]
    summary_df = run(message_audits.rejection_summary, training_curated=messages)
    assert collect_sorted_rows(summary_df.drop("topic")) == [
        ("int:pretestscore", 1, 1, 8, 8),
        ("length:quarters", 1, 1, 2, 2),
        ("malformed", 1, 0, 9, 9),
        ("time:reg_date", 2, 2, 2, 3),
    ]
    assert collect_sorted_rows(
        run(message_audits.blocked_staff, training_curated=messages)
    ) == [
        (1, 2, "length:quarters,time:reg_date", 1),
        (3, 8, "int:pretestscore", None),
    ]
    batch_log_df = run(
        message_audits.upsert_batch_log, {"batch_size": 5}, training_curated=messages
    )
    assert collect_sorted_rows(batch_log_df) == [
        (1, 1, 6, 5, 2, 2, 2),
        (2, 8, 9, 2, 2, 8, 0),
    ]
    target_rows = make_staff_rows({}, {})
    stage_counts_df = run(
        message_audits.stage_counts,
        training_raw=messages,
        capacity_building=target_rows,
    )
    assert collect_sorted_rows(stage_counts_df) == [(7, 1, 2, 1, 2, 1, 4)]


def test_source_audits_report_nulls_and_count_duplicate_rows(run):
    tables = {
        "registration": [{"id": 1, "province_id": 1, "reg_date": CUTOFF}, {"id": 2}],
        "province": [{"id": 1, "province_name": "Lusakka"}],
        "pre_test": [
            make_paper(staffid, None, 0) for staffid in (1, 1, 9, 9, None, None)
        ],
        "post_test": [make_paper(1, None, 0)] * 3,
    }
    duplicates_df = run(source_audits.duplicate_test_ids, **tables)
    assert collect_sorted_rows(duplicates_df) == [
        (1, 2, 3, 0, 0, 6),
        (9, 2, 0, 0, 0, 0),
    ]
    unmatched_df = run(source_audits.broken_references, **tables).filter(
        "column_name = 'id'"
    )
    assert collect_sorted_rows(unmatched_df) == [
        ("pre_test", "id", None, 2),
        ("pre_test", "id", 9, 2),
    ]
    assert collect_sorted_rows(run(source_audits.unmapped_provinces, **tables)) == [
        (None, None, "no_id", 1, 0.5),
        (1, "Lusakka", "unknown_name", 1, 0.5),
    ]
    assert collect_sorted_rows(run(source_audits.financial_year_audit, **tables)) == [
        ("2025", None, 1, None, None, False),
        ("2025", 2025, 1, CUTOFF, CUTOFF, True),
    ]


def test_target_audit_reports_multiple_findings_per_assessment(run):
    row = make_assessment_results(10, 11) | {"reg_date": DAY_TWO, "mgr_pretestscore": 9}
    assert collect_sorted_rows(
        run(table_care.target_test_audit, capacity_building=make_staff_rows(row))
    ) == [
        (0, "mgr_posttest", "score_null"),
        (0, "mgr_pretest", "score_range"),
        (0, "mgr_pretest", "score_without_date"),
        (0, "posttest", "before_pretest"),
        (0, "posttest", "before_registration"),
        (0, "posttest", "score_range"),
    ]
