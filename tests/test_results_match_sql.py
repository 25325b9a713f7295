"""Check that jobs match their reference SQL on sample, edge-case and empty tables."""

import pytest

from cadreflow.models import people, people_sql, post_score, post_score_sql
from cadreflow.plans import (
    assessments,
    assessments_sql,
    history,
    history_sql,
    message_audits,
    message_audits_sql,
    reports,
    reports_sql,
    source_audits,
    source_audits_sql,
    table_care,
    table_care_sql,
)
from cadreflow.streaming import (
    arrivals,
    arrivals_sql,
    chain,
    chain_sql,
    consumer_sql,
    curation,
    curation_sql,
    live_reads,
    live_reads_sql,
    monitors,
    monitors_sql,
    redrive,
    redrive_sql,
    strict_consumer,
    totals,
    totals_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    curation.curate_stream: curation_sql.CURATED_RECORDS_SQL,
    curation.stream_changes_only: curation_sql.CHANGED_RECORDS_SQL,
    strict_consumer.upsert_until_failure: consumer_sql.HALTED_TABLE_SQL,
    live_reads.live_table_reads: live_reads_sql.READS_PER_BATCH_SQL,
    redrive.quarantine_redrive: redrive_sql.REDRIVEN_TABLE_SQL,
    chain.raw_to_target_stream: chain_sql.TABLE_FROM_RAW_SQL,
    chain.source_to_target: chain_sql.TABLE_FROM_SOURCE_SQL,
    chain.backlog_catch_up: chain_sql.CAUGHT_UP_TABLE_SQL,
    monitors.stream_ingest_windows: monitors_sql.INGEST_WINDOWS_SQL,
    monitors.stream_export_runs: monitors_sql.EXPORT_RUNS_SQL,
    totals.stream_region_totals: totals_sql.REGION_TOTALS_SQL,
    arrivals.stream_enrich_registrations: arrivals_sql.ARRIVED_PROFILES_SQL,
    arrivals.stream_test_pairs: arrivals_sql.PAPER_PAIRS_SQL,
    message_audits.message_schema_drift: message_audits_sql.SCHEMA_DRIFT_SQL,
    message_audits.curation_field_loss: message_audits_sql.FIELD_LOSS_SQL,
    message_audits.upsert_batch_log: message_audits_sql.BATCH_LOG_SQL,
    message_audits.stage_counts: message_audits_sql.STAGE_COUNTS_SQL,
    message_audits.bypass_difference: message_audits_sql.BYPASS_DIFFERENCE_SQL,
    message_audits.rejection_summary: message_audits_sql.REJECTION_SUMMARY_SQL,
    message_audits.blocked_staff: message_audits_sql.BLOCKED_STAFF_SQL,
    history.upsert_change_feed: history_sql.CHANGE_FEED_SQL,
    history.staff_history: history_sql.STAFF_HISTORY_SQL,
    history.target_as_of: history_sql.TABLE_AS_OF_SQL,
    history.stale_overwrites: history_sql.STALE_OVERWRITES_SQL,
    source_audits.duplicate_test_ids: source_audits_sql.DUPLICATE_PAPERS_SQL,
    source_audits.export_preflight: source_audits_sql.OVERLONG_VALUES_SQL,
    source_audits.broken_references: source_audits_sql.UNMATCHED_IDS_SQL,
    source_audits.unmapped_provinces: source_audits_sql.UNMAPPED_PROVINCES_SQL,
    source_audits.registration_profile: source_audits_sql.COLUMN_PROFILE_SQL,
    source_audits.financial_year_audit: source_audits_sql.YEAR_LABEL_AUDIT_SQL,
    table_care.verify_target: table_care_sql.FIRST_ROWS_SQL,
    table_care.target_layout_read: table_care_sql.PROVINCE_QUARTER_ROWS_SQL,
    table_care.target_test_audit: table_care_sql.IMPOSSIBLE_RESULTS_SQL,
    table_care.source_target_reconcile: table_care_sql.SOURCE_TARGET_MISMATCHES_SQL,
    table_care.target_derived_repair: table_care_sql.REPAIRED_ROWS_SQL,
    table_care.target_age_migration: table_care_sql.CONVERTED_AGES_SQL,
    table_care.target_prune_deleted: table_care_sql.DELETED_STAFF_SQL,
    reports.trainees_by_period_region: reports_sql.PERIOD_REGION_TOTALS_SQL,
    reports.learning_gain: reports_sql.LEARNING_GAIN_SQL,
    reports.training_funnel: reports_sql.SPONSOR_FUNNEL_SQL,
    reports.facility_ranking: reports_sql.WEAKEST_FACILITIES_SQL,
    reports.facility_coverage: reports_sql.FACILITY_COVERAGE_SQL,
    reports.trainee_demographics: reports_sql.DEMOGRAPHICS_SQL,
    reports.registration_trend: reports_sql.MONTHLY_TREND_SQL,
    assessments.latest_attempt_scores: assessments_sql.LATEST_ATTEMPTS_SQL,
    assessments.score_collation_difference: assessments_sql.LENIENT_SCORES_SQL,
    assessments.score_distribution: assessments_sql.SCORE_DISTRIBUTION_SQL,
    assessments.question_analysis: assessments_sql.QUESTION_STATISTICS_SQL,
    people.repeat_trainees: people_sql.REPEATED_CARDS_SQL,
    people.person_clusters: people_sql.PERSON_CLUSTERS_SQL,
    post_score.post_score_model: post_score_sql.PREDICTED_POST_SCORES_SQL,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_sample_tables(spark, sample_dir, job):
    assert (
        assert_matches_sql(
            job(spark, sample_dir), REFERENCE_SQL_BY_JOB[job], sample_dir
        )
        > 0
    )


@parametrize_jobs
@pytest.mark.usefixtures("as_if_large")
def test_edge_case_tables_treated_as_large(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), REFERENCE_SQL_BY_JOB[job], awkward_dir)


@parametrize_jobs
def test_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), REFERENCE_SQL_BY_JOB[job], empty_dir)
