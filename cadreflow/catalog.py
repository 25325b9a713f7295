"""Registry of the batch jobs and live views that the CLI can run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import NamedTuple, get_args, get_type_hints

from cadreflow.models import (
    difficulty,
    dropout,
    estimates,
    matching,
    people,
    post_score,
)
from cadreflow.plans import (
    assessments,
    export,
    history,
    message_audits,
    reports,
    source_audits,
    table_care,
    topic_care,
)
from cadreflow.streaming.arrivals import PaperMatcher, RegistrationEnricher
from cadreflow.streaming.monitors import ExportRunMonitor, IngestMonitor
from cadreflow.streaming.totals import RegionTotals

TOPIC_VIEWS = {
    "ingest": IngestMonitor,
    "runs": ExportRunMonitor,
    "totals": RegionTotals,
}
SOURCE_VIEWS = {"registrations": RegistrationEnricher, "pairs": PaperMatcher}

# Each job takes a SparkSession and a source, and returns a DataFrame.
_JOBS = (
    export.enrich_registrations,
    export.export_single_page,
    export.export_page_log,
    topic_care.topic_peek,
    topic_care.raw_dead_letters,
    topic_care.sink_quarantine,
    topic_care.topic_compaction,
    topic_care.secured_topic_access,
    message_audits.message_schema_drift,
    message_audits.curation_field_loss,
    message_audits.upsert_batch_log,
    message_audits.stage_counts,
    message_audits.bypass_difference,
    message_audits.rejection_summary,
    message_audits.blocked_staff,
    history.upsert_change_feed,
    history.staff_history,
    history.target_as_of,
    history.stale_overwrites,
    source_audits.duplicate_test_ids,
    source_audits.export_preflight,
    source_audits.broken_references,
    source_audits.unmapped_provinces,
    source_audits.registration_profile,
    source_audits.financial_year_audit,
    table_care.verify_target,
    table_care.target_layout_read,
    table_care.target_test_audit,
    table_care.source_target_reconcile,
    table_care.target_derived_repair,
    table_care.target_age_migration,
    table_care.target_prune_deleted,
    reports.trainees_by_period_region,
    reports.learning_gain,
    reports.training_funnel,
    reports.facility_ranking,
    reports.facility_coverage,
    reports.trainee_demographics,
    reports.registration_trend,
    assessments.latest_attempt_scores,
    assessments.score_collation_difference,
    assessments.score_distribution,
    assessments.question_analysis,
    people.repeat_trainees,
    people.person_clusters,
    matching.fuzzy_trainee_matching,
    estimates.approx_people_reached,
    estimates.approx_days_to_post_test,
    estimates.approx_hot_staff,
    difficulty.question_difficulty_fit,
    post_score.post_score_model,
    dropout.dropout_model,
)

BATCH_JOBS = {job.__name__: job for job in _JOBS}

_PARSERS = {int: int, float: float, str: str, datetime: datetime.fromisoformat}


class Setting(NamedTuple):
    """An optional job parameter with its string parser and default value."""

    name: str
    parse: Callable[[str], object]
    default: object


def get_job_parameters(job: Callable) -> Iterator[Setting]:
    """Yield the job's optional parameters whose annotated type can be parsed from a string.

    Jobs default ``clock`` to a fixed time for trial runs; here it defaults to the current time.
    """
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        param_type, *_ = get_args(hints[name]) or (hints[name],)
        if parameter.default is not parameter.empty and param_type in _PARSERS:
            default = datetime.now() if name == "clock" else parameter.default
            yield Setting(name, _PARSERS[param_type], default)
