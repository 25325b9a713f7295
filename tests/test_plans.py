"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from cadreflow.operators.codec import decode, encode
from cadreflow.operators.validation import filter_valid_messages, validate
from cadreflow.plans.message_audits import bypass_difference, stage_counts
from cadreflow.plans.reports import facility_ranking
from cadreflow.plans.source_audits import financial_year_audit
from cadreflow.schemas import RAW_TOPIC
from cadreflow.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "transform",
    [
        lambda df: encode(decode(df)),
        lambda df: filter_valid_messages(validate(df)).filter("staffid > 0"),
    ],
    ids=["curation", "validation"],
)
def test_messages_are_parsed_once_in_jvm_without_shuffle(
    spark, sample_dir, plan_of, transform
):
    plan = plan_of(transform(read_table(spark, sample_dir, RAW_TOPIC)))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("job", [stage_counts, bypass_difference])
def test_raw_vs_curated_audits_parse_json_once(spark, sample_dir, plan_of, job):
    assert plan_of(job(spark, sample_dir)).count("from_json(") == 1


def test_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    audit_plan = plan_of(financial_year_audit(spark, sample_dir))
    assert "ReadSchema: struct<reg_date:timestamp_ntz>" in audit_plan
    ranking_plan = plan_of(facility_ranking(spark, sample_dir))
    assert re.search(r"PushedFilters: .*IsNotNull\(isocode\)", ranking_plan)
    assert count_plan_nodes(ranking_plan, "WindowGroupLimit") == 2
