"""Fuzzy record linkage of registrations, tolerating misspelt or changed names and card typos.

Two registrations match if they satisfy one of the `MATCH_RULES` and their shared values are rare
enough. Each rule generates match keys, such that all records with the same key match one another.
Linking each record to the lowest id for its key therefore gives the same clusters as an all-pairs
comparison, and the cost stays linear even if a third of all rows share a key. Match keys are
numerous, so they are generated and compared within the task that holds their block. Only the keys
of skewed blocks are shuffled.

The confidence weighs the prior probability of a duplicate registration against the expected number
of false matches, based on value frequencies. It assumes the attributes are independent, so it ranks
matches well but is not a calibrated probability. A card number is issued only once, so an exact
card match is scored by how many distinct people use the number, regardless of table size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.functions.records import concat_matching_labels
from cadreflow.functions.text import card_number, clean_label, full_name, name_letters
from cadreflow.operators.groups import (
    split_skewed_groups,
    in_gathered_groups,
    in_shared_groups,
)
from cadreflow.operators.joins import union_all, with_lookups
from cadreflow.operators.sizing import repartition_if_small
from cadreflow.schemas import KEY
from cadreflow.sources.tables import Source, read_table
from cadreflow.sources.workspace import materialize


@dataclass(frozen=True)
class MatchRule:
    """Exact-match attributes (`same`) and an optional fuzzy one (`slip`). All must be non-null."""

    name: str
    same: tuple[str, ...]
    slip: str | None = None

    @property
    def traits(self) -> tuple[str, ...]:
        """All attributes that the rule compares."""
        return self.same if self.slip is None else (*self.same, self.slip)


# The "names" attribute combines the given name and surname, ignoring their order.
MATCH_RULES = (
    MatchRule("card", ("card",)),
    MatchRule("near_card_and_given_name", ("given_name",), slip="card"),
    MatchRule("near_card_and_surname", ("surname",), slip="card"),
    MatchRule("names_and_facility", ("names", "facility")),
    MatchRule("names_sex_and_age", ("names", "sex", "age")),
    MatchRule(
        "near_given_name_at_facility", ("surname", "facility", "sex"), slip="given_name"
    ),
    MatchRule(
        "near_surname_at_facility", ("given_name", "facility", "sex"), slip="surname"
    ),
)

# Two strings are a fuzzy match if they are equal after deleting at most one character from each.
# That covers any single substitution, insertion, deletion or adjacent transposition, at any length.
# No such edit affects both ends of a long string, so long strings are first blocked by their prefix
# and by their suffix of this length.
_AFFIX_LENGTH = 4

# The assumed fraction of registrations that duplicate another under a given rule.
DUPLICATE_RATE = 0.01

# Exact duplicates count once towards a value's frequency; one person may have this many spellings.
_SPELLINGS_PER_PERSON = 5
_FREQUENCY_ATTRIBUTES = ("card", "given_name", "surname", "facility")
# Approximately how many card numbers are a fuzzy match for a given one.
_FUZZY_MATCH_VARIANTS = 1000
# The probability of a random match on attributes whose frequencies are not computed.
_FIXED_MATCH_PROBABILITIES = {"sex": 1 / 2, "age": 1 / 30}


def _extract_match_attributes(registration: DataFrame) -> DataFrame:
    sex = clean_label("sex")
    years = F.regexp_extract("age", r"\A *0*([1-9][0-9])(?:\.[0-9]+| years?)? *\z", 1)
    return registration.select(
        "id",
        card_number("nrc").alias("card"),
        name_letters("first_name").alias("given_name"),
        name_letters("last_name").alias("surname"),
        F.col("facility_id").cast("string").alias("facility"),
        F.when(sex.isin("f", "female", "m", "male"), F.left(sex, F.lit(1))).alias(
            "sex"
        ),
        years.try_cast("int").alias("age"),
    )


def _with_match_probabilities(attributes_df: DataFrame) -> DataFrame:
    """Add the population size ``people`` and each random-match probability ``ATTRIBUTE_chance``."""
    value_counts = (
        attributes_df.select(*_FREQUENCY_ATTRIBUTES)
        .distinct()
        .withColumn("everyone", F.lit(""))
        .unpivot([], [*_FREQUENCY_ATTRIBUTES, "everyone"], "trait", "value")
        .groupBy("trait", "value")
        .count()
    )
    frequent_values = materialize(
        value_counts.filter(f"count > {_SPELLINGS_PER_PERSON} OR trait = 'everyone'")
    )
    num_people = (
        frequent_values.filter("trait = 'everyone'").agg(F.sum("count")).first()[0] or 1
    )
    # Materialize each lookup separately, so broadcasting depends on its own size, not the total.
    lookups = {
        attr: materialize(
            frequent_values.filter(F.col("trait") == attr).selectExpr(
                f"value AS {attr}", f"count AS {attr}_holders"
            )
        )
        for attr in _FREQUENCY_ATTRIBUTES
    }
    rare_value_defaults = {
        f"{attr}_chance": min(1.0, _SPELLINGS_PER_PERSON / num_people)
        for attr in _FREQUENCY_ATTRIBUTES
    }
    return (
        materialize(with_lookups(attributes_df, lookups))
        .withColumns(
            {
                f"{attr}_chance": F.col(f"{attr}_holders") / num_people
                for attr in _FREQUENCY_ATTRIBUTES
            }
        )
        .fillna(rare_value_defaults | {"card_chance": 0.0})
        .withColumns(
            {
                "people": F.lit(num_people),
                "names_chance": F.col("given_name_chance") * F.col("surname_chance"),
                **{
                    f"{attr}_chance": F.lit(probability)
                    for attr, probability in _FIXED_MATCH_PROBABILITIES.items()
                },
            }
        )
    )


def _estimate_false_matches(rule: MatchRule) -> Column:
    """Estimate how many other people match a row under `rule` by chance."""
    num_people = F.col("people")
    num_possible_cards = F.pow(10, F.length("card"))
    probabilities = {attr: F.col(f"{attr}_chance") for attr in rule.traits}
    if rule.traits == ("card",):
        # A very short card number is more likely to be made up than genuine.
        return (
            num_people * probabilities["card"]
            + _SPELLINGS_PER_PERSON / num_possible_cards
        )
    if rule.slip == "card":
        probabilities["card"] += _FUZZY_MATCH_VARIANTS / num_possible_cards
    return math.prod(probabilities.values(), start=num_people)


def _split_fuzzy_attribute(rule: MatchRule) -> Column:
    """Split the fuzzy attribute into rows of an ``intact`` affix (empty if short) and ``rest``."""
    if rule.slip is None:
        return F.expr("stack(1, '', '') AS (intact, rest)")
    # Strings of exactly this length are emitted both whole and split, so they can match shorter
    # and longer strings.
    column = rule.slip
    split_length = 2 * _AFFIX_LENGTH + 1
    unsplit = f"'', if(length({column}) <= {split_length}, {column}, NULL)"
    long_value = f"if(length({column}) >= {split_length}, {column}, NULL)"
    prefix_split = f"'^' || left({column}, {_AFFIX_LENGTH}), substr({long_value}, {_AFFIX_LENGTH + 1})"
    suffix_split = f"right({column}, {_AFFIX_LENGTH}) || '$', left({long_value}, length({column}) - {_AFFIX_LENGTH})"
    return F.expr(
        f"stack(3, {unsplit}, {prefix_split}, {suffix_split}) AS (intact, rest)"
    )


def _blocks(attributes_df: DataFrame, rule: MatchRule) -> DataFrame:
    """Return (id, rule, confidence, block, rest) rows. Only rows in the same block can match.

    The blocking key hashes everything that must match exactly; ``rest`` is the text to fuzzy-match.
    """
    rule_index = F.lit(MATCH_RULES.index(rule))
    false_matches = _estimate_false_matches(rule)
    split_df = (
        attributes_df.dropna(subset=rule.traits)
        .select("*", _split_fuzzy_attribute(rule))
        .filter("rest IS NOT NULL")
    )
    return split_df.select(
        "id",
        rule_index.alias("rule"),
        (DUPLICATE_RATE / (DUPLICATE_RATE + false_matches)).alias("confidence"),
        F.xxhash64(rule_index, *rule.same, "intact").alias("block"),
        "rest",
    )


def _link_within_blocks(
    blocks: DataFrame, with_group_aggs: Callable[..., DataFrame]
) -> DataFrame:
    """Link each record to the lowest id per match key, as (id, matched_staffid, rule, confidence).

    A match key hashes the block and ``rest`` with at most one character deleted. Most blocks have
    a single record or a single distinct ``rest``, and so need no deletion variants.
    """
    rest_hash = F.xxhash64("rest")
    variant = F.expr("if(left_out = 0, rest, overlay(rest, '', left_out, 1))")
    match_keys = (
        with_group_aggs(blocks, "block", one=F.min(rest_hash), other=F.max(rest_hash))
        .withColumn(
            "left_out", F.expr("explode(sequence(0, if(one < other, length(rest), 0)))")
        )
        .select(
            "id",
            "rule",
            "confidence",
            "block",
            F.xxhash64("block", variant).alias("mark"),
        )
    )
    min_id_aggs = {
        "matched_staffid": F.min("id"),
        "matched_confidence": F.min_by("confidence", "id"),
    }
    confidence = F.least("confidence", "matched_confidence").alias("confidence")
    return (
        with_group_aggs(match_keys, "mark", **min_id_aggs)
        .filter("id > matched_staffid")
        .select("id", "matched_staffid", "rule", confidence)
    )


def fuzzy_trainee_matching(
    spark: SparkSession, source: Source, min_confidence: float = 0.5
) -> DataFrame:
    """Link each registration to earlier ones that probably belong to the same person.

    Each row has staffid, the lower matched_staffid, a confidence from 0 to 1, and the rules that
    matched. To cluster the links into people, pass them to `connected_components`.
    """
    attributes_df = materialize(
        _extract_match_attributes(
            repartition_if_small(read_table(spark, source, "registration"), "id")
        )
    )
    name_permutations = full_name("given_name", "surname"), full_name(
        "surname", "given_name"
    )
    attributes_df = _with_match_probabilities(attributes_df).withColumn(
        "names", F.least(*name_permutations)
    )
    blocks = union_all(_blocks(attributes_df, rule) for rule in MATCH_RULES)
    colocated_blocks, skewed_blocks = split_skewed_groups(
        blocks.filter(F.col("confidence") >= min_confidence), "block"
    )
    links = _link_within_blocks(
        colocated_blocks, partial(in_gathered_groups, within="block")
    )
    if skewed_blocks is not None:
        links = links.unionByName(_link_within_blocks(skewed_blocks, in_shared_groups))
    rule_conditions = {
        rule.name: f"getbit(rules, {rule_index}) = 1"
        for rule_index, rule in enumerate(MATCH_RULES)
    }
    return (
        links.groupBy(F.col("id").alias(KEY), "matched_staffid")
        .agg(
            F.max("confidence").alias("confidence"),
            F.expr("bit_or(shiftleft(1, rule)) AS rules"),
        )
        .withColumn("rules", concat_matching_labels(rule_conditions))
    )
