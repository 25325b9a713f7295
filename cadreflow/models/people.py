"""Entity resolution for people who register more than once under different staff ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.functions.text import card_number, clean_label
from cadreflow.operators.components import connected_components
from cadreflow.operators.groups import in_shared_groups
from cadreflow.operators.joins import lookup_join, shuffled
from cadreflow.operators.sizing import repartition_if_small
from cadreflow.schemas import KEY
from cadreflow.sources.tables import Source, read_table
from cadreflow.sources.workspace import materialize


def repeat_trainees(spark: SparkSession, source: Source) -> DataFrame:
    """Find card numbers with multiple registrations, which tables keyed by staff id overcount."""
    sort_key = F.struct("reg_date", "id")
    return (
        repartition_if_small(read_table(spark, source, "registration"), "id")
        .groupBy(card_number("nrc").alias("card_number"), "facility_id")
        .agg(
            F.count("*").alias("registrations"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.min("reg_date").alias("first_reg_date"),
        )
        .groupBy("card_number")
        .agg(
            F.sum("registrations").alias("registrations"),
            F.count("facility_id").alias("facilities"),
            F.min("first")["id"].alias("first_staffid"),
            F.max("last")["id"].alias("last_staffid"),
            F.min("first_reg_date").alias("first_reg_date"),
            F.max("last")["reg_date"].alias("last_reg_date"),
        )
        .filter("card_number IS NOT NULL AND registrations > 1")
    )


def person_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Map each registration to a person id (the lowest id in its cluster) and the cluster size.

    Registrations belong to one person if they are transitively connected by shared card numbers
    or by shared names within a facility.
    """
    registration = read_table(spark, source, "registration")
    first_name = clean_label("first_name")
    last_name = clean_label("last_name")
    # The length prefix distinguishes "ann a" + "bel" from "ann" + "a bel". Any null input makes
    # the match key null.
    separator = F.lit(":")
    facility_name_key = F.concat(
        "facility_id", separator, F.length(first_name), separator, first_name, last_name
    )
    match_keys = repartition_if_small(registration, "id").select(
        "id", F.explode(F.array(card_number("nrc"), facility_name_key)).alias("mark")
    )
    # Each match key group is identified by its lowest id, and a registration is in at most two.
    # The graph therefore has one node per group and an edge only where a registration is in both.
    edges = materialize(
        in_shared_groups(match_keys, "mark", first_id=F.min("id"))
        .groupBy("id")
        .agg(F.min("first_id").alias("a"), F.max("first_id").alias("b"))
    )
    roots = connected_components(edges).withColumnRenamed("node", "a")
    members = lookup_join(edges, roots, "a").selectExpr(
        "id", "coalesce(root, a) AS person_id"
    )
    return registration.join(
        shuffled(in_shared_groups(members, "person_id")), "id", "left"
    ).select(
        F.col("id").alias(KEY),
        F.coalesce("person_id", "id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("registrations"),
    )
