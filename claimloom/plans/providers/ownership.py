"""Organisation ownership hierarchies and their rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, desc, explode, lit

from claimloom.functions.aggregates import any_row_matches
from claimloom.functions.columns import alias_columns, fill_null
from claimloom.functions.text import blank_to_null
from claimloom.operators.graphs import (
    propagate_to_ancestor_chains,
    compute_subtree_stats,
)
from claimloom.operators.joins import semi_join, join_dimension, with_group_aggregates
from claimloom.operators.ranking import first_per_key
from claimloom.operators.shaping import unpivot, union_all
from claimloom.operators.staging import stage, run_concurrently
from claimloom.plans.providers.registry import PARENT_ID_COLUMNS, filter_hcos

SEED_TIER = 1


def expand_families(entities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the CRM organisations that link directly to the top parent of a top-tier account."""
    crm_npis = (
        unpivot(
            accounts,
            "role",
            "listed",
            {"own": blank_to_null("npi"), "employer": blank_to_null("hco_npi")},
        )
        .groupBy(col("listed").alias("npi"))
        .agg(
            any_row_matches((col("role") == "own") & (col("tier") == SEED_TIER)).alias(
                "is_seed"
            )
        )
    )
    crm_hcos = join_dimension(
        filter_hcos(entities).select("entity_id", "npi", *PARENT_ID_COLUMNS),
        crm_npis,
        "npi",
        "inner",
    )
    seed_parents = (
        filter_hcos(entities)
        .select(alias_columns(top_parent_id="entity_id", parent_name="org_name"))
        .join(
            crm_hcos.filter("is_seed").select("top_parent_id").distinct(),
            "top_parent_id",
            "semi",
        )
    )
    parent_links = crm_hcos.select(
        "entity_id",
        "npi",
        "is_seed",
        explode(array_distinct(array(*PARENT_ID_COLUMNS))).alias("top_parent_id"),
    )
    matched_links = join_dimension(parent_links, seed_parents, "top_parent_id", "inner")
    members = stage(
        matched_links.select(
            "top_parent_id", "entity_id", "npi", "parent_name", "is_seed"
        )
    )
    return with_group_aggregates(
        members, "top_parent_id", count("*").alias("family_size")
    )


def roll_up_hierarchy(entities: DataFrame, medical_claims: DataFrame) -> DataFrame:
    """Return the descendant count, depth and distinct billed patients of each organisation's subtree."""
    nodes = filter_hcos(entities).select(
        alias_columns(node="entity_id", parent="immediate_parent_id", npi="npi")
    )
    subtree_stats, billed_patients = run_concurrently(
        entities.sparkSession,
        lambda: stage(compute_subtree_stats(nodes)),
        lambda: stage(
            medical_claims.select(
                alias_columns(npi="billing_npi", patient_id="patient_id")
            )
            .dropna()
            .distinct()
        ),
    )
    billers = semi_join(nodes, billed_patients.select("npi").distinct(), "npi").join(
        subtree_stats, "node"
    )
    chain_members = propagate_to_ancestor_chains(
        subtree_stats, stage(billers.select("npi", "chain", "step"))
    )
    running_total = F.sum("patients").over(Window.partitionBy("chain").orderBy("step"))
    step_counts = (
        subtree_stats.select("chain", "step")
        .distinct()
        .join(
            _count_incremental_patients(chain_members, billed_patients),
            ["chain", "step"],
            "left",
        )
    )
    return join_dimension(
        subtree_stats,
        step_counts.withColumn("patients", fill_null(running_total, 0)),
        ["chain", "step"],
    ).select(
        alias_columns(
            entity_id="node",
            descendants="size - 1",
            depth="INT(depth)",
            patients="patients",
        )
    )


def _count_incremental_patients(
    chain_members: DataFrame, billed_patients: DataFrame
) -> DataFrame:
    """Count the patients at each `chain` and `step` who are not already counted at a lower step.

    A chain groups the organisations that share the same deepest descendant; each owns those at lower
    steps. Patients are therefore replicated once per chain rather than once per ancestor. The chain's
    largest biller contributes a precomputed count, so its patient rows are not replicated for that chain.
    """
    patient_counts = billed_patients.groupBy("npi").agg(count("*").alias("patients"))
    billers = stage(
        join_dimension(
            chain_members.groupBy("chain", "npi").agg(F.min("step").alias("step")),
            patient_counts,
            "npi",
            "inner",
        )
    )
    largest_billers = first_per_key(billers, "chain", [desc("patients"), "npi"])
    billers_with_largest = join_dimension(
        billers,
        largest_billers.selectExpr("chain", "npi AS big_npi", "step AS big_step"),
        "chain",
    )
    patient_first_steps = (
        join_dimension(
            billed_patients,
            billers_with_largest.filter("npi != big_npi"),
            "npi",
            "inner",
        )
        .groupBy("chain", "patient_id", "big_step", col("big_npi").alias("npi"))
        .agg(F.min("step").alias("step"))
    )
    other_biller_counts = (
        join_dimension(
            patient_first_steps,
            billed_patients.withColumn("shared", lit(True)),
            ["npi", "patient_id"],
        )
        .groupBy("chain", "step", "big_step")
        .agg(*alias_columns(patients=count("*"), shared=count("shared")))
    )
    overlap_corrections = other_biller_counts.selectExpr(
        "chain", "greatest(step, big_step) AS step", "-shared AS patients"
    )
    count_deltas = union_all(
        [largest_billers, other_biller_counts, overlap_corrections]
    )
    return count_deltas.groupBy("chain", "step").agg(
        F.sum("patients").alias("patients")
    )
