"""Cohort sensitivity analysis: cohort sizes for sixteen definitions, computed in one scan of the claims.

Each definition is encoded as one bit of a bitmask, so each patient, provider or organisation needs
only one row, regardless of how many definitions it satisfies.
"""

from collections.abc import Callable
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    expr,
    getbit,
    lit,
    posexplode,
    struct,
    when,
)

from claimloom.functions.aggregates import any_row_matches, has_multiple_values
from claimloom.functions.codes import contains_any_code
from claimloom.functions.columns import alias_columns
from claimloom.functions.dates import DateRange
from claimloom.operators.joins import join_dimension
from claimloom.operators.shaping import union_all
from claimloom.operators.staging import stage
from claimloom.plans.claims.evidence import TREATMENT_LABELS, StudyCodes
from claimloom.plans.claims.feeds import is_paid
from claimloom.study import Study


class CohortVariant(NamedTuple):
    min_dates: int
    windowed: bool
    paid_only: bool
    treated_only: bool

    def takes_claim(self) -> Column:
        return expr(
            " AND ".join(
                ["diagnosed"]
                + ["in_window"] * self.windowed
                + ["paid"] * self.paid_only
            )
        )

    def takes_patient(self) -> Column:
        claim_qualifies = self.takes_claim()
        is_diagnosed = (
            any_row_matches(claim_qualifies)
            if self.min_dates == 1
            else has_multiple_values("claim_date", claim_qualifies)
        )
        return (
            is_diagnosed & any_row_matches("treated")
            if self.treated_only
            else is_diagnosed
        )


VARIANTS = [
    CohortVariant(*options)
    for options in product((1, 2), (False, True), (False, True), (False, True))
]
ENTITY_TYPES = ("patients", "hcps", "hcos")


def _build_variant_bitmask(predicate: Callable[[CohortVariant], Column]) -> Column:
    return sum(
        when(predicate(variant), 1 << bit).otherwise(0)
        for bit, variant in enumerate(VARIANTS)
    )


def count_by_variant(
    claims: DataFrame, codes: StudyCodes, providers: DataFrame, study: Study
) -> DataFrame:
    """Count patients, their diagnosing providers and those providers' organisations for each cohort definition."""
    treatment_window = DateRange(study.treatment_start, study.interim_cutoff)
    flags = alias_columns(
        diagnosed=contains_any_code("dx_codes", [study.specific_code]),
        in_window=DateRange(study.diagnosis_start, study.interim_cutoff).holds(),
        paid=is_paid(),
        treated=codes.is_evidence(*TREATMENT_LABELS) & treatment_window.holds(),
    )
    flagged_claims = codes.mark(claims).select(
        "patient_id", "npi", "claim_date", *flags
    )
    relevant_claims = stage(flagged_claims.filter("diagnosed OR treated").distinct())
    patients = relevant_claims.groupBy("patient_id").agg(
        _build_variant_bitmask(CohortVariant.takes_patient).alias("variants")
    )
    hcps = (
        join_dimension(
            relevant_claims.filter("diagnosed AND npi IS NOT NULL"),
            patients,
            "patient_id",
        )
        .groupBy("npi")
        .agg(
            bit_or(
                _build_variant_bitmask(CohortVariant.takes_claim).bitwiseAND(
                    col("variants")
                )
            ).alias("variants")
        )
    )
    hcos = (
        join_dimension(
            providers.filter("hco_primary_npi IS NOT NULL"), hcps, "npi", "inner"
        )
        .groupBy("hco_primary_npi")
        .agg(bit_or("variants").alias("variants"))
    )
    bitmask_counts = union_all(
        entities.groupBy("variants").agg(count("*").alias(entity_type))
        for entity_type, entities in zip(ENTITY_TYPES, (patients, hcps, hcos))
    )
    return _expand_bitmask_counts(bitmask_counts)


def _expand_bitmask_counts(bitmask_counts: DataFrame) -> DataFrame:
    """Convert counts per bitmask to counts per definition; a zero-mask row preserves definitions with no matches."""
    definitions = array(
        *[
            struct(
                alias_columns(
                    **{name: lit(value) for name, value in variant._asdict().items()}
                )
            )
            for variant in VARIANTS
        ]
    )
    zero_mask_row = bitmask_counts.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("variants")
    )
    return (
        union_all([bitmask_counts, zero_mask_row])
        .fillna(0, list(ENTITY_TYPES))
        .select("*", posexplode(definitions).alias("bit", "definition"))
        .groupBy("definition")
        .agg(
            *[
                F.sum(col(entity_type) * getbit("variants", "bit")).alias(entity_type)
                for entity_type in ENTITY_TYPES
            ]
        )
        .select("definition.*", *ENTITY_TYPES)
    )
