"""Jobs that build the payer tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import DateRange
from claimloom.operators.patterns import (
    concat_rules,
    build_pattern_rules,
    build_word_rules,
)
from claimloom.operators.staging import run_concurrently
from claimloom.plans.payers import by_claim, lives, names, spine
from claimloom.plans.run import INSURANCE_DETAIL_COLUMNS, Run
from claimloom.study import DEFAULT_STUDY, Study

DETAIL_TABLES = {"HCP": "payer_hcp_detail", "HCO": "payer_hco_detail"}


def canonical_payers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate plans and map payer name variants to their canonical payer group."""
    return _build_payer_dimension(Run(spark, input_dir))


def reconcile_payer_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the payers in the plan table against the managed-account list."""
    run = Run(spark, input_dir)
    return names.reconcile_payers(run.plan_payers, _get_account_owners(run))


def payer_pattern_groups(
    spark: SparkSession,
    input_dir: str,
    leading: Sequence[tuple[str, str]] = names.LEADING_PATTERNS,
    trailing: Sequence[tuple[str, str]] = names.TRAILING_PATTERNS,
) -> DataFrame:
    """Group plan and managed-account payer names using ordered pattern rules, and report which rule matched.

    Rule order: the `leading` (pattern, group) pairs, the 'payer_rule' list as whole words, then the `trailing` pairs.
    """
    run = Run(spark, input_dir)
    keyword_rules = build_word_rules(run.lists.table("payer_rule"))
    rules = concat_rules(
        build_pattern_rules(spark, leading),
        keyword_rules,
        build_pattern_rules(spark, trailing),
    )
    plans = run.raw["plans"].selectExpr("'plans' AS source", "payer_name AS name")
    accounts = run.lists.table("payer_account").selectExpr(
        "'accounts' AS source", "code AS name"
    )
    return names.group_by_patterns(plans.unionByName(accounts), rules)


def covered_lives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct patients by territory and payer across all claims, at four aggregation levels."""
    return _count_covered_lives(Run(spark, input_dir))


def approx_covered_lives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate `covered_lives` with cardinality sketches, as a fast preview of the exact count."""
    run = Run(spark, input_dir)
    return lives.estimate_lives(run.claims, run.directory, run.plan_payers)


def current_covered_lives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each patient once, under the territory and payer of their latest insured claim."""
    run = Run(spark, input_dir)
    return lives.count_current_lives(run.claims, run.directory, run.plan_payers)


def parent_segment_lives(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count insured lives and recently treated patients by the payer's parent company and insurance segment."""
    run = Run(spark, input_dir, study=study)
    return lives.count_insured_by_parent(
        run.claims, run.evidence, run.windows.short, run.raw["plans"]
    )


def payer_parent_lives(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Overwrite the ranked table of covered lives and master-table patients by payer parent and insurance segment."""
    run = Run(spark, input_dir, output_dir, study)
    parent_counts = lives.count_by_parent(
        run.claims, _build_patient_spine(run), run.raw["plans"]
    )
    return run.store.replace("payer_parent_lives", lives.rank_by_lives(parent_counts))


def patient_payer_spine(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Assign one provider, territory and payer to each patient in the master table, and flag new patients."""
    return _build_patient_spine(Run(spark, input_dir, study=study))


def payer_360(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Overwrite the payer master table along with the payer dimension, patient spine and covered lives tables."""
    return store_payer_master(Run(spark, input_dir, output_dir, study))


def payer_positions(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report each payer's share of a territory's patients and its rank by covered lives."""
    run = Run(spark, input_dir, study=study)
    return spine.rank_payers_by_territory(
        spine.build_payer_master(
            _build_patient_spine(run),
            _count_covered_lives(run),
            _get_account_owners(run),
        )
    )


def payer_new_drug_uptake(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count patients by age and therapy, and recent new-drug starts under age 17, per territory and payer."""
    run = Run(spark, input_dir, study=study)
    return spine.count_uptake(_build_patient_spine(run), run.evidence, run.windows.long)


def payer_provider_detail(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the provider, organisation and patient drill-down tables for the payer master table."""
    run = Run(spark, input_dir, output_dir, study)
    return store_payer_detail(run, _build_patient_spine(run))


def adjudication_rates(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report approval, rejection, reversal and denial rates of each drug by territory and payer."""
    run = Run(spark, input_dir, study=study)
    return spine.compute_adjudication_rates(
        _build_patient_spine(run),
        run.evidence,
        run.claims,
        run.study_codes,
        run.windows.long,
    )


def payer_provider_universe(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count all providers (primary or not) and billing organisations with claims for each payer's patients."""
    run = Run(spark, input_dir, study=study).share_attribution_inputs(
        *INSURANCE_DETAIL_COLUMNS, "org_npi"
    )
    return spine.count_provider_universe(_build_patient_spine(run), run.care)


def payer_detail_by_claim(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Drill down by territory, payer and provider, attributing each claim to its own provider and plan."""
    run = Run(spark, input_dir, study=study).share_cohort()
    return by_claim.build_claim_level_detail(
        run.cohort_claims,
        run.study_codes,
        run.windows.long,
        run.directory,
        run.plan_payers,
    )


def payer_mix(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the cohort's total and legacy-drug paid claims by insurance group and age group."""
    run = Run(spark, input_dir, study=study).share_cohort()
    window = DateRange(study.treatment_start, study.payer_mix_end)
    return by_claim.compute_insurance_mix(
        run.cohort_claims, run.study_codes, window, run.plan_payers, run.profiles
    )


def plan_scorecard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Overwrite the plan scorecard: covered lives, treated patients, providers, fills and payer rank."""
    return store_plan_scorecard(Run(spark, input_dir, output_dir, study))


def plan_new_patients(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count each plan's patients whose first-ever treatment falls in the cutoff's calendar quarter and month.

    A plan's patients are those with a treatment under it from `study.treatment_start` through the cutoff.
    """
    run = Run(spark, input_dir, study=study)
    return by_claim.count_new_patients(
        run.evidence, run.windows.short, run.periods["QTD"], run.periods["MTD"]
    )


def store_payer_master(run: Run) -> DataFrame:
    """Write the payer dimension, patient spine and covered lives concurrently, then write the payer master table."""
    store = run.store
    payer_dimension = _build_payer_dimension(run)
    lives_counts = _count_covered_lives(run)
    patient_spine, lives_counts, _ = run_concurrently(
        run.spark,
        lambda: store.replace("patient_payer_spine", _build_patient_spine(run)),
        partial(store.replace, "covered_lives", lives_counts),
        partial(store.replace, "canonical_payers", payer_dimension),
    )
    payer_master = spine.build_payer_master(
        patient_spine, lives_counts, _get_account_owners(run)
    )
    return run.store.replace("payer_360", payer_master)


def store_payer_detail(run: Run, patient_spine: DataFrame) -> DataFrame:
    """Write the patient-level drill-down metrics, then the provider and organisation tables aggregated from them."""
    patient_metrics = spine.compute_patient_metrics(
        patient_spine, run.evidence, run.claims, run.study_codes, run.windows.long
    )
    detail = spine.build_drill_down(
        run.store.replace("payer_patient_detail", patient_metrics)
    )
    return run.store_split(
        "payer_provider_detail", detail, "account_type", DETAIL_TABLES
    )


def store_plan_scorecard(run: Run) -> DataFrame:
    scorecard = by_claim.build_plan_scorecard(
        run.claims, run.evidence, run.study_codes, run.windows.short, run.plan_payers
    )
    return run.store.replace("plan_scorecard", scorecard)


def _build_payer_dimension(run: Run) -> DataFrame:
    return names.with_payer_keys(run.plan_payers)


def _get_account_owners(run: Run) -> DataFrame:
    return names.get_account_owners(
        run.lists.table("payer_account"), run.lists["payer_rule"]
    )


def _count_covered_lives(run: Run) -> DataFrame:
    return lives.count_lives(run.claims, run.directory, run.plan_payers)


def _build_patient_spine(run: Run) -> DataFrame:
    run.share_attribution_inputs(*INSURANCE_DETAIL_COLUMNS)
    return spine.build_spine(
        run.insured_patients, run.care, run.plan_payers, run.cutoff
    )
