"""Jobs that attribute patients to providers."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.joins import semi_join
from claimloom.operators.staging import stage
from claimloom.plans.attribution import contacts, reach, roles
from claimloom.plans.claims.evidence import (
    filter_disease_care,
    relabel_new_drug_as_treatment,
)
from claimloom.plans.cohorts.other_drugs import filter_non_legacy_injections
from claimloom.plans.cohorts.selection import select_new_drug_cohort
from claimloom.plans.providers.directory import EARLIER_SPECIALTY_RULES
from claimloom.plans.run import Run
from claimloom.study import DEFAULT_STUDY, Study


def attribution_ranking(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank each cohort patient's eligible providers, with the reason each was or was not selected."""
    return contacts.explain_ranking(
        Run(spark, input_dir, study=study).share_evidence().candidates
    )


def primary_provider(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the single provider, organisation and territory that each cohort patient is attributed to."""
    run = Run(spark, input_dir, output_dir, study).share_attribution_inputs()
    return run.store.replace("primary_provider", run.attribution)


def primary_provider_recency(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Attribute cohort patients using the earlier rule, which considers only specialty and recency."""
    run = Run(spark, input_dir, study=study).share_evidence()
    return contacts.select_primary_by_recency(
        run.contacts, run.classify_clinicians(EARLIER_SPECIALTY_RULES)
    )


def primary_by_lookback(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each patient's primary provider in five lookback windows, one year apart, to assess attribution stability."""
    run = Run(spark, input_dir, study=study)
    return contacts.select_primary_by_window(
        run.evidence,
        run.clinicians,
        contacts.build_lookback_windows(study.prior_cutoff),
    )


def attribution_strategies(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare the providers selected by five alternative attribution rules."""
    return contacts.compare_strategies(
        Run(spark, input_dir, study=study).share_evidence().candidates
    )


def care_team(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the three most visited diagnosing and treating providers of each cohort patient."""
    run = Run(spark, input_dir, study=study).share_evidence()
    return roles.select_care_team(run.care, run.cohort)


def first_visits(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each cohort patient's first diagnosing and treating providers in the long window, with that day's codes.

    The window runs from `study.diagnosis_start` through the cutoff; use an earlier start to find the first visit
    ever. Any provider with an NPI is included, whereas `patient_provider_roles` includes only eligible ones.
    """
    run = Run(spark, input_dir, study=study).share_evidence()
    return roles.summarise_first_visits(run.care, run.cohort, run.claims)


def patient_provider_roles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write each cohort patient's first, latest and most-seen providers in long and wide format."""
    return store_roles(Run(spark, input_dir, output_dir, study).share_evidence())


def provider_role_details(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Enrich each patient-provider role with the provider's specialty, organisation and territory."""
    return get_role_details(
        Run(spark, input_dir, study=study).share_attribution_inputs()
    )


def new_drug_provider_roles(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Assign provider roles for diagnosed patients on the new drug, using that drug as the treatment."""
    run = Run(spark, input_dir, study=study).share_evidence()
    care = filter_disease_care(
        relabel_new_drug_as_treatment(run.evidence), run.windows.long
    )
    cohort_contacts = semi_join(
        contacts.summarise_contacts(care, study.ranking_start),
        select_new_drug_cohort(care),
        "patient_id",
    )
    return roles.assign_roles(cohort_contacts, run.clinicians, study.treatment_start)


def provider_touchpoints(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count each provider's patients in key roles, and report the provider's highest-priority care-team role."""
    run = Run(spark, input_dir, study=study).share_evidence()
    return roles.count_touchpoints(
        get_cohort_roles(run), roles.select_care_team(run.care, run.cohort)
    )


def referral_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each provider's inbound and outbound referrals across all medical claims."""
    return reach.count_referrals(Run(spark, input_dir).raw["medical_events"])


def new_diagnoses_by_provider(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count diagnosed patients per provider, including first diagnoses and a breakdown by age band."""
    run = Run(spark, input_dir, study=study)
    return reach.attribute_diagnoses(
        reach.get_first_diagnoses(run.evidence), "npi", run.profiles, run.windows.short
    )


def new_diagnoses_by_organization(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count diagnosed patients per employing organisation, including first diagnoses and a breakdown by age band."""
    run = Run(spark, input_dir, study=study)
    diagnoses = reach.aggregate_by_employer(
        reach.get_first_diagnoses(run.evidence), run.raw["providers"]
    )
    return reach.attribute_diagnoses(
        diagnoses, "hco_npi", run.profiles, run.windows.short
    )


def patient_reach(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count cohort patients per provider and organisation, by any contact and by unique attribution."""
    run = Run(spark, input_dir, study=study).share_evidence()
    run.contacts = stage(run.contacts)
    primary_providers = contacts.select_primary_provider(run.candidates)
    return reach.count_reach(
        run.contacts, primary_providers, run.clinicians, run.raw["crm_accounts"]
    )


def provider_targeting(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the field team's target list: providers with attributed patients, plus all opinion leaders."""
    run = Run(spark, input_dir, output_dir, study).share_attribution_inputs()
    non_legacy_injections = filter_non_legacy_injections(run.claims, study)
    targets = reach.build_target_list(
        run.care,
        run.windows.short,
        non_legacy_injections,
        run.directory,
        run.raw["crm_accounts"],
    )
    return run.store.replace("provider_targeting", targets)


def store_roles(run: Run) -> DataFrame:
    """Write the long and wide role tables, and return the long one."""
    stored_roles = run.store.replace("patient_provider_roles", get_cohort_roles(run))
    run.store.replace(
        "patient_provider_roles_wide", roles.pivot_roles_by_patient(stored_roles)
    )
    return stored_roles


def get_role_details(run: Run) -> DataFrame:
    return roles.enrich_roles(
        get_cohort_roles(run), run.directory, run.raw["providers"]
    )


def get_cohort_roles(run: Run) -> DataFrame:
    return roles.assign_roles(run.contacts, run.clinicians, run.study.treatment_start)
