"""Jobs that build the patient tables."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.attribution.jobs import get_role_details
from claimloom.plans.commercial import channel
from claimloom.plans.patients import comorbidities, insurance, journey, master
from claimloom.plans.run import INSURANCE_DETAIL_COLUMNS, THERAPY_DETAIL_COLUMNS, Run
from claimloom.study import DEFAULT_STUDY, Study


def patient_profile(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Merge duplicate and conflicting demographic records into one profile per patient."""
    return Run(spark, input_dir, study=study).profiles


def treatment_milestones(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each patient's milestone dates, from first diagnosis to latest treatment."""
    return Run(spark, input_dir, study=study).milestones


def therapy_status(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Determine each treated patient's current therapy and whether they switched to the new drug."""
    return Run(spark, input_dir, study=study).therapies


def comorbidity_profile(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify each patient's disease severity and list their comorbidities."""
    run = Run(spark, input_dir, study=study)
    return _build_comorbidity_profiles(run, run.claims)


def patient_payers(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find each patient's primary payer, secondary payer and latest insurance group."""
    run = Run(spark, input_dir, study=study)
    return _build_patient_payers(run, run.claims)


def latest_mappable_plan(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Select the latest plan per treated patient, preferring plans with a known payer."""
    run = Run(spark, input_dir, study=study)
    return insurance.select_latest_mappable_plan(
        run.evidence, run.plan_payers, run.windows.short
    )


def patient_timeline(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarise each cohort patient's diagnoses, treatments and infusion sites by quarter."""
    run = Run(spark, input_dir, study=study).share_evidence("place")
    return journey.build_quarterly_timeline(run.care, run.cohort)


def territory_patients(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count cohort patients by territory and primary specialty, with recency metrics."""
    run = Run(spark, input_dir, study=study).share_attribution_inputs("place")
    return master.summarise_territories(
        run.attribution, run.milestones, study.launch_date
    )


def patient_360(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Overwrite the patient master table: profile, milestones, therapy, provider, conditions and payers."""
    return store_patient_master(Run(spark, input_dir, output_dir, study))


def patient_360_new_drug(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Overwrite the variant of the patient master table that defines treatment as the new drug."""
    run = Run(spark, input_dir, output_dir, study).share_attribution_inputs(
        *THERAPY_DETAIL_COLUMNS
    )
    return run.store.replace(
        "patient_360_new_drug",
        journey.find_new_drug_patients(run.evidence, run.windows, run.directory),
    )


def patient_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Overwrite the dashboard table: the patient master plus region and each role's provider, specialty and site."""
    run = Run(spark, input_dir, output_dir, study).with_regions()
    dashboard = master.build_dashboard(
        store_patient_master(run), get_role_details(run), run.directory, run.places
    )
    return run.store.replace("patient_dashboard", dashboard)


def account_scorecard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the provider and organisation scorecards with patient, therapy and order metrics."""
    run = Run(spark, input_dir, output_dir, study).share_attribution_inputs(
        *THERAPY_DETAIL_COLUMNS
    )
    dispenses = channel.link_dispenses(
        run.raw["channel_feed"], run.raw["pharmacy_events"], study.new_drug_ndc
    )
    scorecard = master.build_account_scorecard(
        run.patients, dispenses, run.channel_versions, run.raw["crm_accounts"]
    )
    return run.store_split(
        "account_scorecard",
        scorecard,
        "level",
        {"HCP": "hcp_scorecard", "HCO": "hco_scorecard"},
    )


def store_patient_master(run: Run) -> DataFrame:
    """Write the patient master table and use it as the patient source for the rest of the run."""
    run.share_attribution_inputs(*INSURANCE_DETAIL_COLUMNS, "place").share_cohort()
    claims = master.stage_cohort_claims(run.claims, run.cohort_ids, run.windows)
    patient_master = master.build_patient_master(
        run.patients,
        run.milestones,
        _build_comorbidity_profiles(run, claims),
        _build_patient_payers(run, claims),
    )
    run.patients = run.insured_patients = run.store.replace(
        "patient_360", patient_master
    )
    return run.patients


def _build_comorbidity_profiles(run: Run, claims: DataFrame) -> DataFrame:
    conditions = run.lists.table("condition")
    severity_codes = run.lists["severity"]
    return comorbidities.profile_comorbidities(
        claims, conditions, severity_codes, run.windows.long
    )


def _build_patient_payers(run: Run, claims: DataFrame) -> DataFrame:
    top_payers = insurance.get_top_payers(claims, run.plan_payers, run.windows.short)
    return insurance.with_latest_plan(top_payers, run.care, run.plan_payers)
