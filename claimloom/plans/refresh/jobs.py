"""Orchestration jobs that run stages in dependency order, each reading the tables stored upstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from claimloom.functions.aggregates import total
from claimloom.functions.columns import alias_columns
from claimloom.operators.shaping import union_all
from claimloom.operators.staging import stage, run_concurrently
from claimloom.plans.attribution.jobs import store_roles
from claimloom.plans.claims.jobs import store_claims, store_cutoff, store_evidence
from claimloom.plans.commercial import jobs as launch
from claimloom.plans.commercial.channel import compute_daily_volume
from claimloom.plans.commercial.kpis import count_daily_patients
from claimloom.plans.patients.jobs import store_patient_master
from claimloom.plans.payers.jobs import store_payer_detail, store_payer_master
from claimloom.plans.providers.jobs import store_organization_360
from claimloom.plans.providers.provenance import classify_employer_changes
from claimloom.plans.quality.jobs import log_patient_checks, log_payer_checks
from claimloom.plans.quality.suites import find_reference_conflicts
from claimloom.plans.run import INSURANCE_DETAIL_COLUMNS, Run
from claimloom.study import DEFAULT_STUDY, Study

REPLACED_TABLES = (
    "unify_claims",
    "study_claims",
    "patient_360",
    "patient_provider_roles",
    "patient_payer_spine",
    "covered_lives",
    "payer_360",
    "payer_provider_detail",
)
MONTHLY_LOG_TABLES = ("patient_360_quality", "payer_360_quality")
# Maps each launch table to the column summed for its control total.
LAUNCH_TABLES = {
    "channel_records": "quantity",
    "channel_patients": "patients",
    "channel_volume": "total_units",
    "launch_kpis": "value",
    "regional_kpis": "value",
    "launch_patient_splits": "patients",
    "account_volume_windows": "ltd",
    "trend_series": "value",
    "territory_overview": "total_units",
}


def monthly_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    run_month: str | None = None,
) -> DataFrame:
    """Rebuild and check the claim, patient and payer tables, and return their row counts.

    Each stage reads the tables stored upstream, and all stages share one cutoff. Tables are fully
    overwritten and check results are stored per month, so an interrupted refresh is safe to rerun. Failed
    checks are logged and do not abort the job. The tables are then registered for SQL queries by name.
    """
    run = Run(spark, input_dir, output_dir, study)
    run_month = run_month or study.run_month

    def run_payer_stages() -> None:
        store_payer_master(run)
        store_payer_detail(run, run.store.read("patient_payer_spine"))
        log_payer_checks(run, run_month)

    store_cutoff(run)
    store_claims(run)
    store_evidence(run)
    store_patient_master(run)
    run_concurrently(
        spark,
        run_payer_stages,
        lambda: store_roles(run),
        lambda: log_patient_checks(run, run_month),
    )
    run.store.register(*REPLACED_TABLES, *MONTHLY_LOG_TABLES)
    return _row_counts(run, run_month)


def launch_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Rebuild all launch dashboard tables with one cutoff, and return the row count and control total of each.

    `study` provides the launch date and the report date. Tables are fully overwritten, so an interrupted refresh is
    safe to rerun. The tables are then registered for SQL queries by name.
    """
    run = Run(spark, input_dir, output_dir, study).with_regions()

    def run_channel_stages() -> tuple[DataFrame, DataFrame]:
        run.channel_records = stage(run.channel_records)
        channel_records = run.store.replace(
            "channel_records", run.channel_records.drop("region_id")
        )
        return channel_records, run.store.replace(
            "channel_volume", compute_daily_volume(channel_records)
        )

    def run_claim_stages() -> None:
        run.share_attribution_inputs(*INSURANCE_DETAIL_COLUMNS, "place")
        run.attribution = stage(run.attribution)
        run.patients = stage(run.patients)

    (channel_records, daily_volume), *_ = run_concurrently(
        spark,
        run_channel_stages,
        run_claim_stages,
        lambda: launch.store_volume_windows(run),
    )
    observations = run.store.replace("daily_sightings", launch.all_sightings(run))
    daily_patient_counts = count_daily_patients(
        observations.filter("source != 'prescriber'"), channel_records
    )
    run_concurrently(
        spark,
        lambda: run.store.replace("channel_patients", daily_patient_counts),
        lambda: launch.store_launch_kpis(run, observations, daily_volume),
        lambda: launch.store_regional_kpis(
            run, observations, compute_daily_volume(run.channel_records)
        ),
        lambda: launch.store_patient_splits(run),
        lambda: launch.store_trends(run, daily_volume),
        lambda: launch.store_overview(run, observations, channel_records, daily_volume),
    )
    run.store.register(*LAUNCH_TABLES)
    return run.store.replace("launch_control_totals", _control_totals(run))


def provider_master_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Rebuild and check the provider master tables, and return each provider's organisation change and confirming source.

    Conflicts in the manually maintained data are stored in `reference_quality` and do not abort the job.
    """
    run = Run(spark, input_dir, output_dir, study)
    accounts = run.raw["crm_accounts"]
    entities = run.raw["registry_entities"]
    independent_tables = {
        "npi_crosswalk": run.crosswalk,
        "organization_master": run.registry_organizations,
        "reference_quality": find_reference_conflicts(
            run.raw["zip_territory"], accounts
        ),
    }
    run.crosswalk, run.registry_organizations, _ = run.store_all(
        independent_tables
    ).values()
    run.provider_reference = run.store.replace(
        "provider_reference", run.provider_reference
    )
    changes = classify_employer_changes(
        run.provider_reference, accounts, entities, run.raw["providers"], run.crosswalk
    )
    report, _ = run_concurrently(
        spark,
        lambda: run.store.replace("provider_changes", changes),
        lambda: store_organization_360(run),
    )
    return report


def _control_totals(run: Run) -> DataFrame:
    audit_columns = alias_columns(
        report_date=lit(run.study.report_date), cutoff=lit(run.cutoff).cast("date")
    )
    return union_all(
        run.store.read(name).select(
            lit(name).alias("table_name"),
            *audit_columns,
            *alias_columns(row_count=count("*"), control_total=total(column))
        )
        for name, column in LAUNCH_TABLES.items()
    )


def _row_counts(run: Run, run_month: str) -> DataFrame:
    tables = {name: run.store.read(name) for name in REPLACED_TABLES}
    tables |= {
        name: run.store.read(name).filter(col("run_month") == run_month)
        for name in MONTHLY_LOG_TABLES
    }
    audit_columns = alias_columns(
        run_month=lit(run_month), cutoff=lit(run.cutoff).cast("date")
    )
    return union_all(
        table.select(
            lit(name).alias("table_name"), *audit_columns, count("*").alias("row_count")
        )
        for name, table in tables.items()
    )
