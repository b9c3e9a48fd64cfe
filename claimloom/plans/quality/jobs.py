"""Data quality jobs for stored tables. Tables missing from the output directory are built first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from claimloom.operators.checks import RESULT_SCHEMA, summarise_results
from claimloom.operators.staging import run_concurrently
from claimloom.plans.patients.jobs import store_patient_master
from claimloom.plans.payers.jobs import (
    store_payer_detail,
    store_payer_master,
    store_plan_scorecard,
)
from claimloom.plans.quality import suites
from claimloom.plans.run import Run
from claimloom.study import DEFAULT_STUDY, Study

LOG_SCHEMA = f"run_month STRING, {RESULT_SCHEMA}, checked_at TIMESTAMP"
OUTCOME_COLUMNS = ("check_name", "status", "failed", "checked")


def patient_360_quality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    run_month: str | None = None,
) -> DataFrame:
    """Check the stored patient master, log the results under the run month and summarise them."""
    run = Run(spark, input_dir, output_dir, study)
    if not run.store.exists("patient_360"):
        store_patient_master(run)
    results = log_patient_checks(run, run_month or study.run_month)
    return results.select(*OUTCOME_COLUMNS).withColumnsRenamed(
        {"failed": "failed_rows", "checked": "total_rows"}
    )


def payer_360_quality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    run_month: str | None = None,
) -> DataFrame:
    """Run structure, logic and reconciliation checks on the stored payer tables, and log the results."""
    run = _ensure_payer_tables(Run(spark, input_dir, output_dir, study))
    return log_payer_checks(run, run_month or study.run_month).select(*OUTCOME_COLUMNS)


def payer_detail_agreement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    run_month: str | None = None,
) -> DataFrame:
    """Reconcile totals and last dates between the provider and organisation drill-downs for every cell."""
    run = _ensure_payer_tables(Run(spark, input_dir, output_dir, study))
    results = suites.check_detail_consistency(run.store.read("payer_provider_detail"))
    return _log_check_results(
        run, "payer_detail_agreement", results, run_month or study.run_month
    ).select(*OUTCOME_COLUMNS)


def plan_scorecard_quality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    run_month: str | None = None,
) -> DataFrame:
    """Check the stored plan scorecard for duplicate keys, missing payers and invalid metrics, and log the results."""
    run = Run(spark, input_dir, output_dir, study)
    if not run.store.exists("plan_scorecard"):
        store_plan_scorecard(run)
    results = suites.check_plan_scorecard(run.store.read("plan_scorecard"))
    return _log_check_results(
        run, "plan_scorecard_quality", results, run_month or study.run_month
    ).select(*OUTCOME_COLUMNS)


def reference_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ZIPs, territories, NPIs and names in the manually maintained data that map to more than one value."""
    run = Run(spark, input_dir)
    return suites.find_reference_conflicts(
        run.raw["zip_territory"], run.raw["crm_accounts"]
    )


def repeated_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List CRM accounts with duplicate NPIs for a data steward to merge."""
    return suites.find_duplicate_accounts(Run(spark, input_dir).raw["crm_accounts"])


def log_patient_checks(run: Run, run_month: str) -> DataFrame:
    """Run and log the patient master checks, refresh the summary of all months, and return this month's results."""
    results = suites.check_patient_master(
        run.store.read("patient_360"), run.study.report_date
    )
    logged_results = _log_check_results(run, "patient_360_quality", results, run_month)
    run.store.replace(
        "patient_360_quality_summary",
        summarise_results(run.store.read("patient_360_quality"), "run_month"),
    )
    return logged_results


def log_payer_checks(run: Run, run_month: str) -> DataFrame:
    """Run and log the schema and content checks on the stored payer tables, and return the content results."""
    tables = {name: run.store.read(name) for name in suites.EXPECTED_PAYER_COLUMNS}
    master, detail = (
        suites.with_expected_columns(name, table) for name, table in tables.items()
    )
    content_results, _ = run_concurrently(
        run.spark,
        lambda: _log_check_results(
            run,
            "payer_360_quality",
            suites.check_payer_tables(master, detail, run.cutoff),
            run_month,
        ),
        lambda: _log_check_results(
            run, "payer_360_structure", suites.check_payer_schemas(tables), run_month
        ),
    )
    return content_results


def _ensure_payer_tables(run: Run) -> Run:
    if not run.store.exists("payer_360"):
        store_payer_master(run)
    if not run.store.exists("payer_provider_detail"):
        store_payer_detail(run, run.store.read("patient_payer_spine"))
    return run


def _log_check_results(
    run: Run, table_name: str, results: DataFrame, run_month: str
) -> DataFrame:
    """Append a month's results to the log table. A rerun supersedes that month's results only."""
    log_records = results.withColumns(
        {"run_month": lit(run_month), "checked_at": current_timestamp()}
    )
    return run.store.append(
        table_name, log_records.to(StructType.fromDDL(LOG_SCHEMA)), batch=run_month
    )
