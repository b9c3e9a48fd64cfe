"""Data quality check suites for each table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    count,
    equal_null,
    expr,
    isnull,
    lit,
    when,
)

from claimloom.functions.aggregates import max_if, total, sum_if
from claimloom.functions.text import (
    EXTENDED_NULL_PLACEHOLDERS,
    blank_to_null,
    normalise_text,
    normalise_zip5,
)
from claimloom.operators.checks import (
    WARN,
    Check,
    check_columns,
    check_unique,
    find_conflicting_values,
    find_duplicate_rows,
    row_count_check,
    run_checks,
)
from claimloom.operators.shaping import union_all
from claimloom.plans.payers.levels import (
    ACCOUNT_CELL_KEY,
    CELL_KEY,
    FINEST,
    NATIONAL,
    explode_levels,
)

SNAPSHOT = "SNAPSHOT"
STRUCTURE = "STRUCTURE"
COMPLETENESS = "COMPLETENESS"
LOGIC = "LOGIC"
TIMELINESS = "TIMELINESS"
RECONCILIATION = "RECONCILIATION"

GENDERS = ("M", "F", "U")
FRESHNESS_MONTHS = 2
SHARE_SUM_RANGE = (99.9, 100.1)

EXPECTED_PAYER_COLUMNS = {
    "payer_360": (
        *CELL_KEY,
        "patients",
        "medicare",
        "medicaid",
        "commercial",
        "under_17",
        "on_new",
        "new_1m",
        "new_3m",
        "hcps",
        "hcos",
        "lives",
        "share_pct",
        "payer_rank",
        "owner",
    ),
    "payer_provider_detail": (
        *ACCOUNT_CELL_KEY,
        "patients",
        "claims",
        "last_tx_date",
        "denials",
        "denial_rate",
    ),
}


def check_patient_master(patients: DataFrame, report_date: date) -> DataFrame:
    """Check the grain, completeness, date logic and freshness of the patient master, and snapshot its row counts."""
    is_fresh = F.max("latest_claim_date") >= add_months(
        lit(report_date), -FRESHNESS_MONTHS
    )
    single_pass_results = run_checks(
        patients,
        row_count_check(SNAPSHOT, "BASE_ROW_COUNT"),
        Check(STRUCTURE, "ROW_COUNT_NON_ZERO").table_unless(count("*") > 0),
        Check(TIMELINESS, "LATEST_CLAIM_FRESHNESS", WARN).table_unless(is_fresh),
        Check(COMPLETENESS, "MANDATORY_FIELDS_NOT_NULL").rows_where(
            expr("first_dx_date IS NULL OR latest_claim_date IS NULL")
        ),
        Check(COMPLETENESS, "PATIENT_GENDER_DOMAIN", WARN).rows_where(
            isnull("gender") | ~col("gender").isin(*GENDERS)
        ),
        Check(LOGIC, "DX_BEFORE_TX").rows_where(
            expr("first_tx_after_dx < first_dx_date")
        ),
        Check(LOGIC, "LATEST_TX_AFTER_CLAIM").rows_where(
            expr("latest_tx_date > latest_claim_date")
        ),
    )
    severity_count_check = row_count_check(
        SNAPSHOT, concat(lit("SEVERITY_DIST_"), "severity")
    )
    return union_all(
        [
            single_pass_results,
            check_unique(
                patients,
                ["patient_id"],
                Check(STRUCTURE, "PATIENT_ID_UNIQUENESS"),
                blame="keys",
            ),
            run_checks(
                patients.filter("severity IS NOT NULL"),
                severity_count_check,
                by=["severity"],
            ),
        ]
    )


def check_payer_tables(
    master: DataFrame, detail: DataFrame, cutoff: date | None
) -> DataFrame:
    """Check the grain and logic of the payer master and its drill-down, and reconcile totals across levels and tables."""
    level = col("level")
    finest_rows = master.filter(level == FINEST)
    expected_rollups = (
        explode_levels(finest_rows.drop("level"))
        .groupBy(*CELL_KEY)
        .agg(F.sum("patients").alias("beneath"))
    )
    rollups = (
        master.filter(level != FINEST)
        .join(expected_rollups, list(CELL_KEY), "left")
        .fillna(0, ["beneath"])
    )
    share_sums = finest_rows.groupBy("territory_id").agg(
        F.sum("share_pct").alias("shares")
    )
    national_totals = detail.groupBy("account_type").agg(
        sum_if("patients", level == NATIONAL).alias("patients")
    )
    national_totals = national_totals.withColumn(
        "expected", master.filter(level == NATIONAL).agg(total("patients")).scalar()
    )
    is_invalid_share_sum = isnull("shares") | ~col("shares").between(*SHARE_SUM_RANGE)
    return union_all(
        [
            check_unique(master, CELL_KEY, Check(STRUCTURE, "DUPLICATE_GRAIN")),
            run_checks(
                master,
                Check(LOGIC, "PATIENTS_LE_LIVES").rows_where(expr("patients > lives")),
                Check(LOGIC, "PARTS_LE_TOTAL").rows_where(
                    expr("medicare + medicaid + commercial > patients")
                ),
            ),
            run_checks(
                detail,
                Check(TIMELINESS, "DATE_WITHIN_CUTOFF").rows_where(
                    col("last_tx_date") > lit(cutoff).cast("date")
                ),
                Check(LOGIC, "RATE_BOUNDS").rows_where(
                    ~col("denial_rate").between(0, 100)
                ),
            ),
            run_checks(
                share_sums,
                Check(LOGIC, "MARKET_SHARE_SUM_100").rows_where(is_invalid_share_sum),
            ),
            run_checks(
                rollups,
                Check(RECONCILIATION, "ROLLUP_MATCH").rows_where(
                    expr("patients != beneath")
                ),
            ),
            run_checks(
                national_totals,
                Check(RECONCILIATION, "NATIONAL_PATIENT_MATCH").rows_where(
                    expr("patients != expected")
                ),
            ),
        ]
    )


def with_expected_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Add any missing expected columns to a payer table as nulls, so that the other checks can still run."""
    return df.withColumns(
        {
            column: lit(None)
            for column in EXPECTED_PAYER_COLUMNS[table_name]
            if column not in df.columns
        }
    )


def check_payer_schemas(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check each payer table for missing columns, extra columns and emptiness. Works with any input schema."""
    results = []
    for name, table in tables.items():
        missing_columns_check, extra_columns_check, not_empty_check = (
            Check(STRUCTURE, f"{name.upper()}_{suffix}")
            for suffix in ("MISSING_COLUMNS", "EXTRA_COLUMNS", "NOT_EMPTY")
        )
        results += [
            check_columns(
                table,
                EXPECTED_PAYER_COLUMNS[name],
                missing_columns_check,
                extra_columns_check,
            ),
            run_checks(table, not_empty_check.table_unless(count("*") > 0)),
        ]
    return union_all(results)


def check_detail_consistency(detail: DataFrame) -> DataFrame:
    """Check that the provider and organisation drill-downs have matching totals and last dates in every cell."""
    account_type_filters = [
        col("account_type") == account_type for account_type in ("HCP", "HCO")
    ]
    measures = {
        "PATIENTS": (sum_if, "patients"),
        "CLAIMS": (sum_if, "claims"),
        "DENIALS": (sum_if, "denials"),
        "LAST_DATE": (max_if, "last_tx_date"),
    }
    match_flags = detail.groupBy(*CELL_KEY).agg(
        *[
            equal_null(
                *[agg_func(column, condition) for condition in account_type_filters]
            ).alias(name)
            for name, (agg_func, column) in measures.items()
        ]
    )
    return run_checks(
        match_flags,
        *[
            Check(RECONCILIATION, f"HCP_HCO_{name}_MATCH").rows_where(~col(name))
            for name in measures
        ],
    )


def check_plan_scorecard(scorecard: DataFrame) -> DataFrame:
    """Check the grain, completeness and metric consistency of the plan scorecard."""
    single_pass_results = run_checks(
        scorecard,
        row_count_check(SNAPSHOT, "BASE_ROW_COUNT"),
        Check(COMPLETENESS, "MISSING_PAYER").rows_where(isnull("payer")),
        Check(COMPLETENESS, "MISSING_PAYER_RANK", WARN).rows_where(
            expr("lives > 0 AND payer_rank = 0")
        ),
        Check(LOGIC, "PATIENTS_LE_LIVES").rows_where(expr("patients > lives")),
        Check(LOGIC, "RESULTS_LE_FILLS").rows_where(
            expr("paid + rejected + reversed > fills")
        ),
        Check(LOGIC, "RATE_BOUNDS").rows_where(~col("rejection_rate").between(0, 1)),
    )
    return single_pass_results.unionByName(
        check_unique(scorecard, ["plan_id"], Check(STRUCTURE, "DUPLICATE_GRAIN"))
    )


def find_duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts with duplicate NPIs, treating placeholder values as null."""
    npi = blank_to_null(normalise_text("npi"), EXTENDED_NULL_PLACEHOLDERS).alias("npi")
    return find_duplicate_rows(
        accounts.select(npi, "account_id", "account_type", "account_name", "hco_npi"),
        ["npi"],
    )


def find_reference_conflicts(alignment: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find keys in the sales alignment and CRM accounts that map to more than one value."""

    def clean_text(column_name: str) -> Column:
        return blank_to_null(normalise_text(column_name))

    zip_code = normalise_zip5("zipcode")
    alignment_mappings = {
        "zip_state": (zip_code, clean_text("state")),
        "zip_territory": (zip_code, clean_text("territory_id")),
        "territory_region": (clean_text("territory_id"), clean_text("region_id")),
    }
    account_mappings = {
        "npi_account": (clean_text("npi"), col("account_id").cast("string")),
        "hco_npi_name": (clean_text("hco_npi"), clean_text("hco_name")),
        "org_parent": (
            when(col("account_type") != "HCP", clean_text("account_name")),
            clean_text("hco_name"),
        ),
    }
    return find_conflicting_values(alignment, alignment_mappings).unionByName(
        find_conflicting_values(accounts, account_mappings)
    )
