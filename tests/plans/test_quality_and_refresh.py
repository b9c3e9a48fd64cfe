"""Test the data quality checks on deliberately invalid tables, and the monthly refresh."""

import pytest
from pyspark.sql.functions import col, lit, when

from claimloom.plans.quality import jobs as quality
from claimloom.plans.quality import suites
from claimloom.plans.refresh import jobs as refresh
from claimloom.sources.store import TableStore
from tests.builders import as_dict, parse_date


@pytest.fixture(scope="module")
def refreshed(spark, input_dir, tmp_path_factory) -> TableStore:
    store = TableStore(spark, str(tmp_path_factory.mktemp("refreshed")))
    refresh.monthly_refresh(spark, input_dir, store.root)
    return store


def get_failure_counts(results_df) -> dict[str, int]:
    return as_dict(
        results_df.filter("status IN ('FAIL', 'WARN')"), "check_name", "failed"
    )


def test_patient_checks_detect_injected_errors_in_stored_table(spark, tables, store):
    early_date = parse_date("2024-01-01")
    late_date = parse_date("2026-07-15")
    rows = [
        (1, "M", early_date, early_date, late_date, late_date),
        (1, "M", late_date, early_date, early_date, late_date),
        (2, "X", None, None, late_date, None),
    ]
    schema = [
        "patient_id",
        "gender",
        "first_dx_date",
        "first_tx_after_dx",
        "latest_claim_date",
        "latest_tx_date",
    ]
    store.replace(
        "patient_360",
        spark.createDataFrame(rows, schema).withColumn("severity", lit("Severe")),
    )
    quality.patient_360_quality(spark, tables(), store.root)
    assert get_failure_counts(store.read("patient_360_quality")) == {
        "PATIENT_ID_UNIQUENESS": 1,
        "MANDATORY_FIELDS_NOT_NULL": 1,
        "PATIENT_GENDER_DOMAIN": 1,
        "DX_BEFORE_TX": 1,
        "LATEST_TX_AFTER_CLAIM": 1,
        "LATEST_CLAIM_FRESHNESS": 0,
    }


def test_payer_checks_detect_injected_errors(refreshed):
    master_df = refreshed.read("payer_360")
    detail_df = refreshed.read("payer_provider_detail")
    is_national = col("level") == "NATIONAL"
    zero_patients_df = master_df.filter(is_national).withColumn("patients", lit(0))
    invalid_master_df = master_df.withColumns(
        {"share_pct": col("share_pct") / 2, "lives": col("patients")}
    ).unionByName(zero_patients_df)
    invalid_detail_df = detail_df.withColumns(
        {
            "last_tx_date": when(is_national, parse_date("2026-09-01")),
            "denial_rate": when(is_national, 101.0),
        }
    )
    assert get_failure_counts(
        suites.check_payer_tables(
            invalid_master_df, invalid_detail_df, parse_date("2026-08-31")
        )
    ) == {
        "DUPLICATE_GRAIN": 2,
        "PARTS_LE_TOTAL": 1,
        "ROLLUP_MATCH": 1,
        "MARKET_SHARE_SUM_100": master_df.filter(
            "level = 'TERRITORY_ALL_PAYER'"
        ).count(),
        **dict.fromkeys(
            ["DATE_WITHIN_CUTOFF", "RATE_BOUNDS"], detail_df.filter(is_national).count()
        ),
    }
    partial_detail_df = detail_df.filter(~is_national | (col("account_type") == "HCP"))
    assert (
        get_failure_counts(
            suites.check_payer_tables(
                master_df, partial_detail_df, parse_date("2026-08-31")
            )
        )["NATIONAL_PATIENT_MATCH"]
        == 1
    )
    assert set(
        get_failure_counts(suites.check_detail_consistency(partial_detail_df)).values()
    ) == {1}


def test_plan_checks_detect_injected_errors_in_stored_table(spark, tables, store):
    valid_row = {
        "payer": "A",
        "lives": 5,
        "patients": 5,
        "fills": 3,
        "paid": 1,
        "rejected": 1,
        "reversed": 1,
    }
    valid_row |= {"rejection_rate": 1.0, "payer_rank": 1}
    overrides = [
        {},
        {"payer": None},
        {"payer_rank": 0},
        {"patients": 6},
        {"paid": 2},
        {"rejection_rate": 1.1},
    ]
    rows = [
        valid_row | {"plan_id": i % 7} | override
        for i, override in enumerate([*overrides, {}, {}])
    ]
    store.replace("plan_scorecard", spark.createDataFrame(rows))
    checks = [
        "MISSING_PAYER",
        "MISSING_PAYER_RANK",
        "PATIENTS_LE_LIVES",
        "RESULTS_LE_FILLS",
        "RATE_BOUNDS",
    ]
    failure_counts = get_failure_counts(
        quality.plan_scorecard_quality(spark, tables(), store.root)
    )
    assert failure_counts == dict.fromkeys(checks, 1) | {"DUPLICATE_GRAIN": 2}


def test_schema_checks_detect_missing_columns_extra_columns_and_empty_tables(refreshed):
    invalid_df = (
        refreshed.read("payer_360")
        .drop("owner", "lives")
        .withColumn("note", lit(""))
        .limit(0)
    )
    assert get_failure_counts(
        suites.check_payer_schemas({"payer_360": invalid_df})
    ) == {
        "PAYER_360_MISSING_COLUMNS": 2,
        "PAYER_360_EXTRA_COLUMNS": 1,
        "PAYER_360_NOT_EMPTY": 0,
    }
