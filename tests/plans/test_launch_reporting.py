"""Tests for regional KPIs, channel attribution and the launch refresh, with one territory spanning three regions."""

import pytest

from claimloom.plans.commercial import jobs as commercial
from claimloom.plans.refresh.jobs import LAUNCH_TABLES, launch_refresh
from claimloom.plans.statements import load_statement
from tests import oracle
from tests.builders import (
    LEGACY_NDC,
    NEW_NDC,
    make_clinician,
    parse_date,
    make_cutoff_event,
    make_pharmacy_event,
    make_organization,
    to_sorted_rows,
    make_medical_event,
)


@pytest.fixture
def folder(tables) -> str:
    columns = "zipcode territory_id territory_name region_id region_name".split()
    alignment = [
        ("11111", "T1", "Shore", "R1", "East"),
        ("22222", "T1", "Coast", "R2", "West"),
        ("22222", "T1", "Shore", "R1", "Orient"),
        ("33333", "T1", "Shore", None, "Nowhere"),
        ("44444", "T2", None, "R1", "Orient"),
        ("55555", None, None, "R3", "Unassigned"),
    ]
    records = [
        ("DISPENSE", 70, NEW_NDC, "2026-08-02", "11111"),
        ("DISPENSE", 70, NEW_NDC, "2026-08-09", "22222"),
        ("DISPENSE", 70, NEW_NDC, "2026-08-30", "44444"),
        ("DISPENSE", 71, "99002-0001-01", "2026-08-17", "33333"),
        ("DISPENSE", 72, NEW_NDC, "2026-08-18", "55555"),
        ("DISPENSE", 72, LEGACY_NDC, "2026-08-10", None),
        ("DISPENSE", 73, "other.drug", "2026-08-10", None),
        ("DISPENSE", 74, " - ", "2026-08-10", None),
        ("HUB", 71, None, "2026-08-10", None),
    ]
    common_fields = {
        "fill_type": "Paid",
        "returned_flag": "N",
        "status_source": "Hub",
        "ingestion_date": parse_date("2026-09-01"),
    }
    return tables(
        zip_territory=[dict(zip(columns, row)) for row in alignment],
        channel_feed=[
            {
                "record_id": record_id,
                "feed": feed,
                "channel_patient_id": patient_id,
                "ndc": ndc,
                "quantity": 1,
            }
            | {
                "event_date": parse_date(event_date),
                "postal_code": postal_code,
                **common_fields,
            }
            for record_id, (
                feed,
                patient_id,
                ndc,
                event_date,
                postal_code,
            ) in enumerate(records)
        ],
        providers=[
            make_clinician("A", zip="22222"),
            make_clinician("B", hco_primary_npi="H"),
            make_organization("H", "Harbor", zip="44444"),
        ],
        patients=[
            {"patient_id": patient_id, "patient_yob": parse_date(f"{year}-01-01")}
            for patient_id, year in [(1, 2020), (2, 2009)]
        ],
        medical_events=[
            make_medical_event(1, "2024-01-01", "E761", npi="A"),
            make_medical_event(1, "2026-08-20", "E761", "J1743", npi="A"),
            make_cutoff_event(),
        ],
        pharmacy_events=[
            *(
                make_pharmacy_event(1, "2026-08-10", NEW_NDC, prescriber_npi=npi)
                for npi in ("A", "B", "unlisted")
            ),
            make_pharmacy_event(2, "2026-08-07", LEGACY_NDC, prescriber_npi="A"),
            make_pharmacy_event(3, "2026-08-13", LEGACY_NDC, "REJECTED"),
            make_pharmacy_event(3, "2026-08-10", "OTHERDRUG", "REJECTED"),
            make_pharmacy_event(0, "2026-09-10"),
        ],
    )


def test_facts_map_to_regions_by_zip_and_roll_up_without_double_counting(
    spark, folder, store
):
    commercial.regional_kpis(spark, folder, store.root)
    mtd_df = store.read("regional_kpis").filter("period = 'MTD'").drop("period")
    assert to_sorted_rows(
        mtd_df.filter("metric = 'dispense_patients'").drop("metric")
    ) == [
        ("NATIONAL", "ALL", "All Region", "ALL", "All Territory", 2),
        ("REGION", "R1", "East", "ALL", "All Territory", 1),
        ("REGION", "R2", "West", "ALL", "All Territory", 1),
        ("REGION", "Unknown", "Unknown", "ALL", "All Territory", 1),
        ("TERRITORY", "R1", "East", "T1", "Coast", 1),
        ("TERRITORY", "R1", "East", "T2", "Unknown", 1),
        ("TERRITORY", "R2", "West", "T1", "Coast", 1),
        ("TERRITORY", "Unknown", "Unknown", "T1", "Coast", 1),
    ]
    provider_attributed_df = mtd_df.filter("metric = 'claims_patients' AND value = 1")
    assert to_sorted_rows(provider_attributed_df, "region_id") == [
        ("ALL",),
        ("R2",),
        ("R2",),
    ]


def test_national_rows_are_reported_when_no_territories_exist(spark, tables):
    assert (
        to_sorted_rows(commercial.regional_kpis(spark, tables()), "level", "value")
        == [("NATIONAL", 0)] * 32
    )


def test_channel_patients_are_attributed_per_drug(spark, folder, store):
    assert to_sorted_rows(
        commercial.channel_attribution(spark, folder, store.root)
    ) == [
        (70, NEW_NDC, 1, 1, 6, "B", "H", "T2", False),
        (71, NEW_NDC, 1, 7, 6, "B", "H", "T2", True),
        (72, LEGACY_NDC, 2, 3, 17, "A", None, "T1", False),
        (72, NEW_NDC, None, None, None, None, None, None, False),
        (73, "OTHERDRUG", 3, 0, None, None, None, None, False),
    ]
    assert to_sorted_rows(store.read("hcp_channel_patients")) == [(NEW_NDC, "B", 1, 1)]
    assert to_sorted_rows(store.read("hco_channel_patients")) == [(NEW_NDC, "H", 1, 1)]


def test_rerun_of_interrupted_refresh_matches_reference_sql(
    spark, folder, store, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(commercial, "all_sightings", interrupt)
        launch_refresh(spark, folder, store.root)
    totals_df = launch_refresh(spark, folder, store.root)
    assert (
        "channel_records",
        parse_date("2026-09-16"),
        parse_date("2026-08-31"),
        6,
        6,
    ) in to_sorted_rows(totals_df)
    for name in LAUNCH_TABLES:
        oracle.assert_same_table(
            spark.table(name), oracle.run_duckdb_query(load_statement(name), folder)
        )
