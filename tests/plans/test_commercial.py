"""Tests for the launch tables, covering hand-computed cases and rerun behavior."""

from dataclasses import replace

from claimloom.plans.commercial import jobs as commercial
from claimloom.study import DEFAULT_STUDY
from tests.builders import (
    NEW_NDC,
    as_dict,
    parse_date,
    make_cutoff_event,
    to_sorted_rows,
)

ALIGNMENT = [
    {"zipcode": "11111", "territory_id": "T1"},
    {"zipcode": "22222", "territory_id": "T2"},
]


def record(
    record_id: int,
    feed: str,
    event_date: str,
    ingestion_date: str = "2026-09-01",
    **overrides,
) -> dict:
    return {
        "record_id": record_id,
        "feed": feed,
        "event_date": parse_date(event_date),
        "ingestion_date": parse_date(ingestion_date),
        "ndc": NEW_NDC,
        **overrides,
    }


def make_hub_record(record_id: int, event_date: str, zip_code: str) -> dict:
    return record(
        record_id,
        "HUB",
        event_date,
        channel_patient_id=1,
        status_source="Hub",
        postal_code=zip_code,
    )


def test_delivery_upsert_is_idempotent_and_order_independent(spark, tables, store):
    older_dir = tables(
        channel_feed=[
            record(record_id, "SHIPMENT", "2026-05-01", "2026-05-02", quantity=1)
            for record_id in (1, 2)
        ]
    )
    newer_dir = tables(
        channel_feed=[record(2, "SHIPMENT", "2026-05-01", "2026-05-09", quantity=5)]
    )
    for delivery_dir in (older_dir, newer_dir, newer_dir, older_dir):
        current_df = commercial.channel_records(spark, delivery_dir, store.root)
    assert as_dict(current_df, "record_id", "quantity") == {1: 1, 2: 5}


def test_launch_kpis_count_distinct_patients_up_to_cutoff(spark, tables):
    hub_records = [
        make_hub_record(day, f"2026-08-0{day}", "11111") for day in (1, 2, 3)
    ] + [make_hub_record(4, "2026-09-01", "22222")]
    kpis_df = commercial.launch_kpis(
        spark,
        tables(
            channel_feed=hub_records,
            zip_territory=ALIGNMENT,
            medical_events=[make_cutoff_event()],
        ),
    )
    assert kpis_df.count() == 2 * 8 * 4
    assert to_sorted_rows(kpis_df.filter("value != 0")) == [
        ("T1", "hub_patients", period, 1) for period in ("LTD", "MTD", "QTD", "YTD")
    ]


def test_overview_deduplicates_patients_nationally_and_keeps_one_snapshot_per_date(
    spark, tables, store
):
    folder = tables(
        channel_feed=[
            make_hub_record(1, "2026-08-01", "11111"),
            make_hub_record(2, "2026-08-02", "22222"),
        ],
        zip_territory=ALIGNMENT,
    )
    for report_date in ("2026-09-09", "2026-09-16", "2026-09-16"):
        overview_df = commercial.territory_overview(
            spark,
            folder,
            store.root,
            replace(DEFAULT_STUDY, report_date=parse_date(report_date)),
        )
    assert as_dict(
        overview_df, "territory_id", "hub_patients", "sp_share"
    ) == dict.fromkeys(["T1", "T2", "ALL"], (1, None))
    assert (
        to_sorted_rows(
            store.read("territory_kpi_history").filter("metric = 'sp_share'"), "value"
        )
        == [(0.0,)] * 6
    )


def test_order_windows_are_relative_to_report_date(spark, tables):
    order_dates = ["2026-02-28", "2026-05-02", "2026-05-03", "2026-05-09", "2026-05-10"]
    orders = [
        record(n, "SHIPMENT", order_date, account_id=1, quantity=10**n, is_current=True)
        for n, order_date in enumerate(order_dates)
    ]
    study = replace(DEFAULT_STUDY, report_date=parse_date("2026-05-13"))
    volumes_df = commercial.account_volume_windows(
        spark, tables(channel_feed=orders), study=study
    )
    assert to_sorted_rows(volumes_df, "ytd", "ltd", "wtd", "last_week", "last_30") == [
        (11111, 11110, 10000, 1100, 1110)
    ]


def test_converts_cumulative_counters_to_daily_deltas_and_keeps_readings(
    spark, tables, store
):
    snapshots = [
        {
            "source_page": "/",
            "event_name": "download",
            "cumulative_value": value,
            "load_date": parse_date(f"2026-05-0{day}"),
        }
        for day, value in enumerate(["10", " 15", "(not set)", "12.0"], start=1)
    ]
    metrics_df = commercial.web_daily_metrics(
        spark, tables(web_snapshots=snapshots * 2), store.root
    )
    assert [row.value for row in metrics_df.orderBy("load_date").collect()] == [
        10,
        5,
        -3,
    ]
    assert store.read("web_dashboard").filter("is_reading").count() == 3
