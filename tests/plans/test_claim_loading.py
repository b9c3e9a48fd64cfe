"""Tests for incremental loading of the claims table, by file and by delivery."""

from dataclasses import replace
from pathlib import Path

import pytest

from claimloom.functions.dates import DateRange
from claimloom.operators import staging
from claimloom.plans.claims import feeds, loading
from claimloom.plans.claims import jobs as claims
from claimloom.plans.run import Run
from claimloom.sources.store import TableStore
from claimloom.study import DEFAULT_STUDY
from tests.builders import (
    parse_date,
    make_pharmacy_event,
    to_sorted_rows,
    make_medical_event,
    write_rows,
)


def write_delivery(folder: Path, name: str, **rows_by_table: list[dict]) -> str:
    for table, rows in rows_by_table.items():
        write_rows(folder / f"{table}.parquet" / f"{name}.parquet", table, rows)
    return str(folder)


def months_by_load(store: TableStore, table: str) -> list[tuple[int, str]]:
    return [
        (int(folder[:6]), folder[-10:-3]) for folder in store.version(table).folders
    ]


def test_incremental_run_reads_only_new_files_deduplicates_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    initial_events = [
        make_medical_event(1, "2026-01-05"),
        make_medical_event(2, "2026-02-05"),
        make_medical_event(3, "2026-03-05"),
    ]
    folder = write_delivery(
        tmp_path,
        "week 1",
        medical_events=initial_events,
        pharmacy_events=[make_pharmacy_event(1, "2026-01-06")],
    )
    claims.unify_claims(spark, folder, folder)

    late_event = make_medical_event(4, "2026-01-31")
    same_id_fill = make_pharmacy_event(
        2, "2026-04-01", pharmacy_event_id=initial_events[1]["medical_event_id"]
    )
    write_delivery(
        tmp_path,
        "week 2",
        medical_events=[
            initial_events[1],
            late_event,
            late_event,
            make_medical_event(5, None),
        ],
        pharmacy_events=[same_id_fill],
    )
    files_read = []
    original_claim_events = feeds.claim_events
    with monkeypatch.context() as patch:
        patch.setattr(
            feeds,
            "claim_events",
            lambda *args: files_read.extend(original_claim_events(*args).inputFiles())
            or original_claim_events(*args),
        )
        keys_before_load = to_sorted_rows(
            Run(spark, folder).claims.distinct(), *feeds.CLAIM_KEY
        )
        updated_df = claims.unify_claims(spark, folder, folder)

    assert [Path(file).name for file in files_read] == ["week%202.parquet"] * 4
    assert keys_before_load == to_sorted_rows(updated_df, *feeds.CLAIM_KEY)
    assert (
        to_sorted_rows(updated_df) == to_sorted_rows(claims.unify_claims(spark, folder))
        and updated_df.count() == 6
    )
    assert months_by_load(TableStore(spark, folder), claims.CLAIMS) == [
        (1, "2026-01"),
        (1, "2026-02"),
        (1, "2026-03"),
        (2, "2026-01"),
        (2, "2026-04"),
    ]

    for file in tmp_path.glob("unify_claims/*/claim_month=2026-0[34]-01/*.parquet"):
        file.write_text("deliberately corrupted, so that opening this file fails")
    pruned_df = loading.filter_to_window(
        Run(spark, folder).claims,
        DateRange(parse_date("2026-01-06"), parse_date("2026-02-05")),
    )
    assert loading.MONTH_COLUMN in pruned_df.columns and to_sorted_rows(
        pruned_df, "patient_id"
    ) == [(1,), (2,), (4,)]


def test_changed_file_or_setting_triggers_rebuild_and_unchanged_rerun_is_noop(
    spark, tmp_path, store
):
    def load_patient_ids(**overrides) -> list[tuple]:
        return to_sorted_rows(
            claims.unify_claims(
                spark, folder, store.root, replace(DEFAULT_STUDY, **overrides)
            ),
            "patient_id",
        )

    medical = [make_medical_event(1, "2026-01-05")]
    pharmacy = [make_pharmacy_event(2, "2026-01-06")]
    folder = write_delivery(
        tmp_path, "all", medical_events=medical, pharmacy_events=pharmacy
    )
    assert load_patient_ids() == load_patient_ids() == [(1,), (2,)] and months_by_load(
        store, claims.CLAIMS
    ) == [(1, "2026-01")]
    write_delivery(
        tmp_path,
        "all",
        medical_events=[
            make_medical_event(3, "2026-01-05"),
            make_medical_event(4, "2026-01-05"),
        ],
    )
    assert load_patient_ids() == [(2,), (3,), (4,)]
    assert load_patient_ids(final_fills_only=True) == [(3,), (4,)]


def test_deliveries_are_logged_and_interrupted_load_resumes_without_loss_or_duplicates(
    spark, tables, store, monkeypatch
):
    def add_delivery_then_interrupt(*args):
        stored_df = add_delivery(*args)
        if stored_df.count() > 2:
            raise InterruptedError
        return stored_df

    ingestion_dates = [
        "2025-11-30",
        "2025-12-31",
        "2026-01-01",
        "2026-06-30",
        "2026-07-01",
    ]
    medical = [
        make_medical_event(
            patient_id, "2024-02-29", ingestion_date=parse_date(ingestion_date)
        )
        for patient_id, ingestion_date in enumerate(ingestion_dates)
    ]
    folder = tables(medical_events=[*medical, medical[4]])
    add_delivery = loading.add_delivery
    monkeypatch.setattr(claims, "MAX_LOADS_PER_MONTH", 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loading, "add_delivery", add_delivery_then_interrupt)
        claims.claims_incremental_load(spark, folder, store.root)
    for _ in range(2):
        loaded_df = claims.claims_incremental_load(spark, folder, store.root)
        assert to_sorted_rows(loaded_df, "patient_id", "run") == [
            (0, 1),
            (1, 1),
            (2, 2),
            (3, 2),
            (4, 3),
        ]
    runs = to_sorted_rows(store.read(claims.DELIVERIES), "run", "received", "added")
    assert runs == [(1, 2, 2), (2, 3, 2), (3, 3, 1), (4, 3, 0)]
    assert len(months_by_load(store, claims.LOADED_CLAIMS)) == 1


def test_bucket_size_stays_bounded_as_feeds_grow():
    assert all(
        size / loading.bucket_count(size) <= 32 << 20
        for size in (60_000_000, 600_000_000, 3_600_000_000)
    )


def test_growing_claims_table_is_rebucketed_with_more_tasks(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(staging, "TASK_ROWS", 2, raising=False)
    num_tasks = staging.get_task_count(spark)
    medical = [
        {
            "medical_event_id": i,
            "patient_id": i,
            "service_date": parse_date("2026-01-05"),
        }
        for i in range(8 * num_tasks)
    ]
    folder = write_delivery(
        tmp_path / "feeds", "first", medical_events=medical[:2], pharmacy_events=[]
    )
    claims.unify_claims(spark, folder, store.root)

    write_delivery(Path(folder), "second", medical_events=medical)
    monkeypatch.setattr(loading, "bucket_count", lambda _: 8 * num_tasks)
    stored_df = claims.unify_claims(spark, folder, store.root)
    assert sorted(row.claim_id for row in stored_df.collect()) == list(
        range(len(medical))
    )
    version = store.version(claims.CLAIMS)
    files = Path(store.root, claims.CLAIMS, version.name).glob("*/*.parquet")
    assert (
        version.layout.buckets == 8 * num_tasks
        and len({file.name.split("-")[1] for file in files}) > num_tasks
    )
