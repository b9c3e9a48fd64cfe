"""Compare the streaming jobs with pure-Python reference implementations under late data, crashes and restarts."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from claimloom.streaming import jobs
from claimloom.streaming.keyed_table import KeyedTable
from tests import oracle
from tests.builders import NEW_NDC, as_dict, parse_date, to_sorted_rows, write_rows
from tests.messy import generate_messy_tables


def group_rows(rows: list[dict], key_fn) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def reference_request_states(versions: list[dict]) -> list[tuple]:
    states = []
    for request_id, rows in group_rows(
        [row for row in versions if row["modified_at"]], lambda row: row["request_id"]
    ).items():
        distinct_versions = {
            (row["modified_at"], row["ingestion_date"]): row for row in rows
        }
        latest = distinct_versions[max(distinct_versions)]
        states.append(
            (
                request_id,
                latest["status"],
                latest["modified_at"],
                latest["modified_by"],
                len(distinct_versions),
            )
        )
    return states


def reference_weekly_volume(feed: list[dict]) -> list[tuple]:
    shipments = [
        row
        for row in feed
        if row["feed"] == "SHIPMENT" and (row["ndc"] or "").replace("-", "") == NEW_NDC
    ]
    latest_by_id = {
        row["record_id"]: row
        for row in sorted(shipments, key=lambda row: row["ingestion_date"])
    }
    valid_rows = [
        row for row in latest_by_id.values() if row["account_id"] and row["event_date"]
    ]
    rows_by_account_week = group_rows(
        valid_rows,
        lambda row: (
            row["account_id"],
            row["event_date"] - timedelta((row["event_date"].weekday() - 4) % 7),
        ),
    )
    return [
        (*key, len(rows), sum(row["quantity"] or 0 for row in rows))
        for key, rows in rows_by_account_week.items()
    ]


def reference_confirmed_patients(events: list[dict]) -> list[tuple]:
    strip_separators = str.maketrans("", "", " .-")
    diagnosis_events = [
        row
        for row in events
        if "E761"
        in (row["diagnosis_codes"] or "").translate(strip_separators).upper().split("|")
    ]
    confirmed = []
    for patient_id, rows in group_rows(
        diagnosis_events, lambda row: row["patient_id"]
    ).items():
        service_dates = sorted({row["service_date"] for row in rows} - {None})
        if confirmation_dates := [
            later
            for earlier, later in pairwise(service_dates)
            if (later - earlier).days <= 90
        ]:
            confirmed.append(
                (
                    patient_id,
                    confirmation_dates[0],
                    service_dates[0],
                    len(service_dates),
                )
            )
    return confirmed


@pytest.mark.parametrize(
    ("job", "table", "model"),
    [
        (jobs.stream_request_control, "change_requests", reference_request_states),
        (jobs.stream_weekly_volume, "channel_feed", reference_weekly_volume),
        (
            jobs.stream_diagnosis_confirmation,
            "medical_events",
            reference_confirmed_patients,
        ),
    ],
)
def test_batch_replayed_after_crash_is_applied_exactly_once(
    spark, store, tmp_path, monkeypatch, job, table, model
):
    rows = generate_messy_tables(seed=4)[table]
    landing_dir = tmp_path / "landing"
    Random(4).shuffle(rows)
    original_upsert = KeyedTable.upsert

    def upsert_then_crash(self, changes, batch_id):
        result = original_upsert(self, changes, batch_id)
        if self.name != "current_invoices":
            raise InterruptedError
        return result

    def run_job() -> list[tuple]:
        return [
            tuple(row.values())
            for row in job(spark, str(landing_dir), store.root, files_per_batch=1)
            .toArrow()
            .to_pylist()
        ]

    write_rows(landing_dir / "0.parquet", table, rows[0::3])
    oracle.assert_same_rows(run_job(), model(rows[0::3]))

    write_rows(landing_dir / "1.parquet", table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        run_job()

    write_rows(landing_dir / "2.parquet", table, rows[2::3] + rows[:50])
    oracle.assert_same_rows(run_job(), model(rows))


def test_correction_moves_invoice_to_new_week_and_drops_empty_week(
    spark, store, tmp_path
):
    invoice = {"record_id": 1, "feed": "SHIPMENT", "ndc": NEW_NDC, "account_id": 7}
    for ingestion_date, event_date, quantity in [
        ("2026-05-08", "2026-05-07", 4),
        ("2026-05-15", "2026-05-08", 6),
    ]:
        version = invoice | {
            "ingestion_date": parse_date(ingestion_date),
            "event_date": parse_date(event_date),
            "quantity": quantity,
        }
        write_rows(
            tmp_path / "landing" / f"{ingestion_date}.parquet",
            "channel_feed",
            [version],
        )
        weekly_volume_df = jobs.stream_weekly_volume(
            spark, str(tmp_path / "landing"), store.root
        )
    assert to_sorted_rows(weekly_volume_df) == [(7, parse_date("2026-05-08"), 1, 6)]


def test_compaction_preserves_current_rows_and_prior_state_for_replay(spark, store):
    table = KeyedTable(store, "counts", "id BIGINT, value INT", ["id"], compact_every=2)
    assert (
        table.read().dtypes == [("id", "bigint"), ("value", "int")]
        and table.read().isEmpty()
    )
    for batch_id in (0, 1, 2, 2):
        table.upsert(
            spark.range(batch_id, 4).selectExpr("id", f"{batch_id} AS value"), batch_id
        )
    assert len(store.paths("counts")) == 2
    assert as_dict(table.read(), "id", "value") == {0: 0, 1: 1, 2: 2, 3: 2}
    assert as_dict(table.before(2, spark.range(3)), "id", "value") == {0: 0, 1: 1, 2: 1}


def test_request_stream_uses_rocksdb_state_store(spark, store, tmp_path):
    write_rows(
        tmp_path / "landing" / "1.parquet",
        "change_requests",
        generate_messy_tables(seed=2)["change_requests"],
    )
    jobs.stream_request_control(spark, str(tmp_path / "landing"), store.root)
    suffixes = {file.suffix for file in tmp_path.glob("output/_progress/*/state/**/*")}
    assert ".sst" in suffixes and ".delta" not in suffixes
