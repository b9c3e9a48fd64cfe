"""Builders for small test input tables. All patients, providers and names in the tests are synthetic."""

import itertools
from datetime import UTC, date, datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.sources.schemas import RAW_SCHEMAS

LEGACY_NDC, NEW_NDC = "99001070001", "99002000101"
STUDY_ENTRIES = [
    ("study", "E761", "DX", "specific"),
    ("study", "E763", "DX", "unspecific"),
    ("study", LEGACY_NDC, "NDC", "legacy"),
    ("study", "J1743", "PROC", "legacy"),
    ("study", "96365", "PROC", "support"),
    ("study", NEW_NDC, "NDC", "new"),
    ("study", "J3490", "PROC", "proxy"),
]

_event_ids = itertools.count(1)


def parse_date(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def code_lists(*entries: tuple) -> list[dict]:
    """Return rows for the study codes, followed by the given (list, code, code type, label[, category]) entries."""
    columns = ("list_name", "code", "code_type", "label", "category")
    return [
        {"entry_id": entry_id, "category": "-", **dict(zip(columns, entry))}
        for entry_id, entry in enumerate([*STUDY_ENTRIES, *entries], start=1)
    ]


def make_medical_event(
    patient_id: int,
    service_date: str | None,
    dx: str | None = None,
    proc: str | None = None,
    npi: str | None = None,
    **overrides,
):
    return {
        "medical_event_id": next(_event_ids),
        "patient_id": patient_id,
        "service_date": parse_date(service_date),
        "diagnosis_codes": dx,
        "procedure_code": proc,
        "rendering_npi": npi,
        "ingestion_date": parse_date("2026-09-15"),
        **overrides,
    }


def make_pharmacy_event(
    patient_id: int,
    fill_date: str | None,
    ndc: str | None = None,
    result: str | None = "PAID",
    **overrides,
) -> dict:
    return {
        "pharmacy_event_id": next(_event_ids),
        "patient_id": patient_id,
        "fill_date": parse_date(fill_date),
        "ndc11": ndc,
        "transaction_result": result,
        "ingestion_date": parse_date("2026-09-15"),
        **overrides,
    }


def make_cutoff_event() -> dict:
    """Return an unrelated medical event that sets the data cutoff to 2026-08-31."""
    return make_medical_event(0, "2026-09-10")


def make_clinician(npi: str, specialty: str | None = "Pediatrics", **overrides) -> dict:
    return {
        "npi": npi,
        "provider_type": "INDIVIDUAL",
        "primary_specialty": specialty,
        **overrides,
    }


def make_organization(
    npi: str, name: str | None, address: str | None = None, **overrides
) -> dict:
    return {
        "npi": npi,
        "provider_type": "ORGANIZATION",
        "organization_name": name,
        "address": address,
        **overrides,
    }


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[table]))


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    schema = _arrow_schema(table)
    assert {name for row in rows for name in row} <= set(schema.names)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(directory: Path, **rows: list[dict]) -> str:
    rows.setdefault("code_lists", code_lists())
    for table in RAW_SCHEMAS:
        write_rows(directory / f"{table}.parquet", table, rows.get(table, []))
    return str(directory)


def to_sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in table.select(*(columns or ["*"])).collect()), key=repr
    )


def as_dict(table: DataFrame, key: str, *value_columns: str) -> dict:
    """Map each unique key to its value, or to a tuple if several value columns are given."""
    rows = to_sorted_rows(table, key, *value_columns)
    values_by_key = {
        row[0]: row[1] if len(value_columns) == 1 else row[1:] for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key
