"""Track patients whose diagnosis is confirmed by a second diagnosis within the confirmation window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, isnotnull, size
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.aggregates import collect_sorted_set
from claimloom.functions.codes import contains_any_code, normalise_codes
from claimloom.functions.columns import alias_columns
from claimloom.functions.dates import first_repeat_within
from claimloom.plans.cohorts.index_study import CONFIRMATION_DAYS
from claimloom.sources.store import TableStore
from claimloom.streaming.keyed_table import KeyedTable


def get_confirmed_patients_table(store: TableStore) -> KeyedTable:
    schema = "patient_id BIGINT, confirmed_on DATE, first_dx_date DATE, dx_dates BIGINT"
    return KeyedTable(store, "confirmed_patients", schema, ["patient_id"])


def track_confirmations(
    medical_df: DataFrame, diagnosis_code: str, confirmed_table: KeyedTable
) -> DataStreamWriter:
    """Return a stream writer that upserts the confirmed patients affected by each micro-batch.

    Per-patient state is the set of diagnosis dates, so it is bounded by the number of calendar days. A late
    claim can only narrow the gaps between dates, so a confirmation may move earlier but is never retracted.
    """
    confirmed_df = (
        medical_df.filter(
            isnotnull("service_date")
            & contains_any_code(normalise_codes("diagnosis_codes"), [diagnosis_code])
        )
        .groupBy("patient_id")
        .agg(collect_sorted_set("service_date").alias("days"))
        .select(
            alias_columns(
                patient_id="patient_id",
                confirmed_on=first_repeat_within("days", CONFIRMATION_DAYS),
                first_dx_date=get("days", 0),
                dx_dates=size("days").cast("bigint"),
            )
        )
        .filter("confirmed_on IS NOT NULL")
    )
    return confirmed_df.writeStream.outputMode("update").foreachBatch(
        confirmed_table.upsert
    )
