"""Aggregate weekly shipped units per account, handling late and corrected invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.columns import alias_columns, fill_null
from claimloom.functions.dates import week_start
from claimloom.operators.staging import temporary_stage
from claimloom.plans.commercial.channel import get_latest_versions, filter_shipments
from claimloom.plans.commercial.kpis import WEEK_START_DAY
from claimloom.sources.store import TableStore
from claimloom.streaming.keyed_table import KeyedTable

WEEK_KEY = ["week_start", "account_id"]
_INVOICE_FIELDS = ("account_id", "event_date", "quantity", "ingestion_date")
_INVOICE_SCHEMA = (
    "account_id BIGINT, event_date DATE, quantity BIGINT, ingestion_date DATE"
)


class WeeklyVolume:
    """Maintains two keyed tables: the current version of each invoice, and the weekly totals.

    A correction must retract the previous version from its total, which a streaming aggregation cannot do.
    Each batch therefore applies its invoices as signed deltas and upserts only the affected weeks.
    """

    def __init__(self, store: TableStore):
        self._invoices = KeyedTable(
            store,
            "current_invoices",
            f"record_id BIGINT, {_INVOICE_SCHEMA}, replaced STRUCT<{_INVOICE_SCHEMA}>",
            ["record_id"],
        )
        self.weeks = KeyedTable(
            store,
            "weekly_volume",
            "account_id BIGINT, week_start DATE, invoices BIGINT, units BIGINT",
            WEEK_KEY,
        )

    def track(self, feed_df: DataFrame, ndc: str) -> DataStreamWriter:
        return (
            filter_shipments(feed_df, ndc)
            .select("record_id", *_INVOICE_FIELDS)
            .writeStream.foreachBatch(self.post)
        )

    def post(self, invoices_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of invoice versions. Only state from earlier batches is read, so replays are idempotent."""
        with temporary_stage(get_latest_versions(invoices_df)) as incoming_df:
            existing_df = self._invoices.before(batch_id, incoming_df).select(
                "record_id", struct(*_INVOICE_FIELDS).alias("replaced")
            )
            updates_df = incoming_df.join(existing_df, "record_id", "left").filter(
                "replaced IS NULL OR ingestion_date > replaced.ingestion_date"
            )
            upserted_df = self._invoices.upsert(updates_df, batch_id)
        deltas_df = upserted_df.select(
            inline(
                array(
                    _signed_volume_delta("", 1), _signed_volume_delta("replaced.", -1)
                )
            )
        ).dropna(subset=WEEK_KEY)
        totals_df = (
            deltas_df.unionByName(self.weeks.before(batch_id, deltas_df))
            .groupBy(*WEEK_KEY)
            .agg(*alias_columns(invoices=F.sum("invoices"), units=F.sum("units")))
        )
        self.weeks.upsert(totals_df, batch_id)

    def read(self) -> DataFrame:
        """Return the weekly totals that still have at least one invoice."""
        return (
            self.weeks.read()
            .filter("invoices > 0")
            .select("account_id", "week_start", "invoices", "units")
        )


def _signed_volume_delta(prefix: str, sign: int) -> Column:
    return struct(
        alias_columns(
            account_id=f"{prefix}account_id",
            week_start=week_start(f"{prefix}event_date", WEEK_START_DAY),
            invoices=lit(sign),
            units=sign * fill_null(f"{prefix}quantity", 0),
        )
    )
