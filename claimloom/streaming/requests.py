"""Track the current state of each change request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.columns import alias_columns
from claimloom.plans.requests.loading import VERSION_KEY
from claimloom.sources.store import TableStore
from claimloom.streaming.keyed_table import KeyedTable


def get_request_state_table(store: TableStore) -> KeyedTable:
    schema = "request_id BIGINT, status STRING, updated_at TIMESTAMP, updated_by STRING, versions BIGINT"
    return KeyedTable(store, "request_state", schema, ["request_id"])


def track_requests(versions_df: DataFrame, state_table: KeyedTable) -> DataStreamWriter:
    """Return a stream writer that upserts the latest version and distinct version count of each updated request."""
    state_df = (
        versions_df.filter("modified_at IS NOT NULL")
        .select(*VERSION_KEY, "status", "modified_by")
        .dropDuplicates(list(VERSION_KEY))
        .groupBy("request_id")
        .agg(
            *alias_columns(
                latest=F.max(
                    struct("modified_at", "ingestion_date", "status", "modified_by")
                ),
                versions=count("*"),
            )
        )
        .select(
            "request_id",
            "latest.status",
            *alias_columns(
                updated_at="latest.modified_at", updated_by="latest.modified_by"
            ),
            "versions",
        )
    )
    return state_df.writeStream.outputMode("update").foreachBatch(state_table.upsert)
