"""A streaming sink table that supports upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit

from claimloom.operators.joins import semi_join
from claimloom.operators.ranking import first_per_key
from claimloom.sources.store import TableStore

COMPACTION_INTERVAL = 50


class KeyedTable:
    """A merge-on-read table: each batch appends only its changed rows, and reads return the latest row per key.

    A batch that Spark replays after a restart supersedes its earlier attempt, which makes updates
    exactly-once. Every `compact_every` batches, the current rows are compacted into a single version.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.store = store
        self.name = name
        self._schema = schema
        self._keys = list(keys)
        self._compact_every = compact_every

    def upsert(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert this batch's rows, which must be unique by key, and return them as stored."""
        if batch_id and batch_id % self._compact_every == 0:
            self.store.replace(
                self.name,
                self._latest(self._history().filter(col("_batch") < batch_id)),
            )
        batch_df = updates_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        return self.store.append(self.name, batch_df, batch=str(batch_id)).drop(
            "_batch"
        )

    def read(self) -> DataFrame:
        return self._latest(self._history()).drop("_batch")

    def before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the rows for the given keys as they were before `batch_id`, ignoring any attempts of that batch.

        If the first key column increases over time, filtering on its minimum requested value skips older files.
        """
        min_key_filter = (
            col(self._keys[0]) >= keys_df.agg(F.min(self._keys[0])).scalar()
        )
        prior_df = self._history().filter((col("_batch") < batch_id) & min_key_filter)
        return self._latest(
            semi_join(prior_df, keys_df.select(*self._keys).distinct(), self._keys)
        ).drop("_batch")

    def _history(self) -> DataFrame:
        history_df = self.store.read_if_exists(self.name)
        if history_df is None:
            return self.store.spark.range(0).select(
                inline(lit(None).cast(f"ARRAY<STRUCT<{self._schema}, _batch BIGINT>>"))
            )
        return history_df

    def _latest(self, history_df: DataFrame) -> DataFrame:
        return first_per_key(history_df, self._keys, [desc("_batch")])
