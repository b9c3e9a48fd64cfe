"""Incremental loading of deliveries into a stored claims table.

The table is partitioned by `claim_month` and bucketed by patient. A load writes only new claims, and reads only
the existing claim keys in the partitions that the delivery touches.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, trunc

from claimloom.functions.codes import deduplicate_code_list
from claimloom.functions.dates import DateRange
from claimloom.operators.joins import anti_join
from claimloom.operators.staging import temporary_stage
from claimloom.plans.claims.feeds import CLAIM_KEY
from claimloom.sources.layouts import ClusteredLayout
from claimloom.sources.store import TableStore

MONTH_COLUMN = "claim_month"

# One task aggregates all months of a bucket. 32 MiB of Parquet holds about two million claims.
_FEED_BYTES_PER_BUCKET = 32 << 20
_FEWEST_BUCKETS, _MOST_BUCKETS = 2, 4096


def bucket_count(feed_bytes: int) -> int:
    """Return the fewest patient buckets that each fit in task memory, since every bucket adds a file per partition."""
    return min(
        max(-(-feed_bytes // _FEED_BYTES_PER_BUCKET), _FEWEST_BUCKETS), _MOST_BUCKETS
    )


def prepare_for_storage(claims: DataFrame) -> DataFrame:
    """Add the month partition column, sort and deduplicate diagnosis codes, and drop duplicate claims."""
    return _normalise_claims(claims).distinct()


def rebuild_table(
    store: TableStore, name: str, claims: DataFrame, buckets: int
) -> DataFrame:
    """Overwrite the table with the given dated claims, normalised and deduplicated as in `prepare_for_storage`."""
    return store.replace_distinct(
        name,
        _normalise_claims(claims),
        ClusteredLayout(MONTH_COLUMN, "patient_id", buckets),
    )


def add_delivery(
    store: TableStore, name: str, claims: DataFrame, buckets: int
) -> DataFrame:
    """Insert the dated claims that are not yet in the table, and return all stored claims in the delivery's months.

    The load is idempotent. `buckets` is used only if the table does not exist yet.
    """
    if not store.exists(name):
        return rebuild_table(store, name, claims, buckets)
    with temporary_stage(prepare_for_storage(claims)) as incoming:
        months, min_id, max_id = incoming.agg(
            collect_set(MONTH_COLUMN), F.min("claim_id"), F.max("claim_id")
        ).first()
        # A resent claim is an exact duplicate, so any existing copy is in the same month partition.
        existing = store.read(name).filter(
            col(MONTH_COLUMN).isin(months) & col("claim_id").between(min_id, max_id)
        )
        # The delivery is the smaller side. On the right of a semi join, it can filter the stored keys before any shuffle.
        duplicate_keys = existing.select(*CLAIM_KEY).join(
            incoming, list(CLAIM_KEY), "semi"
        )
        return store.revise(
            name, anti_join(incoming, duplicate_keys, CLAIM_KEY)
        ).filter(col(MONTH_COLUMN).isin(months))


def compact_partitions(store: TableStore, name: str, max_folders: int) -> DataFrame:
    """Rewrite into one folder each month that late-arriving claims have fragmented across more than `max_folders`."""
    folder_counts = Counter(
        folder.rpartition("=")[2] for folder in store.version(name).folders
    )
    fragmented_months = [
        month
        for month, num_folders in folder_counts.items()
        if num_folders > max_folders
    ]
    if not fragmented_months:
        return store.read(name)
    partitions = list(map(store.version(name).layout.folder_name, fragmented_months))
    return store.revise(
        name, store.read_partitions(name, partitions), dropped=partitions
    )


def filter_to_window(claims: DataFrame, window: DateRange) -> DataFrame:
    """Filter claims to `window`, with partition pruning if they come from a stored table."""
    if MONTH_COLUMN in claims.columns:
        claims = claims.filter(
            col(MONTH_COLUMN).between(
                trunc(lit(window.start), "month"), lit(window.end)
            )
        )
    return claims.filter(window.holds())


def find_unloaded_files(
    store: TableStore, name: str, files: DataFrame
) -> DataFrame | None:
    """Return the raw `files` missing from the table's manifest, or None if the table must be rebuilt.

    A rebuild is needed if a loaded file was modified or deleted, or if the manifest does not match the current table version.
    """
    version = store.version(name)
    manifest_table = _manifest_table_name(name)
    if version is None or not store.has_tag(manifest_table, version.name):
        return None
    loaded_files = store.read(manifest_table)
    return (
        files.subtract(loaded_files) if loaded_files.subtract(files).isEmpty() else None
    )


def write_manifest(store: TableStore, name: str, files: DataFrame) -> None:
    """Record `files` as the exact set of raw files loaded into the table's current version."""
    store.replace(_manifest_table_name(name), files.coalesce(1))
    store.tag(_manifest_table_name(name), store.version(name).name)


def _normalise_claims(claims: DataFrame) -> DataFrame:
    return claims.withColumns(
        {
            "dx_codes": deduplicate_code_list("dx_codes"),
            MONTH_COLUMN: trunc("claim_date", "month"),
        }
    )


def _manifest_table_name(name: str) -> str:
    return f"{name}_files"
