"""Read and write token ids as ORC files sorted by document id.

    folder/tokens/   one file per shard: doc_id, shard, offset (token offset within the shard), n_tokens, ids
    folder/index/    one row per shard: shard, first_doc_id, last_doc_id, n_documents, n_tokens, start

ORC stores the ids with integer run-length encoding v2 (RLEv2), which bit-packs them to the bit width of the
vocabulary. Stripes are read in parallel. File, stripe and row-group min/max statistics and Bloom filters on
`doc_id` let readers skip to individual documents. The index is written last, so it also acts as a success marker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, broadcast, col, xxhash64

from claimloom.functions.columns import alias_columns
from claimloom.llm.encoder import ENCODE_SLICE_BYTES, get_cached_encoder
from claimloom.llm.tasks import (
    Columns,
    cast_id_to_long,
    map_partitions,
    split_batches,
    sanitize_text,
)
from claimloom.operators.staging import shuffle_cleanup, get_task_count

TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
INDEX_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"

_MAX_BROADCAST_SHARDS = 4_000_000


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Tokenize each (doc_id, text) row, append `end_id`, and write the token ids to a new directory.

    `shards` defaults to the session's shuffle partition count. Null text is treated as empty and produces only
    `end_id`. Rows with duplicate ids are all written, ordered by text hash; null ids sort last. Other columns are
    ignored, and empty input produces a readable empty dataset. Very long texts are encoded in chunks, which yields
    the same ids and uses about six times the text size in memory.
    """
    spark = documents.sparkSession
    sort_order = asc_nulls_last("doc_id"), asc("tie")
    texts_df = documents.select(cast_id_to_long(), sanitize_text()).withColumn(
        "tie", xxhash64("text")
    )
    sorted_df = texts_df.repartitionByRange(
        shards or get_task_count(spark), *sort_order
    ).sortWithinPartitions(*sort_order)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in split_batches(batches, ENCODE_SLICE_BYTES):
            ids, offsets = get_cached_encoder(tokenizer_path).encode(
                batch["text"], end_id
            )
            id_lists = pa.ListArray.from_arrays(offsets, ids)
            yield batch["doc_id"], np.full(len(batch), shard), tokens_written + offsets[
                :-1
            ], np.diff(offsets), id_lists
            tokens_written += len(ids)

    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with shuffle_cleanup(spark):
        map_partitions(sorted_df, encode_partition, TOKENS_SCHEMA).write.options(
            **options
        ).orc(f"{output_dir}/tokens")
    _build_shard_index(
        _read_orc_table(spark, output_dir, "tokens", TOKENS_SCHEMA)
    ).write.orc(f"{output_dir}/index")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files as (doc_id, start, n_tokens, ids), where `start` is the document's global token offset.

    Filters on `doc_id` are pushed down to the ORC reader, and `ids` is pruned when unused.
    """
    shard_starts = _read_orc_table(spark, input_dir, "index", INDEX_SCHEMA).select(
        "shard", "start"
    )
    if shard_starts.count() <= _MAX_BROADCAST_SHARDS:
        shard_starts = broadcast(shard_starts)
    tokens_df = _read_orc_table(spark, input_dir, "tokens", TOKENS_SCHEMA).join(
        shard_starts, "shard"
    )
    return tokens_df.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def _build_shard_index(tokens_df: DataFrame) -> DataFrame:
    shard_stats = tokens_df.groupBy("shard").agg(
        *alias_columns(
            first_doc_id="min(doc_id)",
            last_doc_id="max(doc_id)",
            n_documents="count(*)",
            n_tokens="sum(n_tokens)",
        )
    )
    return shard_stats.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )


def _read_orc_table(
    spark: SparkSession, base_dir: str, table: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).orc(f"{base_dir}/{table}")
