"""Helpers for running NumPy code inside Spark tasks on size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.operators.staging import repartition_for_parallelism
from claimloom.sources.filesystem import create_scratch_file

SLICE_BYTES = 512 << 10
"""Small enough for a slice's intermediate arrays to fit in the CPU cache."""

BATCH_BYTES = 4 << 20
"""Spark's default limit is 64 MB. Each batch is copied several times off-heap, and executors retain that memory."""

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SUMMED_BYTES_PER_TASK = 16 << 20
_SPLIT_SEARCH_BYTES = 64 << 10

Columns = Sequence[pa.Array | np.ndarray | list]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so they do not need it installed.

    Also sets the session's Arrow batch size limit to `BATCH_BYTES`, unless one is already configured.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    spark.sparkContext.addPyFile(
        create_scratch_file(spark, zip_buffer.getvalue(), ".zip")
    )
    _shipped_contexts.add(spark.sparkContext)


def sanitize_text(column: str = "text") -> Column:
    """Normalize a text column for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def cast_id_to_long(column: str = "doc_id") -> Column:
    return col(column).cast("long").alias(column)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and the n + 1 offsets that delimit them."""
    _, offsets_buffer, data = texts.buffers()
    is_large_type = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large_type else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. This is the inverse of `to_utf8_buffer`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def slices_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about `size` bytes each, without splitting any text."""
    _, offsets = to_utf8_buffer(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(texts)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `size` bytes in its `text` column."""
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], size):
            yield batch[row_slice]


def iter_text_chunks(
    texts: pa.Array, size: int, find_splits: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.Array]:
    """Yield zero-copy chunks of about `size` bytes. Each chunk has one entry per text, which may be empty.

    `find_splits` returns the valid split positions in a byte range. If there are none, the chunk is extended.
    """
    data, offsets = to_utf8_buffer(texts)
    search_bytes = min(size, _SPLIT_SEARCH_BYTES)
    targets = range(size, len(data) - size // 2, size)
    splits = [
        target + split
        for target in targets
        for split in find_splits(data[target : target + search_bytes])[:1]
    ]
    for start, stop in pairwise([0, *splits, len(data)]):
        yield from_byte_buffer(
            data[start:stop], np.clip(offsets, start, stop) - start, pa.string()
        )


def text_udf(
    function: Callable[..., pa.Array], result_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `function` on slices of its arguments. The first must be non-null text."""
    ship_library(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        with _managed_memory_pool():
            row_slices = slices_by_bytes(columns[0], size)
            return pa.concat_arrays(
                [
                    function(*(column[row_slice] for column in columns))
                    for row_slice in row_slices
                ]
            )

    return arrow_udf(apply_in_slices, result_type)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns in `schema` order."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _managed_memory_pool():
            for columns in function(batches):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Run `applyInArrow` with a function that returns a sequence of columns. The caller must limit the group size."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(function(group)), schema=arrow_schema)

    return (
        repartition_for_parallelism(rows, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def sum_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays that `batch_fn` returns for all batches, using tree aggregation to keep the merge distributed."""

    def sum_per_partition(
        df: DataFrame, to_array: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            yield [[sum(map(to_array, batches), np.zeros(shape)).tobytes()]]

        return map_partitions(df, sum_partition, "total binary")

    def merge_partial_sums(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        return sum(
            (
                np.frombuffer(total).reshape(shape)
                for total in batch["total"].to_pylist()
            ),
            np.zeros(shape),
        )

    partial_sums = sum_per_partition(rows, batch_fn)
    num_partitions = rows.rdd.getNumPartitions()
    fan_in = max(_SUMMED_BYTES_PER_TASK // np.zeros(shape).nbytes, 2)
    while num_partitions > 1:
        num_partitions = -(-num_partitions // fan_in)
        partial_sums = sum_per_partition(
            partial_sums.repartition(num_partitions), merge_partial_sums
        )
    return merge_partial_sums(partial_sums.toArrow())


@contextmanager
def _managed_memory_pool() -> Iterator[None]:
    """Share the system allocator between Arrow and NumPy. Release unused memory on exit, since workers are reused."""
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        for pool in (original_pool, pa.system_memory_pool()):
            pool.release_unused()
