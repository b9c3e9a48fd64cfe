"""Split long conversations into bounded segments without collecting a whole conversation in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    lag,
    lead,
    lit,
    md5,
    monotonically_increasing_id,
    spark_partition_id,
    unhex,
    when,
    xxhash64,
)

from claimloom.functions.columns import alias_columns
from claimloom.operators.joins import join_dimension
from claimloom.operators.staging import stage, temporary_stage, get_task_count


def split_into_segments(turns: DataFrame, segment_size: int) -> DataFrame:
    """Group (conv_id, turn) rows into segments of up to `segment_size` turns, ordered by `turn`.

    `turn` is a struct with a `fingerprint` field. The output columns are:

    conv_id, turns  the conversation id and the turns in this segment
    segment         a unique segment id that increases with `conv_id`
    start           the number of preceding turns
    ending          the `conv_id` for the last segment of a conversation; otherwise null
    stem            a hash of the prefix (all preceding turns); null for the first segment
    joint           the smallest `conv_id` among the conversations that share this prefix
    """
    with temporary_stage(
        turns.withColumn("row", monotonically_increasing_id())
    ) as indexed_df, temporary_stage(_add_sort_positions(indexed_df)) as sorted_df:
        # XOR of (turn number, fingerprint) hashes is order-independent, so tasks can compute partial prefix hashes.
        hash_aggs = {
            half: bit_xor(xxhash64(lit(half), "number", "turn.fingerprint"))
            for half in ("high", "low")
        }
        grouped = _add_turn_numbers(sorted_df).groupBy(
            "conv_id", *alias_columns(start=f"number - number % {segment_size}")
        )
        segments = grouped.agg(
            *alias_columns(
                segment="min(place)",
                turns="sort_array(collect_list(turn))",
                **hash_aggs,
            )
        )

        conv_window = Window.partitionBy("conv_id").orderBy("start")
        prefix_hash = unhex(
            md5(
                concat_ws(":", *(bit_xor(half).over(conv_window) for half in hash_aggs))
            )
        )
        ending = when(lead("start").over(conv_window).isNull(), col("conv_id"))
        hashed_df = segments.withColumns(
            {"so_far": prefix_hash, "ending": ending}
        ).drop(*hash_aggs)
        with temporary_stage(
            hashed_df.withColumn("stem", lag("so_far").over(conv_window))
        ) as hashed_df:
            min_id_by_prefix = hashed_df.groupBy(alias_columns(stem="so_far")).agg(
                F.min("conv_id").alias("joint")
            )
            return stage(
                join_dimension(hashed_df.drop("so_far"), min_id_by_prefix, "stem")
            )


def _add_sort_positions(df: DataFrame) -> DataFrame:
    """Sort the rows and add `part`, the partition id, and `place`, an increasing id that is consecutive per partition.

    Using `row` as the last sort key lets many identical turns be split across partitions, which avoids skew.
    """
    sort_keys = "conv_id", "turn", "row"
    sorted_df = df.repartitionByRange(
        get_task_count(df.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_df.select(
        "conv_id",
        "turn",
        *alias_columns(part=spark_partition_id(), place=monotonically_increasing_id()),
    )


def _add_turn_numbers(sorted_df: DataFrame) -> DataFrame:
    """Add each turn's 0-based `number` in its conversation. The running sum only processes one row per partition."""
    partition_stats = sorted_df.groupBy("conv_id", "part").agg(
        *alias_columns(last="max(place)", turns="count(*)")
    )
    cumulative_turns = F.sum("turns").over(
        Window.partitionBy("conv_id").orderBy("part")
    )
    offsets_df = partition_stats.select(
        "conv_id", "part", (cumulative_turns - 1 - col("last")).alias("shift")
    )
    return join_dimension(sorted_df, offsets_df, ["conv_id", "part"]).withColumn(
        "number", col("place") + col("shift")
    )
