import pytest
from pyspark.sql.functions import desc, expr

from claimloom.operators import ranking
from tests.builders import as_dict, to_sorted_rows
from tests.oracle import executed_plan


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 50) AS key", "id * 7 % 11 AS score"
    )


@pytest.mark.parametrize("max_task_rows", [10, 10_000])
def test_ranks_match_with_and_without_range_partitioning(skewed, max_task_rows):
    expected, key_counts = {}, {}
    for row_id, key, _ in sorted(
        skewed.collect(), key=lambda row: (-row.score, row.id)
    ):
        expected[row_id] = key_counts[key] = key_counts.get(key, 0) + 1
    ranked_df = ranking.with_rank(skewed, "key", [desc("score"), "id"], max_task_rows)
    assert ranked_df.dtypes == [*skewed.dtypes, ("rank", "int")]
    assert as_dict(ranked_df, "id", "rank") == expected


def test_top_per_key_applies_limit_before_shuffle(skewed):
    plan = executed_plan(ranking.top_per_key(skewed, "key", ["score", "id"], 3))
    assert "row_number(), 3, Partial" in plan


def test_row_numbers_are_contiguous_across_buckets(skewed):
    numbered_df = ranking.with_row_number(skewed, expr("id DIV 128"), ["id"], "number")
    assert numbered_df.filter("number = id + 1").count() == 3000


def test_tie_handling_for_mode_and_first_rank(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "b"), (1, "a"), (1, "a"), *[(1, None)] * 3],
        "key INT, value STRING",
    )
    assert to_sorted_rows(ranking.mode_per_key(df, "key", "value")) == [(1, "a")]
    assert to_sorted_rows(ranking.first_with_ties(df, "key", [desc("value")])) == [
        (1, "b"),
        (1, "b"),
    ]
