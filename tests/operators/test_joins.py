from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from claimloom.operators import joins
from tests.builders import as_dict, to_sorted_rows
from tests.oracle import executed_plan


def test_null_join_keys_are_treated_as_unmatched(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id INT, key STRING")
    lookup_df = spark.createDataFrame([("a", 10), (None, 20)], "key STRING, value INT")
    assert as_dict(joins.join_dimension(df, lookup_df, "key"), "id", "value") == {
        1: 10,
        2: None,
        3: None,
    }
    assert to_sorted_rows(joins.semi_join(df, lookup_df, "key"), "id") == [(1,)]
    assert to_sorted_rows(joins.anti_join(df, lookup_df, "key"), "id") == [(2,), (3,)]
    flagged_df = joins.with_membership_flag(
        df, lookup_df.union(lookup_df), "key", "known"
    )
    assert as_dict(flagged_df, "id", "known") == {1: True, 2: False, 3: False}


def test_skew_join_applies_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    fact_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    dimension_df = (
        spark.range(1000)
        .groupBy(expr("id % 1000 AS key"))
        .agg(F.max("id").alias("value"))
    )
    result_df = (
        joins.join_dimension(fact_df, dimension_df, "key")
        .groupBy("key")
        .agg(count("*"), F.max("payload"), F.max("value"))
    )
    assert sum(row[1] for row in result_df.collect()) == 90_000
    assert "skew=true" in executed_plan(result_df)


def test_update_by_key_changes_only_matched_rows_and_can_set_null(spark):
    df = spark.createDataFrame(
        [(1, "old", 5), (2, "old", 6), (3, "old", 7)],
        "id INT, status STRING, other INT",
    )
    updates_df = spark.createDataFrame(
        [(1, "new"), (2, None), (9, "new")], "id INT, status STRING"
    )
    assert to_sorted_rows(joins.update_by_key(df, updates_df, "id")) == [
        (1, "new", 5),
        (2, None, 6),
        (3, "old", 7),
    ]


def test_null_safe_anti_join_matches_composite_keys_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, 2), (2, None)], "a INT, b INT")
    assert to_sorted_rows(
        joins.null_safe_anti_join(df, df.filter("a = 1"), ["a", "b"])
    ) == [(2, None)]
