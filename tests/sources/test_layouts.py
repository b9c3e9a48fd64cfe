"""Test partition pruning, bucketing and incremental updates for partitioned tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from claimloom.sources import layouts
from claimloom.sources.layouts import ClusteredLayout
from claimloom.sources.store import TableStore
from tests.builders import to_sorted_rows
from tests.oracle import executed_plan


def count_rewritten_folders(store: TableStore, table_name: str) -> int:
    """Count the folders written by the current table version, excluding those reused from earlier versions."""
    version = store.version(table_name)
    return sum(folder.startswith(version.name) for folder in version.folders)


def test_clustered_table_prunes_partitions_and_aggregates_by_bucket_key_without_shuffle(
    spark, store
):
    visits_df = spark.range(120).selectExpr(
        "make_date(2026, 1 + id % 3, 1) AS month", "id % 10 AS patient", "id"
    )
    store.replace(
        "visits", visits_df.filter("id < 60"), ClusteredLayout("month", "patient", 4)
    )
    store.revise("visits", visits_df.filter("id >= 60"))
    stored_df = TableStore(spark, store.root).read("visits")
    visit_counts_df = stored_df.groupBy("patient").count()
    assert to_sorted_rows(stored_df) == to_sorted_rows(visits_df) and dict(
        visit_counts_df.collect()
    ) == dict.fromkeys(range(10), 12)
    assert "Exchange" not in executed_plan(
        visit_counts_df
    ) and "Bucketed: true" in executed_plan(visit_counts_df)

    for file in Path(store.root).glob("visits/*/month=2026-0[13]-01/*.parquet"):
        file.write_text("deliberately corrupted, so that opening this file fails")
    assert len(stored_df.filter(col("month") == date(2026, 2, 1)).collect()) == 40


def test_clustered_table_handles_special_partition_values_and_empty_input(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "it's here"))
    layout = ClusteredLayout("kind", "id", 2)
    df = spark.createDataFrame(
        [(1, None), (None, "a=b/c"), (3, "o'clock 100%")], "id INT, kind STRING"
    )
    assert (
        store.replace("odd", df.limit(0), layout).dtypes == df.dtypes
        and store.read("odd").isEmpty()
    )
    assert to_sorted_rows(store.revise("odd", df)) == to_sorted_rows(df)
    with pytest.raises(ValueError):
        store.append("odd", df)
    assert store.replace("odd", df.limit(1)).count() == store.read("odd").count() == 1


@pytest.mark.parametrize(("max_file_rows", "shuffles"), [(1000, 1), (50, 2)])
def test_deduplication_reuses_layout_shuffle_unless_duplicates_are_skewed(
    spark, store, monkeypatch, max_file_rows, shuffles
):
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def capture_plan_and_save(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(executed_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(layouts, "MAX_FILE_ROWS", max_file_rows)
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_plan_and_save)
    skewed_df = spark.range(300).selectExpr("IF(id < 100, 1, id % 70) AS n")
    visits_df = skewed_df.selectExpr(
        "nullif(n % 2, 0) AS month",
        "nullif(n % 5, 0) AS patient",
        "nullif(n % 7, 0) AS count",
    )
    stored_df = store.replace_distinct(
        "visits", visits_df, ClusteredLayout("month", "patient", 2)
    )
    assert (
        to_sorted_rows(stored_df) == to_sorted_rows(visits_df.distinct())
        and plans[0].count("Exchange") == shuffles
    )
    assert to_sorted_rows(stored_df.groupBy("patient").count(), "count") == [(14,)] * 5
