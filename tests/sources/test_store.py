import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from claimloom.sources.files import read_text_csv
from claimloom.sources.store import TableStore
from tests.builders import to_sorted_rows


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, store):
    original_df = store.replace("numbers", spark.range(3))
    store.replace("numbers", original_df.selectExpr("string(id * 2) AS doubled"))
    assert to_sorted_rows(TableStore(spark, store.root).read("numbers")) == [
        ("0",),
        ("2",),
        ("4",),
    ]
    assert original_df.count() == 3


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_preserves_previous_version(spark, store, write):
    store.replace("numbers", spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        getattr(store, write)(
            "numbers",
            spark.range(8).selectExpr("IF(id = 7, raise_error('stopped'), id) AS id"),
        )
    assert store.read("numbers").count() == 3
    store.append("numbers", spark.range(2))
    assert store.read("numbers").count() == 5


def test_retried_batch_replaces_previous_attempt(spark, store):
    for batch, row_count in [("2026-08", 1), ("2026-09", 10), ("2026-09", 20)]:
        store.append("log", spark.range(row_count), batch=batch)
    assert store.read("log").count() == 21
    assert store.has_batch("log", "2026-08") and not store.has_batch("log", "2026-10")


def test_missing_tables_and_unsafe_batch_names_raise_errors(spark, store):
    assert not store.exists("nothing")
    with pytest.raises(FileNotFoundError):
        store.read("nothing")
    with pytest.raises(ValueError):
        store.append("log", spark.range(1), batch="../elsewhere")


def test_csv_and_json_exports_round_trip(spark, store):
    df = spark.createDataFrame(
        [("007", ' "Al",\nder\\ '), ("008", None)], "npi STRING, name STRING"
    )
    assert to_sorted_rows(
        read_text_csv(spark, store.export("names", df, "csv"))
    ) == to_sorted_rows(df)
    assert to_sorted_rows(
        spark.read.schema(df.schema).json(store.export("names", df, "json"))
    ) == to_sorted_rows(df)
