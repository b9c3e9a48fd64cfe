"""CSV and JSON files exchanged with other teams."""

from pyspark.sql import DataFrame, SparkSession

# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace around values.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

EXPORT_OPTIONS = {"csv": _CSV_OPTIONS, "json": {"ignoreNullFields": "false"}}


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header, loading every column as a string so identifiers keep their leading zeros."""
    return spark.read.options(
        **_CSV_OPTIONS, multiLine="true", inferSchema="false"
    ).csv(str(path))
