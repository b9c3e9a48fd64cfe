"""Parse and flatten JSON documents from the public provider register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    upper,
    when,
    xxhash64,
)

from claimloom.functions.arrays import array_size_or_zero, array_find_first
from claimloom.functions.columns import is_true, alias_columns

DOCUMENT_SCHEMA = """
    basic STRUCT<first_name: STRING, last_name: STRING, credential: STRING>,
    addresses ARRAY<STRUCT<
        address_purpose: STRING, address_1: STRING, city: STRING, state: STRING, postal_code: STRING>>,
    taxonomies ARRAY<STRUCT<code: STRING, `desc`: STRING, `primary`: BOOLEAN>>,
    identifiers ARRAY<STRUCT<identifier: STRING, state: STRING>>
"""
ARRAY_COUNT_COLUMNS = {
    "addresses": "address_count",
    "taxonomies": "taxonomy_count",
    "identifiers": "identifier_count",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(column_name: str) -> Column:
    """Return whether the entire string is a single well-formed JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that content, the
    string is parsed as the first of two array elements. The second is a sentinel containing a hash of
    the string, so the input cannot spoof it.
    """
    checksum = xxhash64(column_name)
    wrapped_json = concat(
        lit("["), column_name, lit(',{"_seal":'), checksum.cast("string"), lit("}]")
    )
    elements = from_json(
        wrapped_json, "ARRAY<STRUCT<_seal: BIGINT>>", _STRICT_JSON_OPTIONS
    )
    return is_true(
        col(column_name).rlike(r"\A[ \t\r\n]*\{")
        & (get(elements, 1)["_seal"] == checksum)
    )


def parse_documents(providers: DataFrame) -> DataFrame:
    """Return one row per NPI with a public record, with a `parsed` flag and the `document` (null if malformed)."""
    return (
        providers.filter("public_record IS NOT NULL")
        .withColumn("parsed", is_json_object("public_record"))
        .select(
            "npi",
            "parsed",
            when(col("parsed"), from_json("public_record", DOCUMENT_SCHEMA)).alias(
                "document"
            ),
        )
        .distinct()
    )


def flatten(documents: DataFrame) -> DataFrame:
    """Extract the name, practice location, primary taxonomy and array sizes from each document."""
    location = array_find_first(
        "document.addresses",
        lambda address: upper(address["address_purpose"]) == "LOCATION",
    )
    taxonomy = coalesce(
        array_find_first("document.taxonomies", lambda entry: entry["primary"]),
        get("document.taxonomies", 0),
    )
    return documents.select(
        "npi",
        "parsed",
        "document.basic.*",
        *alias_columns(
            address_1=location["address_1"],
            postal_code=location["postal_code"],
            taxonomy_code=taxonomy["code"],
        ),
        *[
            when(col("parsed"), array_size_or_zero(f"document.{field_name}")).alias(
                count_column
            )
            for field_name, count_column in ARRAY_COUNT_COLUMNS.items()
        ],
    )


def explode_document_array(documents: DataFrame, field_name: str) -> DataFrame:
    """Explode an array field of the documents into one row per element."""
    return documents.select(
        "npi", posexplode(f"document.{field_name}").alias("position", "entry")
    ).select("npi", "position", "entry.*")
