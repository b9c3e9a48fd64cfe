"""Standardise organisation names and addresses for matching."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, replace

from claimloom.functions.columns import alias_columns, fill_null
from claimloom.functions.text import fold_accents, normalise_zip5
from claimloom.plans.providers.directory import organizations
from claimloom.plans.providers.registry import resolve_organization_addresses
from claimloom.sources.code_lists import CodeList

# Stop words that do not help identify an organisation or building.
LEGAL_SUFFIXES = ("llc", "inc", "corp", "co", "ltd")
UNIT_WORDS = ("suite", "ste", "unit", "apt", "floor", "flr", "bldg", "building")


@dataclass(frozen=True)
class Standardizer:
    """Cleans names and addresses, expanding abbreviations with the name and street dictionaries."""

    name_words: CodeList
    street_words: CodeList

    def with_name(self, rows: DataFrame, name_col: str) -> DataFrame:
        """Add a `clean_name` column derived from `name_col`."""
        return self.name_words.expand_words(
            rows,
            "clean_name",
            _clean_text(name_col, rf"\b(?:{'|'.join(LEGAL_SUFFIXES)})\b"),
        )

    def with_address(self, rows: DataFrame, address_col: str) -> DataFrame:
        """Add a `clean_address` column, removing each unit designator and the word after it (e.g. 'suite 200')."""
        cleaned = _clean_text(address_col, rf"\b(?:{'|'.join(UNIT_WORDS)})\b(?: \w+)?")
        return self.street_words.expand_words(rows, "clean_address", cleaned)

    def accounts(self, accounts: DataFrame) -> DataFrame:
        return self._rows(
            accounts.filter("account_type != 'HCP'"), "account_id", "account_name"
        )

    def providers(self, providers: DataFrame) -> DataFrame:
        return self._rows(
            organizations(providers), "npi", "organization_name"
        ).distinct()

    def entities(self, entities: DataFrame) -> DataFrame:
        return self._rows(
            resolve_organization_addresses(entities), "entity_id", "org_name"
        )

    def _rows(self, rows: DataFrame, key_col: str, name_col: str) -> DataFrame:
        cleaned = self.with_address(self.with_name(rows, name_col), "address")
        return cleaned.select(
            key_col, "clean_name", "clean_address", normalise_zip5("zip").alias("zip")
        )


def _clean_text(text_col: str, remove_pattern: str) -> Column:
    normalized = replace(fold_accents(fill_null(text_col, "")), lit("&"), lit(" and "))
    return regexp_replace(
        regexp_replace(normalized, "[^a-z0-9]+", " "), remove_pattern, ""
    )


def tag_with_source(rows: DataFrame, source: str) -> DataFrame:
    """Add a `source` column to standardised rows and cast the key to string so that sources can be unioned."""
    key_col, *cleaned_cols = rows.columns
    return rows.select(
        *alias_columns(source=lit(source), source_id=col(key_col).cast("string")),
        *cleaned_cols,
    )
