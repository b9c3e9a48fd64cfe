"""Build one demographic profile per patient."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, struct, transform, trim, upper, year

from claimloom.functions.arrays import date_desc_nulls_last_key, asc_nulls_last_key
from claimloom.functions.columns import alias_columns
from claimloom.functions.labels import UNKNOWN, band_label
from claimloom.sources.code_lists import CodeList

AGE_BANDS = {"<5": (None, 4), "5-10": (5, 10), "11-16": (11, 16), "17+": (17, None)}
NEW_DRUG_AGE_LIMIT = 17
"""The new drug is indicated for patients below this age."""


def build_profiles(
    patients: DataFrame, report_date: date, screening_states: CodeList
) -> DataFrame:
    """Deduplicate patient records, keeping the earliest birth year and the address with the latest valid-to date.

    Gender comes from the same record as the birth year, and ZIP from the same address as the state.
    Only the birth year is known, so age is a difference of calendar years.
    """
    demographics_sort_key = struct(
        alias_columns(
            born=asc_nulls_last_key(col("patient_yob")),
            gender=asc_nulls_last_key(upper(trim("patient_gender"))),
        )
    )
    address_sort_keys = transform(
        "geography",
        lambda address: struct(
            alias_columns(
                valid=date_desc_nulls_last_key(address["valid_to_date"]),
                state=asc_nulls_last_key(address["patient_state"]),
                zip3=asc_nulls_last_key(address["patient_zip"]),
            )
        ),
    )
    birth_year = year("person.born.value")
    age = report_date.year - birth_year
    profiles = (
        patients.select(
            "patient_id",
            demographics_sort_key.alias("person"),
            array_min(address_sort_keys).alias("home"),
        )
        .groupBy("patient_id")
        .agg(*alias_columns(person=F.min("person"), home=F.min("home")))
        .select(
            alias_columns(
                patient_id="patient_id",
                birth_year=birth_year,
                gender="person.gender.value",
                age=age,
                age_band=band_label(age, AGE_BANDS, UNKNOWN),
                state="home.state.value",
                zip3="home.zip3.value",
            )
        )
    )
    return screening_states.flag(profiles, "screening_state", "state")
