"""Contacts, with one row per patient and provider. Each attribution rule is a sort order over these rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    size,
    struct,
    unix_date,
    when,
)

from claimloom.functions.aggregates import any_row_matches, max_if, min_if
from claimloom.functions.columns import alias_columns, fill_null
from claimloom.functions.dates import DateRange
from claimloom.functions.labels import case_when
from claimloom.operators.joins import join_dimension
from claimloom.operators.ranking import first_per_key, with_rank
from claimloom.operators.staging import stage
from claimloom.plans.claims.evidence import filter_disease_care, has_kind
from claimloom.plans.providers.territories import get_territory_columns

VISIT_COUNTS = ("visits", "dx_visits", "tx_visits")
NO_SPECIALTY = "NA"
LOOKBACK_YEARS = 5


def get_visit_days(care: DataFrame) -> DataFrame:
    """Return one row per patient, provider (possibly null) and day, with diagnosis and treatment flags."""
    return care.groupBy("patient_id", "npi", "claim_date").agg(
        *alias_columns(
            dx=any_row_matches(has_kind("DX")), tx=any_row_matches(has_kind("TX"))
        )
    )


def summarise_contacts(care: DataFrame, ranking_start: date) -> DataFrame:
    """Aggregate visit counts and first and last dates per patient and provider. A visit is a distinct day."""
    return (
        get_visit_days(care)
        .groupBy("patient_id", "npi")
        .agg(
            *alias_columns(
                visits=count("*"),
                dx_visits=count_if("dx"),
                tx_visits=count_if("tx"),
                recent_visits=count_if(col("claim_date") >= ranking_start),
                first_visit=F.min("claim_date"),
                last_visit=F.max("claim_date"),
                first_dx=min_if("claim_date", "dx"),
                first_tx=min_if("claim_date", "tx"),
                last_tx=max_if("claim_date", "tx"),
            )
        )
    )


def filter_eligible_contacts(contacts: DataFrame, clinicians: DataFrame) -> DataFrame:
    """Keep contacts whose provider is eligible for attribution, and add the specialty `priority`."""
    return join_dimension(
        contacts,
        clinicians.filter("eligible").select("npi", "priority"),
        "npi",
        "inner",
    )


def primary_provider_order() -> list[Column]:
    """Return the attribution sort order: specialty priority, most visits, latest visit, then lowest NPI."""
    return [asc("priority"), desc("visits"), desc("last_visit"), asc("npi")]


def select_primary_provider(candidates: DataFrame) -> DataFrame:
    return first_per_key(candidates, "patient_id", primary_provider_order())


def select_primary_by_recency(contacts: DataFrame, clinicians: DataFrame) -> DataFrame:
    """Apply the earlier attribution rule: rank all listed providers, eligible or not, by specialty then latest visit."""
    candidates = join_dimension(
        contacts, clinicians.select("npi", "priority", "specialty"), "npi", "inner"
    )
    primary_providers = first_per_key(
        candidates, "patient_id", ["priority", desc("last_visit"), "npi"]
    )
    return primary_providers.select("patient_id", "npi", "specialty", "last_visit")


def attribute_patients(
    cohort: DataFrame, candidates: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return one row per cohort patient with the primary provider's specialty, employer and territory."""
    territory_cols = get_territory_columns(directory)
    primary_providers = join_dimension(
        select_primary_provider(candidates),
        directory.select("npi", "specialty", "hco_npi", *territory_cols),
        "npi",
    )
    return cohort.join(primary_providers, "patient_id", "left").select(
        "patient_id",
        *alias_columns(
            primary_npi="npi", specialty=fill_null("specialty", NO_SPECIALTY)
        ),
        "hco_npi",
        *territory_cols,
        *[fill_null(count_col, 0).alias(count_col) for count_col in VISIT_COUNTS],
    )


def explain_ranking(candidates: DataFrame) -> DataFrame:
    """Rank each patient's candidates and report the first criterion on which each ranks below the primary provider."""
    candidates = stage(
        candidates.select(
            "patient_id", "npi", "priority", *VISIT_COUNTS, "first_visit", "last_visit"
        )
    )
    criteria = {"specialty": "priority", "visits": "visits", "recency": "last_visit"}
    primary_providers = select_primary_provider(candidates).select(
        "patient_id", struct(*criteria.values()).alias("winner")
    )
    reason_cases = [
        (expr(f"{column} != winner.{column}"), reason)
        for reason, column in criteria.items()
    ]
    ranked = join_dimension(
        with_rank(candidates, "patient_id", primary_provider_order()),
        primary_providers,
        "patient_id",
    )
    return ranked.withColumn(
        "reason", case_when([(expr("rank = 1"), "selected"), *reason_cases], "npi")
    ).drop("winner")


def compare_strategies(candidates: DataFrame) -> DataFrame:
    """Select the provider under each alternative rule in a single aggregation, breaking ties by lowest NPI."""
    first_visit_asc = col("first_visit")
    last_visit_desc = -unix_date("last_visit")
    visits_desc = -col("visits")
    priority_asc = col("priority")

    def select_top_npi(*order_by: Column) -> Column:
        return F.min(when(order_by[0].isNotNull(), struct(*order_by, "npi")))["npi"]

    return candidates.groupBy("patient_id").agg(
        *alias_columns(
            first_seen_npi=select_top_npi(
                first_visit_asc, last_visit_desc, visits_desc
            ),
            most_visits_npi=select_top_npi(
                visits_desc, priority_asc, last_visit_desc, first_visit_asc
            ),
            specialty_recency_volume_npi=select_top_npi(
                priority_asc, last_visit_desc, visits_desc
            ),
            specialty_recency_npi=select_top_npi(priority_asc, last_visit_desc),
            latest_treater_npi=select_top_npi(-unix_date("last_tx")),
        )
    )


def build_lookback_windows(last_end: date, num_windows: int = 5) -> list[DateRange]:
    """Build five-year windows ending with the month of `last_end` in each of the last `num_windows` years."""
    years = range(last_end.year - num_windows + 1, last_end.year + 1)

    def get_next_month_start(year: int) -> date:
        return date(year + last_end.month // 12, last_end.month % 12 + 1, 1)

    return [
        DateRange(
            get_next_month_start(year - LOOKBACK_YEARS),
            get_next_month_start(year) - date.resolution,
        )
        for year in years
    ]


def select_primary_by_window(
    evidence: DataFrame, clinicians: DataFrame, windows: Sequence[DateRange]
) -> DataFrame:
    """Return each patient's primary provider per window, in columns named `npi_<end year>`."""
    full_range = DateRange(
        min(window.start for window in windows), max(window.end for window in windows)
    )
    measures = [
        struct(
            alias_columns(
                year=lit(window.end.year),
                visits=count_if(window.holds()),
                last_visit=max_if("claim_date", window.holds()),
            )
        )
        for window in windows
    ]
    contacts = (
        get_visit_days(filter_disease_care(evidence, full_range))
        .groupBy("patient_id", "npi")
        .agg(array(*measures).alias("years"))
    )
    candidates = filter_eligible_contacts(contacts, clinicians).select(
        "patient_id", "npi", "priority", inline("years")
    )
    npi_by_year = {
        f"npi_{window.end.year}": max_if("npi", col("year") == window.end.year)
        for window in windows
    }
    return (
        first_per_key(
            candidates.filter("visits > 0"),
            ["patient_id", "year"],
            primary_provider_order(),
        )
        .groupBy("patient_id")
        .agg(*alias_columns(**npi_by_year))
        .withColumn(
            "distinct_providers",
            size(array_distinct(array_compact(array(*npi_by_year)))),
        )
    )
