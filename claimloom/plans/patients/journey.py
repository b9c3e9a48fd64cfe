"""Patient journey metrics: diagnosis and treatment milestones, therapy status and new-drug adoption."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count_distinct,
    greatest,
    isnotnull,
    months_between,
    quarter,
    size,
    struct,
    transform,
    year,
)

from claimloom.functions.aggregates import (
    any_row_matches,
    count_distinct_if,
    max_if,
    min_if,
    collect_sorted_set,
)
from claimloom.functions.arrays import (
    array_find_first,
    date_desc_nulls_last_key,
    asc_nulls_last_key,
)
from claimloom.functions.columns import alias_columns
from claimloom.functions.labels import case_when
from claimloom.functions.text import empty_to_null
from claimloom.operators.joins import join_dimension
from claimloom.plans.attribution.contacts import select_primary_provider
from claimloom.plans.claims.evidence import Windows, has_kind, has_label
from claimloom.plans.cohorts.selection import new_drug_tier
from claimloom.sources.code_lists import CodeList


def _rounded_months_between(start: str, end: str) -> Column:
    return F.round(months_between(end, start)).cast("int")


def find_milestones(
    evidence: DataFrame, windows: Windows, place_codes: CodeList
) -> DataFrame:
    """Compute each patient's first and latest dates, the months between them, and the latest treatment site.

    Uses a single aggregation by patient, and the only arrays it collects are of distinct dates.
    """
    is_treatment = has_kind("TX")
    in_long_window = windows.long.holds()
    in_short_window = windows.short.holds()
    site_sort_key = struct(
        date_desc_nulls_last_key(col("claim_date")),
        asc_nulls_last_key(col("place")).alias("place"),
    )
    milestones = (
        evidence.filter(has_kind("DX", "TX"))
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                first_dx_date=min_if("claim_date", has_kind("DX")),
                first_tx_date=min_if("claim_date", is_treatment),
                tx_dates=collect_sorted_set("claim_date", is_treatment),
                latest_claim_date=max_if("claim_date", in_long_window),
                latest_tx_date=max_if("claim_date", is_treatment & in_long_window),
                legacy_fills=size(
                    collect_sorted_set(
                        "claim_date", has_label("legacy") & in_short_window
                    )
                ).cast("bigint"),
                place=min_if(site_sort_key, is_treatment & in_short_window)["place"][
                    "value"
                ].cast("string"),
            )
        )
        .withColumn(
            "first_tx_after_dx",
            array_find_first(
                "tx_dates", lambda tx_date: tx_date >= col("first_dx_date")
            ),
        )
        .select(
            *(
                "patient_id",
                "first_dx_date",
                "first_tx_date",
                "first_tx_after_dx",
                "latest_claim_date",
                "latest_tx_date",
            ),
            *alias_columns(
                months_to_tx=_rounded_months_between(
                    "first_dx_date", "first_tx_after_dx"
                ),
                months_on_tx=_rounded_months_between(
                    "first_tx_after_dx", "latest_tx_date"
                ),
                legacy_fills="legacy_fills",
                care_site="place",
            ),
        )
    )
    return place_codes.label(milestones, "care_site", "care_site")


def classify_therapy_status(evidence: DataFrame, windows: Windows) -> DataFrame:
    """Determine each treated patient's current therapy and whether they switched to the new drug.

    A proxy procedure code is sufficient for `latest_class`, but a switch requires a match on the drug's NDC.
    """
    in_long_window = windows.long.holds()
    is_recent = col("claim_date") >= windows.short.start
    is_new_by_ndc = has_label("new") & col("by_ndc")
    last_date_by_class = {
        "new": max_if("claim_date", has_label("new")),
        "legacy": max_if("claim_date", has_label("legacy") & is_recent),
        "support": max_if("claim_date", has_label("support") & is_recent),
    }
    latest_date = greatest(*last_date_by_class.values())
    latest_class = case_when(
        (class_date == latest_date, label)
        for label, class_date in last_date_by_class.items()
    )

    last_new_date = max_if("claim_date", is_new_by_ndc)
    last_legacy_date = max_if("claim_date", has_label("legacy") & in_long_window)
    last_established_date = max_if("claim_date", has_kind("TX") & in_long_window)
    has_new = last_new_date.isNotNull()
    has_established = last_established_date.isNotNull()
    therapy_cases = [
        (last_legacy_date > last_new_date, "legacy"),
        (has_new, "new"),
        (last_legacy_date == last_established_date, "legacy"),
        (has_established, "support"),
    ]
    switch_cases = [
        (has_new & has_established, "Switched"),
        (has_new, "New"),
        (has_established, "Not switched"),
    ]
    return (
        evidence.filter(has_kind("TX", "NEW"))
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                latest_class=latest_class,
                latest_therapy=case_when(therapy_cases, latest_class),
                switch_status=case_when(switch_cases),
                switch_date=min_if("claim_date", is_new_by_ndc),
            )
        )
    )


def build_quarterly_timeline(care_claims: DataFrame, cohort: DataFrame) -> DataFrame:
    """Count distinct diagnosis and treatment dates and list treatment sites per cohort patient and quarter."""
    is_treatment = has_kind("TX")
    sites = collect_sorted_set(
        struct("claim_date", "place"), is_treatment & isnotnull("place")
    )
    site_history = transform(
        sites, lambda site: concat_ws(":", site["claim_date"], site["place"])
    )
    return (
        care_claims.groupBy(
            "patient_id",
            concat_ws("-Q", year("claim_date"), quarter("claim_date")).alias("quarter"),
        )
        .agg(
            *alias_columns(
                dx_dates=size(collect_sorted_set("claim_date", has_kind("DX"))).cast(
                    "bigint"
                ),
                tx_dates=size(collect_sorted_set("claim_date", is_treatment)).cast(
                    "bigint"
                ),
                site_history=empty_to_null(array_join(site_history, ",")),
            )
        )
        .join(cohort, "patient_id", "semi")
    )


def find_new_drug_patients(
    evidence: DataFrame, windows: Windows, directory: DataFrame
) -> DataFrame:
    """Return the tier, fill dates and primary provider of each diagnosed patient on the new drug."""
    relevant_evidence = evidence.filter(has_kind("DX", "NEW") & windows.long.holds())
    is_new_drug = has_kind("NEW")
    patients = (
        relevant_evidence.groupBy("patient_id")
        .agg(
            *alias_columns(
                new_tier=new_drug_tier(),
                new_first_date=min_if("claim_date", is_new_drug),
                new_latest_date=max_if("claim_date", is_new_drug),
                new_fills=count_distinct_if("claim_date", is_new_drug),
                new_by_ndc=any_row_matches(is_new_drug & col("by_ndc")),
            )
        )
        .filter("new_tier IS NOT NULL")
    )
    provider_visits = relevant_evidence.groupBy("patient_id", "npi").agg(
        *alias_columns(
            visits=count_distinct("claim_date"), last_visit=F.max("claim_date")
        )
    )
    eligible_providers = directory.filter("eligible").select(
        "npi", "priority", "territory_id"
    )
    primary_providers = select_primary_provider(
        join_dimension(provider_visits, eligible_providers, "npi", "inner")
    )
    return patients.join(
        primary_providers.select(
            "patient_id",
            *alias_columns(new_primary_npi="npi", new_territory_id="territory_id"),
        ),
        "patient_id",
        "left",
    )
