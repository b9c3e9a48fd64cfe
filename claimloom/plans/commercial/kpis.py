"""Launch KPIs per territory.

KPIs are derived from *observations*: one row per source, territory, day and subject (a patient or prescriber).
Distinct counts are not additive across days or territories, so they are always computed from observations.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    lit,
    lower,
    sequence,
    trunc,
    when,
)

from claimloom.functions.aggregates import total, sum_if
from claimloom.functions.columns import any_of, alias_columns
from claimloom.functions.dates import DateRange, week_start
from claimloom.functions.labels import ALL, UNKNOWN, decode, case_when, fill_unknown
from claimloom.functions.numbers import ratio
from claimloom.operators.joins import join_dimension
from claimloom.operators.shaping import (
    fill_grid,
    explode_combinations,
    build_grid,
    unpivot,
    union_all,
    with_total_rows,
)
from claimloom.plans.claims.evidence import has_kind
from claimloom.plans.patients.comorbidities import SEVERITIES
from claimloom.plans.patients.profile import AGE_BANDS, NEW_DRUG_AGE_LIMIT
from claimloom.plans.providers.territories import get_territory_columns

OBSERVATION_METRICS = {
    "claims": "claims_patients",
    "dispense": "dispense_patients",
    "hub": "hub_patients",
    "prescriber": "prescribers",
}
VOLUME_METRICS = ("total_units", "sp_units", "hco_units", "first_order_accounts")
OVERVIEW_METRICS = (
    "dispense_patients",
    "hub_patients",
    "field_patients",
    "prescribers",
    "ordering_accounts",
    "total_units",
    "sp_units",
)
INSURANCE_SEGMENTS = ("Medicaid", "Medicare", "Commercial")
PATIENT_SPLITS = {
    "insurance": (*INSURANCE_SEGMENTS, UNKNOWN),
    "age": (*AGE_BANDS, UNKNOWN),
    "severity": SEVERITIES,
}
WEEK_START_DAY = "Fri"

Periods = Mapping[str, DateRange]


def _to_observations(
    df: DataFrame, source: Column, date_column: str, subject_column: str
) -> DataFrame:
    return df.select(
        source.alias("source"),
        *get_territory_columns(df),
        *alias_columns(day=date_column, subject=col(subject_column).cast("string")),
    )


def get_claim_observations(evidence: DataFrame, attribution: DataFrame) -> DataFrame:
    """Return observations of patients with a new-drug claim, assigned to their primary provider's territory."""
    claim_dates = (
        evidence.filter(has_kind("NEW")).select("patient_id", "claim_date").distinct()
    )
    with_territories = join_dimension(
        claim_dates,
        attribution.select("patient_id", *get_territory_columns(attribution)),
        "patient_id",
    )
    return _to_observations(with_territories, lit("claims"), "claim_date", "patient_id")


def get_prescriber_observations(evidence: DataFrame, directory: DataFrame) -> DataFrame:
    """Return observations of providers on a new-drug claim, assigned to their own territory."""
    claim_dates = (
        evidence.filter(has_kind("NEW")).select("npi", "claim_date").distinct()
    )
    with_territories = join_dimension(
        claim_dates,
        directory.select("npi", *get_territory_columns(directory)),
        "npi",
        "inner",
    )
    return _to_observations(with_territories, lit("prescriber"), "claim_date", "npi")


def get_channel_observations(records: DataFrame) -> DataFrame:
    """Return observations of patients with a paid, unreturned dispense or a hub status. IDs are unrelated to claims patient IDs."""
    return _to_observations(
        records.filter("counts_patient AND event_date IS NOT NULL"),
        lower("feed"),
        "event_date",
        "channel_patient_id",
    ).distinct()


def _filter_field_reports(records: DataFrame) -> DataFrame:
    return records.filter("feed = 'FIELD' AND event_date IS NOT NULL")


def count_daily_patients(observations: DataFrame, records: DataFrame) -> DataFrame:
    """Count patients per source, territory and day; field reports contain pre-aggregated counts, not individual patients."""
    field_counts = _filter_field_reports(records).selectExpr(
        "'field' AS source", "territory_id", "event_date AS day", "quantity"
    )
    return (
        union_all([observations.withColumn("quantity", lit(1)), field_counts])
        .groupBy("source", fill_unknown("territory_id").alias("territory_id"), "day")
        .agg(total("quantity").alias("patients"))
    )


def _explode_periods(facts: DataFrame, periods: Periods) -> DataFrame:
    """Explode each fact into one row per period that contains its `day`."""
    matching_periods = array(
        *[when(period.holds("day"), name) for name, period in periods.items()]
    )
    return explode_combinations(facts, period=array_compact(matching_periods))


def _get_last_seen(facts: DataFrame, keys: list[str], periods: Periods) -> DataFrame:
    """Return the latest in-period `day` per key. To-date periods share an end date, so this day determines membership."""
    in_any_period = any_of(period.holds("day") for period in periods.values())
    return facts.filter(in_any_period).groupBy(*keys).agg(F.max("day").alias("day"))


def compute_period_metrics(
    observations: DataFrame, volume: DataFrame, geographies: DataFrame, periods: Periods
) -> DataFrame:
    """Compute every metric per geography and to-date period, filling missing combinations with 0.

    `geographies` must have a single column (territory or area) that is also present in `observations` and `volume`.
    """
    (geography_column,) = geographies.columns
    subjects = _get_last_seen(
        observations, ["source", geography_column, "subject"], periods
    ).select(
        geography_column,
        "day",
        *alias_columns(metric=decode("source", OBSERVATION_METRICS), value=lit(1)),
    )
    volume_metrics = volume.unpivot(
        [geography_column, "day"], list(VOLUME_METRICS), "metric", "value"
    )
    metrics = (
        _explode_periods(union_all([subjects, volume_metrics]), periods)
        .groupBy(geography_column, "metric", "period")
        .agg(F.sum("value").alias("value"))
    )
    return fill_grid(
        explode_combinations(
            geographies,
            metric=[*OBSERVATION_METRICS.values(), *VOLUME_METRICS],
            period=periods,
        ),
        metrics,
    )


def compute_area_metrics(
    observations: DataFrame, volume: DataFrame, areas: DataFrame, periods: Periods
) -> DataFrame:
    """Apply `compute_period_metrics` per territory, region and nation. Rollups deduplicate subjects across territories."""
    observations, volume = (
        join_dimension(facts, areas, get_territory_columns(areas), "inner")
        for facts in (observations, volume)
    )
    metrics = compute_period_metrics(
        observations, volume, areas.select("area").distinct(), periods
    )
    return metrics.select("area.*", "metric", "period", "value")


def compute_period_demand(
    records: DataFrame, territory_ids: DataFrame, periods: Periods
) -> DataFrame:
    """Compute demand per territory and period as units shipped to hospitals plus units dispensed by pharmacies.

    Shipments to pharmacies are inventory and are excluded to avoid double counting.
    """
    units = (
        _explode_periods(records.withColumnRenamed("event_date", "day"), periods)
        .groupBy("territory_id", "period")
        .agg(
            *alias_columns(
                hco_units=sum_if("quantity", col("channel") == "HCO"),
                dispensed_units=sum_if(
                    "quantity", expr("feed = 'DISPENSE' AND counts_patient")
                ),
            )
        )
    )
    return fill_grid(
        explode_combinations(territory_ids, period=periods), units
    ).withColumn("demand_units", expr("hco_units + dispensed_units"))


def get_last_new_drug_claims(evidence: DataFrame, periods: Periods) -> DataFrame:
    """Return each patient's latest new-drug claim date within any of the periods, as `day`."""
    return _get_last_seen(
        evidence.filter(has_kind("NEW")).withColumnRenamed("claim_date", "day"),
        ["patient_id"],
        periods,
    )


def count_patients_by_segment(
    patients: DataFrame, territory_ids: DataFrame, periods: Periods
) -> DataFrame:
    """Count new-drug patients by insurance, age and severity. `patients.day` is the latest new-drug claim date."""
    insurance = lower("latest_insurance")
    segments = {
        "insurance": case_when(
            ((insurance.contains(name.lower()), name) for name in INSURANCE_SEGMENTS),
            UNKNOWN,
        ),
        "age": fill_unknown("age_band"),
        "severity": "severity",
    }
    counts = (
        unpivot(_explode_periods(patients, periods), "split", "segment", segments)
        .groupBy("territory_id", "period", "split", "segment")
        .agg(count("*").alias("patients"))
    )
    splits = unpivot(
        explode_combinations(territory_ids, period=periods),
        "split",
        "segment",
        {name: lit(list(values)) for name, values in PATIENT_SPLITS.items()},
    )
    return fill_grid(explode_combinations(splits, segment=col("segment")), counts)


def build_overview(
    observations: DataFrame,
    records: DataFrame,
    volume: DataFrame,
    territory_ids: DataFrame,
) -> DataFrame:
    """Compute all-time metrics per territory, plus a national row that deduplicates subjects across territories."""
    areas = with_total_rows(
        territory_ids.withColumn("area", col("territory_id")), "area", ALL
    )
    areas = union_all([areas, build_grid(records.sparkSession, area=[ALL])])
    return build_area_overview(observations, records, volume, areas).withColumnRenamed(
        "area", "territory_id"
    )


def build_area_overview(
    observations: DataFrame, records: DataFrame, volume: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute all-time metrics per `area`, deduplicating subjects within each. `areas` maps territories to areas."""
    territory_columns = get_territory_columns(areas)
    subjects = (
        join_dimension(observations, areas, territory_columns, "inner")
        .select(
            "area",
            "subject",
            *alias_columns(metric=decode("source", OBSERVATION_METRICS), value=lit(1)),
        )
        .distinct()
    )
    field_counts = _filter_field_reports(records).selectExpr(
        *territory_columns, "'field_patients' AS metric", "quantity AS value"
    )
    volume_metrics = volume.withColumnRenamed(
        "first_order_accounts", "ordering_accounts"
    ).unpivot(
        territory_columns,
        ["ordering_accounts", "total_units", "sp_units"],
        "metric",
        "value",
    )
    additive_metrics = join_dimension(
        union_all([field_counts, volume_metrics]), areas, territory_columns, "inner"
    )
    return (
        union_all([subjects, additive_metrics, areas])
        .groupBy("area")
        .agg(
            *[
                sum_if("value", col("metric") == name).alias(name)
                for name in OVERVIEW_METRICS
            ]
        )
        .withColumn("sp_share", ratio("sp_units", "total_units"))
    )


def unpivot_overview(overview: DataFrame, report_date: date) -> DataFrame:
    """Unpivot the overview into (metric, value) rows with the report date, filling null shares with 0."""
    metrics = overview.unpivot(
        "territory_id", [*OVERVIEW_METRICS, "sp_share"], "metric", "value"
    )
    return metrics.fillna(0, ["value"]).withColumn("report_date", lit(report_date))


def build_trends(
    patients: DataFrame, volume: DataFrame, start: date, end: date
) -> DataFrame:
    """Build gap-filled series of monthly treatment starts under the age limit and weekly units, per territory with patients."""
    start_date, end_date = lit(start), lit(end)
    months = sequence(
        trunc(start_date, "month"), trunc(end_date, "month"), expr("INTERVAL 1 MONTH")
    )
    weeks = sequence(
        week_start(start_date, WEEK_START_DAY),
        week_start(end_date, WEEK_START_DAY),
        expr("INTERVAL 7 DAY"),
    )
    territory_ids = patients.select("territory_id").dropna().distinct()
    date_spine = unpivot(
        territory_ids,
        "metric",
        "period_start",
        {"legacy_starts": months, "new_starts": months, "units": weeks},
    )

    start_months = {
        "legacy_starts": trunc("first_tx_date", "month"),
        "new_starts": trunc("switch_date", "month"),
    }
    treatment_starts = unpivot(
        patients.filter(col("age") < NEW_DRUG_AGE_LIMIT),
        "metric",
        "period_start",
        start_months,
    ).withColumn("value", lit(1))
    units = volume.select(
        "territory_id",
        *alias_columns(
            metric=lit("units"),
            period_start=week_start("day", WEEK_START_DAY),
            value="total_units",
        ),
    )
    metrics = (
        union_all([treatment_starts, units])
        .groupBy("territory_id", "metric", "period_start")
        .agg(F.sum("value").alias("value"))
    )
    return fill_grid(
        explode_combinations(date_spine, period_start=col("period_start")), metrics
    )
