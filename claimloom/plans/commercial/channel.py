"""Channel feed transformations for the new drug: shipments, dispenses, hub statuses and field reports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnotnull, lower, when

from claimloom.functions.aggregates import total, sum_if
from claimloom.functions.columns import is_true, alias_columns
from claimloom.functions.dates import (
    DateRange,
    previous_saturday,
    get_to_date_period_starts,
    week_start,
)
from claimloom.functions.numbers import ratio
from claimloom.functions.text import remove_chars, normalise_zip5
from claimloom.operators.intervals import nearest_date_join
from claimloom.operators.joins import join_dimension
from claimloom.operators.ranking import first_per_key
from claimloom.operators.staging import stage
from claimloom.plans.providers.territories import get_territory_columns, with_territory

PRODUCT_FEEDS = ("SHIPMENT", "DISPENSE")
ACCOUNT_FEEDS = ("SHIPMENT", "FIELD")
MAX_LINK_GAP_DAYS = 7
ROLLING_DAYS = {"last_week": 7, "last_30": 30, "last_90": 90}


def _is_product(ndc: str) -> Column:
    return remove_chars("ndc", "-") == ndc


def _sales_channel() -> Column:
    return when(col("account_type") == "SP", "SP").otherwise("HCO")


def filter_product_records(feed: DataFrame, ndc: str) -> DataFrame:
    """Filter out shipments and dispenses of other products."""
    return feed.filter(~col("feed").isin(*PRODUCT_FEEDS) | _is_product(ndc))


def filter_shipments(feed: DataFrame, ndc: str) -> DataFrame:
    return feed.filter((col("feed") == "SHIPMENT") & _is_product(ndc))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record by ingestion date; the feed's `is_current` flag is unreliable."""
    return first_per_key(versions, "record_id", [desc("ingestion_date")])


def enrich_records(
    records: DataFrame, accounts: DataFrame, territories: DataFrame
) -> DataFrame:
    """Add the sales channel, the territory and a flag for records that indicate a patient on the drug."""
    feed = col("feed")
    is_valid_dispense = (
        (feed == "DISPENSE")
        & (lower("fill_type") == "paid")
        & (lower("returned_flag") == "n")
    )
    is_hub_status = (feed == "HUB") & lower("status_source").contains("hub")
    postal_code = when(feed.isin(*ACCOUNT_FEEDS), col("zip")).otherwise(
        col("postal_code")
    )
    with_accounts = join_dimension(
        records, accounts.select("account_id", "account_type", "zip"), "account_id"
    )
    return with_territory(
        with_accounts, normalise_zip5(postal_code), territories
    ).select(
        "record_id",
        "feed",
        "account_id",
        "channel_patient_id",
        "event_date",
        "quantity",
        when(feed == "SHIPMENT", _sales_channel()).alias("channel"),
        *get_territory_columns(territories),
        is_true(
            isnotnull("channel_patient_id") & (is_valid_dispense | is_hub_status)
        ).alias("counts_patient"),
    )


def compute_daily_volume(records: DataFrame) -> DataFrame:
    """Sum shipped units by channel and count first-order hospital accounts, per territory and day."""
    channel = col("channel")
    territory_columns = get_territory_columns(records)
    shares = {
        f"{name}_share": when(
            col("total_units") > 0, ratio(f"{name}_units", "total_units", 4)
        ).otherwise(0.0)
        for name in ("sp", "hco")
    }
    return (
        records.filter(
            "feed = 'SHIPMENT' AND territory_id IS NOT NULL AND event_date IS NOT NULL"
        )
        .groupBy(
            *territory_columns, "account_id", "channel", col("event_date").alias("day")
        )
        .agg(F.sum("quantity").alias("units"))
        .withColumn(
            "first_order",
            col("day") == F.min("day").over(Window.partitionBy("account_id")),
        )
        .groupBy(*territory_columns, "day")
        .agg(
            *alias_columns(
                total_units=total("units"),
                sp_units=sum_if("units", channel == "SP"),
                hco_units=sum_if("units", channel == "HCO"),
                first_order_accounts=count_if(col("first_order") & (channel == "HCO")),
            )
        )
        .select(
            *territory_columns,
            "day",
            "total_units",
            "sp_units",
            "hco_units",
            *alias_columns(**shares),
            "first_order_accounts",
        )
    )


def compute_volume_windows(
    orders: DataFrame, accounts: DataFrame, report_date: date, launch_date: date
) -> DataFrame:
    """Sum units per account over to-date periods and rolling windows ending on the previous Saturday.

    Week-to-date is anchored to the latest order across all accounts, so it is not empty when the feed lags.
    """
    daily_units = stage(
        get_latest_versions(orders.filter("is_current"))
        .filter("account_id IS NOT NULL AND event_date IS NOT NULL")
        .groupBy("account_id", "event_date")
        .agg(F.sum("quantity").alias("units"))
    )
    event_date = col("event_date")
    window_end = previous_saturday(report_date)
    window_conditions = {
        **{
            name.lower(): event_date >= start
            for name, start in get_to_date_period_starts(
                report_date, launch_date
            ).items()
        },
        "wtd": event_date >= col("this_week"),
        **{
            name: DateRange(window_end - timedelta(days - 1), window_end).holds(
                event_date
            )
            for name, days in ROLLING_DAYS.items()
        },
    }
    return (
        daily_units.withColumn(
            "this_week",
            daily_units.agg(week_start(F.max("event_date"), "Sun")).scalar(),
        )
        .groupBy("account_id")
        .agg(
            *[
                sum_if("units", in_window).alias(name)
                for name, in_window in window_conditions.items()
            ]
        )
        .join(accounts, "account_id", "left")
        .select(
            "account_id",
            "account_name",
            _sales_channel().alias("channel"),
            *window_conditions,
        )
    )


def link_dispenses(
    feed: DataFrame,
    pharmacy_events: DataFrame,
    ndc: str,
    max_gap_days: int = MAX_LINK_GAP_DAYS,
) -> DataFrame:
    """Link each channel patient to the claims patient whose fill of the drug is closest in date to any of their dispenses."""
    dispenses = feed.filter(
        (col("feed") == "DISPENSE")
        & isnotnull("channel_patient_id")
        & (remove_chars("ndc", " -") == ndc)
    ).select("channel_patient_id", col("event_date").alias("ship_date"))
    fills = pharmacy_events.filter(remove_chars("ndc11", " -") == ndc).select(
        "patient_id", "fill_date"
    )
    candidates = nearest_date_join(
        dispenses,
        "ship_date",
        fills,
        "fill_date",
        max_gap_days,
        ["patient_id", "fill_date"],
    )
    return first_per_key(
        candidates, "channel_patient_id", ["gap_days", "patient_id", "ship_date"]
    ).select("channel_patient_id", "patient_id", "ship_date", "fill_date", "gap_days")
