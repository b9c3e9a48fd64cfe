"""Lookups and dimensions built from the ZIP-to-territory sales alignment."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, size, struct

from claimloom.functions.aggregates import collect_sorted_set
from claimloom.functions.arrays import asc_nulls_last_key
from claimloom.functions.columns import alias_columns
from claimloom.functions.labels import ALL, UNKNOWN, fill_unknown
from claimloom.functions.text import normalise_zip5
from claimloom.operators.joins import join_dimension
from claimloom.operators.shaping import build_grid, union_all

ALIGNMENT_COLUMNS = ("territory_id", "territory_name", "region_id", "state")
TERRITORY_REGION_KEY = ("territory_id", "region_id")
# Sales area columns, mapped to the label used at rollup levels that do not group by them.
TOTAL_LABELS = {
    "region_id": ALL,
    "region_name": "All Region",
    "territory_id": ALL,
    "territory_name": "All Territory",
}
AREA_LEVELS = {
    "TERRITORY": tuple(TOTAL_LABELS),
    "REGION": ("region_id", "region_name"),
    "NATIONAL": (),
}


def _group_by_zip(alignment: DataFrame) -> GroupedData:
    return (
        alignment.withColumn("zip5", normalise_zip5("zipcode"))
        .filter("zip5 IS NOT NULL")
        .groupBy("zip5")
    )


def deduplicate_alignment(alignment: DataFrame) -> DataFrame:
    """Keep the first row per ZIP, ordered by `ALIGNMENT_COLUMNS` with nulls last; `territories` > 1 indicates a conflict."""
    first_row = F.min(
        struct(
            *[asc_nulls_last_key(col(name)).alias(name) for name in ALIGNMENT_COLUMNS]
        )
    )
    return _group_by_zip(alignment).agg(
        *[first_row[name]["value"].alias(name) for name in ALIGNMENT_COLUMNS],
        size(collect_sorted_set("territory_id")).cast("bigint").alias("territories"),
    )


def build_zip_territory_lookup(alignment: DataFrame) -> DataFrame:
    """Map each assigned ZIP to the same territory that `deduplicate_alignment` selects."""
    return _group_by_zip(alignment.filter("territory_id IS NOT NULL")).agg(
        F.min("territory_id").alias("territory_id")
    )


def build_zip_region_lookup(alignment: DataFrame) -> DataFrame:
    """Map each assigned ZIP to its territory and the region from the same row, so a territory may span regions."""
    assigned_zips = deduplicate_alignment(alignment).filter("territory_id IS NOT NULL")
    return assigned_zips.select(
        "zip5", "territory_id", fill_unknown("region_id").alias("region_id")
    )


def get_territory_columns(df: DataFrame) -> list[str]:
    """Return the territory key columns in `df`, including the region if it was joined to `build_zip_region_lookup`."""
    return [name for name in TERRITORY_REGION_KEY if name in df.columns]


def build_territory_dimension(alignment: DataFrame) -> DataFrame:
    """Build one row per territory and region pair with an assigned ZIP, using the first name in sort order for each ID."""
    territory_dim = (
        build_zip_region_lookup(alignment).select(*TERRITORY_REGION_KEY).distinct()
    )
    for level in ("territory", "region"):
        names = alignment.groupBy(f"{level}_id").agg(
            F.min(f"{level}_name").alias(f"{level}_name")
        )
        territory_dim = join_dimension(territory_dim, names, f"{level}_id")
    return territory_dim.fillna(UNKNOWN)


def explode_sales_areas(territory_dim: DataFrame) -> DataFrame:
    """Explode each `build_territory_dimension` row into its territory, regional and national `area`.

    An extra national row with null keys ensures that the national level is reported even with no territories.
    """

    def build_area_struct(level: str) -> Column:
        fields = {
            name: col(name) if name in AREA_LEVELS[level] else lit(total_label)
            for name, total_label in TOTAL_LABELS.items()
        }
        return struct(alias_columns(level=lit(level), **fields))

    areas = territory_dim.select(
        *TERRITORY_REGION_KEY,
        explode(array(*map(build_area_struct, AREA_LEVELS))).alias("area"),
    )
    return union_all(
        [
            areas,
            build_grid(
                territory_dim.sparkSession, area=array(build_area_struct("NATIONAL"))
            ),
        ]
    )


def with_territory(
    df: DataFrame, zip_code: Column, territories: DataFrame
) -> DataFrame:
    """Add the territory columns for a five-digit ZIP; they are null if the ZIP has no match."""
    return join_dimension(df.withColumn("zip5", zip_code), territories, "zip5").drop(
        "zip5"
    )
