"""The four aggregation levels at which payer metrics are reported."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    inline,
    lit,
    struct,
    transform,
    when,
)

from claimloom.functions.columns import alias_columns
from claimloom.functions.labels import ALL, fill_unknown
from claimloom.operators.joins import join_dimension
from claimloom.operators.shaping import explode_combinations, unpivot

FINEST, NATIONAL = "TERRITORY_PAYER", "NATIONAL"
LEVELS = {
    FINEST: ("territory_id", "payer"),
    "PAYER_ALL_TERRITORY": ("payer",),
    "TERRITORY_ALL_PAYER": ("territory_id",),
    NATIONAL: (),
}
CELL_KEY = ("level", "territory_id", "payer")
ACCOUNT_CELL_KEY = (*CELL_KEY, "account_type", "account_npi")


def explode_levels(df: DataFrame) -> DataFrame:
    """Duplicate each row for every level, setting the dimensions that the level does not group by to 'ALL'.

    Grouping the result by `CELL_KEY` computes all levels in one aggregation, with exact distinct counts.
    """
    rollup_columns = {
        column: when(
            col("level").isin(
                [level for level, keys in LEVELS.items() if column in keys]
            ),
            col(column),
        ).otherwise(ALL)
        for column in LEVELS[FINEST]
    }
    return explode_combinations(df, level=LEVELS).withColumns(rollup_columns)


def distinct_member_cells(df: DataFrame, *member_keys: str) -> DataFrame:
    """Return one row per member and `CELL_KEY` it occurs in, so that a row count is a distinct member count.

    A member has at most territories times payers cells. They are collected in one shuffle and
    rolled up within the array, which avoids shuffling the member again for every level.
    """

    def roll_up_cells(level: str) -> Column:
        def to_level_cell(finest_cell: Column) -> Column:
            keys = {
                name: finest_cell[name] if name in LEVELS[level] else lit(ALL)
                for name in LEVELS[FINEST]
            }
            return struct(alias_columns(level=lit(level), **keys))

        return array_distinct(transform("cells", to_level_cell))

    member_cells = df.groupBy(*member_keys).agg(
        collect_set(struct(*LEVELS[FINEST])).alias("cells")
    )
    return member_cells.select(
        *member_keys, inline(concat(*map(roll_up_cells, LEVELS)))
    )


def explode_account_levels(
    df: DataFrame, provider_column: str, organization_column: str
) -> DataFrame:
    """Apply `explode_levels` for both the row's provider and its organisation, for grouping by `ACCOUNT_CELL_KEY`."""
    account_columns = {
        "HCP": fill_unknown(provider_column),
        "HCO": fill_unknown(organization_column),
    }
    return explode_levels(unpivot(df, "account_type", "account_npi", account_columns))


def enrich_claims(
    claims: DataFrame, directory: DataFrame, plan_payers: DataFrame
) -> DataFrame:
    """Add the territory and employer of each claim's provider and the payer of its plan."""
    enriched = join_dimension(
        claims, directory.select("npi", "territory_id", "hco_npi"), "npi"
    )
    enriched = join_dimension(
        enriched, plan_payers.select("plan_id", "payer"), "plan_id"
    )
    return enriched.withColumns({name: fill_unknown(name) for name in LEVELS[FINEST]})
