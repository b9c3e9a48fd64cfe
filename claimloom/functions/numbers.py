"""Ratios and percentages that handle zero and null denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from claimloom.functions.columns import ColumnLike, as_column

_EXACT_DECIMAL_TYPE = "decimal(22,0)"


def ratio(
    numerator: ColumnLike, denominator: ColumnLike, decimals: int | None = None
) -> Column:
    """Divide two integer columns, returning null if the denominator is 0.

    Rounds half away from zero, using decimal arithmetic to avoid floating-point error on ties.
    """
    if decimals is None:
        return try_divide(numerator, denominator)
    quotient = try_divide(
        as_column(numerator).cast(_EXACT_DECIMAL_TYPE),
        as_column(denominator).cast(_EXACT_DECIMAL_TYPE),
    )
    return F.round(quotient, decimals).cast("double")


def percent(
    numerator: ColumnLike, denominator: ColumnLike, decimals: int | None = None
) -> Column:
    return ratio(as_column(numerator).cast("bigint") * 100, denominator, decimals)
