"""Exact decimal arithmetic for published metrics.

Sums are kept as decimals and rounded once, so results do not depend on partitioning and equal
totals tie in every ranking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide

from fleetledger.functions import ColumnOrName, as_column

TOTAL_TYPE = "decimal(38,6)"


def coalesce_zero(col: ColumnOrName) -> Column:
    return coalesce(col, lit(0))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", numerator, denominator)


def round_total(total: ColumnOrName) -> Column:
    """Round an exact total to two decimal places (HALF_UP) and cast it to double."""
    return F.round(total, 2).cast("double")


def rounded_ratio(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an exact total by an integer count and round to two decimal places (HALF_UP).

    Returns null if ``count`` is zero. Spark divides maximum-precision decimals at scale 6, which
    would double-round 1.0049996 to 1.01. Limiting the total to 20 integer digits gives a result
    with scale 18, enough to round the mean of 10^12 amounts correctly.
    """
    return round_total(try_divide(as_column(total).cast("decimal(26,6)"), count))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def sum_as_decimal(metric: ColumnOrName) -> Column:
    """Sum a mart's double column using exact decimal arithmetic, then cast back to double."""
    return F.sum(as_column(metric).cast(TOTAL_TYPE)).cast("double")
