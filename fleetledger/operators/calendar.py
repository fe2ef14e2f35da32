"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from fleetledger.functions.exact import coalesce_zero


def fill_missing_dates(
    df: DataFrame, keys: Sequence[str], date_col: str, until: Column | None = None
) -> DataFrame:
    """Add a zero-filled row for each missing date between a key's first and last dates.

    ``df`` must have one row per key and non-null date, and all other columns must be numeric. If
    given, ``until`` is evaluated on each key's last row and extends its series through that date.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    if until is not None:
        next_date = coalesce(next_date, date_add(until, 1))
    measures = (
        when(col("_offset") == 0, col(name)).otherwise(0).alias(name)
        for name in df.drop(*keys, date_col).columns
    )
    return (
        df.withColumn("_quiet_days", coalesce_zero(datediff(next_date, date_col) - 1))
        .withColumn("_offset", explode(sequence(lit(0), "_quiet_days")))
        .select(*keys, date_add(date_col, "_offset").alias(date_col), *measures)
    )
