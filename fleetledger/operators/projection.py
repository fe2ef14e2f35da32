"""An optimiser barrier that keeps a projection from being re-evaluated downstream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

from fleetledger.functions import ColumnOrName


def select_with_barrier(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``columns`` and block pushdown of downstream filters and projections.

    Predicate pushdown inlines the projected expressions into the filter, so a string would be
    parsed again for each predicate on its value. Branches that start here also keep an identical
    subplan, which lets them reuse its shuffles instead of rescanning. The single-row generator
    runs inside whole-stage codegen, and scans still read only the referenced columns.
    """
    return df.select(*columns).select(inline(array(struct("*"))))
