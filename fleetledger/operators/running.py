"""Skew-aware running aggregates that spread hot keys across tasks.

A plain window sorts all rows of a key in one task. Here the sort range is split into slices: each
slice is pre-aggregated, the few partial aggregates per key are accumulated, and each slice's window
is then seeded with the aggregate of the slices before it.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_first, desc_nulls_first, isnotnull

from fleetledger.functions import ColumnOrName, as_column
from fleetledger.operators.skew import HotKeys

Aggregate = Callable[[str], Column]


class RunningMeasure(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a value over the preceding or following rows."""

    aggregate: Aggregate
    value: ColumnOrName
    descending: bool = False
    inclusive: bool = False


def over_preceding(aggregate: Aggregate, value: ColumnOrName) -> RunningMeasure:
    """Define an aggregate over all preceding rows; null for the first row."""
    return RunningMeasure(aggregate, value)


def over_following(aggregate: Aggregate, value: ColumnOrName) -> RunningMeasure:
    """Define an aggregate over all following rows; null for the last row."""
    return RunningMeasure(aggregate, value, descending=True)


def cumulative(aggregate: Aggregate, value: ColumnOrName) -> RunningMeasure:
    """Define an aggregate over all preceding rows, the current row and its ties."""
    return RunningMeasure(aggregate, value, inclusive=True)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hot: HotKeys,
    **measures: RunningMeasure
) -> DataFrame:
    """Add one running aggregate per measure, partitioned by ``keys`` and ordered by ``time_col``.

    Times must be non-null, and unique per key for ``over_preceding`` and ``over_following``.
    Hot keys are sliced by hour.
    """
    if hot:
        return add_sliced_running_aggregates(
            df, keys, time_col, hot.hour_slice(time_col), **measures
        )
    return _apply_window_aggregates(
        _add_measure_inputs(df, measures), keys, time_col, measures
    )


def add_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_expr: Column,
    **measures: RunningMeasure
) -> DataFrame:
    """Like ``add_running_aggregates``, but with any ``order`` column and explicit slices.

    ``slice_expr`` must be non-decreasing in ``order``, or else null for all rows of a key.
    """
    sliced = _add_measure_inputs(df, measures).withColumn("_slice", slice_expr)
    slice_aggregates = (
        sliced.filter(isnotnull("_slice"))
        .groupBy(*keys, "_slice")
        .agg(
            *(measure.aggregate(name).alias(name) for name, measure in measures.items())
        )
    )
    exclusive = {
        name: measure._replace(inclusive=False) for name, measure in measures.items()
    }
    seed_rows = _apply_window_aggregates(slice_aggregates, keys, "_slice", exclusive)
    # A seed row has a null order column, so it sorts first in its slice in either direction.
    seeded = sliced.unionByName(seed_rows, allowMissingColumns=True)
    accumulated = _apply_window_aggregates(seeded, [*keys, "_slice"], order, measures)
    return accumulated.filter(isnotnull(order)).drop("_slice")


def _add_measure_inputs(
    df: DataFrame, measures: Mapping[str, RunningMeasure]
) -> DataFrame:
    return df.withColumns(
        {name: as_column(measure.value) for name, measure in measures.items()}
    )


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    measures: Mapping[str, RunningMeasure],
) -> DataFrame:
    def build_window(measure: RunningMeasure) -> WindowSpec:
        direction = desc_nulls_first if measure.descending else asc_nulls_first
        window = Window.partitionBy(*keys).orderBy(direction(order))
        if measure.inclusive:
            return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    return df.withColumns(
        {
            name: measure.aggregate(name).over(build_window(measure))
            for name, measure in measures.items()
        }
    )
