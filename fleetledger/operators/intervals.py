"""Operators on half-open time intervals, stored as rows covering ``[start_s, end_s)``.

None uses an interval self-join. Each runs a sweep line over start and end events, so the cost stays
near linear even if all intervals of a key overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_get,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    length,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from fleetledger.functions.times import (
    SECONDS_PER_DAY,
    date_to_epoch_seconds,
    month_number,
    month_start,
    period_number,
    utc_date,
)
from fleetledger.operators.joins import lookup
from fleetledger.operators.running import (
    over_following,
    over_preceding,
    add_running_aggregates,
    cumulative,
)
from fleetledger.operators.skew import HotKeys


def max_previous_end(window: WindowSpec, end_col: str = "end_s") -> Column:
    """Return the maximum end time of the preceding rows in ``window``; null for the first row."""
    return F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1))


def split_by_month(intervals: DataFrame) -> DataFrame:
    """Split intervals at UTC month boundaries and add each segment's ``month_start``."""
    first_day = utc_date("start_s")
    last_day = utc_date(col("end_s") - 1)
    month_offsets = sequence(lit(0), month_number(last_day) - month_number(first_day))
    segments = intervals.withColumn("_step", explode(month_offsets)).withColumn(
        "month_start", add_months(month_start(first_day), "_step")
    )
    clipped_bounds = {
        "start_s": greatest("start_s", date_to_epoch_seconds("month_start")),
        "end_s": least("end_s", date_to_epoch_seconds(add_months("month_start", 1))),
    }
    return segments.withColumns(clipped_bounds).drop("_step")


def covered_seconds_by_month(
    intervals: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Compute ``covered_s``, the seconds covered by any interval, per key and ``month_start``.

    Only the longest interval per start time matters, so hot keys are pre-aggregated to at most
    one interval per second. Other keys have too few intervals to justify the extra aggregation.
    """
    group_keys = [*keys, "month_start"]
    segments = split_by_month(intervals).select(*group_keys, "start_s", "end_s")
    if hot:
        hot_by_start = segments.filter(hot.is_hot()).groupBy(*group_keys, "start_s")
        non_hot_segments = segments.filter(~hot.is_hot().eqNullSafe(True))
        segments = non_hot_segments.union(hot_by_start.agg(F.max("end_s")))
    covered_until = max_previous_end(Window.partitionBy(*group_keys).orderBy("start_s"))
    added_seconds = greatest(col("end_s") - greatest("start_s", covered_until), lit(0))
    coverage = hot.partition(segments, *group_keys).withColumn("added", added_seconds)
    return coverage.groupBy(*group_keys).agg(F.sum("added").alias("covered_s"))


def peak_concurrency(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's interval count ``spans``, ``peak`` concurrency and first peak time ``peak_s``.

    Start and end events are netted per second and accumulated within each day. Only the daily net
    changes and peaks are then sorted per key.
    """
    events = stack(lit(2), "start_s", lit(1), "end_s", lit(-1)).alias("at", "change")
    deltas = (
        intervals.select(*keys, events)
        .groupBy(*keys, "at")
        .agg(
            count_if(col("change") > 0).alias("spans"), F.sum("change").alias("change")
        )
        .withColumn("day", period_number("at", SECONDS_PER_DAY))
    )
    day_window = Window.partitionBy("day", *keys).orderBy("at")
    earliest_peak = F.min(struct((-col("level")).alias("depth"), "at")).alias("best")
    daily_stats = (
        deltas.withColumn("level", F.sum("change").over(day_window))
        .groupBy("day", *keys)
        .agg(F.sum("spans").alias("spans"), F.sum("change").alias("net"), earliest_peak)
    )
    opening_level = F.sum("net").over(Window.partitionBy(*keys).orderBy("day")) - col(
        "net"
    )
    return (
        daily_stats.select(
            *keys,
            "spans",
            "best.at",
            (opening_level - col("best.depth")).alias("level")
        )
        .groupBy(*keys)
        .agg(F.sum("spans").alias("spans"), F.max("level").alias("peak"), earliest_peak)
        .select(*keys, "spans", "peak", col("best.at").alias("peak_s"))
    )


def find_overlap_candidates(
    intervals: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Return intervals that overlap another with the same key, plus all intervals of hot keys.

    Most intervals have no overlap, and one sort identifies them. Dropping them does not affect the
    overlap counts of the rest.
    """
    window = Window.partitionBy(*keys, "_slice").orderBy("start_s")
    overlaps_previous = max_previous_end(window) > col("start_s")
    overlaps_next = lead("start_s").over(window) < col("end_s")
    return (
        intervals.withColumn("_slice", hot.hour_slice("start_s"))
        .withColumn("_kept", hot.is_hot() | overlaps_previous | overlaps_next)
        .filter("_kept")
        .drop("_slice", "_kept")
    )


def count_overlaps(
    intervals: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    is_probe: Column | None = None,
) -> DataFrame:
    """Add ``overlaps``, the number of same-key intervals overlapping each row, including itself.

    Input rows must be distinct. An interval overlaps all that start before its end, except those
    that have ended by its start. If ``is_probe`` is given, only probe rows are returned and only
    non-probe rows are counted.
    """
    # Use half-second ticks so that an end sorts before a start in the same second.
    ticks = explode(array(col("start_s") * 2 + 1, col("end_s") * 2))
    is_end = col("_tick") == col("end_s") * 2
    is_counted, is_output = (
        (lit(True), lit(True)) if is_probe is None else (~is_probe, is_probe)
    )
    running_counts = add_running_aggregates(
        intervals.withColumn("_tick", ticks),
        keys,
        "_tick",
        hot,
        begun=cumulative(F.sum, (is_counted & ~is_end).cast("int")),
        ended=cumulative(F.sum, (is_counted & is_end).cast("int")),
    )
    overlaps = F.sum(when(is_end, col("begun")).otherwise(-col("ended")))
    return (
        running_counts.filter(is_output)
        .groupBy(*intervals.columns)
        .agg(overlaps.alias("overlaps"))
    )


def count_known_overlaps(
    intervals: DataFrame, keys: Sequence[str], known_at_col: str, hot: HotKeys
) -> DataFrame:
    """Like ``count_overlaps``, but count only intervals known as of each row's ``known_at_col``.

    Each key's distinct ``known_at_col`` times are ranked and grouped into aligned blocks of size
    1, 2, 4, ..., as in a Fenwick tree. Any prefix of the ranks decomposes into at most one block of
    each size, so an interval sums its overlaps within those blocks. This costs one row per interval
    and block size rather than one per pair.
    """
    time_ranks = add_running_aggregates(
        intervals.select(*keys, known_at_col).distinct(),
        keys,
        known_at_col,
        hot,
        turn=over_preceding(F.sum, lit(1)),
        later=over_following(F.sum, lit(1)),
    ).fillna(0, ["turn", "later"])
    levels = sequence(lit(0), length(F.bin(col("turn") + col("later") + 1)) - 1)
    containing_block = expr("shiftright(turn, level)")
    last_complete_block = expr("shiftright(turn + 1, level) - 1")
    block_roles = stack(
        lit(2), containing_block, lit(False), last_complete_block, lit(True)
    )
    block_intervals = (
        lookup(intervals, time_ranks, [*keys, known_at_col], hot=hot or None)
        .withColumn("level", explode(levels))
        .select(*intervals.columns, "level", block_roles.alias("block", "probe"))
        # An odd block is only ever needed as the second half of a block twice its size.
        .filter(bit_get("block", lit(0)) == 0)
    )
    block_counts = count_overlaps(
        block_intervals, [*keys, "level", "block"], hot, col("probe")
    )
    return block_counts.groupBy(*intervals.columns).agg(
        F.sum("overlaps").alias("overlaps")
    )
