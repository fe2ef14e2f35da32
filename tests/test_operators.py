"""Tests comparing operators to brute-force results, with and without hot key splitting."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif, timestamp_seconds

from fleetledger.operators import intervals
from fleetledger.operators.groups import with_earliest, with_group_aggregates
from fleetledger.operators.joins import salted_left_join, add_membership_flags
from fleetledger.operators.key_filter import filter_possible_matches
from fleetledger.operators.ranking import top_k, compute_rank_counts
from fleetledger.operators.running import (
    over_following,
    over_preceding,
    add_running_aggregates,
    cumulative,
)
from fleetledger.operators.skew import HotKeys, find_hot_keys
from fleetledger.operators.versions import as_of_join, get_latest_records
from tests.by_hand import group_by
from tests.compare import assert_rows, collect_rows

HALF_HOUR = 1800


def _make_spans() -> list[tuple]:
    """Generate distinct intervals on a coarse grid so that many touch, nest or share a start."""
    rng = random.Random(3)
    spans = {}
    for _ in range(300):
        start = rng.randrange(-40, 200) * HALF_HOUR
        end = start + rng.choice([1, 1, 1, 2, 3, 20]) * HALF_HOUR
        spans[rng.choice("aaabcdef"), start, end] = rng.randrange(23) * HALF_HOUR
    spans["a", 0, 253402300799] = 5 * HALF_HOUR
    return [(*span, known_s) for span, known_s in spans.items()]


SPANS = _make_spans()


def _find_overlapping_spans(span: tuple) -> list[tuple]:
    key, start, end, _ = span
    return [
        other
        for other in SPANS
        if other[0] == key and other[1] < end and start < other[2]
    ]


@pytest.fixture
def spans(spark):
    return spark.createDataFrame(
        SPANS, "key string, start_s bigint, end_s bigint, known_s bigint"
    )


@pytest.fixture(params=[(), ("a",)], ids=["whole", "split"])
def hot(request):
    return HotKeys("key", request.param)


def test_find_hot_keys_detects_frequent_keys(spark):
    key = expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END")
    df = spark.range(150_000).select(key.alias("key"))
    assert find_hot_keys(df, "key") == HotKeys("key", (-1,))
    assert not find_hot_keys(df, "key", min_rows=100_000)


def test_estimated_row_count_includes_null_keys(spark):
    hot_keys = find_hot_keys(
        spark.range(150_000).selectExpr("string(NULL) AS key"), "key"
    )
    assert not hot_keys
    assert hot_keys.table_rows == pytest.approx(150_000, rel=0.1)


def test_with_earliest_adds_minimum_time_per_key(spans, hot):
    df = spans.select(nullif("key", lit("b")).alias("key"), "start_s")
    expected = [
        (key, start, min(span[1] for span in SPANS if span[0] == key) if key else None)
        for key, start in collect_rows(df)
    ]
    assert_rows(with_earliest(df, "start_s", hot), expected)


def test_covered_seconds_does_not_double_count_overlaps(spans, hot):
    df = spans.filter(col("end_s") < 300 * HALF_HOUR)
    slots = {
        (key, (datetime(1970, 1, 1) + timedelta(seconds=ts)).date().replace(day=1), ts)
        for key, start, end, _ in collect_rows(df)
        for ts in range(start, end, HALF_HOUR)
    }
    slot_counts = Counter(slot[:2] for slot in slots)
    expected = [
        (*key_and_month, count * HALF_HOUR)
        for key_and_month, count in slot_counts.items()
    ]
    assert_rows(
        intervals.covered_seconds_by_month(df.union(df), ["key"], hot), expected
    )


def test_membership_flags_are_exact_when_half_the_keys_are_unmatched(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS word", "nullif(id % 5, 4) AS number"
    )
    words_df = spark.range(0, 200_000, 2).selectExpr("string(id) AS word")
    numbers_df = spark.createDataFrame(
        [(0,), (0,), (1,), (2,), (None,)], "number bigint"
    )
    flagged_df = add_membership_flags(
        df.union(df), has_word=words_df, has_number=numbers_df
    )
    actual = flagged_df.groupBy(
        expr("int(word) % 2"), "number", "has_word", "has_number"
    ).count()
    expected = [
        (is_odd, number, not is_odd, number in (0, 1, 2), 40_000)
        for is_odd in (0, 1)
        for number in (0, 1, 2, 3, None)
    ]
    assert_rows(actual, expected)


def test_salted_left_join_matches_unsalted_join(spark, spans, hot):
    left_df = spark.createDataFrame(
        [("a",), ("a",), ("b",), ("unlisted",), (None,)], "key string"
    )
    assert_rows(
        salted_left_join(left_df, spans, hot), left_df.join(spans, "key", "left")
    )


def test_running_aggregates(spark, hot):
    points = {(key, start): end for key, start, end, _ in SPANS}
    rows = [(key, ts, value) for (key, ts), value in points.items()]
    result_df = add_running_aggregates(
        spark.createDataFrame(rows, "key string, at bigint, value bigint"),
        ["key"],
        "at",
        hot,
        highest=over_preceding(F.max, "value"),
        total=cumulative(F.sum, "value"),
        lowest=over_following(F.min, "value"),
    )
    expected = [
        (
            key,
            ts,
            value,
            max((v for k, t, v in rows if k == key and t < ts), default=None),
            sum(v for k, t, v in rows if k == key and t <= ts),
            min((v for k, t, v in rows if k == key and t > ts), default=None),
        )
        for key, ts, value in rows
    ]
    assert_rows(result_df, expected)


def test_count_overlaps_on_candidates_matches_brute_force(spans, hot):
    candidates_df = intervals.find_overlap_candidates(spans, ["key"], hot)
    counts_df = intervals.count_overlaps(candidates_df, ["key"], hot).filter(
        "overlaps > 1"
    )
    expected = [(*span, len(_find_overlapping_spans(span))) for span in SPANS]
    assert_rows(counts_df, [row for row in expected if row[-1] > 1])


def test_count_known_overlaps_is_point_in_time_correct(spans, hot):
    known_df = spans.withColumn("known_at", timestamp_seconds("known_s"))
    counts_df = intervals.count_known_overlaps(known_df, ["key"], "known_at", hot).drop(
        "known_at"
    )
    expected = [
        (*span, sum(other[3] <= span[3] for other in _find_overlapping_spans(span)))
        for span in SPANS
    ]
    assert_rows(counts_df, expected)


def test_peak_concurrency(spans):
    expected = []
    for key, group in group_by(SPANS, lambda span: span[0]).items():
        active = {
            ts: sum(start <= ts < end for _, start, end, _ in group)
            for _, ts, _, _ in group
        }
        peak = max(active.values())
        expected.append(
            (key, len(group), peak, min(ts for ts in active if active[ts] == peak))
        )
    assert_rows(intervals.peak_concurrency(spans, ["key"]), expected)


def test_rank_counts_handle_mixed_signs_magnitudes_and_null_keys(spark):
    rng = random.Random(4)
    values = [None, -1e9, -2.0, -1e-6, 0.0, 1.0, 1.0001, 1.0002, 7.5, 1e12]
    rows = [(rng.choice(["a", None]), rng.choice(values)) for _ in range(80)]
    counts_df = compute_rank_counts(
        spark.createDataFrame(rows, "key string, v double"), ["key"], "v"
    )
    expected = []
    for key, value in {row for row in rows if row[1] is not None}:
        group_values = [v for k, v in rows if k == key and v is not None]
        below = sum(v < value for v in group_values)
        above = sum(v > value for v in group_values)
        expected.append((key, value, group_values.count(value), below, above))
    assert_rows(counts_df, expected)


def test_top_k_breaks_ties_and_puts_nulls_last(spark):
    rows = [("c", None), (None, 5), ("b", 5), ("B", 5), ("a", 1)]
    top_df = top_k(
        spark.createDataFrame(rows, "name string, score int"), 4, "score", ["name"]
    )
    assert collect_rows(top_df) == [("B", 5), ("b", 5), (None, 5), ("a", 1)]


def test_get_latest_records_breaks_ties_by_greatest_column_values(spark):
    rows = [
        ("k", "z", "z", 1),
        ("k", None, "z", 2),
        ("k", "10", "b", 2),
        ("k", "9", None, 2),
    ]
    uploads_df = spark.createDataFrame(
        [*rows, (None, "a", "a", 3)], "key string, a string, b string, uploaded_at int"
    )
    assert collect_rows(get_latest_records(uploads_df, "key")) == [("k", "9", None, 2)]


def test_as_of_join(spark, hot):
    events = [(key, start) for key, start, _, _ in SPANS] * 2 + [(None, 0)]
    versions = {
        (key, end): known_s or None for key, _, end, known_s in SPANS[:60] if key != "f"
    }

    def to_df(rows: list[tuple], schema: str):
        return spark.createDataFrame(rows, schema).withColumn(
            "at", timestamp_seconds("at")
        )

    joined_df = as_of_join(
        to_df(events, "key string, at bigint"),
        to_df(
            [(*key, rate) for key, rate in versions.items()],
            "key string, at bigint, rate int",
        ),
        "at",
        hot,
    )
    expected = []
    for key, ts in events:
        latest = max((v for v in versions if v[0] == key and v[1] <= ts), default=None)
        expected.append(
            (key, datetime(1970, 1, 1) + timedelta(seconds=ts), versions.get(latest))
        )
    assert_rows(joined_df, expected)


def test_group_aggregates(spans):
    groups = group_by(SPANS, lambda span: span[0])
    expected = [
        (*span, len(groups[span[0]]), min(groups[span[0]])[1]) for span in SPANS
    ]
    aggregates = {"spans": F.count("*"), "first_s": F.min("start_s")}
    assert_rows(
        with_group_aggregates(spans, ["key"], "start_s", **aggregates), expected
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    filtered_df = filter_possible_matches(df, keys_df)
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() < 20_050
