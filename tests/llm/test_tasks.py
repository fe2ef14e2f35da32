"""Test size limits on the Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import col, rpad

from fleetledger.llm.tasks import MEGABYTE, map_batches, map_groups

_TEXTS, _TEXT_BYTES = 200, 100_000


def _make_texts(spark):
    text = rpad(col("id").cast("string"), _TEXT_BYTES, "x")
    return spark.range(_TEXTS, numPartitions=1).select("id", text.alias("text"))


def _max_batch_size(spark) -> int:
    def measure_batch(batch: pa.Array) -> pa.Array:
        return pa.array([batch.nbytes] * len(batch))

    size = map_batches(measure_batch, col("text"), "long", max_bytes=100 * MEGABYTE)
    return max(_make_texts(spark).select(size).collect())[0]


def test_batch_size_is_bounded_for_long_texts(spark):
    assert _max_batch_size(spark) < 5 * MEGABYTE


def test_respects_session_batch_size_limit(spark, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "1m"})
    assert _max_batch_size(spark) < 2 * MEGABYTE


def test_group_larger_than_batch_is_not_split(spark):
    def count_rows(group: pa.Table) -> pa.Table:
        return pa.table({"id": [len(group)]})

    groups = _make_texts(spark).groupBy(col("id") % 2)
    assert (
        map_groups(count_rows, groups, spark.range(0).schema).collect()
        == [(_TEXTS / 2,)] * 2
    )
