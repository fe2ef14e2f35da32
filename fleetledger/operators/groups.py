"""Attach group aggregates to every row, using salting to handle skewed keys.

A window or a plain join would send a whole group to one task, so groups are split across salt
buckets. The aggregation shuffles only partial aggregates, and its result is replicated to each
bucket in use for the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from fleetledger.functions import ColumnOrName
from fleetledger.operators.skew import HotKeys

SALT_COLUMN = "_lane"
SALT_BUCKETS = 1024


def add_salt(df: DataFrame, salt_by: ColumnOrName) -> DataFrame:
    """Add ``SALT_COLUMN`` by hashing ``salt_by``, which should vary within a group."""
    return df.withColumn(
        SALT_COLUMN, pmod(xxhash64(salt_by), lit(SALT_BUCKETS)).cast("int")
    )


def aggregate_salted_groups(
    salted: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per group with its aggregates and the salt values it uses."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return salted.groupBy(*keys).agg(
        collect_set(SALT_COLUMN).alias(SALT_COLUMN), *agg_exprs
    )


def salted_join(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to per-group results derived from ``aggregate_salted_groups``."""
    return salted.join(
        groups.withColumn(SALT_COLUMN, explode(SALT_COLUMN)), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, dropping rows with null keys. Reads ``df`` twice."""
    salted = add_salt(df, salt_by)
    return salted_join(
        salted, aggregate_salted_groups(salted, keys, **aggregates), keys
    )


def with_earliest(df: DataFrame, time_col: str, hot_keys: HotKeys) -> DataFrame:
    """Add ``earliest``, the minimum ``time_col`` per ``hot_keys.column``, or null for a null key.

    Intended for mostly unique keys, where partial aggregation would save nothing. Rows are shuffled
    once. Only hot and null keys are salted, and the few hot keys are aggregated separately.
    """
    key = col(hot_keys.column)
    salt = pmod(F.hash(spark_partition_id(), *df.columns), SALT_BUCKETS)
    salted = df.withColumn(SALT_COLUMN, when(hot_keys.is_hot() | key.isNull(), salt))
    bucket_min = when(
        key.isNotNull(), F.min(time_col).over(Window.partitionBy(key, SALT_COLUMN))
    )
    with_bucket_min = (
        hot_keys.partition(salted, hot_keys.column, SALT_COLUMN)
        .withColumn("earliest", bucket_min)
        .drop(SALT_COLUMN)
    )
    if not hot_keys:
        return with_bucket_min
    hot_key_mins = (
        df.filter(hot_keys.is_hot()).groupBy(key).agg(F.min(time_col).alias("_overall"))
    )
    return with_bucket_min.join(
        broadcast(hot_key_mins), hot_keys.column, "left"
    ).select(*df.columns, coalesce("_overall", "earliest").alias("earliest"))
