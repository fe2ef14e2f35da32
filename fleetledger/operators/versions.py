"""Deduplication and as-of joins for versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, isnull, last, struct

from fleetledger.operators.joins import salt_join_inputs
from fleetledger.operators.skew import HotKeys


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key, comparing ``columns`` in order with nulls lowest."""
    max_rows = df.groupBy(*keys).agg(F.max(struct(*columns)).alias("winner"))
    return max_rows.select(*keys, "winner.*")


def get_latest_records(uploads: DataFrame, key: str) -> DataFrame:
    """Return the latest uploaded record per non-null key, keeping the greatest row on ties."""
    attributes = [name for name in uploads.columns if name not in (key, "uploaded_at")]
    latest = get_max_row_per_key(
        uploads.dropna(subset=[key]), [key], ["uploaded_at", *attributes]
    )
    return latest.select(*uploads.columns)


def deduplicate_per_upload(uploads: DataFrame, key: str) -> DataFrame:
    """Deduplicate to one record per non-null key and upload, keeping the greatest row."""
    dedup_keys = [key, "uploaded_at"]
    return get_max_row_per_key(
        uploads.dropna(subset=dedup_keys), dedup_keys, uploads.drop(*dedup_keys).columns
    )


def as_of_join(
    events: DataFrame, versions: DataFrame, time_col: str, hot: HotKeys
) -> DataFrame:
    """Join each event to its key's latest version at or before ``time_col``, or nulls if none.

    The join key is ``hot.column``. Versions must be unique by key and time, with neither null.
    Both sides are unioned and sorted by time in one shuffle, avoiding a range join. A hot key's
    events are salted across tasks, and its versions are replicated to each.
    """
    attributes = versions.drop(hot.column, time_col).columns
    changes = versions.select(
        hot.column, time_col, struct(*attributes).alias("_version")
    )
    combined = DataFrame.unionByName(
        *salt_join_inputs(events, changes, hot), allowMissingColumns=True
    )
    is_event = isnull("_version")
    as_of_window = (
        Window.partitionBy(hot.column, "_salt")
        .orderBy(asc_nulls_first(time_col), is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        combined.withColumn(
            "_in_force", last("_version", ignorenulls=True).over(as_of_window)
        )
        .filter(is_event)
        .select(*events.columns, "_in_force.*")
    )
