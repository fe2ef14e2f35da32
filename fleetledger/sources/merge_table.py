"""A Parquet table with exactly-once batch merges.

Overwriting Parquet in place is not atomic: an interrupted job would lose rows, or apply its batch
twice on the next run. Instead, each batch is written to a new folder, and a small commit file then
records the table's active folders and the batches applied so far::

    data/<write>/part=<partition>/*.parquet
    commits/<version>.json

A table supports one writer at a time. Data is never deleted; see ``superseded_folders``.
"""

import json
from collections.abc import Callable, Container, Sequence
from dataclasses import asdict, dataclass, field, fields
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from fleetledger.functions.times import SECONDS_PER_DAY
from fleetledger.operators.key_filter import filter_possible_matches, split_by_keys
from fleetledger.sources.storage import Folder, join
from fleetledger.sources.tables import even_files
from fleetledger.sources.workspace import staged

PERIOD_S = 30 * SECONDS_PER_DAY
NUM_BUCKETS = 8

_SINGLE_PARTITION_EXPR = "0"
# Partition for rows whose partition expression evaluates to null.
_NULL_PARTITION = -1


def partition_by_period(seconds_expr: str) -> str:
    """Partition by the 30-day period of a SQL expression in epoch seconds."""
    return f"floor(({seconds_expr}) / {PERIOD_S})"


def partition_by_date(column: str) -> str:
    """Partition by the 30-day period of a date column."""
    return partition_by_period(f"unix_date({column}) * {SECONDS_PER_DAY}L")


def partition_by_hash(column: str, num_buckets: int) -> str:
    """Hash-partition into ``num_buckets``. Large buckets are still written and read in parallel."""
    return f"pmod(xxhash64({column}), {num_buckets})"


def partition_by_span(start: str, end: str) -> str:
    """Partition intervals by the 30-day period of their start.

    The few intervals longer than one period go to the null partition.
    """
    return (
        f"CASE WHEN {end} - {start} <= {PERIOD_S} THEN {partition_by_period(start)} END"
    )


class Batch(NamedTuple):
    """A batch ID. Numbers must increase within a source; sources may arrive in any order."""

    source: str
    number: int = 0


@dataclass
class _Commit:
    partition: str
    version: int = 0
    applied: dict[str, int] = field(default_factory=dict)
    layers: dict[str, list[str]] = field(default_factory=dict)

    def includes(self, batch: Batch) -> bool:
        return self.applied.get(batch.source, -1) >= batch.number

    def part_of_row(self) -> Column:
        return coalesce(expr(self.partition), lit(_NULL_PARTITION)).alias("part")


def _commit_file(version: int) -> str:
    return f"commits/{version:08d}.json"


class MergeTable:
    """A merge-on-read table with ``schema``, partitioned by the integer SQL ``partition_expr``.

    Partitioning is fixed when the table is created. A batch writes only its own rows, as a new
    layer in each affected partition. A partition that already has ``max_layers`` layers is instead
    compacted into one.

    ``combine`` reduces the rows that share ``keys``, and must give the same result however they
    are split; without it, the table is append-only. A read combines only the keys in a partition's
    delta layers, and passes the rest of its base (first) layer through without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: str = _SINGLE_PARTITION_EXPR,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        keys: Sequence[str] = (),
        max_layers: int = 32,
    ):
        if combine and max_layers > 1 and not keys:
            raise ValueError("a table that combines several layers needs their keys")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partition = partition_expr
        self._combine = combine
        self._keys = keys
        self._max_layers = max_layers
        versions = (
            int(name.removesuffix(".json")) for name in self._folder.names("commits")
        )
        self._version = max(versions, default=0)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows of ``df`` belong to."""
        return {
            row.part
            for row in df.select(self._latest().part_of_row()).distinct().collect()
        }

    def partitions_meeting(
        self, intervals_df: DataFrame, start: str, end: str
    ) -> set[int]:
        """Return the ``partition_by_span`` partitions whose rows may overlap ``intervals_df``."""
        bounds_df = intervals_df.groupBy(expr(partition_by_period(start))).agg(
            F.max(expr(partition_by_period(end)))
        )
        period_ranges = [
            range(first - 1, last + 1) for first, last in bounds_df.collect()
        ]
        stored_partitions = map(int, self._latest().layers)
        return {
            _NULL_PARTITION,
            *(
                part
                for part in stored_partitions
                if any(part in periods for periods in period_ranges)
            ),
        }

    def read(
        self, partitions: Container[int] | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest committed snapshot, optionally pruned to the given partitions.

        With ``near``, the scan is filtered to rows that match one of its rows, plus some false
        positives. Its columns must be a subset of the table's ``keys``, if the table has any.
        """

        def scan(folders: list[str]) -> DataFrame:
            df = self._scan(folders)
            return (
                filter_possible_matches(df, near)
                if folders and near is not None
                else df
            )

        passthrough_dirs = []
        base_dirs = []
        delta_dirs = []
        for part, folders in self._latest().layers.items():
            if partitions is not None and int(part) not in partitions:
                continue
            if self._combine and len(folders) > 1:
                base_dirs = base_dirs + folders[:1]
                delta_dirs = delta_dirs + folders[1:]
            else:
                passthrough_dirs += folders
        if not delta_dirs:
            return scan(passthrough_dirs)
        changed_df, unchanged_df = split_by_keys(
            scan(base_dirs), self._scan(delta_dirs).select(*self._keys)
        )
        return unchanged_df.union(scan(passthrough_dirs)).unionByName(
            self._combine(changed_df.union(scan(delta_dirs)))
        )

    def merge(self, batch: Batch, df: DataFrame) -> None:
        """Merge ``df``, which must have unique keys, unless ``batch`` was already applied."""
        commit = self._latest()
        if commit.includes(batch):
            return
        to_compact = {
            int(p)
            for p, folders in commit.layers.items()
            if len(folders) >= self._max_layers
        }
        if not to_compact or commit.partition == _SINGLE_PARTITION_EXPR:
            self._rewrite(batch, to_compact, df)
        else:
            with staged(df) as staged_df:
                self._rewrite(
                    batch, to_compact & self.partitions_of(staged_df), staged_df
                )

    def _rewrite(self, batch: Batch, partitions: set[int], df: DataFrame) -> None:
        """Append ``df`` and compact ``partitions`` in one commit."""
        if partitions:
            df = self.read(partitions).unionByName(df)
            df = self._combine(df) if self._combine else df
        commit = self._latest()
        write_dir = f"data/{commit.version + 1:08d}-{uuid4().hex[:12]}"
        rebalanced_df = even_files(
            df.to(self._schema).select("*", commit.part_of_row()), "part"
        )
        rebalanced_df.write.partitionBy("part").parquet(
            join(self._folder.path, write_dir)
        )

        commit.layers = {
            p: folders
            for p, folders in commit.layers.items()
            if int(p) not in partitions
        }
        for name in self._part_folders(write_dir):
            commit.layers.setdefault(name.removeprefix("part="), []).append(
                join(write_dir, name)
            )
        commit.applied[batch.source] = batch.number
        commit.version += 1
        self._folder.publish_text(
            _commit_file(commit.version),
            json.dumps(asdict(commit)),
            join(write_dir, "_commit"),
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders, which a retention job can delete between runs."""
        active_dirs = {
            folder for folders in self._latest().layers.values() for folder in folders
        }
        write_dirs = [join("data", name) for name in self._folder.names("data")]
        stored_dirs = [
            join(write_dir, name)
            for write_dir in write_dirs
            for name in self._part_folders(write_dir)
        ]
        return [
            join(self._folder.path, folder)
            for folder in stored_dirs
            if folder not in active_dirs
        ]

    def _part_folders(self, write_dir: str) -> list[str]:
        return [
            name for name in self._folder.names(write_dir) if name.startswith("part=")
        ]

    def _latest(self) -> _Commit:
        while self._folder.has(_commit_file(self._version + 1)):
            self._version += 1
        if not self._version:
            return _Commit(self._partition)
        commit_data = json.loads(self._folder.read_text(_commit_file(self._version)))
        return _Commit(
            *(commit_data[commit_field.name] for commit_field in fields(_Commit))
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_cols = (
                lit(None).cast(col.dataType).alias(col.name) for col in self._schema
            )
            return self._spark.range(0).select(*null_cols).limit(0)
        paths = [join(self._folder.path, folder) for folder in folders]
        return self._spark.read.schema(self._schema).parquet(*paths)
