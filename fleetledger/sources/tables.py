"""Full-refresh Parquet tables, catalog registration, and CSV export of results."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    lit,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructField, StructType

from fleetledger.sources.csv_files import CSV_OPTIONS
from fleetledger.sources.storage import Folder, ScratchFolder, join

REPLACED = "_replaced"

_WRITE_PARALLELISM = 16
_RESULT_OPTIONS = CSV_OPTIONS | {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# SQL templates that serialize the types CSV does not support.
_TO_STRING_TEMPLATES = {
    **dict.fromkeys(
        ["array", "map", "struct", "variant"], "to_json({}, map('timeZone', 'UTC'))"
    ),
    **dict.fromkeys(["interval", "void"], "string({})"),
    "binary": "hex({})",
}


def file_per_folder(rows: DataFrame, column: str) -> DataFrame:
    """Repartition across all cores so that one task writes each of many small partition folders."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, column)


def even_files(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance rows so that each partition is written as a few files, or more if it is large.

    Spark splits a large partition based on its compressed size. Salting also spreads out large
    groups of identical rows, which compress to almost nothing.
    """
    salt = pmod(spark_partition_id(), _WRITE_PARALLELISM)
    return (
        rows.withColumn("_lane", salt).hint("rebalance", column, "_lane").drop("_lane")
    )


@contextmanager
def successor_of(spark: SparkSession, output_dir: str, name: str) -> Iterator[str]:
    """Yield a staging path that replaces ``output_dir/name`` when the block succeeds.

    If the block fails, the existing folder is unchanged. Otherwise it is moved to ``_replaced/``,
    where it remains recoverable until a retention job deletes it.
    """
    output = Folder(spark, output_dir)
    scratch = ScratchFolder(spark, output_dir)
    try:
        yield join(scratch.path, "new")
        if output.has(name):
            version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
            output.move(name, join(REPLACED, name, version))
        output.move(join(scratch.name, "new"), name)
    finally:
        scratch.discard()


def _safe_folder_name(column: str) -> Column:
    """Keep safe values unchanged; sanitize the rest and append a hash to keep them unique."""
    text = col(column)
    sanitized = left(regexp_replace(text, "[^A-Za-z0-9]+", "_"), lit(32))
    encoded = concat(sanitized, lit("~"), left(sha2(text, 256), lit(32)))
    return when(text.rlike(r"^[A-Za-z][A-Za-z -]{0,62}[A-Za-z]\z"), text).otherwise(
        encoded
    )


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table in an output folder, and the SQL names it is registered under.

    The schema is explicit so that an empty table can be read. A ``layout`` adds a shuffle to avoid
    writing one file per task and partition. Not every string is a valid folder name, so a
    ``free_text`` column stays in the data and the table is partitioned by a derived
    ``<name>_folder`` column instead.
    """

    folder: str
    schema: str
    names: tuple[str, ...] = ()
    partition_by: str | None = None
    layout: Callable[[DataFrame, str], DataFrame] | None = None
    free_text: bool = False

    @property
    def _partitions(self) -> list[str]:
        if not self.partition_by:
            return []
        return [f"{self.partition_by}_folder" if self.free_text else self.partition_by]

    @property
    def _stored_schema(self) -> str:
        return (
            f"{self.schema}, {self._partitions[0]} string"
            if self.free_text
            else self.schema
        )

    def write(self, rows: DataFrame, output_dir: str, replace: bool = True) -> None:
        """Write ``rows`` as the full table. Fail if it already exists and ``replace`` is false."""
        if self.layout:
            rows = self.layout(rows, self.partition_by)
        if self.free_text:
            rows = rows.withColumn(
                self._partitions[0], _safe_folder_name(self.partition_by)
            )
        writer = rows.write.partitionBy(*self._partitions)
        if not replace:
            return writer.parquet(join(output_dir, self.folder))
        with successor_of(rows.sparkSession, output_dir, self.folder) as path:
            writer.parquet(path)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        df = spark.read.schema(self._stored_schema).parquet(
            join(output_dir, self.folder)
        )
        return df.select(*StructType.fromDDL(self.schema).names)

    def register_view(self, spark: SparkSession, output_dir: str) -> None:
        """Register the table as a session temp view, without modifying the shared catalog."""
        df = self.read(spark, output_dir)
        for name in self.names or (self.folder,):
            df.createOrReplaceTempView(name)

    def register(self, spark: SparkSession, output_dir: str) -> None:
        """Register the table in the catalog's current database."""
        path = join(output_dir, self.folder)
        for name in self.names or (self.folder,):
            register_folder(spark, name, path, self._stored_schema, self._partitions)


def quoted(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def register_folder(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    partition_cols: Sequence[str],
) -> None:
    """Register a Parquet folder as an external table, replacing any existing one of that name."""
    _drop_existing_table(spark, name)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_cols))})"
        if partition_cols
        else ""
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema}) USING parquet {partition_clause} LOCATION :location",
        args={"name": name, "location": Folder(spark, path).path},
    )
    if partition_cols:
        spark.catalog.recoverPartitions(name)


def _drop_existing_table(spark: SparkSession, name: str) -> None:
    spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} exists and is not an external table, so it is left as it is"
        )
    spark.sql(f"DROP TABLE {name}")


def export_result(df: DataFrame, output_dir: str, name: str) -> str:
    """Overwrite ``results/<name>`` with CSV files that have headers and sort by name in row order.

    Nested values are written as JSON, and binary values as hex strings.
    """
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(f"a result needs a plain folder name, not {name!r}")
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    csv_df = positional_df.selectExpr(*map(_as_csv_value, positional_df.schema)).toDF(
        *df.columns
    )
    # In a single-column result, a null would be written as an empty line, which readers skip.
    null_value = '""' if len(csv_df.columns) == 1 else ""
    with successor_of(df.sparkSession, output_dir, join("results", name)) as path:
        csv_df.write.options(**_RESULT_OPTIONS, nullValue=null_value).csv(path)
    return join(output_dir, "results", name)


def _as_csv_value(column: StructField) -> str:
    return _TO_STRING_TEMPLATES.get(column.dataType.typeName(), "{}").format(
        column.name
    )


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported result with ``schema``, leaving nested and binary values as strings."""
    csv_schema = StructType()
    for index, column in enumerate(schema):
        is_serialized = column.dataType.typeName() in _TO_STRING_TEMPLATES
        csv_schema.add(f"_{index}", "string" if is_serialized else column.dataType)
    reader = spark.read.schema(csv_schema).options(**_RESULT_OPTIONS, multiLine=True)
    return reader.csv(path).toDF(*schema.names)
