"""Register Parquet directories as tables with inferred schemas."""

import logging
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import takewhile
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit, stack

from fleetledger.sources.tables import quoted, register_folder

log = logging.getLogger(__name__)


def crawl(
    spark: SparkSession, table_paths: Mapping[str, str], in_catalog: bool = True
) -> list[str]:
    """Register each directory as a table in the current database and return the registered names.

    The schema is merged across all files and includes ``name=value`` partition columns. Crawl
    again to pick up new columns, which read as null for rows written without them. Directories
    with no files yet are skipped, and data files are never modified. If ``in_catalog`` is false,
    temporary views are created instead of catalog tables.
    """
    registered = []
    for name, path in table_paths.items():
        try:
            df = spark.read.parquet(path, mergeSchema=True)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            log.warning(
                "%s holds no Parquet files, so %s is not registered", path, name
            )
            continue
        if in_catalog:
            register_folder(
                spark, name, path, df.schema.toDDL(), _get_partition_columns(df)
            )
        else:
            df.createOrReplaceTempView(name)
        registered.append(name)
    return registered


def _get_partition_columns(df: DataFrame) -> list[str]:
    parent_dirs = reversed(unquote(df.inputFiles()[0]).split("/")[:-1])
    partition_dirs = takewhile(lambda name: "=" in name, parent_dirs)
    partition_keys = {unquote(name.split("=")[0]) for name in partition_dirs}
    return [column for column in df.columns if column in partition_keys]


def describe_tables(spark: SparkSession, table_names: Iterable[str]) -> DataFrame:
    """Return one row per column of the given tables, with its type, row count and null count."""
    schema = (
        "table_name string, column_name string, data_type string, is_partition boolean, "
        "row_count bigint, null_count bigint"
    )
    table_stats = (_describe_table(spark, name) for name in table_names)
    return reduce(
        DataFrame.union, table_stats, spark.createDataFrame([], schema).limit(0)
    )


def _describe_table(spark: SparkSession, table: str) -> DataFrame:
    exprs = []
    columns = spark.catalog.listColumns(table)
    for column in columns:
        metadata = (table, column.name, column.dataType, column.isPartition)
        exprs += [
            *map(lit, metadata),
            count("*"),
            count_if(isnull(quoted(column.name))),
        ]
    return spark.table(table).agg(stack(lit(len(columns)), *exprs))
