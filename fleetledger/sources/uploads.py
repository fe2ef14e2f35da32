"""Batch and streaming readers for a data folder.

Each dataset is either a folder of CSV files with headers, ``<dataset>/``, or a Parquet archive of
such files, ``<dataset>.parquet``, with the landing time of each row's file in ``uploaded_at``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, concat, lit, ltrim
from pyspark.sql.types import StructType, TimestampType

from fleetledger.datasets import (
    DATASETS,
    Dataset,
    InputError,
    MissingColumnsError,
    require_columns,
)
from fleetledger.plans.files import validate_files, parse_valid_files
from fleetledger.sources.csv_files import LANDING_TIME, inspect_files
from fleetledger.sources.storage import Folder, join

_FILE_ARCHIVE = "raw_files.parquet"


class AmbiguousInputError(InputError):
    """Raised when a data folder has multiple, possibly conflicting, sources for the same data."""

    def __init__(self, folder: str, names: Sequence[str]):
        super().__init__(
            f"{folder} holds both {' and '.join(names)}; keep only one of them there"
        )


def find_source(spark: SparkSession, data_dir: str, dataset: Dataset) -> str | None:
    """Return the name of the dataset's single archive or folder, or None if there is none."""
    folder = Folder(spark, data_dir)
    sources = list(filter(folder.has, (dataset.archive, *dataset.folders)))
    if len(sources) > 1:
        raise AmbiguousInputError(data_dir, sources)
    return sources[0] if sources else None


def read_uploads(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Read all rows of a dataset as strings, plus ``uploaded_at``; see ``Dataset.conform``.

    CSV files are validated eagerly: a missing required column or unbalanced quotes raise an error
    that names the file. Columns are resolved by name, so files may reorder them or add others.
    Quoted line breaks are preserved, but are read as LF in files with CRLF line endings.
    """
    source = find_source(spark, data_dir, dataset) or dataset.name
    if source == dataset.archive:
        return dataset.conform(_read_archive(spark, join(data_dir, source)), required)
    column_names = [*dataset.columns, *dataset.aliases]
    dfs = [
        dataset.conform(
            group.read(spark, column_names), required, origin=group.paths[0]
        )
        for group in inspect_files(spark, join(data_dir, source))
    ]
    if not dfs:
        raise MissingColumnsError(dataset.name, required or dataset.required)
    return reduce(DataFrame.union, dfs)


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet archive, treating ``uploaded_at`` as UTC even if it has no time zone."""
    schema = StructType()
    for column in spark.read.parquet(path).schema:
        is_upload_time = column.name == "uploaded_at"
        schema.add(column.name, TimestampType() if is_upload_time else column.dataType)
    return spark.read.schema(schema).parquet(path)


def stream_uploads(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the rows of a dataset as its files arrive.

    A micro-batch reads all pending files, or as many whole files as fit in ``max_batch_bytes``.

    Each CSV file is validated as a whole, so it must fit in a task's memory. A file with a missing
    required column or unbalanced quotes is rejected: all its rows are dropped, the batch's progress
    reports it in the ``rejected_<dataset>`` metric, and ``rejected_uploads`` lists it.
    """
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    source = find_source(spark, data_dir, dataset) or dataset.name
    if source == dataset.archive:
        return dataset.conform(
            reader.schema(dataset.upload_schema).parquet(join(data_dir, source))
        )
    files_df = validate_files(_load_whole_text(reader, join(data_dir, source), dataset))
    rejected_files = collect_list(concat("file_path", lit(": "), "fault")).alias(
        "files"
    )
    return parse_valid_files(
        files_df.observe(f"rejected_{dataset.name}", rejected_files), dataset
    )


def rejected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV files that streams reject, with the reason in ``fault``."""
    files_df = validate_files(read_whole_files(spark, data_dir))
    return files_df.select("file_path", "dataset", "fault").dropna(subset=["fault"])


def read_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each small CSV file as one row of path, dataset, CSV text and upload time.

    Files come either from the ``raw_files.parquet`` archive or from all dataset folders.
    """
    columns = ("file_path", "dataset", "csv_text", "uploaded_at")
    folder = Folder(spark, data_dir)
    datasets_by_folder = {
        name: dataset
        for dataset in DATASETS
        for name in dataset.folders
        if folder.has(name)
    }
    if folder.has(_FILE_ARCHIVE):
        if datasets_by_folder:
            raise AmbiguousInputError(data_dir, [_FILE_ARCHIVE, *datasets_by_folder])
        files_df = _read_archive(spark, join(data_dir, _FILE_ARCHIVE))
        return require_columns(files_df, columns, _FILE_ARCHIVE).select(*columns)
    if not datasets_by_folder:
        raise FileNotFoundError(f"{data_dir} holds no uploaded files")
    dfs = (
        _load_whole_text(spark.read, join(data_dir, name), datasets_by_folder[name])
        for name in datasets_by_folder
    )
    return reduce(DataFrame.union, dfs)


def _load_whole_text(reader, path: str, dataset: Dataset) -> DataFrame:
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_path"),
        lit(dataset.name).alias("dataset"),
        ltrim("value", lit("\ufeff")).alias("csv_text"),
        col(LANDING_TIME).alias("uploaded_at"),
    )
