"""Validate and parse uploaded CSV files with varying headers.

``files`` has one row per file, as returned by ``read_whole_files``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    size,
    transform,
    when,
)

from fleetledger.datasets import DATASETS, Dataset
from fleetledger.functions.csv_text import (
    csv_fields,
    csv_header,
    csv_lines,
    split_csv_records,
    has_unclosed_quote,
)
from fleetledger.operators.projection import select_with_barrier

_SOURCE_COLUMNS = ("file_path", "uploaded_at")


def _canonical_column_name(name: Column) -> Column:
    alias_matches = (
        when((name == alias) & (col("dataset") == dataset.name), canonical_name)
        for dataset in DATASETS
        for alias, canonical_name in dataset.aliases.items()
    )
    return coalesce(*alias_matches, name)


def _with_header(files: DataFrame, *columns: str) -> DataFrame:
    """Add ``header`` (canonical column names) and ``missing`` (absent required columns)."""
    header = transform(csv_fields("first_line"), _canonical_column_name).alias("header")
    required_columns = coalesce(
        *(
            when(col("dataset") == dataset.name, lit(sorted(dataset.required)))
            for dataset in DATASETS
        ),
        array(),
    )
    first_lines = files.withColumn("first_line", csv_header("csv_text"))
    files_with_header = select_with_barrier(
        first_lines, "file_path", "dataset", *columns, header
    )
    return files_with_header.withColumn(
        "missing", array_except(required_columns, "header")
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Check each file for its dataset's required columns and list any that are missing."""
    is_accepted = size("missing") == 0
    return _with_header(files).select(
        "file_path",
        "dataset",
        when(~is_accepted, array_join("missing", ",")).alias("missing_columns"),
        is_accepted.alias("accepted"),
    )


def parse_file_records(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a dataset's accepted files into numbered data lines, mapping columns by name.

    Duplicate column names resolve to the first occurrence. Columns missing from a line or the
    header are null. Lines are rebalanced across partitions before parsing, so a large file does
    not cause a straggler task.
    """
    dataset_files = files.filter(col("dataset") == dataset.name)
    accepted = _with_header(dataset_files, "csv_text", "uploaded_at").filter(
        size("missing") == 0
    )
    lines = _extract_data_records(accepted, dataset, csv_lines("csv_text")).hint(
        "rebalance"
    )
    return _parse_records(lines, dataset)


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` and its validation error as ``fault`` (null if valid)."""
    message = concat(lit("missing columns: "), array_join("missing", ","))
    error = when(size("missing") > 0, message).when(
        has_unclosed_quote("csv_text"), "open quote"
    )
    return _with_header(files, "csv_text", "uploaded_at").withColumn("fault", error)


def parse_valid_files(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the valid files in the output of ``validate_files``, mapping columns by name."""
    records = _extract_data_records(
        files.filter(isnull("fault")), dataset, split_csv_records("csv_text")
    )
    return _parse_records(records, dataset).select(*dataset.columns, "uploaded_at")


def _extract_data_records(
    files: DataFrame, dataset: Dataset, records: Column
) -> DataFrame:
    """Return one row per non-header ``record``, with each dataset column set to its field index."""
    positions = (
        (array_position("header", name) - 1).cast("int").alias(name)
        for name in dataset.columns
    )
    numbered_records = posexplode_outer("records").alias("record_number", "record")
    return (
        files.select(*_SOURCE_COLUMNS, *positions, records.alias("records"))
        .select(*_SOURCE_COLUMNS, *dataset.columns, numbered_records)
        .filter(col("record_number") > 0)
    )


def _parse_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    values = (
        nullif(get("fields", name), lit("")).alias(name) for name in dataset.columns
    )
    parsed = records.withColumn("fields", csv_fields("record"))
    return parsed.select(*_SOURCE_COLUMNS, col("record_number").cast("long"), *values)
