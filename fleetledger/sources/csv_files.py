"""Read CSV files with headers, failing rather than silently losing data.

Spark applies one file's header to all files. It also either truncates a field at a quoted line
break, or lets an unclosed quote consume the following rows. To avoid this, all files are scanned
line by line first, and each is then read with its own header and ``multiLine`` setting.
"""

import csv
import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    every,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    size,
    struct,
    trim,
    when,
)

from fleetledger.datasets import InputError
from fleetledger.functions.csv_text import has_unclosed_quote, is_strictly_quoted

# Shared by readers and writers: use RFC 4180 quoting and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
LANDING_TIME = "_metadata.file_modification_time"


class UnbalancedQuotesError(InputError):
    """Raised when a file has an unclosed quote, which makes its row boundaries ambiguous."""

    def __init__(self, paths: Sequence[str]):
        super().__init__(f"unbalanced quotes in {', '.join(sorted(paths))}")


class FileGroup(NamedTuple):
    """Files that share a header. Only files without quoted line breaks are splittable."""

    header: list[str]
    has_line_breaks: bool
    paths: list[str]

    def read(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Read the columns in ``names`` that exist in the header, plus ``uploaded_at``.

        If the header repeats a column name, the first occurrence is used.
        """
        schema = ", ".join(f"_{index} string" for index in range(len(self.header)))
        reader = spark.read.options(
            **CSV_OPTIONS, multiLine=self.has_line_breaks
        ).schema(schema)
        columns = (
            f"_{self.header.index(name)} AS {name}"
            for name in names
            if name in self.header
        )
        return reader.csv(_escape_glob_paths(self.paths)).selectExpr(
            *columns, f"{LANDING_TIME} uploaded_at"
        )


def inspect_files(spark: SparkSession, folder: str) -> list[FileGroup]:
    """Scan a folder recursively and group its non-blank files by header and multiline mode."""
    unclosed_quote_flag = when(has_unclosed_quote("value"), True)
    files_df = (
        _read_lines(spark, [folder])
        .filter(trim("value") != "")
        .groupBy("path")
        .agg(min_by("value", "place"), size(collect_set(unclosed_quote_flag)) > 0)
    )
    groups: dict[tuple, FileGroup] = {}
    for path, first_line, has_line_breaks in sorted(files_df.collect()):
        header = next(csv.reader([first_line]))
        new_group = FileGroup(header, has_line_breaks, [])
        groups.setdefault((*header, has_line_breaks), new_group).paths.append(
            unquote(path)
        )
    multiline_paths = [
        path
        for group in groups.values()
        if group.has_line_breaks
        for path in group.paths
    ]
    if multiline_paths:
        _require_balanced_quotes(spark, multiline_paths)
    return list(groups.values())


def _require_balanced_quotes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise ``UnbalancedQuotesError`` if any file has unbalanced or malformed quotes.

    Each line is validated after adding the quotes of fields that continue across its start or end.
    """
    quote_count = regexp_count("value", lit('"'))
    running_count = F.sum(quote_count).over(Window.partitionBy("path").orderBy("place"))
    prefix, suffix = (
        when(n % 2 == 1, '"').otherwise("")
        for n in (running_count - quote_count, running_count)
    )
    invalid_files = (
        _read_lines(spark, _escape_glob_paths(paths))
        .filter(col("value").contains('"'))
        .select(
            "path",
            quote_count.alias("quotes"),
            concat(prefix, "value", suffix).alias("completed"),
        )
        .groupBy("path")
        .agg(
            F.sum("quotes").alias("quotes"),
            every(is_strictly_quoted("completed")).alias("sound"),
        )
        .filter((col("quotes") % 2 == 1) | ~col("sound"))
        .collect()
    )
    if invalid_files:
        raise UnbalancedQuotesError([unquote(file.path) for file in invalid_files])


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    lines_df = spark.read.text(paths, recursiveFileLookup=True)
    return lines_df.select(
        "value", col("_metadata.file_path").alias("path"), position.alias("place")
    )


def _escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
