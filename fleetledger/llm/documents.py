"""Shared helpers for reading documents and adding result columns."""

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from fleetledger.functions import ColumnOrName, as_column
from fleetledger.sources.storage import join

MISSING_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def document_key() -> Column:
    """Build a sortable key that distinguishes documents with duplicate ids. Null ids sort last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MISSING_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("version"))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the key as ``doc``, nesting the input columns in ``row`` to avoid name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. It is evaluated once, regardless of downstream filters."""
    renames = {
        temp_column_name(): name
        for name in df.select(struct_col).schema[0].dataType.names
    }
    expanded = df.select("*", inline(array(struct_col)).alias(*renames))
    return expanded.drop(*renames.values()).withColumnsRenamed(renames)
