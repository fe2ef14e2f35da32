"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns, recomputing ``n_chars`` when the text changes. Every stage accepts
nulls in any column, duplicate rows, extra columns and empty input.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, size, struct, when

from fleetledger.llm.documents import read_table, get_tokenizer_path
from fleetledger.llm.jaccard_join import drop_near_duplicates
from fleetledger.llm.line_dedup import remove_repeated_lines
from fleetledger.llm.packing import split_into_pieces, pack_pieces
from fleetledger.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    SECRET_RANKS,
    score_quality,
)
from fleetledger.llm.secret_scan import find_secrets
from fleetledger.operators.projection import select_with_barrier
from fleetledger.sources.workspace import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including null and empty texts."""
    scored = score_quality(
        _nest_original_columns(docs), read_table(spark, sf_dir, "labels")
    )
    return _restore_original_columns(
        scored.filter(col("predicted") == 1), changed=lit(False)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents emptied as a result."""
    cleaned = select_with_barrier(
        remove_repeated_lines(_nest_original_columns(docs)),
        "text",
        "removed_lines",
        "original",
    )
    changed = size("removed_lines") > 0
    return _restore_original_columns(
        cleaned.filter(~changed | col("text").rlike(r"\S")), changed
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document, with the lowest ID, per cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask detected secrets. No documents are dropped, and null text stays null."""
    scanned = find_secrets(
        _nest_original_columns(docs), get_tokenizer_path(SECRET_RANKS), mask="[SECRET]"
    )
    return _restore_original_columns(scanned, changed=size("secrets") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``ids`` and position in a 4096-token sequence."""
    pieces = split_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pack_pieces(pieces, pool_pieces=5000).withColumn("ids_crc32", crc32("ids"))


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_original_columns(docs: DataFrame) -> DataFrame:
    """Nest the input, with text blanked, in ``original`` so result columns cannot overwrite it."""
    original = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", original.alias("original"))


def _restore_original_columns(df: DataFrame, changed: Column) -> DataFrame:
    """Flatten ``original`` with the current ``text``, updating ``n_chars`` for changed rows."""
    row = col("original").withField("text", col("text"))
    original_schema = df.schema["original"].dataType
    if "n_chars" in original_schema.names:
        length = F.length("text").cast(original_schema["n_chars"].dataType)
        row = row.withField("n_chars", when(changed, length).otherwise(row["n_chars"]))
    return df.select(row.alias("row")).select("row.*")
