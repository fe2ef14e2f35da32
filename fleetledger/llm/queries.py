"""Queries that run the operators on a data directory and return compact, auditable results.

The directory contains ``documents.parquet`` (``doc_id``, ``text``), ``labels.parquet`` (``doc_id``,
``quality``) and ``pages.parquet`` (``page_id``, ``url``, ``html``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from fleetledger.llm.block_training import train_weights
from fleetledger.llm.bpe import BpeCodec
from fleetledger.llm.documents import read_table, sanitize_text, get_tokenizer_path
from fleetledger.llm.html_extraction import extract_main_text
from fleetledger.llm.jaccard_join import similarity_classes
from fleetledger.llm.line_dedup import remove_repeated_lines
from fleetledger.llm.packing import split_into_pieces, pack_pieces
from fleetledger.llm.quality_classifier import CompressionClassifier
from fleetledger.llm.quality_rules import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    apply_rules,
    order_rules,
)
from fleetledger.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, find_secrets
from fleetledger.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from fleetledger.sources.workspace import materialize

SECRET_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
RECORD_HEADER_BYTES = 16
SHARDS = 40


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report what was removed."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_lines",
        "repeated_runs",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, without exposing the values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, get_tokenizer_path(SECRET_RANKS)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4096-token sequences and return each piece's position and checksum."""
    pieces = split_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")), payload="ids_crc32"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at a 0.8 Jaccard threshold on five-word shingles."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after adding one shard to the layout.

    The existing regions are full, so the added shard starts a new one and rows move only to it.
    """
    content = sanitize_text().cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(
        materialize(records), build_uniform_layout(SHARDS), ties=["text_crc32"]
    )
    return assigned.withColumn(
        "grown_shard", shard_for_key("doc_id", build_uniform_layout(SHARDS + 1))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    codec = BpeCodec.compile(docs, get_tokenizer_path(BYTE_TOKENIZER))
    return codec.round_trip(docs).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` with a classifier trained with a third of the labels held out by id."""
    return CompressionClassifier.fit(docs, labels.filter(~_is_held_out())).score(docs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out for testing."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, labels)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, a flag for short or repetitive text, and the rule result."""
    docs = read_table(spark, data_dir, "documents")
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    evaluated = apply_rules(docs, order_rules(docs), metric_names)
    return evaluated.select(
        "doc_id", *metric_names, failed.alias("base_failed"), "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a classifier trained on the marked-up pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, weights=train_weights(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)
