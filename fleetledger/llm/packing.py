"""Pack tokenized documents into training sequences, splitting only those that exceed capacity."""

import os
from collections import defaultdict
from functools import lru_cache, partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetledger.llm.bin_packing import pack
from fleetledger.llm.documents import sanitize_text
from fleetledger.llm.tasks import MEGABYTE, map_batches, map_groups, distribute_file
from fleetledger.llm.wordwise import WordwiseEncoder
from fleetledger.operators.skew import find_hot_keys
from fleetledger.sources.workspace import materialize

_ID_BYTES = 4
_PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it every ``capacity`` tokens.

    Returns only ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (token ids as
    little-endian uint32). Null or empty text produces a single piece containing ``eos_id``.
    Every row is processed, including those with null or duplicate ids.
    """
    tokenizer_name = distribute_file(
        docs.sparkSession, Path(tokenizer_path).read_bytes(), ".json"
    )
    split_batch = partial(
        _tokenize_and_split,
        tokenizer_name,
        eos_id.to_bytes(_ID_BYTES, "little"),
        capacity * _ID_BYTES,
    )
    pieces = map_batches(split_batch, sanitize_text(), "array<binary>", 5 * MEGABYTE)
    return docs.select("doc_id", posexplode_outer(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / _ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    payload: str = "ids",
    pool_pieces: int = 20_000,
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a ``sequence_id`` and an ``offset`` within it.

    Pieces are hash-partitioned into pools of about ``pool_pieces`` to bound task memory. Pools have
    the same length distribution, so packing them separately adds about one sequence per pool.
    Within a pool, provably optimal sequences are fixed first and the rest is packed by best fit,
    with ties broken by ``doc_id`` and ``piece``. Extra columns other than ``payload`` are dropped.
    """
    projected = pieces.select(*_PIECE_COLUMNS, payload)
    with_row_ids = materialize(
        projected.withColumn("_row", monotonically_increasing_id())
    )
    num_pools = ceil(with_row_ids.count() / pool_pieces) or 1
    needs_salt = find_hot_keys(with_row_ids, "doc_id").is_hot() | isnull("doc_id")
    pool_hash = xxhash64("doc_id", "piece", when(needs_salt, col("_row")))
    output_template = projected.withColumns(
        dict.fromkeys(["sequence_id", "offset"], lit(0).cast("long"))
    )
    pooled = with_row_ids.withColumn("_pool", pmod(pool_hash, lit(num_pools)))
    return map_groups(
        partial(_pack_pool, capacity), pooled.groupBy("_pool"), output_template.schema
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _pack_pool(capacity: int, pool: pa.Table) -> pa.Table:
    lengths = pool["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row in pc.sort_indices(
        pool, [("doc_id", "descending"), ("piece", "descending")]
    ).tolist():
        rows_by_length[lengths[row]].append(row)
    sequence_ids, offsets = np.zeros((2, len(pool)), np.int64)
    for sequence_id, sizes in enumerate(
        pack(lengths, capacity), pool["_pool"][0].as_py() << 32
    ):
        offset = 0
        for size in sizes:
            row = rows_by_length[size].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += size
    return pool.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )


def _tokenize_and_split(
    tokenizer_name: str, end: bytes, size: int, texts: pa.Array
) -> pa.Array:
    encoded_docs = (ids + end for ids in _load_encoder(tokenizer_name).encode(texts))
    pieces = [
        [ids[start : start + size] for start in range(0, len(ids), size)]
        for ids in encoded_docs
    ]
    return pa.array(pieces, pa.list_(pa.binary()))


@lru_cache(maxsize=1)
def _load_encoder(name: str) -> WordwiseEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordwiseEncoder(SparkFiles.get(name))
