"""Document fingerprints based on content-defined chunking, robust to insertions and deletions.

A rolling gear hash of the last few bytes determines chunk boundaries, so they resynchronize soon
after an edit. Chunk sizes are normalised following Xia et al. (2016): the boundary condition is
stricter before the target size and looser after it.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lpad,
    size,
    transform,
    try_divide,
)
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from fleetledger.functions import ColumnOrName, as_column
from fleetledger.llm.documents import sanitize_text, expand_struct
from fleetledger.llm.tasks import map_values

_HASH_BITS = 16
GEAR = np.array(
    [xxh32_intdigest(bytes([byte])) >> _HASH_BITS for byte in range(256)], np.uint16
)
_LENGTH_MASK = 0xFFFF
_DIGEST_MASK = 2**63 - 1 - _LENGTH_MASK


def add_fingerprints(
    docs: DataFrame, chunk_bytes: int = 32, **text_cols: ColumnOrName
) -> DataFrame:
    """Add a ``fingerprint`` column: the text's distinct chunks, encoded as a sorted array of longs.

    Each long packs a 47-bit digest above a 16-bit chunk length. Chunk sizes range from half to
    eight times ``chunk_bytes``, though the last chunk may be shorter. Identical texts have
    identical fingerprints, and null or empty text has no chunks. To fingerprint other columns,
    pass them in ``text_cols`` as ``output_name=column``.
    """
    if not 8 <= chunk_bytes <= 4096:
        raise ValueError("chunk_bytes must be from 8 to 4096")
    text_cols = text_cols or {"fingerprint": "text"}
    contents = array(
        *(sanitize_text(column).cast("binary") for column in text_cols.values())
    )
    return_type = f"struct<{', '.join(f'{name}: array<long>' for name in text_cols)}>"

    def fingerprint_row(row: list[bytes]) -> tuple[list[int], ...]:
        return tuple(_compute_fingerprint(content, chunk_bytes) for content in row)

    return expand_struct(docs, map_values(fingerprint_row, contents, return_type))


def containment(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the fraction of chunk bytes in ``fingerprint`` that are shared with ``other``.

    An empty text is considered contained only in another empty text.
    """
    shared_bytes = _sum_chunk_bytes(array_intersect(fingerprint, other))
    empty_score = (size(other) == 0).cast("double")
    return coalesce(
        try_divide(shared_bytes, _sum_chunk_bytes(as_column(fingerprint))), empty_score
    )


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Encode a fingerprint as a string of 16 hexadecimal digits per chunk."""
    return array_join(
        transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0")), ""
    )


def _sum_chunk_bytes(chunks: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        chunks, zero, lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK)
    )


def _compute_fingerprint(content: bytes, chunk_bytes: int) -> list[int]:
    chunks = set(split_chunks(content, chunk_bytes))
    return sorted(
        xxh3_64_intdigest(chunk) & _DIGEST_MASK | len(chunk) for chunk in chunks
    )


def split_chunks(content: bytes, target_size: int) -> Iterator[bytes]:
    """Yield the content-defined chunks of ``content`` in order."""
    # Vectorize the rolling hash `(hash << 1) + gear[byte]` by doubling the window on each pass.
    hashes = GEAR.take(np.frombuffer(content, np.uint8))
    for window_size in (1, 2, 4, 8):
        hashes[window_size:] += hashes[:-window_size] << window_size
    threshold = 2**_HASH_BITS // target_size
    sentinel = [len(content) + 8 * target_size]
    strict_cuts = (np.flatnonzero(hashes < threshold // 2) + 1).tolist() + sentinel
    loose_cuts = (np.flatnonzero(hashes < threshold * 2) + 1).tolist() + sentinel

    start = 0
    while start < len(content):
        end = strict_cuts[bisect_left(strict_cuts, start + target_size // 2)]
        if end > start + target_size:
            end = min(
                loose_cuts[bisect_left(loose_cuts, start + target_size)],
                start + 8 * target_size,
            )
        yield content[start:end]
        start = end
