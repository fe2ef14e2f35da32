"""Word shingle sets, MinHash summaries, and pairwise comparison of a bounded number of sets."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

SKETCH_TOKENS = 128
ROOT_TOKENS = 16

SUMMARY_SCHEMA = "struct<digest: binary, size: int, roots: array<long>, sketch: binary>"

_MINHASH_MULTIPLIERS = np.array(
    [
        xxh3_64_intdigest(bytes([n])) >> 32 | 1
        for n in range(SKETCH_TOKENS + ROOT_TOKENS)
    ],
    np.uint32,
)[:, None]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_SIZE = 2048


def shingle_set(width: int, text: str) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all lower-cased ``width``-word shingles.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = " ".join(text.lower().split()).encode().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for offset in range(width):
        shingles = (
            shingles ^ hashes[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    shingles.sort()
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def summarise(width: int, text: str) -> tuple:
    """Return the digest, size and MinHash values of a text's shingle set, per ``SUMMARY_SCHEMA``.

    Each MinHash value is the set's first shingle under a random permutation, so two sets match on
    it with probability equal to their Jaccard similarity. ``roots`` holds full hashes to avoid
    collisions across the corpus. ``sketch`` holds 16 bits per value, enough within a bucket.
    """
    shingles = shingle_set(width, text)
    if not len(shingles):
        return None, 0, None, None
    minhashes = shingles[:0]
    for start in range(0, len(shingles), _BATCH_SIZE):
        candidates = np.append(minhashes, shingles[start : start + _BATCH_SIZE])
        minhashes = candidates[
            (_MINHASH_MULTIPLIERS * candidates.astype(np.uint32)).argmin(axis=1)
        ]
    sketch = (minhashes[:SKETCH_TOKENS] >> np.uint64(48)).astype("<u2").tobytes()
    roots = minhashes[SKETCH_TOKENS:].view(np.int64).tolist()
    return xxh3_128_digest(shingles), len(shingles), roots, sketch


def count_sketch_matches(sketches: Sequence[bytes]) -> np.ndarray:
    """Count the matching MinHash values for every pair of sketches."""
    hashes = np.frombuffer(b"".join(sketches), "<u2").reshape(len(sketches), -1)
    batch_starts = range(0, len(hashes), 16)
    return np.vstack(
        [(hashes[i : i + 16, None] == hashes).sum(2, np.uint8) for i in batch_starts]
    )


def jaccard_similarities(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities between the sets indexed by ``rows`` and ``columns``."""
    sizes = np.array([len(shingles) for shingles in sets], np.float64)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles, set_ids = (
        shingles[order],
        np.repeat(np.arange(len(sets)), sizes.astype(int))[order],
    )
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_ids = set_ids[is_shared]
    shingle_ids = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection_sizes = np.zeros((len(rows), len(columns)))
    for first_id in range(
        0, shingle_ids[-1] + 1 if len(shingle_ids) else 0, _BATCH_SIZE
    ):
        start, end = np.searchsorted(shingle_ids, [first_id, first_id + _BATCH_SIZE])
        incidence = np.zeros(
            (len(sets), shingle_ids[end - 1] - first_id + 1), np.float32
        )
        incidence[set_ids[start:end], shingle_ids[start:end] - first_id] = 1
        intersection_sizes += incidence[rows] @ incidence[columns].T
    return intersection_sizes / (
        sizes[rows, None] + sizes[columns] - intersection_sizes
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
