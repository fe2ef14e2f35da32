"""Tests for content-defined chunking against a byte-by-byte reference, and for containment under edits."""

import random

import pytest
from pyspark.sql.functions import lit

from fleetledger.llm.fingerprints import (
    GEAR,
    add_fingerprints,
    fingerprint_to_hex,
    containment,
    split_chunks,
)
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text


def _reference_chunks(content: bytes, target: int) -> list[bytes]:
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(content, 1):
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        size = end - start
        threshold = 2**15 // target if size < target else 2**17 // target
        if (
            size >= target // 2
            and rolling_hash < threshold
            or size == 8 * target
            or end == len(content)
        ):
            chunks.append(content[start:end])
            start = end
    return chunks


@pytest.mark.parametrize("target", [32, 256])
def test_chunks_match_rolling_hash_reference(target):
    random_bytes = random.Random(1).randbytes(9000)
    for content in (
        b"",
        b"ab",
        b"a" * 5000,
        generate_text(1, 900).encode(),
        random_bytes,
    ):
        assert list(split_chunks(content, target)) == _reference_chunks(content, target)


def test_containment_measures_overlap_regardless_of_offset(spark):
    text = generate_text(1, 600)
    embedded = f"{generate_text(2, 77)} {text} {generate_text(3, 50)}"
    other_texts = [text, embedded, text[len(text) // 2 :], generate_text(4, 600), None]
    docs = make_documents(spark, enumerate(other_texts))
    fingerprints = add_fingerprints(docs, own=lit(text), other="text").orderBy("doc_id")
    scores = [
        score for (score,) in fingerprints.select(containment("own", "other")).collect()
    ]
    assert scores == pytest.approx([1, 1, 0.5, 0, 0], abs=0.06)


def test_handles_edge_case_rows(spark):
    fingerprints = add_fingerprints(
        make_documents(spark, make_edge_case_rows(), "fingerprint")
    )
    self_containment = containment("fingerprint", "fingerprint")
    rows = fingerprints.select(
        "text", fingerprint_to_hex("fingerprint"), self_containment
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        score == 1 and bool(hex_digest) == bool(text)
        for text, hex_digest, score in rows
    )
    assert len({hex_digest for _, hex_digest, _ in rows}) == len(
        {text or "" for text, _, _ in rows}
    )
    assert add_fingerprints(make_documents(spark, [])).isEmpty()
