"""Tests for the transducer and for BPE parity with the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetledger.llm.bpe import BpeCodec
from fleetledger.llm.documents import get_tokenizer_path
from fleetledger.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER
from fleetledger.llm.transducer import Transducer, compile_transducer
from tests.llm.corpus import make_documents, make_edge_case_rows


def _make_transducer(tmp_path, lexicon: dict) -> Transducer:
    (tmp_path / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(str(tmp_path / "lexicon"))


def test_transducer_lookup_matches_lexicon_exactly(tmp_path):
    rng = random.Random(1)
    words = list(
        {bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 6))) for _ in range(600)}
    )
    lexicon = {
        word: tuple(rng.choices(range(3), k=rng.randint(1, 4))) for word in words[::2]
    }
    in_lexicon, word_indices, ids = _make_transducer(tmp_path, lexicon).lookup(
        pa.array(words)
    )
    assert {
        words[n]: tuple(ids[word_indices == n]) for n in np.flatnonzero(in_lexicon)
    } == lexicon


def test_transducer_shares_common_suffixes(tmp_path):
    lexicon = {
        bytes([first_byte]) + b"ing": (first_byte, 7) for first_byte in b"dkprsw"
    }
    assert _make_transducer(tmp_path, lexicon).arcs == 6 + len("ing") + 1


@pytest.mark.parametrize("lexicon_words", [0, 100_000])
def test_encode_matches_tokenizers_and_round_trips(spark, lexicon_words):
    rng = random.Random(2)
    parts = [*"aaeht  \n\t'1.é", "'s", "'ll", "ing", " ", "\U0001f697", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(200)]
    texts += ["".join(chr(rng.randrange(0xD800)) for _ in range(50)) for _ in range(50)]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    docs = make_documents(spark, rows, "ids", "decoded")
    path = get_tokenizer_path(BYTE_TOKENIZER)
    codec = BpeCodec.compile(docs, path, lexicon_words)
    tokenizer = Tokenizer.from_file(path)
    decoded_rows = codec.decode(codec.encode(docs)).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        expected_ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected_ids
        assert (row.n_tokens, row.decoded) == (len(expected_ids), row.text or "")


def test_decode_matches_tokenizers_for_arbitrary_ids(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    empty_df = make_documents(spark, [])
    codec = BpeCodec.compile(empty_df, path)
    ids = [*random.Random(3).choices(range(400), k=500), 50256, 999_999]
    ids_df = spark.createDataFrame(
        [(np.array(ids, "<u4").tobytes(),), (None,)], "ids binary"
    )
    expected = Tokenizer.from_file(path).decode(ids, skip_special_tokens=False)
    assert [row.decoded for row in codec.decode(ids_df.coalesce(1)).collect()] == [
        expected,
        "",
    ]
    assert codec.encode(empty_df).isEmpty()
    assert (
        codec.decode(codec.encode(make_documents(spark, [(1, None)]))).first().decoded
        == ""
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec.compile(
            make_documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER)
        )
