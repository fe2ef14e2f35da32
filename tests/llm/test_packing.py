"""Test bin-packing reduction against optimal solutions, and lossless token round trips."""

import random
from collections import Counter
from functools import cache
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetledger.llm.bin_packing import best_fit_decreasing, pack, fix_dominant_bins
from fleetledger.llm.documents import get_tokenizer_path
from fleetledger.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from fleetledger.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER, packing_plan
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text


def _optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: tuple[int, ...]) -> tuple[int, int]:
        options = [(0, capacity)] if not remaining else []
        for i, size in enumerate(remaining):
            bins, used = solve(remaining[:i] + remaining[i + 1 :])
            options.append(
                (bins, used + size) if used + size <= capacity else (bins + 1, size)
            )
        return min(options)

    return solve(tuple(sorted(sizes)))[0]


def test_reduction_preserves_optimal_bin_count():
    rng, fixed_sizes = random.Random(1), Counter()
    for _ in range(400):
        sizes = [
            rng.randint(rng.choice([1, 5]), rng.choice([14, 30])) for _ in range(9)
        ]
        fixed_bins, remaining = fix_dominant_bins(sizes, 30)
        assert sorted(sum(fixed_bins, remaining)) == sorted(sizes)
        assert all(sum(items) <= 30 for items in fixed_bins)
        assert len(fixed_bins) + _optimal_bin_count(
            remaining, 30
        ) == _optimal_bin_count(sizes, 30)
        fixed_sizes.update(map(len, fixed_bins))
    assert fixed_sizes.keys() == {1, 2, 3}


def test_best_fit_selects_fullest_bin():
    assert best_fit_decreasing([7, 5, 4, 1], 10) == [[7], [5, 4, 1]]
    with pytest.raises(ValueError):
        pack([11], 10)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, BYTE_TOKENIZER])
def test_sequences_contain_every_token_exactly_once(spark, name):
    capacity, path = 256, get_tokenizer_path(name)
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(n, 1 + n % 70)) for n in range(300)
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, *ids[i : i + capacity]) for i in range(0, len(ids), capacity)
        )

    pieces = split_into_pieces(
        make_documents(spark, rows, "piece", "ids"), path, 1, capacity
    )
    sequences = assemble_sequences(
        pack_pieces(pieces, capacity, pool_pieces=150)
    ).collect()
    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.length <= capacity and sequence.offsets[0] == 0
        parts = np.split(ids, sequence.offsets[1:])
        actual.update(
            (doc_id, *part.tolist()) for doc_id, part in zip(sequence.doc_ids, parts)
        )
    assert actual == expected
    assert len(sequences) <= ceil(sum(row.length for row in sequences) / capacity) + 3


def test_packing_plan_handles_long_document_and_empty_input(spark):
    plan = packing_plan(make_documents(spark, [(7, "a " * 8192)])).orderBy("piece")
    expected = [(0, 0, 4096, 0), (1, 4096, 4096, 0), (2, 8192, 1, 0)]
    assert plan.select("piece", "start", "length", "offset").collect() == expected
    assert packing_plan(make_documents(spark, [])).isEmpty()
