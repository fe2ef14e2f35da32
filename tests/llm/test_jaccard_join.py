"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from fleetledger.llm.chosen_path import ChosenPath
from fleetledger.llm.jaccard_join import similarity_classes
from fleetledger.llm.shingles import SKETCH_TOKENS, count_sketch_matches, summarise
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text


def _shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def _reference_jaccard_join(rows: list[tuple]) -> Counter:
    shingle_sets = [_shingles(text) for _, text in rows]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 5 * len(a & b) >= 4 * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    result = Counter()
    for start, (doc_id, _) in enumerate(rows):
        component = [start]
        for node in component:
            component += [
                neighbor for neighbor in adjacency[node] if neighbor not in component
            ]
        component_doc_ids = [
            rows[node][0] for node in component if rows[node][0] is not None
        ]
        result[doc_id, min(component_doc_ids, default=None), len(adjacency[start])] += 1
    return result


def _apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_similarity_classes_match_brute_force_when_buckets_and_blocks_overflow(spark):
    original = generate_text(1, 200)
    shared_prefix = generate_text(2, 30)
    edit_chain = [generate_text(3, 150)]
    for step in range(6):
        edit_chain.append(_apply_random_edits(edit_chain[-1], step, 2))
    unique_words = [f"w{n}" for n in range(14)]
    texts = [
        *(_apply_random_edits(original, seed, 1 + seed % 4) for seed in range(70)),
        *[original] * 20,
        original.upper(),
        *edit_chain,
        *(f"{shared_prefix} {generate_text(100 + n, 80)}" for n in range(60)),
        *(" ".join(unique_words[:num_words]) for num_words in (14, 12, 11)),
    ]
    random.Random(4).shuffle(texts)
    rows = [*enumerate(texts, 100), *make_edge_case_rows()]
    docs = make_documents(spark, rows, "node", "size", "digest", "class_id")
    actual = similarity_classes(docs, search=ChosenPath(bucket_sets=24), block_sets=16)
    assert Counter(map(tuple, actual.collect())) == _reference_jaccard_join(rows)


def test_handles_empty_table(spark):
    assert similarity_classes(make_documents(spark, [])).isEmpty()


def test_sketches_estimate_similarity_of_long_texts():
    text = generate_text(5, 6000)
    errors = []
    for seed in range(20):
        edited_text = _apply_random_edits(text, seed, 130)
        a, b = _shingles(text), _shingles(edited_text)
        num_matches = count_sketch_matches(
            [summarise(5, text)[3], summarise(5, edited_text)[3]]
        )[0, 1]
        errors.append(num_matches / SKETCH_TOKENS - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.025
    assert np.std(errors) < 0.055


def test_deeper_paths_and_higher_recall_need_more_runs():
    runs = [ChosenPath().runs_needed(depth) for depth in (1, 3, 9)]
    assert runs[0] == 5 and runs == sorted(set(runs))
    assert ChosenPath(recall=0.9).runs_needed(3) < runs[1]
    with pytest.raises(ValueError):
        ChosenPath(recall=1)
