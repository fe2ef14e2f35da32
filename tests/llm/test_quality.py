"""Test the compression classifier on held-out labels and the rules against reference counts."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetledger.llm.documents import read_table
from fleetledger.llm.quality_classifier import CompressionClassifier
from fleetledger.llm.quality_rules import (
    PROSE_RULES,
    Outcome,
    Rule,
    apply_rules,
    order_by_cost_efficiency,
    order_rules,
)
from fleetledger.llm.queries import quality_scores, score_quality
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text

_LABEL_SCHEMA = "doc_id long, quality int"
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_predicts_held_out_labels_without_leakage(spark, test_data):
    folder = str(test_data / "sf0.01")
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    rows = (
        quality_scores(spark, folder)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        predictions = [row.predicted for row in rows if row.quality == quality]
        assert predictions.count(quality) >= 0.9 * len(predictions)
    assert sum((row.score - row.quality) ** 2 for row in rows) / len(rows) < 0.02

    held_out = col("doc_id").isin([row.doc_id for row in rows])
    flipped = labels.withColumn("quality", F.abs(held_out.cast("int") - col("quality")))
    rescored = (
        score_quality(docs.repartition(3), flipped)
        .filter(held_out)
        .select("doc_id", "score")
    )
    assert dict(rescored.collect()) == {row.doc_id: row.score for row in rows}


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(3, 1), (4, 1)],
        [(0, 0), (3, 0), (7, 0), (4, 1), (4, 1), (5, None), (8, 1), (None, 1)],
    ],
    ids=["none", "one class", "odd"],
)
def test_classifier_handles_edge_case_rows_and_labels(spark, labels):
    docs = make_documents(spark, make_edge_case_rows(), "score", "label", "quality")
    classifier = CompressionClassifier.fit(
        docs, spark.createDataFrame(labels, _LABEL_SCHEMA)
    )
    scored = classifier.score(docs).collect()
    assert len(scored) == len(make_edge_case_rows())
    for row in scored:
        assert 0 <= row.score <= 1 if row.text else row.score == 0
        assert (row.predicted, row.label) == (row.score >= 0.5, "label")
    assert classifier.score(make_documents(spark, [])).isEmpty()


def _reference_counts(text: str) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigram_positions = {}
    for i in range(len(words) - 2):
        trigram_positions.setdefault(tuple(words[i : i + 3]), []).append(i)
    starts = [
        i
        for positions in trigram_positions.values()
        if len(positions) > 1
        for i in positions
    ]
    repeated_positions = {i + k for i in starts for k in range(3)}
    duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    symbols = re.findall("[#*$%&|<>]", text)
    return [
        len(words),
        len("".join(words)),
        len(symbols),
        duplicate_lines,
        len(repeated_positions),
    ]


def test_counts_match_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "é\n", "\n", " ", "#", "\x0b", " ", "\x1c"]
    rows = [
        *make_edge_case_rows(),
        *((100 + n, "".join(rng.choices(parts, k=n))) for n in range(100)),
    ]
    results = apply_rules(
        make_documents(spark, rows, "kept", "n_words"), PROSE_RULES, _COUNT_COLUMNS
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert [row[name] for name in _COUNT_COLUMNS] == _reference_counts(
            row.text or ""
        )


def test_rules_reject_low_quality_text_regardless_of_order(spark):
    words = generate_text(1, 100).split()
    texts = {
        None: " ".join(words),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:30] * 2),
        "repeated_lines": " ".join(words) + ("\n" + "x" * 150) * 4,
        "symbols": "# ".join(words),
        "few_real_words": " 123 ".join(words),
        "word_length": "-and-so-forth ".join(words),
        "shouting": " ".join(words).upper(),
    }
    docs = make_documents(spark, enumerate(texts.values()))
    results = apply_rules(docs, PROSE_RULES).sort("doc_id").collect()
    assert [row.rejected_by for row in results] == [*texts]
    ordered = order_rules(docs)
    assert sorted(rule.name for rule in ordered) == sorted(
        rule.name for rule in PROSE_RULES
    )
    assert apply_rules(docs, ordered).filter("kept").select("doc_id").collect() == [
        (0,)
    ]


def test_rule_ordering_ignores_already_rejected_documents():
    costs = [10, 11, 50, 1]
    outcomes = [
        Outcome([True, True, False, False], 1, costs),
        Outcome([False, False, True, False], 1, costs),
        Outcome([False] * 4, 1, costs),
    ]
    assert order_by_cost_efficiency(outcomes, 4) == [0, 2, 3, 1]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [Rule("always", lambda text: True), Rule("failing", lambda text: 1 / 0)]
    assert (
        apply_rules(make_documents(spark, [(1, "text")]), rules).first().rejected_by
        == "always"
    )
    empty_df = make_documents(spark, [])
    assert apply_rules(empty_df, order_rules(empty_df)).isEmpty()
