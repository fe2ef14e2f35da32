"""Heuristic quality rules, run as a cascade that short-circuits on the first rejection.

Each rule's cost and results are profiled on a sample. The rule that rejects the most texts per
second runs first, and the rest are re-ranked on the texts that pass it. Ordering only affects
performance: a text is kept if no rule rejects it.
"""

import re
import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from fleetledger.llm.documents import sanitize_text, expand_struct
from fleetledger.llm.tasks import map_values

_SYMBOLS = b"#*$%&|<>"
_LETTERLESS_WORD = re.compile(rb"\s[^\sA-Za-z\x80-\xff]++(?!\S)")


class TextMetrics:
    """Metrics for a single text, each computed lazily on first access.

    Words are separated by ASCII whitespace, and lines by line feeds.
    """

    def __init__(self, text: str):
        self.text = text
        self._content = text.encode()

    def _count(self, characters: bytes) -> int:
        return len(self._content) - len(self._content.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self._content.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self._content.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - self._count(string.whitespace.encode())

    @cached_property
    def n_symbols(self) -> int:
        return self._count(_SYMBOLS)

    @cached_property
    def n_capitals(self) -> int:
        return self._count(string.ascii_uppercase.encode())

    @cached_property
    def n_letterless_words(self) -> int:
        """The number of words containing only ASCII digits and punctuation."""
        return len(_LETTERLESS_WORD.findall(b" " + self._content))

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_share(self) -> float:
        """The fraction of bytes in lines that duplicate an earlier line."""
        total = sum(map(len, self.lines))
        return 1 - sum(map(len, set(self.lines))) / total if total else 0.0

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a repeated word trigram."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = (
            np.fromiter(map(counts.get, trigrams), np.int32, len(trigrams)) > 1
        )
        return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextMetrics], bool]


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Thresholds for prose, based on Rae et al. (2021).
PROSE_RULES = (
    Rule("too_short", lambda m: m.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda m: 100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words,
    ),
    Rule("repeated_lines", lambda m: m.dup_line_share > 0.3),
    Rule("symbols", lambda m: m.n_symbols > 0.1 * m.n_words),
    Rule("few_real_words", lambda m: m.n_letterless_words > 0.2 * m.n_words),
    Rule("word_length", lambda m: not 3 * m.n_words <= m.word_chars <= 10 * m.n_words),
    Rule("shouting", lambda m: m.n_capitals > 0.5 * m.word_chars),
)


class Outcome(NamedTuple):
    """The text count and per-rule CPU time for sampled texts with identical rule results."""

    verdicts: Sequence[bool]
    texts: int
    nanoseconds: Sequence[int]


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, sample_rows: int = 2000
) -> list[Rule]:
    """Order the rules by cost efficiency, profiled on about ``sample_rows`` random documents."""
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    schema = "struct<verdicts: array<boolean>, nanoseconds: array<long>>"
    profiles = sample.select(
        map_values(partial(_profile_rules, rules), sanitize_text(), schema).alias(
            "trial"
        )
    )
    total_ns = array(*(F.sum(col("trial.nanoseconds")[i]) for i in range(len(rules))))
    outcomes = profiles.groupBy("trial.verdicts").agg(count("*"), total_ns).collect()
    return [
        rules[i]
        for i in order_by_cost_efficiency(
            [Outcome(*row) for row in outcomes], len(rules)
        )
    ]


def order_by_cost_efficiency(outcomes: Sequence[Outcome], num_rules: int) -> list[int]:
    """Greedily order rule indices by rejections per cost on the remaining texts, then by cost."""

    def score_rule(rule: int) -> tuple[float, int]:
        cost = 1 + sum(outcome.nanoseconds[rule] for outcome in outcomes)
        return (
            sum(outcome.texts for outcome in outcomes if outcome.verdicts[rule]) / cost,
            -cost,
        )

    order: list[int] = []
    while len(order) < num_rules:
        order.append(
            max(
                (rule for rule in range(num_rules) if rule not in order), key=score_rule
            )
        )
        outcomes = [outcome for outcome in outcomes if not outcome.verdicts[order[-1]]]
    return order


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the name of the first rule that rejects the text.

    ``metric_names`` lists integer ``TextMetrics`` attributes to add for every document. Null text
    is treated as empty: all its metrics are 0, and ``PROSE_RULES`` reject it as too short.
    """
    fields = [
        *(f"{name}: long" for name in metric_names),
        "kept: boolean",
        "rejected_by: string",
    ]
    evaluate = partial(_evaluate_rules, rules, metric_names)
    return expand_struct(
        docs, map_values(evaluate, sanitize_text(), f"struct<{', '.join(fields)}>")
    )


def _evaluate_rules(
    rules: Sequence[Rule], metric_names: Sequence[str], content: str
) -> tuple:
    metrics = TextMetrics(content)
    rejected_by = next((rule.name for rule in rules if rule.rejects(metrics)), None)
    return (
        *(getattr(metrics, name) for name in metric_names),
        rejected_by is None,
        rejected_by,
    )


def _profile_rules(rules: Sequence[Rule], content: str) -> tuple[list[bool], list[int]]:
    results, durations_ns = [], []
    for rule in rules:
        metrics = TextMetrics(content)
        start_ns = time.thread_time_ns()
        results.append(bool(rule.rejects(metrics)))
        durations_ns.append(time.thread_time_ns() - start_ns)
    return results, durations_ns
