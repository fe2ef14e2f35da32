"""Compression-based quality scoring: good text compresses better with a dictionary of good text.

Text is compressed in short windows, because in a long input the compressor's own history would
displace the dictionary. Logistic regression converts the bytes that the good dictionary saves over
the bad one, per byte of text, into a probability.
"""

from collections import Counter
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from math import ceil, log, tanh

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from fleetledger.llm.documents import sanitize_text, expand_struct
from fleetledger.llm.logistic import fit_logistic
from fleetledger.llm.tasks import map_values
from fleetledger.sources.workspace import staged

_WINDOW_BYTES = 1024
_COMPRESSION_LEVEL = 3
_MIN_DICTIONARY_BYTES = 4096
_MAX_DICTIONARY_BYTES = 112_640
# Smooth each text with this many bytes at the median saving rate, since very short texts are noisy.
_TYPICAL_BYTES = 40
_RIDGE = 0.02
_LINE_END_BYTES = 24

Example = tuple[int, list[bytes]]


def _split_windows(content: bytes) -> list[bytes]:
    num_windows = ceil(len(content) / _WINDOW_BYTES)
    offsets = [len(content) * i // num_windows for i in range(num_windows + 1)]
    return [content[start:end] for start, end in pairwise(offsets)]


@dataclass(frozen=True)
class DictionaryPair:
    """Zstandard dictionaries trained on low-quality and high-quality text."""

    bad: bytes
    good: bytes

    @classmethod
    def train(cls, bad: list[bytes], good: list[bytes]) -> "DictionaryPair":
        """Train both dictionaries with the same target size to avoid favouring the larger class."""
        min_class_bytes = min(sum(map(len, windows)) for windows in (bad, good))
        size = min(max(min_class_bytes, _MIN_DICTIONARY_BYTES), _MAX_DICTIONARY_BYTES)
        return cls(_train_dictionary(bad, size), _train_dictionary(good, size))

    def saving(self, windows: list[bytes]) -> int:
        """Return the bytes saved by compressing with the good dictionary instead of the bad one."""
        bad_size, good_size = (
            sum(map(len, map(c.compress, windows))) for c in self._compressors
        )
        return bad_size - good_size

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = map(zstandard.ZstdCompressionDict, (self.bad, self.good))
        return [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL, dictionary, write_dict_id=False
            )
            for dictionary in dictionaries
        ]


def _train_dictionary(windows: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, windows, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data: fall back to using the raw text as the dictionary.
        return b"".join(windows)[-size:]


@dataclass(frozen=True)
class Calibration:
    """Converts compression savings into the log odds that a text is high quality."""

    typical: float
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, savings: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        """Fit a logistic regression, with a ridge penalty to keep the slope finite."""
        median_rate = float(np.median(savings / sizes))
        values = cls(median_rate).log_odds(savings, sizes)
        mean, std = values.mean(), values.std() + 1e-9
        features = np.column_stack([(values - mean) / std, np.ones(len(values))])
        weights = fit_logistic(features, labels, np.zeros(2), _RIDGE)
        slope = float(weights[0] / std)
        return cls(median_rate, slope, float(weights[1] - slope * mean))

    def log_odds(self, saving, size):
        normalised = (saving + self.typical * _TYPICAL_BYTES) / (size + _TYPICAL_BYTES)
        return self.slope * normalised + self.intercept


@dataclass(frozen=True)
class CompressionClassifier:
    """An ensemble that averages the log odds of calibrated dictionary pairs (under 250 KB each)."""

    members: tuple[tuple[DictionaryPair, Calibration], ...]
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        sample_rows: int = 4000,
        windows_per_row: int = 4,
        num_folds: int = 3,
    ) -> "CompressionClassifier":
        """Train on at most ``sample_rows`` documents labelled 1 or 0 in ``labels``.

        Documents are sampled by a hash of ``doc_id``. Dictionaries are trained on at most
        ``windows_per_row`` evenly spaced 1 KB windows per sampled text; no other text is collected
        to the driver. Each fold's full texts are used to calibrate the dictionaries trained on the
        other folds.

        Null labels, null ids and empty texts are ignored, and conflicting labels resolve to the
        minimum. If a class has too few examples, every text scores the smoothed positive rate.
        """
        with staged(_labelled_sample(docs, labels, label_col, sample_rows)) as sample:
            window_sampler = partial(_sample_windows, windows_per_row)
            windows = map_values(window_sampler, col("content"), "array<binary>")
            rows = sorted(sample.select("label", "draw", windows).collect())
            examples = _remove_boilerplate_lines(rows)
            y = np.array([label for label, _ in examples], int)
            prior = log((y.sum() + 1) / (len(y) - y.sum() + 1))
            num_folds = min(num_folds, *np.bincount(y, minlength=2))
            if num_folds < 2:
                return cls((), prior)
            # Examples are sorted by label, so round-robin assignment gives each fold both classes.
            pairs = [
                _train_excluding_fold(fold, num_folds, examples)
                for fold in range(num_folds)
            ]
            metrics = map_values(
                partial(_measure, pairs), col("content"), "array<long>"
            )
            metric_rows = sorted(sample.select("label", "draw", metrics).collect())
        sizes, *savings = np.array([values for _, _, values in metric_rows]).T
        calibrations = [
            Calibration.fit(
                savings[i][i::num_folds], sizes[i::num_folds], y[i::num_folds]
            )
            for i in range(num_folds)
        ]
        return cls(tuple(zip(pairs, calibrations)), prior)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score`` >= 0.5).

        Only the text column is used. Null or empty text scores 0.
        """
        score = map_values(self._probability, sanitize_text().cast("binary"), "double")
        scored = expand_struct(docs, struct(score.alias("score")))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def _probability(self, content: bytes) -> float:
        if not content:
            return 0.0
        windows = _split_windows(content)
        logits = [
            cal.log_odds(pair.saving(windows), len(content))
            for pair, cal in self.members
        ]
        log_odds = sum(logits) / len(logits) if logits else self.prior_log_odds
        return (1 + tanh(log_odds / 2)) / 2


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled texts, selecting ids first to avoid shuffling the corpus."""
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max(sanitize_text().cast("binary")).alias("content"))
        .filter(octet_length("content") > 0)
    )


def _sample_windows(max_windows: int, content: bytes) -> list[bytes]:
    windows = _split_windows(content)
    return windows[:: ceil(len(windows) / max_windows)]


def _remove_boilerplate_lines(rows: list) -> list[Example]:
    """Return each row's label and windows, without lines that share an affix with another row.

    Such a line would dominate the score of any text containing it, based only on which dictionary
    happened to include it. Prefixes and suffixes are compared because a window may truncate a line.
    """

    def get_affixes(window: bytes) -> set[bytes]:
        lines = window.split(b"\n")
        return {
            a
            for line in lines
            for a in (line[:_LINE_END_BYTES], line[-_LINE_END_BYTES:])
        }

    def filter_lines(window: bytes) -> bytes:
        return b"\n".join(
            ln for ln in window.split(b"\n") if shared.isdisjoint(get_affixes(ln))
        )

    doc_freq = Counter(
        affix for _, _, windows in rows for affix in get_affixes(b"\n".join(windows))
    )
    shared = {affix for affix, count in doc_freq.items() if count > 1}
    return [
        (label, list(filter(None, map(filter_lines, windows))))
        for label, _, windows in rows
    ]


def _train_excluding_fold(
    fold: int, num_folds: int, examples: list[Example]
) -> DictionaryPair:
    windows_by_label: tuple[list[bytes], list[bytes]] = ([], [])
    for i, (label, windows) in enumerate(examples):
        if i % num_folds != fold:
            windows_by_label[label].extend(windows)
    return DictionaryPair.train(*windows_by_label)


def _measure(pairs: list[DictionaryPair], content: bytes) -> list[int]:
    windows = _split_windows(content)
    return [len(content), *(pair.saving(windows) for pair in pairs)]
