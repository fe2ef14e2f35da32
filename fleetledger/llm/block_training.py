"""Train the block classifier with weak supervision from semantic markup.

No manual labels are needed. If a page has an ``article`` or ``main`` element, or one with an
equivalent name, extraction with the prior weights is reliable and provides pseudo-labels. Each such
page is used twice, with and without its semantic tags and attributes, so that the weights
generalize to pages in the same crawl that have no semantic markup.
"""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline, xxhash64

from fleetledger.llm.block_classifier import (
    PRIOR_WEIGHTS,
    BlockFeatures,
    extract_features,
    strip_semantic_markup,
)
from fleetledger.llm.documents import sanitize_text
from fleetledger.llm.html_blocks import Page
from fleetledger.llm.html_extraction import find_content_blocks
from fleetledger.llm.logistic import fit_logistic
from fleetledger.llm.tasks import map_values

_EXAMPLES_SCHEMA = (
    "array<struct<features: array<double>, is_content: boolean, votes: long>>"
)
# Each page gets the same total weight regardless of block count. Integer weights sum exactly.
_SAMPLE_WEIGHT_PER_PAGE = 10**9


def train_weights(
    pages: DataFrame,
    html: str = "html",
    sample_pages: int = 2000,
    l2_penalty: float = 0.05,
) -> BlockFeatures:
    """Train weights for ``extract_main_text`` on at most ``sample_pages`` distinct pages.

    Pages are sampled by HTML hash, so duplicates and partitioning do not affect the sample. Only
    aggregated, rounded features are collected to the driver: under 200,000 rows for any sample.
    ``l2_penalty`` regularizes the weights toward the prior to handle layouts not in the sample.
    Null pages, empty pages and pages without semantic markup yield no training examples. If there
    are no examples, the prior weights are returned.
    """
    hashed_pages = pages.select(
        sanitize_text(html).alias("html"), xxhash64(html).alias("draw")
    )
    sampled_hashes = (
        hashed_pages.select("draw").distinct().orderBy("draw").limit(sample_pages)
    )
    examples = (
        hashed_pages.join(broadcast(sampled_hashes), "draw")
        .dropDuplicates(["draw"])
        .select(inline(map_values(_extract_examples, col("html"), _EXAMPLES_SCHEMA)))
        .groupBy("features", "is_content")
        .sum("votes")
        .collect()
    )
    if not examples:
        return PRIOR_WEIGHTS
    features, labels, sample_weights = map(np.array, zip(*sorted(examples)))
    weights = fit_logistic(
        features,
        labels,
        np.array(PRIOR_WEIGHTS),
        l2_penalty,
        sample_weights / sample_weights.sum(),
    )
    return BlockFeatures(*weights.tolist())


def _extract_examples(html: str) -> list[tuple]:
    page = Page(html)
    original_features = extract_features(page)
    if not any(features.in_landmark for features in original_features):
        return []
    content_indices = find_content_blocks(page, original_features)
    strip_semantic_markup(page)
    example_counts = Counter(
        (tuple(round(float(value), 1) for value in features), index in content_indices)
        for page_features in (original_features, extract_features(page))
        for index, features in enumerate(page_features)
    )
    block_weight = _SAMPLE_WEIGHT_PER_PAGE // example_counts.total()
    return [
        (*example, count * block_weight) for example, count in example_counts.items()
    ]
