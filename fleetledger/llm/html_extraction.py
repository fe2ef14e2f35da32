"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A classifier's log odds give each block a unary score. Smoothness edges connect blocks that are
adjacent on the page or close in the element tree. The minimum cut is the lowest-cost labelling, so
a link inside an article is kept while a sentence inside a menu is dropped.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from fleetledger.llm.block_classifier import (
    PRIOR_WEIGHTS,
    BlockFeatures,
    extract_features,
    log_odds,
)
from fleetledger.llm.documents import sanitize_text, expand_struct
from fleetledger.llm.html_blocks import Block, Page
from fleetledger.llm.min_cut import find_source_side
from fleetledger.llm.tasks import map_values

# Scale capacities to integers to keep flow arithmetic exact.
_CAPACITY_SCALE = 20


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    weights: BlockFeatures = PRIOR_WEIGHTS,
    smoothness: float = 1.0,
) -> DataFrame:
    """Add ``text``: the main content without menus, headers, footers, ads, forms or comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages that are null, empty or have no content produce an empty string.
    ``weights`` are the classifier weights, as learned by ``block_training.train_weights``.
    ``smoothness`` is the penalty, in log odds, for giving adjacent siblings different labels.
    """
    extract = partial(main_text, weights=weights, smoothness=smoothness)
    text = map_values(extract, sanitize_text(html), "string")
    return expand_struct(pages, struct(text.alias("text")))


def main_text(
    html: str, weights: BlockFeatures = PRIOR_WEIGHTS, smoothness: float = 1.0
) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    content_indices = find_content_blocks(
        page, extract_features(page), weights, smoothness
    )
    return "\n".join(page.blocks[index].text for index in sorted(content_indices))


def find_content_blocks(
    page: Page,
    features: list[BlockFeatures],
    weights: BlockFeatures = PRIOR_WEIGHTS,
    smoothness: float = 1.0,
) -> set[int]:
    """Return the indices of the blocks that the minimum cut labels as content."""
    gains = [
        round(_CAPACITY_SCALE * log_odds(block_features, weights))
        for block_features in features
    ]
    edges = [
        (a, b, round(_CAPACITY_SCALE * smoothness * affinity))
        for a, b, affinity in _build_smoothness_edges(page.blocks)
    ]
    return find_source_side(gains, edges)


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield edges to the previous sibling and previous block. Weights decay with tree distance."""
    containers = [block.box for block in blocks]
    last_child = {}
    for index, container in enumerate(containers):
        if index:
            previous = containers[index - 1]
            distance = (
                container.depth
                + previous.depth
                - 2 * container.common_ancestor(previous).depth
            )
            yield index - 1, index, (2 / max(distance, 2)) ** 2
        if container.parent in last_child:
            yield last_child[container.parent], index, 1.0
        last_child[container.parent] = index
