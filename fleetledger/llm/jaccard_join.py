"""Self-join documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The chosen-path search then groups candidate sets
that are likely to be similar, and exact verification within each group removes false positives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    nullif,
)

from fleetledger.functions.exact import coalesce_zero
from fleetledger.llm.chosen_path import ChosenPath
from fleetledger.llm.documents import (
    MISSING_ID,
    document_key,
    with_document_key,
    sanitize_text,
    expand_struct,
)
from fleetledger.llm.exact_links import find_exact_links
from fleetledger.llm.shingles import SUMMARY_SCHEMA, shingle_set, summarise
from fleetledger.llm.tasks import map_values
from fleetledger.operators.graph import connected_components
from fleetledger.operators.groups import aggregate_salted_groups, add_salt, salted_join
from fleetledger.operators.key_filter import filter_possible_matches, split_by_keys
from fleetledger.sources.workspace import materialize


def similarity_classes(
    docs: DataFrame,
    width: int = 5,
    search: ChosenPath = ChosenPath(),
    block_sets: int = 512,
) -> DataFrame:
    """Return only ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    Two rows are linked if their shingle sets (``width`` consecutive lowercased words) have a
    Jaccard similarity of at least ``search.threshold``. ``n_links`` counts the other rows linked to
    a row, including exact copies and duplicate rows. A class is a connected component of linked
    rows, and ``class_id`` is its lowest ``doc_id``, or null if all its ids are null.

    A text with fewer than ``width`` words forms a single shingle. A text that is null or has no
    words has no links and forms a singleton class.
    """
    classes = _compute_classes(docs, width, search, block_sets)
    class_id = nullif(col("first.id"), lit(MISSING_ID))
    return classes.select("doc_id", class_id.alias("class_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    search: ChosenPath = ChosenPath(),
    block_sets: int = 512,
) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` from each class (see ``similarity_classes``).

    Null ids sort last, and ties are broken by a hash of the text. Documents without duplicates
    are not shuffled.
    """
    duplicate_keys = materialize(
        _compute_classes(docs, width, search, block_sets)
        .groupBy("doc", (col("doc") != col("first")).alias("goes"))
        .count()
        .filter(col("goes") | (col("count") > 1))
    )
    candidates, unique = split_by_keys(
        with_document_key(docs), duplicate_keys.select("doc")
    )
    deduplicated = candidates.dropDuplicates(["doc"]).join(
        duplicate_keys.filter("goes"), "doc", "left_anti"
    )
    return unique.unionByName(deduplicated).select("row.*")


def _compute_classes(
    docs: DataFrame, width: int, search: ChosenPath, block_sets: int
) -> DataFrame:
    """Return each row's ``doc`` key, the lowest key in its class (``first``), and ``n_links``."""
    texts = docs.select(
        "doc_id", document_key().alias("doc"), sanitize_text().alias("text")
    )
    summary = map_values(
        lambda text: summarise(width, text), col("text"), SUMMARY_SCHEMA
    )
    summaries = materialize(expand_struct(texts, summary).drop("text"))
    non_empty_docs = summaries.filter(col("size") > 0)
    sets = materialize(_distinct_sets(non_empty_docs))

    groups = _component_members(
        connected_components(search.candidates(sets), "node", "other")
    )
    # Rekey each set by its first document, so a component's root identifies its class.
    rekeyed = sets.join(groups, "node").select(
        "group", col("doc").alias("node"), "copies", "size"
    )
    candidates = materialize(rekeyed)
    candidate_texts = filter_possible_matches(
        texts.withColumnRenamed("doc", "node"), candidates.select("node")
    )
    shingle_hashes = map_values(
        lambda text: shingle_set(width, text).tobytes(), col("text"), "binary"
    )
    shingles = candidate_texts.select(
        "node", shingle_hashes.alias("shingles")
    ).dropDuplicates(["node"])
    links = materialize(
        find_exact_links(candidates, shingles, search.threshold, block_sets)
    )

    roots = connected_components(links, "node", "other").toDF("doc", "first")
    set_results = roots.unionByName(
        links.selectExpr("node AS doc", "links"), allowMissingColumns=True
    )
    empty_docs = summaries.filter(col("size") == 0).select(
        "doc_id", "doc", "doc", lit(0)
    )
    return _propagate_to_duplicates(non_empty_docs, set_results).union(empty_docs)


def _distinct_sets(summaries: DataFrame) -> DataFrame:
    """Return one row per shingle set, with a ``node`` id, first ``doc`` and ``copies`` count."""
    sets = summaries.groupBy("digest").agg(
        F.min("doc").alias("doc"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("size", "roots", "sketch")),
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _component_members(components: DataFrame) -> DataFrame:
    """Return every ``node``, including roots, with its component root as ``group``."""
    roots = components.select("root").distinct()
    members = components.select("node", "root").union(roots.select("root", "root"))
    return members.toDF("node", "group")


def _propagate_to_duplicates(summaries: DataFrame, set_results: DataFrame) -> DataFrame:
    """Propagate the results for each set's first document to all rows with the same shingle set."""
    doc_digests = summaries.select("doc_id", "doc", "digest")
    doc_stats = (
        doc_digests.unionByName(set_results, allowMissingColumns=True)
        .groupBy("doc")
        .agg(
            F.max("digest").alias("digest"),
            F.min("first").alias("first"),
            (count("digest") + coalesce_zero(F.sum("links"))).alias("alike"),
        )
    )
    first_doc = F.min(coalesce("first", "doc"))
    n_links = F.sum("alike") - 1
    set_stats = aggregate_salted_groups(
        add_salt(doc_stats, "doc"), ["digest"], first=first_doc, n_links=n_links
    )
    joined = salted_join(add_salt(doc_digests, "doc"), set_stats, ["digest"])
    return joined.select("doc_id", "doc", "first", "n_links")
