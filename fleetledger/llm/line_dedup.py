"""Deduplicate repeated runs of lines using a suffix array, without running Python on executors.

Each line is hashed to a 128-bit id. A unique line cannot be part of a repeat, so only the segments
between unique lines are indexed. In the suffix array, suffixes starting with the same run form a
longest common prefix (LCP) interval, in which all but the earliest occurrence are duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    md5,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from fleetledger.llm.documents import (
    document_key,
    temp_column_name,
    sanitize_text,
    expand_struct,
)
from fleetledger.llm.suffix_array import (
    compute_common_prefixes,
    rank_bucket,
    sort_suffixes,
)
from fleetledger.operators.groups import with_group_aggregates
from fleetledger.operators.joins import lookup
from fleetledger.operators.projection import select_with_barrier
from fleetledger.operators.running import add_sliced_running_aggregates, cumulative
from fleetledger.sources.workspace import materialize, staged

_WHITESPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts earlier in the corpus.

    A run must have at least ``min_lines`` lines or ``min_chars`` characters, so a short line that
    repeats by chance is kept unless it is part of a longer repeat. The corpus is ordered by
    ``doc_id``, then by line number. The first occurrence of a line is always kept.

    Lines are trimmed before comparison. Blank lines do not interrupt a run and are removed along
    with the preceding line. Two columns are added, both using zero-based line numbers:

    - ``removed_lines``: the line numbers that were removed.
    - ``repeated_runs``: the document's maximal runs that also occur elsewhere, including first
      occurrences, each with its starting ``line`` and its ``length`` in non-blank lines.

    Text with no removals, including null, is returned unchanged. Text with all lines removed
    becomes empty. Null ids sort last, and ties are broken by a hash of the text. Rows with the
    same id and text are treated as one document and all receive the same result.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be positive")
    with staged(_explode_lines(docs)) as lines:
        unsorted_suffixes = materialize(_build_repeated_line_suffixes(lines))
    suffixes = sort_suffixes(unsorted_suffixes)
    matches = _add_longest_matches(
        suffixes, compute_common_prefixes(suffixes), min_lines
    )
    return _apply_removals(
        docs, materialize(_find_lines_to_remove(matches, min_lines, min_chars))
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line. ``offset`` skips blank lines; ``line`` counts them."""
    trimmed = transform(
        split(sanitize_text(), "\n"), lambda line: btrim(line, lit(_WHITESPACE))
    )
    with_lines = select_with_barrier(
        docs, document_key().alias("doc"), trimmed.alias("lines")
    )
    non_blank_indices = array_compact(
        transform("lines", lambda line, n: when(line != "", n))
    )

    def build_line_struct(line_number: Column, offset: Column) -> Column:
        line = col("lines")[line_number]
        return struct(
            offset.alias("offset"),
            line_number.alias("line"),
            coalesce(get("filled", offset + 1), size("lines")).alias("next_line"),
            unhex(md5(line)).alias("symbol"),
            length(line).alias("chars"),
        )

    indexed = select_with_barrier(
        with_lines, "doc", "lines", non_blank_indices.alias("filled")
    )
    return indexed.select("doc", inline(transform("filled", build_line_struct)))


def _build_repeated_line_suffixes(lines: DataFrame) -> DataFrame:
    """Group repeated lines into contiguous segments and return the suffix starting at each line."""
    with_counts = with_group_aggregates(
        lines, ["symbol"], "doc", occurrences=count("*")
    )
    repeated = with_counts.filter(col("occurrences") > 1).drop("occurrences").distinct()
    segment_id = col("offset") - row_number().over(
        Window.partitionBy("doc").orderBy("offset")
    )
    last_offset = F.max("offset").over(Window.partitionBy("doc", "stretch"))
    return (
        repeated.withColumn("stretch", segment_id)
        .withColumns(
            {
                "length": last_offset - col("offset") + 1,
                "sequence": struct("doc", "stretch"),
            }
        )
        .drop("doc", "stretch")
    )


def _add_longest_matches(
    suffixes: DataFrame, lcp_entries: DataFrame, min_lines: int
) -> DataFrame:
    """Add the length, in lines, of each suffix's longest match ``elsewhere`` and ``earlier``.

    ``earlier`` only needs to be computed up to ``min_lines``, because runs of that length starting
    on subsequent lines cover the rest of a longer match.
    """
    max_lcp = greatest("lcp", "next_lcp")
    depths = explode(sequence(lit(1), least(max_lcp, lit(min_lines))))
    members = lcp_entries.filter(max_lcp > 0).select(
        "rank", "first", "lcp", depths.alias("depth")
    )
    interval_start = cumulative(F.max, when(col("lcp") < col("depth"), col("rank")))
    intervals = add_sliced_running_aggregates(
        members, ["depth"], "rank", rank_bucket("rank"), interval=interval_start
    )
    earlier_matches = (
        with_group_aggregates(
            materialize(intervals), ["depth", "interval"], "rank", origin=F.min("first")
        )
        .filter(col("origin") < col("first"))
        .groupBy("rank")
        .agg(F.max("depth").alias("depth"))
    )
    first_occurrences = lcp_entries.join(earlier_matches, "rank", "left").select(
        "first.*",
        when(col("copies") > 1, col("length")).otherwise(max_lcp).alias("elsewhere"),
        coalesce("depth", lit(0)).alias("earlier"),
    )
    # Every other suffix duplicates its entry's first occurrence, so its full length matches.
    return suffixes.join(first_occurrences, ["sequence", "offset"], "left").withColumns(
        {name: coalesce(name, "length") for name in ("elsewhere", "earlier")}
    )


def _find_lines_to_remove(
    matches: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return ``removed_lines`` and ``repeated_runs`` for each ``doc`` that has either."""
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    lookahead_window = (
        Window.partitionBy("sequence")
        .orderBy("chars_before")
        .rangeBetween(0, min_chars - 1)
    )
    lines_for_min_chars = when(
        F.sum("chars").over(lookahead_window) >= min_chars,
        count("*").over(lookahead_window),
    )
    offset, earlier, elsewhere = map(col, ["offset", "earlier", "elsewhere"])
    duplicate_end = F.max(when(earlier >= col("needed"), offset + earlier)).over(
        offset_window
    )
    is_maximal = lag(elsewhere, 1, 0).over(offset_window) <= elsewhere
    flagged = (
        matches.withColumn(
            "chars_before", F.sum("chars").over(offset_window) - col("chars")
        )
        .withColumn("needed", least(lines_for_min_chars, lit(min_lines)))
        .withColumn("removed", duplicate_end > offset)
        .withColumn("begins_run", is_maximal & (elsewhere >= col("needed")))
        .filter(col("removed") | col("begins_run"))
    )
    removed_lines = when(col("removed"), sequence("line", col("next_line") - 1))
    run = when(col("begins_run"), struct("line", elsewhere.alias("length")))
    return flagged.groupBy(col("sequence.doc").alias("doc")).agg(
        sort_array(flatten(collect_list(removed_lines))).alias("removed_lines"),
        sort_array(collect_list(run)).alias("repeated_runs"),
    )


def _apply_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    key_col, removed_col, runs_col, lines_col = (temp_column_name() for _ in range(4))
    joined = lookup(
        docs.withColumn(key_col, document_key()),
        removals.toDF(key_col, removed_col, runs_col),
        [key_col],
    )
    has_removals = size(removed_col) > 0
    with_lines = expand_struct(
        joined,
        struct(when(has_removals, split(sanitize_text(), "\n")).alias(lines_col)),
    )
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), removed_col)
    retained_text = array_join(
        transform(retained_indices, lambda index: col(lines_col)[index]), "\n"
    )
    return with_lines.withColumns(
        {
            "text": when(has_removals, retained_text).otherwise(col("text")),
            "removed_lines": coalesce(removed_col, array()),
            "repeated_runs": coalesce(runs_col, array()),
        }
    ).drop(key_col, removed_col, runs_col, lines_col)
