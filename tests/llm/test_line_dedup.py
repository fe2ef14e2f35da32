"""Tests for the suffix array and line deduplication against brute-force references."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from fleetledger.llm.line_dedup import remove_repeated_lines
from fleetledger.llm.suffix_array import compute_common_prefixes, sort_suffixes
from tests.llm.corpus import make_documents


def _reference_line_dedup(
    texts: list[str], min_lines: int, min_chars: int
) -> list[tuple]:
    lines = [
        [(n, s.strip()) for n, s in enumerate(t.split("\n")) if s.strip()]
        for t in texts
    ]
    positions = [
        (doc_id, i)
        for doc_id, doc_lines in enumerate(lines)
        for i in range(len(doc_lines))
    ]
    suffixes = {
        (doc_id, i): [s for _, s in lines[doc_id][i:]] for doc_id, i in positions
    }

    def get_max_match_length(position: tuple, candidates) -> int:
        prefixes = (
            commonprefix([suffixes[position], suffixes[other]]) for other in candidates
        )
        run = max(prefixes, key=len, default=[])
        return (
            len(run) if len(run) >= min_lines or sum(map(len, run)) >= min_chars else 0
        )

    results = []
    for doc_id, (text, doc_lines) in enumerate(zip(texts, lines)):
        line_numbers = [n for n, _ in doc_lines] + [text.count("\n") + 1]
        removed_lines, runs, last_run_end = set(), [], 0
        for i in range(len(doc_lines)):
            prior_match_length = get_max_match_length(
                (doc_id, i), (pos for pos in suffixes if pos < (doc_id, i))
            )
            removed_lines.update(
                range(line_numbers[i], line_numbers[i + prior_match_length])
            )
            match_length = get_max_match_length(
                (doc_id, i), (pos for pos in suffixes if pos != (doc_id, i))
            )
            if match_length and i + match_length > last_run_end:
                runs.append((line_numbers[i], match_length))
                last_run_end = i + match_length
        deduped_text = "\n".join(
            s for n, s in enumerate(text.split("\n")) if n not in removed_lines
        )
        results.append((doc_id, deduped_text, sorted(removed_lines), runs))
    return results


def test_suffix_array_and_lcp_match_brute_force(spark):
    rng = random.Random(1)
    base = bytes(rng.choices(b"ab", k=23))
    sequences = [
        base,
        base,
        base[:19] + b"c",
        base[2:],
        b"a" * 14,
        b"ab" * 6,
        b"banana",
        b"c",
    ]
    suffixes = {
        (n, offset): s[offset:]
        for n, s in enumerate(sequences)
        for offset in range(len(s))
    }
    rows = [
        (*position, suffix[:1], len(suffix)) for position, suffix in suffixes.items()
    ]
    df = spark.createDataFrame(
        rows, "sequence int, offset int, symbol binary, length int"
    )
    ranked_df = sort_suffixes(df)
    sorted_suffixes = sorted(suffixes.values())
    ranks = {(row.sequence, row.offset): row.rank for row in ranked_df.collect()}
    assert ranks == {
        position: sorted_suffixes.index(suffix) for position, suffix in suffixes.items()
    }

    distinct_suffixes = sorted(set(sorted_suffixes))
    lcp = [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(distinct_suffixes, distinct_suffixes[1:])
        ),
        0,
    ]
    entries = (
        compute_common_prefixes(ranked_df)
        .orderBy("rank")
        .select("copies", "lcp", "next_lcp")
        .collect()
    )
    assert entries == list(
        zip(map(sorted_suffixes.count, distinct_suffixes), lcp, lcp[1:])
    )


def test_random_corpus_matches_brute_force(spark):
    rng = random.Random(2)
    short_lines = ["a", "b", " a\r", "c", "", "  "]
    line_pool = [
        *short_lines,
        "half of enough",
        "the other half",
        "a line that is long enough",
    ]

    def generate_line() -> str:
        return (
            rng.choice(line_pool) if rng.random() < 0.85 else f"unique {rng.random()}"
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 14))) for _ in range(40)
    ]
    texts += [texts[3], texts[3] + "\nmore", "x\n" * 12]
    deduped_df = remove_repeated_lines(make_documents(spark, enumerate(texts)))
    assert "Python" not in deduped_df._jdf.queryExecution().executedPlan().toString()
    assert deduped_df.orderBy("doc_id").collect() == _reference_line_dedup(
        texts, min_lines=3, min_chars=20
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    boilerplate = "A notice that every page shows."
    long_line = "long " * 200_000
    rows = [
        (None, f"late\n{boilerplate}"),
        (1, f"{boilerplate}\nThe end."),
        (1, f"{boilerplate}\nThe end."),
        (2, f"The end.\n{long_line}"),
        (2, "same id"),
        (3, f"{long_line}\n\n{boilerplate}"),
        (4, None),
        (5, ""),
        (6, "\n \n"),
    ]
    extra_columns = ["doc", "lines", "rank", "_lane", "removed_lines"]
    deduped_df = remove_repeated_lines(make_documents(spark, rows, *extra_columns))
    assert deduped_df.columns == ["doc_id", "text", *extra_columns, "repeated_runs"]
    expected = [(None, "late"), *rows[1:5], (3, ""), *rows[6:]]
    actual = deduped_df.select("doc_id", "text", "doc", "lines").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, "doc", "lines") for row in expected
    )


def test_handles_empty_table_and_rejects_invalid_min_lines(spark):
    assert remove_repeated_lines(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        remove_repeated_lines(make_documents(spark, []), min_lines=0)
