"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n \r\n",
    "word",
    "It's  a\ttest,\r\nisn't it?  \n\n  I'LL say 12,345.6 times\x0b\x0c\x1c\x85 no more ",
    "ΟΔΟΣ İstanbul é \u0301x ſecret 汉字 \U0001f697\U0001f697 \x00 \ufeff a\u0558b 1\U00011de02",
    "<|endoftext|> and<|endoftext|><|startoftext|>again <|endoftext",
    "a" * 3001 + " " + "ab" * 700,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random sentences from a few common stop words and many rare synthetic words."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es of or nt ea ti".split()
    stop_words = "the of and to in is that with".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(num_words))


def make_documents(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, filling each extra column with its own name."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{name: pa.array([name] * len(rows), pa.string()) for name in extra_columns},
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a long text, a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 9000)]))
    return [
        *rows,
        rows[4],
        (3, "another text"),
        (None, generate_text(1, 60)),
        (None, None),
    ]
