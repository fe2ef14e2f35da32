"""Byte-level BPE encoding and decoding, with a precompiled lexicon of frequent corpus words.

Token ids are stored as a single binary value of little-endian unsigned 32-bit integers, the format
that training jobs read.
"""

from bisect import bisect_right
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
)

from fleetledger.llm.documents import sanitize_text, expand_struct
from fleetledger.llm.tasks import (
    MEGABYTE,
    concat_binary_groups,
    map_batches,
    lengths_to_offsets,
    distribute_file,
)
from fleetledger.llm.transducer import Transducer, compile_transducer
from fleetledger.llm.vocabulary import WORD_PATTERN, Vocabulary, word_bytes
from fleetledger.sources.workspace import staged

_MAX_LEXICON_WORD_BYTES = 64
_SLICE_BYTES = 5 * MEGABYTE


@dataclass(frozen=True)
class BpeCodec:
    """A BPE codec that references its vocabulary and compiled lexicon by ``SparkFiles`` name."""

    vocabulary: str
    lexicon: str

    @classmethod
    def compile(
        cls, docs: DataFrame, tokenizer_path: str, max_lexicon_words: int = 100_000
    ) -> "BpeCodec":
        """Count the words in all ``docs`` and compile up to ``max_lexicon_words`` frequent ones.

        The lexicon is only an optimization. Other words go through exact BPE merging, so token ids
        do not depend on the corpus used to compile the codec, even if it was empty.
        """
        tokenizer_json = Path(tokenizer_path).read_bytes()
        vocabulary = Vocabulary(tokenizer_json)
        words = _find_frequent_words(docs, max_lexicon_words)
        encoded = _group_ids_by_word(
            len(words), *vocabulary.merge(pa.array(words, pa.string()))
        )
        lexicon = {
            word.encode(): tuple(np.frombuffer(ids, "<u4").tolist())
            for word, ids in zip(words, encoded.to_pylist())
        }
        lexicon |= {
            token.encode(): (token_id,)
            for token, token_id in vocabulary.special.items()
        }
        return cls(
            distribute_file(docs.sparkSession, tokenizer_json, ".json"),
            distribute_file(docs.sparkSession, compile_transducer(lexicon), ".lexicon"),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each text, adding the token ``ids`` and the token count ``n_tokens``.

        Special tokens are not added, but any that appear literally in the text are encoded as
        their ids. Null or empty text produces no ids.
        """
        ids = map_batches(self._encode, sanitize_text(), "binary", _SLICE_BYTES)
        return _with_token_counts(expand_struct(docs, struct(ids.alias("ids"))))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column, including special tokens.

        Null is treated as empty, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        decoded = map_batches(self._decode, coalesce("ids", lit(b"")), "string")
        return expand_struct(df, struct(decoded.alias("decoded")))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in the same worker, to audit that tokenization is lossless."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode(ids)], ["ids", "decoded"]
            )

        schema = "struct<ids: binary, decoded: string>"
        result = map_batches(encode_and_decode, sanitize_text(), schema, _SLICE_BYTES)
        return _with_token_counts(expand_struct(docs, result))

    def _encode(self, texts: pa.Array) -> pa.Array:
        vocabulary = _load_vocabulary(self.vocabulary)
        doc_words = [
            pa.array(vocabulary.split(text), pa.string()) for text in texts.to_pylist()
        ]
        words = pa.concat_arrays(doc_words).dictionary_encode()
        hit_mask, word_idx, ids = _load_transducer(self.lexicon).lookup(
            words.dictionary
        )
        miss_idx = np.flatnonzero(~hit_mask)
        merged_idx, merged_ids = vocabulary.merge(words.dictionary.take(miss_idx))
        encoded = _group_ids_by_word(
            len(hit_mask),
            np.append(word_idx, miss_idx[merged_idx]),
            np.append(ids, merged_ids),
        )
        return concat_binary_groups(
            encoded.take(words.indices), np.array([len(doc) for doc in doc_words])
        )

    def _decode(self, encoded: pa.Array) -> pa.Array:
        token_bytes = _load_vocabulary(self.vocabulary).spellings
        id_bytes, offsets = word_bytes(encoded)
        # Map all unknown ids to the last entry, which is empty.
        tokens = token_bytes.take(
            np.minimum(id_bytes.view("<u4"), len(token_bytes) - 1)
        )
        texts = concat_binary_groups(tokens, np.diff(offsets) // 4).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _with_token_counts(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn("n_tokens", (octet_length("ids") / 4).cast("long"))


def _find_frequent_words(docs: DataFrame, limit: int) -> list[str]:
    """Return repeated words, using the lowest frequency cutoff that yields at most ``limit``."""
    words = regexp_extract_all(sanitize_text(), lit(WORD_PATTERN), 0)
    word_counts = (
        docs.select(explode_outer(words).alias("word"))
        .filter(octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .count()
    )
    with staged(word_counts.filter(col("count") > 1)) as repeated:
        histogram = (
            repeated.groupBy("count").agg(count("*")).orderBy(desc("count")).take(limit)
        )
        num_bins = bisect_right(list(accumulate(size for _, size in histogram)), limit)
        if not num_bins:
            return []
        frequent_words = repeated.filter(col("count") >= histogram[num_bins - 1][0])
        return frequent_words.toArrow()["word"].to_pylist()


def _group_ids_by_word(
    num_words: int, word_idx: np.ndarray, ids: np.ndarray
) -> pa.Array:
    """Group token ids by word index, returning one binary value per word."""
    sorted_ids = ids[np.argsort(word_idx, kind="stable")].astype("<u4")
    offsets = (
        4 * lengths_to_offsets(np.bincount(word_idx, minlength=num_words))
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(sorted_ids)]
    return pa.Array.from_buffers(pa.binary(), num_words, buffers)


@lru_cache(maxsize=2)
def _load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary(Path(SparkFiles.get(name)).read_bytes())


@lru_cache(maxsize=2)
def _load_transducer(name: str) -> Transducer:
    return Transducer(SparkFiles.get(name))
