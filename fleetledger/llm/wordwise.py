"""Batch tokenization that encodes each distinct word only once."""

from array import array

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetledger.llm.tasks import concat_binary_groups

_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = " It's A\tProbe,  of\n\n12 ÉTÉ Größe.\x0b.\x0cwords?!\r\n"
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_CHARS = 32


class WordwiseEncoder:
    """Encodes text with a ``tokenizers`` config, without special tokens, padding or truncation.

    Word-level encoding requires a tokenizer that ignores case and whitespace and splits off
    trailing punctuation. A probe text checks this; other tokenizers fall back to whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {}
        self._by_word = self._encode_by_word(
            pa.array([_PROBE_TEXT])
        ) == self._encode_each([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as unsigned 32-bit integers."""
        if self._by_word:
            return self._encode_by_word(texts)
        return self._encode_each(texts.to_pylist(), step=16)

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_array = word_lists.flatten().dictionary_encode()
        words = dict_array.dictionary
        stripped = pc.ascii_rtrim(words, _PUNCTUATION)
        is_alpha = pc.match_substring_regex(stripped, f"^[{_LETTERS}]+$")
        word_ids = self._look_up(pc.if_else(is_alpha, pc.utf8_lower(stripped), words))
        punctuation_ids = self._look_up(
            pc.if_else(is_alpha, pc.utf8_ltrim(words, _LETTERS), "")
        )
        ids = pc.binary_join_element_wise(word_ids, punctuation_ids, b"").take(
            dict_array.indices
        )
        return concat_binary_groups(
            ids, word_lists.value_lengths().to_numpy()
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._remembered.get, distinct_words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_each([distinct_words[i] for i in cache_misses])
        ):
            encoded[i], word = ids, distinct_words[i]
            if (
                len(self._remembered) < _WORD_CACHE_SIZE
                and len(word) <= _MAX_CACHED_WORD_CHARS
            ):
                self._remembered[word] = ids
        return pa.array(encoded, pa.binary()).take(dict_array.indices)

    def _encode_each(self, texts: list[str], step: int = 256) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), step)
            for encoding in encode(
                texts[start : start + step], add_special_tokens=False
            )
        ]
