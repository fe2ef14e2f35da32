"""A byte-level BPE vocabulary with pre-tokenization and exact BPE merging."""

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

# The pre-tokenization pattern that byte-level BPE applies before merging.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD = regex.compile(WORD_PATTERN)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Only non-printable bytes are shifted, to U+0100 and up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    shifted = {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | shifted


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all words and the word offsets into them."""
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        words.offset : words.offset + len(words) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


class Vocabulary:
    """Tokens and merge rules loaded from a ``tokenizers`` JSON config."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "expected byte-level BPE without a normalizer or word markers"
            )
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = self.special and regex.compile(
            r"(\L<tokens>)", tokens=self.special
        )

        token_bytes = {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        for token, token_id in ids.items():
            if token not in self.special:
                token_bytes[token_id] = bytes(map(alphabet.get, token))
        self.spellings = pa.array(
            [token_bytes.get(i, b"") for i in range(max(token_bytes) + 2)]
        )
        self._byte_ids = np.array(
            [ids[char] for char in sorted(alphabet, key=alphabet.get)]
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._merged = np.array([ids[left + right] for left, right in merges], np.int64)
        self._no_merge = len(merges)
        pairs = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges] + [2**63 - 1]
        )
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]
        self._can_join = np.zeros((256, 256), bool)
        for left, right in merges:
            self._can_join[alphabet[left[-1]], alphabet[right[0]]] = True

    def split(self, text: str) -> list[str]:
        """Split text losslessly into words, treating each special token as one word."""
        parts = self._special.split(text) if self._special else [text]
        words = _pre_tokenize(parts[0])
        for special_token, plain_text in zip(parts[1::2], parts[2::2]):
            words += [special_token, *_pre_tokenize(plain_text)]
        return words

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words. Return each token's word index and the token ids.

        Words are first split at byte boundaries that no merge spans, to keep very long words cheap.
        """
        data, offsets = word_bytes(words)
        is_part_start = np.ones(len(data), bool)
        is_part_start[1:] = ~self._can_join[data[:-1], data[1:]]
        is_part_start[offsets[:-1]] = True
        byte_part_idx = np.cumsum(is_part_start, dtype=np.int32) - 1
        part_idx, ids = self._merge_parts(byte_part_idx, self._byte_ids[data])
        word_idx = np.repeat(np.arange(len(words)), np.diff(offsets))[is_part_start]
        order = np.argsort(part_idx, kind="stable")
        return word_idx[part_idx[order]], ids[order]

    def _merge_parts(
        self, part_idx: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges within each part. Return part indices and ids in completion order.

        Each vectorized iteration merges every occurrence of each part's lowest-ranked pair.
        """
        ranks = self._ranks_at(np.arange(len(ids)), ids, part_idx)
        finished = [(part_idx[:0], ids[:0])]
        while len(ids):
            starts = np.flatnonzero(np.diff(part_idx, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            is_active = min_ranks < self._no_merge
            finished.append((part_idx[~is_active], ids[~is_active]))

            pos = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaa", so merge only every other pair.
            run_start = np.maximum.accumulate(
                np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
            )
            pos = pos[(pos - run_start) % 2 == 0]
            ids[pos], ranks[pos], is_active[pos + 1] = (
                self._merged[ranks[pos]],
                -1,
                False,
            )
            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            part_idx = part_idx[active_idx]
            ranks = ranks[active_idx]

            merged_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
            ranks[stale_idx] = self._ranks_at(stale_idx, ids, part_idx)
        return tuple(map(np.concatenate, zip(*finished)))

    def _ranks_at(
        self, pos: np.ndarray, ids: np.ndarray, part_idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each token at ``pos`` with the next token in the same part."""
        next_pos = np.minimum(pos + 1, len(ids) - 1)
        pairs = ids[pos] << 32 | ids[next_pos]
        pair_idx = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[pair_idx] == pairs)
            & (part_idx[pos] == part_idx[next_pos])
            & (next_pos > pos)
        )
        return np.where(can_merge, self._ranks[pair_idx], self._no_merge)


def _pre_tokenize(text: str) -> list[str]:
    # Regex engines disagree on recently added Unicode characters, so for those fall back to the
    # slower ``tokenizers`` engine that the vocabulary was built for.
    if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
        return _WORD.findall(text, concurrent=False)
    pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pieces]
