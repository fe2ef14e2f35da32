"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Ids are emitted as soon as they are common to all words with a prefix, and equivalent states are
merged, so words share both prefixes and suffixes. The automaton is serialized as a flat integer
array that tasks memory-map, so all workers on an executor share one copy.
"""

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from fleetledger.llm.tasks import lengths_to_offsets
from fleetledger.llm.vocabulary import word_bytes

# An arc label is either a byte value or the end-of-word marker.
_END, _LABELS = 256, 257

Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_transducer(lexicon: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build and serialize the minimal transducer that maps exactly these words to their ids."""
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            branch = list(group)
            common_ids = commonprefix([ids for _, ids in branch])
            target = (
                0 if label == _END else build_state(branch, depth + 1, len(common_ids))
            )
            arcs.append((label, target, common_ids[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(((*word, _END), ids) for word, ids in lexicon.items()), 0, 0
    )
    keys, targets, lengths, outputs = [], [], [], []
    for arcs, state in states.items():
        for label, target, output in arcs:
            keys.append(state * _LABELS + label)
            targets.append(target)
            lengths.append(len(output))
            outputs += output
    sentinel = len(states) * _LABELS
    data = [
        start,
        len(keys),
        *keys,
        sentinel,
        *targets,
        *lengths_to_offsets(lengths),
        *outputs,
    ]
    return np.array(data, "<i8").tobytes()


class Transducer:
    """A compiled transducer backed by a memory-mapped file."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<i8", mode="r"))
        self._start, self.arcs = data[:2]
        sections = np.split(
            data[2:], np.cumsum([self.arcs + 1, self.arcs, self.arcs + 1])
        )
        self._keys, self._targets, self._output_offsets, self._outputs = sections

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up a batch of words. Return a known-word mask, each id's word index, and the ids.

        Each word's token ids are in order, but interleaved with those of other words.
        """
        data, offsets = word_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END)
        active = np.arange(len(words))
        pos = offsets[:-1] + active
        states = np.full(len(words), self._start)
        is_known = np.zeros(len(words), bool)
        traversed = [(active[:0], active[:0])]
        while len(active):
            keys = states * _LABELS + labels[pos]
            arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys[arcs] == keys
            traversed.append((active[has_arc], arcs[has_arc]))
            is_end = labels[pos] == _END
            is_known[active[has_arc & is_end]] = True
            has_next = has_arc & ~is_end
            active = active[has_next]
            pos = pos[has_next] + 1
            states = self._targets[arcs[has_next]]

        word_idx, arcs = map(np.concatenate, zip(*traversed))
        word_idx, arcs = word_idx[is_known[word_idx]], arcs[is_known[word_idx]]
        starts = self._output_offsets[arcs]
        lengths = self._output_offsets[arcs + 1] - starts
        output_idx = np.repeat(
            starts - lengths_to_offsets(lengths)[:-1], lengths
        ) + np.arange(lengths.sum())
        return is_known, np.repeat(word_idx, lengths), self._outputs[output_idx]
