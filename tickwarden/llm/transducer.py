"""A minimal acyclic finite-state transducer (FST) that maps words to lists of token ids.

Each arc consumes one byte or the end-of-word marker and emits ids. An id is emitted as soon as all words
reachable through an arc share it, and states with identical arcs are merged, so words share suffixes as well
as prefixes (Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from array import array
from collections.abc import Iterable, Sequence
from itertools import groupby, pairwise
from os.path import commonprefix
from typing import Self

import numpy as np
import pyarrow as pa

from tickwarden.llm.batches import concat_lists, lengths_to_offsets, get_byte_buffers

# This byte never occurs in valid UTF-8, so it is safe to use as the end-of-word marker.
END_LABEL = 0xFF
NUM_LABELS = 256
FINAL_STATE = 0
CELL_DTYPE = np.dtype("<i4")


def compile_transducer(lexicon: Iterable[tuple[str, Sequence[int]]]) -> bytes:
    """Build and serialize the minimal transducer for a lexicon of distinct words and their token ids.

    The result is a flat array of 32-bit integers: the start state and the number of arcs, followed by the
    sorted arc keys, the target states, the output offsets and the outputs.
    """
    entries = sorted(
        (word.encode() + bytes([END_LABEL]), array("i", ids)) for word, ids in lexicon
    )
    common_prefix_lengths = [
        len(commonprefix([list(prev[1]), list(curr[1])]))
        for prev, curr in pairwise(entries)
    ]
    states = {b"": FINAL_STATE}
    keys = array("i")
    targets = array("i")
    offsets = array("i", [0])
    outputs = array("i")

    def add_arc(key: int, target: int, ids: Sequence[int]) -> None:
        keys.append(key)
        targets.append(target)
        outputs.extend(ids)
        offsets.append(len(outputs))

    def build_state(entry_indices: Sequence[int], depth: int, num_emitted: int) -> int:
        arcs = []
        for label, group in groupby(
            entry_indices, key=lambda idx: entries[idx][0][depth]
        ):
            group_indices = list(group)
            ids = entries[group_indices[0]][1]
            prefix_length = min(
                common_prefix_lengths[group_indices[0] : group_indices[-1]],
                default=len(ids),
            )
            target = (
                FINAL_STATE
                if label == END_LABEL
                else build_state(group_indices, depth + 1, prefix_length)
            )
            arcs.append((label, target, ids[num_emitted:prefix_length]))
        signature = b"".join(
            array("i", [label, target, len(ids)]) + ids for label, target, ids in arcs
        )
        if signature not in states:
            for label, target, ids in arcs:
                add_arc(len(states) * NUM_LABELS + label, target, ids)
        return states.setdefault(signature, len(states))

    start_state = build_state(range(len(entries)), 0, 0)
    # Append a sentinel arc that belongs to no state, so binary searches always stay in bounds.
    add_arc(len(states) * NUM_LABELS, FINAL_STATE, ())
    return np.concatenate(
        [[start_state, len(keys)], keys, targets, offsets, outputs], dtype=CELL_DTYPE
    ).tobytes()


class Transducer:
    """A zero-copy view of a serialized transducer."""

    def __init__(self, buffer):
        data = np.frombuffer(buffer, CELL_DTYPE)
        self._start, num_arcs = data[:2]
        self._keys, self._targets, offsets, ids = np.split(
            data[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )
        self._outputs = pa.ListArray.from_arrays(offsets, ids)

    @classmethod
    def mapped(cls, path: str) -> Self:
        """Memory-map a transducer file so that all workers on a machine share one copy."""
        return cls(np.memmap(path, mode="r"))

    @property
    def states(self) -> int:
        return int(self._keys[-1]) // NUM_LABELS

    def translate(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Look up all words in one vectorized traversal. Return a mask of the words found, and their token ids."""
        data, offsets = get_byte_buffers(words)
        labels = np.insert(data.astype(CELL_DTYPE), offsets[1:], END_LABEL)
        path_lengths = np.diff(offsets) + 1
        path_arcs = np.zeros(len(labels), CELL_DTYPE)
        in_lexicon = np.zeros(len(words), bool)

        word_indices = np.arange(len(words))
        positions = lengths_to_offsets(path_lengths)[:-1]
        states = np.full(len(words), self._start)
        while len(word_indices):
            keys = states * NUM_LABELS + labels[positions]
            path_arcs[positions] = arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys[arcs] == keys
            states = self._targets[arcs]
            in_lexicon[word_indices[has_arc & (states == FINAL_STATE)]] = True
            is_active = has_arc & (states != FINAL_STATE)
            word_indices = word_indices[is_active]
            positions = positions[is_active] + 1
            states = states[is_active]
        return in_lexicon, concat_lists(
            self._outputs.take(path_arcs[np.repeat(in_lexicon, path_lengths)]),
            lengths_to_offsets(path_lengths[in_lexicon]),
        )
