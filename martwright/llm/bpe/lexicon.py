"""A minimal acyclic finite-state transducer (FST) from words to token IDs, in a flat file that workers memory-map.

Each arc consumes a byte and emits token IDs. An ID is emitted as soon as all words reachable through the arc share it,
and states with identical arcs are merged, so words share both prefixes and suffixes (Mihov and Maurel, 2001).
"""

import os
from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import flatten_to_bytes, to_list_array, lengths_to_offsets

# Longer words fall back to BPE merges, which produce the same token IDs.
MAX_WORD_BYTES = 64

# Sentinel appended to every word. This byte never occurs in valid UTF-8.
_END_OF_WORD = 0xFF
_HEADER_FIELDS = 3


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize an FST that accepts exactly the given words.

    The layout is: a header of array lengths; each state's labels as four 64-bit bitsets; each bitset's first arc
    index; the arc targets; the arc output offsets; and the outputs. The last state is the start state.
    """
    state_registry: dict[tuple, int] = {(): 0}

    def build_state(
        sorted_entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(sorted_entries, lambda entry: entry[0][depth]):
            arc_entries = list(group)
            common_prefix = (
                arc_entries[0][1]
                if len(arc_entries) == 1
                else os.path.commonprefix([ids for _, ids in arc_entries])
            )
            arcs.append(
                (
                    label,
                    (
                        0
                        if label == _END_OF_WORD
                        else build_state(arc_entries, depth + 1, len(common_prefix))
                    ),
                    common_prefix[num_emitted:],
                )
            )
        return state_registry.setdefault(tuple(arcs), len(state_registry))

    build_state(
        sorted(
            (word + bytes([_END_OF_WORD]), tuple(ids)) for word, ids in entries.items()
        ),
        0,
        0,
    )

    bit_indices = np.array(
        [
            256 * state + label
            for arcs, state in state_registry.items()
            for label, _, _ in arcs
        ],
        np.uint64,
    )
    label_bitsets = np.zeros(4 * len(state_registry), "<u8")
    np.bitwise_or.at(
        label_bitsets, bit_indices >> 6, np.uint64(1) << (bit_indices & 63)
    )
    outputs = [ids for arcs in state_registry for _, _, ids in arcs]
    tables = [
        lengths_to_offsets(np.bitwise_count(label_bitsets))[:-1],
        [target for arcs in state_registry for _, target, _ in arcs],
        lengths_to_offsets([len(ids) for ids in outputs]),
        [token for ids in outputs for token in ids],
    ]
    header = np.array([len(label_bitsets), len(outputs), len(tables[-1])], "<u8")
    return b"".join(
        array.tobytes()
        for array in (
            header,
            label_bitsets,
            *(np.asarray(table, "<i4") for table in tables),
        )
    )


def fits_lexicon(word: bytes) -> bool:
    """Return whether a word can be compiled into the lexicon."""
    return 0 < len(word) <= MAX_WORD_BYTES and _END_OF_WORD not in word


class Lexicon:
    """A compiled, memory-mapped FST. All workers on a host share its memory pages."""

    def __init__(self, path: str):
        buffer = np.memmap(path, np.uint8, "r")
        num_bitsets, num_arcs, num_output_ids = np.frombuffer(
            buffer, "<u8", _HEADER_FIELDS
        ).tolist()
        self._label_sets = np.frombuffer(buffer, "<u8", num_bitsets, 8 * _HEADER_FIELDS)
        tables = np.frombuffer(
            buffer,
            "<i4",
            num_bitsets + 2 * num_arcs + 1 + num_output_ids,
            8 * (_HEADER_FIELDS + num_bitsets),
        )
        self._first_arcs, self._targets, self._output_offsets, ids = np.split(
            tables, np.cumsum([num_bitsets, num_arcs, num_arcs + 1])
        )
        self._outputs = to_list_array(self._output_offsets, ids)
        self.state_count = num_bitsets // 4

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found in the lexicon and the token IDs of those words.

        Words must be non-empty. Traversal is vectorized across all words, one byte per step.
        """
        data, offsets = flatten_to_bytes(words)
        in_lexicon = np.zeros(len(words), bool)
        active_indices = np.arange(len(words))
        positions = offsets[:-1]
        ends = offsets[1:]
        states = np.full(len(words), self.state_count - 1)
        word_indices = [active_indices[:0]]
        emitting_arcs = [active_indices[:0]]
        while len(active_indices):
            at_end = positions == ends
            labels = np.where(at_end, _END_OF_WORD, data.take(positions, mode="clip"))
            bitset_indices = 4 * states + (labels >> 6)
            bit_masks = np.uint64(1) << (labels & 63)
            label_bitsets = self._label_sets[bitset_indices]
            matches = np.flatnonzero(label_bitsets & bit_masks)
            arcs = self._first_arcs[bitset_indices[matches]] + np.bitwise_count(
                (label_bitsets & (bit_masks - 1))[matches]
            )

            has_output = self._output_offsets[arcs + 1] > self._output_offsets[arcs]
            word_indices.append(active_indices[matches[has_output]])
            emitting_arcs.append(arcs[has_output])
            is_accepted = at_end[matches]
            in_lexicon[active_indices[matches[is_accepted]]] = True
            remaining = matches[~is_accepted]
            active_indices = active_indices[remaining]
            positions = positions[remaining] + 1
            ends = ends[remaining]
            states = self._targets[arcs[~is_accepted]]

        word_indices = np.concatenate(word_indices)
        arcs = np.concatenate(emitting_arcs)
        word_indices, arcs = (
            word_indices[in_lexicon[word_indices]],
            arcs[in_lexicon[word_indices]],
        )
        outputs = self._outputs.take(arcs[np.argsort(word_indices, kind="stable")])
        arc_offsets = lengths_to_offsets(
            np.bincount(word_indices, minlength=len(words))[in_lexicon]
        )
        return in_lexicon, to_list_array(
            outputs.offsets.to_numpy()[arc_offsets], outputs.values
        )
