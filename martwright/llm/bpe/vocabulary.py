"""Byte-level BPE vocabulary: exact encoding of words to token ids, and decoding of ids to text."""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import flatten_to_bytes, to_list_array, lengths_to_offsets
from martwright.llm.bpe.words import SPECIAL_BYTES, byte_alphabet, create_splitter

# Words up to this many bytes use the vectorized merge. It takes quadratic time, so longer words use a heap.
_MATRIX_WIDTH_BYTES = 128


class Vocabulary:
    """The content of a ``tokenizer.json`` file. Files with options that this class doesn't follow are refused."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        model = config["model"]
        self.splitter = create_splitter(config)

        vocab = model["vocab"]
        alphabet = byte_alphabet()
        word_suffix = model["end_of_word_suffix"] or ""
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._final_ids[SPECIAL_BYTES[: len(special_tokens)]] = list(
            special_tokens.values()
        )

        tokens = sorted(vocab | special_tokens, key=(vocab | special_tokens).get)
        self._size = len(tokens)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] * self._size + vocab[right] for left, right in merges],
            np.int64,
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        to_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        raw = [
            (
                token.encode()
                if token in special_tokens
                else token.translate(to_bytes).encode("latin-1")
            )
            for token in tokens
        ]
        self._raw_tokens = pa.array(raw)
        self._word_end = word_suffix.encode()
        # Without a decoder, tokens are output as they appear in the vocabulary.
        has_decoder = config["decoder"] is not None
        self._spellings = (
            self._raw_tokens if has_decoder else pa.array(tokens).cast(pa.binary())
        )
        self._between_tokens = b"" if has_decoder else b" "

    def whole_words(self) -> list[bytes]:
        """Return the tokens that can form a complete word. These were frequent in the tokenizer's training corpus."""
        tokens = self._raw_tokens.to_pylist()
        return [
            token.removesuffix(self._word_end)
            for token in tokens
            if token.endswith(self._word_end)
        ]

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null lists are treated as empty; null or unknown ids are skipped."""
        values = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        unknown = np.flatnonzero((values < 0) | (values >= self._size))
        tokens = to_list_array(
            offsets - np.searchsorted(unknown, offsets),
            self._spellings.take(np.delete(values, unknown)),
        )
        joined = pc.binary_join(tokens, self._between_tokens).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words as token ids by merging the leftmost lowest-rank pair until no merge applies."""
        content, offsets = flatten_to_bytes(words)
        starts = offsets[:-1]
        ends = offsets[1:]
        lengths = np.diff(offsets)
        symbols = self._inner_ids[content]
        symbols[ends - 1] = self._final_ids[content[ends - 1]]

        # Each word's token ids are written in place at the start of its slice of `symbols`.
        counts = np.zeros(len(words), np.int64)
        for word_idx in np.flatnonzero(lengths > _MATRIX_WIDTH_BYTES):
            ids = self._merge_long(symbols[starts[word_idx] : ends[word_idx]].tolist())
            (
                symbols[starts[word_idx] : starts[word_idx] + len(ids)],
                counts[word_idx],
            ) = ids, len(ids)

        # Process words of equal length as one matrix. After a merge, rows move to the matrix for the next shorter length.
        max_length = lengths[lengths <= _MATRIX_WIDTH_BYTES].max(initial=0)
        word_indices = np.empty(0, np.int64)
        matrix = ranks = np.empty((0, max_length), np.int32)
        for length in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            new_rows = symbols[starts[new_indices, None] + np.arange(length)]
            new_ranks = np.full_like(new_rows, len(self._pairs))
            new_ranks[:, :-1] = self._ranks(new_rows[:, :-1], new_rows[:, 1:])
            word_indices = np.append(word_indices, new_indices)
            matrix = np.vstack([matrix, new_rows])
            ranks = np.vstack([ranks, new_ranks])
            finished, next_matrix, ranks = self._merge_once(matrix, ranks)
            symbols[starts[word_indices[finished], None] + np.arange(length)] = matrix[
                finished
            ]
            counts[word_indices[finished]] = length
            word_indices = word_indices[~finished]
            matrix = next_matrix

        id_offsets = lengths_to_offsets(counts)
        return to_list_array(
            id_offsets,
            symbols[
                np.repeat(starts - id_offsets[:-1], counts) + np.arange(id_offsets[-1])
            ],
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each id pair. Pairs without a merge rule rank last."""
        ranks = self._pairs.get_indexer(
            (left.astype(np.int64) * self._size + right).ravel()
        )
        ranks[ranks < 0] = len(self._pairs)
        return ranks.reshape(left.shape)

    def _merge_once(
        self, matrix: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply one merge per row. Return a mask of rows that can't merge, and the other rows' new symbols and ranks."""
        width = matrix.shape[1] - 1
        positions = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(ranks)), positions]
        finished = min_ranks == len(self._pairs)
        positions = positions[~finished]
        min_ranks = min_ranks[~finished]

        keep_mask = np.repeat(~finished, width + 1)
        keep_mask[np.flatnonzero(~finished) * (width + 1) + positions] = False
        symbols = matrix.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]
        merged_indices = np.arange(len(positions)) * width + positions
        symbols[merged_indices] = self._merged_ids[min_ranks]
        stale_indices = np.append(
            merged_indices[positions > 0] - 1, merged_indices[positions < width - 1]
        )
        ranks[stale_indices] = self._ranks(
            symbols[stale_indices], symbols[stale_indices + 1]
        )
        return (
            finished,
            symbols.reshape(len(positions), width),
            ranks.reshape(len(positions), width),
        )

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        heap = []

        def push_pair(left: int, right: int) -> None:
            if left < 0 or right == len(symbols):
                return
            if (pair := symbols[left] * self._size + symbols[right]) in self._pairs:
                heapq.heappush(
                    heap,
                    (
                        self._pairs.get_loc(pair),
                        left,
                        right,
                        symbols[left],
                        symbols[right],
                    ),
                )

        for position in range(len(symbols)):
            push_pair(position, position + 1)
        while heap:
            rank, left, right, *queued_pair = heapq.heappop(heap)
            if queued_pair == [symbols[left], symbols[right]]:
                symbols[left], symbols[right] = int(self._merged_ids[rank]), None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left], left)
                push_pair(left, next_idx[left])
        return [symbol for symbol in symbols if symbol is not None]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    special_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        == "ByteLevel"
        and (config["decoder"] is None or config["decoder"]["type"] == "ByteLevel")
        and len(special_tokens) <= len(SPECIAL_BYTES)
        and not any(
            token[option]
            for token in special_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )
    if not is_supported:
        raise ValueError(
            f"Only plain byte-level BPE with up to {len(SPECIAL_BYTES)} literal added tokens is supported"
        )
