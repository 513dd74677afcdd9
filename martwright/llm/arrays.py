"""Convert between variable-length Arrow arrays and flat NumPy arrays with offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's concatenated bytes and its ``n + 1`` offsets. The array must not contain nulls."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_to_bytes``, but append a space to each text so that words never span text boundaries."""
    return flatten_to_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )


def translate(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)


def split_words(
    data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray, word_mask: np.ndarray
) -> pa.ListArray:
    """Return each text's words by splitting at ``start_mask`` and keeping segments that start within ``word_mask``."""
    starts = np.flatnonzero(start_mask)
    boundaries = np.append(starts, len(data)).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    )
    is_word = word_mask[starts].astype(bool)
    return to_list_array(
        np.searchsorted(starts[is_word], offsets), segments.filter(is_word)
    )


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of values that differ from their predecessor. The first element is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_within_groups(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and zero-based position within its group, given the group sizes."""
    group_indices = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(group_sizes)[group_indices],
    )
