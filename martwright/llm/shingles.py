"""Weighted word shingles, their ProbMinHash signatures (Ertl, 2020) and their exact probability Jaccard similarity.

Each text is represented as a bag (multiset): the sorted 64-bit hashes of its shingles. A shingle's weight is its
frequency in the bag.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.arrays import change_mask, lengths_to_offsets

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Batch sizes that limit peak memory usage.
_BAGS_PER_BATCH = 128
_SHINGLES_PER_BATCH = 2048


def compute_shingle_bags(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's bag of ``width``-word shingles, after lowercasing and splitting on whitespace.

    A text with fewer than ``width`` words, including an empty text, produces a single shingle of all its words.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]

    # Zero-pad each text so that shingles don't span text boundaries.
    counts = words.value_lengths().to_numpy()
    padded = np.insert(hashes, np.repeat(np.cumsum(counts), width - 1), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (shingles ^ (shingles >> 29)) * _GOLDEN_RATIO + padded[
            offset : offset + len(shingles)
        ]
    starts = lengths_to_offsets(counts + width - 1)
    sizes = np.maximum(counts - width + 1, 1)
    return [
        np.sort(shingles[start : start + size]) for start, size in zip(starts, sizes)
    ]


def compute_minhash_signatures(
    bags: list[np.ndarray], num_registers: int
) -> np.ndarray:
    """Compute each bag's ProbMinHash signature: per register, the shingle with the earliest arrival time.

    Two bags match in a register with probability equal to their probability Jaccard similarity, independently of other
    registers.
    """
    starts = range(0, len(bags), _BAGS_PER_BATCH)
    return np.vstack(
        [
            _simulate_first_arrivals(bags[i : i + _BAGS_PER_BATCH], num_registers)
            for i in starts
        ]
    )


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact probability Jaccard similarity of two bags.

    For weights x and y, this is the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over the shared shingles i.
    It reduces to the standard Jaccard similarity when no shingle repeats.
    """
    _, shingle_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    x, y = (
        np.bincount(side, minlength=shingle_ids.max() + 1)
        for side in np.split(shingle_ids, [len(left)])
    )
    # Group by weight pair: shingles with the same pair contribute equally, and there are few distinct pairs.
    weight_pairs, counts = np.unique(x << 32 | y, return_counts=True)
    x, y = weight_pairs >> 32, weight_pairs & 0xFFFFFFFF
    shared = np.flatnonzero((x > 0) & (y > 0))
    return float(
        sum(counts[i] / (np.maximum(x / x[i], y / y[i]) @ counts) for i in shared)
    )


def similarity_upper_bounds(
    bags: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on probability Jaccard similarity for each pair of ``left`` and ``right`` bag indices.

    Let s and t be the fractions of each bag's weight on shared shingles. The bound is ``1 / (1 / s + 1 / t - 1)``,
    since the harmonic mean never exceeds the arithmetic mean. It is exact when shared shingles have the same weights
    in both bags.
    """
    shingles, weights, bag_ids = _count_shingles(bags)
    order = np.argsort(shingles)
    is_new = change_mask(shingles[order])
    is_shared = ~(is_new & np.append(is_new[1:], True))
    order = order[is_shared]
    columns = np.cumsum(is_new[is_shared]) - 1

    s, t = np.zeros((2, len(left), len(right)))
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_BATCH]))
        weight_matrix = np.zeros((len(bags), columns[batch][-1] - start + 1))
        weight_matrix[bag_ids[order[batch]], columns[batch] - start] = weights[
            order[batch]
        ]
        s += weight_matrix[left] @ np.sign(weight_matrix[right]).T
        t += np.sign(weight_matrix[left]) @ weight_matrix[right].T
    sizes = np.array([len(bag) for bag in bags])
    with np.errstate(divide="ignore"):
        return np.where(
            left[:, None] == right,
            1,
            1 / (sizes[left, None] / s + sizes[right] / t - 1),
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _count_shingles(
    bags: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat, parallel arrays of each bag's distinct shingles, their weights and their bag indices."""
    flat = np.concatenate(bags)
    offsets = lengths_to_offsets([len(bag) for bag in bags])
    is_new = change_mask(flat)
    is_new[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_new)
    bag_ids = np.repeat(
        np.arange(len(bags)), np.diff(np.searchsorted(run_starts, offsets))
    )
    return flat[run_starts], np.diff(run_starts, append=len(flat)), bag_ids


def _simulate_first_arrivals(bags: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Return the earliest-arriving shingle for each bag and register.

    Each shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned a random register.
    A shingle is pruned once its arrival time passes the maximum over its bag's registers, as it can't update any more.
    """
    shingles, weights, bag_ids = _count_shingles(bags)
    min_times = np.full(len(bags) * num_registers, np.inf)
    signatures = np.zeros(len(bags) * num_registers, np.uint64)
    gap_sums, num_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        # Short texts have few shingles, each needing many arrivals, so later iterations draw several at once.
        draw_ids = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 4, dtype=np.uint64
        )
        num_draws += len(draw_ids)
        random_bits = mix64(shingles + (draw_ids * _GOLDEN_RATIO)[:, None])
        gaps = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
        gaps[0] += gap_sums
        elapsed = gaps.cumsum(axis=0) if len(draw_ids) > 1 else gaps
        times = elapsed / weights
        register_ids = bag_ids * num_registers + (
            (random_bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        )

        np.minimum.at(min_times, register_ids.ravel(), times.ravel())
        updates = np.flatnonzero(min_times[register_ids] == times)
        signatures[register_ids.ravel()[updates]] = shingles[updates % len(shingles)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[bag_ids]
        )
        shingles = shingles[active]
        weights = weights[active]
        bag_ids = bag_ids[active]
        gap_sums = elapsed[-1, active]
    return signatures.reshape(-1, num_registers)
