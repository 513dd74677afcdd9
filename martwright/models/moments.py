"""Compress samples of any size into a few weighted points with the same least-squares solution.

The row count, sums and cross-products are sufficient statistics for a linear fit. Tasks accumulate them in one
pass, so an iterative solver only scans a set of points whose size depends on the number of columns alone.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martwright.sources.code import ship_library

# Maps a group's rows to blocks of (sample indices, nonzero column indices, values indexed by [sample, row, column]).
DesignBuilder = Callable[
    [pa.Table], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


def compress_by_moments(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    design: DesignBuilder,
    samples: int,
    width: int,
) -> DataFrame:
    """Compress each ``sample`` into ``weight`` and ``point`` rows that preserve its count, means and covariances.

    ``design`` builds the samples' rows from one key's input rows at a time, sorted by ``order_by`` with nulls first.
    """
    ship_library(df.sparkSession)
    aggregate_partition = partial(
        _compute_gram_matrices, key=key, design=design, samples=samples, width=width
    )
    partial_sums = (
        df.repartition(key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(aggregate_partition, "sample int, sums binary")
    )
    by_sample = partial_sums.repartition("sample").sortWithinPartitions("sample")
    return by_sample.mapInArrow(
        partial(_compute_sigma_points, width=width),
        "sample int, weight double, point array<double>",
    )


def _iter_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    def iter_key_slices() -> Iterator[tuple]:
        for batch in batches:
            codes = pc.dictionary_encode(
                batch[key], null_encoding="encode"
            ).indices.to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(codes, prepend=-1)), len(codes)]
            ):
                yield batch[key][start].as_py(), batch.slice(start, end - start)

    for _, slices in groupby(iter_key_slices(), key=itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in slices])


def _compute_gram_matrices(
    batches: Iterable[pa.RecordBatch],
    key: str,
    design: DesignBuilder,
    samples: int,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Accumulate a Gram matrix per sample, appending a column of ones to also capture the row count and column sums."""
    gram_matrices = np.zeros((samples, width + 1, width + 1))
    for group in _iter_groups(batches, key):
        for sample_indices, columns, values in design(group):
            columns = np.append(columns, width)
            values = np.dstack([values, np.ones(values.shape[:2])])
            gram_matrices[np.ix_(sample_indices, columns, columns)] += (
                values.transpose(0, 2, 1) @ values
            )
    nonempty_samples = np.flatnonzero(gram_matrices[:, -1, -1])
    packed = pa.array(
        [gram_matrices[sample].tobytes() for sample in nonempty_samples], pa.binary()
    )
    yield pa.record_batch({"sample": nonempty_samples.astype(np.int32), "sums": packed})


def _compute_sigma_points(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each sample's sigma points: two per principal axis, symmetric about the mean."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for sample, sample_rows in groupby(rows, key=itemgetter("sample")):
        gram = sum(np.frombuffer(row["sums"]) for row in sample_rows).reshape(
            width + 1, width + 1
        )
        count = gram[-1, -1]
        mean = gram[-1, :-1] / count
        # Scale by RMS to preserve precision across columns of different magnitudes and keep all-zero columns exactly zero.
        rms = np.sqrt(np.diag(gram)[:-1] / count)
        scale = np.where(rms > 0, rms, 1)
        variances, axes = np.linalg.eigh(
            (gram[:-1, :-1] / count - np.outer(mean, mean)) / np.outer(scale, scale)
        )
        offsets = np.sqrt(width * np.maximum(variances, 0))[:, None] * axes.T * rms
        points = [*(mean + offsets), *(mean - offsets)]
        sample_indices = np.full(len(points), sample, np.int32)
        weights = np.full(len(points), count / len(points))
        yield pa.record_batch(
            {"sample": sample_indices, "weight": weights, "point": points}
        )
