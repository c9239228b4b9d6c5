"""Cluster vectors into regions of similar direction and norm so that a search can prune whole regions."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotesieve.llm.arrays import may_overflow

_KMEANS_ITERATIONS = 3


def group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each ``embedding`` dimension to the matching row indices and a matrix of their vectors."""
    vectors = table["embedding"].combine_chunks()
    dims = pc.list_value_length(vectors).to_numpy()
    indices_by_dim = {
        int(n_dims): np.flatnonzero(dims == n_dims) for n_dims in np.unique(dims)
    }
    return {
        n: (indices, vectors.take(indices).flatten().to_numpy().reshape(-1, n))
        for n, indices in indices_by_dim.items()
    }


@may_overflow
def _nearest_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


@may_overflow
def find_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit centroids using k-means with farthest-first initialization."""
    seed_indices = [0]
    distances = np.full(len(sample), np.inf)
    while len(seed_indices) < min(count, len(sample)):
        distances = np.minimum(
            distances, ((sample - sample[seed_indices[-1]]) ** 2).sum(axis=1)
        )
        seed_indices.append(distances.argmax())
    centres = sample[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        regions = _nearest_centroid(sample, centres)
        centres = np.stack(
            [sample[regions == region].mean(axis=0) for region in np.unique(regions)]
        )
    return centres


def assign_regions(
    vectors: pa.ListArray, centres: Mapping[int, np.ndarray]
) -> pa.Int32Array:
    """Return the index of each vector's nearest centroid of the same dimension, or 0 if there is none."""
    regions = np.zeros(len(vectors), np.int32)
    for n_dims, (row_indices, matrix) in group_by_dimension(
        pa.table({"embedding": vectors})
    ).items():
        if n_dims in centres:
            regions[row_indices] = _nearest_centroid(matrix, centres[n_dims])
    return pa.array(regions)
