"""Multiprobe cross-polytope LSH for unit vectors (Andoni et al., NeurIPS 2015).

Each vector is randomly rotated by three rounds of sign flips and a fast Hadamard transform, then
hashed to the nearest signed axis. A table's bucket key combines several such hashes. Similar
vectors in different buckets probably hashed to a next-nearest axis, so the best combinations of
those axes are probed too.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from citygauge.llm.batches import splitmix64, slice_by_size

# Low dimensions allow too few distinct rotations, so short vectors are zero-padded.
_MIN_WIDTH = 64
_BUCKETS_PER_VECTOR = 32
_NUM_TRIAL_PAIRS = 2000
_TRIAL_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class CrossPolytopeHash:
    """A family of LSH tables for vectors of up to `width` dimensions, a power of two."""

    width: int
    hashes_per_table: int
    n_tables: int
    n_probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        n_vectors: int,
        dimension: int,
        cosine: float,
        recall: float,
        n_probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Choose enough buckets to limit false collisions and tables to reach `recall` at `cosine`.

        The per-table collision probability depends only on the angle between two vectors, so it is
        estimated from random pairs.
        """
        width = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        n_hashes = math.ceil(
            math.log(max(n_vectors, 1) * _BUCKETS_PER_VECTOR, 2 * width)
        )
        single_table = cls(width, n_hashes, 1, n_probes, seed)

        rng, n_collisions = np.random.default_rng(seed), 0
        for batch in slice_by_size([width] * _NUM_TRIAL_PAIRS, _TRIAL_BATCH_SIZE):
            first, orthogonal = rng.normal(size=(2, batch.stop - batch.start, width))
            first = normalize_rows(first)
            orthogonal = normalize_rows(
                orthogonal - first * (orthogonal * first).sum(axis=1, keepdims=True)
            )
            second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
            keys_a = single_table.buckets(first)[:, 0]
            keys_b = single_table.buckets(second)[:, 0]
            n_collisions += (
                ((keys_a == keys_b[:, :1]) | (keys_b == keys_a[:, :1]))
                .any(axis=1)
                .sum()
            )
        miss_rate = (
            np.clip(_NUM_TRIAL_PAIRS - n_collisions, 1, _NUM_TRIAL_PAIRS - 1)
            / _NUM_TRIAL_PAIRS
        )
        return replace(
            single_table, n_tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe. Probe 0 is the primary bucket.

        Ties are sorted stably, so a vector gets the same keys in any batch and on any machine.
        """
        padded = np.zeros((self.width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        return np.stack(
            [self._probe(padded, table_id) for table_id in range(self.n_tables)], axis=1
        )

    def _probe(self, columns: np.ndarray, table_id: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table_id])
        n_vectors = columns.shape[1]
        keys = splitmix64(np.full((n_vectors, 1), table_id + 1, np.uint64))
        costs = np.zeros((n_vectors, 1), np.float32)
        for _ in range(self.hashes_per_table):
            rotated = columns
            for signs in rng.choice(np.float32([-1, 1]), (3, self.width, 1)):
                rotated = hadamard_transform(rotated * signs)
            axes = np.argsort(-np.abs(rotated.T, order="C"), stable=True)[
                :, : self.n_probes
            ]
            projections = np.take_along_axis(rotated.T, axes, 1)
            vertices = (2 * axes + (projections < 0)).astype(np.uint64)
            vertex_costs = (np.abs(projections[:, :1]) - np.abs(projections)) ** 2

            costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                n_vectors, -1
            )
            best_probes = np.argsort(costs, stable=True)[:, : self.n_probes]
            prefix_idx, vertex_idx = np.divmod(best_probes, vertices.shape[1])
            keys = np.take_along_axis(keys, prefix_idx, 1)
            keys = splitmix64(keys + np.take_along_axis(vertices, vertex_idx, 1))
            costs = np.take_along_axis(costs, best_probes, 1)
        return keys.view(np.int64)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform per column in ``log2(len(columns))`` passes."""
    width, n_columns = columns.shape
    result = columns * columns.dtype.type(width**-0.5)
    for level in range(width.bit_length() - 1):
        halves = result.reshape(-1, 2, n_columns << level)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length, avoiding intermediate overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
