"""Cross-polytope hashing with multiprobe (Andoni et al., "Practical and Optimal LSH", 2015)."""

from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns whose length is a power of two."""
    dimension, num_vectors = vectors.shape
    result, stride = vectors * dimension**-0.5, 1
    while stride < dimension:
        pairs = result.reshape(dimension // (2 * stride), 2, stride * num_vectors)
        result = np.stack(
            (pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]), axis=1
        )
        stride *= 2
    return result.reshape(dimension, num_vectors)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """A set of LSH tables that bucket vectors by direction.

    A bucket ID consists of one or more *digits*. Each digit is the nearest signed axis after
    rotating the unit vector with three rounds of random sign flips and Hadamard transforms. The
    last digit uses only as many axes as are needed to reach the requested number of buckets.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimension: int, bits: int, tables: int, seed: int
    ) -> "CrossPolytopeHash":
        """Generate random hash tables with ``2 ** bits`` buckets each."""
        padded_dim = 1 << (dimension - 1).bit_length()
        full_digits, remaining_bits = divmod(bits, padded_dim.bit_length())
        axes = (padded_dim,) * full_digits + (
            (1 << remaining_bits - 1,) if remaining_bits else ()
        )
        shape = (tables, len(axes), _ROTATION_ROUNDS, padded_dim, 1)
        return cls(np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), axes)

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return bucket IDs indexed by (vector, table, probe).

        The first probe is the vector's own bucket, followed by those most likely to hold its
        neighbours. Buckets are ranked by the sum of the rotated vector's projections on their axes.
        """
        num_tables, _, _, padded_dim, _ = self.signs.shape
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((padded_dim, len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        buckets_by_table = []
        for table in range(num_tables):
            buckets = np.full((len(vectors), 1), table)
            scores = np.zeros((len(vectors), 1), np.float32)
            for rotation_signs, num_axes in zip(self.signs[table], self.axes):
                rotated = unit_vectors
                for signs in rotation_signs:
                    rotated = hadamard_transform(rotated * signs)
                projections, digits = _top_k(
                    np.vstack((rotated[:num_axes], -rotated[:num_axes])).T, probes
                )
                candidate_scores = scores[:, :, None] + projections[:, None, :]
                candidate_buckets = (
                    buckets[:, :, None] * (2 * num_axes) + digits[:, None, :]
                )
                scores, top_indices = _top_k(
                    candidate_scores.reshape(len(vectors), -1), probes
                )
                buckets = np.take_along_axis(
                    candidate_buckets.reshape(len(vectors), -1), top_indices, axis=1
                )
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest values per row in descending order, and their column indices."""
    if k == 1:
        indices = values.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(values, indices, axis=1), indices
