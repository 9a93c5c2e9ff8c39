"""Multi-probe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each vector is rotated and hashed to the nearest signed axis. Three rounds of random sign flips and fast Hadamard
transforms approximate a random rotation in O(d log d) time instead of O(d^2).
"""

from dataclasses import dataclass

import numpy as np

# Hash on a fixed number of rotated axes so that collision rates are independent of the vector dimension.
AXES = 64
_VECTORS_PER_BUCKET = 4


@dataclass(frozen=True)
class CrossPolytope:
    """LSH with `tables` independent hash tables, each using `hashes` concatenated hashes and `probes` probes.

    Each table has 128 ** hashes buckets. The defaults suit about eight million vectors; use `for_size` for more.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (
            1 <= self.hashes <= 7
            and 1 <= self.tables <= 1024
            and 1 <= self.probes <= AXES
        ):
            raise ValueError("use 1 to 7 hashes, 1 to 1024 tables and 1 to 64 probes")

    @classmethod
    def for_size(cls, n_vectors: int) -> "CrossPolytope":
        """Choose enough hashes to keep false positives rare and enough tables to maintain recall for `n_vectors`."""
        lsh = cls()
        while _VECTORS_PER_BUCKET * (2 * AXES) ** lsh.hashes < n_vectors:
            lsh = cls(lsh.tables * 3 // 2, lsh.hashes + 1, lsh.probes + 1)
        return lsh

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids with shape (vectors, tables, probes). Ids are unique across tables.

        Probe 0 is the primary bucket. Each further probe replaces one axis with an alternative, smallest gap first.
        """
        n_vectors, dimension = vectors.shape
        padded = np.zeros(
            (max(AXES, 1 << (dimension - 1).bit_length()), n_vectors), np.float32
        )
        padded[:dimension] = vectors.T
        rng = np.random.RandomState(self.seed)
        buckets = np.empty((self.tables, self.probes, n_vectors), np.int64)
        for table_index, probes in enumerate(buckets):
            primary = table_index * (2 * AXES) ** self.hashes
            gaps = []
            deltas = []
            for hash_index in range(self.hashes):
                rotated = _rotate(padded, rng)[:AXES]
                top_axes = np.argsort(-np.abs(rotated), axis=0)[: self.probes]
                top_values = np.take_along_axis(rotated, top_axes, axis=0)
                vertices = (2 * top_axes + (top_values < 0)) * (2 * AXES) ** hash_index
                primary = primary + vertices[0]
                gaps.append(np.abs(top_values[:1]) - np.abs(top_values[1:]))
                deltas.append(vertices[1:] - vertices[0])
            probe_order = np.argsort(np.concatenate(gaps), axis=0, kind="stable")[
                : self.probes - 1
            ]
            probes[0], probes[1:] = primary, primary + np.take_along_axis(
                np.concatenate(deltas), probe_order, axis=0
            )
        return buckets.transpose(2, 0, 1)


def first_matching_bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Given the buckets of vector pairs, return the first primary bucket of either that the other probes, or -1."""
    primary_buckets = np.stack([left[:, :, 0], right[:, :, 0]], axis=2).reshape(
        len(left), -1
    )
    is_probed = np.stack(
        [(right == left[:, :, :1]).any(axis=2), (left == right[:, :, :1]).any(axis=2)],
        axis=2,
    )
    is_probed = is_probed.reshape(primary_buckets.shape)
    return np.where(
        is_probed.any(axis=1),
        primary_buckets[np.arange(len(primary_buckets)), is_probed.argmax(axis=1)],
        -1,
    )


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Return the unnormalised Walsh-Hadamard transform of each column. The column length must be a power of two."""
    for step in range(len(matrix).bit_length() - 1):
        halves = matrix.reshape(-1, 2, matrix.shape[1] << step)
        matrix = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        ).reshape(matrix.shape)
    return matrix


def _rotate(matrix: np.ndarray, rng: np.random.RandomState) -> np.ndarray:
    for signs in rng.choice(np.float32([-1, 1]), (3, len(matrix), 1)):
        matrix = hadamard_transform(matrix * signs)
    return matrix
