"""Inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells defined by one codebook per vector half."""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np

from quayline.llm.support.arrays import concat_ranges, run_bounds

KMEANS_ITERATIONS = 12

# Number of vector pairs used to calibrate the minimum number of cells to probe.
CALIBRATION_PAIRS = 2000

# Cells are smaller in dense regions. A vector's squared distance to its assigned cell halves every two classes.
DENSITY_CLASSES = 32

# Distance differences below this tolerance may be floating-point rounding error.
ROUNDING_TOLERANCE = 1e-12


class MultiIndex:
    """Two codebooks of ``codewords`` entries each, fitted on a ``sample`` of unit vectors.

    Cell ``i * codewords + j`` holds the vectors whose halves are nearest to the codewords ``i`` and ``j``.
    """

    def __init__(self, sample: np.ndarray, codewords: int, seed: int = 0) -> None:
        self.codewords = min(codewords, len(sample))
        self._random = np.random.default_rng(seed)
        self._codebooks = [
            self._kmeans(half) for half in np.array_split(sample, 2, axis=1)
        ]

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the next-nearest cell of every vector at each step, using a vectorized multi-sequence algorithm.

        With both codebooks ranked by distance, the nearest unvisited cell is the first unvisited cell in some grid
        row, so only that frontier is compared. A cell's distance is the sum of its two codeword distances.
        """
        distances = list(
            map(_ranking_distances, np.array_split(vectors, 2, axis=1), self._codebooks)
        )
        ranked = [np.argsort(half, axis=1, kind="stable") for half in distances]
        row_dists, col_dists = (np.sort(half, axis=1) for half in distances)
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_dists + col_dists[:, :1]
        visited = np.zeros(row_dists.shape, np.int32)
        vector_ids = np.arange(len(vectors))
        for step in range(self.codewords**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = visited[vector_ids, row]
            yield ranked[0][vector_ids, row] * self.codewords + ranked[1][
                vector_ids, column
            ]
            visited[vector_ids, row] += 1
            frontier[vector_ids, row] = (
                row_dists[vector_ids, row] + col_dists[vector_ids, column + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return the ``num_cells`` nearest cells of each vector, starting with its assigned cell."""
        return np.column_stack(list(islice(self.traverse(vectors), num_cells)))

    def locate(self, vectors: np.ndarray) -> "Locations":
        """Assign unit vectors to grid cells and density classes."""
        return Locations(
            *map(
                _ranking_distances, np.array_split(vectors, 2, axis=1), self._codebooks
            )
        )

    def cells_in_reach(
        self, vectors: np.ndarray, visits: int, reaches: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find each vector's ``visits`` nearest cells, plus all others within its search radius.

        ``reaches`` gives the radius per density class as an excess squared distance (see :meth:`Locations.detours`).
        Yields vector indices and cell ids, assigned cell first, in batches of about ``batch_size`` cells that never
        split a vector. Cells within a radius form a prefix of each ranked grid row, so binary search finds them directly.
        """
        locations = self.locate(vectors)
        vector_ids = np.arange(len(vectors))
        radii = np.maximum(
            locations.detours(vector_ids, self.nearest_cells(vectors, visits)[:, -1]),
            reaches[locations.densities],
        )
        rows, columns = (
            np.argsort(half, axis=1, kind="stable") for half in locations.halves
        )
        row_dists, col_dists = (np.sort(half, axis=1) for half in locations.halves)
        prefix_lengths = np.array(
            list(
                map(
                    np.searchsorted,
                    col_dists,
                    radii[:, None] + ROUNDING_TOLERANCE - row_dists,
                )
            )
        )
        for start, stop in pairwise(
            run_bounds(np.cumsum(prefix_lengths.sum(axis=1)) // batch_size)
        ):
            vector_idx, row = np.nonzero(prefix_lengths[start:stop])
            lengths = prefix_lengths[start + vector_idx, row]
            vector_idx = np.repeat(start + vector_idx, lengths)
            row = np.repeat(row, lengths)
            column = concat_ranges(0, lengths)
            yield vector_idx, rows[vector_idx, row] * self.codewords + columns[
                vector_idx, column
            ]

    def visits_for_recall(
        self, sample: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate how many cells to probe to reach ``recall`` for neighbours at exactly this ``cosine`` similarity.

        Sampled vectors are rotated by that angle in random directions, and cells are probed until enough of these
        synthetic neighbours are found. This covers pairs too rare to appear in a sample. The result is only a lower
        bound, since real neighbours lie in the directions in which the grid is finest.
        """
        if recall >= 1:
            return self.codewords**2
        vectors = sample[self._random.integers(len(sample), size=CALIBRATION_PAIRS)]
        noise = self._random.normal(size=vectors.shape)
        orthogonal = normalize_vectors(
            noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
        )
        target_cells = next(
            self.traverse(cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal)
        )
        hits = visits = 0
        cells = self.traverse(vectors)
        while hits < recall * len(vectors):
            hits += np.count_nonzero(next(cells) == target_cells)
            visits += 1
        return visits

    def _kmeans(self, points: np.ndarray) -> np.ndarray:
        centres = points[
            self._random.choice(len(points), self.codewords, replace=False)
        ]
        for _ in range(KMEANS_ITERATIONS):
            batches = np.array_split(points, len(points) // 1024 + 1)
            assignments = np.concatenate(
                [_ranking_distances(batch, centres).argmin(axis=1) for batch in batches]
            )
            sums = np.zeros_like(centres)
            counts = np.bincount(assignments, minlength=len(centres))[:, None]
            np.add.at(sums, assignments, points)
            centres = np.where(counts, sums / np.maximum(counts, 1), centres)
        return centres


class Locations:
    """Cell assignments for a batch of vectors, computed from their distances to both codebooks.

    Attributes:
        homes, densities: Each vector's assigned (nearest) cell and its density class.
        halves: Per codebook, the squared distance to each codeword minus that to the nearest codeword.
    """

    def __init__(self, row_dists: np.ndarray, col_dists: np.ndarray) -> None:
        self.homes = row_dists.argmin(axis=1) * row_dists.shape[1] + col_dists.argmin(
            axis=1
        )
        self.halves = [
            half - half.min(axis=1, keepdims=True) for half in (row_dists, col_dists)
        ]
        quantization_error = np.maximum(
            1 + row_dists.min(axis=1) + col_dists.min(axis=1), ROUNDING_TOLERANCE
        )
        self.densities = np.clip(
            -2 * np.log2(quantization_error), 0, DENSITY_CLASSES - 1
        ).astype(int)

    def detours(self, vector_ids: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return each given vector's squared distance to the corresponding cell minus that to its assigned cell."""
        row_dists, col_dists = self.halves
        return (
            row_dists[vector_ids, cells // row_dists.shape[1]]
            + col_dists[vector_ids, cells % row_dists.shape[1]]
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, regardless of its magnitude. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors.astype(np.float64) / np.where(max_abs, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _ranking_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the ranking."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T
