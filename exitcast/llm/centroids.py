"""The in-memory part of the vector index: balanced centroids and a graph for nearest-neighbour search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_CELLS_PER_BATCH = 1 << 20
SPLIT_ROUNDS = 6
PENALTY_ROUNDS = 40
# Number of nearest centroids considered when assigning a vector.
NUM_CANDIDATES = 8
NUM_GRAPH_NEIGHBOURS = 24
BEAM_WIDTH = 32


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows with one matrix product. Subject to rounding error."""
    return np.maximum(
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T,
        0,
    )


def rank_within_groups(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its group of equal values. The input must be sorted."""
    return np.arange(len(values)) - np.searchsorted(values, values)


def _find_nearest(
    vectors: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each vector's ``k`` nearest points, unsorted."""
    k, results = min(k, len(points)), []
    for batch in np.array_split(
        vectors, len(vectors) * len(points) // MAX_CELLS_PER_BATCH + 1
    ):
        distances = squared_distances(batch, points)
        nearest = distances.argpartition(k - 1, axis=1)[:, :k].copy()
        results.append((nearest, np.take_along_axis(distances, nearest, axis=1)))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _fit_balanced_centroids(vectors: np.ndarray, n_lists: int) -> list[np.ndarray]:
    """Fit centroids of equal-sized clusters by recursive 2-means. Nearby clusters get nearby indices."""
    if n_lists == 1:
        return [vectors.mean(axis=0)]
    n_left = len(vectors) * (n_lists // 2) // n_lists
    centred = vectors - vectors.mean(axis=0)
    direction = centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(SPLIT_ROUNDS):
        is_right = np.ones(len(vectors), bool)
        is_right[(centred @ direction).argpartition(n_left)[:n_left]] = False
        direction = is_right @ centred
    del centred
    left_centroids = _fit_balanced_centroids(vectors[~is_right], n_lists // 2)
    return left_centroids + _fit_balanced_centroids(
        vectors[is_right], n_lists - n_lists // 2
    )


def _fit_balance_penalties(sample: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Fit an additive squared-distance penalty per centroid that balances cluster sizes on the sample."""
    nearest, distances = _find_nearest(sample, points, NUM_CANDIDATES)
    stddevs = np.repeat(distances.std(axis=1), nearest.shape[1])
    step_sizes = np.bincount(nearest.ravel(), stddevs, len(points)) / np.bincount(
        nearest.ravel(), minlength=len(points)
    ).clip(1)
    penalties = np.zeros(len(points))
    for round_no in range(PENALTY_ROUNDS):
        assignments = nearest[
            np.arange(len(nearest)), (distances + penalties[nearest]).argmin(axis=1)
        ]
        imbalance = (
            np.bincount(assignments, minlength=len(points)) * len(points) / len(sample)
            - 1
        )
        penalties += (
            step_sizes * imbalance.clip(max=1) * 0.3 * (1 - round_no / PENALTY_ROUNDS)
        )
    return penalties


@dataclass(frozen=True)
class Centroids:
    """Each posting list's centroid (``points``), balance penalty (``prices``) and graph neighbours (``links``)."""

    points: np.ndarray
    prices: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> Centroids:
        """Cluster a sample. Each centroid links to its nearest neighbours and to one centroid per hierarchy level."""
        points = np.array(_fit_balanced_centroids(sample, n_lists))
        skip_links = (
            np.arange(n_lists)[:, None] + (1 << np.arange(n_lists.bit_length()))
        ) % n_lists
        return cls(
            points,
            _fit_balance_penalties(sample, points),
            np.hstack(
                [_find_nearest(points, points, NUM_GRAPH_NEIGHBOURS + 1)[0], skip_links]
            ),
        )

    def assign(
        self, vectors: np.ndarray, max_replicas: int, closure_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to posting lists, returning parallel arrays of row indices and list ids.

        Each vector goes first to the list with the lowest penalized distance, and is then replicated
        to lists at most ``closure_ratio`` times as far away, up to ``max_replicas`` in total.
        """
        nearest, distances = _find_nearest(
            vectors, self.points, max(NUM_CANDIDATES, max_replicas)
        )
        order = (distances + self.prices[nearest]).argsort(axis=1)[:, :max_replicas]
        nearest, distances = (
            np.take_along_axis(values, order, axis=1) for values in (nearest, distances)
        )
        rows, columns = np.nonzero(~(distances > closure_ratio**2 * distances[:, :1]))
        return rows, nearest[rows, columns]

    def search(
        self, queries: np.ndarray, ratio: float, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a batched beam search, returning query rows, list ids and squared distances, nearest first per query.

        A centroid is retained and expanded while it is among a query's ``beam_width`` nearest
        so far, or at most ``ratio`` times as far as the nearest.
        """
        n_lists = len(self.points)
        is_visited = np.zeros(len(queries) * n_lists, bool)
        frontier = (
            np.arange(len(queries))[:, None] * n_lists
            + np.arange(0, n_lists, int(n_lists**0.5))
        ).ravel()
        beam, distances = frontier[:0], np.empty(0)
        while len(frontier):
            is_visited[frontier] = True
            batches = np.array_split(
                frontier, len(frontier) * queries.shape[1] // MAX_CELLS_PER_BATCH + 1
            )
            new_distances = [
                np.square(queries[batch // n_lists] - self.points[batch % n_lists]).sum(
                    axis=1
                )
                for batch in batches
            ]
            n_previous = len(beam)
            beam = np.append(beam, frontier)
            distances = np.concatenate([distances, *new_distances])
            order = np.lexsort((distances, beam // n_lists))
            ranks = rank_within_groups(beam[order] // n_lists)
            min_distances = distances[order[np.arange(len(order)) - ranks]]
            order = order[
                (ranks < beam_width) | (distances[order] <= ratio**2 * min_distances)
            ]
            rows, list_ids = np.divmod(beam[order[order >= n_previous]], n_lists)
            beam, distances = beam[order], distances[order]
            frontier = (rows[:, None] * n_lists + self.links[list_ids]).ravel()
            frontier = np.sort(frontier[~is_visited[frontier]])
            frontier = frontier[np.diff(frontier, prepend=-1) > 0]
        return *np.divmod(beam, n_lists), distances
