"""Tests for nearest neighbour search. The vectors built here are synthetic."""

from dataclasses import replace

import numpy as np
import pandas as pd

from exitcast.llm import neighbours, queries
from exitcast.llm.centroids import Centroids, squared_distances
from tests.llm.support import collect_sorted_rows, table, with_clashing_columns
from tests.test_lost_executors import simulate_executor_loss

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list], query_ids, k: int = 10
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(np.square(matrix - vectors[query_id]).sum(axis=1))
        nearest = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(nearest, 1)
        ]
    return sorted(rows, key=repr)


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with their exact distance."""
    assert len(actual) == len(expected)
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(n: int) -> np.ndarray:
    """Generate vectors in 40 clusters, skewed so that one cluster holds about a third of them."""
    rng = np.random.default_rng(0)
    return 4 * rng.normal(size=(40, 12))[
        rng.integers(40, size=n) * (np.arange(n) % 3 > 0)
    ] + rng.normal(size=(n, 12))


def test_posting_lists_are_balanced_and_only_boundary_vectors_are_replicated():
    vectors = make_clustered_vectors(12_000)
    centroids = Centroids.fit(vectors, 150)
    primary_list_ids = centroids.assign(vectors, 1, 1.1)[1]
    assert np.bincount(primary_list_ids).max() < 1.5 * 12_000 / 150

    row_ids, list_ids = centroids.assign(vectors, 4, 1.1)
    distances = np.sqrt(squared_distances(vectors, centroids.points))
    assert set(np.bincount(row_ids)) == {1, 2, 3, 4}
    assert (
        distances[row_ids, list_ids]
        <= 1.1 * distances[row_ids, primary_list_ids[row_ids]] + 1e-9
    ).all()


def test_graph_search_finds_nearest_centroid():
    vectors = make_clustered_vectors(20_000)
    centroids = Centroids.fit(vectors, 1_000)
    row_ids, list_ids, _ = centroids.search(vectors[:300], 1.0, 32)
    nearest = squared_distances(vectors[:300], centroids.points).argmin(axis=1)
    assert (list_ids[np.searchsorted(row_ids, np.arange(300))] == nearest).mean() > 0.98


def test_saved_index_reaches_target_recall_with_few_probes(spark, tmp_path):
    vectors = dict(enumerate(make_clustered_vectors(12_000).tolist()))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    neighbours.build_index(vectors_df, max_sample=5_000).save(str(tmp_path))
    index = neighbours.load_index(spark, str(tmp_path))
    queries_df = vectors_df.where("vec_id % 100 = 0")
    assert index.recall >= neighbours.TARGET_RECALL and index.sizes.sum() == 12_000
    assert (
        recall(
            collect_sorted_rows(index.search(queries_df)),
            brute_force_neighbours(vectors, range(0, 12_000, 100)),
        )
        > 0.95
    )
    probed_lists = neighbours._select_lists(
        index.centroids,
        index.sizes,
        queries_df.toArrow()["embedding"],
        index.effort,
        11,
    )
    assert len(probed_lists.flatten()) < 0.2 * len(probed_lists) * len(index.sizes)


def test_exhaustive_search_is_exact_with_ties_duplicates_and_tiling(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VALUES", 150)
    lattice = np.random.default_rng(1).integers(1, 6, size=(900, 4)) + 1e6
    lattice[::3] = lattice[0]
    vectors = dict(enumerate(lattice.tolist(), start=-300))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    index = replace(
        neighbours.build_index(vectors_df, list_size=16),
        effort=neighbours.SearchParams(min_lists=100),
    )
    result = index.search(vectors_df.where("vec_id % 10 = 0"))
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result) == brute_force_neighbours(
        vectors, range(-300, 600, 10)
    )


def test_handles_edge_case_rows(spark):
    valid = {0: [1.0, 0.0], 1: [-0.0, 2.0], 2: [0.0, 2.0], 3: [3e38, 1.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0]),
        *list(valid.items())[1:],
        (1, valid[1]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, start=4),
    ]
    vectors_df = with_clashing_columns(table(spark, rows, VECTORS_SCHEMA)).selectExpr(
        "*", "1 AS vector", "2 AS lists"
    )
    index = neighbours.build_index(vectors_df)
    assert collect_sorted_rows(index.search(vectors_df)) == brute_force_neighbours(
        valid, valid
    )
    assert index.search(vectors_df.limit(0)).collect() == []
    assert (
        neighbours.build_index(vectors_df.limit(0)).search(vectors_df).collect() == []
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    sample_dir = data_dir.replace("sf0.01", "sf0.1")
    embeddings = pd.read_parquet(f"{sample_dir}/embeddings.parquet")
    vectors = {
        int(row.vec_id): row.embedding.tolist() for row in embeddings.itertuples()
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert (
        recall(
            collect_sorted_rows(queries.nearest_neighbours(spark, sample_dir)), expected
        )
        >= 0.9
    )
