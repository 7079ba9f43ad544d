"""Approximate nearest neighbour search over balanced posting lists (based on Chen et al., 2021).

Centroids are fitted on a bounded sample to produce evenly sized posting lists. Each vector is assigned
to a primary list, and boundary vectors are replicated to adjacent lists. A query finds its centroids
by traversing an in-memory graph, and probes only the lists whose centroid distance is within a given
ratio of the nearest. That ratio is tuned against brute-force search.

Neighbouring lists are grouped into shards, and each vector or query is shuffled once per shard. Shards
with too many of either are split into tiles. Indexed vectors and queries are deduplicated to avoid hot keys.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.functions.columns import column, nested_literal, is_finite, integer_divide
from exitcast.llm.batches import make_batched_udf, sizes_to_offsets
from exitcast.llm.centroids import (
    BEAM_WIDTH,
    MAX_CELLS_PER_BATCH,
    Centroids,
    rank_within_groups,
    squared_distances,
)
from exitcast.llm.joins import join_lookup
from exitcast.operators.keyed import top_per_key
from exitcast.runtime import checkpointed
from exitcast.sources.storage import literal, write_table

K = 10
TARGET_RECALL = 0.98
TUNING_QUERIES = 256
# Target number of vector components per tile on each side (queries and postings).
TILE_VALUES = 1 << 22
REPLICA_DISTANCE_RATIO = 1.1

_TABLES = ("vectors", "copies", "lists")
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


class SearchParams(NamedTuple):
    """A query probes the lists within ``ratio`` times its nearest centroid distance, and at least ``min_lists``."""

    ratio: float = 1.0
    min_lists: int = 1


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_dim: int = 1
) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded to the longest vector or ``min_dim``, whichever is larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _to_list_array(rows: np.ndarray, list_ids: np.ndarray, n_rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(rows, minlength=n_rows)), list_ids.astype(np.int32)
    )


def _select_lists(
    centroids: Centroids,
    sizes: np.ndarray,
    vectors: pa.Array,
    effort: SearchParams,
    k: int,
) -> pa.Array:
    """Select the lists to probe per query, pruning by distance ratio but keeping enough to cover ``k`` vectors."""
    n_lists, dim = centroids.points.shape
    batch_size = max(MAX_CELLS_PER_BATCH // 16 // n_lists, 1)
    selected = []
    for start in range(0, len(vectors), batch_size):
        queries = _to_padded_matrix(vectors.slice(start, batch_size), dim)[:, :dim]
        rows, list_ids, distances = centroids.search(
            queries, effort.ratio, max(BEAM_WIDTH, effort.min_lists, k)
        )
        ranks = rank_within_groups(rows)
        offsets = sizes_to_offsets(sizes[list_ids])[:-1]
        nearest = np.arange(len(rows)) - ranks
        is_probed = distances <= effort.ratio**2 * distances[nearest]
        is_probed |= (ranks < effort.min_lists) | (offsets - offsets[nearest] < k)
        selected.append(
            _to_list_array(rows[is_probed], list_ids[is_probed], len(queries))
        )
    return pa.concat_arrays(selected)


class _TopKAccumulator:
    """Tracks the ``k`` nearest vectors seen so far for each query."""

    def __init__(self, queries: pa.Table, vectors: pa.Table, k: int) -> None:
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 1
            for table in (queries, vectors)
        )
        self.queries = _to_padded_matrix(queries["vector"], dim)
        self.vectors = _to_padded_matrix(vectors["vector"], dim)
        self.query_ids = queries["vec_id"].to_numpy()
        self.vec_ids = vectors["vec_id"].to_numpy()
        self.k = k
        self.best = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.waiting, self.n_waiting = [], 0

    def compare(self, query_rows: np.ndarray, vector_rows: np.ndarray) -> None:
        """Buffer candidate top-k pairs, with a tolerance for rounding error in the matrix product."""
        origin = self.vectors[vector_rows[0]]
        vectors = self.vectors[vector_rows] - origin
        kth = min(self.k, len(vector_rows)) - 1
        for batch_rows in np.array_split(
            query_rows, len(query_rows) * len(vector_rows) // MAX_CELLS_PER_BATCH + 1
        ):
            distances = squared_distances(self.queries[batch_rows] - origin, vectors)
            thresholds = np.partition(distances, kth, axis=1)[
                :, kth
            ] + 1e-11 * distances.max(axis=1)
            candidate_rows, candidate_columns = np.nonzero(
                ~(distances > thresholds[:, None])
            )
            self.waiting.append(
                batch_rows[candidate_rows] * len(self.vectors)
                + vector_rows[candidate_columns]
            )
            self.n_waiting += len(candidate_rows)
            if self.n_waiting > MAX_CELLS_PER_BATCH:
                self._settle()

    def _settle(self) -> None:
        """Compute exact distances for the buffered pairs and keep the top ``k`` per query."""
        new_pairs = np.setdiff1d(np.concatenate([self.best, *self.waiting]), self.best)
        batches = np.array_split(
            new_pairs, len(new_pairs) * self.vectors.shape[1] // MAX_CELLS_PER_BATCH + 1
        )
        diffs = (
            self.queries[batch // len(self.vectors)]
            - self.vectors[batch % len(self.vectors)]
            for batch in batches
        )
        scores = np.concatenate(
            [self.scores, *(np.sqrt(np.square(diff).sum(axis=1)) for diff in diffs)]
        )
        pairs = np.append(self.best, new_pairs)
        query_rows, vector_rows = np.divmod(pairs, len(self.vectors))
        order = np.lexsort((self.vec_ids[vector_rows], scores, query_rows))
        order = order[rank_within_groups(query_rows[order]) < self.k]
        self.best, self.scores, self.waiting, self.n_waiting = (
            pairs[order],
            scores[order],
            [],
            0,
        )

    def found(self) -> pa.Table:
        """Return the top-k query/vector pairs and their distances."""
        self._settle()
        query_rows, vector_rows = np.divmod(self.best, len(self.vectors))
        return pa.table(
            {
                "query_id": self.query_ids[query_rows],
                "vec_id": self.vec_ids[vector_rows],
                "score": self.scores,
            }
        )


def _rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    assignments = table["lists"].combine_chunks()
    list_ids = assignments.flatten().to_numpy()
    rows = pc.list_parent_indices(assignments).to_numpy()
    unique_ids, counts = np.unique(list_ids, return_counts=True)
    return dict(
        zip(
            unique_ids.tolist(),
            np.split(rows[list_ids.argsort()], np.cumsum(counts)),
            strict=False,
        )
    )


def _search_tile(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    top_k = _TopKAccumulator(queries, postings, k)
    vector_rows_by_list = _rows_by_list(postings)
    for list_id, query_rows in _rows_by_list(queries).items():
        if list_id in vector_rows_by_list:
            top_k.compare(query_rows, vector_rows_by_list[list_id])
    return top_k.found()


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from valid rows. Single precision is preserved since it takes half the space."""
    is_float32 = df.select(column(vector)).dtypes[0][1] == "array<float>"
    values = column(vector).cast("array<float>" if is_float32 else "array<double>")
    min_value = F.array_min(values)
    max_value = F.array_max(values)
    has_no_nulls = F.size(F.array_compact(values)) == F.size(values)
    is_valid = (
        has_no_nulls
        & is_finite(min_value)
        & is_finite(max_value)
        & ((min_value != 0) | (max_value != 0))
    )
    valid_df = df.where(column(key).isNotNull() & is_valid)
    return valid_df.select(
        column(key).cast("bigint").alias("vec_id"), values.alias("vector")
    )


def _digest() -> Column:
    return F.struct(
        F.xxhash64("vector").alias("low"), F.xxhash64(F.lit(1), "vector").alias("high")
    )


def _assign_posting_lists(
    df: DataFrame, assign_lists: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    return checkpointed(
        df.withColumn("lists", make_batched_udf(assign_lists, "array<int>")("vector")),
        eager=True,
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    return df.groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies")
    )


def _map_to_canonical_ids(df: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Map each row's ``vec_id`` to ``first_id``, the canonical id of its vector."""
    duplicates = (
        distinct_df.where(F.col("n_copies") > 1)
        .select(_digest(), "vec_id")
        .toDF("digest", "first_id")
    )
    joined_df = join_lookup(
        df.select("vec_id", _digest().alias("digest")),
        duplicates,
        ["digest"],
        F.col("vec_id"),
    )
    return joined_df.select(
        "vec_id", F.coalesce("first_id", "vec_id").alias("first_id")
    )


def _sample(distinct_df: DataFrame, share: float, seed: int) -> pa.Table:
    """Collect a hash-based sample of the distinct vectors, sorted by hash. ``share`` is the sampling fraction."""
    hashed_df = distinct_df.select(
        "vector", (F.xxhash64(F.lit(seed), "vector") / 2.0**64 + 0.5).alias("draw")
    )
    return hashed_df.where(F.col("draw") <= share).toArrow().sort_by("draw")


def _explode_by_shard(
    df: DataFrame, lists_per_shard: int, rows_per_tile: int
) -> tuple[DataFrame, Column]:
    """Return one row per vector and ``shard`` with its lists in that shard, plus a column of per-shard slice counts."""

    def get_shard(list_id: Column) -> Column:
        return integer_divide(list_id, lists_per_shard).cast("int")

    shard = F.explode(F.array_distinct(F.transform("lists", get_shard))).alias("shard")
    shard_lists = F.filter(
        "lists", lambda list_id: get_shard(list_id) == F.col("shard")
    )
    sharded_df = df.select("vec_id", "vector", "lists", shard).withColumn(
        "lists", shard_lists
    )
    shard_sizes = dict(sharded_df.groupBy("shard").count().collect())
    slice_counts = [
        -(-shard_sizes.get(shard, 0) // rows_per_tile)
        for shard in range(max(shard_sizes, default=0) + 1)
    ]
    return sharded_df, F.get(nested_literal(slice_counts, "array<int>"), "shard")


def _replicate_to_tiles(
    df: DataFrame, slice_col: str, n_slices: Column, other: str, n_other: Column
) -> DataFrame:
    """Hash each row to one slice on its own side, and replicate it across all slices of the other side."""
    sliced_df = df.where(n_other > 0).withColumn(
        slice_col, F.pmod(F.hash("vector"), n_slices)
    )
    return sliced_df.withColumn(other, F.explode(F.sequence(F.lit(0), n_other - 1)))


@dataclass(frozen=True)
class VectorIndex:
    """In-memory centroids, plus tables of distinct ``vectors`` with their posting lists and duplicate ids (``copies``).

    ``sizes`` counts the primary assignments per list. ``recall`` is the recall measured for ``effort`` during tuning.
    """

    centroids: Centroids
    sizes: np.ndarray
    vectors: DataFrame
    copies: DataFrame
    effort: SearchParams = SearchParams()
    recall: float = 1.0

    def _true_lists(self, queries: pa.Array, k: int) -> pa.Table:
        """Return the posting lists of each query's exact ``k`` nearest neighbours, excluding itself.

        ``queries`` is a bounded sample of the indexed vectors. The index is scanned once.
        """
        query_table = pa.table({"vec_id": np.arange(len(queries)), "vector": queries})

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                top_k = _TopKAccumulator(
                    query_table,
                    pa.table(
                        {"vec_id": np.arange(len(batch)), "vector": batch["vector"]}
                    ),
                    k + 1,
                )
                top_k.compare(np.arange(len(query_table)), np.arange(len(batch)))
                candidates = top_k.found()
                yield from candidates.append_column(
                    "lists", batch["lists"].take(candidates["vec_id"])
                ).to_batches()

        candidates = self.vectors.select("vector", "lists").mapInArrow(
            search_partition, f"{_RESULT_SCHEMA}, lists array<int>"
        )
        return top_per_key(
            candidates.where(F.col("score") > 0), ["query_id"], ["score"], k
        ).toArrow()

    def tuned(self, target_recall: float = TARGET_RECALL, k: int = K) -> VectorIndex:
        """Return the index with the cheapest search parameters that reach ``target_recall``.

        Recall is measured on a sample of about ``TUNING_QUERIES`` indexed vectors.
        """
        if self.sizes.sum() < 2:
            return self
        queries = _sample(self.vectors, TUNING_QUERIES / self.sizes.sum(), seed=1)[
            "vector"
        ].combine_chunks()
        ground_truth = self._true_lists(queries, k)
        n_lists = len(self.sizes)
        neighbour_lists = ground_truth["lists"].combine_chunks()
        query_ids = ground_truth["query_id"].to_numpy()
        neighbour_rows = pc.list_parent_indices(neighbour_lists).to_numpy()
        relevant_pairs = (
            query_ids[neighbour_rows] * n_lists + neighbour_lists.flatten().to_numpy()
        )

        def compute_recall(effort: SearchParams) -> float:
            probed_lists = _select_lists(
                self.centroids, self.sizes, queries, effort, k + 1
            )
            probed_pairs = (
                pc.list_parent_indices(probed_lists).to_numpy() * n_lists
                + probed_lists.flatten().to_numpy()
            )
            return len(
                np.unique(neighbour_rows[np.isin(relevant_pairs, probed_pairs)])
            ) / max(len(ground_truth), 1)

        param_grid = [SearchParams(1 + 0.005 * 1.15**step) for step in range(40)]
        param_grid += [
            SearchParams(param_grid[-1].ratio, 2 << step)
            for step in range(n_lists.bit_length())
        ]
        effort = param_grid[
            bisect_left(
                param_grid, target_recall, hi=len(param_grid) - 1, key=compute_recall
            )
        ]
        return replace(self, effort=effort, recall=compute_recall(effort))

    def _nearest_distinct(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` nearest distinct vectors in each query's probed lists."""
        n_lists, dim = self.centroids.points.shape
        rows_per_tile = max(TILE_VALUES // dim, 1)
        n_shards = max(
            int(self.sizes.sum()) // rows_per_tile,
            routed_queries.sparkSession.sparkContext.defaultParallelism,
        )
        queries, n_rows = _explode_by_shard(
            routed_queries, -(-n_lists // n_shards), rows_per_tile
        )
        postings, n_columns = _explode_by_shard(
            self.vectors, -(-n_lists // n_shards), rows_per_tile
        )
        queries = _replicate_to_tiles(
            queries, "row", n_rows, "column", n_columns
        ).groupBy("shard", "row", "column")
        postings = _replicate_to_tiles(
            postings, "column", n_columns, "row", n_rows
        ).groupBy("shard", "row", "column")
        candidates = queries.cogroup(postings).applyInArrow(
            lambda left, right: _search_tile(left, right, k), _RESULT_SCHEMA
        )
        return top_per_key(
            candidates.repartition("query_id").distinct(),
            ["query_id"],
            ["score", "vec_id"],
            k,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = K,
        key: str = "vec_id",
        vector: str = "embedding",
        exclude_self: bool = True,
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ranks start at 1. The score is the exact Euclidean distance in double precision, and ties go to the
        smaller id. ``exclude_self`` drops the match with the query's own id. Queries that are invalid for
        indexing return no rows, and queries with the same id share one result set.
        """
        centroids = self.centroids
        sizes = self.sizes
        effort = self.effort
        fetch_k = k + exclude_self
        valid_queries = _select_valid_vectors(queries, key, vector)
        routed_queries = _assign_posting_lists(
            _deduplicate_vectors(valid_queries),
            lambda batch: _select_lists(centroids, sizes, batch, effort, fetch_k),
        )
        nearest = self._nearest_distinct(routed_queries, fetch_k)

        # Ties go to smaller ids, so only a vector's lowest duplicate ids can appear in the results.
        top_duplicates = top_per_key(self.copies, ["first_id"], ["vec_id"], fetch_k)
        duplicate_ids = top_duplicates.groupBy(F.col("first_id").alias("vec_id")).agg(
            F.collect_list("vec_id").alias("copies")
        )
        exploded_ids = F.explode(
            F.array_append(
                F.coalesce("copies", F.array().cast("array<bigint>")), F.col("vec_id")
            )
        )
        results = (
            join_lookup(nearest, duplicate_ids, ["vec_id"], F.col("query_id"))
            .withColumn("vec_id", exploded_ids)
            .groupBy(F.col("query_id").alias("first_id"))
            .agg(
                F.slice(
                    F.sort_array(F.collect_set(F.struct("score", "vec_id"))), 1, fetch_k
                ).alias("answer")
            )
        )
        query_id_map = (
            _map_to_canonical_ids(valid_queries, routed_queries)
            .withColumnRenamed("vec_id", "query_id")
            .distinct()
        )
        matches = join_lookup(
            query_id_map, results, ["first_id"], F.col("query_id"), "inner"
        ).select("query_id", F.inline("answer"))
        candidates = (
            matches.where(F.col("vec_id") != F.col("query_id"))
            if exclude_self
            else matches
        )
        ranked_df = top_per_key(candidates, ["query_id"], ["score", "vec_id"], k)
        return ranked_df.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )

    def save(self, folder: str) -> None:
        """Write the index as three Parquet tables, overwriting any existing index in ``folder``."""
        centroids = self.centroids
        columns = {
            "point": list(centroids.points),
            "price": centroids.prices,
            "links": list(centroids.links),
            "size": self.sizes,
        }
        lists = self.vectors.sparkSession.createDataFrame(
            pa.table({"list": np.arange(len(self.sizes)), **columns})
        )
        settings = {
            name: F.lit(value)
            for name, value in (self.effort._asdict() | {"recall": self.recall}).items()
        }
        for name, table in zip(
            _TABLES,
            (self.vectors, self.copies, lists.withColumns(settings)),
            strict=True,
        ):
            write_table(table, f"{folder}/{name}")


def load_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load an index written by :meth:`VectorIndex.save`."""
    vectors, copies, lists = (
        spark.read.parquet(literal(f"{folder}/{name}")) for name in _TABLES
    )
    lists = {
        name: np.array(values)
        for name, values in lists.toArrow().sort_by("list").to_pydict().items()
    }
    effort = SearchParams(float(lists["ratio"][0]), int(lists["min_lists"][0]))
    centroids = Centroids(lists["point"], lists["price"], lists["links"])
    return VectorIndex(
        centroids, lists["size"], vectors, copies, effort, float(lists["recall"][0])
    )


def build_index(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    list_size: int = 64,
    max_replicas: int = 4,
    max_sample: int = 131_072,
    target_recall: float = TARGET_RECALL,
) -> VectorIndex:
    """Index each vector in up to ``max_replicas`` posting lists, and tune the search to ``target_recall``.

    Centroids are fitted on a sample of about ``max_sample`` distinct vectors, so the full table is never
    collected. There is one list per ``list_size`` vectors, capped at one per 16 sampled vectors.

    Rows without an integer key are skipped, as are vectors that are null, empty or all zeros, or that
    have a null or non-finite component. Shorter vectors are zero-padded. Duplicate rows count once,
    and empty input produces an index that returns no results.
    """
    valid_df = _select_valid_vectors(df, key, vector)
    distinct_df = checkpointed(_deduplicate_vectors(valid_df), eager=True)
    n_vectors = distinct_df.count()
    sample = _to_padded_matrix(
        _sample(distinct_df, max_sample / max(n_vectors, 1), seed=0)["vector"]
    )
    n_lists = max(min(n_vectors // list_size, len(sample) // 16), 1)
    centroids = Centroids.fit(sample if len(sample) else np.zeros((1, 1)), n_lists)
    dim = sample.shape[1]

    def assign_lists(batch: pa.Array) -> pa.Array:
        return _to_list_array(
            *centroids.assign(
                _to_padded_matrix(batch, dim)[:, :dim],
                max_replicas,
                REPLICA_DISTANCE_RATIO,
            ),
            len(batch),
        )

    vectors = _assign_posting_lists(distinct_df, assign_lists)
    primary_counts = dict(vectors.groupBy(F.get("lists", 0)).count().collect())
    sizes = np.array([primary_counts.get(list_id, 0) for list_id in range(n_lists)])
    copies = (
        _map_to_canonical_ids(valid_df, vectors)
        .where(F.col("vec_id") != F.col("first_id"))
        .distinct()
    )
    return VectorIndex(centroids, sizes, vectors, copies).tuned(target_recall)
