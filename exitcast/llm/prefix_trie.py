"""Build a trie of conversation prefixes and compute the tokens saved by sharing each prefix.

The trie is aggregated bottom-up (truncation peeling). At each depth, the conversations that end there
are merged with the nodes from the level below, truncated by one turn. Grouping them by prefix
produces the nodes at that depth and their subtree totals in a single step.

A conversation is encoded as a *path*: a digest and a size per turn. Paths are range-partitioned, so a
batch contains complete subtrees and one task can aggregate it across all depths. Only nodes on the
batch's first and last path can have members in other batches. These nodes stay *open*: their partial
aggregates are emitted as ``stops`` on the two boundary paths and merged in the next pass. As a result,
the number of shuffles does not grow with depth, and skew from a common first turn or a heavily
duplicated conversation is spread across many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from exitcast.functions.columns import column
from exitcast.llm.batches import (
    from_bytes,
    get_bytes_and_offsets,
    rebatch_by_bytes,
    sanitize_text,
)
from exitcast.llm.joins import join_lookup
from exitcast.runtime import new_scratch_path
from exitcast.sources.storage import write_table

SLAB_BYTES = 8 << 20
# A batch emits at most two paths, so this minimum ensures every pass shrinks the input regardless of path length.
MIN_BATCH_ROWS = 8
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

# Fields shared by partial aggregates and nodes. Those from `n_convs` onward are summed when nodes merge.
_NODE_STAT_FIELDS = (
    "row",
    "depth",
    "conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
_ROW, _DEPTH, _CONV_ID, _N_CONVS, _N_CHILDREN, _N_LEAVES, _SAVED = range(
    len(_NODE_STAT_FIELDS)
)
# Each pass emits three kinds of rows: finalized nodes, boundary paths, and conversations that end at open nodes.
_AGGREGATED_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        **dict.fromkeys(NODE_COLUMNS, pa.int64()),
        **dict.fromkeys(("key", "parent_key", "path", "stops"), pa.binary()),
        "ends": pa.list_(pa.int64()),
    }
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _SortedPaths:
    """Sorted paths with constant-time prefix hash lookup at any depth."""

    def __init__(self, paths: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(paths)
        steps = data.view(">u8").astype(np.uint64).reshape(-1, 3)
        self.starts = offsets[:-1] // 24
        self.depths = np.diff(offsets) // 24
        self.sizes = steps[:, 2].view(np.int64)
        positions = (
            np.arange(len(steps)) - np.repeat(self.starts, self.depths)
        ).astype(np.uint64)
        salted = steps[:, :2] + positions[:, None] * _HASH_MULTIPLIER
        self._running = np.pad(
            np.cumsum((salted ^ salted >> np.uint64(32)) * _HASH_MULTIPLIER, axis=0),
            ((1, 0), (0, 0)),
        )

    def keys(self, rows, depths) -> np.ndarray:
        """Return the 128-bit node key for each path's prefix at the given depth."""
        return (
            self._running[self.starts[rows] + depths] - self._running[self.starts[rows]]
        )


def _aggregate_nodes(
    paths: _SortedPaths, stops: np.ndarray, boundary_rows: list[int]
) -> tuple[np.ndarray, ...]:
    """Aggregate a batch bottom-up, leaving the nodes on the ``boundary_rows`` paths open.

    Returns the nodes, each node's boundary row (-1 if finalized), each node's parent index
    (-1 for the root and open nodes), and the node index for each row of ``stops``.
    """
    depth_order = np.argsort(stops[:, _DEPTH], kind="stable")
    stops_by_depth = np.split(
        depth_order, np.cumsum(np.bincount(stops[:, _DEPTH]))[:-1]
    )
    levels = []
    level_boundaries = []
    level_parents = []
    stop_nodes = np.empty(len(stops), np.int64)
    children, n_nodes = stops[:0], 0
    for depth in reversed(range(len(stops_by_depth))):
        merged = np.concatenate([children, stops[stops_by_depth[depth]]])
        order = np.argsort(merged[:, _ROW], kind="stable")
        merged = merged[order]
        keys = paths.keys(merged[:, _ROW], depth)
        is_group_start = np.ones(len(merged), bool)
        is_group_start[1:] = (keys[1:] != keys[:-1]).any(axis=1)
        group_starts = np.flatnonzero(is_group_start)
        node_indices = np.empty(len(merged), np.int64)
        node_indices[order] = n_nodes + np.cumsum(is_group_start) - 1
        level_parents.append(node_indices[: len(children)])
        stop_nodes[stops_by_depth[depth]] = node_indices[len(children) :]

        nodes = merged[group_starts]
        node_boundary = np.full(len(group_starts), -1)
        nodes[:, _DEPTH] = depth
        nodes[:, _CONV_ID] = np.minimum.reduceat(merged[:, _CONV_ID], group_starts)
        nodes[:, _N_CONVS:] = np.add.reduceat(merged[:, _N_CONVS:], group_starts)
        for boundary_row in boundary_rows:
            if depth <= paths.depths[boundary_row]:
                node_boundary[
                    (keys[group_starts] == paths.keys(boundary_row, depth)).all(axis=1)
                ] = boundary_row
        finalized = np.flatnonzero(node_boundary < 0)
        nodes[finalized, _N_LEAVES] += nodes[finalized, _N_CHILDREN] == 0
        if depth:
            last_turn_sizes = paths.sizes[
                paths.starts[nodes[finalized, _ROW]] + depth - 1
            ]
            nodes[finalized, _SAVED] += (
                nodes[finalized, _N_CONVS] - 1
            ) * last_turn_sizes
        children = nodes[finalized]
        children[:, _N_CHILDREN] = 1
        levels.append(nodes)
        level_boundaries.append(node_boundary)
        n_nodes += len(nodes)

    nodes = np.concatenate(levels)
    node_boundary = np.concatenate(level_boundaries)
    parent = np.full(n_nodes, -1)
    parent[(node_boundary < 0) & (nodes[:, _DEPTH] > 0)] = np.concatenate(level_parents)
    return nodes, node_boundary, parent, stop_nodes


def _get_path_stops(batch: pa.RecordBatch, paths: _SortedPaths) -> np.ndarray:
    """Initialize a partial aggregate at the end of each conversation, or deserialize those from the previous pass."""
    if "stops" not in batch.schema.names:
        stops = np.zeros((len(batch), len(_NODE_STAT_FIELDS)), np.int64)
        stops[:, :_N_CONVS] = np.column_stack(
            [np.arange(len(batch)), paths.depths, batch["conv_id"]]
        )
        stops[:, _N_CONVS] = 1
        return stops
    data, offsets = get_bytes_and_offsets(batch["stops"])
    stops = data.view(np.int64).reshape(-1, len(_NODE_STAT_FIELDS)).copy()
    stops[:, _ROW] = np.repeat(
        np.arange(len(batch)), np.diff(offsets) // stops[0].nbytes
    )
    return stops


def _rows(kind: str, **columns) -> pa.RecordBatch:
    n_rows = len(columns["conv_id"])
    columns["kind"] = pa.repeat(kind, n_rows)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _AGGREGATED_SCHEMA
        ],
        _AGGREGATED_SCHEMA,
    )


def _aggregate_batch(
    batch: pa.RecordBatch, is_everything: bool
) -> Iterator[pa.RecordBatch]:
    paths = _SortedPaths(batch["path"])
    nodes, node_boundary, parent, stop_nodes = _aggregate_nodes(
        paths,
        _get_path_stops(batch, paths),
        [] if is_everything else [0, len(batch) - 1],
    )
    keys = from_bytes(
        paths.keys(nodes[:, _ROW], nodes[:, _DEPTH]), np.arange(len(nodes) + 1) * 16
    )
    is_open = node_boundary >= 0
    has_parent = parent >= 0
    columns = dict(zip(_NODE_STAT_FIELDS, nodes.T, strict=True))
    columns["parent_conv_id"] = pa.array(
        nodes[parent, _CONV_ID], mask=~has_parent | is_open[parent]
    )
    columns["parent_key"] = keys.take(
        pa.array(parent, mask=~has_parent | ~is_open[parent])
    )

    if "stops" in batch.schema.names:
        columns["key"] = keys
    else:
        starts = np.flatnonzero(np.diff(stop_nodes, prepend=-1))
        ends = pa.ListArray.from_arrays(np.append(starts, len(batch)), batch["conv_id"])
        end_nodes = stop_nodes[starts]
        list_indices = np.full(len(nodes), -1)
        list_indices[end_nodes] = np.arange(len(end_nodes))
        columns["ends"] = ends.take(pa.array(list_indices, mask=list_indices < 0))
        partial_ends = _rows(
            "ends",
            key=keys.take(end_nodes),
            conv_id=batch["conv_id"].take(starts),
            ends=ends,
        )
        yield partial_ends.filter(is_open[end_nodes])
    yield _rows("node", **columns).filter(~is_open)
    for boundary_row in np.unique(node_boundary[is_open]):
        row = batch.slice(boundary_row, 1)
        yield _rows(
            "path",
            path=row["path"],
            conv_id=row["conv_id"],
            stops=[nodes[node_boundary == boundary_row].tobytes()],
        )


def _aggregate_ranges(paths: DataFrame, n_partitions: int) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "path", SLAB_BYTES, MIN_BATCH_ROWS):
            yield from _aggregate_batch(batch, is_everything=False)

    sorted_paths = paths.repartitionByRange(
        n_partitions, "path", "conv_id"
    ).sortWithinPartitions("path", "conv_id")
    return sorted_paths.mapInArrow(
        aggregate_partition, from_arrow_schema(_AGGREGATED_SCHEMA)
    )


def _aggregate_remaining(paths: DataFrame) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield from _aggregate_batch(pa.concat_batches(batches), is_everything=True)

    return (
        paths.repartition(1)
        .sortWithinPartitions("path")
        .mapInArrow(aggregate_partition, from_arrow_schema(_AGGREGATED_SCHEMA))
    )


def _run_aggregation_passes(paths: DataFrame) -> Iterator[DataFrame]:
    """Aggregate until the remaining paths fit in one final batch, writing each pass to shared scratch storage."""
    spark = paths.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while n_partitions:
        yield (
            aggregated := write_table(
                _aggregate_ranges(paths, n_partitions), new_scratch_path(spark, "trie")
            )
        )
        paths = aggregated.where(F.col("kind") == "path").select(
            "path", "conv_id", "stops"
        )
        n_rows, n_bytes = paths.agg(
            F.count("*"), F.sum(F.length("path") + F.length("stops"))
        ).first()
        n_partitions = min((n_bytes or 0) // SLAB_BYTES, n_rows // MIN_BATCH_ROWS)
    yield write_table(_aggregate_remaining(paths), new_scratch_path(spark, "trie"))


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally hash each node's sorted chunks of ids without loading the full list into memory."""

    def iter_digests() -> Iterator[dict]:
        for key, chunks in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("key")
        ):
            digest = hashlib.sha256(next(chunks)["ends"])
            for chunk in chunks:
                digest.update(b"," + chunk["ends"])
            yield {"key": key, "ends_sha256": digest.hexdigest()}

    digests = iter_digests()
    while rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(rows)


def _build_paths(steps: DataFrame) -> DataFrame:
    """Concatenate each conversation's ordered steps into a ``path``. Null steps only preserve empty conversations."""
    turn = F.when(F.col("step").isNotNull(), F.struct("place", "step"))
    path = F.unhex(F.array_join(F.sort_array(F.collect_list(turn))["step"], ""))
    return (
        steps.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(path.alias("path"))
    )


def _serialize_ends() -> Column:
    return F.concat_ws(",", F.col("ends").cast("array<string>")).cast("binary")


@dataclass(frozen=True)
class Trie:
    """A conversation prefix trie and the ``turns`` it was built from.

    ``whole`` holds nodes contained in a single batch, each listing the conversations that end there.
    ``shared`` holds nodes that span batches; their per-batch partial lists are in ``pieces``.
    """

    turns: DataFrame
    whole: DataFrame
    shared: DataFrame
    pieces: DataFrame

    def _with_parents(self, nodes: DataFrame) -> DataFrame:
        """Resolve ``parent_conv_id`` for nodes that were finalized while their parent was still open."""
        parents = self.shared.select(
            F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")
        )
        unresolved = nodes.where(F.col("parent_key").isNotNull()).drop("parent_conv_id")
        resolved = join_lookup(unresolved, parents, ["parent_key"], F.col("conv_id"))
        return nodes.where(F.col("parent_key").isNull()).unionByName(resolved)

    def nodes(self) -> DataFrame:
        """Return one row per distinct conversation prefix, including the root at ``depth`` 0.

        A node's members are the conversations with that prefix, and ``conv_id`` is the smallest member id.
        ``conv_id`` and ``depth`` identify the node, and ``parent_conv_id`` references its parent.
        ``n_convs`` and ``n_children`` count its members and children. ``n_leaves`` and ``saved_tokens``
        are subtree totals, where each node saves ``n_convs - 1`` times the size of its last turn.
        """
        return self._with_parents(self.whole.unionByName(self.shared)).select(
            *NODE_COLUMNS
        )

    def nodes_with_turns(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root).

        Together with :meth:`endings`, this represents every conversation with shared turns deduplicated.
        """
        turn_window = Window.partitionBy("conv_id").orderBy(
            F.asc_nulls_first("place"), "step"
        )
        turns = self.turns.select(
            "conv_id", F.row_number().over(turn_window).alias("depth"), "role", "text"
        )
        return self.nodes().join(turns, ["conv_id", "depth"], "left")

    def endings(self) -> DataFrame:
        """Return each conversation's id as ``member``, with the ``conv_id`` and ``depth`` of its terminal node."""
        partial_ends = self.pieces.select("key", "ends")
        node_ids = self.shared.select("key", "conv_id", "depth")
        resolved = join_lookup(partial_ends, node_ids, ["key"], F.get("ends", 0))
        columns = ["ends", "conv_id", "depth"]
        member_lists = self.whole.select(columns).union(resolved.select(columns))
        return member_lists.select(
            F.explode("ends").alias("member"), "conv_id", "depth"
        )

    def digested_nodes(self) -> DataFrame:
        """Return nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids of conversations ending there."""
        chunks = self.pieces.select("key", "conv_id", _serialize_ends().alias("ends"))
        chunks = chunks.repartition("key").sortWithinPartitions("key", "conv_id")
        shared = self.shared.join(
            chunks.mapInArrow(_hash_pieces, "key binary, ends_sha256 string"),
            "key",
            "left",
        )
        ends_sha256 = F.coalesce("ends_sha256", F.sha2(_serialize_ends(), 256)).alias(
            "ends_sha256"
        )
        nodes = self._with_parents(
            self.whole.unionByName(shared, allowMissingColumns=True)
        )
        return nodes.select(*NODE_COLUMNS, ends_sha256)


def build_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    n_tokens: str | None = None,
) -> Trie:
    """Build a prefix trie from conversation turns, comparing turns by role and text.

    Turn size comes from the ``n_tokens`` column if given, otherwise from the text's UTF-8 byte length.

    ``ids`` can supply additional conversations with no turns. Null roles and texts are treated as
    empty and null sizes as 0. Rows without an integer ``key`` are dropped. Turns with a null ``order``
    sort first, ties are broken by digest, and duplicate rows count as separate turns. Empty input
    produces no nodes. Texts are only hashed, so shuffles carry a few bytes per turn regardless of text
    length, and task memory scales with the number of turns in the longest conversation.
    """
    size = (
        F.octet_length(sanitize_text(text))
        if n_tokens is None
        else F.coalesce(column(n_tokens), F.lit(0))
    )
    digest = F.sha2(
        F.concat_ws(
            ":",
            F.octet_length(sanitize_text(role)),
            sanitize_text(role),
            sanitize_text(text),
        ),
        256,
    )
    step = F.concat(
        F.substring(digest, 1, 32), F.lpad(F.hex(size.cast("bigint")), 16, "0")
    )
    conv_id = column(key).cast("bigint").alias("conv_id")
    turns = turns.select(
        conv_id, column(order), step, sanitize_text(role), sanitize_text(text)
    )
    turns = turns.toDF("conv_id", "place", "step", "role", "text").where(
        F.col("conv_id").isNotNull()
    )
    steps = (
        turns
        if ids is None
        else turns.unionByName(ids.select(conv_id), allowMissingColumns=True)
    )
    first_pass, *later_passes = _run_aggregation_passes(_build_paths(steps))

    is_node = F.col("kind") == "node"
    is_ends_chunk = F.col("kind") == "ends"
    return Trie(
        turns,
        first_pass.where(is_node),
        reduce(DataFrame.union, later_passes).where(is_node),
        first_pass.where(is_ends_chunk),
    )
