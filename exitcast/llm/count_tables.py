"""Store counts of 64-bit keys in a hash-partitioned table of packed blocks, and join other keys to it.

Keys are partitioned by their leading bits. A *block* is a row holding sorted keys from one partition
and their counts. Keys are delta-encoded, and each byte plane is compressed separately. This is
lossless and takes under six bytes per key, compared with twenty for one row per key.

A *sender* is a bounded set of distinct keys, split into at most ``2 ** FAN_OUT_BITS`` blocks. If there
are more partitions than that, intermediate shuffle groups (*relays*) merge the blocks of many senders
and split them again, and responses follow the same route in reverse. The number of shuffled rows
therefore scales with the number of senders rather than with senders times partitions.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from exitcast.llm.batches import release_memory

FAN_OUT_BITS = 12
KEYS_PER_PARTITION = 4_000_000
KEYS_PER_BLOCK = 1 << 16
# `at` is the offset of a block's first key within its sender's keys.
BLOCK_SCHEMA = "sender bigint, at bigint, part int, keys binary, counts binary"
RESPONSE_SCHEMA = "sender bigint, at bigint, checksum bigint, totals binary"

_HEADER_FORMAT = "<IB"


def pack_integers(values: np.ndarray) -> bytes:
    """Pack unsigned 64-bit integers by dropping unused high bytes and compressing each byte plane."""
    width = max(-(-int(values.max(initial=0)).bit_length() // 8), 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    frames = (pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes)
    return b"".join([struct.pack(_HEADER_FORMAT, len(values), width), *frames])


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_integers`."""
    length, width = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], length * width, "zstd", asbytes=True
    )
    values = np.zeros((length, 8), np.uint8)
    values[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, length).T
    return values.view("<u8").ravel()


def partition_bits(n_keys: int, n_cores: int) -> int:
    """Return enough leading bits to give every core a partition, each with at most about ``KEYS_PER_PARTITION`` keys."""
    return max(n_keys // KEYS_PER_PARTITION, n_cores).bit_length()


def _split_into_blocks(
    sender: int | None, keys: np.ndarray, counts: np.ndarray, bits: int
) -> pa.Table:
    partition_ids = (keys >> np.uint64(64 - bits)).astype(np.int32)
    starts = np.union1d(
        np.flatnonzero(np.diff(partition_ids)) + 1,
        np.arange(0, len(keys), KEYS_PER_BLOCK),
    )
    blocks = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    return pa.table(
        {
            "sender": pa.array([sender] * len(starts), pa.int64()),
            "at": starts,
            "part": partition_ids[starts],
            "keys": [
                pack_integers(np.diff(keys[block], prepend=np.uint64(0)))
                for block in blocks
            ],
            "counts": [pack_integers(counts[block]) for block in blocks],
        }
    )


def partition_counts(
    sender: int, keys: np.ndarray, counts: np.ndarray, bits: int
) -> pa.Table:
    """Split a sender's sorted, distinct keys and their counts into blocks to shuffle to ``2 ** bits`` partitions."""
    return _split_into_blocks(sender, keys, counts, min(bits, FAN_OUT_BITS))


def _unpack_keys(blocks: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(unpack_integers(block.as_py())) for block in blocks["keys"]]


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.uint64), *(unpack_integers(block.as_py()) for block in packed)]
    ).view(np.int64)


def _sum_by_key(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct keys in ``blocks`` and the total count for each."""
    keys = np.concatenate([np.empty(0, np.uint64), *_unpack_keys(blocks)])
    order = keys.argsort()
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    release_memory()
    return keys[group_starts], np.add.reduceat(
        _unpack_counts(blocks["counts"])[order], group_starts
    )


def _checksum(keys: np.ndarray) -> int:
    return int(keys.view(np.int64).sum())


def _lookup_totals(
    requests: pa.Table, keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Look up the totals for each request block in the sorted ``keys``. Missing keys get a total of 0."""
    padded_keys = np.append(keys, np.uint64(0))
    totals = np.append(totals, 0)
    checksums = []
    packed_totals = []
    for requested_keys in _unpack_keys(requests):
        positions = np.searchsorted(keys, requested_keys)
        checksums.append(_checksum(requested_keys))
        packed_totals.append(
            pack_integers(
                totals[positions] * (padded_keys[positions] == requested_keys)
            )
        )
    responses = requests.select(["sender", "at"]).append_column(
        "checksum", pa.array(checksums, pa.int64())
    )
    return responses.append_column("totals", pa.array(packed_totals, pa.binary()))


def unpack_responses(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the totals for a sender's keys. Raise ``RuntimeError`` if the responses are for different keys."""
    totals = _unpack_counts(responses.sort_by("at")["totals"])
    if len(totals) != len(keys) or _checksum(
        responses["checksum"].to_numpy()
    ) != _checksum(keys):
        raise RuntimeError(
            "The counts that came back belong to other keys than were sent"
        )
    return totals


def _repartition_blocks(
    blocks: DataFrame, reached: int, bits: int
) -> tuple[GroupedData, DataFrame]:
    """Shuffle blocks partitioned on ``reached`` bits to ``2 ** bits`` relays, and split them on more bits."""
    n_relays = 1 << bits - reached
    next_bits = min(reached + FAN_OUT_BITS, bits)
    relay_id = F.col("part").cast("bigint") * n_relays + F.pmod(
        F.xxhash64("sender"), F.lit(n_relays)
    )
    # The request and response paths reuse this shuffle.
    relays = blocks.withColumn("relay", relay_id).repartition("relay").groupBy("relay")
    return relays, relays.applyInArrow(
        lambda group: _split_into_blocks(
            group["relay"][0].as_py(), *_sum_by_key(group), next_bits
        ),
        BLOCK_SCHEMA,
    )


@dataclass(frozen=True)
class CountTable:
    """Counts of unique keys, stored as ``blocks`` (``part``, ``keys``, ``counts``) in ``2 ** bits`` partitions."""

    blocks: DataFrame
    bits: int

    def rows(self) -> DataFrame:
        """Explode the blocks into one row of ``key`` and ``count`` per key."""

        def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                yield pa.record_batch(
                    {
                        "key": _unpack_keys(block)[0].view(np.int64),
                        "count": _unpack_counts(block["counts"]),
                    }
                )

        return self.blocks.mapInArrow(explode, "key bigint, count bigint")

    def partitioned(self, bits: int) -> DataFrame:
        """Return the blocks split for ``2 ** bits`` partitions. ``bits`` must be at least ``self.bits``."""

        def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                yield from _split_into_blocks(
                    None, _unpack_keys(block)[0], _unpack_counts(block["counts"]), bits
                ).to_batches()

        return (
            self.blocks
            if bits == self.bits
            else self.blocks.mapInArrow(split_blocks, BLOCK_SCHEMA)
        )


def _group_by_partition(blocks: DataFrame) -> GroupedData:
    """Group blocks by partition. Partitions are equal in size, so assign them to tasks round-robin, not by hash."""
    n_tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartitionById(n_tasks, "part").groupBy("part")


def sum_counts(blocks: DataFrame, bits: int) -> CountTable:
    """Sum the counts from all senders by key into a :class:`CountTable`."""
    for current_bits in range(FAN_OUT_BITS, bits, FAN_OUT_BITS):
        _, blocks = _repartition_blocks(blocks, current_bits, bits)
    summed = _group_by_partition(blocks).applyInArrow(
        lambda group: _split_into_blocks(None, *_sum_by_key(group), bits), BLOCK_SCHEMA
    )
    return CountTable(summed.select("part", "keys", "counts"), bits)


def join_counts(
    blocks: DataFrame, bits: int, table: CountTable | None = None
) -> DataFrame:
    """Look up every requested key's count in ``table``, returning responses for :func:`unpack_responses`.

    Without a table, the counts are those of :func:`sum_counts` over the same blocks. Each partition is
    then aggregated and joined in the same task, which avoids two more shuffles of the keys.
    """
    relay_stages = []
    for current_bits in range(FAN_OUT_BITS, bits, FAN_OUT_BITS):
        relays, blocks = _repartition_blocks(blocks, current_bits, bits)
        relay_stages.append(relays)

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        keys, _ = _sum_by_key(requests)
        return _lookup_totals(requests, keys, unpack_responses(keys, responses))

    if table is None:
        responses = _group_by_partition(blocks).applyInArrow(
            lambda group: _lookup_totals(group, *_sum_by_key(group)), RESPONSE_SCHEMA
        )
    else:
        cogrouped = blocks.groupBy("part").cogroup(
            table.partitioned(bits).groupBy("part")
        )
        responses = cogrouped.applyInArrow(
            lambda requests, stored: _lookup_totals(requests, *_sum_by_key(stored)),
            RESPONSE_SCHEMA,
        )
    for relays in reversed(relay_stages):
        responses = relays.cogroup(responses.groupBy("sender")).applyInArrow(
            route_responses, RESPONSE_SCHEMA
        )
    return responses
