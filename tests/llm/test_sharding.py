import random
from collections import Counter
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from exitcast.llm import joins, sharding
from exitcast.llm.flow import plan_transfers
from tests.llm.support import collect_sorted_rows, table, with_clashing_columns
from tests.test_plans import find_shuffles


def assert_feasible(transfers, sizes, capacities):
    sent, received = Counter(), Counter()
    for src, dst, n_bytes in transfers:
        sent[src] += n_bytes
        received[dst] += n_bytes
    assert sent == Counter(sizes) and all(
        n_bytes <= capacities[dst] for dst, n_bytes in received.items()
    )


@pytest.mark.parametrize("seed", range(40))
def test_transfer_plan_has_minimum_cost(seed):
    rng = random.Random(seed)
    zones = [rng.randrange(2) for _ in range(5)]
    remote_cost = rng.choice([2, 5])
    src_shards = rng.choices(range(5), k=5)
    dst_shards = rng.choices(range(4), k=6)
    sizes = Counter(src_shards)
    capacities = [dst_shards.count(shard) for shard in range(4)]

    def cost(src: int, dst: int) -> int:
        return 0 if src == dst else 1 if zones[src] == zones[dst] else remote_cost

    transfers = plan_transfers(sizes, capacities, zones.__getitem__, remote_cost)
    assert_feasible(transfers, sizes, capacities)
    min_cost = min(
        sum(map(cost, src_shards, assignment))
        for assignment in permutations(dst_shards, 5)
    )
    assert sum(cost(src, dst) * n_bytes for src, dst, n_bytes in transfers) == min_cost


def test_moves_only_surplus_bytes_across_thousands_of_shards():
    rng = random.Random(0)
    sizes = {shard: rng.randrange(10**11) for shard in range(5_000)}
    capacities = [sum(sizes.values()) // 6_000 + 1] * 6_000
    transfers = plan_transfers(sizes, capacities)
    assert_feasible(transfers, sizes, capacities)
    moved_bytes = sum(n_bytes for src, dst, n_bytes in transfers if src != dst)
    assert moved_bytes == sum(max(size - capacities[0], 0) for size in sizes.values())
    with pytest.raises(ValueError, match="cannot hold"):
        plan_transfers(sizes, capacities[:100])


@pytest.mark.parametrize(
    ("shares", "max_listed_files"), [([1] * 7, 1_000), ([3, 0, 1], 5)]
)
def test_reshard_rewrites_only_files_with_moved_rows(
    spark, tmp_path, monkeypatch, shares, max_listed_files
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_listed_files)
    monkeypatch.setattr(sharding, "FILES_PER_GROUP", max_listed_files)
    monkeypatch.setattr(sharding, "ROWS_PER_FILE", 60)
    rng = random.Random(0)
    docs = table(spark, [(i, "é" * rng.randrange(40)) for i in range(2_000)])
    old_dir = str(tmp_path / "old [1] 5%")
    new_dir = str(tmp_path / "new")
    old_manifest = sharding.write_shards(
        docs, old_dir, F.expr("if(doc_id % 3 = 0, 0, doc_id % 5)")
    ).toPandas()
    original_paths = sorted(Path(old_dir).rglob("*"))
    new_manifest = sharding.reshard(spark, old_dir, new_dir, shares).toPandas()

    old_rows, new_rows = (
        sharding.read_shards(spark, path).selectExpr("*", "row.doc_id").toPandas()
        for path in (old_dir, new_dir)
    )
    assert collect_sorted_rows(
        sharding.read_shards(spark, new_dir).select("row.*")
    ) == collect_sorted_rows(docs)
    assert all(
        sorted(shard_rows.slot) == list(range(len(shard_rows)))
        for _, shard_rows in new_rows.groupby("shard")
    )
    sizes = (
        new_rows.groupby("shard")["size"]
        .sum()
        .reindex(range(len(shares)), fill_value=0)
    )
    target_sizes = [sizes.sum() * share / sum(shares) for share in shares]
    assert sizes.tolist() == pytest.approx(target_sizes, abs=100)

    surplus_bytes = sum(
        max(size - [*target_sizes, 0, 0][shard], 0)
        for shard, size in old_rows.groupby("shard")["size"].sum().items()
    )
    joined = old_rows.merge(new_rows, on=["doc_id", "size"])
    assert joined["size"][joined.shard_x != joined.shard_y].sum() == pytest.approx(
        surplus_bytes, abs=200
    )
    rewritten_bytes = new_manifest.n_bytes[
        ~new_manifest.file.isin(old_manifest.file)
    ].sum()
    assert (
        rewritten_bytes <= surplus_bytes + 5 * old_manifest.n_bytes.max()
        and sorted(Path(old_dir).rglob("*")) == original_paths
    )


def test_file_sizes_are_bounded_and_row_reassignment_has_no_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "FILE_BYTES", 20_000)
    docs = spark.range(0, 9_000, numPartitions=20).selectExpr(
        "id", "string(id) AS text"
    )
    manifest = sharding.write_shards(docs, str(tmp_path), F.expr("int(id % 10 = 0)"))
    sizes = manifest.toPandas().groupby("shard").n_bytes
    assert (
        sizes.count().tolist() == [9, 1]
        and sizes.max().max() < 1.1 * sharding.FILE_BYTES
    )
    files = sharding._with_blocks(
        manifest, plan_transfers(sizes.sum().to_dict(), [60_000] * 3)
    )
    assert find_shuffles(sharding._reassign_rows(files, docs.schema)) == []


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "字"), (3, "x" * 3_000_000), *[(4, "twice")] * 2]
    docs = with_clashing_columns(table(spark, rows))
    sharding.write_shards(docs, str(tmp_path / "old"), F.col("doc_id") - 2)
    sharding.reshard(spark, str(tmp_path / "old"), str(tmp_path / "new"), [1, 1, 1])
    resharded = sharding.read_shards(spark, str(tmp_path / "new"))
    assert (
        collect_sorted_rows(resharded.select("row.*")) == collect_sorted_rows(docs)
        and resharded.where("shard NOT IN (0, 1, 2)").isEmpty()
    )
    assert sorted(row.size for row in resharded.select("size").collect()) == [
        16,
        16,
        19,
        21,
        21,
        3_000_016,
    ]


@pytest.mark.parametrize("rows", [[], [(0, "a"), (1, "b")]])
def test_reshard_reuses_files_when_already_balanced(spark, tmp_path, rows):
    old_manifest = sharding.write_shards(
        table(spark, rows), str(tmp_path / "old"), F.col("doc_id")
    )
    assert collect_sorted_rows(
        sharding.reshard(spark, str(tmp_path / "old"), str(tmp_path / "new"), [1, 1])
    ) == collect_sorted_rows(old_manifest)
    assert (
        collect_sorted_rows(
            sharding.read_shards(spark, str(tmp_path / "new")).select("row.*")
        )
        == rows
    )
