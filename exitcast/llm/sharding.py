"""Store documents in shards, and reshard them with minimal data movement.

A sharded table is a manifest of Parquet files with their shard, row count and byte size. Resharding
plans block transfers from the shard sizes alone, rewrites only the files whose rows move, and
writes a new manifest that still references all other files. Existing files are never modified or
deleted, so readers of the old manifest are unaffected, and a failed run leaves no new manifest.

The manifest is a DataFrame and can be arbitrarily large. Each shard's files are hashed into groups of
bounded size, and cumulative sums within and across the groups give each file its row and byte offsets.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exitcast.functions.columns import column, integer_divide
from exitcast.llm.flow import Transfer, plan_transfers
from exitcast.llm.joins import LookupTable, join_lookup, materialize
from exitcast.runtime import create_local_df
from exitcast.sources.storage import literal

# Bytes counted per row in addition to its text.
ROW_OVERHEAD = 16
FILE_BYTES = 256 << 20
ROWS_PER_FILE = 200_000
FILES_PER_GROUP = 100_000
MANIFEST_SCHEMA = "file string, shard int, n_rows bigint, n_bytes bigint, first_slot bigint, first_byte bigint"

# The caller's columns are nested in the `row` struct, so they cannot collide with internal or metadata columns.
_FILE_PATH_COLUMN = "_metadata.file_path"


def _write_files(df: DataFrame, folder: str) -> DataFrame:
    """Write ``size`` and ``row`` partitioned by ``shard``, and return the row and byte counts of each new file."""
    writer = df.select("shard", "size", "row").write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    writer.partitionBy("shard").parquet(f"{folder}/data", compression="zstd")
    written_df = df.sparkSession.read.schema("size bigint, shard int").parquet(
        literal(f"{folder}/data")
    )
    by_file = written_df.groupBy(F.col(_FILE_PATH_COLUMN).alias("file"), "shard")
    return by_file.agg(F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))


def _write_manifest(files_df: DataFrame, schema: StructType, folder: str) -> DataFrame:
    spark = files_df.sparkSession
    files_df = materialize(files_df)
    n_groups = files_df.count() // FILES_PER_GROUP + 1
    grouped_df = files_df.withColumn(
        "group", F.pmod(F.xxhash64("file"), F.lit(n_groups))
    ).coalesce(n_groups)
    shard_window = Window.partitionBy("shard").orderBy("group")
    group_window = Window.partitionBy("shard", "group").orderBy(
        F.desc("n_bytes"), "file"
    )
    size_cols = {"first_slot": "n_rows", "first_byte": "n_bytes"}

    def sum_preceding(size_col: str, window: WindowSpec) -> Column:
        return F.sum(size_col).over(window) - F.col(size_col)

    totals_df = grouped_df.groupBy("shard", "group").agg(
        *(F.sum(size).alias(size) for size in size_cols.values())
    )
    group_offsets_df = totals_df.select(
        "shard",
        "group",
        *(
            sum_preceding(size, shard_window).alias(offset)
            for offset, size in size_cols.items()
        ),
    )
    file_offsets = (
        (F.col(offset) + sum_preceding(size, group_window)).alias(offset)
        for offset, size in size_cols.items()
    )
    manifest_df = grouped_df.join(group_offsets_df, ["shard", "group"]).select(
        *files_df.columns, *file_offsets
    )
    create_local_df(spark, [(schema.json(),)], "json string").coalesce(1).write.parquet(
        f"{folder}/schema"
    )
    manifest_df.coalesce(n_groups).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a sharded table's manifest: one row per file with its shard, size and offsets within the shard."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(literal(f"{folder}/manifest"))


def _read_row_schema(spark: SparkSession, folder: str) -> StructType:
    schema_json = (
        spark.read.schema("json string")
        .parquet(literal(f"{folder}/schema"))
        .first()
        .json
    )
    return StructType.fromJson(json.loads(schema_json))


def _read_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Read ``size``, ``row`` and ``line`` for every row in the listed files, joined to ``files_df`` on the file path.

    If the file list is small enough to broadcast, its paths are passed directly to the reader.
    Otherwise the shard directories are scanned, and the join filters out unlisted files.
    """
    spark = files_df.sparkSession
    file_lookup = LookupTable(files_df)
    folders_df = file_lookup.table.select(
        F.regexp_replace("file", "/[^/]*$", "")
    ).distinct()
    paths_df = file_lookup.table.select("file") if file_lookup.is_small else folders_df
    paths = sorted(literal(unquote(path)) for (path,) in paths_df.collect())
    file_schema = StructType().add("size", "long").add("row", schema)
    if paths:
        df = (
            spark.read.schema(file_schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )
        df = df.select(
            "size",
            "row",
            F.col(_FILE_PATH_COLUMN).alias("file"),
            F.col("_metadata.row_index").alias("line"),
        )
    else:
        df = create_local_df(
            spark, [], file_schema.add("file", "string").add("line", "long")
        )
    return file_lookup.join(df, ["file"], F.lit(0), "inner")


def _repartition_for_write(df: DataFrame, text: str) -> DataFrame:
    """Split each shard into one partition per output file. Small tables use smaller files to preserve parallelism."""
    spark = df.sparkSession
    shard_sizes = dict(df.groupBy("shard").sum("size").collect())
    file_bytes = min(
        sum(shard_sizes.values()) // int(spark.conf.get("spark.sql.shuffle.partitions"))
        + 1,
        FILE_BYTES,
    )
    n_files = [-(-size // file_bytes) for size in shard_sizes.values()]
    plan_df = create_local_df(
        spark,
        zip(shard_sizes, accumulate(n_files), n_files, strict=True),
        "shard int, stop int, n_files int",
    )
    # The salt includes the partition ID, so duplicate texts from different input partitions are spread out.
    salted_df = df.withColumn(
        "draw", F.xxhash64(F.col("row")[text], F.spark_partition_id())
    )
    partition_id = F.col("stop") - 1 - F.pmod("draw", "n_files").cast("int")
    return join_lookup(salted_df, plan_df, ["shard"], F.col("size")).repartitionById(
        max(sum(n_files), 1), partition_id
    )


def write_shards(
    docs: DataFrame, folder: str, shard: Column, text: str = "text"
) -> DataFrame:
    """Write ``docs`` to a new ``folder``, sharded by the ``shard`` expression, and return the manifest.

    A row's size is the UTF-8 length of its text (0 if null) plus 16. A null shard defaults to 0.
    Rows are written unchanged, including duplicates, and an empty table produces no files. Each shard
    is split into files of at most about ``FILE_BYTES``, each written by a separate task.
    """
    df = docs.select(
        F.coalesce(shard.cast("int"), F.lit(0)).alias("shard"),
        (
            F.coalesce(F.octet_length(column(text)), F.lit(0)).cast("bigint")
            + ROW_OVERHEAD
        ).alias("size"),
        F.struct(*map(column, docs.columns)).alias("row"),
    )
    return _write_manifest(
        _write_files(_repartition_for_write(df, text), folder), docs.schema, folder
    )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read a sharded table as ``shard``, ``slot`` (contiguous from 0 per shard), ``size`` and ``row`` (the stored columns)."""
    df = _read_files(
        read_manifest(spark, folder).select("file", "shard", "first_slot"),
        _read_row_schema(spark, folder),
    )
    return df.select(
        "shard", (F.col("first_slot") + F.col("line")).alias("slot"), "size", "row"
    )


def _allocate_capacities(n_bytes: int, shares: Sequence[float]) -> list[int]:
    """Return integer capacities that are proportional to ``shares`` and sum to ``n_bytes``."""
    if not shares or min(shares) < 0 or not sum(shares):
        raise ValueError(
            "Need at least one shard with a positive share, and none with a negative one"
        )
    bounds = list(accumulate(map(Fraction, shares), initial=0))
    return [
        int(n_bytes * high / bounds[-1]) - int(n_bytes * low / bounds[-1])
        for low, high in pairwise(bounds)
    ]


def _with_blocks(manifest_df: DataFrame, transfers: Sequence[Transfer]) -> DataFrame:
    """Add the ``blocks`` that overlap each file. A shard's transfers cover consecutive byte ranges."""
    blocks = defaultdict(list)
    for source, target, n_bytes in transfers:
        start = blocks[source][-1][1] if blocks[source] else 0
        blocks[source].append((start, start + n_bytes, target))
    schema = "shard int, blocks array<struct<start:bigint,stop:bigint,shard:int>>"
    file_start = F.col("first_byte")
    file_stop = F.col("first_byte") + F.col("n_bytes")
    overlapping_blocks = F.filter(
        "blocks",
        lambda block: (block["start"] < file_stop) & (block["stop"] > file_start),
    )
    blocks_df = create_local_df(manifest_df.sparkSession, blocks.items(), schema)
    return join_lookup(manifest_df, blocks_df, ["shard"], F.col("file")).withColumn(
        "blocks", overlapping_blocks
    )


def _lookup_shard(array_col: str, field: str, value: Column) -> Column:
    return F.element_at(F.filter(array_col, lambda entry: entry[field] <= value), -1)[
        "shard"
    ]


def _reassign_rows(affected_files_df: DataFrame, schema: StructType) -> DataFrame:
    """Read the affected files and assign each row its target ``shard``.

    Split points (the first row of each block) are computed only for files that span several blocks,
    by sorting row sizes alone. Rows are then compared with the split points, so the text is never sorted.
    """
    sort_key = F.struct((-F.col("size")).alias("rank"), "line")
    file_window = (
        Window.partitionBy("file")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = (
        F.col("first_byte")
        + F.sum("size").over(file_window)
        - integer_divide(F.col("size") + 1, 2)
    )
    split_points_df = (
        _read_files(
            affected_files_df.where(F.size("blocks") > 1).select(
                "file", "first_byte", "blocks"
            ),
            schema,
        )
        .withColumn("middle", midpoint)
        .groupBy(
            "file", _lookup_shard("blocks", "start", F.col("middle")).alias("shard")
        )
        .agg(F.min(sort_key).alias("first"))
        .groupBy("file")
        .agg(F.sort_array(F.collect_list(F.struct("first", "shard"))).alias("cuts"))
    )
    default_shards_df = affected_files_df.select(
        "file", F.get("blocks", 0)["shard"].alias("shard")
    )
    targets_df = join_lookup(default_shards_df, split_points_df, ["file"], F.lit(0))
    return _read_files(targets_df, schema).withColumn(
        "shard", F.coalesce(_lookup_shard("cuts", "first", sort_key), "shard")
    )


def reshard(
    spark: SparkSession,
    folder: str,
    new_folder: str,
    shares: Sequence[float],
    zone_of: Callable[[int], Hashable] = lambda shard: None,
) -> DataFrame:
    """Redistribute the table in ``folder`` over shards 0, 1, ... by byte ``shares``, and return the new manifest.

    The rewritten files and the manifest go to ``new_folder``. ``zone_of`` maps shards to zones, and
    cross-zone transfers cost more. A row is assigned to the block containing its middle byte, so each
    block boundary is off by at most half a row. Files are split in descending order of row size, with
    ties in stored order. No data is rewritten if the table is empty or already matches the shares.
    """
    manifest_df = read_manifest(spark, folder)
    schema = _read_row_schema(spark, folder)
    shard_sizes = dict(manifest_df.groupBy("shard").sum("n_bytes").collect())
    files_df = _with_blocks(
        manifest_df,
        plan_transfers(
            shard_sizes,
            _allocate_capacities(sum(shard_sizes.values()), shares),
            zone_of,
        ),
    )
    is_unchanged = F.col("blocks.shard") == F.array("shard")
    rewritten_df = _write_files(
        _reassign_rows(files_df.where(~is_unchanged), schema), new_folder
    )
    return _write_manifest(
        files_df.where(is_unchanged).select(rewritten_df.columns).union(rewritten_df),
        schema,
        new_folder,
    )
