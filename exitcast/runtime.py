"""Session helpers: shared scratch space, caching, small DataFrames and concurrent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
TASKS_PER_CORE = 4
MAX_BROADCAST_ROWS = 500_000


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    If no checkpoint directory is set, only a local session falls back to a temporary directory.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="exitcast-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/exitcast/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame, eager: bool = False) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so its rows, partitioning and order survive executor loss.

    ``eager`` writes the checkpoint immediately, in one pass. Otherwise the first action writes it in a second pass.
    """
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint(eager=eager)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join to avoid recomputation, and broadcast it if it is small enough."""
    lookup_df = checkpointed(df)
    return (
        F.broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


@contextmanager
def cached(df: DataFrame, fill: bool = False) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block. An existing cache is left untouched.

    ``fill`` materializes the cache up front. Otherwise concurrent jobs on a cold cache would each compute it.
    """
    owns_cache = df.storageLevel == StorageLevel.NONE
    if owns_cache:
        df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        if fill:
            df.count()
        yield df
    finally:
        if owns_cache:
            df.unpersist()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so that expensive downstream parsing uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from small driver-side results. Using Arrow makes it a local relation in later plans."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession,
    task: Callable,
    items: Iterable,
    width: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Run ``task`` on each item using up to ``width`` threads, so concurrent Spark jobs saturate the cluster."""
    pool = ThreadPoolExecutor(width)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        # On failure, cancel any tasks that have not started.
        pool.shutdown(cancel_futures=True)


def fit_concurrently(examples: DataFrame, task: Callable, items: Iterable) -> list:
    """Run model fits on ``examples`` with :func:`map_concurrently`, scaling concurrency to the spare cores.

    Each fit caches its own copy of the rows, so fits run sequentially if one alone saturates the cluster.
    """
    spark = examples.sparkSession
    concurrency = (
        TASKS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(examples.rdd.getNumPartitions(), 1)
    )
    return map_concurrently(
        spark, task, items, min(max(concurrency, 1), MAX_CONCURRENT_JOBS)
    )


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run zero-argument callables with :func:`map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)
