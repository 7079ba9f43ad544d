"""Train one decision tree per group. Each fit is distributed, so groups can be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exitcast.operators.split import is_train
from exitcast.operators.training import TREE, fit, predict
from exitcast.runtime import (
    collect_at_most,
    fit_concurrently,
    new_scratch_path,
    create_local_df,
)
from exitcast.sources.storage import literal
from exitcast.spec import COMPANY_SPEC, ModelSpec

MAX_GROUPS = 100_000


def holdout_by_group(
    examples: DataFrame, group_col: str, spec: ModelSpec = COMPANY_SPEC
) -> DataFrame:
    """Fit a tree to each group's training rows and count its correct predictions on the test rows.

    ``group_col`` must not contain nulls. ``n_correct`` is null if a group has no test rows or its training
    rows lack a class. Rows are written once, partitioned by group, so each fit reads only its own partition.
    """
    spark = examples.sparkSession
    group_ddl = f"{group_col} {examples.schema[group_col].dataType.simpleString()}"
    train_label = F.when(is_train(), F.col("label"))
    group_stats = examples.groupBy(group_col).agg(
        F.count_if(is_train()),
        F.count_if(~is_train()).alias("n_test"),
        (F.min(train_label) < F.max(train_label)).alias("mixed"),
    )
    groups = sorted(collect_at_most(group_stats, MAX_GROUPS, "groups"))
    eligible_groups = [
        (partition_id, row[0])
        for partition_id, row in enumerate(groups)
        if row.n_test and row.mixed
    ]

    scratch_path = new_scratch_path(spark, "groups")
    input_df = examples.select(group_col, "split", "features", "label")
    partition_lookup = F.broadcast(
        create_local_df(spark, eligible_groups, f"slot int, {group_ddl}")
    )
    input_df.join(partition_lookup, group_col).write.partitionBy("slot").parquet(
        scratch_path
    )

    def evaluate_group(partition_id: int) -> tuple[int, int]:
        group_df = spark.read.schema(input_df.schema).parquet(
            literal(f"{scratch_path}/slot={partition_id}")
        )
        scored = predict(
            fit(TREE, group_df.where(is_train()), spec), group_df.where(~is_train())
        )
        return partition_id, scored.where("prediction = label").count()

    correct_counts = dict(
        fit_concurrently(examples, evaluate_group, dict(eligible_groups))
    )
    results = [
        (*row[:3], correct_counts.get(partition_id))
        for partition_id, row in enumerate(groups)
    ]
    return create_local_df(
        spark, results, f"{group_ddl}, n_train bigint, n_test bigint, n_correct bigint"
    )
