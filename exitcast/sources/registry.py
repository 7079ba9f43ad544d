"""Model registry that stores fitted models in three engine-independent tables.

``saved_models`` has one row per model, ``tree_nodes`` holds the decision tree nodes, and
``logistic_weights`` holds the logistic regression coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.operators.training import (
    LOGISTIC,
    TREE,
    TREE_NODE_SCHEMA,
    Model,
    tree_nodes,
)
from exitcast.runtime import map_concurrently, create_local_df
from exitcast.sources.storage import back_up_existing_output, write_table
from exitcast.sources.tables import table_path
from exitcast.spec import FEATURES

# ``features`` defines the order that a model's feature indexes refer to. Null means the standard 30 features.
REGISTRY_SCHEMAS = {
    "saved_models": (
        "model_id bigint, model string, stage string, trained_at timestamp, intercept double, features array<string>"
    ),
    "tree_nodes": f"model_id bigint, {TREE_NODE_SCHEMA}",
    "logistic_weights": "model_id bigint, feature_index int, weight double",
}


class RegistryEntry(NamedTuple):
    """A fitted model with its registry ID and stage."""

    model_id: int
    stage: str
    model: Model


@dataclass(frozen=True)
class ModelRegistry:
    """The three registry tables. Conditions filter only ``saved_models``; the others are linked by ``model_id``."""

    saved_models: DataFrame
    tree_nodes: DataFrame
    logistic_weights: DataFrame

    def where(self, condition: Column | str) -> ModelRegistry:
        """Filter to models whose ``saved_models`` row matches the condition."""
        return replace(self, saved_models=self.saved_models.where(condition))

    def only(self, model_ids: Sequence[int]) -> ModelRegistry:
        """Filter all three tables to the given model IDs."""
        return ModelRegistry(
            *(
                getattr(self, name).where(F.col("model_id").isin(list(model_ids)))
                for name in REGISTRY_SCHEMAS
            )
        )

    def live(self) -> ModelRegistry:
        """Filter to models in production."""
        return self.where(F.col("stage") == "live")

    def logistic(self) -> ModelRegistry:
        """Filter to logistic regression models."""
        return self.where(F.col("model") == LOGISTIC)

    def next_id(self) -> int:
        """Return an ID greater than any in use, including those of orphaned nodes or weights."""
        ids = reduce(
            DataFrame.union,
            (getattr(self, name).select("model_id") for name in REGISTRY_SCHEMAS),
        )
        return (ids.agg(F.max("model_id")).first()[0] or 0) + 1

    def union(self, other: ModelRegistry) -> ModelRegistry:
        """Combine two registries. Their model IDs must not overlap."""
        return ModelRegistry(
            *(
                getattr(self, name).unionByName(getattr(other, name))
                for name in REGISTRY_SCHEMAS
            )
        )


def read_registry_table(spark: SparkSession, registry_dir: str, name: str) -> DataFrame:
    """Read one registry table with its declared schema."""
    return spark.read.schema(REGISTRY_SCHEMAS[name]).parquet(
        table_path(registry_dir, name)
    )


def read_registry(spark: SparkSession, registry_dir: str) -> ModelRegistry:
    """Read the registry stored in ``registry_dir``."""
    return ModelRegistry(
        *(read_registry_table(spark, registry_dir, name) for name in REGISTRY_SCHEMAS)
    )


def write_registry(registry: ModelRegistry, registry_dir: str) -> None:
    """Write a registry, replacing any existing one.

    The old ``saved_models`` table is moved to a backup first and the new one is written last, so an
    interrupted write never leaves a registered model with another model's nodes or weights.
    """
    spark = registry.saved_models.sparkSession
    models_path = table_path(registry_dir, "saved_models")
    back_up_existing_output(registry.saved_models, models_path)
    child_tables = ["tree_nodes", "logistic_weights"]
    map_concurrently(
        spark,
        lambda name: write_table(
            getattr(registry, name), table_path(registry_dir, name)
        ),
        child_tables,
    )
    write_table(registry.saved_models, models_path)


def build_registry(
    spark: SparkSession,
    entries: Sequence[RegistryEntry],
    features: Sequence[str] = FEATURES,
) -> ModelRegistry:
    """Build a registry from newly fitted binary classifiers."""
    now = datetime.now(UTC)
    models, nodes, weights = [], [], []
    for model_id, stage, model in entries:
        if isinstance(model, DecisionTreeClassificationModel):
            models.append((model_id, TREE, stage, now, None, list(features)))
            nodes += [(model_id, *node) for node in tree_nodes(model)]
        else:
            models.append(
                (model_id, LOGISTIC, stage, now, model.intercept, list(features))
            )
            weights += [
                (model_id, *weight)
                for weight in enumerate(model.coefficients.toArray().tolist())
            ]
    tables = zip((models, nodes, weights), REGISTRY_SCHEMAS.values(), strict=True)
    return ModelRegistry(
        *(create_local_df(spark, rows, ddl).coalesce(1) for rows, ddl in tables)
    )
