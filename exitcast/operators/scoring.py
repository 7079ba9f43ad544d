"""Score examples with all saved models in a single pass, using generated code and no shuffle.

The model list is inlined in the query plan as a literal, as are small tree node tables. A larger
node table is joined instead, once per tree level, with broadcast joins where its size allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from exitcast.functions.columns import evaluate_once, nested_literal
from exitcast.functions.scores import sigmoid
from exitcast.operators.training import LOGISTIC, MODEL_KINDS, TREE
from exitcast.runtime import MAX_BROADCAST_ROWS, collect_at_most, run_concurrently
from exitcast.sources.registry import ModelRegistry
from exitcast.spec import FEATURES

# Every row is paired with every model, so exceeding this limit indicates a mistake rather than a large job.
MAX_MODELS = 10_000
MAX_CONSTANT_NODES = 10_000
NODE_SALTS = 16

MODELS_TYPE = "array<struct<model_id bigint, model string, intercept double, weights array<double>, root int>>"
NODES_TYPE = (
    "array<struct<node_no int, n_closed bigint, n_acquired bigint,"
    " feature_index int, threshold double, low int, high int>>"
)


def _break_codegen_method(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, forcing codegen to compile downstream operators into a separate method.

    Validating 30 features, computing their weighted sum and traversing a tree would otherwise form one
    method too large for the JVM to JIT-compile. Interpreting it takes about six times as long.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def _depth(max_node_no: int) -> int:
    return max_node_no.bit_length() - 1


class InlineTrees:
    """Trees flattened into one array. Each node stores its child indexes, or its own index to end traversal."""

    def __init__(self, rows: Sequence[Row], n_features: int):
        node_indexes = {
            (row.model_id, row.node_no): index for index, row in enumerate(rows)
        }
        self.roots = {
            model_id: index
            for (model_id, node_no), index in node_indexes.items()
            if node_no == 1
        }
        self.depth = _depth(max((row.node_no for row in rows), default=1))
        self.nodes = []
        for index, row in enumerate(rows):
            can_split = row.threshold is not None and row.feature_index in range(
                n_features
            )
            children = (
                node_indexes.get((row.model_id, 2 * row.node_no + offset), index)
                for offset in (0, 1)
            )
            low, high = children if can_split else (index, index)
            self.nodes.append({**row.asDict(), "low": low, "high": high})

    def with_leaf(self, paired_df: DataFrame) -> DataFrame:
        nodes = nested_literal(self.nodes, NODES_TYPE)
        next_node = F.get(
            nodes,
            F.expr(
                "if(get(features, leaf.feature_index) <= leaf.threshold, leaf.low, leaf.high)"
            ),
        )
        df = paired_df.withColumn("leaf", F.get(nodes, "root"))
        for _ in range(self.depth):
            df = df.withColumn("leaf", next_node)
        return df.withColumn("leaf", evaluate_once(F.col("leaf")))


class JoinedTrees:
    """Trees of any size, traversed with one join per level.

    The upper levels, where the join keys are heavily skewed, are broadcast up to ``MAX_BROADCAST_ROWS``
    nodes in total. Only the deeper levels shuffle the rows, and they use salted joins.
    """

    def __init__(self, nodes: DataFrame):
        root_rows = collect_at_most(
            nodes.where(F.col("node_no") == 1).select("model_id").distinct(),
            MAX_MODELS,
            "trees",
        )
        self.roots = {row.model_id: 1 for row in root_rows}
        sizes = dict(nodes.groupBy(F.length(F.bin("node_no")) - 1).count().collect())
        self.nodes_down_to = list(
            accumulate(
                sizes.get(level, 0) for level in range(max(sizes, default=0) + 1)
            )
        )
        self.nodes = nodes

    def with_leaf(self, paired_df: DataFrame) -> DataFrame:
        join_keys = ["model_id", "next_no"]
        df = paired_df.withColumn("next_no", F.col("root").cast("bigint"))
        for level, cumulative_nodes in enumerate(self.nodes_down_to):
            level_nodes = self.nodes.where(
                F.col("node_no").between(2**level, 2 ** (level + 1) - 1)
            )
            lookup_df = level_nodes.select(
                "model_id",
                F.col("node_no").alias("next_no"),
                F.struct("*").alias("node"),
            )
            if cumulative_nodes <= MAX_BROADCAST_ROWS:
                df = df.join(F.broadcast(lookup_df), join_keys, "left")
            else:
                # Rows already at a leaf have a null join key, so they can be spread across all partitions.
                row_hash = F.hash("features")
                salt = F.when(F.col("next_no").isNull(), row_hash).otherwise(
                    F.pmod(row_hash, F.lit(NODE_SALTS))
                )
                salted_lookup_df = lookup_df.withColumn(
                    "salt", F.explode(F.lit(list(range(NODE_SALTS))))
                )
                df = (
                    df.withColumn("salt", salt)
                    .join(salted_lookup_df, [*join_keys, "salt"], "left")
                    .drop("salt")
                )
            df = (
                df.withColumn(
                    "leaf", F.coalesce("node", "leaf") if level else F.col("node")
                )
                .withColumn(
                    "next_no",
                    F.expr(
                        "2 * next_no + int(get(features, node.feature_index) > node.threshold)"
                    ),
                )
                .drop("node")
            )
        return df.drop("next_no")


def _load_trees(nodes: DataFrame, n_features: int) -> InlineTrees | JoinedTrees:
    nodes = nodes.where(F.col("node_no") >= 1)
    rows = nodes.limit(MAX_CONSTANT_NODES + 1).collect()
    return (
        InlineTrees(rows, n_features)
        if len(rows) <= MAX_CONSTANT_NODES
        else JoinedTrees(nodes)
    )


@dataclass(frozen=True)
class SavedModel:
    """A logistic model with its intercept and weights, or a tree with the index of its root node."""

    model_id: int
    model: str
    stage: str | None = None
    intercept: float | None = None
    weights: list[float] | None = None
    root: int | None = None


@dataclass(frozen=True)
class Scorer:
    """Scores examples with saved models. Reusable across tables and batches."""

    models: Sequence[SavedModel]
    features: Sequence[str]
    trees: InlineTrees | JoinedTrees

    def paired(self, examples: DataFrame) -> DataFrame:
        """Return one row per example and model, with the model's id, kind, intercept, weights and root."""
        return _break_codegen_method(examples).select(
            "*", F.inline(nested_literal(list(map(asdict, self.models)), MODELS_TYPE))
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Return one row per example and model, with ``model_id``, ``model``, ``probability`` and ``prediction``.

        Logistic models also populate ``margin``. Trees populate ``leaf_no``, ``n_closed`` and ``n_acquired``
        from the node where traversal ends because a feature, threshold or child is missing. A leaf without
        training rows has a null probability and predicts 0. Ties also predict 0.
        """
        dot_product_sql = " + ".join(
            f"get(weights, {i}) * get(features, {i})" for i in range(len(self.features))
        )
        margin_df = self.paired(examples).withColumn(
            "margin", F.expr(f"intercept + ({dot_product_sql})")
        )
        closed = F.col("leaf.n_closed")
        acquired = F.col("leaf.n_acquired")
        margin = F.col("margin")
        output_cols = {
            "leaf_no": F.col("leaf.node_no"),
            "n_closed": closed,
            "n_acquired": acquired,
            "probability": F.coalesce(
                sigmoid(margin), F.try_divide(acquired, closed + acquired)
            ),
            "prediction": F.coalesce(margin > 0, acquired > closed).cast("double"),
        }
        leaf_df = self.trees.with_leaf(
            _break_codegen_method(margin_df.drop("intercept", "weights"))
        )
        return leaf_df.withColumns(output_cols).drop("root", "leaf")

    def hits(self, examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count labelled examples (``n_rows``) and correct predictions (``n_correct``) per model and ``by`` group."""
        n_correct = F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")
        scored_df = self.score(examples.select(*by, "features", "label"))
        return scored_df.groupBy("model_id", *by).agg(
            F.count("*").alias("n_rows"), n_correct
        )


def tree_scorer(nodes: DataFrame, features: Sequence[str] = FEATURES) -> Scorer:
    """Build a scorer for all trees in a node table that have a root node."""
    trees = _load_trees(nodes, len(features))
    return Scorer(
        [SavedModel(i, TREE, root=root) for i, root in sorted(trees.roots.items())],
        features,
        trees,
    )


def registry_scorer(registry: ModelRegistry) -> Scorer:
    """Build a scorer for a registry's logistic models and trees, skipping trees without a root node.

    A missing intercept or weight defaults to 0, and weights with no matching feature are ignored.
    """
    model_rows = collect_at_most(
        registry.saved_models.where(F.col("model").isin(*MODEL_KINDS)),
        MAX_MODELS,
        "models",
    )
    feature_lists = {tuple(row.features or FEATURES) for row in model_rows} or {
        FEATURES
    }
    if len(feature_lists) > 1:
        raise ValueError(
            "The models differ in their features; score each set of features by itself"
        )
    features = feature_lists.pop()

    def filter_by_kind(kind: str, df: DataFrame) -> DataFrame:
        return df.where(
            F.col("model_id").isin(
                [row.model_id for row in model_rows if row.model == kind]
            )
        )

    weights_df = filter_by_kind(LOGISTIC, registry.logistic_weights).where(
        F.col("feature_index").between(0, len(features) - 1)
    )
    trees, weight_rows = run_concurrently(
        registry.saved_models.sparkSession,
        lambda: _load_trees(filter_by_kind(TREE, registry.tree_nodes), len(features)),
        lambda: collect_at_most(weights_df, len(model_rows) * len(features), "weights"),
    )
    weights = {(row.model_id, row.feature_index): row.weight for row in weight_rows}

    models = []
    for row in sorted(model_rows):
        if row.model == LOGISTIC:
            model_weights = [
                weights.get((row.model_id, index), 0.0)
                for index in range(len(features))
            ]
            models.append(
                SavedModel(
                    row.model_id,
                    LOGISTIC,
                    row.stage,
                    row.intercept or 0.0,
                    model_weights,
                )
            )
        elif row.model_id in trees.roots:
            models.append(
                SavedModel(
                    row.model_id, TREE, row.stage, root=trees.roots[row.model_id]
                )
            )
    return Scorer(models, features, trees)
