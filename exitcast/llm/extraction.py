"""Extract the main text of web pages with gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each node contains main text. Decoding then selects the
highest-scoring set of nodes that includes the parent of every selected node. A paragraph inside a
rejected sidebar is therefore never kept, while a low-scoring wrapper is kept if the article inside
it outweighs it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.errors import MissingClassError
from exitcast.functions.columns import column
from exitcast.llm.batches import make_batched_udf, sanitize_text
from exitcast.llm.dom import BLOCK_BREAK, BREAKS, FEATURES, DomForest
from exitcast.llm.element_names import fit_token_weights
from exitcast.llm.joins import unique_column_name
from exitcast.runtime import cached, create_local_df
from exitcast.sources.storage import literal, write_table

SLICE_BYTES = 1 << 20
PAGES_PER_PARTITION = 2_000
PAGES_PER_BATCH = 100

_RESULT_COLUMNS = ("text", "n_chars")
_MODEL_SCHEMA = (
    "features array<array<bigint>>, thresholds array<array<double>>, leaves array<array<double>>,"
    " token_weights map<bigint,double>"
)


def decode_tree(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds, subject to every kept node's parent being kept.

    Parents must precede their children. Roots are their own parents and are always kept. Ties prune the subtree.
    """
    gains = log_odds.tolist()
    parents = parents.tolist()
    for node in range(len(gains) - 1, -1, -1):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask = []
    for node, parent in enumerate(parents):
        keep_mask.append(parent == node or (keep_mask[parent] and gains[node] > 0))
    return np.array(keep_mask, bool)


@dataclass(frozen=True)
class Extractor:
    """Name token weights and boosted trees in binary heap layout, where node n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    token_weights: dict[int, float]

    def log_odds(self, feature_rows: np.ndarray) -> np.ndarray:
        """Predict the main-text log-odds for each row of node features."""
        margins = np.zeros(len(feature_rows))
        row_indices = np.arange(len(feature_rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            nodes = np.ones(len(feature_rows), np.int64)
            for _ in range(len(features).bit_length() - 1):
                nodes = 2 * nodes + (
                    feature_rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - len(features)]
        return 2 * margins

    def extract(self, pages: pa.Array) -> pa.Array:
        """Extract the main text of each page."""
        forest = DomForest(pages.to_pylist())
        keep_mask = decode_tree(
            forest.parents, self.log_odds(forest.features(self.token_weights))
        )
        return pa.array(forest.kept_texts(keep_mask), pa.string())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the extractor as a single-row Parquet table, overwriting any existing one."""
        trees = self.features.tolist(), self.thresholds.tolist(), self.leaves.tolist()
        write_table(
            create_local_df(
                spark, [(*trees, self.token_weights)], _MODEL_SCHEMA
            ).coalesce(1),
            path,
        )


def load_extractor(spark: SparkSession, path: str) -> Extractor:
    """Load an extractor written by :meth:`Extractor.save`."""
    *trees, token_weights = (
        spark.read.schema(_MODEL_SCHEMA).parquet(literal(path)).first()
    )
    return Extractor(*map(np.array, trees), token_weights)


def _from_mllib_model(
    model: GBTClassificationModel, depth: int, token_weights: dict[int, float]
) -> Extractor:
    """Convert an MLlib model to an extractor. PySpark does not expose tree nodes, so they are read from the JVM."""
    shape = (model.getNumTrees, 1 << depth)
    features = np.zeros(shape, np.int64)
    thresholds = np.full(shape, np.inf)
    leaves = np.zeros(shape)
    for tree_index, (tree, weight) in enumerate(
        zip(model.trees, model.treeWeights, strict=True)
    ):
        stack = [(1, tree._call_java("rootNode"))]
        while stack:
            heap_index, node = stack.pop()
            if node.numDescendants() == 0:
                # Below a leaf, the infinite thresholds route every row to the leftmost descendant.
                leaves[
                    tree_index,
                    (heap_index << depth + 1 - heap_index.bit_length()) - shape[1],
                ] = (
                    weight * node.prediction()
                )
            else:
                split = node.split()
                features[tree_index, heap_index], thresholds[tree_index, heap_index] = (
                    split.featureIndex(),
                    split.threshold(),
                )
                stack += [
                    (2 * heap_index, node.leftChild()),
                    (2 * heap_index + 1, node.rightChild()),
                ]
    return Extractor(features, thresholds, leaves, token_weights)


def _match_main_text_runs(texts: list[str], target_blocks: set[str]) -> list[bool]:
    """Flag the text runs of a block that concatenate to a target block, if any. Inputs must have no whitespace."""
    if "".join(texts) in target_blocks or len(texts) == 1:
        return ["".join(texts) in target_blocks] * len(texts)
    for remaining in sorted(
        (block for block in target_blocks if block.startswith(tuple(texts))),
        key=len,
        reverse=True,
    ):
        match_mask = []
        for text in texts:
            match_mask.append(remaining.startswith(text))
            remaining = remaining.removeprefix(text)
        if not remaining:
            return match_mask
    return [False] * len(texts)


def _iter_labelled_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[DomForest, np.ndarray]]:
    """Yield a DOM forest per batch of pages, with labels indicating which nodes contain main text."""
    for pages in (
        batch.slice(offset, PAGES_PER_BATCH)
        for batch in batches
        for offset in range(0, len(batch), PAGES_PER_BATCH)
    ):
        forest, main_texts = (
            DomForest(pages["html"].to_pylist()),
            pages["main_text"].to_pylist(),
        )
        target_blocks = [
            {"".join(block.split()) for block in text.split(BREAKS[BLOCK_BREAK])}
            for text in main_texts
        ]
        page_indices = np.cumsum(forest.depths == 0) - 1
        is_main = np.zeros(len(forest.texts), bool)
        leaves = np.flatnonzero(list(map(bool, forest.texts)))
        for block in np.split(
            leaves, np.flatnonzero(forest.breaks[leaves] == BLOCK_BREAK)
        )[1:]:
            texts = ["".join(forest.texts[leaf].split()) for leaf in block]
            is_main[block] = _match_main_text_runs(
                texts, target_blocks[page_indices[block[0]]]
            )
        yield forest, forest.subtree_sums(is_main[None])[0] > 0


def _fit_name_weights(sample: DataFrame) -> dict[int, float]:
    """Fit name token weights on elements whose parent contains main text, where content and boilerplate split."""

    def extract_labelled_names(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for forest, labels in _iter_labelled_forests(batches):
            yield pa.record_batch({"naming": forest.namings, "is_main": labels}).filter(
                labels[forest.parents]
            )

    elements = sample.mapInArrow(
        extract_labelled_names, "naming string, is_main boolean"
    )
    counts = (
        elements.groupBy("naming")
        .agg(F.count_if("is_main"), F.count("*"))
        .toArrow()
        .sort_by("naming")
    )
    return fit_token_weights(
        counts[0].to_pylist(), counts[1].to_numpy(), counts[2].to_numpy()
    )


def _build_training_nodes(
    sample: DataFrame, token_weights: dict[int, float]
) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forest, labels in _iter_labelled_forests(batches):
            feature_rows = pa.FixedSizeListArray.from_arrays(
                forest.features(token_weights).ravel(), len(FEATURES)
            )
            nodes = pa.record_batch(
                [feature_rows.cast(pa.list_(pa.float32())), labels.astype(float)],
                ["features", "label"],
            )
            yield nodes.filter(forest.depths > 0)

    nodes = sample.mapInArrow(featurize, "features array<float>, label double")
    return nodes.withColumn("features", array_to_vector("features"))


def fit_extractor(
    pages: DataFrame,
    html: str = "html",
    main_text: str = "main_text",
    max_pages: int = 2_000,
    n_trees: int = 16,
    depth: int = 6,
) -> Extractor:
    """Fit name token weights and MLlib gradient-boosted trees on up to ``max_pages`` distinct labelled pages.

    A node is positive if it contains one of the blank-line-separated blocks of ``main_text``. Pages are
    sampled by hash, and nulls are treated as empty strings. The sample must contain both positive and
    negative nodes.
    """
    sample = pages.select(
        sanitize_text(html).alias("html"), sanitize_text(main_text).alias("main_text")
    ).distinct()
    page_hash = F.xxhash64("html", "main_text")
    # Boosting runs many short jobs over the sample, so use few partitions regardless of the session config.
    sample = (
        sample.orderBy(page_hash)
        .limit(max_pages)
        .repartition(-(-max_pages // PAGES_PER_PARTITION))
    )
    with cached(sample.sortWithinPartitions(page_hash)) as sample:
        token_weights = _fit_name_weights(sample)
        with cached(_build_training_nodes(sample, token_weights)) as training_nodes:
            if (
                training_nodes.agg(F.min("label") < F.max("label")).first()[0]
                is not True
            ):
                raise MissingClassError(
                    "Training needs pages with both main text and other nodes"
                )
            classifier = GBTClassifier(
                maxIter=n_trees,
                maxDepth=depth,
                stepSize=0.4,
                minInstancesPerNode=5,
                seed=0,
            )
            return _from_mllib_model(
                classifier.fit(training_nodes), depth, token_weights
            )


def extract_main_text(
    pages: DataFrame,
    extractor: Extractor,
    passthrough_cols: Sequence[str] = ("page_id",),
    html: str = "html",
) -> DataFrame:
    """Return ``passthrough_cols``, the main ``text`` and its ``n_chars`` for each input row, without a shuffle.

    Blocks are in document order, separated by blank lines. Null pages and pages without main text
    produce an empty string. Unclosed and unmatched tags are tolerated at any nesting depth. Null keys
    and duplicate rows are preserved, and empty input returns no rows. A passthrough column named
    ``text`` or ``n_chars`` is prefixed with an underscore.
    """
    text = make_batched_udf(extractor.extract, "string", SLICE_BYTES)(
        sanitize_text(html)
    )
    aliased_columns = (
        column(name).alias(
            unique_column_name(pages, name) if name.lower() in _RESULT_COLUMNS else name
        )
        for name in passthrough_cols
    )
    return pages.select(*aliased_columns, text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
