"""Model selection: cross-validation, hyperparameter tuning and other holdout evaluations.

Splits and folds are defined by a range or modulo of the company's ``bucket``, so a company never
leaks across a split; without a key, rows are bucketed by their feature values. The examples are
cached once, and independent fits run concurrently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.errors import MissingClassError
from exitcast.functions.scores import (
    accuracy_from_confusion_matrix,
    confusion_matrix_aggs,
    log_loss_from_margin,
)
from exitcast.operators.curves import roc_auc
from exitcast.operators.prepare import labelled_examples
from exitcast.operators.report import OVERALL
from exitcast.operators.scoring import tree_scorer
from exitcast.operators.split import is_train, split_seeded, train_buckets, with_buckets
from exitcast.operators.training import (
    MODEL_KINDS,
    TREE,
    TREE_NODE_SCHEMA,
    Model,
    fit,
    fit_all_models,
    fit_logistic,
    fit_ridge,
    fit_tree,
    predict,
    score_logistic,
    tree_nodes,
    to_mllib_vectors,
)
from exitcast.plans.workflows import company_examples
from exitcast.runtime import (
    cached,
    checkpointed,
    fit_concurrently,
    run_concurrently,
    new_scratch_path,
    create_local_df,
)
from exitcast.sources.exports import get_header_lines, build_line_numberer, quarantine
from exitcast.sources.loose_exports import (
    REJECTED_STATUSES,
    infer_file_layouts,
    parse_labelled_lines,
    find_invalid_files,
)
from exitcast.sources.records import open_lines
from exitcast.sources.registry import RegistryEntry, build_registry, write_registry
from exitcast.sources.reports import REPORT_SCHEMA, write_report
from exitcast.sources.storage import has_existing_output, write_table
from exitcast.sources.tables import read_table, table_path
from exitcast.spec import COMPANY_SPEC, EXPORT_LABEL, LABEL, SEED, ModelSpec

DEPTHS = (2, 3, 5, 7, 10)
PENALTIES = (0.001, 0.01, 0.1, 1.0)
TRAIN_PERCENTAGES = (10, 25, 50, 100)
FEATURE_COUNTS = (3, 5, 10, 30)
# Percentage of the training buckets used for fitting in the depth search; the rest form the validation set.
FIT_PERCENTAGE = 80
OUT_OF_TIME_CUTOFF = date(2015, 1, 1)
SELECTION_SCHEMA = "model string, n_rows bigint, n_test bigint, cv_accuracy double, is_chosen boolean, test_accuracy double"


def _in_fold(fold: int, folds: int) -> Column:
    return F.col("bucket") % folds == fold


def _in_first_training_buckets(percentage: int, spec: ModelSpec) -> Column:
    return F.col("bucket") < train_buckets(spec.weights) * percentage // 100


def _accuracy(condition: Column) -> Column:
    return F.avg(
        F.when(condition, (F.col("prediction") == F.col("label")).cast("double"))
    )


def cross_validate(
    examples: DataFrame, folds: int = 5, spec: ModelSpec = COMPANY_SPEC
) -> DataFrame:
    """Run k-fold cross-validation and return the confusion matrix and accuracy per model and fold."""
    examples = to_mllib_vectors(with_buckets(examples, spec.weights, spec.seed))
    with cached(examples):
        n_rows = examples.count()

        def evaluate_fold(task: tuple[str, int]) -> tuple:
            kind, fold = task
            model = fit(kind, examples.where(~_in_fold(fold, folds)), spec)
            confusion = (
                predict(model, examples.where(_in_fold(fold, folds)))
                .agg(*confusion_matrix_aggs())
                .first()
            )
            return kind, fold, n_rows - sum(confusion), sum(confusion), *confusion

        rows = fit_concurrently(
            examples, evaluate_fold, product(MODEL_KINDS, range(folds))
        )
    schema = "model string, fold int, n_train bigint, n_test bigint, tn bigint, fp bigint, fn bigint, tp bigint"
    return create_local_df(examples.sparkSession, rows, schema).withColumn(
        "accuracy", accuracy_from_confusion_matrix()
    )


def choose_model(
    examples: DataFrame, folds: int = 5, spec: ModelSpec = COMPANY_SPEC
) -> tuple[Model, DataFrame]:
    """Cross-validate both models on the training set, then refit and test only the better one.

    Returns the selected model and a summary with one row per model kind. Ties go to the tree,
    and the test set does not influence the selection.
    """
    examples = to_mllib_vectors(with_buckets(examples, spec.weights, spec.seed))
    with cached(examples.where(is_train())) as train_df:
        cv_results = cross_validate(train_df, folds, spec).collect()
        n_train = cv_results[0].n_train + cv_results[0].n_test
        n_correct = {
            kind: sum(row.tn + row.tp for row in cv_results if row.model == kind)
            for kind in MODEL_KINDS
        }
        best_kind = max(MODEL_KINDS, key=lambda kind: (n_correct[kind], kind == TREE))
        model = fit(best_kind, train_df, spec)
    n_test, test_accuracy = (
        predict(model, examples.where(~is_train()))
        .agg(F.count("*"), _accuracy(F.lit(True)))
        .first()
    )
    rows = [
        (
            kind,
            n_train + n_test,
            n_test,
            n_correct[kind] / n_train,
            kind == best_kind,
            test_accuracy if kind == best_kind else None,
        )
        for kind in MODEL_KINDS
    ]
    return model, create_local_df(examples.sparkSession, rows, SELECTION_SCHEMA)


def search_depth(
    examples: DataFrame, depths: Sequence[int] = DEPTHS, spec: ModelSpec = COMPANY_SPEC
) -> DataFrame:
    """Select the tree depth on the validation set, then refit and test at that depth only.

    Truncating a greedy tree yields the tree for a lower depth, so a single fit covers all candidate depths.
    """
    spark = examples.sparkSession
    examples = with_buckets(examples, spec.weights, spec.seed)
    in_fit_set = _in_first_training_buckets(FIT_PERCENTAGE, spec)
    with cached(examples):
        sizes = examples.agg(
            F.count_if(in_fit_set),
            F.count_if(is_train() & ~in_fit_set),
            F.count_if(~is_train()),
        ).first()
        if not sizes[1]:
            raise ValueError("There are no validation rows to choose a depth on")
        train_df = examples.where(is_train())

        nodes = tree_nodes(
            fit_tree(
                examples.where(in_fit_set),
                "label",
                max(depths),
                spec.max_bins,
                spec.seed,
            )
        )
        truncated_trees = [
            (depth, *node)
            for depth in depths
            for node in nodes
            if node.node_no < 2 ** (depth + 1)
        ]
        scorer = tree_scorer(
            create_local_df(
                spark, truncated_trees, f"model_id bigint, {TREE_NODE_SCHEMA}"
            ),
            spec.features,
        )
        scored_df = scorer.score(train_df.select("bucket", "features", "label"))
        trials = sorted(
            scored_df.groupBy("model_id")
            .agg(_accuracy(in_fit_set), _accuracy(~in_fit_set).alias("validation"))
            .collect()
        )

        best_depth = max(trials, key=lambda trial: trial.validation).model_id
        best_model = fit_tree(train_df, "label", best_depth, spec.max_bins, spec.seed)
        test_accuracy = (
            predict(best_model, examples.where(~is_train()))
            .agg(_accuracy(F.lit(True)))
            .first()[0]
        )

    rows = [
        (
            depth,
            *sizes,
            *accuracies,
            depth == best_depth,
            test_accuracy if depth == best_depth else None,
        )
        for depth, *accuracies in trials
    ]
    schema = (
        "max_depth int, n_fit bigint, n_validation bigint, n_test bigint,"
        " fit_accuracy double, validation_accuracy double, is_chosen boolean, test_accuracy double"
    )
    return create_local_df(spark, rows, schema)


def search_penalty(
    examples: DataFrame, penalties: Sequence[float] = PENALTIES, folds: int = 3
) -> DataFrame:
    """Compute the cross-validated log loss per ridge penalty and flag the best. Ties go to the larger penalty."""
    tasks = list(product(penalties, range(folds)))
    examples = to_mllib_vectors(with_buckets(examples))
    with cached(examples):
        n_rows = examples.count()

        def compute_fold_loss(task: tuple[float, int]) -> float:
            penalty, fold = task
            model = fit_ridge(examples.where(~_in_fold(fold, folds)), penalty)
            scored_df = score_logistic(model, examples.where(_in_fold(fold, folds)))
            return (
                scored_df.agg(
                    F.sum(log_loss_from_margin(F.col("margin"), F.col("label")))
                ).first()[0]
                or 0.0
            )

        fold_losses = dict(
            zip(
                tasks, fit_concurrently(examples, compute_fold_loss, tasks), strict=True
            )
        )

    cv_losses = {
        penalty: sum(fold_losses[penalty, fold] for fold in range(folds)) / n_rows
        for penalty in penalties
    }
    best_penalty = min(penalties, key=lambda penalty: (cv_losses[penalty], -penalty))
    rows = [
        (penalty, n_rows, cv_losses[penalty], penalty == best_penalty)
        for penalty in penalties
    ]
    schema = "penalty double, n_rows bigint, cv_log_loss double, is_chosen boolean"
    return create_local_df(examples.sparkSession, rows, schema)


def accuracy_by_training_size(
    examples: DataFrame,
    percentages: Sequence[int] = TRAIN_PERCENTAGES,
    spec: ModelSpec = COMPANY_SPEC,
) -> DataFrame:
    """Fit both models on nested training subsets and return their accuracy, or null if a subset lacks a class."""
    subset_filters = {
        percentage: _in_first_training_buckets(percentage, spec)
        for percentage in percentages
    }
    examples = to_mllib_vectors(with_buckets(examples, spec.weights, spec.seed))
    with cached(examples):
        n_test, *sizes = examples.agg(
            F.count_if(~is_train()), *map(F.count_if, subset_filters.values())
        ).first()
        n_train = dict(zip(subset_filters, sizes, strict=True))

        def evaluate_subset(task: tuple[str, int]) -> tuple:
            kind, percentage = task
            in_subset = subset_filters[percentage]
            try:
                scored_df = predict(
                    fit(kind, examples.where(in_subset), spec),
                    examples.where(in_subset | ~is_train()),
                )
                accuracies = scored_df.agg(
                    _accuracy(in_subset), _accuracy(~is_train())
                ).first()
            except MissingClassError:
                accuracies = (None, None)
            return kind, percentage, n_train[percentage], n_test, *accuracies

        rows = fit_concurrently(
            examples, evaluate_subset, product(MODEL_KINDS, percentages)
        )
    schema = "model string, train_pct int, n_train bigint, n_test bigint, train_accuracy double, test_accuracy double"
    return create_local_df(examples.sparkSession, rows, schema)


def accuracy_by_founding_year(
    companies: DataFrame,
    cutoff: date = OUT_OF_TIME_CUTOFF,
    spec: ModelSpec = COMPANY_SPEC,
) -> DataFrame:
    """Fit both models on companies founded before ``cutoff`` and evaluate them on the rest by founding year."""
    examples = labelled_examples(companies, spec, ["founded_on"])
    with cached(
        to_mllib_vectors(
            examples.where(F.col("founded_on") < cutoff).drop("founded_on")
        )
    ) as train_df:
        n_train = train_df.count()
        models = fit_all_models(train_df, spec)

    scored_df = examples.where(F.col("founded_on") >= cutoff)
    for kind, model in models.items():
        scored_df = predict(model, scored_df).withColumnRenamed("prediction", kind)
    return (
        scored_df.unpivot(
            ["founded_on", "label"], list(MODEL_KINDS), "model", "prediction"
        )
        .groupBy("model", F.year("founded_on").alias("founded_year"))
        .agg(
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.count("*").alias("n_test"),
            F.count_if(F.col("label") == 1).alias("n_acquired"),
            F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_test"))
    )


def auc_by_feature_count(
    examples: DataFrame,
    counts: Sequence[int] = FEATURE_COUNTS,
    spec: ModelSpec = COMPANY_SPEC,
) -> DataFrame:
    """Compute the test ROC AUC of logistic regression fitted on the top-k features by tree importance."""
    spark = examples.sparkSession
    with cached(examples):
        train_df = examples.where(is_train())
        test_df = examples.where(~is_train())
        importances = fit(TREE, train_df, spec).featureImportances.toArray().tolist()
        ranked_indices = sorted(
            range(len(importances)), key=lambda index: -importances[index]
        )

        def fit_and_score(count: int) -> DataFrame:
            top_features = F.expr(
                "array("
                + ", ".join(f"features[{index}]" for index in ranked_indices[:count])
                + ")"
            )
            model = fit_logistic(
                train_df.withColumn("features", top_features), max_iter=spec.max_iter
            )
            scored_df = score_logistic(
                model, test_df.withColumn("features", top_features)
            )
            return scored_df.select(F.lit(count).alias("n_features"), "label", "margin")

        with cached(
            reduce(
                DataFrame.unionByName, fit_concurrently(examples, fit_and_score, counts)
            )
        ) as scored_df:
            auc_rows = {
                row.n_features: row
                for row in roc_auc(scored_df, "margin", by=["n_features"]).collect()
            }

    rows = []
    for count in counts:
        top_indices, auc_row = ranked_indices[:count], auc_rows.get(count)
        test_metrics = (
            (auc_row.n_positive + auc_row.n_negative, auc_row.auc)
            if auc_row
            else (0, None)
        )
        rows.append(
            (
                count,
                ",".join(spec.features[i] for i in top_indices),
                min(sum(importances[i] for i in top_indices), 1.0),
                *test_metrics,
            )
        )
    schema = "n_features int, features string, importance_share double, n_test bigint, test_auc double"
    return create_local_df(spark, rows, schema)


def _split_lines(numbered_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Assign each valid line to train or test by file name and line number, ignoring the directory."""
    line_key = F.concat_ws(
        ":", F.substring_index(F.col("file_id").cast("string"), "/", -1), "line_no"
    )
    valid_df = numbered_df.where(F.col("status") == "ok").select(
        line_key.alias("line"), "features", "label"
    )
    return split_seeded(valid_df, spec.weights, spec.seed, "line").drop("line")


def _selection_report(
    selection_df: DataFrame, run_metadata: dict[str, int]
) -> DataFrame:
    rows = [("run", key, OVERALL, float(value)) for key, value in run_metadata.items()]
    for row in selection_df.collect():
        metrics = {
            metric: value
            for metric, value in row.asDict().items()
            if metric != "model" and value is not None
        }
        rows += [
            (row.model, metric, OVERALL, float(value))
            for metric, value in metrics.items()
        ]
    return create_local_df(selection_df.sparkSession, rows, REPORT_SCHEMA).coalesce(1)


def run_model_selection(
    spark: SparkSession,
    source: str,
    output_dir: str,
    seed: int = SEED,
    spec: ModelSpec = COMPANY_SPEC,
    multi_line: bool = False,
) -> DataFrame:
    """Compare a decision tree and logistic regression on CSV exports of any layout, and save the best model.

    ``source`` is a directory of CSV files with headers, or a Parquet table of their lines. No key is
    required: each line is assigned to the test set or one of five folds by its file name, line number
    and the seed. Fails if the training data lacks a class. With ``multi_line``, quoted fields may span lines.

    Overwrites the key/value ``report``, the ``model`` registry (including the feature order), and
    the quarantine tables ``set_aside_files`` and ``set_aside_lines``.
    """
    spec = replace(spec, seed=seed)
    report_path = f"{output_dir}/report"
    # Fail fast on an unwritable output path, before any expensive work.
    has_existing_output(spark, report_path)
    column_names = [*spec.features, EXPORT_LABEL if spec.label == LABEL else spec.label]
    with open_lines(spark, source, multi_line) as lines_df:
        layouts_df = checkpointed(
            infer_file_layouts(get_header_lines(lines_df), column_names), eager=True
        )
        with cached(
            parse_labelled_lines(lines_df, layouts_df, len(spec.features)), fill=True
        ) as parsed_df:
            numbered_df = build_line_numberer(parsed_df)(parsed_df)
            (model, selection_df), n_rejected_files, n_rejected_lines = (
                run_concurrently(
                    spark,
                    partial(choose_model, _split_lines(numbered_df, spec), spec=spec),
                    lambda: write_table(
                        find_invalid_files(parsed_df, layouts_df),
                        f"{output_dir}/set_aside_files",
                    ).count(),
                    lambda: write_table(
                        quarantine(numbered_df, REJECTED_STATUSES),
                        f"{output_dir}/set_aside_lines",
                    ).count(),
                )
            )
    write_registry(
        build_registry(spark, [RegistryEntry(1, "live", model)], spec.features),
        f"{output_dir}/model",
    )
    run_metadata = {
        "seed": seed,
        "files_set_aside": n_rejected_files,
        "lines_set_aside": n_rejected_lines,
    }
    write_report(_selection_report(selection_df, run_metadata), report_path)
    return selection_df


def select_model_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a model for the CSV exports by cross-validation and evaluate it on the test set."""
    return run_model_selection(
        spark, table_path(data_dir, "csv_lines"), new_scratch_path(spark, "selection")
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of both models on the same folds."""
    return cross_validate(company_examples(spark, data_dir))


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of five tree depths on the validation set and report its test accuracy."""
    return search_depth(company_examples(spark, data_dir))


def tune_logistic_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of four ridge penalties by three-fold cross-validated log loss."""
    return search_penalty(company_examples(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' learning curves to show whether more training data would help."""
    return accuracy_by_training_size(company_examples(spark, data_dir))


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on companies founded before 2015 and evaluate on those founded in 2015 or later."""
    return accuracy_by_founding_year(read_table(spark, data_dir, "startups"))


def refit_on_important_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression AUC on the tree's top 3, 5 and 10 features with the full feature set."""
    return auc_by_feature_count(company_examples(spark, data_dir))
