"""Metrics that depend on how a model ranks rows: ROC, cutoffs, gains and calibration.

Scored rows have a ``label`` of 0 or 1 and a ``probability``. Each group's sort is distributed across tasks; see
:mod:`exitcast.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exitcast.functions.columns import integer_divide
from exitcast.functions.scores import (
    bin_shares,
    precision,
    recall,
    population_stability_index,
)
from exitcast.operators.ranking import blocked_counts, running_counts
from exitcast.operators.resampling import BLOCK_COUNTS, resample_block
from exitcast.operators.reshape import fill_missing_cells
from exitcast.spec import SEED

# A ROC curve with more distinct scores than this is downsampled: evenly by score rank, which guarantees
# a minimum number of steps, and evenly along its length, which keeps the AUC error within 1 / 600.
EXACT_CURVE_SCORES = 1_000
STEPS_BY_RANK = 500
STEPS_BY_LENGTH = 600
MIN_BOOTSTRAP_CLASS_ROWS = 30
MIN_PROBABILITY = 1e-15


def _class_counts(label_col: str = "label") -> dict[str, Column]:
    return {
        "pos": F.count_if(F.col(label_col) == 1),
        "neg": F.count_if(F.col(label_col) == 0),
    }


def _concordant_pairs() -> Column:
    """Count concordant pairs for the positives at one score: all lower-scored negatives plus half of the ties."""
    return F.col("pos") * (F.col("neg_before") + F.col("neg") / 2)


def _filter_valid_scores(
    scored: DataFrame, score_col: str = "probability"
) -> DataFrame:
    """Drop rows whose score is null or NaN."""
    return scored.where(F.col(score_col).isNotNull() & ~F.isnan(score_col))


def _auc_from_blocks(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC from each block's class counts and within-block concordant pairs (``inner_wins``)."""
    preceding_negatives = F.sum("neg").over(
        Window.partitionBy(*by).orderBy("block")
    ) - F.col("neg")
    return (
        blocks.withColumn(
            "wins",
            F.col("inner_wins") + F.col("pos").cast("double") * preceding_negatives,
        )
        .groupBy(*by)
        .agg(
            F.sum("pos").alias("n_positive"),
            F.sum("neg").alias("n_negative"),
            F.try_divide(
                F.sum("wins"), F.sum("pos").cast("double") * F.sum("neg")
            ).alias("auc"),
        )
    )


def roc_auc(
    scored: DataFrame,
    score_col: str = "probability",
    label_col: str = "label",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact ROC AUC, with ``n_positive`` and ``n_negative``. The AUC is null if either is 0.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting half.
    Pairs within a score block and pairs across blocks are counted separately, from running totals.
    Rows whose score is null or NaN are excluded.
    """
    score_counts = blocked_counts(
        _filter_valid_scores(scored, score_col),
        by,
        [score_col],
        _class_counts(label_col),
    )
    block_window = (
        Window.partitionBy(*by, "block")
        .orderBy(score_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    blocks = (
        score_counts.withColumn(
            "neg_before", F.sum("neg").over(block_window) - F.col("neg")
        )
        .groupBy(*by, "block")
        .agg(
            F.sum("pos").alias("pos"),
            F.sum("neg").alias("neg"),
            F.sum(_concordant_pairs()).alias("inner_wins"),
        )
    )
    return _auc_from_blocks(blocks, by)


def _roc_steps(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Downsample each group's ROC curve to at most 1,100 steps, numbered by ascending score.

    A step holds the class counts for a range of adjacent scores. Each score is assigned by the midpoint
    of its curve segment, so a long segment is never merged with its neighbours.
    """
    score_counts = running_counts(
        _filter_valid_scores(scored),
        by,
        ["probability"],
        {**_class_counts(), "scores": F.max(F.lit(1))},
    )
    curve_position = F.expr(
        "((pos_before + pos / 2) / greatest(pos_total, 1) + (neg_before + neg / 2) / greatest(neg_total, 1)) / 2"
    )
    rank_step = integer_divide(
        F.col("scores_before") * STEPS_BY_RANK, F.col("scores_total")
    )
    step = F.when(
        F.col("scores_total") <= EXACT_CURVE_SCORES, F.col("scores_before")
    ).otherwise(rank_step + F.floor(curve_position * STEPS_BY_LENGTH))
    return score_counts.groupBy(*by, step.alias("step")).agg(
        *(F.sum(name).alias(name) for name in ("pos", "neg")),
        *(
            F.min(name).alias(name)
            for name in ("pos_before", "neg_before", "pos_total", "neg_total")
        ),
    )


def roc_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ROC points ``(fpr, tpr)``, downsampled to about 1,000, and their ``auc``.

    Groups with only one class are omitted.
    """
    steps = _roc_steps(scored, by).where("pos_total > 0 AND neg_total > 0")
    group_window = Window.partitionBy(*by)
    points = steps.select(
        *by,
        F.row_number().over(group_window.orderBy(F.desc("step"))).alias("point_no"),
        F.expr("(neg_total - neg_before) / neg_total").alias("fpr"),
        F.expr("(pos_total - pos_before) / pos_total").alias("tpr"),
        (
            F.sum(_concordant_pairs()).over(group_window)
            / F.col("pos_total")
            / F.col("neg_total")
        ).alias("auc"),
    )
    point = F.struct("point_no", "fpr", "tpr")
    origin = F.struct(
        F.lit(0).alias("point_no"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    with_origin = F.when(F.col("point_no") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return points.select(*by, F.inline(with_origin), "auc")


def bootstrap_auc(
    scored: DataFrame, by: Sequence[str], n_resamples: int = 200, seed: int = SEED
) -> DataFrame:
    """Compute each group's exact ``auc`` and its 95% bootstrap confidence interval, ``auc_low`` to ``auc_high``.

    The Poisson bootstrap samples each row independently with replacement, so each score block
    is resampled separately and the blocks are combined as in :func:`roc_auc`.
    """
    keys = [*by, "block"]
    score_counts = blocked_counts(
        _filter_valid_scores(scored), by, ["probability"], _class_counts()
    )
    stats_schema = StructType.fromDDL(
        ", ".join(["resample int", *(f"{name} double" for name in BLOCK_COUNTS)])
    )
    schema = StructType([*score_counts.select(keys).schema, *stats_schema])
    blocks = (
        score_counts.withColumn("seed", F.xxhash64(F.lit(seed), *keys))
        .groupBy(*keys)
        .applyInArrow(lambda block: resample_block(block, keys, n_resamples), schema)
    )

    def get_observed(value: Column) -> Column:
        return F.max(F.when(F.col("resample") == 0, value))

    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    resampled_auc = F.when(F.col("resample") > 0, F.col("auc"))
    has_interval = (
        get_observed(F.least(n_positive, n_negative)) >= MIN_BOOTSTRAP_CLASS_ROWS
    )
    return (
        _auc_from_blocks(blocks, [*by, "resample"])
        .groupBy(*by)
        .agg(
            get_observed(n_positive + n_negative).cast("bigint").alias("n_rows"),
            get_observed(F.col("auc")).alias("auc"),
            F.when(has_interval, F.percentile(resampled_auc, 0.025)).alias("auc_low"),
            F.when(has_interval, F.percentile(resampled_auc, 0.975)).alias("auc_high"),
        )
    )


def best_cutoff(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the cutoff that maximizes balanced accuracy when scores at or above it are predicted as 1.

    Candidates are compared as integers, so ties are exact and resolve to the highest cutoff.
    """
    score_counts = running_counts(
        _filter_valid_scores(scored), by, ["probability"], _class_counts()
    )
    candidate = F.struct(
        F.expr(
            "CAST(pos_total - pos_before AS DECIMAL(18)) * neg_total + CAST(neg_before AS DECIMAL(18)) * pos_total"
        ).alias("merit"),
        F.col("probability").alias("cutoff"),
        F.expr("(pos_total - pos_before) / pos_total").alias("recall_positive"),
        F.expr("neg_before / neg_total").alias("recall_negative"),
    )
    return (
        score_counts.where("pos_total > 0 AND neg_total > 0")
        .groupBy(*by)
        .agg(F.max(candidate).alias("best"))
        .select(*by, "best.cutoff", "best.recall_positive", "best.recall_negative")
        .withColumn(
            "balanced_accuracy", F.expr("(recall_positive + recall_negative) / 2")
        )
    )


def average_precision(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean precision at each positive row's score, with ``base_rate`` as the random baseline.

    Unlike ROC AUC, it is insensitive to how the many easy negatives are ordered among the low scores.
    """
    score_counts = running_counts(
        _filter_valid_scores(scored), by, ["probability"], _class_counts()
    )
    precision_at_score = F.expr(
        "(pos_total - pos_before) / (pos_total - pos_before + neg_total - neg_before)"
    )
    return score_counts.groupBy(*by).agg(
        F.expr("sum(pos + neg) AS n_rows"),
        F.expr("sum(pos) / sum(pos + neg) AS base_rate"),
        F.try_divide(F.sum(F.col("pos") * precision_at_score), F.sum("pos")).alias(
            "average_precision"
        ),
    )


def threshold_sweep(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision and recall when predicting 1 above each whole-percent threshold.

    Each row is counted once, at the lowest threshold it does not exceed. The 101 confusion matrices
    are running totals of that histogram.
    """
    nearest_pct = F.floor(F.col("probability") * 100 + 0.5).cast("int")
    threshold_pct = nearest_pct + (F.col("probability") > nearest_pct / 100.0).cast(
        "int"
    )
    histogram = scored.groupBy(*by, threshold_pct.alias("threshold_pct")).agg(
        *(count.alias(name) for name, count in _class_counts().items())
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy("threshold_pct")
    fn = F.sum("pos").over(cumulative_window)
    tn = F.sum("neg").over(cumulative_window)
    counts = fill_missing_cells(
        histogram, by, [{"threshold_pct": pct} for pct in range(101)], ["pos", "neg"]
    ).select(
        *by,
        "threshold_pct",
        (F.sum("pos").over(group_window) - fn).alias("tp"),
        (F.sum("neg").over(group_window) - tn).alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
    )
    tp = F.col("tp")
    return counts.withColumns(
        {
            "precision": precision(tp, tp + F.col("fp")),
            "recall": recall(tp, tp + F.col("fn")),
        }
    )


def _probability_bin(n_bins: int) -> Column:
    """Return the probability's equal-width bin index. A probability of 1 falls in the last bin."""
    return F.least(F.floor(F.col("probability") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )


def score_stability(
    scored: DataFrame, by: Sequence[str], is_baseline: Column, n_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (``psi``) of non-baseline probabilities against the baseline.

    Labels are not required. The index is null unless a group has both baseline and non-baseline rows.
    """
    baseline_bin = F.when(is_baseline, F.col("band"))
    other_bin = F.when(~is_baseline, F.col("band"))
    return (
        scored.withColumn("band", _probability_bin(n_bins))
        .groupBy(*by)
        .agg(
            F.count(baseline_bin).alias("n_baseline"),
            F.count(other_bin).alias("n_other"),
            bin_shares(baseline_bin, n_bins).alias("expected"),
            bin_shares(other_bin, n_bins).alias("shares"),
        )
        .select(
            *by,
            "n_baseline",
            "n_other",
            population_stability_index(F.col("shares"), F.col("expected")).alias("psi"),
        )
    )


def calibration(scored: DataFrame, by: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Compute mean probability, observed rate, Brier score and log loss per equal-width probability bin."""
    probability = F.col("probability")
    label = F.col("label")
    true_class_probability = F.when(label == 1, probability).otherwise(1 - probability)
    return scored.groupBy(*by, _probability_bin(n_bins).alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.avg(probability).alias("mean_probability"),
        F.avg(label).alias("actual_rate"),
        F.avg((probability - label) * (probability - label)).alias("brier"),
        F.avg(-F.log(F.greatest(true_class_probability, F.lit(MIN_PROBABILITY)))).alias(
            "log_loss"
        ),
    )


def gains_by_decile(scored: DataFrame, by: Sequence[str], key_col: str) -> DataFrame:
    """Compute cumulative recall and lift per decile, ranking by descending score and breaking ties by ``key_col``.

    Rows that share a key are duplicates. They occupy one contiguous rank range, which is then split
    across the deciles it overlaps.
    """
    ranked = running_counts(
        _filter_valid_scores(scored).withColumn("descending", -F.col("probability")),
        by,
        ["descending", key_col],
        {"n": F.count("*"), "pos": F.count_if(F.col("label") == 1)},
    )
    decile_index = F.expr(
        "explode(sequence(10 * n_before DIV n_total, 10 * (n_before + n - 1) DIV n_total))"
    )
    # Each decile starts at rank ceil(tenth * n_total / 10).
    start = F.expr("greatest(n_before, (tenth * n_total + 9) DIV 10)")
    end = F.expr("least(n_before + n, ((tenth + 1) * n_total + 9) DIV 10)")
    deciles = (
        ranked.withColumn("tenth", decile_index)
        .withColumn("places", end - start)
        .where("places > 0")
        .groupBy(*by, (F.col("tenth") + 1).cast("int").alias("decile"))
        .agg(
            F.sum("places").alias("n_rows"),
            F.sum(F.when(F.col("pos") > 0, F.col("places")).otherwise(0)).alias(
                "n_positive"
            ),
            (0.0 - F.max("descending")).alias("min_probability"),
            F.max("n_total").alias("n_total"),
            F.max("pos_total").alias("pos_total"),
        )
    )
    cumulative_positives = F.sum("n_positive").over(
        Window.partitionBy(*by).orderBy("decile")
    )
    return deciles.withColumns(
        {
            "cumulative_recall": recall(cumulative_positives, F.col("pos_total")),
            "lift": F.expr("try_divide(n_positive / n_rows, pos_total / n_total)"),
        }
    ).drop("n_total", "pos_total")
