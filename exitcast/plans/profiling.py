"""Exploratory profiling of the company table before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.functions.columns import normalize_segment, utc_month
from exitcast.operators import profile
from exitcast.operators.distributions import best_splits, population_stability
from exitcast.operators.prepare import labelled_examples, filter_trainable_rows
from exitcast.sources.tables import read_table
from exitcast.spec import FEATURES, LABEL, MAX_BINS, NUMERIC_FEATURES


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label value, including null and invalid labels."""
    return profile.class_balance(read_table(spark, data_dir, "startups"), LABEL)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, standard deviation and range for each feature and the label."""
    return profile.profile(read_table(spark, data_dir, "startups"), [*FEATURES, LABEL])


def profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's standardised mean difference between closed and acquired companies."""
    contrast_df = profile.class_contrast(
        read_table(spark, data_dir, "startups"), FEATURES, LABEL
    )
    return contrast_df.toDF(
        "feature",
        "n_closed",
        "n_acquired",
        "mean_closed",
        "mean_acquired",
        "standardised_gap",
    )


def class_balance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acquisition rate by state, by category, by both and overall.

    Rows are pre-aggregated by their raw codes, so normalisation and the cube only process the counts.
    """
    counts_df = (
        read_table(spark, data_dir, "startups")
        .groupBy("state_code", "category_code", LABEL)
        .count()
    )
    segments_df = counts_df.withColumns(
        {
            "state": normalize_segment("state_code"),
            "category": normalize_segment("category_code"),
        }
    )
    grain = F.get(
        F.lit(["state_category", "state", "category", "total"]),
        F.grouping_id().cast("int"),
    )
    return (
        segments_df.cube("state", "category")
        .agg(
            grain.alias("grain"),
            F.expr(f"sum(if({LABEL} = 1, count, 0)) AS n_acquired"),
            F.expr(f"sum(if({LABEL} = 0, count, 0)) AS n_closed"),
            F.expr(f"sum(if({LABEL} IN (0, 1), 0, count)) AS n_other"),
        )
        .fillna("all", ["state", "category"])
        .select("grain", "state", "category", "n_acquired", "n_closed", "n_other")
        .withColumn(
            "acquired_rate", F.expr("try_divide(n_acquired, n_acquired + n_closed)")
        )
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label on the labelled examples."""
    return profile.correlations(
        filter_trainable_rows(read_table(spark, data_dir, "startups")),
        [*FEATURES, LABEL],
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boundaries of 32 approximate quantile bins for each non-binary feature."""
    return profile.quantile_cuts(
        read_table(spark, data_dir, "startups"), NUMERIC_FEATURES, MAX_BINS
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish keys and flags from measures."""
    return profile.distinct_profile(read_table(spark, data_dir, "startups"))


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best single split for each feature by searching all of its thresholds."""
    splits_df = best_splits(
        labelled_examples(read_table(spark, data_dir, "startups")), FEATURES
    )
    return splits_df.withColumnsRenamed(
        {"positive_left": "acquired_left", "positive_right": "acquired_right"}
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) for monthly updates against the company table."""
    updates_df = (
        read_table(spark, data_dir, "startup_updates")
        .where(~F.col("is_deleted"))
        .select("update_id", utc_month("changed_at").alias("month_start"), *FEATURES)
        .distinct()
    )
    return population_stability(
        read_table(spark, data_dir, "startups"), updates_df, FEATURES, "month_start"
    )
