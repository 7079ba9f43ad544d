"""Data preparation jobs for the company table: column selection, validation, feature assembly and splitting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.functions.columns import is_binary_label
from exitcast.operators import impute, prepare, split
from exitcast.operators.validation import summarize_rule_violations, find_invalid_rows
from exitcast.plans.workflows import company_examples
from exitcast.runtime import collect_at_most, new_scratch_path, create_local_df
from exitcast.sources.storage import literal, write_table
from exitcast.sources.tables import read_table
from exitcast.spec import CODE_FLAGS, FEATURES, KEY_COLUMNS, LABEL, RAW_FEATURES, SEED

FILL_VALUES_SCHEMA = "feature string, fill_value double"


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all company rows with descriptive columns dropped, keys kept and the label cast to double."""
    return prepare.cast_label(
        prepare.drop_leading(read_table(spark, data_dir, "startups"), keep=KEY_COLUMNS),
        LABEL,
    )


def modelling_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the modelling columns in order, with their types and whether they contain nulls."""
    return prepare.schema_table(
        prepare.drop_leading(read_table(spark, data_dir, "startups"))
    )


def run_validation(companies: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine rows unusable for modelling with the rules they violate, and count all rule violations."""
    write_table(find_invalid_rows(companies), quarantine_path)
    return summarize_rule_violations(companies)


def validate_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count and first failing row for each validation rule."""
    return run_validation(
        read_table(spark, data_dir, "startups"), new_scratch_path(spark, "quarantine")
    )


def _prepare_companies(
    companies: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    return impute.impute_features(impute.encode_flags(companies), fill_values)


def run_preparation(
    companies: DataFrame, output_dir: str, seed: int = SEED
) -> DataFrame:
    """Build 30 finite features per company row using one-hot encoding and median imputation.

    Rows are split by company, and medians are computed on the training split only to avoid leakage.
    The input does not need state or category flags. Writes the ``prepared`` and ``fill_values``
    tables, overwriting previous output.
    """
    prepare.require_columns(
        companies, [*KEY_COLUMNS, *CODE_FLAGS, *RAW_FEATURES, LABEL]
    )
    split_df = split.split_seeded(companies, seed=seed, key="startup_id")
    fill_values = impute.lower_medians(split_df.where(split.is_train()), RAW_FEATURES)
    features_df = prepare.cast_label(
        _prepare_companies(split_df, fill_values), LABEL
    ).select(*KEY_COLUMNS, "split", "features", "n_filled", "label")
    prepared_df = write_table(features_df, f"{output_dir}/prepared")
    fill_values_df = create_local_df(
        companies.sparkSession, fill_values.items(), FILL_VALUES_SCHEMA
    )
    write_table(fill_values_df.coalesce(1), f"{output_dir}/fill_values")
    return prepared_df


def prepare_new_rows(
    companies: DataFrame, preparation_dir: str, output_path: str
) -> DataFrame:
    """Prepare new company rows using the fill values saved by ``run_preparation``.

    The input needs no label or flags. The output contains the key columns, ``features`` and ``n_filled``.
    """
    fill_values_df = companies.sparkSession.read.schema(FILL_VALUES_SCHEMA).parquet(
        f"{literal(preparation_dir)}/fill_values"
    )
    fill_values = dict(collect_at_most(fill_values_df, len(FEATURES), "fill values"))
    return write_table(
        _prepare_companies(companies, fill_values).select(
            *KEY_COLUMNS, "features", "n_filled"
        ),
        output_path,
    )


def impute_and_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company row with its encoded and imputed features and the number of imputed values."""
    return run_preparation(
        read_table(spark, data_dir, "startups"), new_scratch_path(spark, "preparation")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and unvalidated label for each row whose features are all finite."""
    assembled_df = prepare.assemble_features(
        read_table(spark, data_dir, "startups"), FEATURES, on_invalid="skip"
    )
    return prepare.project(
        prepare.cast_label(assembled_df, LABEL), [*KEY_COLUMNS, "features", "label"]
    )


def preview_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 labelled examples in load order."""
    return prepare.preview(
        prepare.labelled_examples(
            read_table(spark, data_dir, "startups"), keep=KEY_COLUMNS
        ),
        ["row_id"],
    )


def seeded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to the standard 70/30 train/test split, keeping each company's rows together."""
    return split.split_seeded(
        read_table(spark, data_dir, "startups").select(*KEY_COLUMNS), key="startup_id"
    )


def unseeded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random row-level 70/30 split with the seed needed to reproduce it."""
    return split.split_unseeded(
        read_table(spark, data_dir, "startups").select(*KEY_COLUMNS), key="row_id"
    ).drop("bucket")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples, companies and acquisitions in the standard train and test splits."""
    counts_df = split.split_counts(company_examples(spark, data_dir), "startup_id")
    return counts_df.select(
        "split",
        "n_rows",
        F.col("n_keys").alias("n_companies"),
        F.col("n_positive").alias("n_acquired"),
        F.try_divide("n_positive", "n_rows").alias("acquired_share"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 70/30 split stratified by label, preserving the ratio of acquired to closed companies."""
    labelled_df = (
        read_table(spark, data_dir, "startups")
        .where(is_binary_label(LABEL))
        .select(*KEY_COLUMNS, F.col(LABEL).alias("label"))
    )
    return split.split_stratified(labelled_df, "label", "row_id")


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test examples that also appear in the training set, for row-level and company-level splits."""
    return split.measure_leakage(
        prepare.labelled_examples(
            read_table(spark, data_dir, "startups"), keep=KEY_COLUMNS
        ),
        KEY_COLUMNS,
    )
