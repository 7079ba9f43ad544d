"""Every job with an exact result gives the same rows as its DuckDB statement."""

import pytest

from exitcast.plans import (
    archive,
    archive_sql,
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    recalibration,
    recalibration_sql,
    serving,
    serving_sql,
)
from exitcast.runtime import map_concurrently
from exitcast.streaming import (
    companies,
    final_tables_sql,
    ingest,
    monitoring,
    outcomes,
    scoring,
)
from tests.support.compare import assert_matches_sql

SQL_BY_JOB = {
    exports.load_startup_csv: exports_sql.LOADED_LINES,
    exports.infer_csv_schema: exports_sql.TYPES_BY_FILE,
    preparation.modelling_table: preparation_sql.MODELLING_TABLE,
    preparation.modelling_table_schema: preparation_sql.MODELLING_COLUMNS,
    preparation.validate_startups: preparation_sql.RULE_VIOLATIONS,
    preparation.impute_and_encode: preparation_sql.PREPARED_COMPANIES,
    preparation.assemble_features: preparation_sql.FEATURE_VECTORS,
    preparation.preview_examples: preparation_sql.FIRST_EXAMPLES,
    preparation.seeded_split: preparation_sql.SEEDED_SPLIT,
    preparation.split_counts: preparation_sql.SPLIT_COUNTS,
    preparation.split_leakage: preparation_sql.SPLIT_LEAKAGE,
    profiling.class_balance: profiling_sql.CLASS_BALANCE,
    profiling.column_profile: profiling_sql.COLUMN_PROFILE,
    profiling.profile_by_class: profiling_sql.CLASS_CONTRAST,
    profiling.class_balance_by_segment: profiling_sql.RATES_BY_SEGMENT,
    profiling.feature_correlations: profiling_sql.CORRELATIONS,
    profiling.best_split_per_feature: profiling_sql.BEST_SPLITS,
    profiling.feature_drift: profiling_sql.MONTHLY_DRIFT,
    serving.score_with_saved_trees: serving_sql.TREE_SCORES,
    serving.score_with_saved_logistic: serving_sql.LOGISTIC_SCORES,
    serving.saved_tree_importances: serving_sql.TREE_IMPORTANCES,
    serving.saved_tree_leaf_report: serving_sql.LEAF_REPORT,
    serving.logistic_reason_codes: serving_sql.REASON_CODES,
    serving.top_prospects: serving_sql.TOP_PROSPECTS,
    serving.compare_saved_models: serving_sql.MODEL_COMPARISON,
    serving.backtest_saved_models: serving_sql.BACKTEST_SCORES,
    evaluation.evaluation_report: evaluation_sql.FULL_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.accuracy_by_run: evaluation_sql.ACCURACY,
    evaluation.precision_recall_by_class: evaluation_sql.CLASS_METRICS,
    evaluation.weighted_precision: evaluation_sql.WEIGHTED_PRECISION,
    evaluation.roc_auc: evaluation_sql.ROC_AREA,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.live_score_drift: evaluation_sql.LIVE_SCORE_DRIFT,
    evaluation.sort_predictions: evaluation_sql.SORTED_PREDICTIONS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.best_threshold: evaluation_sql.BEST_CUTOFF,
    evaluation.calibration_table: evaluation_sql.CALIBRATION,
    evaluation.gains_by_decile: evaluation_sql.GAINS,
    evaluation.paired_model_comparison: evaluation_sql.PAIRED_COMPARISON,
    evaluation.metrics_by_segment: evaluation_sql.SEGMENT_METRICS,
    evaluation.late_outcome_evaluation: evaluation_sql.LIVE_RESULTS,
    recalibration.recalibrate_live_scores: recalibration_sql.CALIBRATED_LIVE_SCORES,
    archive.read_report_archive: archive_sql.ARCHIVED_METRICS,
    archive.audit_report_archive: archive_sql.AUDIT,
    archive.importance_across_reports: archive_sql.AGGREGATED_IMPORTANCES,
    ingest.stream_csv_ingest: final_tables_sql.FILE_COUNTS,
    scoring.stream_score_updates: final_tables_sql.UPDATE_SCORES,
    scoring.stream_latest_scores: final_tables_sql.LATEST_SCORES,
    monitoring.stream_daily_confusion: final_tables_sql.DAILY_CONFUSION,
    monitoring.stream_monthly_profile: final_tables_sql.MONTHLY_PROFILE,
    outcomes.stream_match_outcomes: final_tables_sql.MATCHED_OUTCOMES,
    companies.upsert_modelling_table: final_tables_sql.CURRENT_MODELLING_TABLE,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_statement(spark, data_dir, awkward_dir, empty_dir, job):
    """On the samples, on damaged tables and on empty ones, side by side to save time."""

    def check(folder: str) -> None:
        try:
            assert_matches_sql(job(spark, folder), folder, SQL_BY_JOB[job])
        except Exception as failure:
            failure.add_note(f"on the tables in {folder}")
            raise

    map_concurrently(spark, check, [data_dir, awkward_dir, empty_dir])
