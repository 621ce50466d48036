"""Check each plan that can be expressed in SQL against its reference query, run by DuckDB on the same tables."""

import pytest

from cardsift.plans import (
    alerts,
    alerts_sql,
    custom,
    custom_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    lake,
    lake_sql,
    monitoring,
    monitoring_sql,
    publishing,
    publishing_sql,
    screening,
    screening_sql,
)
from tests.support import assert_same_table

PLAN_TO_SQL = {
    publishing.history_csv_load: publishing_sql.HISTORY_CSV_LOAD_SQL,
    publishing.history_csv_infer_types: publishing_sql.HISTORY_CSV_INFER_TYPES_SQL,
    publishing.publish_audit: publishing_sql.PUBLISH_AUDIT_SQL,
    publishing.publish_reconciliation: publishing_sql.PUBLISH_RECONCILIATION_SQL,
    publishing.consumer_lag: publishing_sql.CONSUMER_LAG_SQL,
    publishing.topic_partition_summary: publishing_sql.PARTITION_SUMMARY_SQL,
    publishing.rejected_messages: publishing_sql.REJECTED_MESSAGES_SQL,
    publishing.message_field_census: publishing_sql.MESSAGE_FIELD_CENSUS_SQL,
    publishing.label_conversion_audit: publishing_sql.LABEL_CONVERSION_AUDIT_SQL,
    screening.rule_alert_job: screening_sql.RULE_ALERTS_SQL,
    screening.model_alert_job: screening_sql.MODEL_ALERTS_SQL,
    screening.alerts_union: screening_sql.ALERTS_UNION_SQL,
    screening.custom_rule_alerts: screening_sql.EXAMPLE_RULE_ALERTS_SQL,
    screening.custom_scorer_alerts: screening_sql.DEVIATION_ALERTS_SQL,
    screening.stream_alert_dedup: screening_sql.FIRST_TIME_ALERTS_SQL,
    screening.model_disagreement: screening_sql.MODEL_DISAGREEMENT_SQL,
    screening.scored_stream_multi_sink: screening_sql.HOURLY_SCORING_SQL,
    screening.screening_fanout_job: screening_sql.SCREENED_COUNTS_SQL,
    alerts.alert_feed_job: alerts_sql.ALERT_FEED_SQL,
    alerts.alert_feed_resume: alerts_sql.RESUMED_FEED_SQL,
    alerts.alert_case_upsert: alerts_sql.ALERT_CASES_SQL,
    alerts.missed_rule_alerts: alerts_sql.MISSED_RULE_ALERTS_SQL,
    alerts.alert_outcomes: alerts_sql.ALERT_OUTCOMES_SQL,
    monitoring.stream_alert_rate: monitoring_sql.ALERT_RATE_SQL,
    monitoring.stream_model_quality: monitoring_sql.MODEL_QUALITY_SQL,
    monitoring.stream_feature_shift: monitoring_sql.FEATURE_SHIFT_SQL,
    monitoring.stream_alert_bursts: monitoring_sql.ALERT_BURSTS_SQL,
    monitoring.stream_late_messages: monitoring_sql.LATE_MESSAGES_SQL,
    lake.archive_job: lake_sql.ARCHIVED_ROWS_SQL,
    lake.unlabelled_archive_job: lake_sql.UNLABELLED_ARCHIVE_SQL,
    lake.lake_label_correction_job: lake_sql.CORRECTED_ROWS_SQL,
    evaluation.model_export_job: evaluation_sql.EXPORTED_SCORES_SQL,
    lake.archive_text_job: lake_sql.ARCHIVED_LINES_SQL,
    lake.object_store_copy: lake_sql.HOURLY_CELLS_SQL,
    lake.archive_fields_job: lake_sql.ARCHIVED_FIELDS_SQL,
    lake.lake_text_migration: lake_sql.MIGRATED_ROWS_SQL,
    lake.lake_compaction: lake_sql.COMPACTED_HOURS_SQL,
    lake.lake_deduplicate: lake_sql.DEDUPLICATED_ROWS_SQL,
    lake.lake_rescore_backfill: lake_sql.BACKFILLED_ALERTS_SQL,
    lake.lake_hourly_summary: lake_sql.HOURLY_SUMMARY_SQL,
    lake.lake_quality_profile: lake_sql.QUALITY_PROFILE_SQL,
    lake.review_queue: lake_sql.REVIEW_QUEUE_SQL,
    lake.feature_drift: lake_sql.FEATURE_DRIFT_SQL,
    features.training_set_audit: features_sql.TRAINING_SET_AUDIT_SQL,
    features.training_set_merge: features_sql.TRAINING_TABLE_SQL,
    features.assemble_features: features_sql.FEATURE_VECTORS_SQL,
    features.feature_moments: features_sql.FEATURE_MOMENTS_SQL,
    features.scale_unit_variance: features_sql.UNIT_VARIANCE_SQL,
    features.scale_zscore: features_sql.Z_SCORE_SQL,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS_SQL,
    features.best_split_per_feature: features_sql.BEST_SPLITS_SQL,
    features.gini_tree_growth: features_sql.GINI_TREE_SQL,
    evaluation.model_batch_score: evaluation_sql.BATCH_SCORES_SQL,
    evaluation.rule_vs_model_quality: evaluation_sql.RULE_AND_MODEL_QUALITY_SQL,
    evaluation.amount_threshold_sweep: evaluation_sql.AMOUNT_THRESHOLD_SWEEP_SQL,
    evaluation.model_cutoff_sweep: evaluation_sql.CUTOFF_SWEEP_SQL,
    evaluation.cutoff_cost_curve: evaluation_sql.CUTOFF_COSTS_SQL,
    evaluation.model_ranking_quality: evaluation_sql.RANKING_QUALITY_SQL,
    evaluation.model_calibration: evaluation_sql.CALIBRATION_SQL,
    evaluation.alert_explanations: evaluation_sql.ALERT_EXPLANATIONS_SQL,
    evaluation.alert_reason_trend: evaluation_sql.ALERT_REASON_TREND_SQL,
    evaluation.feature_ablation: evaluation_sql.FEATURE_ABLATION_SQL,
    lake.rejected_messages_recovery_job: lake_sql.RECOVERED_MESSAGES_SQL,
    lake.recovered_message_alerts: lake_sql.LATE_ALERTS_SQL,
    custom.scorer_failure_quarantine: custom_sql.QUARANTINE_VERDICTS_SQL,
    custom.quarantine_retry_job: custom_sql.RETRIED_FAILURES_SQL,
    custom.custom_map_stream: custom_sql.OUTLYING_COMPONENTS_SQL,
}


@pytest.mark.parametrize("plan", PLAN_TO_SQL, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, tables, plan):
    assert_same_table(plan(spark, tables.folder), tables.query(PLAN_TO_SQL[plan]))
