"""Check that every job expressible in SQL matches its reference query on sample and edge-case data."""

import pytest

from buyodds.plans import (
    evaluation,
    evaluation_sql,
    events,
    events_sql,
    ingest,
    ingest_sql,
    networks,
    networks_sql,
    order_columns,
    order_columns_sql,
    order_statistics,
    order_statistics_sql,
    selection,
    selection_sql,
    streams,
    streams_sql,
    user_tables,
    user_tables_sql,
)
from tests.support import assert_tables_equal, run_sql

DEFINITIONS = {
    user_tables.input_integrity_report: user_tables_sql.INPUT_INTEGRITY,
    user_tables.user_feature_table: user_tables_sql.USER_FEATURE_TABLE,
    user_tables.scoring_feature_table: user_tables_sql.SCORING_FEATURE_TABLE,
    user_tables.perceptron_input_vectors: user_tables_sql.PERCEPTRON_INPUT_VECTORS,
    user_tables.hybrid_model_inputs: user_tables_sql.HYBRID_MODEL_INPUTS,
    user_tables.write_feature_sample: user_tables_sql.FEATURE_SAMPLE,
    events.split_event_codes: events_sql.SPLIT_EVENT_CODES,
    events.token_vocabulary: events_sql.TOKEN_VOCABULARY,
    events.user_token_counts: events_sql.USER_TOKEN_COUNTS,
    events.vocabulary_alignment_report: events_sql.VOCABULARY_ALIGNMENT,
    events.event_sequences: events_sql.EVENT_SEQUENCES,
    events.padded_sequences: events_sql.PADDED_SEQUENCES,
    events.active_users: events_sql.ACTIVE_USERS,
    ingest.ingest_attribute_files: ingest_sql.ACCEPTED_ATTRIBUTE_LINES,
    ingest.ingest_log_files: ingest_sql.ACCEPTED_LOG_LINES,
    ingest.ingest_label_files: ingest_sql.ACCEPTED_LABEL_LINES,
    ingest.delivery_quality_report: ingest_sql.LINE_OUTCOMES,
    ingest.delivery_feature_table: ingest_sql.DELIVERY_FEATURE_TABLE,
    ingest.merge_event_counts: ingest_sql.MERGED_EVENT_COUNTS,
    order_columns.prune_columns: order_columns_sql.PRUNED_COLUMNS,
    order_columns.sentinel_to_null: order_columns_sql.SENTINELS_AS_NULL,
    order_columns.combine_column_families: order_columns_sql.FAMILY_TOTALS,
    order_columns.one_hot_fixed_classes: order_columns_sql.WATCH_LIST_INDICATORS,
    order_columns.recode_values: order_columns_sql.RECODED_VALUES,
    order_columns.recode_numeric_values: order_columns_sql.RECODED_NUMBERS,
    order_columns.imputation_fill_values: order_columns_sql.FILL_VALUES,
    order_columns.impute_missing: order_columns_sql.FILLED_ORDERS,
    order_columns.apply_saved_feature_state: order_columns_sql.SHAPED_NEW_ORDERS,
    order_statistics.value_counts: order_statistics_sql.VALUE_COUNTS,
    order_statistics.text_value_counts: order_statistics_sql.TEXT_VALUE_COUNTS,
    order_statistics.column_profile: order_statistics_sql.COLUMN_PROFILE,
    order_statistics.feature_trend: order_statistics_sql.FEATURE_TREND,
    selection.drop_constant_columns: selection_sql.CONSTANT_COLUMNS,
    selection.pearson_filter: selection_sql.LABEL_CORRELATIONS,
    selection.count_feature_screening: selection_sql.COUNT_CORRELATIONS,
    selection.screened_user_features: selection_sql.SCREENED_FEATURES,
    selection.feature_auc_ks: selection_sql.SINGLE_FEATURE_POWER,
    selection.scoring_feature_shift: selection_sql.FEATURE_SHIFT,
    networks.score_with_supplied_model: networks_sql.POSITION_WEIGHTED_SCORES,
    evaluation.evaluation_report: evaluation_sql.EVALUATION_SUMMARY,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.roc_interpolated: evaluation_sql.INTERPOLATED_ROC,
    evaluation.pooled_auc_ks: evaluation_sql.POOLED_AUC_KS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.operating_point: evaluation_sql.OPERATING_POINT,
    evaluation.pass_ratio_cuts: evaluation_sql.PASS_RATIO_CUTS,
    evaluation.score_errors: evaluation_sql.SCORE_ERRORS,
    evaluation.blend_weight_search: evaluation_sql.BLEND_WEIGHT_SEARCH,
    evaluation.blend_scores: evaluation_sql.BLENDED_SCORES,
    evaluation.append_run_history: evaluation_sql.RUN_HISTORY,
    evaluation.write_predictions: evaluation_sql.PUBLISHED_PREDICTIONS,
    streams.stream_event_counts: streams_sql.USER_COUNTS,
    streams.stream_daily_token_counts: streams_sql.DAILY_COUNTS,
    streams.stream_recent_sequences: streams_sql.RECENT_SEQUENCES,
    streams.stream_threshold_sweep: streams_sql.CONFUSION_COUNTS,
    streams.stream_impute_new_orders: streams_sql.FILLED_NEW_ORDERS,
}


@pytest.mark.parametrize("job", DEFINITIONS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_data, job):
    assert_tables_equal(job(spark, any_data), run_sql(any_data, DEFINITIONS[job]))
