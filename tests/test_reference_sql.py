"""Each job compared with its reference SQL run by DuckDB over the same tables (sf0.01)."""

import pytest

from stemline.plans import keyed, landed, messages, models, streams
from tests.oracle import assert_same

CASES = {
    "cast_measurements": (landed.cast_measurements, landed.CAST_MEASUREMENTS_SQL),
    "validate_observations": (landed.validate_observations, landed.VALIDATE_OBSERVATIONS_SQL),
    "dedupe_landed_observations": (landed.dedupe_landed_observations, landed.DEDUPE_LANDED_OBSERVATIONS_SQL),
    "landed_batch_report": (landed.landed_batch_report, landed.LANDED_BATCH_REPORT_SQL),
    "feature_summary_by_label": (landed.feature_summary_by_label, landed.FEATURE_SUMMARY_BY_LABEL_SQL),
    "assemble_feature_vectors": (landed.assemble_feature_vectors, landed.ASSEMBLE_FEATURE_VECTORS_SQL),
    "categorical_feature_codes": (landed.categorical_feature_codes, landed.CATEGORICAL_FEATURE_CODES_SQL),
    "decision_stump": (models.decision_stump, models.DECISION_STUMP_SQL),
    "naive_bayes_holdout_predictions": (models.naive_bayes_holdout_predictions,
                                        models.NAIVE_BAYES_HOLDOUT_PREDICTIONS_SQL),
    "confusion_matrix": (models.confusion_matrix, models.CONFUSION_MATRIX_SQL),
    "accuracy_by_station": (models.accuracy_by_station, models.ACCURACY_BY_STATION_SQL),
    "per_label_precision_recall": (models.per_label_precision_recall, models.PER_LABEL_PRECISION_RECALL_SQL),
    "naive_bayes_model_parameters": (models.naive_bayes_model_parameters, models.NAIVE_BAYES_MODEL_PARAMETERS_SQL),
    "naive_bayes_class_probabilities": (models.naive_bayes_class_probabilities,
                                        models.NAIVE_BAYES_CLASS_PROBABILITIES_SQL),
    "least_confident_predictions": (models.least_confident_predictions, models.LEAST_CONFIDENT_PREDICTIONS_SQL),
    "daily_retrain_naive_bayes": (models.daily_retrain_naive_bayes, models.DAILY_RETRAIN_NAIVE_BAYES_SQL),
}


CASES.update({
    "build_clean_training_table": (landed.build_clean_training_table, landed.BUILD_CLEAN_TRAINING_TABLE_SQL),
    "recover_batched_readings": (messages.recover_batched_readings, messages.RECOVER_BATCHED_READINGS_SQL),
    "message_payloads": (messages.message_payloads, messages.MESSAGE_PAYLOADS_SQL),
    "message_row_ids": (messages.message_row_ids, messages.MESSAGE_ROW_IDS_SQL),
    "dedupe_replayed_messages": (messages.dedupe_replayed_messages, messages.DEDUPE_REPLAYED_MESSAGES_SQL),
    "partition_offset_ranges": (messages.partition_offset_ranges, messages.PARTITION_OFFSET_RANGES_SQL),
    "offset_gaps": (messages.offset_gaps, messages.OFFSET_GAPS_SQL),
    "late_message_report": (messages.late_message_report, messages.LATE_MESSAGE_REPORT_SQL),
    "top_stations_by_messages": (messages.top_stations_by_messages, messages.TOP_STATIONS_BY_MESSAGES_SQL),
    "label_distribution": (messages.label_distribution, messages.LABEL_DISTRIBUTION_SQL),
    "quarantine_bad_messages": (messages.quarantine_bad_messages, messages.QUARANTINE_BAD_MESSAGES_SQL),
    "ingest_errors_per_hour": (messages.ingest_errors_per_hour, messages.INGEST_ERRORS_PER_HOUR_SQL),
    "unseen_label_report": (messages.unseen_label_report, messages.UNSEEN_LABEL_REPORT_SQL),
    "daily_feature_means": (messages.daily_feature_means, messages.DAILY_FEATURE_MEANS_SQL),
    "payload_type_drift_by_day": (messages.payload_type_drift_by_day, messages.PAYLOAD_TYPE_DRIFT_BY_DAY_SQL),
    "infer_message_schema": (messages.infer_message_schema, messages.INFER_MESSAGE_SCHEMA_SQL),
    "label_variants": (messages.label_variants, messages.LABEL_VARIANTS_SQL),
    "station_quality_report": (messages.station_quality_report, messages.STATION_QUALITY_REPORT_SQL),
})


CASES.update({
    "upsert_specimen_updates": (keyed.upsert_specimen_updates, keyed.UPSERT_SPECIMEN_UPDATES_SQL),
    "keyed_snapshot_as_of": (keyed.keyed_snapshot_as_of, keyed.KEYED_SNAPSHOT_AS_OF_SQL),
    "specimen_change_history": (keyed.specimen_change_history, keyed.SPECIMEN_CHANGE_HISTORY_SQL),
    "upsert_batch_summary": (keyed.upsert_batch_summary, keyed.UPSERT_BATCH_SUMMARY_SQL),
    "validate_keyed_table": (keyed.validate_keyed_table, keyed.VALIDATE_KEYED_TABLE_SQL),
    "index_keyed_labels": (keyed.index_keyed_labels, keyed.INDEX_KEYED_LABELS_SQL),
    "preview_specimens": (keyed.preview_specimens, keyed.PREVIEW_SPECIMENS_SQL),
    "export_keyed_table_for_training": (keyed.export_keyed_table_for_training,
                                        keyed.EXPORT_KEYED_TABLE_FOR_TRAINING_SQL),
    "naive_bayes_score_keyed_table": (keyed.naive_bayes_score_keyed_table, keyed.NAIVE_BAYES_SCORE_KEYED_TABLE_SQL),
    "read_message_stream": (streams.read_message_stream, streams.READ_MESSAGE_STREAM_SQL),
    "ingest_messages_to_landed_table": (streams.ingest_messages_to_landed_table,
                                        streams.INGEST_MESSAGES_TO_LANDED_TABLE_SQL),
    "ingest_messages_to_keyed_table": (streams.ingest_messages_to_keyed_table,
                                       streams.INGEST_MESSAGES_TO_KEYED_TABLE_SQL),
    "station_silences": (messages.station_silences, messages.STATION_SILENCES_SQL),
    "station_drift_alerts": (messages.station_drift_alerts, messages.STATION_DRIFT_ALERTS_SQL),
    "latest_reading_per_station": (streams.latest_reading_per_station, streams.LATEST_READING_PER_STATION_SQL),
    "ingest_volume_per_window": (streams.ingest_volume_per_window, streams.INGEST_VOLUME_PER_WINDOW_SQL),
    "cumulative_stream_accuracy": (streams.cumulative_stream_accuracy, streams.CUMULATIVE_STREAM_ACCURACY_SQL),
    "hourly_stream_accuracy": (streams.hourly_stream_accuracy, streams.HOURLY_STREAM_ACCURACY_SQL),
})


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["ingest_errors_per_hour", "payload_type_drift_by_day", "daily_retrain_naive_bayes"])
def test_utc_days_and_hours_do_not_follow_the_session_zone(spark, sf001, name):
    fn, sql = CASES[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(fn(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
