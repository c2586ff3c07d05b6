"""Every job with reference SQL gives the same rows as DuckDB running that SQL.

Runs on the smallest data folder and on the folder of odd rows (nulls,
repeated rows, repeated keys) when it is present.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from netwatch.plans import (anomaly, anomaly_sql, archive, archive_sql, ingest, ingest_sql, messages, messages_sql, replay,
                            replay_sql, report, report_sql, traffic, traffic_sql, training_data, training_sql)

CASES = [
    (report.categorise_predictions, report_sql.CATEGORISE_PREDICTIONS_SQL),
    (report.category_distribution, report_sql.CATEGORY_DISTRIBUTION_SQL),
    (report.signature_distribution, report_sql.SIGNATURE_DISTRIBUTION_SQL),
    (report.signature_distribution_with_unmapped, report_sql.SIGNATURE_DISTRIBUTION_WITH_UNMAPPED_SQL),
    (report.attack_percentage, report_sql.ATTACK_PERCENTAGE_SQL),
    (report.signature_counts, report_sql.SIGNATURE_COUNTS_SQL),
    (report.category_counts, report_sql.CATEGORY_COUNTS_SQL),
    (report.signatures_by_category, report_sql.SIGNATURES_BY_CATEGORY_SQL),
    (report.full_history_threat_report, report_sql.FULL_HISTORY_THREAT_REPORT_SQL),
    (report.attack_share_per_batch, report_sql.ATTACK_SHARE_PER_BATCH_SQL),
    (report.sink_commit_audit, report_sql.SINK_COMMIT_AUDIT_SQL),
    (report.read_committed_predictions, report_sql.READ_COMMITTED_PREDICTIONS_SQL),
    (ingest.parse_log_lines, ingest_sql.PARSE_LOG_LINES_SQL),
    (ingest.quarantine_bad_log_lines, ingest_sql.QUARANTINE_BAD_LOG_LINES_SQL),
    (ingest.decode_topic_messages, ingest_sql.DECODE_TOPIC_MESSAGES_SQL),
    (ingest.quarantine_bad_messages, ingest_sql.QUARANTINE_BAD_MESSAGES_SQL),
    (ingest.topic_offset_progress, ingest_sql.TOPIC_OFFSET_PROGRESS_SQL),
    (ingest.validate_training_records, ingest_sql.VALIDATE_TRAINING_RECORDS_SQL),
    (training_data.label_vocabulary, training_sql.LABEL_VOCABULARY_SQL),
    (training_data.training_feature_vectors, training_sql.TRAINING_FEATURE_VECTORS_SQL),
    (training_data.fit_serving_features, training_sql.FIT_SERVING_FEATURES_SQL),
    (training_data.message_feature_vectors, training_sql.MESSAGE_FEATURE_VECTORS_SQL),
    (training_data.unseen_categories_in_traffic, training_sql.UNSEEN_CATEGORIES_IN_TRAFFIC_SQL),
    (training_data.unmapped_training_labels, training_sql.UNMAPPED_TRAINING_LABELS_SQL),
    (training_data.training_label_distribution, training_sql.TRAINING_LABEL_DISTRIBUTION_SQL),
    (training_data.training_attack_share, training_sql.TRAINING_ATTACK_SHARE_SQL),
    (training_data.records_of_family, training_sql.RECORDS_OF_FAMILY_SQL),
    (training_data.label_vocabulary_drift, training_sql.LABEL_VOCABULARY_DRIFT_SQL),
    (replay.first_half_rows, replay_sql.FIRST_HALF_ROWS_SQL),
    (replay.remainder_distinct, replay_sql.REMAINDER_DISTINCT_SQL),
    (replay.remainder_keep_duplicates, replay_sql.REMAINDER_KEEP_DUPLICATES_SQL),
    (replay.split_replay_logs, replay_sql.SPLIT_REPLAY_LOGS_SQL),
    (anomaly.family_centroid_outliers, anomaly_sql.FAMILY_CENTROID_OUTLIERS_SQL),
    (anomaly.normal_profile_outliers, anomaly_sql.NORMAL_PROFILE_OUTLIERS_SQL),
    (anomaly.silhouette_by_attack_family, anomaly_sql.SILHOUETTE_BY_ATTACK_FAMILY_SQL),
    (archive.unreported_batches, archive_sql.UNREPORTED_BATCHES_SQL),
    (archive.mark_batches_reported, archive_sql.MARK_BATCHES_REPORTED_SQL),
    (archive.archive_reported_batches, archive_sql.ARCHIVE_REPORTED_BATCHES_SQL),
    (archive.incremental_threat_report, archive_sql.INCREMENTAL_THREAT_REPORT_SQL),
    (messages.drop_producer_retries, messages_sql.DROP_PRODUCER_RETRIES_SQL),
    (messages.detector_latency, messages_sql.DETECTOR_LATENCY_SQL),
    (traffic.unseen_category_share_by_day, traffic_sql.UNSEEN_CATEGORY_SHARE_BY_DAY_SQL),
]


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    con = duck(folder)
    problem = diff(job(spark, folder), con, sql, rel=1e-6)
    assert problem is None, problem
