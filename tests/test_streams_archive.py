"""Streaming and archive laws, and plan shape checks, on the smallest data folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import diff, duck
from netwatch.plans import archive, classifiers, ingest, report, streams
from netwatch.plans.ingest_sql import DECODED_MESSAGES_CTE
from netwatch.session import run_dir
from netwatch.sources.tables import Tables


def test_detector_equals_batch_scoring(spark, sf0001):
    streamed = streams.detect_attacks_stream(spark, sf0001)
    bundle = classifiers.saved_bundle(spark, sf0001)
    batch = bundle.transform(ingest.valid_messages(spark, sf0001)).select("partition", "offset", "prediction")
    s = sorted(tuple(r) for r in streamed.collect())
    b = sorted(tuple(r) for r in batch.collect())
    assert s == b
    assert len({(p, o) for p, o, _ in s}) == len(s)


def test_decoder_stream_covers_every_message_once(spark, sf0001):
    records = streams.stream_decode_quarantine(spark, sf0001)
    total = Tables(spark, sf0001).topic_messages.count()
    bad = ingest.quarantine_bad_messages(spark, sf0001)
    keys = [(r[0], r[1]) for r in records.select("partition", "offset").collect()]
    bad_keys = [(r[0], r[1]) for r in bad.select("partition", "offset").collect()]
    assert len(keys) + len(bad_keys) == total
    assert not set(keys) & set(bad_keys)


WINDOW_MESSAGES_SQL = DECODED_MESSAGES_CTE + """
SELECT make_timestamp(CAST(floor(epoch_us("timestamp") / 600000000) AS BIGINT) * 600000000) AS window_start,
       CAST(count(*) AS BIGINT) AS messages
FROM judged WHERE ok GROUP BY 1
"""


def test_window_message_counts_are_exact(spark, sf0001):
    totals = streams.windowed_attack_share(spark, sf0001)
    problem = diff(totals.select("window_start", "messages"), duck(sf0001), WINDOW_MESSAGES_SQL)
    assert problem is None, problem
    rows = totals.collect()
    assert all(0 <= r["attacks"] <= r["messages"] for r in rows)


def test_archive_run_is_idempotent(spark, sf0001):
    t = Tables(spark, sf0001)
    root = run_dir(spark, "archive-test")
    first = archive.archive_run(spark, t.sink_rows, t.sink_commits, root)
    n_first = first.count()
    second = archive.archive_run(spark, t.sink_rows, t.sink_commits, root)
    assert n_first > 0 and second.count() == 0
    log = archive.read_log(spark, root)
    assert log.count() == log.select("batch_id").distinct().count()
    committed = t.sink_commits.select("batch_id").distinct().count()
    assert log.select("batch_id").distinct().count() == committed
    report_root = run_dir(spark, "report-test")
    archive.archive_run(spark, t.sink_rows, t.sink_commits, report_root, report=True,
                        labels=t.model_labels, taxonomy=t.attack_taxonomy)
    again = archive.archive_run(spark, t.sink_rows, t.sink_commits, report_root, report=True,
                                labels=t.model_labels, taxonomy=t.attack_taxonomy)
    headline = again.where(F.col("section") == "headline").collect()[0]
    assert headline["count"] == 0 and headline["attack_percent"] is None


def test_log_is_replaced_whole_or_not_at_all(spark, sf0001):
    t, root = Tables(spark, sf0001), run_dir(spark, "log-test")
    archive.replace_current(t.archived_batches.select("run_id", "batch_id", "archived_at"), f"{root}/log")
    new = t.sink_commits.select("batch_id").distinct()
    archive.mark_reported(spark, root, new, 1000)
    merged = sorted(map(tuple, archive.read_log(spark, root).collect()))
    archive.mark_reported(spark, root, new, 1001)
    assert sorted(map(tuple, archive.read_log(spark, root).collect())) == merged
    # Made up: a version whose writing was cut off.
    spark.createDataFrame([(9, 9, None)], archive.LOG_SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{root}/log/00000004")
    assert sorted(map(tuple, archive.read_log(spark, root).collect())) == merged
    assert archive.archive_run(spark, t.sink_rows, t.sink_commits, root).count() == 0  # the merged log is the one that runs go by
    assert sorted(map(tuple, archive.read_log(spark, root).collect())) == merged


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune(spark, sf0001):
    for df in [report.full_history_threat_report(spark, sf0001), ingest.decode_topic_messages(spark, sf0001),
               ingest.parse_log_lines(spark, sf0001), classifiers.score_log_lines_batch(spark, sf0001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    progress = _plan(ingest.topic_offset_progress(spark, sf0001))
    scan = [line for line in progress.splitlines() if "FileScan parquet" in line][0]
    assert "topic" not in scan.split("ReadSchema")[1].replace("topic_messages", "")
    preds = _plan(report.read_committed_predictions(spark, sf0001))
    assert "GreaterThan(line_no,0)" in preds


SERVICE_MESSAGES_SQL = DECODED_MESSAGES_CTE + """
SELECT protocol_type, service, CAST(count(*) AS BIGINT) AS messages FROM judged WHERE ok GROUP BY 1, 2
"""


def test_service_breakdown_counts_every_valid_message(spark, sf0001):
    from netwatch.plans.traffic import attack_share_by_service
    out = attack_share_by_service(spark, sf0001)
    problem = diff(out.select("protocol_type", "service", "messages"), duck(sf0001), SERVICE_MESSAGES_SQL)
    assert problem is None, problem
    assert all(0 <= r["attacks"] <= r["messages"] for r in out.collect())


def test_output_folder_archive_takes_each_committed_row_once(spark, sf0001):
    from netwatch.sources.topic import read_topic_files
    from netwatch.streaming import detector as D
    from netwatch.streaming.archive_stream import archive_output, read_archived
    bundle = classifiers.saved_bundle(spark, sf0001)
    base = run_dir(spark, "archive-stream-test")
    topic = f"{base}/topic"
    msgs = Tables(spark, sf0001).topic_messages
    committed = 0
    for wave in (0, 1):
        msgs.where(F.col("partition") % 2 == wave).write.mode("append").parquet(topic)
        D.wait_all(D.start_detector(read_topic_files(spark, topic), bundle, f"{base}/out", f"{base}/bad",
                                    f"{base}/ck", {"availableNow": True}))
        archive_output(spark, f"{base}/out", f"{base}/archive", f"{base}/archive-ck")
        committed = D.read_committed_output(spark, f"{base}/out").count()
        assert read_archived(spark, f"{base}/archive").count() == committed
    archive_output(spark, f"{base}/out", f"{base}/archive", f"{base}/archive-ck")
    archived = read_archived(spark, f"{base}/archive")
    assert archived.count() == committed
    assert archived.select("partition", "offset").distinct().count() == committed
