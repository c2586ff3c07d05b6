"""From replay logs over the topic to predictions, alerts and reports, also across restarts and cut-off runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from netwatch.functions.taxonomy import NORMAL_CATEGORY, with_category
from netwatch.operators import classify as C
from netwatch.operators import features as FE
from netwatch.plans import classifiers, publish, streams
from netwatch.session import run_dir
from netwatch.sources.tables import Tables
from netwatch.sources.topic import KafkaTopic, StoredTopic, read_topic_files, topic_at
from netwatch.streaming import alerts as A
from netwatch.streaming import detector as D
from netwatch.streaming.output_report import report_output

CATCH_UP = {"availableNow": True}


def forget_last_commit(checkpoint: str) -> None:
    """Leave a checkpoint as it is when a run ends after its last batch was written but before it was committed."""
    commits = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(path := os.path.join(commits, name)):
            os.remove(path)


def test_every_accepted_line_has_its_prediction(spark, sf0001):
    got = publish.replay_logs_through_detector(spark, sf0001)
    rows = {(r["file_name"], r["line_no"]): r["prediction"] for r in got.collect()}
    want = C.score(classifiers.saved_bundle(spark, sf0001), classifiers.accepted_log_records(spark, sf0001), keep=["file_name", "line_no"])
    assert rows == {(r["file_name"], r["line_no"]): r["prediction"] for r in want.collect()}
    assert got.count() == len(rows) == got.select("msg_key").distinct().count()


def test_a_sending_that_is_repeated_replaces_itself(spark):
    topic = topic_at(f"{run_dir(spark, 'topic-test')}/replay")
    for sending, rows in ((0, "ab"), (1, "cd"), (1, "cd")):
        topic.publish(spark.createDataFrame([(k, f"{k}!") for k in rows], "msg_key string, msg_value string"), sending)
    stored = spark.read.parquet(topic.folder)
    assert sorted((bytes(r["key"]), bytes(r["value"]), r["partition"]) for r in stored.collect()) == [
        (b"a", b"a!", 0), (b"b", b"b!", 0), (b"c", b"c!", 1), (b"d", b"d!", 1)]
    assert stored.select("partition", "offset").distinct().count() == 4
    assert set(read_topic_files(spark, topic.folder).columns) <= set(topic.subscribe(spark).columns)


def test_topic_addresses():
    assert topic_at("kafka://one:9092,two:9092/connections") == KafkaTopic("one:9092,two:9092", "connections")
    assert topic_at("hdfs://host/topics/replay") == StoredTopic("hdfs://host/topics/replay")
    with pytest.raises(ValueError):
        topic_at("kafka://one:9092")


def test_alerts_are_the_attacks_each_once(spark, sf0001):
    t, bundle, base = Tables(spark, sf0001), classifiers.saved_bundle(spark, sf0001), run_dir(spark, "alert-test")
    for wave in (0, 1):
        t.topic_messages.where(F.pmod("offset", F.lit(2)) == wave).write.mode("append").parquet(f"{base}/topic")
        for cut_off in (True, False):
            A.start_alerts(read_topic_files(spark, f"{base}/topic"), bundle, t.attack_taxonomy, f"{base}/alerts",
                           f"{base}/checkpoint", CATCH_UP).awaitTermination()
            if cut_off:
                forget_last_commit(f"{base}/checkpoint")
    found = A.read_alerts(spark, f"{base}/alerts").collect()
    scored = C.with_predicted_signature(streams.detect_attacks_stream(spark, sf0001), FE.label_vocabulary(bundle))
    attacks = with_category(scored, "signature", t.attack_taxonomy).where(F.col("category") != NORMAL_CATEGORY)
    want = sorted((r["partition"], r["offset"], r["signature"], r["category"]) for r in attacks.collect())
    assert sorted((r["partition"], r["offset"], r["signature"], r["category"]) for r in found) == want
    assert all(0 < r["probability"] <= 1 for r in found)


def test_each_prediction_is_in_one_report(spark, sf0001):
    t, bundle, base = Tables(spark, sf0001), classifiers.saved_bundle(spark, sf0001), run_dir(spark, "report-test")

    def report():
        rows = report_output(spark, f"{base}/out", f"{base}/reported", bundle, t.attack_taxonomy).orderBy("position").collect()
        assert [r["category"] for r in rows] == ["probe", "dos", "r2l", "u2r", "normal", "Unknown"]
        assert all(r["total"] == sum(x["count"] for x in rows) for r in rows)
        return [r["count"] for r in rows], rows[0]["attack_percent"]

    totals = 0
    for wave in (0, 1):
        t.topic_messages.where(F.pmod("offset", F.lit(2)) == wave).write.mode("append").parquet(f"{base}/topic")
        D.wait_all(D.start_detector(read_topic_files(spark, f"{base}/topic"), bundle, f"{base}/out", f"{base}/bad", f"{base}/ck", CATCH_UP))
        # Made up: what a failed task leaves in the folder.
        spark.range(5).selectExpr("0 `partition`", "id `offset`", "0.0 prediction").write.mode("append").option("header", True).csv(f"{base}/out/")
        first = report()
        forget_last_commit(f"{base}/reported/checkpoint")
        assert report() == first and first[1] == f"{100 * (sum(first[0]) - first[0][4]) / sum(first[0]):.2f}"
        totals += sum(first[0])
    assert report() == ([0] * 6, None)
    archived = spark.read.parquet(f"{base}/reported/archive")
    committed = D.read_committed_output(spark, f"{base}/out").count()
    assert totals == committed == archived.count() == archived.select("partition", "offset").distinct().count()
