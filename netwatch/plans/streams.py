"""Streaming jobs over a data folder's message topic.

The topic table is read as a file stream (the same columns a Kafka source
delivers), from its earliest data; each job runs until it has caught up
(``availableNow``) and returns its committed output.  Outputs and
checkpoints live under a fresh folder of the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netwatch.plans.anomaly import is_normal
from netwatch.plans.classifiers import saved_bundle
from netwatch.plans.training_data import kept_rows
from netwatch.session import run_dir
from netwatch.sources.tables import Tables
from netwatch.sources.topic import read_topic_files, single_path_glob
from netwatch.streaming import alerts as A
from netwatch.streaming import detector as D
from netwatch.streaming import unfamiliar as U
from netwatch.streaming import windows as W

CATCH_UP = {"availableNow": True}


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic_files(spark, single_path_glob(Tables(spark, folder).path("topic_messages")))


def detect_attacks_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the topic with the saved bundle; one committed prediction per valid message."""
    bundle = saved_bundle(spark, folder)
    out = run_dir(spark, "detector")
    D.wait_all(D.start_detector(topic_stream(spark, folder), bundle, f"{out}/predictions",
                                f"{out}/quarantine", f"{out}/checkpoint", CATCH_UP))
    return D.read_committed_output(spark, f"{out}/predictions")


def stream_decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the topic continuously into valid records and a quarantine."""
    out = run_dir(spark, "decoder")
    D.wait_all(D.start_decoder(topic_stream(spark, folder), f"{out}/records", f"{out}/quarantine",
                               f"{out}/checkpoint", CATCH_UP))
    return spark.read.parquet(f"{out}/records")


def _window_totals(spark: SparkSession, folder: str, width_seconds: int) -> DataFrame:
    bundle = saved_bundle(spark, folder)
    taxonomy = Tables(spark, folder).attack_taxonomy
    out = run_dir(spark, "windows")
    scored = W.scored_traffic(topic_stream(spark, folder), bundle, taxonomy)
    W.start_window_counts(scored, f"{out}/partials", f"{out}/checkpoint", width_seconds, CATCH_UP).awaitTermination()
    return W.window_totals(spark, f"{out}/partials", width_seconds)


def windowed_attack_share(spark: SparkSession, folder: str, width_seconds: int = W.DEFAULT_WIDTH_SECONDS) -> DataFrame:
    """Attack share of scored traffic per fixed window of message time (late data included)."""
    return _window_totals(spark, folder, width_seconds)


def attack_share_alarm(spark: SparkSession, folder: str, width_seconds: int = W.DEFAULT_WIDTH_SECONDS,
                       threshold_percent: float = 60.0, min_messages: int = 1) -> DataFrame:
    """Windows whose attack share crosses the threshold, with the windows where the alarm turns on."""
    return W.alarms(_window_totals(spark, folder, width_seconds), threshold_percent, min_messages)


def attack_alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for every attack the saved bundle finds in the topic."""
    out = run_dir(spark, "alerts")
    A.start_alerts(topic_stream(spark, folder), saved_bundle(spark, folder), Tables(spark, folder).attack_taxonomy,
                   f"{out}/alerts", f"{out}/checkpoint", CATCH_UP).awaitTermination()
    return A.read_alerts(spark, f"{out}/alerts")


def flag_unfamiliar_traffic(spark: SparkSession, folder: str, share: float = U.SHARE) -> DataFrame:
    """Messages farther from normal traffic than ``share`` of the normal training rows."""
    out = run_dir(spark, "unfamiliar")
    profile = U.fit_profile(kept_rows(spark, folder).withColumn("is_normal", is_normal()), share=share)
    if profile is None:
        return spark.createDataFrame([], U.FLAGGED)
    profile.save(f"{out}/profile")
    D.wait_all(U.start_flagging(topic_stream(spark, folder), U.TrafficProfile.load(spark, f"{out}/profile"), f"{out}/flagged",
                                f"{out}/quarantine", f"{out}/checkpoint", CATCH_UP))
    return spark.read.schema(U.FLAGGED).parquet(f"{out}/flagged")
