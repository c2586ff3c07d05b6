"""Publishing replay logs as keyed JSON messages.

A log line that parses becomes a message (key: fresh UUID, value: the record as
JSON); a line that does not is written to a quarantine with its raw text and
reason, so bad lines never reach the topic.

The messages are written to a folder first and sent to the topic from there.  That
folder is also the record of which line became which message, and sending it again
after a failure repeats the same keys instead of drawing new ones.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from netwatch.operators import ingest as I
from netwatch.plans.classifiers import saved_bundle
from netwatch.session import run_dir
from netwatch.sources.tables import Tables
from netwatch.sources.topic import Topic, topic_at
from netwatch.streaming import detector as D


def publish_lines(lines: DataFrame, messages_path: str, quarantine_path: str,
                  keys: tuple[str, ...] = ("file_name", "line_no")) -> None:
    """Write accepted lines as messages and rejected ones, with a reason, to quarantine.

    Message keys are drawn inside the write job; a retried task draws new ones,
    but only the attempt that commits leaves output, so every key is unique.
    """
    keys = list(keys)
    messages = I.accepted_lines(lines, keep=keys).select(
        *keys, I.message_key().alias("msg_key"), I.encode_record().alias("msg_value"))
    messages.write.mode("overwrite").parquet(messages_path)
    I.quarantine_log_lines(lines.select(*keys, "value")).write.mode("overwrite").parquet(quarantine_path)


def publish_to_topic(lines: DataFrame, topic: Topic, sent: str, quarantine: str, sending: int = 0) -> DataFrame:
    """Publish accepted lines to ``topic``; returns the record of what was sent (the line's keys, ``msg_key``, ``msg_value``)."""
    publish_lines(lines, sent, quarantine)
    messages = lines.sparkSession.read.parquet(sent)
    topic.publish(messages, sending)
    return messages


def detect_topic(spark: SparkSession, topic: Topic, bundle: PipelineModel, root: str) -> DataFrame:
    """Score all messages of ``topic`` not scored before; returns every stored prediction with its message's key.

    ``root`` holds the output, the quarantine and the checkpoint, by which a later run goes on.
    """
    D.wait_all(D.start_detector(topic.subscribe(spark), bundle, f"{root}/predictions", f"{root}/quarantine",
                                f"{root}/checkpoint", {"availableNow": True}, keep=("msg_key",)))
    return D.read_committed_output(spark, f"{root}/predictions", "msg_key string, prediction double")


def replay_logs_through_detector(spark: SparkSession, folder: str, address: str | None = None) -> DataFrame:
    """Publish the replay log lines to the topic at ``address`` and let the detector score them from there.

    The detector sees nothing but the topic.  Its predictions are matched with the lines by message key.  Without an
    address the messages are stored in a fresh folder.
    """
    root = run_dir(spark, "replay")
    topic = topic_at(address or f"{root}/topic")
    lines = Tables(spark, folder).log_lines.select("file_name", "line_no", "value")
    sent = publish_to_topic(lines, topic, f"{root}/sent", f"{root}/rejected")
    found = detect_topic(spark, topic, saved_bundle(spark, folder), f"{root}/detector")
    return sent.select("file_name", "line_no", "msg_key").join(found, "msg_key").select("file_name", "line_no", "msg_key", "prediction")
