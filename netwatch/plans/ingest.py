"""Ingest jobs over a data folder: replay logs and topic messages to typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwatch.operators import ingest as I
from netwatch.operators.validate import complete_records, validate_records
from netwatch.schema import LABELLED_COLUMNS, RECORD_COLUMNS
from netwatch.session import run_dir
from netwatch.sources.tables import Tables

MESSAGE_KEYS = ["partition", "offset"]


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every replay log line typed into the 41 fields, with ``error`` for rejected lines."""
    return I.parse_log_lines(Tables(spark, folder).log_lines.select("file_name", "line_no", "value"))


def quarantine_bad_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected log lines with raw text and reason, written as their own output."""
    bad = I.quarantine_log_lines(Tables(spark, folder).log_lines.select("file_name", "line_no", "value"))
    path = run_dir(spark, "log-line-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    msgs = Tables(spark, folder).topic_messages
    msgs = msgs.select("partition", "offset", "timestamp",
                       I.payload_text(F.col("key")).alias("msg_key"), "value")
    return I.decode_messages(msgs, keep=["partition", "offset", "msg_key", "timestamp"])


def valid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid topic messages decoded into records (partition, offset, key, time, 41 fields)."""
    msgs = Tables(spark, folder).topic_messages
    msgs = msgs.select("partition", "offset", "timestamp",
                       I.payload_text(F.col("key")).alias("msg_key"), "value")
    return I.valid_records(msgs, keep=["partition", "offset", "msg_key", "timestamp"])


def decode_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message decoded into the 41 typed fields, with a validity flag."""
    return decoded_messages(spark, folder).select(
        "partition", "offset", "msg_key", "timestamp", "valid", *RECORD_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that fail decoding, with their payload text and reason, written on their own."""
    bad = (decoded_messages(spark, folder).where(~F.col("valid"))
           .select("partition", "offset", "payload", "reason"))
    path = run_dir(spark, "message-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def topic_offset_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: rows, valid rows, offset and time range, null keys."""
    msgs = Tables(spark, folder).topic_messages
    msgs = msgs.select("partition", "offset", "timestamp", F.col("key").isNull().alias("__no_key"), "value")
    dec = I.with_validity(msgs, keep=["partition", "offset", "timestamp", "__no_key"])
    return (dec.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("valid")).alias("valid"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
                 F.count_if(F.col("__no_key")).alias("null_keys")))


def encode_record_json(spark: SparkSession, folder: str) -> DataFrame:
    """Complete labelled records with their JSON message value (label left out)."""
    recs = Tables(spark, folder).conn_records
    return complete_records(recs).select(*RECORD_COLUMNS, I.encode_record().alias("msg_value"))


def validate_training_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled record with ``valid`` and a reason naming its null fields."""
    return validate_records(Tables(spark, folder).conn_records.select(*LABELLED_COLUMNS))


def publish_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Replay log lines as keyed JSON messages; rejected lines go to a quarantine.

    The messages are written to a message folder (the file form of the topic)
    and the rejected lines to a quarantine folder; the published messages are
    returned as read back.
    """
    from netwatch.plans.publish import publish_lines
    out = run_dir(spark, "publish")
    publish_lines(Tables(spark, folder).log_lines.select("file_name", "line_no", "value"),
                  f"{out}/messages", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/messages")
