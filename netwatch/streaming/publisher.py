"""Watching a folder of replay logs and publishing each new valid line once.

Each micro-batch holds whole new files; its lines are numbered, parsed, and
split into messages (fresh key, JSON value) and a quarantine of rejected
lines.  Both are written under the batch id with partition overwrite, so a
re-run batch replaces its own output; the file source's checkpoint records
which files were read, so after a restart no file is read twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netwatch.operators import ingest as I
from netwatch.sources.logs import number_lines, stream_text_lines

MESSAGES_SCHEMA = "file_name string, line_no bigint, msg_key string, msg_value string, batch_id bigint"


def run_log_publisher(spark: SparkSession, root: str, messages: str, quarantine: str, checkpoint: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the publisher; with ``trigger={"availableNow": True}`` it stops when caught up."""
    lines = stream_text_lines(spark, root, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        numbered = number_lines(batch, root)
        bid = F.lit(batch_id).cast("bigint").alias("batch_id")
        (I.accepted_lines(numbered, keep=["file_name", "line_no"])
         .select("file_name", "line_no", I.message_key().alias("msg_key"),
                 I.encode_record().alias("msg_value"), bid)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(messages))
        (I.quarantine_log_lines(numbered).select("file_name", "line_no", "value", "reason", bid)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(quarantine))
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_published(spark: SparkSession, messages: str) -> DataFrame:
    return spark.read.schema(MESSAGES_SCHEMA).parquet(messages).drop("batch_id")
