"""Continuous scoring of the message topic, and continuous decoding.

The detector loads the model bundle once, decodes each message strictly,
scores valid records and appends one prediction per message to CSV part files
with a header.  Bad messages go to a quarantine with their payload and reason
and never stop the stream.  Both outputs are Spark file sinks: a file is part
of the output only once its micro-batch is committed in the sink's log, and
the checkpoint makes a restart resume exactly where the last committed batch
ended.  There is no shuffle and no state: every micro-batch is a narrow scan,
decode and model application.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netwatch.operators.ingest import decode_messages, payload_text, valid_records
from netwatch.schema import RECORD_COLUMNS

PREDICTION_COLUMNS = "`partition` int, `offset` bigint, prediction double"
QUARANTINE_COLUMNS = ["partition", "offset", "payload", "reason"]


def _with_key_text(messages: DataFrame) -> DataFrame:
    return messages.select("partition", "offset", "timestamp", payload_text(F.col("key")).alias("msg_key"),
                           "value")


def valid_message_records(messages: DataFrame) -> DataFrame:
    """Valid messages as records: partition, offset, msg_key, timestamp and the 41 fields."""
    return valid_records(_with_key_text(messages), keep=["partition", "offset", "msg_key", "timestamp"])


def bad_messages(messages: DataFrame) -> DataFrame:
    """Invalid messages: partition, offset, payload text and reason."""
    dec = decode_messages(_with_key_text(messages), keep=["partition", "offset"])
    return dec.where(~F.col("valid")).select(*QUARANTINE_COLUMNS)


def predictions(messages: DataFrame, bundle: PipelineModel, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One prediction per valid message (class index as a double), with ``keep`` columns."""
    records = valid_message_records(messages)
    return bundle.transform(records).select(*keep, "prediction")


def _apply_trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def start_detector(messages: DataFrame, bundle: PipelineModel, output: str, quarantine: str,
                   checkpoint: str, trigger: dict | None = None,
                   keep: tuple[str, ...] = ("partition", "offset")) -> list[StreamingQuery]:
    """Start the scoring stream and its quarantine stream; returns both queries.

    Each prediction is stored with the ``keep`` columns, by which it can be traced back to its message.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` for a catch-up run); the default is Spark's
    default micro-batch trigger.
    """
    scored = predictions(messages, bundle, keep)
    q1 = _apply_trigger(scored.writeStream.format("csv").option("header", True)
                        .option("path", output).option("checkpointLocation", f"{checkpoint}/predictions")
                        .outputMode("append"), trigger).start()
    q2 = _apply_trigger(bad_messages(messages).writeStream.format("parquet")
                        .option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine")
                        .outputMode("append"), trigger).start()
    return [q1, q2]


def start_decoder(messages: DataFrame, records: str, quarantine: str, checkpoint: str,
                  trigger: dict | None = None) -> list[StreamingQuery]:
    """Start streams writing decoded valid records and the quarantine of bad messages."""
    good = valid_message_records(messages).select("partition", "offset", "msg_key", "timestamp", *RECORD_COLUMNS)
    q1 = _apply_trigger(good.writeStream.format("parquet").option("path", records)
                        .option("checkpointLocation", f"{checkpoint}/records").outputMode("append"),
                        trigger).start()
    q2 = _apply_trigger(bad_messages(messages).writeStream.format("parquet").option("path", quarantine)
                        .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append"),
                        trigger).start()
    return [q1, q2]


def wait_all(queries: list[StreamingQuery]) -> None:
    """Block until every query stops (or raise the first failure)."""
    for q in queries:
        q.awaitTermination()


def read_committed_output(spark: SparkSession, output: str, columns: str = PREDICTION_COLUMNS) -> DataFrame:
    """The detector's committed predictions (the sink log hides uncommitted files)."""
    return spark.read.schema(columns).option("header", True).csv(output)
