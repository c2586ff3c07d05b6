"""Archiving the detector's output folder as a one-shot stream.

The output folder is read with the file source; because the detector wrote
it with a file sink, the scan lists only files its commit log records, so
failed attempts and the batch still being written are never archived.  Each
run (``availableNow``) takes the committed files it has not seen -- its
checkpoint remembers which -- and writes them under ``batch_id=N`` with
partition overwrite, so a re-run batch replaces its own partition.  Sink
files are never moved or deleted; the live folder needs its own retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netwatch.streaming.detector import PREDICTION_COLUMNS


def archive_output(spark: SparkSession, output: str, archive: str, checkpoint: str,
                   columns: str = PREDICTION_COLUMNS) -> StreamingQuery:
    """One archive run over the committed files of ``output`` not archived before."""
    stream = spark.readStream.schema(columns).option("header", True).csv(output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(archive))

    q = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_archived(spark: SparkSession, archive: str, columns: str = PREDICTION_COLUMNS) -> DataFrame:
    return spark.read.schema(f"{columns}, batch_id bigint").parquet(archive)
