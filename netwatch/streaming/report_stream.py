"""The threat report as a triggered stream over the detector's commit log.

Each run starts with a one-shot trigger (``availableNow``), processes every
commit it has not seen -- its own checkpoint records that -- reads the files that
these commits name, counts predictions per family and stops.  Per-run counts are
written under the micro-batch id, replacing a batch that is re-run; the running
totals are the sum over all runs.  Files without a commit, and those that earlier
runs covered, are never opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netwatch.functions.taxonomy import categorise
from netwatch.operators.report import category_counts, distribution_from_counts
from netwatch.sources.sink import read_prediction_files

RUNS_SCHEMA = "position int, category string, count bigint, batch_id bigint"


def run_report_stream(commits: DataFrame, output: str, labels: DataFrame, taxonomy: DataFrame,
                      runs: str, checkpoint: str) -> StreamingQuery:
    """One run: process every unseen commit, write per-batch family counts, stop.

    ``commits`` names each file by its path below ``output``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = [f"{output}/{r['file_path']}" for r in batch.select("file_path").distinct().collect()]
        preds = categorise(read_prediction_files(batch.sparkSession, files), labels, taxonomy)
        counts = distribution_from_counts(category_counts(preds))
        (counts.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(runs))

    q = (commits.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def report_totals(spark: SparkSession, runs: str) -> DataFrame:
    """Family counts summed over all runs, six rows in report order."""
    per_run = spark.read.schema(RUNS_SCHEMA).parquet(runs)
    return distribution_from_counts(per_run.select("category", "count"))
