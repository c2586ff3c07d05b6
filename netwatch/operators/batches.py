"""Report bookkeeping: which committed micro-batches have been reported and archived.

The detector's output keeps growing; each report run covers the committed
batches no earlier run archived, copies their predictions into an archive
partitioned by run and ``batch_id`` and records them in an archive log
(``run_id``, ``batch_id``, ``archived_at``).  Sink files are never moved or
deleted.  A run that failed is not in the log, so the next one has its number and
replaces what it left, and a rerun after success finds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netwatch.sources.sink import committed_predictions, is_data_line


def new_batch_ids(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Committed batch ids absent from the archive log."""
    return (commits.select("batch_id").distinct()
            .join(log.select("batch_id").distinct(), "batch_id", "left_anti"))


def unreported_batches(lines: DataFrame, commits: DataFrame, log: DataFrame) -> DataFrame:
    """Per unarchived committed batch: files, prediction lines and latest commit time."""
    fresh = new_batch_ids(commits, log)
    per_batch = (commits.join(fresh, "batch_id", "left_semi").groupBy("batch_id")
                 .agg(F.count_distinct("file_path").alias("files"),
                      F.max("committed_at").alias("committed_at")))
    file_batch = commits.groupBy("file_path").agg(F.min("batch_id").alias("batch_id"))
    preds = (lines.where(is_data_line()).select("file_path")
             .join(file_batch, "file_path")
             .join(fresh, "batch_id", "left_semi")
             .groupBy("batch_id").agg(F.count(F.lit(1)).alias("predictions")))
    return (per_batch.join(preds, "batch_id", "left")
            .select("batch_id", "files", F.coalesce(F.col("predictions"), F.lit(0)).cast("bigint").alias("predictions"),
                    "committed_at"))


def merge_log(log: DataFrame, reported: DataFrame, run_id: int) -> DataFrame:
    """The archive log after run ``run_id`` reported the given batches.

    One row per batch: the first run that archived it and when.  Repeated log rows and batches that two runs archived
    collapse, so merging the same batches again changes nothing.
    """
    new = reported.select("batch_id", F.struct(F.lit(run_id).cast("bigint").alias("run_id"), F.current_timestamp().alias("archived_at")).alias("first"))
    known = log.select("batch_id", F.struct("run_id", "archived_at").alias("first"))
    return (known.unionByName(new).groupBy("batch_id").agg(F.min("first").alias("first"))
            .select("first.run_id", "batch_id", "first.archived_at"))


def predictions_of_batches(lines: DataFrame, commits: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Committed predictions of the given batches: ``batch_id, file_path, line_no, prediction``."""
    batch_of_file = commits.groupBy("file_path").agg(F.min("batch_id").alias("batch_id"))
    return committed_predictions(lines, batch_of_file.join(batch_ids, "batch_id", "left_semi"))


def write_archive(preds: DataFrame, run_path: str) -> None:
    """Write one run's predictions partitioned by ``batch_id``, replacing what an earlier attempt at the run left.

    Rows are gathered by batch, so that a batch has few files; a large batch is split over tasks at run time.
    """
    preds.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").parquet(run_path)
