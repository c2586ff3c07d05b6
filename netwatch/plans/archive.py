"""Report runs over the detector's output: archive new batches and report them once.

An archive root holds ``log/`` (run_id, batch_id, archived_at) and
``predictions/run_id=R/batch_id=N/`` (the archived predictions).  A run reads the
log, takes the committed batches it lacks, archives their predictions, reports on
them from its own folder, and finally merges them into the log; a crash before that
last step leaves the batches unlogged, so the next run archives (overwriting) and
reports them again rather than losing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwatch.functions.taxonomy import categorise
from netwatch.operators import batches as B
from netwatch.operators.report import threat_report
from netwatch.session import checkpointed, run_dir
from netwatch.sources.tables import Tables
from netwatch.sources.versions import read_current, replace_current

LOG_SCHEMA = "run_id bigint, batch_id bigint, archived_at timestamp"
ARCHIVE_COLUMNS = ["batch_id", "file_path", "line_no", "prediction"]


def read_log(spark: SparkSession, root: str) -> DataFrame:
    return read_current(spark, f"{root}/log", LOG_SCHEMA)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Everything archived under ``root``, or under the folder of one run."""
    df = spark.read.schema("file_path string, line_no int, prediction double, batch_id bigint").parquet(root)
    return df.select(*ARCHIVE_COLUMNS)


def next_run_id(log: DataFrame) -> int:
    """1 more than the latest run of the log, 1 if it is empty."""
    return (log.agg(F.max("run_id")).first()[0] or 0) + 1


def mark_reported(spark: SparkSession, root: str, batches: DataFrame, run_id: int) -> None:
    """Merge the batches of a finished run into the log; the log is replaced as a whole or not at all."""
    replace_current(B.merge_log(read_log(spark, root), batches, run_id), f"{root}/log")


def archive_run(spark: SparkSession, lines: DataFrame, commits: DataFrame, root: str,
                report: bool = False, labels: DataFrame | None = None,
                taxonomy: DataFrame | None = None) -> DataFrame:
    """Archive the committed batches the log lacks; optionally report on them.

    Returns the archived predictions of this run (or, with ``report``, the
    threat report over them), materialised before the log is updated.
    """
    log = read_log(spark, root)
    run_id = next_run_id(log)
    fresh = B.new_batch_ids(commits, log).transform(checkpointed)
    run = f"{root}/predictions/run_id={run_id}"
    B.write_archive(B.predictions_of_batches(lines, commits, fresh), run)
    result = read_archive(spark, run)
    if report:
        out = f"{root}/reports/run_id={run_id}"
        threat_report(categorise(result, labels, taxonomy), taxonomy).write.mode("overwrite").parquet(out)
        result = spark.read.parquet(out)
    mark_reported(spark, root, fresh, run_id)
    return result


def _seeded_root(spark: SparkSession, folder: str, name: str) -> str:
    """A fresh archive root whose log starts as the folder's ``archived_batches``."""
    root = run_dir(spark, name)
    replace_current(Tables(spark, folder).archived_batches.select("run_id", "batch_id", "archived_at"), f"{root}/log")
    return root


def archive_reported_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Archive predictions of committed batches no earlier run archived."""
    t = Tables(spark, folder)
    root = _seeded_root(spark, folder, "archive")
    return archive_run(spark, t.sink_rows, t.sink_commits, root)


def incremental_threat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Threat report over batches not yet archived; those batches are archived and logged."""
    t = Tables(spark, folder)
    root = _seeded_root(spark, folder, "report-run")
    return archive_run(spark, t.sink_rows, t.sink_commits, root, report=True,
                       labels=t.model_labels, taxonomy=t.attack_taxonomy)


def unreported_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Committed batches no report run has archived yet."""
    t = Tables(spark, folder)
    return B.unreported_batches(t.sink_rows, t.sink_commits, t.archived_batches)


def mark_batches_reported(spark: SparkSession, folder: str) -> DataFrame:
    """The archive log after a run that reported every committed batch it lacked; ``is_new`` marks those."""
    root = _seeded_root(spark, folder, "archive-log")
    log = read_log(spark, root)
    run_id = next_run_id(log)
    mark_reported(spark, root, B.new_batch_ids(Tables(spark, folder).sink_commits, log), run_id)
    return read_log(spark, root).select("batch_id", "run_id", (F.col("run_id") == run_id).alias("is_new"))
