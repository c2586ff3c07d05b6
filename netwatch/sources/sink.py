"""Reading the detector's prediction output.

The detector appends CSV part files (header ``prediction``, one double per
line) to an output folder and records each committed file in a commit log.
Only committed files count: the folder also holds failed task attempts, the
batch still being written and hand-made exports.

Two shapes of input are supported:

* ``lines`` (``file_path``, ``line_no``, ``line``) plus ``commits``
  (``batch_id``, ``file_path``, ``committed_at``) -- the folder's lines and
  commit log as tables;
* a live output folder written by a Spark file sink, read with
  :func:`read_prediction_folder`, whose metadata log already limits the scan
  to committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwatch.schema import PREDICTION_SCHEMA

HEADER = "prediction"
WHITESPACE = " \t\r\n"


def is_data_line(line_no: str = "line_no", line: str = "line"):
    """A prediction line: after the header (line 0) and not blank."""
    return (F.col(line_no) > 0) & (F.trim(F.col(line), F.lit(WHITESPACE)) != F.lit(""))


def committed_predictions(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Predictions of committed files: ``batch_id, file_path, line_no, prediction``.

    Line 0 (the header) and blank lines are skipped; a line that is not a number
    gives a null prediction.  Files missing from the commit log contribute
    nothing.  The commit log has one row per file and grows slowly; the join is
    left to adaptive execution, which broadcasts it while it is small.
    """
    data = lines.where(is_data_line()).select("file_path", "line_no", "line")
    committed = commits.groupBy("file_path").agg(F.min("batch_id").alias("batch_id"))
    return (data.join(committed, "file_path", "inner")
            .select("batch_id", "file_path", "line_no",
                    F.trim(F.col("line"), F.lit(WHITESPACE)).try_cast("double").alias("prediction")))


def read_prediction_folder(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a detector output folder (``prediction`` column).

    A folder written by a Spark file sink carries a metadata log, and the scan
    reads only the files that log lists -- uncommitted attempts are skipped.
    """
    return (spark.read.schema(PREDICTION_SCHEMA).option("header", True)
            .option("mode", "PERMISSIVE").csv(path))


def read_predictions(spark: SparkSession, path: str, columns: str = "prediction double") -> DataFrame:
    """Scan CSV prediction files with a header and a fixed schema."""
    return spark.read.schema(columns).option("header", True).csv(path)


def read_prediction_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Predictions of the given files, without headers and blank lines; a line that is not a number gives a null."""
    if not files:
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    lines = spark.read.schema("line string").option("header", True).csv(files)
    return lines.select(F.trim("line", F.lit(WHITESPACE)).try_cast("double").alias("prediction"))


def commit_audit(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Per file of the output folder: batch, committed flag, line counts, header check."""
    per_file = (lines.groupBy("file_path")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(is_data_line()).alias("data_lines"),
                     F.coalesce(F.max(F.when(F.col("line_no") == 0, F.col("line") == F.lit(HEADER))),
                                F.lit(False)).alias("header_ok")))
    committed = (commits.groupBy("file_path").agg(F.min("batch_id").alias("batch_id")))
    return (per_file.join(committed, "file_path", "left")
            .select("file_path", "batch_id", F.col("batch_id").isNotNull().alias("committed"),
                    "lines", "data_lines", "header_ok"))
