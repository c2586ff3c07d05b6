"""Named tables of a data folder.

A data folder holds one Parquet data set per table (``<folder>/<name>.parquet``):

* ``conn_records`` -- labelled training connections (41 fields, ``attack``, ``last_flag``);
* ``log_lines`` -- replay log files as ``file_name``, ``line_no``, ``value``;
* ``topic_messages`` -- the message topic as a Kafka source delivers it;
* ``sink_rows`` / ``sink_commits`` -- lines and commit log of the detector's output;
* ``archived_batches`` -- batches archived by earlier report runs;
* ``model_labels`` / ``attack_taxonomy`` -- the deployed label list and the taxonomy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a data folder (Parquet: pushdown and pruning apply)."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
