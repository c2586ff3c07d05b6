"""Small tables that are replaced as a whole, such as a log of finished work.

Each replacement is written to a new numbered folder, which counts once Spark has
marked it as complete.  A crash therefore leaves the old content or the new one,
never a mixture, and readers that hold the old one are not disturbed.  Only one
writer at a time may replace a table.  Earlier versions stay until someone removes
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """Numbers of the versions under ``path``, and whether they are complete."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = [status.getPath() for status in files.listStatus(folder) if status.getPath().getName().isdigit()]
    return sorted((int(p.getName()), bool(files.exists(marker(p, "_SUCCESS")))) for p in found)


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The latest complete version, or no rows if there is none."""
    complete = [number for number, done in _versions(spark, path) if done]
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{complete[-1]:08d}")


def replace_current(df: DataFrame, path: str) -> None:
    """Make the rows of ``df`` the content of ``path``; ``df`` may be derived from the version that it replaces."""
    versions = _versions(df.sparkSession, path)
    df.write.parquet(f"{path}/{versions[-1][0] + 1 if versions else 1:08d}")
