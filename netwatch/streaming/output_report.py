"""Threat reports on the detector's own output folder, each prediction in one report.

The detector writes its folder with a file sink.  The file source reads that sink's
log, so a report sees committed files only, and its checkpoint remembers which of
them earlier reports covered.  A report takes all files that are new, copies their
predictions to the archive and counts them from there.

Archive and counts are written under the number of the report's batch before the
checkpoint moves on.  If a report is cut off, the next one gets the same files under
the same number and replaces what was left, so nothing is lost or counted twice.
Files of the detector are neither moved nor deleted.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netwatch.functions.formatting import format_rate
from netwatch.functions.taxonomy import NORMAL_CATEGORY, categorise
from netwatch.operators.classify import label_table
from netwatch.operators.report import category_counts, distribution_from_counts, percent_of
from netwatch.streaming.detector import PREDICTION_COLUMNS

COUNTS = "position int, category string, count bigint"


def report_output(spark: SparkSession, output: str, root: str, bundle: PipelineModel, taxonomy: DataFrame,
                  columns: str = PREDICTION_COLUMNS) -> DataFrame:
    """One report on the committed files of ``output`` that no earlier report under ``root`` covered.

    Returns six rows, one for each attack family in report order: ``position``, ``category``, ``count``, ``total`` and
    ``attack_percent`` (text with two decimals; null without predictions).
    """
    labels = label_table(spark, bundle)
    covered: list[int] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        archive = f"{root}/archive/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(archive)
        archived = batch.sparkSession.read.schema(columns).parquet(archive)
        counts = distribution_from_counts(category_counts(categorise(archived, labels, taxonomy)))
        counts.write.mode("overwrite").parquet(f"{root}/reports/batch_id={batch_id}")
        covered.append(batch_id)

    stream = spark.readStream.schema(columns).option("header", True).csv(output)
    (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    folders = [f"{root}/reports/batch_id={number}" for number in covered]
    counts = spark.read.schema(COUNTS).parquet(*folders) if folders else spark.createDataFrame([], COUNTS)
    every = Window.partitionBy()  # over the six rows of the report
    total = F.sum("count").over(every)
    normal = F.sum(F.when(F.col("category") == NORMAL_CATEGORY, F.col("count")).otherwise(0)).over(every)
    return (distribution_from_counts(counts)
            .select("position", "category", "count", total.alias("total"),
                    format_rate(percent_of(total - normal, total)).alias("attack_percent")))
