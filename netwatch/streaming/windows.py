"""Attack share of scored traffic per fixed window of message time, and alarms.

Late messages (hours late, or stamped before 1970) must still count in their
own window, so the stream keeps no window state and drops nothing: each
micro-batch is reduced to per-window partial counts (a small aggregate) and
written under its batch id, replacing that batch's partials if the batch is
re-run.  The window totals are the sum of all partials, which any reader can
recompute at any time.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netwatch.functions.taxonomy import NORMAL_CATEGORY, with_category
from netwatch.operators import features as FE
from netwatch.operators.classify import with_predicted_signature
from netwatch.streaming.detector import valid_message_records

DEFAULT_WIDTH_SECONDS = 600
PARTIALS_SCHEMA = "window_start timestamp, messages bigint, attacks bigint, batch_id bigint"


def window_start(ts: Column, width_seconds: int) -> Column:
    """Start of the fixed window holding ``ts`` (multiples of the width from the epoch)."""
    width = F.lit(int(width_seconds) * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(micros / width).cast("bigint") * width)


def scored_traffic(messages: DataFrame, bundle: PipelineModel, taxonomy: DataFrame) -> DataFrame:
    """Valid messages with ``timestamp``, predicted ``signature``, ``category`` and ``is_attack``."""
    records = valid_message_records(messages)
    scored = bundle.transform(records).select("partition", "offset", "timestamp", "prediction")
    named = with_predicted_signature(scored, FE.label_vocabulary(bundle), "signature")
    fam = with_category(named, "signature", taxonomy, "category")
    return fam.withColumn("is_attack", F.col("category") != F.lit(NORMAL_CATEGORY))


def window_partials(scored: DataFrame, width_seconds: int = DEFAULT_WIDTH_SECONDS) -> DataFrame:
    """Per-window message and attack counts of one batch of scored traffic."""
    return (scored.groupBy(window_start(F.col("timestamp"), width_seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("is_attack")).alias("attacks")))


def start_window_counts(scored: DataFrame, partials: str, checkpoint: str,
                        width_seconds: int = DEFAULT_WIDTH_SECONDS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Stream per-batch window partials into ``partials/batch_id=N``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (window_partials(batch, width_seconds).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(partials))

    writer = scored.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def window_totals(spark: SparkSession, partials: str, width_seconds: int = DEFAULT_WIDTH_SECONDS) -> DataFrame:
    """Window totals over all partials: start, end, messages, attacks, attack_percent."""
    p = spark.read.schema(PARTIALS_SCHEMA).parquet(partials)
    totals = p.groupBy("window_start").agg(F.sum("messages").alias("messages"), F.sum("attacks").alias("attacks"))
    return totals.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(width_seconds))).alias("window_end"),
        F.col("messages").cast("bigint"), F.col("attacks").cast("bigint"),
        (F.try_divide(F.col("attacks").cast("double"), F.col("messages").cast("double")) * 100).alias("attack_percent"))


def alarms(totals: DataFrame, threshold_percent: float = 60.0, min_messages: int = 1) -> DataFrame:
    """Flag windows whose attack share reaches ``threshold_percent``.

    ``alarm`` is true when the window has at least ``min_messages`` messages and
    its share is at or above the threshold; ``raised`` marks the windows where
    the alarm turns on, because the window that ends where this one starts was
    quiet or absent.
    """
    alarm = (F.col("messages") >= F.lit(min_messages)) & (F.col("attack_percent") >= F.lit(threshold_percent))
    flagged = totals.withColumn("alarm", alarm)
    before = flagged.select(F.col("window_end").alias("window_start"), F.col("alarm").alias("__before"))
    return (flagged.join(before, "window_start", "left")
            .withColumn("raised", F.col("alarm") & ~F.coalesce("__before", F.lit(False))).drop("__before"))
