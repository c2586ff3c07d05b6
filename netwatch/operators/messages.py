"""Bookkeeping of topic messages: repeated sendings, and what each detector batch read and how late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netwatch.operators.ingest import with_validity

NO_TIME = -1000  # microseconds since 1970: what a producer without a clock sends
OFFSETS_TOGETHER = 4096  # offsets that are matched with batches by one key


def drop_retries(messages: DataFrame) -> DataFrame:
    """Keep the earliest of messages with the same key and value: ``partition``, ``offset`` and ``copies``.

    Messages without a key or value cannot be matched and all stay.  Values are compared by length and SHA-256, so they
    are not shuffled, and repeated ones are joined within each task first.  A key with many values is spread over tasks
    by value.
    """
    place = F.struct("timestamp", "partition", "offset")
    unmatched = F.col("key").isNull() | F.col("value").isNull()
    marked = messages.select(
        "key", F.sha2("value", 256).alias("digest"), F.octet_length("value").alias("size"), place.alias("place"),
        F.when(unmatched, F.struct("partition", "offset")).alias("own"))
    groups = marked.groupBy("key", "digest", "size", "own").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))
    return groups.select("first.partition", "first.offset", "copies")


def batch_latency(offsets: DataFrame, messages: DataFrame, commits: DataFrame) -> DataFrame:
    """What each micro-batch read: messages, share of valid ones, and seconds from producer to commit.

    ``offsets`` has the range each batch reads of each partition (``start_offset`` to below ``end_offset``).  Ranges may
    overlap.  They are cut at multiples of ``OFFSETS_TOGETHER``, so that messages find theirs by equal keys, and a
    partition with most of the messages is spread over tasks.  Both sides are sorted: compressed messages look small
    enough to be sent to every task, but are not.
    """
    committed = commits.groupBy("batch_id").agg(F.max("committed_at").alias("committed_at"))
    batches = offsets.select("batch_id").distinct().join(committed, "batch_id", "left")
    part = F.floor(F.col("offset") / OFFSETS_TOGETHER)
    ranges = (offsets.where("end_offset > start_offset")
              .select("batch_id", F.col("partition").cast("int").alias("partition"), "start_offset", "end_offset",
                      F.explode(F.sequence(F.floor(F.col("start_offset") / OFFSETS_TOGETHER),
                                           F.floor((F.col("end_offset") - 1) / OFFSETS_TOGETHER))).alias("part"))
              .join(committed, "batch_id", "left"))
    sent = F.nullif(F.unix_micros("timestamp"), F.lit(NO_TIME))
    judged = (with_validity(messages.select("partition", "offset", sent.alias("sent"), "value"), keep=["partition", "offset", "sent"])
              .withColumn("part", part))
    read = (judged.join(ranges.hint("merge"), ["partition", "part"])
            .where((F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))))
    lag = (F.unix_micros("committed_at") - F.col("sent")) / F.lit(1e6)
    figures = read.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"), F.avg(F.col("valid").cast("double")).alias("valid_share"),
        F.avg(lag).alias("avg_lag_s"), F.max(lag).alias("max_lag_s"))
    return (batches.join(figures, "batch_id", "left")
            .select("batch_id", "committed_at", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                    "valid_share", "avg_lag_s", "max_lag_s"))
