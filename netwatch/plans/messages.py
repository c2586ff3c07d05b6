"""Jobs that watch over the message topic: repeated sendings, and how far the detector lags behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netwatch.operators.messages import batch_latency, drop_retries
from netwatch.sources.tables import Tables


def drop_producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    """The messages to score when each one that the producer sent again counts once."""
    return drop_retries(Tables(spark, folder).topic_messages)


def detector_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, valid share and lag of every micro-batch of the detector."""
    t = Tables(spark, folder)
    return batch_latency(t.batch_offsets, t.topic_messages, t.sink_commits)
