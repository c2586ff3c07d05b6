"""The message topic: Kafka, or files holding the same columns.

A Kafka source yields ``key``, ``value`` (binary), ``topic``, ``partition``,
``offset``, ``timestamp`` and ``timestampType``.  The same columns stored as
Parquet (an export of the topic, or a replay) can be read as a stream too, so
everything downstream is tested without a broker.  The Kafka connector
(``org.apache.spark:spark-sql-kafka-0-10_2.13``) must be on the classpath for
the Kafka functions.

:func:`topic_at` turns an address into a topic that can be published to and
subscribed to: ``kafka://broker:9092/name``, or a folder for stored messages.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = ("key binary, value binary, topic string, `partition` int, `offset` bigint, "
                "`timestamp` timestamp, timestampType int")


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
               **options: str) -> DataFrame:
    """Subscribe to a Kafka topic as a stream.

    ``min_partitions`` lets Spark split a large Kafka partition over several
    tasks -- the partition that carries a hot key would otherwise be one task.
    ``max_offsets_per_trigger`` bounds a micro-batch when catching up.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def write_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None,
                key: str = "msg_key", value: str = "msg_value"):
    """Publish ``key``/``value`` string columns to Kafka (batch write, or a stream when streaming)."""
    out = messages.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))
    if out.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def single_path_glob(path: str) -> str:
    """A glob that matches exactly ``path``; file streams accept a single data set this way."""
    path = path.rstrip("/")
    return path[:-1] + f"[{path[-1]}]"


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream topic-shaped Parquet files (new files are new messages)."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class Topic(Protocol):
    """Where publishers put keyed messages and detectors take them from."""

    def publish(self, messages: DataFrame, sending: int = 0) -> None:
        """Add ``msg_key`` and ``msg_value`` of every row; ``sending`` numbers the publisher's batches."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """All messages as a stream, from the earliest one on."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic of a Kafka cluster.  A batch that is sent again adds its messages again."""

    servers: str
    name: str

    def publish(self, messages: DataFrame, sending: int = 0) -> None:
        write_topic(messages, self.servers, self.name)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return read_topic(spark, self.servers, self.name)


@dataclass(frozen=True)
class StoredTopic:
    """Messages as Parquet files under one folder, where there is no broker.

    Each sending is a partition of the topic, and sending it again replaces it.  Offsets rise within a partition but
    leave gaps.  The files of a sending appear together once all of them are written.
    """

    folder: str

    def publish(self, messages: DataFrame, sending: int = 0) -> None:
        (messages.select(F.col("msg_key").cast("string").cast("binary").alias("key"),
                         F.col("msg_value").cast("string").cast("binary").alias("value"),
                         F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
                         F.lit(0).alias("timestampType"))
         .write.mode("overwrite").parquet(f"{self.folder}/partition={int(sending)}"))

    def subscribe(self, spark: SparkSession) -> DataFrame:
        name = self.folder.rstrip("/").rsplit("/", 1)[-1]
        return read_topic_files(spark, self.folder).withColumn("topic", F.lit(name))


def topic_at(address: str) -> Topic:
    """The topic at ``kafka://servers/name`` or in a folder."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        if not servers or not name:
            raise ValueError(f"{address!r} names no topic; write kafka://servers/name")
        return KafkaTopic(servers, name)
    return StoredTopic(address)
