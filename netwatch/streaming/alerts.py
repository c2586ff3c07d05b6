"""Alerts for detected attacks that name the connection.

Stored predictions alone cannot be traced back to a connection.  An alert holds the
message's place in the topic, its key and time, the fields an operator looks at
first, and how sure the model is.  Alerts go to a file sink with a checkpoint: a
batch that runs again after a crash replaces its own files, so no alert is repeated.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netwatch.functions.taxonomy import NORMAL_CATEGORY, with_category
from netwatch.operators import features as FE
from netwatch.operators.classify import with_predicted_signature
from netwatch.streaming.detector import valid_message_records

ALERTS = ("`partition` int, `offset` bigint, msg_key string, `timestamp` timestamp, protocol_type string, service string, "
          "flag string, src_bytes int, dst_bytes int, signature string, category string, probability double")


def attack_alerts(messages: DataFrame, bundle: PipelineModel, taxonomy: DataFrame) -> DataFrame:
    """One row for each valid message predicted as anything but normal traffic; unknown signatures are attacks."""
    scored = bundle.transform(valid_message_records(messages))
    chance = F.element_at(vector_to_array("probability"), F.col("prediction").cast("int") + 1)
    named = with_predicted_signature(scored.withColumn("chance", chance), FE.label_vocabulary(bundle), "signature")
    found = with_category(named, "signature", taxonomy, "category").where(F.col("category") != NORMAL_CATEGORY)
    return found.select("partition", "offset", "msg_key", "timestamp", "protocol_type", "service", "flag", "src_bytes",
                        "dst_bytes", "signature", "category", F.col("chance").alias("probability"))


def start_alerts(messages: DataFrame, bundle: PipelineModel, taxonomy: DataFrame, alerts: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write alerts as they are found; a later start on the same folders goes on where this one stopped."""
    writer = (attack_alerts(messages, bundle, taxonomy).writeStream.format("parquet").option("path", alerts)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(alerts)
