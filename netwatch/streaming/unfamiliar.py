"""Flagging live connections that are unlike any known normal traffic.

The classifier only knows the attacks it was trained on.  A profile of normal traffic
(principal components and cluster centres) needs no attacks at all: a message farther
from its nearest centre than nearly all normal training rows is flagged.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from math import ceil

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netwatch.operators import anomaly as A
from netwatch.operators import features as FE
from netwatch.operators.splits import rank_in_order
from netwatch.streaming.detector import bad_messages, valid_message_records

SHARE = 0.99
FLAGGED = ("`partition` int, `offset` bigint, point array<double>, center array<double>, distance double, threshold double")


@dataclass
class TrafficProfile:
    """Fitted stages from records to clusters, and the distance that normal traffic hardly exceeds."""

    stages: PipelineModel
    threshold: float

    def save(self, path: str) -> None:
        self.stages.write().overwrite().save(f"{path}/stages")
        spark = SparkSession.active()
        spark.createDataFrame([(self.threshold,)], "threshold double").write.mode("overwrite").parquet(f"{path}/threshold")

    @staticmethod
    def load(spark: SparkSession, path: str) -> TrafficProfile:
        return TrafficProfile(PipelineModel.load(f"{path}/stages"), spark.read.parquet(f"{path}/threshold").first()[0])


def covering_distance(distances: DataFrame, share: float, column: str = "distance") -> float:
    """The smallest value that at least ``share`` of the rows do not exceed, exact and without sorting in one task."""
    ranked = rank_in_order(distances.select(column), [column])
    place = max(ceil(Decimal(str(share)) * ranked.count()), 1) - 1
    return ranked.where(F.col("__pos") == place).first()[column]


def _placed(records: DataFrame, stages: PipelineModel, keep: list[str]) -> DataFrame:
    """``keep``, ``point``, the nearest ``center`` and the squared ``distance`` to it."""
    kmeans = next(s for s in stages.stages if isinstance(s, KMeansModel))
    points = A.as_array(stages.transform(records), "pca", "point").select(*keep, "cluster", "point")
    near = A.attach_centroids(points, A.centroid_table(records.sparkSession, kmeans))
    return near.withColumn("distance", A.squared_distance(F.col("point"), F.col("center"))).drop("cluster")


def fit_profile(records: DataFrame, is_normal: str = "is_normal", share: float = SHARE) -> TrafficProfile | None:
    """Learn normal traffic from complete records; None without any normal one.

    Vocabularies come from all records, everything else from those marked by ``is_normal``.
    """
    normal = records.where(F.col(is_normal))
    if normal.isEmpty():
        return None
    features = FE.fit_feature_stages(records)
    model = A.fit_normal_model(features.transform(records), is_normal)
    stages = PipelineModel(stages=[*features.stages, model.pca, model.kmeans])
    model.release()
    return TrafficProfile(stages, covering_distance(_placed(normal, stages, []), share))


def unfamiliar(messages: DataFrame, profile: TrafficProfile) -> DataFrame:
    """Valid messages whose distance is above the threshold."""
    placed = _placed(valid_message_records(messages), profile.stages, ["partition", "offset"])
    return (placed.where(F.col("distance") > F.lit(profile.threshold)).withColumn("threshold", F.lit(profile.threshold))
            .select("partition", "offset", "point", "center", "distance", "threshold"))


def start_flagging(messages: DataFrame, profile: TrafficProfile, flagged: str, quarantine: str, checkpoint: str,
                   trigger: dict | None = None) -> list[StreamingQuery]:
    """Write unfamiliar messages, and bad ones to the quarantine; a later start goes on where this one stopped."""
    queries = []
    for name, rows, path in (("flagged", unfamiliar(messages, profile), flagged), ("quarantine", bad_messages(messages), quarantine)):
        writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
        queries.append((writer.trigger(**trigger) if trigger else writer).start())
    return queries
