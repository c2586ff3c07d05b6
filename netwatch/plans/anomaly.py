"""Anomaly jobs: how far connections lie from a model of normal traffic.

The model of normality is PCA (k = 9) fitted on the feature vectors of normal
connections, then k-means (k = 2) on their projections.  Every connection --
normal or not -- is projected, assigned to its nearest centre and ranked by
squared distance.  Simpler profiles (the mean of normal traffic, the mean of
each attack family) rank connections over the 38 numeric fields directly.
"""

from __future__ import annotations

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwatch.functions.taxonomy import with_category
from netwatch.operators import anomaly as A
from netwatch.operators import features as FE
from netwatch.plans.training_data import kept_rows
from netwatch.schema import LABELLED_COLUMNS, NUMERIC_COLUMNS, RECORD_COLUMNS
from netwatch.session import checkpointed
from netwatch.sources.tables import Tables

NORMAL_LABEL = "normal"


def is_normal() -> F.Column:
    return F.coalesce(F.col("attack") == F.lit(NORMAL_LABEL), F.lit(False))


def labelled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows with their feature vector (vocabularies over all kept rows) and ``is_normal``."""
    kept = kept_rows(spark, folder)
    stages = FE.fit_feature_stages(kept)
    return stages.transform(kept).select(*LABELLED_COLUMNS, FE.FEATURES, is_normal().alias("is_normal"))


def normal_model(spark: SparkSession, folder: str, scale: bool = False) -> A.NormalTrafficModel:
    """PCA + k-means model of normal traffic over the folder's labelled connections."""
    return A.fit_normal_model(labelled_vectors(spark, folder), "is_normal", FE.FEATURES, scale=scale)


def normal_traffic_pca(spark: SparkSession, folder: str) -> DataFrame:
    """The nine principal components of normal traffic with their explained variance."""
    kept = kept_rows(spark, folder)
    stages = FE.fit_feature_stages(kept)
    normal = stages.transform(kept.where(is_normal()))
    return A.pca_table(spark, A.fit_pca(normal, A.PCA_K, FE.FEATURES, "pca"))


def normal_traffic_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Two clusters of the projected normal traffic: centre, size and cost."""
    m = normal_model(spark, folder)
    normal = m.assigned.where(F.col("is_normal"))
    summary = A.kmeans_summary(normal, m.centers, "pca_arr", "cluster").transform(checkpointed)
    m.release()
    return summary


def kmeans_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the normal-traffic clustering: silhouette and total cost."""
    m = normal_model(spark, folder)
    normal = m.assigned.where(F.col("is_normal"))
    evaluator = ClusteringEvaluator(featuresCol="pca", predictionCol="cluster",
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    sil = evaluator.evaluate(normal)
    summary = A.kmeans_summary(normal, m.centers, "pca_arr", "cluster")
    stats = summary.agg(F.sum("size").alias("rows"), F.sum("cost").alias("training_cost")).collect()[0]
    m.release()
    return spark.createDataFrame([(A.CLUSTERS, int(stats["rows"] or 0), float(sil),
                                   float(stats["training_cost"] or 0.0))],
                                 "k int, rows bigint, silhouette double, training_cost double")


def anomaly_status() -> F.Column:
    """``Normal`` for normal traffic, ``Anomaly`` for everything else."""
    return F.when(F.col("is_normal"), F.lit("Normal")).otherwise(F.lit("Anomaly"))


def cluster_label_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Connections per (cluster, anomaly status), first ten groups in that order."""
    m = normal_model(spark, folder)
    counts = (m.assigned.groupBy("cluster", anomaly_status().alias("status"))
              .agg(F.count(F.lit(1)).alias("count")))
    first = counts.orderBy("cluster", "status").limit(10).transform(checkpointed)
    m.release()
    return first


def rank_traffic_anomalies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` connections farthest from their nearest normal-traffic centre."""
    ranked = A.rank_anomalies(labelled_vectors(spark, folder), "is_normal", k, tie_break=LABELLED_COLUMNS)
    return ranked.select("rank", "cluster", "distance", anomaly_status().alias("status"), *LABELLED_COLUMNS)


def _families(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return with_category(kept_rows(spark, folder), "attack", t.attack_taxonomy, "family")


def family_centroid_outliers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` connections farthest from the mean of their own attack family."""
    df = _families(spark, folder)
    means = A.group_means(df, "family", NUMERIC_COLUMNS)
    scored = A.distance_to_group_mean(df, "family", NUMERIC_COLUMNS, means, "distance")
    order = ([F.col("distance").desc()] + [F.col(c).asc_nulls_first() for c in RECORD_COLUMNS]
             + [F.col("attack").asc_nulls_first()])
    return A.top_k(scored, order, k).select("rank", "family", "distance", *LABELLED_COLUMNS)


def normal_profile_outliers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` connections farthest from the mean of normal traffic."""
    kept = kept_rows(spark, folder)
    means = A.group_means(kept.where(is_normal()).withColumn("__g", F.lit(1)), "__g", NUMERIC_COLUMNS)
    if not means:
        return kept.select(F.lit(None).cast("int").alias("rank"), F.lit(None).cast("double").alias("distance"),
                           *LABELLED_COLUMNS).where(F.lit(False))
    _, profile = means[1]
    scored = kept.withColumn("distance", A.sum_of_squares(NUMERIC_COLUMNS, profile))
    order = ([F.col("distance").desc()] + [F.col(c).asc_nulls_first() for c in RECORD_COLUMNS]
             + [F.col("attack").asc_nulls_first()])
    return A.top_k(scored, order, k).select("rank", "distance", *LABELLED_COLUMNS)


def silhouette_by_attack_family(spark: SparkSession, folder: str) -> DataFrame:
    """Exact silhouette of attack families over the 38 numeric fields, per family and overall."""
    df = _families(spark, folder).select("family", *NUMERIC_COLUMNS)
    return A.silhouette_by_group(df, "family", NUMERIC_COLUMNS)
