"""Distance-based anomaly operators: PCA, k-means, centroids, silhouette, outliers.

Everything that touches every row is a DataFrame expression: distances are
array or column arithmetic inside codegen, centroids are joined as literals
(there are only a handful), and the top-k is Spark's bounded
``TakeOrderedAndProject``.  Fitting PCA and k-means is Spark ML's distributed
covariance and Lloyd iterations; only model-sized results reach the driver.

Silhouettes use squared Euclidean distance and are exact without pairwise
work: the mean distance from a point ``x`` to the members of group ``C`` is
``|x - m_C|^2 + V_C`` where ``m_C`` is the group mean and ``V_C`` the mean
squared deviation of its members -- both terms non-negative, so no
cancellation on large byte counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, PCAModel, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netwatch.session import checkpointed

PCA_K = 9
CLUSTERS = 2
MAX_ITER = 100
KMEANS_SEED = 1


def fit_pca(vectors: DataFrame, k: int = PCA_K, features: str = "features", out: str = "pca") -> PCAModel:
    """Principal components of ``features`` (covariance computed distributedly)."""
    return PCA(k=k, inputCol=features, outputCol=out).fit(vectors)


def pca_table(spark, model: PCAModel) -> DataFrame:
    """``component``, ``loading`` (unit vector) and ``explained_variance`` per component."""
    pc = model.pc.toArray()
    ev = model.explainedVariance.toArray()
    rows = [(i, [float(x) for x in pc[:, i]], float(ev[i])) for i in range(pc.shape[1])]
    return spark.createDataFrame(rows, "component int, loading array<double>, explained_variance double")


def fit_kmeans(points: DataFrame, k: int = CLUSTERS, max_iter: int = MAX_ITER, seed: int = KMEANS_SEED,
               features: str = "pca") -> KMeansModel:
    """K-means run to exact convergence (tolerance 0) or ``max_iter`` iterations."""
    return KMeans(k=k, maxIter=max_iter, seed=seed, tol=0.0, featuresCol=features,
                  predictionCol="cluster").fit(points)


def centroids(model: KMeansModel) -> list[list[float]]:
    return [[float(x) for x in c] for c in model.clusterCenters()]


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays (no square root)."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def distance_to_assigned(df: DataFrame, point: str, cluster: str, centers: list[list[float]],
                         out: str = "distance") -> DataFrame:
    """Squared distance of each point to the centre of its assigned cluster (centres as literals)."""
    table = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centers])
    return df.withColumn(out, squared_distance(F.col(point), F.get(table, F.col(cluster))))


def kmeans_summary(assigned: DataFrame, centers: list[list[float]], point: str = "pca_arr",
                   cluster: str = "cluster") -> DataFrame:
    """Per cluster: ``center``, ``size`` and ``cost`` (sum of squared distances to it)."""
    spark = assigned.sparkSession
    with_d = distance_to_assigned(assigned, point, cluster, centers, "__d")
    stats = with_d.groupBy(cluster).agg(F.count(F.lit(1)).alias("size"), F.sum("__d").alias("cost"))
    cdf = spark.createDataFrame([(i, c) for i, c in enumerate(centers)], f"{cluster} int, center array<double>")
    return (cdf.join(stats, cluster, "left")
            .select(cluster, "center", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
                    F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost")))


def top_k(df: DataFrame, order: list[Column], k: int = 10, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (bounded top-k, no global sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sum_of_squares(cols: list[str], center: list[float]) -> Column:
    """``sum((col_i - center_i)^2)`` over numeric columns, as doubles."""
    expr = None
    for c, m in zip(cols, center):
        d = F.col(c).cast("double") - F.lit(float(m))
        e = d * d
        expr = e if expr is None else expr + e
    return expr


def group_means(df: DataFrame, group: str, cols: list[str]) -> dict:
    """Mean vector and row count per group (one row for each attack family reaches the driver)."""
    rows = (df.groupBy(group).agg(F.count(F.lit(1)).alias("__n"),
                                  *[F.avg(F.col(c).cast("double")).alias(c) for c in cols])
            .collect())
    return {r[group]: (int(r["__n"]), [float(r[c]) for c in cols]) for r in rows}


def distance_to_group_mean(df: DataFrame, group: str, cols: list[str], means: dict,
                           out: str = "distance") -> DataFrame:
    """Squared distance of each row to the mean of its own group."""
    expr = None
    for g, (_, mu) in means.items():
        cond = F.col(group).isNull() if g is None else F.col(group) == F.lit(g)
        expr = F.when(cond, sum_of_squares(cols, mu)) if expr is None else expr.when(cond, sum_of_squares(cols, mu))
    return df.withColumn(out, expr if expr is not None else F.lit(None).cast("double"))


def silhouette_by_group(df: DataFrame, group: str, cols: list[str]) -> DataFrame:
    """Exact squared-Euclidean silhouette per group and overall (``group`` null).

    ``a`` is the mean distance to the other members of a row's group, ``b`` the
    smallest mean distance to another group; ``s = (b - a) / max(a, b)`` and
    ``s = 0`` for a row alone in its group or when ``a = b``.
    """
    means = group_means(df, group, cols)
    keys = list(means)
    # Mean squared deviation of each group's members from their mean (second pass).
    dev = distance_to_group_mean(df, group, cols, means, "__dev")
    v_rows = dev.groupBy(group).agg(F.avg("__dev").alias("v")).collect()
    spread = {r[group]: float(r["v"]) for r in v_rows}

    def is_g(g) -> Column:
        return F.col(group).eqNullSafe(F.lit(g))

    # One column per group: mean distance from the row to that group's members.
    dist_cols = [f"__d{i}" for i in range(len(keys))]
    per_group = df.select(group, *[(sum_of_squares(cols, means[g][1]) + F.lit(spread[g])).alias(d)
                                   for g, d in zip(keys, dist_cols)])
    own_n = F.lit(None).cast("long")
    own_d = F.lit(None).cast("double")
    for g, d in zip(keys, dist_cols):
        own_n = F.when(is_g(g), F.lit(means[g][0])).otherwise(own_n)
        own_d = F.when(is_g(g), F.col(d)).otherwise(own_d)
    a = F.when(own_n > 1, own_d * own_n / (own_n - 1))
    b = None
    for g, d in zip(keys, dist_cols):
        other = F.when(~is_g(g), F.col(d))
        b = other if b is None else F.least(b, other)
    scored = per_group.select(group, a.alias("__a"), (b if b is not None else F.lit(None)).alias("__b"))
    s = (F.when(F.col("__a").isNull() | F.col("__b").isNull(), F.lit(0.0))
         .when(F.col("__a") == F.col("__b"), F.lit(0.0))
         .otherwise((F.col("__b") - F.col("__a")) / F.greatest(F.col("__a"), F.col("__b"))))
    scored = scored.select(group, s.alias("s"))
    # One pass: rollup gives the per-group rows and the overall row (group null).
    agg = (scored.rollup(group)
           .agg(F.count(F.lit(1)).alias("rows"), F.avg("s").alias("silhouette"), F.grouping(group).alias("__all")))
    return agg.select(F.when(F.col("__all") == 1, F.lit(None)).otherwise(F.col(group)).cast("string").alias(group),
                      "rows", "silhouette")


def as_array(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, vector_to_array(F.col(col)))


def centroid_table(spark, model: KMeansModel, cluster: str = "cluster") -> DataFrame:
    """Cluster centres as a table: ``cluster`` and ``center`` (array of doubles)."""
    return spark.createDataFrame([(i, c) for i, c in enumerate(centroids(model))],
                                 f"{cluster} int, center array<double>")


def attach_centroids(assigned: DataFrame, centers: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Left join each assigned row with its cluster's centre.

    The few centres go to every task; a shuffle would bring all rows of a cluster into one.
    """
    return assigned.join(F.broadcast(centers), cluster, "left")


@dataclass
class NormalTrafficModel:
    """PCA and k-means fitted on normal rows, and every row projected and assigned."""
    assigned: DataFrame     # input rows plus ``pca`` (vector), ``pca_arr`` and ``cluster``
    pca: PCAModel
    kmeans: KMeansModel
    centers: list[list[float]]
    cached: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Drop the cached vectors and projections (results already materialised stay valid)."""
        for df in self.cached:
            df.unpersist()


def fit_normal_model(vectors: DataFrame, is_normal: str = "is_normal", features: str = "features",
                     k: int = PCA_K, clusters: int = CLUSTERS, seed: int = KMEANS_SEED,
                     scale: bool = False) -> NormalTrafficModel:
    """Model normal traffic and place every row relative to it.

    PCA is fitted on the rows where ``is_normal`` is true, every row is
    projected (not centred), and k-means on the normal projections assigns
    each row its nearest centre.  With ``scale`` each slot is first divided
    by its standard deviation over normal rows.
    """
    if scale:
        scaler = StandardScaler(inputCol=features, outputCol="__scaled", withMean=False, withStd=True)
        vectors = (scaler.fit(vectors.where(F.col(is_normal))).transform(vectors)
                   .drop(features).withColumnRenamed("__scaled", features))
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    pca = fit_pca(vectors.where(F.col(is_normal)), k, features, "pca")
    projected = pca.transform(vectors).persist(StorageLevel.MEMORY_AND_DISK)
    km = fit_kmeans(projected.where(F.col(is_normal)), clusters, MAX_ITER, seed, "pca")
    assigned = km.transform(projected).withColumn("pca_arr", vector_to_array(F.col("pca")))
    return NormalTrafficModel(assigned, pca, km, centroids(km), (vectors, projected))


def rank_anomalies(vectors: DataFrame, is_normal: str = "is_normal", k: int = 10,
                   tie_break: list[str] | None = None, features: str = "features",
                   scale: bool = False) -> DataFrame:
    """The ``k`` rows farthest (squared distance) from their nearest normal-traffic centre.

    Output: the input columns (without the vectors) plus ``rank``, ``cluster`` and
    ``distance``; ``tie_break`` columns order rows of equal distance.
    """
    model = fit_normal_model(vectors, is_normal, features, scale=scale)
    scored = distance_to_assigned(model.assigned, "pca_arr", "cluster", model.centers, "distance")
    order = [F.col("distance").desc()] + [F.col(c).asc_nulls_first() for c in (tie_break or [])]
    keep = [c for c in vectors.columns if c != features]
    top = top_k(scored, order, k).select("rank", "cluster", "distance", *keep).transform(checkpointed)
    model.release()
    return top
