"""Classifier, split and anomaly invariants on the sf0.01 labelled data."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import functions as F

from netwatch.plans import anomaly, classifiers, training_data


def test_split_is_seeded_and_near_seventy_thirty(spark, sf001):
    a = training_data.train_test_split(spark, sf001)
    b = training_data.train_test_split(spark, sf001)
    assert a.count() == b.count()
    share = a.where(F.col("split") == "test").count() / a.count()
    assert abs(share - 0.3) < 0.05
    assert a.groupBy("split").count().collect() == b.groupBy("split").count().collect()
    kept = training_data.kept_rows(spark, sf001)
    cols = kept.columns
    assert a.select(*cols).exceptAll(kept).count() == 0 and kept.exceptAll(a.select(*cols)).count() == 0


def test_forest_beats_majority_and_round_trips(spark, sf001):
    m = classifiers.train_forest_classifier(spark, sf001).collect()[0]
    cmp = {r["algorithm"]: r for r in classifiers.compare_classifiers(spark, sf001).collect()}
    assert m["accuracy"] > cmp["random_forest"]["majority_share"]
    assert cmp["logistic_regression"]["accuracy"] > cmp["logistic_regression"]["majority_share"]
    scored = classifiers.score_log_lines_batch(spark, sf001).collect()
    for r in scored[:200]:
        p = np.array(r["probability"])
        assert abs(p.sum() - 1) < 1e-9 and (p >= 0).all()
        assert r["prediction"] == float(int(np.argmax(p)))
    reloaded = classifiers.save_and_reload_bundle(spark, sf001)
    assert reloaded.where(F.col("prediction") != F.col("reloaded_prediction")).count() == 0
    conf = classifiers.classifier_confusion_matrix(spark, sf001).collect()
    assert sum(r["count"] for r in conf) == m["n_test"]
    hits = sum(r["count"] for r in conf if r["label"] == r["predicted"])
    assert abs(hits / m["n_test"] - m["accuracy"]) < 1e-12


def test_pca_and_kmeans_laws(spark, sf001):
    pca = anomaly.normal_traffic_pca(spark, sf001).orderBy("component").collect()
    load = np.array([r["loading"] for r in pca])
    assert np.allclose(load @ load.T, np.eye(len(pca)), atol=1e-8)
    ev = [r["explained_variance"] for r in pca]
    assert all(x >= y - 1e-12 for x, y in zip(ev, ev[1:]))
    m = anomaly.normal_model(spark, sf001)
    pts = np.array([r["pca_arr"] for r in m.assigned.where("is_normal").select("pca_arr").collect()])
    centers = np.array(m.centers)
    d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    km = {r["cluster"]: r for r in anomaly.normal_traffic_kmeans(spark, sf001).collect()}
    assert sum(r["size"] for r in km.values()) == len(pts)
    for c, r in km.items():
        assert r["size"] == int((nearest == c).sum())
        assert np.isclose(r["cost"], d[nearest == c, c].sum(), rtol=1e-6)
        if m.kmeans.summary.numIter < 100:
            assert np.allclose(pts[nearest == c].mean(axis=0), centers[c], rtol=1e-6, atol=1e-9)


def test_family_silhouette_overall_matches_spark_evaluator(spark, sf001):
    from netwatch.operators import anomaly as A
    from netwatch.schema import NUMERIC_COLUMNS
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    df = anomaly._families(spark, sf001)
    ours = {r["family"]: r for r in A.silhouette_by_group(df.select("family", *NUMERIC_COLUMNS), "family",
                                                          NUMERIC_COLUMNS).collect()}
    vec = VectorAssembler(inputCols=NUMERIC_COLUMNS, outputCol="v").transform(df)
    vec = StringIndexer(inputCol="family", outputCol="fam").fit(vec).transform(vec)
    ref = ClusteringEvaluator(featuresCol="v", predictionCol="fam", distanceMeasure="squaredEuclidean").evaluate(vec)
    assert abs(ours[None]["silhouette"] - ref) < 1e-6


def test_train_only_vocabularies(spark, sf001):
    from netwatch.operators import classify as C
    from netwatch.operators import features as FE
    run = C.train_bundle(training_data.labelled_with_key(spark, sf001), C.FOREST, 0.3, 42,
                         training_data.ROW_KEY, fit_on="train")
    labels = FE.label_vocabulary(run.bundle)
    train_labels = {r[0] for r in run.train.select("attack").distinct().collect() if r[0] is not None}
    assert set(labels) == train_labels
    m = C.metrics(run).collect()[0]
    run.release()
    assert 0.0 <= m["accuracy"] <= 1.0 and m["n_classes"] == len(labels) + 1


def test_planted_outlier_ranks_first(spark):
    from pyspark.ml.linalg import Vectors
    from netwatch.operators import anomaly as A
    rng = np.random.default_rng(7)
    # Made-up points: two tight groups of normal traffic and one far-away planted row.
    rows = [(i, True, Vectors.dense(rng.normal(c, 0.1, 5).tolist()))
            for i, c in enumerate([0.0] * 60 + [5.0] * 60)]
    rows.append((999, False, Vectors.dense([40.0, -30.0, 25.0, 0.0, 60.0])))
    df = spark.createDataFrame(rows, ["id", "is_normal", "features"])
    normal = df.where("is_normal")
    pca = A.fit_pca(normal, 3, "features", "pca")
    projected = pca.transform(df)
    km = A.fit_kmeans(projected.where("is_normal"), 2, 100, 1, "pca")
    assigned = A.as_array(km.transform(projected), "pca", "pca_arr")
    scored = A.distance_to_assigned(assigned, "pca_arr", "cluster", A.centroids(km), "distance")
    top = A.top_k(scored, [F.col("distance").desc(), F.col("id")], 3).orderBy("rank").collect()
    assert top[0]["id"] == 999 and [r["rank"] for r in top] == [1, 2, 3]


def test_pca_matches_covariance_eigenvectors(spark, sf001):
    from pyspark.ml.functions import vector_to_array
    normal = anomaly.labelled_vectors(spark, sf001).where("is_normal")
    x = np.array([r["f"] for r in normal.select(vector_to_array("features").alias("f")).collect()])
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    pca = anomaly.normal_traffic_pca(spark, sf001).orderBy("component").collect()
    for r in pca[:3]:
        i = r["component"]
        assert abs(abs(float(np.dot(r["loading"], vecs[:, i]))) - 1) < 1e-6
        assert abs(r["explained_variance"] - vals[i] / vals.sum()) < 1e-9
