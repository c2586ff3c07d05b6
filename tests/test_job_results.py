"""Results of whole jobs against plain computations on the same rows."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from netwatch.operators import classify as C
from netwatch.operators.ingest import parse_log_lines
from netwatch.plans import anomaly, classifiers, ingest, replay, streams, training_data
from netwatch.schema import RECORD_COLUMNS, RECORD_FIELDS
from netwatch.sources.tables import Tables


@pytest.fixture(scope="module")
def placed(spark, sf0001):
    """Every complete connection with its point, cluster and whether it is normal; and the centres."""
    model = anomaly.normal_model(spark, sf0001)
    rows = model.assigned.select("pca_arr", "cluster", "is_normal").collect()
    model.release()
    return np.array([r["pca_arr"] for r in rows]), np.array([r["cluster"] for r in rows]), np.array([r["is_normal"] for r in rows]), np.array(model.centers)


def test_silhouette_of_normal_traffic(spark, sf0001, placed):
    points, clusters, normal, centers = placed
    points, clusters = points[normal], clusters[normal]
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    own, scores = clusters[:, None] == clusters[None], []
    for i in range(len(points)):
        inside, outside = own[i].sum() - 1, (~own[i]).sum()
        a, b = apart[i][own[i]].sum() / max(inside, 1), apart[i][~own[i]].sum() / max(outside, 1)
        scores.append((b - a) / max(a, b) if inside and max(a, b) else 0.0)
    got = anomaly.kmeans_silhouette(spark, sf0001).collect()[0]
    assert (got["k"], got["rows"]) == (2, len(points)) and got["silhouette"] == pytest.approx(np.mean(scores), abs=1e-6)
    assert got["training_cost"] == pytest.approx(((points - centers[clusters]) ** 2).sum(), rel=1e-6)


def test_clusters_against_anomaly_status(spark, sf0001, placed):
    _, clusters, normal, _ = placed
    want = Counter((int(c), "Normal" if n else "Anomaly") for c, n in zip(clusters, normal, strict=True))
    got = [tuple(r) for r in anomaly.cluster_label_contingency(spark, sf0001).collect()]
    assert got == [(*key, n) for key, n in sorted(want.items())][:10]


def test_most_distant_connections(spark, sf0001, placed):
    points, _, _, centers = placed
    nearest = np.sort(((points[:, None] - centers[None]) ** 2).sum(axis=2).min(axis=1))[::-1][:10]
    got = anomaly.rank_traffic_anomalies(spark, sf0001).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    np.testing.assert_allclose([r["distance"] for r in got], nearest, rtol=1e-6)


def test_encoded_records_decode_to_themselves(spark, sf0001):
    rows = ingest.encode_record_json(spark, sf0001).collect()
    assert len(rows) == training_data.kept_rows(spark, sf0001).count()
    assert all(json.loads(r["msg_value"]) == {c: r[c] for c in RECORD_COLUMNS} for r in rows)


def test_logistic_model_beats_the_most_frequent_label(spark, sf0001):
    got = classifiers.train_logistic_classifier(spark, sf0001).collect()[0]
    test = training_data.train_test_split(spark, sf0001).where("split = 'test'").groupBy("attack").count().collect()
    assert got["n_test"] == sum(r["count"] for r in test)
    assert got["accuracy"] > max(r["count"] for r in test) / got["n_test"] and got["accuracy"] + got["error_rate"] == pytest.approx(1)


def test_tuned_forest_is_the_best_candidate_and_is_saved(spark, sf0001):
    rows = classifiers.tune_forest_classifier(spark, sf0001).orderBy("num_trees", "max_depth").collect()
    assert [(r["num_trees"], r["max_depth"]) for r in rows] == [(10, 5), (10, 10), (20, 5), (20, 10)]
    best = max(rows, key=lambda r: r["cv_accuracy"])  # the first of equal ones
    assert [r["chosen"] for r in rows] == [r is best for r in rows] and all((r["test_accuracy"] is None) != r["chosen"] for r in rows)
    bundle = classifiers.saved_bundle(spark, sf0001, C.TUNED_FOREST)
    assert (bundle.stages[-1].getNumTrees, bundle.stages[-1].getMaxDepth()) == (best["num_trees"], best["max_depth"])
    test = training_data.train_test_split(spark, sf0001).where("split = 'test'")
    assert C.accuracy_of(bundle.transform(test)).collect()[0]["accuracy"] == pytest.approx(best["test_accuracy"])


def test_traffic_summary_counts_every_scored_line(spark, sf0001):
    got = classifiers.log_traffic_threat_summary(spark, sf0001).orderBy("position").collect()
    total = classifiers.score_log_lines_batch(spark, sf0001).count()
    normal = next(r["count"] for r in got if r["category"] == "normal")
    assert len(got) == 6 and sum(r["count"] for r in got) == total
    assert all(r["attack_percent"] == pytest.approx(100 * (total - normal) / total) for r in got)


def test_replay_lines_parse_to_their_records(spark, sf0001):
    written, halves = replay.labelled_to_replay_csv(spark, sf0001), replay.split_replay_logs(spark, sf0001)
    count = {r["half"]: r["count"] for r in halves.groupBy("half").count().collect()}
    assert {r["half"]: r["count"] for r in written.groupBy("half").count().collect()} == count
    plain = F.lit(True)
    for name, kind in RECORD_FIELDS:
        plain = plain & F.col(name).isNotNull() & (~F.col(name).contains(",") if kind == "string" else F.lit(True))
    parsed = parse_log_lines(written.select("half", F.col("line").alias("value"))).where("error is null and protocol_type <> '' and service <> '' and flag <> ''")
    assert sorted(map(repr, parsed.select(*RECORD_COLUMNS).collect())) == sorted(map(repr, halves.where(plain).select(*RECORD_COLUMNS).collect()))


def test_a_carriage_return_inside_a_value_does_not_cut_its_line(spark, tmp_path):
    """Made up: a service name with a carriage return in it."""
    row = {name: {"int": 1, "double": 0.5, "string": "a\rb"}[kind] for name, kind in RECORD_FIELDS}
    schema = ", ".join(f"`{name}` {kind}" for name, kind in RECORD_FIELDS)
    records = spark.createDataFrame([tuple(row.values())] * 4, schema)
    lines = replay.write_halves(records, str(tmp_path / "halves")).collect()
    assert len(lines) == 2 and all(r["line"].count("a\rb") == 3 for r in lines)


def test_alarms_follow_the_windows(spark, sf0001):
    got = {r["window_start"]: r for r in streams.attack_share_alarm(spark, sf0001, width_seconds=3600, threshold_percent=50.0).collect()}
    assert sum(r["messages"] for r in got.values()) == ingest.valid_messages(spark, sf0001).count()
    before = {r["window_end"]: r["alarm"] for r in got.values()}
    for start, r in got.items():
        assert r["alarm"] == (100 * r["attacks"] / r["messages"] >= 50) and r["raised"] == (r["alarm"] and not before.get(start, False))
    assert any(r["raised"] for r in got.values()) and Tables(spark, sf0001).topic_messages.count() > len(got)
