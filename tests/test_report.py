"""Report arithmetic on a small categorised table and on empty input."""

from __future__ import annotations

from netwatch.functions.taxonomy import DEFAULT_TAXONOMY, categorise, taxonomy_frame
from netwatch.operators import report as R

LABELS = ["normal", "neptune", "satan", "ipsweep", "portsweep", "smurf", "nmap", "back", "teardrop",
          "warezclient", "pod", "guess_passwd", "buffer_overflow", "warezmaster", "land", "imap",
          "rootkit", "loadmodule", "ftp_write", "multihop", "phf", "perl", "spy"]

# 16 predictions made up for the test: 5 normal, 4 smurf, 2 satan, 1 warezclient, 1 buffer_overflow, 3 outside the list.
PREDICTIONS = [0.0] * 5 + [5.0] * 4 + [2.0] * 2 + [9.0, 12.0] + [30.0] * 3


def _categorised(spark, values):
    labels = spark.createDataFrame(list(enumerate(LABELS)), "label_index int, signature string")
    preds = spark.createDataFrame([(v,) for v in values], "prediction double")
    return categorise(preds, labels, taxonomy_frame(spark))


def test_small_table(spark):
    cat = _categorised(spark, PREDICTIONS)
    dist = {r["category"]: r["count"] for r in R.category_distribution(cat).collect()}
    assert dist == {"probe": 2, "dos": 4, "r2l": 1, "u2r": 1, "normal": 5, "Unknown": 3}
    sigs = R.signature_distribution(cat, taxonomy_frame(spark)).collect()
    assert len(sigs) == 23
    assert sorted(r["count"] for r in sigs if r["count"]) == [1, 1, 2, 3, 4]
    share = R.attack_percentage(cat).collect()[0]
    assert (share["total"], share["normal"]) == (16, 5)
    assert f"{share['attack_percent']:.2f}" == "68.75"


def test_odd_predictions(spark):
    cat = {r["prediction"]: r for r in _categorised(spark, [3.7, -1.0, None, 24.0]).collect()}
    assert cat[3.7]["predictionString"] == "ipsweep" and cat[3.7]["category"] == "probe"
    assert cat[-1.0]["predictionString"] == "new_attack"
    assert cat[None]["predictionString"] is None and cat[None]["category"] == "Unknown"
    assert cat[24.0]["category"] == "Unknown"


def test_empty_input(spark):
    cat = _categorised(spark, [])
    share = R.attack_percentage(cat).collect()[0]
    assert (share["total"], share["normal"], share["attack_percent"]) == (0, 0, None)
    assert sum(r["count"] for r in R.category_distribution(cat).collect()) == 0
    report = R.threat_report(cat, taxonomy_frame(spark)).collect()
    assert len(report) == 1 + 6 + (len(DEFAULT_TAXONOMY) - 1)


def test_unmapped_signatures_reconcile(spark):
    labels = spark.createDataFrame([(0, "normal"), (1, "mystery")], "label_index int, signature string")
    preds = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (5.0,), (None,)], "prediction double")
    cat = categorise(preds, labels, taxonomy_frame(spark))
    rows = R.signature_distribution(cat, taxonomy_frame(spark), include_unmapped=True).collect()
    counts = {r["predictionString"]: (r["category"], r["count"]) for r in rows}
    assert counts["mystery"] == ("Unknown", 2) and counts["new_attack"] == ("Unknown", 1)
    assert counts[None] == ("Unknown", 1)
    assert sum(c for _, c in counts.values()) == 4


def test_format_rate(spark):
    from netwatch.functions.formatting import format_rate
    df = spark.createDataFrame([(45.0,), (0.125,), (None,), (96.49998,)], "x double")
    got = [r[0] for r in df.select(format_rate(df.x, 2)).collect()]
    assert got[0] == "45.00" and got[2] is None and got[3] == "96.50"
    assert [r[0] for r in df.select(format_rate(df.x, 4)).collect()][1] == "0.1250"


def test_attach_centroids_and_distance(spark):
    from pyspark.sql import functions as F
    from netwatch.operators.anomaly import attach_centroids, squared_distance
    pts = spark.createDataFrame([(0, [1.0, 1.0]), (1, [4.0, 6.0]), (1, [5.0, 5.0])], "cluster int, p array<double>")
    centers = spark.createDataFrame([(0, [0.0, 0.0]), (1, [5.0, 5.0])], "cluster int, center array<double>")
    out = attach_centroids(pts, centers).select("cluster", squared_distance(F.col("p"), F.col("center")).alias("d"))
    assert sorted(r["d"] for r in out.collect()) == [0.0, 2.0, 2.0]
