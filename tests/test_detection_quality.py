"""Detection quality and unfamiliar traffic against plain computations on the same rows."""

from __future__ import annotations

import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from netwatch.operators import features as FE
from netwatch.plans import classifiers, detection_quality, ingest, streams, training_data
from netwatch.session import run_dir
from netwatch.sources.tables import Tables
from netwatch.streaming import unfamiliar


@pytest.fixture(scope="module")
def judged(spark, data_root):
    """Test rows of the odd table: true and predicted family, and the chance of an attack."""
    folder = os.path.join(data_root, "odd")
    bundle = classifiers.saved_bundle(spark, folder)
    families = {r["signature"]: r["category"] for r in Tables(spark, folder).attack_taxonomy.collect()}
    labels = [*FE.label_vocabulary(bundle), None]
    rows = detection_quality.scored_test_rows(spark, folder, bundle).select("attack", "prediction", "probability").collect()
    attacks = [i for i, label in enumerate(labels) if families.get(label) != "normal"]
    return folder, [(families.get(r["attack"], "Unknown"), families.get(labels[int(r["prediction"])], "Unknown"),
                     sum(float(r["probability"][i]) for i in attacks if i < len(r["probability"]))) for r in rows]


def test_precision_and_recall(spark, judged):
    folder, rows = judged
    got = detection_quality.detection_quality_by_family(spark, folder).orderBy("position").collect()
    assert [r["category"] for r in got] == ["probe", "dos", "r2l", "u2r", "normal", "Unknown"]
    for r in got:
        actual, predicted = (sum(x[side] == r["category"] for x in rows) for side in (0, 1))
        correct = sum(x[0] == x[1] == r["category"] for x in rows)
        assert (r["actual"], r["predicted"], r["correct"]) == (actual, predicted, correct)
        assert r["precision"] == (correct / predicted if predicted else None) and r["recall"] == (correct / actual if actual else None)


def test_threshold_curve(spark, judged):
    folder, rows = judged
    for r in detection_quality.alert_threshold_curve(spark, folder).collect():
        alerts = [x[0] for x in rows if x[2] >= r["threshold_pct"] / 100]
        caught, attacks = sum(f != "normal" for f in alerts), sum(x[0] != "normal" for x in rows)
        assert (r["caught"], r["missed"], r["false_alarms"]) == (caught, attacks - caught, len(alerts) - caught)
        assert r["detection_rate"] == caught / attacks and r["false_alarm_rate"] == (len(alerts) - caught) / (len(rows) - attacks)


def test_covering_distance(spark):
    values = [float(v) for v in np.random.default_rng(1).integers(0, 40, 200)]
    frame = spark.createDataFrame([(v,) for v in values], "distance double")
    for share in (0.0, 0.5, 0.905, 0.99, 1.0):
        want = min(v for v in values if Decimal(sum(x <= v for x in values)) >= Decimal(str(share)) * len(values))
        assert unfamiliar.covering_distance(frame, share) == want


def test_unfamiliar_messages_are_those_far_from_normal_traffic(spark, sf0001):
    records = training_data.kept_rows(spark, sf0001).withColumn("is_normal", F.expr("attack <=> 'normal'"))
    profile = unfamiliar.fit_profile(records, share=0.9)
    folder = run_dir(spark, "profile-test")
    profile.save(folder)
    assert unfamiliar.TrafficProfile.load(spark, folder).threshold == profile.threshold
    normal = unfamiliar._placed(records.where("is_normal"), profile.stages, []).select("distance").collect()
    assert np.mean([r["distance"] <= profile.threshold for r in normal]) >= 0.9 > np.mean([r["distance"] < profile.threshold for r in normal])
    flagged = streams.flag_unfamiliar_traffic(spark, sf0001, share=0.9).collect()
    vectors = profile.stages.transform(ingest.valid_messages(spark, sf0001)).select("partition", "offset", "pca").collect()
    centers = np.array(profile.stages.stages[-1].clusterCenters())
    far = {(r["partition"], r["offset"]) for r in vectors
           if ((centers - r["pca"].toArray()) ** 2).sum(axis=1).min() > profile.threshold}
    assert {(r["partition"], r["offset"]) for r in flagged} == far and 0 < len(far) == len(flagged) < len(vectors)
    assert unfamiliar.fit_profile(records.withColumn("is_normal", F.lit(False))) is None
