"""Smaller library helpers: readers and writers, record helpers, model tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from netwatch.operators import ingest as I
from netwatch.operators import report as R
from netwatch.operators.validate import split_complete
from netwatch.schema import LABELLED_COLUMNS, RECORD_COLUMNS
from netwatch.session import run_dir
from netwatch.sources import csv_io
from netwatch.sources.tables import Tables


def test_csv_round_trip_and_readers(spark, sf0001):
    recs = Tables(spark, sf0001).conn_records.select(*LABELLED_COLUMNS)
    path = run_dir(spark, "csv-api-test")
    csv_io.write_csv(recs, path)
    back = csv_io.read_labelled(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, recs.collect()), key=repr)
    assert csv_io.read_connections(spark, path).columns == RECORD_COLUMNS
    raw = csv_io.read_raw_csv(spark, path)
    assert len(raw.columns) == 43 and raw.schema[0].dataType.simpleString() == "string"
    complete, incomplete = split_complete(back)
    assert complete.count() + incomplete.count() == recs.count()


def test_record_helpers(spark, sf0001):
    t = Tables(spark, sf0001)
    assert R.row_count(t.attack_taxonomy).collect()[0]["count"] == t.attack_taxonomy.count()
    assert R.filter_category(t.attack_taxonomy, "probe").count() == 4
    nested = t.conn_records.select(F.struct(*RECORD_COLUMNS).alias("rec"), "attack")
    assert I.flatten_record(nested, "rec").columns == ["attack", *RECORD_COLUMNS]
    parsed = I.parse_log_lines(t.log_lines.select("file_name", "line_no", "value"))
    good, bad = I.split_valid(parsed)
    assert good.count() + bad.count() == t.log_lines.count()
    msgs = I.to_messages(good.drop("error"), keep=["file_name", "line_no"])
    assert msgs.select("msg_key").distinct().count() == good.count()


def test_model_tables(spark, sf0001):
    from netwatch.operators.anomaly import centroid_table
    from netwatch.operators.classify import label_table
    from netwatch.operators.features import label_vocabulary
    from netwatch.plans.anomaly import normal_model
    from netwatch.plans.classifiers import saved_bundle
    bundle = saved_bundle(spark, sf0001)
    labels = label_table(spark, bundle).orderBy("label_index").collect()
    assert [r["signature"] for r in labels] == label_vocabulary(bundle)
    m = normal_model(spark, sf0001)
    centers = centroid_table(spark, m.kmeans).collect()
    assert len(centers) == 2 and all(len(r["center"]) == 9 for r in centers)
