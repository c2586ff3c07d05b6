"""Large sides of joins stay on their tasks: neither collected to be sent around, nor dealt out by a handful of keys."""

from __future__ import annotations

from datetime import datetime

from netwatch.operators.anomaly import attach_centroids
from netwatch.operators.messages import batch_latency


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_messages_of_batches_are_not_broadcast(spark, tmp_path):
    at = datetime(2024, 5, 1)
    spark.createDataFrame([(0, i, at, b"{}") for i in range(10)], "`partition` int, `offset` bigint, timestamp timestamp, value binary") \
        .write.parquet(f"{tmp_path}/messages")
    offsets = spark.createDataFrame([(1, 0, 0, 4), (2, 0, 3, 9), (3, 0, 9, 9)],
                                    "batch_id bigint, `partition` int, start_offset bigint, end_offset bigint")
    commits = spark.createDataFrame([(1, at)], "batch_id bigint, committed_at timestamp")
    found = batch_latency(offsets, spark.read.parquet(f"{tmp_path}/messages"), commits)
    assert "SortMergeJoin [partition#" in _plan(found)
    assert sorted((r["batch_id"], r["messages"], r["avg_lag_s"]) for r in found.collect()) == [(1, 4, 0.0), (2, 6, None), (3, 0, None)]


def test_rows_are_not_dealt_out_by_cluster(spark):
    assigned = spark.range(6).selectExpr("id", "cast(if(id = 5, null, id % 2) as int) AS cluster")
    centers = spark.createDataFrame([(0, [0.0]), (1, [1.0])], "cluster int, center array<double>")
    found = attach_centroids(assigned, centers)
    assert "hashpartitioning(cluster" not in _plan(found)
    assert sorted((r["id"], r["center"]) for r in found.collect()) == [(i, None if i == 5 else [float(i % 2)]) for i in range(6)]
