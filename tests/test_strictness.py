"""Inputs that look nearly right. All values are made up for these tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from netwatch.functions.parsing import parse_int_token, parse_rate_token
from netwatch.operators.ingest import decode_messages
from netwatch.schema import RECORD_FIELDS
from netwatch.streaming.windows import alarms

RECORD = {name: {"int": 7, "double": 0.5, "string": "tcp"}[kind] for name, kind in RECORD_FIELDS}


def test_only_one_json_object_is_a_message(spark):
    good = json.dumps(RECORD)
    payloads = [good, good + " and more", good + good, f"{good},{good}", good.replace('"', "'"), good[:-5], f"[{good}]"]
    rows = spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate(payloads)], "i int, value binary")
    valid = {r["i"] for r in decode_messages(rows).where("valid").collect()}
    assert valid == {0}


def test_numbers_do_not_end_in_a_line_break(spark):
    rows = spark.createDataFrame([("5",), ("5\r",), ("5\n",), ("0.5\r",), ("0.5\n",)], "t string")
    got = [tuple(r) for r in rows.select(parse_int_token(F.col("t")), parse_rate_token(F.col("t"))).collect()]
    assert got == [(5, 5.0), (None, 5.0), (None, None), (None, 0.5), (None, None)]


def test_alarm_is_raised_again_after_a_gap(spark):
    totals = spark.sql("""select timestamp'2026-01-01 00:00:00' + make_dt_interval(0, h) window_start,
                          timestamp'2026-01-01 00:00:00' + make_dt_interval(0, h + 1) window_end, 5L messages, 5L attacks,
                          100D attack_percent from values (0), (1), (6) t(h)""")
    assert [r["raised"] for r in alarms(totals).orderBy("window_start").collect()] == [True, False, True]
