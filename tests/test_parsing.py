"""Log-line parsing and JSON message decoding on hand-made rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from netwatch.operators.ingest import (accepted_lines, decode_messages, encode_record, parse_log_lines,
                                       quarantine_log_lines, valid_records)
from netwatch.schema import RECORD_COLUMNS, RECORD_FIELDS

# A valid line with 42 tokens, made up for the test: the trailing label is ignored.
VALID = ("12,udp,lookup,OK,640,2075,0,0,1,0,0,1,2,0,0,0,0,3,0,0,0,0,4,6,0.00,0.25,0.50,0.00,0.75,"
         "0.10,0.00,31,17,0.60,0.05,0.35,0.00,0.20,0.00,0.15,0.00,normal")
TOKENS = VALID.split(",")


def _line(**changes) -> str:
    toks = list(TOKENS[:41])
    for name, val in changes.items():
        toks[[n for n, _ in RECORD_FIELDS].index(name)] = val
    return ",".join(toks)


# Made-up log lines for the test, several deliberately malformed.
CASES = [
    ("valid", VALID, True),
    ("junk", "a line without any comma", False),
    ("empty", "", False),
    ("overflow", _line(src_bytes="2147483648"), False),
    ("41 tokens", ",".join(TOKENS[:41]), True),
    ("43 tokens", VALID + ",20", True),
    ("thousands of tokens", VALID + ",x" * 3000, True),
    ("signed ints", _line(duration="-5", hot="+5"), True),
    ("exponent rate", _line(serror_rate="5e-1"), True),
    ("bare fraction", _line(serror_rate=".25"), True),
    ("padded rate", _line(serror_rate=" 0.5\t"), True),
    ("empty service", _line(service=""), True),
    ("int with point", _line(duration="1.0"), False),
    ("int with space", _line(duration=" 1"), False),
    ("quoted service with comma", _line(service='"a,b"'), False),
    ("40 tokens", ",".join(TOKENS[:40]), False),
    ("NaN rate", _line(serror_rate="NaN"), False),
    ("infinite rate", _line(serror_rate="1e999"), False),
    ("trailing carriage return", ",".join(TOKENS[:41]) + "\r", True),
    ("header", ",".join(RECORD_COLUMNS), False),
]


def test_parser_accepts_and_rejects(spark):
    df = spark.createDataFrame([(i, c[1]) for i, c in enumerate(CASES)], "line_no long, value string")
    rows = {r["line_no"]: r for r in parse_log_lines(df).collect()}
    for i, (name, _, ok) in enumerate(CASES):
        r = rows[i]
        assert (r["error"] is None) == ok, (name, r["error"])
        if ok:
            assert r["protocol_type"] == "udp"
        else:
            assert all(r[c] is None for c in RECORD_COLUMNS), name
            assert r["error"], name
    valid = rows[0]
    assert valid["duration"] == 12 and valid["service"] == "lookup" and valid["src_bytes"] == 640
    assert valid["dst_bytes"] == 2075 and valid["dst_host_same_src_port_rate"] == 0.35
    assert rows[7]["duration"] == -5 and rows[7]["hot"] == 5
    assert rows[8]["serror_rate"] == 0.5 and rows[9]["serror_rate"] == 0.25
    assert rows[11]["service"] == ""


def test_accepted_and_quarantine_partition_the_input(spark):
    df = spark.createDataFrame([(i, c[1]) for i, c in enumerate(CASES)], "line_no long, value string")
    accepted = {r["line_no"] for r in accepted_lines(df).collect()}
    bad = {r["line_no"]: r for r in quarantine_log_lines(df).collect()}
    assert accepted.isdisjoint(bad) and len(accepted) + len(bad) == len(CASES)
    assert bad[1]["value"] == "a line without any comma" and bad[1]["reason"]


def _record() -> dict:
    rec = {}
    for (name, typ), tok in zip(RECORD_FIELDS, TOKENS[:41]):
        rec[name] = int(tok) if typ == "int" else float(tok) if typ == "double" else tok
    return rec


def test_decode_strictness(spark):
    good = _record()
    # Made-up message payloads for the test, most of them deliberately broken.
    variants = {
        "good": json.dumps(good),
        "reversed": json.dumps(dict(reversed(list(good.items())))),
        "extra": json.dumps({**good, "attack": "smurf", "note": "x" * 5000}),
        "unicode service": json.dumps({**good, "service": "хttp"}),
        "missing": json.dumps({k: v for k, v in good.items() if k != "flag"}),
        "null field": json.dumps({**good, "hot": None}),
        "float int": json.dumps({**good, "duration": 1.5}),
        "whole float int": json.dumps(good).replace('"duration": 12', '"duration": 12.0'),
        "string number": json.dumps({**good, "src_bytes": "640"}),
        "number string": json.dumps({**good, "service": 5}),
        "bool": json.dumps({**good, "land": True}),
        "nan": json.dumps(good).replace('"serror_rate": 0.0', '"serror_rate": NaN'),
        "overflow": json.dumps({**good, "duration": 2147483648}),
        "truncated": json.dumps(good)[:-20],
        "plain": "only words",
        "empty": "",
        "foreign": json.dumps({"sensor": "t-7", "reading": 21.5}),
        "array": json.dumps([good]),
    }
    names = list(variants)
    rows = [(i, bytearray(variants[n].encode())) for i, n in enumerate(names)] + [(len(names), None)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    out = {r["offset"]: r for r in decode_messages(df).collect()}
    expected_valid = {"good", "reversed", "extra", "unicode service"}
    for i, n in enumerate(names):
        assert out[i]["valid"] == (n in expected_valid), (n, out[i]["reason"])
        if n not in expected_valid:
            assert out[i]["reason"] and out[i]["duration"] is None
    assert out[3]["service"] == "хttp"
    assert out[len(names)]["valid"] is False and out[len(names)]["payload"] is None
    lean = {r["offset"] for r in valid_records(df).collect()}
    assert lean == {i for i, n in enumerate(names) if n in expected_valid}


def test_encode_round_trip(spark):
    good = _record()
    odd = {**good, "service": 'a "quoted", back\\slash é', "serror_rate": 1e-4, "src_bytes": 1400000000}
    df = spark.createDataFrame([tuple(good.values()), tuple(odd.values())],
                               ", ".join(f"`{n}` {t}" for n, t in RECORD_FIELDS))
    enc = df.select("*", encode_record().alias("v")).select("*", F.col("v").cast("binary").alias("value"))
    dec = decode_messages(enc.select("value", F.monotonically_increasing_id().alias("id")))
    for r in dec.collect():
        assert r["valid"], r["reason"]
    back = sorted(tuple(r[c] for c in RECORD_COLUMNS) for r in dec.collect())
    assert back == sorted([tuple(good.values()), tuple(odd.values())])
    keys = set(json.loads(enc.collect()[0]["v"]))
    assert keys == set(RECORD_COLUMNS)
