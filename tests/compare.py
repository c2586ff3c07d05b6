"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PROJECT_TABLES = ["conn_records", "log_lines", "topic_messages", "sink_rows", "sink_commits",
                  "archived_batches", "batch_offsets", "model_labels", "attack_taxonomy"]


def data_root() -> str:
    """Folder holding the sf0.001 / sf0.01 / sf0.1 data folders (required setting)."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str, rel: float = 1e-9, max_report: int = 5) -> str | None:
    """None when equal as multisets (floats within ``rel``), else a description."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark {scols} vs sql {dcols}"
    if len(srows) != len(drows):
        return f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    srows.sort(key=_key)
    drows.sort(key=_key)
    bad = [(a, b) for a, b in zip(srows, drows) if not _close(a, b, rel)]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"spark={a} sql={b}" for a, b in bad[:max_report])
    return None
