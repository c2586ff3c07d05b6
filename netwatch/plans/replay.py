"""Making replay sets from the labelled connections.

The label columns are dropped, the 41-field records are put in a total order
(each field ascending, nulls first, strings by code point) and cut in half.
The first half is a multiset of ``floor(n / 2)`` rows; the second is either
the distinct rows not in the first half (set semantics) or every later row.
Both halves can be written as headerless CSV lines the log parser accepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netwatch.operators.splits import drop_trailing, first_half, rank_in_order, remainder
from netwatch.schema import LABELLED_COLUMNS, RECORD_COLUMNS, RECORD_FIELDS
from netwatch.session import run_dir
from netwatch.sources.tables import Tables


def unlabelled_records(spark: SparkSession, folder: str) -> DataFrame:
    return drop_trailing(Tables(spark, folder).conn_records.select(*LABELLED_COLUMNS), 2)


def ranked_records(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    records = unlabelled_records(spark, folder)
    ranked = rank_in_order(records, RECORD_COLUMNS)
    n = ranked.count()
    return ranked, n


def first_half_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ``floor(n / 2)`` unlabelled records in the total order."""
    ranked, n = ranked_records(spark, folder)
    return first_half(ranked, n).select(*RECORD_COLUMNS)


def remainder_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unlabelled records that do not occur in the first half."""
    ranked, n = ranked_records(spark, folder)
    return remainder(ranked, n, RECORD_COLUMNS, keep_duplicates=False).select(*RECORD_COLUMNS)


def remainder_keep_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every unlabelled record not consumed by the first half, copies kept."""
    ranked, n = ranked_records(spark, folder)
    return remainder(ranked, n, RECORD_COLUMNS, keep_duplicates=True).select(*RECORD_COLUMNS)


def csv_field(name: str, typ: str) -> Column:
    """One field as log-line text: ints in decimal, rates in Java's shortest round-trip
    form, strings verbatim; a null is an empty field."""
    c = F.col(name)
    text = c if typ == "string" else c.cast("string")
    return F.coalesce(text, F.lit(""))


def as_log_line(cols: list[tuple[str, str]] | None = None) -> Column:
    """The record as one comma-separated line in record order (no quoting)."""
    cols = cols or RECORD_FIELDS
    return F.concat_ws(",", *[csv_field(n, t) for n, t in cols])


def write_lines(df: DataFrame, path: str) -> None:
    """Write records as headerless comma-separated text, replacing earlier output."""
    df.select(as_log_line().alias("value")).write.mode("overwrite").text(path)


def split_halves(records: DataFrame, out: str) -> DataFrame:
    """Both replay halves (``half`` 1 or 2 plus the 41 fields), also written as CSV.

    The halves are written under ``out/half=1`` and ``out/half=2`` as headerless
    lines, each replacing its folder's earlier content.
    """
    ranked = rank_in_order(records, RECORD_COLUMNS)
    n = ranked.count()
    h1 = first_half(ranked, n).select(F.lit(1).alias("half"), *RECORD_COLUMNS)
    h2 = remainder(ranked, n, RECORD_COLUMNS).select(F.lit(2).alias("half"), *RECORD_COLUMNS)
    write_lines(h1, f"{out}/half=1")
    write_lines(h2, f"{out}/half=2")
    return h1.unionByName(h2)


def split_replay_logs(spark: SparkSession, folder: str) -> DataFrame:
    """First half and distinct remainder of the unlabelled records, also written as CSV."""
    return split_halves(unlabelled_records(spark, folder), run_dir(spark, "replay-halves"))


def write_halves(records: DataFrame, out: str) -> DataFrame:
    """Write both replay halves under ``out``; returns the written lines with their ``half``."""
    split_halves(records, out)
    lines = records.sparkSession.read.option("lineSep", "\n").text(out)  # a carriage return may be part of a value
    return lines.select(F.col("half").cast("int").alias("half"), F.col("value").alias("line"))


def labelled_to_replay_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Both replay halves written as headerless CSV; returns the written lines per half."""
    return write_halves(unlabelled_records(spark, folder), run_dir(spark, "replay-csv"))
