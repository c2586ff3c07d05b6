"""Splitting data sets: seeded train/test assignment and the two replay halves.

The train/test split is a per-row coin flip.  Given a stable row key (for
example a file and its row position) the flip is a hash of the seed and the
key, so the same seed and input give the same assignment whatever the
partitioning, and copies of a row are assigned independently.

The replay halves follow a total order over the 41 record fields.  A plain
``orderBy().limit(n // 2)`` would pull half the data through one task; instead
the rows are range-partitioned and sorted, per-partition counts give each
partition's global offset, and the cut is a filter on offset plus local
position.  A salt after the 41 fields lets range partitioning split a group of
identical rows (one hot record may be a third of all rows) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netwatch.schema import RECORD_COLUMNS
from netwatch.session import checkpointed

TWO_POW_63 = float(2 ** 63)


def unit_hash(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) from hashing the seed and ``cols`` (stable across runs)."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.abs(h.cast("double")) / F.lit(TWO_POW_63)


def assign_split(df: DataFrame, test_fraction: float = 0.3, seed: int = 42,
                 key: list[str] | None = None, out: str = "split") -> DataFrame:
    """Add ``out`` = ``'test'`` with probability ``test_fraction``, else ``'train'``.

    With ``key`` (columns that identify a row) the draw is a hash of seed and key;
    without it, ``rand(seed)``, which is repeatable for an unchanged input layout.
    """
    u = unit_hash(seed, *[F.col(k) for k in key]) if key else F.rand(seed)
    return df.withColumn(out, F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def train_test_split(df: DataFrame, test_fraction: float = 0.3, seed: int = 42,
                     key: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(train, test) disjoint parts of ``df``."""
    tagged = assign_split(df, test_fraction, seed, key, "__split")
    return (tagged.where(F.col("__split") == "train").drop("__split"),
            tagged.where(F.col("__split") == "test").drop("__split"))


def drop_trailing(df: DataFrame, n: int = 2) -> DataFrame:
    """Drop the last ``n`` columns (the label columns of a labelled table)."""
    return df.drop(*df.columns[-n:]) if n > 0 else df


def order_columns(cols: list[str]) -> list[Column]:
    """Ascending, nulls first, strings by code point (Spark's binary string order)."""
    return [F.col(c).asc_nulls_first() for c in cols]


def rank_in_order(df: DataFrame, cols: list[str] | None = None, num_partitions: int | None = None,
                  salt_seed: int = 7) -> DataFrame:
    """Add ``__pos``: each row's 0-based position in the total order of ``cols``.

    Range partitioning sorts the rows across tasks; the sorted data is
    checkpointed to the shared folder (cutting lineage, so positions cannot
    change if an executor is lost); per-partition counts -- one row per
    partition -- give global offsets.
    """
    cols = cols or RECORD_COLUMNS
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("__salt", F.rand(salt_seed))
    ordered = (salted.repartitionByRange(n_parts, *order_columns(cols), F.col("__salt"))
               .sortWithinPartitions(*order_columns(cols), F.col("__salt"))
               .withColumn("__part", F.spark_partition_id())
               .withColumn("__mono", F.monotonically_increasing_id()))
    ordered = ordered.transform(checkpointed)
    counts = (ordered.groupBy("__part")
              .agg(F.count(F.lit(1)).alias("__n"), F.min("__mono").alias("__first")))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("__part", "__offset", "__first")), "__part")
            .withColumn("__pos", F.col("__offset") + F.col("__mono") - F.col("__first"))
            .drop("__part", "__offset", "__first", "__mono", "__salt"))


def first_half(ranked: DataFrame, n: int) -> DataFrame:
    """Rows at positions below ``n // 2`` of a ranked DataFrame."""
    return ranked.where(F.col("__pos") < F.lit(n // 2)).drop("__pos")


def remainder(ranked: DataFrame, n: int, cols: list[str] | None = None,
              keep_duplicates: bool = False) -> DataFrame:
    """Rows not consumed by the first half.

    ``keep_duplicates`` gives the multiset difference (every later row).  Without
    it: the distinct rows that do not occur in the first half.  Because equal
    rows are adjacent in the order, only the row at the cut can have copies on
    both sides, so the set difference needs no join against the first half.
    """
    cols = cols or RECORD_COLUMNS
    cut = n // 2
    later = ranked.where(F.col("__pos") >= F.lit(cut))
    if keep_duplicates:
        return later.drop("__pos")
    distinct_later = later.select(*cols).dropDuplicates(cols)
    if cut == 0:
        return distinct_later
    boundary = ranked.where(F.col("__pos") == F.lit(cut - 1)).select(*cols)
    cond = None
    for c in cols:
        e = distinct_later[c].eqNullSafe(boundary[c])
        cond = e if cond is None else cond & e
    return distinct_later.join(F.broadcast(boundary), cond, "left_anti")
