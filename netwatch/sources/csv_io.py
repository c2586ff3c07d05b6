"""Comma-separated connection files: typed, raw and inferred scans, and writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netwatch.schema import LABELLED_SCHEMA, RECORD_SCHEMA

# Options that keep values exactly: no trimming, RFC 4180 quotes, lines end with a line feed only. An empty field is a
# null and a quoted one an empty text; Spark tells them apart only if nulls stand for a value that no file holds.
_EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "quote": '"', "escape": '"', "nullValue": "\0", "emptyValue": "", "lineSep": "\n", "mode": "PERMISSIVE"}

# What the text of a column's values can be read as, the narrowest type first.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TYPES = ["int", "bigint", "double", "string"]


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """Headerless labelled connections with the fixed 43-column schema."""
    return spark.read.schema(LABELLED_SCHEMA).options(**_EXACT).csv(path)


def read_connections(spark: SparkSession, path: str) -> DataFrame:
    """The same files read as 41-field records; trailing label columns are ignored."""
    return spark.read.schema(RECORD_SCHEMA).options(**_EXACT).csv(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless scan with every column a string (``_c0``, ``_c1``, ...)."""
    return spark.read.options(**_EXACT).csv(path)


def infer_column_types(texts: DataFrame) -> DataFrame:
    """The narrowest type that fits all values of each text column: ``position``, ``column``, ``type``, ``non_nulls``.

    Every value counts, so one odd value anywhere makes its column wider.  A column without values is ``string``.  One
    aggregation over all columns, which each task finishes for its own rows first.
    """
    def width(name: str) -> Column:
        value = F.col(f"`{name}`")
        whole = F.when(value.try_cast("int").isNotNull(), 0).when(value.try_cast("bigint").isNotNull(), 1).otherwise(2)
        return F.when(value.isNull(), None).when(value.rlike(WHOLE_NUMBER), whole).when(value.rlike(NUMBER), 2).otherwise(3)

    found = texts.agg(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("column"), F.max(width(name)).alias("width"),
                 F.count(f"`{name}`").alias("non_nulls")) for i, name in enumerate(texts.columns)]).alias("columns"))
    return (found.select(F.inline("columns"))
            .select("position", "column", F.element_at(F.array(*map(F.lit, TYPES)), F.coalesce("width", F.lit(3)) + 1).alias("type"), "non_nulls"))


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan with a header row, every column as text."""
    return spark.read.options(**_EXACT).option("header", True).csv(path)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan with a header row and the column types of :func:`infer_column_types` (an extra pass over the data)."""
    texts = read_headed_csv(spark, path)
    types = infer_column_types(texts).orderBy("position").collect()  # one row for each column
    schema = T.StructType([T.StructField(r["column"], T.DataType.fromDDL(r["type"])) for r in types])
    return spark.read.schema(schema).options(**_EXACT).option("header", True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV that replaces the target; values are written without trimming."""
    (df.write.mode("overwrite").option("header", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quote", '"').option("escape", '"').csv(path))
