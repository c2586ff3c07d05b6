"""Turning predicted class indexes into signatures and attack families.

A prediction is a class index (a whole-number double).  The model's label list
names the signature at each index; the attack taxonomy maps a signature to its
family.  Indexes outside the label list are attacks the model has no name
for (``new_attack``); signatures outside the taxonomy fall into ``Unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netwatch.functions.lookup import lookup

# Attack families in report order (the order of the report's pie chart).
CATEGORY_ORDER: list[str] = ["probe", "dos", "r2l", "u2r", "normal", "Unknown"]

NORMAL_CATEGORY = "normal"
UNKNOWN_CATEGORY = "Unknown"
UNSEEN_SIGNATURE = "new_attack"

# Built-in signature -> family table, for use without a taxonomy table.  These
# are the 23 known KDD-99 signatures plus the fallback ``new_attack``.
DEFAULT_TAXONOMY: list[tuple[str, str]] = [
    ("ipsweep", "probe"), ("nmap", "probe"), ("portsweep", "probe"), ("satan", "probe"),
    ("back", "dos"), ("land", "dos"), ("neptune", "dos"), ("pod", "dos"),
    ("smurf", "dos"), ("teardrop", "dos"),
    ("ftp_write", "r2l"), ("guess_passwd", "r2l"), ("imap", "r2l"), ("multihop", "r2l"),
    ("phf", "r2l"), ("spy", "r2l"), ("warezclient", "r2l"), ("warezmaster", "r2l"),
    ("buffer_overflow", "u2r"), ("loadmodule", "u2r"), ("perl", "u2r"), ("rootkit", "u2r"),
    ("normal", "normal"),
    ("new_attack", "Unknown"),
]


def prediction_index(prediction: Column) -> Column:
    """Class index of a prediction: truncated toward zero, null when not representable."""
    return prediction.try_cast("int")


def with_signature(df: DataFrame, index_col: str, labels: DataFrame,
                   out: str = "predictionString") -> DataFrame:
    """Add the signature named by ``labels`` (``label_index``, ``signature``) at each index.

    A non-null index with no label gives ``new_attack``; a null index stays null.
    """
    df = lookup(df, F.col(index_col), labels, "label_index", "signature", "__sig")
    return (df.withColumn(out, F.when(F.col(index_col).isNull(), F.lit(None).cast("string"))
                          .otherwise(F.coalesce(F.col("__sig"), F.lit(UNSEEN_SIGNATURE))))
              .drop("__sig"))


def signature_from_list(index: Column, labels: list[str]) -> Column:
    """Signature at ``index`` in an in-memory label list (model-sized).

    Out-of-range indexes give ``new_attack``; a null index gives null.
    """
    names = F.array(*[F.lit(s) for s in labels]) if labels else F.array().cast("array<string>")
    return F.when(index.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.get(names, index), F.lit(UNSEEN_SIGNATURE)))


def with_category(df: DataFrame, signature_col: str, taxonomy: DataFrame,
                  out: str = "category") -> DataFrame:
    """Add the taxonomy family of ``signature_col``; ``Unknown`` when null or unlisted."""
    df = lookup(df, F.col(signature_col), taxonomy, "signature", "category", "__cat")
    return (df.withColumn(out, F.coalesce(F.col("__cat"), F.lit(UNKNOWN_CATEGORY)))
              .drop("__cat"))


def categorise(predictions: DataFrame, labels: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``predictionInteger``, ``predictionString`` and ``category`` to a prediction table."""
    df = predictions.withColumn("predictionInteger", prediction_index(F.col("prediction")))
    df = with_signature(df, "predictionInteger", labels, "predictionString")
    return with_category(df, "predictionString", taxonomy, "category")


def category_descriptions(taxonomy: DataFrame) -> DataFrame:
    """One row per family: ``category`` and its ``description`` (empty string when none)."""
    return (taxonomy.groupBy("category")
            .agg(F.coalesce(F.min("description"), F.lit("")).alias("description")))


def signatures_by_category(taxonomy: DataFrame) -> DataFrame:
    """Invert the taxonomy: each family with its sorted, de-duplicated signatures."""
    return (taxonomy.where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(F.sort_array(F.collect_set("signature")).alias("signatures")))


def taxonomy_frame(spark, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """The built-in taxonomy as a DataFrame (``signature``, ``category``, ``description``)."""
    rows = [(s, c, None) for s, c in (pairs or DEFAULT_TAXONOMY)]
    return spark.createDataFrame(rows, "signature string, category string, description string")
