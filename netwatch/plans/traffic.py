"""Where attacks arrive: scored topic traffic broken down by protocol and service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwatch.functions.taxonomy import NORMAL_CATEGORY, with_category
from netwatch.operators import features as FE
from netwatch.operators.classify import with_predicted_signature
from netwatch.operators.report import percent_of
from netwatch.plans.classifiers import saved_bundle
from netwatch.plans.ingest import valid_messages
from netwatch.sources.tables import Tables


def attack_share_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Valid topic messages per (protocol_type, service): messages, attacks and attack share.

    Messages are scored with the saved bundle; an attack is a prediction whose
    family is not ``normal``.  One aggregation with map-side partial counts, so
    a dominant service does not skew the shuffle.
    """
    bundle = saved_bundle(spark, folder)
    scored = bundle.transform(valid_messages(spark, folder)).select("protocol_type", "service", "prediction")
    named = with_predicted_signature(scored, FE.label_vocabulary(bundle), "signature")
    fam = with_category(named, "signature", Tables(spark, folder).attack_taxonomy, "category")
    counts = (fam.groupBy("protocol_type", "service")
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.count_if(F.col("category") != F.lit(NORMAL_CATEGORY)).alias("attacks")))
    return counts.select("protocol_type", "service", "messages", "attacks",
                         percent_of(F.col("attacks"), F.col("messages")).alias("attack_percent"))


def unseen_category_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of message time and category column: valid messages, those whose value no
    complete training row holds, and their share -- the drift that calls for retraining."""
    from netwatch.operators.features import value_counts
    from netwatch.plans.training_data import kept_rows
    from netwatch.schema import CATEGORICAL_COLUMNS
    seen = value_counts(kept_rows(spark, folder), CATEGORICAL_COLUMNS).select("column", "value")
    msgs = valid_messages(spark, folder).select(F.to_date(F.col("timestamp")).alias("day"), *CATEGORICAL_COLUMNS)
    pairs = msgs.select("day", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL_COLUMNS])).alias("p"))
    # Pre-aggregate per (day, column, value) before meeting the vocabulary: the join then sees
    # distinct values only, however hot one value is.
    per_value = (pairs.groupBy("day", F.col("p.column").alias("column"), F.col("p.value").alias("value"))
                 .agg(F.count(F.lit(1)).alias("n")))
    flagged = per_value.join(seen.withColumn("known", F.lit(True)), ["column", "value"], "left")
    out = (flagged.groupBy("day", "column")
           .agg(F.sum("n").alias("messages"),
                F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("unseen")))
    return out.select("day", "column", F.col("messages").cast("bigint"), F.col("unseen").cast("bigint"),
                      percent_of(F.col("unseen"), F.col("messages")).alias("unseen_percent"))
