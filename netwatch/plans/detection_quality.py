"""How well the served classifier detects attacks, on the test rows of its training run."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwatch.functions.taxonomy import NORMAL_CATEGORY, with_category
from netwatch.operators import features as FE
from netwatch.operators.report import report_categories
from netwatch.operators.splits import assign_split
from netwatch.operators.validate import complete_records
from netwatch.plans.classifiers import classifier_confusion_matrix, saved_bundle
from netwatch.plans.training_data import ROW_KEY, SPLIT_SEED, TEST_FRACTION, labelled_with_key
from netwatch.session import checkpointed
from netwatch.sources.tables import Tables


def scored_test_rows(spark: SparkSession, folder: str, bundle: PipelineModel) -> DataFrame:
    """Test rows with the bundle's ``probability`` and ``prediction``."""
    kept = complete_records(labelled_with_key(spark, folder))
    return bundle.transform(assign_split(kept, TEST_FRACTION, SPLIT_SEED, ROW_KEY).where(F.col("split") == "test"))


def detection_quality_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall per attack family; a wrong signature of the right family counts as correct."""
    taxonomy = Tables(spark, folder).attack_taxonomy
    pairs = classifier_confusion_matrix(spark, folder).transform(checkpointed)  # one row per pair of signatures
    named = with_category(with_category(pairs, "label", taxonomy, "actual"), "predicted", taxonomy, "found")
    actual = named.groupBy(F.col("actual").alias("category")).agg(
        F.sum("count").alias("actual"), F.sum(F.when(F.col("actual") == F.col("found"), F.col("count"))).alias("correct"))
    predicted = named.groupBy(F.col("found").alias("category")).agg(F.sum("count").alias("predicted"))
    sums = actual.join(predicted, "category", "full_outer")
    counts = report_categories(spark).join(sums, "category", "left").select(
        "position", "category", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("actual", "predicted", "correct")])
    return counts.select("*", F.try_divide("correct", "predicted").alias("precision"), F.try_divide("correct", "actual").alias("recall"))


def alert_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """For every threshold from 0 to 100 percent: attacks caught and missed, and false alarms."""
    bundle, taxonomy = saved_bundle(spark, folder), Tables(spark, folder).attack_taxonomy
    harmless = {r["signature"] for r in taxonomy.where(F.col("category") == NORMAL_CATEGORY).select("signature").collect()}
    labels = FE.label_vocabulary(bundle)
    attacks = [i for i in range(len(labels) + 1) if i == len(labels) or labels[i] not in harmless]
    chances = vector_to_array("probability")
    score = sum((F.coalesce(F.get(chances, F.lit(i)), F.lit(0.0)) for i in attacks), F.lit(0.0))
    scored = scored_test_rows(spark, folder, bundle).select(
        score.alias("score"), (~F.coalesce(F.col("attack").isin(list(harmless)), F.lit(False))).alias("is_attack"))
    # The highest threshold that a row reaches, by the same comparison that an alert makes.
    near = F.floor(F.col("score") * 100).cast("int")
    reached = F.when(F.col("score") >= (near + 1) / 100, near + 1).when(F.col("score") < near / 100, near - 1).otherwise(near)
    counts = (scored.groupBy(F.least(reached, F.lit(100)).alias("reached"))
              .agg(F.count_if("is_attack").alias("attacks"), F.count_if(~F.col("is_attack")).alias("normal")).transform(checkpointed))
    totals = counts.agg(F.coalesce(F.sum("attacks"), F.lit(0)).alias("all_attacks"), F.coalesce(F.sum("normal"), F.lit(0)).alias("all_normal"))
    thresholds = spark.range(101).select(F.col("id").cast("int").alias("threshold_pct"))
    passed = (counts.select(F.explode(F.sequence(F.lit(0), "reached")).alias("threshold_pct"), "attacks", "normal")
              .groupBy("threshold_pct").agg(F.sum("attacks").alias("attacks"), F.sum("normal").alias("normal")))
    caught, alarms = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("attacks", "normal"))
    every, harmless_rows = totals.select("all_attacks").scalar(), totals.select("all_normal").scalar()
    return thresholds.join(passed, "threshold_pct", "left").select(
        "threshold_pct", caught.alias("caught"), (every - caught).cast("bigint").alias("missed"), alarms.alias("false_alarms"),
        F.try_divide(caught, every).alias("detection_rate"), F.try_divide(alarms, harmless_rows).alias("false_alarm_rate"))
