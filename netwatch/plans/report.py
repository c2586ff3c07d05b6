"""Report jobs over a data folder: what share of the detector's output is hostile.

Each job takes ``(spark, folder)``, reads the committed predictions of the
detector's output (``sink_rows`` + ``sink_commits``), names each class index
with the model's label list (``model_labels``) and its family with the
taxonomy (``attack_taxonomy``), and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netwatch.functions.taxonomy import categorise, signatures_by_category as invert_taxonomy
from netwatch.operators import report as R
from netwatch.sources.sink import committed_predictions
from netwatch.sources.tables import Tables


def categorised_predictions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    preds = committed_predictions(t.sink_rows, t.sink_commits)
    return categorise(preds, t.model_labels, t.attack_taxonomy)


def categorise_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each committed prediction with its class index, signature and family."""
    return categorised_predictions(spark, folder).select(
        "file_path", "line_no", "prediction", "predictionInteger", "predictionString", "category")


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Six families in report order with prediction counts, zero-filled."""
    return R.category_distribution(categorised_predictions(spark, folder))


def signature_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Counts for every known attack signature, zero-filled."""
    t = Tables(spark, folder)
    return R.signature_distribution(categorised_predictions(spark, folder), t.attack_taxonomy)


def signature_distribution_with_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    """Known signatures zero-filled plus observed ones outside the taxonomy."""
    t = Tables(spark, folder)
    return R.signature_distribution(categorised_predictions(spark, folder), t.attack_taxonomy,
                                    include_unmapped=True)


def attack_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """Headline: total, normal and attack share of committed predictions."""
    return R.attack_percentage(categorised_predictions(spark, folder))


def signature_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions per observed (family, signature)."""
    return R.signature_counts(categorised_predictions(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions per observed family."""
    return R.category_counts(categorised_predictions(spark, folder))


def signatures_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The taxonomy inverted: each family with its signatures."""
    return invert_taxonomy(Tables(spark, folder).attack_taxonomy)


def full_history_threat_report(spark: SparkSession, folder: str) -> DataFrame:
    """The threat report over every committed prediction."""
    t = Tables(spark, folder)
    return R.threat_report(categorised_predictions(spark, folder), t.attack_taxonomy)


def attack_share_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Attack share per committed micro-batch."""
    t = Tables(spark, folder)
    return R.attack_share_per_batch(categorised_predictions(spark, folder), t.sink_commits)


def sink_commit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which output files are committed, to which batch, with their line counts."""
    from netwatch.sources.sink import commit_audit
    t = Tables(spark, folder)
    return commit_audit(t.sink_rows, t.sink_commits)


def read_committed_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of committed output files only."""
    t = Tables(spark, folder)
    return committed_predictions(t.sink_rows, t.sink_commits)

