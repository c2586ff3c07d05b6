"""Jobs over the labelled connections: vocabularies, vectors, label balance, splits.

"Kept rows" are the labelled connections whose 41 record fields are all
present; the label columns may be null.  Vocabularies for training are fitted
on kept rows; the serving stages (which never see labels) are fitted on all
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netwatch.functions.taxonomy import NORMAL_CATEGORY, UNKNOWN_CATEGORY, with_category
from netwatch.operators import features as FE
from netwatch.operators.report import percent_of
from netwatch.operators.splits import assign_split
from netwatch.operators.validate import complete_records
from netwatch.schema import CATEGORICAL_COLUMNS, LABELLED_COLUMNS
from netwatch.session import checkpointed, run_dir
from netwatch.sources.tables import Tables

SPLIT_SEED = 42
TEST_FRACTION = 0.3
ROW_KEY = ["__file", "__row"]


def labelled_with_key(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled connections plus a stable row key (file and row position in it)."""
    recs = Tables(spark, folder).conn_records
    return recs.select(*LABELLED_COLUMNS, F.col("_metadata.file_name").alias("__file"),
                       F.col("_metadata.row_index").alias("__row"))


def kept_rows(spark: SparkSession, folder: str, with_key: bool = False) -> DataFrame:
    """Labelled connections with all 41 record fields present."""
    df = labelled_with_key(spark, folder) if with_key else Tables(spark, folder).conn_records.select(*LABELLED_COLUMNS)
    return complete_records(df)


def label_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Class index of each training label (frequency order) and the extra null class.

    One aggregation over the kept rows (null labels form their own group); the
    small per-label table is checkpointed and everything else derives from it.
    """
    per_label = (kept_rows(spark, folder).groupBy("attack").agg(F.count(F.lit(1)).alias("count"))
                 .transform(checkpointed))
    named = per_label.where(F.col("attack").isNotNull())
    ranked = FE.rank_vocabulary(named.select(F.lit(FE.LABEL_INPUT).alias("column"),
                                             F.col("attack").alias("value"), "count"))
    ranked = ranked.select(F.col("value").alias("attack"), "count", F.col("index").alias("label"))
    n_labels = named.agg(F.count(F.lit(1)).cast("int")).scalar()
    null_row = (per_label.agg(F.coalesce(F.sum(F.when(F.col("attack").isNull(), F.col("count"))), F.lit(0))
                              .cast("bigint").alias("count"))
                .select(F.lit(None).cast("string").alias("attack"), "count", n_labels.alias("label")))
    return ranked.unionByName(null_row)


def training_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 41-slot feature vector and numeric label of every kept row."""
    kept = kept_rows(spark, folder)
    stages = FE.fit_training_stages(kept)
    out = stages.transform(kept).select(FE.FEATURES, F.col(FE.LABEL_OUTPUT).alias("label"))
    return FE.features_as_array(out)


def fit_serving_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the label-free feature stages on all rows; return their vocabularies."""
    recs = Tables(spark, folder).conn_records
    vocab = FE.vocabularies(recs, CATEGORICAL_COLUMNS).transform(checkpointed)
    labels = FE.collect_vocabularies(vocab, CATEGORICAL_COLUMNS)
    from pyspark.ml import PipelineModel
    stages = PipelineModel(stages=[*FE.category_indexers(labels), FE.assembler()])
    stages.write().overwrite().save(run_dir(spark, "serving-features"))
    return vocab.select("column", "value", "count", "index")


def message_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Serving vectors of valid messages with vocabularies learned from kept rows."""
    from netwatch.plans.ingest import valid_messages
    kept = kept_rows(spark, folder)
    stages = FE.fit_feature_stages(kept)
    msgs = valid_messages(spark, folder)
    return FE.features_as_array(stages.transform(msgs).select("partition", "offset", FE.FEATURES))


def unseen_categories_in_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Category values in valid messages that no kept training row holds."""
    from netwatch.plans.ingest import valid_messages
    seen = FE.value_counts(kept_rows(spark, folder), CATEGORICAL_COLUMNS).select("column", "value")
    msgs = valid_messages(spark, folder)
    traffic = FE.value_counts(msgs, CATEGORICAL_COLUMNS).withColumnRenamed("count", "messages")
    return traffic.join(seen, ["column", "value"], "left_anti")


def unmapped_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Training labels the taxonomy does not know (exact match), with row counts."""
    t = Tables(spark, folder)
    counts = (t.conn_records.where(F.col("attack").isNotNull())
              .groupBy("attack").agg(F.count(F.lit(1)).alias("count")))
    known = t.attack_taxonomy.select(F.col("signature").alias("attack"))
    return counts.join(known, "attack", "left_anti")


def _with_family(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    return with_category(df, "attack", taxonomy, "category")


def training_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (family, signature) of the labelled connections, with their share."""
    t = Tables(spark, folder)
    counts = (t.conn_records.groupBy("attack").agg(F.count(F.lit(1)).alias("count"))
              .transform(checkpointed))
    counts = _with_family(counts, t.attack_taxonomy)
    total = counts.agg(F.sum("count").cast("double")).scalar()
    return counts.select("category", "attack", "count",
                         (F.col("count").cast("double") / total).alias("share"))


def training_attack_share(spark: SparkSession, folder: str) -> DataFrame:
    """Total, normal and attack share of the labelled connections (true labels)."""
    t = Tables(spark, folder)
    counts = t.conn_records.groupBy("attack").agg(F.count(F.lit(1)).alias("count"))
    counts = _with_family(counts, t.attack_taxonomy)
    agg = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"),
                     F.coalesce(F.sum(F.when(F.col("category") == NORMAL_CATEGORY, F.col("count"))),
                                F.lit(0)).cast("bigint").alias("normal"))
    return agg.select("total", "normal",
                      percent_of(F.col("total") - F.col("normal"), F.col("total")).alias("attack_percent"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept row with ``split`` = train or test (seeded, about 70/30)."""
    kept = kept_rows(spark, folder, with_key=True)
    return assign_split(kept, TEST_FRACTION, SPLIT_SEED, ROW_KEY).select(*LABELLED_COLUMNS, "split")


def of_family(taxonomy: DataFrame, family: str) -> Column:
    """Whether ``attack`` belongs to a family, as a list of signatures that the scan can filter by."""
    listed = taxonomy.where("signature is not null").groupBy("signature").agg(F.min("category").alias("category")).collect()
    if family == UNKNOWN_CATEGORY:
        known = [r["signature"] for r in listed if r["category"] not in (family, None)]
        return F.col("attack").isNull() | ~F.col("attack").isin(known)
    return F.col("attack").isin([r["signature"] for r in listed if r["category"] == family])


def records_of_family(spark: SparkSession, folder: str, family: str = "normal") -> DataFrame:
    """Labelled connections of one attack family (default: normal traffic)."""
    t = Tables(spark, folder)
    return t.conn_records.where(of_family(t.attack_taxonomy, family)).select(*LABELLED_COLUMNS)


def label_vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed label list against the vocabulary fitted from current labelled data."""
    t = Tables(spark, folder)
    fitted = (FE.vocabularies(kept_rows(spark, folder), [FE.LABEL_INPUT])
              .select(F.col("value").alias("signature"), F.col("index").alias("fitted_index")))
    deployed = t.model_labels.select("signature", F.col("label_index").alias("deployed_index"))
    joined = deployed.join(fitted, "signature", "full_outer")
    agree = F.coalesce(F.col("deployed_index") == F.col("fitted_index"), F.lit(False))
    return joined.select("signature", "deployed_index", "fitted_index", agree.alias("agree"))

