"""Threat-report aggregations over categorised predictions.

Input is a DataFrame with at least ``predictionString`` (the signature) and
``category`` (the family) per prediction.  Only one aggregation touches the
big input -- counts per (family, signature); every section of the report is
derived from that small table, so a report costs a single scan and one
partial/final hash aggregation whatever the skew towards ``normal``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwatch.functions.taxonomy import CATEGORY_ORDER, NORMAL_CATEGORY, category_descriptions
from netwatch.session import checkpointed


def row_count(df: DataFrame) -> DataFrame:
    """Global row count as a one-row DataFrame (``count``)."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def filter_category(df: DataFrame, category: str, column: str = "category") -> DataFrame:
    """Rows of one attack family (exact, case-sensitive match)."""
    return df.where(F.col(column) == F.lit(category))


def signature_counts(categorised: DataFrame) -> DataFrame:
    """Predictions per observed (``category``, ``predictionString``); a null signature is its own group."""
    return (categorised.groupBy("category", "predictionString")
            .agg(F.count(F.lit(1)).alias("count")))


def category_counts(categorised: DataFrame) -> DataFrame:
    """Predictions per observed family."""
    return categorised.groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def percent_of(part, whole):
    """``part / whole * 100`` as a double; null when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def attack_share(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Headline figure from per-family counts: ``total``, ``normal``, ``attack_percent``.

    ``Unknown`` counts as an attack.  No rows give 0, 0 and a null percentage.
    """
    agg = counts.agg(
        F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("category") == NORMAL_CATEGORY, F.col(count_col))),
                   F.lit(0)).cast("bigint").alias("normal"))
    return agg.select("total", "normal",
                      percent_of(F.col("total") - F.col("normal"), F.col("total")).alias("attack_percent"))


def attack_percentage(categorised: DataFrame) -> DataFrame:
    """Share of predictions that are attacks (one row)."""
    return attack_share(category_counts(categorised))


def report_categories(spark: SparkSession) -> DataFrame:
    """The six families with their report positions."""
    return spark.createDataFrame(list(enumerate(CATEGORY_ORDER)), "position int, category string")


def category_distribution(categorised: DataFrame) -> DataFrame:
    """Exactly six rows in report order with zero for absent families."""
    return distribution_from_counts(category_counts(categorised))


def distribution_from_counts(counts: DataFrame) -> DataFrame:
    """Zero-filled six-row family distribution from per-family counts."""
    cats = report_categories(counts.sparkSession)
    per_cat = counts.groupBy("category").agg(F.sum("count").alias("n"))
    return (cats.join(per_cat, "category", "left")
            .select("position", "category", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count")))


def _known_attack_signatures(taxonomy: DataFrame) -> DataFrame:
    return (taxonomy.where(F.col("signature") != F.lit("normal"))
            .select("signature", "category").dropDuplicates(["signature"]))


def signature_distribution(categorised: DataFrame, taxonomy: DataFrame,
                           include_unmapped: bool = False) -> DataFrame:
    """Per-signature counts for every taxonomy signature except ``normal``, zero-filled.

    With ``include_unmapped`` any other observed non-normal signature is added
    under ``Unknown`` (a null signature forms one row) so the counts reconcile
    with the number of non-normal predictions.
    """
    return signature_distribution_from_counts(signature_counts(categorised), taxonomy, include_unmapped)


def signature_distribution_from_counts(sig_counts: DataFrame, taxonomy: DataFrame,
                                       include_unmapped: bool = False) -> DataFrame:
    per_sig = (sig_counts.groupBy(F.col("predictionString").alias("signature"))
               .agg(F.sum("count").alias("n")))
    known = _known_attack_signatures(taxonomy)
    if not include_unmapped:
        joined = known.join(per_sig, "signature", "left")
        return joined.select("category", F.col("signature").alias("predictionString"),
                             F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))
    observed = per_sig.where(F.col("signature").isNull() | (F.col("signature") != F.lit("normal")))
    joined = known.join(observed, "signature", "full_outer")
    return joined.select(F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"),
                         F.col("signature").alias("predictionString"),
                         F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))


REPORT_COLUMNS = "section string, position int, category string, signature string, description string, count bigint, attack_percent double"


def threat_report(categorised: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The report as one table with three sections.

    * ``headline``: one row, ``count`` = predictions and ``attack_percent``;
    * ``category``: six rows in report order with description and count;
    * ``signature``: one row per known attack signature with family and count.

    Columns a section does not use are null.  The per-signature counts --
    at most one row per (family, signature) -- are checkpointed once, so the
    big input is scanned a single time for all three sections.
    """
    return threat_report_from_counts(signature_counts(categorised).transform(checkpointed), taxonomy)


def threat_report_from_counts(sig_counts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    null_d = F.lit(None).cast("double")
    share = attack_share(sig_counts)
    headline = share.select(F.lit("headline").alias("section"), null_i.alias("position"),
                            null_s.alias("category"), null_s.alias("signature"),
                            null_s.alias("description"), F.col("total").alias("count"),
                            F.col("attack_percent"))
    dist = distribution_from_counts(sig_counts)
    desc = category_descriptions(taxonomy)
    cats = (dist.join(desc, "category", "left")
            .select(F.lit("category").alias("section"), "position", "category",
                    null_s.alias("signature"),
                    F.coalesce(F.col("description"), F.lit("")).alias("description"),
                    "count", null_d.alias("attack_percent")))
    sigs = (signature_distribution_from_counts(sig_counts, taxonomy)
            .select(F.lit("signature").alias("section"), null_i.alias("position"), "category",
                    F.col("predictionString").alias("signature"), null_s.alias("description"),
                    "count", null_d.alias("attack_percent")))
    return headline.unionByName(cats).unionByName(sigs)


def attack_share_per_batch(preds: DataFrame, commits: DataFrame) -> DataFrame:
    """Attack share of each committed micro-batch.

    ``preds`` holds ``batch_id`` and ``category`` per committed prediction;
    ``commits`` lists the committed files.  Batches whose files hold only a
    header get zero counts and a null percentage.
    """
    per_batch = (preds.groupBy("batch_id")
                 .agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(F.col("category") == NORMAL_CATEGORY).alias("normal")))
    batches = commits.groupBy("batch_id").agg(F.max("committed_at").alias("committed_at"))
    joined = batches.join(per_batch, "batch_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    normal = F.coalesce(F.col("normal"), F.lit(0)).cast("bigint")
    return joined.select("batch_id", "committed_at", total.alias("total"), normal.alias("normal"),
                         percent_of(total - normal, total).alias("attack_percent"))
