"""Training, evaluating and serving the attack classifiers over a data folder.

The forest bundle trained from a folder's labelled connections is saved under
the shared working folder, keyed by the input's location, size and
modification time; jobs that score with "the saved bundle" load it from there
and only train when it is missing.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwatch.functions.taxonomy import NORMAL_CATEGORY, with_category
from netwatch.operators import classify as C
from netwatch.operators import features as FE
from netwatch.operators.ingest import accepted_lines
from netwatch.operators.report import percent_of, report_categories
from netwatch.operators.splits import assign_split
from netwatch.operators.validate import complete
from netwatch.plans.training_data import ROW_KEY, SPLIT_SEED, TEST_FRACTION, labelled_with_key
from netwatch.session import checkpointed, path_exists, run_dir, stable_dir
from netwatch.sources.tables import Tables

BUNDLE_VERSION = "v2"
# Bundles already loaded in this process, by path (a path's content changes only
# when this module saves to it, which replaces the entry).
_LOADED: dict[str, PipelineModel] = {}


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of a path's resolved location, total size and latest modification time."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    key = f"{fs.makeQualified(hpath).toString()}|{summary.getLength()}|{status.getModificationTime()}"
    return hashlib.sha256(key.encode()).hexdigest()[:16]


def bundle_path(spark: SparkSession, folder: str, algorithm: str = C.FOREST) -> str:
    fp = input_fingerprint(spark, Tables(spark, folder).path("conn_records"))
    return stable_dir(spark, f"models/{BUNDLE_VERSION}-{fp}/{algorithm}")


def train_run(spark: SparkSession, folder: str, algorithm: str) -> C.TrainingRun:
    return C.train_bundle(labelled_with_key(spark, folder), algorithm, TEST_FRACTION, SPLIT_SEED, ROW_KEY)


def _train_and_save(spark: SparkSession, folder: str, algorithm: str) -> DataFrame:
    run = train_run(spark, folder, algorithm)
    path = bundle_path(spark, folder, algorithm)
    C.save_bundle(run.bundle, path)
    _LOADED.pop(path, None)
    metrics = C.metrics(run)
    run.release()
    return metrics


def train_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the served forest, save the bundle and report test accuracy."""
    return _train_and_save(spark, folder, C.FOREST)


def train_logistic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the multinomial logistic model, save its bundle and report test accuracy."""
    return _train_and_save(spark, folder, C.LOGISTIC)


def tune_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the forest's size and depth, save the best one and report on every candidate.

    ``saved_bundle(spark, folder, TUNED_FOREST)`` loads it for serving.
    """
    bundle, candidates = C.tune_forest(labelled_with_key(spark, folder), ROW_KEY, TEST_FRACTION, SPLIT_SEED)
    path = bundle_path(spark, folder, C.TUNED_FOREST)
    C.save_bundle(bundle, path)
    _LOADED.pop(path, None)
    return candidates


def saved_bundle(spark: SparkSession, folder: str, algorithm: str = C.FOREST) -> PipelineModel:
    """The bundle saved for this folder's labelled data, training it first if missing."""
    path = bundle_path(spark, folder, algorithm)
    if path in _LOADED:
        return _LOADED[path]
    if not path_exists(spark, f"{path}/metadata"):
        if algorithm == C.TUNED_FOREST:
            tune_forest_classifier(spark, folder)
        else:
            _train_and_save(spark, folder, algorithm)
    _LOADED[path] = C.load_bundle(path)
    return _LOADED[path]


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Forest and logistic model on one seeded split: sizes, accuracy, majority share."""
    stages, vectors = C.prepare(labelled_with_key(spark, folder), TEST_FRACTION, SPLIT_SEED, ROW_KEY)
    train = vectors.where(F.col("split") == "train")
    test = vectors.where(F.col("split") == "test")
    majority = C.majority_share(test)
    rows = []
    for algorithm in (C.FOREST, C.LOGISTIC):
        model = C.fit(algorithm, stages, train)
        bundle = PipelineModel(stages=list(stages.stages) + [model])
        run = C.TrainingRun(algorithm, bundle, train, test, len(FE.label_vocabulary(bundle)) + 1, vectors)
        m = C.metrics(run).collect()[0]
        rows.append((algorithm, m["n_train"], m["n_test"], m["accuracy"], majority))
    vectors.unpersist()
    return spark.createDataFrame(
        rows, "algorithm string, n_train bigint, n_test bigint, accuracy double, majority_share double")


def classifier_confusion_matrix(spark: SparkSession, folder: str, algorithm: str = C.FOREST) -> DataFrame:
    """True against predicted signature counts on the test split of the saved bundle."""
    bundle = saved_bundle(spark, folder, algorithm)
    feature_stages = PipelineModel(stages=bundle.stages[:-1])
    kept = labelled_with_key(spark, folder).where(complete())
    vectors = feature_stages.transform(kept).select(FE.FEATURES, FE.LABEL_OUTPUT, *ROW_KEY)
    test = assign_split(vectors, TEST_FRACTION, SPLIT_SEED, ROW_KEY).where(F.col("split") == "test")
    return C.confusion(bundle, test, algorithm)


def accepted_log_records(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_lines(Tables(spark, folder).log_lines.select("file_name", "line_no", "value"))


def score_log_lines_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities and predicted index for every accepted replay log line."""
    bundle = saved_bundle(spark, folder)
    return C.score(bundle, accepted_log_records(spark, folder), keep=["file_name", "line_no"],
                   probabilities=True)


def save_and_reload_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Train a bundle, save it, load it back, and score accepted log lines with both."""
    run = train_run(spark, folder, C.FOREST)
    bundle, path = run.bundle, run_dir(spark, "bundle-copy")
    run.release()
    C.save_bundle(bundle, path)
    reloaded = C.load_bundle(path)
    records = accepted_log_records(spark, folder)
    # Both bundles score the same rows in one pass: the second is applied to the
    # first one's output, so the lines are read and parsed once and no join is needed.
    first = bundle.transform(records).select(*records.columns, "prediction")
    both = reloaded.transform(first.withColumnRenamed("prediction", "__first"))
    return both.select("file_name", "line_no", F.col("__first").alias("prediction"),
                       F.col("prediction").alias("reloaded_prediction"))


def log_traffic_threat_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Families of accepted log lines as predicted by the saved bundle, with the attack share."""
    bundle = saved_bundle(spark, folder)
    t = Tables(spark, folder)
    scored = C.score(bundle, accepted_log_records(spark, folder))
    named = C.with_predicted_signature(scored, FE.label_vocabulary(bundle))
    fam = with_category(named, "signature", t.attack_taxonomy, "category")
    counts = fam.groupBy("category").agg(F.count(F.lit(1)).alias("n")).transform(checkpointed)
    totals = counts.agg(F.sum("n").alias("total"),
                        F.sum(F.when(F.col("category") == NORMAL_CATEGORY, F.col("n"))).alias("normal"))
    share = percent_of(F.coalesce(F.col("total"), F.lit(0)) - F.coalesce(F.col("normal"), F.lit(0)),
                       F.coalesce(F.col("total"), F.lit(0)))
    pct = totals.select(share.alias("attack_percent")).scalar()
    return (report_categories(spark).join(counts, "category", "left")
            .select("position", "category", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
                    pct.alias("attack_percent")))

