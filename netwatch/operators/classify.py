"""Attack classifiers: training, the saved model bundle, scoring and evaluation.

A *bundle* is one ``PipelineModel``: the category indexer, the vector
assembler, the label indexer and the classifier.  Scoring, reporting and the
stream all load the same bundle, so the vocabularies that built the training
vectors are exactly the ones used to decode predictions.  The label indexer is
skipped when its input column is absent, so a bundle scores unlabelled
traffic directly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netwatch.functions.taxonomy import signature_from_list
from netwatch.operators import features as FE
from netwatch.operators.splits import assign_split, unit_hash
from netwatch.operators.validate import complete_records

FOREST = "random_forest"
LOGISTIC = "logistic_regression"
TUNED_FOREST = "tuned_random_forest"

# Hyperparameters of the served forest and of the logistic model.
FOREST_PARAMS = dict(numTrees=10, maxDepth=5, maxBins=100, impurity="gini", seed=207336481,
                     subsamplingRate=1.0, featureSubsetStrategy="auto", bootstrap=True)
LOGISTIC_PARAMS = dict(family="multinomial", regParam=0.01, elasticNetParam=0.0, maxIter=100,
                       tol=1e-6, standardization=True, fitIntercept=True)


def forest_estimator(max_bins: int = 100) -> RandomForestClassifier:
    """The forest; ``maxBins`` is raised to cover the largest category plus its extra bucket."""
    params = dict(FOREST_PARAMS)
    params["maxBins"] = max(params["maxBins"], max_bins)
    return RandomForestClassifier(featuresCol=FE.FEATURES, labelCol=FE.LABEL_OUTPUT, **params)


def logistic_estimator() -> LogisticRegression:
    return LogisticRegression(featuresCol=FE.FEATURES, labelCol=FE.LABEL_OUTPUT, **LOGISTIC_PARAMS)


@dataclass
class TrainingRun:
    """Outcome of one training run."""
    algorithm: str
    bundle: PipelineModel
    train: DataFrame
    test: DataFrame
    n_classes: int
    vectors: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached training vectors."""
        if self.vectors is not None:
            self.vectors.unpersist()


def prepare(labelled: DataFrame, test_fraction: float, seed: int, key: list[str] | None,
            fit_on: str = "all", keep: tuple[str, ...] = ()):
    """Fit feature and label stages, vectorise and split complete rows.

    ``fit_on="all"`` fits the vocabularies on every complete row before the
    split (so every test label has an index); ``"train"`` fits them on the
    training rows only, and test values never seen in training take the extra
    index.  Returns (stages, vectors) where vectors hold ``features``,
    ``label``, ``attack``, ``split`` and the ``keep`` columns and are persisted:
    every tree level and every optimiser iteration re-reads them.
    """
    kept = complete_records(labelled)
    tagged = assign_split(kept, test_fraction, seed, key)
    fit_rows = tagged.where(F.col("split") == "train") if fit_on == "train" else tagged
    stages = FE.fit_training_stages(fit_rows)
    vectors = (stages.transform(tagged)
               .select(FE.FEATURES, FE.LABEL_OUTPUT, FE.LABEL_INPUT, "split", *keep))
    return stages, vectors.persist(StorageLevel.MEMORY_AND_DISK)


def fit(algorithm: str, stages: PipelineModel, train: DataFrame):
    if algorithm == FOREST:
        return forest_estimator(FE.largest_category_count(stages)).fit(train)
    if algorithm == LOGISTIC:
        # Each of up to 100 iterations reads all vectors, so a small input is spread over all cores first.
        cores = train.sparkSession.sparkContext.defaultParallelism
        parts = train.select(F.spark_partition_id().alias("part")).distinct().count()
        return logistic_estimator().fit(train.repartition(cores) if parts < cores else train)
    raise ValueError(f"unknown algorithm {algorithm!r}")


def train_bundle(labelled: DataFrame, algorithm: str = FOREST, test_fraction: float = 0.3,
                 seed: int = 42, key: list[str] | None = None, fit_on: str = "all") -> TrainingRun:
    """Train one classifier and wrap it with its feature and label stages."""
    stages, vectors = prepare(labelled, test_fraction, seed, key, fit_on)
    train = vectors.where(F.col("split") == "train")
    test = vectors.where(F.col("split") == "test")
    model = fit(algorithm, stages, train)
    bundle = PipelineModel(stages=list(stages.stages) + [model])
    return TrainingRun(algorithm, bundle, train, test, len(FE.label_vocabulary(bundle)) + 1, vectors)


FOLDS = 3
NUM_TREES, MAX_DEPTHS = (10, 20), (5, 10)


def tune_forest(labelled: DataFrame, key: list[str], test_fraction: float = 0.3, seed: int = 42, folds: int = FOLDS,
                num_trees: tuple[int, ...] = NUM_TREES, max_depths: tuple[int, ...] = MAX_DEPTHS) -> tuple[PipelineModel, DataFrame]:
    """Choose the forest's size and depth by cross-validation on the training rows and train the best one on all of them.

    Returns its bundle and one row per candidate: ``num_trees``, ``max_depth``, ``cv_accuracy``, ``chosen`` and
    ``test_accuracy`` (of the chosen one).  ``key`` identifies a row and decides its fold.  Test rows only add to the
    vocabularies.  Of equal candidates the one with fewer trees wins, then the shallower one.
    """
    stages, vectors = prepare(labelled, test_fraction, seed, key, keep=tuple(key))
    fold = F.floor(unit_hash(seed + 1, *map(F.col, key)) * folds).cast("int")
    train = vectors.where(F.col("split") == "train").withColumn("fold", F.least(fold, F.lit(folds - 1)))
    forest = forest_estimator(FE.largest_category_count(stages))
    # The first of equally good candidates is chosen, so they come in order of preference.
    candidates = [{forest.numTrees: n, forest.maxDepth: depth} for n in sorted(num_trees) for depth in sorted(max_depths)]
    accuracy = MulticlassClassificationEvaluator(labelCol=FE.LABEL_OUTPUT, metricName="accuracy")
    tuned = CrossValidator(estimator=forest, estimatorParamMaps=candidates, evaluator=accuracy, numFolds=folds, foldCol="fold",
                           parallelism=2).fit(train)
    bundle = PipelineModel(stages=[*stages.stages, tuned.bestModel])
    best = max(range(len(candidates)), key=lambda i: (tuned.avgMetrics[i], -i))
    reached = accuracy.evaluate(tuned.bestModel.transform(vectors.where(F.col("split") == "test")))
    rows = [(c[forest.numTrees], c[forest.maxDepth], float(metric), i == best, float(reached) if i == best else None)
            for i, (c, metric) in enumerate(zip(candidates, tuned.avgMetrics, strict=True))]
    vectors.unpersist()
    return bundle, vectors.sparkSession.createDataFrame(
        rows, "num_trees int, max_depth int, cv_accuracy double, chosen boolean, test_accuracy double")


def save_bundle(bundle: PipelineModel, path: str) -> None:
    """Persist a bundle, replacing whatever the path held."""
    bundle.write().overwrite().save(path)


def load_bundle(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def classifier_of(bundle: PipelineModel):
    return bundle.stages[-1]


def score_vectors(bundle: PipelineModel, vectors: DataFrame) -> DataFrame:
    """Apply only the classifier to already-assembled ``features``."""
    return classifier_of(bundle).transform(vectors)


def score(bundle: PipelineModel, records: DataFrame, keep: list[str] | None = None,
          probabilities: bool = False) -> DataFrame:
    """Score raw records: ``keep`` columns, ``prediction`` (and ``probability`` as an array)."""
    keep = keep or []
    out = bundle.transform(records)
    cols = [*keep]
    if probabilities:
        cols.append(vector_to_array(F.col("probability")).alias("probability"))
    cols.append(F.col("prediction"))
    return out.select(*cols)


def accuracy_of(scored: DataFrame) -> DataFrame:
    """``n``, ``accuracy`` and ``error_rate`` of scored rows (prediction equals label)."""
    agg = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("prediction") == F.col(FE.LABEL_OUTPUT)).cast("double")).alias("accuracy"))
    return agg.select("n", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error_rate"))


def metrics(run: TrainingRun) -> DataFrame:
    """One row: algorithm, n_train, n_test, n_classes, accuracy, error_rate."""
    scored = score_vectors(run.bundle, run.test)
    test_stats = accuracy_of(scored)
    n_train = run.train.agg(F.count(F.lit(1)).alias("n_train"))
    r_train = n_train.collect()[0]["n_train"]
    r = test_stats.collect()[0]
    spark = run.test.sparkSession
    return spark.createDataFrame(
        [(run.algorithm, int(r_train), int(r["n"]), int(run.n_classes), r["accuracy"], r["error_rate"])],
        "algorithm string, n_train bigint, n_test bigint, n_classes int, accuracy double, error_rate double")


def majority_share(test: DataFrame) -> float | None:
    """Share of test rows carrying the most frequent test label."""
    counts = test.groupBy(FE.LABEL_OUTPUT).agg(F.count(F.lit(1)).alias("n"))
    r = counts.agg(F.max("n").alias("m"), F.sum("n").alias("t")).collect()[0]
    return None if not r["t"] else r["m"] / r["t"]


def confusion(run_bundle: PipelineModel, test: DataFrame, algorithm: str) -> DataFrame:
    """Counts per (true signature, predicted signature) on test rows; the extra class is null."""
    labels = FE.label_vocabulary(run_bundle)
    scored = score_vectors(run_bundle, test)
    pred_idx = F.col("prediction").cast("int")
    names = F.array(*[F.lit(s) for s in labels])
    predicted = F.get(names, pred_idx)
    true_idx = F.col(FE.LABEL_OUTPUT).cast("int")
    truth = F.get(names, true_idx)
    return (scored.groupBy(truth.alias("label"), predicted.alias("predicted"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(algorithm).alias("algorithm"), "label", "predicted", "count"))


def with_predicted_signature(scored: DataFrame, labels: list[str], out: str = "signature") -> DataFrame:
    """Name each predicted index; the extra class and unknown indexes become ``new_attack``."""
    return scored.withColumn(out, signature_from_list(F.col("prediction").try_cast("int"), labels))


def label_table(spark, bundle: PipelineModel) -> DataFrame:
    """The bundle's class index to signature table (``label_index``, ``signature``)."""
    return spark.createDataFrame(list(enumerate(FE.label_vocabulary(bundle))), "label_index int, signature string")


def train(labelled: DataFrame, algorithm: str, path: str, test_fraction: float = 0.3, seed: int = 42,
          key: list[str] | None = None) -> tuple[PipelineModel, DataFrame]:
    """Train, save to ``path`` (replacing it) and evaluate; returns (bundle, metrics)."""
    run = train_bundle(labelled, algorithm, test_fraction, seed, key)
    save_bundle(run.bundle, path)
    m = metrics(run)
    run.release()
    return run.bundle, m
