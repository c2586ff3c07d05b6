"""Feature engineering: category vocabularies, label index and the 41-slot vector.

Vocabularies are frequency-ordered (most frequent value first, ties by value in
code-point order) and are computed with one distributed aggregation over all
columns at once; only the vocabulary itself -- model-sized -- reaches the
driver.  They are turned into fitted ``StringIndexerModel`` stages, so the
feature stages are ordinary Spark ML pipeline stages that save, load and serve
batch and streaming DataFrames alike.

Vector layout: slots 0-2 hold the indexes of ``protocol_type``, ``service`` and
``flag`` (marked nominal, so trees split them as categories); slots 3-40 the 38
numeric fields in record order, unscaled.  A value outside a vocabulary (or a
null) takes the extra index ``m`` instead of failing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netwatch.schema import CATEGORICAL_COLUMNS, FEATURE_INPUTS, INDEXED_COLUMNS

LABEL_INPUT = "attack"
LABEL_OUTPUT = "label"
FEATURES = "features"


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per distinct non-null value of each column: ``column, value, count``.

    The columns are unpivoted into (column, value) pairs and counted in one
    aggregation; partial aggregation on the map side collapses frequent values
    before the shuffle.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    return (df.select(pairs.alias("p")).select("p.column", "p.value")
            .where(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Add ``index`` 0..m-1 per column by count descending, ties by value ascending.

    The window runs over distinct values only (vocabulary-sized input).
    """
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def vocabularies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency-ordered vocabularies of several columns: ``column, value, count, index``."""
    return rank_vocabulary(value_counts(df, columns))


def collect_vocabularies(vocab: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Ordered label lists per column (the vocabulary is the fitted model)."""
    rows = vocab.select("column", "value", "index").collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["column"], r["index"])):
        out[r["column"]].append(r["value"])
    return out


def category_indexers(labels: dict[str, list[str]], handle_invalid: str = "keep") -> list[StringIndexerModel]:
    """Fitted indexers for the three categoricals.

    With ``handle_invalid="keep"`` (the default) an unseen value or a null takes
    the extra index m; ``"error"`` fails on it instead, and ``"skip"`` drops the
    row.  One single-column model per categorical: a multi-column model built
    from Python pads every label list to the longest one, which would give
    unseen values of the shorter vocabularies the wrong extra index.
    """
    return [StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=o, handleInvalid=handle_invalid)
            for c, o in zip(CATEGORICAL_COLUMNS, INDEXED_COLUMNS)]


def label_indexer(labels: list[str]) -> StringIndexerModel:
    """Fitted label indexer; a null or unseen label takes the extra index n."""
    return StringIndexerModel.from_labels(labels, inputCol=LABEL_INPUT, outputCol=LABEL_OUTPUT,
                                          handleInvalid="keep")


def assembler() -> VectorAssembler:
    """Three category indexes followed by the 38 numerics (no scaling)."""
    return VectorAssembler(inputCols=FEATURE_INPUTS, outputCol=FEATURES, handleInvalid="error")


def fit_feature_stages(df: DataFrame, handle_invalid: str = "keep") -> PipelineModel:
    """Label-free feature stages (indexers + assembler) fitted on ``df``."""
    labels = collect_vocabularies(vocabularies(df, CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS)
    return PipelineModel(stages=[*category_indexers(labels, handle_invalid), assembler()])


def fit_training_stages(df: DataFrame, handle_invalid: str = "keep") -> PipelineModel:
    """Feature stages plus the label stage, fitted in one aggregation over ``df``."""
    cols = CATEGORICAL_COLUMNS + [LABEL_INPUT]
    labels = collect_vocabularies(vocabularies(df, cols), cols)
    return PipelineModel(stages=[*category_indexers(labels, handle_invalid), assembler(),
                                 label_indexer(labels[LABEL_INPUT])])


def label_stage(model: PipelineModel) -> StringIndexerModel | None:
    """The label indexer of a bundle, found by its output column."""
    for stage in model.stages:
        if isinstance(stage, PipelineModel):
            found = label_stage(stage)
            if found is not None:
                return found
        elif isinstance(stage, StringIndexerModel) and stage.hasParam("outputCol") \
                and stage.isDefined("outputCol") and stage.getOutputCol() == LABEL_OUTPUT:
            return stage
    return None


def category_stages(model: PipelineModel) -> list[StringIndexerModel]:
    """The categorical indexers of a bundle."""
    found = []
    for stage in model.stages:
        if isinstance(stage, PipelineModel):
            found.extend(category_stages(stage))
        elif isinstance(stage, StringIndexerModel) and stage.isDefined("outputCol") \
                and stage.getOutputCol() in INDEXED_COLUMNS:
            found.append(stage)
    return found


def label_vocabulary(model: PipelineModel) -> list[str]:
    """Signature names by class index, as fitted in the bundle's label stage."""
    stage = label_stage(model)
    return list(stage.labelsArray[0]) if stage is not None else []


def features_as_array(df: DataFrame, col: str = FEATURES) -> DataFrame:
    """Replace a vector column by an ``array<double>``."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def largest_category_count(model: PipelineModel) -> int:
    """Number of distinct values (plus the extra bucket) of the largest categorical."""
    stages = category_stages(model)
    return max(len(s.labelsArray[0]) for s in stages) + 1 if stages else 2

