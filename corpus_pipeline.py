"""From raw documents to packed training sequences, one written table after the other.

``run(spark, folder)`` applies the stages to the ``documents`` of a data folder.
Each stage takes ``(spark, docs, folder)``, works on everything the stage before
it kept, and returns documents with the same columns; the last one returns the
pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwatch.llm import exact_dedup, jaccard_join, language_id, packing, phrase_dedup
from netwatch.llm.queries import vocabulary
from netwatch.session import run_dir
from netwatch.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LOWEST_ID = -2**63


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language; ``lang`` becomes the predicted one.

    Documents without an id get one each, below all others, by which the later stages tell them apart.
    """
    own_id = F.monotonically_increasing_id() + F.lit(LOWEST_ID)
    named = docs.withColumn("doc_id", F.coalesce(docs["doc_id"].cast("long"), own_id))
    found = language_id.predict_languages(named, language_id.fit_languages(docs), carry=["text", "source", "n_chars"])
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).withColumnRenamed("lang_pred", "lang").select(*COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with identical text."""
    return exact_dedup.drop_exact_copies(docs).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    first = jaccard_join.link_near_copies(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*COLUMNS)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages of earlier documents out of the texts; documents without anything of their own go."""
    left = phrase_dedup.remove_repeated_passages(docs, carry=["lang", "source"]).where("n_removed < n_words")
    return (left.withColumnRenamed("kept_text", "text")
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", remove_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs, work = read_table(spark, folder, "documents"), run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
