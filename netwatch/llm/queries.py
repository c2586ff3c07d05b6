"""Jobs over the tables of a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

Vocabulary files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netwatch.llm import (exact_dedup, html_text, jaccard_join, language_id, packing, passage_quality, phrase_dedup,
                          piece_encoding, quality_rules, token_alignment, token_counts, whitening)
from netwatch.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_table(spark, folder, "pages"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same shingles."""
    return jaccard_join.link_near_copies(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed in sequences of 2048 with an even mixture of sources."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text and the row of each that stays."""
    return exact_dedup.find_exact_copies(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements, failed rules and the verdict of the current policy."""
    ledger = quality_rules.build_ledger(read_table(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_rules.fails("base").alias("base_failed"), (~quality_rules.fails("v1")).alias("kept"), "failed")


def piece_encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as counts and digests."""
    encoded = piece_encoding.encode_texts(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
    return piece_encoding.digest_encoding(encoded)


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram reading of the vocabulary."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    found = language_id.predict_languages(docs, language_id.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages of earlier ones, and a digest of what stays."""
    found = phrase_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(quality_rules.words_of(F.col("kept_text")), " "), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens in two vocabularies lie over each other, with a digest of the groups they form."""
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every embedding along the eight strongest components; a deviation beyond 64 bits is null."""
    return whitening.whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def passage_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = passage_quality.fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return passage_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_passages", "main_passage")
