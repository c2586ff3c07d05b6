"""Language identification by words first, then by shorter and shorter character n-grams.

A word that the model knows is scored by its log frequency in each language.  A
word it does not know is covered from left to right by the longest known
character n-grams (five letters down to one), and scored by theirs.  The text's
language is the one with the highest sum over all its words.

The model is fitted on a bounded sample of labelled documents and therefore has
a bounded size; every text is scored whole.

Null texts and texts without a letter get ``und`` and score 0.  Ties go to the
language whose name comes first.  Without any labelled text every prediction is
``und``.  Raised digits, fractions and Roman numeral signs are not letters.
Repeated rows are predicted alike, an empty table gives an empty
result, and other columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST = 5  # letters of the longest n-gram
SAMPLE_PER_LANGUAGE = 1000  # labelled documents to fit on, expected number for each language
MOST_TERMS = 100_000  # words, and n-grams, that the model keeps: those most frequent in the sample
KEPT_WORDS = 300_000  # scored words kept in one worker

WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """The runs of letters of a text, in lower case."""
    words = WORDS.findall(text.lower())
    if not "".join(words).isalpha():  # patterns take number signs such as a raised 2 for letters
        words = [part for word in words for part in "".join(c if c.isalpha() else " " for c in word).split()]
    return words


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams: one row per term, one column per language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    word_scores: np.ndarray
    gram_scores: np.ndarray

    def score(self, word: str) -> np.ndarray:
        """Log frequency of one lower-case word in each language."""
        if (at := self.words.get(word)) is not None:
            return self.word_scores[at]
        marked, total, start = f"_{word}_", np.zeros(len(self.languages)), 0
        while start < len(marked):
            for size in range(min(LONGEST, len(marked) - start), 0, -1):
                at = self.grams.get(marked[start:start + size])
                if at is not None:
                    total = total + self.gram_scores[at]
                    start += size - 1
                    break
            start += 1
        return total


def _grams(word: str) -> Iterator[str]:
    marked = f"_{word}_"
    for size in range(1, LONGEST + 1):
        for start in range(len(marked) - size + 1):
            yield marked[start:start + size]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and n-grams of labelled texts by language, summed within each batch."""
    for batch in batches:
        words: dict[str, Counter] = {}
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words.setdefault(lang, Counter()).update(words_of(text))
        rows = []
        for lang, counts in words.items():
            grams: Counter = Counter()
            for word, n in counts.items():
                for gram in _grams(word):
                    grams[gram] += n
            rows += [(lang, True, w, n) for w, n in counts.items()] + [(lang, False, g, n) for g, n in grams.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                             names=["lang", "is_word", "term", "n"])


def fit_languages(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``sample`` documents of each language.

    Reads ``doc_id``, ``lang`` and ``text``; rows without a language or text are left out.  Rows without an id are
    drawn by their place in the table.
    """
    rows = labelled.select(F.col("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text")).where("lang is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n")).collect()  # one row per language
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], min(1.0, sample / r["n"])) for r in sizes], F.lit(0.0))
    drawn = F.pmod(F.xxhash64(F.coalesce("doc_id", F.monotonically_increasing_id())), F.lit(1_000_000)) < share * 1_000_000
    languages = sorted(r["lang"] for r in sizes)
    by_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"in_{i}") for i, lang in enumerate(languages)]
    counts = (rows.where(drawn & F.col("text").isNotNull()).select("lang", "text")
              .mapInArrow(_count, "lang string, is_word boolean, term string, n long")
              .groupBy("is_word", "term").agg(F.sum("n").alias("all"), *by_language)).persist()

    def table(is_word: bool) -> tuple[dict[str, int], np.ndarray]:
        top = counts.where(F.col("is_word") == is_word).orderBy(F.desc("all"), "term").limit(MOST_TERMS).drop("is_word", "all").toArrow()
        seen = np.array([c.to_numpy() for c in top.columns[1:]], dtype=float).reshape(len(languages), top.num_rows).T + 0.5
        return {term: i for i, term in enumerate(top.column(0).to_pylist())}, np.log(seen / seen.sum(axis=0)) if len(seen) else seen

    words, word_scores = table(True)
    grams, gram_scores = table(False)
    counts.unpersist()
    return LanguageModel(languages, words, grams, word_scores, gram_scores)


def predict_languages(docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, and its columns named in ``carry``.

    The score is the chosen language's share of the evidence per word, from 0 to 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most 2 * MOST_TERMS terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        places: dict[str, int] = {}
        table = np.zeros((1024, len(model.languages)))
        for batch in batches:
            found, scores = [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text) if text else []
                if not words or not model.languages:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                if len(places) > KEPT_WORDS:
                    places.clear()
                for word in set(words).difference(places):
                    if len(places) == len(table):
                        table = np.concatenate([table, np.zeros_like(table)])
                    table[len(places)] = model.score(word)
                    places[word] = len(places)
                mean = table[np.fromiter(map(places.__getitem__, words), np.int64, len(words))].mean(axis=0)
                best = int(mean.argmax())
                found.append(model.languages[best])
                scores.append(float(1 / np.exp(mean - mean[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64()), *batch.columns[2:]],
                                             names=["doc_id", "lang_pred", "score", *batch.schema.names[2:]])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("_text"), *carry)
    schema = "doc_id long, lang_pred string, score double"
    return rows.mapInArrow(run, ", ".join([schema, *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)]))
