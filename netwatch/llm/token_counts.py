"""Unigram token counts with shared prefixes.

A text's token count under a unigram vocabulary is that of its best-scoring
segmentation.  A piece's score is its log frequency when all texts are encoded by
merges, with half an occurrence added to every piece.

Pieces never span the place between a word and the space after
it, so each text is a bag of pre-tokens.  The distinct pre-tokens of a batch
form a trie; walking it depth first -- which is their sorted order -- the
forward score of every prefix is computed once and shared by all pre-tokens that
begin with it, and the count stored at a pre-token's last node answers all its
occurrences.

Null and empty texts have 0 tokens.  Repeated rows are counted alike, an empty
table gives an empty result, and other columns of the input are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netwatch.llm.piece_encoding import KEPT_SEGMENTS, piece_codec, ship_file

# An unknown character scores this much less than the worst piece, as unigram vocabularies have it.
UNKNOWN_PENALTY = 10.0


class PrefixCounter:
    """Best segmentations of pre-tokens, computed along a trie."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.endings = {piece[start:] for piece in scores for start in range(len(piece))}
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def count(self, pretokens: Iterable[str]) -> dict[str, int]:
        """Tokens of each distinct pre-token; an unknown character counts one token per UTF-8 byte."""
        counts: dict[str, int] = {}
        best, tokens, last = [0.0], [0], ""  # forward score and token count of each prefix on the way from the root
        scores, endings = self.scores, self.endings
        for word in sorted(pretokens):
            shared, most = 0, min(len(word), len(last))
            while shared < most and word[shared] == last[shared]:
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                char = word[end - 1]
                top, n = (float("-inf"), 0) if char in scores else (
                    best[end - 1] + self.unknown, tokens[end - 1] + len(char.encode()))
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece not in endings:
                        break  # no piece ends like this, so no longer one does
                    score = scores.get(piece)
                    if score is not None and best[start] + score >= top:
                        top, n = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(n)
            counts[word] = tokens[-1]
            last = word
        return counts


def piece_scores(docs: DataFrame, model_path: str) -> dict[str, float]:
    """Log frequency of every piece of the vocabulary over all texts, as merges encode them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(SparkFiles.get(name))
        found, words = np.zeros(len(codec.names), np.int64), Counter()

        def settle() -> None:
            distinct, times = list(words), np.fromiter(words.values(), np.int64, len(words))
            for at in range(0, len(distinct), 4096):
                # The line break keeps the library's own space mark apart; both are left out below.
                ids = codec.library.encode(["\n" + word for word in distinct[at:at + 4096]], num_threads=1)
                flat = np.fromiter((i for word in ids for i in word[head:]), np.int64)
                np.add.at(found, flat, np.repeat(times[at:at + 4096], [len(word) - head for word in ids]))
            words.clear()

        head = len(codec.library.encode("\n"))
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update(codec.segments(text or ""))
                if len(words) > KEPT_SEGMENTS:
                    settle()
        settle()
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([codec.names[i] for i in seen], pa.string()), pa.array(found[seen])], names=["piece", "n"])

    name = ship_file(docs.sparkSession, model_path)
    counts = docs.select(docs["text"].alias("text")).mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    found = {r["piece"]: r["n"] for r in counts.collect()}  # at most one row for each piece of the vocabulary
    pieces = piece_codec(model_path).ids
    total = sum(found.get(piece, 0) + 0.5 for piece in pieces)
    return {piece: float(np.log((found.get(piece, 0) + 0.5) / total)) for piece in pieces}


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_pretokens`` and ``n_tokens`` of every text under the vocabulary's pieces and their log frequencies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(SparkFiles.get(name))
        counter, kept = PrefixCounter(shared.value), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                texts = [codec.segments(t or "") for t in part.column(1).to_pylist()]
                words = {s for segments in texts for s in segments}
                if len(kept) + len(words) > KEPT_SEGMENTS:
                    kept.clear()
                kept.update(counter.count(words.difference(kept)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in texts], pa.int64()),
                     pa.array([sum(map(kept.__getitem__, s)) for s in texts], pa.int64())],
                    names=["doc_id", "n_pretokens", "n_tokens"])

    name = ship_file(docs.sparkSession, model_path)
    shared = docs.sparkSession.sparkContext.broadcast(piece_scores(docs, model_path))  # one score for each piece
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_pretokens long, n_tokens long")
