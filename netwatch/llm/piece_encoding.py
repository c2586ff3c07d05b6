"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut where no piece of the vocabulary can span: before a run of spaces,
and between letters and other characters if the vocabulary keeps them apart.
Merges in one segment never touch another, so segments are encoded once and reused.  Within a segment an agenda of adjacent
symbol pairs, ordered by score and then by position, is merged until no pair is
in the vocabulary.  Characters that stay unknown become byte pieces.

The segments that are new in an Arrow batch are also encoded by the
``sentencepiece`` library, and a difference stops the job.  The library decodes
the ids of each whole text.

Null text counts as empty.  An empty text has the end id only.  Repeated rows
are encoded alike, an empty table gives an empty result, and other columns of
the input are ignored.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
SHORT = 48  # symbols up to which a list serves better than a heap
# Segments kept for reuse in one worker, about 200 bytes each; the store starts anew when it is full.
KEPT_SEGMENTS = 600_000


def ship_file(spark, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name to open it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


class PieceCodec:
    """Encoder and decoder over one vocabulary."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.vocab_size()
        self.names = [self.library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (
            self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.names[i]: i for i in plain}
        self.scores = {self.names[i]: self.library.get_score(i) for i in plain}
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(size) if self.library.is_byte(i)}
        self.decimal = [str(i) for i in range(size)]
        pairs = {(a, b) for name in self.ids for a, b in zip(name, name[1:], strict=False) if a != SPACE}
        # Signs such as a raised 2 count as word characters in patterns; here they go with the other signs.
        signs = "\\d_" + "".join(sorted({c for pair in pairs for c in pair if c.isalnum() and not c.isalpha() and not c.isdecimal()}))
        letter = re.compile(f"[^\\W{signs}]")
        mixed = any(bool(letter.match(a)) != bool(letter.match(b)) for a, b in pairs)
        self.cut = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if mixed else
                              f"{SPACE}*[^\\W{signs}]+|{SPACE}*(?:[^\\w{SPACE}]|[{signs}])+|{SPACE}+")
        # Row of each known segment; row k's ids are those from starts[k] to starts[k + 1] in known_ids.
        self.rows: dict[str, int] = {}
        self.starts, self.known_ids = array("q", [0]), array("i")

    def merge(self, segment: str) -> list[int]:
        """Piece ids of a segment, in which spaces are written as the space mark."""
        symbols: list[str] = list(segment)
        if len(symbols) <= SHORT:
            return self.name(self.merge_short(symbols))
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(symbols):
                joined = symbols[left] + symbols[right]
                if joined in self.scores:
                    heapq.heappush(agenda, (-self.scores[joined], left, joined))

        for i in range(len(symbols) - 1):
            offer(i)
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != joined:
                continue  # one of the two was merged elsewhere meanwhile
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[right] < len(symbols):
                before[after[right]] = left
            if before[left] >= 0:
                offer(before[left])
            offer(left)
        return self.name(filter(None, symbols))

    def merge_short(self, symbols: list[str]) -> list[str]:
        """The same merges with the agenda as a plain list, which is quicker for the length of a word."""
        score, none = self.scores.get, float("-inf")
        agenda = [score(a + b, none) for a, b in zip(symbols, symbols[1:], strict=False)]
        while agenda and (top := max(agenda)) > none:
            at = agenda.index(top)
            symbols[at] += symbols.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = score(symbols[at] + symbols[at + 1], none)
            if at:
                agenda[at - 1] = score(symbols[at - 1] + symbols[at], none)
        return symbols

    def name(self, symbols: Iterable[str]) -> list[int]:
        """Ids of merged symbols; an unknown character becomes its UTF-8 bytes."""
        symbols = list(symbols)
        ids = list(map(self.ids.get, symbols))
        if None in ids:
            ids = [i for symbol, known in zip(symbols, ids, strict=True)
                   for i in ([self.bytes[b] for b in symbol.encode()] if known is None else [known])]
        return ids

    def learn(self, segments: set[str]) -> None:
        """Encode segments that are new and compare them with the library."""
        if len(self.rows) + len(segments) > KEPT_SEGMENTS:
            self.rows.clear()
            self.starts, self.known_ids = array("q", [0]), array("i")
        fresh = [s for s in segments if s not in self.rows]
        # The library puts a space mark before every text; line breaks keep that mark and the segments apart.
        head = self.library.encode("\n")
        for at in range(0, len(fresh), 64):
            part = fresh[at:at + 64]
            merged = [self.merge(segment) for segment in part]
            if self.library.encode("\n" + "\n".join(part)) != head[:-1] + [i for ids in merged for i in (head[-1], *ids)]:
                for segment, ids in zip(part, merged, strict=True):
                    if (known := self.library.encode("\n" + segment)[len(head):]) != ids:
                        raise ValueError(f"segment {segment!r} is encoded as {ids}, by the library as {known}")
            for segment, ids in zip(part, merged, strict=True):
                self.rows[segment] = len(self.rows)
                self.known_ids.extend(ids)
                self.starts.append(len(self.known_ids))

    def segments(self, text: str) -> list[str]:
        """The text with space marks, one of them put before it, cut into segments."""
        return self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Ids of whole texts, the end id last."""
        cut = [self.segments(text) for text in texts]
        self.learn(set().union(*cut))
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(cut)), np.int64)
        starts = np.array(self.starts)
        sizes = starts[rows + 1] - starts[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])  # of each segment's ids among those of all texts
        ids = np.frombuffer(self.known_ids, np.int32)[np.repeat(starts[rows] - ends[:-1], sizes) + np.arange(ends[-1])] if len(rows) else rows
        last = ends[np.cumsum([0, *map(len, cut)])]
        for start, end in zip(last, last[1:], strict=False):
            yield [*ids[start:end].tolist(), self.library.eos_id()]


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """One codec for each worker process, kept from task to task."""
    return PieceCodec(path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text, with the end id last, and decode it again.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id``, ``ids`` (decimal, joined by one space), ``n_tokens`` and ``decoded``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                written, counts, decoded = [], [], []
                for ids in codec.encode(t or "" for t in part.column(1).to_pylist()):
                    written.append(" ".join(map(codec.decimal.__getitem__, ids)))
                    counts.append(len(ids))
                    decoded.append(codec.library.decode(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(written, pa.string()), pa.array(counts, pa.int64()), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "n_tokens", "decoded"])

    name = ship_file(docs.sparkSession, model_path)
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids string, n_tokens long, decoded string")


def digest_encoding(encoded: DataFrame) -> DataFrame:
    """Counts and digests of encoded texts."""
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
