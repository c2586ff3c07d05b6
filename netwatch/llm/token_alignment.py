"""Which tokens of a byte-level vocabulary cover the same text as which pieces of a SentencePiece vocabulary.

Both encoders report where their tokens lie in the text: one in characters, the
other in bytes.  These spans are coarse cuts.  Tokens that hold only part of a
character share its span; there the bytes that each token decodes to say where
it ends.  Both sequences then lie on one scale of bytes, and the offsets where
both have an end cut them into groups.

A text is read as a space followed by the text, and cut before every space or
line break that follows a visible character.  No token of either vocabulary
reaches over such a cut, so each distinct segment is encoded and aligned once in
a worker, many of them together.

How often two ids are linked is counted over all documents:

1. Every task gathers its documents in *blocks* and writes, for each block, the
   distinct segments, their links and how often each link occurs in the block.
2. The counts of all blocks are added up by pair of ids, and compared with the
   highest count of the pair's piece.
3. Each block gets back the counts of the pairs it holds, and adds them up along
   its documents.

So only the distinct pairs of a block are exchanged, never one row per link.

Null and empty texts have no tokens.  Neither has a text that one of the
vocabularies cannot give back byte for byte, such as one with the sign that
SentencePiece writes for a space.  A very long text makes a block of its own.
Repeated rows are aligned alike and each counts.  An empty table gives an empty
result, and other columns of the input are ignored.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netwatch.llm.byte_tokens import token_bytes
from netwatch.llm.piece_encoding import SPACE, ship_file
from netwatch.session import run_dir

BLOCK = 3_000_000  # characters of text in a block; a task needs about 60 bytes for each
BLOCKS_TOGETHER = 8  # blocks in one file, about 5 MB each; writers and readers hold a hundred rows at once if a file has them
KEPT_SEGMENTS = 600_000  # aligned segments kept for reuse in one worker, about 250 bytes each
TOGETHER = 1024  # segments encoded together

SEGMENT = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*\Z)?|\s+\Z")
PIECE_BITS = 32  # a link is a token id and, in its lower bits, a piece id
TOKEN_ENDS, PIECE_ENDS = 1, 2  # what ends where the bytes of a link end; a group ends with both


def segments_of(text: str | None) -> list[str]:
    """A space and the text, cut before each space or line break that follows a visible character."""
    return SEGMENT.findall(" " + text) if text else []


def byte_ends(span_ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes, from the end of its span and the bytes it decodes to.

    A span as long as its token is right as it stands.  Others belong to tokens that share a character.
    """
    return np.where(np.diff(span_ends, prepend=0) == sizes, span_ends, np.cumsum(sizes))


def write_groups(links: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> list[str]:
    """Groups as text (``a1,a2|b1;a3|b2``) of segments that have ``counts`` links each."""
    group = np.cumsum(ends == 3) - (ends == 3)
    tokens, pieces = (ends & TOKEN_ENDS) > 0, (ends & PIECE_ENDS) > 0
    side = np.concatenate([2 * group[tokens], 2 * group[pieces] + 1])
    order = np.argsort(side, kind="stable")
    ids = np.concatenate([links[tokens] >> PIECE_BITS, links[pieces] & (2**PIECE_BITS - 1)])[order]
    step = np.diff(side[order], append=-1)
    mark = np.where(step == 0, 0, np.where(side[order] % 2 == 0, 1, 2))
    last = np.cumsum(np.bincount(np.repeat(np.arange(len(counts)), counts), (ends & 1) + (ends >> 1), len(counts)).astype(np.int64)) - 1
    mark[last] = 3
    return "".join(map(_numbers(1 << int(ids.max(initial=0)).bit_length()).__getitem__, (4 * ids + mark).tolist())).split("\n")[:-1]


@lru_cache(maxsize=2)
def _numbers(many: int) -> list[str]:
    """Every id with each sign that can follow it."""
    return [f"{i}{mark}" for i in range(many) for mark in ",|;\n"]


class SegmentAligner:
    """Aligned segments, numbered in the order in which they were first seen; ``aligned`` has the order of their links."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        import sentencepiece
        from tokenizers import Tokenizer

        self.bytewise = Tokenizer.from_file(byte_path)
        self.bytewise.encode_special_tokens = True  # their strings in a text are ordinary text
        self.piecewise = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.tokens = token_bytes(self.bytewise)
        self.pieces = []
        for i in range(self.piecewise.vocab_size()):
            piece = self.piecewise.id_to_piece(i)
            if "\n" in piece or re.search(f"[^{SPACE}\\s]{SPACE}", piece):
                raise ValueError(f"piece {piece!r} reaches over a line break or the start of a word")
            self.pieces.append(bytes([int(piece[3:5], 16)]) if self.piecewise.is_byte(i) else piece.replace(SPACE, " ").encode())
        self.sizes = [np.array([len(x) for x in raw]) for raw in (self.tokens, self.pieces)]
        self.forget()

    def forget(self) -> None:
        self.places: defaultdict[str, int] = defaultdict(count().__next__)  # a new segment gets the next number when it is looked up
        self.lost: set[int] = set()  # segments that a vocabulary cannot give back
        self.aligned, self.links, self.ends, self.counts = array("q"), array("q"), array("b"), array("q")

    def number(self, cut: Iterable[list[str]]) -> list[np.ndarray]:
        """The numbers of segments. New ones are aligned: many together, those that end in white space alone."""
        known = len(self.places)
        found = [np.fromiter(map(self.places.__getitem__, segments), np.int32, len(segments)) for segments in cut]
        fresh = list(islice(self.places, known, None))
        together = [s for s in fresh if not s[-1].isspace()]
        for at in range(0, len(together), TOGETHER):
            self.align(together[at:at + TOGETHER])
        for segment in fresh:
            if segment[-1].isspace():
                self.align([segment])
        return found

    def align(self, segments: list[str]) -> None:
        """Encode segments as one text and store the links of each."""
        text = " x" + "".join(segments)  # the first word keeps the space that one of the libraries adds apart
        raw = text.encode()
        by_bytes = self.bytewise.encode(text, add_special_tokens=False)
        by_pieces = self.piecewise.encode(text[1:], return_type="proto").pieces
        a, b = np.array(by_bytes.ids), np.array([p.id for p in by_pieces])
        if b"".join(map(self.tokens.__getitem__, a.tolist())) != raw or b"".join(map(self.pieces.__getitem__, b.tolist())) != raw:
            half = len(segments) // 2
            for part in filter(None, (segments[:half], segments[half:])):
                if len(segments) > 1:
                    self.align(part)
                else:
                    self.lost.add(self.places[part[0]])
                    self.store(part, np.zeros(0, np.int64), np.zeros(0, np.int8), np.zeros(1, np.int64))
            return
        spans = np.array([end for _, end in by_bytes.offsets])
        sizes = np.array([len(s) for s in segments])
        if len(raw) > len(text):
            starts = np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw))
            spans, borders = starts[spans], starts[np.cumsum(sizes) + 2]
        else:
            borders = np.cumsum(sizes) + 2
        a_ends = byte_ends(spans, self.sizes[0][a])
        b_ends = byte_ends(np.array([p.end for p in by_pieces]) + 1, self.sizes[1][b])
        marks = np.zeros(len(raw) + 1, np.int8)
        marks[a_ends] = TOKEN_ENDS
        marks[b_ends] |= PIECE_ENDS
        every = np.flatnonzero(marks)  # between two of these lie the bytes of one link
        ends = marks[every]
        at_a, at_b = (np.cumsum(ended) - ended for ended in (ends & TOKEN_ENDS, (ends & PIECE_ENDS) >> 1))
        until = np.searchsorted(every, np.append(2, borders), side="right")
        self.store(segments, (a[at_a].astype(np.int64) << PIECE_BITS | b[at_b])[until[0]:], ends[until[0]:], np.diff(until))

    def store(self, segments: list[str], links: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> None:
        self.aligned.extend(map(self.places.__getitem__, segments))
        self.links.frombytes(links.tobytes())
        self.ends.frombytes(ends.tobytes())
        self.counts.frombytes(counts.astype(np.int64).tobytes())

    def read(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's segments; none if it cannot be given back."""
        found = self.number(map(segments_of, texts))
        for k, places in enumerate(found if self.lost else []):
            if not self.lost.isdisjoint(places.tolist()):  # the whole text decides
                whole = self.number([[f" {texts[k]}"]])[0]
                found[k] = whole[:0] if int(whole[0]) in self.lost else whole
        return found


@lru_cache(maxsize=1)
def segment_aligner(byte_path: str, piece_path: str) -> SegmentAligner:
    """One aligner for each worker process, kept from task to task."""
    return SegmentAligner(byte_path, piece_path)


BLOCKS = ("block long, doc_ids array<long>, doc_sizes binary, segments binary, counts binary, links binary, ends binary, "
          "pairs array<long>, uses array<long>")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def pack_numbers(values: np.ndarray) -> bytes:
    """Numbers below 2**32, their lower halves first: the upper ones are nearly all zero and shrink when written."""
    return (values & 0xFFFF).astype("<u2").tobytes() + (values >> 16).astype("<u2").tobytes()


def unpack_numbers(packed: bytes) -> np.ndarray:
    low, high = np.frombuffer(packed, "<u2").reshape(2, -1).astype(np.int64)
    return high << 16 | low


def _block(number: int, ids: list[int | None], found: list[np.ndarray], aligner: SegmentAligner) -> pa.RecordBatch:
    """One row: documents as numbers of distinct segments, segments as numbers of distinct pairs."""
    distinct, segments, uses = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    often = np.argsort(-uses, kind="stable")  # small numbers for frequent segments
    distinct, uses, segments = distinct[often], uses[often], np.argsort(often)[segments]
    every, order = np.array(aligner.counts, np.int64), np.argsort(np.array(aligner.aligned, np.int64))
    counts = every[order][distinct]
    at = np.repeat((np.cumsum(every) - every)[order][distinct] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    pairs, links = np.unique(np.array(aligner.links, np.int64)[at], return_inverse=True)
    linked = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(linked, links, np.repeat(uses, counts))
    row = [number, ids, pack_numbers(np.array([len(f) for f in found])), pack_numbers(segments), pack_numbers(counts), pack_numbers(links),
           np.array(aligner.ends, np.int8)[at].tobytes(), pairs, linked]
    numbers = pa.list_(pa.int64())
    types = [pa.int64(), numbers, *[pa.binary()] * 5, numbers, numbers]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=[c.split()[0] for c in BLOCKS.split(", ")])


def _encode(byte_file: str, piece_file: str, block_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = segment_aligner(SparkFiles.get(byte_file), SparkFiles.get(piece_file))
        number, size = TaskContext.get().partitionId() << 24, 0
        ids: list[int | None] = []
        found: list[np.ndarray] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                if not ids and len(aligner.places) > KEPT_SEGMENTS:
                    aligner.forget()
                some_ids, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                ids += some_ids
                found += aligner.read(texts)
                size += sum(len(t or "") for t in texts)
                if size >= block_size:
                    yield _block(number, ids, found, aligner)
                    number, size, ids, found = number + 1, 0, [], []
        if ids:
            yield _block(number, ids, found, aligner)

    return run


def _add_up(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Documents of one block, with the corpus-wide counts of their links added up."""
    segment_aligner.cache_clear()  # this worker has aligned its share; the memory serves the blocks now
    row = blocks.to_pylist()[0]
    doc_sizes, segments, counts, links = (unpack_numbers(row[c]) for c in ("doc_sizes", "segments", "counts", "links"))
    ends = np.frombuffer(row["ends"], np.int8)
    places = answers.column("place").to_numpy()
    pair, count, best = (np.zeros(len(places), dtype=np.int64) for _ in range(3))
    for values, name in ((pair, "pair"), (count, "count"), (best, "is_best")):
        values[places] = answers.column(name).to_numpy()

    def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        total, upto = np.concatenate([[0], np.cumsum(values)]), np.cumsum(sizes)
        return total[upto] - total[upto - sizes]

    by_link = [ends & TOKEN_ENDS, (ends & PIECE_ENDS) >> 1, ends == 3, np.ones(len(ends), np.int64), best[links], count[links]]
    columns = [pa.array(sums(sums(v.astype(np.int64), counts)[segments], doc_sizes), pa.int64()) for v in by_link]
    texts, upto = write_groups(pair[links], ends, counts), np.cumsum(doc_sizes).tolist()
    chosen = segments.tolist()
    groups = [";".join(map(texts.__getitem__, chosen[end - n:end])) for end, n in zip(upto, doc_sizes.tolist(), strict=True)]
    return pa.Table.from_arrays([pa.array(row["doc_ids"], pa.int64()), *columns, pa.array(groups, pa.string())],
                                names=[c.split()[0] for c in ALIGNED.split(", ")])


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, block_size: int = BLOCK) -> DataFrame:
    """Align both tokenisations of every text.

    Reads ``doc_id`` and ``text``. Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens and pieces), ``n_groups``, ``n_links``
    (overlapping tokens and pieces), ``n_best`` (links whose count is the highest of their piece), ``count_sum`` (over
    links) and ``groups``: ids as ``a1,a2|b1;a3|b2,b3``.
    """
    spark = docs.sparkSession
    files = ship_file(spark, byte_path), ship_file(spark, piece_path)
    work = run_dir(spark, "token-links")
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    rows.mapInArrow(_encode(*files, block_size), BLOCKS).write.option("maxRecordsPerFile", BLOCKS_TOGETHER).parquet(work)
    blocks, pairs = (spark.read.schema(BLOCKS).parquet(work) for _ in range(2))

    held = (pairs.select("block", F.posexplode(F.arrays_zip("pairs", "uses")).alias("place", "held"))
            .select("block", "place", F.col("held.pairs").alias("pair"), F.col("held.uses").alias("n")))
    counts = held.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("piece", F.col("pair").bitwiseAND(F.lit(2**PIECE_BITS - 1)))
    highest = counts.groupBy("piece").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "piece").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("is_best"))
    answers = held.join(judged, "pair").select("block", "place", "pair", "count", "is_best")
    return (blocks.drop("pairs", "uses").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_add_up, ALIGNED))
