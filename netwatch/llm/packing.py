"""Mixture-controlled packing of documents into fixed-length token sequences.

Every source is a queue of tokens.  Deficit round-robin fills one *window* after
the other: a source is credited its share of the window, gives as many whole
tokens as its credit covers, and carries the rest -- its deficit -- on.  After
``k`` windows a source has therefore given ``floor(k * credit)`` tokens, so every
task can tell the deficits at the start of any window without having seen the
windows before it, and the mixture stays exact across partitions.  With up to
``few_sources`` sources each task also works out by itself where a source's turn
begins.  With more, these places are a table that is joined to the tokens.

A source that runs dry leaves its windows shorter, which keeps the others in
their proportions.  The windows are laid end to end and cut every 2048 tokens,
so only the very last sequence can be short.  A piece ends with its sequence or
its source's turn.

Null text counts as empty; every document ends with the end id, so each has at
least one token.  A missing source counts as the source with the empty name.
Repeated rows are packed each.  An empty table gives an empty result, and other
columns of the input are ignored.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from netwatch.llm.byte_tokens import token_bytes
from netwatch.llm.piece_encoding import ship_file
from netwatch.session import run_dir

SEQUENCE = 2048
WINDOW = 32 * SEQUENCE  # tokens over which the mixture holds
END_ID = 1
WINDOW_BLOCK = 1000  # windows whose lengths are summed up together
FEW_SOURCES = 10_000  # up to which every task gets the totals of all sources, about 100 bytes each


# How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters that every library counts alike as letters, digits, white space or signs: Latin ones and usual punctuation.
COMMON = re.compile("[\0-\u024f\u2010-\u2027\u20ac]*")


class TextEncoder:
    """Token ids of texts by a byte-level vocabulary.

    Texts of common characters go through ``tiktoken``, which gives the same ids as ``tokenizers`` in a fifth of the
    time; all others go through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True  # their strings in a text are ordinary text
        ranks = {raw: i for i, raw in enumerate(token_bytes(self.library)) if raw}
        self.quick = Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        return [np.array(self.quick.encode_ordinary(t), dtype="<u4").tobytes() if COMMON.fullmatch(t) else self.look_up([t])[0] for t in texts]

    def look_up(self, texts: list[str]) -> list[bytes]:
        return [np.array(code.ids, dtype="<u4").tobytes()
                for code in self.library.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process, kept from task to task."""
    return TextEncoder(path)


class Mixture:
    """What deficit round-robin takes from each source.

    ``targets`` divide among their sources what these have of all tokens; every other source has its own tokens' share.
    """

    def __init__(self, tokens: int, targets: Mapping[str, int], targeted: Mapping[str, int], window: int):
        """``targeted`` are the tokens of the sources with a target."""
        self.targets, self.window = targets, window
        self.targeted, self.parts = sum(targeted.values()), sum(targets[s] for s in targeted) or 1
        self.whole = tokens * self.parts

    def credit(self, source: str, total: int) -> int:
        """What a source of ``total`` tokens is credited for each window, in units of one token by ``whole``."""
        return self.window * (self.targets[source] * self.targeted if source in self.targets else total * self.parts)

    def turns(self, source: str, total: int, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Window, first token and end of each turn in which a source of ``total`` tokens gives ``start`` to ``end``."""
        credit, at = self.credit(source, total), start
        while at < end:
            windows = -(-(at + 1) * self.whole // credit)
            upto = min(end, windows * credit // self.whole)
            yield windows - 1, at, upto
            at = upto


class Places:
    """Where the turns of a few sources begin in the packed stream, worked out window by window from their totals."""

    def __init__(self, mixture: Mixture, totals: list[tuple[str, int]]):
        self.whole = mixture.whole
        self.sources = [(source, total, mixture.credit(source, total)) for source, total in sorted(totals, key=lambda t: (-t[1], t[0].encode()))]
        self.known: dict[int, dict[str, int]] = {}

    def shift(self, source: str, window: int) -> int:
        """What to add to the place of a token among those of its source."""
        if window not in self.known:
            given = [min(total, window * credit // self.whole) for _, total, credit in self.sources]
            at, shifts = sum(given), {}
            for (name, total, credit), before in zip(self.sources, given, strict=True):
                shifts[name] = at - before
                at += min(total, (window + 1) * credit // self.whole) - before
            self.known[window] = shifts
        return self.known[window][source]


TOKENS = "doc_id long, source string, task long, before long, n_tokens long, ids binary"
TURNS = "source string, total long, window long, given long, n long"
PARTS = "doc_id long, source string, doc_tokens long, window long, at long, first long, n long, shift long, ids binary"


def _tokenise(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(SparkFiles.get(vocabulary)), TaskContext.get().partitionId()
        end, given = np.array([END_ID], dtype="<u4").tobytes(), defaultdict(int)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sources = part.column(1).to_pylist()
                ids = [x + end for x in encoder.encode(part.column(2).to_pylist())]
                before = []
                for source, x in zip(sources, ids, strict=True):
                    before.append(given[source])
                    given[source] += len(x) // 4
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([task] * len(ids)), pa.array(before),
                     pa.array([len(x) // 4 for x in ids]), pa.array(ids, pa.binary())],
                    names=["doc_id", "source", "task", "before", "n_tokens", "ids"])

    return run


def _schedule(mixture: Mixture):
    """Every turn of each source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = ((source, total, window, first, end - first) for source, total in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                     for window, first, end in mixture.turns(source, total, 0, total))
            while rows := list(islice(turns, 10_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["source", "total", "window", "given", "n"])

    return run


def _cut(mixture: Mixture, totals: list[tuple[str, int]] | None):
    """Documents cut where a turn of their source ends, with their turn's place if the totals of all sources are given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(mixture, totals) if totals else None
        for batch in batches:
            parts = ((doc, source, count, window, start - first, start, end - start, places.shift(source, window) if places else None, ids[4 * (start - first):4 * (end - first)])
                     for doc, source, total, first, count, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                     for window, start, end in mixture.turns(source, total, first, first + count))
            while rows := list(islice(parts, 10_000)):
                types = [pa.int64(), pa.string(), *[pa.int64()] * 6, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=["doc_id", "source", "doc_tokens", "window", "at", "first", "n", "shift", "ids"])

    return run


def _place_turns(turns: DataFrame) -> DataFrame:
    """Place in the packed stream where each turn begins; the largest source has the first turn of a window."""
    def before(rows: WindowSpec) -> WindowSpec:
        return rows.rowsBetween(Window.unboundedPreceding, -1)

    lengths = turns.groupBy("window").agg(F.sum("n").alias("n")).withColumn("block", F.floor(F.col("window") / WINDOW_BLOCK))
    blocks = lengths.groupBy("block").agg(F.sum("n").alias("n"))
    blocks = blocks.select("block", F.coalesce(F.sum("n").over(before(Window.orderBy("block"))), F.lit(0)).alias("earlier"))
    inside = F.coalesce(F.sum("n").over(before(Window.partitionBy("block").orderBy("window"))), F.lit(0))
    windows = lengths.select("window", "block", inside.alias("inside")).join(blocks, "block").select("window", (F.col("earlier") + F.col("inside")).alias("begins"))
    turn = F.coalesce(F.sum("n").over(before(Window.partitionBy("window").orderBy(F.desc("total"), "source"))), F.lit(0))
    return (turns.select("source", "window", "given", turn.alias("turn")).join(windows, "window")
            .select("source", "window", (F.col("begins") + F.col("turn") - F.col("given")).alias("shift")))


def pack_documents(docs: DataFrame, vocabulary: str, targets: Mapping[str, int] | None = None,
                   sequence: int = SEQUENCE, window: int = WINDOW, few_sources: int = FEW_SOURCES) -> DataFrame:
    """Pack every document; one row per piece.

    Reads ``doc_id``, ``source`` and ``text``. ``targets`` are positive whole numbers by source: the proportions in which
    these sources share the part of a window that their tokens make up. All others are weighed by their tokens. The result
    does not depend on ``few_sources``. Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``source``.
    """
    spark = docs.sparkSession
    work, name = run_dir(spark, "packing"), ship_file(spark, vocabulary)
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["source"].cast("string"), F.lit("")).alias("source"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"))
    rows.mapInArrow(_tokenise(name), TOKENS).write.option("compression", "zstd").parquet(f"{work}/tokens")
    tokens = spark.read.parquet(f"{work}/tokens")

    shares = tokens.groupBy("task", "source").agg(F.sum("n_tokens").alias("n"))
    shares.write.parquet(f"{work}/shares")
    shares = spark.read.parquet(f"{work}/shares")
    source = Window.partitionBy("source")
    earlier = source.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = shares.select("task", "source", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"), F.sum("n").over(source).alias("total"))
    bases.write.parquet(f"{work}/bases")  # written, so that Spark knows its size before it plans the join
    bases = spark.read.parquet(f"{work}/bases")

    targets = dict(targets or {})
    targeted = shares.where(F.col("source").isin(list(targets))).groupBy("source").agg(F.sum("n").alias("n")).collect() if targets else []
    mixture = Mixture(shares.agg(F.sum("n")).first()[0] or 0, targets, {r["source"]: r["n"] for r in targeted}, window)
    sources = bases.select("source", "total").distinct()
    totals = [tuple(r) for r in sources.limit(few_sources + 1).collect()]
    few = len(totals) <= few_sources

    parts = (tokens.join(bases, ["task", "source"])
             .select("doc_id", "source", "total", (F.col("base") + F.col("before")).alias("first"), "n_tokens", "ids")
             .mapInArrow(_cut(mixture, totals if few else None), PARTS))
    if not few:
        turns = sources.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source")
        turns.mapInArrow(_schedule(mixture), TURNS).write.parquet(f"{work}/turns")
        _place_turns(spark.read.parquet(f"{work}/turns")).write.parquet(f"{work}/places")
        parts = parts.drop("shift").join(spark.read.parquet(f"{work}/places"), ["source", "window"])
    parts = parts.withColumn("place", F.col("first") + F.col("shift")).withColumn("end", F.col("place") + F.col("n"))
    number = F.explode(F.sequence(F.expr(f"place div {sequence}"), F.expr(f"(end - 1) div {sequence}")))
    low, high = F.greatest("place", F.col("sequence_id") * sequence), F.least("end", (F.col("sequence_id") + 1) * sequence)
    ids = F.substr("ids", (4 * (F.col("low") - F.col("place")) + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return (parts.withColumn("sequence_id", number).withColumn("low", low).withColumn("length", high - F.col("low"))
            .select("doc_id", (F.col("at") + F.col("low") - F.col("place")).alias("start"), "length", F.crc32(ids).alias("ids_crc32"), "doc_tokens",
                    "sequence_id", (F.col("low") - F.col("sequence_id") * sequence).alias("offset"), "source"))
