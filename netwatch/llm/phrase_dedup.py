"""Repeated passages, located with Aho-Corasick automata and removed.

A window is 13 consecutive words.  A word goes if it is covered by a window that
also starts in a document with a smaller id; the first document keeps it.

1. *Find.* The anchor of a window is the smallest of its five-word hashes, so
   equal windows have equal anchors.  Only anchors are exchanged, about one for
   every five words, and those of two documents or more mark recurring passages.
2. *Confirm.* Passages around recurring anchors are gathered by anchor, each
   distinct one once, and their windows are compared word by word.  Around an
   anchor with very many words each window stands alone and goes by its own
   hash, since only equal windows need to meet.
3. *Locate.* Each shard -- the passages around one anchor -- compiles its recurring
   windows into an automaton of its own and streams its passages through it, which
   yields the first document of every window.  Documents then lose the words that a
   window of an earlier document covers.  Shards are small, so the automata are too,
   and every step in one looks at few branches.

Equal passages are combined within each task before they are shuffled, so one
that a third of all documents share costs its shard one row per task.

Null and empty texts have no words and lose none.  Documents without an id come
neither before nor after others, so they lose nothing and take nothing.  Rows that share an id count
as one document and lose nothing to each other. An empty table gives an empty
result; other columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netwatch.llm.jaccard_join import text_parts
from netwatch.llm.word_hashes import hash_runs, hash_words, mix
from netwatch.session import run_dir

WINDOW = 13
RUN = 5  # words in an anchor
COMBINED = 64_000_000  # bytes of passages among which a task joins equal ones
HELD = 2_000_000  # anchors a task gathers before it sends them, 16 bytes each
NOWHERE = 2**63 - 1  # above every document
FIRST_LETTER = 0xE000  # from here on every code point is a character
WORD = re.compile(rb"[^ \t\n\x0b\f\r]+[ \t\n\x0b\f\r]*")
BUSY = 200_000  # words around an anchor from which its windows part; fewer than there are letters


def anchors(words: np.ndarray) -> np.ndarray:
    """Smallest five-word hash within each window, by the window's first word."""
    runs = hash_runs(words, RUN)
    span = WINDOW - RUN + 1
    count = max(0, len(runs) - span + 1)
    least = runs[:count].copy()
    for k in range(1, span):
        np.minimum(least, runs[k:k + count], out=least)
    return least


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Anchor of every window that lies within one text, its first word, and the hashed words."""
    hashed = hash_words(texts)
    words, places = hashed[0], hashed[1]
    least = anchors(words)
    ends = np.repeat(places[1:], np.diff(places))[:len(least)]
    at = np.flatnonzero(np.arange(len(least)) + WINDOW <= ends)
    return least[at], at, hashed


PACKED = "bucket int, keys binary, docs binary"


def _pack(by: np.ndarray, buckets: int, keys: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """Anchors and their documents in one row for each bucket, dealt out by the values of ``by``."""
    bucket = ((mix(by.view(np.uint64)) & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((docs, bucket))
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    picked = [order[cuts[b]:cuts[b + 1]] for b in full]
    return pa.RecordBatch.from_arrays(
        [pa.array(full.astype(np.int32)), pa.array([keys[p].tobytes() for p in picked], pa.binary()),
         pa.array([docs[p].tobytes() for p in picked], pa.binary())], names=["bucket", "keys", "docs"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    keys, docs = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for batch in batches:
        keys += [np.frombuffer(k, dtype=np.uint64) for k in batch.column(1).to_pylist()]
        docs += [np.frombuffer(d, dtype=np.int64) for d in batch.column(2).to_pylist()]
    return np.concatenate(keys), np.concatenate(docs)


def _send(buckets: int):
    def flush(keys: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        return _pack(keys, buckets, keys, docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for part in text_parts(batches):
            keys, at, (_, places, *_rest) = _windows(part.column(1))
            docs = part.column(0).to_numpy()[np.searchsorted(places, at, side="right") - 1]
            fresh = np.ones(len(keys), dtype=bool)
            fresh[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
            held.append((keys[fresh], docs[fresh]))
            rows += int(fresh.sum())
            if rows >= HELD:
                yield flush(*map(np.concatenate, zip(*held, strict=True)))
                held, rows = [], 0
        if rows:
            yield flush(*map(np.concatenate, zip(*held, strict=True)))

    return run


def _recurring(buckets: int):
    """Anchors that two documents have, with all of these, dealt out by document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs = _unpack(batches)
        if len(keys):
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            shared = np.repeat(docs[starts] != docs[starts + sizes - 1], sizes)
            yield _pack(docs[shared], buckets, keys[shared], docs[shared])

    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, its anchors that another document has too."""
    keys, docs = _unpack(batches)
    order = np.argsort(docs, kind="stable")
    keys, docs = keys[order], docs[order]
    cuts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])) if len(docs) else np.empty(0, dtype=np.int64)
    ends = np.append(cuts[1:], len(docs))
    for i in range(0, len(cuts), 10_000):
        part = slice(i, i + 10_000)
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[cuts[part]]), pa.array([keys[a:b].tobytes() for a, b in zip(cuts[part], ends[part], strict=False)], pa.binary())],
            names=["doc_id", "shared"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of each text: neighbouring windows with one recurring anchor, as words joined by one space."""
    for part in text_parts(batches):
        keys, at, (_, places, starts, ends, data) = _windows(part.column(1))
        owner = np.searchsorted(places, at, side="right") - 1
        cuts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])) if len(keys) else at
        lasts = np.append(cuts[1:], len(keys)) - 1
        shared = [np.frombuffer(s, dtype=np.uint64) for s in part.column(2).to_pylist()]
        bounds = np.searchsorted(owner[cuts], np.arange(part.num_rows + 1)) if len(cuts) else np.zeros(part.num_rows + 1, dtype=int)
        chosen = np.concatenate([i + np.flatnonzero(np.isin(keys[cuts[i:j]], s)) for i, j, s in zip(bounds, bounds[1:], shared, strict=False)])
        raw, chosen = data.tobytes(), chosen.astype(np.int64)
        first, last = at[cuts[chosen]], at[lasts[chosen]] + WINDOW - 1
        texts = [b" ".join(raw[a:b].split()) for a, b in zip(starts[first], ends[last], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column(0).take(pa.array(owner[cuts[chosen]])), part.column(3).take(pa.array(owner[cuts[chosen]])), pa.array(first - places[owner[cuts[chosen]]]),
             pa.array(keys[cuts[chosen]].view(np.int64)), pa.array(last - first + 1), pa.array(texts, pa.binary())],
            names=["doc_id", "version", "at", "anchor", "n_words", "passage"])


def _part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each passage as a passage of its own."""
    def rows() -> Iterator[tuple[int, int, int, bytes]]:
        for batch in batches:
            for doc, version, at, passage in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = passage.split(b" ")
                for i in range(len(words) - WINDOW + 1):
                    yield doc, version, at + i, b" ".join(words[i:i + WINDOW])

    windows = rows()
    while some := list(islice(windows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), (*[pa.int64()] * 3, pa.binary()), strict=True)],
                                         names=["doc_id", "version", "at", "passage"])


DISTINCT = "passage binary, low long, high long"


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one task that are equal but for their document joined, with their smallest and largest document."""
    def flush() -> Iterator[pa.RecordBatch]:
        by = [c for c in held[0].schema.names if c != "doc_id"]
        joined = pa.Table.from_batches(held).group_by(by).aggregate([("doc_id", "min"), ("doc_id", "max")])
        yield from joined.select([*by, "doc_id_min", "doc_id_max"]).rename_columns([*by, "low", "high"]).to_batches(10_000)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > COMBINED:
            yield from flush()
            held = []
    if held:
        yield from flush()


def _combine_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal windows of one task joined; parted and joined in one step, since each step holds a Python worker for every task."""
    return _combine(part.select(["passage", "doc_id"]) for part in _part(batches))


def locate(passages: Sequence[bytes], lows: Sequence[int], highs: Sequence[int]) -> list[np.ndarray]:
    """First document of every window of each passage; ``NOWHERE`` where a window occurs in one document only.

    ``lows`` and ``highs`` are the smallest and largest document of each passage. Words are mapped to single
    characters, so the automaton works on whole words.
    """
    import ahocorasick

    if len(passages) == 1:  # nothing else could hold one of its windows
        return [np.full(passages[0].count(b" ") - WINDOW + 2, lows[0] if lows[0] != highs[0] else NOWHERE, dtype=np.int64)]
    letters: dict[bytes, str] = {}
    texts = ["".join([letters.setdefault(w, chr(len(letters) + FIRST_LETTER)) for w in p.split(b" ")]) for p in passages]
    seen: dict[str, tuple[int, int]] = {}
    for text, low, high in zip(texts, lows, highs, strict=True):
        for i in range(len(text) - WINDOW + 1):
            window = text[i:i + WINDOW]
            a, b = seen.get(window, (low, high))
            seen[window] = (min(a, low), max(b, high))
    automaton = ahocorasick.Automaton()
    for window, (low, high) in seen.items():
        if low != high:
            automaton.add_word(window, low)
    found = [np.full(len(t) - WINDOW + 1, NOWHERE, dtype=np.int64) for t in texts]
    if len(automaton):
        automaton.make_automaton()
        for text, firsts in zip(texts, found, strict=True):
            for end, low in automaton.iter(text):
                firsts[end - WINDOW + 1] = low
    return found


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages with a recurring window: the first document of each window, and the smallest of these.

    The passages of a shard arrive next to each other.
    """
    def rows() -> Iterator[tuple[bytes, bytes, int]]:
        arriving = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, shard in groupby(arriving, key=itemgetter(0)):
            known: dict[bytes, tuple[int, int]] = {}
            for _, passage, low, high in shard:
                a, b = known.get(passage, (low, high))
                known[passage] = min(a, low), max(b, high)
            passages, (lows, highs) = list(known), zip(*known.values(), strict=True)
            for passage, firsts in zip(passages, locate(passages, lows, highs), strict=True):
                if (earliest := int(firsts.min())) != NOWHERE:
                    yield passage, firsts.tobytes(), earliest

    found = rows()
    while some := list(islice(found, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), (pa.binary(), pa.binary(), pa.int64()), strict=True)],
                                         names=["passage", "firsts", "earliest"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, texts, hits = (c.to_pylist() for c in batch.columns[:3])
        kept, totals, removed = [], [], []
        for doc, text, found in zip(docs, texts, hits, strict=True):
            words = text.encode().split() if text else []
            covered = np.zeros(len(words) + 1, dtype=np.int64)
            for hit in found or ():
                firsts = np.frombuffer(hit["firsts"], dtype=np.int64)
                starts = hit["at"] + np.flatnonzero(firsts < doc)
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + WINDOW, -1)
            gone = np.cumsum(covered)[:-1] > 0
            if gone.any():  # what follows a word in the text goes and stays with it
                text = b"".join([w for w, g in zip(WORD.findall(text.encode()), gone.tolist(), strict=True) if not g]).decode()
            kept.append(text or "")
            totals.append(len(words))
            removed.append(int(gone.sum()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), *batch.columns[3:]],
                                         names=["doc_id", "n_words", "n_removed", "kept_text", *batch.schema.names[3:]])


def remove_repeated_passages(docs: DataFrame, busy: int = BUSY, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row, and its columns named in ``carry``.

    ``busy`` decides only around which anchors passages are compared whole and where window by window.
    """
    spark, work = docs.sparkSession, run_dir(docs.sparkSession, "passages")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"),
                       F.xxhash64(docs["text"]).alias("version"), *carry)  # rows that share an id may differ in text
    shared = (rows.where("doc_id is not null").mapInArrow(_send(buckets), PACKED).repartition(buckets, "bucket")
              .mapInArrow(_recurring(buckets), PACKED).repartition(buckets, "bucket").mapInArrow(_by_document, "doc_id long, shared binary"))
    rows.join(shared, "doc_id").select("doc_id", "text", "shared", "version").mapInArrow(
        _passages, "doc_id long, version long, at long, anchor long, n_words long, passage binary").write.option("compression", "zstd").parquet(f"{work}/all")
    passages = spark.read.parquet(f"{work}/all")
    crowded = passages.groupBy("anchor").agg(F.sum("n_words").alias("n")).where(F.col("n") > busy).select("anchor")
    crowded.write.parquet(f"{work}/crowded")  # written, so that Spark knows its size before it plans the joins
    crowded = spark.read.parquet(f"{work}/crowded")
    pieces, parted = passages.select("doc_id", "version", "at", F.col("anchor").alias("shard"), "passage"), None
    if not crowded.isEmpty():
        parted = passages.join(crowded, "anchor", "left_semi").select("doc_id", "version", "at", "passage")
        pieces = pieces.join(crowded, pieces["shard"] == crowded["anchor"], "left_anti")

    distinct = pieces.select("shard", "passage", "doc_id").mapInArrow(_combine, f"shard long, {DISTINCT}")
    if parted is not None:
        shard = F.xxhash64("passage")
        distinct = distinct.unionByName(parted.mapInArrow(_combine_windows, DISTINCT).withColumn("shard", shard))
        windows = parted.mapInArrow(_part, "doc_id long, version long, at long, passage binary")
        pieces = pieces.unionByName(windows.withColumn("shard", shard))
    firsts = distinct.repartition(buckets, "shard").sortWithinPartitions("shard").mapInArrow(
        _locate, "passage binary, firsts binary, earliest long")
    key = F.xxhash64("passage").alias("key"), F.xxhash64("passage", F.lit(1)).alias("check")
    hits = (pieces.select("doc_id", "version", "at", *key).join(firsts.select(*key, "firsts", "earliest"), ["key", "check"])
            .where("earliest < doc_id")
            .groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "firsts")).alias("hits")))
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return rows.join(hits, ["doc_id", "version"], "left").select("doc_id", "text", "hits", *carry).mapInArrow(
        _remove, ", ".join([schema, *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)]))
