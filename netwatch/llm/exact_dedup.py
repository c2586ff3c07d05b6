"""Exact duplicate texts through a Golomb-coded fingerprint exchange.

1. Each task that reads documents (a *sender*) takes the first 64 bits of every
   text's SHA-256, sorts the distinct ones and sends each *owner* -- one per
   range of fingerprints -- its share as Golomb-Rice coded gaps.
2. An owner decodes the lists of all senders and answers each with a bitmap of
   the fingerprints that other senders hold too.
3. Documents behind a set bit, or repeated within their own sender, are
   suspects.  Only suspects are shuffled with their text, and grouping by the
   text itself decides which rows are equal, byte for byte.

A copy group of any size costs one code per sender, and the grouping by text is
combined within each task first, so no task gathers a large group.

Null text counts as the empty text; empty texts are equal to each other.  Of
equal texts the row with the largest id stays.  Rows that share an id and a
text form one group and all of them are marked as kept or dropped alike.  Rows
without an id stay only if no equal text has one; their ``keep_id`` is null
then.  Texts may be of any length, since only suspects are moved.  An
empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netwatch.session import run_dir

# Rows a sender gathers before it sends: 48 bytes each, so about 50 MB.
SENDER_ROWS = 1_000_000


def encode_sorted(values: np.ndarray) -> bytes:
    """Golomb-Rice code of sorted distinct unsigned 64-bit values.

    Layout: count and first value (8 bytes each), remainder width (1 byte), the remainders as
    fixed-width bits, then the quotients in unary, each ended by a one bit.
    """
    head = np.array([len(values), values[0] if len(values) else 0], dtype="<u8").tobytes()
    if len(values) < 2:
        return head + b"\0"
    gaps = np.diff(values)
    width = max(0, int(np.log2(float(gaps.mean()))))
    shifts = np.arange(width, dtype=np.uint64)
    remainders = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, dtype=np.uint8)
    unary[ends] = 1
    return head + bytes([width]) + np.packbits(remainders.ravel()).tobytes() + np.packbits(unary).tobytes()


def decode_sorted(code: bytes) -> np.ndarray:
    """The values that ``encode_sorted`` coded."""
    count, first = (int(x) for x in np.frombuffer(code, dtype="<u8", count=2))
    if count < 2:
        return np.array([first] * count, dtype=np.uint64)
    width, gaps = code[16], count - 1
    split = 17 + -(-gaps * width // 8)
    bits = np.unpackbits(np.frombuffer(code[17:split], dtype=np.uint8), count=gaps * width).reshape(gaps, width)
    remainders = (bits.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(code[split:], dtype=np.uint8)))[:gaps]
    quotients = np.diff(ends, prepend=-1) - 1
    steps = (quotients.astype(np.uint64) << np.uint64(width)) + remainders
    return np.concatenate([[np.uint64(first)], np.uint64(first) + np.cumsum(steps, dtype=np.uint64)])


SENT = "sender long, owner int, codes binary, repeated binary, ids binary, has_id binary, hashes binary, places binary"


def _send(owners: int):
    """Turn (id, SHA-256) rows into one row per sender and owner.

    ``codes`` are the coded fingerprints, ``repeated`` one byte for each that says whether this sender holds it
    twice; ``ids``, ``has_id`` (one byte each), ``hashes`` and ``places`` (of the fingerprint) stay with the sender.
    """
    def flush(sender: int, ids: np.ndarray, has_id: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        prints = np.ascontiguousarray(hashes[:, :8]).view(">u8").ravel().astype(np.uint64)
        order = np.argsort(prints, kind="stable")
        ids, has_id, hashes, prints = ids[order], has_id[order], hashes[order], prints[order]
        owner = ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(owner, np.arange(owners + 1))
        rows = []
        for k in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[k], cuts[k + 1])
            values, places, counts = np.unique(prints[part], return_inverse=True, return_counts=True)
            rows.append((sender, int(k), encode_sorted(values), (counts > 1).astype(np.uint8).tobytes(),
                         ids[part].tobytes(), has_id[part].tobytes(), hashes[part].tobytes(), places.astype("<i4").tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32()] + [pa.binary()] * 6, strict=True)],
            names=["sender", "owner", "codes", "repeated", "ids", "has_id", "hashes", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sent, held, rows = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            if batch.num_rows:
                ids = batch.column(0).fill_null(0).to_numpy().astype("<i8")
                has_id = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
                hashes = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint8).reshape(-1, 32)
                held.append((ids, has_id, hashes))
                rows += len(ids)
            if rows >= SENDER_ROWS:
                yield flush(task << 24 | sent, *map(np.concatenate, zip(*held, strict=True)))
                sent, held, rows = sent + 1, [], 0
        if rows:
            yield flush(task << 24 | sent, *map(np.concatenate, zip(*held, strict=True)))

    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owners: for each sender's list, the fingerprints that another sender holds too, as a bitmap.

    The lists of one owner arrive next to each other; several owners may share a task.
    """
    def reply(owner: int, lists: list[tuple[int, bytes]]) -> pa.RecordBatch:
        values = [decode_sorted(code) for _, code in lists]
        merged, counts = np.unique(np.concatenate(values), return_counts=True)
        shared = merged[counts > 1]
        bitmaps = [np.packbits(np.isin(v, shared, assume_unique=True)).tobytes() for v in values]
        return pa.RecordBatch.from_arrays(
            [pa.array([s for s, _ in lists], pa.int64()), pa.array([owner] * len(lists), pa.int32()),
             pa.array(bitmaps, pa.binary())], names=["sender", "owner", "shared"])

    now, lists = None, []
    for batch in batches:
        for sender, owner, code in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if owner != now and lists:
                yield reply(now, lists)
                lists = []
            now = owner
            lists.append((sender, code))
    if lists:
        yield reply(now, lists)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Senders: one row per document, with whether its text may occur elsewhere."""
    for batch in batches:
        for ids, has_id, hashes, places, repeated, shared in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            twice = np.frombuffer(repeated, dtype=np.uint8).astype(bool)
            twice |= np.unpackbits(np.frombuffer(shared, dtype=np.uint8), count=len(twice)).astype(bool)
            rows = np.frombuffer(ids, dtype="<i8")
            digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(rows), [None, pa.py_buffer(hashes)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, mask=np.frombuffer(has_id, dtype=bool) ^ True), digests.cast(pa.binary()), pa.array(twice[np.frombuffer(places, dtype="<i4")])],
                names=["doc_id", "digest", "suspect"])


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical.

    Reads ``doc_id`` and ``text``.  Returns one row per document: ``doc_id``, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``.
    """
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(docs["text"], F.lit(""))
    work = run_dir(spark, "fingerprints")
    hashed = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))
    hashed.mapInArrow(_send(owners), SENT).write.parquet(work)
    sent = spark.read.parquet(work)

    answers = (sent.select("sender", "owner", "codes").repartition(owners, "owner").sortWithinPartitions("owner")
               .mapInArrow(_answer, "sender long, owner int, shared binary"))
    marked = (sent.join(answers, ["sender", "owner"]).select("ids", "has_id", "hashes", "places", "repeated", "shared")
              .mapInArrow(_mark, "doc_id long, digest binary, suspect boolean"))
    marks = run_dir(spark, "suspects")
    marked.write.parquet(marks)
    marked = spark.read.parquet(marks)

    suspects = marked.where("suspect").select("doc_id").distinct()
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"))
    groups = (texts.join(suspects, "doc_id", "left_semi").unionByName(texts.where("doc_id is null"))  # no id to join on: all are suspects
              .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    found = marked.join(groups, "digest", "left")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of rows with one id and text, one."""
    key = ["_id", "_digest"]
    kept = find_exact_copies(docs).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    rows = docs.withColumns({"_id": docs["doc_id"].cast("long"), "_digest": F.sha2(F.coalesce(docs["text"], F.lit("")), 256)})
    same = F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest"))
    return rows.dropDuplicates(key).join(kept, same, "left_semi").drop(*key)
