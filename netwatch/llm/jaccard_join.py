"""Near-duplicate documents through a parity-sketch join on word shingles.

A document is the set of its distinct five-word shingles.  Two documents link
when their sets' intersection is at least 80 % of the union, which bounds the
symmetric difference by a ninth of the two sizes together.

1. *Sketch.* A set's shingles are dealt by hash into parts, and the hashes of
   each part are combined by XOR.  One differing shingle changes one part, so
   the number of differing parts -- the sketches' Hamming distance -- never
   exceeds the symmetric difference ``d``.
2. *Pigeonhole.* With more than ``d`` parts some part must agree.  Sizes are cut
   into bands, and all documents of a band, with the slightly smaller ones that
   may link to them, use one number of parts.  As more parts agree than one, the
   parts with the fewest shingles, which would agree by chance, are left out.
   A document whose remaining parts include an empty one is also dealt anew.
3. *Verify.* Documents that share a part are candidates.  Their sizes and *bit
   sketches* rule out most pairs that agree by chance: every shingle flips one
   bit, so the bits that differ are no more than the shingles that do.  Only for
   the other pairs the sets are fetched and compared, first each document with one
   partner, then only the pairs that no link connects yet.
4. *Crowds.* Where many documents share a part, each first meets two of the
   others.  If links leave such a crowd in more than one piece, its members are
   compared in blocks by their bit sketches.  Pairs of different pieces that pass
   are verified too, so no link is lost.

Documents with equal sets are linked without a sketch.  Null texts and texts
without a word have no shingles and link with nothing.  Rows that share an id
count as one document.  Documents without an id are measured, but belong to no component: theirs is null.
An empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netwatch.llm.components import connect
from netwatch.llm.word_hashes import BASE, hash_runs, hash_words, mix
from netwatch.session import run_dir

WORDS = 5  # words in a shingle
SMALL_GROUP = 12  # documents of a part among which every pair is a candidate
BLOCK = 512  # documents of a crowd that are compared with as many others at a time
MOST_BITS = 1 << 16  # of a bit sketch
HELD_KEYS = 2_000_000  # sketch parts a task gathers before it sends them, 16 bytes each


def _bands(largest: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each band, and the largest symmetric difference of linked sets whose larger one is in it."""
    firsts = [1]
    while firsts[-1] <= largest:
        firsts.append(max(firsts[-1] + 1, firsts[-1] * 8 // 5))
    starts = np.array(firsts, dtype=np.int64)
    return starts[:-1], 2 * (starts[1:] - 1) // 9


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after the other, and where each text's begin."""
    words, places, *_ = hash_words(texts, lower=True)
    counts = np.diff(places)
    runs = hash_runs(words, WORDS)
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = np.flatnonzero(np.arange(len(runs)) + WORDS <= places[1:][owner[:len(runs)]])
    owners, hashes = owner[whole], runs[whole]
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    if len(short):
        sequences = [hash_runs(words[places[i]:places[i + 1]], int(counts[i]))[0] + np.uint64(counts[i]) for i in short]
        owners, hashes = np.concatenate([owners, short]), np.concatenate([hashes, mix(np.array(sequences, dtype=np.uint64))])
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    owners, hashes = owners[fresh], hashes[fresh]
    return hashes, np.searchsorted(owners, np.arange(len(counts) + 1))


def _digests(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """128 bits that identify each set."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(seed)), dtype=np.uint64)]) for seed in (1, 2)]
    return np.stack([s[starts[1:]] - s[starts[:-1]] for s in sums], axis=1)


def bit_sketches(hashes: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Bits flipped by the shingles of each set: two to four for each shingle, from 64 to ``MOST_BITS``, a power of two."""
    sizes = np.diff(starts)
    bits = np.clip(2 ** np.ceil(np.log2(np.maximum(2 * sizes, 1))), 64, MOST_BITS).astype(np.int64)
    base = np.concatenate([[0], np.cumsum(bits)])
    places = np.repeat(base[:-1], sizes) + (hashes & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    flipped = np.packbits((np.bincount(places, minlength=base[-1]) & 1).astype(np.uint8))
    return [flipped[i:j].tobytes() for i, j in zip(base // 8, base[1:] // 8, strict=False)]


def text_parts(batches: Iterator[pa.RecordBatch], size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Batches cut so that one holds about so many bytes of text, or one text."""
    for batch in batches:
        lengths = np.cumsum([0, *(len(t) if t else 0 for t in batch.column(1).to_pylist())])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(lengths, lengths[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches):
        hashes, starts = shingle_sets(part.column(1))
        digests = _digests(hashes, starts).view(np.int64)
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(starts)), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                                          pa.array(bit_sketches(hashes, starts), pa.binary())],
                                         names=["doc_id", "n_shingles", "digest_a", "digest_b", "bits"])


def sketch_keys(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch parts by which each set is found, and the set of each key."""
    sizes = np.diff(starts)
    firsts, differences = _bands(int(sizes.max(initial=1)) * 5 // 4 + 1)
    found_keys, found_sets = [], []
    own = np.searchsorted(firsts, sizes, side="right") - 1
    reach = np.searchsorted(firsts, sizes * 5 // 4, side="right") - 1
    for step in range(int((reach - own).max(initial=0)) + 1):
        left = np.flatnonzero((sizes > 0) & (own + step <= reach))
        left, level = left[differences[own[left] + step] > 0], 0  # a difference of 0 is an equal set
        while len(left):
            band, count = own[left] + step, sizes[left]
            needed = differences[band] + 1
            parts = needed * 13 // 10 + 2
            base = np.concatenate([[0], np.cumsum(parts)])
            owner = np.repeat(np.arange(len(left)), count)
            items = hashes[np.repeat(starts[left] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())]
            seed = mix(band.astype(np.uint64) * np.uint64(64) + np.uint64(level))
            dealt = (mix(items ^ seed[owner]) >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)
            place = base[owner] + dealt.astype(np.int64)
            sketch = np.zeros(base[-1], dtype=np.uint64)
            np.bitwise_xor.at(sketch, place, items)
            filled = np.bincount(place, minlength=base[-1])
            holder = np.repeat(np.arange(len(left)), parts)
            number = np.arange(base[-1]) - base[holder]
            keys = mix(sketch ^ mix(seed[holder] + number.astype(np.uint64) * np.uint64(BASE)))
            order = np.lexsort((keys, -filled, holder))
            chosen = order[number < needed[holder]]  # by rank: order keeps each set's parts in its own places
            full = filled[chosen] > 0
            found_keys.append(keys[chosen[full]])
            found_sets.append(left[holder[chosen[full]]])
            left, level = left[np.unique(holder[chosen[~full]])], level + 1
    if not found_keys:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    return np.concatenate(found_keys), np.concatenate(found_sets)


def _send(buckets: int):
    def flush(keys: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((docs, bucket))
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(cuts))
        picked = [order[cuts[b]:cuts[b + 1]] for b in full]
        return pa.RecordBatch.from_arrays(
            [pa.array(full.astype(np.int32)), pa.array([keys[p].tobytes() for p in picked], pa.binary()),
             pa.array([docs[p].tobytes() for p in picked], pa.binary())], names=["bucket", "keys", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for part in text_parts(batches):
            hashes, starts = shingle_sets(part.column(1))
            _, first = np.unique(_digests(hashes, starts), axis=0, return_index=True)  # of equal sets one is enough
            chosen = np.zeros(part.num_rows, dtype=bool)
            chosen[first] = True
            sizes = np.where(chosen, np.diff(starts), 0)
            keys, sets = sketch_keys(hashes[np.repeat(chosen, np.diff(starts))], np.concatenate([[0], np.cumsum(sizes)]))
            held.append((keys, part.column(0).to_numpy()[sets]))
            rows += len(keys)
            if rows >= HELD_KEYS:
                yield flush(*map(np.concatenate, zip(*held, strict=True)))
                held, rows = [], 0
        if rows:
            yield flush(*map(np.concatenate, zip(*held, strict=True)))

    return run


def _meet(small: int):
    """Candidate pairs (smaller id first) of the documents that share a key, and the crowds.

    Groups up to ``small`` give every pair. In larger ones each document is paired with the first of the group and with
    the one before it, so the pairs grow with the group and not with its square; the members of such a crowd follow as
    rows of its key, the document and the number of blocks to compare them in, once for all keys with the same members.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs = [], []
        for batch in batches:
            keys += [np.frombuffer(k, dtype=np.uint64) for k in batch.column(1).to_pylist()]
            docs += [np.frombuffer(d, dtype=np.int64) for d in batch.column(2).to_pylist()]
        if not keys:
            return
        keys, docs = np.concatenate(keys), np.concatenate(docs)
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        first, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        at = np.arange(len(keys))
        pairs = [(docs[first[m]], docs[m]) for m in [np.flatnonzero(at > first)]]
        for gap in range(1, max(small, 2)):
            m = np.flatnonzero((at - gap > first) & ((size <= small) | (gap == 1)))
            pairs.append((docs[m - gap], docs[m]))
        a, b = map(np.concatenate, zip(*pairs, strict=True))
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        fresh = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)] & (a != b)
        a, b = a[fresh], b[fresh]
        for i in range(0, len(a), 100_000):
            part = slice(i, i + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(a[part]), pa.array(b[part]), pa.array(np.zeros(len(a[part]), dtype=np.int64))],
                                             names=["a", "b", "blocks"])
        seen = set()
        for start, count in zip(starts[sizes > max(small, 3)], sizes[sizes > max(small, 3)], strict=True):
            members = docs[start:start + count]
            if (digest := xxhash.xxh3_128_digest(members.tobytes())) not in seen:
                seen.add(digest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys[start:start + 1].view(np.int64), count)), pa.array(members),
                     pa.array(np.full(count, -(-count // BLOCK)))], names=["a", "b", "blocks"])

    return run


def may_link(nodes: np.ndarray, pieces: np.ndarray, sizes: np.ndarray, bits: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets from different pieces whose sizes and bit sketches allow a link."""
    order = np.argsort(sizes, kind="stable")
    nodes, pieces, sizes = nodes[order], pieces[order], sizes[order]
    sketches = [np.frombuffer(bits[i], dtype=np.uint64) for i in order]
    widths = np.array([len(s) for s in sketches])
    left, right = [], []
    for width in np.unique(widths).tolist():
        # Sets of this width meet each other and those of the next one, whose sketches are folded in half.
        low, same, high = (int(np.searchsorted(widths, w, side=s)) for w, s in ((width, "left"), (width, "right"), (2 * width, "right")))
        table = np.stack([s if len(s) == width else s[:width] ^ s[width:] for s in sketches[low:high]])
        for i in range(low, same):
            upto = min(high, int(np.searchsorted(sizes, sizes[i] * 5 // 4, side="right")))
            others = i + 1 + np.flatnonzero(pieces[i + 1:upto] != pieces[i])
            apart = np.bitwise_count(table[others - low] ^ table[i - low]).sum(axis=1, dtype=np.int64)
            others = others[9 * apart <= sizes[others] + sizes[i]]
            left.append(np.full(len(others), nodes[i]))
            right.append(nodes[others])
    return np.concatenate(left), np.concatenate(right)


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates whose bit sketches allow a link; the wider sketch is folded to the width of the other."""
    for batch in batches:
        passed = []
        for both, one, other in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
            x, y = (np.frombuffer(bits, dtype=np.uint64) for bits in sorted((one, other), key=len))
            while len(y) > len(x):
                y = y[:len(y) // 2] ^ y[len(y) // 2:]
            passed.append(9 * int(np.bitwise_count(x ^ y).sum()) <= both)
        yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(passed, pa.bool_()))


def _compare_block(block: pa.Table) -> pa.Table:
    a, b = may_link(*(block.column(c).to_numpy() for c in ("node", "piece", "n_shingles")), block.column("bits").to_pylist())
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches):
        hashes, starts = shingle_sets(part.column(1))
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array([hashes[i:j].tobytes() for i, j in zip(starts, starts[1:], strict=False)], pa.binary())],
                                         names=["node", "items"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            x, y = np.frombuffer(one, dtype=np.uint64), np.frombuffer(other, dtype=np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * common >= 80 * (len(x) + len(y) - common))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))


def link_near_copies(docs: DataFrame, small_group: int = SMALL_GROUP) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, of every document.

    ``small_group`` decides only where candidates are paired at once and where by way of a crowd.
    """
    spark, work = docs.sparkSession, run_dir(docs.sparkSession, "near-copies")
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))

    def keep(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    described = keep(rows.mapInArrow(_describe, "doc_id long, n_shingles long, digest_a long, digest_b long, bits binary"), "described")
    same = ["n_shingles", "digest_a", "digest_b"]
    classes = described.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node"))
    node = F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node")
    known = keep(described.join(classes, same, "left").select("doc_id", "n_shingles", node), "classes")
    node_of = known.where("node is not null").select("doc_id", "node").distinct()

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    met = keep(rows.where("doc_id is not null").mapInArrow(_send(buckets), "bucket int, keys binary, docs binary").repartition(buckets, "bucket")
               .mapInArrow(_meet(small_group), "a long, b long, blocks long"), "met")
    left, right = (node_of.select(F.col("doc_id").alias(c), F.col("node").alias(f"node_{c}")) for c in "ab")
    met_pairs = (met.where("blocks = 0").select("a", "b").distinct().join(left, "a").join(right, "b").where("node_a <> node_b")
                 .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())
    left, right = (described.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("bits").alias(f"bits_{c}")) for c in "ab")
    pairs = keep(met_pairs.join(left, "a").join(right, "b").where("5 * least(size_a, size_b) >= 4 * greatest(size_a, size_b)")
                 .select("a", "b", F.expr("size_a + size_b"), "bits_a", "bits_b").mapInArrow(_sift, "a long, b long").distinct(), "pairs")

    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = keep(rows.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "node long, items binary"), "sets")

    def verify(some: DataFrame) -> DataFrame:
        x, y = (sets.select(F.col("node").alias(c), F.col("items").alias(f"items_{c}")) for c in "ab")
        return some.join(x, "a").join(y, "b").select("a", "b", "items_a", "items_b").mapInArrow(_verify, "a long, b long")

    links = keep(verify(pairs.groupBy("b").agg(F.min("a").alias("a"))), "first-links")
    part = keep(connect(links), "first-components")
    x, y = (part.select(F.col("node").alias(c), F.col("component").alias(f"in_{c}")) for c in "ab")
    apart = (pairs.join(x, "a", "left").join(y, "b", "left")
             .where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select("a", "b"))
    links = keep(links.unionByName(verify(apart)), "links")
    found = keep(connect(links), "components")

    crowds = (met.where("blocks > 0").select(F.col("a").alias("crowd"), F.col("b").alias("doc_id"), "blocks")
              .join(node_of, "doc_id").join(found, "node", "left")
              .select("crowd", "blocks", "node", F.coalesce("component", "node").alias("piece")).distinct())
    split = crowds.groupBy("crowd").agg(F.min("piece").alias("low"), F.max("piece").alias("high")).where("low < high")
    split = keep(crowds.join(split.select("crowd"), "crowd"), "crowds")
    if not split.isEmpty():
        block, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        near = (split.join(described.select(F.col("doc_id").alias("node"), "n_shingles", "bits"), "node")
                .select("*", block.alias("block"), other.alias("other"))
                .groupBy("crowd", F.least("block", "other"), F.greatest("block", "other")).applyInArrow(_compare_block, "a long, b long"))
        near = keep(near.distinct(), "near")
        wanted = near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct()
        sets = keep(rows.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "node long, items binary"), "crowd-sets")
        more = keep(verify(near), "crowd-links")
        if not more.isEmpty():
            found = connect(links.unionByName(more))
    return known.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
