"""Quality of documents learned from whole-document labels, by attention over their passages.

A document is a bag of passages of 64 words.  Each passage is encoded by a small
network from its character pairs and word repetition.  Gated attention, learned
from the documents' labels alone, says how much each passage counts, and a
logistic layer scores the weighted mean of the passages.

The model is fitted in one task, on the labelled documents drawn by hash: at most
``sample`` of each class.  Their weights restore the classes' true shares, so that
a score is the chance of label 1.  Every text is scored whole.

Null and blank texts have one empty passage and a score like any other.  Very long
texts are encoded piece by piece.  Without labels every score is 0.5.  Repeated rows
are scored alike, an empty table gives an empty result, and other columns of the
input are ignored.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netwatch.llm.word_hashes import hash_words

PASSAGE = 64  # words
PAIRS = 512  # buckets for pairs of bytes
INPUTS = PAIRS + 4
HIDDEN, GATES = 24, 12
SAMPLE = 2000  # labelled documents of each class to fit on
STEPS, BATCH, RATE, DECAY = 600, 256, 0.01, 1e-4
PART = 1024  # passages encoded at a time
SLICE = 256  # documents scored at a time

_MIX = np.random.default_rng(20_240_613).integers(0, PAIRS, (2, 256))

Weights = dict[str, np.ndarray]


def read_passages(texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Passages of each text, and their features part by part, all in order."""
    hashes, bounds, starts, ends, data = hash_words(texts)
    words = np.diff(bounds)
    passages = np.maximum(1, -(-words // PASSAGE))
    place = np.arange(passages.sum()) - np.repeat(np.cumsum(passages) - passages, passages)
    first = np.repeat(bounds[:-1], passages) + PASSAGE * place
    size = np.minimum(PASSAGE, np.repeat(bounds[1:], passages) - first)

    def parts() -> Iterator[np.ndarray]:
        for at in range(0, len(first), PART):
            yield _features(hashes, starts, ends, data, first[at:at + PART], size[at:at + PART])

    return passages, parts()


def _features(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    out, full = np.zeros((len(first), INPUTS), dtype=np.float32), np.flatnonzero(size)
    if not len(full):
        return out
    first, size = first[full], size[full]
    low, high = starts[first], ends[first + size - 1]
    edges = np.stack([low, high], axis=1).ravel()
    # Bytes between two passages go to a row of their own.
    row = np.repeat(np.stack([np.arange(len(full)), np.full(len(full), len(full))], axis=1).ravel()[:-1], np.diff(edges))
    text = data[edges[0]:edges[-1]]
    pair = (_MIX[0][text[:-1]] + _MIX[1][text[1:]]) % PAIRS
    row = np.where(row[1:] == row[:-1], row[:-1], len(full))  # as do pairs that reach over the end of a passage
    counts = np.bincount(row * PAIRS + pair, minlength=(len(full) + 1) * PAIRS).reshape(-1, PAIRS)[:len(full)]
    table = np.tile(np.arange(PASSAGE, dtype=np.uint64), (len(full), 1))  # distinct values behind the last word
    held = np.arange(PASSAGE) < size[:, None]
    table[held] = hashes[(first[:, None] + np.arange(PASSAGE))[held]]
    table.sort(axis=1)
    repeated = (table[:, 1:] == table[:, :-1]).sum(axis=1)
    out[full, :PAIRS] = 4 * np.sqrt(counts / np.maximum(1, high - low)[:, None])
    out[full, PAIRS:] = np.stack([np.ones(len(full)), np.log(size) / 4, 2 * repeated / size, np.log((high - low) / size) / 2], axis=1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def encode(inputs: np.ndarray, w: Weights) -> np.ndarray:
    return np.tanh(inputs @ w["encode"] + w["shift"])


def attend(encoded: np.ndarray, passages: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Content and gate of each passage, its weight within its document, and each document's score before the sigmoid."""
    begin = np.cumsum(passages) - passages
    content, gate = np.tanh(encoded @ w["content"]), _sigmoid(encoded @ w["gate"])
    raw = (content * gate) @ w["attend"]
    weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, begin), passages))
    weight /= np.repeat(np.add.reduceat(weight, begin), passages)
    return content, gate, weight, np.add.reduceat(encoded * weight[:, None], begin) @ w["score"] + w["bias"][0]


def _gradients(inputs: np.ndarray, passages: np.ndarray, labels: np.ndarray, importance: np.ndarray, w: Weights) -> Weights:
    """Gradient of the weighted log loss."""
    encoded = encode(inputs, w)
    content, gate, weight, out = attend(encoded, passages, w)
    begin = np.cumsum(passages) - passages
    d_out = importance * (_sigmoid(out) - labels) / importance.sum()
    by_passage = np.repeat(d_out, passages)
    score = encoded @ w["score"]
    mean = np.repeat(np.add.reduceat(weight * score, begin), passages)
    d_raw = by_passage * weight * (score - mean)
    d_content = d_raw[:, None] * w["attend"] * gate * (1 - content**2)
    d_gate = d_raw[:, None] * w["attend"] * content * gate * (1 - gate)
    d_encoded = ((by_passage * weight)[:, None] * w["score"] + d_content @ w["content"].T + d_gate @ w["gate"].T) * (1 - encoded**2)
    return {"encode": inputs.T @ d_encoded, "shift": d_encoded.sum(axis=0), "content": encoded.T @ d_content, "gate": encoded.T @ d_gate,
            "attend": (content * gate).T @ d_raw, "score": encoded.T @ (by_passage * weight), "bias": np.array([d_out.sum()])}


def start_weights(seed: int = 1) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"encode": (INPUTS, HIDDEN), "shift": (HIDDEN,), "content": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,),
              "score": (HIDDEN,), "bias": (1,)}
    return {name: rng.normal(0, 1 / np.sqrt(shape[0]), shape) * (name not in ("shift", "bias")) for name, shape in shapes.items()}


def fit_weights(inputs: np.ndarray, passages: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> Weights:
    """Train on documents given as the features of their passages (Adam, small batches)."""
    w, rng = start_weights(), np.random.default_rng(2)
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    begin = np.cumsum(passages) - passages
    for step in range(1, STEPS + 1):
        drawn = rng.choice(len(passages), min(BATCH, len(passages)), replace=False)
        many = passages[drawn]
        rows = np.repeat(begin[drawn] - np.cumsum(many) + many, many) + np.arange(many.sum())
        for name, g in _gradients(inputs[rows], many, labels[drawn], importance[drawn], w).items():
            g = g + DECAY * w[name]
            mean[name] += 0.1 * (g - mean[name])
            spread[name] += 0.01 * (g * g - spread[name])
            move = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
            w[name] = w[name] - RATE * (1 - step / (STEPS + 1)) * move
    return w


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task: all sampled documents, put in order first so that the model does not depend on how they arrive."""
    table = pa.Table.from_batches(batches).sort_by([("place", "ascending"), ("text", "ascending")]).combine_chunks()
    passages, parts = read_passages(table.column("text").combine_chunks())
    labels, importance = (table.column(c).to_numpy().astype(float) for c in ("label", "importance"))
    out = io.BytesIO()
    np.savez(out, **fit_weights(np.concatenate(list(parts)), passages, labels, importance))
    yield pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], names=["weights"])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> Weights | None:
    """Fit on at most ``sample`` labelled documents of each class; None without any.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and the column ``label`` with 0 or 1.
    """
    known = labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels[label].cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    drawn = None
    for value, n in sorted(sizes.items()):
        part = (known.where(F.col("label") == value).withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(sample)
                .withColumn("importance", F.lit(n / min(n, sample))))
        drawn = part if drawn is None else drawn.unionByName(part)
    if drawn is None:
        return None
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    fitted = (texts.join(F.broadcast(drawn), "doc_id")  # twice the sample at most
              .select("place", "text", "label", "importance").repartition(1).mapInArrow(_train, "weights binary").first())
    return dict(np.load(io.BytesIO(fitted["weights"]))) if fitted else None


def score_quality(docs: DataFrame, weights: Weights | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``n_passages`` and ``main_passage``, the one with the most weight (from 0)."""
    w = {k: v.astype(np.float32) for k, v in weights.items()} if weights else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                passages, features = read_passages(part.column(1))
                scores, main = np.full(len(passages), 0.5), np.zeros(len(passages), dtype=np.int64)
                if w:
                    _, _, weight, out = attend(np.concatenate([encode(x, w) for x in features]), passages, w)
                    begin = np.cumsum(passages) - passages
                    top = np.flatnonzero(weight == np.repeat(np.maximum.reduceat(weight, begin), passages))
                    scores, main = _sigmoid(out.astype(float)), top[np.searchsorted(top, begin)] - begin
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores), pa.array(passages, pa.int64()), pa.array(main, pa.int64())],
                                                 names=["doc_id", "score", "n_passages", "main_passage"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, n_passages long, main_passage long")
