"""Alignment of two tokenisations against a plain version that encodes every text whole. All texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from netwatch.llm import token_alignment

SCHEMA = "doc_id long, text string, block string, pairs int"  # two column names clash with inner ones


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(7)
    signs = list("aeinrst  '.,\n\r\t1é²日𝄞ß 　\x1c") + ["the", " of", "don't", "  ", ");\r"]
    out = [None, "", " ", "  ", "\n", " a ", "a\r b", "a ▁b", "▁", "<|endoftext|> </s> <s>", "<0x41>", "x" * 5000, "日本 " * 2000, "é" * 3000]
    return dict(enumerate(out + ["".join(rng.choice(signs, int(n))) for n in rng.integers(1, 200, 120)] + out[:7]))


def plain_alignment(texts, paths):
    """All links of every text by comparing each token's bytes, then the counts over all texts."""
    a_codec, b_codec = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_codec.encode_special_tokens = True
    alphabet = {}
    free = 256
    for byte in range(256):
        visible = 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte
        alphabet[chr(byte if visible else free)] = byte
        free += not visible
    rows, counts = {}, Counter()
    for i, text in texts.items():
        rows[i] = ([], [], "", [])
        if not text:
            continue
        a, b = a_codec.encode(" " + text, add_special_tokens=False).ids, b_codec.encode(text)
        a_raw = [bytes(alphabet[c] for c in a_codec.id_to_token(t)) for t in a]
        b_raw = [bytes([int(b_codec.id_to_piece(t)[3:5], 16)]) if b_codec.is_byte(t) else b_codec.id_to_piece(t).replace("▁", " ").encode() for t in b]
        if not b"".join(a_raw) == b"".join(b_raw) == (" " + text).encode():
            continue
        owner_a, owner_b = (np.repeat(np.arange(len(raw)), [len(r) for r in raw]) for raw in (a_raw, b_raw))
        links = [(a[x], b[y]) for x, y in dict.fromkeys(zip(owner_a.tolist(), owner_b.tolist(), strict=True))]
        both = sorted(set(np.cumsum([len(r) for r in a_raw]).tolist()) & set(np.cumsum([len(r) for r in b_raw]).tolist()))
        groups = []
        for start, end in zip([0, *both], both, strict=False):
            groups.append("|".join(",".join(str(ids[t]) for t in dict.fromkeys(owner[start:end].tolist())) for ids, owner in ((a, owner_a), (b, owner_b))))
        rows[i] = (a, b, ";".join(groups), links)
        counts.update(links)
    best = Counter()
    for (_, piece), n in counts.items():
        best[piece] = max(best[piece], n)
    return {i: (len(a), len(b), groups.count("|"), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for i, (a, b, groups, links) in rows.items()}


def test_decoded_bytes_are_those_of_the_library(paths):
    aligner = token_alignment.segment_aligner(*paths)
    decoder = decoders.ByteLevel()
    for i, raw in list(enumerate(aligner.tokens[:50_000]))[::97]:
        assert decoder.decode([aligner.bytewise.id_to_token(i)]) == raw.decode("utf-8", "replace")


@pytest.mark.parametrize("block_size", [token_alignment.BLOCK, 300])
def test_alignment_equals_that_of_whole_texts(spark, texts, paths, block_size):
    docs = spark.createDataFrame([(i, t, "b", 1) for i, t in texts.items()], SCHEMA).repartition(3)
    got = {r[0]: tuple(r[1:]) for r in token_alignment.align_tokens(docs, *paths, block_size=block_size).collect()}
    want = plain_alignment(texts, paths)
    assert got == want and sum(bool(w[0]) for w in want.values()) > 80


def test_rows_without_id_or_text(spark, paths):
    rows = [(None, "two words", "", 0), (None, None, "", 0), (2**60 + 1, "two words", "", 0)]
    got = [tuple(r) for r in token_alignment.align_tokens(spark.createDataFrame(rows, SCHEMA), *paths).collect()]
    full = next(r for r in got if r[0])
    assert sorted(r[1:] for r in got) == sorted([full[1:], full[1:], (0, 0, 0, 0, 0, 0, "")]) and full[0] == 2**60 + 1
    assert token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), *paths).count() == 0
    nothing = token_alignment.align_tokens(spark.createDataFrame([(1, None, "", 0)], SCHEMA), *paths).collect()
    assert [tuple(r) for r in nothing] == [(1, 0, 0, 0, 0, 0, 0, "")]


def test_files_hold_few_blocks(spark, paths, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "run_dir", lambda *_: f"{tmp_path}/blocks")
    docs = spark.range(0, 2500, 1, 1).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    assert token_alignment.align_tokens(docs, *paths, block_size=1).count() == 2500
    rows = [pq.read_metadata(f).num_rows for f in (tmp_path / "blocks").glob("*.parquet")]
    assert max(rows) == token_alignment.BLOCKS_TOGETHER < sum(rows)


def test_known_segments_are_not_aligned_again(paths):
    aligner = token_alignment.SegmentAligner(*paths)
    texts = [f"word{i} and tail{i}" + " \n" * (i % 2) for i in range(1500)]
    first = [numbers.tolist() for numbers in aligner.read(texts)]
    asked = []
    aligner.align = asked.append
    assert [numbers.tolist() for numbers in aligner.read(texts[::-1])] == first[::-1] and not asked
    assert sorted(aligner.aligned) == list(range(len(aligner.places))) == list(range(max(map(max, first)) + 1))
