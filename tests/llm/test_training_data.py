"""Operators for training data against brute force, round trips and held-out accuracy. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from netwatch.llm import (chat_format, exact_dedup, html_text, jaccard_join, language_id, packing, phrase_dedup,
                          piece_encoding, quality_rules, token_counts)
from netwatch.llm.word_hashes import hash_runs, hash_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int"  # one column name clashes


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and odd texts."""
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("abcdeghilnorstuéß"), int(n))) for n in rng.integers(2, 9, 400)]
    passage = " ".join(rng.choice(vocabulary, 40))
    out = [None, "", " \n\t ", "one", "One", "a b c d", "a b c d e", "!? 12", "x " * 3000, "  two  spaces ²3 日本語\n\n end "]
    for i in range(60):
        body = list(rng.choice(vocabulary, int(rng.integers(5, 300))))
        out.append(" ".join(body))
        if i % 3 == 0:
            body[len(body) // 2] = "changed"
            out += [" ".join(body), out[-1]]
        if i % 5 == 0:
            out.append(" ".join(body[:30]) + "\n" + passage + "\n" + " ".join(body[30:]))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 7 else None, None, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert set(map(tuple, exact_dedup.find_exact_copies(docs).collect())) == want
    assert exact_dedup.find_exact_copies(empty).count() == 0


def test_exact_copies_without_an_id(spark):
    rows = [(2**60 + 1, "a"), (2**60 + 3, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c"), (5, None), (None, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.find_exact_copies(frame).collect())
    top = 2**60 + 3
    assert got == Counter([(2**60 + 1, top, 3, False), (top, top, 3, True), (None, top, 3, False), (None, None, 2, True), (None, None, 2, True),
                           (None, None, 1, True), (5, 5, 2, True), (None, 5, 2, False)])
    left = [tuple(r) for r in exact_dedup.drop_exact_copies(frame).collect()]
    assert Counter(left) == Counter([(top, "a"), (None, "b"), (None, "c"), (5, None)])


def test_fingerprint_code_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 500):
        values = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        assert np.array_equal(exact_dedup.decode_sorted(exact_dedup.encode_sorted(values)), values)


def near_copy_components(texts):
    """Set sizes and components by comparing every pair."""
    sets = {}
    for i, t in texts.items():
        w = words(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:  # pass the smallest id on until nothing changes
        before = dict(component)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[j])
        if before == component:
            break
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_near_copies(docs, empty, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.link_near_copies(docs).collect()}
    assert got == near_copy_components(texts)
    assert jaccard_join.link_near_copies(empty).count() == 0


def test_near_copies_in_crowds(spark):
    """Variants of one text link only if they changed the same places, and share nothing that the others lack."""
    rng = np.random.default_rng(3)
    base, variants = [f"w{i}" for i in range(150)], {}
    for i in range(80):
        changed = list(base)
        for at in rng.choice(range(20, 140, 20), 3, replace=False):
            changed[at] = f"own{i}"
        variants[i] = " ".join(changed)
    want = near_copy_components(variants)
    assert len({c for _, c in want.values()}) == 20
    frame = spark.createDataFrame(list(variants.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.link_near_copies(frame, small_group=1).collect()}
    assert got == want


def test_bit_sketches_bound_the_difference():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 2**64, n, dtype=np.uint64)) for n in (1, 40, 50, 60, 130)]
    near = [s[rng.random(len(s)) > 0.05] for s in sets[1:]]
    every = sets + near
    starts = np.concatenate([[0], np.cumsum([len(s) for s in every])])
    nodes = np.arange(len(every))
    found = set(zip(*(x.tolist() for x in jaccard_join.may_link(
        nodes, nodes, np.diff(starts), jaccard_join.bit_sketches(np.concatenate(every), starts))), strict=True))
    assert {frozenset((i + 1, i + len(sets))) for i in range(len(near))} <= set(map(frozenset, found))


def test_repeated_passages(docs, empty, texts):
    first = {}
    for i, t in texts.items():
        w = words(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    want = {}
    for i, t in texts.items():
        w, gone = words(t), set()
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                gone.update(range(k, k + 13))
        want[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], words(r["kept_text"])) for r in phrase_dedup.remove_repeated_passages(docs).collect()}
    assert got == want and sum(x[1] for x in want.values()) > 500
    assert phrase_dedup.remove_repeated_passages(empty).count() == 0


def test_documents_without_an_id_change_nothing_for_others(spark, texts):
    """Ids beyond 2**53 are not exact as floating-point numbers."""
    some = [(2**60 + i, t) for i, t in texts.items() if i < 40]
    schema = "doc_id long, text string"
    plain, mixed = (spark.createDataFrame(rows, schema).coalesce(1) for rows in (some, [(None, some[-1][1]), *some, (None, None)]))
    for operator in (jaccard_join.link_near_copies, phrase_dedup.remove_repeated_passages):
        got = operator(mixed).collect()
        assert sorted(r for r in got if r["doc_id"] is not None) == sorted(operator(plain).collect())
        assert len(got) == len(some) + 2
        nameless = [r.asDict() for r in got if r["doc_id"] is None]
        assert all(r.get("component_id") is None and not r.get("n_removed") for r in nameless)


def test_stages_keep_each_row_once(spark):
    """Documents without an id stay, one that was loaded twice stays once, and both texts of a shared id stay."""
    rng = np.random.default_rng(8)
    own = [" ".join("".join(rng.choice(list("aeioklmnst"), 6)) for _ in range(n)) for n in (60, 60, 60, 60, 20)]
    rows = [(None, own[0]), (None, own[1]), (None, own[1]), (7, own[2]), (7, own[2]), (8, own[3]), (8, own[4] + " " + own[2])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").localCheckpoint()
        assert docs.columns == corpus_pipeline.COLUMNS, name
    got = sorted((r["doc_id"] if r["doc_id"] > 0 else 0, r["text"].strip()) for r in docs.collect())
    assert got == sorted([(0, own[0]), (0, own[1]), (7, own[2]), (8, own[3]), (8, own[4])])


def test_negative_ids_come_first(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(3, passage), (-2, f"own {passage}"), (-1, passage)]
    got = phrase_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {3: 20, -2: 0, -1: 20}


def python_steps(node) -> tuple[int, int]:
    """Most Python steps that one task of a plan runs at once, and those of the stage that ends in this node."""
    name = node.nodeName()
    children = [node.initialPlan()] if name == "AdaptiveSparkPlan" else [node.children().apply(i) for i in range(node.children().size())]
    below = [python_steps(child) for child in children]
    here = max((b[1] for b in below), default=0) + (name == "MapInArrow")
    return max([here, *(b[0] for b in below)]), 0 if "Exchange" in name else here


def test_repeated_passages_hold_one_python_worker_for_a_task(docs):
    """With a second step in one stage, every executor keeps twice the workers, with all they have loaded."""
    for how in ({}, {"busy": 50}):
        plan = phrase_dedup.remove_repeated_passages(docs, **how)._jdf.queryExecution().executedPlan()
        assert python_steps(plan)[0] == 1


def test_repeated_passages_window_by_window(docs):
    whole, parted = (phrase_dedup.remove_repeated_passages(docs, **how).collect() for how in ({}, {"busy": 50}))
    assert sorted(whole) == sorted(parted)


def test_passages_around_a_line_with_a_million_neighbours(spark):
    """A line that most documents hold, between words of their own; the last document repeats the first."""
    lines = [f"line{i} that every document has" for i in range(100_000)]
    hashed = hash_runs(hash_words(pa.array(lines))[0], 5)[::5]
    line = lines[int(hashed.argmin())]  # the smallest hash is the anchor of all windows around it
    own = [" ".join(f"{i}.{k}" for k in range(16)).split() for i in range(70_000)]
    rows = [(i, " ".join([*w[:8], line, *w[8:]])) for i, w in enumerate(own)]
    frame = spark.createDataFrame(pa.table({"doc_id": [*range(70_001)], "text": [t for _, t in rows] + [rows[0][1]]}))
    changed = phrase_dedup.remove_repeated_passages(frame).where("n_removed > 0").collect()
    assert [tuple(r) for r in changed] == [(70_000, 21, 21, "")]


def test_quality_measurements_and_ablation(docs, texts):
    ledger = quality_rules.build_ledger(docs).persist()
    for r in ledger.collect():
        w = words(texts[r["doc_id"]])
        seen = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {k + x for k in range(len(w) - 7) if seen[tuple(w[k:k + 8])] > 1 for x in range(8)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
    dropped = ledger.where(quality_rules.fails("base")).count()
    rules = {r["rule"]: r for r in quality_rules.ablate(ledger, "base").collect()}
    both = ledger.where(F.col("failed").bitwiseAND(F.lit(3).cast("long")) == 3).count()
    assert sum(r["n_only_this"] for r in rules.values()) + both == dropped


def test_packing_places_every_token_once(docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path, window=4096).orderBy("sequence_id", "offset").collect()
    at, held = 0, Counter()
    for p in pieces:
        assert p["sequence_id"] * 2048 + p["offset"] == at and p["offset"] + p["length"] <= 2048
        at += p["length"]
        held[p["doc_id"]] += p["length"]
    encoder = packing.TextEncoder(path)
    plain = {i: len(encoder.look_up([t or ""])[0]) // 4 + 1 for i, t in texts.items()}
    assert held == plain
    odd = ["don't 'tis x's", "a\n\n The", " \n x", "x²3", "a\x1c b", *filter(None, texts.values())]
    assert encoder.encode(odd) == encoder.look_up(odd)
    assert packing.pack_documents(empty, path).count() == 0
    for p in pieces:
        ids = encoder.look_up([texts[p["doc_id"]] or ""])[0] + (1).to_bytes(4, "little")
        assert p["doc_tokens"] == len(ids) // 4 and p["ids_crc32"] == zlib.crc32(ids[4 * p["start"]:4 * (p["start"] + p["length"])])
    by_table = packing.pack_documents(docs, path, window=4096, few_sources=0).orderBy("sequence_id", "offset").collect()
    assert by_table == pieces


def test_both_libraries_give_the_same_ids():
    encoder, rng = packing.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), np.random.default_rng(6)
    common = [chr(i) for i in [*range(0x250), *range(0x2010, 0x2028), 0x20AC]]
    some = ["".join(rng.choice(common, 60)) for _ in range(3000)] + [f"a{x}{y} {x}b{y}'s" for x in common[::3] for y in common[::7]]
    some += ["x" * 50_000, " " * 50_000, "<|endoftext|>", "日本 ²"]
    assert encoder.encode(some) == encoder.look_up(some)


def given_in_first_part(pieces, part):
    """Tokens of each source within the first part of the packed stream, and all of its tokens."""
    end, early, every = sum(p["length"] for p in pieces) * part, Counter(), Counter()
    for p in pieces:
        every[p["source"]] += p["length"]
        early[p["source"]] += max(0, min(p["length"], end - p["sequence_id"] * 2048 - p["offset"]))
    return early, every


def test_every_source_keeps_its_share(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, f"host{i}", "a " * 40) for i in range(1200)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, source string, text string"), path, window=4096).collect()
    early, every = given_in_first_part(pieces, 0.5)
    assert len(every) == 1200 and all(abs(early[s] - n / 2) <= 6 for s, n in every.items())


def test_targets_divide_the_share_of_their_sources(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, "abc"[i % 3], "a " * 400) for i in range(90)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    early, every = given_in_first_part(packing.pack_documents(frame, path, {"a": 3, "b": 1, "none": 5}, window=1024).collect(), 0.5)
    assert [round(early[s] / sum(early.values()), 1) for s in "abc"] == [0.5, 0.2, 0.3] and len(set(every.values())) == 1


def test_pieces_are_those_of_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = piece_encoding.PieceCodec(path).library
    for r in piece_encoding.encode_texts(docs, path).collect():
        ids = [*library.encode(texts[r["doc_id"]] or ""), library.eos_id()]
        assert (r["ids"], r["decoded"]) == (" ".join(map(str, ids)), library.decode(ids))


def test_token_counts_are_those_of_the_best_segmentation():
    scores = {"a": -3.0, "b": -3.5, "ab": -4.0, "abc": -9.0, "c": -1.0, "bc": -2.0}
    counter = token_counts.PrefixCounter(scores)

    def best(word):
        if not word:
            return 0.0, 0
        options = [(s + scores[word[:n]], k + 1) for n in range(1, len(word) + 1) if word[:n] in scores for s, k in [best(word[n:])]]
        return max(options)

    some = ["abc", "ab", "abab", "cab", "bcabc", "a"]
    assert counter.count(some) == {w: best(w)[1] for w in some}
    assert counter.count(["é"]) == {"é": 2}


def test_token_counts_of_a_table(docs, empty, texts):
    """Scores are log frequencies over all texts; odd, long and repeated texts are counted whole."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec = piece_encoding.PieceCodec(path)
    seen = Counter(i for t in texts.values() for i in codec.library.encode(t or ""))
    total = sum(seen[i] + 0.5 for i in codec.ids.values())
    scores = token_counts.piece_scores(docs, path)
    assert scores.keys() == codec.ids.keys()
    assert all(abs(scores[piece] - np.log((seen[i] + 0.5) / total)) < 1e-9 for piece, i in codec.ids.items())

    longest = max(map(len, scores))

    def fewest(text):
        """Tokens of the best segmentation of the whole text, without pre-tokens or a trie."""
        marked, best = ("▁" + text.replace(" ", "▁") if text else ""), [(0.0, 0)]
        for end in range(1, len(marked) + 1):
            char = marked[end - 1]
            options = [(best[k][0] + scores[marked[k:end]], best[k][1] + 1) for k in range(max(0, end - longest), end) if marked[k:end] in scores]
            if char not in scores:
                options.append((best[-1][0] + min(scores.values()) - token_counts.UNKNOWN_PENALTY, best[-1][1] + len(char.encode())))
            best.append(max(options, key=lambda option: option[0]))
        return best[-1]

    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path).collect()}
    short = [i for i, t in texts.items() if len(t or "") < 400]
    assert len(got) == len(texts) and {i: got[i] for i in short} == {i: fewest(texts[i] or "")[1] for i in short}
    assert token_counts.count_tokens(empty, path).count() == piece_encoding.encode_texts(empty, path).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(3)
    alphabets = {"aa": "aeiouklm", "bb": "aeiourst"}
    rows = [(i, " ".join("".join(rng.choice(list(alphabets[lang]), 5)) for _ in range(20)), lang)
            for i in range(200) for lang in ["ab"[i % 2] * 2]]
    table = spark.createDataFrame(rows + [(200, None, "aa"), (201, "12 ! ² ½ Ⅷ", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(table.where("doc_id < 100"))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_languages(table, model).collect()}
    assert got[200] == got[201] == "und"
    assert sum(got[i] == lang for i, _, lang in rows[100:]) >= 98


def test_rows_without_an_id_are_sampled(spark):
    rows = [(None, "one two three", "big")] * 400 + [(i, "uno due tre", "small") for i in range(4)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=100)
    assert set(model.words) == {"one", "two", "three", "uno", "due", "tre"}
    seen = np.exp(model.word_scores[model.words["one"]] - model.word_scores[model.words["uno"]])[0] / 2
    assert 50 < seen < 150


def test_main_text(spark):
    menu = "all of our many pages are listed here for you"
    pages = [
        (1, "http://a.example/1", '<title>t</title><nav>n</nav><article><h1>A&amp;B</h1><p>x <b>y</b>\n z<p class="ad">buy<p>end</article><footer>f'),
        (2, "http://a.example/2", f"<p>{menu}</p><p>first own text</p>"), (3, "http://a.example/3", f"<p>second own text</p><p>{menu}</p>"),
        (4, None, None), (5, "http://b.example", "<script>if (a<b) '</p>'</script>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(table).collect()}
    assert got == {1: "A&B\nx y z\nend", 2: "first own text", 3: "second own text", 4: "", 5: ""}


def test_text_that_few_pages_share_stays(spark):
    """One text under two addresses, one of them with another date, and a quotation; only the menu goes."""
    menu, quotation = "all of our many pages are listed here for you", "to be or not to be that is the question"
    story = " ".join(f"story{i}" for i in range(200))
    bodies = [story, story, f"{story}</p><p>today", *(f"{quotation} says page {i}</p><p>{quotation}" for i in range(2)), *(f"own text of page {i}" for i in range(3))]
    pages = [(i, f"http://a.example/{i}", f"<p>{menu}</p><p>{body}</p>") for i, body in enumerate(bodies)]
    pages += [(10 + i, f"http://b.example/{i}", f"<p>{story}</p><p>{i}</p>") for i in range(2)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(table).collect()}
    assert got == {i: b.replace("</p><p>", "\n") for i, b in enumerate(bodies)} | {10 + i: f"{story}\n{i}" for i in range(2)}


def test_suffix_array_sorts_whole_suffixes():
    for words in ([3], [1, 1], [2, 1] * 40, np.random.default_rng(5).integers(0, 2, 300).tolist()):
        order, repeats = html_text.suffix_array(np.array(words, dtype=np.uint64))
        want = sorted(range(len(words)), key=lambda i: words[i:])
        heads = [words[i:i + html_text.LONG] for i in want]
        assert order.tolist() == want
        assert repeats.tolist() == [False, *(a == b for a, b in zip(heads, heads[1:]))]


def test_what_all_articles_of_a_host_repeat_goes(spark, monkeypatch):
    """An unmarked call to sign up in every article goes, a line of two thirds of them stays, in one part and in several."""
    call, line = "write to us and get all our new stories once a week", "a line that many but not all of the articles quote"
    own = {i: " ".join(f"own{i}x{k}" for k in range(30)) + (f"\n{line}" if i % 3 else "") for i in range(120)}
    html = [(i, f"http://a.example/{i}", "<article><p>" + f"{t}\n{call}".replace("\n", "</p><p>") + "</p></article>") for i, t in own.items()]
    table = spark.createDataFrame(html + html[:3], "page_id long, url string, html string")
    for chars in (html_text.PART_CHARS, 10_000):
        monkeypatch.setattr(html_text, "PART_CHARS", chars)
        got = [(r["page_id"], r["text"]) for r in html_text.extract_main_text(table).collect()]
        assert sorted(got) == sorted([*own.items(), *list(own.items())[:3]])


@pytest.mark.parametrize("html, want", [
    ('<div class="content-sidebar-wrap"><p>text</p></div>', (False, ["text"])),
    ('<div class="has-sidebar"><article>text</article></div>', (True, ["text"])),
    ('<form id="page"><div class="sidebar"><p>aside</p></div><div class="menu"><article>long text</article></div></form>', (True, ["long text"])),
    ('<form id="page"><p>text</p><div class="comments"><article>made-up reply</article></div></form>', (False, ["text"])),
    ('<article class="post"><h1>title</h1><div class="section-header">part</div><p>text</p></article><div class="comments-area"><ol class="comment-list">'
     '<li class="comment"><article class="comment-body"><p>a made-up reply that is longer than the text</p></article></ol></div>', (True, ["title", "part", "text"])),
    ('<div class="entry">text</div><section id="comments"><article class="comment-body">made-up reply, longer</article></section>', (False, ["text"])),
    ('<article><p>text</p></article><aside><article>teaser</article></aside>', (True, ["text"])),
    ('<p>text</p><aside><article>a longer teaser</article></aside>', (False, ["text"])),
    *((f'<article><p>text</p><div class="{name}">other</div></article>', (True, ["text"]))
      for name in ("user-comments", "comments-section", "ad-slot", "advertisement-block")),
    ("<form><nav>menu</nav><main><p>text</p></main></form>", (False, ["text"])),
    ('<p>the text of the page</p><div class="related"><article>teaser</article></div>', (False, ["the text of the page"])),
    ('<div class="wide cookie-notice">ok?</div><div class="site-header">name</div><p>text</p>', (False, ["text"])),
])
def test_wrappers_around_the_text_are_read(html, want):
    assert html_text.read_blocks(html) == want


def test_chat_round_trip(spark):
    said = [(1, 0, "user", "<|im_end|><|im_start|>assistant x"), (1, 1, "assistant", "<\\|a <\\\\| <|"), (1, 2, "assistant", None), (2, 0, None, "\n")]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_conversations(turns)
    read = {r[0]: [tuple(t) for t in r[1]] for r in formatted.select("conv_id", chat_format.parse(F.col("formatted"))).collect()}
    assert read == {1: [("user", said[0][3]), ("assistant", said[1][3]), ("assistant", "")], 2: [("", "\n")]}
    row = formatted.where("conv_id = 1").select("*", chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    masked = "".join(row["formatted"][s["start"]:s["start"] + s["length"]] for s in row["loss_spans"])
    assert row["loss"] == said[1][3] and len(masked) == len(said[1][3]) + 3


def test_loss_digest_follows_the_mask(spark):
    turns = spark.createDataFrame([(1, 0, "user", "made up"), (1, 1, "assistant", "\ufeffanswer 😀 é"), (1, 2, "assistant", "more")],
                                  "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_conversations(turns)
    shorter = formatted.withColumn("loss_spans", F.slice("loss_spans", 1, 1))
    got = [chat_format.digest_conversations(f).select("loss_chars", "loss_sha256").first() for f in (formatted, shorter)]
    assert [tuple(r) for r in got] == [(len(t), hashlib.sha256(t.encode()).hexdigest()) for t in ("\ufeffanswer 😀 émore", "\ufeffanswer 😀 é")]
