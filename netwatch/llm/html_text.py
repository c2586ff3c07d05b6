"""Main text of web pages, by their markup and by a suffix array for each host.

1. The markup gives a page's blocks of text, without scripts, styles, forms and
   whatever tags, roles or class names call a menu, header, footer, sidebar,
   notice, advert or reader comment.  If the page has an article element, its
   blocks are the main text, without the article's own header element.  A form
   or a division named after a part of the page's frame (a sidebar, say) may be
   wrapped around the whole page: it is read after all if it holds an article or
   main element, the page has none outside such parts, and has more text that way.
   Comments, adverts and teasers are never read, though each may be an article element.
2. Repetition finds what the markup does not name, on every page.  The texts of a
   host are dealt into parts by their content, and each part gets a suffix array
   over its word stream.  A passage is common if more than half of the texts have
   it in more than half of the host's parts.  Blocks whose words all lie in common
   passages are boilerplate.

The markup has already vouched for the blocks of an article, and articles of one
host quote each other, so there a passage is common only if nine tenths of ten or
more texts have it.  Articles and other pages are compared among themselves.

Phrases and quotations that a few pages share therefore stay.  Pages with the
same text count as one, and a page that would keep less than a tenth of its
words keeps all of them: it is a copy of others with small changes.

Null, empty and text-free pages give an empty text.  Pages without a host share
the empty host.  An
empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netwatch.session import run_dir

LONG = 8  # words from which a repeated substring counts as long; a power of two
SITE = ["host", "has_article"]  # pages that are compared with each other
PART_CHARS, PART_TEXTS = 2_000_000, 32  # a host has one part for so many characters, but none for fewer texts

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<>]*\Z""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is never text to read, and those that end at their own closing tag whatever is inside.
SKIPPED = frozenset("head nav header footer aside form button select dialog noscript template svg iframe object canvas".split())
RAW = frozenset("script style textarea title".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNCLOSED = frozenset("p li dt dd tr td th option".split())  # the next one of the same name closes them
# Class names, ids and roles that mark something beside the text, alone or joined to each other and to words of PLACE.
FRAME = frozenset("nav navigation navbar menu header masthead footer sidebar aside complementary".split())
EXTRA = frozenset("notice notices cookie cookies consent banner ad ads advert adverts advertisement advertising sponsored promo "
                  "comment comments disqus newsletter subscribe share sharing social breadcrumb breadcrumbs related popup modal".split())
PLACE = frozenset("site top bottom left right area list box bar".split())
# Words that go with a name of EXTRA, but not with one of FRAME: a section's header belongs to the text.
PART = frozenset("user users reader readers section block slot unit wrap wrapper container inline widget body item thread form reply respond".split())


def _beside(attributes: str) -> str:
    """Whether names mark something of the page's "frame", something "extra", or neither ("")."""
    kind = ""
    for found in NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            parts = set(re.findall(r"[^\W\d_]+", name))
            if not EXTRA.isdisjoint(parts) and parts <= EXTRA | FRAME | PLACE | PART:
                return "extra"
            if not FRAME.isdisjoint(parts) and parts <= FRAME | PLACE:
                kind = "frame"
    return kind


def read_blocks(html: str) -> tuple[bool, list[str]]:
    """Whether the page has an article element, and the text blocks in it, or else in the page."""
    wrappers: set[int] = set()
    has_article, has_main, blocks = _read(html, wrappers)
    known, outside = 0, has_article or has_main
    while not outside and len(wrappers) > known:  # each turn finds the wrappers inside those of the turn before
        known = len(wrappers)
        found = _read(html, wrappers)
        if sum(map(len, found[2])) > sum(map(len, blocks)):
            has_article, _, blocks = found
    return has_article, blocks


def _read(html: str, wrappers: set[int]) -> tuple[bool, bool, list[str]]:
    """Read the page, skipping no element that begins at one of ``wrappers``; add those skipped around an article or main element.

    Returns whether it has an article element, whether it has a main element, and the blocks of text.
    """
    inside: list[list[str]] = [[], []]  # pieces outside and inside articles; "\\n" ends a block
    article = depth = at = 0
    has_article = has_main = may_wrap = False
    skipped, begun = "", 0
    around: set[int] = set()
    while at < len(html):
        tag = TAG.search(html, at)
        if not skipped:
            inside[article > 0].append(unescape(html[at:tag.start() if tag else len(html)]).replace("\n", " "))
        if not tag:
            break
        at, closing, name = tag.end(), tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if not closing and name in RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        if skipped:
            if name in ("article", "main") and not closing and may_wrap:
                around.add(begun)
            if name == skipped:
                if name in UNCLOSED:
                    depth = 0
                else:
                    depth += -1 if closing else 1
                if depth:
                    continue
                skipped = ""
                if closing:
                    continue
            elif not (name == "article" and closing and skipped in UNCLOSED):
                continue
            else:
                skipped = ""
        if name == "br":
            inside[article > 0].append(" ")
        elif name not in INLINE:
            inside[article > 0].append("\n")
        if not closing and name not in VOID and name not in ("html", "body"):
            kind = _beside(tag[3]) if tag[3] else ""
            may_wrap = kind != "extra" and (name == "form" or name not in SKIPPED)
            if kind == "extra" or (kind or name in SKIPPED) and tag.start() not in wrappers:
                skipped, depth, begun = name, 1, tag.start()
                continue
        if name == "article":
            article = max(0, article + (-1 if closing else 1))
            has_article = True
        has_main |= name == "main"
    wrappers |= around
    blocks = (" ".join(block.split()) for block in "".join(inside[has_article]).split("\n"))
    return has_article, has_main, [block for block in blocks if block]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the pages; their texts are compressed, since they are stored and then sent to the other texts of the host."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            found = [read_blocks(html or "") for html in part.column(2).to_pylist()]
            texts = ["\n".join(f[1]) for f in found]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([f[0] for f in found]), pa.array(map(len, texts), pa.int64()),
                 pa.array([zlib.compress(t.encode()) for t in texts], pa.binary())],
                names=["page_id", "url", "has_article", "n_chars", "packed"])


def _word_hashes(text: str) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in text.split()], dtype=np.uint64)


def _passages(words: np.ndarray) -> np.ndarray:
    """One number for each run of ``LONG`` words, by the place where it starts."""
    size = max(0, len(words) - LONG + 1)
    found = np.zeros(size, dtype=np.uint64)
    for i in range(LONG if size else 0):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[i:i + size]
    return found.view(np.int64)


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes of a word stream start, in sorted order, and which share ``LONG`` words or more with the one before.

    Suffixes are ranked by their first word, then by twice as many words each time, until no two are equal.
    """
    rank, depth = np.unique(words, return_inverse=True)[1], 1
    while depth <= LONG or rank.max(initial=0) + 1 < len(rank):
        if depth == LONG:
            begins = rank
        rest = np.zeros_like(rank)
        rest[:-depth] = rank[depth:] + 1
        rank = np.unique(rank * (len(rank) + 1) + rest, return_inverse=True)[1]
        depth *= 2
    order = np.argsort(rank)
    return order, np.diff(begins[order], prepend=-1) == 0


def common_passages(texts: list[str], share: float) -> np.ndarray:
    """The passages of ``LONG`` words that more than ``share`` of the texts have, and at least two."""
    streams = [_word_hashes(text) for text in texts]
    # A word of its own ends each text, so that no repeat reaches into the next one.
    words = np.concatenate([np.append(s, np.uint64(i)) for i, s in enumerate(streams)])
    owner = np.repeat(np.arange(len(texts)), [len(s) + 1 for s in streams])
    order, repeats = suffix_array(words)
    group = np.cumsum(~repeats) - 1  # suffixes that begin with the same passage
    n_texts = np.bincount(np.unique(group * len(texts) + owner[order]) // len(texts))
    firsts = order[~repeats][(n_texts > share * len(texts)) & (n_texts > 1)]
    return _passages(words)[firsts]


def _common_in_part(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The common passages of one part of a host, after a null that stands for the part itself."""
    host, has_article, _ = (k.as_py() for k in key)
    packed = dict.fromkeys(text for batch in batches for text in batch.column("packed").to_pylist())
    texts = [zlib.decompress(text).decode() for text in packed]
    few = len(texts) < (10 if has_article else 2)
    found = [None] if few else [None, *common_passages(texts, 0.9 if has_article else 0.5).tolist()]
    yield pa.RecordBatch.from_arrays([pa.array([host] * len(found), pa.string()), pa.array([has_article] * len(found), pa.bool_()),
                                      pa.array(found, pa.int64())], names=[*SITE, "passage"])


def _without_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the blocks that lie wholly in common passages out of each text, unless hardly anything would stay."""
    for batch in batches:
        pages, urls, packed, common = (batch.column(c) for c in ("page_id", "url", "packed", "passages"))
        kept = []
        for text, passages in zip((zlib.decompress(t).decode() for t in packed.to_pylist()), common, strict=True):
            if not passages.is_valid:
                kept.append(text)
                continue
            starts = np.flatnonzero(np.isin(_passages(_word_hashes(text)), passages.values.to_numpy()))
            covered = {i for start in starts.tolist() for i in range(start, start + LONG)}
            blocks, at, left = [], 0, 0
            for block in text.split("\n") if text else []:
                size = len(block.split())
                if not covered.issuperset(range(at, at + size)):
                    blocks.append(block)
                    left += size
                at += size
            kept.append("\n".join(blocks) if 10 * left >= at else text)
        yield pa.RecordBatch.from_arrays([pages, urls, pa.array(kept, pa.string())], names=["page_id", "url", "text"])


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Write rows and read them back, so that joins know how few they are."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; reads ``page_id``, ``url`` and ``html``."""
    work = run_dir(pages.sparkSession, "pages")
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"), pages["html"])
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]*://([^/?#]*)", 1))
    parsed = _stored(rows.mapInArrow(_parse, "page_id long, url string, has_article boolean, n_chars long, packed binary")
                     .withColumns({"host": host, "digest": F.xxhash64("packed")}), f"{work}/parsed")

    texts = parsed.where("n_chars > 0")
    parts = F.greatest(F.lit(1), F.least(F.sum("n_chars") / PART_CHARS, F.count("*") / PART_TEXTS).cast("long"))
    sizes = _stored(texts.select(*SITE, "digest", "n_chars").distinct().groupBy(*SITE).agg(parts.alias("parts")), f"{work}/sizes")
    dealt = texts.join(sizes, SITE).select(*SITE, F.pmod("digest", "parts").alias("part"), "packed")
    votes = (dealt.groupBy(*SITE, "part").applyInArrow(_common_in_part, "host string, has_article boolean, passage long")
             .groupBy(*SITE, "passage").agg(F.count("*").alias("n")))
    votes = _stored(votes, f"{work}/votes")
    n_parts = votes.where("passage is null").select(*SITE, F.col("n").alias("n_parts"))
    common = _stored(votes.where("passage is not null").join(n_parts, SITE).where("2 * n > n_parts")
                     .groupBy(*SITE).agg(F.collect_list("passage").alias("passages")), f"{work}/common")

    found = parsed.join(common, SITE, "left").select("page_id", "url", "packed", "passages").mapInArrow(
        _without_common, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
