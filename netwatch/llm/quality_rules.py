"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so that a policy -- a versioned set of rules that
may not fail -- is applied later with one bitwise AND, and the effect of adding
or removing a rule is a count over bits, without reading a text again.

Only built-in column expressions are used.

Null, empty and blank texts have no words: all measurements are 0 and the
``few_words`` bit is set.  Repeated rows are judged each on its own, an empty
table gives an empty ledger, and any other column of the input (whatever its
name) is ignored unless it is asked for with ``keep``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Bit numbers of the rules. A number is never used again for another rule, so stored ledgers stay readable.
RULE_BITS = {
    "few_words": 0,
    "repeated_windows": 1,
    "symbols": 2,
    "duplicate_lines": 3,
    "word_length": 4,
    "exclamations": 5,
}

# Versioned policies: the rules that drop a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "duplicate_lines", "word_length", "exclamations"),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _empty(parts: Column, at: int) -> Column:
    return F.when(F.element_at(parts, at) == "", 1).otherwise(0)


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    parts = F.split(text, f"[{WHITE_SPACE}]+")
    return let(parts, lambda p: F.slice(p, 1 + _empty(p, 1), F.greatest(F.lit(0), F.size(p) - _empty(p, 1) - _empty(p, -1))))


def _covered(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice; ``windows`` are the hashes in text order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hits = let(placed, lambda s: F.filter(s, lambda x, k: (
        (k > 0) & (F.get(s, F.greatest(k - 1, F.lit(0)))["h"] == x["h"])) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
    starts = F.sort_array(F.transform(hits, lambda x: x["i"]))
    return let(starts, lambda s: F.aggregate(
        F.transform(s, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda a, x: a + x))


def _joined(hashes: Column, step: int) -> Column:
    """Hash of every item with the one ``step`` places on."""
    return let(hashes, lambda h: F.zip_with(
        F.slice(h, 1, F.size(h) - step), F.slice(h, step + 1, F.size(h) - step), lambda a, b: F.xxhash64(a, b)))


def repeated_words(words: Column) -> Column:
    """Number of words inside 8-word windows that occur twice or more in the text, the first one included."""
    none = F.lit(0).cast("long")
    # Three doublings turn hashes of single words into hashes of 8 words.
    windows = _joined(_joined(_joined(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    return F.when(F.size(words) <= WINDOW, none).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), none).otherwise(_covered(w))))


def _occurrences(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]")).cast("long")


def failed_bits() -> Column:
    """One bit per failed rule, from the measurement columns of the ledger."""
    words = F.col("n_words")
    failed = {
        "few_words": words < 20,
        "repeated_windows": 100 * F.col("n_repeat_words") > 30 * words,
        "symbols": 10 * F.col("n_symbols") > words,
        "duplicate_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "word_length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 12 * words),
        "exclamations": 2 * F.col("n_exclamations") > words,
    }
    bits = F.lit(0).cast("long")
    for rule, condition in failed.items():
        bits = bits.bitwiseOR(F.when(condition, F.lit(1 << RULE_BITS[rule])).otherwise(F.lit(0)).cast("long"))
    return bits


def build_ledger(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Measure every document once and store its failure bits.

    Returns the ``keep`` columns, the measurements (``n_words``, ``word_chars``, ``n_symbols``,
    ``n_lines``, ``n_dup_lines``, ``n_repeat_words``, ``n_exclamations``) and ``failed``.
    """
    body = F.coalesce(docs[text], F.lit(""))

    def measure(words: Column) -> Column:
        lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
        return let(lines, lambda line: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _occurrences(body, SYMBOLS).alias("n_symbols"),
            F.size(line).cast("long").alias("n_lines"),
            (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            _occurrences(body, "!").alias("n_exclamations")))

    # A generator evaluates the measurements once; plain columns would be computed anew for every rule that reads them.
    measured = docs.select(*[docs[c] for c in keep], F.inline(F.transform(F.array(words_of(body)), measure)))
    return measured.withColumn("failed", failed_bits())


def policy_mask(policy: str) -> int:
    """The bits that a policy looks at."""
    return sum(1 << RULE_BITS[rule] for rule in POLICIES[policy])


def fails(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row breaks any rule of the policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def ablate(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only this rule drops."""
    mask = policy_mask(policy)
    within = F.col("failed").bitwiseAND(F.lit(mask).cast("long"))
    by_pattern = ledger.groupBy(within.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULE_BITS[r]).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    return (by_pattern.select("bits", "n", F.inline(rules))
            .groupBy("rule").agg(
                F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this")))
