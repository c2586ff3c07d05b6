"""Chat formatting with a grammar round trip.

A conversation is rendered as::

    <|im_start|>ROLE
    TEXT<|im_end|>

with a line break after each ``<|im_end|>``.  A deterministic parser reads the
rendered text back.  Turns that do not come back as they were -- because they
hold control strings themselves -- are escaped, and the parse is compared
again.  The escape puts one backslash between ``<`` and ``|`` wherever ``<``,
any number of backslashes and ``|`` follow each other; the parser takes one
away, so it is reversible for every text.

Only built-in column expressions are used.

Null text and null role count as empty.  Turns are ordered by turn number
(null first), then role, then text, so ties and repeated rows have one order; all rows are kept.
Rows without a conversation id form one conversation of their own.  An empty
table gives an empty result, and other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ROLE_BREAK = "<|br|>"  # a line break inside a role name


def escape(text: Column) -> Column:
    """Make control strings inside a text harmless."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``; a text without an escaped control string stays as it is."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n")))


def render(role: Column, text: Column) -> Column:
    """One turn in the template, from a role and a text that are safe to place."""
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """Read rendered text back: an array of (role, text), unescaped.

    Every ``<|im_start|>`` opens a turn and the next ``<|im_end|>`` closes it, wherever they stand.
    """
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        said = F.substring_index(F.substr(part, F.length(head) + 2), END, 1)
        return F.struct(unescape_role(head).alias("role"), unescape(said).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render every conversation and mark the text that training takes its loss from.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``.  Returns ``conv_id``, ``formatted`` and
    ``loss_spans``, an array of (start, length) in code points of ``formatted``, one per turn of ``trained_role``.
    """
    source = turns.select(turns["conv_id"], turns["turn"], F.coalesce(turns["role"], F.lit("")).alias("role"),
                          F.coalesce(turns["text"], F.lit("")).alias("text"))
    plain = render(F.col("role"), F.col("text"))
    same = F.array(F.struct(F.col("role"), F.col("text")))
    safe_role = F.when(F.col("conflict"), escape_role(F.col("role"))).otherwise(F.col("role"))
    safe_text = F.when(F.col("conflict"), escape(F.col("text"))).otherwise(F.col("text"))
    placed = (source.withColumn("conflict", parse(plain) != same)
              .withColumn("safe_role", safe_role).withColumn("safe_text", safe_text)
              .withColumn("rendered", render(F.col("safe_role"), F.col("safe_text")))
              .withColumn("rendered", F.when(~F.col("conflict") | (parse(F.col("rendered")) == same), F.col("rendered"))
                          .otherwise(F.raise_error(F.lit("a turn does not survive the round trip")))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = before + F.lit(len(START) + 1) + F.length("safe_role")
    span = F.when(F.col("role") == trained_role,
                  F.struct(start.alias("start"), F.length("safe_text").cast("long").alias("length")))
    rows = placed.select("conv_id", before.alias("before"), F.row_number().over(order).alias("at"), "rendered", span.alias("span"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "rendered", "span"))).alias("turns"))
    return gathered.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that the loss mask marks in the rendered text, unescaped, in order.

    Four bytes for every character let each span be reached without a walk through the text before it.
    """
    def marked(wide: Column, span: Column) -> Column:
        # From the line break before the span on: a byte-order mark at the very start would be taken for one.
        part = F.substr(wide, (4 * span["start"] - 3).cast("int"), (4 * span["length"] + 4).cast("int"))
        return unescape(F.substr(F.decode(part, "UTF-32"), F.lit(2)))

    wide = F.array(F.encode(formatted, "UTF-32"))  # an array's element is computed once for all spans
    return F.transform(wide, lambda w: F.array_join(F.transform(loss_spans, lambda s: marked(w, s)), ""))[0]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What a reader finds in the rendered conversations, as counts and digests."""
    read = formatted.select("conv_id", "formatted", "loss_spans", parse(F.col("formatted")).alias("turns"),
                            loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
