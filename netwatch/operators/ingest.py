"""Ingest: raw log lines and topic messages to typed connection records.

Both paths validate strictly and never throw on bad input: a line or message
that does not type cleanly keeps its raw text and a reason, and is routed to a
quarantine instead of stopping a batch or a stream.  Everything here is a
narrow, per-row projection -- no shuffle -- and the same functions serve batch
and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netwatch.functions.parsing import is_finite, parse_int_token, parse_rate_token, utf8_text
from netwatch.schema import RECORD_COLUMNS, RECORD_FIELDS

N_FIELDS = len(RECORD_FIELDS)


def _first_error(checks: list[tuple[Column, str | Column]]) -> Column:
    """The message of the first failing check (checks are (failed, message) pairs).

    Written as a position lookup in two arrays rather than one long CASE, so
    the expression stays small enough for whole-stage code generation.
    """
    flags = F.array(*[F.coalesce(failed, F.lit(False)) for failed, _ in checks])
    msgs = F.array(*[m if isinstance(m, Column) else F.lit(m) for _, m in checks])
    pos = F.array_position(flags, True).cast("int")
    return F.when(pos > 0, F.element_at(msgs, pos))


def parse_log_lines(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Split each line on commas and type tokens 0-40 positionally.

    There is no quoting; tokens after the 41st are ignored.  An int token must be
    an optional sign and ASCII digits within 32 bits; a rate must be a finite
    decimal number (white space around it allowed); strings are kept verbatim.
    Output: ``keep`` columns (default: all but ``value``), the 41 typed fields and
    ``error`` -- null when accepted; otherwise all 41 fields are null.
    """
    keep = [c for c in lines.columns if c != value] if keep is None else keep
    df = typed_tokens(lines, value, keep)
    checks = [(F.col("__n") < N_FIELDS,
               F.format_string("expected at least %d comma-separated fields, found %d",
                               F.lit(N_FIELDS), F.col("__n")))]
    for name, typ in RECORD_FIELDS:
        if typ == "int":
            checks.append((F.col(name).isNull(), f"{name}: not a 32-bit integer"))
        elif typ == "double":
            checks.append((F.col(name).isNull(), f"{name}: not a finite decimal number"))
    df = df.withColumn("error", _first_error(checks))
    ok = F.col("error").isNull()
    return df.select(*keep, *[F.when(ok, F.col(n)).alias(n) for n in RECORD_COLUMNS], "error")


def typed_tokens(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, ``__n`` (token count) and the 41 typed tokens (null where one fails).

    The token array and the typed fields come out of generators (``explode``
    and ``inline`` of one-element arrays).  A filter on the typed fields then
    stays above them; a plain projection would let the optimizer push the
    filter down and re-split the line once for every field it tests.
    """
    keep = [c for c in lines.columns if c != value] if keep is None else keep
    toks = "__tokens"
    df = lines.select(*keep, F.explode(F.array(F.split(F.col(value), ",", -1))).alias(toks))
    typed = []
    for i, (name, typ) in enumerate(RECORD_FIELDS):
        tok = F.get(F.col(toks), i)
        if typ == "int":
            typed.append(parse_int_token(tok).alias(name))
        elif typ == "double":
            typed.append(parse_rate_token(tok).alias(name))
        else:
            typed.append(tok.alias(name))
    row = F.struct(F.size(F.col(toks)).alias("__n"), *typed)
    return df.select(*keep, F.inline(F.array(row)))


def accepted_lines(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Only the lines :func:`parse_log_lines` accepts, typed (a lean plan for scoring and publishing)."""
    keep = [c for c in lines.columns if c != value] if keep is None else keep
    df = typed_tokens(lines, value, keep)
    ok = F.col("__n") >= F.lit(N_FIELDS)
    for n, t in RECORD_FIELDS:
        if t != "string":
            ok = ok & F.col(n).isNotNull()
    return df.where(ok).select(*keep, *RECORD_COLUMNS)


def split_valid(parsed: DataFrame, error: str = "error") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of a parsed DataFrame by its error column."""
    return parsed.where(F.col(error).isNull()), parsed.where(F.col(error).isNotNull())


def quarantine_log_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Rejected lines with their raw text and the reason: ``<keys>, value, reason``."""
    keep = [c for c in lines.columns if c != value]
    parsed = parse_log_lines(lines.withColumn("__raw", F.col(value)), value=value,
                             keep=keep + ["__raw"])
    return (parsed.where(F.col("error").isNotNull())
            .select(*keep, F.col("__raw").alias(value), F.col("error").alias("reason")))


def payload_text(binary: Column) -> Column:
    """Message bytes as text (UTF-8, invalid bytes replaced)."""
    return utf8_text(binary)


def _decode_schema() -> str:
    """from_json schema: ints and rates typed; the strings kept as variants to check their JSON type."""
    return ", ".join(f"`{n}`: {'variant' if t == 'string' else t}" for n, t in RECORD_FIELDS)


_EXPECTED = {"int": "a 32-bit JSON integer", "double": "a finite JSON number", "string": "a JSON string"}


def _typed_message_fields(messages: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """``keep``, ``payload`` and the 41 strictly typed fields (null where a field fails)."""
    df = messages.select(*keep, utf8_text(F.col(value)).alias("payload"))
    # The payload is read as the only item of an array with a member behind it, so text after the object, a second
    # object or a cut-off one leaves the array's length or that member wrong.
    wrapped = F.concat(F.lit('{"r":['), F.col("payload"), F.lit('],"z":1}'))
    parsed = F.from_json(wrapped, f"r array<struct<{_decode_schema()}>>, z int", {"allowSingleQuotes": "false"})
    # inline() emits the struct's fields as columns from a single parse; reading
    # fields off the struct directly would let the optimizer split it into one
    # JSON parse per field.
    df = df.select(*keep, "payload", F.inline_outer(F.array(parsed)))
    alone = F.when((F.size("r") == 1) & (F.col("z") == 1), F.col("r"))
    df = df.select(*keep, "payload", F.inline_outer(alone))
    typed = []
    for name, typ in RECORD_FIELDS:
        v = F.col(name)
        if typ == "int":
            typed.append(v.alias(name))
        elif typ == "double":
            typed.append(F.when(is_finite(v), v).alias(name))
        else:
            typed.append(F.when(F.schema_of_variant(v) == F.lit("STRING"),
                                F.try_variant_get(v, "$", "string")).alias(name))
    return df.select(*keep, "payload", *typed)


def decode_messages(messages: DataFrame, value: str = "value",
                    keep: list[str] | None = None) -> DataFrame:
    """Decode JSON message values into typed records, strictly.

    A message is valid when its value is UTF-8 text of one JSON object with all
    41 record fields non-null: ints as JSON integers within 32 bits (no fraction
    or exponent), rates as finite JSON numbers, the three strings as JSON
    strings.  Extra fields and field order do not matter.  One ``from_json``
    pass types the record; ``NaN`` and infinite rates are read, then rejected
    as not finite.  Output: ``keep`` columns, ``valid``, the 41 fields (null
    when invalid), ``payload`` (the text) and ``reason`` (null when valid).
    """
    keep = [c for c in messages.columns if c != value] if keep is None else keep
    df = _typed_message_fields(messages, value, keep)
    checks = [(F.col("payload").isNull(), "value is null"),
              (F.trim(F.col("payload")) == F.lit(""), "empty value")]
    checks += [(F.col(n).isNull(), f"field {n} is missing, null or not {_EXPECTED[t]}")
               for n, t in RECORD_FIELDS]
    df = df.withColumn("reason", _first_error(checks))
    ok = F.col("reason").isNull()
    return df.select(*keep, ok.alias("valid"), *[F.when(ok, F.col(n)).alias(n) for n in RECORD_COLUMNS],
                     "payload", "reason")


def with_validity(messages: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns and ``valid`` only (same rule as :func:`decode_messages`, no reason text)."""
    keep = [c for c in messages.columns if c != value] if keep is None else keep
    df = _typed_message_fields(messages, value, keep)
    ok = None
    for n in RECORD_COLUMNS:
        e = F.col(n).isNotNull()
        ok = e if ok is None else ok & e
    return df.select(*keep, F.coalesce(ok, F.lit(False)).alias("valid"))


def valid_records(messages: DataFrame, value: str = "value",
                  keep: list[str] | None = None) -> DataFrame:
    """Only the valid messages, decoded: ``keep`` columns and the 41 fields.

    Same rule as :func:`decode_messages`, with a lean plan for scoring paths.
    """
    keep = [c for c in messages.columns if c != value] if keep is None else keep
    df = _typed_message_fields(messages, value, keep)
    ok = None
    for n in RECORD_COLUMNS:
        e = F.col(n).isNotNull()
        ok = e if ok is None else ok & e
    return df.where(ok).select(*keep, *RECORD_COLUMNS)


def flatten_record(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a decoded record struct into its columns."""
    others = [c for c in df.columns if c != struct_col]
    return df.select(*others, f"{struct_col}.*")


def encode_record(cols: list[str] | None = None) -> Column:
    """The record as a JSON object keyed by field name (ints as integers, rates as numbers)."""
    cols = cols or RECORD_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def message_key() -> Column:
    """A fresh random UUID per message, canonical lower-case text."""
    return F.expr("uuid()")


def to_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keyed JSON messages: ``keep`` columns, ``msg_key`` and ``msg_value``."""
    keep = keep or []
    return records.select(*keep, message_key().alias("msg_key"), encode_record().alias("msg_value"))
