"""Column expressions that type raw text tokens and JSON values strictly.

Log lines are positional comma-separated text and messages are JSON objects.
Both are typed here with built-in Spark SQL expressions only, so parsing runs
inside whole-stage codegen with no Python on the per-row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An int token: optional sign then ASCII digits, nothing else (no spaces, no point).
INT_TOKEN = r"^[+-]?[0-9]+\z"
# A rate token: a decimal number with optional fraction or a bare fraction and
# an optional exponent, surrounded by optional spaces, tabs or carriage returns.
RATE_TOKEN = r"^[ \t\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*\z"
RATE_PADDING = " \t\r"

DOUBLE_MAX = 1.7976931348623157e308


def is_finite(x: Column) -> Column:
    """True for a finite double (false for NaN and the infinities, null for null)."""
    return x.between(F.lit(-DOUBLE_MAX), F.lit(DOUBLE_MAX))


def parse_int_token(tok: Column) -> Column:
    """32-bit int from a strict integer token; null when it does not parse or overflows."""
    return F.when(tok.rlike(INT_TOKEN), tok.try_cast("int"))


def parse_rate_token(tok: Column) -> Column:
    """Finite double from a decimal token (white space allowed around it); else null."""
    x = F.when(tok.rlike(RATE_TOKEN), F.trim(tok, F.lit(RATE_PADDING)).try_cast("double"))
    return F.when(is_finite(x), x)


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text; invalid byte sequences become U+FFFD; null stays null."""
    return F.make_valid_utf8(binary.cast("string"))
