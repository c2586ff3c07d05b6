"""Record validation before training or scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netwatch.schema import RECORD_COLUMNS


def complete(cols: list[str] | None = None) -> Column:
    """True when none of the record fields is null."""
    cols = cols or RECORD_COLUMNS
    return ~F.greatest(*[F.col(c).isNull() for c in cols])


def null_fields_reason(cols: list[str] | None = None) -> Column:
    """Text naming the null record fields, or null when there is none."""
    cols = cols or RECORD_COLUMNS
    listed = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return F.when(listed != F.lit(""), F.concat(F.lit("null fields: "), listed))


def validate_records(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Add ``valid`` (no null record field) and ``reason`` (null when valid)."""
    return df.select("*", complete(cols).alias("valid"), null_fields_reason(cols).alias("reason"))


def complete_records(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows whose record fields are all present; labels may be null."""
    return df.where(complete(cols))


def split_complete(df: DataFrame, cols: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(complete, incomplete) rows, so incomplete ones can be kept in a rejected output."""
    ok = complete(cols)
    return df.where(ok), df.where(~ok)
