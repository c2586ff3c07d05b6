"""Fixed-decimal text for report figures (attack share to 2 places, accuracy to 4)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_rate(x: Column, digits: int = 2) -> Column:
    """``x`` as text with ``digits`` decimals (half-up on the decimal value); null stays null."""
    return F.when(x.isNotNull(), F.format_string(f"%.{int(digits)}f", x))
