"""Key-to-value lookups against dimension tables.

A dimension such as a model's label list or the attack taxonomy is joined on its
key.  Spark knows the table's size and broadcasts it when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, key_expr: Column, dim: DataFrame, dim_key: str, dim_value: str, out: str) -> DataFrame:
    """Add column ``out`` = ``dim_value`` of the dimension row whose key equals ``key_expr``.

    Missing keys give null. A repeated key keeps its smallest value, so the result does not depend on row order.
    """
    key = f"__{out}_key"
    side = (dim.where(F.col(dim_key).isNotNull()).groupBy(F.col(dim_key).alias(key))
            .agg(F.min(dim_value).alias(out)))
    return df.withColumn(key, key_expr).join(side, key, "left").drop(key)
