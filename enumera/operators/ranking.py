"""Top-k with a deterministic order and a 1-based rank column.

Every ranking ends its sort with the group keys, so ties never depend on
partitioning.  ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each
task keeps its own n best rows and only those reach the final merge.  The
rank is then numbered over those n rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n in that order."""
    if n <= 0:
        raise ValueError("n must be positive")
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row by ``order``; for aggregated tables of bounded size."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
