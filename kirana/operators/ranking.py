"""Sorting and top-k helpers. Rankings always break ties by the category
name so results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: str | list[str], order_desc: str, tie: str,
                    n: int, rank_name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order_desc`` descending,
    ties by ``tie`` ascending. Spark plans this as a per-group limit
    before the window (``WindowGroupLimit``), so only n rows per group and
    partition travel."""
    groups = [group] if isinstance(group, str) else group
    w = Window.partitionBy(*groups).orderBy(F.col(order_desc).desc_nulls_last(), F.col(tie).asc())
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def rank_all(df: DataFrame, order_desc: str, tie: str, rank_name: str = "rank") -> DataFrame:
    """Rank every row of a small aggregated table (one partition)."""
    w = Window.orderBy(F.col(order_desc).desc_nulls_last(), F.col(tie).asc())
    return df.withColumn(rank_name, F.row_number().over(w))


def sort_rows(df: DataFrame, keys: list[str], ascending: list[bool]) -> DataFrame:
    """Multi-key sort with mixed directions; nulls last."""
    cols = [F.col(k).asc_nulls_last() if a else F.col(k).desc_nulls_last()
            for k, a in zip(keys, ascending)]
    return df.orderBy(*cols)
