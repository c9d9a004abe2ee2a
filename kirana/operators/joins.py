"""Joins and unions between the raw sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimension tables at most this many rows are broadcast explicitly; anything
# larger is left to the planner (adaptive execution still broadcasts it at run
# time when its measured size is small).
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the row count is within ``limit``.

    The check reads at most ``limit + 1`` rows, so it is cheap whatever the
    table's size.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def attach_coordinates(df: DataFrame, lookup: DataFrame, key: str = "state",
                       lookup_key: str = "state") -> DataFrame:
    """Inner join to a (code, lat, lon) lookup; rows whose code is null or
    unknown drop out."""
    right = broadcast_if_small(lookup.select(F.col(lookup_key).alias("_lk"), "lat", "lon"))
    return df.join(right, df[key] == right["_lk"], "inner").drop("_lk")


def left_enrich(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                rename: dict[str, str] | None = None) -> DataFrame:
    """Left outer equi-join. Right-side columns are renamed by ``rename``;
    remaining clashes keep the left value and drop the right one. A null key
    never matches."""
    rename = rename or {}
    r = right.withColumnsRenamed(rename) if rename else right
    key_name = rename.get(right_on, right_on)
    clashes = [c for c in r.columns if c in set(left.columns) and c != key_name]
    r = r.drop(*clashes)
    tmp = "_rk"
    r = r.withColumnRenamed(key_name, tmp)
    out = left.join(r, left[left_on] == r[tmp], "left")
    if key_name not in left.columns:
        out = out.withColumn(key_name, F.col(tmp))
    return out.drop(tmp)


def _as_text(df: DataFrame, col: str) -> DataFrame:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return df.withColumn(col, F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss"))
    return df.withColumn(col, F.col(col).cast("string"))


def union_by_name(dfs: list[DataFrame], source_names: list[str] | None = None) -> DataFrame:
    """UNION ALL by column name; a column absent from a table is null there.

    Where tables disagree on a column's type, the column becomes text in all
    of them (timestamps as 'yyyy-MM-dd HH:mm:ss'). Names differing only in
    case are rejected instead of being silently merged.
    """
    types: dict[str, set] = {}
    for d in dfs:
        for f in d.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    lowered = {}
    for name in types:
        other = lowered.setdefault(name.lower(), name)
        if other != name:
            raise ValueError(f"columns {other!r} and {name!r} differ only in case")
    conflicted = [n for n, ts in types.items() if len(ts) > 1]
    fixed = []
    for i, d in enumerate(dfs):
        for c in conflicted:
            if c in d.columns:
                d = _as_text(d, c)
        if source_names:
            d = d.withColumn("source", F.lit(source_names[i]))
        fixed.append(d)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), fixed)
