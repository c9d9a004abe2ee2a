"""Standardization and k-means segmentation.

Centres start from a bounded sample and are then settled on all rows. Any number
of segmentations advance together: one pass over the rows assigns them under every
open k, and each task returns a count and a sum per centre, nothing per row.

Once centres move little, only rows near the border between two of them can change
cluster. Those few are set aside and read alone, together with the sums of all
others, until no centre moves; a last pass over all rows confirms the result.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

import kirana
from kirana.session import fresh_path, ship_package

#: Rows that the starting centres are taken from.
SAMPLE_ROWS = 5000
#: Starting centres that are tried on the sample.
STARTS = 8
#: Border rows are set aside once centres are expected to move by less than this, in deviations.
BORDER_RADIUS = 0.05
#: How much further centres are expected to move in all, in steps as long as the last one.
STEPS_AHEAD = 16


class Sums(NamedTuple):
    """Rows and coordinate sums per centre, the squared distances to the centres in
    all, and the distance and place of the row that is furthest from its own."""
    count: np.ndarray
    total: np.ndarray
    error: float
    away: float
    point: np.ndarray

    def centers(self, given: np.ndarray) -> np.ndarray:
        """The mean of each centre's rows. A centre without rows moves to the row that is
        furthest from its own, one at a time, as the next pass finds another for the next."""
        moved = np.where(self.count[:, None] > 0, self.total / np.maximum(self.count, 1)[:, None], given)
        empty = np.flatnonzero(self.count == 0)
        if len(empty) and self.away > 0:
            moved[empty[0]] = self.point
        return moved


def standardize(df: DataFrame, cols: list[str], prefix: str = "z_") -> tuple[DataFrame, dict]:
    """Add ``<prefix><col>`` = (x - mean) / population std; a constant column
    gives 0. Mean and deviation come from one aggregate and are applied as
    literals. Returns the table and the {col: (mean, std)} used."""
    row = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"m_{c}"),
                                             F.stddev_pop(c).alias(f"s_{c}"))]).first()
    params = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}
    out = {}
    for c, (m, s) in params.items():
        if m is None or not s:
            out[prefix + c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[prefix + c] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
    return df.withColumns(out), params


def nearest(zcols: list[str], centers: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean); ties go to the lower
    index. A plain column expression, evaluated in generated code."""
    dists = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(zcols, centre)) for centre in centers]
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances, added up column by column as ``nearest`` does."""
    return sum((points[:, None, i] - centers[None, :, i]) ** 2 for i in range(points.shape[1]))


def starting_centers(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of several starts on a sample, so that the result hardly depends on single draws."""
    starts = [spread_centers(sample, k, seed + i) for i in range(STARTS)]
    return min(starts, key=lambda centers: distances(sample, centers).min(axis=1).sum())


def spread_centers(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` centres spread over a sample, each drawn with a chance that grows with
    its squared distance from those before, then improved on the sample."""
    draw = np.random.default_rng(seed)
    centers = sample[draw.integers(len(sample), size=1)]
    while len(centers) < k:
        away = distances(sample, centers).min(axis=1)
        drawn = draw.choice(len(sample), size=8, p=away / away.sum() if away.any() else None)
        left = [np.minimum(away, distances(sample, sample[i:i + 1])[:, 0]).sum() for i in drawn]
        centers = np.vstack([centers, sample[drawn[int(np.argmin(left))]]])
    for _ in range(50):
        own = distances(sample, centers).argmin(axis=1)
        moved = np.array([sample[own == i].mean(axis=0) if (own == i).any() else centers[i] for i in range(k)])
        if (moved == centers).all():
            break
        centers = moved
    return centers


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in batch.columns])


def cluster_sums(data: DataFrame, zcols: list[str], centers: dict[int, np.ndarray]) -> dict[int, Sums]:
    """One pass over the rows, each of which counts for its nearest centre under every k."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = {k: np.zeros(k) for k in centers}
        total = {k: np.zeros_like(c) for k, c in centers.items()}
        errors = dict.fromkeys(centers, 0.0)
        furthest = {k: (-1.0, c[0]) for k, c in centers.items()}
        for batch in batches:
            points = _points(batch)
            for k, given in centers.items():
                away = distances(points, given)
                own, away = away.argmin(axis=1), away.min(axis=1)
                count[k] += np.bincount(own, minlength=k)
                total[k] += np.column_stack([np.bincount(own, points[:, i], minlength=k) for i in range(points.shape[1])])
                errors[k] += away.sum()
                if len(away) and away.max() > furthest[k][0]:
                    furthest[k] = (away.max(), points[away.argmax()])
        for k in centers:
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(k, k), pa.array(range(k), pa.int64()), pa.array(count[k]), pa.array(total[k].tolist(), pa.list_(pa.float64())),
                 pa.array([errors[k]] + [0.0] * (k - 1)), pa.repeat(float(furthest[k][0]), k), pa.array([furthest[k][1].tolist()] * k, pa.list_(pa.float64()))],
                ["k", "cluster", "n", "total", "error", "away", "point"])

    ship_package(data.sparkSession, kirana)
    parts = data.select(*zcols).mapInArrow(run, "k long, cluster long, n double, total array<double>, error double, away double, point array<double>")
    sums = [F.sum(F.get("total", F.lit(i))).alias(f"s{i}") for i in range(len(zcols))]
    rows = parts.groupBy("k", "cluster").agg(F.sum("n").alias("n"), F.sum("error").alias("error"), F.max(F.struct("away", "point")).alias("far"), *sums).collect()
    out = {}
    for k in centers:
        own = sorted((r for r in rows if r.k == k), key=lambda r: r.cluster)
        out[k] = Sums(np.array([r.n for r in own]), np.array([r[5:] for r in own]), sum(r.error for r in own), own[0].far.away, np.array(own[0].far.point))
    return out


class Border:
    """The rows that can change cluster under some k while every centre stays within
    ``radius`` of where it was, and the sums of all other rows."""

    def __init__(self, data: DataFrame, zcols: list[str], centers: dict[int, np.ndarray], sums: dict[int, Sums], radius: float):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points, near = _points(batch), np.zeros(batch.num_rows, dtype=bool)
                for given in centers.values():
                    first, second = np.sqrt(np.partition(distances(points, given), 1, axis=1)[:, :2]).T
                    near |= second - first <= 2 * radius + 1e-9
                yield batch.filter(pa.array(near))

        rows = data.select(*zcols)
        tasks = data.sparkSession.sparkContext.defaultParallelism
        self.zcols, self.start, self.radius = zcols, dict(centers), radius
        self.rows = rows.mapInArrow(run, rows.schema).repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
        inside = cluster_sums(self.rows, zcols, centers)
        self.others = {k: (sums[k].count - inside[k].count, sums[k].total - inside[k].total) for k in centers}

    def holds(self, centers: dict[int, np.ndarray]) -> bool:
        return all(np.sqrt(((c - self.start[k]) ** 2).sum(axis=1)).max() <= self.radius for k, c in centers.items())

    def sums(self, centers: dict[int, np.ndarray]) -> dict[int, Sums]:
        found = cluster_sums(self.rows, self.zcols, centers)
        return {k: s._replace(count=s.count + self.others[k][0], total=s.total + self.others[k][1]) for k, s in found.items()}


def smallest_hashes(data: DataFrame, zcols: list[str], seed: int) -> np.ndarray:
    """The ``SAMPLE_ROWS`` rows with the smallest hashes, a sample that depends on their
    values alone. Only hashes low enough for about twice as many are compared."""
    rows = data.select(*zcols)
    # The last digits of z-scores depend on the order that rows were added up in.
    order, n = F.xxhash64(F.lit(seed), *[F.round(c, 6) for c in zcols]), rows.count()
    low = rows.where(order < int(-2 ** 63 + 2 ** 64 * min(2 * SAMPLE_ROWS / max(n, 1), 0.99)))
    sample = low.orderBy(order, *zcols).limit(SAMPLE_ROWS).toPandas()
    if len(sample) < min(SAMPLE_ROWS, n):
        sample = rows.orderBy(order, *zcols).limit(SAMPLE_ROWS).toPandas()
    return sample.to_numpy(dtype=float)


def settle(data: DataFrame, zcols: list[str], ks: list[int], seed: int = 42,
           max_rounds: int = 300) -> dict[int, tuple[np.ndarray, float]]:
    """{k: (centres, within-cluster sum of squares)} of complete, standardized rows.

    Rounds go on until no centre moves: every row is nearest its own centre, and
    every centre is the mean of its rows. Each k leaves the rounds once it has
    settled; one that has not after ``max_rounds`` is returned with a warning.
    """
    sample = smallest_hashes(data, zcols, seed)
    if not len(sample):
        return {k: (np.zeros((0, len(zcols))), 0.0) for k in ks}
    moving, done, border = {k: starting_centers(sample, k, seed) for k in ks}, {}, None
    for _ in range(max_rounds):
        sums = border.sums(moving) if border else cluster_sums(data, zcols, moving)
        moved = {k: s.centers(moving[k]) for k, s in sums.items()}
        step = {k: np.abs(moved[k] - moving[k]).max() for k in moving}
        emptied = any((s.count == 0).any() for s in sums.values())
        if border:
            if not emptied:
                moving = moved
            if emptied or max(step.values()) <= 1e-12 or not border.holds(moving):
                border.rows.unpersist()
                border = None
            continue
        given, moving = moving, {k: c for k, c in moved.items() if step[k] > 1e-12}
        done.update({k: (moved[k], sums[k].error) for k in given if k not in moving})
        if not moving:
            return done
        radius = STEPS_AHEAD * max(step[k] for k in moving) * len(zcols) ** 0.5
        if radius <= BORDER_RADIUS and not emptied and min(moving) > 1:
            border = Border(data, zcols, {k: given[k] for k in moving}, sums, radius)
    if border:
        border.rows.unpersist()
    for k, s in cluster_sums(data, zcols, moving).items():
        warnings.warn(f"{k} clusters have not settled after {max_rounds} rounds", stacklevel=2)
        done[k] = moving[k], s.error
    return done


def segment(df: DataFrame, cols: list[str], k: int = 4, seed: int = 42,
            max_rounds: int = 300) -> tuple[DataFrame, list[list[float]]]:
    """Standardize ``cols``, cluster, and label every row with ``cluster``
    numbered by ascending standardized centroid (compared coordinate by
    coordinate). Returns the labelled rows (unscaled features kept), written to
    the shared folder, and the ordered centroids."""
    spark, zcols = df.sparkSession, ["z_" + c for c in cols]
    rows = standardize(df, cols)[0]
    data = rows.select(*zcols).persist(StorageLevel.MEMORY_AND_DISK)
    centers = sorted(settle(data, zcols, [k], seed, max_rounds)[k][0].tolist())
    cluster = nearest(zcols, centers) if centers else F.lit(None).cast("int")
    data.unpersist()
    path = fresh_path(spark, "segments")
    rows.withColumn("cluster", cluster).drop(*zcols).write.parquet(path)
    return spark.read.parquet(path), centers


def elbow(spark: SparkSession, df: DataFrame, cols: list[str], ks: list[int], seed: int = 42,
          max_rounds: int = 300) -> DataFrame:
    """(k, wcss) for each k, all settled together. k = 1 is the closed form: with
    standardized columns the total squared distance to the mean is n per
    non-constant column."""
    z, params = standardize(df, cols)
    data = z.select(*["z_" + c for c in cols]).persist(StorageLevel.MEMORY_AND_DISK)
    varying = sum(1 for m, s in params.values() if m is not None and s)
    found = settle(data, data.columns, [k for k in ks if k > 1], seed, max_rounds)
    rows = [(k, float(data.count() * varying) if k == 1 else found[k][1]) for k in ks]
    data.unpersist()
    return spark.createDataFrame(rows, "k int, wcss double")
