"""Regression models on MLlib and their evaluation tables.

Fitting uses MLlib estimators (distributed normal equations for least
squares, distributed tree induction for forests and boosting). Metrics,
residuals and importances are computed as Spark aggregates or small tables;
predictions never leave the executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from kirana.session import fresh_path, shared_dir

FEATURES_COL = "_features"
PREDICTION_COL = "prediction"
#: Training rows of one part. A forest of 100 trees keeps about 450 bytes of each.
PART_ROWS = 1_000_000


@dataclass
class FittedRegression:
    """A fitted model with its scored hold-out rows."""
    model: object
    features: list[str]
    label: str
    n_train: int
    test_scored: DataFrame

    def residuals(self) -> DataFrame:
        return self.test_scored.select(
            (F.col(self.label) - F.col(PREDICTION_COL)).alias("residual"))


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    """Add the feature vector column MLlib estimators read."""
    return VectorAssembler(inputCols=features, outputCol=FEATURES_COL,
                           handleInvalid="error").transform(df)


def linear_estimator(label: str) -> LinearRegression:
    """Least squares with intercept and no penalty, solved from the normal
    equations (one distributed pass for the Gram matrix)."""
    return LinearRegression(featuresCol=FEATURES_COL, labelCol=label, predictionCol=PREDICTION_COL,
                            solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                            standardization=False)


def forest_estimator(label: str, trees: int = 100, depth: int = 8, seed: int = 42) -> RandomForestRegressor:
    """Bootstrap-averaged regression trees; every feature is a split candidate
    at each node. The memory, in MB, holds the statistics of a whole level of 100 trees."""
    return RandomForestRegressor(featuresCol=FEATURES_COL, labelCol=label,
                                 predictionCol=PREDICTION_COL, numTrees=trees, maxDepth=depth,
                                 maxBins=256, featureSubsetStrategy="all", bootstrap=True,
                                 subsamplingRate=1.0, seed=seed, checkpointInterval=10, maxMemoryInMB=512)


def boosting_estimator(label: str, trees: int = 100, depth: int = 3, rate: float = 0.1,
                       seed: int = 42) -> GBTRegressor:
    """Squared-loss gradient boosting of shallow trees.

    MLlib follows the gradient of the squared error, which is twice the
    residual, so a step of half the learning rate moves by ``rate`` residuals.
    """
    return GBTRegressor(featuresCol=FEATURES_COL, labelCol=label, predictionCol=PREDICTION_COL,
                        maxIter=trees, maxDepth=depth, stepSize=rate / 2, lossType="squared",
                        maxBins=1024, seed=seed, checkpointInterval=10)


def in_large_parts(rows: DataFrame) -> DataFrame:
    """The same rows in about one part per core, or several where a part would pass ``PART_ROWS``.

    Trees are grown from statistics of all open nodes, which every part adds up and sends
    on its own. With hundreds of small parts that takes longer than reading the rows.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(cores * max(1, -(-rows.count() // (cores * PART_ROWS))))


def fit_and_score(spark: SparkSession, rows: DataFrame, features: list[str], label: str,
                  estimator, split_col: str = "is_test") -> FittedRegression:
    """Fit on rows with ``split_col`` false and score rows with it true.

    Features and labels of the training rows are persisted (memory, spilling to
    disk) while the iterative fit reads them many times; a lost executor's blocks
    are rebuilt from lineage. Tree fits checkpoint their intermediate state to the shared
    checkpoint folder, where the scored rows are written as well.
    """
    shared_dir(spark)
    data = assemble(rows, features)
    train = data.where(~F.col(split_col)).select(FEATURES_COL, label)
    if not isinstance(estimator, LinearRegression):
        train = in_large_parts(train)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = data.where(F.col(split_col))
    model = estimator.fit(train)
    n_train = train.count()
    train.unpersist()
    path = fresh_path(spark, "scored")
    model.transform(test).drop(FEATURES_COL).write.parquet(path)
    return FittedRegression(model, features, label, n_train, spark.read.parquet(path))


def fit_side_by_side(fits: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run several fits at once, so that the tasks of one fill the gaps of the others."""
    with ThreadPoolExecutor(len(fits)) as pool:
        return dict(zip(fits, pool.map(lambda fit: fit(), fits.values()), strict=True))


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save a model as the newest version under ``folder``; earlier ones stay.
    It gets its final name once it is complete, so readers never see half of it."""
    name = f"{time.time_ns():020d}"
    model.save(f"{folder}/_{name}")
    jvm = spark.sparkContext._jvm
    paths = [jvm.org.apache.hadoop.fs.Path(f"{folder}/{prefix}{name}") for prefix in ("_", "")]
    if not paths[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(*paths):
        raise OSError(f"cannot name the saved model {paths[1].toString()}")
    return paths[1].toString()


def load_newest_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The model that was saved last under ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [status.getPath().getName() for status in listed]
    return PipelineModel.load(f"{folder}/{max(name for name in names if name.isdigit())}")


def regression_metrics(scored: DataFrame, label: str, n_features: int, n_train: int,
                       prediction: str = PREDICTION_COL) -> DataFrame:
    """(metric, value): mse, rmse, mae, mape (percent, over non-zero labels),
    r2 (null when the labels are constant), adj_r2 (null when n <= p + 1),
    n_train and n_test, from one aggregate over the scored rows."""
    y, yhat = F.col(label).cast("double"), F.col(prediction).cast("double")
    err = y - yhat
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                       F.avg(F.abs(err)).alias("mae"),
                       F.avg(F.when(y != 0, F.abs(err) / F.abs(y))).alias("mape_frac"),
                       F.sum(err * err).alias("sse"), F.var_pop(y).alias("var_y"))
    n = F.col("n")
    sst = F.col("var_y") * n
    r2 = F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst)
    adj = F.when(n > n_features + 1,
                 F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1) / (n - n_features - 1))
    entries = [("mse", F.col("mse")), ("rmse", F.sqrt("mse")), ("mae", F.col("mae")),
               ("mape", F.col("mape_frac") * 100.0), ("r2", r2), ("adj_r2", adj),
               ("n_train", F.lit(float(n_train))), ("n_test", n.cast("double"))]
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), e.cast("double").alias("value")) for name, e in entries
    ])).alias("m")).select("m.metric", "m.value")


def coefficient_rows(spark: SparkSession, fitted: FittedRegression) -> DataFrame:
    """coef_<feature> and intercept rows of a linear model."""
    m = fitted.model
    rows = [(f"coef_{f}", float(c)) for f, c in zip(fitted.features, m.coefficients.toArray())]
    rows.append(("intercept", float(m.intercept)))
    return spark.createDataFrame(rows, "metric string, value double")


def feature_importances(spark: SparkSession, fitted: FittedRegression) -> DataFrame:
    """(feature, importance, rank): impurity importance normalized to sum 1."""
    imp = fitted.model.featureImportances.toArray()
    total = float(sum(imp))
    vals = [(f, float(v) / total if total > 0 else 0.0) for f, v in zip(fitted.features, imp)]
    order = sorted(range(len(vals)), key=lambda i: (-vals[i][1], vals[i][0]))
    rows = [(vals[i][0], vals[i][1], r + 1) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
