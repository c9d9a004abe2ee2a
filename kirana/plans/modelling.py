"""Model jobs: demand and revenue regressions, their evaluation tables, and
the k-means segmentation with its cluster reports.

Each model is fitted once per session and shared by the jobs that report on
it (metrics, importances, residuals, labels), so asking for the importances
after the metrics does not refit the model.

Rows for all models except the revenue regression are the distinct order
lines, with the parsed price and integer codes for category, region and
payment method. The hold-out split hashes each row's own values with seed 42,
so it does not depend on partitioning or reruns.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from kirana.functions.parsing import parse_price
from kirana.models.regression import (FEATURES_COL, PREDICTION_COL, FittedRegression, assemble, boosting_estimator,
                                      coefficient_rows, feature_importances, fit_and_score, fit_side_by_side,
                                      forest_estimator, in_large_parts, linear_estimator, regression_metrics, save_model)
from kirana.models.segmentation import elbow, segment, standardize
from kirana.operators.cleaning import cap_iqr, impute_mean, impute_median
from kirana.operators.distributions import group_densities, histogram
from kirana.operators.encoding import label_encode
from kirana.operators.profiling import correlation_long
from kirana.operators.sampling import fold_column, sample_rows, split_flag
from kirana.plans.cleaning import raw_union
from kirana.plans.common import ORDER_LINES_SCHEMA, order_lines, sum_or_zero
from kirana.session import fresh_path, shared_dir

SEED = 42
LINE_COLUMNS = [c for c, _ in ORDER_LINES_SCHEMA]
#: What the models and their reports read of a line, besides price and label codes.
MODEL_COLUMNS = ["item_id", "status", "sku", "qty_ordered", "value", "discount_amount", "total", "age"]
ROW_HASHES = ["row_hash_1", "row_hash_2"]
DEMAND_FEATURES = ["price", "discount_amount", "category_encoded", "region_encoded"]
REVENUE_FEATURES = ["age", "qty_ordered", "discount_amount", "price", "category_encoded"]
SEGMENT_FEATURES = ["qty_ordered", "price", "value", "total", "category_encoded",
                    "discount_amount", "region_encoded", "payment_method_encoded"]

_FITTED: dict[tuple, object] = {}


def clear_fitted() -> None:
    """Forget every fitted model and label table of this process, releasing
    their persisted inputs; the next job fits again."""
    for value in _FITTED.values():
        if isinstance(value, DataFrame):
            value.unpersist()
    _FITTED.clear()


def _cache_key(spark: SparkSession, folder: str, name: str) -> tuple:
    return (spark.sparkContext.applicationId, folder, name)


def model_rows(spark: SparkSession, folder: str, test_share: float = 0.3) -> DataFrame:
    """Distinct order lines with parsed price, label codes and ``is_test``.

    Built once per session and folder and persisted (memory, then disk; a
    lost block is rebuilt from lineage), since every model starts from it.
    Only columns that models read are kept. Two 64-bit hashes of the whole line
    stand for the others, so lines that differ in any column stay apart.
    """
    key = _cache_key(spark, folder, f"model_rows_{test_share}")
    if key not in _FITTED:
        lines, labels = order_lines(spark, folder), ["category", "region", "payment_method"]
        # Hashes pass over nulls, so where they stand is hashed as well.
        whole = [e for c in LINE_COLUMNS for e in (F.col(c), F.isnull(c))]
        hashes = {name: F.xxhash64(F.lit(SEED + i), *whole) for i, name in enumerate(ROW_HASHES, 1)}
        flagged = split_flag(lines, test_share, SEED, LINE_COLUMNS).withColumns(hashes)
        df = flagged.select(*MODEL_COLUMNS, parse_price("price").alias("price"), *labels, "is_test", *ROW_HASHES)
        _FITTED[key] = label_encode(df, labels).drop(*labels).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    return _FITTED[key]


def _fit_lines(spark: SparkSession, rows: DataFrame, features: list[str], label: str, estimator) -> FittedRegression:
    """Fit on the training lines and score the test lines, carrying only the columns that this takes."""
    return fit_and_score(spark, rows.select("item_id", "is_test", *features, label), features, label, estimator)


def _fit(spark, folder, name, build) -> FittedRegression:
    key = _cache_key(spark, folder, name)
    if key not in _FITTED:
        _FITTED[key] = build()
    return _FITTED[key]


# --- least squares ---------------------------------------------------------------

def linear_demand_basic_model(spark: SparkSession, folder: str) -> FittedRegression:
    """Quantity from price and discount; every null, label included, set to the median."""
    def build():
        feats = ["price", "discount_amount"]
        rows = impute_median(model_rows(spark, folder), feats + ["qty_ordered"])
        return _fit_lines(spark, rows, feats, "qty_ordered", linear_estimator("qty_ordered"))
    return _fit(spark, folder, "linear_demand_basic", build)


def linear_demand_model(spark: SparkSession, folder: str) -> FittedRegression:
    """Quantity from price, discount and the category and region codes;
    nulls, label included, set to medians."""
    def build():
        rows = impute_median(model_rows(spark, folder), DEMAND_FEATURES + ["qty_ordered"],
                             to_double=["category_encoded", "region_encoded"])
        return _fit_lines(spark, rows, DEMAND_FEATURES, "qty_ordered",
                          linear_estimator("qty_ordered"))
    return _fit(spark, folder, "linear_demand", build)


def linear_demand_zero_fill_model(spark: SparkSession, folder: str) -> FittedRegression:
    """The four-feature demand model with missing features set to zero and unlabelled rows dropped."""
    def build():
        rows = (model_rows(spark, folder).where(F.col("qty_ordered").isNotNull())
                .na.fill(0, subset=DEMAND_FEATURES))
        return _fit_lines(spark, rows, DEMAND_FEATURES, "qty_ordered",
                          linear_estimator("qty_ordered"))
    return _fit(spark, folder, "linear_demand_zero_fill", build)


def linear_revenue_model(spark: SparkSession, folder: str) -> FittedRegression:
    """Line total from price, discount and stars over all raw sources, nulls set to means, 20% hold-out."""
    def build():
        raw = raw_union(spark, folder)
        flagged = split_flag(raw, 0.2, SEED)
        rows = flagged.select("is_test", parse_price("price").alias("price"),
                              F.col("discount_amount").cast("double"), F.col("stars").cast("double"),
                              F.col("total").cast("double"))
        rows = impute_mean(rows, ["price", "discount_amount", "stars", "total"])
        return fit_and_score(spark, rows, ["price", "discount_amount", "stars"], "total",
                             linear_estimator("total"))
    return _fit(spark, folder, "linear_revenue", build)


def _metrics(f: FittedRegression) -> DataFrame:
    return regression_metrics(f.test_scored, f.label, len(f.features), f.n_train)


def linear_demand_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity from price and discount: hold-out metrics."""
    return _metrics(linear_demand_basic_model(spark, folder))


def linear_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity from price, discount, category and region codes: hold-out
    metrics, coefficients and intercept."""
    f = linear_demand_model(spark, folder)
    return _metrics(f).unionByName(coefficient_rows(spark, f))


def linear_demand_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The four-feature demand model with missing features set to zero."""
    return _metrics(linear_demand_zero_fill_model(spark, folder))


def linear_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Line total from price, discount and stars over the combined sources:
    hold-out metrics, training error, coefficients and intercept."""
    f = linear_revenue_model(spark, folder)
    training = spark.createDataFrame([("mse_train", float(f.model.summary.meanSquaredError))], "metric string, value double")
    return _metrics(f).unionByName(training).unionByName(coefficient_rows(spark, f))


def _test_residuals(f: FittedRegression) -> DataFrame:
    return f.test_scored.select("item_id", F.col(f.label).cast("double").alias("actual"),
                                F.col(PREDICTION_COL).alias("predicted"),
                                (F.col(f.label) - F.col(PREDICTION_COL)).alias("residual"))


def density_curve(df: DataFrame, col: str) -> DataFrame:
    """(point, x, density) of one column on 200 grid points; null density if it is constant."""
    return group_densities(df.withColumn("_all", F.lit(0)), [col], "_all").select("point", "x", "density")


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of the linear demand model's test residuals."""
    return histogram(_test_residuals(linear_demand_model(spark, folder)), "residual", 30)


def residual_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian density of the linear demand model's test residuals."""
    return density_curve(_test_residuals(linear_demand_model(spark, folder)), "residual")


def predicted_vs_actual(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """A seeded sample of test rows with actual and predicted quantity, and
    the label range over all test rows for the identity line."""
    res = _test_residuals(linear_demand_model(spark, folder))
    rng = res.agg(F.min("actual").alias("lo"), F.max("actual").alias("hi")).first()
    picked = sample_rows(res, n, SEED, ["item_id", "actual", "predicted"])
    return picked.select("item_id", "actual", "predicted", "residual",
                         F.lit(rng["lo"]).cast("double").alias("lo"),
                         F.lit(rng["hi"]).cast("double").alias("hi"))


def actual_and_predicted(f: FittedRegression) -> DataFrame:
    """Every test row with its label, prediction and residual, and the range of
    the labels for the identity line."""
    rows = _test_residuals(f)
    ends = rows.agg(F.min("actual").alias("lo"), F.max("actual").alias("hi")).first()
    return rows.withColumns({name: F.lit(ends[name]).cast("double") for name in ("lo", "hi")})


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the demand models' features, to spot those that repeat each other."""
    rows = impute_median(model_rows(spark, folder), ["price", "discount_amount"])
    return correlation_long(rows, DEMAND_FEATURES).select(
        F.col("col_a").alias("feature_a"), F.col("col_b").alias("feature_b"), "r")


# --- forest and boosting -----------------------------------------------------------

def forest_demand_model(spark: SparkSession, folder: str) -> FittedRegression:
    """A 100-tree forest for quantity; missing features set to medians, unlabelled rows dropped."""
    def build():
        rows = model_rows(spark, folder).where(F.col("qty_ordered").isNotNull())
        rows = impute_median(rows, DEMAND_FEATURES, to_double=["category_encoded", "region_encoded"])
        return _fit_lines(spark, rows, DEMAND_FEATURES, "qty_ordered",
                          forest_estimator("qty_ordered", seed=SEED))
    return _fit(spark, folder, "forest_demand", build)


def forest_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest demand model: hold-out metrics."""
    return _metrics(forest_demand_model(spark, folder))


def forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each demand-forest feature, normalized to sum 1, ranked."""
    return feature_importances(spark, forest_demand_model(spark, folder))


def forest_residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of the demand forest's test residuals."""
    return histogram(forest_demand_model(spark, folder).residuals(), "residual", 30)


def forest_residual_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian density of the demand forest's test residuals."""
    return density_curve(forest_demand_model(spark, folder).residuals(), "residual")


def forest_predicted_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against actual quantity for every test row of the demand forest."""
    return actual_and_predicted(forest_demand_model(spark, folder))


def forest_cross_validation(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """R² of a forest fitted on four folds and scored on the fifth, per fold,
    then fold 0 with the mean and population deviation of the five. All folds are
    fitted at once from one prepared copy of the rows."""
    rows = model_rows(spark, folder).where(F.col("qty_ordered").isNotNull())
    rows = impute_median(rows, DEMAND_FEATURES, to_double=["category_encoded", "region_encoded"])
    rows = fold_column(rows, folds, SEED, ROW_HASHES)
    data = in_large_parts(assemble(rows, DEMAND_FEATURES).select("fold", "qty_ordered", FEATURES_COL)).persist(StorageLevel.MEMORY_AND_DISK)

    def score(k: int) -> tuple:
        model = forest_estimator("qty_ordered", seed=SEED).fit(data.where(F.col("fold") != k))
        scored = model.transform(data.where(F.col("fold") == k))
        err = F.col("qty_ordered") - F.col(PREDICTION_COL)
        st = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                        F.var_pop("qty_ordered").alias("v")).first()
        sst = (st["v"] or 0.0) * st["n"]
        return k, (1.0 - st["sse"] / sst) if sst > 0 else None, None, int(st["n"])

    results = list(fit_side_by_side({k: partial(score, k) for k in range(1, folds + 1)}).values())
    data.unpersist()
    scores = [r[1] for r in results if r[1] is not None]
    mean = sum(scores) / len(scores) if scores else None
    sd = (sum((s - mean) ** 2 for s in scores) / len(scores)) ** 0.5 if scores else None
    results.insert(0, (0, mean, sd, sum(r[3] for r in results)))
    return spark.createDataFrame(results, "fold int, r2 double, sd double, n_rows bigint")


def choose_demand_model(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fit the three demand models on one split, compare their errors and save the best.

    Price and quantity are clamped to their interquartile fences as in the prepared
    table; unlabelled rows are dropped. The model with the smallest error on the test
    rows is saved under ``output`` (``demand_models_path`` by default), from where
    ``load_newest_model`` gets it for scoring; it reads the plain feature columns.
    """
    shared_dir(spark)
    rows = cap_iqr(model_rows(spark, folder).where("qty_ordered is not null"), ["price", "qty_ordered"])
    rows = impute_median(rows, ["price", "discount_amount"]).select("is_test", "qty_ordered", *DEMAND_FEATURES)
    rows = in_large_parts(rows).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where("not is_test")
    candidates = {"linear_basic": (["price", "discount_amount"], linear_estimator("qty_ordered")),
                  "linear": (DEMAND_FEATURES, linear_estimator("qty_ordered")),
                  "forest": (DEMAND_FEATURES, forest_estimator("qty_ordered", seed=SEED))}

    def fit(features: list[str], estimator) -> PipelineModel:
        return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol=FEATURES_COL), estimator]).fit(train)

    models = fit_side_by_side({name: partial(fit, *parts) for name, parts in candidates.items()})
    scored = rows
    for name, model in models.items():
        scored = model.transform(scored).drop(FEATURES_COL).withColumnRenamed(PREDICTION_COL, name)
    error = {name: F.col("qty_ordered") - F.col(name) for name in models}
    sums = scored.groupBy("is_test").agg(
        F.count("*").alias("n"), F.var_pop("qty_ordered").alias("spread"),
        *[F.avg(e * e).alias(f"{name}_mse") for name, e in error.items()], *[F.avg(F.abs(e)).alias(f"{name}_mae") for name, e in error.items()]).collect()
    rows.unpersist()
    test, training = ({k: v for r in sums if r.is_test == side for k, v in r.asDict().items()} for side in (True, False))
    root = lambda mse: None if mse is None else mse ** 0.5
    ranked = sorted(models, key=lambda name: (test.get(f"{name}_mse") or 0.0, name))
    save_model(spark, models[ranked[0]], output or demand_models_path(spark))
    table = [(name, place, root(test.get(f"{name}_mse")), test.get(f"{name}_mae"), 1 - test[f"{name}_mse"] / test["spread"] if test.get("spread") else None,
              root(training[f"{name}_mse"]), test.get("n", 0)) for place, name in enumerate(ranked, 1)]
    return spark.createDataFrame(table, "model string, rank int, rmse double, mae double, r2 double, rmse_train double, n_test bigint")


def demand_models_path(spark: SparkSession) -> str:
    """Where chosen demand models are kept, under the shared folder."""
    return f"{shared_dir(spark)}/models/demand"


def boosted_revenue_model(spark: SparkSession, folder: str) -> FittedRegression:
    """Boosted trees for line total from age, quantity, discount, price and
    category code. Price, quantity and total are clamped to their interquartile
    fences first, as in the prepared table; incomplete rows are dropped."""
    def build():
        capped = cap_iqr(model_rows(spark, folder), ["price", "qty_ordered", "total"])
        rows = capped.na.drop(subset=REVENUE_FEATURES + ["total"])
        return _fit_lines(spark, rows, REVENUE_FEATURES, "total",
                          boosting_estimator("total", seed=SEED))
    return _fit(spark, folder, "boosted_revenue", build)


def boosted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted revenue model: hold-out metrics. The features include
    the components of the label, so a high R² is expected."""
    return _metrics(boosted_revenue_model(spark, folder))


def boosted_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each boosted-model feature, normalized to sum 1, ranked."""
    return feature_importances(spark, boosted_revenue_model(spark, folder))


def boosted_residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of the boosted model's test residuals."""
    return histogram(boosted_revenue_model(spark, folder).residuals(), "residual", 30)


def boosted_predicted_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against actual line total for every test row of the boosted model."""
    return actual_and_predicted(boosted_revenue_model(spark, folder))


# --- splits and samples ----------------------------------------------------------------

def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line flagged for the 30% hold-out."""
    return split_flag(order_lines(spark, folder), 0.3, SEED).select("item_id", "status", "is_test")


def sample_lines(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """Seeded sample of n order lines without replacement."""
    return sample_rows(order_lines(spark, folder), n, SEED).select(
        "item_id", "order_id", "qty_ordered", "price", "value", "total", "category",
        "discount_amount", "region", "payment_method")


def scatter_points(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """Seeded sample of (price, discount, quantity) points."""
    df = (order_lines(spark, folder)
          .select("item_id", parse_price("price").alias("price"), "discount_amount", "qty_ordered")
          .na.drop())
    return sample_rows(df, n, SEED)


# --- segmentation ------------------------------------------------------------------------

def segment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order lines with the eight segmentation features, complete."""
    return model_rows(spark, folder).na.drop(subset=SEGMENT_FEATURES)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of the eight segmentation features."""
    z, _ = standardize(segment_rows(spark, folder), SEGMENT_FEATURES)
    return z.select("item_id", *[F.col("z_" + c) for c in SEGMENT_FEATURES])


def kmeans_labels(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Segmentation rows with their cluster, fitted once per session and folder."""
    key = _cache_key(spark, folder, f"kmeans_{k}")
    if key not in _FITTED:
        labelled, _ = segment(segment_rows(spark, folder), SEGMENT_FEATURES, k, SEED, 300)
        _FITTED[key] = labelled
    return _FITTED[key]


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every eligible order line with its cluster (0 to 3)."""
    return kmeans_labels(spark, folder).select(
        "item_id", "status", "qty_ordered", "price", "value", "total", "category_encoded",
        "discount_amount", "region_encoded", "payment_method_encoded", "cluster")


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10."""
    return elbow(spark, segment_rows(spark, folder), SEGMENT_FEATURES, list(range(1, 11)), SEED, 300)


def cluster_feature_densities(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """A smoothed density of every feature in each cluster, for the pair plot.

    The plot's scatter panels read all labelled rows, which are written to
    ``output``, a new folder by default.
    """
    labelled = kmeans_labels(spark, folder)
    labelled.select("item_id", *SEGMENT_FEATURES, "cluster").write.parquet(output or fresh_path(spark, "cluster-points"))
    return group_densities(labelled, SEGMENT_FEATURES, "cluster").select(
        F.col("column_name").alias("feature"), F.col("group").cast("int").alias("cluster"), "point", "x", "density")


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size and unscaled feature means per cluster."""
    lab = kmeans_labels(spark, folder)
    return lab.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.avg(c).cast("double").alias(c) for c in SEGMENT_FEATURES])


def cluster_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Segmented lines per (category code, cluster)."""
    lab = kmeans_labels(spark, folder)
    return lab.groupBy("category_encoded", "cluster").agg(F.count(F.lit(1)).alias("rows"))


def cluster_category_means(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled feature means per (category code, cluster)."""
    lab = kmeans_labels(spark, folder)
    feats = [c for c in SEGMENT_FEATURES if c != "category_encoded"]
    return lab.groupBy("category_encoded", "cluster").agg(
        *[F.avg(c).cast("double").alias(c) for c in feats])


def cluster_category_pivot(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Mean total per category code (rows) and cluster (columns c0..c{k-1})."""
    lab = kmeans_labels(spark, folder, k)
    wide = lab.groupBy("category_encoded").pivot("cluster", list(range(k))).agg(F.avg("total"))
    return wide.select("category_encoded", *[F.col(str(i)).cast("double").alias(f"c{i}") for i in range(k)])


def product_segments(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Each product's most frequent cluster among its segmented order lines (the
    lower number on a tie), with that cluster's share of the lines."""
    members = F.array(*[F.count_if(F.col("cluster") == i) for i in range(k)])
    products = kmeans_labels(spark, folder, k).where("sku is not null").groupBy("sku").agg(
        F.count("*").alias("lines"), sum_or_zero("total").alias("total_sales"), members.alias("members"))
    most = F.array_max("members")
    return products.select("sku", "lines", "total_sales",
                           (F.array_position("members", most) - 1).cast("int").alias("cluster"),
                           (most / F.col("lines")).alias("cluster_share"))
