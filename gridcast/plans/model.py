"""Price-direction classifier: labels, features, scaling, split, oversampling,
two boosted-tree models, their combination and the evaluation metrics.

The series is the mean price of three zones (Germany/Luxembourg, Belgium,
France) per start. Each move is labelled 0 (flat), 1 (up) or 2 (down) at a 5%
threshold. The default feature set contains the one-row percent change, which
restates the label: high accuracy is expected and only checks the wiring. The
leak-free variant labels the next move, splits by time and fits scaling on the
training rows only.

Class codes are treated as quantities by the metrics, as the job defines
them: the mean absolute error is on codes, the combination of two models is
their rounded mean (flat and down average to up), and "extreme accuracy" is
the recall of any non-flat class in either direction.
"""

from __future__ import annotations

import hashlib
import logging
import math

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timeparse import week_ending
from gridcast.operators.features import movement_label, percent_change
from gridcast.operators.impute import Bounds, fit_bounds, minmax_scale
from gridcast.operators.neighbours import smote
from gridcast.operators.ordering import number_rows
from gridcast.operators.resample import resample_means
from gridcast.operators.series import BlockedSeries
from gridcast.plans.common import MODEL_ZONE_CODES, job_folder, output_root, prices, zone_ids

logger = logging.getLogger(__name__)

FEATURES = ("rolling_mean_24", "price_change_1", "lag_1")
LABEL = "price_movement"
SEED = 42


def finite_or_zero(c) -> Column:
    """NULL, NaN and infinities become 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def average_price_series(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the present prices of the model zones per distinct start."""
    ids = zone_ids(spark, root, MODEL_ZONE_CODES)
    p = prices(spark, root).where(F.col("zone_id").isin(*ids))
    return p.groupBy("start").agg(F.avg("price_eur_mwh").alias("avg_price"))


def full_mean(value: str, frame) -> Column:
    """Mean over the frame, only when every one of its n rows holds a value."""
    return F.when(F.count(F.col(value)).over(frame[1]) == frame[0],
                  F.avg(F.col(value)).over(frame[1]))


def labelled_rows(series: DataFrame, keys=(), order: str = "start", value: str = "avg_price",
                  rolling: tuple[int, ...] = (24,)) -> DataFrame:
    """Per series row: the forward-filled one-row change, its label, the previous
    value, and for each n in ``rolling`` the trailing n-row mean that needs n
    present values (``rolling_mean_<n>``)."""
    s = BlockedSeries(series, keys, order, lookback=max(rolling) - 1)
    f = s.forward_fill(s.frame, value, "_filled")
    w = s.window
    change = percent_change(F.col("_filled"), F.lag("_filled", 1).over(w), scale=1.0)
    f = f.select("*", change.alias("change"), F.lag(value, 1).over(w).alias("lag_1"),
                 *[full_mean(value, (n, s.trailing(n))).alias(f"rolling_mean_{n}")
                   for n in rolling]).drop("_filled")
    f = f.withColumn("label", movement_label(F.col("change")))
    return s.finish(f)


def price_movement_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label of each hourly move of the three-zone average price."""
    r = labelled_rows(average_price_series(spark, root))
    return r.select("start", "avg_price", "change", "label")


def model_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Hourly features (24-row mean, one-row percent change, previous price) with
    the label; missing and non-finite features are 0."""
    r = labelled_rows(average_price_series(spark, root))
    return _features(r)


def _features(r: DataFrame) -> DataFrame:
    return r.select("start", finite_or_zero("rolling_mean_24").alias("rolling_mean_24"),
                    finite_or_zero(F.col("change") * 100.0).alias("price_change_1"),
                    finite_or_zero("lag_1").alias("lag_1"), F.col("label").alias(LABEL))


def period_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily and weekly average price of the model zones, empty periods as NULL:
    ``grain, period, avg_price``."""
    ids = zone_ids(spark, root, MODEL_ZONE_CODES)
    p = prices(spark, root).where(F.col("zone_id").isin(*ids))
    out = []
    for grain, bucket, unit in (("daily", F.to_date("start"), "day"),
                                ("weekly", week_ending("start"), "week")):
        zm = p.groupBy("zone_id", bucket.cast("timestamp_ntz").alias("_t")).agg(
            F.avg("price_eur_mwh").alias("zone_mean"))
        pm = zm.groupBy("_t").agg(F.avg("zone_mean").alias("avg_price"))
        full = resample_means(pm, [], "_t", ["avg_price"], unit, "_t")
        out.append(full.select(F.lit(grain).alias("grain"), F.to_date("_t").alias("period"),
                               "avg_price"))
    return out[0].unionByName(out[1])


def daily_weekly_training_tables(spark: SparkSession, root: str) -> DataFrame:
    """Daily (7-period mean) and weekly (4-period mean) feature tables with labels."""
    pp = period_prices(spark, root).withColumn("_t", F.col("period").cast("timestamp_ntz"))
    r = labelled_rows(pp, keys=["grain"], order="_t", rolling=(7, 4))
    rm = F.when(F.col("grain") == "daily", F.col("rolling_mean_7")).otherwise(
        F.col("rolling_mean_4"))
    return r.select("grain", "period", "avg_price", finite_or_zero(rm).alias("rolling_mean"),
                    F.col("label").alias(LABEL))


def scale_table(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Min-max scale the features with fitted bounds; a constant feature is 0."""
    return minmax_scale(df, bounds, constant=0.0)


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Hourly features min-max scaled over the whole table (constant feature 0).

    The bounds are saved, to scale new rows alike."""
    t = model_training_table(spark, root)
    bounds = fit_bounds(t, FEATURES)
    save_bounds(spark, job_folder(spark, root, "feature_bounds"), bounds)
    return scale_table(t, bounds)


def _hash_order(seed: int, key: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))


def test_quotas(counts: dict, test_size: float = 0.2) -> dict:
    """Test rows per class: ``ceil(test_size * n)`` in all, shared in proportion
    to class sizes by largest remainder (ties to the smaller class code)."""
    n = sum(counts.values())
    total = math.ceil(test_size * n - 1e-9)
    exact = {c: total * m / n for c, m in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    rest = total - sum(quota.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))[:rest]:
        quota[c] += 1
    return quota


def stratified_split_rows(df: DataFrame, label: str = LABEL, key: str = "start",
                          test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """Add ``is_test``: a class-proportional shuffled split with exact quotas.

    Rows of each class are ranked by a seeded hash of their key (with a
    distributed sort, so a large class is spread over many tasks) and the
    first quota rows of each class are test rows.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    single = [c for c, m in counts.items() if m < 2]
    if single:
        raise ValueError(f"classes {single} have a single row and cannot be split")
    quota = test_quotas(counts, test_size)
    ranked = number_rows(df.withColumn("_h", _hash_order(seed, key)), [F.col("_h")],
                         keys=[label], name="_r")
    q = F.create_map(*[x for c, m in quota.items() for x in (F.lit(c), F.lit(m))])
    return ranked.withColumn("is_test", F.col("_r") <= q[F.col(label)]).drop("_h", "_r")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Shuffled class-proportional 80/20 split of the hourly rows, seed 42."""
    return stratified_split_rows(scale_features(spark, root)).select("start", LABEL, "is_test")


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Training rows plus synthetic rows that balance the classes."""
    split = stratified_split_rows(scale_features(spark, root))
    return smote(split.where(~F.col("is_test")), FEATURES, LABEL, k=5, seed=SEED)


def primary_classifier() -> OneVsRest:
    """Boosted trees with 100 rounds, rate 0.1, depth 4 (at most 16 leaves, within
    a 31-leaf budget) and at least 20 rows per leaf, one tree set per class."""
    gbt = GBTClassifier(maxIter=100, stepSize=0.1, maxDepth=4, minInstancesPerNode=20,
                        maxBins=255, seed=SEED, labelCol="label", featuresCol="features")
    return OneVsRest(classifier=gbt, labelCol="label", featuresCol="features", parallelism=3)


def secondary_classifier() -> OneVsRest:
    """Boosted trees with 100 rounds, rate 0.3 and depth 6, one tree set per class."""
    gbt = GBTClassifier(maxIter=100, stepSize=0.3, maxDepth=6, maxBins=256, seed=SEED,
                        labelCol="label", featuresCol="features")
    return OneVsRest(classifier=gbt, labelCol="label", featuresCol="features", parallelism=3)


def fit_classifier(train: DataFrame, classifier: OneVsRest) -> PipelineModel:
    """Assemble the features and fit the classifier on cached training rows."""
    data = train.select(*FEATURES, F.col(LABEL).cast("double").alias("label")).persist()
    try:
        pipe = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                                classifier])
        return pipe.fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, rows: DataFrame, out: str) -> DataFrame:
    """Predicted class code of each row as ``out``."""
    p = model.transform(rows)
    keep = [c for c in rows.columns]
    return p.select(*keep, F.col("prediction").cast("int").alias(out))


def combine(a: Column, b: Column) -> Column:
    """Mean of two class codes rounded half to even: (0,1)->0, (1,2)->2, (0,2)->1."""
    return F.bround((a + b) / 2.0, 0).cast("int")


def evaluation_metrics(df: DataFrame, y: str, p: str) -> DataFrame:
    """Accuracy, MAE, RMSE, volatility capture and extreme-move accuracy in one
    aggregation."""
    yc, pc = F.col(y).cast("double"), F.col(p).cast("double")
    g = df.agg(F.avg((yc == pc).cast("double")).alias("accuracy"),
               F.avg(F.abs(yc - pc)).alias("mae"),
               F.sqrt(F.avg(F.pow(yc - pc, 2))).alias("rmse"),
               F.stddev_pop(yc).alias("_sy"), F.stddev_pop(pc).alias("_sp"),
               F.count_if(F.abs(yc) > 0.15).alias("_ne"),
               F.count_if((F.abs(yc) > 0.15) & (F.abs(pc) > 0.15)).alias("_hit"))
    vc = F.when(F.coalesce(F.col("_sy"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        1.0 - F.abs(F.col("_sy") - F.col("_sp")) / F.col("_sy"))
    ex = F.coalesce(F.try_divide(F.col("_hit").cast("double"), F.col("_ne")), F.lit(0.0))
    return g.select("accuracy", "mae", "rmse", vc.alias("volatility_capture"),
                    ex.alias("extreme_accuracy"))


def persistence_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The five metrics for the forecast "this hour moves like the previous hour"."""
    lab = price_movement_labels(spark, root)
    s = BlockedSeries(lab, [], "start", lookback=1)
    f = s.frame.withColumn("p", F.coalesce(F.lag("label", 1).over(s.window), F.lit(0)))
    return evaluation_metrics(s.finish(f), "label", "p")


def _model_dir(spark: SparkSession, root: str, variant: str) -> str:
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/price_direction/{variant}-{digest}"


class TrainedJob:
    """Outputs of one training run: scaled rows, split, models and bounds."""

    def __init__(self, rows: DataFrame, test: DataFrame, bounds: Bounds,
                 primary: PipelineModel, secondary: PipelineModel, path: str):
        self.rows, self.test, self.bounds = rows, test, bounds
        self.primary, self.secondary, self.path = primary, secondary, path


def save_models(spark: SparkSession, path: str, primary: PipelineModel,
                secondary: PipelineModel, bounds: Bounds) -> None:
    """Persist both models and the feature bounds (bounds last, as completion mark)."""
    primary.write().overwrite().save(f"{path}/primary")
    secondary.write().overwrite().save(f"{path}/secondary")
    save_bounds(spark, f"{path}/bounds", bounds)


def save_bounds(spark: SparkSession, path: str, bounds: Bounds) -> None:
    """Write each feature's minimum and maximum."""
    spark.createDataFrame(bounds.to_rows(), "feature string, low double, high double") \
        .coalesce(1).write.mode("overwrite").parquet(path)


def load_models(spark: SparkSession, path: str):
    """The two saved models and the saved bounds."""
    bounds = Bounds.from_rows(spark.read.parquet(f"{path}/bounds").collect())
    return PipelineModel.load(f"{path}/primary"), PipelineModel.load(f"{path}/secondary"), bounds


def _train(spark: SparkSession, root: str, leak_free: bool,
           which: tuple[str, ...] = ("primary", "secondary")) -> TrainedJob:
    r = labelled_rows(average_price_series(spark, root))
    if leak_free:
        r = _with_next_label(r)
        table = _features(r.where(F.col("next_label").isNotNull())
                          .withColumn("label", F.col("next_label")))
        n = table.count()
        cut = int(math.floor(0.8 * n))
        ordered = number_rows(table, [F.col("start")], name="_i")
        split = ordered.withColumn("is_test", F.col("_i") > cut).drop("_i")
        bounds = fit_bounds(split.where(~F.col("is_test")), FEATURES)
        scaled = scale_table(split, bounds)
    else:
        table = _features(r)
        bounds = fit_bounds(table, FEATURES)
        scaled = stratified_split_rows(scale_table(table, bounds))
    scaled = scaled.checkpoint(eager=True)
    train = smote(scaled.where(~F.col("is_test")), FEATURES, LABEL, k=5, seed=SEED)
    train = train.checkpoint(eager=True)
    primary = fit_classifier(train, primary_classifier()) if "primary" in which else None
    secondary = fit_classifier(train, secondary_classifier()) if "secondary" in which else None
    path = _model_dir(spark, root, "leak_free" if leak_free else "default")
    if primary is not None and secondary is not None:
        save_models(spark, path, primary, secondary, bounds)
    else:
        for name, m in (("primary", primary), ("secondary", secondary)):
            if m is not None:
                m.write().overwrite().save(f"{path}/{name}-only")
    return TrainedJob(scaled, scaled.where(F.col("is_test")), bounds, primary, secondary, path)


def _with_next_label(r: DataFrame) -> DataFrame:
    """Add ``next_label``, the label of the following row (NULL for the last)."""
    numbered = number_rows(r, [F.col("start")], name="_i")
    nxt = numbered.select((F.col("_i") - 1).alias("_i"), F.col("label").alias("next_label"))
    return numbered.join(nxt, "_i", "left").drop("_i")


def _test_predictions(job: TrainedJob) -> DataFrame:
    t = job.test.select("start", LABEL, *FEATURES)
    a = predict(job.primary, t, "prediction_a")
    b = predict(job.secondary, a, "prediction_b")
    return b.select("start", LABEL, "prediction_a", "prediction_b",
                    combine(F.col("prediction_a"), F.col("prediction_b")).alias("prediction"))


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """The default training job: five metrics of the combined prediction on the
    test rows. Saves both models with the feature bounds, and prepares and
    writes the daily and weekly tables as well (they are not trained on). A table
    with a class of a single row cannot be split; it is written whole and logged."""
    job = _train(spark, root, leak_free=False)
    for grain in ("daily", "weekly"):
        t = daily_weekly_training_tables(spark, root).where(F.col("grain") == grain)
        t = t.select(F.col("period").alias("start"), "rolling_mean", LABEL)
        counts = {r[0]: r[1] for r in t.groupBy(LABEL).count().collect()}
        scaled = minmax_scale(t, fit_bounds(t, ["rolling_mean"]), constant=0.0)
        scaled.write.mode("overwrite").parquet(f"{job.path}/prepared_{grain}")
        if counts and min(counts.values()) >= 2:
            stratified_split_rows(scaled).write.mode("overwrite").parquet(f"{job.path}/split_{grain}")
        else:
            logger.warning("The %s table has a class of one row or none and cannot be split: %s", grain, counts)
    return evaluation_metrics(_test_predictions(job), LABEL, "prediction")


def train_and_evaluate_leak_free(spark: SparkSession, root: str) -> DataFrame:
    """Leak-free job: next-move label, chronological 80/20 split, scaling fitted on
    training rows; five metrics on the test rows."""
    job = _train(spark, root, leak_free=True)
    return evaluation_metrics(_test_predictions(job), LABEL, "prediction")


def _job(spark: SparkSession, root: str, which=("primary", "secondary")) -> TrainedJob:
    return _train(spark, root, leak_free=False, which=which)


def train_primary_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Test-row predictions of the first boosted-tree model (model saved)."""
    job = _job(spark, root, ("primary",))
    return predict(job.primary, job.test.select("start", LABEL, *FEATURES), "prediction") \
        .select("start", LABEL, "prediction")


def train_secondary_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Test-row predictions of the second boosted-tree model (model saved)."""
    job = _job(spark, root, ("secondary",))
    return predict(job.secondary, job.test.select("start", LABEL, *FEATURES), "prediction") \
        .select("start", LABEL, "prediction")


def predict_price_movement(spark: SparkSession, root: str) -> DataFrame:
    """Both models' test predictions and their rounded-mean combination."""
    return _test_predictions(_job(spark, root))


def score_with_saved_models(spark: SparkSession, root: str) -> DataFrame:
    """Score every hour with the saved models and bounds, without refitting
    (the training job runs first when nothing is saved yet)."""
    path = _model_dir(spark, root, "default")
    try:
        spark.read.parquet(f"{path}/bounds")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        _train(spark, root, leak_free=False)
    primary, secondary, bounds = load_models(spark, path)
    rows = scale_table(model_training_table(spark, root), bounds)
    a = predict(primary, rows, "prediction_a")
    b = predict(secondary, a, "prediction_b")
    return b.select("start", "prediction_a", "prediction_b",
                    combine(F.col("prediction_a"), F.col("prediction_b")).alias("prediction"))


# Reference SQL (DuckDB) stating what the label and feature queries return.

def _sql():
    from gridcast.plans.sqlparts import PRICES, pct
    h = f"""(SELECT start, avg(price_eur_mwh) AS avg_price FROM {PRICES} p
            WHERE zone_id IN (SELECT zone_id FROM zones WHERE zone_code IN ('DE-LU', 'BE', 'FR'))
            GROUP BY start)"""
    lab = f"""(SELECT start, avg_price, change,
              CAST(CASE WHEN change > 0.05 THEN 1 WHEN change < -0.05 THEN 2 ELSE 0 END AS INT) AS label,
              CASE WHEN count(avg_price) OVER (ORDER BY start ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24
                   THEN avg(avg_price) OVER (ORDER BY start ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END
                AS rm24,
              lag(avg_price) OVER (ORDER BY start) AS lag1
       FROM (SELECT *, {pct('f', 'lag(f) OVER (ORDER BY start)', '1')} AS change FROM (
             SELECT *, last_value(avg_price IGNORE NULLS) OVER (ORDER BY start
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM {h} h0) h1) h2)"""

    def z(c):
        return f"CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN 0.0 ELSE {c} END"

    return {
        "price_movement_labels": f"SELECT start, avg_price, change, label FROM {lab} l",
        "model_training_table": f"""
SELECT start, {z('rm24')} AS rolling_mean_24, {z('change * 100')} AS price_change_1,
       {z('lag1')} AS lag_1, label AS price_movement FROM {lab} l""",
        "persistence_baseline_metrics": f"""
WITH r AS (SELECT CAST(label AS DOUBLE) AS y,
                  CAST(coalesce(lag(label) OVER (ORDER BY start), 0) AS DOUBLE) AS p FROM {lab} l),
s AS (SELECT avg(CAST(y = p AS DOUBLE)) AS accuracy, avg(abs(y - p)) AS mae,
             sqrt(avg((y - p) * (y - p))) AS rmse, stddev_pop(y) AS sy, stddev_pop(p) AS sp,
             count(*) FILTER (WHERE abs(y) > 0.15) AS ne,
             count(*) FILTER (WHERE abs(y) > 0.15 AND abs(p) > 0.15) AS hit FROM r)
SELECT accuracy, mae, rmse, CASE WHEN sy = 0 THEN 0.0 ELSE 1 - abs(sy - sp) / sy END AS volatility_capture,
       CASE WHEN ne = 0 THEN 0.0 ELSE hit / ne END AS extreme_accuracy FROM s""",
    }


REFERENCE_SQL = _sql()
