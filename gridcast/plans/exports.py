"""Stage jobs over exports: refine (parse times, drop undated rows, order) and
transform (impute and scale), for one dataset or a whole set of them.

Each dataset is its own Spark job with its own schema; a set of datasets is a
loop over datasets on the driver, never over rows.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numbers import is_plain_number, nan_to_null
from gridcast.functions.timeparse import parse_export_timestamp, parse_interval_time
from gridcast.operators.impute import null_counts
from gridcast.operators.ordering import number_rows
from gridcast.operators.transform import FittedTransform
from gridcast.plans import sqlparts
from gridcast.plans.common import job_folder
from gridcast.plans.outages import SERIES, series_columns
from gridcast.plans.quality import MISSING_TOKENS
from gridcast.sources.tables import FEEDS, read_table

logger = logging.getLogger(__name__)

# Datasets of the stage jobs, with the label pattern of their time columns.
INTERVAL_DATASETS = ("zone_prices", "load_actual", "load_forecast", "generation_actual",
                     "generation_forecast", "border_flows", "scheduled_exchanges",
                     "balancing_energy")
DATE_DATASETS = ("operator_costs", "installed_capacity")
ALL_DATASETS = INTERVAL_DATASETS + DATE_DATASETS


def time_columns(df: DataFrame) -> list[str]:
    """Text columns whose lower-cased name contains ``date`` or ``time``."""
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() == "string"
            and ("date" in f.name.lower() or "time" in f.name.lower())]


def parse_times(df: DataFrame, date_only: bool = False,
                nan_as_null: bool = False) -> tuple[DataFrame, list[str]]:
    """Parse the time columns in place; optionally NaN measures become NULL."""
    tcols = time_columns(df)
    parse = parse_export_timestamp if date_only else parse_interval_time
    out = []
    for f in df.schema.fields:
        if f.name in tcols:
            out.append(parse(f.name).alias(f.name))
        elif nan_as_null and f.dataType.typeName() == "double":
            out.append(nan_to_null(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out), tcols


def drop_undated(df: DataFrame, tcols: list[str]) -> DataFrame:
    """Drop rows whose time columns are all missing (none when there are none)."""
    return df.na.drop("all", subset=tcols) if tcols else df


def refined(df: DataFrame, date_only: bool = False, nan_as_null: bool = True) -> DataFrame:
    """Refined form of an export: times parsed, undated rows dropped."""
    parsed, tcols = parse_times(df, date_only, nan_as_null)
    return drop_undated(parsed, tcols)


def refine_export(spark: SparkSession, root: str) -> DataFrame:
    """Refine the actual-load export: parse the time columns, drop undated rows,
    number the rows by time, write the refined table and its null audit."""
    raw = read_table(spark, root, "load_actual")
    parsed, tcols = parse_times(raw, nan_as_null=True)
    out = job_folder(spark, root, "refine_load_actual")
    null_counts(parsed, tcols).write.mode("overwrite").parquet(f"{out}/null_audit")
    kept = drop_undated(parsed, tcols)
    order = [F.col("start_date").asc_nulls_last(), F.col("end_date").asc_nulls_last(),
             F.col("published_at").asc_nulls_last(), F.col("area_id").asc_nulls_last()]
    numbered = number_rows(kept, order, name="position")
    cols = ["position", "area_id", "start_date", "end_date", "total_grid_load_mwh",
            "residual_load_mwh", "pumped_storage_mwh", "published_at"]
    result = numbered.select(*cols)
    if not result.isEmpty():
        result.write.mode("overwrite").parquet(f"{out}/refined_load_actual")
        return spark.read.parquet(f"{out}/refined_load_actual")
    return result


def refine_all_exports(spark: SparkSession, root: str) -> DataFrame:
    """Refine every dataset on its own and write ``refined_<name>``; report a status
    per dataset. An unreadable dataset stops the job."""
    out = job_folder(spark, root, "refine_all")
    return spark.createDataFrame(_refine_all(spark, root, out),
                                 "dataset string, status string, rows_in bigint, rows_out bigint")


def _refine_all(spark: SparkSession, root: str, out: str) -> list[tuple]:
    report = []
    for name in ALL_DATASETS:
        raw = read_table(spark, root, name)
        rows_in = raw.count()
        ref = refined(raw, date_only=name in DATE_DATASETS, nan_as_null=False)
        # The refined rows are a projection and filter of the scan: a probe
        # for one row is cheap, and the written table's count comes from its
        # file footers, so the rows are computed once, by the write.
        if ref.isEmpty():
            report.append((name, "skipped_empty", rows_in, 0))
        else:
            path = f"{out}/refined_{name}"
            ref.write.mode("overwrite").parquet(path)
            report.append((name, "written", rows_in, spark.read.parquet(path).count()))
    return report


def infer_numeric(df: DataFrame, columns: list[str]) -> list[str]:
    """Text columns among ``columns`` whose every non-missing cell is a plain number."""
    if not columns:
        return []
    checks = [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*MISSING_TOKENS)
                         & ~is_plain_number(c)).alias(c) for c in columns]
    row = df.agg(*checks).first()
    return [c for c in columns if row[c] == 0]


def transformed(df: DataFrame, keep: tuple[str, ...] = (), scale: bool = True) -> DataFrame:
    """Impute and, unless ``scale`` is off, scale a refined table.

    Numeric measures (not ids, not times, not ``keep``) take their exact median
    in empty cells and are then min-max scaled over the whole table, a
    constant column becoming NULL; NaN counts as an empty cell; text columns that hold only plain numbers
    count as numeric; other text columns take their most frequent value
    (smallest on ties) in empty cells.
    """
    df = df.select(*[nan_to_null(f.name).alias(f.name) if f.dataType.typeName() in ("double", "float")
                     else F.col(f.name) for f in df.schema.fields])
    fields = df.schema.fields
    skip = set(keep) | {f.name for f in fields if f.name.endswith("_id")}
    skip |= {f.name for f in fields if f.dataType.typeName() in ("timestamp", "timestamp_ntz",
                                                                "date")}
    text = [f.name for f in fields if f.dataType.typeName() == "string" and f.name not in skip]
    numeric_text = infer_numeric(df, text)
    if numeric_text:
        df = df.select(*[F.col(c).try_cast("double").alias(c) if c in numeric_text else F.col(c)
                         for c in df.columns])
        text = [c for c in text if c not in numeric_text]
    numeric = [f.name for f in df.schema.fields
               if f.name not in skip and f.dataType.typeName() in ("double", "float", "integer",
                                                                   "long", "short")]
    present = df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns])
    return FittedTransform.fit(present, numeric, text).apply(present, scale)


def transform_export(spark: SparkSession, root: str) -> DataFrame:
    """Impute and min-max scale the refined actual-load table; write it as
    ``transformed_refined_load_actual``."""
    ref = refine_export(spark, root).drop("position")
    out = job_folder(spark, root, "transform_load_actual")
    t = transformed(ref, keep=("published_at",))
    t.write.mode("overwrite").parquet(f"{out}/transformed_refined_load_actual")
    return spark.read.parquet(f"{out}/transformed_refined_load_actual")


def transform_cost_export(spark: SparkSession, root: str) -> DataFrame:
    """Transform the monthly cost export: amounts stay text (they hold thousands
    commas or '-'), empty cells take the column's most frequent text."""
    raw = read_table(spark, root, "operator_costs")
    return transformed(refined(raw, date_only=True, nan_as_null=False))


def transform_all_exports(spark: SparkSession, root: str) -> DataFrame:
    """Transform every refined dataset, writing ``transformed_refined_<name>``;
    a dataset that fails is reported and the others continue."""
    out = job_folder(spark, root, "transform_all")
    _refine_all(spark, root, out)
    report = []
    for name in ALL_DATASETS:
        try:
            ref = spark.read.parquet(f"{out}/refined_{name}")
            t = transformed(ref)
            t.write.mode("overwrite").parquet(f"{out}/transformed_refined_{name}")
            rows = spark.read.parquet(f"{out}/transformed_refined_{name}").count()
            report.append((name, "written", rows))
        except Exception:
            logger.exception("Transforming %s failed", name)
            report.append((name, "failed", 0))
    return spark.createDataFrame(report, "dataset string, status string, rows bigint")


def fit_feed_transforms(spark: SparkSession, root: str, before: str) -> None:
    """Fit and save the fill values and bounds of every interval feed, from rows published before a UTC time."""
    for name in INTERVAL_DATASETS:
        known = refined(read_table(spark, root, name).where(F.col("published_at") < F.lit(before).cast("timestamp_ntz")))
        FittedTransform.fit(known, FEEDS[name].measures).save(spark, f"{job_folder(spark, root, 'feed_transforms')}/{name}")


def apply_saved_transform(spark: SparkSession, root: str, since: str = "2024-10-28 00:00:00") -> DataFrame:
    """Feed rows published from ``since`` on, filled and scaled with what earlier rows have taught.

    One row per feed row and measure, with the scaled value and the value in its own unit.
    """
    fit_feed_transforms(spark, root, since)
    parts = []
    for name in INTERVAL_DATASETS:
        fitted = FittedTransform.load(spark, f"{job_folder(spark, root, 'feed_transforms')}/{name}")
        new = refined(read_table(spark, root, name).where(F.col("published_at") >= F.lit(since).cast("timestamp_ntz")))
        measures = list(FEEDS[name].measures)
        scaled = fitted.apply(new)
        # Both forms of a measure in one row, so that they need no join.
        both = fitted.restore(scaled.withColumns({f"{m}_scaled": F.col(m) for m in measures}))
        parts.append(both.select(
            F.lit(name).alias("dataset"), *series_columns(name), F.col("start_date").alias("start"), "published_at",
            F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_scaled").alias("scaled"), F.col(m).alias("restored")) for m in measures]))))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) stating what the refine step returns.

def _refine_sql() -> str:
    from gridcast.plans.sqlparts import num, ts
    return f"""
SELECT row_number() OVER (ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST,
         published_at ASC NULLS LAST, area_id ASC NULLS LAST) AS position, * FROM (
  SELECT area_id, {ts('start_date')} AS start_date, {ts('end_date')} AS end_date,
         {num('total_grid_load_mwh')} AS total_grid_load_mwh, {num('residual_load_mwh')} AS residual_load_mwh,
         {num('pumped_storage_mwh')} AS pumped_storage_mwh, published_at FROM load_actual)
WHERE start_date IS NOT NULL OR end_date IS NOT NULL"""


REFINE_EXPORT_SQL = _refine_sql()


def _saved_transform_sql(since: str = "2024-10-28 00:00:00") -> str:
    names = {"counterpart_zone_id": "zone_id"}
    parts = []
    for name in INTERVAL_DATASETS:
        spec = FEEDS[name]
        given = {names.get(k, k): k for k in spec.keys}
        keys = ", ".join(f"{given.get(k, 'NULL')} AS {k}" for k in SERIES[1:])
        dated = f"({sqlparts.ts('start_date')} IS NOT NULL OR {sqlparts.ts('end_date')} IS NOT NULL)"
        for m in spec.measures:
            parts.append(f"""SELECT '{name}' AS dataset, {keys}, {sqlparts.ts('start_date')} AS start, published_at, '{m}' AS measure,
  CASE WHEN hi > lo THEN (coalesce({sqlparts.num(m)}, mid) - lo) / (hi - lo) END AS scaled, CASE WHEN hi > lo THEN coalesce({sqlparts.num(m)}, mid) END AS restored
FROM {name}, (SELECT median({sqlparts.num(m)}) AS mid, min({sqlparts.num(m)}) AS lo, max({sqlparts.num(m)}) AS hi FROM {name}
  WHERE {dated} AND published_at < '{since}') WHERE {dated} AND published_at >= '{since}'""")
    return " UNION ALL ".join(parts)


APPLY_SAVED_TRANSFORM_SQL = _saved_transform_sql()
