"""Finalized tables that follow late publications without being built anew.

The tables keep, beside their hourly, daily and weekly grains, the median of every column and
the prices they were built from. A refresh looks up which areas got new rows and since when.
Only from there on does it join the feeds again, with the kept prices before as look-back for
the row windows. Of the periods worked out so, those that differ are put in place, and only
the partitions that hold them are written.

Every step can be repeated: a refresh compares with what the tables hold, so one that was
stopped halfway leaves the rest for the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timeparse import parse_interval_time
from gridcast.operators.impute import Bounds, exact_medians, fill_values
from gridcast.operators.ordering import ensure_checkpoint_dir
from gridcast.operators.resample import bucket_of, resample_means
from gridcast.operators.transform import FittedTransform
from gridcast.plans.areas import JOINED_FEEDS, join_area_feeds, with_features, with_imbalance
from gridcast.plans.common import area_zones, job_folder
from gridcast.sources.tables import read_table

GRAINS = ("hour", "day", "week")
# Rows that the longest row window looks back on.
LOOK_BACK = 167
CUT_OFF = "2024-10-28 00:00:00"


def _partition(grain: str, period: str) -> Column:
    """What a table's rows are written by: hours by day, longer periods by month."""
    return F.date_format(period, "yyyy-MM-dd" if grain in ("hour", "prices") else "yyyy-MM")


def _write(rows: DataFrame, path: str, grain: str, period: str) -> None:
    """Write ``rows`` in place of the partitions they belong to; the others stay as they are."""
    _dealt(rows, grain, period).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


def _dealt(rows: DataFrame, grain: str, period: str) -> DataFrame:
    """Rows with their ``part``, in order of it; a part with many areas is spread over several tasks and files."""
    return rows.withColumn("part", _partition(grain, period)).repartitionByRange("part", "area_id")


def _grains(rows: DataFrame) -> dict[str, DataFrame]:
    measures = [c for c in rows.columns if c not in ("area_id", "start")]
    return {grain: resample_means(rows, ["area_id"], "start", measures, grain, "period") for grain in GRAINS}


def build_tables(spark: SparkSession, root: str, folder: str, before: str | None = None) -> None:
    """Write all tables from the feed rows published before a UTC time, and keep the medians."""
    ensure_checkpoint_dir(spark)
    known = (lambda rows: rows.where(F.col("published_at") < F.lit(before).cast("timestamp_ntz"))) if before else None
    joined = with_imbalance(join_area_feeds(spark, root, known)).checkpoint()
    columns = [c for c, kind in joined.dtypes if kind == "double"]
    medians = exact_medians(joined, columns)
    FittedTransform(medians, {}, Bounds(dict.fromkeys(columns), dict.fromkeys(columns))).save(spark, f"{folder}/medians")
    filled = fill_values(joined, medians)
    rows = with_features(filled).checkpoint()
    # Whatever an earlier build left must not stay, so these writes replace whole tables.
    whole = lambda table, grain, period: _dealt(table, grain, period).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy("part").parquet(f"{folder}/{grain}")
    whole(filled.select("area_id", "start", "price_eur_mwh"), "prices", "start")
    for grain, table in _grains(rows).items():
        whole(table, grain, "period")


def _changed_since(spark: SparkSession, root: str, since: str) -> DataFrame:
    """``area_id, since``: the first start of each area for which something was published from ``since`` on."""
    new = lambda name, key: read_table(spark, root, name).where(F.col("published_at") >= F.lit(since).cast("timestamp_ntz")).select(
        key, parse_interval_time("start_date").alias("start")).where("start is not null").groupBy(key).agg(F.min("start").alias("start"))
    zones = area_zones(spark, root).join(new("zone_prices", "zone_id"), "zone_id").select("area_id", "start")
    parts = [new(name, "area_id") for name in ("load_actual", *(n for n, _ in JOINED_FEEDS))]
    return reduce(DataFrame.unionByName, parts, zones).groupBy("area_id").agg(F.min("start").alias("since"))


def _differ(new: Column, old: Column) -> Column:
    """Whether two values are more than rounding apart; an infinity equals only itself."""
    infinite = (F.abs(new) == float("inf")) | (F.abs(old) == float("inf"))
    return F.when(new.isNull() | old.isNull(), new.isNull() != old.isNull()).when(infinite, new != old).otherwise(F.abs(new - old) > 1e-6)


def refresh_tables(spark: SparkSession, root: str, folder: str, since: str) -> DataFrame:
    """Bring the tables up to date with what was published from ``since`` on, and return the periods put in place.

    ``grain, area_id, period, change`` and the new values; ``change`` is ``new`` or ``changed``.
    """
    ensure_checkpoint_dir(spark)
    medians = FittedTransform.load(spark, f"{folder}/medians").medians
    held = spark.read.parquet(f"{folder}/prices").drop("part")
    last = held.groupBy("area_id").agg(F.max("start").alias("last"))
    # From the start of a week on, so that no period is worked out from a part of its rows.
    first = F.date_trunc("week", F.least("since", F.coalesce("last", "since"))).cast("timestamp_ntz")
    if medians.get("price_eur_mwh") is None:
        first = F.lit("0001-01-01").cast("timestamp_ntz")  # Unfilled prices look back without limit.
    areas = _changed_since(spark, root, since).join(last, "area_id", "left").select("area_id", first.alias("first")).checkpoint()
    wanted = lambda rows: rows.join(areas, "area_id").where("start >= first").drop("first")
    filled = fill_values(with_imbalance(join_area_feeds(spark, root, wanted=wanted)), medians).checkpoint()
    before = held.join(areas, "area_id").where("start < first").groupBy("area_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("start", "price_eur_mwh")), False), 1, LOOK_BACK).alias("rows")).select(
        "area_id", F.inline("rows"))
    rows = with_features(filled.unionByName(before, allowMissingColumns=True)).join(areas, "area_id").where(
        "start >= first").drop("first").checkpoint()
    found = []
    for grain, new in _grains(rows).items():
        path = f"{folder}/{grain}"
        old = spark.read.parquet(path).drop("part")
        values = [c for c in new.columns if c not in ("area_id", "period")]
        named = old.withColumnsRenamed({c: f"_{c}" for c in values}).withColumn("_held", F.lit(True))
        both = new.join(named, ["area_id", "period"], "left")
        different = reduce(Column.__or__, [_differ(F.col(c), F.col(f"_{c}")) for c in values])
        changes = both.where(F.col("_held").isNull() | different).select(
            F.lit(grain).alias("grain"), "area_id", "period", F.when(F.col("_held").isNull(), "new").otherwise("changed").alias("change"),
            *values).checkpoint()
        _replace(old, changes.drop("grain", "change"), path, grain, "period")
        found.append(changes)
    # The prices go last: until then, a repeated refresh finds the same look-back.
    _replace(held, filled.select("area_id", "start", "price_eur_mwh"), f"{folder}/prices", "prices", "start")
    return reduce(DataFrame.unionByName, found)


def _replace(old: DataFrame, rows: DataFrame, path: str, grain: str, period: str) -> None:
    """Put ``rows`` in place of those with the same area and time, and write only the partitions that have some."""
    parts = rows.select(_partition(grain, period).alias("_part")).distinct()
    stay = old.join(parts, _partition(grain, period) == F.col("_part"), "left_semi").join(rows, ["area_id", period], "left_anti")
    # Spark may not read a partition while it replaces it.
    _write(stay.unionByName(rows).checkpoint(), path, grain, period)


def refresh_finalized_grains(spark: SparkSession, root: str) -> DataFrame:
    """What late publications change in the finalized tables: their state before and after a cut-off.

    Builds the tables from what was published before it, refreshes them with the rest, and
    returns every hour, day and week of an area that is new or has changed.
    """
    folder = job_folder(spark, root, "finalized_tables")
    build_tables(spark, root, folder, CUT_OFF)
    return refresh_tables(spark, root, folder, CUT_OFF)
