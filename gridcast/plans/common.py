"""Inputs shared by the jobs: current feeds, zone lookups and output folders."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.revisions import current_feed
from gridcast.sources.tables import read_table

# Zone codes of the three zones averaged by the price-direction model:
# Germany/Luxembourg, Belgium and France.
MODEL_ZONE_CODES = ("DE-LU", "BE", "FR")
# Zone code of the Germany/Luxembourg bidding zone, the reference market.
REFERENCE_ZONE_CODE = "DE-LU"

# The zone list is fixed and small; a guard keeps it from silently growing into
# something that should not be broadcast or listed on the driver.
MAX_ZONES = 10_000


def feed(spark: SparkSession, root: str, name: str, **kwargs) -> DataFrame:
    """Current rows of interval feed ``name`` (latest revision, start parsed)."""
    return current_feed(read_table(spark, root, name), name, **kwargs)


def prices(spark: SparkSession, root: str) -> DataFrame:
    """Current day-ahead prices: ``zone_id, start, price_eur_mwh``."""
    return feed(spark, root, "zone_prices")


def zones(spark: SparkSession, root: str) -> DataFrame:
    """``zone_id, zone_code`` of the bidding zones, broadcast after a size check."""
    z = read_table(spark, root, "zones").select("zone_id", "zone_code")
    if z.limit(MAX_ZONES + 1).count() > MAX_ZONES:
        return z
    return F.broadcast(z)


def zone_ids(spark: SparkSession, root: str, codes) -> list[int]:
    """Zone ids of the given zone codes (a lookup in the small zone table)."""
    rows = (read_table(spark, root, "zones").where(F.col("zone_code").isin(*codes))
            .select("zone_id").distinct().collect())
    return [r[0] for r in rows]


def area_zones(spark: SparkSession, root: str) -> DataFrame:
    """``area_id, zone_id`` of every grid area (projected so it can be broadcast
    when small; the optimizer decides at run time)."""
    return read_table(spark, root, "grid_areas").select("area_id", "zone_id")


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, the same in every application.

    Taken from the session setting ``spark.gridcast.output.root``, else a folder
    in the one that ``spark.checkpoint.dir`` names, else in the SQL warehouse
    directory where managed tables live. Spark's own checkpoints lie in a folder
    with a new random name for each application, so they are no place for outputs.
    """
    root = spark.conf.get("spark.gridcast.output.root", None)
    if root:
        return root.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return shared.rstrip("/") + "/gridcast-output"


def job_folder(spark: SparkSession, root: str, job: str) -> str:
    """The lasting folder of ``job`` over the tables in ``root``; a rerun finds it again."""
    return f"{output_root(spark)}/{job}-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under :func:`output_root`."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
