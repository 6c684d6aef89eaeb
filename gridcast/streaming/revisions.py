"""Streaming upserts of published feeds.

The feed is read as a file stream; every micro-batch is merged into a
persistent current table by :func:`gridcast.plans.quality.merge_current`. The
merge keeps, per key, the row with the greatest publication instant and the
set of instants seen, so it is order-independent and idempotent: any batch
sizes, and any stop and restart (progress is kept in the stream checkpoint),
give the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timeparse import hour_start, parse_interval_time
from gridcast.plans.common import job_folder
from gridcast.plans.quality import current_table_view, merge_current, read_current
from gridcast.sources.tables import FEEDS, SCHEMAS, table_path


def feed_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None):
    """The table ``name``, one file or a folder of part files, read as a stream of new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern the path may name either; a plain path would have to be a folder.
    return reader.parquet(table_path(root, name).removesuffix(".parquet") + "[.]parquet")


def run_upsert_stream(stream: DataFrame, table: str, checkpoint: str, keys, measures) -> None:
    """Upsert every micro-batch into the current table until the input is drained."""
    def upsert(batch: DataFrame, _epoch: int) -> None:
        merge_current(batch.sparkSession, table, batch, keys, measures)

    q = (stream.writeStream.foreachBatch(upsert)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_latest_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Stream the actual-load feed into the current table; return the final table."""
    spec = FEEDS["load_actual"]
    out = job_folder(spark, root, "stream_current_load")
    run_upsert_stream(feed_stream(spark, root, "load_actual"), f"{out}/current",
                      f"{out}/_checkpoint", spec.keys, spec.measures)
    return current_table_view(spark, f"{out}/current", spec.keys, spec.measures)


def late_filtered(stream: DataFrame, hours: int = 48) -> DataFrame:
    """Rows published at most ``hours`` after their (parsed) start."""
    start = parse_interval_time("start_date")
    late = F.timestamp_diff("MICROSECOND", start, F.col("published_at"))
    return stream.where(start.isNotNull() & (late <= F.lit(hours * 3600 * 1_000_000)))


def stream_hourly_load_with_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Hourly load per area from the streamed actuals: rows more than 48 hours late
    are dropped, the latest accepted revision of each quarter hour is kept."""
    out = job_folder(spark, root, "stream_hourly_load")
    accepted = late_filtered(feed_stream(spark, root, "load_actual"))
    run_upsert_stream(accepted, f"{out}/current", f"{out}/_checkpoint", ["area_id"],
                      ["total_grid_load_mwh"])
    cur, _ = read_current(spark, f"{out}/current")
    if cur is None:
        return spark.createDataFrame([], "area_id bigint, hour timestamp_ntz, "
                                         "load_mwh double, quarters bigint")
    return cur.groupBy("area_id", hour_start("start").alias("hour")).agg(
        F.sum("total_grid_load_mwh").alias("load_mwh"), F.count(F.lit(1)).alias("quarters"))
