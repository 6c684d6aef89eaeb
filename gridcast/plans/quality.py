"""Data-quality jobs: validation with quarantine, repeats, revisions,
completeness, publication latency and parse audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numbers import is_plain_number
from gridcast.functions.timeparse import parse_interval_time
from gridcast.operators.ordering import exact_percentiles
from gridcast.operators.revisions import count_repeats, current_rows
from gridcast.plans.common import job_folder
from gridcast.sources.tables import FEEDS, read_table

# Interval feeds whose time columns the parse audit covers.
AUDITED_FEEDS = ("zone_prices", "load_actual", "load_forecast", "generation_actual",
                 "generation_forecast", "border_flows", "scheduled_exchanges",
                 "balancing_energy")
# Cell texts read as missing by type inference.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")


def quarantine_reason(df: DataFrame) -> F.Column:
    """First failed check of a generation row, NULL when the row passes."""
    mwh = [c for c in df.columns if c.endswith("_mwh")]
    any_nan = reduce(lambda a, b: a | b, [F.isnan(c) for c in mwh])
    any_neg = reduce(lambda a, b: a | b, [F.col(c) < 0 for c in mwh])
    return (F.when(parse_interval_time("start_date").isNull(), F.lit("bad_start"))
            .when(parse_interval_time("end_date").isNull(), F.lit("bad_end"))
            .when(F.coalesce(any_nan, F.lit(False)), F.lit("nan_value"))
            .when(F.coalesce(any_neg, F.lit(False)), F.lit("negative_value")))


def split_valid(df: DataFrame, validated_path: str, quarantine_path: str) -> DataFrame:
    """Write passing rows to ``validated_path`` and failing rows, with their reason,
    to ``quarantine_path``; return the per-reason counts (``pass`` for good rows).

    Rows are tagged once and persisted so both outputs come from one scan.
    """
    tagged = df.withColumn("reason", quarantine_reason(df)).persist()
    try:
        tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite") \
            .parquet(validated_path)
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
        report = tagged.groupBy(F.coalesce("reason", F.lit("pass")).alias("reason")).agg(
            F.count(F.lit(1)).alias("rows"))
        return df.sparkSession.createDataFrame(report.collect(), "reason string, rows bigint")
    finally:
        tagged.unpersist()


def validate_and_quarantine_feed(spark: SparkSession, root: str) -> DataFrame:
    """Validate the generation feed: good rows go to a validated table, bad rows
    to a quarantine table with the first reason they failed, and the number of
    rows per reason to a table of counts. Returns the quarantined rows."""
    out = job_folder(spark, root, "validate_generation")
    report = split_valid(read_table(spark, root, "generation_actual"), f"{out}/validated",
                         f"{out}/quarantine")
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/quarantine").select(
        "area_id", "start_date", "published_at", "reason")


def drop_exact_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of the flow feed with the number of copies that arrived."""
    return count_repeats(read_table(spark, root, "border_flows"))


def reporting_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Reported quarter-hour labels of actual load per area and local day against
    the expected 96 (92 on the spring clock-change day, the last Sunday of March)."""
    rows = read_table(spark, root, "load_actual").select(
        "area_id", "start_date", parse_interval_time("start_date").alias("start")).where(
        F.col("start").isNotNull())
    labels = rows.select("area_id", F.to_date("start").alias("day"), "start_date").distinct()
    g = labels.groupBy("area_id", "day").agg(F.count(F.lit(1)).alias("present"))
    last_march = F.make_date(F.year("day"), F.lit(3), F.lit(31))
    spring = F.next_day(F.date_sub(last_march, 7), "Sun")
    expected = F.when(F.col("day") == spring, F.lit(92)).otherwise(F.lit(96)).cast("long")
    return g.select("area_id", "day", "present", expected.alias("expected"),
                    (F.col("present") / expected).alias("completeness"))


def publication_latency(spark: SparkSession, root: str) -> DataFrame:
    """First-publication delay of actual generation per area: median and 95th
    percentile in minutes and the share published more than six hours late."""
    rows = read_table(spark, root, "generation_actual").select(
        "area_id", "start_date", parse_interval_time("start_date").alias("start"),
        "published_at").where(F.col("start").isNotNull())
    first = rows.groupBy("area_id", "start_date").agg(
        F.max("start").alias("start"), F.min("published_at").alias("first_pub"))
    delay = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("first_pub")) / 60e6
    d = first.select("area_id", delay.alias("delay"))
    g = d.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.avg((F.col("delay") > 360).cast("double")).alias("late_share"))
    p = exact_percentiles(d, ["area_id"], "delay", [0.5, 0.95])
    return g.join(p, "area_id", "left").select(
        "area_id", "intervals", F.col("p0").alias("p50_minutes"),
        F.col("p1").alias("p95_minutes"), "late_share")


def revision_stats(spark: SparkSession, root: str) -> DataFrame:
    """How often and how much the load forecast is revised, per area."""
    rows = read_table(spark, root, "load_forecast").select(
        "area_id", "start_date", parse_interval_time("start_date").alias("start"),
        F.nanvl("total_grid_load_mwh", F.lit(None).cast("double")).alias("v"),
        "published_at").where(F.col("start").isNotNull())
    keys = rows.groupBy("area_id", "start_date").agg(
        F.count_distinct("published_at").alias("versions"),
        F.min_by("v", "published_at").alias("first_v"),
        F.max_by("v", "published_at").alias("last_v"))
    revised = F.col("versions") > 1
    change = F.when(revised, F.abs(F.col("last_v") - F.col("first_v")))
    return keys.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("intervals"), F.count_if(revised).alias("revised"),
        F.avg(change).alias("mean_abs_change"))


def merge_current(spark: SparkSession, table: str, batch: DataFrame, keys, measures) -> bool:
    """Upsert the latest revisions in ``batch`` into the current table at ``table``.

    The table is a folder of numbered snapshots; a merge writes the next
    snapshot only when something changed. A key is inserted when new and
    replaced when a later publication arrives; older or equal publications
    leave it alone. Every publication instant seen for a key is kept, so
    ``versions`` counts distinct publications and a rerun changes nothing.
    Returns whether a snapshot was written.
    """
    keys = list(keys)
    measures = list(measures)
    fresh = current_rows(batch, keys, measures, with_end=True, with_published=True)
    seen = (batch.select(*keys, parse_interval_time("start_date").alias("start"),
                         "published_at").where(F.col("start").isNotNull())
            .groupBy(*keys, "start").agg(F.collect_set("published_at").alias("seen")))
    # NULL-safe, like the grouping above: a row without its area is still one
    # identity and is kept, not dropped by the join.
    ident = [*keys, "start"]
    seen = seen.select(*[F.col(c).alias("_s_" + c) for c in ident], "seen")
    fresh = fresh.join(seen, [fresh[c].eqNullSafe(seen["_s_" + c]) for c in ident]) \
        .drop(*["_s_" + c for c in ident])
    cols = [*keys, "start", "end_date", *measures, "published_at", "seen"]
    previous, version = read_current(spark, table)
    merged_input = fresh.select(*cols)
    if previous is not None:
        merged_input = previous.select(*cols).unionByName(merged_input)
    merged = merged_input.groupBy(*keys, "start").agg(
        *[F.max_by(c, "published_at").alias(c) for c in ["end_date", *measures]],
        F.max("published_at").alias("published_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"))
    merged = merged.select(*cols)
    if previous is not None and not _changes(fresh, previous, ident).take(1):
        return False
    merged.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/snapshot={version + 1}")
    return True


def _changes(fresh: DataFrame, previous: DataFrame, ident: list[str]) -> DataFrame:
    """Fresh rows that change the current table: a new identity, a later
    publication, or a publication instant not seen before.

    Only the identity and publication columns of the previous snapshot are
    joined (NULL-safe, as grouping treats NULL keys), so the check costs one
    join of the batch with a narrow projection instead of comparing the whole
    merged table with the previous one.
    """
    prev = previous.select(*[F.col(c).alias("_p_" + c) for c in ident],
                           F.col("published_at").alias("_p_pub"),
                           F.col("seen").alias("_p_seen"), F.lit(True).alias("_p_hit"))
    cond = [fresh[c].eqNullSafe(prev["_p_" + c]) for c in ident]
    j = fresh.select(*ident, "published_at", "seen").join(prev, cond, "left")
    pub, old = F.col("published_at"), F.col("_p_pub")
    later = pub.isNotNull() & (old.isNull() | (pub > old))
    unseen = F.size(F.array_except("seen", F.coalesce("_p_seen", F.array()))) > 0
    return j.where(F.col("_p_hit").isNull() | later | unseen)


def read_current(spark: SparkSession, table: str):
    """The latest snapshot of a current table and its number, or (None, 0)."""
    try:
        snaps = spark.read.parquet(table)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None, 0
        raise
    last = snaps.agg(F.max("snapshot")).first()[0]
    if last is None:
        return None, 0
    return snaps.where(F.col("snapshot") == last).drop("snapshot"), int(last)


def current_table_view(spark: SparkSession, table: str, keys, measures) -> DataFrame:
    """The current table as published: one row per key and start with versions."""
    cur, _ = read_current(spark, table)
    return cur.select(*keys, "start", "end_date", *measures, "published_at",
                      F.size("seen").cast("long").alias("versions"))


def merge_latest_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the actual-load feed into a persistent current table and return it."""
    spec = FEEDS["load_actual"]
    table = job_folder(spark, root, "current_load_actual")
    merge_current(spark, table, read_table(spark, root, "load_actual"), spec.keys, spec.measures)
    return current_table_view(spark, table, spec.keys, spec.measures)


def time_column_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing start and end cells after parsing, per interval feed."""
    parts = []
    for name in AUDITED_FEEDS:
        t = read_table(spark, root, name)
        s = t.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(parse_interval_time("start_date").isNull()).alias("ms"),
                  F.count_if(parse_interval_time("end_date").isNull()).alias("me"))
        parts.append(s.select(F.lit(name).alias("dataset"), F.inline(F.array(
            F.struct(F.lit("start_date").alias("column_name"), F.col("rows"),
                     F.col("ms").alias("missing")),
            F.struct(F.lit("end_date").alias("column_name"), F.col("rows"),
                     F.col("me").alias("missing"))))))
    return reduce(DataFrame.unionByName, parts)


def infer_types(df: DataFrame, dataset: str) -> DataFrame:
    """Inferred type of each column: ``double`` when every non-missing cell is a
    plain number (or the column is already numeric), else ``string``."""
    checks = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "string":
            c = F.col(f.name)
            bad = c.isNotNull() & ~c.isin(*MISSING_TOKENS) & ~is_plain_number(c)
            checks.append(F.count_if(bad).alias(f.name))
        else:
            checks.append(F.lit(0).cast("long").alias(f.name))
    counts = df.agg(*checks)
    return counts.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.when(F.col(f.name) == 0, F.lit("double")).otherwise(F.lit("string"))
                 .alias("inferred_type"),
                 F.col(f.name).alias("non_numeric_cells")) for f in df.schema.fields])))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Type inference of the raw capacity and cost exports."""
    return infer_types(read_table(spark, root, "installed_capacity"), "installed_capacity") \
        .unionByName(infer_types(read_table(spark, root, "operator_costs"), "operator_costs"))


# Reference SQL (DuckDB) stating what the quality jobs return.

def _sql():
    from gridcast.plans.sqlparts import num, ts
    mwh = [m for m in FEEDS["generation_actual"].measures]
    audit = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS dataset, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {ts(c)} IS NULL) AS missing FROM {t}"
        for t in AUDITED_FEEDS for c in ("start_date", "end_date"))
    return {
        "drop_exact_repeats": """
SELECT area_id, counterpart_zone_id, start_date, end_date, export_mwh, import_mwh, published_at,
       count(*) AS copies FROM border_flows GROUP BY ALL""",
        "reporting_completeness": f"""
WITH l AS (SELECT DISTINCT area_id, CAST({ts('start_date')} AS DATE) AS day, start_date
           FROM load_actual WHERE {ts('start_date')} IS NOT NULL),
g AS (SELECT area_id, day, count(*) AS present FROM l GROUP BY 1, 2)
SELECT area_id, day, present, CAST(CASE WHEN day = DATE '2024-03-31' THEN 92 ELSE 96 END AS BIGINT)
       AS expected, present / CASE WHEN day = DATE '2024-03-31' THEN 92 ELSE 96 END AS completeness
FROM g""",
        "publication_latency": f"""
WITH k AS (SELECT area_id, start_date, max({ts('start_date')}) AS start, min(published_at) AS pub
           FROM generation_actual WHERE {ts('start_date')} IS NOT NULL GROUP BY 1, 2),
d AS (SELECT area_id, epoch_us(pub) / 60e6 - epoch_us(start) / 60e6 AS delay FROM k)
SELECT area_id, count(*) AS intervals, quantile_cont(delay, 0.5) AS p50_minutes,
       quantile_cont(delay, 0.95) AS p95_minutes, avg(CAST(delay > 360 AS DOUBLE)) AS late_share
FROM d GROUP BY 1""",
        "revision_stats": f"""
WITH r AS (SELECT area_id, start_date, published_at, {num('total_grid_load_mwh')} AS v
           FROM load_forecast WHERE {ts('start_date')} IS NOT NULL),
k AS (SELECT area_id, start_date, count(DISTINCT published_at) AS versions,
             arg_min(v, published_at) FILTER (WHERE TRUE) AS f0, arg_max(v, published_at) AS f1,
             min(published_at) AS p0, max(published_at) AS p1 FROM r GROUP BY 1, 2),
e AS (SELECT k.*, (SELECT v FROM r WHERE r.area_id = k.area_id AND r.start_date = k.start_date
                   AND r.published_at = k.p0 LIMIT 1) AS first_v,
                  (SELECT v FROM r WHERE r.area_id = k.area_id AND r.start_date = k.start_date
                   AND r.published_at = k.p1 LIMIT 1) AS last_v FROM k)
SELECT area_id, count(*) AS intervals, count(*) FILTER (WHERE versions > 1) AS revised,
       avg(CASE WHEN versions > 1 THEN abs(last_v - first_v) END) AS mean_abs_change
FROM e GROUP BY 1""",
        "time_column_null_audit": audit,
        "validate_and_quarantine_feed": f"""
SELECT area_id, start_date, published_at, reason FROM (
  SELECT *, CASE WHEN {ts('start_date')} IS NULL THEN 'bad_start'
                 WHEN {ts('end_date')} IS NULL THEN 'bad_end'
                 WHEN {' OR '.join(f'isnan({c})' for c in mwh)} THEN 'nan_value'
                 WHEN {' OR '.join(f'{c} < 0' for c in mwh)} THEN 'negative_value' END AS reason
  FROM generation_actual) WHERE reason IS NOT NULL""",
    }


REFERENCE_SQL = _sql()
