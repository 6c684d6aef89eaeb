"""Wide market exports as feed tables.

The platform exports one column per zone, direction and unit, such as
``Norway 2 (export) [MWh]``. These functions turn such a table into one row per
number, and these rows into the feed tables that the other jobs read.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import is_plain_number
from gridcast.functions.timeparse import interval_label, parse_mixed_time
from gridcast.operators.columns import q
from gridcast.sources.tables import FEEDS, table_path

# Zone, direction if any, and unit; a note on the resolution may follow.
HEADING = re.compile(r"(.+?)(?: \((export|import)\))? \[(€/MWh|MWh)\]")


def long_rows(export: DataFrame, dataset: str, start: str = "Start date", area: str | None = None,
              zone_ids: Mapping[str, int] | None = None, strict: bool = False) -> DataFrame:
    """``dataset, area_id, zone_id, start, measure, value``: one row per number.

    ``zone_ids`` gives the ids of the zones named in the headings; without it the
    headings hold ids. Thousands commas are read; other text is no number. Lines
    with an unreadable start are dropped, or stop the job with ``strict``.
    """
    cells = []
    for name in export.columns:
        found = HEADING.match(name)
        if found:
            zone, direction, unit = found.groups()
            measure = f"{direction}_mwh" if direction else "price_eur_mwh" if unit == "€/MWh" else "mwh"
            cells.append(F.struct(F.lit(zone_ids[zone] if zone_ids else int(zone)).cast("long").alias("zone_id"),
                                  F.lit(measure).alias("measure"),
                                  F.regexp_replace(q(name), ",", "").alias("text")))
    if not cells:
        raise ValueError("no heading names a zone and a unit")
    area_id = q(area).cast("long") if area else F.lit(None).cast("long")
    dated = export.withColumn("_start", parse_mixed_time(start, strict)).where("_start is not null")
    return (dated.select(area_id.alias("area_id"), F.col("_start").alias("start"), F.inline(F.array(*cells)))
            .where(is_plain_number("text"))
            .select(F.lit(dataset).alias("dataset"), "area_id", "zone_id", "start", "measure",
                    F.col("text").try_cast("double").alias("value")))


def write_feeds(rows: DataFrame, folder: str, datasets: Sequence[str] = ("zone_prices", "border_flows")) -> None:
    """Write long rows as feed tables ``<folder>/<dataset>.parquet``.

    Exports don't say when a row was published; the time of loading stands in, so
    that a later load revises an earlier one.
    """
    for dataset in datasets:
        spec = FEEDS[dataset]
        named = rows.where(F.col("dataset") == dataset)
        if "counterpart_zone_id" in spec.keys:
            named = named.withColumnRenamed("zone_id", "counterpart_zone_id")
        table = named.groupBy(*spec.keys, "start").agg(
            *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in spec.measures])
        table.select(*spec.keys, interval_label("start").alias("start_date"),
                     F.lit(None).cast("string").alias("end_date"), *spec.measures,
                     F.localtimestamp().alias("published_at")).write.mode("append").parquet(table_path(folder, dataset))
