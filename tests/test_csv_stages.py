"""A raw semicolon export goes through refine, transform and the stage writer."""

import os

from pyspark.sql import functions as F

from gridcast.operators import columns as C
from gridcast.plans.exports import refined, transformed
from gridcast.sources.exports import process_directory, scan_raw_csv, scan_stage_csv, sink_stage_csv

# Invented monthly export in the raw shape: BOM, semicolons, thousands commas, "-".
RAW = ("﻿Start date;End date;Balancing services [€];Network security [€]\n"
       "Jan 1, 2023;Feb 1, 2023;9,658,383.17;-\n"
       "Feb 1, 2023;Mar 1, 2023;1,000.00;2.5\n"
       "N/A;;-;-\n"
       "Mar 1, 2023;Apr 1, 2023;;3.5\n")


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_raw_export_through_every_stage(spark, tmp_path):
    src = str(tmp_path / "raw")
    _write(src, "costs.csv", RAW)
    raw = scan_raw_csv(spark, os.path.join(src, "costs.csv"))
    assert raw.columns[0] == "Start date"
    assert raw.where(F.col("`Start date`").isNull()).count() == 1
    r = refined(raw.toDF(*[c.lower().replace(" ", "_") for c in raw.columns]), date_only=True)
    assert r.count() == 3
    num = C.coerce_numeric(C.sentinel_to_null(r), ["balancing_services_[€]",
                                                   "network_security_[€]"], thousands=",")
    t = transformed(num)
    vals = sorted(x[0] for x in t.select("`balancing_services_[€]`").collect())
    assert vals[0] == 0.0 and vals[-1] == 1.0
    out = str(tmp_path / "stage")
    assert sink_stage_csv(t, out)
    back = scan_stage_csv(spark, out)
    assert back.count() == 3


def test_directory_job_reports_each_file(spark, tmp_path):
    src, dst = str(tmp_path / "in"), str(tmp_path / "out")
    _write(src, "a.csv", "x,y\n1,2\n3,4\n")
    _write(src, "b.csv", "p\n5\n")
    rep = {r.dataset: r for r in process_directory(
        spark, src, dst, lambda d: d.where(F.col(d.columns[0]).isNotNull()), "refined_").collect()}
    assert rep["a"].rows == 2 and rep["b"].rows == 1


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, "2", "-")], ["a.b", " x [€/b] ", "y"])
    assert C.normalize_column_names(df).columns == ["a.b", "x [/b]", "y"]
    assert C.select_by_kind(df, "numeric") == ["a.b"]
    assert C.select_by_name(df, "[€", first=True) == [" x [€/b] "]
    assert C.sentinel_to_null(df).first()["y"] is None
    d = spark.createDataFrame([(1, 2, 3)], ["k", "v", "v2"]).toDF("k", "v", "v")
    assert C.dedupe_column_names(d).columns == ["k", "v"]
    try:
        C.require_columns(df, ["zz", "yy"])
    except KeyError as e:
        assert "zz" in str(e) and "yy" in str(e)
