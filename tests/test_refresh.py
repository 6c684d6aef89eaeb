"""Refreshed tables against tables built anew, and partitions left alone."""
import os

import pytest
from pyspark.sql import functions as F

from gridcast.operators.transform import FittedTransform
from gridcast.plans import refresh
from gridcast.plans.areas import join_area_feeds, with_features, with_imbalance
from gridcast.operators.impute import fill_values


def rounded(df):
    return {(r.area_id, r.period): tuple(v if v is None or abs(v) == float("inf") else round(v, 5) for v in r[2:]) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_refresh_equals_a_full_run(spark, tmp_path, scale):
    root, folder = os.path.join(os.environ["TEST_DATA_DIR"], scale), str(tmp_path)
    refresh.build_tables(spark, root, folder, refresh.CUT_OFF)
    before = {g: rounded(spark.read.parquet(f"{folder}/{g}").drop("part")) for g in refresh.GRAINS}
    changes = refresh.refresh_tables(spark, root, folder, refresh.CUT_OFF)
    medians = FittedTransform.load(spark, f"{folder}/medians").medians
    whole = refresh._grains(with_features(fill_values(with_imbalance(join_area_feeds(spark, root)), medians)).checkpoint())
    for grain, table in whole.items():
        columns = ["area_id", "period", *[c for c in table.columns if c not in ("area_id", "period")]]
        now = rounded(spark.read.parquet(f"{folder}/{grain}").select(columns))
        want = rounded(table.select(columns))
        assert now.keys() == want.keys() and all(v == pytest.approx(want[k], abs=2e-5, nan_ok=True) if None not in v else True for k, v in now.items())
        told = {(r.area_id, r.period): r.change for r in changes.where(F.col("grain") == grain).collect()}
        assert {k for k, c in told.items() if c == "new"} == want.keys() - before[grain].keys()
        assert {k for k in before[grain] if k not in told} == {k for k in before[grain] if all(
            a == b or None not in (a, b) and abs(a - b) <= 2e-5 for a, b in zip(before[grain][k], now[k]))}
    assert refresh.refresh_tables(spark, root, folder, refresh.CUT_OFF).count() == 0


def test_other_partitions_are_not_written(spark, tmp_path):
    from datetime import datetime
    rows = lambda *r: spark.createDataFrame([(a, datetime(2024, m, 1), x) for a, m, x in r], "area_id long, period timestamp_ntz, x double")
    refresh._write(rows((1, 1, 1.0), (2, 1, 2.0), (1, 2, 3.0)), str(tmp_path), "day", "period")
    files = lambda month: sorted(os.listdir(f"{tmp_path}/part=2024-0{month}"))
    january, february = files(1), files(2)
    refresh._replace(spark.read.parquet(str(tmp_path)).drop("part"), rows((1, 1, 9.0), (3, 3, 4.0)), str(tmp_path), "day", "period")
    assert files(2) == february and files(1) != january
    assert sorted((r.area_id, r.period.month, r.x) for r in spark.read.parquet(str(tmp_path)).collect()) == [
        (1, 1, 9.0), (1, 2, 3.0), (2, 1, 2.0), (3, 3, 4.0)]
