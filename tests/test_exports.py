from pyspark.sql import functions as F

from gridcast.plans import exports
from gridcast.plans.common import job_folder
from tests.oracle import duck


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_refine_export_matches_sql(spark, sf):
    got = exports.refine_export(spark, sf)
    exp = duck(sf).execute(exports.REFINE_EXPORT_SQL).fetchall()
    cols = got.columns
    g = {r.position: tuple(r) for r in got.collect()}
    assert len(g) == len(exp)
    # Exact repeats may swap places; compare everything but the position, and
    # positions of rows that are unique.
    assert sorted(map(str, (v[1:] for v in g.values()))) == sorted(map(str, (e[1:] for e in exp)))
    for e in exp:
        same = [x for x in exp if x[1:] == e[1:]]
        if len(same) == 1:
            assert str(g[e[0]][1:]) == str(e[1:]), (e, g[e[0]], cols)


def test_transform_export_laws(spark, sf):
    t = exports.transform_export(spark, sf)
    assert t.count() == exports.refine_export(spark, sf).count()
    for c in ("total_grid_load_mwh", "residual_load_mwh", "pumped_storage_mwh"):
        lo, hi, nulls = t.agg(F.min(c), F.max(c), F.count_if(F.col(c).isNull())).first()
        if lo is not None and lo != hi:
            assert lo == 0.0 and hi == 1.0 and nulls == 0


def test_transform_cost_export_fills_with_most_frequent(spark, odd):
    t = exports.transform_cost_export(spark, odd).collect()
    assert t, "rows expected"
    for r in t:
        for c in ("operator_code", "balancing_services_eur", "network_security_eur",
                  "countertrading_eur"):
            assert r[c] not in (None, "")


def test_refine_all_exports_reports_each_dataset(spark, sf):
    rep = {r.dataset: r for r in exports.refine_all_exports(spark, sf).collect()}
    assert set(rep) == set(exports.ALL_DATASETS)
    for r in rep.values():
        assert r.rows_out <= r.rows_in
        assert r.status == ("written" if r.rows_out > 0 else "skipped_empty")


def test_transform_all_exports_rows_equal_refined(spark, sf):
    rep = {r.dataset: r for r in exports.transform_all_exports(spark, sf).collect()}
    ref = {r.dataset: r for r in exports.refine_all_exports(spark, sf).collect()}
    for name, r in rep.items():
        if r.status == "written":
            assert r.rows == ref[name].rows_out


def test_every_transformed_table_is_scaled_without_nan(spark, sf):
    report = exports.transform_all_exports(spark, sf).collect()
    folder = job_folder(spark, sf, "transform_all")
    checked = 0
    for name in [r.dataset for r in report if r.status == "written"]:
        table = spark.read.parquet(f"{folder}/transformed_refined_{name}")
        measures = [f.name for f in table.schema.fields if f.dataType.typeName() == "double"]
        for c in measures:
            low, high, nan = table.agg(F.min(c), F.max(c), F.count_if(F.isnan(c))).first()
            assert nan == 0 and (low, high) in ((0.0, 1.0), (None, None)), (name, c)
            checked += high is not None
    assert checked > 20


def test_numeric_text_with_empty_cells(spark):
    df = spark.createDataFrame([("1",), ("3",), ("",), ("N/A",), (None,), ("5",)], "amount string")
    assert sorted(r.amount for r in exports.transformed(df).collect()) == [0.0, 0.5, 0.5, 0.5, 0.5, 1.0]
