from gridcast.plans import quality
from gridcast.sources.tables import FEEDS
from gridcast.streaming import revisions


def test_stream_equals_batch_merge(spark, sf):
    s = revisions.stream_latest_revisions(spark, sf)
    b = quality.merge_latest_revisions(spark, sf)
    assert s.exceptAll(b).isEmpty() and b.exceptAll(s).isEmpty()


def test_stream_restart_gives_same_table(spark, sf, tmp_path):
    spec = FEEDS["load_actual"]
    table, ckpt = str(tmp_path / "cur"), str(tmp_path / "ckpt")
    for _ in range(2):
        revisions.run_upsert_stream(revisions.feed_stream(spark, sf, "load_actual"), table, ckpt,
                                    spec.keys, spec.measures)
    once = quality.current_table_view(spark, table, spec.keys, spec.measures)
    batch = quality.merge_latest_revisions(spark, sf)
    assert once.exceptAll(batch).isEmpty() and batch.exceptAll(once).isEmpty()


def test_hourly_load_with_lateness(spark, sf):
    rows = revisions.stream_hourly_load_with_lateness(spark, sf).collect()
    assert rows
    assert all(1 <= r.quarters <= 4 for r in rows)


def test_stream_of_a_folder_resumes_between_batches(spark, sf, tmp_path):
    spec = FEEDS["load_actual"]
    whole = spark.read.parquet(f"{sf}/load_actual.parquet")
    root, table, ckpt = (str(tmp_path / n) for n in ("in", "cur", "ckpt"))
    for part in whole.randomSplit([1.0, 1.0], 3):
        part.coalesce(2).write.mode("append").parquet(f"{root}/load_actual.parquet")
        revisions.run_upsert_stream(revisions.feed_stream(spark, root, "load_actual", 1), table, ckpt,
                                    spec.keys, spec.measures)
    got = quality.current_table_view(spark, table, spec.keys, spec.measures)
    batch = quality.merge_latest_revisions(spark, sf)
    assert got.exceptAll(batch).isEmpty() and batch.exceptAll(got).isEmpty()


def test_a_second_merge_leaves_the_table_unchanged(spark, sf):
    once = quality.merge_latest_revisions(spark, sf).collect()
    assert sorted(quality.merge_latest_revisions(spark, sf).collect()) == sorted(once)
