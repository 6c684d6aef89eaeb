"""What one application writes, the next one finds."""
import subprocess
import sys
from datetime import datetime

JOB = """
import sys
from pyspark.sql import SparkSession
from gridcast.plans.common import job_folder
from gridcast.plans.quality import merge_latest_revisions, read_current
from gridcast.streaming.revisions import stream_latest_revisions
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).config("spark.sql.session.timeZone", "UTC").getOrCreate())
root = sys.argv[1]
before = read_current(spark, job_folder(spark, root, "current_load_actual"))[1]
rows = merge_latest_revisions(spark, root).count(), stream_latest_revisions(spark, root).count()
after = read_current(spark, job_folder(spark, root, "current_load_actual"))[1]
streamed = read_current(spark, job_folder(spark, root, "stream_current_load") + "/current")[1]
print("found", before, after, streamed, *rows)
"""


def test_a_second_application_continues_where_the_first_stopped(spark, tmp_path):
    label = "Jan 1, 2024 1:00 AM"
    spark.createDataFrame([(1, label, label, 1.0, 1.0, 1.0, datetime(2024, 1, 2)), (2, label, label, 1.0, 1.0, 1.0, datetime(2024, 1, 2))],
                          "area_id long, start_date string, end_date string, total_grid_load_mwh double, residual_load_mwh double, "
                          "pumped_storage_mwh double, published_at timestamp_ntz").write.parquet(f"{tmp_path}/in/load_actual.parquet")
    said = [subprocess.run([sys.executable, "-c", JOB, f"{tmp_path}/in", f"{tmp_path}/shared"], capture_output=True, text=True, check=True).stdout
            for _ in range(2)]
    assert [s.split("found ")[1].split() for s in said] == [["0", "1", "1", "2", "2"], ["1", "1", "1", "2", "2"]]
