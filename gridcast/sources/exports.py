"""CSV exports at the edges of the pipeline.

Raw exports are semicolon-separated UTF-8 with a byte-order mark and a header;
stage files are comma-separated with minimal quoting. Between stages the jobs
use Parquet; CSV is read and written only where the exports come from or go.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Cell texts read as missing in exports; a lone "-" is not among them.
NA_TOKENS = ("", "NA", "N/A", "n/a", "<NA>", "NULL", "null", "None", "NaN", "nan", "-NaN",
             "-nan", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def _na_to_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*NA_TOKENS), F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def scan_raw_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a raw export as text columns: header row, byte-order mark dropped,
    the usual missing-value tokens as NULL (``-`` is kept as text)."""
    df = (spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8")
          .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).csv(path))
    first = df.columns[0] if df.columns else None
    if first and first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    return _na_to_null(df)


def scan_stage_csv(spark: SparkSession, path: str, decimal: str = ".") -> DataFrame:
    """Read a comma-separated stage file as text columns (quoted cells allowed);
    a decimal comma is turned into a point when asked."""
    df = (spark.read.option("header", True).option("sep", ",").option("escape", '"')
          .option("inferSchema", False).csv(path))
    df = _na_to_null(df)
    if decimal != ".":
        df = df.select(*[F.translate(F.col(f"`{c}`"), decimal, ".").alias(c) for c in df.columns])
    return df


def sink_stage_csv(df: DataFrame, path: str, skip_empty: bool = False) -> bool:
    """Write comma CSV with a header and minimal quoting; return whether written.
    With ``skip_empty`` an empty table writes nothing."""
    if skip_empty and df.isEmpty():
        return False
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return True


def list_exports(spark: SparkSession, folder: str, pattern: str = "*.csv") -> list[str]:
    """Paths of the export files in ``folder`` (listed by Spark's file source)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .load(folder).select("path").collect())
    return sorted(r.path for r in files)


def process_directory(spark: SparkSession, src: str, dst: str,
                      stage: Callable[[DataFrame], DataFrame], prefix: str,
                      reader: Callable[[SparkSession, str], DataFrame] = scan_stage_csv,
                      on_error: str = "raise") -> DataFrame:
    """Apply ``stage`` to every CSV in ``src``, each read with its own header, and
    write ``<dst>/<prefix><name>``; return ``(dataset, status, rows)``.

    Files are never read with one glob, since Spark would apply the first
    header to all of them. ``on_error="continue"`` reports a failed file and
    goes on; ``"raise"`` stops the job.
    """
    report = []
    for path in list_exports(spark, src):
        name = path.rstrip("/").split("/")[-1]
        base = name[:-4] if name.endswith(".csv") else name
        try:
            out = stage(reader(spark, path))
            target = f"{dst.rstrip('/')}/{prefix}{base}"
            written = sink_stage_csv(out, target, skip_empty=True)
            rows = scan_stage_csv(spark, target).count() if written else 0
            report.append((base, "written" if written else "skipped_empty", rows))
        except Exception:
            if on_error == "raise":
                raise
            report.append((base, "failed", 0))
    return spark.createDataFrame(report, "dataset string, status string, rows bigint")
