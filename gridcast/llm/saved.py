"""Results kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.operators.ordering import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and read back from the shared checkpoint folder.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
