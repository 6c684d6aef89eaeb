"""Jobs and queries built from the operators.

Every query is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the market tables as ``<root>/<table>.parquet``.
"""
