"""Saved fill values and bounds: later rows, other units and unscaled use."""
import os
from collections import Counter

import pytest

from gridcast.operators.transform import FittedTransform
from gridcast.plans.exports import APPLY_SAVED_TRANSFORM_SQL, apply_saved_transform, transformed
from tests.oracle import duck


def test_later_rows_are_scaled_with_earlier_values(spark, tmp_path):
    schema = "x double, same double, none double, kind string"
    old = spark.createDataFrame([(1.0, 5.0, None, "a"), (3.0, 5.0, None, "a"), (None, 5.0, None, "b"), (2.5, None, None, None)], schema)
    FittedTransform.fit(old, ["x", "same", "none"], ["kind"]).save(spark, f"{tmp_path}/fitted")
    fitted = FittedTransform.load(spark, f"{tmp_path}/fitted")
    new = spark.createDataFrame([(5.0, 1.0, 1.0, None), (None, None, None, "c")], schema)
    scaled = fitted.apply(new)
    assert [tuple(r) for r in scaled.collect()] == [(2.0, None, None, "a"), (0.75, None, None, "c")]
    assert [r.x for r in fitted.restore(scaled).collect()] == [5.0, 2.5]
    assert [tuple(r) for r in fitted.apply(new, scale=False).collect()] == [(5.0, 1.0, 1.0, "a"), (2.5, 5.0, None, "c")]
    assert [r.x for r in transformed(old, scale=False).collect()] == [1.0, 3.0, 2.5, 2.5]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feeds_match_their_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rounded = lambda rows: Counter((*r[:-2], *(x if x is None else round(x, 6) for x in r[-2:])) for r in rows)
    got = rounded(map(tuple, apply_saved_transform(spark, root).collect()))
    want = rounded(duck(root).execute(APPLY_SAVED_TRANSFORM_SQL).fetchall())
    assert got and not got - want and not want - got
