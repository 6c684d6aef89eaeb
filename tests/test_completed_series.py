"""Completed series against SQL that lays out every interval."""
import os

import pytest

from gridcast.plans.outages import COMPLETE_MEASURED_SERIES_SQL, complete_measured_series
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gaps_are_filled_between_their_neighbours(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches(complete_measured_series(spark, root), duck(root), COMPLETE_MEASURED_SERIES_SQL, ["dataset", "area_id", "zone_id", "measure", "start"])
