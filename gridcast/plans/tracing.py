"""Where the electricity used in a zone comes from, when imports carry their origin's mix."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timeparse import hour_start
from gridcast.plans.common import area_zones, feed
from gridcast.sources.tables import FEEDS, RENEWABLE_MEASURES

SHARES = "zone_id long, hour timestamp_ntz, generation_mwh double, import_mwh double, own_share double, used_share double"


def mixed_shares(rows: pd.DataFrame) -> pd.DataFrame:
    """Shares of all zones of one hour at once.

    ``rows`` have a zone's generation, or what it imports from ``origin``. What a zone uses is
    one mix of its own generation and its imports, each with the share of its origin, which
    gives one linear equation a zone. Zones without generation take no part.
    """
    made = rows[rows["origin"].isna() & (rows["generation_mwh"] > 0)].set_index("zone_id").sort_index()
    place = {zone: i for i, zone in enumerate(made.index)}
    flows = rows[rows["zone_id"].isin(made.index) & rows["origin"].isin(made.index)]
    imports = np.zeros((len(made), len(made)))
    np.add.at(imports, (flows["zone_id"].map(place).to_numpy(int), flows["origin"].map(place).to_numpy(int)), flows["import_mwh"].to_numpy(float))
    own, renewable = made["generation_mwh"].to_numpy(float), made["renewable_mwh"].to_numpy(float)
    # Its own generation makes each zone outweigh what it imports, so there is always one solution.
    used = np.linalg.solve(np.diag(own + imports.sum(1)) - imports, renewable)
    return pd.DataFrame({"zone_id": made.index, "hour": rows["hour"].iloc[0], "generation_mwh": own, "import_mwh": imports.sum(1),
                         "own_share": renewable / own, "used_share": np.clip(used, 0, 1)})


def traced_renewable_share(spark: SparkSession, root: str) -> DataFrame:
    """Renewable share of what each zone generates and of what it uses, hour by hour.

    Missing and negative energy counts as none. An hour's group has at most one row for each
    pair of zones.
    """
    energy = lambda c: F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0))
    added = lambda columns: sum((energy(F.col(c)) for c in columns), F.lit(0.0))
    hour, zones = hour_start("start").alias("hour"), area_zones(spark, root)
    none = F.lit(None)
    made = (feed(spark, root, "generation_actual").drop("zone_id").join(zones, "area_id").groupBy("zone_id", hour)
            .agg(F.sum(added(FEEDS["generation_actual"].measures)).alias("generation_mwh"), F.sum(added(RENEWABLE_MEASURES)).alias("renewable_mwh"))
            .select("zone_id", "hour", none.cast("long").alias("origin"), "generation_mwh", "renewable_mwh", none.cast("double").alias("import_mwh")))
    flows = (feed(spark, root, "border_flows").join(zones, "area_id").groupBy("zone_id", hour, F.col("counterpart_zone_id").alias("origin"))
             .agg(F.sum(energy(F.col("import_mwh"))).alias("import_mwh")))
    return made.unionByName(flows, allowMissingColumns=True).groupBy("hour").applyInPandas(mixed_shares, SHARES)
