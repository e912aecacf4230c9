"""Results must not depend on the caller's session time zone."""

from functools import partial

import pytest

from frames import spark_rows, tables_dir
from rillflow.plans import activity, behavior, cdc

PLANS = {
    "behavior_window_counts": behavior.behavior_window_counts,
    "late_behavior_rows": behavior.late_behavior_rows,
    "traffic_minutes_backfill": partial(activity.traffic_minutes_backfill, now="2026-03-09 00:00:00"),
    "cdc_state_as_of": partial(cdc.cdc_state_as_of, as_of="2026-03-05 12:00:00"),
    "profile_decode": activity.profile_decode,
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_same_rows_in_any_session_zone(spark, name):
    folder = tables_dir("sf0.01")

    def rows(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = PLANS[name](spark, folder)
            return spark_rows(df.select(*[c for c, t in df.dtypes if t != "timestamp"]))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    assert rows("America/New_York") == rows("UTC")
