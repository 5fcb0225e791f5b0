"""Past states of Silver, incidents and withdrawn runs on small invented readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from metriclake.operators.history import settling, silver_changes
from metriclake.schema import PROCESSED_COLUMN
from tests.rows import PROCESSED, raw_frame, reading

DAY = dt.timedelta(days=1)


def before(day):
    return F.col(PROCESSED_COLUMN) < F.lit(PROCESSED + day * DAY)


def history(spark):
    later = {"_processed_timestamp_utc": PROCESSED + DAY, "_run_id": "run-2"}
    return raw_frame(spark, [
        reading(), reading(data_volume_mb=5.0, **later),  # changed
        reading(tower_id=2), reading(tower_id=2, **later),  # sent again
        reading(tower_id=3), reading(tower_id=3, data_volume_mb=-1.0, **later),  # an invalid correction
        reading(tower_id=4, data_volume_mb=float("nan")), reading(tower_id=4, data_volume_mb=float("nan"), **later),
        reading(tower_id=5, **later),
        reading(tower_id=6), reading(tower_id=6, _processed_timestamp_utc=PROCESSED + DAY),  # the same run stored again
    ])


def test_changes_between_two_states_and_back(spark):
    raw = history(spark)
    found = {r["tower_id"]: (r["change_type"], r["before_volume"], r["after_volume"]) for r in silver_changes(raw, before(1), before(2)).collect()}
    assert found == {1: ("CHANGED", 100.0, 5.0), 3: ("REMOVED", 100.0, None), 5: ("ADDED", None, 100.0), 6: ("REMOVED", 100.0, None)}
    back = {r["tower_id"]: (r["change_type"], r["before_volume"], r["after_volume"]) for r in silver_changes(raw, before(2), before(1)).collect()}
    turned = {"ADDED": "REMOVED", "REMOVED": "ADDED", "CHANGED": "CHANGED"}
    assert back == {tower: (turned[kind], new, old) for tower, (kind, old, new) in found.items()}
    assert silver_changes(raw, before(2), before(2)).count() == 0


def test_totals_settle_once_all_rows_are_in(spark):
    found = {r["days_after"]: (r["record_count"], r["settled"]) for r in settling(history(spark), (0, 1, 2, 9)).collect()}
    assert found == {0: (0, False), 1: (5, False), 2: (4, True), 9: (4, True)}
