"""Properties on generated batches: Silver and the row rules against a plain-Python model."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metriclake.operators import quality as q
from metriclake.operators import rollups as ro
from metriclake.operators import versions as v
from tests.rows import BASE_EPOCH, PROCESSED, raw_frame, reading

# Made-up readings: few towers, regions and times so keys collide, plus NULLs,
# bad values, repeated lines, retries and corrections across three runs.
RUNS = [("run-a", PROCESSED), ("run-b", PROCESSED + dt.timedelta(hours=5)), ("run-b", PROCESSED + dt.timedelta(days=1)),
        ("run-c", PROCESSED + dt.timedelta(days=2))]
row_strategy = st.fixed_dictionaries({
    "tower_id": st.sampled_from([1, 2, 0, None]),
    "region": st.sampled_from(["North", " North", "South", "  ", None]),
    "timestamp": st.sampled_from([BASE_EPOCH, BASE_EPOCH + 3600, BASE_EPOCH + 86400, None]),
    "signal_strength": st.sampled_from([-80.0, -150.0, float("nan"), None]),
    "data_volume_mb": st.sampled_from([10.0, 0.0, -1.0, None]),
    "run": st.sampled_from(range(len(RUNS))),
})


def _rows(generated):
    out = []
    for g in generated:
        run_id, processed = RUNS[g["run"]]
        out.append(reading(tower_id=g["tower_id"], region=g["region"], timestamp=g["timestamp"],
                           signal_strength=g["signal_strength"], data_volume_mb=g["data_volume_mb"],
                           _run_id=run_id, _processed_timestamp_utc=processed))
    return out


def _local_ok(r) -> bool:
    region = r["region"].strip(" ") if r["region"] is not None else None
    s, vol = r["signal_strength"], r["data_volume_mb"]
    return (r["tower_id"] is not None and r["tower_id"] > 0 and region and r["timestamp"] is not None
            and s is not None and not math.isnan(s) and -140 <= s <= -20 and vol is not None and vol >= 0)


def _key(r):
    return (r["region"].strip(" ") if r["region"] is not None else None, r["tower_id"], r["timestamp"])


def model_silver(rows):
    per_run = Counter((r["_run_id"], _key(r)) for r in rows)
    best = {}
    for r in rows:
        k = _key(r)
        order = (r["_processed_timestamp_utc"], r["_run_id"])
        if k not in best or order > best[k][0]:
            best[k] = (order, [r])
        elif order == best[k][0]:
            best[k][1].append(r)
    kept = {}
    for k, (_, tied) in best.items():
        r = tied[0]
        if len(tied) == 1 and per_run[(r["_run_id"], k)] == 1 and _local_ok(r):
            kept[k] = (r["data_volume_mb"], r["_run_id"])
    return kept


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=25))
def test_silver_matches_the_model(spark, generated):
    rows = _rows(generated)
    got = {(r["region"], r["tower_id"], r["timestamp"]): (r["data_volume_mb"], r["_run_id"])
           for r in v.silver_rows(q.flagged_rows(raw_frame(spark, rows))).collect()}
    assert got == model_silver(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=25))
def test_split_is_whole_and_invalid_rows_match_the_model(spark, generated):
    rows = _rows(generated)
    candidate = q.silver_candidate(raw_frame(spark, rows))
    per_run = Counter((r["_run_id"], _key(r)) for r in rows)
    expected_invalid = sum(1 for r in rows if not _local_ok(r) or per_run[(r["_run_id"], _key(r))] > 1)
    assert q.rejected(candidate).count() == expected_invalid
    assert q.accepted(candidate).count() + expected_invalid == len(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=25), st.integers(min_value=1, max_value=5))
def test_rollup_does_not_depend_on_partitioning(spark, generated, parts):
    rows = _rows(generated)
    frame = raw_frame(spark, rows)
    a = ro.hourly_rollup(v.silver_rows(q.flagged_rows(frame))).collect()
    b = ro.hourly_rollup(v.silver_rows(q.flagged_rows(frame.repartition(parts)))).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
