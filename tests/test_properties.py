"""Rank bounds of the approximate queries, ingestion against plain Python, refresh and layer round trips."""

import json
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from motionmetrics.plans import ingest_jobs as ij
from motionmetrics.plans import tracking_jobs as tj
from motionmetrics.sources.tables import Lake

from .helpers import assert_rows_match


def rank_ok(values, v, q, n_total):
    s = np.sort(np.asarray(values))
    lo = np.searchsorted(s, v, side="left") + 1
    hi = np.searchsorted(s, v, side="right")
    target = q * n_total
    bound = n_total / 10000 + 1
    return v in set(s) and (min(abs(r - target) for r in range(lo, hi + 1)) <= bound)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_vmax_rank_bound(spark, request, which):
    d = request.getfixturevalue(which)
    speeds = tj.frame_speed_job(spark, d).where("player_id <> 'ball' AND speed_kmh IS NOT NULL").toPandas()
    approx = tj.player_vmax_approx_job(spark, d).toPandas()
    by_player = speeds.groupby("player_id")["speed_kmh"].apply(list).to_dict()
    assert set(approx.player_id) == set(by_player)
    for r in approx.itertuples():
        vals = by_player[r.player_id]
        assert r.frame_count == len(vals) and r.low_confidence == (len(vals) < 250)
        assert rank_ok(vals, r.vmax_kmh, 0.999, len(vals))
        assert abs(r.speed_threshold_kmh - round(0.8 * r.vmax_kmh + 1e-12, 2)) <= 0.0100001


def test_top_speed_profile_median_rank(spark, sf001):
    tops = tj.player_top_speeds_job(spark, sf001).toPandas()
    prof = {r.k: r for r in tj.top_speed_profile_job(spark, sf001).collect()}
    for k in (5, 10, 25):
        vals = tops[f"top{k}_mean"].dropna().to_numpy()
        r = prof[k]
        assert r.n_players == len(vals)
        assert r.avg_mean == pytest.approx(vals.mean()) and r.max_mean == vals.max() and r.min_mean == vals.min()
        assert rank_ok(vals, r.median_mean, 0.5, len(vals))


SCHEMA_TYPES = {"game_id": str, "frame_id": int, "period_id": int, "timestamp": float, "ball_state": str,
                "ball_owning_team_id": str, "team_id": str, "player_id": str, "x": float, "y": float, "z": float}


def parses(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    for k, t in SCHEMA_TYPES.items():
        v = obj.get(k)
        if v is None:
            continue
        if t is int and (not isinstance(v, int) or isinstance(v, bool)):
            return False
        if t is float and (not isinstance(v, (int, float)) or isinstance(v, bool)):
            return False
    return True


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ingest_report_against_plain_python(spark, request, which):
    d = request.getfixturevalue(which)
    listing = pd.read_parquet(f"{d}/file_listing.parquet")
    lines = pd.read_parquet(f"{d}/frame_lines.parquet")
    staged = set(pd.read_parquet(f"{d}/tracking.parquet", columns=["game_id"]).game_id)
    rows = []
    for path in listing.path:
        m = re.match(r"^/landing/tracking/([^/]+)\.jsonl\.bz2$", path)
        if not m or m.group(1).startswith("."):
            continue
        g = m.group(1)
        mine = lines[lines.file_name == path[len("/landing/"):]]
        body = [v for v in mine.value if v is not None and v.strip() != ""]
        bad = sum(1 for v in body if not parses(v))
        status = "staged" if g in staged else "empty" if not body else "bad" if bad else "ok"
        rows.append((g, status, len(body), bad))
    expected = pd.DataFrame(rows, columns=["game_id", "status", "n_lines", "n_bad_lines"])
    actual = ij.ingest_report_job(spark, d).toPandas()
    assert_rows_match(actual, expected, ["game_id"])


def test_bronze_ingest_is_idempotent_and_exact(spark, sf001):
    first = ij.bronze_ingest_job(spark, sf001).toPandas()
    again = ij.bronze_ingest_job(spark, sf001).toPandas()
    assert len(first) == len(again) > 0
    lines = pd.read_parquet(f"{sf001}/frame_lines.parquet")
    good = lines[lines.file_name == "tracking/4002.jsonl.bz2"]
    objs = [json.loads(v) for v in good.value if v.strip()]
    alive = [o for o in objs if o.get("ball_state") == "alive"]
    assert len(first) == len(alive)
    assert sorted(first.timestamp)[:3] == sorted(round(o["timestamp"] * 1000) for o in alive)[:3]
    assert set(first.game_id) == {"4002"}


def test_incremental_refresh_equals_full_rebuild(spark, sf001):
    refreshed = tj_runs_over_combined(spark, sf001)
    got = ij.incremental_silver_refresh_job(spark, sf001).toPandas()
    assert_rows_match(got, refreshed, ["game_id", "player_id", "start_frame_id"], tol=1e-9)
    again = ij.incremental_silver_refresh_job(spark, sf001).toPandas()
    assert len(again) == len(got)


def tj_runs_over_combined(spark, d):
    from motionmetrics.operators.kinematics import frame_speed, player_vmax, tag_frames
    from motionmetrics.operators.runs import relative_runs

    frames = ij.combined_frames(spark, d)
    speeds = frame_speed(frames)
    return relative_runs(tag_frames(speeds, player_vmax(speeds))).toPandas()


def test_lake_round_trip_keeps_types(spark, sf001, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    df = spark.createDataFrame([("001", 1, 2.5), ("002", 2, None)], "game_id string, n bigint, v double")
    stored = lake.write(df, "t", partition_by=("game_id",))
    assert stored.schema == df.schema
    assert sorted(stored.collect()) == sorted(df.collect())
    lake.write(df, "t", mode="append", partition_by=("game_id",))
    log = lake.write_log().where(F.col("table") == "t").orderBy("version").collect()
    assert [(r.version, r.rows) for r in log] == [(0, 2), (1, 4)]


def test_exact_percentiles_match_numpy_with_ties(spark):
    from motionmetrics.operators.percentiles import exact_percentiles

    rnd = np.random.default_rng(11)
    rows = []
    for g in range(12):
        n = int(rnd.integers(1, 400))
        vals = np.round(rnd.gamma(3.0, 4.0, size=n), 1 if g % 2 else 4)
        vals[: n // 5] = 45.0
        rows += [(f"g{g}", float(v)) for v in vals]
    rows.append(("g_null", None))
    df = spark.createDataFrame(rows, "k string, v double")
    got = {(r.k, r.percentile): (r.n, r.value) for r in exact_percentiles(df, ["k"], "v", [0.0, 50.0, 99.5, 99.9, 100.0]).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"]).dropna()
    for k, grp in pdf.groupby("k"):
        for p in (0.0, 50.0, 99.5, 99.9, 100.0):
            n, value = got[(k, p)]
            assert n == len(grp)
            assert value == pytest.approx(np.percentile(grp.v.to_numpy(), p), rel=1e-12, abs=1e-12)
    assert not any(k == "g_null" for k, _ in got)


def test_reports_over_written_layers_equal_a_fresh_build(spark, sf001):
    from motionmetrics.plans.context import JobContext

    ij.layers_build_job(spark, sf001)
    stored = JobContext.from_layers(spark, sf001)
    fresh = JobContext(spark, sf001, frames=ij.combined_frames(spark, sf001))
    for attr in ("summary", "comparison", "cohort_runs"):
        a, b = getattr(stored, attr), getattr(fresh, attr)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, attr
