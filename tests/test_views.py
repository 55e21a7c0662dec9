"""Zone, dashboard, ranking and match operators on small built tables, against plain-Python versions."""

import random

import pytest
from pyspark.sql import functions as F

from motionmetrics.functions import position_group
from motionmetrics.operators import dashboard as dash
from motionmetrics.operators import matches as mt
from motionmetrics.operators import zones as zn
from motionmetrics.operators.dimensions import match_catalog

RUN_SCHEMA = ("game_id string, player_id string, start_frame_id bigint, peak_speed_kmh double, "
              "pct_of_vmax double, distance_m double, duration_sec double, start_x float, start_y float, "
              "team_short string, pos string, position string")


def made_up_runs(n=300, seed=7):
    rnd = random.Random(seed)
    edges_x = [-53.0, -35.0, -17.5, 0.0, 17.5, 35.0, 53.0, -60.0, 60.0]
    edges_y = [-20.4, -11.33, -6.8, 6.8, 11.33, 20.4, -40.0, 40.0]
    rows = []
    for i in range(n):
        x = rnd.choice(edges_x) if i % 5 == 0 else rnd.uniform(-55, 55)
        y = rnd.choice(edges_y) if i % 7 == 0 else rnd.uniform(-36, 36)
        rows.append((f"g{i % 3}", f"p{i % 11}", i, rnd.uniform(20, 36), rnd.uniform(0.85, 1.1), rnd.uniform(5, 40),
                     rnd.uniform(1, 4), x, y, f"T{i % 4}", ["GK", "DEF", "MID", "FWD"][i % 4],
                     [None, "CB", " cm", "ST"][i % 4]))
    return rows


def cell(v, edges):
    return sum(1 for e in edges if v > e)


def f32(v):
    import numpy as np

    return float(np.float32(v))


def test_zone_grid_matches_plain_count(spark):
    rows = made_up_runs()
    df = spark.createDataFrame(rows, RUN_SCHEMA)
    got = {(r.zone_row, r.zone_col): r for r in zn.zone_grid(df).collect()}
    assert len(got) == 9
    counts = {}
    for r in rows:
        key = (cell(f32(r[8]), zn.GRID3_Y_EDGES), cell(f32(r[7]), zn.GRID3_X_EDGES))
        counts.setdefault(key, []).append(r[3])
    busiest = max(len(v) for v in counts.values())
    for key, r in got.items():
        peaks = counts.get(key, [])
        assert r.n_runs == len(peaks)
        assert r.pct_of_total == pytest.approx(100 * len(peaks) / len(rows))
        assert r.avg_peak_speed_kmh == pytest.approx(sum(peaks) / len(peaks) if peaks else 0.0)
        assert r.intensity == pytest.approx(len(peaks) / busiest)


def test_match_grid_has_nine_cells_per_game(spark):
    df = spark.createDataFrame(made_up_runs(), RUN_SCHEMA)
    grid = zn.zone_grid(df, by=["game_id"])
    per_game = {r.game_id: r["count"] for r in grid.groupBy("game_id").count().collect()}
    assert per_game == {"g0": 9, "g1": 9, "g2": 9}
    assert grid.groupBy("game_id").agg(F.sum("n_runs").alias("n")).where("n <> 100").count() == 0


def test_player_grid_and_top_zones(spark):
    rows = made_up_runs()
    df = spark.createDataFrame(rows, RUN_SCHEMA)
    grid = zn.player_zone_grid(df)
    assert grid.count() == 11 * 30
    top = zn.player_top_zones(grid).where(F.col("player_id") == "p3").orderBy("rank").collect()
    mine = [r for r in rows if r[1] == "p3"]
    counts = {}
    for r in mine:
        key = (cell(f32(r[8]), zn.GRID5_Y_EDGES), cell(f32(r[7]), zn.GRID6_X_EDGES))
        counts[key] = counts.get(key, 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:3]
    assert [((r.zone_row, r.zone_col), r.n_runs) for r in top] == expected
    assert top[0].channel == zn.CHANNELS[top[0].zone_row]
    assert top[0].third == zn.COLUMN_THIRDS[top[0].zone_col // 2]


def test_third_boundary_rules(spark):
    xs = [-60.0, -53.0, -17.5, 0.0, 17.5, 53.0, 60.0]
    df = spark.createDataFrame([(x,) for x in xs], "start_x float")
    upper = [r[0] for r in df.select(zn.third_upper_edge("start_x")).collect()]
    closed = [r[0] for r in df.select(zn.third_right_closed("start_x")).collect()]
    d, m, a = zn.THIRDS
    assert upper == [d, d, m, m, a, a, a]
    assert closed == [None, None, d, m, m, a, None]


def test_position_groups_are_exact(spark):
    codes = ["GK", "LCB", "cm", " CM", "DM", "WB", None, "ST", "RAM"]
    df = spark.createDataFrame([(c,) for c in codes], "position string")
    assert [r[0] for r in df.select(position_group("position")).collect()] == [
        "GK", "DEF", "UNK", "UNK", "UNK", "UNK", "UNK", "FWD", "MID"]


def test_match_catalog_label_and_rank(spark):
    rows = [("2", "2025-09-01T10:00:00Z", "AAA", "BBB", 2, "Group Stage"),
            ("10", "2025-09-01T10:00:00", "CCC", "DDD", 5, "Knockout"),
            ("3", None, "EEE", "FFF", None, None)]
    df = spark.createDataFrame(rows, "game_id string, date string, home_team_short string, "
                                     "away_team_short string, week int, round string")
    got = {r.game_id: r for r in match_catalog(df).collect()}
    assert got["2"].label == "AAA vs BBB  ·  W2  (GR)"
    assert got["10"].label == "CCC vs DDD  ·  W5  (KN)" and got["3"].label is None
    assert (got["10"].date_rank, got["2"].date_rank, got["3"].date_rank) == (1, 2, 3)
    assert got["2"].match_day == "2025-09-01"


SUMMARY_SCHEMA = ("player_id string, player_name string, team_name string, team_short string, position string, "
                  "vmax_kmh double, threshold_kmh double, low_confidence boolean, games_appeared bigint, "
                  "total_runs bigint, runs_per_game double, hsr_distance_per_game_m double, "
                  "mean_pct_of_vmax_pct double, tournament_peak_speed_kmh double")


def made_up_summary(spark):
    rows = [
        ("a", "A", "Team 1", "T1", "CB", 30.0, 24.0, False, 3, 9, 3.0, 50.0, 101.0, 31.0),
        ("b", "B", "Team 1", "T1", "ST", 22.0, 17.6, False, 2, 2, 1.0, 20.0, 99.0, 23.0),
        ("c", "C", "Team 2", "T2", "GK", 26.0, 20.8, False, 1, 1, 1.0, 10.0, 95.0, 26.0),
        ("d", "D", None, None, "CM", 28.0, 22.4, False, 4, 4, 1.0, 30.0, 98.0, 28.0),
        ("e", "E", "Team 2", "T2", "DM", 27.0, 21.6, False, 5, 5, 1.0, 40.0, 97.0, 27.0),
    ]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def test_cohort_kpis_table_and_profiles(spark):
    summary = made_up_summary(spark)
    runs = spark.createDataFrame(
        [("g1", "a", 0.9, 2.0, 20.0, 30.0), ("g2", "a", 1.05, 2.0, 20.0, 31.0), ("g1", "b", 0.95, 1.0, 10.0, 22.0)],
        "game_id string, player_id string, pct_of_vmax double, duration_sec double, distance_m double, "
        "peak_speed_kmh double")
    dyn = dash.dynamic_summary(summary, runs)
    d = {r.player_id: r for r in dyn.collect()}
    assert (d["a"].total_runs_dynamic, d["a"].games_with_runs, d["a"].runs_per_game_dynamic) == (2, 2, 1.0)
    assert d["a"].mean_pct_dynamic == 97.5 and d["a"].mean_peak_dynamic == 30.5
    assert (d["c"].total_runs_dynamic, d["c"].games_with_runs, d["c"].runs_per_game_dynamic) == (0, None, 0.0)
    assert d["c"].mean_peak_dynamic == 0.0 and d["c"].total_distance_dynamic is None
    groups = summary.select("player_id", F.col("position").alias("pos_detail"), position_group("position").alias("pos"))
    cohort = dash.filter_cohort(summary, dyn, groups)
    assert sorted(r.player_id for r in cohort.collect()) == ["a", "b"]
    k = dash.headline_kpis(cohort).first()
    assert (k.n_players, k.n_below_20) == (2, 1)
    assert k.pct_below_20 == 50.0 and k.break_even_vmax_kmh == pytest.approx(20 / 0.85)
    table = dash.player_table(cohort).collect()
    assert [r.player_id for r in table] == ["a", "b"] and table[0].mean_pct_of_vmax_pct == 100.0
    prof = {r.pos: r for r in dash.position_profile(cohort).collect()}
    radar = {(r.pos, r.metric): r.score for r in dash.position_radar(dash.position_profile(cohort)).collect()}
    assert radar[("DEF", "avg_vmax")] == 100.0 and radar[("FWD", "avg_vmax")] == 0.0
    assert prof["DEF"].n_players == 1
    empty = dash.headline_kpis(cohort.where("false")).first()
    assert (empty.n_players, empty.pct_below_20, empty.avg_vmax_kmh) == (0, 0.0, None)


def test_delta_histogram_bins(spark):
    deltas = [-10, -10, -4, 0, 0, 3, 20]
    df = spark.createDataFrame([(str(i), d, "gained" if d > 0 else "lost" if d < 0 else "unchanged")
                                for i, d in enumerate(deltas)], "player_id string, run_delta bigint, category string")
    got = {(r.bin, r.category): r for r in dash.delta_histogram(df).collect()}
    w = 30 / 30
    assert got[(29, "gained")].n_players == 1 and got[(0, "lost")].n_players == 2
    assert got[(6, "lost")].bin_low == -10 + 6 * w
    same = spark.createDataFrame([("a", 2, "gained"), ("b", 2, "gained")], "player_id string, run_delta bigint, category string")
    assert [(r.bin, r.n_players) for r in dash.delta_histogram(same).collect()] == [(0, 2)]


def test_phase_summary_scheduled_games(spark):
    cohort = spark.createDataFrame(
        [("g1", "a", 1.0, 30.0, 10.0, 2.0, "DEF"), ("g9", "a", 0.9, 28.0, 12.0, 1.0, "DEF")],
        "game_id string, player_id string, pct_of_vmax double, peak_speed_kmh double, distance_m double, "
        "duration_sec double, pos string")
    export = spark.createDataFrame([("g1", "Group Stage", 1), ("g2", "Group Stage", 2), ("g3", "Knockout", 4)],
                                   "game_id string, round string, week int")
    got = {r["round"]: r for r in mt.phase_summary(cohort, export).collect()}
    assert got["Group Stage"].n_games == 2 and got["Group Stage"].runs_per_game == 0.5
    assert got[None].n_games is None and got[None].runs_per_game is None
    pos = {(r["round"], r.pos): r for r in mt.phase_by_position(cohort, export).collect()}
    assert pos[("Group Stage", "DEF")].runs_per_game == 0.5
