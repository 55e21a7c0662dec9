"""Slider views, recovery, possession and peak minutes against plain Python, on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from motionmetrics.operators import thresholds as th
from motionmetrics.operators.effort import peak_windows, possession_effort, recovery_gaps

PCTS = (80, 90)
RUNS = [("g1", "a", 0.8), ("g1", "a", 0.9), ("g2", "a", 0.95), ("g1", "b", 0.85), ("g2", "b", 0.8), ("g1", "c", 1.0)]


def made_up_runs(spark):
    return spark.createDataFrame(RUNS, "game_id string, player_id string, pct_of_vmax double")


def made_up_groups(spark):
    return spark.createDataFrame([("a", "DEF"), ("b", "FWD"), ("c", "UNK")], "player_id string, pos string")


def test_leaderboards_count_runs_again_at_every_position(spark):
    summary = spark.createDataFrame([(p, p.upper(), "T", 2) for p in "abc"],
                                    "player_id string, player_name string, team_short string, games_appeared bigint")
    rows = th.leaderboards(summary, made_up_runs(spark), made_up_groups(spark), PCTS).collect()
    got = {(r.pct, r["rank"]): (r.player_id, r.total_runs, r.games_with_runs, r.runs_per_game) for r in rows}
    assert got == {(80, 1): ("a", 3, 2, 1.5), (80, 2): ("b", 2, 2, 1.0), (90, 1): ("a", 2, 2, 1.0), (90, 2): ("b", 0, 0, 0.0)}


def test_team_outperformance_keeps_teams_without_qualifying_runs(spark):
    mart = spark.createDataFrame([("a", "Reds", "R", 2), ("b", "Blues", "B", 2), ("c", "Blues", "B", 9)],
                                 "player_id string, team_name string, team_short string, n_games bigint")
    flat = spark.createDataFrame([("b", 1)], "player_id string, runs_absolute bigint")
    rows = th.team_outperformance_by_threshold(mart, made_up_runs(spark), flat, made_up_groups(spark), PCTS).collect()
    got = {(r.pct, r.team_short): tuple(r)[3:] for r in rows}
    assert got == {(80, "R"): (3, 0, 3, 300.0, 1, 0, 1), (80, "B"): (2, 1, 1, 100.0, 1, 0, 1),
                   (90, "R"): (2, 0, 2, 200.0, 1, 0, 1), (90, "B"): (0, 1, -1, -100.0, 0, 1, 1)}


def test_match_comparison_takes_both_counts_from_one_match(spark):
    flat = spark.createDataFrame([("g1", "a"), ("g3", "b"), ("g1", "c")], "game_id string, player_id string")
    vmax = spark.createDataFrame([("a", False), ("b", False), ("c", True)], "player_id string, low_confidence boolean")
    rows = th.match_comparison_by_threshold(made_up_runs(spark), flat, vmax, PCTS).collect()
    got = {(r.pct, r.game_id, r.player_id): (r.runs_relative, r.runs_absolute, r.category) for r in rows}
    assert got == {
        (80, "g1", "a"): (2, 1, "gained"), (80, "g2", "a"): (1, 0, "gained"), (80, "g1", "b"): (1, 0, "gained"),
        (80, "g2", "b"): (1, 0, "gained"), (80, "g3", "b"): (0, 1, "lost"), (90, "g1", "a"): (1, 1, "unchanged"),
        (90, "g2", "a"): (1, 0, "gained"), (90, "g3", "b"): (0, 1, "lost")}


def test_gaps_stay_within_a_period(spark):
    runs = spark.createDataFrame([("g", "a", 1, 100, 149), ("g", "a", 1, 200, 230), ("g", "a", 2, 300, 330)],
                                 "game_id string, player_id string, period_id int, start_frame_id bigint, end_frame_id bigint")
    assert [tuple(r) for r in recovery_gaps(runs).collect()] == [("g", "a", 1, 149, 200, 2.0)]


def test_a_run_counts_for_each_side_that_has_the_ball(spark):
    owners = ["us"] * 10 + ["them"] * 15 + [None] * 5
    rows = [("g", "a", i, 1, 0.0, 0.0, 27.0, True, "us", o) for i, o in enumerate(owners)]
    rows += [("g", "a", 100 + i, 1, 0.0, 0.0, 27.0, True, "us", "us") for i in range(24)]  # too short for a run
    tagged = spark.createDataFrame(rows, "game_id string, player_id string, frame_id bigint, period_id int, x float, y float, "
                                         "speed_kmh double, is_hsr_frame boolean, team_id string, ball_owning_team_id string")
    got = {r.possession: (r.n_frames, r.duration_sec, r.distance_m, r.n_runs) for r in possession_effort(tagged).collect()}
    assert got == {"own": (10, 0.4, pytest.approx(3.0), 1), "opponent": (15, 0.6, pytest.approx(4.5), 1),
                   "none": (5, 0.2, pytest.approx(1.5), 1)}


def test_peak_windows_equal_trying_every_start(spark):
    rnd = random.Random(5)
    speeds = {(p, f): rnd.uniform(0, 30) for p in (1, 2) for f in rnd.sample(range(p * 10000, p * 10000 + 6000), 400)}
    rows = [("g", "a", p, f, v) for (p, f), v in speeds.items()] + [("g", "a", 1, 1, None), ("g", "ball", 1, 1, 90.0)]
    df = spark.createDataFrame(rows, "game_id string, player_id string, period_id int, frame_id bigint, speed_kmh double")

    def total(period, start, minutes):
        return sum(v for (p, f), v in speeds.items() if p == period and start <= f < start + 1500 * minutes) / 90

    got = peak_windows(df).orderBy("window_min").collect()
    assert [r.window_min for r in got] == [1, 3, 5]
    for r in got:
        assert r.distance_m == pytest.approx(max(total(p, f, r.window_min) for p, f in speeds))
        assert r.distance_m == pytest.approx(total(r.period_id, r.start_frame_id, r.window_min))
    assert peak_windows(df.where(F.lit(False))).count() == 0
