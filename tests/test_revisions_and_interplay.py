"""Top-speed history, glitches, opponents, joint runs, turnovers and team views against plain Python, on rows made up for the tests."""

import itertools
import math
import random

import pytest

from motionmetrics.operators import interplay
from motionmetrics.operators import revisions as rv
from motionmetrics.operators.dashboard import cohort_runs, match_summary
from motionmetrics.operators.kinematics import frame_speed, player_vmax, tag_frames
from motionmetrics.operators.matches import team_drilldown
from motionmetrics.operators.percentiles import running_percentile
from motionmetrics.operators.runs import relative_runs

from .frames import DASH, SPRINT, STROLL, Course, frames_df

SPEEDS = "game_id string, player_id string, frame_id bigint, period_id int, x float, y float, speed_kmh double"
RUNS = "game_id string, player_id string, start_frame_id bigint, end_frame_id bigint, period_id int, team_id string"


def percentile(values, p):
    s, h = sorted(values), p / 100 * (len(values) - 1)
    return s[math.floor(h)] + (h - math.floor(h)) * (s[math.ceil(h)] - s[math.floor(h)])


@pytest.mark.parametrize("p", [0, 50, 99.9])
def test_running_percentiles_equal_sorting_all_values_so_far(spark, p):
    rnd = random.Random(3)
    games = {("a", g): [round(rnd.uniform(0, 9), 2) for _ in range(rnd.randint(1, 60))] for g in range(1, 7)}
    games |= {("b", 1): [5.0] * 7, ("b", 2): [0.0]}
    values = spark.createDataFrame([(k, str(g), v) for (k, g), vs in games.items() for v in vs], "k string, g string, v double")
    steps = spark.createDataFrame([(k, str(g), g) for k, g in games], "k string, g string, step_no int")
    got = {(r.k, int(r.g)): (r.n, r.value) for r in running_percentile(values, steps, "k", "g", "v", p).collect()}
    for k, g in games:
        known = [v for (k2, g2), vs in games.items() if k2 == k and g2 <= g for v in vs]
        assert got[k, g] == (len(known), pytest.approx(percentile(known, p), abs=1e-12))
    assert len(got) == len(games)


def test_history_ends_with_the_published_figures(spark):
    rnd = random.Random(9)
    rows = []
    for game, top in (("9", 20.0), ("10", 30.0), ("11", 25.0)):  # 9 comes before 10, as numbers do
        for i in range(300):
            rows.append((game, "a", i, 1, 0.0, 0.0, top if 100 <= i < 130 else rnd.uniform(0, 10)))
    rows += [("9", "ball", 1, 1, 0.0, 0.0, 40.0), ("12", "a", 1, 1, 0.0, 0.0, None)]
    speeds = spark.createDataFrame(rows, SPEEDS)
    vmax = player_vmax(speeds)
    got = rv.top_speed_history(speeds, relative_runs(tag_frames(speeds, vmax))).orderBy("game_no").collect()
    assert [(r.game_id, r.game_no, r.frame_count, r.vmax_kmh, r.n_runs, r.n_runs_final) for r in got] == [
        ("9", 1, 300, 20.0, 1, 0), ("10", 2, 600, 30.0, 1, 1), ("11", 3, 900, 30.0, 1, 1)]
    final = vmax.first()
    assert (got[-1].vmax_kmh, got[-1].low_confidence) == (final.vmax_kmh, final.low_confidence)


def test_a_glitch_splits_a_run_and_raises_the_top_speed(spark):
    steady = [("g", p, i, 1, 0.0, 0.0, 30.0 if i < 60 else 5.0) for p in "ab" for i in range(400)]
    raw = [r[:6] + (90.0,) if (r[1], r[2]) == ("a", 30) else r for r in steady]  # a made-up glitch
    raw += [("g", "c", 1, 1, 0.0, 0.0, 200.0), ("g", "ball", 1, 1, 0.0, 0.0, 99.0)]
    raw = spark.createDataFrame(raw, SPEEDS)
    capped, clean = rv.cap_speeds(raw), rv.cap_speeds(raw, drop_glitches=True)
    tables = [t for s in (capped, clean) for v in [player_vmax(s)] for t in (v, relative_runs(tag_frames(s, v)))]
    got = {r.player_id: r for r in rv.glitch_effects(rv.glitch_frames(raw), *tables).collect()}
    assert sorted(got) == ["a", "b", "c"]
    assert got["a"].vmax_kmh > got["a"].vmax_kmh_clean == 30.0
    assert (got["a"].n_glitches, got["a"].n_runs_clean) == (1, 2)
    assert tuple(got["b"])[1:] == (0, 30.0, 30.0, False, False, 1, 1)
    assert tuple(got["c"])[1:] == (1, 45.0, None, True, True, 0, 0)


def test_separation_equals_measuring_every_opponent(spark):
    rnd = random.Random(4)
    at = lambda: (rnd.uniform(-50, 50), rnd.uniform(-30, 30))
    seen = {(p, f): at() for p in ("r1", "r2", "b1", "b2", "ball") for f in range(60) if p[0] == "r" or rnd.random() < 0.4}
    seen["b1", 20] = (math.nan, 0.0)
    rows = [("g", p, f, 1, x, y, 30.0, p[0], p == "r1" and 10 <= f < 40) for (p, f), (x, y) in seen.items()]
    rows += [("alone", "r1", f, 1, 0.0, 0.0, 30.0, "r", True) for f in range(30)]
    tagged = spark.createDataFrame(rows, SPEEDS + ", team_id string, is_hsr_frame boolean")
    got = {r.game_id: r for r in interplay.run_separation(interplay.frames_in_runs(tagged), tagged).collect()}

    def gap(f):
        x, y = seen["r1", f]
        return min((math.dist((x, y), seen[p, f]) for p in ("b1", "b2") if (p, f) in seen and not math.isnan(seen[p, f][0])), default=None)

    run, gaps = got["g"], [gap(f) for f in range(10, 40)]
    near = lambda v: None if v is None else pytest.approx(v, rel=1e-5)
    assert (run.start_frame_id, run.end_frame_id) == (10, 39)
    assert (run.start_gap_m, run.end_gap_m, run.min_gap_m) == (near(gaps[0]), near(gaps[-1]), near(min(g for g in gaps if g is not None)))
    assert tuple(got["alone"])[4:] == (None, None, None, None)


def test_joint_runs_equal_counting_every_frame(spark):
    rnd = random.Random(8)
    runs = [("g", str(p), s, s + rnd.randint(24, 60), period, "t") for period in (1, 2) for p in range(5)
            for s in range(period * 1000 + p, period * 1000 + 600, 90)]
    runs += [("g", "x", 1700, 1730, 1, "u"), ("g", "y", 1731, 1760, 1, "u")]  # one takes over from the other
    got = {(r.team_id, r.n_running): (r.n_frames, r.duration_sec, r.n_spells)
           for r in interplay.joint_runs(spark.createDataFrame(runs, RUNS)).collect()}
    want = {}
    for team in "tu":
        count = {}
        for *_, first, last, period, t in [r for r in runs if r[5] == team]:
            for f in range(first, last + 1):
                count[period, f] = count.get((period, f), 0) + 1
        for n in set(count.values()):
            frames = [k for k, v in count.items() if v == n]
            starts = sum(count.get((p, f - 1)) != n for p, f in frames)
            want[team, n] = (len(frames), len(frames) / 25, starts)
    assert got == want and got["u", 1] == (61, 2.44, 1)


def test_turnovers_pass_over_frames_without_a_clear_owner(spark):
    def frame(f, owner, state="alive", period=1, player="p"):
        return ("g", f, period, f * 40, state, owner, "a", player, 0.0, 0.0, 0.0)

    rows = [frame(1, "a"), frame(2, None), frame(3, "b", "dead"), frame(4, "a"), frame(5, "a"), frame(5, "b", player="q"), frame(6, "b"),
            frame(7, None), frame(40000, "b"), frame(40001, "a"), frame(50000, "b", period=2)]
    changes = interplay.turnovers(frames_df(spark, rows))
    assert sorted(tuple(r) for r in changes.collect()) == [("g", 1, 6, "a", "b"), ("g", 1, 40001, "b", "a")]
    runs = spark.createDataFrame([("g", "p", 5, 40, 1, "a"), ("g", "p", 6, 40, 1, "b"), ("g", "q", 56, 99, 1, "a"), ("g", "p", 81, 99, 1, "a"),
                                  ("g", "p", 50001, 50040, 2, "a"), ("h", "p", 7, 40, 1, "a")], RUNS)
    got = sorted(tuple(r) for r in interplay.turnover_response(changes, runs).collect())
    assert got == [("g", 1, 6, "a", "b", 2.0, 0.0), ("g", 1, 40001, "b", "a", None, None)]


def made_up_cohort(spark):
    rnd = random.Random(6)
    pos = {p: rnd.choice(["DEF", "MID"]) for p in range(6)}
    rows = [(str(rnd.randint(1, 4)), str(p), "RB"[p % 2], pos[p], rnd.uniform(20, 35), rnd.uniform(0.8, 1), rnd.uniform(5, 50), rnd.uniform(1, 5))
            for p in rnd.choices(range(6), k=80)]
    names = ["game_id", "player_id", "team_short", "pos", "peak_speed_kmh", "pct_of_vmax", "distance_m", "duration_sec"]
    return [dict(zip(names, r)) for r in rows], spark.createDataFrame(rows, names)


def test_every_view_of_the_drilldown_equals_grouping_by_hand(spark):
    runs, cohort = made_up_cohort(spark)
    rounds = {"1": "Group", "2": "Final", "3": None}  # match 4 isn't listed
    got = team_drilldown(cohort, spark.createDataFrame(list(rounds.items()), "game_id string, round string")).collect()
    views = {"team": [], "round": ["round"], "round_position": ["round", "pos"], "match": ["game_id"],
             "match_position": ["game_id", "pos"], "match_player": ["game_id", "player_id"]}
    want = {}
    for run, (view, by) in itertools.product(runs, views.items()):
        run = run | {"round": rounds.get(run["game_id"])}
        key = (view, run["team_short"], *[run[c] if c in by else None for c in ("round", "game_id", "pos", "player_id")])
        want.setdefault(key, []).append(run)
    assert len(got) == len(want) and {tuple(r)[:6] for r in got} == set(want)
    for r in got:
        group = want[tuple(r)[:6]]
        mean = lambda c: sum(g[c] for g in group) / len(group)
        assert (r.total_runs, r.n_players, r.n_games) == (len(group), *[len({g[c] for g in group}) for c in ("player_id", "game_id")])
        assert (r.total_dist, r.avg_speed, r.avg_duration) == pytest.approx(
            (mean("distance_m") * len(group), mean("peak_speed_kmh"), mean("duration_sec")))
        assert r.peak_speed == max(g["peak_speed_kmh"] for g in group) and r.avg_pct_vmax == pytest.approx(100 * mean("pct_of_vmax"), abs=0.0501)


def test_match_summary_keeps_players_without_a_run_in_the_match(spark):
    runs, cohort = made_up_cohort(spark)
    summary = spark.createDataFrame([("0", "Zero", "R", 30.0), ("9", "Nine", "B", 20.0)],
                                    "player_id string, player_name string, team_short string, vmax_kmh double")
    speeds = spark.createDataFrame([(g, p, 1.0) for g in "1234" for p in ("0", "9", "5")] + [("5", "9", None)],
                                   "game_id string, player_id string, speed_kmh double")
    got = {(r.game_id, r.player_id): r for r in match_summary(summary, cohort, speeds).collect()}
    assert sorted(got) == sorted(itertools.product("1234", ("0", "9")))
    for g in "1234":
        assert got[g, "0"].total_runs_dynamic == sum((r["game_id"], r["player_id"]) == (g, "0") for r in runs)
        assert tuple(got[g, "9"])[2:] == ("Nine", "B", 0, None, None, None, 0.0, 17.0)


def test_team_comes_from_the_row_at_the_start_of_a_run(spark):
    rows = Course("a").leg(300, STROLL).leg(40, SPRINT).leg(5, STROLL).leg(30, DASH).rows
    rows = [r[:6] + ("greens",) + r[7:] if r[1] > 450 else r for r in rows]
    speeds = frame_speed(frames_df(spark, rows), keep_all=True)
    runs = interplay.team_runs(interplay.frames_in_runs(tag_frames(speeds, player_vmax(speeds)))).orderBy("start_frame_id").collect()
    assert [(r.start_frame_id, r.end_frame_id, r.team_id) for r in runs] == [(401, 440, "reds"), (446, 475, "reds")]


def test_runs_of_selected_teams_only(spark):
    runs, cohort = made_up_cohort(spark)
    cohort = cohort.selectExpr("*", "1L as start_frame_id", "1 as period_id", "0.0 as start_x", "0.0 as start_y")
    players = cohort.select("player_id", "team_short").distinct()
    groups = spark.createDataFrame([(str(p), "DEF" if p else "UNK") for p in range(6)], "player_id string, pos string")
    cohort = cohort.drop("pos")
    for teams in (None, ["R"], ["R", "B"], []):
        want = sum(r["player_id"] != "0" and (teams is None or r["team_short"] in teams) for r in runs)
        assert cohort_runs(cohort, players, groups, teams=teams).count() == want
