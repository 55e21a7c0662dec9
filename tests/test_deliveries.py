"""Corrected deliveries against plain Python (all frames are made up for the tests)."""

import json
import math

import pytest

from motionmetrics.config import PUBLISHED
from motionmetrics.operators.kinematics import frame_speed, player_vmax, tag_frames
from motionmetrics.operators.runs import relative_runs
from motionmetrics.plans.delivery_jobs import CORRECTED, REFUSED, delivery_changes_job, redelivery_refresh_job, take_deliveries
from motionmetrics.schemas import TRACKING, TRACKING_COLUMNS
from motionmetrics.sources.deliveries import delivered_lines
from motionmetrics.sources.tables import Lake

LINES = "file_name string, delivery long, line_no long, value string"


def track(player, fast, frames=700):
    """(frame, x) of a player who jogs and sprints in turn; ``fast`` metres a frame when sprinting."""
    x, out = 0.0, []
    for f in range(frames):
        x += (fast if f // 60 % 3 == 2 else 0.05) * (1 if x < 40 else -1)
        out.append((f, round(x, 3)))
    return out


def frame(game, player, f, x, **other):
    row = {"game_id": game, "frame_id": f, "period_id": 1, "timestamp": 40 * f, "ball_state": "alive", "ball_owning_team_id": None,
           "team_id": "7", "player_id": player, "x": x, "y": 0.5, "z": 0.0} | other
    return tuple(row[c] for c in TRACKING_COLUMNS)


def lines(game, delivery, rows, broken=False):
    names = [c for c in TRACKING_COLUMNS if c != "game_id"]
    values = [json.dumps(dict(zip(names, r[1:])) | {"timestamp": r[3] / 1000}) for r in rows]
    values = ["", *values, *(['{"frame_id": 7, "x"'] if broken else [])]
    return [(f"tracking/{game}.jsonl.bz2", delivery, i, v) for i, v in enumerate(values)]


@pytest.fixture(scope="module")
def games():
    old = {g: [frame(g, p, f, x) for p in ("70", "71") for f, x in track(p, 0.3)] for g in ("501", "502")}
    new = {g: [frame(g, p, f, x) for p in ("70", "72") for f, x in track(p, 0.33)] for g in ("501", "503")}
    return old, new


def runs_of(spark, rows):
    speeds = frame_speed(spark.createDataFrame(rows, TRACKING), PUBLISHED)
    return sorted(map(tuple, relative_runs(tag_frames(speeds, player_vmax(speeds, PUBLISHED)), PUBLISHED).collect()))


def test_accepted_deliveries_replace_whole_games(spark, tmp_path, games):
    old, new = games
    lake = Lake(spark, str(tmp_path))
    staged = spark.createDataFrame(old["501"] + old["502"], TRACKING)
    first = lines("501", 1, old["502"]) + lines("501", 2, new["501"]) + lines("501", 3, old["501"], broken=True) \
        + lines("503", 1, new["503"]) + [("tracking/502.jsonl.bz2", 1, 0, "  ")] + lines("warmup", 1, new["503"])
    table = lambda rows: spark.createDataFrame(rows, LINES)
    found = take_deliveries(lake, staged, table(first))
    expected = runs_of(spark, new["501"] + old["502"] + new["503"])
    assert expected and sorted(map(tuple, found.collect())) == expected
    refused = {(r.game_id, r.delivery): r.error for r in lake.read(REFUSED).collect()}
    assert set(refused) == {("501", 3), ("502", 1)} and "does not parse" in refused["501", 3]

    writes = lambda: lake.write_log().where(f"table = '{CORRECTED}'").count()
    before = writes()
    again = take_deliveries(lake, staged, table(first))
    assert sorted(map(tuple, again.collect())) == expected and writes() == before and lake.read(REFUSED).count() == 2

    # A later delivery without live frames takes the game away; earlier results can still be read.
    gone = [frame("501", "70", f, 1.0, ball_state="dead") for f in range(5)]
    last = take_deliveries(lake, staged, table(first + lines("501", 4, gone)))
    assert sorted(map(tuple, last.collect())) == runs_of(spark, old["502"] + new["503"])
    assert sorted(map(tuple, found.collect())) == expected


def landed(spark, folder, tracking, season, delivered):
    for name, rows, schema in (("tracking", tracking, TRACKING), ("season_tracking", season, TRACKING), ("redelivered_lines", delivered, LINES)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_changes_are_counted_by_player_and_frame(spark, tmp_path):
    nan = float("nan")
    tracking = [frame("501", "70", f, x) for f, x in enumerate([0.0, 1.0, 2.0, None, nan, 5.0])]
    tracking += [tracking[0], frame("501", "70", 5, 6.0), frame("501", "ball", 1, 3.0), frame("501", "70", 9, 1.0, ball_state="dead")]
    new = [frame("501", "70", f, x) for f, x in [(0, 3.0), (1, 1.0), (3, 2.0), (5, 1.0), (7, 1.0), (7, 1.0), (8, 1.0), (8, 2.0)]]
    new[0] = frame("501", "70", 0, 3.0, y=4.5)
    folder = landed(spark, tmp_path, tracking, [], lines("501", 1, new) + lines("501", 2, new, broken=True) + lines("600", 1, new[:2]))
    found = {(r.game_id, r.delivery): tuple(r)[2:] for r in delivery_changes_job(spark, folder).collect()}
    # Staged keys: frames 0 to 4 and the ball's. Shared: 0 (5 m apart), 1 (not moved) and 3 (place unknown).
    assert found["501", 1] == (True, 8, 0, 2, 3, 3, 2.5, math.hypot(3, 4))
    assert found["501", 2] == (False, 9, 1, None, None, None, None, None)
    assert found["600", 1] == (True, 2, 0, 2, 0, 0, None, None)


def test_without_deliveries_nothing_changes(spark, tmp_path, games):
    old, _ = games
    folder = landed(spark, tmp_path, old["501"], old["502"], [])
    assert sorted(map(tuple, redelivery_refresh_job(spark, folder).collect())) == runs_of(spark, old["501"] + old["502"])
    assert delivery_changes_job(spark, folder).count() == 0


def test_delivered_lines_are_parsed_once(spark, games):
    rows = games[1]["501"]
    table = spark.createDataFrame(lines("501", 1, rows) + lines("501", 2, rows, broken=True), LINES)
    parsed = delivered_lines(table)
    assert "from_json" not in parsed._jdf.queryExecution().optimizedPlan().toString()
    assert parsed.where("_bad").count() == parsed.where("value is not null").count() > 0


def test_arranged_rows_are_stored_where_they_lie(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    rows = spark.range(0, 1000, 1, 4).selectExpr("id div 500 AS game", "id")
    stored = lake.write(rows, "t", partition_by=("game",), arranged=True)
    assert len(stored.inputFiles()) == 4 and sorted(map(tuple, stored.select("game", "id").collect())) == [(i // 500, i) for i in range(1000)]
