"""Readers of landed files and exports, on files written by the tests (contents made up for the tests)."""

import bz2
import json

from pyspark.sql import functions as F

from motionmetrics.plans import gold_jobs as gj
from motionmetrics.sources.files import read_exports, read_landed_lines, read_match_files
from motionmetrics.sources.landing import discover_games, game_lines, line_verdicts, parse_lines
from motionmetrics.sources.tables import Lake


def test_landed_bz2_lines_are_judged_per_game(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "tracking").mkdir(parents=True)
    good = [json.dumps({"game_id": "7", "frame_id": i, "period_id": 1, "timestamp": i * 0.04,
                        "ball_state": "alive", "team_id": "1", "player_id": "9", "x": 0.1 * i, "y": 0.0, "z": 0.0})
            for i in range(5)]
    # A truncated line, as a broken upload would leave it.
    bad = good[:2] + ['{"game_id":"8","frame_id":3,"x":']
    (root / "tracking" / "7.jsonl.bz2").write_bytes(bz2.compress(("\n".join(good) + "\n\n").encode()))
    (root / "tracking" / "8.jsonl.bz2").write_bytes(bz2.compress("\n".join(bad).encode()))
    lines = read_landed_lines(spark, str(root))
    assert sorted(r.file_name for r in lines.select("file_name").distinct().collect()) == [
        "tracking/7.jsonl.bz2", "tracking/8.jsonl.bz2"]
    listing = spark.createDataFrame([("/landing/tracking/7.jsonl.bz2",), ("/landing/tracking/8.jsonl.bz2",)], "path string")
    games = discover_games(listing)
    parsed = parse_lines(game_lines(games, lines.withColumn("line_no", F.lit(0).cast("long"))))
    staged = spark.createDataFrame([], "game_id string")
    v = {r.game_id: (r.status, r.n_lines, r.n_bad_lines) for r in line_verdicts(games, parsed, staged).collect()}
    assert v == {"7": ("ok", 5, 0), "8": ("bad", 3, 1)}


def test_match_files_object_or_list(spark, tmp_path):
    obj = {"id": 1, "date": "2025-08-01T12:00:00Z", "homeTeam": {"id": 10, "name": "A", "shortName": "AAA"},
           "awayTeam": {"id": 11, "name": "B", "shortName": "BBB"}, "stadium": {"name": "S", "pitches": []}}
    listed = [dict(obj, id=2, week=4, stadium={"name": "T", "pitches": [{"length": 105.0, "width": 68.0}]})]
    (tmp_path / "1.json").write_text(json.dumps(obj))
    (tmp_path / "2.json").write_text(json.dumps(listed, indent=2))
    rows = {r.id: r for r in read_match_files(spark, str(tmp_path / "*.json")).collect()}
    assert rows[1].week is None and rows[1].stadium.pitches == [] and rows[1].competition is None
    assert rows[2].week == 4 and rows[2].stadium.pitches[0].length == 105.0


def test_exports_read_back_with_ids_as_text(spark, sf001):
    gj.gold_build_job(spark, sf001)
    lake = Lake.for_source(spark, sf001)
    gj.match_metadata_export_job(spark, sf001)
    ex = read_exports(spark, lake.path("exports"))
    assert dict(ex["hsr_runs"].dtypes)["game_id"] == "string"
    assert ex["hsr_runs"].count() == gj.gold_build_job(spark, sf001).count()
    assert dict(ex["hsr_absolute_runs"].dtypes)["player_id"] == "string"
    assert ex["match_metadata"].count() == 4


def test_roster_files_list_or_object(spark, tmp_path):
    from motionmetrics.sources.files import read_roster_files

    players = [{"player_id": "1", "name": " Ann ", "team_id": "10", "jersey_number": 7, "position": "ST",
                "is_starter": True},
               {"player_id": "2", "name": "Bo", "team_id": "10", "position": None}]
    (tmp_path / "55.json").write_text(json.dumps(players))
    (tmp_path / "56_rosters.json").write_text(json.dumps({"players": players[:1]}))
    rows = sorted((r.game_id, r.player_id, r.name, r.jersey_number) for r in
                  read_roster_files(spark, str(tmp_path / "*.json")).collect())
    assert rows == [("55", "1", " Ann ", 7), ("55", "2", "Bo", None), ("56", "1", " Ann ", 7)]


def test_empty_game_and_odd_names(spark):
    listing = spark.createDataFrame(
        [("/landing/tracking/1.jsonl.bz2",), ("/landing/tracking/.2.jsonl.bz2",), ("/landing/tracking/.jsonl.bz2",),
         ("/landing/tracking/3.jsonl.bz2.tmp",), ("/landing/tracking/sub/4.jsonl.bz2",),
         ("/landing/tracking/5.jsonl.bz2",), ("/landing/rosters/5.json",), ("/landing/rosters/5_rosters.json",),
         ("/landing/rosters/1_rosters.json",), ("/landing/metadata/1.json",)], "path string")
    games = {r.game_id: r for r in discover_games(listing).collect()}
    assert sorted(games) == ["1", "5"]
    assert games["5"].roster_path == "/landing/rosters/5.json" and games["5"].metadata_path is None
    assert games["1"].roster_path == "/landing/rosters/1_rosters.json"
    lines = spark.createDataFrame([("tracking/1.jsonl.bz2", 0, "  "), ("tracking/1.jsonl.bz2", 1, "")],
                                  "file_name string, line_no bigint, value string")
    parsed = parse_lines(game_lines(discover_games(listing), lines))
    staged = spark.createDataFrame([("5",)], "game_id string")
    v = {r.game_id: (r.status, r.n_lines) for r in line_verdicts(discover_games(listing), parsed, staged).collect()}
    assert v == {"1": ("empty", 0), "5": ("staged", 0)}


def test_read_tracking_from_landed_files(spark, tmp_path):
    from motionmetrics.sources.files import read_tracking

    root = tmp_path / "landing"
    (root / "tracking").mkdir(parents=True)
    rows = [{"game_id": "9", "frame_id": i, "period_id": 1, "timestamp": round(i * 0.04, 2),
             "ball_state": "alive" if i != 2 else "dead", "team_id": "1", "player_id": "4", "x": 1.5, "y": -2.25,
             "z": 0.0} for i in range(4)]
    (root / "tracking" / "9.jsonl.bz2").write_bytes(bz2.compress("\n".join(json.dumps(r) for r in rows).encode()))
    alive = read_tracking(spark, str(root)).orderBy("frame_id").collect()
    assert [r.frame_id for r in alive] == [0, 1, 3] and alive[1].timestamp == 40 and alive[0].game_id == "9"
    assert read_tracking(spark, str(root), only_alive=False).count() == 4


def test_delivered_round_wins(spark):
    from motionmetrics.operators.dimensions import match_export_rows

    flat = spark.createDataFrame(
        [("1", "d", "A", "a", "B", "b", "S", 2, "C", "Final"), ("2", "d", "A", "a", "B", "b", "S", 5, "C", None)],
        "game_id string, date string, home_team_name string, home_team_short string, away_team_name string, "
        "away_team_short string, stadium_name string, week int, competition_name string, Round string")
    got = {r.game_id: r["round"] for r in match_export_rows(flat).collect()}
    assert got == {"1": "Final", "2": "Knockout"}
