"""Stored tables, exports, ranks and restarts (all rows are made up for the tests)."""

import json

import pytest
from pyspark.sql import functions as F
from motionmetrics.plans.ingest_jobs import BRONZE_FRAMES, stage_landed_games
from motionmetrics.sources import tables
from motionmetrics.sources.files import read_exports
from motionmetrics.sources.tables import Lake, export_csv, read_csv_export


def test_earlier_results_survive_an_overwrite(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    before = lake.write(spark.range(5), "t")
    after = lake.write(spark.range(7, 9), "t")
    assert before.count() == 5 and [r.id for r in after.orderBy("id").collect()] == [7, 8]


def test_a_failed_write_changes_nothing(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.write(spark.range(5), "t")
    with pytest.raises(Exception):
        lake.write(spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), "t")
    assert lake.read("t").count() == 5


def test_appends_to_a_partitioned_table(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    row = lambda i: spark.range(i).select(F.col("id").cast("string").alias("game_id"), (F.col("id") * 2).alias("v"))
    lake.write(row(2), "t", mode="append", partition_by=("game_id",))
    found = lake.write(row(3), "t", mode="append", partition_by=("game_id",))
    assert sorted(map(tuple, found.collect())) == [("0", 0), ("0", 0), ("1", 2), ("1", 2), ("2", 4)]


def test_exports_keep_text_as_it_is(spark, tmp_path):
    rows = [("1", " CM", 'said "hi", left'), ("2", "", "two\nlines "), ("3", None, "é,ü;")]
    table = spark.createDataFrame(rows, "player_id string, position string, note string")
    path = export_csv(table, str(tmp_path / "t.csv"), order_by=["player_id"])
    assert [tuple(r) for r in read_csv_export(spark, path, table.schema).collect()] == rows


def test_exports_come_back_with_their_types(spark, tmp_path):
    for name in ("hsr_runs", "hsr_comparison", "hsr_player_summary"):
        export_csv(spark.sql("select '07' as player_id, 3L as n, 1.5D as rate, true as starter"), str(tmp_path / f"{name}.csv"))
    found = read_exports(spark, str(tmp_path))
    assert found["hsr_comparison"].dtypes == [("player_id", "string"), ("n", "bigint"), ("rate", "double"), ("starter", "boolean")]
    assert tuple(found["hsr_player_summary"].first()) == ("07", 3, 1.5, True)


def landed(spark, folder, files):
    """Tables of a landing folder with the given lines by file name."""
    spark.createDataFrame([(f"/landing/tracking/{f}",) for f in files], "path string").write.parquet(f"{folder}/file_listing.parquet")
    lines = [(f"tracking/{f}", i, v) for f, values in files.items() for i, v in enumerate(values)]
    spark.createDataFrame(lines, "file_name string, line_no long, value string").write.parquet(f"{folder}/frame_lines.parquet")
    spark.createDataFrame([], "game_id string").write.parquet(f"{folder}/tracking.parquet")


def line(frame, **other):
    return json.dumps({"frame_id": frame, "period_id": 1, "timestamp": frame * 0.04, "ball_state": "alive", "ball_owning_team_id": "7",
                       "team_id": "7", "player_id": "70", "x": frame / 8, "y": -2.5, "z": 0.0} | other)


def test_only_whole_games_with_sound_lines_are_staged(spark, tmp_path):
    landed(spark, str(tmp_path), {
        "501.jsonl.bz2": [line(3), "", line(4)], "502.jsonl.bz2": [line(3) + " junk"], "503.jsonl.bz2": [line(3) + line(4)],
        "warmup.jsonl.bz2": [line(3)], "504.jsonl.bz2": [line(1), "{" + "x" * 300]})
    lake = Lake(spark, str(tmp_path / "lake"))
    found = [tuple(r) for r in stage_landed_games(spark, str(tmp_path), lake).orderBy("frame_id").collect()]
    assert found == [("501", f, 1, f * 40, "alive", "7", "7", "70", f / 8, -2.5, 0.0) for f in (3, 4)]
    errors = {r.game_id: r.error for r in lake.read("bronze/ingest_errors").collect()}
    assert set(errors) == {"502", "503", "504"} and errors["504"].endswith("x" * 300)


def test_an_interrupted_append_is_staged_again_whole(spark, tmp_path, monkeypatch):
    landed(spark, str(tmp_path), {"501.jsonl.bz2": [line(f) for f in range(20)]})
    lake = Lake(spark, str(tmp_path / "lake"))
    point = Lake._point

    def stopped(self, table, *rest):
        if table == BRONZE_FRAMES:
            raise RuntimeError("stopped")
        point(self, table, *rest)

    monkeypatch.setattr(Lake, "_point", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        stage_landed_games(spark, str(tmp_path), lake)
    monkeypatch.undo()
    assert stage_landed_games(spark, str(tmp_path), lake).count() == 20
    assert stage_landed_games(spark, str(tmp_path), lake).count() == 20


def test_groups_are_replaced_whole(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    rows = lambda *r: spark.createDataFrame(r, "game_id string, v int")
    put = lambda *r: sorted(map(tuple, lake.write(
        rows(*r), "t", mode="replace", groups=rows(*r, ("gone", 0)).select("game_id"), partition_by=("game_id",)).collect()))
    assert put(("a", 1), ("a", 2), ("b", 3)) == [("a", 1), ("a", 2), ("b", 3)]
    lake.write(rows(("gone", 4)), "t", mode="append", partition_by=("game_id",))
    before = lake.read("t")
    assert put(("a", 9), ("c", 5)) == [("a", 9), ("b", 3), ("c", 5)]
    assert put(("a", 7)) == [("a", 7), ("b", 3), ("c", 5)]
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    assert put(("b", 8), ("b", 8)) == [("a", 7), ("b", 8), ("b", 8), ("c", 5)] and len(lake._parts("t")) == 2
    assert before.count() == 4
