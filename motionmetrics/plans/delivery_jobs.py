"""Jobs over corrected deliveries: what they would change, and taking them over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import PUBLISHED
from ..operators.joins import join_checked
from ..operators.kinematics import frame_speed, player_vmax, tag_frames
from ..operators.runs import relative_runs
from ..schemas import TRACKING_COLUMNS
from ..sources.deliveries import (DELIVERY, delivered_frames, delivered_lines, delivery_changes, judged_deliveries,
                                  latest_accepted)
from ..sources.tables import Lake, read_table, stage_table

CORRECTED = "bronze/corrected_frames"
TAKEN = "bronze/taken_deliveries"
REFUSED = "bronze/refused_deliveries"
SPEEDS = "silver/frame_speed_corrected"


def staged_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frames of all staged games."""
    tournament, season = (read_table(spark, data_dir, t).select(*TRACKING_COLUMNS) for t in ("tracking", "season_tracking"))
    return tournament.unionByName(season)


def delivery_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that each corrected delivery would add, drop, keep and move, to look at before it is accepted."""
    parsed = delivered_lines(read_table(spark, data_dir, "redelivered_lines"))
    verdicts = stage_table(judged_deliveries(parsed), "deliveries")
    frames = delivered_frames(parsed, verdicts.where("accepted").select(*DELIVERY))
    return delivery_changes(verdicts, frames, staged_frames(spark, data_dir))


def take_deliveries(lake: Lake, staged: DataFrame, lines: DataFrame) -> DataFrame:
    """Take over corrected deliveries and rebuild top speeds, tags and runs; returns the runs.

    The latest accepted delivery of a game replaces all its staged frames, or
    adds the game. Refused ones are kept with their error and change nothing.
    Speeds are computed again only for games with a new delivery. What has been
    taken over is noted last, so a run that stops half-way is repeated, and a
    run without new deliveries changes no frames.
    """
    parsed = delivered_lines(lines)
    verdicts = stage_table(judged_deliveries(parsed), "deliveries")
    refused = verdicts.where("not accepted").select(*DELIVERY, "error")
    if lake.exists(REFUSED):
        refused = refused.join(lake.read(REFUSED), DELIVERY, "left_anti")
    lake.write(refused.withColumn("seen_at", F.current_timestamp()), REFUSED, mode="append")

    latest = latest_accepted(verdicts)
    if lake.exists(TAKEN):  # a delivery that is no longer listed stays in force
        before = lake.read(TAKEN)
        latest = stage_table(latest.unionByName(before).groupBy("game_id").agg(F.max("delivery").alias("delivery")), "latest")
        fresh = latest.join(before, DELIVERY, "left_anti")
    else:
        fresh = latest = stage_table(latest, "latest")
    fresh = stage_table(fresh, "fresh")
    games = fresh.select("game_id")
    if not fresh.isEmpty() or not lake.exists(CORRECTED):
        lake.write(delivered_frames(parsed, fresh), CORRECTED, mode="replace", groups=games, partition_by=("game_id",),
                   cluster_by=("frame_id",))
    frames = join_checked(staged, latest.select("game_id"), "game_id", "left_anti").unionByName(
        lake.read(CORRECTED).select(*TRACKING_COLUMNS))

    if lake.exists(SPEEDS):
        known = lake.read(SPEEDS).select("game_id").distinct().join(games, "game_id", "left_anti")
        frames = join_checked(frames, known, "game_id", "left_anti")
        games = games.unionByName(frames.select("game_id")).distinct()
    # A partitioned write reads its rows twice, to find ranges and to write them.
    speeds = lake.write(stage_table(frame_speed(frames, PUBLISHED), "speeds"), SPEEDS, mode="replace", groups=games, partition_by=("game_id",),
                        cluster_by=("player_id", "frame_id"))
    vmax = lake.write(player_vmax(speeds, PUBLISHED), "silver/vmax_per_player_corrected")
    silver = lake.write(tag_frames(speeds, vmax), "silver/tracking_silver_corrected", partition_by=("game_id",), arranged=True)
    runs = lake.write(relative_runs(silver, PUBLISHED), "gold/relative_runs_corrected")
    lake.write(latest, TAKEN)
    return runs


def redelivery_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-speed runs after corrected deliveries have replaced the games they were sent for."""
    return take_deliveries(Lake.for_source(spark, data_dir), staged_frames(spark, data_dir), read_table(spark, data_dir, "redelivered_lines"))
