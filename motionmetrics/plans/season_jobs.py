"""Jobs over every staged game: the tournament's frames and those of the season's round-robin together.

Players appear in several of these games, so the dashboard's cohort (at least
two games) and comparisons between matches have something to work on.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import PUBLISHED
from ..operators import interplay
from ..operators import revisions as rv
from ..operators import thresholds as th
from ..operators.dashboard import match_summary
from ..operators.effort import peak_windows, possession_effort, recovery_gaps
from ..operators.kinematics import SPEED_COLUMNS, frame_speed, player_vmax, tag_frames
from ..operators.matches import team_drilldown
from ..operators.runs import absolute_game_runs, relative_runs
from ..operators.zones import zone_grid
from ..schemas import TRACKING_COLUMNS
from ..sources.files import read_exports
from ..sources.tables import Lake, export_csv, read_table, stage_table
from .context import JobContext
from .gold_jobs import write_gold


def all_games(spark: SparkSession, data_dir: str) -> JobContext:
    """Shared inputs over the frames of both tables."""
    tournament, season = (read_table(spark, data_dir, t).select(*TRACKING_COLUMNS) for t in ("tracking", "season_tracking"))
    return JobContext(spark, data_dir, frames=tournament.unionByName(season))


def games_with_teams(spark: SparkSession, data_dir: str) -> JobContext:
    """As :func:`all_games`, with the player's team and the ball's owner beside every speed."""
    ctx = all_games(spark, data_dir)
    frames = frame_speed(ctx.table("tracking"), PUBLISHED, keep_all=True)
    ctx.__dict__["speeds"] = stage_table(frames.select(*SPEED_COLUMNS, "team_id", "ball_owning_team_id"), "frame_possession")
    return ctx


def run_recovery_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between one high-speed run and the next, to see how quickly players repeat them."""
    ctx = all_games(spark, data_dir)
    return recovery_gaps(relative_runs(tag_frames(ctx.speeds, ctx.vmax), PUBLISHED))


def threshold_leaderboards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 cohort players with the most runs per game at every position of the threshold slider."""
    ctx = all_games(spark, data_dir)
    return th.leaderboards(ctx.summary, ctx.runs, ctx.groups)


def threshold_team_outperformance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and slider position, how many more or fewer runs the relative definition finds."""
    ctx = all_games(spark, data_dir)
    return th.team_outperformance_by_threshold(ctx.comparison, ctx.runs, ctx.abs_counts, ctx.groups)


def match_threshold_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative against flat runs of each player in each match, at every slider position."""
    ctx = all_games(spark, data_dir)
    return th.match_comparison_by_threshold(ctx.runs, absolute_game_runs(ctx.speeds, PUBLISHED), ctx.vmax)


def team_zone_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where on a 3x3 pitch grid each team's cohort runs start."""
    return zone_grid(all_games(spark, data_dir).cohort_runs, by=["team_short"])


def possession_effort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-speed running per player and match by who has the ball, to tell attacking runs from defensive ones."""
    ctx = games_with_teams(spark, data_dir)
    return possession_effort(tag_frames(ctx.speeds, ctx.vmax), PUBLISHED)


def peak_demand_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most distance each player covers in any 1, 3 and 5 minutes of a match."""
    return peak_windows(frame_speed(read_table(spark, data_dir, "tracking"), PUBLISHED))


def match_dynamic_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player summary with one match selected, for every match."""
    ctx = all_games(spark, data_dir)
    return match_summary(ctx.summary, ctx.qualifying, ctx.speeds, ctx.pct)


def team_drilldown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match and phase views with one team selected, for every team."""
    ctx = all_games(spark, data_dir)
    return team_drilldown(ctx.cohort_runs, ctx.export_rows)


def top_speed_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top speeds and runs as they stood after each game, to see how later games revise published figures."""
    ctx = all_games(spark, data_dir)
    return rv.top_speed_history(ctx.speeds, ctx.runs)


def glitch_free_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild top speeds and runs without tracking glitches, and show what the glitches had changed.

    The clean tables are written beside the published ones, and the glitches
    are set aside with the speed they had before clipping.
    """
    ctx, lake = all_games(spark, data_dir), Lake.for_source(spark, data_dir)
    raw = stage_table(frame_speed(ctx.table("tracking"), replace(PUBLISHED, speed_cap_kmh=float("inf"))), "raw_speed")
    ctx.__dict__["speeds"] = rv.cap_speeds(raw)
    glitches = lake.write(rv.glitch_frames(raw), "silver/glitch_frames")
    clean = rv.cap_speeds(raw, drop_glitches=True)
    clean_vmax = lake.write(player_vmax(clean), "silver/vmax_per_player_clean")
    clean_runs = lake.write(relative_runs(tag_frames(clean, clean_vmax)), "gold/relative_runs_clean")
    return rv.glitch_effects(glitches, ctx.vmax, ctx.runs, clean_vmax, clean_runs)


def run_separation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance to the nearest opponent during each run, to tell which runs shake off a marker."""
    ctx = games_with_teams(spark, data_dir)
    return interplay.run_separation(interplay.frames_in_runs(tag_frames(ctx.speeds, ctx.vmax)), ctx.speeds)


def joint_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long teammates were on a run at once, to tell collective pressing from lone efforts."""
    ctx = games_with_teams(spark, data_dir)
    return interplay.joint_runs(interplay.team_runs(interplay.frames_in_runs(tag_frames(ctx.speeds, ctx.vmax))))


def turnover_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon either team starts a run after the ball changes hands, to compare pressing with counter-attacks."""
    ctx = games_with_teams(spark, data_dir)
    runs = interplay.team_runs(interplay.frames_in_runs(tag_frames(ctx.speeds, ctx.vmax)))
    return interplay.turnover_response(interplay.turnovers(ctx.table("tracking")), runs)


def export_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's five CSV exports, load them with their types and join them per player."""
    ctx = all_games(spark, data_dir)
    lake = Lake(spark, Lake.for_source(spark, data_dir).path("season"))
    write_gold(ctx, lake)
    export_csv(ctx.export_rows, lake.path("exports/match_metadata.csv"),
               order_by=[F.col("date").asc_nulls_last(), F.col("game_id")])
    return players_of_exports(read_exports(spark, lake.path("exports")))


def players_of_exports(exports: dict[str, DataFrame]) -> DataFrame:
    """One row per player of the comparison, summary or flat-count export, with figures of their runs."""
    listed = exports["match_metadata"].select("game_id").distinct().withColumn("listed", F.lit(True))
    # Runs shrink to one row per player and game before they meet the match list.
    games = exports["hsr_runs"].groupBy("player_id", "game_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("distance_m").alias("distance"))
    runs = games.join(listed, "game_id", "left").groupBy("player_id").agg(
        F.sum("n").alias("n_runs"), F.sum("distance").alias("run_distance_m"), F.count("listed").alias("n_listed_matches"))
    comparison = exports["hsr_comparison"].select(
        "player_id", "player_name", "team_name", "position", "jersey_number", "run_delta", "category")
    summary = exports["hsr_player_summary"].select("player_id", "is_starter", "total_runs", "games_appeared")
    flat = exports["hsr_absolute_runs"].select("player_id", "runs_absolute")
    players = comparison.join(summary, "player_id", "full").join(flat, "player_id", "full").join(runs, "player_id", "left")
    return players.fillna(0, ["n_runs", "run_distance_m", "n_listed_matches"])
