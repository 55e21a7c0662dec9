"""Gold marts: enriched runs, definition comparison and player summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ratio, round_half_up
from ..schemas import RUN_COLUMNS
from .runs import categorize

ENRICHED_RUN_COLUMNS = RUN_COLUMNS + [
    "player_name", "team_name", "team_short", "position", "date", "home_team_name", "away_team_name",
    "competition_name", "stadium_name", "week",
]


def enriched_runs(runs: DataFrame, players: DataFrame, flat: DataFrame) -> DataFrame:
    """Runs with player identity and match details (left joins on unique keys: no run lost or repeated)."""
    who = players.select("player_id", "player_name", "team_name", "team_short", "position")
    match = flat.select(
        "game_id", "date", "home_team_name", "away_team_name", "competition_name", "stadium_name", "week"
    )
    return runs.join(who, "player_id", "left").join(match, "game_id", "left").select(*ENRICHED_RUN_COLUMNS)


def comparison_mart(vmax: DataFrame, runs: DataFrame, abs_counts: DataFrame, players: DataFrame) -> DataFrame:
    """Per trusted player: relative and flat run counts, change, category and per-game rates.

    "Games" are games with a relative run, for both rates.
    """
    rel = runs.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("runs_relative"), F.countDistinct("game_id").alias("n_games")
    )
    trusted = vmax.where(~F.col("low_confidence")).select("player_id", "vmax_kmh", "speed_threshold_kmh")
    who = players.select("player_id", "player_name", "team_name", "team_short", "position", "jersey_number")
    out = (
        trusted.join(rel, "player_id", "left")
        .join(abs_counts.select("player_id", "runs_absolute"), "player_id", "left")
        .join(who, "player_id", "left")
        .fillna(0, ["runs_relative", "runs_absolute", "n_games"])
    )
    delta = F.col("runs_relative") - F.col("runs_absolute")
    games = F.greatest(F.col("n_games"), F.lit(1))
    return out.select(
        "player_id", "player_name", "team_name", "team_short", "position", "jersey_number",
        round_half_up("vmax_kmh", 2).alias("vmax_kmh"),
        round_half_up("speed_threshold_kmh", 2).alias("threshold_kmh"),
        F.col("n_games").cast("long").alias("n_games"),
        F.col("runs_absolute").cast("long").alias("runs_absolute"),
        F.col("runs_relative").cast("long").alias("runs_relative"),
        delta.cast("long").alias("run_delta"),
        round_half_up(ratio(F.lit(100.0) * delta, F.col("runs_absolute")), 1).alias("pct_change"),
        categorize(delta).alias("category"),
        round_half_up(F.col("runs_absolute") / games, 2).alias("runs_per_game_absolute"),
        round_half_up(F.col("runs_relative") / games, 2).alias("runs_per_game_relative"),
    )


def player_summary_mart(runs: DataFrame, vmax: DataFrame, players: DataFrame) -> DataFrame:
    """Per trusted player with runs: volume, distance, duration, intensity and peak, rounded for display."""
    agg = runs.groupBy("player_id").agg(
        F.countDistinct("game_id").alias("games_appeared"),
        F.count(F.lit(1)).alias("total_runs"),
        F.sum("distance_m").alias("_dist"),
        F.avg("duration_sec").alias("_dur"),
        F.avg("pct_of_vmax").alias("_pct"),
        F.max("peak_speed_kmh").alias("_peak_max"),
        F.avg("peak_speed_kmh").alias("_peak_mean"),
    )
    trusted = vmax.where(~F.col("low_confidence")).select(
        "player_id", "vmax_kmh", "speed_threshold_kmh", "low_confidence"
    )
    who = players.select(
        "player_id", "player_name", "team_name", "team_short", "position", "jersey_number", "is_starter"
    )
    out = agg.join(trusted, "player_id").join(who, "player_id", "left")
    games = F.col("games_appeared")
    return out.select(
        "player_id", "player_name", "team_name", "team_short", "position", "jersey_number", "is_starter",
        round_half_up("vmax_kmh", 2).alias("vmax_kmh"),
        round_half_up("speed_threshold_kmh", 2).alias("threshold_kmh"),
        "low_confidence",
        "games_appeared",
        "total_runs",
        round_half_up(F.col("total_runs") / games, 2).alias("runs_per_game"),
        round_half_up("_dist", 1).alias("total_hsr_distance_m"),
        round_half_up(F.col("_dist") / games, 1).alias("hsr_distance_per_game_m"),
        round_half_up("_dur", 2).alias("mean_duration_sec"),
        round_half_up(F.lit(100.0) * F.col("_pct"), 1).alias("mean_pct_of_vmax_pct"),
        round_half_up("_peak_max", 2).alias("tournament_peak_speed_kmh"),
        round_half_up("_peak_mean", 2).alias("mean_peak_speed_kmh"),
    )
