"""How published top speeds and runs change: with every further game, and without tracking glitches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BALL_ID, PUBLISHED, HsrConfig
from .kinematics import player_speeds, tag_frames, vmax_table
from .percentiles import running_percentile
from .runs import relative_runs


def numbered_games(speeds: DataFrame) -> DataFrame:
    """Each player's games with a known speed, numbered from 1 by game id."""
    games = player_speeds(speeds).select("player_id", "game_id").distinct()
    in_order = Window.partitionBy("player_id").orderBy(F.col("game_id").cast("decimal(38,0)"), "game_id")
    return games.withColumn("step_no", F.row_number().over(in_order))


def runs_per(runs: DataFrame, keys: list[str], name: str) -> DataFrame:
    return runs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_speed_history(speeds: DataFrame, runs: DataFrame, cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """Per player and game, the top speed known after that game, and its runs by that speed and by the final one.

    ``runs`` are the relative runs by the top speeds over all games.
    """
    keys = ["player_id", "game_id"]
    games = numbered_games(speeds)
    history = vmax_table(running_percentile(player_speeds(speeds), games, *keys, "speed_kmh", cfg.vmax_percentile), keys, cfg)
    then = relative_runs(tag_frames(speeds, history, per_game=True), cfg)
    rows = games.join(history, keys).join(runs_per(then, keys, "n_runs"), keys, "left").join(
        runs_per(runs, keys, "n_runs_final"), keys, "left")
    return rows.fillna(0, ["n_runs", "n_runs_final"]).select(
        *keys, F.col("step_no").alias("game_no"), "frame_count", "vmax_kmh", "low_confidence", "n_runs", "n_runs_final")


def glitch_frames(raw: DataFrame, cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """Players' frames whose speed before clipping is beyond the cap."""
    return raw.where((F.col("player_id") != F.lit(BALL_ID)) & (F.col("speed_kmh") > F.lit(cfg.speed_cap_kmh)))


def cap_speeds(raw: DataFrame, cfg: HsrConfig = PUBLISHED, *, drop_glitches: bool = False) -> DataFrame:
    """Speeds beyond the cap clipped to it, or made unknown with ``drop_glitches``."""
    cap = F.lit(None if drop_glitches else cfg.speed_cap_kmh).cast("double")
    return raw.withColumn("speed_kmh", F.when(F.col("speed_kmh") > F.lit(cfg.speed_cap_kmh), cap).otherwise(F.col("speed_kmh")))


def glitch_effects(glitches: DataFrame, vmax: DataFrame, runs: DataFrame, clean_vmax: DataFrame,
                   clean_runs: DataFrame) -> DataFrame:
    """Per player, top speed, confidence and runs with and without glitches."""
    key = ["player_id"]
    clean = clean_vmax.select("player_id", F.col("vmax_kmh").alias("vmax_kmh_clean"), F.col("low_confidence").alias("low_confidence_clean"))
    rows = vmax.select("player_id", "vmax_kmh", "low_confidence").join(clean, key, "left")
    for table, name in ((glitches, "n_glitches"), (runs, "n_runs"), (clean_runs, "n_runs_clean")):
        rows = rows.join(runs_per(table, key, name), key, "left")
    # A player with no speed but glitches has no clean top speed to trust.
    return rows.fillna(0, ["n_glitches", "n_runs", "n_runs_clean"]).fillna(True, ["low_confidence_clean"]).select(
        "player_id", "n_glitches", "vmax_kmh", "vmax_kmh_clean", "low_confidence", "low_confidence_clean", "n_runs", "n_runs_clean")
