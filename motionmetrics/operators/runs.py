"""High-speed runs under the relative and the flat definition, and their summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BALL_ID, LIBRARY, PUBLISHED, HsrConfig
from ..functions import ratio, round_half_up
from ..schemas import RUN_COLUMNS
from .kinematics import player_vmax, tag_frames
from .segments import segment_runs


def run_measures(segments: DataFrame, cfg: HsrConfig, *, with_vmax: bool = True) -> DataFrame:
    """Turn segments into runs with duration, mean speed, distance and intensity."""
    n = F.col("n_frames")
    hz = F.lit(float(cfg.frame_rate_hz))
    mean = F.col("speed_sum") / n.cast("double")
    vmax = F.col("vmax_kmh") if with_vmax else F.lit(None).cast("double")
    return segments.select(
        "game_id",
        "player_id",
        F.col("period_id").cast("int").alias("period_id"),
        "start_frame_id",
        "end_frame_id",
        n.cast("long").alias("n_frames"),
        (n.cast("double") / hz).alias("duration_sec"),
        F.col("peak_speed_kmh").cast("double").alias("peak_speed_kmh"),
        mean.alias("mean_speed_kmh"),
        vmax.cast("double").alias("vmax_kmh"),
        (F.col("peak_speed_kmh") / vmax).cast("double").alias("pct_of_vmax"),
        (mean * n.cast("double") / hz / F.lit(3.6)).alias("distance_m"),
        "start_x",
        "start_y",
        "end_x",
        "end_y",
    )


def relative_runs(tagged: DataFrame, cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """Runs of tagged high-speed frames: at least the minimum duration, split by period."""
    qualifying = tagged.where(F.col("is_hsr_frame"))
    segs = segment_runs(qualifying, split_keys=("period_id",), carry=("vmax_kmh",),
                        min_frames=cfg.min_run_frames)
    return run_measures(segs, cfg)


def absolute_frames(speeds: DataFrame, cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """Player frames at or above the flat threshold (no confidence gate)."""
    return speeds.where(
        (F.col("player_id") != F.lit(BALL_ID)) & (F.col("speed_kmh") >= F.lit(cfg.absolute_threshold_kmh))
    )


def absolute_runs(speeds: DataFrame, cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """Runs at or above the flat threshold, formed like relative runs; v-max columns are NULL."""
    segs = segment_runs(absolute_frames(speeds, cfg), split_keys=("period_id",),
                        min_frames=cfg.min_run_frames)
    return run_measures(segs, cfg, with_vmax=False)


def absolute_game_runs(speeds: DataFrame, cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """Flat-threshold runs per (game, player) that ignore periods (one row per run)."""
    return segment_runs(absolute_frames(speeds, cfg), split_keys=(), min_frames=cfg.min_run_frames)


def absolute_run_counts(speeds: DataFrame, cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """Per player: flat-threshold runs (periods ignored) and the games they occur in."""
    return absolute_game_runs(speeds, cfg).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("runs_absolute"),
        F.countDistinct("game_id").alias("n_games_absolute"),
    )


def run_summary(runs: DataFrame, vmax: DataFrame) -> DataFrame:
    """Per player with runs: volume, distance, duration, intensity, peak, games and rate."""
    per_player = runs.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.sum("distance_m").alias("total_distance_m"),
        F.avg("duration_sec").alias("mean_duration_sec"),
        F.avg("pct_of_vmax").alias("mean_pct_of_vmax"),
        F.avg("peak_speed_kmh").alias("mean_peak_speed_kmh"),
        F.countDistinct("game_id").alias("n_games"),
    )
    v = vmax.select("player_id", "vmax_kmh", "low_confidence")
    return per_player.join(v, "player_id", "left").select(
        "player_id",
        "total_runs",
        "total_distance_m",
        "mean_duration_sec",
        "mean_pct_of_vmax",
        "mean_peak_speed_kmh",
        "n_games",
        (F.col("total_runs") / F.col("n_games")).alias("runs_per_game"),
        "vmax_kmh",
        "low_confidence",
    )


def collapse_game_vmax(game_vmax: DataFrame) -> DataFrame:
    """One v-max row per player from per-game rows.

    The highest trusted per-game v-max; low-confidence only when every game is.
    """
    return game_vmax.groupBy("player_id").agg(
        F.max(F.when(~F.col("low_confidence"), F.col("vmax_kmh"))).alias("vmax_kmh"),
        F.bool_and("low_confidence").alias("low_confidence"),
    )


@dataclass(frozen=True)
class HsrResult:
    """Top speeds, runs and per-player summary of one workflow run."""

    vmax: DataFrame
    runs: DataFrame
    summary: DataFrame


def hsr_workflow(speeds: DataFrame, cfg: HsrConfig = LIBRARY, *, per_game_vmax: bool = False) -> HsrResult:
    """Top speed, tagging, runs and per-player summary in one chain."""
    vmax = player_vmax(speeds, cfg, per_game=per_game_vmax)
    tagged = tag_frames(speeds, vmax, per_game=per_game_vmax)
    runs = relative_runs(tagged, cfg)
    summary_vmax = collapse_game_vmax(vmax) if per_game_vmax else vmax
    return HsrResult(vmax, runs, run_summary(runs, summary_vmax))


def categorize(delta) -> F.Column:
    """Category of a signed run-count change: gained, lost or unchanged."""
    return F.when(delta > 0, "gained").when(delta < 0, "lost").otherwise("unchanged")


def compare_definitions(speeds: DataFrame, cfg: HsrConfig = LIBRARY) -> DataFrame:
    """Per trusted player: relative and flat run counts, signed change, % change and category."""
    vmax = player_vmax(speeds, cfg)
    tagged = tag_frames(speeds, vmax)
    rel = relative_runs(tagged, cfg).groupBy("player_id").agg(F.count(F.lit(1)).alias("runs_relative"))
    ab = absolute_runs(speeds, cfg).groupBy("player_id").agg(F.count(F.lit(1)).alias("runs_absolute"))
    trusted = vmax.where(~F.col("low_confidence")).select(
        "player_id", "vmax_kmh", F.col("speed_threshold_kmh").alias("relative_threshold_kmh")
    )
    out = trusted.join(rel, "player_id", "left").join(ab, "player_id", "left")
    out = out.fillna(0, ["runs_relative", "runs_absolute"])
    delta = F.col("runs_relative") - F.col("runs_absolute")
    return out.select(
        "player_id",
        "vmax_kmh",
        "relative_threshold_kmh",
        "runs_relative",
        "runs_absolute",
        delta.alias("run_delta"),
        round_half_up(ratio(F.lit(100.0) * delta, F.col("runs_absolute")), 1).alias("pct_change"),
        categorize(delta).alias("category"),
    )


__all__ = [
    "RUN_COLUMNS",
    "HsrResult",
    "absolute_game_runs",
    "absolute_run_counts",
    "absolute_runs",
    "categorize",
    "collapse_game_vmax",
    "compare_definitions",
    "hsr_workflow",
    "relative_runs",
    "run_measures",
    "run_summary",
]
