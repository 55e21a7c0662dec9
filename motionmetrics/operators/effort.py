"""How players spread their effort over a match: recovery, possession and the hardest minutes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import PUBLISHED, HsrConfig
from .kinematics import player_speeds
from .segments import run_frames


def recovery_gaps(runs: DataFrame, cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """Per run with a next one in its period, the seconds between the two."""
    along = Window.partitionBy("game_id", "player_id", "period_id").orderBy("start_frame_id")
    following = runs.withColumn("next_start_frame_id", F.lead("start_frame_id").over(along))
    frames = F.col("next_start_frame_id") - F.col("end_frame_id") - 1
    return following.where(F.col("next_start_frame_id").isNotNull()).select(
        "game_id", "player_id", "period_id", "end_frame_id", "next_start_frame_id",
        (frames / F.lit(float(cfg.frame_rate_hz))).alias("gap_sec"))


def possession_effort(tagged: DataFrame, cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """Per player and match, frames, distance and runs by who has the ball: own side, opponent or none.

    ``tagged`` also holds team_id and ball_owning_team_id. A run during which
    the ball changes hands counts for each side.
    """
    frames = run_frames(tagged.where("is_hsr_frame"), min_frames=cfg.min_run_frames)
    possession = F.when(F.col("ball_owning_team_id").isNull(), "none").when(
        F.col("ball_owning_team_id") == F.col("team_id"), "own").otherwise("opponent")
    # One row per run and side first, so that runs are counted without a distinct count.
    per_run = frames.withColumn("possession", possession).groupBy(
        "game_id", "player_id", "period_id", "start_frame_id", "possession").agg(
        F.count(F.lit(1)).alias("frames"), F.sum("speed_kmh").alias("speed"))
    totals = per_run.groupBy("game_id", "player_id", "possession").agg(
        F.sum("frames").alias("n_frames"), F.sum("speed").alias("speed"), F.count(F.lit(1)).alias("n_runs"))
    return totals.select(
        "game_id", "player_id", "possession", "n_frames",
        (F.col("n_frames") / F.lit(float(cfg.frame_rate_hz))).alias("duration_sec"),
        (F.col("speed") / F.lit(cfg.kmh_per_metre_frame)).alias("distance_m"), "n_runs")


def peak_windows(speeds: DataFrame, minutes: Sequence[int] = (1, 3, 5), cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """Per player and match, the most metres covered in any window of each length, and where that window starts.

    Every frame's distance enters a running sum at the frame and leaves it a
    window's length later, so the sum at a frame is the distance of the window
    that ends there. That takes one pass, however long the windows are. A
    window lies in one period; frames without a speed add nothing.
    """
    length = F.col("window_min") * F.lit(60 * cfg.frame_rate_hz)
    metres = F.col("speed_kmh") / F.lit(cfg.kmh_per_metre_frame)
    steps = player_speeds(speeds).select(
        "game_id", "player_id", "period_id", "frame_id", metres.alias("metres"),
        F.explode(F.array(*[F.lit(m) for m in minutes])).alias("window_min"),
    ).select("game_id", "player_id", "period_id", "window_min", F.inline(F.array(
        F.struct(F.col("frame_id").alias("at"), F.col("metres").alias("change")),
        F.struct((F.col("frame_id") + length).alias("at"), (-F.col("metres")).alias("change")))))
    keys = ["game_id", "player_id", "window_min"]
    # Frames that enter and leave at the same place are peers, so both are in the sum there.
    until = Window.partitionBy(*keys, "period_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = steps.withColumn("metres", F.sum("change").over(until))
    best = sums.groupBy(*keys).agg(F.max(F.struct("metres", "period_id", (F.col("at") - length + 1).alias("start"))).alias("best"))
    return best.select(*keys, F.col("best.metres").alias("distance_m"), "best.period_id",
                       F.col("best.start").cast("long").alias("start_frame_id"))
