"""High-speed runs in relation to others: opponents nearby, teammates on the run, and changes of possession.

Frames here also carry team_id, as a player's team is the one named in the
tracking row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BALL_ID, PUBLISHED, HsrConfig
from ..functions import is_finite
from .kinematics import frame_block, live_frames
from .segments import run_frames

RUN = ["game_id", "player_id", "start_frame_id", "end_frame_id"]


def frames_in_runs(tagged: DataFrame, cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """The frames of all relative runs, each with the first and last frame of its run."""
    frames = run_frames(tagged.where("is_hsr_frame"), min_frames=cfg.min_run_frames)
    return frames.withColumn("end_frame_id", F.col("start_frame_id") + F.col("n_frames") - 1)


def team_runs(running: DataFrame) -> DataFrame:
    """One row per run, with the player's team at its start."""
    return running.where(F.col("frame_id") == F.col("start_frame_id")).select(*RUN, "period_id", "team_id")


def run_separation(running: DataFrame, speeds: DataFrame) -> DataFrame:
    """Per run, the metres to the nearest opponent in view at its start, at its end and at the closest moment.

    Runners meet the other players of the same frame only, a team's worth at
    most, and each task keeps just the smallest distances.
    """
    seen = speeds.where((F.col("player_id") != F.lit(BALL_ID)) & is_finite("x") & is_finite("y"))
    others = seen.select("game_id", "frame_id", F.col("team_id").alias("other_team"), F.col("x").alias("other_x"), F.col("y").alias("other_y"))
    meets = [running[c] == others[c] for c in ("game_id", "frame_id")] + [running["team_id"] != others["other_team"]]
    pairs = running.join(others, meets, "left").select(*[running[c] for c in (*RUN, "frame_id", "x", "y")], "other_x", "other_y")
    apart = lambda c: F.col(c).cast("double") - F.col(f"other_{c}").cast("double")
    gap = F.sqrt(apart("x") * apart("x") + apart("y") * apart("y"))
    at = lambda frame: F.min(F.when(F.col("frame_id") == F.col(frame), F.col("gap")))
    gaps = pairs.withColumn("gap", gap).groupBy(*RUN).agg(
        at("start_frame_id").alias("start_gap_m"), at("end_frame_id").alias("end_gap_m"), F.min("gap").alias("min_gap_m"))
    return gaps.withColumn("gained_m", F.col("end_gap_m") - F.col("start_gap_m"))


def joint_runs(runs: DataFrame, cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """Per team and match, the frames and spells with one, two or more teammates on a run at once.

    Only the starts and ends of runs are counted up, never single frames.
    """
    keys = ["game_id", "team_id", "period_id"]
    events = runs.select(*keys, F.inline(F.array(
        F.struct(F.col("start_frame_id").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("end_frame_id") + 1).alias("at"), F.lit(-1).alias("change")))))
    # Where one player takes over from another nothing changes, and the spell goes on.
    events = events.groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change != 0")
    along = Window.partitionBy(*keys).orderBy("at")
    spells = events.withColumn("n_running", F.sum("change").over(along).cast("int")).withColumn("until", F.lead("at").over(along))
    return spells.where("n_running > 0").groupBy("game_id", "team_id", "n_running").agg(
        F.sum(F.col("until") - F.col("at")).alias("n_frames"), F.count(F.lit(1)).alias("n_spells")).select(
        "game_id", "team_id", "n_running", "n_frames", (F.col("n_frames") / F.lit(float(cfg.frame_rate_hz))).alias("duration_sec"), "n_spells")


def turnovers(tracking: DataFrame) -> DataFrame:
    """Live frames at which the ball has another owner than before in the period: frame, lost_by and won_by.

    Frames without an owner, or with several, are passed over. Blocks of frames
    are reduced to their changes first, so no task sorts a whole match.
    """
    keys = ["game_id", "period_id"]
    owner = F.col("ball_owning_team_id")
    owned = live_frames(tracking).where(owner.isNotNull()).groupBy(*keys, "frame_id").agg(
        F.min(owner).alias("owner"), F.max(owner).alias("other")).where("owner = other").withColumn("block", frame_block())
    before = F.lag("owner").over(Window.partitionBy(*keys, "block").orderBy("frame_id"))
    changes = owned.withColumn("before", before).where("before is null or before != owner")
    changes = changes.withColumn("lost_by", F.lag("owner").over(Window.partitionBy(*keys).orderBy("frame_id")))
    return changes.where("lost_by != owner").select(*keys, "frame_id", "lost_by", F.col("owner").alias("won_by"))


def turnover_response(changes: DataFrame, runs: DataFrame, cfg: HsrConfig = PUBLISHED) -> DataFrame:
    """Per turnover, the seconds until a player of the side that lost the ball, and of the one that won it, starts a run.

    Each run belongs to the last turnover before its start, so both lists are
    laid in one order instead of being paired.
    """
    keys = ["game_id", "period_id"]
    change = F.struct("frame_id", "lost_by", "won_by")
    marks = changes.select(*keys, F.col("frame_id").alias("at"), F.lit(0).alias("is_run"), change.alias("turnover"), F.lit(None).cast("string").alias("team_id"))
    starts = runs.join(changes.select("game_id").distinct(), "game_id", "left_semi").select(
        *keys, F.col("start_frame_id").alias("at"), F.lit(1).alias("is_run"), F.lit(None).cast(marks.schema["turnover"].dataType).alias("turnover"), "team_id")
    latest = F.last("turnover", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("at", "is_run").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = marks.unionByName(starts).withColumn("turnover", latest).where("turnover is not null").select(*keys, "turnover.*", "at", "team_id")
    seconds = (F.col("at") - F.col("frame_id")) / F.lit(float(cfg.frame_rate_hz))
    first = lambda side: F.min(F.when(F.col("team_id") == F.col(side), seconds))
    return rows.groupBy(*keys, "frame_id", "lost_by", "won_by").agg(first("lost_by").alias("press_sec"), first("won_by").alias("counter_sec"))
