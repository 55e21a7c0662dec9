"""Frame speed, personal top speed (v-max) and frame tagging.

Trajectories are long tables with one row per (game, frame, entity).  The
previous position of an entity is its row at ``frame_id - 1`` in the same
game; row order in storage never matters.

Scale notes
-----------
Speed needs each row next to its predecessor.  Rows are shuffled once by
(game_id, player_id, frame block) where a block is ``FRAME_BLOCK``
consecutive frame ids, so no task ever holds more than one block of one
entity however much data a single player or the ball carries.  The last
frame of every block is copied into the next block so the first frame of a
block still sees its predecessor.  De-duplication and the lag run in the
same stage on that single shuffle and share one sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ALIVE, BALL_ID, PUBLISHED, HsrConfig
from ..functions import is_finite, round_half_up
from ..schemas import TRACKING_COLUMNS, require_columns
from .percentiles import exact_percentiles

# Frames per shuffle block (about 3 minutes at 25 Hz). Windows keep up to 4096 rows in plain memory; larger ones go through a sorter's pages.
FRAME_BLOCK = 1 << 12

SPEED_COLUMNS = ["game_id", "player_id", "frame_id", "period_id", "x", "y", "speed_kmh"]


def frame_block(frame_col="frame_id", block: int = FRAME_BLOCK):
    """Shuffle block of a frame id: consecutive runs of ``block`` frame ids share one."""
    return F.floor(F.col(frame_col) / F.lit(block)).cast("long")


def live_frames(tracking: DataFrame) -> DataFrame:
    """Rows whose ball state is exactly ``alive`` (a filter pushed to the scan)."""
    return tracking.where(F.col("ball_state") == F.lit(ALIVE))


def clean_frames(tracking: DataFrame, *, block: int = FRAME_BLOCK) -> DataFrame:
    """De-duplicate live frames and give each the entity's position one frame before.

    Rows identical in every column count once; a (game, player, frame) key
    held by differing rows is dropped whole.  Rows equal to the one before
    them go first, so a key that still has several rows holds differing ones,
    and a look at the neighbouring rows tells.
    Returns the tracking columns plus ``_px`` and ``_py`` (NULL when the frame
    before is missing or dropped), ``_blk`` (shuffle block) and ``_own`` (false
    for the copy of a block's last frame carried into the next block).
    """
    require_columns(tracking, TRACKING_COLUMNS, "tracking")
    rows = live_frames(tracking).select(*TRACKING_COLUMNS)
    blk = frame_block(block=block)
    last_of_block = F.pmod(F.col("frame_id"), F.lit(block)) == F.lit(block - 1)
    rows = rows.withColumn("_home", blk).withColumn(
        "_blk", F.explode(F.when(last_of_block, F.array(blk, blk + 1)).otherwise(F.array(blk)))
    )
    rows = rows.repartition("game_id", "player_id", "_blk")
    w = Window.partitionBy("game_id", "player_id", "_blk").orderBy("frame_id")
    others = [c for c in TRACKING_COLUMNS if c not in ("game_id", "player_id")]
    # The ball state of live frames is never NULL, so a block's first row differs from the missing one before it.
    repeated = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in others])
    rows = rows.withColumn("_repeated", repeated).where(~F.col("_repeated")).drop("_repeated")

    def shares_key(offset: int):
        other = F.lag("frame_id", offset).over(w)
        return F.lag("ball_state", offset).over(w).isNotNull() & other.eqNullSafe(F.col("frame_id"))

    before = F.col("frame_id") - 1
    known = (F.lag("frame_id").over(w) == before) & ~F.lag("frame_id", 2).over(w).eqNullSafe(before)
    return (
        rows.withColumn("_px", F.when(known, F.lag("x").over(w)))
        .withColumn("_py", F.when(known, F.lag("y").over(w)))
        .withColumn("_unclear", shares_key(1) | shares_key(-1))
        .where(~F.col("_unclear"))
        .withColumn("_own", F.col("_home") == F.col("_blk"))
        .drop("_unclear", "_home")
    )


def frame_speed(tracking: DataFrame, cfg: HsrConfig = PUBLISHED, *, keep_all: bool = False) -> DataFrame:
    """Speed in km/h of every live frame, ball included.

    ``speed = frame_rate * 3.6 * |(x, y) - (x1, y1)|`` in double precision
    from the float positions, where (x1, y1) is the same entity's position
    at ``frame_id - 1`` in the same game.  NULL when that frame is missing
    or a coordinate is NULL or NaN; values above the cap are clipped.
    """
    x, y = F.col("x").cast("double"), F.col("y").cast("double")
    px, py = F.col("_px").cast("double"), F.col("_py").cast("double")
    dx = x - px
    dy = y - py
    raw = F.sqrt(dx * dx + dy * dy) * F.lit(cfg.kmh_per_metre_frame)
    valid = is_finite(x) & is_finite(y) & is_finite(px) & is_finite(py)
    cap = F.lit(float(cfg.speed_cap_kmh))
    speed = F.when(valid, F.when(raw > cap, cap).otherwise(raw))
    out = clean_frames(tracking).withColumn("speed_kmh", speed).where(F.col("_own")).drop("_px", "_py")
    if keep_all:
        return out.drop("_own")
    return out.select(*SPEED_COLUMNS)


def player_speeds(speeds: DataFrame) -> DataFrame:
    """Non-NULL speeds of players (the ball excluded)."""
    return speeds.where((F.col("player_id") != F.lit(BALL_ID)) & F.col("speed_kmh").isNotNull())


def vmax_table(stats: DataFrame, keys: Sequence[str], cfg: HsrConfig) -> DataFrame:
    """Top speeds with threshold and confidence flag, from percentiles (``value``) over ``n`` speeds."""
    threshold = F.col("vmax_kmh") * F.lit(cfg.relative_threshold)
    if cfg.round_threshold:
        threshold = round_half_up(threshold, 2)
    return stats.select(
        *keys,
        F.col("value").alias("vmax_kmh"),
        F.col("n").alias("frame_count"),
        (F.col("n") < F.lit(cfg.min_trusted_frames)).alias("low_confidence"),
        threshold.alias("speed_threshold_kmh"),
    )


def player_vmax(speeds: DataFrame, cfg: HsrConfig = PUBLISHED, *, per_game: bool = False) -> DataFrame:
    """Personal top speed: the exact percentile (linear interpolation) of a player's speeds.

    Pooled over all games, or per (player, game) with ``per_game``.  Adds the
    non-NULL speed count, the confidence flag and the relative threshold.
    """
    keys = ["player_id", "game_id"] if per_game else ["player_id"]
    stats = exact_percentiles(player_speeds(speeds), keys, "speed_kmh", [cfg.vmax_percentile])
    return vmax_table(stats.drop("percentile"), keys, cfg)


def player_vmax_approx(
    speeds: DataFrame, cfg: HsrConfig = PUBLISHED, *, accuracy: int = 10000
) -> DataFrame:
    """Top speed from Spark's mergeable quantile sketch (rank error about n / accuracy).

    The threshold is rounded to 2 decimals.  Counts and flags are exact.
    """
    stats = (
        player_speeds(speeds)
        .groupBy("player_id")
        .agg(
            F.percentile_approx("speed_kmh", cfg.vmax_percentile / 100.0, accuracy).alias("value"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    rounded = replace(cfg, round_threshold=True)
    return vmax_table(stats, ["player_id"], rounded)


def tag_frames(speeds: DataFrame, vmax: DataFrame, *, per_game: bool = False) -> DataFrame:
    """Player frames with their v-max, threshold, confidence flag and high-speed flag.

    ``is_hsr_frame`` is true when the speed is known, the player is trusted
    and the speed reaches the threshold; never NULL.  Players without a v-max
    row keep their frames with NULL v-max columns.
    """
    keys = ["player_id", "game_id"] if per_game else ["player_id"]
    v = vmax.select(*keys, "vmax_kmh", "speed_threshold_kmh", "low_confidence")
    frames = speeds.where(F.col("player_id") != F.lit(BALL_ID)).join(v, keys, "left")
    flag = (
        F.col("speed_kmh").isNotNull()
        & (F.col("low_confidence") == F.lit(False))
        & (F.col("speed_kmh") >= F.col("speed_threshold_kmh"))
    )
    return frames.withColumn("is_hsr_frame", F.coalesce(flag, F.lit(False)))


def top_speed_means(speeds: DataFrame, ks: Sequence[int] = (5, 10, 25)) -> DataFrame:
    """Per player, the mean of the k fastest frames for each k (NULL with fewer than k speeds).

    The rank filter lets Spark keep only the top max(ks) rows per player in
    each task before the shuffle (a partial window group limit).
    """
    ks = sorted(ks)
    top = max(ks)
    vals = player_speeds(speeds).select("player_id", "speed_kmh")
    w = Window.partitionBy("player_id").orderBy(F.col("speed_kmh").desc())
    ranked = vals.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= top)
    means = ranked.groupBy("player_id").agg(
        *[F.avg(F.when(F.col("_rank") <= k, F.col("speed_kmh"))).alias(f"_m{k}") for k in ks],
        F.count(F.lit(1)).alias("_kept"),
    )
    counts = vals.groupBy("player_id").agg(F.count(F.lit(1)).alias("n_speeds"))
    out = counts.join(means, "player_id", "left")
    return out.select(
        "player_id",
        "n_speeds",
        *[F.when(F.col("n_speeds") >= k, F.col(f"_m{k}")).alias(f"top{k}_mean") for k in ks],
    )
