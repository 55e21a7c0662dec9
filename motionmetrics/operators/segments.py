"""Gaps-and-islands segmentation of qualifying frames into runs.

A run is a maximal stretch of one entity's qualifying frames whose frame
ids are consecutive integers, optionally split further by extra keys such
as the period.

Two phases keep every task bounded even when one entity holds a large share
of all frames:

1. frames are shuffled by (entity, frame block); inside a block the label
   ``frame_id - row_number()`` is constant along a consecutive stretch, and
   each stretch is pre-aggregated into a fragment (bounds, count, speed sum
   and peak, first and last position);
2. only the fragments are shuffled by entity, and fragments that touch
   across a block edge are chained and merged into runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .kinematics import FRAME_BLOCK, frame_block

ENTITY_KEYS = ("game_id", "player_id")


def segment_runs(
    frames: DataFrame,
    *,
    split_keys: Sequence[str] = ("period_id",),
    carry: Sequence[str] = (),
    min_frames: int = 25,
    entity_keys: Sequence[str] = ENTITY_KEYS,
    block: int = FRAME_BLOCK,
    level: str | None = None,
) -> DataFrame:
    """Runs of qualifying ``frames`` (all rows given are taken as qualifying).

    ``level`` may name a column of whole numbers from 1: the result then has,
    for every k, the runs of frames at level k or higher, with k in that
    column. Each stretch of one level is summed up first, so stretches are
    repeated for the levels below theirs, but frames never are.

    ``frames`` needs the entity keys, split keys, ``frame_id``, ``speed_kmh``,
    ``x``, ``y`` and the ``carry`` columns (constant per entity; their
    maximum is kept).  Output: one row per run with at least ``min_frames``
    frames: keys, ``start_frame_id``, ``end_frame_id``, ``n_frames``,
    ``peak_speed_kmh``, ``speed_sum``, ``start_x``, ``start_y``, ``end_x``,
    ``end_y`` and the carried columns.
    """
    entity = list(entity_keys)
    split = list(split_keys)
    carry = list(carry)
    split += [level] if level else []
    f = frames.select(*entity, *split, "frame_id", "speed_kmh", "x", "y", *carry).withColumn(
        "_blk", frame_block(block=block)
    )
    in_block = Window.partitionBy(*entity, *split, "_blk").orderBy("frame_id")
    f = f.withColumn("_isl", F.col("frame_id") - F.row_number().over(in_block))
    pos = F.struct(F.col("x").alias("x"), F.col("y").alias("y"))
    frags = f.groupBy(*entity, *split, "_blk", "_isl").agg(
        F.min("frame_id").alias("_s"),
        F.max("frame_id").alias("_e"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("speed_kmh").alias("_sum"),
        F.max("speed_kmh").alias("_peak"),
        F.min_by(pos, F.col("frame_id")).alias("_first"),
        F.max_by(pos, F.col("frame_id")).alias("_last"),
        *[F.max(c).alias(c) for c in carry],
    )
    if level:
        frags = frags.withColumn(level, F.explode(F.sequence(F.lit(1), F.col(level))))
    along = Window.partitionBy(*entity, *split).orderBy("_s")
    chained = F.lag("_e").over(along) == F.col("_s") - 1
    frags = frags.withColumn("_new", F.when(chained, 0).otherwise(1)).withColumn(
        "_run", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = frags.groupBy(*entity, *split, "_run").agg(
        F.min("_s").alias("start_frame_id"),
        F.max("_e").alias("end_frame_id"),
        F.sum("_n").alias("n_frames"),
        F.max("_peak").alias("peak_speed_kmh"),
        F.sum("_sum").alias("speed_sum"),
        F.min_by("_first", F.col("_s")).alias("_first"),
        F.max_by("_last", F.col("_e")).alias("_last"),
        *[F.max(c).alias(c) for c in carry],
    )
    return runs.where(F.col("n_frames") >= F.lit(min_frames)).select(
        *entity,
        *split,
        "start_frame_id",
        "end_frame_id",
        "n_frames",
        "peak_speed_kmh",
        "speed_sum",
        F.col("_first.x").alias("start_x"),
        F.col("_first.y").alias("start_y"),
        F.col("_last.x").alias("end_x"),
        F.col("_last.y").alias("end_y"),
        *carry,
    )


def run_frames(
    frames: DataFrame,
    *,
    split_keys: Sequence[str] = ("period_id",),
    min_frames: int = 25,
    entity_keys: Sequence[str] = ENTITY_KEYS,
    block: int = FRAME_BLOCK,
) -> DataFrame:
    """Qualifying frames that belong to a run, each labelled with its run's start and length.

    Uses the same two phases as :func:`segment_runs`: every frame is joined to
    exactly one fragment (an equi-join on the fragment label), and fragments
    to their run, so no frame is ever paired with other runs.  Output: the
    input columns plus ``start_frame_id`` and ``n_frames`` of the run.
    """
    entity = list(entity_keys)
    split = list(split_keys)
    f = frames.withColumn("_blk", frame_block(block=block))
    in_block = Window.partitionBy(*entity, *split, "_blk").orderBy("frame_id")
    f = f.withColumn("_isl", F.col("frame_id") - F.row_number().over(in_block))
    frag_keys = [*entity, *split, "_blk", "_isl"]
    frags = f.groupBy(*frag_keys).agg(
        F.min("frame_id").alias("_s"), F.max("frame_id").alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    along = Window.partitionBy(*entity, *split).orderBy("_s")
    chained = F.lag("_e").over(along) == F.col("_s") - 1
    frags = frags.withColumn("_new", F.when(chained, 0).otherwise(1)).withColumn(
        "_run", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_run = Window.partitionBy(*entity, *split, "_run")
    frags = frags.select(
        *frag_keys,
        F.min("_s").over(per_run).alias("start_frame_id"),
        F.sum("_n").over(per_run).alias("n_frames"),
    ).where(F.col("n_frames") >= F.lit(min_frames))
    return f.join(frags, frag_keys).drop("_blk", "_isl")
