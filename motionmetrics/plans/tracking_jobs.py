"""Jobs over the frame table: speed, top speed, runs and their summaries.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame.  Jobs that maintain a layer table write it to the lake
(see :mod:`motionmetrics.sources.tables`) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LIBRARY, PUBLISHED, SWEEP_PCTS
from ..operators.dimensions import match_metadata_flat, player_lookup, position_groups, team_lookup
from ..operators.kinematics import (
    frame_speed,
    player_speeds,
    player_vmax,
    player_vmax_approx,
    tag_frames,
    top_speed_means,
)
from ..operators.percentiles import exact_percentiles
from ..operators.runs import (
    absolute_game_runs,
    absolute_run_counts,
    absolute_runs,
    categorize,
    compare_definitions,
    hsr_workflow,
    relative_runs,
    run_summary,
)
from ..operators.segments import run_frames, segment_runs
from ..sources.tables import Lake, export_csv, read_table, stage_table
from .context import JobContext


def tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frame table of a source folder."""
    return read_table(spark, data_dir, "tracking")


def speeds_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame speeds, checkpointed so that every later use reads them instead of recomputing."""
    return JobContext(spark, data_dir).speeds


def frame_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed of every live frame and entity, ball included."""
    return frame_speed(tracking(spark, data_dir))


def player_vmax_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled 99.9th-percentile top speed per player, written as the v-max table."""
    return Lake.for_source(spark, data_dir).write(JobContext(spark, data_dir).vmax, "silver/vmax_per_player")


def player_game_vmax_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top speed per player and game."""
    return player_vmax(speeds_of(spark, data_dir), PUBLISHED, per_game=True)


def player_vmax_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based top speed per player with a 2-decimal threshold."""
    return player_vmax_approx(frame_speed(tracking(spark, data_dir), PUBLISHED), PUBLISHED)


class SilverTables:
    """Speed, v-max and tagged frame tables, built once and stored in the lake."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg=PUBLISHED):
        self.lake = Lake.for_source(spark, data_dir)
        speeds = frame_speed(tracking(spark, data_dir), cfg)
        self.speeds = self.lake.write(speeds, "silver/frame_speed", partition_by=("game_id",),
                                     cluster_by=("player_id", "frame_id"))
        self.vmax = self.lake.write(player_vmax(self.speeds, cfg), "silver/vmax_per_player")
        tagged = tag_frames(self.speeds, self.vmax)
        self.silver = self.lake.write(tagged, "silver/tracking_silver", partition_by=("game_id",),
                                     cluster_by=("player_id", "frame_id"))


SILVER_COLUMNS = [
    "game_id", "player_id", "frame_id", "period_id", "x", "y", "speed_kmh",
    "vmax_kmh", "speed_threshold_kmh", "low_confidence", "is_hsr_frame",
]


def silver_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver frame table: player frames with speed, top speed, threshold and high-speed flag."""
    return SilverTables(spark, data_dir).silver.select(*SILVER_COLUMNS)


def published_runs(spark: SparkSession, data_dir: str):
    """(speeds, v-max, relative runs) under the published parameters, each checkpointed."""
    ctx = JobContext(spark, data_dir)
    return ctx.speeds, ctx.vmax, ctx.runs


def relative_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-speed runs relative to each player's own top speed."""
    ctx = JobContext(spark, data_dir)
    return relative_runs(tag_frames(ctx.speeds, ctx.vmax), PUBLISHED)


def absolute_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs at or above a flat 20 km/h."""
    return absolute_runs(frame_speed(tracking(spark, data_dir), PUBLISHED), PUBLISHED)


def absolute_run_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-rule run counts per player (periods ignored), written and exported as CSV."""
    counts = absolute_run_counts(frame_speed(tracking(spark, data_dir), PUBLISHED), PUBLISHED)
    lake = Lake.for_source(spark, data_dir)
    stored = lake.write(counts, "gold/hsr_absolute_runs")
    export_csv(stored, lake.path("exports/hsr_absolute_runs.csv"), order_by=["player_id"])
    return stored


def player_run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-player summary of relative runs."""
    _, vmax, runs = published_runs(spark, data_dir)
    return run_summary(runs, vmax)


def library_hsr_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The library workflow with its own settings (75% of a 99.5th-percentile top speed)."""
    return hsr_workflow(speeds_of(spark, data_dir), LIBRARY).summary


def per_game_vmax_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library workflow with top speed estimated per game."""
    return hsr_workflow(speeds_of(spark, data_dir), LIBRARY, per_game_vmax=True).summary


def definition_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative versus flat run counts per trusted player under the library settings."""
    return compare_definitions(speeds_of(spark, data_dir), LIBRARY)


def match_definition_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match and trusted player: relative and flat (periods ignored) run counts."""
    speeds, vmax, runs = published_runs(spark, data_dir)
    rel = runs.groupBy("game_id", "player_id").agg(F.count(F.lit(1)).alias("runs_relative"))
    ab = absolute_game_runs(speeds, PUBLISHED).groupBy("game_id", "player_id").agg(
        F.count(F.lit(1)).alias("runs_absolute")
    )
    trusted = vmax.where(~F.col("low_confidence")).select("player_id")
    both = rel.join(ab, ["game_id", "player_id"], "full").join(trusted, "player_id", "left_semi")
    both = both.fillna(0, ["runs_relative", "runs_absolute"])
    delta = F.col("runs_relative") - F.col("runs_absolute")
    return both.select(
        "game_id", "player_id", "runs_relative", "runs_absolute",
        delta.alias("run_delta"), categorize(delta).alias("category"),
    )


def frame_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of speed-bearing frames that are high-speed under each definition."""
    ctx = JobContext(spark, data_dir)
    speeds, vmax = ctx.speeds, ctx.vmax
    tagged = tag_frames(speeds, vmax)
    counts = tagged.agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count("speed_kmh").alias("n_speed_frames"),
        F.count_if(F.col("is_hsr_frame")).alias("n_relative"),
        F.count_if(F.col("speed_kmh") >= F.lit(PUBLISHED.absolute_threshold_kmh)).alias("n_absolute"),
    )
    # One number from the small per-player table, attached as a literal.
    n_low = vmax.agg(F.count_if(F.col("low_confidence"))).first()[0]

    def pct(num, den):
        return F.when(F.col(den) != 0, F.lit(100.0) * F.col(num) / F.col(den))

    out = counts.withColumn("n_low_confidence_players", F.lit(n_low).cast("long"))
    return out.select(
        "n_frames", "n_speed_frames", "n_relative", "n_absolute",
        pct("n_relative", "n_speed_frames").alias("pct_relative"),
        pct("n_absolute", "n_speed_frames").alias("pct_absolute"),
        (pct("n_relative", "n_speed_frames") - pct("n_absolute", "n_speed_frames")).alias("pct_difference"),
        pct("n_relative", "n_frames").alias("hsr_share_all_frames"),
        "n_low_confidence_players",
    )


def player_top_speeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each player's 5, 10 and 25 fastest frames."""
    return top_speed_means(speeds_of(spark, data_dir), (5, 10, 25))


def top_speed_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Across players: average, approximate median, max and min of the top-k means."""
    tops = top_speed_means(speeds_of(spark, data_dir), (5, 10, 25))
    long = tops.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"top{k}_mean").alias("m")) for k in (5, 10, 25)])
        ).alias("e")
    ).select("e.k", "e.m").where(F.col("m").isNotNull())
    return long.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_players"),
        F.avg("m").alias("avg_mean"),
        F.percentile_approx("m", 0.5, 10000).alias("median_mean"),
        F.max("m").alias("max_mean"),
        F.min("m").alias("min_mean"),
    )


def threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-segment runs at every relative threshold from 60% to 95% and count them.

    A frame's level is the number of thresholds that its speed reaches. One
    segmentation by levels gives the runs at all of them, without copies of
    frames.
    """
    ctx = JobContext(spark, data_dir)
    speeds, vmax = ctx.speeds, ctx.vmax
    frames = speeds.where(F.col("speed_kmh").isNotNull()).join(
        vmax.where(~F.col("low_confidence")).select("player_id", "vmax_kmh"), "player_id"
    )
    pcts = F.array(*[F.lit(p) for p in SWEEP_PCTS])
    reached = F.filter(pcts, lambda p: F.col("speed_kmh") >= p.cast("double") / F.lit(100.0) * F.col("vmax_kmh"))
    tagged = frames.withColumn("level", F.size(reached)).where("level > 0")
    segs = segment_runs(tagged, min_frames=PUBLISHED.min_run_frames, level="level").withColumn("pct", F.get(pcts, F.col("level") - 1))
    runs = segs.select(
        "pct", "player_id", "peak_speed_kmh",
        (F.col("speed_sum") / F.col("n_frames") * F.col("n_frames") / F.lit(float(PUBLISHED.frame_rate_hz))
         / F.lit(3.6)).alias("distance_m"),
    )
    per_pct = runs.groupBy("pct").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.countDistinct("player_id").alias("n_players"),
        F.sum("distance_m").alias("total_distance_m"),
        F.avg("peak_speed_kmh").alias("mean_peak_speed_kmh"),
    )
    all_pcts = spark.range(1).select(F.explode(pcts).alias("pct"))
    out = all_pcts.join(per_pct, "pct", "left")
    return out.select(
        F.col("pct").cast("int").alias("pct"),
        F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs"),
        F.coalesce("n_players", F.lit(0)).cast("long").alias("n_players"),
        F.coalesce("total_distance_m", F.lit(0.0)).alias("total_distance_m"),
        "mean_peak_speed_kmh",
    )


def vmax_percentile_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-speed estimates at the 99.5th and 99.9th percentiles across trusted players."""
    speeds = player_speeds(speeds_of(spark, data_dir))
    est = exact_percentiles(speeds, ["player_id"], "speed_kmh", [99.5, 99.9]).where(
        F.col("n") >= F.lit(PUBLISHED.min_trusted_frames)
    )
    est = stage_table(est.select(F.col("percentile").alias("of"), "value"), "estimates")
    medians = exact_percentiles(est, ["of"], "value", [50.0]).select("of", F.col("value").alias("median_vmax_kmh"))
    return est.groupBy("of").agg(
        F.count(F.lit(1)).alias("n_players"),
        F.min("value").alias("min_vmax_kmh"),
        F.max("value").alias("max_vmax_kmh"),
        F.count_if(F.col("value") < F.lit(20.0)).alias("n_below_20"),
    ).join(medians, "of").select(
        F.col("of").alias("percentile"), "n_players", "median_vmax_kmh", "min_vmax_kmh", "max_vmax_kmh", "n_below_20")


def player_match_summary(speeds: DataFrame, vmax: DataFrame, runs: DataFrame, flat_runs: DataFrame,
                         cfg=PUBLISHED) -> DataFrame:
    """Per player and match: time tracked, top frame speed, runs under both rules and runs per 90 minutes.

    Tracked time is the number of frames with a speed divided by the frame
    rate, so rates compare players who were in view for different times.
    """
    tracked = player_speeds(speeds).groupBy("game_id", "player_id").agg(
        F.count(F.lit(1)).alias("n_speed_frames"), F.max("speed_kmh").alias("peak_speed_kmh")
    )
    rel = runs.groupBy("game_id", "player_id").agg(
        F.count(F.lit(1)).alias("runs_relative"),
        F.sum("distance_m").alias("hsr_distance_m"),
        F.avg("pct_of_vmax").alias("mean_pct_of_vmax"),
    )
    ab = flat_runs.groupBy("game_id", "player_id").agg(F.count(F.lit(1)).alias("runs_absolute"))
    keys = ["game_id", "player_id"]
    out = (
        tracked.join(rel, keys, "left").join(ab, keys, "left")
        .join(vmax.select("player_id", "vmax_kmh", "low_confidence"), "player_id", "left")
    )
    minutes = F.col("n_speed_frames") / F.lit(float(cfg.frame_rate_hz * 60))
    runs_rel = F.coalesce("runs_relative", F.lit(0)).cast("long")
    return out.select(
        "game_id", "player_id", "n_speed_frames",
        minutes.alias("minutes_tracked"),
        "peak_speed_kmh",
        runs_rel.alias("runs_relative"),
        F.coalesce("runs_absolute", F.lit(0)).cast("long").alias("runs_absolute"),
        F.coalesce("hsr_distance_m", F.lit(0.0)).alias("hsr_distance_m"),
        "mean_pct_of_vmax",
        (runs_rel / minutes * F.lit(90.0)).alias("runs_per_90"),
        "vmax_kmh", "low_confidence",
    )


def player_match_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and match figures with runs per 90 minutes tracked."""
    ctx = JobContext(spark, data_dir)
    return player_match_summary(ctx.speeds, ctx.vmax, ctx.runs, absolute_runs(ctx.speeds, PUBLISHED))


def run_speed_profile(tagged: DataFrame, cfg=PUBLISHED) -> DataFrame:
    """Per relative run and second since its start: mean, peak and lowest frame speed and frames in that second."""
    frames = run_frames(tagged.where(F.col("is_hsr_frame")), min_frames=cfg.min_run_frames)
    second = F.floor((F.col("frame_id") - F.col("start_frame_id")) / F.lit(cfg.frame_rate_hz)).cast("int")
    return frames.withColumn("second", second).groupBy(
        "game_id", "player_id", "period_id", "start_frame_id", "second"
    ).agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.avg("speed_kmh").alias("mean_speed_kmh"),
        F.max("speed_kmh").alias("peak_speed_kmh"),
        F.min("speed_kmh").alias("min_speed_kmh"),
    )


def run_speed_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed through each second of every relative run."""
    ctx = JobContext(spark, data_dir)
    return run_speed_profile(tag_frames(ctx.speeds, ctx.vmax))


def position_run_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position group and second since run start: runs still going, their mean speed and mean peak."""
    profile = run_speed_profile_job(spark, data_dir)
    flat = match_metadata_flat(read_table(spark, data_dir, "matches"))
    groups = position_groups(player_lookup(read_table(spark, data_dir, "rosters"), flat, team_lookup(flat)))
    rows = profile.join(groups.select("player_id", "pos"), "player_id", "left").withColumn(
        "pos", F.coalesce(F.col("pos"), F.lit("UNK"))
    )
    return rows.groupBy("pos", "second").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("mean_speed_kmh").alias("mean_speed_kmh"),
        F.avg("peak_speed_kmh").alias("mean_peak_speed_kmh"),
    )


def player_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trusted player: relative runs per tracked game, their mean, spread and best and worst game.

    Every game in which the player has a speed counts, also games without a
    run, so a player with one big game and several quiet ones shows a wide
    spread.  The spread is the sample standard deviation (NULL with one game).
    """
    games = player_match_summary_job(spark, data_dir).where(F.col("low_confidence") == F.lit(False))
    return games.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.sum("runs_relative").alias("total_runs"),
        F.avg("runs_relative").alias("mean_runs_per_game"),
        F.stddev_samp("runs_relative").alias("stddev_runs_per_game"),
        F.max("runs_relative").alias("best_game_runs"),
        F.min("runs_relative").alias("worst_game_runs"),
    )


# Upper edges of the speed bands in km/h, slowest first; the last band is open.
SPEED_BANDS = (7.0, 15.0, 20.0, 25.0)
SPEED_BAND_NAMES = ("under_7", "7_15", "15_20", "20_25", "over_25")


def speed_band_distance(speeds: DataFrame, cfg=PUBLISHED) -> DataFrame:
    """Per player and match: metres covered in each speed band, from frame speeds.

    A frame covers ``speed / 3.6 / frame_rate`` metres; frames without a speed
    count in no band.  One aggregate with map-side combining.
    """
    s = F.col("speed_kmh")
    metres = s / F.lit(3.6) / F.lit(float(cfg.frame_rate_hz))
    conds = []
    lo = None
    for hi in SPEED_BANDS:
        conds.append(s < F.lit(hi) if lo is None else (s >= F.lit(lo)) & (s < F.lit(hi)))
        lo = hi
    conds.append(s >= F.lit(lo))
    return player_speeds(speeds).groupBy("game_id", "player_id").agg(
        F.sum(metres).alias("total_distance_m"),
        *[F.coalesce(F.sum(F.when(c, metres)), F.lit(0.0)).alias(f"distance_{n}_m")
          for c, n in zip(conds, SPEED_BAND_NAMES)],
    )


def speed_band_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and match, distance covered in each speed band."""
    return speed_band_distance(frame_speed(tracking(spark, data_dir)))
