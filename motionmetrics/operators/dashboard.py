"""The dashboard's computations, as distributed DataFrame operators.

The dashboard filters stored relative runs by how close their peak came to
the player's top speed (a slider, default 85%), recounts figures per player
and shows them for a cohort of teams, position groups and a minimum number
of games.  Filtering does not re-form runs: a share below the stored
threshold adds nothing (see the threshold sweep for that).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DASHBOARD_PCT, DEFAULT_GROUPS, DEFAULT_MIN_GAMES
from ..functions import round_half_up
from .runs import categorize


def qualifying_runs(enriched: DataFrame, pct: float = DASHBOARD_PCT, game_id: str | None = None) -> DataFrame:
    """Runs whose peak reaches ``pct`` of the player's top speed, optionally of one match.

    On a run table partitioned by game_id the match filter prunes partitions.
    """
    runs = enriched.where(F.col("pct_of_vmax") >= F.lit(pct))
    return runs if game_id is None else runs.where(F.col("game_id") == F.lit(game_id))


QUALIFYING_COLUMNS = [
    "game_id", "player_id", "start_frame_id", "end_frame_id", "period_id", "duration_sec", "peak_speed_kmh",
    "pct_of_vmax", "distance_m", "team_name", "position",
]


def dynamic_summary(summary: DataFrame, qualifying: DataFrame, pct: float = DASHBOARD_PCT) -> DataFrame:
    """Per summarised player, figures recounted from the qualifying runs."""
    q = qualifying.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.countDistinct("game_id").alias("games_with_runs"),
        F.avg("pct_of_vmax").alias("_pct"),
        F.avg("duration_sec").alias("mean_duration_dynamic"),
        F.sum("distance_m").alias("total_distance_dynamic"),
        F.avg("peak_speed_kmh").alias("_peak"),
    )
    out = summary.select("player_id", "vmax_kmh").join(q, "player_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    rate = round_half_up(n / F.greatest(F.coalesce(F.col("games_with_runs"), F.lit(1)), F.lit(1)), 2)
    return out.select(
        "player_id",
        n.alias("total_runs_dynamic"),
        F.col("games_with_runs").cast("long").alias("games_with_runs"),
        rate.alias("runs_per_game_dynamic"),
        round_half_up(F.lit(100.0) * F.col("_pct"), 1).alias("mean_pct_dynamic"),
        "mean_duration_dynamic",
        "total_distance_dynamic",
        F.coalesce(F.col("_peak"), F.lit(0.0)).alias("mean_peak_dynamic"),
        (F.col("vmax_kmh") * F.lit(pct)).alias("threshold_at_pct"),
    )


def match_summary(summary: DataFrame, qualifying: DataFrame, speeds: DataFrame, pct: float = DASHBOARD_PCT) -> DataFrame:
    """Per match and summarised player with a known speed in it, figures recounted from the qualifying runs of that match."""
    keys = ["game_id", "player_id"]
    played = speeds.where(F.col("speed_kmh").isNotNull()).select(*keys).distinct()
    figures = qualifying.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_runs_dynamic"),
        round_half_up(F.lit(100.0) * F.avg("pct_of_vmax"), 1).alias("mean_pct_dynamic"),
        F.avg("duration_sec").alias("mean_duration_dynamic"),
        F.sum("distance_m").alias("total_distance_dynamic"),
        F.avg("peak_speed_kmh").alias("mean_peak_dynamic"),
    )
    who = summary.select("player_id", "player_name", "team_short", (F.col("vmax_kmh") * F.lit(pct)).alias("threshold_at_pct"))
    return played.join(who, "player_id").join(figures, keys, "left").fillna(0, ["total_runs_dynamic", "mean_peak_dynamic"]).select(
        *keys, "player_name", "team_short", "total_runs_dynamic", "mean_pct_dynamic", "mean_duration_dynamic",
        "total_distance_dynamic", "mean_peak_dynamic", "threshold_at_pct")


def dynamic_comparison(comparison: DataFrame, qualifying: DataFrame, abs_counts: DataFrame,
                       pct: float = DASHBOARD_PCT) -> DataFrame:
    """Per trusted player: qualifying relative runs against flat-rule runs, and the threshold's position."""
    rel = qualifying.groupBy("player_id").agg(F.count(F.lit(1)).alias("_rel"))
    out = (
        comparison.select("player_id", "vmax_kmh")
        .join(rel, "player_id", "left")
        .join(abs_counts.select("player_id", F.col("runs_absolute").alias("_abs")), "player_id", "left")
    )
    r = F.coalesce(F.col("_rel"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("_abs"), F.lit(0)).cast("long")
    delta = r - a
    threshold = F.col("vmax_kmh") * F.lit(pct)
    return out.select(
        "player_id",
        r.alias("runs_relative_dynamic"),
        a.alias("runs_absolute_dynamic"),
        delta.alias("run_delta"),
        round_half_up(F.lit(100.0) * delta / F.greatest(a, F.lit(1)), 1).alias("pct_change"),
        categorize(delta).alias("category"),
        threshold.alias("threshold_at_pct"),
        (threshold - F.lit(20.0)).alias("threshold_gap"),
        (threshold <= F.lit(20.0)).alias("above_absolute"),
    )


COHORT_COLUMNS = [
    "player_id", "player_name", "team_name", "team_short", "pos", "pos_detail", "games_appeared", "vmax_kmh",
    "threshold_kmh", "threshold_at_pct", "total_runs_dynamic", "runs_per_game_dynamic", "mean_peak_dynamic",
    "hsr_distance_per_game_m", "mean_pct_of_vmax_pct", "tournament_peak_speed_kmh",
]


def filter_cohort(summary: DataFrame, dynamic: DataFrame, groups: DataFrame, *,
                  teams: Sequence[str] | None = None, positions: Sequence[str] = DEFAULT_GROUPS,
                  min_games: int = DEFAULT_MIN_GAMES) -> DataFrame:
    """Players of the selected teams (all when ``teams`` is None) and position groups with enough games."""
    rows = summary.join(dynamic.drop("vmax_kmh"), "player_id").join(groups, "player_id", "left")
    team_ok = F.col("team_short").isNotNull()
    if teams is not None:
        team_ok = team_ok & F.col("team_short").isin(list(teams))
    keep = (
        team_ok
        & F.col("pos").isin(list(positions))
        & (F.col("games_appeared") >= F.lit(min_games))
        & (F.col("low_confidence") == F.lit(False))
    )
    return rows.where(keep).select(*COHORT_COLUMNS)


def headline_kpis(cohort: DataFrame, pct: float = DASHBOARD_PCT) -> DataFrame:
    """Players, mean top speed and run rate, top speed, and the share with a threshold under 20 km/h."""
    agg = cohort.agg(
        F.count(F.lit(1)).alias("n_players"),
        F.avg("vmax_kmh").alias("avg_vmax_kmh"),
        F.avg("runs_per_game_dynamic").alias("avg_runs_per_game"),
        F.max("tournament_peak_speed_kmh").alias("top_speed_kmh"),
        F.count_if(F.col("threshold_at_pct") < F.lit(20.0)).alias("n_below_20"),
    )
    return agg.select(
        "n_players", "avg_vmax_kmh", "avg_runs_per_game", "top_speed_kmh", "n_below_20",
        F.when(F.col("n_players") > 0, F.lit(100.0) * F.col("n_below_20") / F.col("n_players"))
        .otherwise(F.lit(0.0)).alias("pct_below_20"),
        F.lit(20.0 / pct).alias("break_even_vmax_kmh"),
    )


def player_table(cohort: DataFrame) -> DataFrame:
    """The cohort rounded for display, intensity capped at 100%, by dynamic run rate."""
    intensity = F.col("mean_pct_of_vmax_pct")
    return cohort.select(
        "player_id", "player_name", "team_name", "pos", "pos_detail", "games_appeared",
        round_half_up("vmax_kmh", 1).alias("vmax_kmh"),
        round_half_up("threshold_at_pct", 1).alias("threshold_at_pct"),
        "total_runs_dynamic", "runs_per_game_dynamic",
        round_half_up("hsr_distance_per_game_m", 0).alias("hsr_distance_per_game_m"),
        round_half_up("mean_peak_dynamic", 1).alias("mean_peak_dynamic"),
        F.when(intensity > 100.0, F.lit(100.0)).otherwise(intensity).alias("mean_pct_of_vmax_pct"),
        round_half_up("tournament_peak_speed_kmh", 1).alias("tournament_peak_speed_kmh"),
    ).orderBy(F.col("runs_per_game_dynamic").desc(), F.col("player_id"))


def team_profile(cohort: DataFrame, n: int = 16) -> DataFrame:
    """Per team: mean dynamic rate, top speed, peak, distance and intensity; the n teams covering most distance."""
    agg = cohort.groupBy("team_name", "team_short").agg(
        F.avg("runs_per_game_dynamic").alias("avg_runs_per_game"),
        F.sum("total_runs_dynamic").alias("total_team_runs"),
        F.avg("vmax_kmh").alias("avg_vmax"),
        F.avg("tournament_peak_speed_kmh").alias("avg_peak_speed"),
        F.avg("hsr_distance_per_game_m").alias("avg_hsr_distance"),
        F.avg("mean_pct_of_vmax_pct").alias("avg_intensity"),
        F.count(F.lit(1)).alias("n_players"),
    )
    return agg.orderBy(F.col("avg_hsr_distance").desc_nulls_last(), F.col("team_short").asc()).limit(n)


def position_profile(cohort: DataFrame) -> DataFrame:
    """Per position group: mean rate, top speed, threshold, distance, intensity and peak."""
    return cohort.groupBy("pos").agg(
        F.avg("runs_per_game_dynamic").alias("avg_runs_per_game"),
        F.avg("vmax_kmh").alias("avg_vmax"),
        F.avg("threshold_kmh").alias("avg_threshold"),
        F.avg("hsr_distance_per_game_m").alias("avg_distance"),
        F.avg("mean_pct_of_vmax_pct").alias("avg_intensity"),
        F.avg("tournament_peak_speed_kmh").alias("avg_peak_speed"),
        F.count(F.lit(1)).alias("n_players"),
    )


RADAR_METRICS = ("avg_runs_per_game", "avg_vmax", "avg_distance", "avg_intensity", "avg_peak_speed")


def position_radar(profile: DataFrame) -> DataFrame:
    """Five group metrics scaled to 0-100 across groups."""
    long = profile.select(
        "pos",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in RADAR_METRICS])
        ).alias("e"),
    ).select("pos", "e.metric", "e.value")
    per_metric = Window.partitionBy("metric")
    lo = F.min("value").over(per_metric)
    hi = F.max("value").over(per_metric)
    score = round_half_up((F.col("value") - lo) / (hi - lo + F.lit(1e-9)) * F.lit(100.0), 1)
    return long.select("pos", "metric", "value", score.alias("score"))


def delta_histogram(players: DataFrame, bins: int = 30) -> DataFrame:
    """Players per equal-width run-change bin and category."""
    # The two bounds are scalars of a global aggregate, attached as literals.
    lo_v, hi_v = players.agg(F.min("run_delta"), F.max("run_delta")).first()
    rows = players.withColumn("_lo", F.lit(lo_v).cast("long")).withColumn("_hi", F.lit(hi_v).cast("long"))
    lo = F.col("_lo").cast("double")
    width = (F.col("_hi") - F.col("_lo")).cast("double") / F.lit(float(bins))
    raw = F.floor((F.col("run_delta") - lo) / width).cast("int")
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))
    counted = rows.withColumn("bin", b).withColumn("_w", width).groupBy("bin", "category").agg(
        F.count(F.lit(1)).alias("n_players"), F.first("_lo").alias("_lo"), F.first("_w").alias("_w")
    )
    low = F.col("_lo").cast("double") + F.col("bin").cast("double") * F.col("_w")
    return counted.select(
        F.col("bin").cast("int"), "category", low.alias("bin_low"), (low + F.col("_w")).alias("bin_high"),
        "n_players",
    )


COHORT_RUN_COLUMNS = [
    "game_id", "player_id", "start_frame_id", "period_id", "team_short", "pos", "peak_speed_kmh", "pct_of_vmax",
    "distance_m", "duration_sec", "start_x", "start_y",
]


def cohort_runs(qualifying: DataFrame, players: DataFrame, groups: DataFrame, *,
                teams: Sequence[str] | None = None, positions: Sequence[str] = DEFAULT_GROUPS) -> DataFrame:
    """Qualifying runs of the selected teams (all when ``teams`` is None) and position groups (no games or confidence filter)."""
    who = players.select("player_id", F.col("team_short").alias("_team_short"))
    rows = qualifying.drop("team_short").join(who, "player_id", "left").join(
        groups.select("player_id", "pos"), "player_id", "left"
    )
    keep = F.col("_team_short").isNotNull() & F.col("pos").isin(list(positions))
    if teams is not None:
        keep = keep & F.col("_team_short").isin(list(teams))
    return rows.where(keep).withColumnRenamed("_team_short", "team_short").select(*COHORT_RUN_COLUMNS)
