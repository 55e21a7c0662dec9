"""Per-match and tournament-phase analytics, computed for every match at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ratio, round_half_up


def match_top_performers(cohort: DataFrame, players: DataFrame, n: int = 15) -> DataFrame:
    """Per match, the players with the most runs, ranked 1..n (ties by player id)."""
    per = cohort.groupBy("game_id", "player_id").agg(
        F.count(F.lit(1)).alias("runs"),
        round_half_up(F.sum("distance_m"), 0).alias("total_dist"),
        round_half_up(F.max("peak_speed_kmh"), 1).alias("peak_speed"),
        round_half_up(F.avg("peak_speed_kmh"), 1).alias("avg_speed"),
        round_half_up(F.lit(100.0) * F.avg("pct_of_vmax"), 1).alias("avg_pct_vmax"),
        F.max("team_short").alias("team_short"),
        F.max("pos").alias("pos"),
    )
    w = Window.partitionBy("game_id").orderBy(F.col("runs").desc(), F.col("player_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.join(players.select("player_id", "player_name"), "player_id", "left").select(
        "game_id", "rank", "player_id", "player_name", "team_short", "pos", "runs", "total_dist",
        "peak_speed", "avg_speed", "avg_pct_vmax",
    )


def match_team_comparison(cohort: DataFrame) -> DataFrame:
    """Per match and team: runs, distance, mean and maximum peak, intensity and players."""
    return cohort.groupBy("game_id", "team_short").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.sum("distance_m").alias("total_dist"),
        F.avg("peak_speed_kmh").alias("avg_speed"),
        F.max("peak_speed_kmh").alias("peak_speed"),
        round_half_up(F.lit(100.0) * F.avg("pct_of_vmax"), 1).alias("avg_pct_vmax"),
        F.countDistinct("player_id").alias("n_players"),
    )


def match_position_breakdown(cohort: DataFrame) -> DataFrame:
    """Per match and position group: runs, intensity and mean peak."""
    return cohort.groupBy("game_id", "pos").agg(
        F.count(F.lit(1)).alias("total_runs"),
        round_half_up(F.lit(100.0) * F.avg("pct_of_vmax"), 1).alias("avg_pct_vmax"),
        F.avg("peak_speed_kmh").alias("avg_speed"),
    )


def scheduled_games(export_rows: DataFrame) -> DataFrame:
    """Matches per round in the match list (rounds known only)."""
    return export_rows.where(F.col("round").isNotNull()).groupBy("round").agg(
        F.count(F.lit(1)).alias("n_games")
    )


def phase_summary(cohort: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Group stage versus knockout: runs, means and runs per scheduled game."""
    rows = cohort.drop("round").join(export_rows.select("game_id", "round"), "game_id", "left")
    agg = rows.groupBy("round").agg(
        F.count(F.lit(1)).alias("total_runs"),
        round_half_up(F.lit(100.0) * F.avg("pct_of_vmax"), 1).alias("avg_pct_vmax"),
        F.avg("peak_speed_kmh").alias("avg_peak_speed"),
        F.avg("distance_m").alias("avg_distance"),
        F.avg("duration_sec").alias("avg_duration"),
    )
    out = agg.join(scheduled_games(export_rows), "round", "left")
    return out.select(
        "round", "total_runs", "avg_pct_vmax", "avg_peak_speed", "avg_distance", "avg_duration",
        "n_games", round_half_up(ratio("total_runs", "n_games"), 1).alias("runs_per_game"),
    )


def weekly_trend(qualifying: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Per matchweek and round: runs, games with a run, mean peak, intensity and runs per game."""
    runs = qualifying.select("game_id", "peak_speed_kmh", "pct_of_vmax")
    rows = runs.join(export_rows.select("game_id", "week", "round"), "game_id", "left")
    agg = rows.groupBy("week", "round").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.countDistinct("game_id").alias("n_games"),
        F.avg("peak_speed_kmh").alias("avg_peak_speed"),
        round_half_up(F.lit(100.0) * F.avg("pct_of_vmax"), 1).alias("avg_pct_vmax"),
    )
    return agg.withColumn("runs_per_game", round_half_up(ratio("total_runs", "n_games"), 1))


def phase_by_position(cohort: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Runs per scheduled game by round and position group."""
    rows = cohort.drop("round").join(export_rows.select("game_id", "round"), "game_id", "left")
    agg = rows.groupBy("round", "pos").agg(F.count(F.lit(1)).alias("total_runs"))
    out = agg.join(scheduled_games(export_rows), "round", "left")
    return out.select(
        "round", "pos", "total_runs", "n_games",
        round_half_up(ratio("total_runs", "n_games"), 2).alias("runs_per_game"),
    )


def team_phase_intensity(runs: DataFrame, players: DataFrame, teams: DataFrame, flat: DataFrame,
                         export_rows: DataFrame) -> DataFrame:
    """Per team and round: relative runs, runs per scheduled game of that team and mean intensity.

    A team's scheduled games in a round are the listed matches it plays in,
    home or away; runs take the player's team from the player lookup. Teams are
    matched by id, as their short codes may change between matches.
    """
    rounds = export_rows.select("game_id", "round").where(F.col("round").isNotNull())
    sides = flat.select("game_id", F.explode(F.array("home_team_id", "away_team_id").cast("array<string>")).alias("team_id"))
    scheduled = sides.where(F.col("team_id").isNotNull()).join(rounds, "game_id").groupBy("team_id", "round").agg(
        F.count(F.lit(1)).alias("n_games"))
    rows = (
        runs.select("game_id", "player_id", "pct_of_vmax", "distance_m")
        .join(players.select("player_id", "team_id"), "player_id")
        .join(rounds, "game_id")
    )
    agg = rows.groupBy("team_id", "round").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.sum("distance_m").alias("total_distance_m"),
        (F.lit(100.0) * F.avg("pct_of_vmax")).alias("mean_pct_of_vmax_pct"),
    )
    names = teams.select(F.col("team_id").cast("string").alias("team_id"), "team_short").where(F.col("team_short").isNotNull())
    out = scheduled.join(names, "team_id").join(agg, ["team_id", "round"], "left")
    runs_n = F.coalesce("total_runs", F.lit(0)).cast("long")
    return out.select(
        "team_short", "round", "n_games", runs_n.alias("total_runs"),
        F.coalesce("total_distance_m", F.lit(0.0)).alias("total_distance_m"),
        "mean_pct_of_vmax_pct",
        (runs_n / F.col("n_games")).alias("runs_per_game"),
    )


# The drill-down's views, from the whole team to a player in a match, with what each groups by.
TEAM_VIEWS = {
    "team": [],
    "round": ["round"],
    "round_position": ["round", "pos"],
    "match": ["game_id"],
    "match_position": ["game_id", "pos"],
    "match_player": ["game_id", "player_id"],
}


def team_drilldown(cohort: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Run figures of every team at each level of :data:`TEAM_VIEWS`; columns that a view doesn't group by are null.

    Runs are summed up per player and match first, and all views come from one
    aggregation over those sums. A round that isn't known is a group of its own.
    """
    by = ["round", "game_id", "pos", "player_id"]
    sums = cohort.groupBy("team_short", "game_id", "pos", "player_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("distance_m").alias("dist"), F.max("peak_speed_kmh").alias("peak"),
        F.sum("peak_speed_kmh").alias("peaks"), F.sum("pct_of_vmax").alias("pcts"), F.sum("duration_sec").alias("secs"))
    sums = sums.join(export_rows.select("game_id", "round"), "game_id", "left").withColumns(
        {"game": F.col("game_id"), "player": F.col("player_id")})
    # grouping_id has a bit for every column that is left out, the last column's being the lowest.
    view = F.lit(None).cast("string")
    for name, used in TEAM_VIEWS.items():
        left_out = sum(1 << i for i, c in enumerate(reversed(by)) if c not in used)
        view = F.when(F.col("level") == left_out, F.lit(name)).otherwise(view)
    n = F.sum("n")
    figures = sums.groupingSets([["team_short", *used] for used in TEAM_VIEWS.values()], "team_short", *by).agg(
        F.grouping_id().alias("level"), n.alias("total_runs"), F.countDistinct("player").alias("n_players"),
        F.countDistinct("game").alias("n_games"), F.sum("dist").alias("total_dist"), F.max("peak").alias("peak_speed"),
        (F.sum("peaks") / n).alias("avg_speed"), round_half_up(F.lit(100.0) * F.sum("pcts") / n, 1).alias("avg_pct_vmax"),
        (F.sum("secs") / n).alias("avg_duration"))
    return figures.withColumn("view", view).select(
        "view", "team_short", *by, "total_runs", "n_players", "n_games", "total_dist", "peak_speed", "avg_speed", "avg_pct_vmax",
        "avg_duration")
