"""Run counts at every position of the dashboard's threshold slider.

Runs are filtered by how close their peak came to the player's top speed, not
formed anew, so one pass over the run table serves all positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_GROUPS, DEFAULT_MIN_GAMES, SWEEP_PCTS
from ..functions import round_half_up
from .runs import categorize


def _every(pcts: Sequence[int]) -> F.Column:
    return F.explode(F.array(*[F.lit(p) for p in pcts])).alias("pct")


def runs_reaching(runs: DataFrame, pcts: Sequence[int] = SWEEP_PCTS) -> DataFrame:
    """Runs (``n_runs``) per slider position, game and player whose peak reaches that share of top speed."""
    reached = F.filter(F.array(*[F.lit(p) for p in pcts]), lambda p: F.col("pct_of_vmax") >= p / F.lit(100.0))
    return runs.select("game_id", "player_id", F.explode(reached).alias("pct")).groupBy("pct", "game_id", "player_id").agg(
        F.count(F.lit(1)).alias("n_runs"))


def _cohort(mart: DataFrame, groups: DataFrame, games: str) -> DataFrame:
    """Players of a mart with a team, a position group and enough games."""
    keep = F.col("team_short").isNotNull() & F.col("pos").isin(list(DEFAULT_GROUPS)) & (F.col(games) >= DEFAULT_MIN_GAMES)
    return mart.join(groups.select("player_id", "pos"), "player_id").where(keep)


def _change(relative: str, absolute: str) -> list[F.Column]:
    delta = F.col(relative) - F.col(absolute)
    return [delta.alias("run_delta"), round_half_up(F.lit(100.0) * delta / F.greatest(F.col(absolute), F.lit(1)), 1)]


def leaderboards(summary: DataFrame, runs: DataFrame, groups: DataFrame, pcts: Sequence[int] = SWEEP_PCTS,
                 n: int = 20) -> DataFrame:
    """Per slider position the ``n`` cohort players with the most qualifying runs per game with such a run."""
    counts = runs_reaching(runs, pcts).groupBy("pct", "player_id").agg(
        F.sum("n_runs").alias("total_runs"), F.count(F.lit(1)).alias("games_with_runs"))
    players = _cohort(summary, groups, "games_appeared").select("player_id", "player_name", "team_short", "pos", _every(pcts))
    rows = players.join(counts, ["pct", "player_id"], "left").fillna(0, ["total_runs", "games_with_runs"])
    rate = round_half_up(F.col("total_runs") / F.greatest("games_with_runs", F.lit(1)), 2)
    # The rank filter lets each task drop all but its own best rows before the shuffle.
    best = Window.partitionBy("pct").orderBy(F.desc("runs_per_game"), F.desc("total_runs"), "player_id")
    ranked = rows.withColumn("runs_per_game", rate).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("pct", "rank", "player_id", "player_name", "team_short", "pos", "total_runs", "games_with_runs",
                         "runs_per_game")


def team_outperformance_by_threshold(comparison: DataFrame, runs: DataFrame, abs_counts: DataFrame, groups: DataFrame,
                                     pcts: Sequence[int] = SWEEP_PCTS) -> DataFrame:
    """Per team and slider position, the cohort's qualifying runs against its flat-rule runs."""
    counts = runs_reaching(runs, pcts).groupBy("pct", "player_id").agg(F.sum("n_runs").alias("relative"))
    players = _cohort(comparison, groups, "n_games").select("player_id", "team_name", "team_short").join(
        abs_counts.select("player_id", F.col("runs_absolute").alias("absolute")), "player_id", "left")
    rows = players.select("*", _every(pcts)).join(counts, ["pct", "player_id"], "left").fillna(0, ["relative", "absolute"])
    teams = rows.groupBy("pct", "team_name", "team_short").agg(
        F.sum("relative").alias("runs_relative"), F.sum("absolute").alias("runs_absolute"),
        F.count_if(F.col("relative") > F.col("absolute")).alias("n_gained"),
        F.count_if(F.col("relative") < F.col("absolute")).alias("n_lost"), F.count(F.lit(1)).alias("n_players"))
    delta, share = _change("runs_relative", "runs_absolute")
    return teams.select("pct", "team_name", "team_short", "runs_relative", "runs_absolute", delta,
                        share.alias("pct_outperformance"), "n_gained", "n_lost", "n_players")


def match_comparison_by_threshold(runs: DataFrame, flat_runs: DataFrame, vmax: DataFrame,
                                  pcts: Sequence[int] = SWEEP_PCTS) -> DataFrame:
    """Per match, trusted player and slider position, qualifying runs against flat-rule runs of the same match."""
    keys = ["pct", "game_id", "player_id"]
    flat = flat_runs.groupBy("game_id", "player_id").agg(F.count(F.lit(1)).alias("runs_absolute")).select("*", _every(pcts))
    both = runs_reaching(runs, pcts).withColumnRenamed("n_runs", "runs_relative").join(flat, keys, "full").fillna(
        0, ["runs_relative", "runs_absolute"])
    trusted = vmax.where(~F.col("low_confidence")).select("player_id")
    delta, share = _change("runs_relative", "runs_absolute")
    return both.join(trusted, "player_id", "left_semi").select(
        *keys, "runs_relative", "runs_absolute", delta, share.alias("pct_change"),
        categorize(F.col("runs_relative") - F.col("runs_absolute")).alias("category"))
