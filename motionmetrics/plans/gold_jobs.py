"""Jobs for dimensions, gold marts, reports, dashboard views, zones and match analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dashboard as dash
from ..operators import matches as mt
from ..operators import reports as rp
from ..operators import zones as zn
from ..operators.dimensions import match_catalog, match_export_rows, match_metadata_flat, roster_players
from ..schemas import MATCH_EXPORT
from ..sources.tables import Lake, export_csv, read_csv_export, read_table
from .context import JobContext


# Dimensions ---------------------------------------------------------------

def match_metadata_flat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat match table (16 columns), written in place of the previous one."""
    flat = match_metadata_flat(read_table(spark, data_dir, "matches"))
    return Lake.for_source(spark, data_dir).write(flat, "bronze/match_metadata", mode="overwrite")


def match_metadata_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match list as one CSV file sorted by date, read back with ids as text."""
    rows = match_export_rows(match_metadata_flat(read_table(spark, data_dir, "matches")))
    lake = Lake.for_source(spark, data_dir)
    path = export_csv(rows, lake.path("exports/match_metadata.csv"),
                      order_by=[F.col("date").asc_nulls_last(), F.col("game_id")])
    return read_csv_export(spark, path, MATCH_EXPORT)


def roster_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct roster rows, appended to the bronze players table with an ingestion time."""
    rows = roster_players(read_table(spark, data_dir, "rosters"))
    lake = Lake.for_source(spark, data_dir)
    new = rows
    if lake.exists("bronze/players"):
        # Games already staged are not appended again, so a rerun adds nothing twice.
        new = rows.join(lake.read("bronze/players").select("game_id").distinct(), "game_id", "left_anti")
    lake.write(new.withColumn("_ingested_at", F.current_timestamp()), "bronze/players", mode="append")
    return rows


def team_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team with its name and short code, from the team's earliest match."""
    return JobContext(spark, data_dir).teams


def player_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player from the roster of their earliest game, with team names."""
    return JobContext(spark, data_dir).players


def position_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position code and group (GK, DEF, MID, FWD or UNK) per player."""
    return JobContext(spark, data_dir).groups


def match_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label, match day, round and date order per match."""
    return match_catalog(JobContext(spark, data_dir).export_rows)


# Gold marts ---------------------------------------------------------------

def write_gold(ctx: JobContext, lake: Lake, suffix: str = "") -> DataFrame:
    """Write the enriched run table, both marts and the flat-rule counts, and export each as one CSV."""
    runs = lake.write(ctx.enriched, f"gold/hsr_runs{suffix}", partition_by=("game_id",),
                      cluster_by=("player_id", "start_frame_id"))
    comparison = lake.write(ctx.comparison, f"gold/hsr_comparison{suffix}")
    summary = lake.write(ctx.summary, f"gold/hsr_player_summary{suffix}")
    counts = lake.write(ctx.abs_counts, f"gold/hsr_absolute_runs{suffix}")
    export_csv(runs, lake.path(f"exports/hsr_runs{suffix}.csv"),
               order_by=["game_id", "player_id", "start_frame_id"])
    export_csv(comparison, lake.path(f"exports/hsr_comparison{suffix}.csv"), order_by=["player_id"])
    export_csv(summary, lake.path(f"exports/hsr_player_summary{suffix}.csv"), order_by=["player_id"])
    export_csv(counts, lake.path(f"exports/hsr_absolute_runs{suffix}.csv"), order_by=["player_id"])
    return runs


def gold_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold layer: enriched runs plus comparison, summary and flat-count marts and their exports."""
    ctx = JobContext(spark, data_dir)
    return write_gold(ctx, Lake.for_source(spark, data_dir))


def comparison_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative versus flat run counts per trusted player with identity and rates; written as a mart."""
    ctx = JobContext(spark, data_dir)
    return Lake.for_source(spark, data_dir).write(ctx.comparison, "gold/hsr_comparison")


def player_summary_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, distance, intensity and peak of relative runs per trusted player; written as a mart."""
    ctx = JobContext(spark, data_dir)
    return Lake.for_source(spark, data_dir).write(ctx.summary, "gold/hsr_player_summary")


# Reports ------------------------------------------------------------------

def fastest_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 trusted players with the highest top speed."""
    ctx = JobContext(spark, data_dir)
    return rp.fastest_players(ctx.vmax, ctx.players)


def position_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw position code: players and average rate, top speed, threshold, distance and intensity."""
    return rp.position_report(JobContext(spark, data_dir).summary)


def team_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: players, total runs and average rate, top speed, distance and peak."""
    return rp.team_report(JobContext(spark, data_dir).summary)


def team_outperformance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: how many more or fewer runs the relative definition finds, and who gained or lost."""
    return rp.team_outperformance(JobContext(spark, data_dir).comparison)


def top_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 trusted players with the most relative runs per game."""
    return rp.top_players(JobContext(spark, data_dir).summary)


def most_affected_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 trusted players whose run count changes most between the definitions."""
    return rp.most_affected(JobContext(spark, data_dir).comparison)


def category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted players who gained, lost or kept their run count."""
    return rp.category_counts(JobContext(spark, data_dir).comparison)


# Dashboard views ----------------------------------------------------------

def qualifying_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative runs whose peak reaches 85% of the player's top speed."""
    return JobContext(spark, data_dir).qualifying.select(*dash.QUALIFYING_COLUMNS)


def dynamic_player_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per summarised player, figures recounted from the 85% qualifying runs."""
    return JobContext(spark, data_dir).dynamic


def dynamic_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trusted player, 85% qualifying runs against flat-rule runs, with the threshold's position."""
    return JobContext(spark, data_dir).dynamic_comparison


def cohort_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default cohort: grouped positions of every team, at least two games, trusted players."""
    return JobContext(spark, data_dir).cohort


def headline_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the default cohort."""
    ctx = JobContext(spark, data_dir)
    return dash.headline_kpis(ctx.cohort, ctx.pct)


def player_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default cohort rounded for display, intensity capped at 100%."""
    return dash.player_table(JobContext(spark, data_dir).cohort)


def team_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team in the cohort, the 16 teams covering most distance."""
    return dash.team_profile(JobContext(spark, data_dir).cohort)


def position_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position group in the cohort: mean rate, top speed, threshold, distance, intensity, peak."""
    return dash.position_profile(JobContext(spark, data_dir).cohort)


def position_radar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five position-group metrics scaled to 0-100 across groups."""
    return dash.position_radar(dash.position_profile(JobContext(spark, data_dir).cohort))


def delta_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per run-change bin and category in the dashboard's default selection."""
    ctx = JobContext(spark, data_dir)
    mart = ctx.comparison.select("player_id", "team_short", "n_games")
    players = ctx.dynamic_comparison.join(mart, "player_id").join(ctx.groups.select("player_id", "pos"),
                                                                    "player_id", "left")
    players = players.where(
        F.col("team_short").isNotNull() & F.col("pos").isin("GK", "DEF", "MID", "FWD") & (F.col("n_games") >= 2)
    )
    return dash.delta_histogram(players)


def cohort_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying runs of every team's grouped positions, with team code and group."""
    return JobContext(spark, data_dir).cohort_runs


# Zones --------------------------------------------------------------------

def thirds_by_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative runs by start third (edges to the upper third) and raw position."""
    return zn.thirds_by_position(JobContext(spark, data_dir).enriched)


def thirds_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative runs per start third, right-closed, inside the pitch length."""
    return zn.thirds_summary(JobContext(spark, data_dir).enriched)


def thirds_by_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative run counts per start third and position group."""
    ctx = JobContext(spark, data_dir)
    return zn.thirds_by_group(ctx.enriched, ctx.groups)


def zone_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """3x3 start grid of cohort runs, every cell present."""
    return zn.zone_grid(JobContext(spark, data_dir).cohort_runs)


def match_zone_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """3x3 start grid of cohort runs for every match."""
    return zn.zone_grid(JobContext(spark, data_dir).cohort_runs, by=["game_id"])


def player_zone_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """6x5 start grid of each player's qualifying runs."""
    return zn.player_zone_grid(JobContext(spark, data_dir).qualifying)


def player_top_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's three busiest grid cells, named by channel and third."""
    return zn.player_top_zones(zn.player_zone_grid(JobContext(spark, data_dir).qualifying))


# Matches and phases -------------------------------------------------------

def match_top_performers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, the 15 players with the most cohort runs."""
    ctx = JobContext(spark, data_dir)
    return mt.match_top_performers(ctx.cohort_runs, ctx.players)


def match_team_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match and team: cohort runs, distance, speeds, intensity and players."""
    return mt.match_team_comparison(JobContext(spark, data_dir).cohort_runs)


def match_position_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match and position group: cohort runs, intensity and mean peak."""
    return mt.match_position_breakdown(JobContext(spark, data_dir).cohort_runs)


def phase_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stage versus knockout: cohort runs, means and runs per scheduled game."""
    ctx = JobContext(spark, data_dir)
    return mt.phase_summary(ctx.cohort_runs, ctx.export_rows)


def weekly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matchweek and round: qualifying runs, games with a run, means and runs per game."""
    ctx = JobContext(spark, data_dir)
    return mt.weekly_trend(ctx.qualifying, ctx.export_rows)


def phase_by_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort runs per scheduled game by round and position group."""
    ctx = JobContext(spark, data_dir)
    return mt.phase_by_position(ctx.cohort_runs, ctx.export_rows)


def team_phase_intensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and round: relative runs per scheduled game of the team and mean intensity."""
    ctx = JobContext(spark, data_dir)
    return mt.team_phase_intensity(ctx.runs, ctx.players, ctx.teams, ctx.flat, ctx.export_rows)
