"""Bronze-layer jobs: discovery, ingestion, periods, audits, layer builds and refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ALIVE, BALL_ID, PUBLISHED
from ..operators.kinematics import frame_speed, player_vmax, tag_frames
from ..operators.runs import relative_runs
from ..schemas import TRACKING_COLUMNS
from ..sources.landing import STAGED_GAME, discover_games, game_lines, good_game_frames, line_verdicts, parse_lines
from ..sources.tables import Lake, read_table, stage_table

BRONZE_FRAMES = "bronze/tracking"


def _landing(spark: SparkSession, data_dir: str):
    games = discover_games(read_table(spark, data_dir, "file_listing")).where(F.col("game_id").rlike(STAGED_GAME))
    parsed = parse_lines(game_lines(games, read_table(spark, data_dir, "frame_lines")))
    return games, parsed


def discover_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed games with their tracking, metadata and roster paths."""
    return discover_games(read_table(spark, data_dir, "file_listing"))


def ingest_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per discovered game: staged, empty, bad or ok, with line counts."""
    games, parsed = _landing(spark, data_dir)
    staged = read_table(spark, data_dir, "tracking").select("game_id")
    return line_verdicts(games, parsed, staged).select("game_id", "status", "n_lines", "n_bad_lines")


def stage_landed_games(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Append newly landed good games to the bronze frame table; returns their live frames.

    Bad games are recorded with their first error and skipped whole; games
    already in the frame table, or appended by an earlier run, are skipped,
    so a rerun after a stop adds nothing twice.  An append that stopped half-way
    is not part of the table, so its games are staged again, whole.  The
    per-game report of the run is written beside the bronze table.
    """
    lake = lake or Lake.for_source(spark, data_dir)
    games, parsed = _landing(spark, data_dir)
    staged = read_table(spark, data_dir, "tracking").select("game_id")
    verdicts = line_verdicts(games, parsed, staged)
    report = lake.write(verdicts, "bronze/ingest_report")
    bad = report.where(F.col("status") == "bad").select("game_id", "error", F.current_timestamp().alias("seen_at"))
    if lake.exists("bronze/ingest_errors"):
        bad = bad.join(lake.read("bronze/ingest_errors").select("game_id"), "game_id", "left_anti")
    lake.write(bad, "bronze/ingest_errors", mode="append")

    pending = report
    if lake.exists(BRONZE_FRAMES):
        done = lake.read(BRONZE_FRAMES).select("game_id").distinct()
        pending = report.join(done, "game_id", "left_anti")
    frames = good_game_frames(parsed, pending).withColumn("_ingested_at", F.current_timestamp())
    lake.write(frames, BRONZE_FRAMES, mode="append", partition_by=("game_id",), cluster_by=("frame_id",))
    ok = report.where(F.col("status") == "ok").select("game_id")
    return lake.read(BRONZE_FRAMES).join(ok, "game_id", "left_semi").select(*TRACKING_COLUMNS)


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage newly landed raw tracking into the bronze frame table."""
    return stage_landed_games(spark, data_dir)


def combined_frames(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The frame table after staging: given frames plus newly staged games."""
    added = stage_landed_games(spark, data_dir, lake)
    return read_table(spark, data_dir, "tracking").select(*TRACKING_COLUMNS).unionByName(added)


def game_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last live frame and live frame count per game and period (the periods table)."""
    alive = read_table(spark, data_dir, "tracking").where(F.col("ball_state") == F.lit(ALIVE))
    periods = alive.groupBy("game_id", "period_id").agg(
        F.min("frame_id").alias("start_frame_id"),
        F.max("frame_id").alias("end_frame_id"),
        F.countDistinct("frame_id").alias("n_frames"),
    )
    return Lake.for_source(spark, data_dir).write(periods, "bronze/periods")


def tracking_audit(frames: DataFrame) -> DataFrame:
    """Rows, frames, players and repeated keys per game plus one total row (game_id NULL).

    Everything starts from one aggregate per (game, player, frame) key with
    map-side combining: its row count, and the smallest and largest row
    (they differ exactly when the key's rows are not all identical).  The
    per-game figures are sums and distinct counts over that keyed table, so
    no step expands or gathers the rows of one game.
    """
    others = [c for c in frames.columns if c not in ("game_id", "player_id", "frame_id")]
    row = F.struct(*[F.col(c) for c in others])
    keys = stage_table(frames.groupBy("game_id", "player_id", "frame_id").agg(
        F.count(F.lit(1)).alias("_rows"), (~F.min(row).eqNullSafe(F.max(row))).alias("_conflict")
    ), "frame_keys")
    per_game = keys.groupBy("game_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.count_if(F.col("_rows") > 1).alias("n_repeated_keys"),
        F.count_if("_conflict").alias("n_conflicting_keys"),
    )
    frames_per_game = keys.select("game_id", "frame_id").distinct().groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_frames")
    )
    players = keys.where(F.col("player_id") != F.lit(BALL_ID)).select("game_id", "player_id").distinct()
    players_per_game = players.groupBy("game_id").agg(F.count(F.lit(1)).alias("n_players"))
    games = (
        per_game.join(frames_per_game, "game_id", "left")
        .join(players_per_game, "game_id", "left")
        .select(
            "game_id", "n_rows", "n_frames", F.coalesce("n_players", F.lit(0)).alias("n_players"),
            F.lit(1).cast("long").alias("n_games"), "n_repeated_keys", "n_conflicting_keys",
        )
    )
    sums = games.agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_frames").alias("n_frames"), F.count(F.lit(1)).alias("n_games"),
        F.sum("n_repeated_keys").alias("n_repeated_keys"), F.sum("n_conflicting_keys").alias("n_conflicting_keys"),
    )
    distinct_players = players.agg(F.countDistinct("player_id").alias("n_players"))
    # The two one-row aggregates are merged by a union and a global aggregate, not a join.
    both = sums.unionByName(distinct_players, allowMissingColumns=True)
    total = both.agg(*[F.max(c).alias(c) for c in both.columns]).select(
        F.lit(None).cast("string").alias("game_id"), "n_rows", "n_frames", "n_players", "n_games",
        "n_repeated_keys", "n_conflicting_keys",
    )
    return games.unionByName(total)


def tracking_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the frame table, dead-ball rows included."""
    return tracking_audit(read_table(spark, data_dir, "tracking").select(*TRACKING_COLUMNS))


GOLD_TABLES = ("gold/hsr_runs", "gold/hsr_comparison", "gold/hsr_player_summary", "gold/hsr_absolute_runs")


def table_audit(lake: Lake, tables=GOLD_TABLES) -> DataFrame:
    """Per written table: row count and time of its latest write, and its latest version."""
    log = lake.write_log().where(F.col("table").isin(list(tables)))
    return log.groupBy("table").agg(
        F.max("version").alias("latest_version"),
        F.max_by("rows", "version").alias("n_rows"),
        F.max("written_at").alias("last_written_at"),
        F.count(F.lit(1)).alias("n_writes"),
    )


def table_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold layer, then audit its tables from the write log."""
    from .gold_jobs import gold_build_job

    gold_build_job(spark, data_dir)
    return table_audit(Lake.for_source(spark, data_dir))


def incremental_silver_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage new games, append their speeds only, then rebuild v-max, tags and runs for all games.

    Speeds of one game never depend on another game, so the speed table
    grows by appending; top speeds pool all games, so they and everything
    derived from them are rewritten.
    """
    lake = Lake.for_source(spark, data_dir)
    frames = combined_frames(spark, data_dir, lake)
    speed_table = "silver/frame_speed_incremental"
    missing = frames
    if lake.exists(speed_table):
        have = lake.read(speed_table).select("game_id").distinct()
        missing = frames.join(have, "game_id", "left_anti")
    speeds = lake.write(frame_speed(missing, PUBLISHED), speed_table, mode="append", partition_by=("game_id",),
                        cluster_by=("player_id", "frame_id"))
    vmax = lake.write(player_vmax(speeds, PUBLISHED), "silver/vmax_per_player_incremental")
    silver = lake.write(tag_frames(speeds, vmax), "silver/tracking_silver_incremental", partition_by=("game_id",),
                        cluster_by=("player_id", "frame_id"))
    return lake.write(relative_runs(silver, PUBLISHED), "gold/relative_runs_incremental")


def layers_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and gold end to end from the landed files; returns the audit of what was written."""
    from .context import JobContext
    from .gold_jobs import write_gold

    lake = Lake.for_source(spark, data_dir)
    frames = combined_frames(spark, data_dir, lake)
    ctx = JobContext(spark, data_dir, frames=frames)
    lake.write(ctx.speeds, "silver/frame_speed_all", partition_by=("game_id",), cluster_by=("player_id", "frame_id"))
    lake.write(ctx.vmax, "silver/vmax_per_player_all")
    lake.write(tag_frames(ctx.speeds, ctx.vmax), "silver/tracking_silver_all", partition_by=("game_id",),
               cluster_by=("player_id", "frame_id"))
    write_gold(ctx, lake, suffix="_all")
    tables = [f"{t}_all" for t in GOLD_TABLES] + [
        "silver/frame_speed_all", "silver/vmax_per_player_all", "silver/tracking_silver_all", BRONZE_FRAMES,
    ]
    return table_audit(lake, tables)
