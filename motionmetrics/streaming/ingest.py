"""Continuous bronze ingestion of landed tracking lines.

Two streams are read together: the listing of the landing folders and the
landed lines.  A game is staged when both have its file; lines that arrive
before their file is listed wait in a table of their own.  Each file's lines
arrive in one micro-batch, so a game is judged only on its complete file.
Every micro-batch runs the same per-game rules as the batch ingest: bad games
are quarantined with their error, games already in the frame table (or staged
by an earlier batch or run) are skipped, and good games are appended to the
bronze table partitioned by game_id.

The stream's checkpoint records which files were consumed, and the skip of
already staged games makes a replayed batch add nothing, so a restart
neither loses nor repeats a game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.joins import join_checked
from ..schemas import TRACKING_COLUMNS
from ..sources.landing import LANDING_ROOT, STAGED_GAME, TRACKING_FILE, frames_of_lines, line_verdicts, parse_lines, parsed_once
from ..sources.tables import Lake, stage_table

STREAM_FRAMES = "bronze/tracking_stream"
STREAM_QUARANTINE = "bronze/quarantine_stream"
LISTED = "bronze/listed_stream"
WAITING = "bronze/waiting_lines_stream"


def matched_lines(batch: DataFrame, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Lines so far, each once, whose file is listed by now, and those that have to wait for the listing."""
    listed = stage_table(batch.select("path").where(F.regexp_extract("path", TRACKING_FILE, 1).rlike(STAGED_GAME)), "listed")
    if not listed.isEmpty() or not lake.exists(LISTED):
        lake.write(listed, LISTED, mode="append")
    lines = batch.select("file_name", "line_no", "value").where("file_name is not null")
    if lake.exists(WAITING):
        lines = lines.unionByName(lake.read(WAITING)).dropDuplicates(["file_name", "line_no"])
    lines = lines.withColumn("path", F.concat(F.lit(LANDING_ROOT), F.col("file_name")))
    known = stage_table(lake.read(LISTED).distinct(), "known_files")
    return tuple(stage_table(join_checked(lines, known, "path", how), "lines") for how in ("left_semi", "left_anti"))


def ingest_batch(batch: DataFrame, staged_games: DataFrame, lake: Lake) -> None:
    """Stage the games that are complete and listed after this micro-batch.

    What still waits is stored last: if the batch stops before, it is repeated with all its lines.
    """
    arrived, early = matched_lines(batch, lake)
    if not arrived.isEmpty():
        stage_games(arrived, staged_games, lake)
    if lake.exists(WAITING) or not early.isEmpty():
        lake.write(early.drop("path"), WAITING)


def stage_games(lines: DataFrame, staged_games: DataFrame, lake: Lake) -> None:
    """Append the good games among whole files, and quarantine the bad ones."""
    lines = lines.withColumn("game_id", F.regexp_extract("path", TRACKING_FILE, 1))
    games = lines.select("game_id").distinct()
    known = staged_games.select("game_id")
    if lake.exists(STREAM_FRAMES):
        known = known.unionByName(lake.read(STREAM_FRAMES).select("game_id"))
    if lake.exists(STREAM_QUARANTINE):
        known = known.unionByName(lake.read(STREAM_QUARANTINE).select("game_id"))
    parsed = parsed_once(parse_lines(lines), ["game_id"])
    verdicts = line_verdicts(games, parsed, known).checkpoint()
    bad = verdicts.where(F.col("status") == "bad").select(
        "game_id", "error", F.current_timestamp().alias("seen_at")
    )
    lake.write(bad, STREAM_QUARANTINE, mode="append")
    ok = verdicts.where(F.col("status") == "ok").select("game_id")
    frames = join_checked(frames_of_lines(parsed), ok, "game_id", "left_semi").select(*TRACKING_COLUMNS)
    lake.write(frames.withColumn("_ingested_at", F.current_timestamp()), STREAM_FRAMES, mode="append",
               partition_by=("game_id",), cluster_by=("frame_id",))


def start_bronze_stream(lines: DataFrame, listing: DataFrame, staged_games: DataFrame, lake: Lake, checkpoint: str, *,
                        available_now: bool = True) -> StreamingQuery:
    """Start the continuous ingest over streams of landed lines (file_name, line_no, value) and of the listing (path)."""
    both = lines.select("file_name", "line_no", "value").unionByName(listing.select("path"), allowMissingColumns=True)
    writer = (
        both.writeStream.foreachBatch(lambda df, _id: ingest_batch(df, staged_games, lake))
        .option("checkpointLocation", checkpoint)
        .queryName("bronze_ingest_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streamed_frames(lake: Lake) -> DataFrame:
    """Frames staged so far by the continuous ingest."""
    return lake.read(STREAM_FRAMES).select(*TRACKING_COLUMNS)
