"""Landing folders: game discovery, raw tracking lines, ingestion and its report.

Raw tracking arrives as JSON lines, one file per game
(``tracking/<game id>.jsonl.bz2``), next to per-game metadata and roster
files.  A game is staged whole or not at all: one line that does not parse
against the declared schema marks the game bad, and it is recorded with its
error instead of being staged.  Games already in the frame table are
skipped, so rerunning after a stop adds nothing twice.

Per-game verdicts are a small aggregate (one row per game) joined back to
the lines, so no game's lines are ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ALIVE
from ..operators.joins import join_checked
from ..schemas import RAW_FRAME, TRACKING_COLUMNS
from .tables import stage_table

LANDING_ROOT = "/landing/"
TRACKING_FILE = r"^/landing/tracking/([^/]+)\.jsonl\.bz2$"
# Only files named by a match id are staged; discovery lists every tracking file.
STAGED_GAME = "^[0-9]+$"

PARSE_SCHEMA = T.StructType(RAW_FRAME.fields + [T.StructField("_corrupt", T.StringType())])
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def discover_games(listing: DataFrame) -> DataFrame:
    """Games in the landing listing with their tracking, metadata and roster paths."""
    name = F.regexp_extract(F.col("path"), TRACKING_FILE, 1)
    games = (
        listing.select("path", name.alias("game_id"))
        .where((F.col("game_id") != "") & ~F.col("game_id").startswith("."))
        .select("game_id", F.col("path").alias("tracking_path"))
    )
    paths = listing.select("path")

    def listed(candidate: F.Column, alias: str) -> DataFrame:
        wanted = games.select("game_id", candidate.alias("_want"))
        hits = wanted.join(paths, wanted["_want"] == paths["path"], "left_semi")
        return hits.select("game_id", F.col("_want").alias(alias))

    meta = listed(F.concat(F.lit("/landing/metadata/"), F.col("game_id"), F.lit(".json")), "metadata_path")
    plain = listed(F.concat(F.lit("/landing/rosters/"), F.col("game_id"), F.lit(".json")), "_plain")
    suffixed = listed(F.concat(F.lit("/landing/rosters/"), F.col("game_id"), F.lit("_rosters.json")), "_suffixed")
    out = games.join(meta, "game_id", "left").join(plain, "game_id", "left").join(suffixed, "game_id", "left")
    return out.select(
        "game_id", "tracking_path", "metadata_path", F.coalesce("_plain", "_suffixed").alias("roster_path")
    )


def game_lines(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw lines of the discovered games (file names are relative to the landing root)."""
    files = games.select(
        "game_id", F.substring(F.col("tracking_path"), len(LANDING_ROOT) + 1, 1 << 20).alias("file_name")
    )
    return join_checked(lines.select("file_name", "line_no", "value"), files, "file_name")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line against the raw frame schema; flags blank and bad lines."""
    blank = F.col("value").isNull() | F.regexp_like(F.col("value"), F.lit(r"^\s*$"))
    parsed = F.from_json(F.col("value"), PARSE_SCHEMA, PARSE_OPTIONS)
    # The parser stops after the first object. A line without inner braces holds one; others are parsed as a list.
    flat = F.regexp_like(F.col("value"), F.lit(r"^\s*\{[^{}]*\}\s*$"))
    listed = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), "array<string>")
    single = flat | F.coalesce(F.size(listed) == 1, F.lit(False))
    return lines.withColumn("_blank", blank).withColumn(
        "j", F.when(~F.col("_blank"), parsed)
    ).withColumn("_bad", ~F.col("_blank") & (F.col("j").isNull() | F.col("j._corrupt").isNotNull() | ~single))


def parsed_once(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Parsed lines, stored for several uses with the columns ``keys``; only bad lines keep their text."""
    return stage_table(parsed.select(*keys, "line_no", F.when(F.col("_bad"), F.col("value")).alias("value"), "_blank", "_bad", "j"), "parsed")


def line_verdicts(games: DataFrame, parsed: DataFrame, staged_games: DataFrame) -> DataFrame:
    """Per discovered game: status (staged, empty, bad or ok), line counts and the first error."""
    counts = parsed.groupBy("game_id").agg(
        F.count_if(~F.col("_blank")).alias("n_lines"),
        F.count_if(F.col("_bad")).alias("n_bad_lines"),
        F.min_by(F.struct(F.col("line_no"), F.col("value")), F.when(F.col("_bad"), F.col("line_no"))).alias(
            "_first_bad"
        ),
    )
    staged = staged_games.select("game_id").distinct().withColumn("_staged", F.lit(True))
    out = games.select("game_id").join(counts, "game_id", "left").join(staged, "game_id", "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    n_bad = F.coalesce(F.col("n_bad_lines"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_staged"), "staged").when(n_lines == 0, "empty").when(n_bad > 0, "bad").otherwise("ok")
    )
    error = F.when(
        n_bad > 0,
        F.concat(F.lit("line "), F.col("_first_bad.line_no").cast("string"), F.lit(" does not parse: "),
                 F.col("_first_bad.value")),
    )
    return out.select("game_id", status.alias("status"), n_lines.alias("n_lines"), n_bad.alias("n_bad_lines"),
                      error.alias("error"))


def frames_of_lines(parsed: DataFrame) -> DataFrame:
    """Tracking rows of parsed lines: live frames only, milliseconds and float coordinates."""
    j = F.col("j")
    return parsed.where(~F.col("_blank") & (j.getField("ball_state") == F.lit(ALIVE))).select(
        F.col("game_id"),
        j.getField("frame_id").alias("frame_id"),
        j.getField("period_id").alias("period_id"),
        F.round(j.getField("timestamp") * F.lit(1000.0)).cast("long").alias("timestamp"),
        j.getField("ball_state").alias("ball_state"),
        j.getField("ball_owning_team_id").alias("ball_owning_team_id"),
        j.getField("team_id").alias("team_id"),
        j.getField("player_id").alias("player_id"),
        j.getField("x").cast("float").alias("x"),
        j.getField("y").cast("float").alias("y"),
        j.getField("z").cast("float").alias("z"),
    )


def good_game_frames(parsed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Frames of the games whose every line parsed and that are not yet staged."""
    ok = verdicts.where(F.col("status") == "ok").select("game_id")
    return join_checked(frames_of_lines(parsed), ok, "game_id", "left_semi").select(*TRACKING_COLUMNS)
