"""Corrected deliveries: tracking files that are delivered again for a game.

A delivery is judged like a landed file, as a whole: one line that doesn't
parse refuses it, and so does a file without any line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ALIVE
from ..operators.joins import join_checked
from ..schemas import TRACKING_COLUMNS
from .landing import frames_of_lines, parse_lines, parsed_once

DELIVERED_FILE = r"^tracking/([0-9]+)\.jsonl\.bz2$"
DELIVERY = ["game_id", "delivery"]


def delivered_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines (file_name, delivery, line_no, value) with the game that the file is named for; other files are left out."""
    game = F.regexp_extract("file_name", DELIVERED_FILE, 1)
    return parsed_once(parse_lines(lines.withColumn("game_id", game).where(F.col("game_id") != "")), DELIVERY)


def judged_deliveries(parsed: DataFrame) -> DataFrame:
    """Per delivery: whether it is accepted, its lines, the bad ones among them, and the first error."""
    first_bad = F.min_by(F.struct("line_no", "value"), F.when(F.col("_bad"), F.col("line_no")))
    counts = parsed.groupBy(*DELIVERY).agg(
        F.count_if(~F.col("_blank")).alias("n_lines"), F.count_if("_bad").alias("n_bad_lines"), first_bad.alias("bad"))
    error = F.when(F.col("n_lines") == 0, F.lit("no lines")).when(
        F.col("n_bad_lines") > 0, F.concat(F.lit("line "), F.col("bad.line_no"), F.lit(" does not parse: "), F.col("bad.value")))
    return counts.select(*DELIVERY, error.isNull().alias("accepted"), "n_lines", "n_bad_lines", error.alias("error"))


def latest_accepted(verdicts: DataFrame) -> DataFrame:
    """The accepted delivery with the highest number of each game that has one."""
    return verdicts.where("accepted").groupBy("game_id").agg(F.max("delivery").alias("delivery"))


def delivered_frames(parsed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Frames of the given deliveries, as game_id, the other tracking columns and delivery."""
    own = join_checked(parsed, deliveries, DELIVERY, "left_semi")
    # The rows' own columns pass through frames_of_lines only by the game's name, so the number travels with it.
    named = own.withColumn("game_id", F.concat_ws("#", "game_id", "delivery"))
    return frames_of_lines(named).withColumn("delivery", F.substring_index("game_id", "#", -1).cast("long")).withColumn(
        "game_id", F.substring_index("game_id", "#", 1)).select(*TRACKING_COLUMNS, "delivery")


def single_frames(frames: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, x and y of live frames: identical rows count once, and keys whose rows differ are dropped."""
    row = F.struct(*[F.col(c) for c in frames.columns if c not in keys])
    rows = frames.where(F.col("ball_state") == F.lit(ALIVE)).groupBy(*keys).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    return rows.where(F.col("low").eqNullSafe(F.col("high"))).select(*keys, "low.x", "low.y")


def delivery_changes(verdicts: DataFrame, delivered: DataFrame, staged: DataFrame) -> DataFrame:
    """What each delivery would change in the staged frames of its game.

    ``delivered`` holds the frames of all accepted deliveries. Frames are
    compared by player and frame number. The frames that a delivery drops or
    adds follow from the counts of both sides and of what they share, so the
    staged frames aren't repeated for each delivery.
    """
    key = ["game_id", "player_id", "frame_id"]
    games = verdicts.where("accepted").select("game_id").distinct()
    old = single_frames(join_checked(staged.select(*TRACKING_COLUMNS), games, "game_id", "left_semi"), key)
    new = single_frames(delivered, [*key, "delivery"])
    double = lambda c: F.col(c).cast("double")
    shift = F.sqrt(F.pow(double("x") - double("old_x"), 2) + F.pow(double("y") - double("old_y"), 2))
    kept = new.join(old.select(*key, F.col("x").alias("old_x"), F.col("y").alias("old_y"), F.lit(True).alias("both")), key, "left")
    counts = kept.withColumn("shift", F.nanvl(shift, F.lit(None).cast("double"))).groupBy(*DELIVERY).agg(
        F.count("*").alias("n_new"), F.count("both").alias("n_kept"), F.avg("shift").alias("mean_shift_m"), F.max("shift").alias("max_shift_m"))
    olds = old.groupBy("game_id").agg(F.count("*").alias("n_old"))
    told = lambda n: F.when(F.col("accepted"), n)
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    return verdicts.join(counts, DELIVERY, "left").join(olds, "game_id", "left").select(
        *DELIVERY, "accepted", "n_lines", "n_bad_lines",
        told(count("n_new") - count("n_kept")).alias("n_added"), told(count("n_old") - count("n_kept")).alias("n_dropped"),
        told(count("n_kept")).alias("n_kept"), "mean_shift_m", "max_shift_m")
