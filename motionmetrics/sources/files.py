"""Readers for files as they land: tracking JSON lines, match metadata JSON and exported CSVs.

These read the landing folders directly with Spark's file sources (bz2 is
decompressed by Spark; each file is split across tasks where the codec
allows), producing the same shapes as the staged tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import ABSOLUTE_COUNTS, MATCH, MATCH_EXPORT, ROSTER
from .landing import LANDING_ROOT, TRACKING_FILE, frames_of_lines, parse_lines
from .tables import exported_schema, read_csv_export


def read_landed_lines(spark: SparkSession, landing_root: str, pattern: str = "tracking/*.jsonl.bz2") -> DataFrame:
    """Raw tracking lines of landed files as (file_name, value), file names relative to the landing root."""
    root = landing_root.rstrip("/")
    lines = spark.read.text(f"{root}/{pattern}").select("value", F.col("_metadata.file_path").alias("_path"))
    rel = F.regexp_extract(F.col("_path"), r"(tracking/[^/]+)$", 1)
    return lines.select(rel.alias("file_name"), "value")


def read_tracking(spark: SparkSession, landing_root: str, *, only_alive: bool = True) -> DataFrame:
    """All landed games in the long frame layout, game_id from the file name.

    Lines are parsed against the declared raw schema (timestamps in seconds
    become milliseconds, coordinates floats).  With ``only_alive`` dead-ball
    frames are dropped.  Unparseable lines are left out; use the ingestion
    jobs to judge and skip bad games whole.
    """
    lines = read_landed_lines(spark, landing_root)
    name = F.regexp_extract(F.concat(F.lit(LANDING_ROOT), F.col("file_name")), TRACKING_FILE, 1)
    parsed = parse_lines(lines.withColumn("game_id", name).where(F.col("game_id") != ""))
    good = parsed.where(~F.col("_blank") & ~F.col("_bad"))
    if only_alive:
        return frames_of_lines(good)
    j = F.col("j")
    return good.select(
        "game_id",
        j.getField("frame_id").alias("frame_id"),
        j.getField("period_id").alias("period_id"),
        F.round(j.getField("timestamp") * F.lit(1000.0)).cast("long").alias("timestamp"),
        *[j.getField(c).alias(c) for c in ("ball_state", "ball_owning_team_id", "team_id", "player_id")],
        *[j.getField(c).cast("float").alias(c) for c in ("x", "y", "z")],
    )


MATCH_LIST = T.ArrayType(MATCH)


def read_match_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Match metadata files, each one JSON object or a list holding one, as rows of the match schema.

    Missing optional keys give NULL.  Each file is read whole (metadata files are small).
    """
    files = spark.read.text(paths, wholetext=True)
    text = F.trim(F.col("value"))
    as_list = F.from_json(text, MATCH_LIST)
    as_object = F.from_json(text, MATCH)
    rec = F.when(text.startswith("["), F.try_element_at(as_list, F.lit(1))).otherwise(as_object)
    return files.select(rec.alias("m")).where(F.col("m").isNotNull()).select("m.*")


ROSTER_ENTRY = T.StructType([f for f in ROSTER.fields if f.name != "game_id"])
ROSTER_FILE = r"([^/]+?)(?:_rosters)?\.json$"


def read_roster_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Per-match roster files as rows of the roster table.

    A file is a JSON list of player entries, or an object whose ``players``
    key holds that list; the match id comes from the file name
    (``<game id>.json`` or ``<game id>_rosters.json``).
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.trim(F.col("value")).alias("text"), F.col("_metadata.file_name").alias("_file")
    )
    entries = F.when(
        F.col("text").startswith("["), F.from_json(F.col("text"), T.ArrayType(ROSTER_ENTRY))
    ).otherwise(
        F.from_json(F.col("text"), T.StructType([T.StructField("players", T.ArrayType(ROSTER_ENTRY))]))["players"]
    )
    rows = files.select(F.regexp_extract("_file", ROSTER_FILE, 1).alias("game_id"), F.explode(entries).alias("p"))
    return rows.select("game_id", *[F.col(f"p.{c}").alias(c) for c in ROSTER_ENTRY.fieldNames()])


RUN_EXPORT = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("period_id", T.IntegerType()),
        T.StructField("start_frame_id", T.LongType()),
        T.StructField("end_frame_id", T.LongType()),
        T.StructField("n_frames", T.LongType()),
        T.StructField("duration_sec", T.DoubleType()),
        T.StructField("peak_speed_kmh", T.DoubleType()),
        T.StructField("mean_speed_kmh", T.DoubleType()),
        T.StructField("vmax_kmh", T.DoubleType()),
        T.StructField("pct_of_vmax", T.DoubleType()),
        T.StructField("distance_m", T.DoubleType()),
        T.StructField("start_x", T.FloatType()),
        T.StructField("start_y", T.FloatType()),
        T.StructField("end_x", T.FloatType()),
        T.StructField("end_y", T.FloatType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("team_short", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("home_team_name", T.StringType()),
        T.StructField("away_team_name", T.StringType()),
        T.StructField("competition_name", T.StringType()),
        T.StructField("stadium_name", T.StringType()),
        T.StructField("week", T.IntegerType()),
    ]
)


def read_exports(spark: SparkSession, folder: str, schemas: dict[str, T.StructType] | None = None) -> dict:
    """Reload the exported CSVs of a gold build with declared schemas (ids stay text).

    Returns a dict by export name; the match list and the flat counts are
    optional and map to None when absent.  Types come from the schema stored
    with an export, else from ``schemas``, else all columns are text.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(path: str) -> bool:
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(conf).exists(p))

    schemas = dict(schemas or {})
    schemas.setdefault("hsr_runs", RUN_EXPORT)
    schemas.setdefault("match_metadata", MATCH_EXPORT)
    schemas.setdefault("hsr_absolute_runs", ABSOLUTE_COUNTS)
    out = {}
    for name in ("hsr_runs", "hsr_comparison", "hsr_player_summary", "match_metadata", "hsr_absolute_runs"):
        path = f"{folder.rstrip('/')}/{name}.csv"
        if not exists(path):
            if name in ("match_metadata", "hsr_absolute_runs"):
                out[name] = None
                continue
            raise FileNotFoundError(path)
        schema = exported_schema(spark, path) or schemas.get(name)
        out[name] = (read_csv_export(spark, path, schema) if schema is not None
                     else spark.read.option("header", True).csv(path))
    return out
