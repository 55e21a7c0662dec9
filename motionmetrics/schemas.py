"""Declared schemas of the input and layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TRACKING = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("period_id", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("ball_state", T.StringType()),
        T.StructField("ball_owning_team_id", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("x", T.FloatType()),
        T.StructField("y", T.FloatType()),
        T.StructField("z", T.FloatType()),
    ]
)
TRACKING_COLUMNS = TRACKING.fieldNames()

# One raw landing line as JSON: timestamp in seconds, coordinates as decimals.
RAW_FRAME = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("period_id", T.IntegerType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("ball_state", T.StringType()),
        T.StructField("ball_owning_team_id", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

FRAME_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

FILE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampNTZType()),
    ]
)

ROSTER = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("jersey_number", T.IntegerType()),
        T.StructField("position", T.StringType()),
        T.StructField("is_starter", T.BooleanType()),
    ]
)

_TEAM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("shortName", T.StringType()),
    ]
)

MATCH = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("fps", T.DoubleType()),
        T.StructField("week", T.IntegerType()),
        T.StructField(
            "competition",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
        ),
        T.StructField(
            "stadium",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField(
                        "pitches",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("length", T.DoubleType()),
                                    T.StructField("width", T.DoubleType()),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("homeTeam", _TEAM),
        T.StructField("awayTeam", _TEAM),
    ]
)

RUN_COLUMNS = [
    "game_id",
    "player_id",
    "period_id",
    "start_frame_id",
    "end_frame_id",
    "n_frames",
    "duration_sec",
    "peak_speed_kmh",
    "mean_speed_kmh",
    "vmax_kmh",
    "pct_of_vmax",
    "distance_m",
    "start_x",
    "start_y",
    "end_x",
    "end_y",
]

MATCH_EXPORT = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("home_team_name", T.StringType()),
        T.StructField("home_team_short", T.StringType()),
        T.StructField("away_team_name", T.StringType()),
        T.StructField("away_team_short", T.StringType()),
        T.StructField("stadium_name", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("competition_name", T.StringType()),
        T.StructField("round", T.StringType()),
    ]
)

ABSOLUTE_COUNTS = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("runs_absolute", T.LongType()),
        T.StructField("n_games_absolute", T.LongType()),
    ]
)


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail early when a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")
