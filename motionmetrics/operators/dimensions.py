"""Match, team and player dimensions.

Dimension tables are small (one row per match, team or player), so the
joins against them are left to Spark's size-based broadcast choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import earliest_key, label_of, position_group, strip_whitespace
from .ranking import global_row_number

MATCH_FLAT_COLUMNS = [
    "game_id", "date", "season", "competition_id", "competition_name", "stadium_name",
    "home_team_id", "home_team_name", "home_team_short", "away_team_id", "away_team_name",
    "away_team_short", "pitch_length", "pitch_width", "fps", "week",
]

# Round of a match from its week: weeks 1-3 are the group stage, later weeks knockout.
GROUP_STAGE_LAST_WEEK = 3
GROUP_STAGE = "Group Stage"
KNOCKOUT = "Knockout"


def match_metadata_flat(matches: DataFrame) -> DataFrame:
    """One flat row per match from the nested metadata; missing parts give NULL."""
    first_pitch = F.try_element_at(F.col("stadium.pitches"), F.lit(1))
    return matches.dropDuplicates(["id"]).select(
        F.col("id").cast("string").alias("game_id"),
        F.col("date"),
        F.col("season"),
        F.col("competition.id").alias("competition_id"),
        F.col("competition.name").alias("competition_name"),
        F.col("stadium.name").alias("stadium_name"),
        F.col("homeTeam.id").alias("home_team_id"),
        F.col("homeTeam.name").alias("home_team_name"),
        F.col("homeTeam.shortName").alias("home_team_short"),
        F.col("awayTeam.id").alias("away_team_id"),
        F.col("awayTeam.name").alias("away_team_name"),
        F.col("awayTeam.shortName").alias("away_team_short"),
        first_pitch.getField("length").cast("double").alias("pitch_length"),
        first_pitch.getField("width").cast("double").alias("pitch_width"),
        F.col("fps").cast("double"),
        F.col("week").cast("int"),
    )


def round_of_week(week) -> F.Column:
    """Competition round of a matchweek; NULL when the week is unknown."""
    w = F.col(week) if isinstance(week, str) else week
    return F.when(w <= GROUP_STAGE_LAST_WEEK, GROUP_STAGE).when(w > GROUP_STAGE_LAST_WEEK, KNOCKOUT)


def match_export_rows(flat: DataFrame) -> DataFrame:
    """The match list of the dashboard export; the round is taken as delivered, else derived from the week."""
    given = [c for c in flat.columns if c.lower() == "round"]
    derived = round_of_week("week")
    rnd = F.coalesce(F.col(given[0]), derived) if given else derived
    return flat.select(
        "game_id", "date", "home_team_name", "home_team_short", "away_team_name", "away_team_short",
        "stadium_name", "week", "competition_name", rnd.alias("round"),
    )


def team_lookup(flat: DataFrame) -> DataFrame:
    """One row per team from the home and away sides; names from the team's earliest match."""
    sides = flat.select(
        "game_id", "date",
        F.explode(
            F.array(
                F.struct(F.col("home_team_id").alias("id"), F.col("home_team_name").alias("name"),
                         F.col("home_team_short").alias("short")),
                F.struct(F.col("away_team_id").alias("id"), F.col("away_team_name").alias("name"),
                         F.col("away_team_short").alias("short")),
            )
        ).alias("side"),
    ).where(F.col("side.id").isNotNull())
    picked = sides.groupBy(F.col("side.id").alias("team_id_num")).agg(
        F.min_by(F.col("side"), earliest_key("date", "game_id")).alias("side")
    )
    return picked.select(
        F.col("team_id_num").cast("string").alias("team_id"),
        F.col("side.name").alias("team_name"),
        F.col("side.short").alias("team_short"),
    )


def roster_players(rosters: DataFrame) -> DataFrame:
    """Distinct roster rows, unchanged."""
    return rosters.select(
        "game_id", "player_id", "name", "team_id", "jersey_number", "position", "is_starter"
    ).dropDuplicates()


def player_lookup(rosters: DataFrame, flat: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per player from the roster of their earliest game, with team names."""
    dates = flat.select("game_id", "date")
    rows = roster_players(rosters).join(dates, "game_id", "left")
    entry = F.struct(
        F.col("name"), F.col("team_id"), F.col("jersey_number"), F.col("position"), F.col("is_starter")
    )
    first = rows.groupBy("player_id").agg(F.min_by(entry, earliest_key("date", "game_id")).alias("r"))
    out = first.select(
        "player_id",
        strip_whitespace(F.col("r.name")).alias("player_name"),
        F.col("r.team_id").alias("team_id"),
        F.col("r.jersey_number").alias("jersey_number"),
        F.col("r.position").alias("position"),
        F.col("r.is_starter").alias("is_starter"),
    )
    return out.join(teams, "team_id", "left").select(
        "player_id", "player_name", "team_id", "team_name", "team_short", "jersey_number", "position",
        "is_starter",
    )


def position_groups(players: DataFrame) -> DataFrame:
    """Position code and its group (GK, DEF, MID, FWD or UNK) per player."""
    return players.select(
        "player_id", F.col("position").alias("pos_detail"), position_group("position").alias("pos")
    )


def match_catalog(export_rows: DataFrame) -> DataFrame:
    """Display label, match day, round and date order per match."""
    round_code = F.upper(F.substring(F.col("round"), 1, 2))
    label = F.concat(
        F.col("home_team_short"), F.lit(" vs "), F.col("away_team_short"), F.lit("  ·  W"),
        F.col("week").cast("string"), F.lit("  ("), round_code, F.lit(")"),
    )
    order = [F.col("date").asc_nulls_last(), F.col("game_id").cast("decimal(38,0)").asc_nulls_last(),
             F.col("game_id").asc_nulls_last()]
    ranked = global_row_number(export_rows, order, "date_rank")
    return ranked.select(
        "game_id",
        label.alias("label"),
        F.substring(F.col("date"), 1, 10).alias("match_day"),
        "round",
        "date_rank",
    )


__all__ = [
    "GROUP_STAGE",
    "KNOCKOUT",
    "MATCH_FLAT_COLUMNS",
    "label_of",
    "match_catalog",
    "match_export_rows",
    "match_metadata_flat",
    "player_lookup",
    "position_groups",
    "roster_players",
    "round_of_week",
    "team_lookup",
]
