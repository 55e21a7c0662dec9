"""Position codes and their groups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col_or

# Position group of each roster position code; any other code is unknown ("UNK").
POSITION_GROUPS = {
    "GK": "GK",
    "CB": "DEF", "LCB": "DEF", "RCB": "DEF", "LB": "DEF", "RB": "DEF", "LWB": "DEF", "RWB": "DEF", "SW": "DEF",
    "CDM": "MID", "CM": "MID", "LCM": "MID", "RCM": "MID", "CAM": "MID", "LAM": "MID", "RAM": "MID", "LM": "MID",
    "RM": "MID",
    "LW": "FWD", "RW": "FWD", "LF": "FWD", "RF": "FWD", "CF": "FWD", "SS": "FWD", "ST": "FWD",
}
UNKNOWN_GROUP = "UNK"


def position_group(position) -> Column:
    """Group of a position code; exact match, so other case or padding gives UNK."""
    mapping = F.create_map(*[F.lit(v) for v in chain.from_iterable(POSITION_GROUPS.items())])
    return F.coalesce(F.try_element_at(mapping, col_or(position)), F.lit(UNKNOWN_GROUP))
