"""Column-level building blocks: rounding, safe division, binning, lookups."""

from .columns import (
    date_key,
    earliest_key,
    edges_at_or_below,
    edges_below,
    is_finite,
    label_of,
    ratio,
    round_half_up,
    strip_whitespace,
)
from .positions import POSITION_GROUPS, position_group

__all__ = [
    "POSITION_GROUPS",
    "date_key",
    "earliest_key",
    "edges_at_or_below",
    "edges_below",
    "is_finite",
    "label_of",
    "position_group",
    "ratio",
    "round_half_up",
    "strip_whitespace",
]
