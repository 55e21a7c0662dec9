"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``), kept in double."""
    return F.round(col_or(c).cast("double"), digits)


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or NULL."""
    den = col_or(den)
    return F.when(den != 0, col_or(num).cast("double") / den)


def is_finite(c) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col_or(c)
    return c.isNotNull() & ~F.isnan(c)


def edges_below(value, edges: Sequence[float]) -> Column:
    """Number of edges strictly below ``value``: a value on an edge goes to the lower cell.

    Values beyond the outer edges fall in the first or last cell.
    """
    v = col_or(value)
    out = F.lit(0)
    for e in edges:
        out = out + F.when(v > F.lit(float(e)), 1).otherwise(0)
    return out.cast("int")


def edges_at_or_below(value, edges: Sequence[float]) -> Column:
    """Number of edges at or below ``value``: a value on an edge goes to the upper cell."""
    v = col_or(value)
    out = F.lit(0)
    for e in edges:
        out = out + F.when(v >= F.lit(float(e)), 1).otherwise(0)
    return out.cast("int")


def label_of(index, labels: Sequence[str]) -> Column:
    """Look up a 0-based index in a fixed list of labels (NULL when out of range)."""
    arr = F.array(*[F.lit(s) for s in labels])
    return F.try_element_at(arr, (col_or(index) + 1).cast("int"))


def date_key(date_col) -> Column:
    """Sort key of a match date: the first 19 characters (to the second)."""
    return F.substring(col_or(date_col), 1, 19)


def earliest_key(date_col, game_id_col) -> Column:
    """Ordering struct: earliest date first, missing dates last, then lowest numeric game id."""
    d = date_key(date_col)
    return F.struct(
        F.when(d.isNull(), 1).otherwise(0).alias("no_date"),
        d.alias("date"),
        col_or(game_id_col).cast("decimal(38,0)").alias("game_no"),
        col_or(game_id_col).alias("game_id"),
    )


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim only removes spaces)."""
    return F.regexp_replace(col_or(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
