"""Where runs start on the pitch: thirds and grids.

Pitch coordinates are metres from the centre, x along the length with the
home side attacking +x.  Thirds are named from the home side's view for both
teams.  Three boundary rules are in use and kept apart on purpose:

* thirds by position: an edge goes to the upper third, everything is kept;
* thirds summaries: right-closed intervals, starts outside (-53, 53] dropped;
* grids: an edge goes to the lower cell, outliers fall in the outer cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import edges_below, label_of, round_half_up

THIRDS = ("Defensive third", "Middle third", "Attacking third")
THIRD_EDGES = (-17.5, 17.5)
HALF_LENGTH = 53.0

# 3x3 grid: thirds along x; right, central and left channel along y (right is low y).
GRID3_X_EDGES = (-17.5, 17.5)
GRID3_Y_EDGES = (-11.33, 11.33)

# 6x5 player grid: six columns along x, five channels along y.
GRID6_X_EDGES = (-35.0, -17.5, 0.0, 17.5, 35.0)
GRID5_Y_EDGES = (-20.4, -6.8, 6.8, 20.4)

# Names of the five channels (rows 0-4) and of the thirds of the six columns (two columns each).
CHANNELS = ("right channel", "right half-space", "central channel", "left half-space", "left channel")
COLUMN_THIRDS = ("defensive third", "middle third", "attacking third")


def third_upper_edge(x) -> F.Column:
    """Third with edges going to the upper third."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(x < THIRD_EDGES[0], THIRDS[0]).when(x < THIRD_EDGES[1], THIRDS[1]).otherwise(THIRDS[2])


def third_right_closed(x) -> F.Column:
    """Third by right-closed intervals; NULL outside (-53, 53]."""
    x = F.col(x) if isinstance(x, str) else x
    inside = (x > -HALF_LENGTH) & (x <= HALF_LENGTH)
    return (
        F.when(~inside, None)
        .when(x <= THIRD_EDGES[0], THIRDS[0])
        .when(x <= THIRD_EDGES[1], THIRDS[1])
        .otherwise(THIRDS[2])
    )


def thirds_by_position(runs: DataFrame) -> DataFrame:
    """Per start third and raw position: count and rounded mean peak, intensity, distance, duration."""
    return runs.withColumn("pitch_zone", third_upper_edge("start_x")).groupBy("pitch_zone", "position").agg(
        F.count(F.lit(1)).alias("n_runs"),
        round_half_up(F.avg("peak_speed_kmh"), 2).alias("avg_peak_speed_kmh"),
        round_half_up(F.lit(100.0) * F.avg("pct_of_vmax"), 1).alias("avg_pct_of_vmax"),
        round_half_up(F.avg("distance_m"), 1).alias("avg_distance_m"),
        round_half_up(F.avg("duration_sec"), 2).alias("avg_duration_sec"),
    )


def thirds_summary(runs: DataFrame) -> DataFrame:
    """Per start third (right-closed): count and mean peak, intensity, distance and duration."""
    zoned = runs.withColumn("pitch_zone", third_right_closed("start_x")).where(F.col("pitch_zone").isNotNull())
    return zoned.groupBy("pitch_zone").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("peak_speed_kmh").alias("avg_speed"),
        (F.lit(100.0) * F.avg("pct_of_vmax")).alias("avg_pct_of_vmax"),
        F.avg("distance_m").alias("avg_distance"),
        F.avg("duration_sec").alias("avg_duration"),
    )


def thirds_by_group(runs: DataFrame, groups: DataFrame) -> DataFrame:
    """Run counts per start third (right-closed) and position group (UNK without a group)."""
    rows = runs.join(groups.select("player_id", "pos"), "player_id", "left").withColumn(
        "pos", F.coalesce(F.col("pos"), F.lit("UNK"))
    )
    zoned = rows.withColumn("pitch_zone", third_right_closed("start_x")).where(F.col("pitch_zone").isNotNull())
    return zoned.groupBy("pitch_zone", "pos").agg(F.count(F.lit(1)).alias("n_runs"))


def _cells(n_rows: int, n_cols: int) -> F.Column:
    return F.explode(
        F.array(*[F.struct(F.lit(r).alias("zone_row"), F.lit(c).alias("zone_col"))
                  for r in range(n_rows) for c in range(n_cols)])
    )


def grid_counts(runs: DataFrame, by: Sequence[str], x_edges, y_edges, *, measure: str = "mean") -> DataFrame:
    """Start-position grid per group with every cell present (empty cells hold zeros).

    Columns: by, zone_row, zone_col, n_runs, pct_of_total, the peak-speed
    measure (``avg_peak_speed_kmh`` for ``mean``, ``peak_speed_sum`` for
    ``sum``) and intensity (count relative to the group's busiest cell).
    """
    by = list(by)
    binned = runs.select(
        *by,
        edges_below("start_y", y_edges).alias("zone_row"),
        edges_below("start_x", x_edges).alias("zone_col"),
        "peak_speed_kmh",
    )
    counts = binned.groupBy(*by, "zone_row", "zone_col").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("peak_speed_kmh").alias("_sum")
    )
    n_rows, n_cols = len(y_edges) + 1, len(x_edges) + 1
    if by:
        groups = runs.select(*by).distinct()
    else:
        groups = runs.sparkSession.range(1).select()
    cells = groups.select(*by, _cells(n_rows, n_cols).alias("c")).select(*by, "c.zone_row", "c.zone_col")
    grid = cells.join(counts, by + ["zone_row", "zone_col"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    per_group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    total = F.sum(n).over(per_group)
    busiest = F.max(n).over(per_group)
    if measure == "mean":
        peak = F.coalesce(F.col("_sum") / F.col("_n"), F.lit(0.0)).alias("avg_peak_speed_kmh")
    else:
        peak = F.coalesce(F.col("_sum"), F.lit(0.0)).alias("peak_speed_sum")
    return grid.select(
        *by,
        F.col("zone_row").cast("int"),
        F.col("zone_col").cast("int"),
        n.alias("n_runs"),
        F.when(total > 0, F.lit(100.0) * n / total).otherwise(F.lit(0.0)).alias("pct_of_total"),
        peak,
        F.when(busiest > 0, n / busiest).otherwise(F.lit(0.0)).alias("intensity"),
    )


def zone_grid(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """3x3 start grid over all runs, or per group (e.g. per match)."""
    return grid_counts(runs, by, GRID3_X_EDGES, GRID3_Y_EDGES, measure="mean")


def player_zone_grid(runs: DataFrame) -> DataFrame:
    """6x5 start grid per player."""
    return grid_counts(runs, ["player_id"], GRID6_X_EDGES, GRID5_Y_EDGES, measure="sum")


def player_top_zones(grid: DataFrame, n: int = 3) -> DataFrame:
    """Each player's busiest non-empty cells, named by channel and third."""
    w = Window.partitionBy("player_id").orderBy(F.col("n_runs").desc(), F.col("zone_row"), F.col("zone_col"))
    ranked = grid.where(F.col("n_runs") > 0).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "player_id", "rank", "zone_row", "zone_col",
        label_of("zone_row", CHANNELS).alias("channel"),
        label_of(F.floor(F.col("zone_col") / 2), COLUMN_THIRDS).alias("third"),
        "n_runs", "pct_of_total",
    )
