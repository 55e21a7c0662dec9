"""Exact percentiles per group without buffering whole groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not hold for a player with millions of
frames.  Instead:

1. a histogram of fixed-width bins per group is aggregated (map-side
   combined, at most a few hundred rows per group);
2. cumulative bin counts locate the bins holding the two ranks that the
   linear interpolation needs;
3. only the values in those bins are joined back, collapsed to (value,
   count) and ranked exactly by cumulative counts.

The result equals the linear-interpolation percentile
``s[floor h] + (h - floor h) * (s[ceil h] - s[floor h])`` with
``h = p / 100 * (n - 1)`` over the ascending values ``s``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import BROADCAST_ROW_LIMIT, materialize_small


def exact_percentiles(
    values: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[float],
    *,
    bin_width: float = 0.1,
) -> DataFrame:
    """Columns: keys, ``percentile``, ``n`` (non-NULL values) and ``value``."""
    keys = list(keys)
    vals = values.where(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).cast("double").alias("_v")
    ).withColumn("_bin", F.floor(F.col("_v") / F.lit(bin_width)).cast("long"))

    hist = vals.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    by_key = Window.partitionBy(*keys)
    upto = by_key.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_below", F.coalesce(F.sum("_c").over(upto), F.lit(0))).withColumn(
        "n", F.sum("_c").over(by_key)
    )

    pct = F.explode(F.array(*[F.lit(float(p)) for p in percentiles]))
    ranks = (
        hist.select(*keys, "_bin", "_c", "_below", "n", pct.alias("percentile"))
        .withColumn("_h", F.col("percentile") / F.lit(100.0) * (F.col("n") - 1).cast("double"))
        .withColumn("_lo", F.floor("_h").cast("long"))
        .withColumn("_hi", F.ceil("_h").cast("long"))
    )

    def holds(rank):
        return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_c"))

    # The located bins (at most two per group and percentile) are stored once, so the
    # histogram is not recomputed for the later joins.
    targets, n_targets = materialize_small(ranks.where(holds(F.col("_lo")) | holds(F.col("_hi"))))
    target_bins = targets.select(*keys, "_bin", "_below").distinct()
    side = F.broadcast(target_bins) if n_targets <= BROADCAST_ROW_LIMIT else target_bins
    cand = vals.join(side, keys + ["_bin"])
    # Equal values collapse into one (value, count) row before ranking, so a bin
    # holding many identical readings (such as clipped ones) stays one row.
    distinct_vals = cand.groupBy(*keys, "_bin", "_below", "_v").agg(F.count(F.lit(1)).alias("_k"))
    in_bin = Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    spans = distinct_vals.withColumn("_last", F.col("_below") + F.sum("_k").over(in_bin) - 1).withColumn(
        "_first", F.col("_last") - F.col("_k") + 1
    ).select(*keys, "_first", "_last", "_v")

    wanted = (
        targets.groupBy(*keys, "percentile")
        .agg(F.first("n").alias("n"), F.first("_h").alias("_h"), F.first("_lo").alias("_lo"),
             F.first("_hi").alias("_hi"))
    )

    def value_at(rank_col: str, alias: str) -> DataFrame:
        hit = wanted.select(*keys, "percentile", rank_col).join(spans, keys).where(
            (F.col("_first") <= F.col(rank_col)) & (F.col(rank_col) <= F.col("_last"))
        )
        return hit.select(*keys, "percentile", F.col("_v").alias(alias))

    out = wanted.join(value_at("_lo", "_vlo"), keys + ["percentile"], "left").join(
        value_at("_hi", "_vhi"), keys + ["percentile"], "left"
    )
    value = F.col("_vlo") + (F.col("_h") - F.col("_lo").cast("double")) * (F.col("_vhi") - F.col("_vlo"))
    return out.select(*keys, "percentile", "n", value.alias("value"))


def running_percentile(values: DataFrame, steps: DataFrame, key: str, step: str, value_col: str, percentile: float, *,
                       bin_width: float = 0.1) -> DataFrame:
    """The percentile of each key's values up to and including each step: key, ``step``, ``n`` and ``value``.

    ``steps`` numbers every key's steps in ``step_no``. The histograms of single
    steps add up along the steps, so values are read once to count them and
    once more within the bins that hold a percentile, however many steps there are.
    """
    vals = values.where(F.col(value_col).isNotNull()).select(
        key, step, F.col(value_col).cast("double").alias("_v")
    ).withColumn("_bin", F.floor(F.col("_v") / F.lit(bin_width)).cast("long"))
    hist, _ = materialize_small(vals.groupBy(key, step, "_bin").agg(F.count(F.lit(1)).alias("_c")))

    # Every step has a row for each bin of its key, also where it adds nothing, so that sums carry on.
    grid = steps.join(hist.select(key, "_bin").distinct(), key).join(hist, [key, step, "_bin"], "left")
    so_far = Window.partitionBy(key, "_bin").orderBy("step_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_step = Window.partitionBy(key, "step_no")
    lower = at_step.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    rank = F.lit(float(percentile)) / F.lit(100.0) * (F.col("n") - 1).cast("double")
    grid = (
        grid.withColumn("_c", F.coalesce(F.sum("_c").over(so_far), F.lit(0)))
        .withColumn("_below", F.coalesce(F.sum("_c").over(lower), F.lit(0)))
        .withColumn("n", F.sum("_c").over(at_step))
        .withColumn("_h", rank).withColumn("_lo", F.floor("_h")).withColumn("_hi", F.ceil("_h"))
    )
    holds = lambda r: (F.col("_below") <= F.col(r)) & (F.col(r) < F.col("_below") + F.col("_c"))
    targets, n_targets = materialize_small(grid.where(holds("_lo") | holds("_hi")).drop("_c"))

    bins = targets.select(key, "_bin").distinct()
    near = vals.join(F.broadcast(bins) if n_targets <= BROADCAST_ROW_LIMIT else bins, [key, "_bin"])
    near = near.groupBy(key, step, "_bin", "_v").agg(F.count(F.lit(1)).alias("_k")).join(
        steps.withColumnRenamed("step_no", "_from"), [key, step]).drop(step)
    known = targets.join(near, [key, "_bin"]).where(F.col("_from") <= F.col("step_no")).groupBy(*targets.columns, "_v").agg(
        F.sum("_k").alias("_k"))
    in_bin = Window.partitionBy(key, step, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = known.withColumn("_end", F.col("_below") + F.sum("_k").over(in_bin))
    at = lambda r: F.max(F.when((F.col("_end") - F.col("_k") <= F.col(r)) & (F.col(r) < F.col("_end")), F.col("_v")))
    found = ranked.groupBy(key, step, "n", "_h", "_lo").agg(at("_lo").alias("_vlo"), at("_hi").alias("_vhi"))
    value = F.col("_vlo") + (F.col("_h") - F.col("_lo").cast("double")) * (F.col("_vhi") - F.col("_vlo"))
    return found.select(key, step, "n", value.alias("value"))
