"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stage_table

# Largest small side, in rows, that is shipped to every executor.
BROADCAST_ROW_LIMIT = 500_000


def materialize_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage a result expected to be small and return it with its row count.

    The stored copy lies in the session's checkpoint folder, so the count
    costs no second evaluation and the lineage is cut.
    """
    stored = stage_table(df, "small")
    return stored, stored.count()


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it has at most ``max_rows`` rows.

    Beyond the limit Spark plans an ordinary shuffle join.
    """
    stored, n = materialize_small(small)
    side = F.broadcast(stored) if n <= max_rows else stored
    return big.join(side, on, how)
