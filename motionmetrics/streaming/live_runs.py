"""Live run detection over a stream of tracking rows.

Rows may arrive late, repeated or out of frame order, and a late row can
join, split or extend a run.  Runs never cross games, so each micro-batch:

1. stores its live player frames, all that runs depend on, in a frame store
   partitioned by game and batch id (overwritten on replay, so a replayed
   batch changes nothing);
2. recomputes the runs of just the games the batch touched from all of
   their stored rows, with the same operators as the batch jobs;
3. replaces those games' partitions of the run table (dynamic partition
   overwrite).  A touched game left without runs gets a placeholder row so
   its stale runs disappear too.

Work per batch is bounded by the size of the games it touches, and the run
table always equals the batch result over the rows seen so far.  With the
stream's checkpoint, a restart neither loses nor repeats runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import BALL_ID, PUBLISHED, HsrConfig
from ..operators.kinematics import frame_speed, live_frames, tag_frames
from ..operators.runs import absolute_runs, relative_runs
from ..schemas import RUN_COLUMNS, TRACKING_COLUMNS
from ..session import unsorted_partitions
from ..sources.tables import Lake


class LiveRuns:
    """Frame store and run table of one live detector in a lake."""

    def __init__(self, lake: Lake, name: str, *, vmax: DataFrame | None = None, cfg: HsrConfig = PUBLISHED):
        self.lake = lake
        self.name = name
        self.vmax = vmax
        self.cfg = cfg
        self.store = lake.path(f"live/{name}/frames")
        self.runs_path = lake.path(f"live/{name}/runs")

    def _runs_of(self, frames: DataFrame) -> DataFrame:
        speeds = frame_speed(frames, self.cfg)
        if self.vmax is None:
            return absolute_runs(speeds, self.cfg)
        return relative_runs(tag_frames(speeds, self.vmax), self.cfg)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = live_frames(batch).where(F.col("player_id") != F.lit(BALL_ID)).select(*TRACKING_COLUMNS)
        # Folders are game first, then batch id: a replayed batch overwrites its own folders only,
        # and reading the touched games lists just their folders, however long the stream runs.
        with unsorted_partitions(spark):
            (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy("game_id", "batch").parquet(self.store))
        touched = [r[0] for r in rows.select("game_id").distinct().collect()]
        escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        paths = [f"{self.store}/game_id={escape(g)}" for g in touched]
        # Rows without any live frame give an empty run table.
        stored = rows if not touched else (
            spark.read.schema(rows.schema).option("basePath", self.store)
            .parquet(*paths)
            .where(F.col("game_id").isin(touched))
            .select(*TRACKING_COLUMNS)
        )
        runs = self._runs_of(stored).select(*RUN_COLUMNS).withColumn("_placeholder", F.lit(False))
        marks = spark.createDataFrame([(g,) for g in touched], "game_id string")
        empty = {c: F.lit(None).cast(t) for c, t in runs.dtypes if c not in ("game_id", "_placeholder")}
        placeholders = marks.select(
            "game_id", *[empty[c].alias(c) for c in RUN_COLUMNS if c != "game_id"],
            F.lit(True).alias("_placeholder"),
        )
        out = runs.unionByName(placeholders)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("game_id").parquet(self.runs_path))

    def start(self, frames: DataFrame, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
        writer = frames.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
        return writer.queryName(f"live_{self.name}").start()

    def current_runs(self, spark) -> DataFrame:
        """The run table as of the last completed micro-batch."""
        schema = ", ".join(
            f"{c} {t}" for c, t in [
                ("player_id", "string"), ("period_id", "int"), ("start_frame_id", "bigint"),
                ("end_frame_id", "bigint"), ("n_frames", "bigint"), ("duration_sec", "double"),
                ("peak_speed_kmh", "double"), ("mean_speed_kmh", "double"), ("vmax_kmh", "double"),
                ("pct_of_vmax", "double"), ("distance_m", "double"), ("start_x", "float"), ("start_y", "float"),
                ("end_x", "float"), ("end_y", "float"), ("_placeholder", "boolean"), ("game_id", "string"),
            ]
        )
        runs = spark.read.schema(schema).parquet(self.runs_path)
        return runs.where(~F.col("_placeholder")).select(*RUN_COLUMNS)
