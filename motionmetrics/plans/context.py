"""Shared inputs of the jobs over one source folder.

:class:`JobContext` plans each shared input once per job.  Frame speeds, top
speeds and runs are staged as Parquet under the session's checkpoint folder:
every branch of a job then reads the stored result (with column pruning and
filter pushdown) instead of recomputing the frame windows, and lineage stays
short, so a lost executor only costs the work since the last stage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..config import DASHBOARD_PCT, PUBLISHED
from ..operators import dashboard as dash
from ..operators.dimensions import match_export_rows, match_metadata_flat, player_lookup, position_groups, team_lookup
from ..operators.kinematics import frame_speed, player_vmax, tag_frames
from ..operators.marts import comparison_mart, enriched_runs, player_summary_mart
from ..operators.runs import absolute_run_counts, relative_runs
from ..session import checkpoint_dir
from ..schemas import RUN_COLUMNS
from ..sources.tables import Lake, read_table, stage_table


class JobContext:
    """Lazily built, shared inputs of the jobs for one source folder."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg=PUBLISHED, pct: float = DASHBOARD_PCT,
                 frames: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.pct = pct
        self._frames = frames
        checkpoint_dir(spark)

    @classmethod
    def from_layers(cls, spark: SparkSession, data_dir: str, lake: Lake | None = None, suffix: str = "_all",
                    **kwargs) -> "JobContext":
        """A context over the layer tables written by the layer build, instead of recomputing them.

        Reports then read the stored speeds, top speeds, runs and flat counts;
        dimensions still come from the source folder.
        """
        lake = lake or Lake.for_source(spark, data_dir)
        ctx = cls(spark, data_dir, **kwargs)
        ctx.__dict__["speeds"] = lake.read(f"silver/frame_speed{suffix}")
        ctx.__dict__["vmax"] = lake.read(f"silver/vmax_per_player{suffix}")
        ctx.__dict__["runs"] = lake.read(f"gold/hsr_runs{suffix}").select(*RUN_COLUMNS)
        ctx.__dict__["abs_counts"] = lake.read(f"gold/hsr_absolute_runs{suffix}")
        return ctx

    def table(self, name: str) -> DataFrame:
        if name == "tracking" and self._frames is not None:
            return self._frames
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def speeds(self) -> DataFrame:
        return stage_table(frame_speed(self.table("tracking"), self.cfg), "frame_speed")

    @cached_property
    def vmax(self) -> DataFrame:
        return stage_table(player_vmax(self.speeds, self.cfg), "vmax")

    @cached_property
    def runs(self) -> DataFrame:
        return stage_table(relative_runs(tag_frames(self.speeds, self.vmax), self.cfg), "relative_runs")

    @cached_property
    def abs_counts(self) -> DataFrame:
        return stage_table(absolute_run_counts(self.speeds, self.cfg), "absolute_counts")

    @cached_property
    def flat(self) -> DataFrame:
        return match_metadata_flat(self.table("matches"))

    @cached_property
    def export_rows(self) -> DataFrame:
        return match_export_rows(self.flat)

    @cached_property
    def teams(self) -> DataFrame:
        return team_lookup(self.flat)

    @cached_property
    def players(self) -> DataFrame:
        return player_lookup(self.table("rosters"), self.flat, self.teams)

    @cached_property
    def groups(self) -> DataFrame:
        return position_groups(self.players)

    @cached_property
    def enriched(self) -> DataFrame:
        return enriched_runs(self.runs, self.players, self.flat)

    @cached_property
    def comparison(self) -> DataFrame:
        return comparison_mart(self.vmax, self.runs, self.abs_counts, self.players)

    @cached_property
    def summary(self) -> DataFrame:
        return player_summary_mart(self.runs, self.vmax, self.players)

    @cached_property
    def qualifying(self) -> DataFrame:
        return dash.qualifying_runs(self.enriched, self.pct)

    @cached_property
    def dynamic(self) -> DataFrame:
        return dash.dynamic_summary(self.summary, self.qualifying, self.pct)

    @cached_property
    def dynamic_comparison(self) -> DataFrame:
        return dash.dynamic_comparison(self.comparison, self.qualifying, self.abs_counts, self.pct)

    @cached_property
    def cohort(self) -> DataFrame:
        return dash.filter_cohort(self.summary, self.dynamic, self.groups)

    @cached_property
    def cohort_runs(self) -> DataFrame:
        return dash.cohort_runs(self.qualifying, self.players, self.groups)
