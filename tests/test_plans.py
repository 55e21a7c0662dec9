"""Physical plans of the frame-level jobs: no Python evaluation and no single-task exchange."""

import pytest

from motionmetrics.plans import gold_jobs as gj
from motionmetrics.plans import ingest_jobs as ij
from motionmetrics.plans import tracking_jobs as tj

FRAME_JOBS = [
    tj.frame_speed_job, tj.player_vmax_job, tj.relative_runs_job, tj.absolute_runs_job, tj.absolute_run_counts_job,
    tj.threshold_sweep_job, tj.player_top_speeds_job, tj.frame_coverage_job, tj.player_match_summary_job,
    tj.run_speed_profile_job, tj.position_run_shape_job, tj.player_consistency_job, gj.team_phase_intensity_job,
    tj.speed_band_distance_job,
    ij.tracking_audit_job, ij.game_periods_job, ij.ingest_report_job, gj.comparison_mart_job,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", FRAME_JOBS, ids=[j.__name__ for j in FRAME_JOBS])
def test_frame_plans_stay_distributed_and_in_the_jvm(spark, sf0001, job):
    plan = final_plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-task partial results of a global aggregate may meet in one task.
            assert "partial_" in lines[i + 1], "\n".join(lines[max(0, i - 3): i + 3])


def test_speed_scan_is_pruned_and_filtered(spark, sf0001):
    df = tj.frame_speed_job(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ball_state), EqualTo(ball_state,alive)]" in plan


def test_top_speeds_limit_before_the_shuffle(spark, sf0001):
    plan = final_plan(tj.player_top_speeds_job(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2, plan
