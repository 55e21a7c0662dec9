"""What speed, top speed and run detection say about players on built courses."""

import pytest

from motionmetrics.config import LIBRARY, PUBLISHED
from motionmetrics.operators.kinematics import frame_speed, player_vmax, tag_frames
from motionmetrics.operators.runs import absolute_run_counts, absolute_runs, compare_definitions, hsr_workflow, relative_runs
from motionmetrics.schemas import RUN_COLUMNS

from .frames import DASH, JOG, KMH, SPRINT, STRIDE, STROLL, Course, frames_df


def speeds_of(spark, *courses):
    return frame_speed(frames_df(spark, *courses))


def spans(runs):
    """(player, first frame, last frame) of each run."""
    return sorted((r.player_id, r.start_frame_id, r.end_frame_id) for r in runs.collect())


def relative(speeds, cfg=LIBRARY):
    return relative_runs(tag_frames(speeds, player_vmax(speeds, cfg)), cfg)


def test_speed_follows_the_steps_in_both_directions(spark):
    speeds = speeds_of(spark, Course("ines").leg(3, JOG).leg(2, DASH))
    found = [r.speed_kmh for r in speeds.orderBy("frame_id").collect()]
    assert found == [None, *[JOG * KMH] * 3, *[DASH * KMH] * 2]


def test_no_speed_after_a_pause_or_without_coordinates(spark):
    course = Course("ines").leg(2, JOG).pause(4).leg(4, JOG)
    lost = list(course.rows[5])
    lost[8] = float("nan")
    course.rows[5] = tuple(lost)
    found = {r.frame_id: r.speed_kmh for r in speeds_of(spark, course).collect()}
    assert [f for f, v in sorted(found.items()) if v is None] == [100, 107, 109, 110]


def test_a_jump_counts_as_the_highest_speed(spark):
    found = [r.speed_kmh for r in speeds_of(spark, Course("ines").leg(1, 17.0)).orderBy("frame_id").collect()]
    assert found == [None, 45.0]


def test_dead_ball_repeats_and_conflicts(spark):
    course = Course("ines").leg(4, JOG)
    first, second, third, fourth, fifth = course.rows
    dead = fifth[:4] + ("dead",) + fifth[5:]
    elsewhere = fourth[:8] + (30.0,) + fourth[9:]
    found = {r.frame_id: r.speed_kmh for r in speeds_of(spark, [first, second, second, third, fourth, elsewhere, dead]).collect()}
    assert found == {100: None, 101: JOG * KMH, 102: JOG * KMH}


def test_two_games_of_a_player_stay_apart(spark):
    speeds = speeds_of(spark, Course("ines", game="901").leg(5, JOG), Course("ines", game="902", frame=106).leg(5, DASH))
    starts = speeds.where("speed_kmh is null").collect()
    assert sorted((r.game_id, r.frame_id) for r in starts) == [("901", 100), ("902", 106)]


def test_one_glitch_leaves_the_top_speed_alone(spark):
    top = player_vmax(speeds_of(spark, Course("ines").leg(420, STRIDE).leg(1, 6.0).leg(30, STRIDE)), LIBRARY).first()
    assert (top.vmax_kmh, top.frame_count) == (STRIDE * KMH, 451)


@pytest.mark.parametrize("frames, doubtful", [(37, True), (249, True), (250, False), (611, False)])
def test_top_speeds_need_250_speeds(spark, frames, doubtful):
    top = player_vmax(speeds_of(spark, Course("ines").leg(frames, JOG))).first()
    assert (top.frame_count, top.low_confidence) == (frames, doubtful)


def test_the_personal_threshold_finds_other_runs_than_the_flat_one(spark):
    # The winger's second effort is over 20 km/h but easy for them; the veteran never gets there at all.
    winger = Course("winger").leg(280, DASH).leg(40, STROLL).leg(45, STRIDE).leg(9, STROLL)
    veteran = Course("veteran").leg(270, JOG).leg(33, STROLL).leg(31, JOG).leg(7, STROLL)
    steady = Course("steady").leg(290, STRIDE).leg(12, STROLL)
    speeds = speeds_of(spark, winger, veteran, steady)
    assert spans(relative(speeds)) == [
        ("steady", 101, 390), ("veteran", 101, 370), ("veteran", 404, 434), ("winger", 101, 380)]
    assert spans(absolute_runs(speeds, LIBRARY)) == [("steady", 101, 390), ("winger", 101, 380), ("winger", 421, 465)]
    by_player = {r.player_id: (r.run_delta, r.category, r.pct_change) for r in compare_definitions(speeds, LIBRARY).collect()}
    assert by_player == {"winger": (-1, "lost", -50.0), "veteran": (2, "gained", None), "steady": (0, "unchanged", 0.0)}


@pytest.mark.parametrize("frames, runs", [(11, 1), (24, 1), (25, 2), (90, 2)])
def test_a_run_lasts_a_second(spark, frames, runs):
    speeds = speeds_of(spark, Course("ines").leg(260, SPRINT).leg(8, STROLL).leg(frames, SPRINT).leg(8, STROLL))
    assert relative(speeds).count() == runs


def test_no_run_without_a_sustained_effort(spark):
    found = hsr_workflow(speeds_of(spark, Course("ines").leg(330, STROLL).leg(17, DASH).leg(30, STROLL)), LIBRARY)
    assert found.runs.count() == found.summary.count() == 0


def test_the_threshold_itself_is_fast_enough(spark):
    # 0.234375 is exactly three quarters of 0.3125.
    speeds = speeds_of(spark, Course("ines").leg(300, SPRINT).leg(28, STRIDE).leg(6, STROLL))
    assert player_vmax(speeds, LIBRARY).first().speed_threshold_kmh == STRIDE * KMH
    assert spans(relative(speeds)) == [("ines", 101, 428)]


def test_half_time_ends_a_run_but_not_a_flat_count(spark):
    speeds = speeds_of(spark, Course("ines").leg(270, SPRINT).half_time().leg(60, SPRINT))
    assert spans(relative(speeds)) == [("ines", 101, 370), ("ines", 371, 430)]
    assert absolute_run_counts(speeds, LIBRARY).first().runs_absolute == 1


def test_a_run_over_the_edge_of_a_frame_block_stays_whole(spark):
    speeds = speeds_of(spark, Course("ines", frame=32_480).leg(265, JOG / 2).leg(52, DASH).leg(260, JOG / 2))
    assert speeds.where("speed_kmh is null").count() == 1
    assert spans(relative(speeds)) == [("ines", 32_746, 32_797)]


def test_repeated_and_unclear_frames(spark):
    """A repeated row counts once; a frame with two positions gives no speed, and none to the frame after it."""
    rows = Course("ines", frame=4_090).leg(9, JOG).rows  # over the edge of a frame block, 4,096
    moved = [(*r[:8], r[8] + 1, *r[9:]) for r in rows]
    speeds = frame_speed(frames_df(spark, rows, rows[1:3], rows[1:2], moved[5:6], rows[5:6], moved[5:6]))
    found = {r.frame_id: r.speed_kmh for r in speeds.collect()}
    assert found == {f: None if f in (4_090, 4_096) else JOG * KMH for f in range(4_090, 4_100) if f != 4_095}
    assert speeds.count() == 9


def test_frames_are_compared_with_their_neighbours(spark, capsys):
    """Speeds open one window per stretch of frames; one for every single frame takes far longer."""
    speeds_of(spark, Course("ines")).explain()
    windows = [line for line in capsys.readouterr().out.splitlines() if "- Window [" in line]
    assert windows and not any("frame_id" in line.split("], [")[1] for line in windows)


def test_figures_of_a_run_and_its_summary(spark):
    found = hsr_workflow(speeds_of(spark, Course("ines").leg(320, SPRINT).leg(44, STROLL).leg(75, SPRINT).leg(5, STROLL)), LIBRARY)
    assert found.runs.columns == RUN_COLUMNS
    second = found.runs.orderBy("start_frame_id").collect()[1]
    assert (second.n_frames, second.duration_sec) == (75, 3.0)
    assert second.distance_m == pytest.approx(75 * SPRINT)
    assert second.pct_of_vmax == pytest.approx(1.0)
    assert found.summary.first().total_runs == 2


def test_the_ball_has_no_runs(spark):
    found = hsr_workflow(speeds_of(spark, Course("ines").leg(300, SPRINT), Course("ball", team="ball").leg(300, DASH)), LIBRARY)
    assert {r.player_id for r in found.runs.collect()} == {r.player_id for r in found.vmax.collect()} == {"ines"}


def test_no_frames(spark):
    found = hsr_workflow(speeds_of(spark), PUBLISHED)
    assert found.vmax.count() == found.runs.count() == 0
    assert found.runs.columns == RUN_COLUMNS
