"""The run segmenter against a plain loop on random frame sets, in any row order and partitioning."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from motionmetrics.operators.segments import run_frames, segment_runs


def loop_runs(frames, min_frames):
    """Maximal stretches of consecutive frame ids per (game, player, period), by a plain loop."""
    out = []
    by_key = {}
    for g, p, per, f, s in frames:
        by_key.setdefault((g, p, per), []).append((f, s))
    for (g, p, per), rows in by_key.items():
        rows.sort()
        start = prev = None
        speeds = []
        for f, s in rows + [(None, None)]:
            if f is not None and prev is not None and f == prev + 1:
                speeds.append(s)
            else:
                if start is not None and len(speeds) >= min_frames:
                    out.append((g, p, per, start, prev, len(speeds), max(speeds), round(sum(speeds), 6)))
                start, speeds = f, [s]
            prev = f
    return sorted(out)


frame_sets = st.lists(
    st.tuples(st.sampled_from(["g1", "g2"]), st.sampled_from(["a", "b"]), st.integers(1, 2),
              st.integers(32700, 32840), st.integers(0, 50)),
    min_size=0, max_size=120, unique_by=lambda t: (t[0], t[1], t[3]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(frames=frame_sets, min_frames=st.integers(1, 6), seed=st.integers(0, 1000), parts=st.integers(1, 5))
def test_segmenter_matches_loop(spark, frames, min_frames, seed, parts):
    # Frame ids around 32767 cross a shuffle block edge; small blocks force many edges too.
    rows = [(g, p, per, f, float(s), float(f), 0.0) for g, p, per, f, s in frames]
    random.Random(seed).shuffle(rows)
    df = spark.createDataFrame(rows, "game_id string, player_id string, period_id int, frame_id bigint, "
                                     "speed_kmh double, x float, y float").repartition(parts)
    for block in (1 << 15, 7):
        got = sorted(
            (r.game_id, r.player_id, r.period_id, r.start_frame_id, r.end_frame_id, r.n_frames, r.peak_speed_kmh,
             round(r.speed_sum, 6))
            for r in segment_runs(df, min_frames=min_frames, block=block).collect()
        )
        assert got == loop_runs([(g, p, per, f, float(s)) for g, p, per, f, s in frames], min_frames)
    starts = {(r.game_id, r.player_id, r.start_frame_id): (r.start_x, r.end_x)
              for r in segment_runs(df, min_frames=min_frames, block=7).collect()}
    for (g, p, f), (sx, ex) in starts.items():
        assert sx == float(f)

    labelled = run_frames(df, min_frames=min_frames, block=7).collect()
    runs = {(g, p, per, start): n for g, p, per, start, _e, n, _pk, _s in loop_runs(
        [(g, p, per, f, float(s)) for g, p, per, f, s in frames], min_frames)}
    assert len(labelled) == sum(runs.values())
    for r in labelled:
        n = runs[(r.game_id, r.player_id, r.period_id, r.start_frame_id)]
        assert r.n_frames == n and r.start_frame_id <= r.frame_id < r.start_frame_id + n


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(frames=frame_sets, min_frames=st.integers(1, 4))
def test_levels_give_the_runs_of_each_threshold(spark, frames, min_frames):
    rows = [(g, p, per, f, float(s), float(f), 0.0, s // 15 + 1) for g, p, per, f, s in frames]
    df = spark.createDataFrame(rows, "game_id string, player_id string, period_id int, frame_id bigint, "
                                     "speed_kmh double, x float, y float, level int")
    found = {}
    for r in segment_runs(df, min_frames=min_frames, block=7, level="level").collect():
        found.setdefault(r.level, []).append((r.game_id, r.player_id, r.period_id, r.start_frame_id, r.end_frame_id, r.n_frames,
                                              r.peak_speed_kmh, round(r.speed_sum, 6)))
        assert (r.start_x, r.end_x) == (float(r.start_frame_id), float(r.end_frame_id))
    for level in range(1, 5):
        expected = loop_runs([(g, p, per, f, float(s)) for g, p, per, f, s in frames if s // 15 + 1 >= level], min_frames)
        assert sorted(found.get(level, [])) == expected
