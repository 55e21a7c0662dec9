"""The frame store of live runs holds what runs depend on, and nothing else."""

import uuid

from motionmetrics.schemas import TRACKING
from motionmetrics.session import checkpoint_root
from motionmetrics.sources.tables import Lake
from motionmetrics.streaming.live_runs import LiveRuns


def frames(spark, game, player, ids, state="alive"):
    # A metre a frame is 90 km/h.
    rows = [{"game_id": game, "player_id": player, "frame_id": i, "period_id": 1, "ball_state": state, "x": float(i), "y": 0.0} for i in ids]
    return spark.createDataFrame([tuple(row.get(c) for c in TRACKING.names) for row in rows], TRACKING)


def test_only_live_player_frames_are_stored(spark):
    live = LiveRuns(Lake(spark, f"{checkpoint_root(spark)}/live-{uuid.uuid4().hex}"), "absolute")
    live.process(frames(spark, "1", "7", range(40), "dead"), 0)
    assert live.current_runs(spark).count() == 0
    live.process(frames(spark, "1", "7", range(40)).union(frames(spark, "1", "ball", range(40))).union(frames(spark, "2", "7", range(9), "dead")), 1)
    live.process(frames(spark, "1", "7", range(40, 60)), 2)
    assert spark.read.parquet(live.store).count() == 60
    assert [(r.player_id, r.start_frame_id, r.end_frame_id) for r in live.current_runs(spark).collect()] == [("7", 1, 59)]
