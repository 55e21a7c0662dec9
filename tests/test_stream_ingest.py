"""Continuous ingest of listed files (all rows are made up for the tests)."""

from pyspark.sql import types as T

from motionmetrics.schemas import FRAME_LINES
from motionmetrics.sources.tables import Lake
from motionmetrics.streaming.ingest import WAITING, start_bronze_stream, streamed_frames

from .test_storage import line

PATH = T.StructType([T.StructField("path", T.StringType())])


def test_games_wait_until_their_file_is_listed(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    staged = spark.createDataFrame([("400",)], "game_id string")

    def arrive(lines: dict, listed: list) -> dict:
        """Let files land and be listed, run the stream to its end from its checkpoint, and count the staged rows."""
        rows = [(f"tracking/{g}.jsonl.bz2", i, v) for g, values in lines.items() for i, v in enumerate(values)]
        spark.createDataFrame(rows, FRAME_LINES).coalesce(1).write.mode("append").parquet(str(tmp_path / "lines"))
        spark.createDataFrame([(f"/landing/tracking/{g}.jsonl.bz2",) for g in listed], PATH).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "listing"))
        start_bronze_stream(spark.readStream.schema(FRAME_LINES).parquet(str(tmp_path / "lines")),
                            spark.readStream.schema(PATH).parquet(str(tmp_path / "listing")), staged, lake,
                            str(tmp_path / "checkpoint")).awaitTermination()
        return {r.game_id: r["count"] for r in streamed_frames(lake).groupBy("game_id").count().collect()} if lake.exists(
            "bronze/tracking_stream") else {}

    two = [line(1), "", line(2)]
    assert arrive({"501": two, "502": two, "400": two}, []) == {}
    assert arrive({"503": [line(1), "{"]}, ["501", "503", "400", "notes"]) == {"501": 2}
    assert arrive({"504": two}, ["501", "504"]) == {"501": 2, "504": 2}
    assert {r.file_name for r in lake.read(WAITING).collect()} == {"tracking/502.jsonl.bz2"}
    assert arrive({}, ["502"]) == {"501": 2, "502": 2, "504": 2} and lake.read(WAITING).count() == 0
