"""The linear baseline, confidence calibration and the streamed quarantine over the test tables."""

import math
from inkstone.plans.evaluation import calibration
from inkstone.plans.feed import rejects
from inkstone.plans.streams import stream_feed_rejects


def test_calibration_of_a_sure_and_half_right_run(spark):
    sure, torn = [50.0, *[0.0] * 38], [*[0.0] * 2, *[-50.0] * 37]
    infinite = [float("inf"), *[0.0] * 38]
    rows = [(i, 1, label, logits) for i, (label, logits) in enumerate([(0, sure), (1, sure), (0, torn), (0, infinite)])]
    frame = spark.createDataFrame(rows, "score_id long, run_id long, label int, logits array<float>").selectExpr(
        "*", "'m' model_name", "'t' tag", "1L micro_batch", "cast(score_id as int) position", "timestamp_seconds(0) scored_at")
    found = {r.bin: (r.n, round(r.mean_confidence, 6), r.accuracy, round(r.run_error, 6)) for r in calibration(frame).collect()}
    assert found == {9: (2, 1.0, 0.5, 0.5), 5: (1, 0.5, 1.0, 0.5)}


def test_streamed_quarantine_equals_the_batch_one(spark, sf001):
    columns = ["msg_id", "position", "reason"]
    streamed, batch = stream_feed_rejects(spark, sf001), rejects(spark.read.parquet(f"{sf001}/feed_passes.parquet"))
    assert streamed.select(columns).exceptAll(batch.select(columns)).count() == 0 < streamed.count() == batch.count()
