"""Feed parsing, quarantine reasons, per-message counts and statistics on made-up lines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstone.plans import feed
from tests import feed_fixtures


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(feed_fixtures.rows(), feed_fixtures.SCHEMA)


def test_valid_samples(lines):
    got = {(r["msg_id"], r["position"]): (r["label"], r["pixels"]) for r in feed.valid_samples(lines).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (2, 0), (7, 1), (8, 0), (8, 1), (8, 2)]
    assert got[(1, 1)][0] == 2 and got[(1, 1)][1] == [0.25] * 1024
    assert got[(1, 2)][0] == 14


def test_rejects_have_one_reason_each(lines):
    got = {(r["msg_id"], r["position"]): r["reason"] for r in feed.rejects(lines).collect()}
    assert got == {
        (3, None): "empty",
        (4, None): "unparsable",
        (5, 0): "feature_count",
        (5, 1): "no_label",
        (6, 0): "label_not_last",
        (6, 1): "label_range",
        (6, 2): "label_range",
        (7, 0): "non_finite",
    }


def test_every_sample_lands_once(lines):
    parsed = feed.parse_feed(lines.dropDuplicates(["msg_id"])).where(F.col("position").isNotNull())
    valid = feed.valid_samples(lines).count()
    rejected = feed.rejects(lines).where(F.col("position").isNotNull()).count()
    assert parsed.count() == valid + rejected


def test_line_summary(lines):
    got = {r["msg_id"]: (r["samples"], r["rejected"], r["line_ok"]) for r in feed.line_summary(lines).collect()}
    assert got == {
        1: (3, 0, True), 2: (1, 0, True), 3: (0, 0, False), 4: (0, 0, False),
        5: (0, 2, True), 6: (0, 3, True), 7: (1, 1, True), 8: (3, 0, True),
    }


def test_pixel_stats_match_numpy(lines):
    samples = feed.valid_samples(lines).collect()
    for name in ("train",):
        values = np.concatenate([np.asarray(r["pixels"]) for r in samples if r["feed"] == name])
        row = feed.pixel_stats(lines).where(F.col("feed") == name).first()
        assert row["values"] == values.size
        assert row["mean"] == pytest.approx(values.mean())
        assert row["std"] == pytest.approx(values.std())
        assert (row["min"], row["max"]) == (values.min(), values.max())


def test_rebatch_laws(spark, lines):
    samples = feed.valid_samples(lines)
    a = feed.rebatch(samples, seed=11, batch_size=3)
    b = feed.rebatch(samples.repartition(5), seed=11, batch_size=3)
    def key(df):
        return sorted((r["msg_id"], r["position"], r["batch_id"], r["slot"]) for r in df.collect())

    assert key(a) == key(b)
    sizes = sorted(r["count"] for r in a.groupBy("batch_id").count().collect())
    assert sum(sizes) == samples.count() and all(s == 3 for s in sizes[1:])


def test_training_images_round_half_up(spark):
    df = spark.createDataFrame([(1, 0, 3, [0.0, 1.0, 0.5 / 255, 0.3] + [0.0] * 1020)], "msg_id long, position int, label int, pixels array<double>")
    row = feed.training_images(df).first()
    assert row["bytes"][:4] == [0, 255, 1, 77] and (row["height"], row["width"]) == (32, 32)


def test_only_whole_json_objects_of_numbers_are_accepted(spark):
    """Corrupted lines made up for the test: each is rejected as a whole or in the sample that is wrong."""
    features = ", ".join(f'"feature{i}": 0.5' for i in range(1024))
    good = f'{{{features}, "label": 5}}'
    lines = [
        f'{{"0": {good}}}', f'{{"0": {good}}} x', f'{{"0": {good}}} {{"1": {good}}}', f'{{"0": {good}}}, {{"1": {good}}}',
        f'{{"0": {good}}}'.replace('"', "'"), '{"0": null}', '{"0": 5}', f'{{"0": {good.replace("0.5", chr(34) + "0.5" + chr(34), 1)}, "1": {good}}}',
        f'{{"0": {good.replace("5}", chr(34) + "5" + chr(34) + "}")}}}', f'{{"0": {good.replace("0.5", "NaN", 1)}}}', "{}",
    ]
    frame = spark.createDataFrame([(i, "train", None, v) for i, v in enumerate(lines)], "msg_id long, feed string, sent_at timestamp, value string")
    from inkstone.plans.feed import rejects, valid_samples

    assert sorted((r.msg_id, r.position) for r in valid_samples(frame).collect()) == [(0, 0), (7, 1)]
    assert {(r.msg_id, r.position): r.reason for r in rejects(frame).collect()} == {
        **{(i, None): "unparsable" for i in range(1, 7)}, (7, 0): "non_finite", (8, 0): "label_range", (9, 0): "non_finite", (10, None): "empty"}
