"""Jobs around the network, the normaliser and the class statistics on small cases worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstone.operators.model_jobs import (
    block1_features, conv1_feature_maps, params_to_chunks, reduce_gradients, score, training_pass,
)
from inkstone.operators.network import GlyphCNN
from inkstone.plans import feed, glyphs, model, streams


@pytest.fixture
def tracing():
    """Weights that carry one pixel of each 4 x 4 block through channel 5 to the logit of class 3."""
    params = {name: np.zeros(shape) for name, shape in GlyphCNN().tensors}
    params["conv1.weight"][0, 0, 1, 1] = 1
    params["conv1.bias"][1] = -1
    params["conv2.weight"][5, 0, 1, 1] = 1
    params["fc1.weight"][0, 5 * 64 + 2 * 8 + 6] = 1  # channel 5, row 2, column 6
    params["fc2.weight"][3, 0] = 1
    return params


@pytest.fixture
def ramp():
    return np.arange(1, 1025, dtype=float)


def test_forward_pools_maxima_and_flattens_by_channel_row_column(tracing, ramp):
    logits = GlyphCNN().forward(tracing, np.stack([ramp, -ramp]))
    want = np.zeros((2, 39))
    want[0, 3] = ramp.reshape(32, 32)[4 * 2 + 3, 4 * 6 + 3]
    assert np.array_equal(logits, want)  # ReLU leaves nothing of the negative image


def test_feature_maps_before_and_after_the_first_block(spark, tracing, ramp):
    df = spark.createDataFrame([(7, ramp.tolist())], "id long, values array<double>")
    maps = {r.channel: r.map for r in conv1_feature_maps(df, tracing, ["id"]).collect()}
    assert len(maps) == 32 and maps[0] == ramp.tolist() and set(maps[1]) == {-1.0}
    features = np.array(block1_features(df, tracing, ["id"]).first().features).reshape(32, 16, 16)
    assert np.array_equal(features[0], ramp.reshape(32, 32)[1::2, 1::2]) and not features[1:].any()


def test_gradient_table_and_first_adam_step(spark):
    network = GlyphCNN()
    params = network.init_parameters(3)
    x = np.random.default_rng(2).uniform(-1, 1, (3, 1024))
    batch = spark.createDataFrame([(v.tolist(), n) for n, v in enumerate(x)], "values array<double>, label int")
    chunks = params_to_chunks(spark, params)
    _, _, sums = network.loss_and_gradients(params, x, np.arange(3))
    table = {r.tensor: r for r in model.gradient_table(batch, params, chunks.select("tensor", "chunk", "shape")).collect()}
    assert table.keys() == sums.keys()
    for name, total in sums.items():
        assert tuple(table[name].shape) == total.shape
        assert np.allclose(table[name].gradient, total.reshape(-1) / 3, rtol=1e-9, atol=1e-12)
    step = model.adam_first_step(chunks, reduce_gradients(training_pass(batch, params)))
    bias = step.where("tensor = 'fc2.bias'").first()
    gradient = sums["fc2.bias"] / 3
    # From zero moments the first step moves each weight by the learning rate, against its gradient.
    assert np.allclose(bias.value, params["fc2.bias"] - 1e-3 * np.sign(gradient), atol=1e-6)
    assert np.allclose(bias.m, 0.1 * gradient) and np.allclose(bias.v, 0.001 * gradient**2)


def test_the_first_message_is_the_earliest_then_the_smallest(spark):
    at = dt.datetime(2026, 3, 2)
    rows = [(1, at + dt.timedelta(seconds=1), 0), (9, at, 0), (4, at, 0), (4, at, 1)]
    inputs = spark.createDataFrame(rows, "msg_id long, sent_at timestamp, position int")
    assert [(r.msg_id, r.position) for r in model.first_message(inputs).orderBy("position").collect()] == [(4, 0), (4, 1)]


def test_normaliser_takes_one_or_three_channels(spark):
    rows = [("gray", 1, 1, 1, [255]), ("rgb", 1, 1, 3, [0, 51, 255]), ("gray+alpha", 1, 1, 2, [9, 9]), ("rgba", 1, 1, 4, [9] * 4)]
    images = spark.createDataFrame(rows, "path string, height int, width int, channels int, pixels array<int>")
    checked = {r.path: (r.valid, r.reason) for r in glyphs.shape_check(images).collect()}
    assert checked == {"gray": (True, None), "rgb": (True, None), "gray+alpha": (False, "channels"), "rgba": (False, "channels")}
    one = {r.path: r["values"] for r in glyphs.normalized_images(images).collect()}
    assert one == {"gray": [1.0], "rgb": pytest.approx([-1.0, -0.6, 1.0])}
    each = {r.path: r["values"] for r in glyphs.normalized_images(images, (0.0, 0.2, 0.5), (1.0, 0.5, 0.25)).collect()}
    assert each["rgb"] == pytest.approx([0.0, 0.0, 2.0])


def test_class_balance_and_ink_quantiles(spark):
    rows = [("train", 0)] * 3 + [("train", 14)] + [("test", 38)]
    balance = glyphs.balance(spark.createDataFrame(rows, "split string, label int")).collect()
    assert {(r.split, r.symbol, r.images, r.share) for r in balance} == {
        ("train", "A", 3, 0.75), ("train", "O", 1, 0.25), ("test", "&", 1, 1.0)
    }
    samples = spark.createDataFrame([(2, [i / 10, i / 10]) for i in range(1, 11)], "label int, pixels array<double>")
    ink = feed.ink_quantiles(samples).first()
    assert (ink.label, ink.samples) == (2, 10) and (ink.p50, ink.p90) == pytest.approx((0.5, 0.9))


def test_feed_samples_are_divided_by_255_again(spark):
    samples = spark.createDataFrame([(1, 0, 5, [0.0, 1.0])], "msg_id long, position int, label int, pixels array<double>")
    assert feed.normalized_samples(samples).first()["values"] == pytest.approx([-1.0, 2 / 255 - 1])


def test_folder_evaluation_scores_every_test_image(spark, sf001):
    images = glyphs.glyph_samples(spark.read.parquet(f"{sf001}/glyph_files.parquet"), split="test").count()
    row = model.evaluate_glyph_folder(spark, sf001).first()
    assert row.n == images > 0 and 0 <= row.accuracy <= 1 and row.loss > 0


def test_user_transform_runs_before_the_normaliser(spark, sf001):
    got = streams.custom_transform_chain(spark, sf001)
    samples = glyphs.ingest_glyph_folder(spark, sf001).select(F.col("path").alias("sample"), "pixels")
    difference = F.array_max(F.zip_with("values", "pixels", lambda v, x: F.abs(v - ((1 - x) / 255 - 0.5) / 0.5)))
    row = got.join(samples, "sample").agg(F.count("*").alias("n"), F.max(difference).alias("worst")).first()
    assert row.n == samples.count() > 0 and row.worst < 1e-12


def test_a_user_model_trains_and_is_evaluated(spark, sf001):
    rows = streams.pluggable_model_training(spark, sf001).collect()
    trained = sorted((r.step, r.n) for r in rows if r.phase == "train")
    tested = [r for r in rows if r.phase == "test"]
    sizes = feed.feed_batch_sizes(spark, sf001).where("samples > 0").groupBy("feed").count().collect()
    assert {r.feed: r["count"] for r in sizes} == {"train": len(trained), "test": len(tested)}
    assert [step for step, _ in trained] == list(range(1, len(trained) + 1)) and all(r.step is None for r in tested)


class BatchSizes:
    """A model whose first logit is the number of images it was given together."""

    tensors = ()

    def forward(self, params, images):
        return np.tile([float(len(images)), 0.0], (len(images), 1))


def test_scoring_takes_few_images_at_a_time(spark):
    images = spark.range(0, 400, 1, 4).select(F.lit(0).alias("label"), F.array(F.lit(0.5)).alias("values"))
    together = [r.logits[0] for r in score(images, {}, BatchSizes()).collect()]
    assert len(together) == 400 and max(together) <= 32
