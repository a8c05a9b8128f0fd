"""The network against finite differences and a loop convolution; Spark gradients and Adam against NumPy."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstone.operators.model_jobs import (
    adam_table,
    gradient_step,
    init_parameter_table,
    params_to_chunks,
    reduce_gradients,
    score,
    training_pass,
)
from inkstone.operators.network import GlyphCNN, SoftmaxRegression, adam, conv2d
from inkstone.plans.checkpoints import tensors_from_chunks
from inkstone.operators.model_jobs import params_from_tensors


def test_conv_golden():
    img = np.arange(1, 10, dtype=float).reshape(1, 1, 3, 3)
    kernel = np.array([1, 0, 0, 0, 0, 0, 0, 0, -1], dtype=float).reshape(1, 1, 3, 3)
    assert conv2d(img, kernel, np.zeros(1))[0].reshape(-1).tolist() == [-5, -6, 0, -8, -8, 2, 0, 4, 5]


def test_conv_matches_loops():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2, 3, 5, 4))
    w = rng.normal(size=(2, 3, 3, 3))
    b = rng.normal(size=2)
    got = conv2d(x, w, b)[0]
    pad = np.pad(x, ((0, 0), (0, 0), (1, 1), (1, 1)))
    want = np.zeros_like(got)
    for n in range(2):
        for o in range(2):
            for y in range(5):
                for xx in range(4):
                    want[n, o, y, xx] = b[o] + np.sum(w[o] * pad[n, :, y : y + 3, xx : xx + 3])
    assert np.allclose(got, want)


def test_gradients_match_finite_differences():
    model = GlyphCNN()
    p = model.init_parameters(3)
    rng = np.random.default_rng(1)
    x = rng.uniform(-1, 1, size=(3, 1024))
    y = np.array([0, 14, 38])
    _, _, g = model.loss_and_gradients(p, x, y)
    for name in ("conv1.weight", "conv2.bias", "fc1.weight", "fc2.weight"):
        flat = p[name].reshape(-1)
        for idx in rng.choice(flat.size, 2, replace=False):
            old = flat[idx]
            flat[idx] = old + 1e-6
            up = model.loss_and_gradients(p, x, y)[1].sum()
            flat[idx] = old - 1e-6
            down = model.loss_and_gradients(p, x, y)[1].sum()
            flat[idx] = old
            assert g[name].reshape(-1)[idx] == pytest.approx((up - down) / 2e-6, rel=1e-4, abs=1e-8)


def test_adam_golden():
    w, m, v = adam(np.array([1.0]), np.zeros(1), np.zeros(1), np.array([0.5]), t=1)
    assert w[0] == pytest.approx(0.999, abs=1e-6)


def batch(spark, n=24, seed=5):
    rng = np.random.default_rng(seed)
    rows = [(i, int(rng.integers(0, 39)), rng.uniform(-1, -0.99, 1024).tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "sample long, label int, values array<double>")


def test_spark_gradient_is_the_mean_gradient_for_any_partitioning(spark):
    model = GlyphCNN()
    p = model.init_parameters(9)
    df = batch(spark)
    rows = df.collect()
    x = np.stack([np.asarray(r["values"]) for r in rows])
    y = np.array([r["label"] for r in rows])
    _, losses, g = model.loss_and_gradients(p, x, y)
    for parts in (1, 4):
        grads, metrics = gradient_step(df.repartition(parts), p, model)
        assert metrics["n"] == len(rows)
        assert metrics["loss"] == pytest.approx(losses.mean())
        for name in g:
            assert np.allclose(grads[name], g[name] / len(rows), rtol=1e-9, atol=1e-12)


def test_adam_table_matches_numpy(spark):
    model = GlyphCNN()
    p = model.init_parameters(4)
    df = batch(spark, 8)
    grads = reduce_gradients(training_pass(df, p, model))
    zeros = {k: np.zeros_like(v) for k, v in p.items()}
    table = params_to_chunks(spark, p, model, {"m": zeros, "v": zeros})
    updated = tensors_from_chunks(adam_table(table, grads, t=1))
    got = params_from_tensors(updated)
    g, _ = gradient_step(df, p, model)
    for name in p:
        want, _, _ = adam(p[name], zeros[name], zeros[name], g[name], 1)
        assert np.allclose(got[name], want, rtol=1e-9, atol=1e-12)


def test_score_agrees_with_forward(spark):
    model = GlyphCNN()
    p = model.init_parameters(2)
    df = batch(spark, 6)
    out = {r["sample"]: r for r in score(df, p, model).collect()}
    for r in df.collect():
        logits = model.forward(p, np.asarray(r["values"])[None, :])[0]
        assert np.allclose(out[r["sample"]]["logits"], logits)
        assert out[r["sample"]]["prediction"] == int(np.argmax(logits))


def test_init_table_is_complete_and_bounded(spark):
    table = init_parameter_table(spark, 1)
    assert table.count() == 73
    params = params_from_tensors(tensors_from_chunks(table))
    assert abs(params["conv1.weight"]).max() <= 1 / 3
    assert abs(params["fc1.weight"]).max() <= 1 / 64
    again = params_from_tensors(tensors_from_chunks(init_parameter_table(spark, 1).repartition(3)))
    assert all(np.array_equal(params[k], again[k]) for k in params)


def test_user_model_plugs_in(spark):
    model = SoftmaxRegression()
    p = model.init_parameters(0)
    grads, metrics = gradient_step(batch(spark, 10), p, model)
    assert set(grads) == {"dense.weight", "dense.bias"} and metrics["n"] == 10
    assert score(batch(spark, 3), p, model).where(F.col("prediction").isNull()).count() == 0


def test_float32_network_stays_close():
    rng = np.random.default_rng(4)
    wide, narrow = GlyphCNN(), GlyphCNN(dtype=np.float32)
    p = wide.init_parameters(6)
    x = rng.uniform(-1, 1, size=(5, 1024))
    y = np.array([1, 2, 3, 4, 5])
    a, la, ga = wide.loss_and_gradients(p, x, y)
    b, lb, gb = narrow.loss_and_gradients(p, x, y)
    assert np.allclose(a, b, rtol=1e-4, atol=1e-5) and np.allclose(la, lb, rtol=1e-4)
    for name in ga:
        assert gb[name].dtype == np.float64
        assert np.allclose(ga[name], gb[name], rtol=1e-3, atol=1e-6)


def test_convolutions_hold_a_few_images_at_a_time():
    model = GlyphCNN()
    p = model.init_parameters(2)
    rng = np.random.default_rng(6)
    x, y = rng.uniform(-1, 1, size=(64, 1024)), rng.integers(0, 39, 64)
    tracemalloc.start()
    try:
        logits, losses, whole = model.loss_and_gradients(p, x, y)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # The neighbourhoods of the second convolution alone take 38 MB for 64 images, those of two images 1.2 MB.
    assert peak < 35e6
    single = [model.loss_and_gradients(p, x[i : i + 1], y[i : i + 1]) for i in range(64)]
    assert np.allclose(logits, np.concatenate([s[0] for s in single])) and np.allclose(losses, np.concatenate([s[1] for s in single]))
    for name in p:
        assert np.allclose(whole[name], sum(s[2][name] for s in single), rtol=1e-9, atol=1e-12)
