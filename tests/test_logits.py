"""Arg-max, cross-entropy, softmax and validation of logged logits."""

import math

import pytest
from pyspark.sql import functions as F

from inkstone.functions.logits import argmax, cross_entropy, logits_reason, softmax_at, top_margin


def one(spark, logits, label, expr):
    df = spark.createDataFrame([(logits, label)], "logits array<float>, label int")
    return df.select(expr(F.col("logits"), F.col("label")).alias("x")).first()["x"]


def test_first_maximum_wins(spark):
    assert one(spark, [1.0, 3.0, 3.0], 0, lambda z, y: argmax(z)) == 1


def test_cross_entropy_golden(spark):
    assert one(spark, [2.0, 1.0, 0.0], 0, cross_entropy) == pytest.approx(0.407606, abs=1e-6)
    assert one(spark, [0.5] * 39, 3, cross_entropy) == pytest.approx(math.log(39), abs=1e-9)


def test_softmax_and_margin(spark):
    z = [2.0, 1.0, 0.0]
    total = sum(math.exp(v) for v in z)
    assert one(spark, z, 1, softmax_at) == pytest.approx(math.exp(1.0) / total)
    assert one(spark, z, 0, lambda a, b: top_margin(a)) == pytest.approx(1.0)
    assert one(spark, [3.0, 3.0, 1.0], 0, lambda a, b: top_margin(a)) == 0.0


@pytest.mark.parametrize(
    "logits,label,reason",
    [
        ([0.0] * 39, None, "label_missing"),
        ([0.0] * 39, 39, "label_range"),
        ([0.0] * 39, -1, "label_range"),
        (None, 3, "logits_missing"),
        ([0.0] * 38, 3, "logits_length"),
        ([0.0] * 38 + [float("nan")], 3, "logits_nan"),
        ([0.0] * 39, 3, None),
    ],
)
def test_reasons(spark, logits, label, reason):
    assert one(spark, logits, label, lambda z, y: logits_reason(y, z)) == reason


def test_infinite_logits_give_infinite_loss_or_none(spark):
    inf = float("inf")
    df = spark.createDataFrame([([inf, 0.0, 1.0], 1), ([inf, 0.0, 1.0], 0), ([-inf, 0.0, 0.0], 0)], "z array<double>, y int")
    got = [r[0] for r in df.select(cross_entropy(F.col("z"), F.col("y"))).collect()]
    assert got == [inf, 0.0, inf]
