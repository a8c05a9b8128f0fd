"""Transform chains with built-in and user transforms, contact sheets and approximate aggregates."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstone.functions.transforms import Normalize, Resize, Transforms, UserTransform
from inkstone.plans import evaluation, glyphs
from inkstone.plans.model import contact_sheets


def images(spark):
    rows = [("a", [float(v) for v in range(16)], 4, 4, 1), ("b", [float(v) for v in range(48)], 4, 4, 3)]
    return spark.createDataFrame(rows, "key string, values array<double>, height int, width int, channels int")


def test_empty_chain_is_identity(spark):
    df = images(spark)
    assert Transforms([]).apply(df).collect() == df.collect()


def test_user_transform_anywhere_in_the_chain(spark):
    flip = UserTransform(lambda img: img[::-1])
    chain = Transforms([Normalize((0.5,), (0.5,)), flip])
    got = {r["key"]: r for r in chain.apply(images(spark)).collect()}
    a = (np.arange(16).reshape(4, 4) / 255 - 0.5) / 0.5
    assert np.allclose(got["a"]["values"], a[::-1].reshape(-1))
    b = (np.arange(48).reshape(4, 4, 3) / 255 - 0.5) / 0.5
    assert np.allclose(got["b"]["values"], b[::-1].reshape(-1))


def test_user_transform_can_change_the_shape(spark):
    crop = UserTransform(lambda img: img[1:3, 1:3])
    row = Transforms([crop, Resize(4, 4)]).apply(images(spark).where("key = 'a'")).first()
    assert (row["height"], row["width"], row["channels"]) == (4, 4, 1) and len(row["values"]) == 16


def test_contact_sheet_geometry(spark):
    rows = [(1, 7, p, [float(p)] * 1024) for p in range(12)] + [(2, 3, 0, [0.5] * 1024)]
    sheets = {(r["msg_id"], r["prediction"]): r for r in contact_sheets(
        spark.createDataFrame(rows, "msg_id long, prediction int, position int, values array<double>")).collect()}
    ten = sheets[(1, 7)]
    assert (ten["tiles"], ten["height"], ten["width"]) == (10, 70, 172)
    px = np.asarray(ten["pixels"]).reshape(70, 172)
    assert px[0, 0] == 0 and px[2, 2] == 0.0 and px[2, 2 + 34] == 1.0 and px[2 + 34, 2] == 5.0
    assert px[2 + 34 + 31, 2 + 4 * 34 + 31] == 9.0
    one = sheets[(2, 3)]
    assert (one["tiles"], one["height"], one["width"]) == (1, 32, 32) and set(one["pixels"]) == {0.5}


def test_approximate_quantiles_are_within_one_percent_of_rank(spark, sf001):
    scores = spark.read.parquet(f"{sf001}/score_log.parquet")
    losses = sorted(r["loss"] for r in evaluation.losses(scores).collect())
    row = evaluation.loss_quantiles(scores).first()
    n = len(losses)
    assert row["n"] == n
    for q, value in ((0.5, row["p50"]), (0.99, row["p99"])):
        exact = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(losses) if v == value]
        assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_approximate_distinct_within_two_percent(spark, sf001):
    files = spark.read.parquet(f"{sf001}/glyph_files.parquet")
    exact = {r["split"]: r["d"] for r in files.select(glyphs.split_of(F.col("path")).alias("split"), "content")
             .groupBy("split").agg(F.countDistinct("content").alias("d")).collect()}
    for r in glyphs.distinct_contents(files).collect():
        assert r["distinct"] == pytest.approx(exact[r["split"]], rel=0.02)
