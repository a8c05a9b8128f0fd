"""Gray conversion, normalisation, layout transposes and bicubic resizing."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from inkstone.functions.pixels import IMAGES_AT_ONCE, chw_to_hwc, denormalize_bytes, hwc_to_chw, in_pieces, normalize, to_gray


def test_luma_golden(spark):
    df = spark.createDataFrame([([255, 0, 0, 0, 255, 0, 0, 0, 255, 10, 20, 30], 3)], "p array<int>, c int")
    assert df.select(to_gray(F.col("p"), F.col("c")).alias("g")).first()["g"] == [76, 150, 29, 18]


def test_gray_alpha_keeps_first_channel(spark):
    df = spark.createDataFrame([([9, 255, 200, 0], 2), ([1, 2, 3, 4, 5, 6, 7, 8], 4)], "p array<int>, c int")
    got = [r["g"] for r in df.select(to_gray(F.col("p"), F.col("c")).alias("g")).collect()]
    assert got[0] == [9, 200]
    assert got[1] == [(19595 * 1 + 38470 * 2 + 7471 * 3 + 32768) >> 16, (19595 * 5 + 38470 * 6 + 7471 * 7 + 32768) >> 16]


def norm(spark, pixels, channels, mean, std):
    df = spark.createDataFrame([(pixels, channels)], "p array<int>, c int")
    return df.select(normalize(F.col("p"), F.col("c"), mean, std).alias("v")).first()["v"]


def test_normalize_2d_golden(spark):
    got = norm(spark, [0, 64, 128, 255], 1, (0.5,), (0.5,))
    assert got == pytest.approx([-1, -0.498039, 0.003922, 1], abs=1e-6)


def test_double_scaling_golden(spark):
    df = spark.createDataFrame([([0.0, 64 / 255, 128 / 255, 1.0],)], "p array<double>")
    got = df.select(normalize(F.col("p"), F.lit(1), 0.5, 0.5).alias("v")).first()["v"]
    assert got == pytest.approx([-1, -0.998032, -0.996063, -0.992157], abs=1e-6)


def test_per_channel_means_cycle(spark):
    assert norm(spark, [255, 255, 0], 3, (0.5, 0.25), (0.5,)) == pytest.approx([1, 1.5, -1])


def test_zero_std_is_refused():
    with pytest.raises(ValueError):
        normalize(F.col("p"), F.lit(1), (0.5,), (0.0,))


def test_transpose_round_trip(spark):
    h, w, c = 2, 3, 3
    pixels = list(range(h * w * c))
    df = spark.createDataFrame([(pixels, h, w, c)], "p array<int>, h int, w int, c int")
    out = df.select(hwc_to_chw(F.col("p"), F.col("h"), F.col("w"), F.col("c")).alias("chw")).first()["chw"]
    assert out == np.asarray(pixels).reshape(h, w, c).transpose(2, 0, 1).reshape(-1).tolist()
    back = spark.createDataFrame([(out, h, w, c)], "p array<int>, h int, w int, c int").select(
        chw_to_hwc(F.col("p"), F.col("h"), F.col("w"), F.col("c")).alias("x")
    )
    assert back.first()["x"] == pixels


def test_denormalize_rounds_half_up(spark):
    df = spark.createDataFrame([([0.0, 0.5 / 255, 1.0, 1.5, -0.1],)], "v array<double>")
    assert df.select(denormalize_bytes(F.col("v")).alias("b")).first()["b"] == [0, 1, 255, 255, 0]


def test_large_batches_are_worked_through_in_pieces(spark):
    sizes = in_pieces(lambda number, one: number * 0 + one * len(number), LongType())
    rows = 2 * IMAGES_AT_ONCE + 3
    frame = spark.range(0, rows, 1, 1).select("id", sizes(F.col("id"), F.lit(1).cast("long")).alias("together"))
    found = [r["together"] for r in frame.orderBy("id").collect()]
    assert found == [IMAGES_AT_ONCE] * 2 * IMAGES_AT_ONCE + [3] * 3
