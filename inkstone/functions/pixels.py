"""Pixel-array column functions: decoding, gray conversion, resizing, scaling, normalising and transposing.

Images are flat row-major arrays with ``height``, ``width`` and ``channels`` columns (channels innermost).
Element-wise steps are built-in ``transform`` expressions; decoding and resizing, which need per-image
NumPy work, are pandas UDFs that take a bounded number of images at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstone.functions.png import PngError, decode_pngs
from inkstone.functions.resize import resize_image

# Integer luma rule for 8-bit RGB to gray: (19595 R + 38470 G + 7471 B + 32768) >> 16.
LUMA_R, LUMA_G, LUMA_B, LUMA_ROUND, LUMA_SHIFT = 19595, 38470, 7471, 32768, 16

#: Images that a Python worker unpacks at a time, however many rows an Arrow batch has.
IMAGES_AT_ONCE = 512


def in_pieces(function: Callable, returns: T.DataType):
    """A pandas UDF that applies ``function``, which takes and returns whole columns, to ``IMAGES_AT_ONCE`` rows at a time.

    Compressed files are small but their pixels are not, so a worker's memory must not follow the rows of a batch.
    """

    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start in range(0, len(columns[0]), IMAGES_AT_ONCE):
                yield function(*[c.iloc[start : start + IMAGES_AT_ONCE].reset_index(drop=True) for c in columns])

    return F.pandas_udf(run, returns)


DECODED = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
        T.StructField("error", T.StringType()),
    ]
)


def _decode_batch(content: pd.Series) -> pd.DataFrame:
    """Decode PNG bytes; undecodable files get null pixels and an ``error`` reason."""
    heights, widths, chans, pixels, errors = [], [], [], [], []
    for image in decode_pngs(content):
        failed = isinstance(image, PngError)
        h, w, c, px = (None,) * 4 if failed else image
        heights.append(h)
        widths.append(w)
        chans.append(c)
        pixels.append(None if failed else px.astype(np.int32))
        errors.append(str(image) if failed else None)
    return pd.DataFrame(
        {
            "height": pd.array(heights, dtype="Int32"),
            "width": pd.array(widths, dtype="Int32"),
            "channels": pd.array(chans, dtype="Int32"),
            "pixels": pixels,
            "error": errors,
        }
    )


# Marked non-deterministic only so that Catalyst evaluates it once instead of copying it into each filter.
decode_image = in_pieces(_decode_batch, DECODED).asNondeterministic()


def gray_array(pixels: np.ndarray, channels: int) -> np.ndarray:
    """NumPy form of ``to_gray`` on one HWC image: the same integer luma rule."""
    if channels == 1:
        return pixels
    img = pixels.reshape(-1, channels).astype(np.int64)
    if channels == 2:
        return img[:, 0]
    return (LUMA_R * img[:, 0] + LUMA_G * img[:, 1] + LUMA_B * img[:, 2] + LUMA_ROUND) >> LUMA_SHIFT


SAMPLE = T.StructType([T.StructField("pixels", T.ArrayType(T.DoubleType())), T.StructField("error", T.StringType())])


def sample_udf(size: int = 32):
    """Pandas UDF from PNG bytes to a ``size x size`` gray sample in [0, 1], or an ``error``: decoding, the luma
    rule, bicubic resizing and scaling in one pass."""

    def run(content: pd.Series) -> pd.DataFrame:
        pixels, errors = [], []
        for image in decode_pngs(content):
            if isinstance(image, PngError):
                pixels.append(None)
                errors.append(str(image))
                continue
            h, w, c, px = image
            gray = gray_array(px, c)
            pixels.append(resize_image(gray, h, w, 1, size, size) / 255.0)
            errors.append(None)
        return pd.DataFrame({"pixels": pixels, "error": errors})

    return in_pieces(run, SAMPLE).asNondeterministic()


def to_gray(pixels: Column, channels: Column) -> Column:
    """8-bit gray: 1 channel as is, 2 channels the first, 3 or 4 channels by the integer luma rule."""
    n = F.size(pixels) / channels

    def luma(i):
        r = F.get(pixels, i * channels)
        g = F.get(pixels, i * channels + 1)
        b = F.get(pixels, i * channels + 2)
        return F.shiftright(LUMA_R * r + LUMA_G * g + LUMA_B * b + LUMA_ROUND, LUMA_SHIFT)

    indices = F.sequence(F.lit(0), (n - 1).cast("int"))
    return (
        F.when(channels == 1, pixels)
        .when(channels == 2, F.transform(indices, lambda i: F.get(pixels, i * 2)))
        .otherwise(F.transform(indices, luma))
    )


def scale_unit(values: Column, scale: float = 255.0) -> Column:
    """x / 255."""
    return F.transform(values, lambda x: x.cast("double") / F.lit(scale))


def normalize(values: Column, channels: Column, mean: Sequence[float], std: Sequence[float], scale: float = 255.0) -> Column:
    """``(x / scale - mean[c % len(mean)]) / std[c % len(std)]`` for channel ``c`` of each element (HWC order).

    A scalar mean or std counts as a 1-tuple; a zero std is refused here, when the expression is built.
    """
    mean = [float(m) for m in (mean if isinstance(mean, (list, tuple)) else (mean,))]
    std = [float(s) for s in (std if isinstance(std, (list, tuple)) else (std,))]
    if not mean or not std:
        raise ValueError("mean and std need at least one value")
    if any(s == 0 for s in std):
        raise ValueError("std must not be zero")
    means = F.array(*[F.lit(m) for m in mean])
    stds = F.array(*[F.lit(s) for s in std])

    def one(x, i):
        c = i % channels
        return (x.cast("double") / F.lit(scale) - F.get(means, c % len(mean))) / F.get(stds, c % len(std))

    return F.transform(values, one)


def hwc_to_chw(values: Column, height: Column, width: Column, channels: Column) -> Column:
    """Element (c, y, x) of the result is element (y, x, c) of the input."""
    plane = height * width
    idx = F.sequence(F.lit(0), F.size(values) - 1)
    return F.transform(idx, lambda j: F.get(values, (j % plane) * channels + (j / plane).cast("int")))


def chw_to_hwc(values: Column, height: Column, width: Column, channels: Column) -> Column:
    plane = height * width
    idx = F.sequence(F.lit(0), F.size(values) - 1)
    return F.transform(idx, lambda j: F.get(values, (j % channels) * plane + (j / channels).cast("int")))


def denormalize_bytes(values: Column, mean: float = 0.0, std: float = 1.0) -> Column:
    """Back to 8-bit: ``min(255, max(0, round((x * std + mean) * 255)))``, halves up."""
    return F.transform(
        values,
        lambda x: F.least(F.lit(255), F.greatest(F.lit(0), F.floor((x * std + mean) * 255 + 0.5).cast("int"))),
    )


def to_vector(values: Column) -> Column:
    """A pixel array as an MLlib dense vector, for MLlib estimators."""
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(values)


def from_vector(vector: Column) -> Column:
    """An MLlib vector back to ``array<double>``."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(vector)


def resize_udf(out_h: int = 32, out_w: int = 32):
    """Pandas UDF ``(pixels, height, width, channels) -> array<int>`` resizing each image to ``out_h x out_w``."""

    def resize(pixels: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
        out = []
        for px, h, w, c in zip(pixels, height, width, channels):
            if px is None or pd.isna(h):
                out.append(None)
                continue
            out.append(resize_image(np.asarray(px), int(h), int(w), int(c), out_h, out_w))
        return pd.Series(out)

    return in_pieces(resize, T.ArrayType(T.IntegerType()))
