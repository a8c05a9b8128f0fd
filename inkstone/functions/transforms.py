"""Composable image transforms over a table of images ``values, height, width, channels`` (flat HWC).

A chain applies its transforms left to right; the empty chain is the identity. Built-in transforms are Spark
expressions; ``UserTransform`` wraps any Python function from an ``H x W`` (or ``H x W x C``) NumPy array to
an array and runs it on the executors in Arrow batches, updating the shape columns from its result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstone.functions.pixels import in_pieces, normalize, resize_udf

IMAGE_COLUMNS = ("values", "height", "width", "channels")


class Normalize:
    """``(x / scale - mean[c % len(mean)]) / std[c % len(std)]`` per channel; 2-D or 1 or 3 channels only."""

    def __init__(self, mean, std, scale: float = 255.0):
        self.mean = tuple(mean) if isinstance(mean, (list, tuple)) else (mean,)
        self.std = tuple(std) if isinstance(std, (list, tuple)) else (std,)
        self.scale = scale
        normalize(F.col("values"), F.lit(1), self.mean, self.std, scale)  # validates the constants now

    def apply(self, df: DataFrame) -> DataFrame:
        ok = F.col("channels").isin(1, 3)
        values = normalize(F.col("values"), F.col("channels"), self.mean, self.std, self.scale)
        return df.withColumn(
            "values", F.when(ok, values).otherwise(F.raise_error(F.lit("Normalize takes 1 or 3 channels")))
        )


class Resize:
    """Bicubic resize of every channel to ``height x width``."""

    def __init__(self, height: int, width: int):
        self.height, self.width = height, width

    def apply(self, df: DataFrame) -> DataFrame:
        resize = resize_udf(self.height, self.width)
        return df.withColumn(
            "values", resize(F.col("values"), F.col("height"), F.col("width"), F.col("channels")).cast("array<double>")
        ).withColumn("height", F.lit(self.height)).withColumn("width", F.lit(self.width))


_IMAGE = T.StructType(
    [
        T.StructField("values", T.ArrayType(T.DoubleType())),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
    ]
)


class UserTransform:
    """Any function ``ndarray -> ndarray``; 2-D input for one channel, ``H x W x C`` otherwise."""

    def __init__(self, fn: Callable[[np.ndarray], np.ndarray]):
        self.fn = fn

    def apply(self, df: DataFrame) -> DataFrame:
        fn = self.fn

        def run(values: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.DataFrame:
            out_v, out_h, out_w, out_c = [], [], [], []
            for v, h, w, c in zip(values, height, width, channels):
                img = np.asarray(v, dtype=np.float64).reshape(int(h), int(w), int(c))
                res = np.asarray(fn(img[:, :, 0] if c == 1 else img), dtype=np.float64)
                res3 = res[:, :, None] if res.ndim == 2 else res
                out_v.append(res3.reshape(-1))
                out_h.append(res3.shape[0])
                out_w.append(res3.shape[1])
                out_c.append(res3.shape[2])
            return pd.DataFrame({"values": out_v, "height": out_h, "width": out_w, "channels": out_c})

        cols = [c for c in df.columns if c not in IMAGE_COLUMNS]
        r = df.select(*cols, in_pieces(run, _IMAGE)(*[F.col(c) for c in IMAGE_COLUMNS]).alias("_img"))
        return r.select(*cols, *[F.col(f"_img.{c}").alias(c) for c in IMAGE_COLUMNS])


class Transforms:
    """A left-to-right chain of transforms."""

    def __init__(self, transforms: Sequence = ()):
        self.transforms = list(transforms)

    def apply(self, df: DataFrame) -> DataFrame:
        for t in self.transforms:
            df = df.transform(t.apply)
        return df
