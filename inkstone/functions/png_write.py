"""Encode 8-bit gray images as PNG bytes (zlib and NumPy), for image exports."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstone.functions.png import SIGNATURE


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def gray_png(pixels: np.ndarray, height: int, width: int) -> bytes:
    rows = np.asarray(pixels, dtype=np.uint8).reshape(height, width)
    raw = np.hstack([np.zeros((height, 1), dtype=np.uint8), rows]).tobytes()
    header = struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")


@F.pandas_udf(T.BinaryType())
def encode_gray_png(pixels: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
    return pd.Series([gray_png(p, int(h), int(w)) for p, h, w in zip(pixels, height, width)])
