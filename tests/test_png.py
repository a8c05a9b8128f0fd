"""PNG decoding: every filter type, every colour type, and broken files."""

import struct
import zlib

import numpy as np
import pytest

from inkstone.functions.png import PngError, decode_png, decode_pngs
from inkstone.functions.png_write import gray_png


def chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def encode(img: np.ndarray, colour: int, filters) -> bytes:
    """A PNG written with a chosen filter per row (the encoder side of the five filters)."""
    h, w = img.shape[:2]
    ch = img.shape[2] if img.ndim == 3 else 1
    rows = img.reshape(h, w * ch).astype(np.int32)
    raw = b""
    prev = np.zeros(w * ch, dtype=np.int32)
    for y in range(h):
        f = filters[y % len(filters)]
        line = rows[y]
        out = np.zeros_like(line)
        for x in range(w * ch):
            a = line[x - ch] if x >= ch else 0
            b = prev[x]
            c = prev[x - ch] if x >= ch else 0
            pred = [0, a, b, (a + b) // 2, paeth(a, b, c)][f]
            out[x] = (line[x] - pred) % 256
        raw += bytes([f]) + bytes(out.astype(np.uint8))
        prev = line
    header = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("colour,channels", [(0, 1), (2, 3), (4, 2), (6, 4)])
def test_all_filters_and_colour_types(colour, channels):
    rng = np.random.default_rng(colour)
    img = rng.integers(0, 256, size=(5, 7, channels)).astype(np.uint8)
    data = encode(img if channels > 1 else img[:, :, 0], colour, [0, 1, 2, 3, 4])
    h, w, c, px = decode_png(data)
    assert (h, w, c) == (5, 7, channels)
    assert np.array_equal(px, img.reshape(-1))


def test_writer_round_trip():
    img = (np.arange(32 * 32) % 256).astype(np.uint8)
    h, w, c, px = decode_png(gray_png(img, 32, 32))
    assert (h, w, c) == (32, 32, 1) and np.array_equal(px, img)


@pytest.mark.parametrize(
    "data,reason",
    [
        (b"", "empty"),
        (b"hello, this is a text note", "not_png"),  # made up for the test: a sidecar text file
    ],
)
def test_not_images(data, reason):
    with pytest.raises(PngError, match=reason):
        decode_png(data)


def test_truncated_and_corrupt():
    good = gray_png(np.zeros(16, dtype=np.uint8), 4, 4)
    with pytest.raises(PngError):
        decode_png(good[: len(good) // 2])
    broken = bytearray(good)
    broken[40] ^= 0xFF  # made up for the test: a flipped byte inside IDAT
    with pytest.raises(PngError):
        decode_png(bytes(broken))


def test_a_batch_of_mixed_files_decodes_like_each_alone():
    rng = np.random.default_rng(8)
    shapes = [(5, 7, 3), (5, 7, 3), (1, 1, 1), (6, 1, 1), (1, 6, 4), (5, 7, 3)]
    colours = {1: 0, 3: 2, 4: 6}
    images = [rng.integers(0, 256, size=s).astype(np.uint8) for s in shapes]
    filters = [[4, 3, 2], [0], [4], [3, 4], [1], [2, 1, 4, 3, 0]]
    files = [encode(i[:, :, 0] if i.shape[2] == 1 else i, colours[i.shape[2]], f) for i, f in zip(images, filters)]
    found = decode_pngs([*files[:3], b"", *files[3:]])
    assert isinstance(found.pop(3), PngError)
    for image, (*shape, pixels) in zip(images, found):
        assert tuple(shape) == image.shape and np.array_equal(pixels, image.reshape(-1))
