"""Decode 8-bit PNG bytes to a pixel array with zlib and NumPy (the per-row helper behind image decoding).

Supported: bit depth 8, colour types gray (1 channel), RGB (3), gray+alpha (2) and RGBA (4), no interlacing,
all five row filters. Anything else, and any file that is empty, cut off or fails a CRC, is reported with a
reason instead of pixels.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Channels per PNG colour type: 0 gray, 2 RGB, 4 gray+alpha, 6 RGBA.
CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


class PngError(ValueError):
    pass


#: Pixel values whose filters are undone together; bounds the memory of a batch.
VALUES_AT_ONCE = 16_000_000


def undo_filters(rows: np.ndarray, channels: int) -> np.ndarray:
    """Pixels ``(image, height * width * channels)`` of images of one shape from their filtered rows.

    ``rows`` is ``(image, height, 1 + width * channels)``, each row led by its filter type. A pixel needs those to its
    left, above and above left, so all pixels of one diagonal of all images are undone at once.
    """
    images, height, stride = rows.shape
    width = (stride - 1) // channels
    kinds = rows[:, :, :1].astype(np.int16)
    filtered = rows[:, :, 1:].reshape(images, height * width, channels)
    # One row and one column of zeros stand before the image.
    out = np.zeros((images, (height + 1) * (width + 1), channels), dtype=np.int16)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        count = min(height, diagonal + 1) - top
        first = (top + 1) * (width + 1) + diagonal - top + 1

        def along(start: int) -> np.ndarray:
            return out[:, start : start + (count - 1) * width + 1 : width]

        left, up, corner = along(first - 1), along(first - width - 1), along(first - width - 2)
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where(
            (to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner)
        )
        guess = np.choose(kinds[:, top : top + count], [np.int16(0), left, up, (left + up) >> 1, nearest])
        start, step = top * width + diagonal - top, max(1, width - 1)
        along(first)[:] = (filtered[:, start : start + (count - 1) * step + 1 : step] + guess) & 255
    pixels = out.reshape(images, height + 1, width + 1, channels)[:, 1:, 1:]
    return pixels.astype(np.uint8).reshape(images, -1)


def decode_pngs(files: Iterable[bytes | None]) -> list[tuple[int, int, int, np.ndarray] | PngError]:
    """:func:`decode_png` of each file, with the error in place of an image that does not decode."""
    found: list = []
    filtered = defaultdict(list)
    for number, data in enumerate(files):
        try:
            channels, rows = read_rows(data)
        except PngError as error:
            found.append(error)
            continue
        height, width = rows.shape[0], (rows.shape[1] - 1) // channels
        found.append((height, width, channels, rows[:, 1:].reshape(-1)))
        if rows[:, 0].any():
            filtered[height, width, channels].append((number, rows))
    for (height, width, channels), images in filtered.items():
        together = max(1, VALUES_AT_ONCE // (height * width * channels))
        for start in range(0, len(images), together):
            numbers, rows = zip(*images[start : start + together])
            for number, pixels in zip(numbers, undo_filters(np.stack(rows), channels)):
                found[number] = (height, width, channels, pixels)
    return found


def decode_png(data: bytes | None) -> tuple[int, int, int, np.ndarray]:
    """``(height, width, channels, pixels)`` with pixels row-major, channels innermost; raises ``PngError``."""
    (image,) = decode_pngs([data])
    if isinstance(image, PngError):
        raise image
    return image


def read_rows(data: bytes | None) -> tuple[int, np.ndarray]:
    """The channels of a file and its rows, each led by its filter type; raises ``PngError``."""
    if not data:
        raise PngError("empty")
    if not data.startswith(SIGNATURE):
        raise PngError("not_png")
    pos = len(SIGNATURE)
    header = None
    idat = []
    ended = False
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        end = pos + 8 + length
        if end + 4 > len(data):
            raise PngError("truncated")
        body = data[pos + 8 : end]
        (crc,) = struct.unpack(">I", data[end : end + 4])
        if zlib.crc32(kind + body) != crc:
            raise PngError("crc")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos = end + 4
    if header is None or not ended:
        raise PngError("truncated")
    width, height, depth, colour, compression, filtering, interlace = header
    if depth != 8 or colour not in CHANNELS or compression or filtering or interlace:
        raise PngError("unsupported")
    if width == 0 or height == 0:
        raise PngError("size")
    channels = CHANNELS[colour]
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise PngError("deflate") from exc
    if len(raw) != height * (width * channels + 1):
        raise PngError("size")
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, -1)
    if rows[:, 0].max() > 4:
        raise PngError("filter")
    return channels, rows
