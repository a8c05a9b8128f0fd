"""Zstandard compression against a raw-content dictionary, as a measure of how near a text is to the dictionary's."""

from __future__ import annotations

from collections.abc import Callable

import zstandard


def compressed_length(dictionary: bytes, min_match: int) -> Callable[[bytes], int]:
    """A function that gives the length in bytes of what it is handed, compressed with ``dictionary`` at hand.

    ``min_match`` is the shortest repeat in bytes that the compressor looks for.
    """
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, min_match=min_match, strategy=zstandard.STRATEGY_BTOPT, window_log=17, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False, write_dict_id=False, write_checksum=False,
    )
    data.precompute_compress(compression_params=settings)
    compress = zstandard.ZstdCompressor(dict_data=data, compression_params=settings).compress
    return lambda content: len(compress(content))
