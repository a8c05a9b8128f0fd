"""Layout of the glyph network's weights and of their chunked parameter table.

conv 3x3 pad 1 (1 to 32), ReLU, 2 x 2 max-pool; conv 3x3 pad 1 (32 to 64), ReLU, max-pool; flatten in
(channel, row, column) order; dense 4096 to 128, ReLU; dense 128 to 39.
"""

from __future__ import annotations

import math

# Weight tensors of the network, in order, with their shapes.
TENSORS = (
    ("conv1.weight", (32, 1, 3, 3)),
    ("conv1.bias", (32,)),
    ("conv2.weight", (64, 32, 3, 3)),
    ("conv2.bias", (64,)),
    ("fc1.weight", (128, 4096)),
    ("fc1.bias", (128,)),
    ("fc2.weight", (39, 128)),
    ("fc2.bias", (39,)),
)

# Each stored chunk holds this many consecutive row-major weights of one tensor (the last chunk holds the rest).
CHUNK_SIZE = 8192


def tensor_size(shape) -> int:
    return int(math.prod(shape))


def parameter_count(tensors=TENSORS) -> int:
    return sum(tensor_size(shape) for _, shape in tensors)


def expected_chunks(tensors=TENSORS, chunk_size: int = CHUNK_SIZE) -> list[tuple[str, list[int], int, int]]:
    """``(tensor, shape, chunk, length)`` for every chunk a complete checkpoint holds."""
    rows = []
    for name, shape in tensors:
        size = tensor_size(shape)
        for c in range(math.ceil(size / chunk_size)):
            rows.append((name, list(shape), c, min(chunk_size, size - c * chunk_size)))
    return rows
