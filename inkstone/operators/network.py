"""The glyph network's arithmetic on one Arrow batch of images, in float64 NumPy.

This is the per-task helper behind the scoring and training jobs: Spark partitions the images and reduces the
gradients; here a batch of images goes forward (and backward) through
conv 3x3 pad 1 -> ReLU -> 2x2 max-pool -> conv 3x3 pad 1 -> ReLU -> max-pool -> flatten (C, H, W) -> dense ->
ReLU -> dense. A convolution is cross-correlation (no kernel flip) with zero padding; ReLU has slope 0 at 0 and
max-pool passes the gradient to the first maximum of each window.

Any object with the same three methods (``init_parameters``, ``forward``, ``loss_and_gradients``) and a
``tensors`` layout can stand in for ``GlyphCNN`` in the jobs.
"""

from __future__ import annotations

import threading

import numpy as np

from inkstone.functions.layout import TENSORS

Params = dict[str, np.ndarray]


class Scratch(threading.local):
    """Arrays that each call uses again: fresh memory for the im2col takes longer than the arithmetic on it."""

    def __init__(self):
        self.kept: dict[str, np.ndarray] = {}

    def array(self, name: str, shape: tuple[int, ...], dtype) -> np.ndarray:
        """An array with arbitrary values, valid until the next call with this name."""
        found = self.kept.get(name)
        if found is None or found.shape != shape or found.dtype != dtype:
            found = self.kept[name] = np.empty(shape, dtype=dtype)
        return found


SCRATCH = Scratch()


def conv_nhwc(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """3x3 convolution with zero padding 1 on ``x (B, H, W, C)`` -> ``(B, H, W, O)``; also returns the im2col.

    Activations stay channels-last and the channels of a neighbour lie together in the im2col, so it is copied in long
    runs; its column ``(u * 3 + v) * C + c`` matches weight ``w[o, c, u, v]``.
    """
    bsz, h, wd, c = x.shape
    o = w.shape[0]
    padded = np.pad(x, ((0, 0), (1, 1), (1, 1), (0, 0)))
    cols = np.empty((bsz, h, wd, 9, c), dtype=x.dtype)
    for u in range(3):
        for v in range(3):
            cols[..., u * 3 + v, :] = padded[:, u : u + h, v : v + wd, :]
    cols = cols.reshape(bsz * h * wd, 9 * c)
    out = cols @ w.transpose(2, 3, 1, 0).reshape(9 * c, o)
    out += b
    return out.reshape(bsz, h, wd, o), cols


def _windows(x: np.ndarray) -> np.ndarray:
    """The im2col of ``x (B, H, W, C)`` with the 4 places of each 2 x 2 window apart: ``(4 * B * H / 2 * W / 2, 9 * C)``."""
    bsz, h, wd, c = x.shape
    padded = np.zeros((bsz, h + 2, wd + 2, c), dtype=x.dtype)
    padded[:, 1:-1, 1:-1] = x
    near = np.lib.stride_tricks.sliding_window_view(padded, (3, 3), axis=(1, 2))  # (B, H, W, C, 3, 3)
    if c == 1:  # one value per neighbour: long runs only with the neighbours apart
        cols = SCRATCH.array("cols of one channel", (3, 3, 4, bsz, h // 2, wd // 2), x.dtype)
        for place in range(4):
            cols[:, :, place] = near[:, place // 2 :: 2, place % 2 :: 2, 0].transpose(3, 4, 0, 1, 2)
        return cols.reshape(9, -1).T
    cols = SCRATCH.array("cols", (4, bsz, h // 2, wd // 2, 3, 3, c), x.dtype)
    for place in range(4):
        cols[place] = near[:, place // 2 :: 2, place % 2 :: 2].transpose(0, 1, 2, 4, 5, 3)
    return cols.reshape(-1, 9 * c)


def conv_pool(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convolution as in :func:`conv_nhwc`, 2 x 2 max-pool with stride 2, then ReLU: ``(B, H / 2, W / 2, O)``.

    ReLU gives the same before and after a maximum, and there are four times fewer values after it. Also returns, per
    window, the place (0-3, in row-major order) of its first maximum.
    """
    bsz, h, wd, c = x.shape
    o = w.shape[0]
    z = SCRATCH.array(f"maps of {o}", (bsz * h * wd, o), x.dtype)
    np.matmul(_windows(x), w.transpose(2, 3, 1, 0).reshape(9 * c, o), out=z)
    z += b
    z = z.reshape(4, -1, o)
    top = np.maximum(np.maximum(z[0], z[1]), np.maximum(z[2], z[3]))
    # The first maximum comes after as many places as are below the top without a break.
    below = z[0] != top
    first = below.astype(np.int8)
    for place in (1, 2):
        below &= z[place] != top
        first += below
    return np.maximum(top, 0.0, out=top).reshape(bsz, h // 2, wd // 2, o), first


def conv_pool_backward(dout: np.ndarray, x: np.ndarray, out: np.ndarray, first: np.ndarray, w: np.ndarray, need_input: bool = True):
    """Gradients of weights, bias and, if needed, input ``x`` of :func:`conv_pool` from that of its output ``out``.

    Building the im2col again takes less time than keeping it, nine times the input, in memory.
    """
    bsz, h, wd, o = out.shape
    c = w.shape[1]
    d = (dout * (out > 0)).reshape(-1, o)
    dz = SCRATCH.array(f"maps of {o}", (4 * len(d), o), d.dtype).reshape(4, -1, o)
    for place in range(4):
        np.multiply(d, first == place, out=dz[place])
    dz = dz.reshape(-1, o)
    dw = (dz.T @ _windows(x)).reshape(o, 3, 3, c).transpose(0, 3, 1, 2)
    db = d.sum(axis=0)
    if not need_input:
        return dw, db, None
    dcols = SCRATCH.array("gradients of cols", (len(dz), 9 * c), d.dtype)
    dcols = np.matmul(dz, w.transpose(0, 2, 3, 1).reshape(o, 9 * c), out=dcols).reshape(4, bsz, h, wd, 9, c)
    dpad = np.zeros((bsz, 2 * h + 2, 2 * wd + 2, c), dtype=d.dtype)
    for place in range(4):
        for near in range(9):
            row, column = place // 2 + near // 3, place % 2 + near % 3
            dpad[:, row : row + 2 * h : 2, column : column + 2 * wd : 2] += dcols[place, ..., near, :]
    return dw, db, dpad[:, 1:-1, 1:-1, :]


def conv2d(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same convolution on ``x (B, C, H, W)`` -> ``(B, O, H, W)``."""
    out, cols = conv_nhwc(x.transpose(0, 2, 3, 1), w, b)
    return out.transpose(0, 3, 1, 2), cols


def log_softmax_parts(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    top = logits.max(axis=1, keepdims=True)
    shifted = logits - top
    lse = np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    return shifted, lse


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    shifted, lse = log_softmax_parts(logits)
    return lse[:, 0] - shifted[np.arange(len(labels)), labels]


#: Images that go through the convolutions together: few enough for their im2col to stay in a core's cache.
IMAGES_PER_PASS = 2


class GlyphCNN:
    """The 39-class glyph network on ``size x size`` single-channel inputs.

    ``dtype=np.float32`` halves the arithmetic cost at about 1e-6 relative error; the default float64 keeps
    results reproducible to the last digit. Gradients are always returned in float64.
    """

    tensors = TENSORS

    def __init__(self, size: int = 32, dtype=np.float64):
        self.size = size
        self.dtype = np.dtype(dtype)
        self._cast_cache: tuple[Params, Params] | None = None

    def __getstate__(self):
        return {"size": self.size, "dtype": self.dtype, "_cast_cache": None}

    def _cast(self, p: Params) -> Params:
        if self.dtype == np.float64:
            return p
        if self._cast_cache is None or self._cast_cache[0] is not p:
            self._cast_cache = (p, {k: np.asarray(v, dtype=self.dtype) for k, v in p.items()})
        return self._cast_cache[1]

    def init_parameters(self, seed: int) -> Params:
        """Uniform in +-1/sqrt(fan_in), drawn from a seeded generator per tensor."""
        params = {}
        for i, (name, shape) in enumerate(self.tensors):
            fan_in = int(np.prod(shape[1:])) if name.endswith(".weight") else int(np.prod(self.tensors[i - 1][1][1:]))
            bound = 1.0 / np.sqrt(fan_in)
            rng = np.random.default_rng([seed, i])
            params[name] = rng.uniform(-bound, bound, size=shape)
        return params

    def _forward(self, p: Params, x: np.ndarray, keep: bool = False):
        """Logits and what the backward pass needs; the convolutions' part of it only with ``keep``."""
        p = self._cast(p)
        x = np.asarray(x, dtype=self.dtype).reshape(-1, self.size, self.size, 1)
        blocks, p2 = [], np.empty((len(x), self.size // 4, self.size // 4, len(p["conv2.bias"])), dtype=self.dtype)
        for at in range(0, len(x), IMAGES_PER_PASS):
            images = x[at : at + IMAGES_PER_PASS]
            p1, i1 = conv_pool(images, p["conv1.weight"], p["conv1.bias"])
            p2[at : at + IMAGES_PER_PASS], i2 = conv_pool(p1, p["conv2.weight"], p["conv2.bias"])
            if keep:
                blocks.append((images, p1, i1, p2[at : at + IMAGES_PER_PASS], i2))
        f = p2.transpose(0, 3, 1, 2).reshape(len(x), -1)  # flatten in (channel, row, column) order
        h = f @ p["fc1.weight"].T + p["fc1.bias"]
        hr = np.maximum(h, 0.0)
        logits = hr @ p["fc2.weight"].T + p["fc2.bias"]
        return logits, (blocks, p2.shape, f, h, hr)

    def forward(self, p: Params, x: np.ndarray) -> np.ndarray:
        return self._forward(p, x)[0].astype(np.float64)

    def conv1_maps(self, p: Params, x: np.ndarray) -> np.ndarray:
        """First-layer convolution output before ReLU, ``(B, 32, size, size)``."""
        z1, _ = conv_nhwc(x.reshape(-1, self.size, self.size, 1), p["conv1.weight"], p["conv1.bias"])
        return z1.transpose(0, 3, 1, 2)

    def block1(self, p: Params, x: np.ndarray) -> np.ndarray:
        """conv1, ReLU, max-pool: ``(B, 32, size / 2, size / 2)``."""
        return conv_pool(x.reshape(-1, self.size, self.size, 1), p["conv1.weight"], p["conv1.bias"])[0].transpose(0, 3, 1, 2)

    def loss_and_gradients(self, p: Params, x: np.ndarray, labels: np.ndarray):
        """Logits, per-sample losses and the gradient of the *summed* loss for every tensor."""
        logits, (blocks, (bsz, ph, pw, pc), f, h, hr) = self._forward(p, x, keep=True)
        p = self._cast(p)
        shifted, lse = log_softmax_parts(logits)
        losses = lse[:, 0] - shifted[np.arange(len(labels)), labels]
        dlogits = np.exp(shifted - lse)
        dlogits[np.arange(len(labels)), labels] -= 1.0
        g = {"fc2.weight": dlogits.T @ hr, "fc2.bias": dlogits.sum(axis=0)}
        dh = (dlogits @ p["fc2.weight"]) * (h > 0)
        g["fc1.weight"] = dh.T @ f
        g["fc1.bias"] = dh.sum(axis=0)
        dp2 = (dh @ p["fc1.weight"]).reshape(bsz, pc, ph, pw).transpose(0, 2, 3, 1)
        g |= {name: np.zeros_like(p[name]) for name in ("conv1.weight", "conv1.bias", "conv2.weight", "conv2.bias")}
        for number, (images, p1, i1, out, i2) in enumerate(blocks):
            part = dp2[number * IMAGES_PER_PASS : (number + 1) * IMAGES_PER_PASS]
            dw2, db2, dp1 = conv_pool_backward(part, p1, out, i2, p["conv2.weight"])
            dw1, db1, _ = conv_pool_backward(dp1, images, p1, i1, p["conv1.weight"], need_input=False)
            for name, value in (("conv1.weight", dw1), ("conv1.bias", db1), ("conv2.weight", dw2), ("conv2.bias", db2)):
                g[name] += value
        g = {k: np.asarray(v, dtype=np.float64) for k, v in g.items()}
        return logits.astype(np.float64), losses.astype(np.float64), g


class SoftmaxRegression:
    """A one-layer model (``W x + b``) that plugs into the same jobs, as an example of a user model."""

    def __init__(self, inputs: int = 1024, classes: int = 39):
        self.inputs = inputs
        self.classes = classes
        self.tensors = (("dense.weight", (classes, inputs)), ("dense.bias", (classes,)))

    def init_parameters(self, seed: int) -> Params:
        rng = np.random.default_rng(seed)
        bound = 1.0 / np.sqrt(self.inputs)
        return {
            "dense.weight": rng.uniform(-bound, bound, size=(self.classes, self.inputs)),
            "dense.bias": rng.uniform(-bound, bound, size=(self.classes,)),
        }

    def forward(self, p: Params, x: np.ndarray) -> np.ndarray:
        return x.reshape(len(x), -1) @ p["dense.weight"].T + p["dense.bias"]

    def loss_and_gradients(self, p: Params, x: np.ndarray, labels: np.ndarray):
        x = x.reshape(len(x), -1)
        logits = self.forward(p, x)
        shifted, lse = log_softmax_parts(logits)
        losses = lse[:, 0] - shifted[np.arange(len(labels)), labels]
        d = np.exp(shifted - lse)
        d[np.arange(len(labels)), labels] -= 1.0
        return logits, losses, {"dense.weight": d.T @ x, "dense.bias": d.sum(axis=0)}


def adam(w, m, v, g, t: int, lr: float = 1e-3, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8):
    """One bias-corrected Adam step (Kingma and Ba, 2015) without weight decay."""
    m = beta1 * m + (1 - beta1) * g
    v = beta2 * v + (1 - beta2) * g * g
    w = w - lr * (m / (1 - beta1**t)) / (np.sqrt(v / (1 - beta2**t)) + eps)
    return w, m, v
