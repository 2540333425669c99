"""A small convolutional classifier in NumPy: forward pass, gradients and update rules.

These kernels run inside Spark tasks (scoring in ``mapInArrow``, training on
one bounded slice of batches per task); the driver only ever holds the
parameters, never samples.

Architecture, shared by all presets::

    1x32x32 -> conv5 -> 6x28x28 -> act -> pool2 -> 6x14x14
            -> conv5 -> 16x10x10 -> act -> pool2 -> 16x5x5 -> flatten 400 (CHW)
            -> dense h1 -> act -> dense h2 -> act -> dense 50 -> softmax

Convolution is cross-correlation, ``y[o,r,c] = b[o] + sum x[i,r+u,c+v] W[o,i,u,v]``;
dense layers compute ``x W + b`` with ``W`` shaped [in, out].  Pooling routes
the gradient to the first maximum of each tile in row-major order; the ReLU
slope at 0 is 0; the logistic derivative is ``s (1 - s)`` of its output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from imageframe.functions.kernels import sigmoid

#: Parameter names in network order, with their layer index.
PARAM_NAMES = (
    "conv1.weight", "conv1.bias", "conv2.weight", "conv2.bias",
    "fc1.weight", "fc1.bias", "fc2.weight", "fc2.bias", "fc3.weight", "fc3.bias",
)

#: Activation and dense widths of each preset.
PRESETS = {
    "wide_relu": ("relu", (128, 100, 50)),
    "wide_sigmoid": ("sigmoid", (128, 100, 50)),
    "classic_relu": ("relu", (120, 84, 50)),
}


def layer_of(name: str) -> int:
    return PARAM_NAMES.index(name) // 2


def preset_shapes(preset: str) -> dict[str, tuple[int, ...]]:
    """Expected shape of every parameter of a preset."""
    _, (h1, h2, k) = PRESETS[preset]
    return {
        "conv1.weight": (6, 1, 5, 5), "conv1.bias": (6,),
        "conv2.weight": (16, 6, 5, 5), "conv2.bias": (16,),
        "fc1.weight": (400, h1), "fc1.bias": (h1,),
        "fc2.weight": (h1, h2), "fc2.bias": (h2,),
        "fc3.weight": (h2, k), "fc3.bias": (k,),
    }


@dataclass
class Network:
    """Parameters of one preset, as float64 arrays keyed by name."""

    preset: str
    params: dict[str, np.ndarray]

    @property
    def activation(self) -> str:
        return PRESETS[self.preset][0]

    def copy(self) -> "Network":
        return Network(self.preset, {k: v.copy() for k, v in self.params.items()})


def init_network(preset: str, seed: int) -> Network:
    """He-normal weights (fan-in ``Cin*F*F`` for filters, ``D_in`` for dense), zero biases."""
    rng = np.random.default_rng(seed)
    params = {}
    for name, shape in preset_shapes(preset).items():
        if name.endswith(".bias"):
            params[name] = np.zeros(shape)
        else:
            fan_in = int(np.prod(shape[1:])) if name.startswith("conv") else shape[0]
            params[name] = rng.normal(0.0, np.sqrt(2.0 / fan_in), size=shape)
    return Network(preset, params)


def _act(z: np.ndarray, kind: str) -> np.ndarray:
    return np.maximum(z, 0.0) if kind == "relu" else sigmoid(z)


def _act_back(grad: np.ndarray, z: np.ndarray, a: np.ndarray, kind: str) -> np.ndarray:
    """Gradient through the activation: ReLU passes where z > 0; logistic scales by s(1 - s)."""
    return np.where(z > 0, grad, 0.0) if kind == "relu" else grad * a * (1.0 - a)


# Internally images are NHWC so every im2col matrix is one contiguous copy and
# no activation needs a transpose; the public layout stays CHW per sample.


def _im2col(x: np.ndarray, f: int) -> np.ndarray:
    """(n, h, w, c) -> (n*oh*ow, c*f*f) patches ordered (c, u, v) like W[o, c, u, v]."""
    win = np.lib.stride_tricks.sliding_window_view(x, (f, f), axis=(1, 2))  # n, oh, ow, c, f, f
    n, oh, ow = win.shape[:3]
    return win.reshape(n * oh * ow, -1)


def _conv_nhwc(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    o, c, f, _ = w.shape
    n, h, wd, _ = x.shape
    cols = _im2col(x, f)
    y = cols @ w.reshape(o, -1).T + b
    return y.reshape(n, h - f + 1, wd - f + 1, o), cols


def _pool_nhwc(a: np.ndarray) -> np.ndarray:
    n, h, w, c = a.shape
    oh, ow = h // 2 * 2, w // 2 * 2
    top = np.maximum(a[:, 0:oh:2, 0:ow:2, :], a[:, 0:oh:2, 1:ow:2, :])
    bottom = np.maximum(a[:, 1:oh:2, 0:ow:2, :], a[:, 1:oh:2, 1:ow:2, :])
    return np.maximum(top, bottom)


def _pool_backward_nhwc(a: np.ndarray, pooled: np.ndarray, grad: np.ndarray) -> np.ndarray:
    """Route each 2x2 tile's gradient to its first maximum in row-major order."""
    n, h, w, c = a.shape
    oh, ow = h // 2, w // 2
    tiles = a[:, : oh * 2, : ow * 2, :]
    if not tiles.flags.c_contiguous:
        tiles = np.ascontiguousarray(tiles)
    hit = tiles.reshape(n, oh, 2, ow, 2, c) == pooled[:, :, None, :, None, :]
    # Keep only the first hit of each tile: (0,0), (0,1), (1,0), (1,1).
    seen = hit[:, :, 0, :, 0, :].copy()
    for du, dv in ((0, 1), (1, 0), (1, 1)):
        cell = hit[:, :, du, :, dv, :]
        cell &= ~seen
        seen |= cell
    routed = (hit * grad[:, :, None, :, None, :]).reshape(n, oh * 2, ow * 2, c)
    if (oh * 2, ow * 2) == (h, w):
        return routed
    out = np.zeros_like(a)
    out[:, : oh * 2, : ow * 2, :] = routed
    return out


def _conv_input_grad(dz: np.ndarray, w: np.ndarray, shape: tuple[int, int, int, int]) -> np.ndarray:
    """Gradient of a valid cross-correlation with respect to its (n, h, w, c) input.

    ``dz`` is the output gradient as an (n*oh*ow, o) matrix; each filter tap
    (u, v) adds ``dz @ W[:, :, u, v]`` to the input window it read.
    """
    n, h, wd, c = shape
    f = w.shape[2]
    oh, ow = h - f + 1, wd - f + 1
    dx = np.zeros(shape)
    for u in range(f):
        for v in range(f):
            dx[:, u : u + oh, v : v + ow, :] += (dz @ w[:, :, u, v]).reshape(n, oh, ow, c)
    return dx


def _features(net: Network, x: np.ndarray, cache: dict | None = None) -> np.ndarray:
    p = net.params
    kind = net.activation
    xh = np.ascontiguousarray(x.transpose(0, 2, 3, 1))
    z1, cols1 = _conv_nhwc(xh, p["conv1.weight"], p["conv1.bias"])
    a1 = _act(z1, kind)
    p1 = _pool_nhwc(a1)
    z2, cols2 = _conv_nhwc(p1, p["conv2.weight"], p["conv2.bias"])
    a2 = _act(z2, kind)
    p2 = _pool_nhwc(a2)
    f = np.ascontiguousarray(p2.transpose(0, 3, 1, 2)).reshape(x.shape[0], -1)
    if cache is not None:
        cache.update(z1=z1, a1=a1, p1=p1, cols1=cols1, z2=z2, a2=a2, p2=p2, cols2=cols2)
    return f


def trunk(net: Network, x: np.ndarray) -> np.ndarray:
    """Convolutional trunk: (n, 1, 32, 32) -> (n, 400) features, channel-major."""
    return _features(net, x)


def logits(net: Network, x: np.ndarray) -> np.ndarray:
    """Class scores before softmax for a batch (n, 1, 32, 32)."""
    p = net.params
    kind = net.activation
    f = _features(net, x)
    h1 = _act(f @ p["fc1.weight"] + p["fc1.bias"], kind)
    h2 = _act(h1 @ p["fc2.weight"] + p["fc2.bias"], kind)
    return h2 @ p["fc3.weight"] + p["fc3.bias"]


def cross_entropy(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean cross-entropy of a batch's class scores, and their softmax probabilities."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    log_norm = np.log(np.exp(shifted).sum(axis=1))
    loss = float(-(shifted[np.arange(len(scores)), labels] - log_norm).mean())
    return loss, np.exp(shifted - log_norm[:, None])


def loss_and_gradients(
    net: Network, x: np.ndarray, labels: np.ndarray, reduction: str = "mean"
) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
    """Mean cross-entropy of a batch, its parameter gradients and the softmax probabilities.

    ``reduction`` ``mean`` gives the gradient of the mean loss; ``sum`` the
    sum of the per-row gradients (the logged loss is the mean either way).
    """
    p = net.params
    kind = net.activation
    n = x.shape[0]
    c = {}
    f = _features(net, x, c)
    z3 = f @ p["fc1.weight"] + p["fc1.bias"]
    a3 = _act(z3, kind)
    z4 = a3 @ p["fc2.weight"] + p["fc2.bias"]
    a4 = _act(z4, kind)
    loss, prob = cross_entropy(a4 @ p["fc3.weight"] + p["fc3.bias"], labels)
    d5 = prob.copy()
    d5[np.arange(n), labels] -= 1.0
    if reduction == "mean":
        d5 /= n
    g = {}
    g["fc3.weight"] = a4.T @ d5
    g["fc3.bias"] = d5.sum(axis=0)
    d4 = _act_back(d5 @ p["fc3.weight"].T, z4, a4, kind)
    g["fc2.weight"] = a3.T @ d4
    g["fc2.bias"] = d4.sum(axis=0)
    d3 = _act_back(d4 @ p["fc2.weight"].T, z3, a3, kind)
    g["fc1.weight"] = f.T @ d3
    g["fc1.bias"] = d3.sum(axis=0)
    p2 = c["p2"]
    dp2 = (d3 @ p["fc1.weight"].T).reshape(n, p2.shape[3], p2.shape[1], p2.shape[2])
    dp2 = dp2.transpose(0, 2, 3, 1)
    dz2 = _act_back(_pool_backward_nhwc(c["a2"], p2, dp2), c["z2"], c["a2"], kind)
    w2 = p["conv2.weight"]
    dz2m = dz2.reshape(-1, w2.shape[0])
    g["conv2.weight"] = (dz2m.T @ c["cols2"]).reshape(w2.shape)
    g["conv2.bias"] = dz2m.sum(axis=0)
    dp1 = _conv_input_grad(dz2m, w2, c["p1"].shape)
    dz1 = _act_back(_pool_backward_nhwc(c["a1"], c["p1"], dp1), c["z1"], c["a1"], kind)
    w1 = p["conv1.weight"]
    dz1m = dz1.reshape(-1, w1.shape[0])
    g["conv1.weight"] = (dz1m.T @ c["cols1"]).reshape(w1.shape)
    g["conv1.bias"] = dz1m.sum(axis=0)
    return loss, g, prob


# ------------------------------------------------------------------ update rules


@dataclass
class UpdateRule:
    """One of the update rules, with its settings.

    * ``sgd``:              ``w -= lr g + reg w``
    * ``ema_momentum``:     ``v = rho v + (1 - rho) g``; ``w -= lr v + reg w``
    * ``momentum``:         ``v = mu v + g``; ``w -= lr v``
    * ``decayed_momentum``: ``v = mu v - g lr / (1 + decay t)``; ``w += v``

    ``reg`` is not scaled by the learning rate; ``t`` counts steps from 0.
    """

    kind: str
    lr: float
    momentum: float = 0.9
    reg: float = 0.0
    decay: float = 0.0

    def step(self, params: dict, grads: dict, velocity: dict, t: int) -> None:
        for name, g in grads.items():
            w = params[name]
            if self.kind == "sgd":
                w -= self.lr * g + self.reg * w
                continue
            v = velocity.get(name)
            if v is None:
                v = velocity[name] = np.zeros_like(w)
            if self.kind == "ema_momentum":
                v *= self.momentum
                v += (1.0 - self.momentum) * g
                w -= self.lr * v + self.reg * w
            elif self.kind == "momentum":
                v *= self.momentum
                v += g
                w -= self.lr * v
            elif self.kind == "decayed_momentum":
                v *= self.momentum
                v -= g * self.lr / (1.0 + self.decay * t)
                w += v
            else:
                raise ValueError(f"unknown update rule {self.kind!r}")
