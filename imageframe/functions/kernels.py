"""NumPy kernels applied to Arrow batches inside Spark tasks.

Nothing here touches Spark: each function maps arrays of one batch to arrays
of the same batch.  The operators in ``imageframe.operators`` call them from
``mapInArrow`` so the work runs on executors, vectorized per batch.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

#: Luma weights of the 8-bit gray conversion (ITU-R BT.601): R, G, B.
GRAY_WEIGHTS = (0.299, 0.587, 0.114)

#: Free parameter of the Keys (1981) cubic convolution kernel.
CUBIC_A = -0.75


# ----------------------------------------------------------------- Arrow helpers


def binary_values(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (uint8 values, int64 offsets) of a binary array, honouring slicing."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if pa.types.is_large_binary(arr.type):
        off_type = np.int64
    else:
        off_type = np.int32
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=off_type)[arr.offset : arr.offset + len(arr) + 1]
    values = (
        np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    )
    return values, offsets.astype(np.int64)


def list_array(rows: list[np.ndarray], value_type: pa.DataType) -> pa.Array:
    """Build a list<value_type> Arrow array from per-row NumPy vectors."""
    lengths = np.fromiter((len(r) for r in rows), dtype=np.int64, count=len(rows))
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    flat = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(flat, type=value_type)
    )


def fixed_list_array(mat: np.ndarray, value_type: pa.DataType) -> pa.Array:
    """Build a list<value_type> array from a 2-D matrix, one row per list."""
    n, k = mat.shape
    offsets = np.arange(0, (n + 1) * k, k, dtype=np.int32)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(mat.reshape(-1), type=value_type)
    )


def list_matrix(arr: pa.Array, width: int) -> np.ndarray:
    """View a list<double> column whose rows all have ``width`` values as an (n, width) matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(len(arr), width)


# ------------------------------------------------------------------ image kernels


def to_gray(pixels: np.ndarray, height: int, width: int, channels: int) -> np.ndarray:
    """8-bit gray image (height, width) from interleaved B,G,R(,A) bytes.

    One channel is copied.  Otherwise gray = floor(0.299 R + 0.587 G + 0.114 B + 0.5),
    summed in that order in double precision; alpha is ignored.
    """
    img = pixels.reshape(height, width, channels)
    if channels == 1:
        return img[:, :, 0].astype(np.int64)
    b = img[:, :, 0].astype(np.float64)
    g = img[:, :, 1].astype(np.float64)
    r = img[:, :, 2].astype(np.float64)
    wr, wg, wb = GRAY_WEIGHTS
    return np.floor(wr * r + wg * g + wb * b + 0.5).astype(np.int64)


def crop_window(n: int, size: int) -> tuple[int, int]:
    """Start and stop of a centered window of ``size`` on an axis of length ``n``, clamped."""
    return max(0, n // 2 - size // 2), min(n, n // 2 + size // 2)


def center_crop(img: np.ndarray, size: int) -> np.ndarray:
    """Central ``size`` x ``size`` window, clamped to the image (odd sizes lose one line)."""
    r0, r1 = crop_window(img.shape[0], size)
    c0, c1 = crop_window(img.shape[1], size)
    return img[r0:r1, c0:c1]


def pool_image(img: np.ndarray, size: int, stride: int) -> np.ndarray:
    """Maxima of the ``size`` x ``size`` tiles at every ``stride`` pixels of an 8-bit image.

    Tiles cut off at the bottom or right edge count too; ``stride`` is at most ``size``.
    """
    rows, cols = (-(-n // stride) for n in img.shape)
    # Zeros, the lowest pixel value, fill the tiles that reach past the edge.
    padded = np.zeros(((rows - 1) * stride + size, (cols - 1) * stride + size), img.dtype)
    padded[: img.shape[0], : img.shape[1]] = img
    down, right = (rows - 1) * stride + 1, (cols - 1) * stride + 1
    shifted = (padded[i : i + down : stride, j : j + right : stride] for i in range(size) for j in range(size))
    return functools.reduce(np.maximum, shifted)


def cubic_weight(t: np.ndarray, a: float = CUBIC_A) -> np.ndarray:
    """Keys cubic convolution kernel evaluated at distances ``t``."""
    t = np.abs(t)
    near = ((a + 2.0) * t - (a + 3.0)) * t * t + 1.0
    far = ((a * t - 5.0 * a) * t + 8.0 * a) * t - 4.0 * a
    return np.where(t <= 1.0, near, np.where(t < 2.0, far, 0.0))


_RESAMPLE_CACHE: dict[tuple[int, int], np.ndarray] = {}


def resample_matrix(n_in: int, n_out: int) -> np.ndarray:
    """(n_out, n_in) matrix of cubic convolution along one axis, borders replicated.

    Output index d samples x = (d + 0.5) n_in / n_out - 0.5 with taps
    floor(x)-1 .. floor(x)+2, indices clamped to the axis.
    """
    key = (n_in, n_out)
    mat = _RESAMPLE_CACHE.get(key)
    if mat is None:
        mat = np.zeros((n_out, n_in), dtype=np.float64)
        for d in range(n_out):
            x = (d + 0.5) * n_in / n_out - 0.5
            base = int(np.floor(x))
            for k in range(base - 1, base + 3):
                mat[d, min(max(k, 0), n_in - 1)] += cubic_weight(np.array(x - k))
        if len(_RESAMPLE_CACHE) < 4096:
            _RESAMPLE_CACHE[key] = mat
    return mat


def resize_cubic(img: np.ndarray, height: int = 32, width: int = 32) -> np.ndarray:
    """Separable cubic resize, rounded once with floor(v + 0.5) and clamped to 0..255."""
    rows = resample_matrix(img.shape[0], height)
    cols = resample_matrix(img.shape[1], width)
    out = rows @ img.astype(np.float64) @ cols.T
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.int64)


def hwc_to_chw(pixels: np.ndarray, height: int, width: int, channels: int) -> np.ndarray:
    """Interleaved height-width-channel values to planar channel-height-width order."""
    return pixels.reshape(height, width, channels).transpose(2, 0, 1).reshape(-1)


# --------------------------------------------------------------- tensor kernels


def conv2d(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Valid 2-D cross-correlation, stride 1: x (n, c, h, w), w (o, c, f, f) -> (n, o, h-f+1, w-f+1)."""
    n, c, h, wd = x.shape
    o, _, f, _ = w.shape
    oh, ow = h - f + 1, wd - f + 1
    s = x.strides
    patches = np.lib.stride_tricks.as_strided(
        x, shape=(n, c, oh, ow, f, f), strides=(s[0], s[1], s[2], s[3], s[2], s[3])
    )
    y = np.tensordot(patches, w, axes=([1, 4, 5], [1, 2, 3]))  # (n, oh, ow, o)
    return y.transpose(0, 3, 1, 2) + b.reshape(1, o, 1, 1)


def max_pool(x: np.ndarray, size: int = 2) -> np.ndarray:
    """Non-overlapping max pooling with stride = size; partial tiles are dropped."""
    n, c, h, w = x.shape
    oh, ow = h // size, w // size
    t = x[:, :, : oh * size, : ow * size].reshape(n, c, oh, size, ow, size)
    return t.max(axis=(3, 5))


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function without overflow for large arguments of either sign.

    With ``e = exp(-|x|)`` (never above 1) the value is ``1 / (1 + e)`` for
    ``x >= 0`` and ``e / (1 + e)`` otherwise: one exponential per element and
    full relative precision for tiny outputs.
    """
    x = np.asarray(x, dtype=np.float64)
    e = np.exp(-np.abs(x))
    r = 1.0 / (1.0 + e)
    return np.where(x >= 0, r, e * r)


def softmax(z: np.ndarray) -> np.ndarray:
    """Row softmax after subtracting the row maximum."""
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)
