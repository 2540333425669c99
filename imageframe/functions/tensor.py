"""Column expressions over flat tensors (``array`` columns in row-major order).

These are built-in array expressions, evaluated in the JVM without Python:
suitable for small fixed shapes (feature vectors, thumbnails).  Full-size
images go through the Arrow kernels in ``imageframe.operators.prepare``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from imageframe.functions.kernels import GRAY_WEIGHTS, crop_window


def center_crop_values(values: Column, height: int, width: int, size: int) -> Column:
    """Central ``size`` window of a flat (height, width) image, clamped to the image."""
    r0, r1 = crop_window(height, size)
    c0, c1 = crop_window(width, size)
    rows = F.sequence(F.lit(r0), F.lit(r1 - 1))
    return F.flatten(
        F.transform(rows, lambda r: F.slice(values, r * width + c0 + 1, c1 - c0))
    )


def gray_values(values: Column, n_pixels: int, channels: int) -> Column:
    """8-bit gray of interleaved B,G,R(,A) values: floor(0.299 R + 0.587 G + 0.114 B + 0.5)."""
    if channels == 1:
        return values
    wr, wg, wb = GRAY_WEIGHTS

    def pixel(i: Column) -> Column:
        b = F.element_at(values, (i * channels + 1).cast("int")).cast("double")
        g = F.element_at(values, (i * channels + 2).cast("int")).cast("double")
        r = F.element_at(values, (i * channels + 3).cast("int")).cast("double")
        return F.floor(F.lit(wr) * r + F.lit(wg) * g + F.lit(wb) * b + F.lit(0.5)).cast("int")

    return F.transform(F.sequence(F.lit(0), F.lit(n_pixels - 1)), pixel)


def hwc_to_chw_values(values: Column, height: int, width: int, channels: int) -> Column:
    """Interleaved HWC values reordered to planar CHW: out[k*h*w + p] = in[p*C + k]."""
    hw = height * width
    return F.transform(
        F.sequence(F.lit(0), F.lit(channels * hw - 1)),
        lambda j: F.element_at(values, ((j % hw) * channels + F.floor(j / hw) + 1).cast("int")),
    )


def scale_values(values: Column, divisor: float) -> Column:
    """Every value divided by ``divisor`` as double."""
    return F.transform(values, lambda x: x.cast("double") / F.lit(float(divisor)))
