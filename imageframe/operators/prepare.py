"""Preparing image tables: gray conversion, center crop, cubic resize, layout change.

Pixel work runs in ``mapInArrow`` over Arrow batches (NumPy per image), so it
is narrow: no shuffle, one pass over the image bytes, executors in parallel.
Full-size images stay as bytes until they are shrunk; the model-ready build
joins only the 1,024-byte prepared image to the manifest, and widens to
doubles after the join, which keeps the shuffle eight times smaller.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imageframe.functions import kernels as K
from imageframe.sources.images import IMAGE_ROOT_URI, is_decodable, link_manifest, relative_path

#: Rows handled per output Arrow batch; bounds the memory of one image slice.
SLICE_ROWS = 256

GRAY_SCHEMA = "file_id bigint, height int, width int, pixels array<int>"
RESIZED_SCHEMA = "file_id bigint, pixels array<int>"
LAYOUT_SCHEMA = "file_id bigint, shape array<int>, data array<int>"
POOLED_SCHEMA = "file_id bigint, stride int, height int, width int, pixels array<int>"
#: Columns that hold an image while it is decoded.
IMAGE_COLUMNS = ["h", "w", "c", "data"]


def decodable_images(files: DataFrame, *more: str) -> DataFrame:
    """Decodable rows of an image listing, flattened to ``file_id, h, w, c, data`` and the columns in ``more``."""
    img = F.col("image")
    return files.filter(is_decodable(img)).select(
        "file_id",
        img.height.alias("h"),
        img.width.alias("w"),
        img.nChannels.alias("c"),
        img.data.alias("data"),
        *more,
    )


def _images(batch: pa.RecordBatch):
    """Yield (file_id, gray image) for each row of a flattened image batch; no image where there are no pixels."""
    ids = batch.column("file_id").to_numpy()
    hs = batch.column("h").to_numpy()
    ws = batch.column("w").to_numpy()
    cs = batch.column("c").to_numpy()
    values, offsets = K.binary_values(batch.column("data"))
    for i in range(batch.num_rows):
        raw = values[offsets[i] : offsets[i + 1]]
        yield ids[i], K.to_gray(raw, int(hs[i]), int(ws[i]), int(cs[i])) if len(raw) else None


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _gray_batches(batches, crop: int | None):
    for batch in _sliced(batches):
        ids, hs, ws, rows = [], [], [], []
        for fid, img in _images(batch):
            if crop is not None:
                img = K.center_crop(img, crop)
            ids.append(fid)
            hs.append(img.shape[0])
            ws.append(img.shape[1])
            rows.append(img.reshape(-1))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(hs, pa.int32()),
                pa.array(ws, pa.int32()),
                K.list_array(rows, pa.int32()),
            ],
            names=["file_id", "height", "width", "pixels"],
        )


def gray_images(files: DataFrame) -> DataFrame:
    """One 8-bit gray channel per decodable image: ``file_id, height, width, pixels``."""
    return decodable_images(files).mapInArrow(lambda it: _gray_batches(it, None), GRAY_SCHEMA)


def center_crop_images(files: DataFrame, size: int = 64) -> DataFrame:
    """Central ``size`` window of every gray image, clamped to the image."""
    return decodable_images(files).mapInArrow(lambda it: _gray_batches(it, size), GRAY_SCHEMA)


def pool_images(files: DataFrame, size: int, strides: Sequence[int]) -> DataFrame:
    """Every gray image pooled by maxima at its own size, once for each stride; partial edge tiles count."""

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            images = [(fid, img.astype(np.uint8)) for fid, img in _images(batch)]
            for stride in strides:
                tiles = [K.pool_image(img, size, stride) for _, img in images]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([fid for fid, _ in images], pa.int64()),
                        pa.array([stride] * len(tiles), pa.int32()),
                        pa.array([t.shape[0] for t in tiles], pa.int32()),
                        pa.array([t.shape[1] for t in tiles], pa.int32()),
                        K.list_array([t.reshape(-1) for t in tiles], pa.int32()),
                    ],
                    names=["file_id", "stride", "height", "width", "pixels"],
                )

    return decodable_images(files).mapInArrow(pooled, POOLED_SCHEMA)


def _resize_batches(batches, crop: int | None, height: int, width: int, as_bytes: bool):
    for batch in _sliced(batches):
        ids, rows = [], []
        for fid, img in _images(batch):
            if img is None:
                rows.append(None)
                continue
            if crop is not None:
                img = K.center_crop(img, crop)
            ids.append(fid)
            rows.append(K.resize_cubic(img, height, width).reshape(-1))
        if as_bytes:
            col = pa.array([None if r is None else r.astype(np.uint8).tobytes() for r in rows], pa.binary())
            kept = [name for name in batch.schema.names if name not in IMAGE_COLUMNS]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), col], [*kept, "pix"])
        else:
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), K.list_array(rows, pa.int32())],
                ["file_id", "pixels"],
            )


def bicubic_resize_images(files: DataFrame, height: int = 32, width: int = 32) -> DataFrame:
    """Every gray image resampled to ``height`` x ``width`` by cubic convolution, no crop."""
    return decodable_images(files).mapInArrow(
        lambda it: _resize_batches(it, None, height, width, False), RESIZED_SCHEMA
    )


def prepared_pixels(files: DataFrame, crop: int, size: int = 32, more: Sequence[str] = ()) -> DataFrame:
    """Gray, center-cropped and resized 8-bit images as ``file_id``, the columns in ``more`` and ``pix`` (size*size bytes)."""
    return _as_pixels(decodable_images(files, *more), crop, size)


def _as_pixels(images: DataFrame, crop: int, size: int) -> DataFrame:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in images.drop(*IMAGE_COLUMNS).schema]
    return images.mapInArrow(lambda it: _resize_batches(it, crop, size, size, True), ", ".join([*kept, "pix binary"]))


def prepared_files(
    files: DataFrame, crop: int, *more: Column, size: int = 32, root_uri: str = IMAGE_ROOT_URI
) -> DataFrame:
    """Catalog and prepared images in one pass: ``file_id, path, decodable``, ``more`` and ``pix`` of every file.

    ``pix`` is null for undecodable files.  As the rest of a job needs only
    this table, it reads the full-size pixels once.
    """
    img, ok = F.col("image"), is_decodable(F.col("image"))
    shape = (F.when(ok, img[field]).otherwise(0).alias(name) for field, name in (("height", "h"), ("width", "w"), ("nChannels", "c")))
    return _as_pixels(
        files.select(
            "file_id", relative_path(img.origin, root_uri).alias("path"), ok.alias("decodable"), *more,
            *shape, F.when(ok, img.data).alias("data"),
        ),
        crop, size,
    )


def _layout_batches(batches):
    for batch in _sliced(batches):
        ids = batch.column("file_id").to_numpy()
        hs = batch.column("h").to_numpy()
        ws = batch.column("w").to_numpy()
        cs = batch.column("c").to_numpy()
        values, offsets = K.binary_values(batch.column("data"))
        shapes, rows = [], []
        for i in range(batch.num_rows):
            h, w, c = int(hs[i]), int(ws[i]), int(cs[i])
            raw = values[offsets[i] : offsets[i + 1]]
            rows.append(K.hwc_to_chw(raw, h, w, c).astype(np.int32))
            shapes.append(np.array([c, h, w], dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), K.list_array(shapes, pa.int32()), K.list_array(rows, pa.int32())],
            ["file_id", "shape", "data"],
        )


def channel_layout_convert(files: DataFrame) -> DataFrame:
    """Colour images (3 or 4 channels) from interleaved HWC bytes to planar CHW values."""
    colour = decodable_images(files).filter(F.col("c").isin(3, 4))
    return colour.mapInArrow(_layout_batches, LAYOUT_SCHEMA)


def _scale_batches(batches, divisor: float, n_values: int):
    for batch in _sliced(batches):
        values, offsets = K.binary_values(batch.column("pix"))
        mat = values[offsets[:-1, None] + np.arange(n_values)] / divisor
        cols = [batch.column(name) for name in batch.schema.names if name != "pix"]
        names = [name for name in batch.schema.names if name != "pix"]
        yield pa.RecordBatch.from_arrays(
            cols + [K.fixed_list_array(mat, pa.float64())], names + ["data"]
        )


def scale_pixels(df: DataFrame, size: int = 32, divisor: float = 255.0) -> DataFrame:
    """Widen the ``pix`` byte column to ``data array<double>`` divided by ``divisor``."""
    other = [f for f in df.schema.fields if f.name != "pix"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in other)
    schema = (schema + ", " if schema else "") + "data array<double>"
    return df.mapInArrow(lambda it: _scale_batches(it, divisor, size * size), schema)


def sample_pixels(
    manifest: DataFrame, files: DataFrame, crop: int, size: int = 32, root_uri: str = IMAGE_ROOT_URI
) -> DataFrame:
    """Clean manifest rows whose image can be decoded, with that image as 8-bit ``pix``.

    Columns ``line_id, split, label, file_id, pix``.  Each file is read and
    decoded once however many manifest rows name it, and only prepared images
    are shuffled; repeats of a manifest line keep their own rows.
    """
    linked = link_manifest(manifest, prepared_files(files, crop, size=size, root_uri=root_uri), "pix")
    return linked.filter(F.col("status") == "ok").select("line_id", "split", "label", "file_id", "pix")


def as_samples(pixels: DataFrame, size: int = 32, divisor: float = 255.0) -> DataFrame:
    """``pixels`` with ``shape`` and ``data``, the gray values row-major divided by ``divisor``, in place of ``pix``."""
    return scale_pixels(pixels, size, divisor).withColumn("shape", F.array(F.lit(1), F.lit(size), F.lit(size)))


def build_samples(
    manifest: DataFrame, files: DataFrame, crop: int, size: int = 32, root_uri: str = IMAGE_ROOT_URI
) -> DataFrame:
    """Model-ready samples: one row per clean manifest row whose image can be decoded.

    Columns ``line_id, split, label, file_id, shape, data``: ``data`` holds the
    ``size*size`` gray values row-major, cropped with ``crop``, resized, rounded
    once and scaled to [0, 1].
    """
    return as_samples(sample_pixels(manifest, files, crop, size, root_uri), size).select(
        "line_id", "split", "label", "file_id", "shape", "data"
    )
