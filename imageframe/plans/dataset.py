"""Image preparation jobs and the model-ready sample table.

The sample table (``line_id, split, label, file_id, shape, data``) is the
input of feature, scoring and training jobs.  It is built from the clean
manifest and the image listing: each file is decoded,
converted to gray, center-cropped, resized to 32x32 by cubic convolution,
rounded once, clamped and scaled to [0, 1].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.operators import prepare
from imageframe.plans.ingest import load_clean_manifest
from imageframe.session import fresh_dir
from imageframe.sources.images import is_decodable, link_manifest, named_files, relative_path
from imageframe.sources.manifest import clean_manifest
from imageframe.sources.snapshots import commit_snapshot, latest_snapshot
from imageframe.sources.tables import read_table, write_table

SAMPLE_COLUMNS = ["line_id", "split", "label", "file_id", "shape", "data"]
SAMPLE_SCHEMA = "line_id bigint, label int, file_id bigint, shape array<int>, data array<double>, digest string, split string"


def gray_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable image as one 8-bit gray channel."""
    return prepare.gray_images(read_table(spark, data_dir, "image_files"))


def center_crop_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The central 64x64 window of every gray image, clamped to the image."""
    return prepare.center_crop_images(read_table(spark, data_dir, "image_files"), 64)


def bicubic_resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gray image resampled to 32x32 without cropping."""
    return prepare.bicubic_resize_images(read_table(spark, data_dir, "image_files"))


def gray_image_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gray image pooled at its own size by 2x2 maxima with strides 1 and 2."""
    return prepare.pool_images(read_table(spark, data_dir, "image_files"), 2, (1, 2))


def channel_layout_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour images reordered from interleaved HWC bytes to planar CHW values."""
    return prepare.channel_layout_convert(read_table(spark, data_dir, "image_files"))


def sample_table(spark: SparkSession, data_dir: str, crop: int, splits: Sequence[str] | None = None) -> DataFrame:
    """Model-ready samples with the given center crop (not written), of all or some splits."""
    return prepare.build_samples(*named_images(spark, data_dir, splits), crop)


def named_images(
    spark: SparkSession, data_dir: str, splits: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """The clean manifest, of all or some splits, and the files to decode for it."""
    manifest, files = load_clean_manifest(spark, data_dir), read_table(spark, data_dir, "image_files")
    if splits:
        manifest = manifest.filter(F.col("split").isin(*splits))
        files = named_files(files, manifest)
    return manifest, files


def _written(df: DataFrame, label: str) -> DataFrame:
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, fresh_dir(spark, label)))


def _digest(crop: int) -> Column:
    """What a prepared image was made from: the crop, and the shape and pixels of the file."""
    img = F.col("image")
    return F.concat_ws(":", F.lit(crop), img.height, img.width, img.nChannels, F.sha2(img.data, 256)).alias("digest")


def _commit(samples: DataFrame, linked: DataFrame, out_dir: str) -> DataFrame:
    spark = samples.sparkSession
    unusable = linked.filter(F.col("status") != "ok").select("line_id", "split", "path", "label", "file_id", "status")
    commit_snapshot(spark, unusable, f"{out_dir}/sample_quarantine")
    commit_snapshot(spark, samples.select(*SAMPLE_COLUMNS, "digest"), f"{out_dir}/samples", partition_by=["split"])
    return read_samples(spark, out_dir)


def read_samples(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The sample table of a dataset folder as last committed, or None before that."""
    samples = latest_snapshot(spark, f"{out_dir}/samples", SAMPLE_SCHEMA)
    return None if samples is None else samples.select(*SAMPLE_COLUMNS)


def build_dataset(
    spark: SparkSession, lines: DataFrame, files: DataFrame, crop: int, out_dir: str
) -> DataFrame:
    """Write the sample table partitioned by split, and the quarantine of unusable rows.

    The quarantine holds manifest rows whose image is missing or undecodable.
    Both are committed as new snapshots under ``out_dir`` (see
    ``imageframe.sources.snapshots``), so a rerun replaces what an earlier or
    stopped run left there.  Full-size pixels are read once.  Returns the
    sample table read back.
    """
    images = _written(prepare.prepared_files(files, crop, _digest(crop)), "prepared-images")
    linked = link_manifest(clean_manifest(lines), images, "digest", "pix")
    usable = linked.filter(F.col("status") == "ok").select("line_id", "split", "label", "file_id", "digest", "pix")
    return _commit(prepare.as_samples(usable), linked, out_dir)


def _build(spark: SparkSession, data_dir: str, crop: int, out_dir: str | None) -> DataFrame:
    lines, files = (read_table(spark, data_dir, name) for name in ("manifest_lines", "image_files"))
    return build_dataset(spark, lines, files, crop, out_dir or fresh_dir(spark, f"samples-crop{crop}"))


def dataset_build_crop64(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the sample table with a 64 center crop, in ``out_dir`` or a new folder."""
    return _build(spark, data_dir, 64, out_dir)


def dataset_build_crop256(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the sample table with a 256 center crop (smaller images keep their extent), in ``out_dir`` or a new folder."""
    return _build(spark, data_dir, 256, out_dir)


def refresh_samples(
    spark: SparkSession, lines: DataFrame, files: DataFrame, out_dir: str, crop: int = 64
) -> DataFrame:
    """Bring the dataset that ``build_dataset`` wrote to ``out_dir`` up to date with the current inputs.

    Rows are merged by ``line_id``.  Where the named image has the same shape
    and pixels as before, its prepared image is carried over; only files that
    are new or changed are decoded.  Rows that no longer name a decodable
    image are dropped.  The result becomes visible only when fully written, so
    a stop midway changes nothing and a rerun gives the same content.
    """
    previous = latest_snapshot(spark, f"{out_dir}/samples", SAMPLE_SCHEMA)
    if previous is None:
        return build_dataset(spark, lines, files, crop, out_dir)
    img = F.col("image")
    catalog = files.select("file_id", relative_path(img.origin).alias("path"), is_decodable(img).alias("decodable"), _digest(crop))
    linked = link_manifest(clean_manifest(lines), _written(catalog, "image-digests"), "digest")
    usable = linked.filter(F.col("status") == "ok").drop("status")
    same = ["line_id", "digest"]
    known = previous.select(*same, "shape", "data").dropDuplicates(same)
    new = _written(usable.join(known, same, "left_anti"), "new-samples")
    pixels = prepare.prepared_files(named_files(files, new), crop, _digest(crop)).select("path", "digest", "pix")
    rebuilt = new.join(pixels.dropDuplicates(["path", "digest"]), ["path", "digest"]).drop("path")
    merged = usable.drop("path").join(known, same).unionByName(prepare.as_samples(rebuilt))
    return _commit(merged, linked, out_dir)
