"""Image listings as Spark's image data source returns them, and their link to manifests.

An image row is ``image struct<origin, height, width, nChannels, mode, data>``
with 8-bit pixels row-major and channels interleaved in B,G,R(,A) order.
``origin`` is a percent-encoded file URI.  Cataloguing is a narrow projection;
linking manifest rows to files is one equi-join on the decoded relative path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: URI prefix of the image folder; paths in manifests are relative to it.
IMAGE_ROOT_URI = "file:///mnt/imgset/"

#: Most paths that are sent to every executor, some 10 MB.
MOST_PATHS = 100_000


def read_image_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Scan a folder with Spark's image source, keeping undecodable files as flagged rows.

    ``dropInvalid`` is off so a corrupt file becomes a row with height -1
    instead of vanishing; ``file_id`` is a stable hash of the origin.
    """
    images = (
        spark.read.format("image")
        .option("dropInvalid", False)
        .option("recursiveFileLookup", recursive)
        .load(path)
    )
    return images.select(F.xxhash64("image.origin").alias("file_id"), "image")


def relative_path(origin: Column, root_uri: str = IMAGE_ROOT_URI) -> Column:
    """Strip the image root from a file URI and decode percent-escapes as UTF-8.

    ``+`` is protected first because it means itself in a URI path (form
    decoding would turn it into a space).  Origins outside the root give null.
    """
    rest = F.substring(origin, len(root_uri) + 1, 1 << 30)
    decoded = F.try_url_decode(F.replace(rest, F.lit("+"), F.lit("%2B")))
    return F.when(origin.startswith(root_uri), decoded)


def is_decodable(image: Column) -> Column:
    """True when the shape is positive, channels are 1, 3 or 4 and the bytes fill the shape."""
    h, w, c = image.height, image.width, image.nChannels
    n_bytes = F.coalesce(F.octet_length(image.data), F.lit(0))
    return F.coalesce(
        (h > 0)
        & (w > 0)
        & c.isin(1, 3, 4)
        & (n_bytes.cast("bigint") == h.cast("bigint") * w.cast("bigint") * c.cast("bigint")),
        F.lit(False),
    )


def image_catalog(files: DataFrame, root_uri: str = IMAGE_ROOT_URI) -> DataFrame:
    """One row per file: relative path, shape, channel count, byte count and decodable flag.

    Pixel bytes are not carried, so Parquet column pruning reads only the
    struct's small fields when this is all a job needs.
    """
    img = F.col("image")
    return files.select(
        "file_id",
        relative_path(img.origin, root_uri).alias("path"),
        img.height.alias("height"),
        img.width.alias("width"),
        img.nChannels.alias("channels"),
        F.coalesce(F.octet_length(img.data), F.lit(0)).cast("bigint").alias("bytes"),
        is_decodable(img).alias("decodable"),
    )


def named_files(files: DataFrame, manifest: DataFrame, root_uri: str = IMAGE_ROOT_URI) -> DataFrame:
    """The files that ``manifest`` names, to save decoding others; all files if it names very many.

    The named paths go to every executor, so that no pixels are shuffled.
    Beyond ``MOST_PATHS`` they could be too large for that.
    """
    paths = manifest.select(F.col("path").alias("_named")).distinct()
    if paths.limit(MOST_PATHS + 1).count() > MOST_PATHS:
        return files
    return files.join(F.broadcast(paths), relative_path(F.col("image.origin"), root_uri) == F.col("_named"), "left_semi")


def link_manifest(manifest: DataFrame, catalog: DataFrame, *more: str) -> DataFrame:
    """Attach to each clean manifest row the file it names (exact, case-sensitive path match).

    ``status`` is ``ok``, ``undecodable`` or ``missing``.  Paths are unique
    among files, so the left join keeps one row per manifest row; repeated
    manifest lines keep their own ``line_id``.  Of the catalog only id, path,
    flag and the columns in ``more`` are shuffled.
    """
    files = catalog.filter(F.col("path").isNotNull()).select(
        F.col("path").alias("_file_path"), "file_id", "decodable", *more
    )
    joined = manifest.join(files, manifest["path"] == files["_file_path"], "left")
    status = (
        F.when(F.col("file_id").isNull(), F.lit("missing"))
        .when(F.col("decodable"), F.lit("ok"))
        .otherwise(F.lit("undecodable"))
    )
    return joined.select(
        "line_id", "split", "path", "label", "file_id", status.alias("status"), *more
    )
