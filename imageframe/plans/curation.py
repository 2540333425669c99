"""Jobs that find samples for people to check: near copies across splits and likely wrong labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.operators.curation import class_distances, near_copies, with_prints
from imageframe.operators.prepare import prepared_files, sample_pixels
from imageframe.plans.dataset import named_images
from imageframe.plans.ingest import HELD_OUT, N_CLASSES
from imageframe.session import fresh_dir
from imageframe.sources.images import link_manifest
from imageframe.sources.tables import write_table

CROP = 256


def near_copy_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out images that train images copy, even slightly changed and under another path.

    Returns each such held-out row with the number of train rows that copy it
    and the nearest one.  Writes the train rows that copy no held-out image.
    """
    out = fresh_dir(spark, "near-copies")
    samples = sample_pixels(*named_images(spark, data_dir), CROP)
    write_table(with_prints(samples), f"{out}/prints")
    rows = spark.read.parquet(f"{out}/prints").select("line_id", "split", "label", "file_id", "print")
    held_out, train = rows.filter(F.col("split").isin(*HELD_OUT)), rows.filter(F.col("split") == "train")
    copied, prints = near_copies(held_out, train)
    clean = train.join(prints, train["print"] == prints["other"], "left_anti")
    write_table(clean.select("line_id", "split", "label", "file_id"), f"{out}/clean-train")
    return copied.select("line_id", "split", "label", "n_copies", "distance", "copy_line_id", "copy_label")


def wrong_label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that look more like the mean image of another class than like that of their own.

    Brightness and contrast don't count.  Each file counts once in a class,
    and never in the mean it is compared with.
    """
    out = fresh_dir(spark, "wrong-labels")
    manifest, files = named_images(spark, data_dir)
    images = prepared_files(files, CROP)
    images = spark.read.schema(images.schema).parquet(write_table(images, f"{out}/images"))
    link = link_manifest(manifest, images).filter(F.col("status") == "ok").select("line_id", "split", "label", "file_id")
    labels = link.groupBy("file_id").agg(F.collect_set("label").alias("labels"))
    files = labels.join(images.select("file_id", "pix"), "file_id")
    files = spark.read.schema(files.schema).parquet(write_table(files, f"{out}/labelled"))
    rows = link.join(class_distances(files, N_CLASSES), "file_id")
    nearest = F.array_min(F.filter("distances", lambda x: ~F.isnan(x)))
    rows = rows.withColumn("distance", nearest).withColumn("label_distance", F.get("distances", "label"))
    return rows.filter(~F.isnan("label_distance") & (F.col("distance") < F.col("label_distance"))).select(
        "line_id", "split", "label", (F.array_position("distances", F.col("distance")) - 1).cast("int").alias("suggested_label"),
        "distance", "label_distance",
    )
