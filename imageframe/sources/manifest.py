"""Manifest files: headerless ``<relative path> <label>`` lines, one file set per split.

The parse is a projection of built-in string expressions, so it runs inside
whole-stage code generation and needs no shuffle.  Rules:

* drop one trailing carriage return, then leading and trailing white space;
* an empty line is skipped (neither a sample nor an error);
* the rest must split into exactly two fields on runs of spaces or tabs,
  else the line is rejected with reason ``fields``;
* the label must be ASCII digits (leading zeros allowed) with value in
  ``0..n_classes-1``, else reason ``label``;
* one leading ``./`` is removed from the path; otherwise the path is kept
  byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

N_CLASSES = 50

_WS = "[ \\t\\n\\r\\f\\u000B]"

MANIFEST_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def _parsed_fields(line: Column, n_classes: int) -> tuple[Column, Column, Column, Column]:
    body = F.regexp_replace(F.regexp_replace(line, "\\r\\z", ""), f"^{_WS}+|{_WS}+\\z", "")
    fields = F.split(body, "[ \\t]+")
    n_fields = F.when(body == "", F.lit(0)).otherwise(F.size(fields))
    raw_label = fields.getItem(1)
    digits = raw_label.rlike("^[0-9]+\\z")
    stripped = F.regexp_replace(raw_label, "^0+(?=[0-9])", "")
    value = F.when(digits & (F.length(stripped) <= 9), stripped.cast("int"))
    ok_label = value.isNotNull() & (value >= 0) & (value < n_classes)
    reason = (
        F.when(n_fields == 0, F.lit("empty"))
        .when(n_fields != 2, F.lit("fields"))
        .when(~ok_label, F.lit("label"))
    )
    path = F.regexp_replace(fields.getItem(0), "^\\./", "")
    return body, path, value, reason


def parse_manifest_lines(lines: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Add ``path``, ``label`` and ``reason`` (null for a usable line) to raw manifest lines."""
    _, path, value, reason = _parsed_fields(F.col("line"), n_classes)
    return lines.select(
        "*",
        reason.alias("reason"),
    ).select(
        "*",
        F.when(F.col("reason").isNull(), path).alias("path"),
        F.when(F.col("reason").isNull(), value).alias("label"),
    )


def clean_manifest(lines: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Usable manifest rows: ``line_id, split, source, line_no, path, label``."""
    return (
        parse_manifest_lines(lines, n_classes)
        .filter(F.col("reason").isNull())
        .select("line_id", "split", "source", "line_no", "path", "label")
    )


def quarantined_lines(lines: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Rejected non-empty lines, stored text kept as is, with the reason."""
    return (
        parse_manifest_lines(lines, n_classes)
        .filter(F.col("reason").isin("fields", "label"))
        .select("line_id", "split", "source", "line_no", "line", "reason")
    )


def read_manifest_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read headerless manifest text files given as ``{split: path or glob}``.

    Returns raw lines in the ``manifest_lines`` layout: the source file name
    comes from the file metadata, ``line_no`` from the line's position within
    its file, and ``line_id`` is derived from both so it is stable across runs.
    The position within a file is recovered with one window per file in scan
    order, so each manifest shard is numbered by one task; manifests come as
    shards of bounded size (``train-00003.txt``), which keeps that task small.
    """
    frames = []
    for split, path in paths.items():
        raw = (
            spark.read.format("text")
            .option("lineSep", "\n")
            .load(path)
            .select(
                F.col("value").alias("line"),
                F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_name").alias("file_name"),
                F.monotonically_increasing_id().alias("_pos"),
            )
        )
        w = Window.partitionBy("file_path").orderBy("_pos")
        frames.append(
            raw.select(
                F.lit(split).alias("split"),
                F.concat(F.lit(f"{split}/"), F.col("file_name")).alias("source"),
                (F.row_number().over(w) - 1).cast("int").alias("line_no"),
                "line",
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select(
        F.xxhash64("source", "line_no").alias("line_id"), "split", "source", "line_no", "line"
    )
