"""Ingest jobs: manifests, image catalog, manifest-to-file link and data-quality reports.

Each job reads its input tables from ``data_dir`` and returns a DataFrame.
Jobs whose purpose is to produce a table write it to a fresh folder under the
shared folder and return the table read back, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.session import fresh_dir
from imageframe.sources.images import image_catalog, link_manifest
from imageframe.sources.manifest import N_CLASSES, clean_manifest, quarantined_lines
from imageframe.sources.snapshots import commit_snapshot, latest_snapshot
from imageframe.sources.tables import read_table, write_table

SPLITS = ("train", "val", "test")
HELD_OUT = ("val", "test")

# DuckDB text of the manifest parse, shared by the reference SQL of the jobs below.
MANIFEST_PARSE_CTE = r"""
parsed_body AS (
  SELECT *, regexp_replace(regexp_replace(line, '\r\z', ''),
                           '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+\z', '', 'g') AS body
  FROM manifest_lines
), parsed_fields AS (
  SELECT *, CASE WHEN body = '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(body, '[ \t]+') END AS fields
  FROM parsed_body
), parsed AS (
  SELECT *,
    CASE WHEN len(fields) = 0 THEN 'empty'
         WHEN len(fields) <> 2 THEN 'fields'
         WHEN NOT regexp_full_match(fields[2], '[0-9]+') THEN 'label'
         WHEN length(ltrim(fields[2], '0')) > 9 THEN 'label'
         WHEN TRY_CAST(fields[2] AS INTEGER) NOT BETWEEN 0 AND 49 THEN 'label'
    END AS reason,
    regexp_replace(fields[1], '^\./', '') AS p_path,
    TRY_CAST(fields[2] AS INTEGER) AS p_label
  FROM parsed_fields
), clean AS (
  SELECT line_id, split, source, line_no, p_path AS path, p_label AS label
  FROM parsed WHERE reason IS NULL
)"""

MANIFEST_INGEST_SQL = f"WITH {MANIFEST_PARSE_CTE} SELECT * FROM clean"

MANIFEST_QUARANTINE_SQL = f"""WITH {MANIFEST_PARSE_CTE}
SELECT line_id, split, source, line_no, line, reason FROM parsed
WHERE reason IN ('fields', 'label')"""

DUPLICATE_MANIFEST_LINES_SQL = f"""WITH {MANIFEST_PARSE_CTE}
SELECT split, path, label, count(*)::BIGINT AS n, min(line_id) AS first_line_id
FROM clean GROUP BY split, path, label HAVING count(*) >= 2"""

SPLIT_LEAKAGE_SQL = f"""WITH {MANIFEST_PARSE_CTE}
SELECT path, list_sort(list(DISTINCT split)) AS splits, count(*)::BIGINT AS n_rows,
       list_sort(list(DISTINCT label)) AS labels
FROM clean GROUP BY path HAVING count(DISTINCT split) >= 2"""

LABEL_BALANCE_SQL = f"""WITH {MANIFEST_PARSE_CTE},
grid AS (SELECT s.split, l.label FROM (VALUES ('train'), ('val'), ('test')) s(split),
         range(50) l(label)),
counts AS (SELECT split, label, count(*) AS n FROM clean GROUP BY split, label),
totals AS (SELECT split, count(*) AS total FROM clean GROUP BY split)
SELECT g.split, g.label::INTEGER AS label, coalesce(c.n, 0)::BIGINT AS n,
       CASE WHEN t.total > 0 THEN coalesce(c.n, 0) / t.total END AS share
FROM grid g LEFT JOIN counts c USING (split, label) LEFT JOIN totals t USING (split)"""

ONE_HOT_LABELS_SQL = f"""WITH {MANIFEST_PARSE_CTE}
SELECT line_id, label,
       list_transform(range(50), lambda i: CASE WHEN i = label THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM clean"""

# DuckDB text of the image catalog and the manifest link.
IMAGE_CATALOG_CTE = r"""
catalog AS (
  SELECT file_id,
    CASE WHEN starts_with(image.origin, 'file:///mnt/imgset/')
         THEN url_decode(replace(image.origin[20:], '+', '%2B')) END AS path,
    image.height AS height, image.width AS width, image.nChannels AS channels,
    coalesce(octet_length(image.data), 0)::BIGINT AS bytes,
    coalesce(image.height > 0 AND image.width > 0 AND image.nChannels IN (1, 3, 4)
             AND octet_length(image.data) = image.height::BIGINT * image.width * image.nChannels,
             false) AS decodable
  FROM image_files
)"""

IMAGE_CATALOG_INGEST_SQL = f"WITH {IMAGE_CATALOG_CTE} SELECT * FROM catalog"

IMAGE_SHAPE_PROFILE_SQL = f"""WITH {IMAGE_CATALOG_CTE}
SELECT CASE WHEN decodable THEN height END AS height,
       CASE WHEN decodable THEN width END AS width,
       CASE WHEN decodable THEN channels END AS channels,
       count(*)::BIGINT AS n,
       CASE WHEN decodable THEN height < 64 OR width < 64 END AS under_64,
       CASE WHEN decodable THEN height < 256 OR width < 256 END AS under_256
FROM catalog GROUP BY ALL"""

MANIFEST_LINK_CTE = f"""{MANIFEST_PARSE_CTE}, {IMAGE_CATALOG_CTE},
link AS (
  SELECT m.line_id, m.split, m.path, m.label, c.file_id,
         CASE WHEN c.file_id IS NULL THEN 'missing'
              WHEN c.decodable THEN 'ok' ELSE 'undecodable' END AS status
  FROM clean m LEFT JOIN catalog c ON m.path = c.path
)"""

MANIFEST_IMAGE_LINK_SQL = f"WITH {MANIFEST_LINK_CTE} SELECT * FROM link"

MISSING_IMAGE_REPORT_SQL = f"""WITH {MANIFEST_LINK_CTE},
grid AS (SELECT s.split, t.status FROM (VALUES ('train'), ('val'), ('test')) s(split),
         (VALUES ('missing'), ('undecodable')) t(status))
SELECT g.split, g.status,
       (SELECT count(*) FROM link l WHERE l.split = g.split AND l.status = g.status)::BIGINT AS n
FROM grid g
UNION ALL
SELECT 'none', 'orphan', count(*)::BIGINT FROM catalog c
WHERE c.path IS NULL OR c.path NOT IN (SELECT path FROM clean)"""


def load_clean_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_manifest(read_table(spark, data_dir, "manifest_lines"))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return image_catalog(read_table(spark, data_dir, "image_files"))


def load_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_manifest(load_clean_manifest(spark, data_dir), load_catalog(spark, data_dir))


def ingest_manifest(
    spark: SparkSession, lines: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the clean manifest and the quarantine of rejected lines under ``out_dir``.

    Both are committed as new snapshots, so a rerun replaces them.  Returns
    the two tables read back.
    """
    tables = {"manifest": clean_manifest(lines), "manifest_quarantine": quarantined_lines(lines)}
    for name, table in tables.items():
        commit_snapshot(spark, table, f"{out_dir}/{name}")
    clean, rejected = (latest_snapshot(spark, f"{out_dir}/{name}") for name in tables)
    return clean, rejected


def manifest_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every manifest line, write the clean table and the quarantine; return the clean rows.

    The tables go to ``out_dir``, where a rerun replaces them, or to a new folder.
    """
    lines = read_table(spark, data_dir, "manifest_lines")
    clean, _ = ingest_manifest(spark, lines, out_dir or fresh_dir(spark, "manifest-ingest"))
    return clean


def manifest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected non-empty manifest lines with reason ``fields`` or ``label``."""
    return quarantined_lines(read_table(spark, data_dir, "manifest_lines"))


def image_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the image catalog (undecodable files kept as flagged rows) and return it."""
    path = write_table(load_catalog(spark, data_dir), fresh_dir(spark, "image-catalog"))
    return spark.read.parquet(path)


def manifest_image_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean manifest row with the file it names and its status."""
    return load_link(spark, data_dir)


def missing_image_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, manifest rows whose image is missing or undecodable; plus orphan files."""
    link = load_link(spark, data_dir)
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in SPLITS])).alias("split"),
    ).select("split", F.explode(F.array(F.lit("missing"), F.lit("undecodable"))).alias("status"))
    counts = (
        link.filter(F.col("status") != "ok").groupBy("split", "status").agg(F.count("*").alias("n"))
    )
    per_split = grid.join(F.broadcast(counts), ["split", "status"], "left").select(
        "split", "status", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
    paths = load_clean_manifest(spark, data_dir).select("path").distinct()
    catalog = load_catalog(spark, data_dir).select("file_id", "path")
    orphans = catalog.join(paths, "path", "left_anti").agg(F.count("*").alias("n"))
    orphan_row = orphans.select(
        F.lit("none").alias("split"), F.lit("orphan").alias("status"), F.col("n").cast("bigint")
    )
    return per_split.unionByName(orphan_row)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image paths that occur in more than one split, with their splits, row count and labels."""
    clean = load_clean_manifest(spark, data_dir)
    return (
        clean.groupBy("path")
        .agg(
            F.sort_array(F.collect_set("split")).alias("splits"),
            F.count("*").alias("n_rows"),
            F.sort_array(F.collect_set("label")).alias("labels"),
        )
        .filter(F.size("splits") >= 2)
    )


def duplicate_manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean manifest entries repeated within a split, with their count and first line id."""
    clean = load_clean_manifest(spark, data_dir)
    return (
        clean.groupBy("split", "path", "label")
        .agg(F.count("*").alias("n"), F.min("line_id").alias("first_line_id"))
        .filter(F.col("n") >= 2)
    )


def label_balance(spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES) -> DataFrame:
    """Rows per (split, label) over all classes, zero where absent, with the split share."""
    clean = load_clean_manifest(spark, data_dir)
    counts = clean.groupBy("split", "label").agg(F.count("*").alias("n"))
    grid = spark.range(n_classes).select(
        F.explode(F.array(*[F.lit(s) for s in SPLITS])).alias("split"),
        F.col("id").cast("int").alias("label"),
    )
    joined = grid.join(F.broadcast(counts), ["split", "label"], "left").select(
        "split", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
    totals = joined.groupBy("split").agg(F.sum("n").alias("total"))
    return joined.join(F.broadcast(totals), "split").select(
        "split",
        "label",
        "n",
        F.when(F.col("total") > 0, F.col("n") / F.col("total")).alias("share"),
    )


def image_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files per decodable (height, width, channels), with flags for the 64 and 256 crops."""
    cat = load_catalog(spark, data_dir)
    dec = F.col("decodable")
    grouped = cat.groupBy(
        F.when(dec, F.col("height")).alias("height"),
        F.when(dec, F.col("width")).alias("width"),
        F.when(dec, F.col("channels")).alias("channels"),
    ).agg(F.count("*").alias("n"))
    known = F.col("height").isNotNull()
    return grouped.select(
        "height",
        "width",
        "channels",
        "n",
        F.when(known, (F.col("height") < 64) | (F.col("width") < 64)).alias("under_64"),
        F.when(known, (F.col("height") < 256) | (F.col("width") < 256)).alias("under_256"),
    )


def one_hot_labels(spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES) -> DataFrame:
    """Each clean manifest label as a dense indicator vector of width ``n_classes``."""
    from imageframe.operators.features import one_hot

    clean = load_clean_manifest(spark, data_dir)
    return one_hot(clean, "label", n_classes).select("line_id", "label", "one_hot")
