"""Datasets that are built, rebuilt and refreshed in one folder, and the ranks behind sampling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from imageframe.operators.prepare import build_samples
from imageframe.operators.sampling import value_rank
from imageframe.plans import dataset
from imageframe.sources.images import named_files
from imageframe.sources.manifest import MANIFEST_LINE_SCHEMA, clean_manifest
from imageframe.sources.tables import read_table

FILES = "file_id bigint, image struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>"


def small_inputs(spark, height=4, extra=()):
    """Three files, one of them broken, and lines that name them; made up for these tests."""
    pixels = bytes(range(0, 240, 5))
    images = [
        (1, ("file:///mnt/imgset/a.png", height, 48 // height, 1, 0, pixels)),
        (2, ("file:///mnt/imgset/b%20c.png", 6, 8, 1, 0, pixels)),
        (3, ("file:///mnt/imgset/broken.png", -1, -1, -1, -1, b"")),
        (4, (None, None, None, None, None, None)),
        *extra,
    ]
    names = ["a.png 1", "a.png 1", "./b.png 2", "broken.png 3", "gone.png 4"]
    lines = [(i, "train" if i else "val", "train/0.txt", i, line) for i, line in enumerate(names)]
    return spark.createDataFrame(lines, MANIFEST_LINE_SCHEMA), spark.createDataFrame(images, FILES)


def as_set(df):
    return sorted(map(str, df.select(*dataset.SAMPLE_COLUMNS).collect()))


def test_full_size_pixels_are_read_once(spark, sf0001):
    lines, files = (read_table(spark, sf0001, name) for name in ("manifest_lines", "image_files"))
    plan = build_samples(clean_manifest(lines), files, 64)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("image#") > 0 and plan.count("Relation [file_id") == 1


def test_only_named_files_are_decoded(spark, monkeypatch):
    lines, files = small_inputs(spark)
    manifest = clean_manifest(lines)
    assert {r.file_id for r in named_files(files, manifest).collect()} == {1, 3}
    monkeypatch.setattr("imageframe.sources.images.MOST_PATHS", 2)
    assert named_files(files, manifest).count() == files.count()


def test_ranks_by_values_that_are_hashes(spark):
    ids = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 3_000).tolist()
    ids += ids[:50] + [None]
    rows = spark.createDataFrame([(i % 2, x, n) for n, (i, x) in enumerate(zip(range(len(ids)), ids))], "part int, id bigint, n int")
    ranked = value_rank(rows, ["part"], ["id", "n"], bucket_rows=100).collect()
    for part in (0, 1):
        found = sorted((r for r in ranked if r.part == part), key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(len(found)))
        keys = [(r.id is None, r.id or 0, r.n) for r in found]
        assert keys == sorted(keys)
    assert value_rank(rows.limit(0), ["part"], ["id"]).count() == 0
    assert value_rank(rows.filter(F.col("n") < 3), [], ["id"]).count() == 3
