"""Image preparation and feature jobs against direct NumPy computations on the same tables."""

from __future__ import annotations

import math
import os
import urllib.parse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from imageframe.functions import kernels as K
from imageframe.functions import tensor as T
from imageframe.operators import features as feat
from imageframe.operators import prepare
from imageframe.plans import dataset, features, ingest
from imageframe.sources.images import is_decodable
from imageframe.streaming import jobs

ROOT_URI = "file:///mnt/imgset/"


def _keys(w):
    a = -0.75
    t = abs(w)
    if t <= 1:
        return (a + 2) * t**3 - (a + 3) * t**2 + 1
    if t < 2:
        return a * t**3 - 5 * a * t**2 + 8 * a * t - 4 * a
    return 0.0


def _resize_direct(img: np.ndarray, out: int = 32) -> np.ndarray:
    """Two-axis cubic sum written out term by term, rounded once."""
    h, w = img.shape
    res = np.zeros((out, out))
    for dr in range(out):
        xr = (dr + 0.5) * h / out - 0.5
        fr = math.floor(xr)
        for dc in range(out):
            xc = (dc + 0.5) * w / out - 0.5
            fc = math.floor(xc)
            s = 0.0
            for kr in range(fr - 1, fr + 3):
                wr = _keys(xr - kr)
                rr = min(max(kr, 0), h - 1)
                for kc in range(fc - 1, fc + 3):
                    s += wr * _keys(xc - kc) * img[rr, min(max(kc, 0), w - 1)]
            res[dr, dc] = min(255, max(0, math.floor(s + 0.5)))
    return res.astype(int)


def _gray_direct(row) -> np.ndarray | None:
    im = row["image"]
    h, w, c, data = im["height"], im["width"], im["nChannels"], im["data"]
    if not (h > 0 and w > 0 and c in (1, 3, 4) and data is not None and len(data) == h * w * c):
        return None
    px = np.frombuffer(data, dtype=np.uint8).reshape(h, w, c).astype(float)
    if c == 1:
        return px[:, :, 0].astype(int)
    return np.floor(0.299 * px[:, :, 2] + 0.587 * px[:, :, 1] + 0.114 * px[:, :, 0] + 0.5).astype(int)


@pytest.fixture(scope="module")
def files(sf001):
    return pq.read_table(os.path.join(sf001, "image_files.parquet")).to_pylist()


def test_gray_images_match_formula(spark, sf001, files):
    got = {r["file_id"]: r for r in dataset.gray_images(spark, sf001).collect()}
    expected = {f["file_id"]: _gray_direct(f) for f in files}
    expected = {k: v for k, v in expected.items() if v is not None}
    assert set(got) == set(expected)
    for fid, img in expected.items():
        assert (got[fid]["height"], got[fid]["width"]) == img.shape
        assert got[fid]["pixels"] == img.reshape(-1).tolist()


def test_bicubic_resize_matches_direct_sum(spark, sf001, files):
    got = {r["file_id"]: r["pixels"] for r in dataset.bicubic_resize_images(spark, sf001).collect()}
    checked = 0
    for f in files[:12]:
        img = _gray_direct(f)
        if img is None:
            continue
        assert got[f["file_id"]] == _resize_direct(img).reshape(-1).tolist()
        checked += 1
    assert checked > 5


def test_sample_table_equals_its_parts(spark, sf001, files):
    samples = {r["line_id"]: r for r in dataset.dataset_build_crop64(spark, sf001).collect()}
    link = {r["line_id"]: r for r in ingest.manifest_image_link(spark, sf001).collect()}
    by_id = {f["file_id"]: f for f in files}
    ok = {k for k, v in link.items() if v["status"] == "ok"}
    assert set(samples) == ok
    for line_id in sorted(ok)[:10]:
        img = _gray_direct(by_id[link[line_id]["file_id"]])
        h, w = img.shape
        r0, r1 = max(0, h // 2 - 32), min(h, h // 2 + 32)
        c0, c1 = max(0, w // 2 - 32), min(w, w // 2 + 32)
        want = _resize_direct(img[r0:r1, c0:c1]) / 255.0
        assert np.allclose(samples[line_id]["data"], want.reshape(-1))
        assert samples[line_id]["shape"] == [1, 32, 32]



def test_conv_and_pool_jobs_match_numpy(spark, sf001):
    samples = {r["line_id"]: np.array(r["data"]).reshape(32, 32)
               for r in dataset.sample_table(spark, sf001, 64).select("line_id", "data").collect()}
    conv = {r["line_id"]: r for r in features.conv_filter_features(spark, sf001).collect()}
    pool = {r["line_id"]: r for r in features.max_pool_features(spark, sf001).collect()}
    w, b = features.formula_filters()
    for line_id, x in list(samples.items())[:5]:
        y = np.zeros((6, 28, 28))
        for o in range(6):
            for r in range(28):
                for c in range(28):
                    y[o, r, c] = b[o] + np.sum(x[r:r + 5, c:c + 5] * w[o, 0])
        assert np.allclose(conv[line_id]["data"], y.reshape(-1))
        assert conv[line_id]["shape"] == [6, 28, 28]
        p = x.reshape(16, 2, 16, 2).max(axis=(1, 3))
        assert np.allclose(pool[line_id]["data"], p.reshape(-1))


def test_dense_softmax_evaluation_matches_numpy(spark, sf001):
    rows = dataset.sample_table(spark, sf001, 64).select("split", "label", "data").collect()
    w, b = feat.formula_weights(1024, 50)
    want = {}
    for r in rows:
        z = np.array(r["data"]) @ w + b
        p = np.exp(z - z.max())
        p /= p.sum()
        cost = 500.0 if p[r["label"]] == 0 else -math.log(p[r["label"]])
        n, c, s = want.get(r["split"], (0, 0, 0.0))
        want[r["split"]] = (n + 1, c + int(np.argmax(p) == r["label"]), s + cost)
    got = {r["split"]: r for r in features.dense_softmax_evaluation(spark, sf001).collect()}
    assert set(got) == set(want)
    for split, (n, c, s) in want.items():
        assert got[split]["n"] == n and got[split]["correct"] == c
        assert got[split]["log_loss"] == pytest.approx(s / n, rel=1e-9)


def _embedding_images(spark, folder):
    emb = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    pixels = F.transform(
        F.slice("embedding", 1, 64),
        lambda e: F.least(F.lit(255), F.greatest(F.lit(0), F.floor(e.cast("double") * 256 + 128))).cast("int"),
    )
    split = (
        F.when(F.col("vec_id") % 10 < 8, "train").when(F.col("vec_id") % 10 == 8, "val").otherwise("test")
    )
    return emb.select("vec_id", "label", split.alias("split"), pixels.alias("pixels"))


def test_channel_layout_convert(spark, sf001, files):
    got = {r["file_id"]: r for r in dataset.channel_layout_convert(spark, sf001).collect()}
    for f in files:
        im = f["image"]
        if f["file_id"] in got:
            h, w, c = im["height"], im["width"], im["nChannels"]
            px = np.frombuffer(im["data"], dtype=np.uint8).reshape(h, w, c)
            assert got[f["file_id"]]["shape"] == [c, h, w]
            assert got[f["file_id"]]["data"] == px.transpose(2, 0, 1).reshape(-1).tolist()
    assert all(f["image"]["nChannels"] in (3, 4) for f in files if f["file_id"] in got)


def test_dropout_job_matches_hash_rule(spark, sf001):
    import hashlib

    out = {r["line_id"]: r for r in features.dropout_mask(spark, sf001).collect()}
    samples = {r["line_id"]: r["data"] for r in
               dataset.sample_table(spark, sf001, 64).filter(F.col("split") == "train").collect()}
    assert set(out) == set(samples)
    line_id = sorted(out)[0]
    kept = 0
    for pos, v in enumerate(samples[line_id]):
        h = int(hashlib.md5(f"42:drop:{line_id}:{pos}".encode()).hexdigest()[:15], 16)
        keep = h / 2**60 < 0.5
        kept += keep
        assert out[line_id]["data"][pos] == pytest.approx(v / 0.5 if keep else 0.0)
    assert out[line_id]["kept"] == kept


def test_pooling_keeps_partial_tiles():
    img = np.arange(9, dtype=np.uint8).reshape(3, 3)
    assert K.pool_image(img, 2, 2).tolist() == [[4, 5], [7, 8]]
    assert K.pool_image(img, 2, 1).tolist() == [[4, 5, 5], [7, 8, 8], [7, 8, 8]]
    assert K.pool_image(img[:1, :1], 2, 2).tolist() == [[0]]


def test_gray_image_pooling_takes_tile_maxima(spark, sf001, files):
    got = {(r.file_id, r.stride): r for r in dataset.gray_image_pooling(spark, sf001).collect()}
    gray = {f["file_id"]: _gray_direct(f) for f in files}
    gray = {i: img for i, img in gray.items() if img is not None}
    assert set(got) == {(i, stride) for i in gray for stride in (1, 2)}
    for i in sorted(gray)[:20]:
        for stride in (1, 2):
            h, w = gray[i].shape
            want = [[gray[i][r : r + 2, c : c + 2].max() for c in range(0, w, stride)] for r in range(0, h, stride)]
            row = got[i, stride]
            assert (row.height, row.width) == (len(want), len(want[0]))
            assert row.pixels == [int(x) for line in want for x in line]


def images_decodable(spark, path: str) -> int:
    return spark.read.parquet(path).filter(is_decodable(F.col("image"))).count()


def test_pixels_are_widened_a_few_rows_at_a_time():
    pixels = np.arange(3000 * 4, dtype=np.uint32).astype(np.uint8).reshape(3000, 4)
    batch = pa.record_batch([pa.array(range(3000)), pa.array([row.tobytes() for row in pixels])], ["line_id", "pix"])
    parts = list(prepare._scale_batches([batch.slice(5)], 255.0, 4))
    assert max(part.num_rows for part in parts) <= prepare.SLICE_ROWS
    assert [i for part in parts for i in part["line_id"].to_pylist()] == [*range(5, 3000)]
    assert (np.concatenate([part["data"].flatten().to_numpy() for part in parts]) == pixels[5:].reshape(-1) / 255.0).all()
