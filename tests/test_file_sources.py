"""Manifest text files and image files read through Spark's sources, then linked."""

from __future__ import annotations

import os
import struct
import tempfile
import zlib

import numpy as np

from imageframe.operators import prepare
from imageframe.sources.images import image_catalog, link_manifest, read_image_folder
from imageframe.sources.manifest import clean_manifest, quarantined_lines, read_manifest_files


def _png(path: str, pixels: np.ndarray) -> None:
    """Write an 8-bit PNG: gray (h, w) or RGB (h, w, 3)."""
    h, w = pixels.shape[:2]
    color = 0 if pixels.ndim == 2 else 2
    raw = b"".join(b"\x00" + pixels[r].tobytes() for r in range(h))

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def _folder():
    root = tempfile.mkdtemp(prefix="imageset-")
    os.makedirs(f"{root}/images/03")
    os.makedirs(f"{root}/images/07 b")
    rng = np.random.default_rng(4)
    gray = rng.integers(0, 256, (40, 36), dtype=np.uint8)
    rgb = rng.integers(0, 256, (20, 24, 3), dtype=np.uint8)
    _png(f"{root}/images/03/a.png", gray)
    _png(f"{root}/images/07 b/c.png", rgb)
    # A made-up corrupt file: bytes that no image codec accepts.
    with open(f"{root}/images/03/broken.png", "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n not really an image")
    for split in ("train", "val"):
        os.makedirs(f"{root}/{split}")
    with open(f"{root}/train/train-00000.txt", "w") as f:
        f.write("images/03/a.png 3\n./images/07 b/c.png\t7\r\nimages/03/gone.png 3\n\nimages/03/broken.png 3\n")
    with open(f"{root}/val/val-00000.txt", "w") as f:
        f.write("images/03/a.png 3\nimages/03/a.png x7\n")
    return root, gray, rgb


def test_image_folder_reads_pixels_in_bgr_order(spark):
    root, gray, rgb = _folder()
    files = read_image_folder(spark, f"{root}/images")
    rows = {r["image"]["origin"].rsplit("/", 1)[-1]: r["image"] for r in files.collect()}
    assert set(rows) == {"a.png", "c.png", "broken.png"}
    a, c, broken = rows["a.png"], rows["c.png"], rows["broken.png"]
    assert (a["height"], a["width"], a["nChannels"]) == (40, 36, 1)
    assert bytes(a["data"]) == gray.tobytes()
    assert (c["height"], c["width"], c["nChannels"]) == (20, 24, 3)
    assert bytes(c["data"]) == rgb[:, :, ::-1].tobytes()
    assert broken["height"] == -1 and len(broken["data"]) == 0


def test_manifest_files_link_to_image_files(spark):
    root, gray, rgb = _folder()
    lines = read_manifest_files(spark, {"train": f"{root}/train", "val": f"{root}/val"})
    got = sorted((r["split"], r["source"], r["line_no"]) for r in lines.collect())
    assert got == [("train", "train/train-00000.txt", i) for i in range(5)] + [
        ("val", "val/val-00000.txt", i) for i in range(2)
    ]
    files = read_image_folder(spark, f"{root}/images")
    catalog = image_catalog(files, _root_uri(files))
    link = link_manifest(clean_manifest(lines), catalog)
    status = sorted((r["split"], r["path"], r["status"]) for r in link.collect())
    assert status == [
        ("train", "images/03/a.png", "ok"),
        ("train", "images/03/broken.png", "undecodable"),
        ("train", "images/03/gone.png", "missing"),
        ("val", "images/03/a.png", "ok"),
    ]
    # Fields are split on spaces, so a path holding a space cannot be parsed.
    rejected = sorted((r["line_no"], r["reason"]) for r in quarantined_lines(lines).collect())
    assert rejected == [(1, "fields"), (1, "label")]
    samples = prepare.build_samples(clean_manifest(lines), files, crop=64, root_uri=_root_uri(files)).collect()
    assert len(samples) == 2 and all(len(r["data"]) == 1024 for r in samples)
    assert all(0.0 <= v <= 1.0 for r in samples for v in r["data"])


def _root_uri(files) -> str:
    """The URI prefix of the collection root (the folder holding images/) as the source spells it."""
    origin = files.first()["image"]["origin"]
    return origin[: origin.index("/images/") + 1]
