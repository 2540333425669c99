"""Near copies and wrong labels against comparisons of every row with every other."""

from __future__ import annotations

import numpy as np
import pytest

from imageframe.operators import curation as C
from imageframe.plans import curation, dataset


@pytest.fixture(scope="module")
def samples(spark, sf001):
    rows = dataset.dataset_build_crop256(spark, sf001).collect()
    return rows, np.round(np.array([r.data for r in rows]) * 255).astype(np.int64)


def bits(images: np.ndarray) -> np.ndarray:
    tiles = np.array([[[x[2 * r : 2 * r + 2, 2 * c : 2 * c + 2].sum() for c in range(16)] for r in range(16)] for x in images.reshape(-1, 32, 32)])
    return np.array([[t[r, c] > t[r, (c + 1) % 16] for r in range(16) for c in range(16)] for t in tiles])


def copies(rows, prints):
    """{line_id: (copies, distance, copy_line_id, copy_label)} by comparing all pairs."""
    want = {}
    for row, own in zip(rows, prints):
        near = [(int((own != p).sum()), r.line_id, r.label) for r, p in zip(rows, prints) if r.split == "train"]
        near = [n for n in near if n[0] <= 15]
        if row.split != "train" and near:
            want[row.line_id] = (len(near), *min(near))
    return want


def test_near_copies_equal_all_pairs(spark, sf001, samples):
    rows, images = samples
    got = {r.line_id: tuple(r)[3:] for r in curation.near_copy_leakage(spark, sf001).collect()}
    assert got == copies(rows, bits(images))


def test_changed_copies_are_found(spark):
    """Made-up images, with copies in which up to 15 comparisons turn out differently."""
    from collections import namedtuple

    Row = namedtuple("Row", "line_id split label")
    draw = np.random.default_rng(8)
    images = [draw.integers(60, 190, (32, 32)).astype(np.uint8) for _ in range(30)]
    images += [images[0] + np.uint8(9), images[1], images[1], np.zeros((32, 32), np.uint8), np.zeros((32, 32), np.uint8)]
    for i in range(40):
        changed = images[i % 10].copy()
        changed[draw.integers(0, 32, i), draw.integers(0, 32, i)] = 255
        images.append(changed)
    images = np.array(images)
    rows = [Row(i, ("train", "val", "train", "test")[i * 7 % 4], i % 5) for i in range(len(images))]
    want = copies(rows, bits(images))
    assert {n[1] for n in want.values()} > {0, 15} or len({n[1] for n in want.values()}) > 5
    table = spark.createDataFrame([(*r, bytearray(x.tobytes())) for r, x in zip(rows, images)], "line_id bigint, split string, label int, pix binary")
    prints = C.with_prints(table)
    got, matched = C.near_copies(prints.filter("split != 'train'"), prints.filter("split = 'train'"))
    assert {r.line_id: (r.n_copies, r.distance, r.copy_line_id, r.copy_label) for r in got.collect()} == want
    assert matched.count() == matched.distinct().count() > 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    none, _ = C.near_copies(prints.filter("split = 'none'"), prints)
    assert none.count() == 0


def test_wrong_labels_equal_direct_means(spark, sf001, samples):
    rows, images = samples
    x = images.astype(float)
    x = np.array([(v - v.mean()) / v.std() if v.std() else v * 0 for v in x])
    by_file = {r.file_id: v for r, v in zip(rows, x)}
    classes = {}
    for r in rows:
        classes.setdefault(r.label, set()).add(r.file_id)
    want = {}
    for r in rows:
        distance = {}
        for label, files in classes.items():
            others = [by_file[f] for f in files if f != r.file_id]
            if others:
                distance[label] = ((by_file[r.file_id] - np.mean(others, axis=0)) ** 2).sum()
        best = min(distance, key=lambda c: (distance[c], c))
        if r.label in distance and distance[best] < distance[r.label]:
            want[r.line_id] = (best, distance[best], distance[r.label])
    got = {r.line_id: tuple(r)[3:] for r in curation.wrong_label_candidates(spark, sf001).collect()}
    assert got.keys() == want.keys() and want
    for line, values in want.items():
        assert got[line] == pytest.approx(values)
