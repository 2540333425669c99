"""Vector search, vector clusters and document search against direct computations."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from compare import assert_same, data_root, duck
from pyspark.sql import functions as F

from imageframe.llm import centroids, inner_products, jobs, lexical_search, vectors

VECTORS = "vec_id bigint, embedding array<double>, row string, length string, score string"


def vector_rows() -> list[tuple]:
    """Whole-numbered vectors of different lengths, some repeated, some unusable."""
    draw = np.random.default_rng(5)
    sizes = draw.integers(1, 30, 400)[:, None]
    values = draw.integers(-9, 10, (400, 8)) * sizes
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    same = [float(x) for x in values[0]]
    rows += [(1000 + i, same) for i in range(60)] + [rows[100], rows[101], rows[101], (None, same), (None, same)]
    rows += [(2000, None), (2100, []), (2200, [1.0, None]), (2300, [float("nan")] * 8), (2400, [float("inf")] * 8), (2500, [3.0, 4.0])]
    return [(i, v, "clash", "clash", "clash") for i, v in rows]


def usable(rows):
    return [(i, v) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]


@pytest.mark.parametrize("run, values", [(16_384, 4_000_000), (40, 24)])
def test_best_vectors_equal_brute_force(spark, monkeypatch, run, values):
    monkeypatch.setattr(inner_products, "RUN", run)
    monkeypatch.setattr(inner_products, "GROWTH", 3)
    monkeypatch.setattr(inner_products, "QUERY_VALUES", values)
    rows, want = vector_rows(), Counter()
    known = usable(rows)
    for at, (query, q) in enumerate(known):
        if query is None or query % 100:
            continue
        scores = [(-sum(a * b for a, b in zip(q, v)), i is None, i or 0) for j, (i, v) in enumerate(known) if j != at]
        for rank, (score, missing, i) in enumerate(sorted(scores)[:10], 1):
            want[query, rank, None if missing else i, -score] += 1
    got = inner_products.top_inner_products(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 100 == 0)
    assert Counter(map(tuple, got.collect())) == want


def test_vector_job_is_exact_for_all_finite_vectors_alone(spark, tmp_path):
    # Made-up vectors: small and very large components, and some that are missing or not finite.
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.float32(draw.normal(0, size, 16))]) for i, size in enumerate(np.tile([0.1, 5e3, 5e5], 100))]
    for i, odd in ((0, None), (1, None), (2, float("nan")), (3, float("inf")), (4, -float("inf"))):
        rows[i][1][7] = odd
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    known, want = [(i, [math.floor(1024 * x) for x in v]) for i, v in usable(rows)], []
    for query, q in known:
        if query % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in known if i != query)
            want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    assert max(score for *_, score in want) > 2**53
    assert sorted(map(tuple, jobs.nearest_vectors(spark, str(tmp_path)).collect())) == want


def test_bounds_prune_but_keep_all_best():
    """Vectors in a few directions: most pairs are never multiplied in full."""
    draw = np.random.default_rng(1)
    x = draw.normal(size=(3000, 4)) @ draw.normal(size=(4, 64)) + draw.normal(size=(3000, 64)) / 100
    x = x[np.argsort(-np.linalg.norm(x, axis=1))]
    rotation = np.linalg.svd(x.T @ x)[0]
    search = inner_products.Search(x[:20], np.arange(20), np.full(20, -np.inf), rotation, 5)
    for at in range(0, 3000, 500):
        search.add(x[at : at + 500], np.arange(at, at + 500), np.arange(at, at + 500))
    scores = x[:20] @ x.T
    np.fill_diagonal(scores[:, :20], -np.inf)
    assert search.found["vec_id"].tolist() == np.argsort(-scores, axis=1)[:, :5].reshape(-1).tolist()
    length = np.linalg.norm(x[2500:], axis=1)
    rotated = x[2500:] @ rotation
    query, _ = search._possible(np.arange(20), rotated, [np.linalg.norm(rotated[:, cut:], axis=1) for cut in search.cuts], length)
    assert len(query) < 20 * 500 / 10


def lloyd(values: np.ndarray, start: np.ndarray, rounds: int):
    current = start.copy()
    for turn in range(rounds + 1):
        squared = ((values[:, None] - current) ** 2).sum(axis=2)
        cluster = squared.argmin(axis=1)
        if turn < rounds:
            for c in np.unique(cluster):
                current[c] = values[cluster == c].sum(axis=0) // (cluster == c).sum()
    return cluster, squared.min(axis=1), current


def test_clusters_equal_full_computation(spark):
    rows = vector_rows()
    known = [(i, v) for i, v in usable(rows) if len(v) == 8]
    values = np.array([v for _, v in known], np.int64)
    start = np.concatenate([values[:5], values[:1], [[10**6] * 8]])  # a repeated centroid and one that stays empty
    cluster, distance, final = lloyd(values, start, 4)
    got, last = centroids.nearest_centroids(spark.createDataFrame(rows, VECTORS).repartition(3), start.astype(float), 4)
    assert Counter(map(tuple, got.collect())) == Counter(zip([i for i, _ in known], cluster.tolist(), distance.tolist()))
    assert (last == final).all()
    none = spark.createDataFrame([], VECTORS)
    assert centroids.nearest_centroids(none, start.astype(float))[0].count() == 0
    assert centroids.nearest_centroids(none, np.empty((0, 8)))[0].count() == 0


def test_displacement_bounds_avoid_most_distances():
    """A centroid that moves forth and back leaves the bounds as tight as if it had stood still."""
    draw = np.random.default_rng(2)
    middles = draw.integers(-1000, 1000, (6, 16)).astype(float)
    values = np.repeat(middles, 100, axis=0) + draw.integers(-20, 20, (600, 16))
    cluster, computed, distances = np.zeros(600, int), np.full(600, -1), np.zeros((600, 6))
    history = middles[None]
    assert centroids.reassign(values, cluster, computed, distances, history) == 600
    for move in (400.0, 0.0):
        history = np.concatenate([history, middles[None] + move])
    assert centroids.reassign(values, cluster, computed, distances, history) == 0
    assert (cluster == np.repeat(np.arange(6), 100)).all()


def found_by_scoring_all(docs, items):
    """(item, rank, doc_id, score) by scoring every document for every item."""
    def words(text):
        return "".join(c if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in (text or "")).translate(
            {65 + i: 97 + i for i in range(26)}).split(" ")
    counts = [(i, Counter(w for w in words(t) if w)) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total, found = sum(c.total() for _, c in counts), Counter()
    holding = Counter(w for _, c in counts for w in c)
    weight = {w: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * n + 1))) for w, n in holding.items()}
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * len(counts) // total
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(words(text)) if w in c)
            scores += [(-score, i is None, i or 0)] * (score > 0)
        for rank, (score, missing, i) in enumerate(sorted(scores)[:10], 1):
            found[item, rank, None if missing else i, -score] += 1
    return found


def test_documents_found_equal_scoring_all(spark, docs, rows, no_docs, monkeypatch):
    texts = {r[0]: r[1] for r in rows}
    items = [(i, " ".join((texts[i] or "").split()[:12]), "clash") for i in (1, 5, 9, 30, 41, 44, 50, 54)]
    items += [(100, None, None), (101, "no such words", ""), (5, items[1][1], ""), (102, texts[51][:3000].upper(), ""), (None, "b c", "")]
    table = spark.createDataFrame(items, "item_id int, text string, rank string")
    want = found_by_scoring_all([r[:2] for r in rows], [r[:2] for r in items])
    for words in (1_000_000, 20):
        monkeypatch.setattr(lexical_search, "ITEM_WORDS", words)
        assert Counter(map(tuple, lexical_search.search_documents(docs, table).collect())) == want
    assert lexical_search.search_documents(no_docs, table).count() == 0
    assert lexical_search.search_documents(docs, table.limit(0)).count() == 0


def test_search_of_a_block_stops_early_and_finds_the_best():
    draw = random.Random(3)
    postings = sorted({(draw.randrange(3000), min(draw.randrange(40), draw.randrange(40))) for _ in range(30_000)})
    document, word = np.array(postings).T
    impact = np.array([int(draw.paretovariate(1) * 1000) for _ in postings])
    lists = lexical_search.ImpactLists(document, word, impact, 41)
    looked_up = []
    original = lists.look_up
    lists.look_up = lambda documents, words: looked_up.append(len(documents)) or original(documents, words)
    for words in ([0, 3, 7], [39], [40], list(range(41))):
        want = Counter()
        for (d, w), i in zip(postings, impact.tolist()):
            want[d] += i * (w in words)
        want = sorted(((-s, d) for d, s in want.items() if s), key=lambda x: x)[:10]
        got, scores = lists.best(np.array(words), 10)
        assert list(zip((-scores).tolist(), got.tolist())) == want
        assert not lists.seen.any()
    assert looked_up and looked_up[0] < 100 and sum(looked_up[:3]) < 1500


@pytest.mark.parametrize("job, sql", [
    (jobs.nearest_vectors, inner_products.NEAREST_VECTORS_SQL), (jobs.benchmark_search, lexical_search.TOP_DOCUMENTS_SQL),
])
def test_jobs_equal_reference_sql(spark, job, sql):
    folder = os.path.join(data_root(), "sf0.01")
    assert_same(job(spark, folder), duck(folder), sql)


def test_vector_cluster_job(spark):
    import hashlib

    folder = os.path.join(data_root(), "sf0.01")
    rows = duck(folder).execute("SELECT vec_id, embedding FROM embeddings").fetchall()
    rows.sort(key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    values = np.floor(64 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)
    cluster, distance, final = lloyd(values, values[:16], 3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final.tolist()]
    want = {
        r[0]: (c, d, int(distance[cluster == c].sum()), int(distance.sum()), digests[c])
        for r, c, d in zip(rows, cluster.tolist(), distance.tolist())
    }
    got = jobs.vector_clusters(spark, folder).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == want and len(got) == len(rows)


def test_whole_parts_and_usable_vectors(spark):
    rows = [(1, [0.5, -0.001, 1e30]), (2, None), (3, [None]), (4, [float("nan")]), (5, [])]
    table = spark.createDataFrame(rows, "i int, x array<float>")
    got = {r.i: (r.ok, r.parts) for r in table.select("i", vectors.finite(F.col("x")).alias("ok"), vectors.whole_parts(F.col("x"), 64).alias("parts")).filter("ok").collect()}
    assert got == {1: (True, [32.0, -1.0, 2.0**22]), 5: (True, [])}
