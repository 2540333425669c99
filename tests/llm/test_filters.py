"""Near-duplicates, quality rules and benchmark overlap against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from imageframe.llm import components, contamination, near_duplicates, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def simhash(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints):
    """Smallest reachable member of each, by comparing all pairs."""
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicate_classes_equal_brute_force(docs, no_docs, rows):
    got = near_duplicates.near_duplicate_classes(docs).collect()
    prints = [(row[0], simhash(row[1])) for row in rows]
    root = classes({p for _, p in prints})
    first = {}
    for doc_id, p in prints:
        if doc_id is not None:
            first[root[p]] = min(first.get(root[p], doc_id), doc_id)
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == Counter(
        (doc_id, p, first.get(root[p])) for doc_id, p in prints
    )
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns
    # One row of each class: documents that share an id but no text are both kept.
    assert Counter((r.doc_id, root[simhash(r.text)]) for r in kept.collect()) == Counter((first.get(r), r) for r in set(root.values()))


def test_one_of_each_class_needs_no_ids(docs, rows):
    kept = near_duplicates.one_of_each_class(docs.withColumn("doc_id", F.lit(None).cast("bigint"))).collect()
    root = classes({simhash(row[1]) for row in rows})
    assert Counter(root[simhash(r.text)] for r in kept) == Counter(set(root.values()))


@pytest.mark.parametrize("distance, crowded", [(1, 256), (2, 256), (2, 3), (3, 256)])
def test_fingerprint_links_lose_no_pair(spark, distance, crowded):
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(40)} | {0, 2**64 - 1}
    for p in list(prints):
        for _ in range(6):  # a group around each
            p ^= 1 << draw.randrange(64)
            prints.add(p)
    signed = {p - 2**64 if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    links = near_duplicates.fingerprint_links(table, distance, crowded=crowded)
    found = {(r.a, r.b) for r in links.collect()}
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
    if crowded == 256:
        assert found == near
    else:  # crowded groups are linked through fewer pairs, with the same components
        assert {tuple(sorted(x)) for x in found} <= near
        components_of = lambda pairs: {
            (r.node, r.root) for r in components.connected_components(spark.createDataFrame(list(pairs), "a bigint, b bigint")).collect()
        }
        assert components_of(found) == components_of(near)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, None)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)}
    assert {r.node: r.root for r in found.collect()} == want
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered |= {i, i + 1, i + 2}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_measurements_equal_brute_force(docs, no_docs, rows):
    ledger = quality.rule_ledger(docs)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = Counter(tuple(r) for r in ledger.select("doc_id", *(f"ledger.{c}" for c in names)).collect())
    assert got == Counter((row[0], *measures(row[1])) for row in rows)
    assert quality.rule_ledger(no_docs).count() == 0


def test_policies_and_ablation(spark):
    failed = [0, 0, quality.bits(["too_short"]), quality.bits(["too_short", "many_symbols"]), quality.bits(["repeated_lines"])]
    table = spark.createDataFrame([(f,) for f in failed], "failed bigint")
    assert table.filter(quality.passes(F.col("failed"), "v1")).count() == 3
    assert {tuple(r) for r in quality.rule_ablation(table, "v1").collect()} == {
        ("too_short", 2, 1), ("repeats_itself", 0, 0), ("many_symbols", 1, 0)
    }


def test_benchmark_overlap_equals_brute_force(spark, docs, no_docs, rows):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    item = words(rows[12][1])
    items = [
        ("b", " ".join(item[5:40])), ("a", " ".join(item[8:30])), ("short", "two words"), ("one", "日本語"), ("none", "..."),
        ("null", None), (None, " ".join(words(rows[20][1])[3:13])), ("repeat", "same line " * 6), ("absent", "never seen anywhere " * 5),
    ]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = Counter()
    for row in rows:
        own, hit, names = words(row[1]), set(), set()
        for name, text in items:
            found = words(text)
            for window in {tuple(found[i : i + 10]) for i in range(max(1, len(found) - 9))} if found else ():
                for i in range(len(own) - len(window) + 1):
                    if tuple(own[i : i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        names.add(name or "")
        want[row[0], len(own), len(hit), ",".join(sorted(names))] += 1
    for block in (200_000, 10):
        found = contamination.find_passages(docs, benchmark, block_windows=block)
        assert found.columns == [*docs.columns, "overlap"]
        result = found.select("doc_id", "overlap.n_words", contamination.hit_words(), F.array_join("overlap.items", ","))
        assert Counter(tuple(r) for r in result.collect()) == want
    assert contamination.find_passages(no_docs, benchmark).count() == 0
    assert contamination.find_passages(docs, benchmark.limit(0)).filter(F.size("overlap.hits") > 0).count() == 0
