"""Pseudonyms, shared passages, toxicity and the language model."""

from __future__ import annotations

import ipaddress
import math
import os
import re
from collections import Counter

import pytest
import xxhash
from llm_rows import prose
from pyspark.sql import functions as F

from imageframe.llm import language_model, passages, pseudonyms, toxicity

# All persons, addresses, numbers and secrets below are made up for these tests.
PRIVATE = [
    (1, "Write to Ann.Lee+x@mail.example.org or ann.lee+x@mail.example.org."),
    (2, "Call +1 (017) 555-7713 or +1 017 555 7713 from 10.20.30.40, port 80."),
    (3, "Card 4111 1111 1111 1111 and 4111111111111111, account DE89370400440532013000."),
    (4, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" and nothing else'),
    (5, "Mr. John Smith met Mrs Mary Smith; MR is no title. Later Mr Smith left. Господин Иван Петров"),
    (6, "Version 1.2 of 2024-05-06 costs 12,50; see page 117 and ISO 9001."),
    (7, None), (8, ""), (None, "ann.lee+x@mail.example.org"), (1, "repeated id, 10.20.30.40"), (6, "Nothing private: a@b"),
]


@pytest.fixture(scope="module")
def replaced(spark):
    docs = spark.createDataFrame([(*row, "x") for row in PRIVATE], "doc_id bigint, text string, kind string")
    return [(r.doc_id, r.text, r.n_replaced) for r in pseudonyms.pseudonymize(docs, "secret").collect()]


def test_private_values_are_replaced_consistently(replaced):
    text = {(i, n): t for i, t, n in replaced}
    assert len(replaced) == len(PRIVATE)
    mail = re.fullmatch(r"Write to (\S+@\S+) or (\S+@\S+)\.", text[1, 2])
    assert mail[1] == mail[2] == text[None, 1] != "ann.lee+x@mail.example.org"
    call = re.fullmatch(r"Call \+(\d) \((\d{3})\) (\d{3})-(\d{4}) or \+(\d) (\d{3}) (\d{3}) (\d{4}) from (\S+), port 80\.", text[2, 3])
    assert call.groups()[:4] == call.groups()[4:8] != ("1", "017", "555", "7713") and call[1] == "1"
    assert text[1, 1] == f"repeated id, {call[9]}" and call[9] != "10.20.30.40"
    card = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}) and (\d{16}), account DE[0-9]{20}\.", text[3, 3])
    digits = [int(d) for d in card[2]]
    assert card[1].replace(" ", "") == card[2] != "4111111111111111"
    assert (sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])) % 10 == 0
    assert re.fullmatch(r'token = "[0-9a-f]{40}" and nothing else', text[4, 1]) and "04dbebab" not in text[4, 1]


def test_names_keep_gender_script_and_identity(replaced):
    text = next(t for i, t, _ in replaced if i == 5)
    names = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs (\w+) (\w+); MR is no title\. Later Mr (\w+) left\. Господин (\w+) (\w+)", text)
    assert names[2] == names[4] == names[5] != "Smith"
    assert names[3].endswith("na") and not names[1].endswith("na")
    assert re.fullmatch("[А-Я][а-я]+", names[6]) and re.fullmatch("[А-Я][а-я]+", names[7]) and names[7] != "Петров"


def test_further_layouts_are_replaced(spark):
    # Made up for this test, as above.
    texts = [
        "Call +33612345678 or +33 6 12 34 56 78 now", "Call 01 23 45 67 89 or 0123456789 now", "API_KEY=abcDEF123456ghi and Password: Zyxw9876vuts5",
        "Hosts 2001:db8:85a3::8a2e:370:7334, fe80::1 and 2001:0db8:0:0:0:0:0:1: all up", "Dr. Ann Lee and Herr Dr. Schmidt. Lee left; Ann Lee and Schmidt's dog, not Leeds",
        "At 12:30:45 std::vector and a::b, ratio 3:2, 2024-05-06 10:20",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs, "secret").collect()}
    a, b = re.fullmatch(r"Call \+33(\d{9}) or \+33 (\d(?: \d\d){4}) now", got[0]).groups()
    assert a == b.replace(" ", "") != "612345678"
    a, b = re.fullmatch(r"Call (\d\d(?: \d\d){4}) or (\d{10}) now", got[1]).groups()
    assert a.replace(" ", "") == b != "0123456789"
    a, b = re.fullmatch(r"API_KEY=(\w{15}) and Password: (\w{13})", got[2]).groups()
    assert a != "abcDEF123456ghi" and b != "Zyxw9876vuts5"
    hosts = re.fullmatch(r"Hosts (\S+), (\S+) and (\S+): all up", got[3]).groups()
    assert len({ipaddress.IPv6Address(h) for h in hosts}) == 3 and not any(h in texts[3] for h in hosts)
    names = re.fullmatch(r"Dr\. (\w+) (\w+) and Herr Dr\. (\w+)\. (\w+) left; (\w+) (\w+) and (\w+)'s dog, not Leeds", got[4]).groups()
    assert names[0] == names[4] != "Ann" and names[1] == names[3] == names[5] != "Lee" and names[2] == names[6] != "Schmidt"
    assert got[5] == texts[5]


def test_all_layouts_of_names_are_replaced(spark):
    # Made-up persons.
    texts = [
        "Dr. J. Smith and Mr  Jones met Mrs\nBaker", "Herr von Braun, Mrs de Souza and Prof. Ludwig A. van der Berg spoke",
        "Mr John Paul Smith left; Paul and Smith stayed", "Ask Dr Γιώργος Παπάς or Mrs Անի Սարյան", "Miss O'Neil-Lee and Mr McDonald", None, "",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, names string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs, "secret").collect()}
    w = r"([^\W\d_]+)"
    first = re.fullmatch(rf"Dr\. N\. {w} and Mr  {w} met Mrs\n{w}", got[0]).groups()
    assert not {"Smith", "Jones", "Baker"} & set(first)
    second = re.fullmatch(rf"Herr von {w}, Mrs de {w} and Prof\. {w} N\. van der {w} spoke", got[1]).groups()
    assert not {"Braun", "Souza", "Ludwig", "Berg"} & set(second)
    third = re.fullmatch(rf"Mr {w} {w} {w} left; {w} and {w} stayed", got[2]).groups()
    assert third[1:3] == third[3:] and third[2] == first[0] and not {"John", "Paul", "Smith"} & set(third)
    greek = re.fullmatch(r"Ask Dr ([Α-Ω][α-ως]+) ([Α-Ω][α-ως]+) or Mrs ([Ա-Ֆ][ա-և]+) ([Ա-Ֆ][ա-և]+)", got[3]).groups()
    assert not set(greek) & set(texts[3].split())
    assert re.fullmatch(rf"Miss {w} and Mr {w}", got[4]) and "Neil" not in got[4] and "Donald" not in got[4]
    assert (got[5], got[6]) == (None, "")
    assert pseudonyms.pseudonymize(docs.limit(0), "secret").count() == 0


def test_surrogates_grow_when_short_ones_are_used_up(spark):
    # All values of one and two digits: no number of that length is left for a surrogate.
    values = [("ssn", f"{i:0{n}d}") for n in (1, 2) for i in range(10**n)]
    table = pseudonyms.assign_surrogates(spark.createDataFrame(values, "kind string, value string"), "k").collect()
    assert len({r.surrogate for r in table}) == len(values) and not {r.surrogate for r in table} & {v for _, v in values}


def test_texts_without_private_values_stay(replaced):
    kept = {t for _, t, n in replaced if n == 0}
    assert kept == {None, "", PRIVATE[5][1], "Nothing private: a@b"}


def test_surrogates_never_clash(spark):
    # Secrets this short have so few surrogates that some clash at first.
    values = [("secret", a + b + c) for a in "abcdef" for b in "abc" for c in "de"]
    table = pseudonyms.assign_surrogates(spark.createDataFrame(values, "kind string, value string"), "k").collect()
    assert len({r.surrogate for r in table}) == len(values)
    assert not {r.surrogate for r in table} & {v for _, v in values}


def test_shared_passages_are_found_and_nothing_else(spark, docs, no_docs):
    passage = prose(1000, 60).replace(",", "").split()
    edited = passage[:20] + ["changed"] + passage[21:40] + passage[42:]
    own = lambda i: prose(2000 + i, 150).split()
    texts = {i: own(i) for i in range(12)}
    texts[3][40:40] = texts[5][100:100] = passage
    texts[8][0:0] = edited
    texts[10] = texts[2]
    texts[11] = texts[11] + passage[:45]
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(20, None), (21, ""), (None, " ".join(passage)), (22, "a b c")]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = {(r.doc_id, r.source_id): r for r in got}
    assert set(found) == {(5, 3), (8, 3), (10, 2), (11, 3)}
    assert abs(found[5, 3].start - 100) <= 8 and abs(found[5, 3].source_start - 40) <= 8 and found[5, 3].n_words >= 52
    assert found[10, 2].n_words >= 142
    for r in got:
        assert r.n_equal >= 0.8 * r.n_words
    assert passages.shared_passages(no_docs).count() == 0
    assert passages.shared_passages(docs).filter("doc_id = 47").first().source_id == 3


def test_passages_around_own_words_are_all_found(spark):
    header, footer = prose(3000, 50), prose(3001, 50)
    rows = []
    for i, between in enumerate((30, 60, 150)):
        rows += [(10 * i + j, f"{header} {i} {prose(3100 + 10 * i + j, between)} {i} {footer}") for j in range(2)]
    for first in (0, 10, 20):
        pair = [(i, text) for i, text in rows if first <= i < first + 2]
        own = len(pair[1][1].split()) - 50
        got = passages.shared_passages(spark.createDataFrame(pair, "doc_id bigint, text string")).collect()
        starts = sorted((r.start, r.start + r.n_words) for r in got)
        assert len(got) == 2 and all(r.n_equal >= 0.8 * r.n_words for r in got)
        assert starts[0][0] <= 8 and 42 <= starts[0][1] <= 52 and own - 2 <= starts[1][0] <= own + 8


def test_passages_of_phrases_from_earlier_texts_are_found(spark):
    passage = prose(4000, 50).split()
    long = [(i, f"{prose(4000 + i, 60)} {' '.join(passage)} {prose(4001 + i, 60)}") for i in (100, 200)]
    phrases = [(i, " ".join(passage[i : i + 5])) for i in range(46)]
    got = passages.shared_passages(spark.createDataFrame(phrases + long, "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.source_id) for r in got] == [(200, 100)] and got[0].n_words >= 42
    # Halves with earlier sources of their own are joined to one passage.
    halves = [(i, f"{prose(4300 + i, 60)} {' '.join(passage[25 * i : 25 * i + 25])} {prose(4400 + i, 60)}") for i in range(2)]
    got = passages.shared_passages(spark.createDataFrame(halves + long, "doc_id bigint, text string")).collect()
    got = [r for r in got if r.doc_id == 200]
    assert max(r.start + r.n_words for r in got) - min(r.start for r in got) >= 40


def test_chains_are_the_best_ones():
    import random

    draw = random.Random(3)
    for _ in range(50):
        first = sorted(draw.sample(range(60), 12))
        second = [draw.randrange(60) for _ in first]
        best = []
        for i in range(12):  # quadratic search over all earlier matches
            gains = [best[j] - passages.GAP_COST * (first[i] - first[j] + second[i] - second[j]) for j in range(i) if second[j] < second[i]]
            best.append(passages.SHINGLE + max([0, *gains]))
        chain = passages.chains(first, second)[0]
        cost = sum(passages.GAP_COST * (first[b] - first[a] + second[b] - second[a]) for a, b in zip(chain, chain[1:]))
        assert math.isclose(passages.SHINGLE * len(chain) - cost, max(best))


def test_toxicity_is_learned_from_document_labels(spark, docs, no_docs):
    # Made-up texts: "vile" and "nasty" mark the toxic ones.
    def text(i):
        words = prose(i, 80).split()
        if i % 4 == 0:
            words[i % 70] = ["vile", "nasty"][i % 8 // 4]
        return " ".join(words)

    model = toxicity.fit_sentences([(text(i), int(i % 4 == 0)) for i in range(400)])
    assert {b"vile", b"nasty"} == set(model.weights)
    for i in range(400, 480):
        score, offending = model.score(text(i))
        assert (score >= 0.7) == (i % 4 == 0) == bool(offending)
        for s in offending:
            assert re.search("vile|nasty", text(i)[s["start"] : s["start"] + s["length"]])
    assert toxicity.score_toxicity(docs, model).filter("score between 0 and 0.7").count() == docs.count()
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    assert toxicity.fit_toxicity(docs, docs.select("doc_id", F.lit(None).cast("int").alias("label"))).score("x")[0] == 0
    assert toxicity.fit_toxicity(no_docs, docs.select("doc_id", F.lit(1).alias("label"))).score("x")[0] == 0


def test_copies_leave_room_for_other_labelled_texts(spark):
    # Made-up texts: "vile" marks the toxic ones.
    rows = [(prose(i, 80) + " vile" * (i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    hashed = lambda row: (xxhash.xxh64_intdigest(row[0].encode(), 42) + 2**63) % 2**64  # in the order of signed numbers
    copied = min((row for row in rows if not row[1]), key=hashed)
    first = min(rows, key=hashed)
    labelled = [(i, *row) for i, row in enumerate(rows + [copied] * 500)]
    # A repeated row, a text with both labels, one without an id, and a very long one before all others.
    labelled += [labelled[0], (2000, first[0], 1 - first[1]), (None, "vile", 0)]
    table = spark.createDataFrame(labelled, "doc_id bigint, text string, label int")
    fit = lambda **limits: toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "label"), **limits).weights
    assert set(fit(sample=401)) == {b"vile"}
    assert not fit(sample=401, characters=1_000)
    huge = next(t for t in ("long " * 50_000 + str(i) for i in range(10_000)) if hashed((t,)) < hashed(first))
    table = table.union(spark.createDataFrame([(3000, huge, 0)], table.schema))
    assert set(fit(sample=402, characters=200_000)) == {b"vile"}
    once = toxicity.fit_sentences([*rows, *[copied] * 4])
    counted = toxicity.fit_sentences(rows, [5 if row == copied else 1 for row in rows])
    assert math.isclose(once.weights[b"vile"], counted.weights[b"vile"], rel_tol=1e-6)


def test_language_model_beats_unigrams_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(folder).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
    got = language_model.score_texts(docs)
    sums = got.groupBy("held_out").agg(F.sum("score").alias("s"), F.sum("base_score").alias("b")).collect()
    for row in sums:
        assert row.s > row.b
    rows = spark.read.parquet(folder).select("doc_id", "text").collect()
    tokens = {r.doc_id: [*language_model.lower_words(r.text), b"\n"] for r in rows}
    held_out = {r.doc_id: r.held_out for r in got.collect()}
    counts = Counter(t for i, words in tokens.items() if not held_out[i] for t in words)
    total = sum(counts.values())
    for r in got.collect():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), total)
        assert r.n_known == sum(t in counts for t in tokens[r.doc_id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9)


def test_language_model_scores_odd_rows(docs, no_docs, rows):
    got = language_model.score_texts(docs.withColumn("held_out", F.when(F.col("doc_id") % 5 == 0, True)))
    assert Counter(r.doc_id for r in got.collect()) == Counter(r[0] for r in rows)
    assert language_model.score_texts(no_docs.withColumn("held_out", F.lit(False))).count() == 0
