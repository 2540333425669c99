"""Byte-pair encoding, token files and token counts against the tokenizers library."""

from __future__ import annotations

import io
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from imageframe.llm import bpe, library_tokens, token_counts, token_files

ODD = [
    "", "Σας ΑΣ İstanbul é ﬁ 10½² don't I'LL 's", "x<|endoftext|>Y <|startoftext|><|endoftext|", "a\x1cb\x85c　d",
    "日本語 ру́сский 😀👍🏽 ​ zero", "\x00 \x7f", "<|ENDOFTEXT|>", " ́a", "ǅ ß ẞ", "١٢٣ ⅷ", "q" * 3000,
]


@pytest.fixture(scope="module")
def library(definition):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def library_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoders_and_decoder_equal_the_library(library, definition, rows):
    own, words = bpe.BytePairEncoder(definition), library_tokens.WordTokenizer(definition)
    for text in [*ODD, *(row[1] for row in rows)]:
        ids = library_ids(library, text)
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_classed_as_in_the_library(library, definition):
    """Characters of all ages, as letters, numerals and others are cut in different places."""
    own = bpe.BytePairEncoder(definition)
    texts = [f"b{c}{c}1 {c}'s A{c}" for c in map(chr, [*range(1, 0xD800), *range(0xE000, 0x20000)])]
    for text, wanted in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == wanted.ids, ascii(text)


def test_texts_encoded_together_equal_the_library(library, definition, rows):
    import pyarrow as pa

    # Marks that join small letters only, capitals, long texts and nulls, in texts that share words.
    texts = [*ODD, None, "H\u0331 T\u0308 W\u030a J\u030c H\u0331", "THE the The, tHE. (the) İ", "a" * 70 + " B", *(row[1] for row in rows)] * 2
    words = library_tokens.WordTokenizer(definition)
    for array in (pa.array(texts, pa.string()), pa.array(["x", *texts], pa.string()).slice(1)):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode_texts(array)] == [library_ids(library, t) for t in texts]
    assert list(words.encode_texts(pa.array([], pa.string()))) == []


def test_documents_round_trip_on_spark(spark, docs, no_docs, library, definition, rows):
    got = bpe.decode_documents(bpe.encode_documents(docs, definition), definition).collect()
    want = [(row[0], library.decode(library_ids(library, row[1]), skip_special_tokens=False)) for row in rows]
    assert Counter((r.doc_id, r.decoded) for r in got) == Counter(want)
    assert bpe.encode_documents(no_docs, definition).count() == 0


def test_token_files_hold_all_documents_in_order(spark, docs, no_docs, library, definition, rows, tmp_path):
    index = token_files.write_token_files(docs, definition, f"file://{tmp_path}/files", end_id=2)
    got = token_files.read_token_files(spark, index).orderBy("start").collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, (r[1] or "").encode()))
    start = 0
    for row, want in zip(got, order, strict=True):
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert (row.doc_id, row.start, ids) == (want[0], start, library_ids(library, want[1]) + [2])
        start += len(ids)
    empty = token_files.write_token_files(no_docs, definition, f"file://{tmp_path}/none", end_id=2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_token_file_reads_one_document_and_notices_damage():
    sink = io.BytesIO()
    documents = [(None, b""), (3, b"abcd" * 900), (7, b"\x01\0\0\0")]
    assert token_files.write_frames(sink, documents) == (3, 901)
    file = token_files.TokenFile(io.BytesIO(sink.getvalue()))
    assert (file.find(7), file.find(3), file.find(5)) == (b"\x01\0\0\0", b"abcd" * 900, None)
    data = bytearray(sink.getvalue())
    data[file.entries["stored"][0] + file.entries["stored"][1] + 12] ^= 1
    broken = token_files.TokenFile(io.BytesIO(bytes(data)))
    assert broken.find(3) == b"abcd" * 900
    with pytest.raises(Exception):
        broken.find(7)


def test_token_totals_follow_inserts_revisions_and_deletes(spark, docs, definition, library, rows, tmp_path):
    totals = token_counts.TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().count() == 0
    inserts = docs.withColumn("sign", F.lit(1))
    assert totals.commit("a", token_counts.count_tokens(inserts, definition), "v1")
    assert not totals.commit("a", token_counts.count_tokens(inserts, definition), "v1")
    want = Counter()
    for row in rows:
        want[row[3], row[2]] += len(library_ids(library, row[1]))
    found = {(r.source, r.lang): r.tokens for r in totals.totals().collect()}
    assert found == dict(want)
    # Revise document 1 and delete document 2, both of which are in one group each.
    old, gone = rows[1], rows[2]
    changes = [(old[3], old[2], -1, old[1]), (old[3], old[2], 1, "new text"), (gone[3], gone[2], -1, gone[1])]
    changes = spark.createDataFrame(changes, "source string, lang string, sign int, text string")
    assert totals.commit("b", token_counts.count_tokens(changes, definition), "v1")
    want[old[3], old[2]] += 2 - len(library_ids(library, old[1]))
    want[gone[3], gone[2]] -= len(library_ids(library, gone[1]))
    assert {(r.source, r.lang): r.tokens for r in totals.totals().collect()} == dict(want)
    # Another tokenizer version has totals of its own, and a group that empties disappears.
    assert totals.commit("c", changes.select("source", "lang", "sign", F.lit(5).alias("n_tokens")).filter("sign = 1"), "v2")
    assert totals.totals().filter("tokenizer_version = 'v2'").count() == 1
    assert totals.commit("d", changes.select("source", "lang", F.lit(-1).alias("sign"), F.lit(5).alias("n_tokens")).limit(1), "v2")
    assert totals.totals().filter("tokenizer_version = 'v2'").count() == 0
