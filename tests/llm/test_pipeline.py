"""The pipeline's stages on made-up documents."""

from __future__ import annotations

import numpy as np
from llm_rows import SCHEMA, prose

import corpus_pipeline
from imageframe.llm import bpe


def test_each_stage_takes_effect(spark, definition, tmp_path):
    texts = {i: prose(i, 120) for i in range(6)}
    texts |= {6: texts[1], 7: "too short", 8: "spam ham eggs " * 40, 9: None}
    texts[2] += " reach me at ann.lee@mail.example.org"  # made up for this test
    rows = [(i, t, "en", "s", len(t or ""), None, None, None) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    items = [("item", " ".join(texts[3].split()[20:40]))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: bytes(r.token_ids) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {0, 1, 2, 4, 5}
    encoder = bpe.BytePairEncoder(definition)
    assert got[4] == encoder.encode(texts[4])
    assert np.frombuffer(got[2], "<u4").size > 120 and "ann</w>" not in encoder.decode(got[2]).split()


def test_further_columns_null_ids_and_empty_tables(spark, tmp_path):
    """Columns named like those that the operations add, or with dots, go through all stages."""
    names = ["doc_id", "text", "ledger", "overlap", "n_replaced", "a.b", "row", "n chars"]
    texts = [prose(i, 120) for i in range(8)]
    texts[3] += " reach me at ann.lee@mail.example.org"  # made up for this test
    ids = [1, 1, None, None, 5, 6, 7, 8]
    rows = [(i, t, "kept", "kept", 7, f"own {n}", None, "kept") for n, (i, t) in enumerate(zip(ids, texts))]
    schema = ", ".join(f"`{n}` {'bigint' if n in ('doc_id', 'n_replaced') else 'string'}" for n in names)
    spark.createDataFrame([("item", prose(99, 40))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for table, left in ((rows, 8), ([], 0)):
        docs = spark.createDataFrame(table, schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, str(tmp_path))
            assert result.columns == names, name
            result.write.parquet(folder := str(tmp_path / f"{name} {left}"))
            docs = spark.read.schema(result.schema).parquet(folder)
            assert docs.count() == left, name
        kept = docs.select("`a.b`", "ledger", "n_replaced").collect()
        assert sorted(map(tuple, kept)) == [(f"own {n}", "kept", 7) for n in range(left)]
        assert corpus_pipeline.encode(spark, docs, str(tmp_path)).count() == left
