"""The corpus pipeline against its stages run by hand, and the effect of each stage."""

from __future__ import annotations

import os

import corpus_pipeline
from pagetables.llm.bpe import decode_tokens
from pagetables.llm.queries import table, tokenizer_file


def test_pipeline_equals_its_stages(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = table(spark, root, "documents")
    labels = table(spark, root, "labels").where("quality = 1 and toxic = 0")
    long = documents.join(labels, "doc_id", "left_semi").where("n_chars between 2000 and 4000").orderBy("doc_id")
    good = long.select(documents.columns).limit(3).collect()
    passage = max((r.text or "" for r in table(spark, root, "benchmark").collect()), key=len)
    # Made up for the test: a copy, a passage of the benchmark, an address, and rows without words.
    added = [
        (10**6, good[0].text), (10**6 + 1, f"{good[1].text} {passage}"), (10**6 + 2, good[2].text[:1500] + " made.up@example.org"),
        (10**6 + 3, None), (10**6 + 4, " \n"),
    ]
    rows = [(i, text, good[0].lang, "made up", len(text or "")) for i, text in added]
    documents.union(spark.createDataFrame(rows, documents.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        table(spark, root, name).write.parquet(f"{tmp_path}/{name}.parquet")

    docs, kept = table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), documents.schema)
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    quality, copies, passages, masked = kept
    assert 10**6 in quality and not {10**6 + 3, 10**6 + 4} & set(quality)
    assert 10**6 not in copies and len(copies) < len(quality)
    assert 10**6 + 1 not in passages
    assert all("made.up@" not in text for text in masked.values()) and passages.keys() == masked.keys()

    found = corpus_pipeline.run(spark, str(tmp_path))
    decoded = decode_tokens(found.select("doc_id", "tokens"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert {r.doc_id: r.decoded.decode() for r in decoded.collect()} == masked
