"""A corpus for training language models: five stages over a documents table.

Each stage takes what the one before kept.  ``run`` writes every stage's result
as Parquet in the shared folder before the next one reads it, so a lost executor
repeats part of a stage at most.  All stages but the last return the columns of
``documents``.

    python corpus_pipeline.py /data/corpus      # holds documents, labels and benchmark
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.bpe import decode_tokens, encode_texts
from pagetables.llm.contamination import without_matches
from pagetables.llm.near_duplicates import without_near_duplicates
from pagetables.llm.personal_data import mask_personal_data
from pagetables.llm.queries import fluency, table, tokenizer_file, toxic_labels, trusted_labels
from pagetables.operators.number_filter import rows_not_listed
from pagetables.session import LEAN, new_run_dir, settings, written


def keep_fluent(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that a model of trusted text finds unlikely for their language, and toxic ones.

    Texts without words have no perplexity and go.
    """
    # Written, as it is read twice: for the filter that spares most texts a shuffle, and for the join.
    path = new_run_dir(spark, "unlikely")
    judged = fluency(docs, trusted_labels(spark, root), toxic_labels(spark, root))
    judged.where("not kept").select(F.struct("doc_id", "lang", "text_key").alias("_row")).distinct().write.parquet(path)
    keyed = docs.withColumn("_key", F.struct("doc_id", "lang", F.xxhash64("text").alias("text_key")))
    return rows_not_listed(keyed, "_key", spark.read.parquet(path), "_row").drop("_key")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark."""
    return without_matches(docs, table(spark, root, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, their number and the bytes they decode to.

    Written here, so that Python gets few texts at a time.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with settings(spark, LEAN):
        decoded = decode_tokens(encode_texts(docs, ranks), ranks)
        found = decoded.select(
            "doc_id", "tokens", F.size("tokens").alias("n_tokens"), F.octet_length("decoded").alias("n_bytes")
        )
        return written(found, new_run_dir(spark, "tokens"))


STAGES = [
    ("quality", keep_fluent),
    ("near duplicates", drop_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_people),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The encoded corpus from the tables under ``root``."""
    docs = table(spark, root, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
