"""The operators applied to whole tables of a dataset root.

Each function takes ``(spark, root)``, where ``root`` holds ``{name}.parquet``
tables, and returns one row per document or page.  Tokenizer files are read from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm import language_model
from pagetables.llm.bpe import decode_tokens, encode_texts
from pagetables.llm.contamination import benchmark_matches
from pagetables.llm.fingerprints import fingerprint_groups
from pagetables.llm.licenses import scan_licenses
from pagetables.llm.near_duplicates import near_duplicate_classes
from pagetables.llm.personal_data import find_personal_data
from pagetables.llm.sharding import assign_shards
from pagetables.llm.tokens import count_tokens
from pagetables.llm.toxicity import toxic_words, toxicity
from pagetables.llm.urls import Rule, filter_urls
from pagetables.llm.weak_supervision import judge_quality
from pagetables.operators.number_filter import rows_maybe_listed
from pagetables.session import delete, new_run_dir, written

LICENSE_PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
SHARDS = 24
BASE_KINDS = ("email", "ip", "card", "phone")
# Trusted documents above this quantile of perplexity are the odd ones out; the
# slack keeps ordinary text that is a little further off.
QUANTILE, SLACK = 0.99, 1.15
# Trusted documents above this quantile have the most words of toxic texts close together.
TOXIC_QUANTILE = 0.995


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of each document, from phrases and from similar notices."""
    found = scan_licenses(table(spark, root, "documents"), LICENSE_PHRASES)
    starts, phrases = F.col("places.start"), F.col("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _joined(phrases).alias("base_labels"),
        _joined(F.concat(phrases, F.col("similar.label"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("similar.score"), F.lit(0.0))).alias("score"),
    )


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return count_tokens(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_tokens(encode_texts(table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return filter_urls(table(spark, root, "pages"), URL_RULES)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard and a slot in it for each document, with shards of near equal bytes."""
    placed = assign_shards(table(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def trusted_labels(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that people found good and not toxic."""
    return table(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def toxic_labels(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that people found toxic."""
    return table(spark, root, "labels").where("toxic = 1").select("doc_id")


def fluency(documents: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None) -> DataFrame:
    """Id, language, text hash, perplexity and toxicity of each document, its limits, and whether it is kept.

    The model is trained on one half of the trusted texts, and the other half, new to
    it, sets the limits.  Equal texts are in the same half.  Texts without words are
    not kept; when no trusted text sets a limit, all others are.

    ``toxic`` holds the ids of documents known to be toxic.  Their half of the texts
    shows which words mark such texts.  Without it, every toxicity is zero.
    """
    keyed = documents.select(
        "doc_id", "lang", F.xxhash64("text").alias("text_key"), F.xxhash64("doc_id", "text").alias("key"), "text"
    )
    spark = documents.sparkSession
    held_out = F.col("text_key").bitwiseAND(F.lit(1)) == 1
    marked = trusted.select("doc_id", F.lit(True).alias("good"), F.lit(False).alias("bad"))
    if toxic is not None:
        marked = marked.union(toxic.select("doc_id", F.lit(False), F.lit(True)))
    marked = marked.groupBy("doc_id").agg(F.bool_or("good").alias("good"), F.bool_or("bad").alias("bad"))
    # Only texts that may be labelled are shuffled.  They are written, as a task that both
    # chose and read them would need twice the Python workers.
    folder = new_run_dir(spark, "labelled-texts")
    known = rows_maybe_listed(keyed.where(~held_out), "doc_id", marked).join(marked, "doc_id")
    known = written(known.select("text", "good", "bad"), folder)
    model = language_model.train(known.where("good"))
    marks = toxic_words(known.where("bad"), known.where("good")) if toxic is not None else {}
    delete(spark, folder)
    rated = keyed.withColumn("toxicity", toxicity(spark, "text", marks) if marks else F.lit(0.0)).drop("text")
    path = new_run_dir(spark, "perplexity")
    scored = written(rated.join(language_model.perplexity(keyed, model), "key"), path)
    # Written, as each limit reads it again.
    unseen = written(scored.where(held_out).join(trusted, "doc_id", "left_semi"), new_run_dir(spark, "unseen"))
    limited = language_model.with_limits(scored, unseen, QUANTILE, SLACK)
    most = unseen.agg(F.percentile_approx("toxicity", F.lit(TOXIC_QUANTILE), F.lit(10_000))).first()[0]
    fluent = F.col("perplexity").isNotNull() & F.coalesce(F.col("adjusted") <= F.col("limit"), F.lit(True))
    civil = F.coalesce(F.col("toxicity") <= F.lit(most).cast("double"), F.lit(True))
    return limited.withColumn("toxicity_limit", F.lit(most).cast("double")).withColumn("kept", fluent & civil)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity and toxicity of each document, their limits, and whether it is kept."""
    judged = fluency(table(spark, root, "documents"), trusted_labels(spark, root), toxic_labels(spark, root))
    return judged.select("doc_id", "lang", "perplexity", "adjusted", "limit", "toxicity", "toxicity_limit", "kept")


def voted_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document, and whether base rules and voting rules keep it."""
    judged = judge_quality(table(spark, root, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good",
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in which items'."""
    found = benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest_match"),
    )


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of each document, named by its smallest id."""
    found = near_duplicate_classes(table(spark, root, "documents"))
    return found.select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_personal_data(table(spark, root, "documents"))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(named(base), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"),
    )


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document, and the smallest id among those linked to it."""
    found = fingerprint_groups(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
