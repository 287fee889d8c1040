"""Odd rows: nulls, empty and repeated texts, empty tables and clashing columns.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagetables.llm import queries
from pagetables.llm.bpe import ByteBpe, decode_tokens, encode_texts, joined_tokens, token_bytes
from pagetables.operators.components import connected_components
from pagetables.operators.number_filter import filter_of, filter_size, passes
from pagetables.llm.contamination import benchmark_matches, without_matches
from pagetables.llm.language_model import perplexity, train
from pagetables.llm.licenses import scan_licenses
from pagetables.llm.near_duplicates import near_duplicate_classes, uniting_links, without_near_duplicates
from pagetables.llm.personal_data import find_personal_data, mask_personal_data
from pagetables.llm.sharding import assign_shards, longest_first
from pagetables.llm.tokens import TokenCounter, count_tokens
from pagetables.llm.urls import Rule, filter_urls
from pagetables.llm.weak_supervision import judge_quality

TEXTS = [None, "", " \n ", "word", "word", "long " * 30_000]
RANKS, MODEL = (queries.tokenizer_file(n) for n in ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"))


@pytest.mark.parametrize("texts", [TEXTS, []])
def test_every_row_gets_a_result(spark, documents, texts):
    table = documents(texts)
    items = spark.createDataFrame([(1, "word"), (2, None), (None, "x")], "item_id long, text string")
    for found in (
        scan_licenses(table, queries.LICENSE_PHRASES), count_tokens(table, MODEL),
        decode_tokens(encode_texts(table, RANKS), RANKS), assign_shards(table, 3), judge_quality(table),
        benchmark_matches(table, items), near_duplicate_classes(table), find_personal_data(table),
    ):
        assert sorted(r.doc_id for r in found.collect()) == list(range(len(texts)))
    for kept in (without_matches(table, items), without_near_duplicates(table), mask_personal_data(table)):
        assert kept.columns == table.columns
        kept.collect()


def test_huge_text_is_spliced_right():
    with open(MODEL, encoding="utf-8") as f:
        model = f.read()
    small, whole = TokenCounter(model, chunk=200, overlap=4), TokenCounter(model, chunk=10**9)
    for text in ("a b" * 500, "x" * 3000, " " * 900 + "y", "é　ü <|endoftext|>\n" * 90, "it's 12, ok?  " * 80):
        assert small.count(text) == whole.count(text)


def test_ids_stay_in_arrays():
    """Four bytes for each id, and the same ids whatever stands around long white space."""
    with open(RANKS, "rb") as f:
        ranks = f.read()
    bpe, tokens = ByteBpe(ranks), token_bytes(ranks)
    texts = [None, "", "it's  é　ü\n", "q" + " " * 20_001 + "y z" + "\n" * 10_001]
    found = [bpe.encode(text) for text in texts]
    assert [ids.nbytes for ids in found] == [4 * len(ids) for ids in found]
    assert found[2].tolist() == bpe.encoding.encode_ordinary(texts[2])
    lists = pa.array([*found, None], pa.list_(pa.int32()))
    assert joined_tokens(lists, tokens).to_pylist() == [(text or "").encode() for text in [*texts, None]]


def test_similar_notice_is_found_and_others_are_not(documents):
    notice = "This file is released, under the terms of the MIT License."
    found = scan_licenses(documents([notice, "the license was released", "mit der under"]), []).orderBy("doc_id")
    assert [[s.label for s in r.similar] for r in found.collect()] == [["mit"], [], []]


def test_distrust_spreads_against_links(spark):
    page = '<a href="{}">x</a>'
    pages = spark.createDataFrame([
        (1, "http://bad.test/", ""), (2, "http://farm.test/", page.format("http://bad.test/1")),
        (3, "http://good.test/", page.format("//fine.test/")), (4, "http://fine.test/", None), (5, None, None),
    ], "page_id long, url string, html string")
    rules = [Rule("block", "bad.test", "/"), Rule("allow", "good.test", "/")]
    found = {r.page_id: r.verdict for r in filter_urls(pages, rules).collect()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_longest_first_uses_the_least_loaded_shard():
    assert longest_first([(5, "a"), (4, "b"), (3, "c"), (3, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def brute_force_model(texts):
    """The probability of a word after another one, by the textbook formula."""
    circles = [["", *t.split()] for t in texts if t.split()]
    pairs = Counter((c[i - 1], c[i]) for c in circles for i in range(len(c)))
    met, times = Counter(w for _, w in pairs), Counter()
    for (v, _), n in pairs.items():
        times[v] += n

    def discounts(counts):
        n1, n2, n3, n4 = (max(list(counts).count(k), 1) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        more = [min(max(2 - 3 * y * n3 / n2, 0.1), 1.9), min(max(3 - 4 * y * n4 / n3, 0.1), 2.9)]
        return lambda n: 0 if not n else [y, *more][min(n, 3) - 1]

    of_pair, of_word = discounts(pairs.values()), discounts(met.values())
    unknown = sum(map(of_word, met.values())) / len(pairs) / (len(met) + 1)
    word = lambda w: (met[w] - of_word(met[w])) / len(pairs) + unknown

    def probability(v, w):
        if not times[v]:
            return word(w)
        left = sum(of_pair(n) for (x, _), n in pairs.items() if x == v) / times[v]
        return (pairs[v, w] - of_pair(pairs[v, w])) / times[v] + left * word(w)

    return probability, list(met)


def test_perplexity_equals_brute_force(spark, documents):
    rng = np.random.default_rng(1)
    make = lambda n: " ".join("abcdefghijklmnopqrst"[i] for i in rng.geometric(0.2, n).clip(1, 20) - 1)
    trusted = [make(n) for n in (1, 5, 40, 200, 300)] + ["a b", "a b", "", None]
    probability, words = brute_force_model([t or "" for t in trusted])
    for before in ("a", "", "never seen"):
        assert np.isclose(sum(probability(before, w) for w in [*words, "unknown"]), 1)
    texts = [make(60), "a", "a b zz \u00fc zz", trusted[3], trusted[3], "", " \n", None]
    keyed = documents(texts).withColumnRenamed("doc_id", "key")
    found = perplexity(keyed.union(keyed), train(documents(trusted))).orderBy("key").collect()
    for text, row in zip(texts, found, strict=True):
        circle = ["", *(text or "").split()]
        logs = [np.log(probability(circle[i - 1], circle[i])) for i in range(len(circle))]
        assert row.n_predicted == (len(circle) if len(circle) > 1 else 0)
        assert row.perplexity is None if len(circle) == 1 else np.isclose(row.perplexity, np.exp(-np.mean(logs)))


def test_perplexity_reads_each_text_once(spark, documents):
    read = spark.sparkContext.accumulator(0)

    def counted(text: pa.Array) -> pa.Array:
        read.add(len(text))
        return text

    keyed = documents(["a b", "b c", None] * 20).select(
        F.col("doc_id").alias("key"), F.arrow_udf(counted, "string")("text").alias("text")
    )
    assert perplexity(keyed, train(documents(["a b c"]))).count() == read.value == 60


def test_small_model_sends_little(spark, documents, monkeypatch):
    """All that tasks get passes through the memory of the driver."""
    sent, broadcast = [], spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda value: sent.append(sum(a.nbytes for a in value)) or broadcast(value)
    )
    keyed = documents(["a b", "b c"]).withColumnRenamed("doc_id", "key")
    assert perplexity(keyed, train(documents(["a b c"]))).count() == 2
    assert sent and max(sent) < 1 << 20


@pytest.mark.parametrize("count", [1, 1000, 50_000])
def test_filter_fits_its_list(spark, count):
    listed, others = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, (2, count))
    known = filter_of(spark.createDataFrame(pa.table({"n": listed})), "n", filter_size(count))
    assert passes(known, listed).all() and passes(known, others).mean() < 0.03


@pytest.mark.parametrize("trusted", [[], [0, 1, 2]])
def test_fluency_of_odd_rows(spark, documents, trusted):
    """Without trusted text there is no limit, and only texts without words go."""
    labels = spark.createDataFrame([(i,) for i in trusted], "doc_id long")
    found = {r.doc_id: r.kept for r in queries.fluency(documents(TEXTS), labels).collect()}
    assert len(found) == len(TEXTS) and not any(found[i] for i in (0, 1, 2)) and all(found[i] for i in (3, 4, 5))
    assert queries.fluency(documents([]), labels).count() == 0


def test_personal_data_by_checksum_and_context(documents):
    texts = [
        "IBAN DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00",
        "ssn 123-45-6789", "part 123-45-6789", "ü a@b.co_c@d.ef", "1.2.3.4 1.2.3.999",
    ]
    found = find_personal_data(documents(texts)).orderBy("doc_id").collect()
    spans = [[(s.kind, s.start, s.end) for s in r.spans] for r in found]
    assert spans == [[("iban", 5, 32)], [("ssn", 4, 15)], [], [("email", 2, 8), ("email", 8, 15)], [("ip", 0, 7)]]
    masked = mask_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert masked[1].text == "ssn [ssn]" and masked[2].text == texts[2]


def test_secrets_need_context(documents):
    """The secrets are made up for the test."""
    secret = "1f9c654e721b4f812088970e66a6345cee33dd6a"
    texts = [f'api_key = "{secret}"', f"commit {secret} of today", "token = aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", f"Token:\n{secret}"]
    found = find_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.spans] for r in found] == [[("secret", 11, 51)], [], [], [("secret", 7, 47)]]
    assert mask_personal_data(documents(texts)).orderBy("doc_id").first().text == 'api_key = "[secret]"'


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_one_of_each_copy_stays(documents):
    text = " ".join(f"w{i}" for i in range(60))
    table = documents([text, text, text + " end", "other words here", None, None], [7, 7, 3, 4, 5, 6])
    assert sorted(r.doc_id for r in without_near_duplicates(table).collect()) == [3, 4, 5, 6]


def test_few_links_in_a_large_family_are_found(documents):
    """Texts from one template are linked only when about the same words of it were replaced."""
    rng = np.random.default_rng(5)
    n, words = 700, 150
    replaced = np.zeros((n, words), bool)
    for row in replaced:
        row[rng.choice(words, 3, replace=False)] = True
    # No replacement is used twice, so texts share shingles of the template only.
    texts = [" ".join(f"x{i}y{k}" if new else f"w{k}" for k, new in enumerate(row)) for i, row in enumerate(replaced)]
    held = ~np.lib.stride_tricks.sliding_window_view(replaced, 5, axis=1).any(axis=2)
    both = held.astype(int) @ held.T.astype(int)
    expected = np.arange(n)
    for a, b in np.argwhere(np.triu(both >= 0.8 * (2 * held.shape[1] - both), 1)):
        low, high = sorted((expected[a], expected[b]))
        expected[expected == high] = low
    assert n / 2 < len(set(expected)) < n
    found = near_duplicate_classes(documents(texts)).orderBy("doc_id").collect()
    assert [r.class_id for r in found] == expected.tolist()


@pytest.mark.parametrize("one_block", [True, False])
def test_links_unite_classes_across_tiles(one_block):
    """Text i shares nine of its ten shingles with text i + 1500 only."""
    own = [[*range(20 * i, 20 * i + 9), 20 * i + 9 + half] for half in (0, 1) for i in range(1500)]
    blocks = np.zeros(3000, np.int64) if one_block else np.repeat([3, 7], 1500)
    found = uniting_links(np.arange(3000), blocks, pa.array(own, pa.list_(pa.int32())), 0.8)
    assert sorted(found) == [(i, i + 1500) for i in range(1500)]
