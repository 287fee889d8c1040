"""Fingerprints and their groups against a plain computation over all pairs."""

from __future__ import annotations

import os
import re

import duckdb
import numpy as np
import pytest
import xxhash

from pagetables.llm.fingerprints import fingerprint_groups, near_fingerprints
from pagetables.llm.queries import similar_fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_equal_all_pairs(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = duckdb.sql(f"SELECT doc_id, text FROM '{root}/documents.parquet'").fetchall()
    prints = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    least = np.array([i for i, _ in rows])
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    while True:
        now = np.array([least[row].min() for row in near])
        if (now == least).all():
            break
        least = now
    expected = sorted((i, f"{p:016x}", int(c)) for (i, _), p, c in zip(rows, prints, least))
    assert sorted(map(tuple, similar_fingerprints(spark, root).collect())) == expected


def test_every_close_pair_is_found(spark):
    rng = np.random.default_rng(2)
    start = rng.integers(-(1 << 63), (1 << 63) - 1, 20)
    numbers = [int(s) ^ sum({int(np.int64(1) << np.int64(b)) for b in rng.integers(0, 64, k)}) for s in start for k in (0, 1, 2, 3, 4, 5)]
    numbers = sorted({int(np.uint64(n & (1 << 64) - 1).astype(np.int64)) for n in numbers})
    expected = {(a, b) for a in numbers for b in numbers if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    found = near_fingerprints(spark.createDataFrame([(n,) for n in numbers], "fingerprint long"))
    assert {tuple(r) for r in found.collect()} == expected and expected


def test_odd_rows(documents):
    found = fingerprint_groups(documents([None, "", " \n", "One  word", "one word", "x " * 100_000])).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [0, 0, 0, 3, 3, 5] and found[0].fingerprint == 0
    assert fingerprint_groups(documents([])).count() == 0
