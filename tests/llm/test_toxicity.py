"""Toxicity scores against brute force, and on labelled texts that the weights have not seen."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from pagetables.llm import queries
from pagetables.llm.toxicity import WINDOW, heaviest_window, toxic_words, toxicity


def test_heaviest_window_equals_brute_force():
    rng = np.random.default_rng(3)
    weights = {"b": 1.0, "c": 2.5, "ü": 4.0}
    for n in (0, 1, WINDOW, WINDOW + 1, 400, 60_000):
        words = ["abcdefghijklmnopqrstuvwxyzü"[i] for i in rng.integers(0, 27, n)]
        windows = [words[i : i + WINDOW] for i in range(max(n, 1))]
        expected = max(sum(weights.get(w, 0) for w in window) for window in windows)
        assert np.isclose(heaviest_window(", ".join(words).upper(), weights), expected)
    assert heaviest_window(None, weights) == 0


def test_words_of_toxic_texts(spark, documents):
    """The texts are made up for the test."""
    toxic = [f"you nitwit number {chr(97 + i)}" for i in range(20)] + ["you rare"] * 50 + [None, ""]
    clean = [f"you are number {chr(97 + i)}" for i in range(20)] + ["", None]
    found = toxic_words(documents(toxic), documents(clean))
    assert found.keys() == {"nitwit"}
    # 23 toxic and 22 clean texts once copies are left out, 20 of them with the word.
    ratio = np.log(21 / 25) - np.log(1 / 24)
    assert np.isclose(found["nitwit"], ratio - 2 * np.sqrt(1 / 21 + 1))
    assert toxic_words(documents([]), documents([])) == {}
    scores = documents([None, "", "Nitwit!", "x" * 10**6]).select(toxicity(spark, "text", found)).collect()
    assert [r[0] > 0 for r in scores] == [False, False, True, False]


def test_toxic_texts_are_found_among_unseen_ones(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labelled = queries.table(spark, root, "documents").join(queries.table(spark, root, "labels"), "doc_id")
    seen = F.xxhash64("text").bitwiseAND(F.lit(1)) == 0
    toxic, clean = F.col("toxic") == 1, (F.col("toxic") == 0) & (F.col("quality") == 1)
    weights = toxic_words(labelled.where(seen & toxic), labelled.where(seen & clean))
    rated = labelled.where(~seen).select("toxic", "quality", toxicity(spark, "text", weights).alias("score")).toPandas()
    good = rated[(rated.toxic == 0) & (rated.quality == 1)].score
    limit = good.quantile(queries.TOXIC_QUANTILE)
    assert (rated[rated.toxic == 1].score > limit).mean() > 0.75
    assert (good > limit).mean() < 0.01
