"""Toxic passages, found by words that labelled toxic texts use far more than clean ones.

A few insults hardly move the perplexity of a whole text.  So the words of each text
are also weighed in short windows, and the heaviest window is the text's score.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.batches import text_column
from pagetables.session import new_run_dir, written

WORD = re.compile(r"[^\W\d_]+")
# Words in a window.
WINDOW = 50
# A word needs this many different toxic texts before it tells anything.
LEAST_TEXTS = 5
# The most words in the list, which all tasks hold.  The heaviest ones stay.
MOST_WORDS = 100_000
# Characters whose words are held at a time.
BLOCK = 1 << 16


def _words(text: str | None) -> Iterator[list[str]]:
    """The words of a text, in blocks that end at a space."""
    text, start = (text or "").lower(), 0
    while start < len(text):
        end = text.find(" ", start + BLOCK)
        end = end if end > 0 else len(text)
        yield WORD.findall(text, start, end)
        start = end


def _distinct_words(texts: list[str | None]) -> list[list[str]]:
    """The different words of each text, and an empty one that counts the text itself."""
    return [list({""}.union(*_words(text))) for text in texts]


def toxic_words(toxic: DataFrame, clean: DataFrame) -> dict[str, float]:
    """Weights of the words that mark toxic texts, from the column ``text`` of labelled ones.

    Each different text counts once for each of its words.  The weight is the log of
    how much more often toxic texts hold the word, less two standard errors, so words
    that few texts hold weigh little.  Only weights above zero are returned.
    """
    spark = toxic.sparkSession
    texts = toxic.select("text", F.lit(True).alias("toxic")).union(clean.select("text", F.lit(False))).distinct()
    words = text_column(spark, "text", lambda: _distinct_words, T.ArrayType(T.StringType()))
    held = texts.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")
    )
    held = written(held, new_run_dir(spark, "toxic-words"))
    totals = held.where("word = ''").first()
    if totals is None:
        return {}
    bad, good = F.col("bad") + 1, F.col("good") + 1
    ratio = F.log(bad / (totals["bad"] + 2)) - F.log(good / (totals["good"] + 2))
    weight = (ratio - 2 * F.sqrt(1 / bad + 1 / good)).alias("weight")
    telling = held.where((F.col("word") != "") & (F.col("bad") >= LEAST_TEXTS)).select("word", weight).where("weight > 0")
    return {r["word"]: r["weight"] for r in telling.orderBy(F.desc("weight"), "word").limit(MOST_WORDS).collect()}


def heaviest_window(text: str | None, weights: dict[str, float]) -> float:
    """The highest sum of weights over ``WINDOW`` consecutive words."""
    heaviest = total = 0.0
    before = 0
    inside: deque[tuple[int, float]] = deque()
    for words in _words(text):
        if not weights.keys().isdisjoint(words):
            for at, word in enumerate(words, before):
                if word in weights:
                    inside.append((at, weights[word]))
                    total += weights[word]
                    while inside[0][0] <= at - WINDOW:
                        total -= inside.popleft()[1]
                    heaviest = max(heaviest, total)
        before += len(words)
    return heaviest


def toxicity(spark: SparkSession, text: Column | str, weights: dict[str, float]) -> Column:
    """The score of each text; zero for null texts and those without a listed word."""
    return text_column(spark, text, lambda: lambda texts: [heaviest_window(t, weights) for t in texts], T.DoubleType())
