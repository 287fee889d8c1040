"""Quality rules that vote, combined by how often each is found to be right.

A rule votes for or against a document or abstains.  No rule has to pass.  How
much a vote counts is estimated without labels, by expectation-maximisation: if
a document's quality were known, the rules' accuracies could be counted, and
with these the quality can be estimated, in turns.

Documents with the same votes are alike to the estimate, so it runs on the
number of documents for each pattern of votes: at most 3 to the number of
rules, counted over all documents.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.batches import text_column
from pagetables.session import spark_checkpoint

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# ASCII marks that prose has few of.
MARKS = b"!\"#$%&*+/<=>?@[\\]^_`{|}~"
FEATURES = T.StructType([
    T.StructField(name, T.LongType())
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines", "n_marks")
])
WINDOW = 3


def repeated_words(words: list, window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    first: dict = {}
    inside = bytearray(len(words))
    for i, run in enumerate(runs):
        j = first.setdefault(run, i)
        if j != i:
            inside[i : i + window] = inside[j : j + window] = b"\1" * window
    return sum(inside)


def text_features(text: str | None) -> tuple[int, ...]:
    """The values of ``FEATURES`` for one text; all 0 for a null one."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(bytes.isupper, words)),
        len(lines),
        len(data) - len(data.translate(None, MARKS)),
    )


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Votes over the features: -1 against, 1 for, 0 abstains."""
    share = lambda part, of: F.col(part) / F.greatest(F.col(of), F.lit(1))
    symbols, capitals = share("n_symbols", "n_words"), share("n_capitals", "n_words")
    copies, repeats = share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")
    length, marks = share("word_chars", "n_words"), share("n_marks", "n_words")
    return {
        "symbols": _vote(symbols > 0.1, symbols < 0.02),
        "marks": _vote(marks > 0.3, marks < 0.1),
        "capitals": _vote(capitals > 0.3, capitals < 0.1),
        "lines": _vote(copies > 0.3, copies < 0.05),
        "repeats": _vote(repeats > 0.3, repeats < 0.1),
        "length": _vote((length < 3) | (length > 12), length.between(4, 9)),
    }


def estimate_quality(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good quality for each row of votes in ``patterns``.

    Starts from the majority, so that "good" means what most votes mean by it.
    """
    good = np.clip(0.5 + patterns.sum(axis=1) / (2 * patterns.shape[1]), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            weight = counts * share
            log = np.full(len(patterns), np.log((weight.sum() + 1) / (counts.sum() + 2)))
            for votes in patterns.T:
                for vote in (-1, 0, 1):
                    chance = (weight[votes == vote].sum() + 1) / (weight.sum() + 3)
                    log[votes == vote] += np.log(chance)
            logs.append(log)
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        done = np.abs(new - good).max(initial=0) < 1e-6
        good = new
        if done:
            break
    return good


def judge_quality(
    documents: DataFrame, votes: dict[str, Column] | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: id, the features, and ``p_good``, the probability of good quality.

    A null text has no words.  Repeated rows are judged alike, and each counts.
    """
    spark = documents.sparkSession
    votes = votes or rules()

    def make():
        return lambda texts: dict(zip(FEATURES.names, zip(*map(text_features, texts)))) or {n: [] for n in FEATURES.names}

    features = documents.select(
        F.col(doc_id).alias("doc_id"), text_column(spark, text, make, FEATURES).alias("_f")
    ).select("doc_id", "_f.*")
    # One digit for each vote names the pattern.
    pattern = sum(((vote + 1) * 3**i for i, vote in enumerate(votes.values())), F.lit(0))
    features = spark_checkpoint(features.withColumn("_pattern", pattern))
    found = dict(features.groupBy("_pattern").count().collect())
    every = np.array([p[::-1] for p in product((-1, 0, 1), repeat=len(votes))])
    good = estimate_quality(every, np.array([found.get(i, 0) for i in range(len(every))]))
    chances = F.array(*[F.lit(float(p)) for p in good])
    return features.withColumn("p_good", F.get(chances, F.col("_pattern"))).drop("_pattern")
