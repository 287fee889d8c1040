"""Quality by perplexity under a Kneser-Ney model of trusted text.

The model predicts each word from the one before it.  A text is read as a circle
closed by one boundary mark, so every word is predicted once and predicts once.

The log probability of a text is a sum of weights over its words and pairs of
words.  A word's weight covers its own probability and, as the word before, what
it leaves to words it was not seen with; a pair that was seen has a weight for the
difference.  So texts are scored by joining their words and pairs with a table of
weights, and both tables may be of any size.

The most frequent words and pairs never go through a join: their rows, up to a fixed
number, are sent to all tasks.  That keeps hot keys out of the shuffles.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.llm.batches import slices
from pagetables.operators.arrow import ship_package
from pagetables.operators.number_filter import filter_of, filter_size, passes
from pagetables.session import LEAN, delete, new_run_dir, settings, written

# The most bits of the filter that spares texts the join of words without a weight (32 MB).
# With a larger model it lets more through, and results stay the same.
FILTER_BITS = 1 << 28
# The rare words and pairs of so many parts of the texts are joined with their weights, one
# part after the other.  A part's rows are all that is on disk, and each text is split once.
PARTS = 3
# The most words, and words and pairs, whose figures are sent to all tasks (12 bytes each).
FREQUENT_WORDS, FREQUENT_GRAMS = 1 << 17, 1 << 20
# Text whose words are held at a time, and text whose pairs are counted together before
# they are shuffled.  A task needs some thirty times the first.
WORD_BYTES, COUNT_BYTES = 1 << 20, 4 << 20
# Words of ordinary text added to each text before it is compared with the limit, as
# the perplexity of a few words says little.
ORDINARY_WORDS = 50


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word before and the word, for all texts in a row, and how many each has.

    A text of n words has n + 1 pairs, and one without words has none.
    """
    hashes, counts = [], []
    for piece in slices(texts, WORD_BYTES):
        words = []
        for text in piece.to_pylist():
            own = (text or "").split()
            if own:
                words += own
                words.append("")
            counts.append(len(own) + 1 if own else 0)
        hashes.append(pd.util.hash_array(np.array(words, object), categorize=False).view(np.int64))
    word = np.concatenate(hashes)
    return np.roll(word, 1), word, np.array(counts, np.int64)


def _places(often: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each gram stands in a sorted array, and whether it does.

    Sorted grams are found several times faster, as neighbours look at the same places.
    """
    order = np.argsort(grams)
    at = np.empty(len(grams), np.int64)
    at[order] = np.searchsorted(often, grams[order])
    return at, (np.append(often, 0)[at] == grams) & (at < len(often))


def count_pairs(texts: DataFrame, text: str = "text") -> DataFrame:
    """``before``, ``word`` and ``n``, how often the pair stands in the texts."""
    ship_package(texts.sparkSession)

    def count(batches):
        for batch in batches:
            for piece in slices(batch.column(0), COUNT_BYTES):
                before, word, _ = word_pairs(piece)
                _, first, times = np.unique((before << 1) ^ word, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"before": before[first], "word": word[first], "n": times})

    found = texts.select(text).mapInArrow(count, "before long, word long, n long")
    return found.groupBy("before", "word").agg(F.sum("n").alias("n"))


def _discounts(table: DataFrame, count: str) -> tuple[float, float, float]:
    """What modified Kneser-Ney takes from counts of one, two and more."""
    tally = table.agg(*[F.count_if(F.col(count) == k) for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(n, 1) for n in tally)
    y = n1 / (n1 + 2 * n2)
    return y, min(max(2 - 3 * y * n3 / n2, 0.1), 1.9), min(max(3 - 4 * y * n4 / n3, 0.1), 2.9)


def _taken(count: str, discounts: tuple[float, float, float]) -> Column:
    one, two, more = discounts
    return F.when(F.col(count) == 1, one).when(F.col(count) == 2, two).otherwise(more)


def _frequent(table: DataFrame, count: str, most: int) -> tuple[Column, int]:
    """True for the rows with the highest counts, ``most`` at the most; and the number of all rows."""
    level = F.floor(F.log2(count) * 8)
    sizes = table.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    lowest, held = float("inf"), 0
    for row in sizes:
        held += row["count"]
        if held > most:
            break
        lowest = row["level"]
    return level >= lowest, sum(row["count"] for row in sizes)


def _with_word(pairs: DataFrame, key: str, words: DataFrame, frequent: Column) -> DataFrame:
    """Add the figures of the word in the column ``key``."""
    often = F.broadcast(words.where(frequent).withColumnRenamed("word", key))
    rest = words.where(~frequent).withColumnRenamed("word", key)
    return pairs.join(often, key).unionByName(pairs.join(often, key, "left_anti").join(rest, key))


def train(texts: DataFrame, text: str = "text") -> tuple[DataFrame, float]:
    """Weights (``gram``, ``weight``, count ``n``) of words and pairs, and the log probability of an unknown word.

    Interpolated modified Kneser-Ney: pairs use their counts, and words the number
    of different words found before them.  All rows of ``texts`` are counted.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "word-model")
    with settings(spark, LEAN):
        pairs = written(count_pairs(texts, text), f"{folder}/pairs")
        of_pair = _discounts(pairs, "n")
        # Each pair counts for its word once, and for the word before with its count.
        sides = pairs.select("word", F.lit(1).alias("met"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("kept")).union(
            pairs.select("before", F.lit(0), "n", _taken("n", of_pair))
        )
        counts = written(
            sides.groupBy("word").agg(F.sum("met").alias("met"), F.sum("n").alias("times"), F.sum("kept").alias("kept")),
            f"{folder}/words",
        )
        of_word = _discounts(counts, "met")
        rows, total, given = counts.agg(F.count("*"), F.sum("met"), F.sum(_taken("met", of_word))).first()
        unknown = (given or 1) / (total or 1) / (rows + 1)
        p = (F.col("met") - _taken("met", of_word)) / (total or 1) + unknown
        # ``kept`` is what the counts after a word leave to words it was not seen with.
        words = counts.select("word", "times", "kept", p.alias("p"))
        frequent, _ = _frequent(counts, "times", FREQUENT_WORDS)
        seen = _with_word(pairs, "before", words.drop("p"), frequent).drop("times")
        seen = _with_word(seen, "word", words.drop("kept"), frequent)
        weight = F.log1p((F.col("n") - _taken("n", of_pair)) / F.col("kept") / F.col("p"))
        gram = F.shiftleft("before", 1).bitwiseXOR(F.col("word"))
        alone = F.log(F.col("p") / unknown * F.col("kept") / F.col("times"))
        weights = words.select(F.col("word").alias("gram"), alone.cast("float").alias("weight"), F.col("times").alias("n")).union(
            seen.select(gram, weight.cast("float"), "n")
        )
        weights = written(weights, f"{folder}/weights")
    delete(spark, f"{folder}/pairs")
    delete(spark, f"{folder}/words")
    return weights, math.log(unknown)


def _gather(batches, sent):
    """Rows for the rare words and pairs of texts, and one row about each text.

    That one has the summed weights of the frequent ones.
    """
    known, often, weight_of = sent.value
    names = ["gram", "doc", "key", "n", "sum"]
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        start = 0
        for piece in slices(batch.column(1), WORD_BYTES):
            before, word, counts = word_pairs(piece)
            text_of = np.repeat(np.arange(len(piece)), counts)
            summed = np.zeros(len(piece))
            for grams in (word, (before << 1) ^ word):
                held = passes(known, grams)
                grams, owner = grams[held], text_of[held]
                at, found = _places(often, grams)
                summed += np.bincount(owner[found], weight_of[at[found]], len(piece))
                rare = ~found
                empty = [pa.nulls(int(rare.sum()), t) for t in (pa.int64(), pa.int64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([pa.array(grams[rare]), pa.array(owner[rare] + number), *empty], names)
            numbers = np.arange(len(piece)) + number
            # The number of a text serves as a gram without a weight.
            about = [numbers, numbers, batch.column(0).slice(start, len(piece)), counts, summed]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in about], names)
            start += len(piece)
            number += len(piece)


def perplexity(texts: DataFrame, model: tuple[DataFrame, float]) -> DataFrame:
    """``key``, ``n_predicted`` and ``perplexity`` of texts with the columns ``key`` (long) and ``text``.

    Rows with one key must have one text, and give one row.  ``n_predicted`` counts
    the words and the end of the text.  Null texts and texts without words have 0 and
    a null perplexity.

    Weights of frequent words and pairs are summed where the text is read.  Each rare
    one is a row that is joined with its weight.
    """
    weights, unknown = model
    spark = texts.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "text-weights")
    with settings(spark, LEAN):
        frequent, grams = _frequent(weights, "n", FREQUENT_GRAMS)
        often = weights.where(frequent).select("gram", "weight").toArrow().sort_by("gram")
        known = filter_of(weights, "gram", filter_size(grams, FILTER_BITS))
        sent = spark.sparkContext.broadcast((known, often["gram"].to_numpy(), often["weight"].to_numpy()))
        del known, often
        rare = weights.where(~frequent).select("gram", "weight")
        for part in range(PARTS):
            # All rows with one key are in one part.
            of_part = texts.where(F.pmod(F.xxhash64("key"), F.lit(PARTS)) == part)
            gathered = of_part.select("key", "text").mapInArrow(
                partial(_gather, sent=sent), "gram long, doc long, key long, n long, sum double"
            )
            summed = gathered.join(rare, "gram", "left").groupBy("doc").agg(
                F.sum(F.coalesce("sum", "weight", F.lit(0.0))).alias("weight"), F.max("n").alias("n"), F.max("key").alias("key")
            )
            written(summed.groupBy("key").agg(F.max("weight").alias("weight"), F.max("n").alias("n")), f"{folder}/part={part}")
    sent.destroy()
    value = F.exp(-F.col("weight") / F.col("n_predicted") - unknown)
    total = spark.read.parquet(folder).withColumnRenamed("n", "n_predicted")
    return total.select("key", "n_predicted", F.when(F.col("n_predicted") > 0, value).alias("perplexity"))


def with_limits(
    scored: DataFrame, trusted: DataFrame, quantile: float, slack: float, lang: str = "lang"
) -> DataFrame:
    """Add ``adjusted``, the perplexity after some ordinary words, and ``limit``, the highest accepted.

    ``trusted`` holds rows of ``scored`` that the model has not seen.  The limit is
    the given quantile over those in a row's language times ``slack``.  A language
    without any takes the limit over all; it is null when there are none at all.
    """
    trusted = trusted.where("n_predicted > 0")
    n, log = F.col("n_predicted"), F.log("perplexity")
    mean = (F.sum(log * n) / F.sum(n)).alias("_mean")
    adjusted = F.exp((log * n + F.col("_mean") * ORDINARY_WORDS) / (n + ORDINARY_WORDS))
    limit = (F.percentile_approx(adjusted, F.lit(quantile), F.lit(10_000)) * slack).alias("_limit")

    means = trusted.groupBy(F.col(lang).alias("_lang")).agg(mean)
    same = F.col(lang).eqNullSafe(F.col("_lang"))
    own = trusted.join(means, same).groupBy("_lang").agg(F.first("_mean").alias("_mean"), limit)
    everywhere = trusted.agg(mean).first()[0]
    overall = trusted.withColumn("_mean", F.lit(everywhere).cast("double")).agg(limit).first()[0]
    filled = scored.join(own, same, "left").withColumns({
        "_mean": F.coalesce("_mean", F.lit(everywhere).cast("double")),
        "limit": F.coalesce("_limit", F.lit(overall).cast("double")),
    })
    return filled.select(*scored.columns, F.coalesce(adjusted, "perplexity").alias("adjusted"), "limit")
