"""Verbatim benchmark passages in documents, found with suffix arrays.

The documents are taken in shards, and each shard gets a suffix array: the
places of its words, sorted by the words that follow.  Every suffix of every
benchmark item is looked up in it by binary search, which gives all places
where the suffix's first words stand.

A match counts from ``window`` words on, so suffixes are sorted by that many
words.  Only places whose first words start some benchmark window can match, so
only these enter the array.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.batches import text_column
from pagetables.llm.words import split_words
from pagetables.session import spark_checkpoint

WINDOW = 10
# Benchmark text that a worker holds at a time.  A larger benchmark is searched
# block by block, with a pass over the documents for each.
BLOCK_BYTES = 4 << 20

_SPAN = T.StructType().add("start", T.LongType()).add("end", T.LongType())
_MATCH = T.StructType().add("start", T.LongType()).add("n_words", T.LongType()).add("item", T.StringType())
FOUND = (
    T.StructType().add("n_words", T.LongType()).add("spans", T.ArrayType(_SPAN))
    .add("items", T.ArrayType(T.StringType())).add("matches", T.ArrayType(_MATCH))
)


class Benchmark:
    """Benchmark items whose suffixes can be looked up in a shard of documents."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.names: list[str] = []
        words, item_of, starts, lengths = [], [], [], []
        for name, text in items:
            own = split_words(text)
            if own:
                length = min(window, len(own))
                count = len(own) - length + 1
                starts += range(len(words), len(words) + count)
                lengths += [length] * count
                item_of += [len(self.names)] * (len(own) + 1)
                # 0 stands for any other word and for the end of a text.
                words += [self.ids.setdefault(w, len(self.ids) + 1) for w in own] + [0]
                self.names.append(name)
        self.words = np.array(words + [0] * window, ">u4")
        self.item_of = np.array(item_of, np.int64)
        starts, lengths = np.array(starts, np.int64), np.array(lengths, np.int64)

        # Equal suffixes are looked up once, for all their items.
        low = self._suffixes(self.words, starts, lengths, 0)
        self.low, first, same = np.unique(low, return_index=True, return_inverse=True)
        self.lengths = lengths[first]
        self.high = self._suffixes(self.words, starts[first], self.lengths, 0xFFFFFFFF)
        held = np.unique(np.stack([same.ravel(), self.item_of[starts]], axis=1), axis=0)
        self.held_by = held[:, 1]
        self.held_from = np.searchsorted(held[:, 0], np.arange(len(self.low) + 1))

        self.singles = np.zeros(len(self.ids) + 1, bool)
        self.singles[self.words[starts[lengths == 1]]] = True
        self.pairs = np.unique(_pairs(self.words, starts[lengths > 1]))
        self.order = self._order()
        self.item_lists: dict[bytes, list[str]] = {}

    def _suffixes(self, words: np.ndarray, places: np.ndarray, lengths=None, fill: int = 0) -> np.ndarray:
        """The next ``window`` words of each place, as strings that sort like them.

        Beyond its length a suffix is filled up, so that all longer ones that
        begin like it lie between its fillings with the lowest and highest value.
        """
        rows = words[places[:, None] + np.arange(self.window)]
        if lengths is not None:
            rows[np.arange(self.window) >= lengths[:, None]] = fill
        return np.ascontiguousarray(rows, ">u4").view(f"S{4 * self.window}").ravel()

    def _order(self) -> np.ndarray:
        """The benchmark's own places, sorted by all words that follow (prefix doubling)."""
        rank, step = self.words.astype(np.int64), 1
        while True:
            after = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), np.int64)])
            found, new = np.unique(rank << 32 | after, return_inverse=True)
            if len(found) == len(rank) or step > len(rank):
                return np.argsort(new.ravel(), kind="stable")
            rank, step = new.ravel(), 2 * step

    def longest(self, words: np.ndarray) -> tuple[int, str]:
        """How many of the first words some item holds verbatim, and that item."""
        at = bisect_left(self.order, words.tobytes(), key=lambda i: self.words[i : i + len(words)].tobytes())
        best = (0, 0)
        for i in self.order[max(at - 1, 0) : at + 1]:
            own = self.words[i : i + len(words)]
            differs = np.flatnonzero((own != words[: len(own)]) | (own == 0))
            best = max(best, (int(differs[0]) if len(differs) else len(own), int(i)))
        return best[0], self.names[self.item_of[best[1]]]

    def search(self, texts: list[str | None]) -> dict[str, list]:
        """What each text of one shard shares with the items (the fields of ``FOUND``)."""
        words, sizes = [], []
        for text in texts:
            own = split_words(text)
            sizes.append(len(own))
            words += map(self.ids.get, own, repeat(0))
            words.append(0)
        words = np.array(words + [0] * self.window, ">u4")
        begins = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64) + 1)])

        known = np.flatnonzero(words)
        starts = self.singles[words[known]] | np.isin(_pairs(words, known), self.pairs)
        places = known[starts]
        suffixes = self._suffixes(words, places)
        order = np.argsort(suffixes, kind="stable")
        places, suffixes = places[order], suffixes[order]
        first = np.searchsorted(suffixes, self.low, "left")
        times = np.searchsorted(suffixes, self.high, "right") - first
        which = np.repeat(np.arange(len(times)), times)
        hits = places[np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + first[which]]

        edges = np.bincount(hits, minlength=len(words) + 1)
        edges = edges - np.bincount(hits + self.lengths[which], minlength=len(words) + 1)
        covered = np.concatenate([[0], np.cumsum(edges) > 0]).astype(np.int8)
        change = np.diff(covered)
        spans = np.stack([np.flatnonzero(change > 0), np.flatnonzero(change < 0)], axis=1)

        result = {"n_words": sizes, "spans": [[] for _ in texts], "items": [[] for _ in texts], "matches": [[] for _ in texts]}
        for row, (start, end) in zip(np.searchsorted(begins, spans[:, 0], "right") - 1, spans):
            begin = begins[row]
            result["spans"][row].append({"start": start - begin, "end": end - begin})
        by_text = np.lexsort([hits])
        hits, which = hits[by_text], which[by_text]
        bounds = np.searchsorted(hits, begins)
        for row in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[row], bounds[row + 1])
            result["items"][row] = self._items(np.unique(which[own]))
            result["matches"][row] = list(self._matches(words, hits[own], begins[row], begins[row + 1]))
        return result

    def _items(self, suffixes: np.ndarray) -> list[str]:
        """Names of the items that hold any of the suffixes.  Copies of a passage ask for the same."""
        key = suffixes.tobytes()
        if key not in self.item_lists:
            if len(self.item_lists) > 10_000:
                self.item_lists.clear()
            items = {i for s in suffixes for i in self.held_by[self.held_from[s] : self.held_from[s + 1]]}
            self.item_lists[key] = sorted({self.names[i] for i in items})
        return self.item_lists[key]

    def _matches(self, words: np.ndarray, hits: np.ndarray, begin: int, end: int) -> Iterator[dict]:
        """The longest matches of a text from left to right."""
        reached = 0
        for hit in np.unique(hits):
            # A place inside the last match can only start a longer one near its end.
            if hit + self.window > reached:
                size, item = self.longest(words[hit:end])
                if hit + size > reached:
                    reached = hit + size
                    yield {"start": hit - begin, "n_words": size, "item": item}


def _pairs(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    return words[places].astype(np.int64) << 32 | words[places + 1].astype(np.int64)


def _blocks(benchmark: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of at most ``limit`` bytes (or one longer item)."""
    block, held = [], 0
    for name, content in benchmark.select(F.col(item_id).cast("string"), text).dropna().toLocalIterator():
        if block and held + len(content) > limit:
            yield block
            block, held = [], 0
        block.append((name, content))
        held += len(content)
    yield block


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Per row: id, ``n_words``, ``n_hit``, ``items`` and ``matches``.

    ``n_hit`` counts the words inside any run of ``window`` words that an item
    holds too; an item with fewer words counts as a whole.  ``items`` are the
    ids of such items as sorted strings, and ``matches`` the longest verbatim
    matches with their place.  Null texts have no words; items without an id or
    words match nothing.
    """
    spark = documents.sparkSession
    table = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found: list[Column] = []
    for n, block in enumerate(_blocks(benchmark, item_id, item_text, block_bytes)):
        if found:
            table = spark_checkpoint(table)
        shared = spark.sparkContext.broadcast(block)
        table = table.withColumn(
            f"_{n}", text_column(spark, "text", lambda shared=shared: Benchmark(shared.value, window).search, FOUND)
        )
        found.append(F.col(f"_{n}"))
    spans = F.concat(*[f["spans"] for f in found])
    hit = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1))))
    return table.select(
        "doc_id", found[0]["n_words"].alias("n_words"), F.size(hit).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.concat(*[f["items"] for f in found]))).alias("items"),
        F.concat(*[f["matches"] for f in found]).alias("matches"),
    )


def without_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The documents that share no run of ``window`` words with the benchmark, all columns kept."""
    spark = documents.sparkSession
    for block in _blocks(benchmark, item_id, item_text, BLOCK_BYTES):
        shared = spark.sparkContext.broadcast(block)

        def make(shared=shared):
            search = Benchmark(shared.value, window).search
            return lambda texts: [not spans for spans in search(texts)["spans"]]

        documents = documents.where(text_column(spark, text, make, T.BooleanType()))
    return documents
