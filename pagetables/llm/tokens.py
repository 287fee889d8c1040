"""Token counts of whole texts by a byte-level BPE tokenizer file.

A byte-level tokenizer first splits a text by a fixed pattern and then merges
bytes inside each match.  No match of that pattern holds a visible character
followed by white space, and no special string holds white space.  So the text
can be cut wherever white space follows a visible character, and the parts
encoded alone give the same tokens.  Two uses follow from this:

* A text of ordinary length is cut at every such place.  Most parts are words
  seen before, whose counts are remembered.
* A huge text is encoded in overlapping chunks with offsets.  Two neighbouring
  chunks are spliced at a place in their overlap where both have a token
  boundary and which is such a cut.  An overlap without one is widened.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.batches import text_column

# The characters with the Unicode property White_Space.
WHITE_SPACE = "".join(map(chr, [
    *range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]))
#: White space with the visible characters after it; white space at the end.
SEGMENT = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
CUT = re.compile(f"(?<=[^{WHITE_SPACE}])[{WHITE_SPACE}]")

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
# Remembered segments per worker, some tens of megabytes.
REMEMBERED = 300_000


class TokenCounter:
    """Counts tokens as ``tokenizers`` does for the whole text."""

    def __init__(self, model: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        kind = json.loads(model)
        split = kind.get("pre_tokenizer") or {}
        if kind.get("normalizer") or split.get("type") != "ByteLevel" or not split.get("use_regex", True):
            raise ValueError("a byte-level tokenizer without a normalizer is needed")
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(text) > self.chunk:
            return self._count_huge(text)
        parts = SEGMENT.findall(text)
        new = list(set(parts).difference(self.known))
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = list(set(parts))
            encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update(zip(new, map(len, encoded)))
        return sum(map(self.known.__getitem__, parts))

    def _starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where in ``text`` the tokens of the chunk ``begin:end`` start."""
        offsets = self.tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
        return np.array([start for start, _ in offsets], np.int64) + begin

    def _count_huge(self, text: str) -> int:
        total, begin, end, overlap = 0, 0, self.chunk, self.overlap
        left = self._starts(text, begin, end)
        while end < len(text):
            if overlap >= end - begin:
                # No place to cut in the whole chunk: encode a longer one.
                end = begin + 2 * (end - begin)
                left, overlap = self._starts(text, begin, end), self.overlap
                continue
            cuts = [m.start() for m in CUT.finditer(text, end - overlap, end)]
            right = self._starts(text, end - overlap, end - overlap + self.chunk) if cuts else left[:0]
            common = np.intersect1d(np.intersect1d(left, right), np.array(cuts, np.int64))
            if not len(common):
                overlap *= 2
                continue
            splice = common[-1]
            total += int((left < splice).sum())
            begin, end = int(splice), end - overlap + self.chunk
            left, overlap = right[right >= splice], self.overlap
        return total + len(left)


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    limit: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per row: id, ``n_bytes`` of UTF-8, ``n_tokens`` and whether they exceed ``limit``.

    Special strings inside a text count as the tokenizer takes them by default;
    none are added.  A null text counts as empty.  Repeated rows are counted
    each; other columns are not read.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())

    def make():
        counter = TokenCounter(model.value)
        return lambda texts: [counter.count(t) for t in texts]

    counted = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
        text_column(spark, text, make, T.LongType()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
