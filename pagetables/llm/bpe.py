"""Byte-level BPE encoding and decoding by a local rank file.

The rank file holds one base64 token and its rank a line.  Ids stay in arrays:
as Python numbers they would take far more time and room than the encoding.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.batches import slices, text_column
from pagetables.llm.tokens import WHITE_SPACE
from pagetables.operators.arrow import ship_package

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern's look-ahead overflows the stack on longer runs of white space.
# Such a run is one match but for its last character, so it is encoded directly.
LONG_SPACE = 10_000
_LONG_BLANK = re.compile(f"(?<![{WHITE_SPACE}])[{WHITE_SPACE}]{{{LONG_SPACE + 1},}}")


def _ranked(ranks: bytes) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteBpe:
    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        import tiktoken

        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=_ranked(ranks), special_tokens={}
        )

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of the text; none for a null or empty one."""
        text, start, ids = text or "", 0, []
        for blank in _LONG_BLANK.finditer(text) if len(text) > LONG_SPACE else ():
            ids += self.encoding.encode_ordinary(text[start:blank.start()])
            start = blank.end() - (blank.end() < len(text))
            ids += self.encoding._encode_single_piece(text[blank.start():start])
        return np.array(ids + self.encoding.encode_ordinary(text[start:]), np.int32)


def token_bytes(ranks: bytes) -> pa.Array:
    """The bytes of each token, at the place of its id."""
    tokens = {rank: token for token, rank in _ranked(ranks).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens, default=-1) + 1)], pa.binary())


def joined_tokens(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The raw bytes of each list of ids; they need not be valid UTF-8.  A null list has none."""
    parts = tokens.take(ids.flatten())
    if parts.null_count:
        raise KeyError("an id without a token")
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), dtype=np.int32)
    lists = pa.ListArray.from_arrays(np.append(np.int32(0), ends), parts)
    return pc.binary_join(lists, b"")


def encode_texts(
    documents: DataFrame, rank_file: str, pattern: str = PATTERN,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Per row: id and ``tokens``, the ids of the whole text (empty for null)."""
    spark = documents.sparkSession
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def make():
        bpe = ByteBpe(ranks.value, pattern)
        return lambda texts: [bpe.encode(t) for t in texts]

    tokens = text_column(spark, text, make, T.ArrayType(T.IntegerType()))
    return documents.select(F.col(doc_id).alias("doc_id"), tokens.alias("tokens"))


def decode_tokens(encoded: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``tokens`` stand for, whatever the pattern was."""
    spark = encoded.sparkSession
    ship_package(spark)
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(ranks.value)
        for batch in batches:
            yield pa.concat_arrays([joined_tokens(ids, tokens) for ids in slices(batch)])

    return encoded.withColumn("decoded", F.arrow_udf(run, T.BinaryType())("tokens"))
