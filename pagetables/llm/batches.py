"""Arrow column functions over text, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.operators.arrow import arrow_schema, arrow_type, ship_package

# Text handed to a helper at a time.  One longer text is a slice of its own.
SLICE_BYTES = 4 << 20
# What an id in a list takes, with its token and their places.
ID_BYTES = 36


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts (or lists of ids) into runs of at most ``limit`` bytes."""
    if pa.types.is_list(texts.type):
        sizes = pc.multiply(pc.list_value_length(texts).cast(pa.int64()), ID_BYTES)
    else:
        sizes = pc.binary_length(texts)
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and held + size > limit:
            yield texts.slice(start, i - start)
            start, held = i, 0
        held += size
    yield texts.slice(start)


def text_column(
    spark: SparkSession,
    text: Column | str,
    make: Callable[[], Callable[[list], dict | list]],
    returns: T.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column computed from ``text`` in Python, one slice of rows at a time.

    ``make`` runs once per task and returns the helper, so a model or tokenizer
    is loaded once.  The helper takes a list of texts (null is ``None``) and
    returns a list of values, or a dict of lists for a struct column.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        helper = make()
        for batch in batches:
            parts = []
            for piece in slices(batch, slice_bytes):
                values = helper(piece.to_pylist())
                if isinstance(returns, T.StructType):
                    table = pa.RecordBatch.from_pydict(values, schema=arrow_schema(returns))
                    parts.append(table.to_struct_array())
                else:
                    parts.append(pa.array(values, arrow_type(returns)))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(run, returns)(text)
