"""Stacking runs and merging them into the deduplicated listing history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.text import blank_to_null
from pagetables.operators.dedup import keep_first
from pagetables.operators.keys import join_on_key, key_side
from pagetables.schemas import KEY, LISTING_COLUMNS, ORDER


def union_batches(*frames: DataFrame) -> DataFrame:
    """Union all, matched by column name; columns a frame lacks become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def normalize_blank_keys(df: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Key fields equal to ``''`` become null, so freshly extracted cards and
    rows read back from CSV compare alike.  ``'NA'`` and whitespace stay."""
    return df.withColumns({k: blank_to_null(k) for k in key})


def merge_listings(
    history: DataFrame | None,
    batch: DataFrame,
    key: list[str] = KEY,
    order: list[str] = ORDER,
    normalize: bool = True,
) -> DataFrame:
    """Insert-only merge of ``batch`` into ``history``.

    For each key the first row of the union in ``order`` survives, so older
    runs (smaller ``batch_id``) always win and merging the same batch again
    changes nothing.  An absent history gives the batch deduplicated.
    """
    frames = [f.select(*LISTING_COLUMNS) for f in (history, batch) if f is not None]
    rows = union_batches(*frames)
    if normalize:
        rows = normalize_blank_keys(rows, key)
    return keep_first(rows, key, order)


def merge_into_history(
    history: DataFrame,
    batch: DataFrame,
    key: list[str] = KEY,
    order: list[str] = ORDER,
    normalize: bool = True,
) -> DataFrame:
    """:func:`merge_listings` for a ``history`` that already holds one row per key.

    Only keys the batch carries can change, so the rows of all other keys are
    copied and only the history rows of the batch's keys are merged with it.
    Spark chooses the joins by the size of the batch.
    """
    rows = batch.select(*LISTING_COLUMNS)
    if normalize:
        rows = normalize_blank_keys(rows, key)
    first = keep_first(rows, key, order)
    keys = key_side(first, key)
    current = history.select(*LISTING_COLUMNS)
    untouched = join_on_key(current, keys, key, "left_anti")
    touched = join_on_key(current, keys, key, "left_semi")
    return untouched.unionByName(keep_first(touched.unionByName(first), key, order))
