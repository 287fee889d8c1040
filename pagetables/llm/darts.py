"""DartMinHash signatures of weighted sets.

Think of each element as a strip as wide as its weight.  Darts fall on all
strips at the same density, and the element's hash decides where, so equal parts
of two sets get the same darts.  Each dart has a random coordinate and a random
rank; the signature keeps the lowest rank for each coordinate.  Two signatures
agree at a coordinate with the chance of the sets' weighted Jaccard similarity.

Darts are thrown in order of rank, and only until every coordinate has one.  So
the work for a set is its size plus about ``k log k``, not its size times ``k``.
"""

from __future__ import annotations

import numpy as np

# Chance of at most 0, 1, 2, ... darts on a unit of area (Poisson).
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 18)]))
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """The splitmix64 hash of each value."""
    with np.errstate(over="ignore"):
        x = values + _GOLDEN
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _unit(hashes: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 to below 1."""
    return (hashes >> np.uint64(11)) * 2.0**-53


def signatures(
    elements: np.ndarray, owners: np.ndarray, sets: int, k: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """One row of ``k`` ranks for each of ``sets`` sets; infinite for an empty one.

    ``elements`` are hashes without repeats in a set, and ``owners`` the number
    of the set of each.  Without ``weights`` every element weighs 1.
    """
    result = np.full(sets * k, np.inf)
    if weights is not None:
        # A strip is cut into parts of width 1; the last one may be narrower.
        parts = np.ceil(weights).astype(np.int64)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        widths = np.minimum(np.repeat(weights, parts) - part, 1)
        elements = mix(np.repeat(elements, parts) ^ mix(part.astype(np.uint64)))
        owners = np.repeat(owners, parts)
    begin, rows = 0, 1
    while len(elements):
        # Ranks from ``begin`` to ``begin + rows``, one unit of area at a time.
        ranks = np.arange(begin, begin + rows, dtype=np.uint64)
        areas = mix(elements[:, None] ^ mix(ranks)).ravel()
        darts = np.searchsorted(_POISSON, _unit(areas), "right")
        where = np.repeat(np.arange(len(areas)), darts)
        number = np.arange(len(where)) - np.repeat(np.cumsum(darts) - darts, darts)
        hashes = mix(areas[where] + number.astype(np.uint64) * _GOLDEN)
        if weights is not None:
            hit = _unit(mix(hashes ^ _GOLDEN)) < widths[where // rows]
            where, hashes = where[hit], hashes[hit]
        rank = begin + where % rows + _unit(mix(hashes))
        np.minimum.at(result, owners[where // rows] * k + (hashes % np.uint64(k)).astype(np.int64), rank)
        open_sets = np.isinf(result.reshape(sets, k)).any(axis=1)[owners]
        elements, owners = elements[open_sets], owners[open_sets]
        if weights is not None:
            widths = widths[open_sets]
        begin, rows = begin + rows, begin + rows
    return result.reshape(sets, k)
