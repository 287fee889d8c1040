"""Slices that Python gets at a time."""

from __future__ import annotations

import pyarrow as pa

from pagetables.llm.batches import slices


def test_ids_count_by_the_room_they_take_in_python():
    rows = pa.array([[7] * 100_000, None, [7] * 100_000, [7] * 100_000])
    found = list(slices(rows, limit=4 << 20))
    assert [len(s) for s in found] == [2, 1, 1]
    assert pa.concat_arrays(found).equals(rows)
