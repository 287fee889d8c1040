"""Per-file helper that splits saved listing CSV text into records.

Dialect of the saved run files: a header line, records ending at LF or CRLF
outside quotes, quoted fields with doubled quotes that keep commas and line
breaks, empty fields (quoted or not) meaning null, and no trimming.  A leading
byte-order mark is ignored, and a last record without a line end is cut off and
dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

_QUOTED = re.compile(r'"((?:[^"]|"")*+)"([^,\n]*)')
_PLAIN = re.compile(r"[^,\n]*")
_INTEGER = re.compile(r"-?[0-9]{1,19}")


def split_records(text: str | None) -> list[list[str | None]]:
    """All complete records after the header, as lists of field values."""
    return list(each_record(text))


def each_record(text: str | None) -> Iterator[list[str | None]]:
    """Like :func:`split_records`, one record at a time."""
    return islice(_records(text), 1, None)


def _records(text: str | None) -> Iterator[list[str | None]]:
    if not text:
        return
    if text[0] == "\ufeff":
        text = text[1:]
    fields: list[str | None] = []
    pos, n = 0, len(text)
    while pos < n:
        if text[pos] == '"':
            m = _QUOTED.match(text, pos)
            if m is None:
                break  # unterminated quote: the record runs past the end
            value = m.group(1).replace('""', '"')
            tail = m.group(2)
            if tail.endswith("\r"):
                tail = tail[:-1]
            value += tail
            pos = m.end()
        else:
            m = _PLAIN.match(text, pos)
            value = m.group(0)
            pos = m.end()
            if value.endswith("\r") and pos < n and text[pos] == "\n":
                value = value[:-1]
        fields.append(value if value != "" else None)
        if pos >= n:
            break  # no line end: incomplete record
        if text[pos] == ",":
            pos += 1
            if pos >= n:
                break
            continue
        pos += 1  # the LF ending the record
        yield fields
        fields = []


def to_int(value: str | None, bits: int = 32) -> int | None:
    """A decimal integer field of so many bits, or ``None`` when it is not one."""
    if value is None or not _INTEGER.fullmatch(value):
        return None
    number = int(value)
    return number if -(1 << bits - 1) <= number < 1 << bits - 1 else None
