"""HTML extraction as Spark operators.

Each page is parsed once per call inside ``mapInArrow`` (see
:mod:`pagetables.operators.arrow`); everything after the parse (stripping,
exploding lists, joining lines, filtering rejects) is built-in Spark
expressions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.functions import html as H
from pagetables.functions.text import blank_to_null, join_lines, strip_whitespace
from pagetables.operators.arrow import map_rows, spread
from pagetables.schemas import struct


def _fields(df: DataFrame, names: list[str]) -> list[T.StructField]:
    return [df.schema[n] for n in names]


# listing cards ----------------------------------------------------------

_CARD_FIELDS = struct(
    "pos INT, link STRING, job_title STRING, company_name STRING, location STRING, "
    "listing_date STRING, error STRING"
)


def _cards_batch(batch, keep, html):
    cols = {k: batch.column(k).to_pylist() for k in keep}
    out = {k: [] for k in keep}
    out.update({f.name: [] for f in _CARD_FIELDS.fields})
    names = [f.name for f in _CARD_FIELDS.fields]
    for i, page in enumerate(batch.column(html).to_pylist()):
        error, cards = H.extract_cards(page)
        rows = [(None, None, None, None, None, None, error)] if error else cards
        for row in rows:
            for k in keep:
                out[k].append(cols[k][i])
            for name, value in zip(names, row):
                out[name].append(value)
    return out


def extract_cards(
    pages: DataFrame, keep: tuple[str, ...] = ("page_id", "batch_id"), html: str = "html"
) -> DataFrame:
    """One row per card of every search page, plus one row per page without a
    results list.  Columns: ``keep``, ``pos``, the raw card fields and
    ``error`` (null for a good card)."""
    keep = list(keep)
    source = spread(pages.select(*keep, html))
    schema = T.StructType(_fields(pages, keep) + _CARD_FIELDS.fields)
    return map_rows(source, partial(_cards_batch, keep=keep, html=html), schema)


def good_cards(extracted: DataFrame) -> DataFrame:
    """Cards with every part, text fields stripped and ``''`` made null; the
    date attribute is kept as written."""
    text = {c: blank_to_null(strip_whitespace(c)) for c in ("job_title", "company_name", "location")}
    return (
        extracted.where(F.col("error").isNull())
        .withColumns(text)
        .select("page_id", "batch_id", "pos", "link", "job_title", "company_name",
                "location", "listing_date")
    )


def rejected_cards(extracted: DataFrame) -> DataFrame:
    """Pages without a results list (``pos`` null) and cards lacking a part."""
    return extracted.where(F.col("error").isNotNull()).select("page_id", "batch_id", "pos", "error")


# descriptions -----------------------------------------------------------

_DESCRIPTION_FIELDS = struct(
    "error STRING, raw_text STRING, parsed_lists ARRAY<ARRAY<STRING>>"
)


def _description_batch(batch, keep, html):
    out = {k: batch.column(k).to_pylist() for k in keep}
    errors, texts, lists = [], [], []
    for page in batch.column(html).to_pylist():
        error, text, parsed = H.extract_description(page)
        errors.append(error)
        texts.append(text)
        lists.append(parsed)
    out.update(error=errors, raw_text=texts, parsed_lists=lists)
    return out


def extract_descriptions(
    postings: DataFrame, keep: tuple[str, ...], html: str = "posting_html"
) -> DataFrame:
    """Per page: ``keep``, ``error`` (``no_html`` / ``no_description`` or null),
    the description text and the lines of each bullet list inside it."""
    keep = list(keep)
    source = spread(postings.select(*keep, html))
    schema = T.StructType(_fields(postings, keep) + _DESCRIPTION_FIELDS.fields)
    return map_rows(source, partial(_description_batch, keep=keep, html=html), schema)


def explode_lists(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per bullet list (``list_pos``, ``lines``); a posting without any
    list keeps one row with both null."""
    return parsed.select(*keep, F.posexplode_outer("parsed_lists").alias("list_pos", "lines"))


def bullet_lists(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """The bullet-list table: each list's lines joined back with newlines."""
    exploded = explode_lists(parsed, keep)
    return exploded.select(*keep, "list_pos", join_lines("lines").alias("parsed_lists"))


def _items_batch(batch, keep, html):
    out = {k: batch.column(k).to_pylist() for k in keep}
    out["items"] = [H.extract_items(page) for page in batch.column(html).to_pylist()]
    return out


def extract_items(postings: DataFrame, keep: tuple[str, ...], html: str = "posting_html") -> DataFrame:
    """Per page: ``keep`` and ``items``, the text of each bullet point in its description
    without the lists inside it; null for a page without a description."""
    keep = list(keep)
    source = spread(postings.select(*keep, html))
    schema = T.StructType(_fields(postings, keep) + struct("items ARRAY<STRING>").fields)
    return map_rows(source, partial(_items_batch, keep=keep, html=html), schema)


# generic selection ------------------------------------------------------

MATCH = T.ArrayType(
    struct("tag STRING, attrs MAP<STRING, STRING>, texts ARRAY<STRING>")
)


def _select_batch(batch, keep, html, selectors):
    out = {k: batch.column(k).to_pylist() for k in keep}
    for name in selectors:
        out[name] = []
    for page in batch.column(html).to_pylist():
        root = H.parse(page)
        for name, selector in selectors.items():
            if root is None:
                out[name].append(None)
                continue
            out[name].append(
                [
                    {"tag": el.tag, "attrs": list(el.attrs.items()), "texts": el.texts()}
                    for el in H.select(root, selector)
                ]
            )
    return out


def select_elements(
    pages: DataFrame, selectors: dict[str, str], keep: tuple[str, ...] = ("page_id",),
    html: str = "html",
) -> DataFrame:
    """Per page, one array column per selector holding every match in document
    order as ``(tag, attrs, texts)``; a null page gives null arrays.  Each page
    is parsed once for all selectors."""
    keep = list(keep)
    source = spread(pages.select(*keep, html))
    schema = T.StructType(
        _fields(pages, keep) + [T.StructField(n, MATCH) for n in selectors]
    )
    return map_rows(source, partial(_select_batch, keep=keep, html=html, selectors=selectors), schema)


def _count_batch(batch, keep, html, selectors):
    out = {k: batch.column(k).to_pylist() for k in keep}
    for name in selectors:
        out[name] = []
    for page in batch.column(html).to_pylist():
        root = H.parse(page)
        for name, selector in selectors.items():
            out[name].append(None if root is None else len(H.select(root, selector)))
    return out


def count_elements(
    pages: DataFrame, selectors: dict[str, str], keep: tuple[str, ...] = ("page_id",),
    html: str = "html",
) -> DataFrame:
    """Per page, the number of elements matching each selector (null for a
    null page); one parse per page, and no match data leaves Python."""
    keep = list(keep)
    source = spread(pages.select(*keep, html))
    schema = T.StructType(
        _fields(pages, keep) + [T.StructField(n, T.IntegerType()) for n in selectors]
    )
    return map_rows(source, partial(_count_batch, keep=keep, html=html, selectors=selectors), schema)


def match_rows(selected: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """One row per match: ``keep``, ``ord`` (0-based) and the match struct."""
    return selected.select(*keep, F.posexplode(column).alias("ord", "_m")).select(
        *keep, "ord", "_m.*"
    )


def element_text(sep: str = "") -> F.Column:
    """A match's text nodes joined with ``sep``."""
    return F.array_join("texts", sep)


def element_attribute(name: str) -> F.Column:
    """A match's attribute value, null when absent."""
    return F.try_element_at("attrs", F.lit(name))


_LIST_COUNT_FIELDS = struct("has_container BOOLEAN, n_lists INT, n_ordered INT")


def _count_lists_batch(batch, keep, html):
    out = {k: batch.column(k).to_pylist() for k in keep}
    found, n_ul, n_ol = [], [], []
    for page in batch.column(html).to_pylist():
        f, u, o = H.count_lists(page)
        found.append(f)
        n_ul.append(u)
        n_ol.append(o)
    out.update(has_container=found, n_lists=n_ul, n_ordered=n_ol)
    return out


def count_description_lists(
    postings: DataFrame, keep: tuple[str, ...] = ("capture_id",), html: str = "posting_html"
) -> DataFrame:
    """Per page: whether it has a description container, and the ``ul`` and
    ``ol`` elements inside that container."""
    keep = list(keep)
    source = spread(postings.select(*keep, html))
    schema = T.StructType(_fields(postings, keep) + _LIST_COUNT_FIELDS.fields)
    return map_rows(source, partial(_count_lists_batch, keep=keep, html=html), schema)
