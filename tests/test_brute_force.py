"""Jobs without reference SQL checked against plain-Python versions of the same
rules, computed outside Spark on the same tables."""

import csv
import io

import duckdb
import pandas as pd
import pytest

from table_helpers import data_dir, rows_of
from pagetables.functions import html as H
from pagetables.functions.text import WHITESPACE
from pagetables.plans import listings, pages, stages

KEY = ["job_title", "company_name", "location", "listing_date"]
COLS = ["batch_id", "page_id", "pos", "link", *KEY]


def _table(scale, name):
    return duckdb.connect().execute(f"SELECT * FROM '{data_dir(scale)}/{name}.parquet'").df()


def _blank(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return None if v == "" else v


def _python_cards(scale):
    out = []
    for row in _table(scale, "search_pages").itertuples():
        error, cards = H.extract_cards(row.html)
        for pos, link, title, company, location, date, card_error in cards:
            if card_error is None:
                fields = [(v.strip(WHITESPACE) or None) for v in (title, company, location)]
                out.append((row.batch_id, row.page_id, pos, link, *fields, date))
    return pd.DataFrame(out, columns=COLS)


def _first_rows(df):
    df = df.copy()
    for k in KEY:
        df[k] = df[k].map(_blank)
    df = df.sort_values(["batch_id", "page_id", "pos", "link"], kind="stable")
    keys = df[KEY].astype(object).where(df[KEY].notna(), "\x00null")
    return df[~keys.duplicated()]


def _tuples(df):
    rows = [tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in r)
            for r in df[COLS].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_listings_brute_force(spark, scale):
    history = _table(scale, "listing_batches")[COLS]
    union = pd.concat([history, _python_cards(scale)], ignore_index=True)
    want = _tuples(_first_rows(union))
    assert rows_of(stages.merge_listings(spark, data_dir(scale))) == want


def test_collect_rounds_brute_force(spark):
    scale = "sf0.01"
    # collection compares '' and null as different: no blank rule here
    lb = _table(scale, "listing_batches")[COLS]
    lb = lb.sort_values(["batch_id", "page_id", "pos", "link"], kind="stable")
    keys = lb[KEY].astype(object).where(lb[KEY].notna(), "\x00null")
    kept = lb[~keys.duplicated()]
    raw = _table(scale, "raw_postings")
    stored = {tuple(None if pd.isna(v) else v for v in r) for r in raw[KEY].itertuples(index=False)}
    top = int(raw.capture_id.max()) if len(raw) else 0
    pagesdf = _table(scale, "detail_pages")
    pagesdf["month"] = pd.to_datetime(pagesdf.fetched_at, utc=True).dt.strftime("%Y-%m")
    want = []
    for k, month in enumerate(sorted(pagesdf.month.unique()), start=1):
        usable = pagesdf[(pagesdf.month == month) & pagesdf.html.notna()]
        first = usable.groupby("url").page_id.min().to_dict()
        n = top
        for r in kept.itertuples(index=False):
            key = tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in KEY)
            if key in stored:
                continue
            n += 1
            if r.link in first:
                want.append((k, n, r.link, *key, int(first[r.link])))
        for w in want:
            if w[0] == k:
                stored.add(tuple(w[3:7]))
                top = max(top, w[1])
    got = rows_of(stages.collect_rounds_until_settled(spark, data_dir(scale)))
    assert got == sorted(want, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def _csv_module_records(text):
    if not text:
        return []
    if text.startswith("\ufeff"):
        text = text[1:]
    complete = text.endswith("\n")
    records = list(csv.reader(io.StringIO(text, newline=""), strict=False))
    if not complete and records:
        records = records[:-1]
    return [[v if v != "" else None for v in r] for r in records[1:]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_listing_csv_matches_csv_module(spark, scale):
    files = _table(scale, "batch_files")
    want = []
    for row in files.itertuples():
        for rec, values in enumerate(_csv_module_records(row.csv_text)):
            values = values + [None] * (6 - len(values))
            pos = int(values[0]) if values[0] is not None and values[0].isdigit() else None
            want.append((row.file_path, rec, pos, *values[1:6]))
    got = rows_of(listings.scan_listing_csv(spark, data_dir(scale)))
    assert got == sorted(want, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def test_approx_distinct_keys_within_five_percent(spark):
    scale = "sf0.01"
    rows = duckdb.connect().execute(
        f"SELECT {', '.join(KEY)} FROM '{data_dir(scale)}/listing_batches.parquet'").fetchall()
    keys_by_company = {}
    for r in rows:
        keys_by_company.setdefault(r[1], set()).add(r)
    exact = {k: len(v) for k, v in keys_by_company.items()}
    got = {r.company_name: r.approx_keys for r in listings.approx_distinct_keys(spark, data_dir(scale)).collect()}
    assert set(got) == set(exact)
    for company, n in exact.items():
        assert abs(got[company] - n) <= 0.05 * n


def test_top_companies_within_tolerance(spark):
    scale = "sf0.01"
    lb = _table(scale, "listing_batches")
    counts = lb.company_name.dropna().value_counts()
    got = listings.approx_top_companies(spark, data_dir(scale)).collect()
    assert len(got) == min(20, len(counts))
    total = len(lb)
    twentieth = counts.iloc[min(20, len(counts)) - 1]
    for r in got:
        assert abs(r.approx_rows - counts[r.company_name]) <= 0.01 * counts[r.company_name]
        assert counts[r.company_name] >= twentieth - 0.01 * total
    names = {r.company_name for r in got}
    for company, n in counts.items():
        if n > twentieth + 0.01 * total:
            assert company in names


def test_reject_summary_counts_both_sources(spark):
    root = data_dir("sf0.01")
    summary = {(r.source, r.error): r.n for r in pages.reject_summary(spark, root).collect()}
    assert sum(v for (s, _), v in summary.items() if s == "search_pages") == pages.card_rejects(spark, root).count()
    assert sum(v for (s, _), v in summary.items() if s != "search_pages") == pages.description_rejects(spark, root).count()


def test_union_batches_keeps_all_rows(spark):
    root = data_dir("sf0.01")
    union = listings.union_batches(spark, root)
    assert union.count() == _table("sf0.01", "listing_batches").shape[0] + listings.scan_batch_folder(spark, root).count()
    assert union.where("captured_at IS NULL").count() == listings.scan_batch_folder(spark, root).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_description_rejects_brute_force(spark, scale):
    want = []
    for r in _table(scale, "raw_postings").itertuples():
        error = H.extract_description(r.posting_html)[0]
        if error:
            want.append(("raw_postings", r.capture_id, r.link, error))
    for r in _table(scale, "detail_pages").itertuples():
        html = None if r.html is None or (isinstance(r.html, float) and pd.isna(r.html)) else r.html
        error = H.extract_description(html)[0]
        if error:
            want.append(("detail_pages", r.page_id, r.url, error))
    got = rows_of(pages.description_rejects(spark, data_dir(scale)))
    assert got == sorted(want, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))
