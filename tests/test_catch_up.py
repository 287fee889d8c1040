"""Monthly runs against a plain replay of the months, stopped runs and late rows included."""

from __future__ import annotations

import os
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagetables import session
from pagetables.functions.html import extract_description
from pagetables.plans import stages
from pagetables.plans.catch_up import ARRIVALS, CatchUp, catch_up_runs
from pagetables.plans.pages import extract_listing_cards
from pagetables.schemas import PARSED_POSTINGS
from pagetables.sinks import publish
from table_helpers import data_dir, duck, rows_of

KEY = "job_title, company_name, location, listing_date"


def replay(spark, root):
    """Capture number, link, key and run of every posting with a description, month by month."""
    con = duck(root)
    month = lambda at: f"strftime({at}::timestamp, '%Y-%m')"
    page_month = dict(con.execute(f"SELECT page_id, {month('captured_at')} FROM search_pages").fetchall())
    rows = con.execute(f"SELECT {month('loaded_at')}, batch_id, page_id, pos, link, {KEY} FROM listing_batches").fetchall()
    for r in extract_listing_cards(spark, root).collect():
        rows.append((page_month[r.page_id], r.batch_id, r.page_id, r.pos, r.link, r.job_title, r.company_name, r.location, r.listing_date))
    visits = con.execute(f"SELECT {month('visited_at')}, visit_id, url, html FROM page_visits WHERE html IS NOT NULL ORDER BY visit_id").fetchall()
    out, stored, last = [], set(), 0
    for i, link, html, *key in con.execute(f"SELECT capture_id, link, posting_html, {KEY} FROM raw_postings").fetchall():
        stored.add(tuple(key))
        last = max(last, i)
        if not extract_description(html)[0]:
            out.append((i, link, 0))
    months = {r[0] for r in rows} | {v[0] for v in visits} | set(page_month.values())
    for run, now in enumerate(sorted(months), start=1):
        first = {}
        for at, *order, title, company, location, date in rows:
            key = tuple(v or None for v in (title, company, location, date))
            if at <= now and key not in stored:
                first[key] = min(first.get(key, order), order)
        pages = {}
        for at, visit, url, html in visits:
            if at <= now:
                pages.setdefault(url, html)
        top = last
        for n, (key, order) in enumerate(sorted(first.items(), key=lambda f: f[1]), start=1):
            if order[3] in pages:
                stored.add(key)
                top = last + n
                if not extract_description(pages[order[3]])[0]:
                    out.append((last + n, order[3], run))
        last = top
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_runs_equal_a_plain_replay(spark, scale):
    root = data_dir(scale)
    assert rows_of(catch_up_runs(spark, root).select("capture_id", "link", "run")) == replay(spark, root)


def test_stopped_run_resumes_and_late_rows_are_seen(spark, tmp_path, monkeypatch):
    """Three runs with new input between them, the second one stopped, and then a row dated long ago."""
    source = data_dir("sf0.001")
    tables = {name: spark.read.parquet(os.path.join(source, f"{name}.parquet")) for name in ARRIVALS}
    tables = {name: rows.where(F.col(ARRIVALS[name]) < "2024-03-01") for name, rows in tables.items()}
    shutil.copy(os.path.join(source, "raw_postings.parquet"), tmp_path)
    job = CatchUp(spark, str(tmp_path), session.new_run_dir(spark, "t-catch-up"))
    for day in ("2023-11-01", "2024-01-01", "2024-03-01"):
        for name, rows in tables.items():
            before = F.col(ARRIVALS[name]) < F.add_months(F.lit(day).cast("date"), -2)
            new = rows.where(F.col(ARRIVALS[name]) < day)
            new = new if day == "2023-11-01" else new.where(~before)
            new.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        if day == "2024-01-01":
            with monkeypatch.context() as patch:
                patch.setattr(CatchUp, "parse", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    job.run_all()
        found = job.run_all()

    whole = tmp_path / "whole"
    for name, rows in tables.items():
        rows.write.parquet(f"{whole}/{name}.parquet")
    shutil.copy(os.path.join(source, "raw_postings.parquet"), whole)
    expected = CatchUp(spark, str(whole), session.new_run_dir(spark, "t-catch-up")).run_all()
    assert rows_of(found) == rows_of(expected)
    assert rows_of(job.run_all()) == rows_of(expected)
    published = publish.fetch_published(spark, stages.PUBLISHED_PARSED, PARSED_POSTINGS)
    assert rows_of(published) == rows_of(expected.drop("run"))

    visited = tables["page_visits"].where("html is not null").orderBy("visit_id").first()
    late = tables["listing_batches"].limit(1).withColumns({"link": F.lit(visited.url), "job_title": F.lit("Found late")})
    late.write.mode("append").parquet(f"{tmp_path}/listing_batches.parquet")
    job.run_all()
    store = spark.read.parquet(job.folder("store", len(job.finished())))
    assert [r.link for r in store.where("job_title = 'Found late'").collect()] == [visited.url]
