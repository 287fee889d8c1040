"""Repair of stored postings against a plain search, and the filter that keeps other pages out."""

import pytest
from pyspark.sql import functions as F

from pagetables.functions.html import extract_description
from pagetables.operators.number_filter import rows_maybe_listed, rows_not_listed
from pagetables.plans.repair import repair_store
from table_helpers import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repaired_store(spark, scale):
    root = data_dir(scale)
    con, good = duck(root), lambda html: not extract_description(html)[0]
    pages = con.execute("""
        SELECT url, epoch_us(fetched_at), 0, -page_id, 'detail_pages', html FROM detail_pages WHERE html IS NOT NULL
        UNION ALL SELECT url, epoch_us(visited_at), -1, -visit_id, 'page_visits', html FROM page_visits WHERE html IS NOT NULL""").fetchall()
    best = {}
    for url, *order, source, html in sorted(pages, key=lambda p: p[:4]):
        if good(html):
            best[url] = (html, source, -order[2])
    expected = {
        i: best.get(link, (html, None, None)) if not good(html) else (html, None, None)
        for i, link, html in con.execute("SELECT capture_id, link, posting_html FROM raw_postings").fetchall()
    }
    found = repair_store(spark, root).collect()
    assert {r.capture_id: (r.posting_html, r.source, r.source_id) for r in found} == expected and len(found) == len(expected)


def test_filter_keeps_listed_rows_and_few_others(spark):
    rows, listed = spark.range(200_000), spark.range(0, 200_000, 1000).union(spark.createDataFrame([(None,)], "id long"))
    kept = rows_maybe_listed(rows, "id", listed)
    assert kept.join(listed, "id", "left_semi").count() == 200 and kept.count() < 220
    assert rows_maybe_listed(rows, "id", listed.where(F.lit(False))).count() == 0


def test_rows_not_listed(spark):
    rows = spark.range(2000).union(spark.createDataFrame([(None,), (5,), (10,)], "id long"))
    listed = spark.range(0, 2000, 10).withColumnRenamed("id", "other")
    left = [r.id for r in rows_not_listed(rows, "id", listed, "other").collect()]
    assert sorted(left, key=lambda i: (i is None, i)) == sorted([*(i for i in range(2000) if i % 10), 5]) + [None]
    with_null = listed.union(spark.createDataFrame([(None,)], "other long"))
    assert None not in [r.id for r in rows_not_listed(rows, "id", with_null, "other").collect()]
