"""Bullet points by month, run files and retained versions against plain computations."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagetables import session
from pagetables.functions.html import extract_items
from pagetables.functions.text import WHITESPACE
from pagetables.operators.numbering import next_sequence_numbers
from pagetables.plans.listings import export_run_files
from pagetables.plans.pages import extract_listing_cards, split_lines
from pagetables.plans.requirements import requirement_trends
from pagetables.schemas import CARD_FIELDS
from pagetables.sinks.run_files import run_files, write_run_files
from pagetables.sources import snapshots
from pagetables.sources.csv import read_files, scan_listing_csv
from pagetables.sources.tables import read_table
from table_helpers import data_dir, duck, normalize, rows_of

SCALES = ["sf0.01", "odd"]
CHAIN = (
    '<div id="main-content"><section class="core-rail mx-auto papabear:w-core-rail-width mamabear:max-w-[790px] '
    'babybear:max-w-[790px]"><div><div><section class="core-section-container my-3 description"><div><div><section><div>'
)


def test_items_leave_out_nested_lists():
    html = CHAIN + "<ul><li>Use <b>SQL</b><ul><li>daily</li></ul> well</li><ol><li>no</li></ol><li></li></ul><ol><li>x<ul><li>y</li></ul></li></ol>"
    assert extract_items(html) == ["Use \nSQL\n well", "", "daily", "y"]
    assert extract_items("<ul><li>outside</li></ul>") is None and extract_items(None) is None


@pytest.mark.parametrize("scale", SCALES)
def test_requirement_trends(spark, scale):
    root = data_dir(scale)
    holders, described = defaultdict(set), defaultdict(set)
    for link, html, month in duck(root).execute("SELECT link, posting_html, strftime(captured_at::timestamp, '%Y-%m') FROM raw_postings").fetchall():
        items = extract_items(html)
        if items is None:
            continue
        described[month].add(link)
        for item in items:
            text = " ".join(item.translate({ord(c): " " for c in WHITESPACE}).split(" ")).lower()
            if text := " ".join(part for part in text.split(" ") if part):
                holders[month, text].add(link)
    expected = [
        (month, item, len(links), len(links) / len(described[month]), 1 + sum(len(o) > len(links) for (m, _), o in holders.items() if m == month))
        for (month, item), links in holders.items()
    ]
    assert rows_of(requirement_trends(spark, root)) == sorted(normalize(row) for row in expected)


def test_run_files_read_back(spark):
    root = data_dir("sf0.01")
    cards = extract_listing_cards(spark, root)
    files = export_run_files(spark, root).orderBy("batch_id").collect()
    first = next_sequence_numbers(read_table(spark, root, "raw_postings"), read_table(spark, root, "batch_files")).first()
    assert [f.file_name for f in files] == [f"postings_list{first.next_run_number + i}.csv" for i in range(len(files))]
    expected = defaultdict(list)
    for r in sorted(cards.collect(), key=lambda r: (r.page_id, r.pos)):
        expected[r.batch_id].append(tuple(r[c] or None for c in CARD_FIELDS))
    records = scan_listing_csv(spark.createDataFrame([(f.file_name, f.csv_text) for f in files], "file_path string, csv_text string"))
    found = defaultdict(list)
    for r in records.orderBy("file_path", "pos").collect():
        assert r.pos == len(found[r.file_path])
        found[r.file_path].append(tuple(r[c] for c in CARD_FIELDS))
    assert {f.batch_id: found[f.file_name] for f in files} == expected
    assert all(f.cards == len(expected[f.batch_id]) for f in files)


def test_files_keep_odd_fields_and_existing_files(spark):
    """Fields that need quotes, made up for the test."""
    odd = ['a,b', 'say "x"', "two\nlines", "cut\r", " spaced ", None]
    cards = spark.createDataFrame([(1, 7, i, f"u{i}", t, t, t, t) for i, t in enumerate(odd)],
                                  "page_id long, batch_id long, pos int, link string, job_title string, company_name string, location string, listing_date string")
    folder = session.new_run_dir(spark, "t-run-files")
    files = run_files(cards, F.lit(3))
    assert files.first().csv_text.split("\n")[1] == '0,u0,"a,b","a,b","a,b","a,b"'
    write_run_files(files, folder)
    saved = read_files(spark, f"{folder}/postings_list3.csv")
    assert saved.first().csv_text == files.first().csv_text
    assert [r.job_title for r in scan_listing_csv(saved).orderBy("pos").collect()] == odd
    with pytest.raises(FileExistsError):
        write_run_files(files, folder)


def test_only_old_complete_versions_are_removed(spark):
    recent = snapshots.RecentVersions(spark, "t-recent", keep=2)
    for version in (1, 2, 3, 5):
        snapshots.write_version(spark.range(version), recent.root, version)
    for version in (4, 6):
        session.touch(spark, f"{snapshots.version_path(recent.root, version)}/part-0")
    assert recent.complete() == [(1, False), (2, False), (3, True), (5, True)]
    for _ in range(2):
        recent.clean()
        assert snapshots.versions(spark, recent.root) == [(3, True), (4, False), (5, True), (6, False)]


@pytest.mark.parametrize("scale", SCALES)
def test_lines_join_to_the_text(spark, scale):
    from pagetables.plans.pages import extract_description

    texts = {r.capture_id: r.raw_text.split("\n") for r in extract_description(spark, data_dir(scale)).collect()}
    assert {r.capture_id: r.lines for r in split_lines(spark, data_dir(scale)).collect()} == texts
