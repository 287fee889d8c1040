"""Identities, lifetimes and texts of openings against plain computations."""

from __future__ import annotations

import datetime
import re
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagetables.functions.html import extract_description
from pagetables.operators.similar_sets import similar_groups
from pagetables.plans import openings
from table_helpers import data_dir, duck, rows_of, sql_rows

SCALES = ["sf0.01", "odd"]


def united(groups):
    """The smallest member of each member's component."""
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for group in groups:
        first, *others = group
        top(first)
        for other in others:
            a, b = sorted((top(first), top(other)))
            parent[b] = a
    return {x: top(x) for x in list(parent)}


@pytest.mark.parametrize("scale", SCALES)
def test_unified_openings(spark, scale):
    root = data_dir(scale)
    of_key = defaultdict(set)
    for table in ("listing_batches", "raw_postings"):
        for link, *key in duck(root).execute(f"SELECT link, job_title, company_name, location, listing_date FROM {table}").fetchall():
            of_key[tuple(k or None for k in key)].add(re.split("[?#]", link)[0])
    found = united(of_key.values())
    sizes = defaultdict(int)
    for opening in found.values():
        sizes[opening] += 1
    assert rows_of(openings.unify_openings(spark, root)) == sorted((link, o, sizes[o]) for link, o in found.items())


def test_chains_and_hot_keys_are_united(spark):
    chain = [(f"c{i:03d}", f"k{i + j}") for i in range(40) for j in (0, 1)]
    hot = [(f"h{i}", None) for i in range(300)]
    rows = spark.createDataFrame(chain + hot + [("alone", "x")], "link string, job_title string")
    found = {r.link: (r.opening, r.links) for r in openings.opening_groups(rows, ["job_title"]).collect()}
    assert {found[link] for link, _ in chain} == {("c000", 40)} and {found[link] for link, _ in hot} == {("h0", 300)}
    assert found["alone"] == ("alone", 1)


@pytest.mark.parametrize("scale", SCALES)
def test_lifetimes_equal_reference_sql(spark, scale):
    root = data_dir(scale)
    assert rows_of(openings.opening_lifetimes(spark, root)) == sql_rows(duck(root), openings.OPENING_LIFETIMES_SQL)


def test_a_week_does_not_split_a_spell(spark):
    start = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    week, moment = datetime.timedelta(hours=168), datetime.timedelta(microseconds=1)
    times = [start, start, start + week, start + 2 * week + moment]
    rows = spark.createDataFrame([("x", t, i) for i, t in enumerate(times)], "link string, captured_at timestamp, batch_id long")
    found = openings.spells_of(rows).orderBy("spell").collect()
    assert [(r.spell, r.runs, r.still_open) for r in found] == [(1, 3, False), (2, 1, True)]


def versions_of(visits):
    """Versions by walking through each address's visits."""
    out = []
    for url, own in visits.items():
        versions = []
        for at, _, text in sorted(own, key=lambda v: v[:2]):
            if versions and versions[-1][1] == text:
                versions[-1][2] += 1
            else:
                versions.append([at, text, 1])
        for i, (at, text, n) in enumerate(versions):
            out.append((url, i + 1, at, versions[i + 1][0] if i + 1 < len(versions) else None, n, text))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("scale", SCALES)
def test_change_history(spark, scale):
    root, visits = data_dir(scale), defaultdict(list)
    for url, at, visit, html in duck(root).execute("SELECT url, visited_at::timestamp, visit_id, html FROM page_visits").fetchall():
        error, text, _ = extract_description(html)
        if not error:
            visits[url].append((at, visit, text))
    assert sorted(rows_of(openings.posting_change_history(spark, root)), key=lambda r: r[:2]) == versions_of(visits)


def test_text_that_comes_back_is_a_new_version(spark):
    at = datetime.datetime(2024, 1, 1)
    rows = [("u", at, i, text) for i, text in enumerate(["a", "a", "b", "a", "a ", ""])]
    found = openings.text_versions(spark.createDataFrame(rows, "url string, visited_at timestamp, visit_id long, raw_text string"))
    assert [(r.version, r.visits, r.raw_text) for r in found.orderBy("version").collect()] == [
        (1, 2, "a"), (2, 1, "b"), (3, 1, "a"), (4, 1, "a "), (5, 1, ""),
    ]


@pytest.mark.parametrize("scale", SCALES)
def test_same_text_openings(spark, scale):
    root, sets = data_dir(scale), {}
    pages = duck(root).execute("SELECT link, posting_html FROM raw_postings UNION ALL SELECT url, html FROM page_visits").fetchall()
    for link, html in pages:
        error, text, _ = extract_description(html)
        words = re.findall(r"[^\W_]+", text.lower()) if not error else []
        own = frozenset(zip(*[words[i:] for i in range(5)]))
        if own:
            sets.setdefault(own, set()).add(link)
    groups = [sorted(links) for links in sets.values()]
    each = list(sets)
    for i, a in enumerate(each):
        for b in each[:i]:
            if min(len(a), len(b)) >= 0.8 * max(len(a), len(b)) and len(a & b) >= 0.8 * len(a | b):
                groups.append([min(sets[a]), min(sets[b])])
    found, sizes = united(groups), defaultdict(int)
    for group in found.values():
        sizes[group] += 1
    expected = sorted((link, g, sizes[g]) for link, g in found.items() if sizes[g] > 1)
    assert rows_of(openings.same_text_openings(spark, root)) == expected


def test_phrases_of_a_long_text_take_time_in_proportion(spark):
    words = [f"w{i}" for i in range(40_000)]
    texts = spark.createDataFrame([(" ".join(words),), (" ".join(words[:4]),), ("A b, a B a b",)], "raw_text string")
    begun = time.monotonic()
    assert [r.n for r in texts.select(F.size(openings.phrases("raw_text")).alias("n")).collect()] == [39_996, 0, 2]
    assert time.monotonic() - begun < 20


def test_no_similar_pair_is_missed(spark):
    """Families whose members are mostly, but not all, just under the threshold."""
    sets = {f"{f}-{i:02d}": {f * 1000 + k for k in range(40) if (k * 7 + i) % 11 or k % 3} | {i} for f in range(3) for i in range(30)}
    links = [[a, b] for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    rows = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "set_id string, elements array<int>")
    assert {r.node: r.component for r in similar_groups(rows).collect()} == united(links)
    assert similar_groups(rows.where(F.lit(False))).count() == 0
