"""HTML extraction in Spark: rendered-page oracles, laws on the captured pages,
and plan shape (one Python pass per page)."""

import html as htmllib

from pyspark.sql import functions as F

from table_helpers import data_dir, rows_of
from pagetables.operators import extract
from pagetables.plans import pages as P
from pagetables.schemas import SEARCH_PAGES, RAW_POSTINGS
from pagetables.sources.tables import read_table

WRAPPER = (
    '<head></head><body><main id="main-content">'
    '<section class="core-rail mx-auto papabear:w-core-rail-width mamabear:max-w-[790px] '
    'babybear:max-w-[790px]"><div><div><section class="core-section-container my-3 description">'
    "<div><div><section><div>{BODY}</div></section></div></div></section></div></div></section>"
    '</main><ul class="description__job-criteria-list"><li>Full-time</li></ul></body>'
)


def _card(link, title, company, location, date):
    esc = htmllib.escape
    return (
        f'<li><a href="{esc(link)}"><span>x</span></a><div class="base-search-card__info">'
        f"<h3>\n  {esc(title or '')}&nbsp;</h3><h4><a href='c'>{esc(company or '')}</a></h4>"
        f"<span> {esc(location or '')} </span><time datetime=\"{esc(date)}\">ago</time></div></li>"
    )


def test_rendered_search_pages_round_trip(spark):
    rows = read_table(spark, data_dir("sf0.001"), "listing_batches").where(
        F.col("listing_date").isNotNull()
    ).dropDuplicates(["batch_id", "page_id", "pos"]).collect()
    by_page = {}
    for r in rows:
        by_page.setdefault((r.batch_id, r.page_id), []).append(r)
    pages = []
    for (batch, page), cards in by_page.items():
        cards.sort(key=lambda r: r.pos)
        items = "".join(_card(c.link, c.job_title, c.company_name, c.location, c.listing_date) for c in cards)
        pages.append((page, batch, "u", None, f'<body><ul class="jobs-search__results-list">{items}</ul></body>'))
    df = spark.createDataFrame(pages, SEARCH_PAGES)
    got = extract.good_cards(extract.extract_cards(df))

    def expected(value):
        value = value.strip() if value is not None else None
        return value or None

    want = []
    for (batch, page), cards in by_page.items():
        for i, c in enumerate(cards):
            want.append((page, batch, i, c.link, expected(c.job_title), expected(c.company_name),
                         expected(c.location), c.listing_date))
    assert rows_of(got) == sorted(want, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def test_every_card_extracted_or_rejected_once(spark):
    extracted = P.cards_and_rejects(spark, data_dir("sf0.01")).collect()
    listed = {}
    for r in extracted:
        if r.pos is not None:
            listed.setdefault(r.page_id, []).append(r.pos)
    for positions in listed.values():
        assert sorted(positions) == list(range(len(positions)))
    page_rejects = [r for r in extracted if r.pos is None]
    assert all(r.error == "no_results_list" for r in page_rejects)


def test_rendered_detail_pages(spark):
    bodies = [
        (1, "<p>Hi</p><ul><li>SQL</li><li>Python</li></ul>", "Hi\nSQL\nPython", ["SQL\nPython"]),
        (2, "<p>Hi</p>", "Hi", [None]),
        (3, "<ul></ul>", "", [""]),
        (4, "<ul><li>a<ul><li>b</li></ul></li></ul>", "a\nb", ["a\nb", "b"]),
    ]
    rows = [(i, f"u{i}", "t", None, "l", "2023-01-01", WRAPPER.replace("{BODY}", b), None)
            for i, b, _, _ in bodies]
    rows.append((5, "u5", "t", None, "l", "2023-01-01", "<p>closed posting</p>", None))
    raw = spark.createDataFrame(rows, RAW_POSTINGS)
    parsed = extract.extract_descriptions(raw, keep=("capture_id", "link"))
    texts = {r.capture_id: r.raw_text for r in parsed.where("error IS NULL").collect()}
    assert texts == {i: t for i, _, t, _ in bodies}
    assert parsed.where("error IS NOT NULL").select("capture_id", "error").collect()[0].asDict() == {
        "capture_id": 5, "error": "no_description"
    }
    bullets = extract.bullet_lists(parsed.where("error IS NULL"), ["capture_id"]).collect()
    got = {}
    for r in sorted(bullets, key=lambda r: (r.capture_id, r.list_pos if r.list_pos is not None else -1)):
        got.setdefault(r.capture_id, []).append(r.parsed_lists)
    assert got == {i: b for i, _, _, b in bodies}
    counts = extract.count_description_lists(raw).where("has_container").collect()
    assert {r.capture_id: r.n_lists for r in counts} == {1: 1, 2: 0, 3: 1, 4: 2}


def test_h3_text_matches_regex_oracle(spark):
    """h3 elements on the search pages hold plain text (no nested tags), so a
    regular expression over the raw markup gives the same text."""
    import re

    root = data_dir("sf0.01")
    got = {(r.page_id, r.ord): r.text_plain for r in P.html_text(spark, root).collect()}
    pages = read_table(spark, root, "search_pages").collect()
    want = {}
    for p in pages:
        body = re.sub(r"<script.*?</script>", "", p.html, flags=re.S)
        for i, m in enumerate(re.finditer(r"<h3[^>]*>(.*?)</h3>", body, flags=re.S)):
            want[(p.page_id, i)] = htmllib.unescape(m.group(1))
    assert got == want


def test_one_python_pass_per_extraction(spark):
    df = P.extract_listing_cards(spark, data_dir("sf0.01")).unionByName(
        P.extract_listing_cards(spark, data_dir("sf0.01"))
    )
    plan = P.extract_listing_cards(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    assert df.count() > 0


def test_pending_join_reads_no_html(spark):
    from pagetables.plans import postings

    plan = postings.pending_listings(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "posting_html" not in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_listings_are_shuffled_once_and_html_is_not_aggregated(spark):
    from pagetables.operators import joins
    from pagetables.plans import postings

    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        pending = postings.pending_listings(spark, data_dir("sf0.01"))
        plan = pending._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        pages = read_table(spark, data_dir("sf0.01"), "detail_pages")
        attached = joins.attach_page_html(spark.createDataFrame([("u",)], "link string"), pages)
        # Pages are chosen, and the choice written, before their HTML is joined.
        assert "Aggregate" not in attached._jdf.queryExecution().executedPlan().toString()
        # A hash aggregation holds values of fixed width only, so never HTML.
        plan = joins.pick_page_per_url(pages)._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan
    finally:
        spark.conf.set(broadcast, before)


def test_element_counts_match_selected_elements(spark):
    from pagetables.schemas import DETAIL_PAGES

    detail = read_table(spark, data_dir("sf0.01"), "detail_pages").where("html IS NOT NULL")
    counts = {r.page_id: (r.n_ul, r.n_ol, r.n_criteria) for r in P.html_select(spark, data_dir("sf0.01")).collect()}
    selected = extract.select_elements(detail, P.DETAIL_PAGE_SELECTORS).collect()
    assert counts == {r.page_id: (len(r.n_ul), len(r.n_ol), len(r.n_criteria)) for r in selected}
    page = spark.createDataFrame(
        [(1, "u", None, '<ul class="description__job-criteria-list"><li>a<li>b</ul><script>"<ul>"</script><ol></ol>')],
        DETAIL_PAGES,
    )
    row = extract.count_elements(page, P.DETAIL_PAGE_SELECTORS).first()
    assert (row.n_ul, row.n_ol, row.n_criteria) == (1, 1, 2)
