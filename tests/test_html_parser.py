"""Golden cases for the per-page HTML helper."""

import pytest

from pagetables.functions import html as H

WRAPPER = (
    '<head></head><body><main id="main-content">\n'
    '<section class="core-rail mx-auto papabear:w-core-rail-width mamabear:max-w-[790px] '
    'babybear:max-w-[790px]">\n'
    '<div><div><section class="core-section-container my-3 description">\n'
    "<div><div><section><div>{BODY}</div></section></div></div>\n"
    "</section></div></div></section></main></body>"
)

DESCRIPTION_CASES = [
    ("<p>Hi</p><ul><li>SQL</li><li>Python</li></ul>", "Hi\nSQL\nPython", [["SQL", "Python"]]),
    ("<p>Hi</p>", "Hi", []),
    ("<ul><li>Use <b>SQL</b> daily</li></ul>", "Use \nSQL\n daily", [["Use ", "SQL", " daily"]]),
    ("<ul><li>a<ul><li>b</li></ul></li></ul>", "a\nb", [["a", "b"], ["b"]]),
    ("<ul></ul>", "", [[""]]),
    ("<ol><li>a</li></ol>", "a", []),
    ("<p>R&amp;D<br>x</p><!-- c --><script>y</script>", "R&D\nx", []),
    ("<ul>\n<li>a</li>\n</ul>", "\n\na\n\n", [["", "", "a", "", ""]]),
]


@pytest.mark.parametrize("body,raw_text,lists", DESCRIPTION_CASES)
def test_description_golden(body, raw_text, lists):
    error, text, parsed = H.extract_description(WRAPPER.replace("{BODY}", body))
    assert error is None
    assert text == raw_text
    assert parsed == lists


def test_description_missing_container_and_html():
    assert H.extract_description("<main id='main-content'><p>x</p></main>")[0] == "no_description"
    assert H.extract_description(None)[0] == "no_html"


def test_first_container_wins():
    page = WRAPPER.replace("{BODY}", "<p>first</p>") + WRAPPER.replace("{BODY}", "<p>second</p>")
    assert H.extract_description(page)[1] == "first"


SEARCH_PAGE = """<head></head><body><ul class="jobs-search__results-list">
<li><a href="u1?a=1&amp;b=2"><span>decoy</span></a>
<div class="card base-search-card__info">
<h3>
  Data Analyst&nbsp;</h3>
<h4><a href="decoy">R&amp;D Oy</a></h4>
<span> Helsinki </span><span>decoy</span>
<time datetime="2023-08-31">2 days ago</time>
</div></li>
</ul></body>"""


def test_card_golden():
    error, cards = H.extract_cards(SEARCH_PAGE)
    assert error is None
    pos, link, title, company, location, date, card_error = cards[0]
    assert (pos, link, company, date, card_error) == (0, "u1?a=1&b=2", "R&D Oy", "2023-08-31", None)
    assert title.strip() == "Data Analyst"
    assert location.strip() == "Helsinki"


def test_card_rejects_in_order():
    page = (
        '<ul class="jobs-search__results-list">'
        "<li><span>sponsored</span></li>"
        '<li><a href="x">no info</a></li>'
        '<li><a href="y"></a><div class="base-search-card__info"><h4>c</h4></div></li>'
        '<li><a href="z"></a><div class="base-search-card__info"><h3>t</h3><h4></h4>'
        "<span>l</span></div></li>"
        '<li><a href="w"></a><div class="base-search-card__info"><h3>t</h3><h4>c</h4>'
        "<span>l</span><time>today</time></div></li>"
        "</ul>"
    )
    error, cards = H.extract_cards(page)
    assert error is None
    assert [c[-1] for c in cards] == ["no_link", "no_info", "no_title", "no_date", "no_date"]


def test_pages_without_list_and_with_empty_list():
    assert H.extract_cards("<body><p>Sign in</p></body>") == ("no_results_list", [])
    assert H.extract_cards('<ul class="x jobs-search__results-list"></ul>') == (None, [])


def test_truncated_page_drops_incomplete_tag():
    page = '<ul class="jobs-search__results-list"><li><a href="x"></a><div class="base-search-card__info"><h3>T</h3><h4>C</h4><span>L</span><time datetime="2023-01-0'
    _, cards = H.extract_cards(page)
    assert cards[0][-1] == "no_date"
    root = H.parse("<p>kept text<div class=")
    assert root.text() == "kept text"


def test_script_content_is_not_markup():
    root = H.parse('<script>if(a<b){x="</li><ul><li>y</li></ul>"}</script><ul><li>real</li></ul>')
    assert [el.text() for el in H.select(root, "li")] == ["real"]


def test_implied_end_tags_and_void_elements():
    root = H.parse("<ul class='c'><li>a<li>b<br>c</ul><p>one<p>two<div>three</div>")
    assert [el.text() for el in H.select(root, "ul.c > li")] == ["a", "bc"]
    assert [el.text() for el in H.select(root, "p")] == ["one", "two"]
    assert H.select(root, "div")[0].parent.tag == "#document"


def test_selectors():
    root = H.parse(
        '<div id="m"><section class="a b:c"><a href="1">x</a><a>y</a></section></div>'
        '<section class="a"><a href="2">z</a></section>'
    )
    assert [e.attrs["href"] for e in H.select(root, "a[href]")] == ["1", "2"]
    assert [e.text() for e in H.select(root, r"#m > section.b\:c > a")] == ["x", "y"]
    assert [e.text() for e in H.select(root, "div a")] == ["x", "y"]
    assert H.select_one(root, "div > a") is None


def test_whitespace_only_text_nodes():
    root = H.parse("<h3>\n   <b>A</b>   <b>B</b>&nbsp;</h3>")
    assert root.texts() == ["\n", "A", " ", "B", "\xa0"]


def test_line_ends_are_normalized():
    assert H.parse("<p>a\r\nb\rc</p>").text() == "a\nb\nc"


def test_references_in_links_and_odd_markup():
    from pagetables.functions.html import parse

    def elements(html):
        return [(n.tag, n.attrs) for n in parse(html).iter_elements() if n.tag in ("a", "b")]

    assert elements('<a href="?a=1&currentJobId=5&region=2&amp;x=&copy;">')[0][1]["href"] == "?a=1&currentJobId=5&region=2&x=\u00a9"
    assert [t for t, _ in elements("<!--><b>x</b><!-- -->")] == ["b"]
    assert elements("<title><b>x</b></title><textarea><b></textarea>") == []


@pytest.mark.parametrize("page,links,text", [
    ('kept<a href="cut>off', [], "kept"),
    ("kept<a href='cut>off<b>lost</b>", [], "kept"),
    ('<a href="1>2">x</a>', ["1>2"], "x"),
    ('<a href="1" 5">x</a>', ["1"], "x"),
    ('<a href=1"2>x</a>', ['1"2'], "x"),
    ("<a href= >x</a>", [""], "x"),
])
def test_quotes_hold_a_tag_open_only_as_values(page, links, text):
    root = H.parse(page)
    assert [el.attrs["href"] for el in H.select(root, "a[href]")] == links
    assert root.text() == text
