"""The fast tokenizer builds the same trees as the standard library tokenizer
on every captured page of the test tables."""

import html as htmllib
import re
from html.parser import HTMLParser

import duckdb
import pytest

from table_helpers import data_dir
from pagetables.functions import html as H

_INCOMPLETE_TAIL = re.compile(r"<[A-Za-z/!?][^>]*\Z")


class StdlibTokens(HTMLParser):
    """Drives the library's tree builder from ``html.parser`` events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.builder = H.TreeBuilder()

    def handle_starttag(self, tag, attrs):
        seen, parts = set(), []
        for name, value in attrs:
            if name in seen:
                continue
            seen.add(name)
            parts.append(f'{name}="{htmllib.escape(value or "", quote=True)}"')
        self.builder.start(tag, " " + " ".join(parts))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, data):
        self.builder.text(data)

    def handle_comment(self, data):
        self.builder.flush()

    def handle_decl(self, decl):
        self.builder.flush()

    def handle_pi(self, data):
        self.builder.flush()

    def unknown_decl(self, data):
        self.builder.flush()


def stdlib_parse(page):
    parser = StdlibTokens()
    parser.feed(_INCOMPLETE_TAIL.sub("", page))
    parser.close()
    parser.builder.finish()
    return parser.builder.root


def shape(root):
    return [
        (el.tag, el.parent.tag, sorted(el.attrs.items()), tuple(el.texts()))
        for el in root.iter_elements()
    ] + [tuple(root.texts())]


def _pages(scale):
    con = duckdb.connect()
    root = data_dir(scale)
    out = []
    for table, column in [("search_pages", "html"), ("detail_pages", "html"),
                          ("raw_postings", "posting_html"), ("pages", "html")]:
        rows = con.execute(f"SELECT {column} FROM '{root}/{table}.parquet' WHERE {column} IS NOT NULL").fetchall()
        out.extend(r[0] for r in rows)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_same_tree_as_stdlib_tokenizer(scale):
    for page in _pages(scale):
        assert shape(H.parse(page)) == shape(stdlib_parse(page))


def test_tricky_markup():
    cases = [
        '<a title="x>y" href=u>t</a>',
        "<p>a < b and c<3</p>",
        "<div class=a><!-- <li>no --><li>yes</div>",
        "<script>var s='</scr'+'ipt>'; if(a<b){}</script><p>after",
        "<P CLASS='X'>upper</P><br/><img src=x />tail",
        "<ul><li>one<li>two</ul><p>cut <b>off",
        "text &amp; &copy; &#x41;&#65; &nbsp;end",
    ]
    for page in cases:
        assert shape(H.parse(page)) == shape(stdlib_parse(page)), page
