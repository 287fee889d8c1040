"""Per-page HTML helper used inside Arrow batches.

Spark has no HTML parser (its ``xpath`` functions need well-formed XML), so each
page is parsed here, once: a single regular expression splits it into tags,
text and comments, and a small element stack builds the tree.  The stack applies the parts of HTML tree building that matter
for captured pages:

* void elements never take children;
* a new ``li`` closes an open ``li`` of the same list, ``dt``/``dd`` close each
  other, block-level start tags close an open ``p``, table cells and rows close
  their open siblings;
* an end tag closes everything opened after its element; a stray end tag is
  ignored;
* ``script`` and ``style`` content is not markup and carries no text;
* elements still open at the end of input end there, and an incomplete tag cut
  off at the end of input is dropped.

Text follows the usual soup rules: a text node runs between two tags or
comments, character references are decoded, and a node holding only ASCII
whitespace becomes ``"\\n"`` if it holds a newline, else ``" "``.

Selectors are a small CSS subset: tag names, ``*``, ``#id``, ``.class`` (a class
matches one token of the attribute), ``[attr]`` (attribute present), backslash
escapes, and the child (``>``) and descendant (space) combinators.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.entities import html5

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p> element.
CLOSES_P = frozenset(
    (
        "address article aside blockquote details dialog dd div dl dt fieldset figcaption "
        "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
        "section table ul"
    ).split()
)
# Start tags that close an open sibling: (tags closed, unless one of these is
# met first).
_IMPLIED_END = {
    "li": (("li",), ("ul", "ol", "menu", "table")),
    "dt": (("dt", "dd"), ("dl", "table")),
    "dd": (("dt", "dd"), ("dl", "table")),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select", "datalist")),
}
# Elements whose content is raw text rather than markup.
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))
# Elements whose content is text with character references but without tags.
PLAIN_TEXT_ELEMENTS = frozenset(("title", "textarea"))
# ASCII whitespace as HTML defines it.
ASCII_SPACES = " \t\n\r\f"


class Node:
    """An element: tag, attributes, parent and children (nodes or text strings).

    Attributes are kept as written and parsed on first use, since most
    elements of a page are never asked for theirs.
    """

    __slots__ = ("tag", "_raw", "_attrs", "parent", "children", "_doc", "_index", "_end")

    def __init__(self, tag: str, raw_attrs: str, parent: "Node | None", doc: list, index: int):
        self.tag = tag
        self._raw = raw_attrs
        self._attrs = None
        self.parent = parent
        self.children: list = []
        self._doc = doc  # every element of the page in document order
        self._index = index
        self._end = index  # index of the last descendant, set when closed

    @property
    def attrs(self) -> dict:
        if self._attrs is None:
            self._attrs = _attributes(self._raw)
        return self._attrs

    @property
    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return value.split() if value else []

    def iter_elements(self) -> list["Node"]:
        """Descendant elements in document order (the node itself excluded)."""
        return self._doc[self._index + 1 : self._end + 1]

    def texts(self) -> list[str]:
        """Text nodes of the subtree in document order."""
        out: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Node):
                    stack.append(iter(child.children))
                    break
                out.append(child)
            else:
                stack.pop()
        return out

    def text(self, sep: str = "") -> str:
        return sep.join(self.texts())


class TreeBuilder:
    """Builds the element tree from tokens: start and end tags, text, breaks."""

    def __init__(self):
        self.elements: list[Node] = []
        self.root = Node("#document", "", None, self.elements, -1)
        self.stack = [self.root]
        self.pending: list[str] = []

    # text nodes -------------------------------------------------------
    def flush(self):
        """End the current text node (at a tag, a comment or the end)."""
        if not self.pending:
            return
        data = "".join(self.pending)
        self.pending = []
        if self.stack[-1].tag in RAW_TEXT_ELEMENTS:
            return
        if not data.strip(ASCII_SPACES):
            data = "\n" if "\n" in data else " "
        self.stack[-1].children.append(data)

    def text(self, data: str):
        if data:
            self.pending.append(data)

    # elements ---------------------------------------------------------
    def _close_to(self, tags, boundary=()):
        """Pop up to and including the nearest open tag in ``tags``, unless a
        ``boundary`` element is met first."""
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                self._pop(i)
                return
            if tag in boundary:
                return

    def _pop(self, i: int):
        last = len(self.elements) - 1
        for node in self.stack[i:]:
            node._end = last
        del self.stack[i:]

    def finish(self):
        self.flush()
        self._pop(0)

    def start(self, tag: str, raw_attrs: str):
        self.flush()
        if tag in CLOSES_P:
            self._close_to(("p",), ("button", "table", "html", "td", "th"))
        implied = _IMPLIED_END.get(tag)
        if implied is not None:
            self._close_to(*implied)
        node = Node(tag, raw_attrs, self.stack[-1], self.elements, len(self.elements))
        self.elements.append(node)
        self.stack[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def end(self, tag: str):
        # A stray end tag is ignored, and the text around it stays one node.
        if any(node.tag == tag for node in self.stack[1:]):
            self.flush()
            self._close_to((tag,))


# One token: comment, declaration, processing instruction, end tag, start tag or
# the rest of a page that ends inside a start tag.  A quote opens a value only after
# '='; the value may hold '>', and without its closing quote the tag never ends.
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<![^>]*(?:>|\Z)"
    r"|<\?[^>]*(?:>|\Z)"
    r"|</([A-Za-z][^\s/>]*)[^>]*>"
    r"|</>"
    r"|<([A-Za-z][^\s/>]*+)"
    r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'>][^\s>]*+|(?=>)))*+)>"
    r"|<[A-Za-z].*",
    re.S,
)
_TAG_OPEN = re.compile(r"<[A-Za-z/!?]")
_ATTR = re.compile(r"""([^\s/>"'=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_RAW_END = {t: re.compile(r"</" + t + r"[\s/>]", re.I) for t in RAW_TEXT_ELEMENTS | PLAIN_TEXT_ELEMENTS}


# In an attribute, a named reference without a semicolon is plain text when a
# letter, digit or equals sign follows, as in ?a=1&region=2.
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|([A-Za-z][A-Za-z0-9]*+(?:;|(?!=))))")


def _decode(match: re.Match) -> str:
    name = match.group(1)
    return unescape(match.group()) if name is None else html5.get(name, match.group())


def _attributes(text: str) -> dict:
    attrs: dict = {}
    if not text or text.isspace():
        return attrs
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name in attrs:
            continue
        value = m.group(2)
        if value is None:
            value = m.group(3)
        if value is None:
            value = m.group(4)
        if not value:
            attrs[name] = ""
        else:
            attrs[name] = _REFERENCE.sub(_decode, value) if "&" in value else value
    return attrs


def _text(builder: TreeBuilder, data: str) -> None:
    builder.text(unescape(data) if "&" in data else data)


def tokenize(html: str, builder: TreeBuilder) -> None:
    """Feed the tokens of ``html`` to ``builder``.  Line ends are normalized to
    LF first, as HTML input is."""
    if "\r" in html:
        html = html.replace("\r\n", "\n").replace("\r", "\n")
    pos = 0
    search = _TOKEN.search
    while True:
        m = search(html, pos)
        if m is None:
            break
        begin = m.start()
        if begin > pos:
            _text(builder, html[pos:begin])
        pos = m.end()
        end_name = m.group(1)
        if end_name is not None:
            builder.end(end_name.lower())
            continue
        start_name = m.group(2)
        if start_name is None:
            builder.flush()  # comment, declaration or incomplete tag: ends the text node
            continue
        tag = start_name.lower()
        builder.start(tag, m.group(3))
        if tag in _RAW_END:
            close = _RAW_END[tag].search(html, pos)
            stop = close.start() if close else len(html)
            if tag in RAW_TEXT_ELEMENTS:
                builder.text(html[pos:stop])
            else:
                _text(builder, html[pos:stop])
            pos = stop
    tail = html[pos:]
    if tail:
        cut = _TAG_OPEN.search(tail)
        _text(builder, tail[: cut.start()] if cut else tail)  # drop an incomplete tag


def parse(html: str | None) -> Node | None:
    """Parse one page into its element tree; ``None`` stays ``None``."""
    if html is None:
        return None
    builder = TreeBuilder()
    tokenize(html, builder)
    builder.finish()
    return builder.root


# selectors ------------------------------------------------------------

_SELECTOR_TOKEN = re.compile(r"\s*(>)\s*|\s+|((?:[^\s>\\]|\\.)+)")
_SIMPLE = re.compile(r"\[([^\]=]+)\]|([#.]?)((?:[^#.\[\\]|\\.)+)")
_ESCAPE = re.compile(r"\\(.)")


class Compound:
    """One compound selector: optional tag and id, required classes and
    attributes."""

    __slots__ = ("tag", "id", "classes", "has")

    def __init__(self, text: str):
        self.tag = None
        self.id = None
        self.classes: list[str] = []
        self.has: list[str] = []
        pos = 0
        while pos < len(text):
            m = _SIMPLE.match(text, pos)
            if not m:
                raise ValueError(f"bad selector part {text!r}")
            pos = m.end()
            if m.group(1):
                self.has.append(m.group(1).strip().lower())
                continue
            kind, raw = m.group(2), _ESCAPE.sub(r"\1", m.group(3))
            if kind == "#":
                self.id = raw
            elif kind == ".":
                self.classes.append(raw)
            elif raw != "*":
                self.tag = raw.lower()

    def matches(self, node: Node) -> bool:
        if self.tag is not None and node.tag != self.tag:
            return False
        if self.id is not None and node.attrs.get("id") != self.id:
            return False
        if self.has and not all(a in node.attrs for a in self.has):
            return False
        if self.classes:
            have = node.classes
            return all(c in have for c in self.classes)
        return True


@lru_cache(maxsize=256)
def compile_selector(selector: str) -> tuple:
    """Parse a selector into ``((combinator, Compound), ...)``, left to right."""
    steps = []
    combinator = " "
    for m in _SELECTOR_TOKEN.finditer(selector.strip()):
        if m.group(1):
            combinator = ">"
        elif m.group(2):
            steps.append((combinator, Compound(m.group(2))))
            combinator = " "
    if not steps:
        raise ValueError("empty selector")
    return tuple(steps)


def _matches(node: Node, steps: tuple, i: int) -> bool:
    if not steps[i][1].matches(node):
        return False
    if i == 0:
        return True
    combinator = steps[i][0]
    parent = node.parent
    if combinator == ">":
        return parent is not None and parent.tag != "#document" and _matches(parent, steps, i - 1)
    while parent is not None and parent.tag != "#document":
        if _matches(parent, steps, i - 1):
            return True
        parent = parent.parent
    return False


def select(node: Node, selector: str) -> list[Node]:
    """All descendants of ``node`` matching ``selector``, in document order."""
    steps = compile_selector(selector)
    last = len(steps) - 1
    return [el for el in node.iter_elements() if _matches(el, steps, last)]


def select_one(node: Node, selector: str) -> Node | None:
    """First descendant of ``node`` matching ``selector``, or ``None``."""
    steps = compile_selector(selector)
    last = len(steps) - 1
    for el in node.iter_elements():
        if _matches(el, steps, last):
            return el
    return None


def find(node: Node, tag: str, cls: str | None = None) -> Node | None:
    """First descendant with ``tag`` (and class token ``cls``)."""
    for el in node.iter_elements():
        if el.tag == tag and (cls is None or cls in el.classes):
            return el
    return None


# page extractors ------------------------------------------------------

RESULTS_LIST_CLASS = "jobs-search__results-list"
CARD_INFO_CLASS = "base-search-card__info"
# Child chain locating a posting's description on its detail page.
DESCRIPTION_SELECTOR = (
    r"#main-content > section.core-rail.mx-auto.papabear\:w-core-rail-width"
    r".mamabear\:max-w-\[790px\].babybear\:max-w-\[790px\] > div > div"
    r" > section.core-section-container.my-3.description > div > div > section > div"
)


def extract_cards(html: str | None):
    """Cards of one search-results page.

    Returns ``(page_error, cards)``.  ``page_error`` is ``"no_results_list"``
    when the page has no results list.  Each card is a tuple ``(pos, link,
    title, company, location, listing_date, error)`` with the raw (unstripped)
    field texts; ``error`` names the first missing part, or is ``None``.
    """
    root = parse(html)
    if root is None:
        return "no_html", []
    results = find(root, "ul", RESULTS_LIST_CLASS)
    if results is None:
        return "no_results_list", []
    cards = []
    pos = 0
    for item in results.iter_elements():
        if item.tag != "li":
            continue
        cards.append((pos,) + _card_fields(item))
        pos += 1
    return None, cards


def first_by_tag(node: Node, tags) -> dict:
    """The first descendant of each tag in ``tags``, in one pass."""
    wanted = set(tags)
    found: dict = {}
    for el in node.iter_elements():
        if el.tag in wanted and el.tag not in found:
            found[el.tag] = el
            if len(found) == len(wanted):
                break
    return found


_INFO_TAGS = ("h3", "h4", "span", "time")


def _card_fields(item: Node):
    missing = (None, None, None, None, None)
    anchor = None
    info = None
    for el in item.iter_elements():
        if anchor is None and el.tag == "a":
            anchor = el
        if info is None and el.tag == "div" and CARD_INFO_CLASS in el.classes:
            info = el
        if anchor is not None and info is not None:
            break
    if anchor is None or "href" not in anchor.attrs:
        return missing + ("no_link",)
    link = anchor.attrs["href"]
    if info is None:
        return (link, None, None, None, None, "no_info")
    first = first_by_tag(info, _INFO_TAGS)
    fields = []
    for tag, error in (("h3", "no_title"), ("h4", "no_company"), ("span", "no_location")):
        node = first.get(tag)
        if node is None:
            return (link, None, None, None, None, error)
        fields.append(node.text())
    time = first.get("time")
    if time is None or "datetime" not in time.attrs:
        return (link, None, None, None, None, "no_date")
    return (link, *fields, time.attrs["datetime"], None)


def extract_description(html: str | None):
    """Description of one detail page.

    Returns ``(error, raw_text, lists)``: the container's text joined by newlines
    and, per ``ul`` inside it (nested ones too, document order), that list's
    text split into lines.  ``error`` is ``"no_html"`` or ``"no_description"``
    when nothing can be parsed.
    """
    root = parse(html)
    if root is None:
        return "no_html", None, None
    container = select_one(root, DESCRIPTION_SELECTOR)
    if container is None:
        return "no_description", None, None
    lists = [ul.text("\n").split("\n") for ul in container.iter_elements() if ul.tag == "ul"]
    return None, container.text("\n"), lists


def _own_texts(item: Node) -> list[str]:
    """Text nodes of a list item without those of lists inside it."""
    out: list[str] = []
    for child in item.children:
        if not isinstance(child, Node):
            out.append(child)
        elif child.tag not in ("ul", "ol"):
            out += _own_texts(child)
    return out


def extract_items(html: str | None) -> list[str] | None:
    """The text of each item of the bulleted lists in a description, nested lists
    apart; ``None`` for a page without a description."""
    root = parse(html)
    container = None if root is None else select_one(root, DESCRIPTION_SELECTOR)
    if container is None:
        return None
    lists = [el for el in container.iter_elements() if el.tag == "ul"]
    items = [el for ul in lists for el in ul.children if isinstance(el, Node) and el.tag == "li"]
    return ["\n".join(_own_texts(item)) for item in items]


def count_lists(html: str | None):
    """``(has_container, n_ul, n_ol)`` inside the description container."""
    root = parse(html)
    container = None if root is None else select_one(root, DESCRIPTION_SELECTOR)
    if container is None:
        return False, None, None
    n_ul = n_ol = 0
    for el in container.iter_elements():
        if el.tag == "ul":
            n_ul += 1
        elif el.tag == "ol":
            n_ol += 1
    return True, n_ul, n_ol
