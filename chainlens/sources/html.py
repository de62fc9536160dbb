"""HTML pages to element rows, on executors with the standard library parser.

Spark has no HTML reader (and its XPath functions reject HTML entities), so
pages are parsed inside `mapInArrow` tasks: each Arrow batch of pages is
turned into a batch of element rows.  The tree follows the lenient rules of
a stack-based builder on `html.parser`: void elements never hold children,
an end tag closes the nearest open element of its name (and everything
opened after it), a stray end tag is ignored, and script and style bodies
are raw text that never forms elements.  An element's text is the text of
all its descendants with entities decoded, leaving out script and style
bodies and comments.

Only this module runs Python per page; the typed decoding of the extracted
strings happens in Spark expressions (see `sources.ethereum`).
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ..session import spread

# Elements that cannot have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose body is raw text that does not count as element text.
RAW_TEXT_ELEMENTS = frozenset(("script", "style", "template"))
# Attributes holding a space-separated list of tokens.
TOKEN_ATTRIBUTES = frozenset(("class", "rel", "rev", "accept-charset", "headers", "accesskey", "dropzone"))


class _Raw(str):
    """Text of a script or style body: kept in the tree, left out of element text."""


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def iter(self) -> Iterator[Element]:
        """Descendant elements in document order (not including self)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def text(self) -> str:
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                stack.extend(reversed(node.children))
            elif not isinstance(node, _Raw):
                out.append(node)
        return "".join(out)

    def matches(self, tag: str, attribute: str | None = None, value: str | None = None) -> bool:
        if self.tag != tag:
            return False
        if not value:
            return True
        have = self.attrs.get(attribute)
        if have is None:
            return False
        if have == value:
            return True
        return attribute in TOKEN_ATTRIBUTES and value in have.split()

    def find_all(self, tag: str, attribute: str | None = None, value: str | None = None) -> list[Element]:
        return [e for e in self.iter() if e.matches(tag, attribute, value)]

    def find(self, tag: str, attribute: str | None = None, value: str | None = None) -> Element | None:
        for e in self.iter():
            if e.matches(tag, attribute, value):
                return e
        return None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Element(tag, {k: ("" if v is None else v) for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        parent.children.append(_Raw(data) if parent.tag in RAW_TEXT_ELEMENTS else data)


def parse_html(html: str | None) -> Element:
    b = _Builder()
    if html:
        b.feed(html)
        b.close()
    return b.root


FIND_ALL_SCHEMA = "page_id long, pos int, tag string, attrs map<string,string>, text string"

# A task returns its rows in batches of so many rows, or sooner when their text has so many characters.
OUTPUT_ROWS = 4096
OUTPUT_CHARS = 1 << 22


def each_page(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Id and HTML of one page after another; only the present page is held as a Python string."""
    for batch in batches:
        ids, docs = batch.columns
        for i in range(batch.num_rows):
            yield ids[i].as_py(), docs[i].as_py()


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size, however many rows a page or a batch of pages gives."""
    held: list[tuple] = []
    chars = 0

    def made() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        chars += sum(len(v) if isinstance(v, str) else sum(map(len, chain(*v))) for v in row if isinstance(v, (str, list)))
        if len(held) >= OUTPUT_ROWS or chars >= OUTPUT_CHARS:
            yield made()
            held, chars = [], 0
    if held:
        yield made()


def find_elements(pages: DataFrame, tag: str, attribute: str | None = None, value: str | None = None,
                  html_col: str = "html", id_col: str = "page_id") -> DataFrame:
    """All elements with `tag` (and, when `value` is given, `attribute` matching it) in each page,
    in document order: (page_id, pos, tag, attrs, text).  A class-like attribute matches any of its tokens.
    """

    def run(batches):
        schema = pa.schema(
            [
                ("page_id", pa.int64()),
                ("pos", pa.int32()),
                ("tag", pa.string()),
                ("attrs", pa.map_(pa.string(), pa.string())),
                ("text", pa.string()),
            ]
        )
        rows = (
            (pid, pos, el.tag, list(el.attrs.items()), el.text())
            for pid, doc in each_page(batches)
            for pos, el in enumerate(parse_html(doc).find_all(tag, attribute, value))
        )
        return in_batches(rows, schema)

    return spread(pages.select(id_col, html_col), id_col).mapInArrow(run, FIND_ALL_SCHEMA)


# Functions of this module run in Python workers; ship them by value so the
# executors do not need this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
