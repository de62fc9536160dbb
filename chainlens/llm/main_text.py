"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text at its block-level tags, and every block
carries the path of open tags above it.  Per path, text length and punctuation
are summed over the page; article text comes in long, punctuated blocks, so
their product per block is high there.  A path's ratio is smoothed with those
of its neighbours in page order and fused with the other paths of the same
container, so a headline or a short paragraph shares the fate of the text around
it.  Text directly in an article or main element shares the fate of the best
container inside.  Containers whose fused ratio reaches a share of the page's
best are the main text, whatever their tags.

Elements that are never main text (scripts, styles, menus, page headers and
footers, sidebars, forms, and elements with a class, id or role that is the
name of an advert, a notice or reader comments) are left out before anything is
summed.  Names that only contain such a word, like has-sidebar, say nothing, and
the page's body, main and article elements are never left out by name.  A header
element goes even inside an article, with any headline in it; tables and captions
of an article stay.

A missing or empty page gives an empty text.  Character references are
decoded, white space inside a block becomes one space, and blocks are joined
by line ends; nothing else is dropped or shortened.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import load_table
from .corpus import add_text_columns

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # A quote delimits a value only after an equals sign; a tag that nothing closes takes the rest of the page.
    r"|<(/?)([a-z][^\s/>]*+)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
LEFT_OUT = frozenset("nav header footer aside form menu dialog button select head".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo sidebar menu navigation nav navbar breadcrumb breadcrumbs "
    "header footer notice cookie cookies consent popup newsletter subscribe share social related comment comments reply replies "
    "respond disqus".split()
)
NEVER_BY_NAME = frozenset("html body main article".split())
ATTRIBUTE = re.compile(r"(?<![^\s/\"'])([^\s=/\"']++)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+))")
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the first kind ends open elements of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("article main section div td body html".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
SHARE_OF_BEST = 0.1


def named_out(tag: str, attributes: str) -> bool:
    """Whether a whole word of the element's class, id or role says that it is not main text."""
    return tag not in NEVER_BY_NAME and any(
        not LEFT_OUT_NAMES.isdisjoint((m[2] or m[3] or m[4] or "").lower().split())
        for m in ATTRIBUTE.finditer(attributes)
        if m[1].lower() in ("class", "id", "role")
    )


class Paths:
    """The distinct paths of open tags of a page, numbered from the root; each knows its parent and the container it belongs to."""

    def __init__(self) -> None:
        self.known: dict[tuple[int, str], int] = {}
        self.parents, self.tags = [0], [""]
        self.home = [0]  # container of text right here
        self.inner = [0]  # container of blocks below

    def below(self, parent: int, tag: str) -> int:
        """The path that `tag` opens below `parent`."""
        path = self.known.setdefault((parent, tag), len(self.tags))
        if path == len(self.tags):
            self.parents.append(parent)
            self.tags.append(tag)
            inner = path if tag in CONTAINERS else self.inner[parent]
            self.inner.append(inner)
            # A cell that holds text itself belongs to a table of data, and the table to the text around it.
            self.home.append(self.inner[parent] if tag == "td" else inner if tag in BLOCKS else self.home[parent])
        return path


def blocks(html: str, paths: Paths) -> list[tuple[int, str]]:
    """The page's blocks of text in order, each with the number of its path."""
    found, pieces = [], []
    stack: list[tuple[str, bool, int]] = []  # tag, left out, path
    open_tags: Counter[str] = Counter()  # saves looking for tags that are not open

    def close() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            found.append((stack[-1][2] if stack else 0, text))
        pieces.clear()

    def cut(index: int) -> None:
        open_tags.subtract(tag for tag, _, _ in stack[index:])
        del stack[index:]

    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at and not (stack and stack[-1][1]):
            pieces.append(unescape(html[at : m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        elif m[2]:
            if not open_tags[tag]:
                continue
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    if tag in BLOCKS:
                        close()
                    cut(i)
                    break
                if tag not in BLOCKS and stack[i][0] in BLOCKS:
                    break
        else:
            if tag in BLOCKS:
                close()
                ended = ENDS.get(tag, set()) | {"p"}
                for i in range(len(stack) - 1, -1, -1) if any(open_tags[t] for t in ended) else ():
                    if stack[i][0] in ended:
                        cut(i)
                        break
                    if stack[i][0] in CONTAINERS or stack[i][0] in ("ul", "ol", "dl", "table"):
                        break
            if tag not in VOID:
                out = bool(stack and stack[-1][1]) or tag in LEFT_OUT or bool(m[4] and named_out(tag, m[4]))
                stack.append((tag, out, paths.below(stack[-1][2] if stack else 0, tag)))
                open_tags[tag] += 1
    if not (stack and stack[-1][1]):
        pieces.append(unescape(html[at:]))
    close()
    return found


def main_text(html: str | None) -> str:
    """The text of the containers with the highest tag-path ratios."""
    paths = Paths()
    rows = blocks(html or "", paths)
    sums: dict[int, list[int]] = {}
    for path, text in rows:
        s = sums.setdefault(path, [0, 0, 0])
        s[0] += len(text)
        s[1] += len(PUNCTUATION.findall(text))
        s[2] += 1
    ratios = {path: length * (1 + marks) / n for path, (length, marks, n) in sums.items()}
    series = [ratios[path] for path, _ in rows]
    fused = [0.0] * len(paths.tags)
    for i, (path, _) in enumerate(rows):
        near = series[max(0, i - 1) : i + 2]
        # The geometric mean stays low for a short notice next to a long text.
        home = paths.home[path]
        fused[home] = max(fused[home], math.sqrt(series[i] * sum(near) / len(near)))
    inside = fused.copy()  # the best of a path and all below it, which have higher numbers
    for path in range(len(inside) - 1, 0, -1):
        inside[paths.parents[path]] = max(inside[paths.parents[path]], inside[path])
    least = SHARE_OF_BEST * inside[0]
    homes = ((paths.home[path], text) for path, text in rows)
    return "\n".join(text for c, text in homes if (inside if paths.tags[c] in ("article", "main") else fused)[c] >= least)


def extract(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add `text`, the main text, and `n_chars`, its length, to each page."""

    def prepare():
        def compute(values):
            texts = [main_text(v) for v in values]
            return texts, [len(t) for t in texts]

        return compute

    fields = (T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType()))
    return add_text_columns(pages, fields, prepare, text=html, keep=keep)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(load_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
