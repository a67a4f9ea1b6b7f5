"""Main text of web pages from flat text blocks.

A page is read into its text blocks in order. Each block is described by its
word count and link density, those of its neighbours, and where it stands in
the page; a decision tree trained on the small table below says which blocks
are main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

FEATURES = (
    "words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_page_furniture", "is_heading",
)

#: Labelled blocks: the features above (links are link densities) and whether the block is main text.
LABELLED_BLOCKS = [
    # Paragraphs, headings and list items of articles that the page marks as such.
    (80, 0.0, 60, 0.0, 75, 0.0, 1, 0, 0, True),
    (35, 0.1, 9, 0.0, 50, 0.0, 1, 0, 0, True),
    (9, 0.0, 12, 0.0, 60, 0.0, 1, 0, 1, True),
    (4, 0.0, 3, 1.0, 40, 0.1, 1, 0, 1, True),
    (3, 0.0, 45, 0.0, 2, 0.0, 1, 0, 0, True),
    (1, 0.0, 90, 0.0, 5, 0.0, 1, 0, 0, True),
    (6, 1.0, 70, 0.0, 80, 0.0, 1, 0, 0, True),
    (12, 0.5, 30, 0.0, 8, 0.0, 1, 0, 0, True),
    (2, 0.0, 5, 0.0, 4, 0.0, 1, 0, 0, True),
    (1500, 0.0, 9, 0.0, 12, 0.0, 1, 0, 0, True),
    (40, 0.0, 30, 0.0, 2, 1.0, 1, 0, 0, True),
    (4, 0.0, 2, 1.0, 3, 1.0, 1, 0, 0, True),
    (5, 1.0, 4, 1.0, 6, 1.0, 1, 0, 0, True),
    (6, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1, True),
    (3, 0.0, 3, 1.0, 0, 0.0, 1, 0, 0, True),
    # Furniture inside and outside of articles: menus, adverts, notices, comments, footers.
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 1, 0, False),
    (3, 1.0, 0, 0.0, 2, 1.0, 1, 1, 0, False),
    (14, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0, False),
    (60, 0.0, 70, 0.0, 55, 0.0, 1, 1, 0, False),
    (45, 0.0, 20, 0.0, 60, 0.0, 0, 1, 0, False),
    (8, 0.0, 90, 0.0, 0, 0.0, 0, 1, 0, False),
    (5, 0.0, 60, 0.0, 40, 0.0, 0, 1, 1, False),
    (400, 0.0, 30, 0.0, 10, 0.0, 0, 1, 0, False),
    # Pages without marks: long blocks with few links, and short ones among them, are the text.
    (70, 0.0, 65, 0.0, 80, 0.0, 0, 0, 0, True),
    (40, 0.1, 8, 0.0, 0, 0.0, 0, 0, 0, True),
    (25, 0.0, 2, 1.0, 60, 0.0, 0, 0, 0, True),
    (20, 0.2, 90, 0.0, 3, 1.0, 0, 0, 0, True),
    (900, 0.0, 3, 1.0, 4, 1.0, 0, 0, 0, True),
    (8, 0.0, 3, 1.0, 55, 0.0, 0, 0, 1, True),
    (5, 0.0, 60, 0.0, 45, 0.0, 0, 0, 1, True),
    (7, 0.0, 50, 0.0, 70, 0.0, 0, 0, 0, True),
    # Pages without marks: link lists and short blocks apart from the text.
    (3, 1.0, 2, 1.0, 4, 1.0, 0, 0, 0, False),
    (30, 0.9, 25, 0.8, 20, 1.0, 0, 0, 0, False),
    (4, 1.0, 70, 0.0, 3, 1.0, 0, 0, 0, False),
    (2, 0.0, 3, 1.0, 2, 1.0, 0, 0, 1, False),
    (6, 0.0, 2, 1.0, 0, 0.0, 0, 0, 0, False),
    (8, 0.2, 5, 0.0, 3, 0.0, 0, 0, 0, False),
    (5, 0.0, 80, 0.0, 0, 0.0, 0, 0, 0, False),
    (3, 0.0, 0, 0.0, 4, 1.0, 0, 0, 0, False),
]

_RAW = {"script", "style", "textarea", "title", "iframe", "xmp"}
_FURNITURE = {
    "nav", "footer", "aside", "form", "menu", "dialog", "noscript", "template", "svg", "select", "button", "object", "canvas", "audio", "video",
}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Whole class names, ids and roles that name page furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comment-respond comments-area comments-section "
    "cookie-banner cookie-bar cookie-consent cookie-notice footer-widgets main-menu main-nav main-navigation nav-links nav-menu "
    "navbar-nav newsletter-signup page-footer post-navigation related-articles related-posts search-form share-buttons side-bar "
    "sidebar-left sidebar-right site-footer site-navigation social-links social-share widget-area".split()
)
#: Names of reader comments whatever else they say, like ``user-comments``, but not those that tell a state, like ``comments-open``.
_COMMENT_NAME = re.compile(
    r"(?!(?:.*[-_])?(?:has|no|with|without|open|closed|enabled|disabled|allowed|status)(?:[-_]|\Z))(?:.*[-_])?comments?(?:[-_]|\Z)"
)
_MAIN_NAMES = frozenset(("main", "main-content", "main_content", "maincontent"))


@dataclass(frozen=True)
class Article:
    """An article or main element, and the elements around it that are named like furniture."""

    tag: str
    number: int
    marks: tuple[int, ...]


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    words: int
    linked: int
    in_article: bool
    furniture: bool
    heading: bool
    #: Numbers of the elements around the block that are named like furniture, outermost first.
    marks: tuple[int, ...] = ()
    article: Article | None = None


#: A comment or declaration, or a tag: its slash, name and attributes.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)[^>]*>?""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)


class _Reader:
    """Collects a page's blocks; tolerates tags that are never closed."""

    def __init__(self):
        self.blocks: list[Block] = []
        #: Open elements: name, whether inside an article, whether inside furniture by its tag, elements named like furniture, article.
        self.open: list[tuple[str, bool, bool, tuple[int, ...], Article | None]] = []
        self.elements = 0
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            tag, in_article, furniture, marks, article = self.open[-1] if self.open else ("", False, False, (), None)
            heading = len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
            self.blocks.append(Block(" ".join(words), len(words), min(self.linked, len(words)), in_article, furniture, heading, marks, article))
        self.parts, self.linked = [], 0

    def begin(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        named: set[str] = set()
        if "=" in attributes:
            named = {name for value in _NAMES.findall(attributes) for name in value.strip("\"'").lower().split()}
        # An article inside another is a comment or the like, so its names count.
        inner = bool(self.open and self.open[-1][4] and self.open[-1][4].tag == "article")
        whole = tag in ("html", "body", "main") or (tag == "article" and not inner)
        marked = not whole and (not named.isdisjoint(_FURNITURE_NAMES) or any("comment" in name and _COMMENT_NAME.match(name) for name in named))
        if tag in _INLINE and (tag in _EMPTY or not marked):
            return
        self.end_block()
        if tag in _EMPTY:
            return
        if self.open and (self.open[-1][0] == "p" or self.open[-1][0] == tag == "li"):
            self.open.pop()
        in_article, furniture, marks, article = self.open[-1][1:] if self.open else (False, False, (), None)
        furniture = furniture or tag in _FURNITURE or (tag == "header" and not in_article)
        self.elements += 1
        if marked:
            marks = (*marks, self.elements)
        if tag in ("article", "main") and not inner:
            article = Article(tag, self.elements, marks)
        self.open.append((tag, in_article or tag in ("article", "main") or not named.isdisjoint(_MAIN_NAMES), furniture, marks, article))

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in _INLINE and not (self.open and self.open[-1][0] == tag):
            return
        self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break

    def text(self, data: str) -> None:
        if "&" in data:
            data = unescape(data)
        self.parts.append(data)
        if self.in_link:
            self.linked += len(data.split())

    def read(self, page: str) -> list[Block]:
        at = 0
        while found := _MARKUP.search(page, at):
            if found.start() > at:
                self.text(page[at : found.start()])
            at = found.end()
            slash, tag, attributes = found.groups()
            if not tag:
                continue
            tag = tag.lower()
            if slash:
                self.end(tag)
            elif tag in _RAW:
                closing = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(page, at)
                at = closing.end() if closing else len(page)
            else:
                self.begin(tag, attributes)
        self.text(page[at:])
        self.end_block()
        around = _around_article(self.blocks)
        for block in self.blocks:
            block.furniture = block.furniture or not around.issuperset(block.marks)
        return self.blocks


def _around_article(blocks: list[Block]) -> frozenset[int]:
    """Elements that are named like furniture but hold the page's article.

    The article is the longest of those inside the fewest such elements. A
    page with more text outside of them all has its main text there.
    """
    sizes: dict[Article | None, int] = {}
    for b in blocks:
        if not b.furniture and b.marks == (b.article.marks if b.article else ()):
            sizes[b.article] = sizes.get(b.article, 0) + b.words - b.linked
    outside = sizes.pop(None, 0)
    found = min(((len(a.marks), -n, a.number, a.marks) for a, n in sizes.items() if n), default=(0, 0, 0, ()))
    return frozenset(found[3] if -found[1] > outside else ())


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space made single."""
    return _Reader().read(page)


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """``FEATURES`` of each block; beyond the first and last block there are no words."""
    own = [(0, 0.0), *((b.words, b.linked / b.words) for b in blocks), (0, 0.0)]
    return [(*own[i], *own[i - 1], *own[i + 1], b.in_article, b.furniture, b.heading) for i, b in enumerate(blocks, 1)]


@dataclass(frozen=True)
class Node:
    """A question (is ``feature`` at most ``limit``?) with a node for either answer, or an answer."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """A decision tree by Gini impurity; each limit lies half-way between two values."""
    share = labels.mean()
    best: tuple[float, int, float] | None = None
    if depth and 0 < share < 1:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] <= limit
                left, right = labels[low].mean(), labels[~low].mean()
                impurity = low.sum() * left * (1 - left) + (~low).sum() * right * (1 - right)
                if best is None or impurity < best[0] - 1e-12:
                    best = impurity, feature, float(limit)
    if best is None:
        return Node(bool(share >= 0.5))
    low = rows[:, best[1]] <= best[2]
    return Node(bool(share >= 0.5), best[1], best[2], grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1))


def answer(tree: Node, row: tuple[float, ...]) -> bool:
    """The tree's answer for a row of features."""
    while tree.low and tree.high:
        tree = tree.low if row[tree.feature] <= tree.limit else tree.high
    return tree.answer


def block_tree() -> Node:
    """The tree grown from ``LABELLED_BLOCKS``."""
    table = np.array(LABELLED_BLOCKS, float)
    return grow_tree(table[:, :-1], table[:, -1] > 0)


def main_text(html: str | None, tree: Node) -> str:
    """The page's main text, one line for each block; empty if there is none."""
    blocks = text_blocks(html or "")
    return "\n".join(b.text for b, row in zip(blocks, block_features(blocks), strict=True) if answer(tree, row))


def extracted(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` in ``text`` instead of the markup.

    Null and empty pages give an empty text. Each input row gives one row; a
    ``text`` column of the input is replaced.
    """
    rows = pages.drop("text")
    html_at = rows.columns.index("html")
    schema = StructType([*(f for f in rows.schema if f.name != "html"), StructField("text", StringType())])
    tree = block_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), tree) for page in batch.column(html_at)], pa.string())
            others = [c for i, c in enumerate(batch.columns) if i != html_at]
            yield pa.RecordBatch.from_arrays([*others, texts], names=schema.names)

    return rows.mapInArrow(run, schema)
