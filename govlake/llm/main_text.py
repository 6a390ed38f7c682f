"""The main text of web pages: the article without menus, adverts, forms, notices and comments.

A page is cut into flat blocks of text. Each block is described by its number of
words and the share of them that are links, the same for the blocks before and
after it, and whether it lies in an article. A decision tree, trained on the small
table ``resources/labelled_blocks.csv``, says which blocks belong to the main
text. Blocks whose markup says that they are menus, forms, comments or the like
are never part of it; the tree sees them as neighbours only.
"""

from __future__ import annotations

import csv
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from html import unescape
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from govlake.llm import words as W
from govlake.llm.tables import map_batches

#: Elements that end a block of text where they begin and where they end.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)

#: Elements whose content is no markup; none of it is text of the page.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())

#: Elements that hold no part of an article. They end blocks too.
ASIDE = frozenset("aside button dialog footer menu nav noscript object option select svg template".split())

#: Words in class names, ids and roles that tell what is no part of an article.
MARKS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice "
    "overlay pager pagination popup promo promotion recommended related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)

#: Marks of a page's head, which mean nothing inside an article.
LOOSE = frozenset(("header", "masthead"))

_TAG_END = re.compile(r"""[^"'>]*+(?:"[^"]*+"[^"'>]*+|'[^']*+'[^"'>]*+)*+>""")
_NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_RAW_END = {name: re.compile(f"</{name}(?=[\\s/>])", re.I) for name in RAW}
_COMMENT_END = re.compile("--!?>")

INSIDE, ABSENT, OUTSIDE = 1, 0, -1
PLACES = {"inside": INSIDE, "absent": ABSENT, "outside": OUTSIDE}


@dataclass
class Block:
    """A run of text without a block element in it."""

    text: str
    words: int
    link_words: int
    article: bool
    marked: bool


@dataclass
class _Reader:
    """Collects the blocks of one page. ``open`` holds the open elements with their name, and whether they lie in an article or a marked part."""

    blocks: list[Block] = field(default_factory=list)
    open: list[tuple[str, bool, str]] = field(default_factory=lambda: [("", False, "")])
    names: Counter = field(default_factory=Counter)
    pieces: list[str] = field(default_factory=list)
    link_words: int = 0
    link_depth: int = 0

    def text(self, piece: str) -> None:
        if "&" in piece:
            piece = unescape(piece)
        self.pieces.append(piece)
        if self.link_depth:
            self.link_words += len(piece.split())

    def end_block(self) -> None:
        words = "".join(self.pieces).split()
        if words:
            _, article, mark = self.open[-1]
            self.blocks.append(Block(" ".join(words), len(words), min(self.link_words, len(words)), article, bool(mark)))
        self.pieces, self.link_words = [], 0

    def pop(self) -> None:
        self.names[self.open.pop()[0]] -= 1
        if self.link_depth > len(self.open):
            self.link_depth = 0

    def start(self, name: str, attributes: str) -> None:
        _, article, mark = self.open[-1]
        if name == "a":
            self.link_depth = len(self.open)
        elif name in ("br", "img", "input", "wbr"):
            self.pieces.append("" if name == "wbr" else " ")
        if name not in BLOCKS and name not in ASIDE:
            return
        self.end_block()
        if name in BLOCKS and (self.open[-1][0] == "p" or (self.open[-1][0] == name and name in ("li", "dd", "dt", "option", "td", "th", "tr"))):
            self.pop()
            _, article, mark = self.open[-1]
        if name == "hr":
            return
        found = _marks(attributes) if attributes and name not in ("html", "body") else frozenset()
        if name in ("article", "main") or "role=main" in found:
            article, mark = True, "" if mark == "loose" else mark
        if name in ASIDE or found & MARKS or (name == "form" and article):
            mark = "firm"
        elif not article and not mark and (name == "form" or name in LOOSE or found & LOOSE):
            mark = "loose"  # an article inside a form or a page's head is one all the same
        self.open.append((name, article, mark))
        self.names[name] += 1

    def end(self, name: str) -> None:
        if name == "a":
            self.link_depth = 0
        if name in BLOCKS or name in ASIDE:
            self.end_block()
        if self.names[name]:
            while self.open[-1][0] != name:
                self.pop()
            self.pop()


@lru_cache(maxsize=4096)
def _marks(attributes: str) -> frozenset[str]:
    """What class names, id and role of a tag say, and whether it is hidden."""
    out: set[str] = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "hidden" or (name == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            out.add("dialog")
        elif name == "role" and value == "main":
            out.add("role=main")
        elif name != "style":
            for one in value.split():
                parts = {x.lower() for x in _PARTS.findall(one)}
                if not parts & {"has", "with", "no", "without"}:
                    out |= parts
    return frozenset(out)


def read_blocks(html: str) -> list[Block]:
    """The text of a page in blocks, with character references decoded and each run of white space as one space."""
    reader, at, size = _Reader(), 0, len(html)
    while at < size:
        tag = html.find("<", at)
        if tag < 0:
            reader.text(html[at:])
            break
        if tag > at:
            reader.text(html[at:tag])
        if html.startswith("<!--", tag):
            end = _COMMENT_END.search(html, tag + 2)
            at = end.end() if end else size
            continue
        name = _NAME.match(html, tag + 1)
        if not name:
            if html[tag + 1 : tag + 2] in ("!", "?", "/"):
                end = html.find(">", tag)
                at = end + 1 if end >= 0 else size
            else:
                reader.text("<")
                at = tag + 1
            continue
        close = _TAG_END.match(html, name.end())
        at = close.end() if close else html.find(">", name.end()) + 1
        word = name[1].lower()
        if not at:
            break
        if html[tag + 1] == "/":
            reader.end(word)
        elif word in RAW:
            end = _RAW_END[word].search(html, at)
            at = end.start() if end else size
        else:
            reader.start(word, html[name.end() : at - 1].strip())
    reader.end_block()
    return reader.blocks


def features(words: np.ndarray, link_words: np.ndarray, place: np.ndarray, page: np.ndarray) -> np.ndarray:
    """One row for each block: words and link density of the block and its neighbours on the page, and its place."""
    own = np.stack([words, link_words / np.maximum(words, 1)], axis=1).astype(float)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = page[1:] == page[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return np.column_stack([own, before, after, place])


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree: ``True`` or ``False``, or a column, a limit, and the trees for values up to it and above it.

    Each split is the one that leaves the least Gini impurity; the first one
    among equals.
    """
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(len(x) * x.mean() * (1 - x.mean()) for x in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, column, limit, low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, column, limit, low = best
    return column, limit, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


def classify(tree: tuple | bool, rows: np.ndarray) -> np.ndarray:
    """The label that the tree gives each row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    column, limit, below, above = tree
    low, out = rows[:, column] <= limit, np.zeros(len(rows), bool)
    out[low], out[~low] = classify(below, rows[low]), classify(above, rows[~low])
    return out


def labelled_blocks() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, labels and page numbers of the labelled blocks that the tree has to judge."""
    rows = list(csv.DictReader((files("govlake.llm") / "resources/labelled_blocks.csv").read_text().splitlines()))
    number = lambda name: np.array([int(r[name]) for r in rows])
    place = np.array([PLACES[r["place"]] for r in rows])
    judged = number("marked") == 0
    return features(number("words"), number("link_words"), place, number("page"))[judged], number("main")[judged] > 0, number("page")[judged]


def _extract(batches: Iterable[pa.RecordBatch], tree: tuple | bool) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, "html"):
        pages = [read_blocks(html or "") for html in batch["html"].to_pylist()]
        blocks = [block for page in pages for block in page]
        page = np.repeat(np.arange(len(pages)), [len(x) for x in pages])
        has_article = np.array([any(b.article for b in x) for x in pages], bool)[page]
        inside = np.array([b.article for b in blocks], bool)
        column = lambda name: np.array([getattr(b, name) for b in blocks], np.int64)
        place = np.where(inside, INSIDE, np.where(has_article, OUTSIDE, ABSENT))
        main = classify(tree, features(column("words"), column("link_words"), place, page)) & (column("marked") == 0)
        texts: list[list[str]] = [[] for _ in pages]
        for k in np.flatnonzero(main).tolist():
            texts[page[k]].append(blocks[k].text)
        joined = [" ".join(x) for x in texts]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(joined, pa.string()), pa.array(map(len, joined), pa.int64())], ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row with a ``page_id``, a ``url`` and ``html``.

    Blocks are joined in page order by one space. Null or empty html, and pages
    without an article, give an empty text; equal rows give equal results. Markup
    that ends too early is read as far as it goes.
    """
    rows, labels, _ = labelled_blocks()
    kinds = dict(pages.dtypes)
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    return map_batches(pages.select("page_id", "url", "html"), partial(_extract, tree=grow_tree(rows, labels)), schema)


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
