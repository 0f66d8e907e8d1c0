"""Main text of web pages, and removal of text that a host repeats.

Markup says most: text inside ``article`` or ``main`` is the article, and menus,
headers, footers, sidebars, notices, adverts, forms and comments are named by
their elements, classes or roles. What a host repeats is boilerplate that markup may
not name, inside an article too. So the words of a host's pages are laid end to end
and a suffix array sorts every place in them by the words that follow, so that equal
passages meet: a run of words on half of the host's different pages, and on three at
least, goes. Other runs stay, such as quotations that a few pages share, and so do
articles that are versions of each other. Large hosts have several arrays.

A null or empty page has an empty text. Repeated rows are pages of their own
and each gets the same text.
"""

from __future__ import annotations

import hashlib
import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.storage import stored
from natalis.llm.text_arrays import WHITE_SPACE, window_codes, word_codes
from natalis.llm.url_filter import host_and_path

# Words of a run that must be the same on pages of a host to be boilerplate, and the
# share and least number of the host's different page texts that must have it.
RUN_WORDS = 8
REPEATED_SHARE, REPEATED_PAGES = 0.5, 3

# Characters of a host's pages that share a suffix array; a longer page has its own.
BLOCK_CHARS = 2_000_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title|head)\b[^>]*>.*?</\1\s*>"
    r"|<(?:script|style)\b[^>]*>.*\Z"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.S | re.I)
_HINT = re.compile(r"(?<![\w-])(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Whole names of what surrounds an article. Names that only contain such a word
# (has-sidebar, comments-open, article-header) say nothing.
_FRAME_NAME = re.compile(
    r"banner|breadcrumbs?|consent|contentinfo|cookies?|footer|gdpr|header|masthead|menu|modal|nav(?:bar|igation)?|newsletter|notice|"
    r"pagination|popup|search|share|sharing|social|subscribe|toolbar|"
    r"(?:site|main|top|global)[_-](?:header|footer|menu|nav(?:bar|igation)?|banner)|nav[_-](?:bar|menu|links)|footer[_-](?:links|menu|widgets)|"
    r"cookies?[_-](?:banner|bar|consent|notice|popup)|(?:share|sharing|social)[_-](?:bar|buttons?|icons?|links?|media)|"
    r"newsletter[_-](?:box|form|signup)|search[_-](?:bar|box|form)", re.I)
# Whole names of what holds other texts, which may be articles themselves.
_OTHERS_NAME = re.compile(
    r"ads?|advert\w*|comments?|complementary|promo\w*|related|replies|sidebar|sponsor\w*|widget|"
    r"ads?[_-](?:banner|box|container|slot|unit|wrapper)|comments?[_-](?:area|form|list|section|respond)|"
    r"related[_-](?:articles|content|links|posts|stories)|sidebar[_-](?:primary|secondary)|widget[_-]area", re.I)

# Names put together from such words and from places and shapes alone, such as
# user-comments, cookie-notice-bar or ad-slot-top.
_FRAME_WORD = r"banner|consent|cookies?|footer|menu|nav|newsletter|notice|popup|share|social|subscribe|toolbar"
_OTHERS_WORD = r"ads?|advert|comments?|promo|replies|sidebar|sponsor|widget"
_PLACE = r"site|user|reader|visitor|main|global|top|bottom|left|right|inline"
_SHAPE = r"area|bar|block|box|list|section|slot|unit|\d+"


def _put_together(word: str) -> re.Pattern[str]:
    part = f"{_FRAME_WORD}|{_OTHERS_WORD}|{_PLACE}"
    return re.compile(rf"(?:(?:{part})[_-])*(?:{word})(?:[_-](?:{part}|{_SHAPE}))*", re.I)


_FRAME_NAMES = (_FRAME_NAME, _put_together(_FRAME_WORD))
_OTHERS_NAMES = (_OTHERS_NAME, _put_together(_OTHERS_WORD))

ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video"}
OTHERS = {"nav", "aside", "dialog"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CELL = {"td", "th", "caption"}
TABLE = {"table", "thead", "tbody", "tfoot", "tr", *CELL}

# Elements that may lack an end tag, by the start tags that end them, and the
# elements that such a start tag does not reach out of.
_LISTS = {"ul", "ol", "menu", "dl", "table", "section", "article", "main", "nav", "aside", "blockquote", "form", *CELL}
ENDED_BY = {tag: [({"p"}, {"button", "object", "table", *CELL})] for tag in (
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p",
    "pre", "search", "section", "summary", "table", "ul")}
ENDED_BY |= {tag: [(ended, _LISTS), *ENDED_BY["p"]] for tag, ended in (("li", {"li"}), ("dt", {"dt", "dd"}), ("dd", {"dt", "dd"}))}
ENDED_BY |= {tag: [(ended, {"table"})] for tag, ended in (
    ("td", CELL), ("th", CELL), ("tr", {"tr", *CELL}), *((t, TABLE - {"table"}) for t in ("thead", "tbody", "tfoot")))}
ENDED_BY |= {"option": [({"option"}, {"select", "datalist"})]}


class _Element:
    """An element of a page: what it is part of, and whether it is left out unless it holds the article."""

    __slots__ = ("tag", "parent", "in_article", "in_main", "aside", "others", "holds_main", "skipped")

    def __init__(self, tag: str, parent: _Element | None, names: Sequence[str] = ()):
        self.tag, self.parent = tag, parent
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        inside = parent is not None and parent.in_main
        self.in_main = tag in MAIN or inside
        self.aside = self.others = self.holds_main = self.skipped = False
        if tag not in MAIN and tag != "body" and tag != "html":
            self.others = tag in OTHERS or any(p.fullmatch(n) for n in names for p in _OTHERS_NAMES)
            # The header of an article has its headline.
            self.aside = self.others or (tag in ASIDE and not (tag == "header" and inside)) or any(
                p.fullmatch(n) and not (inside and n.lower() == "header") for n in names for p in _FRAME_NAMES)


class _OpenElements:
    """The elements that are open at a place of a page, outermost first."""

    def __init__(self):
        self.stack = [_Element("", None)]
        self.times: Counter[str] = Counter()

    def start(self, element: _Element) -> None:
        self.stack.append(element)
        self.times[element.tag] += 1

    def _cut(self, k: int) -> None:
        self.times.subtract(e.tag for e in self.stack[k:])
        del self.stack[k:]

    def end(self, tag: str) -> None:
        """End the element that an end tag ends, and what is open in it.

        An inline end tag does not reach out of a block, nor any but a table's
        own out of a table cell.
        """
        if self.times[tag]:
            for k in range(len(self.stack) - 1, 0, -1):
                own = self.stack[k].tag
                if own == tag:
                    return self._cut(k)
                if (tag in INLINE and own not in INLINE) or (own in CELL and tag not in TABLE):
                    return

    def end_before(self, tag: str) -> None:
        """End elements without an end tag that end where ``tag`` starts."""
        for ended, within in ENDED_BY.get(tag, ()):
            for k in range(len(self.stack) - 1, 0, -1):
                if not any(self.times[t] for t in ended) or self.stack[k].tag in within - ended:
                    break
                if self.stack[k].tag in ended:
                    self._cut(k)


def page_blocks(page: str | None) -> tuple[bool, list[str]]:
    """Whether markup marks the page's article, and the blocks of text that may be it.

    White space in a block is one space; character references are decoded. What
    surrounds an article is left out, but never an element that holds the article.
    Articles among comments, adverts or in a sidebar count only on pages that have
    no other text.
    """
    opened = _OpenElements()
    stack = opened.stack
    elements: list[_Element] = []
    pieces: list[tuple[_Element, str | None]] = []  # None ends a block

    page = page or ""
    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            pieces.append((stack[-1], page[at:m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            pieces.append((stack[-1], None))
        elif tag == "br":
            pieces.append((stack[-1], " "))
        if m[2]:
            opened.end(tag)
            continue
        opened.end_before(tag)
        if tag not in VOID:
            names = " ".join(a or b or c for a, b, c in _HINT.findall(m[4])).split() if "=" in m[4] else ()
            element = _Element(tag, stack[-1], names)
            if element.aside:
                pieces.append((element, None))
            elements.append(element)
            opened.start(element)
    pieces += [(stack[-1], page[at:]), (stack[-1], None)]

    marked = [e for e in elements if e.tag in MAIN and not e.parent.in_article]
    for e in marked:
        while e.parent is not None and not e.parent.holds_main:
            e = e.parent
            e.holds_main = True
    found, blocks = _kept_blocks(elements, pieces, False)
    return (found, blocks) if blocks or not marked else _kept_blocks(elements, pieces, True)


def _kept_blocks(elements: list[_Element], pieces: list[tuple[_Element, str | None]], others: bool) -> tuple[bool, list[str]]:
    """Blocks outside of asides; ``others`` opens those for other texts that hold an article, too."""
    for e in elements:  # parents come first
        e.skipped = e.parent.skipped or (e.aside and not (e.holds_main and (others or not e.others)))
    found = any(e.tag in MAIN and not e.skipped for e in elements)
    blocks: list[str] = []
    block: list[str] = []
    for e, text in pieces:
        if text is None:
            words = html.unescape("".join(block)).split()
            block.clear()
            if words:
                blocks.append(" ".join(words))
        elif not e.skipped and (e.in_main or not found):
            block.append(text)
    return found, blocks


def page_runs(blocks: Sequence[str]) -> np.ndarray:
    """Code of the run of RUN_WORDS words that begins at each word of a page."""
    return window_codes(word_codes(["\n".join(blocks)], WHITE_SPACE, lower=False)[0], RUN_WORDS)


def suffix_array(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every place of a sequence, sorted by the ``width`` codes from there on, and the places' ranks.

    Places followed by the same ``width`` codes share a rank and stay in order.
    Longer repeats consist of such ones, so nothing is sorted any further. Ranks by
    some codes give those by up to twice as many: a place's own, then that of the
    place where its codes end.
    """
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    sorted_by = 1
    while sorted_by < width:
        step = min(sorted_by, width - sorted_by)
        following = np.zeros_like(rank)  # 0 beyond the end
        following[:-step] = rank[step:] + 1
        rank = np.unique(rank * (rank.size + 1) + following, return_inverse=True)[1]
        sorted_by += step
    return np.argsort(rank, kind="stable"), rank


def count_runs(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code of every different run of RUN_WORDS words inside a text, and the number of texts that have it."""
    codes, at = word_codes(texts, WHITE_SPACE, lower=False)
    places, rank = suffix_array(codes, RUN_WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    places = places[places + RUN_WORDS <= at[text[places] + 1]]
    if not places.size:
        return codes[:0], places
    new_run = np.diff(rank[places], prepend=-1) != 0
    new_text = new_run | (np.diff(text[places], prepend=-1) != 0)
    first = np.flatnonzero(new_run)
    return window_codes(codes, RUN_WORDS)[places[first]], np.add.reduceat(new_text.astype(np.int64), first)


def without_runs(blocks: Sequence[str], repeated: set[int]) -> list[str]:
    """The blocks without the words that lie in a repeated run."""
    codes = page_runs(blocks).view(np.int64)
    words = [b.split() for b in blocks]
    covered = np.zeros(sum(map(len, words)) + RUN_WORDS, bool)
    for i in np.flatnonzero([c in repeated for c in codes.tolist()]):
        covered[i:i + RUN_WORDS] = True
    out, at = [], 0
    for ws in words:
        left = [w for w, gone in zip(ws, covered[at:at + len(ws)]) if not gone]
        at += len(ws)
        if left:
            out.append(" ".join(left))
    return out


def _article(blocks: list[str], settled: bool, repeated: set[int]) -> list[str]:
    """The blocks without repeated runs.

    An article of which less than half is left is a version of another one, not
    an article with boilerplate in it, and stays whole.
    """
    left = without_runs(blocks, repeated)
    if settled and 2 * sum(len(b.split()) for b in left) < sum(len(b.split()) for b in blocks):
        return blocks
    return left


def repeated_runs(pages: DataFrame) -> DataFrame:
    """Runs that a host repeats, as host, settled and the array ``runs``, for ``pages`` (host, html).

    Pages whose article markup marks are compared with each other, and so are the
    other pages of a host. An array tells which runs are on half of its own texts.
    A run on half of a host's texts is such a run in one array at least, so only
    these are looked for on the other pages.
    """
    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[bytes] = set()  # copies in other tasks are dropped after the shuffle
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                found, blocks = page_blocks(page)
                text = "\n".join(blocks)
                body = hashlib.md5(f"{host}\n{found}\n{text}".encode("utf-8", "replace")).digest()
                if blocks and body not in seen:
                    seen.add(body)
                    rows.append((host, found, body, text))
            yield pd.DataFrame(rows, columns=["host", "settled", "body", "text"])

    def runs(block: pd.DataFrame) -> pd.DataFrame:
        # A row without a run has the number of texts, and how many of them may have a run that is not in the rows.
        size = len(block)
        codes, times = count_runs(block["text"].tolist())
        often = times >= REPEATED_SHARE * size
        missed = math.ceil(REPEATED_SHARE * size) - 1
        return pd.DataFrame({
            "host": block["host"].iloc[0], "settled": block["settled"].iloc[0],
            "run": pd.array([None, *codes[often].view(np.int64).tolist()], "Int64"),
            "texts": [size, *[0] * int(often.sum())], "most": [missed, *(times[often] - missed).tolist()]})

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page, settled, likely in zip(batch["host"], batch["html"], batch["settled"], batch["runs"]):
                found, blocks = page_blocks(page)
                if found == settled and blocks:
                    body = hashlib.md5("\n".join(blocks).encode("utf-8", "replace")).digest()
                    own = np.intersect1d(page_runs(blocks).view(np.int64), likely)
                    rows += [(host, found, run, body) for run in own.tolist()]
            yield pd.DataFrame(rows, columns=["host", "settled", "run", "body"])

    key = ["host", "settled"]
    hosts = stored(pages.groupBy("host").agg(
        F.count("*").alias("pages"), F.ceil(F.sum(F.length("html")) / BLOCK_CHARS).alias("blocks"))
        .where((F.col("pages") >= REPEATED_PAGES) & (F.col("blocks") > 0)).drop("pages"))
    block = [*key, "block"]
    counted = stored(
        pages.mapInPandas(texts, "host string, settled boolean, body binary, text string")
        .join(hosts, "host").withColumn("block", F.pmod(F.xxhash64("body"), "blocks"))
        .repartition(*block).dropDuplicates([*block, "body"])
        .groupBy(*block).applyInPandas(runs, "host string, settled boolean, run bigint, texts bigint, most bigint"))
    total = counted.where("run is null").groupBy(*key).agg(F.sum("texts").alias("texts"), F.sum("most").alias("missed"))

    def on_enough_texts(times: Column) -> Column:
        return (times >= REPEATED_PAGES) & (times >= REPEATED_SHARE * F.col("texts"))

    likely = stored(counted.where("run is not null").groupBy(*key, "run").agg(F.sum("most").alias("most")).join(total, key)
                    .where(on_enough_texts(F.col("most") + F.col("missed")))
                    .groupBy(*key).agg(F.collect_list("run").alias("runs")))
    if likely.isEmpty():
        return likely
    found = (pages.join(likely, "host").mapInPandas(places, "host string, settled boolean, run bigint, body binary")
             .groupBy(*key, "run").agg(F.count_distinct("body").alias("times")))
    return stored(found.join(total, key).where(on_enough_texts(F.col("times")))
                  .groupBy(*key).agg(F.collect_list("run").alias("runs")))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html)."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page, repeated in zip(batch["html"], batch["repeated"]):
                found, blocks = page_blocks(page)
                runs = None if repeated is None else next((r["runs"] for r in repeated if r["settled"] == found), None)
                texts.append("\n".join(blocks if runs is None else _article(blocks, found, set(runs))))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    pages = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    repeated = repeated_runs(pages.select("host", "html")).groupBy("host").agg(
        F.collect_list(F.struct("settled", "runs")).alias("repeated"))
    texts = pages.join(repeated, "host", "left").select("page_id", "url", "html", "repeated").mapInPandas(
        parse, "page_id bigint, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
