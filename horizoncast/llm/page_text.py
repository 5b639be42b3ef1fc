"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is cut into text blocks at its block-level tags.  A block is described by its own
and its neighbours' word count and link density and by the region it stands in: inside
elements that name an article, inside ones that name boilerplate, or neither.  The tree
is trained on ``page_blocks.tsv``, a small table of labelled blocks written for it.
"""

from __future__ import annotations

import csv
import html
import re
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from horizoncast.llm.rows import with_text_columns

SKIPPED = "script style noscript template iframe svg math object canvas title button select textarea"
# A tag ends at its ">", or where the next one starts; a quote that does not close is a character like others.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(SKIPPED.split())})\b[^<>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^<>]*+>"
    r"|<(/?)([a-z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]{0,2000}+\"|'[^']{0,2000}+'|[\"'])*+)(?:>|(?=<)|\Z)", re.I | re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                   "meter picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split())
HOLDERS = frozenset("article aside blockquote body center details dialog div dl fieldset figure footer form header "
                    "main menu nav ol section table td tr ul".split())
BOILERPLATE = frozenset("aside dialog footer menu nav".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notification pagination "
    "popup promo promoted related respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "teaser toolbar widget".split())
# Names with one of these tell how a page is laid out, not what an element holds: no-sidebar, comments-open.
LAYOUT_WORDS = frozenset("no with without has is open closed enabled disabled".split())
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
MAX_DEPTH = 5


def _region(tag: str, attributes: str, outer: int) -> int:
    """-1 within boilerplate, 1 within an article, 0 within neither.

    What the whole page stands in (body) says nothing about its parts.
    """
    if outer < 0 or tag in ("html", "body"):
        return outer
    names: set[str] = set()
    for name in " ".join(m.strip("\"'") for m in NAMES.findall(attributes)).lower().split() if "=" in attributes else ():
        words = set(re.split(r"[^a-z]+", name))
        if name in BOILERPLATE_NAMES or not words & LAYOUT_WORDS:
            names |= words
    if tag in BOILERPLATE or names & BOILERPLATE_NAMES or tag == "header" and not outer:
        return -1
    return 1 if tag in ("article", "main") or names & ARTICLE_NAMES else outer


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """(text, words, words within links, region) of each block of a page, in order.

    A form is boilerplate, unless it holds most of the page's words: some pages are one large form.
    """
    blocks, parts, linked, in_link, at = [], [], 0, False, 0
    holders: list[tuple[str, int, int]] = [("", 0, -1)]  # tag, region, and the outermost form around it
    inside: Counter = Counter()
    forms: list[int] = []

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, text.count(" ") + 1, linked, holders[-1][1]))
            forms.append(holders[-1][2])
        parts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            parts.append(piece)
            linked += len(piece.split()) if in_link else 0

    for m in TOKEN.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "a":
            in_link = not m[2]
        elif tag == "br":
            parts.append(" ")
        if tag in INLINE:
            continue
        close()
        if tag in HOLDERS:
            if not m[2]:
                form = m.start() if tag == "form" and holders[-1][2] < 0 else holders[-1][2]
                holders.append((tag, _region(tag, m[4], holders[-1][1]), form))
                inside[tag] += 1
            elif inside[tag]:
                closed = ""
                while closed != tag:
                    closed = holders.pop()[0]
                    inside[closed] -= 1
    add(page[at:])
    close()
    sizes: Counter = Counter()
    for form, block in zip(forms, blocks):
        sizes[form] += block[1]
    small = {form for form, size in sizes.items() if form >= 0 and 2 * size <= sizes.total()}
    return [(*b[:3], -1) if form in small else b for form, b in zip(forms, blocks)]


def _longest_before(own: np.ndarray) -> np.ndarray:
    """Per block, the words of the longest block before it, back to the last one that is mostly links."""
    longest, found = 0.0, []
    for words, density in own.tolist():
        found.append(longest)
        longest = 0.0 if density > 0.5 else max(longest, words)
    return np.array(found)


def block_features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Per block: region, then words and link density of itself, the one before and the
    one after, then the longest text before and after."""
    numbers = np.array([b[1:] for b in blocks], float).reshape(-1, 3)
    own = np.column_stack([numbers[:, 0], numbers[:, 1] / np.maximum(numbers[:, 0], 1)])
    none = np.zeros((1, 2))
    return np.column_stack([numbers[:, 2], own, np.vstack([none, own])[:-1], np.vstack([own, none])[1:],
                            _longest_before(own), _longest_before(own[::-1])[::-1]])


def grow_tree(features: np.ndarray, kept: np.ndarray, depth: int = MAX_DEPTH):
    """A binary decision tree by Gini impurity: a share of kept blocks, or (column, limit, low, high)."""
    best = None
    if depth and 0 < kept.mean() < 1:
        for column in range(features.shape[1]):
            values = np.unique(features[:, column])
            for limit in (values[:-1] + values[1:]) / 2:
                low = features[:, column] <= limit
                impurity = sum(part.sum() * kept[part].mean() * (1 - kept[part].mean()) for part in (low, ~low))
                if best is None or impurity < best[0] - 1e-9:
                    best = impurity, column, limit, low
    if best is None:
        return float(kept.mean())
    _, column, limit, low = best
    return column, limit, grow_tree(features[low], kept[low], depth - 1), grow_tree(features[~low], kept[~low], depth - 1)


def apply_tree(tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(features), tree)
    column, limit, low, high = tree
    return np.where(features[:, column] <= limit, apply_tree(low, features), apply_tree(high, features))


def train_block_tree(path: str | None = None):
    """The tree for a labelled table: per block its page, whether it is kept, and its markup."""
    pages: dict[str, list[tuple[str, str]]] = {}
    with open(path or Path(__file__).with_name("page_blocks.tsv"), encoding="utf-8", newline="") as file:
        for row in csv.DictReader(file, delimiter="\t", quoting=csv.QUOTE_NONE):
            pages.setdefault(row["page"], []).append((row["markup"], row["kept"]))
    features = np.vstack([block_features(text_blocks("".join(m for m, _ in rows))) for rows in pages.values()])
    return grow_tree(features, np.array([float(kept) for rows in pages.values() for _, kept in rows]))


def main_text(page: str, tree) -> str:
    blocks = text_blocks(page)
    kept = apply_tree(tree, block_features(blocks)) > 0.5
    return "\n".join(b[0] for b, k in zip(blocks, kept) if k)


def extract_main_text(pages: DataFrame, page: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its code points.

    Character references are decoded, white space within a block becomes one blank, and
    blocks are joined by line ends.  A null or empty page has an empty text.
    """
    tree = train_block_tree()

    def compute(pages: list[bytes | None]) -> list:
        texts = [main_text((p or b"").decode("utf-8", "replace"), tree) for p in pages]
        return [texts, list(map(len, texts))]

    return with_text_columns(pages, compute, "text string, n_chars bigint", page, keep)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{source.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, keep=["page_id", "url"])
