"""The main text of web pages."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start a new block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tbody "
                   "td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold the blocks of one part of a page.
CONTAINERS = frozenset("body center div section td".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
SKIPPED = frozenset("script style template noscript head title nav footer aside button select textarea iframe "
                    "object svg canvas audio video dialog menu".split())
#: Roles, classes and ids that mark such parts of a page.
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|"
    r"newsletter|subscri\w*|signup|login|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widget|related|recommend\w*|"
    r"share|sharing|social|comments?|commentlist|disqus|replies|respond|footer|masthead|pagination|pager|toolbar|skip)"
    r"(?:$|[\s_-])", re.I)
#: Those of them that also name what an article or a site's framework is about. They only count without dense text.
WEAK_NAMES = re.compile(r"(?:^|[\s_-])(?:banner|notice|widget|share|sharing|social|menu|modal|overlay|toolbar|skip|login|signup|respond)(?=$|[\s_-])", re.I)
#: Elements that end where one of their kind starts, and the elements that they don't reach out of.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select", "datalist"}),
        "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"})}
#: Elements within which a paragraph may stay open.
AROUND_PARAGRAPHS = frozenset("table td th caption button object template html".split())
#: Width, in blocks, of the smoothing of densities.
SIGMA = 1.0


class _Blocks(HTMLParser):
    """Collects a page's blocks of text from the parser's events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool]] = []  # text, tags, number of its article, whether skipped
        self.places: list[tuple[int, int]] = []  # for each block, numbers of its container and its doubtful article
        self.headings: set[int] = set()
        # tag, starts a skipped part, starts an article, container and doubtful article around it
        self.open: list[tuple[str, bool, bool, int, int]] = []
        self.counts: Counter[str] = Counter()  # open elements by tag
        self.outer = [0]  # for each container, the one around it
        self.skipped = self.articles = self.tags = self.article = self.container = self.doubtful = 0
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            if any(self.counts[tag] for tag in HEADINGS):
                self.headings.add(len(self.blocks))
            self.places.append((self.container, self.doubtful))
            self.blocks.append((text, self.tags, self.article if self.articles else 0, self.skipped > 0))
            self.tags = 0
        self.parts = []

    def end_before(self, tag: str) -> None:
        """End the elements whose end tag may be left out before ``tag``."""
        for own, limit in ([ENDS[tag]] if tag in ENDS else []) + ([({"p"}, AROUND_PARAGRAPHS)] if tag in BLOCKS else []):
            if any(self.counts[t] for t in own):
                found = next((t for t, *_ in reversed(self.open) if t in own or t in limit), None)
                if found in own:
                    self.handle_endtag(found)

    def handle_starttag(self, tag, attrs):
        self.end_before(tag)
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        known = dict(attrs)
        names = f"{known.get('class') or ''} {known.get('id') or ''}"
        article = tag in ("article", "main") or known.get("role") in ("main", "article")
        named = (tag not in ("html", "body") and not (article and tag != "article")
                 and bool(SKIPPED_NAMES.search(names)))
        # comments are articles within an article; others may have such a name for their topic. Some sites put
        # the whole page in one form.
        doubtful = tag == "form" or named and (tag == "article" and not self.counts["article"]
                                               or not SKIPPED_NAMES.search(WEAK_NAMES.sub(" ", names)))
        skip = (tag in SKIPPED or known.get("role") in SKIPPED_ROLES or "hidden" in known
                or (tag == "header" and not self.articles) or (named and not doubtful))
        if skip and not self.skipped:
            self.end_block()
        self.counts[tag] += 1
        self.open.append((tag, skip, article, self.container, self.doubtful))
        if tag in CONTAINERS:
            self.outer.append(self.container)
            self.container = len(self.outer) - 1
        if doubtful:
            self.doubtful = len(self.blocks) + 1
        self.skipped += skip
        if article and not self.skipped:
            self.article += not self.articles
            self.articles += 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if not self.counts[tag]:
            return
        while self.open:
            name, skip, article, container, doubtful = self.open.pop()
            self.counts[name] -= 1
            if skip and self.skipped == 1:
                self.end_block()
            self.container, self.doubtful = container, doubtful
            self.articles -= article and not self.skipped
            self.skipped -= skip
            if name == tag:
                break

    def handle_data(self, data):
        self.parts.append(data)


def dense_blocks(densities: np.ndarray) -> np.ndarray:
    """Which blocks are dense in text: densities are smoothed over neighbouring
    blocks and split in two clusters, whose border is moved until it lies
    midway between their means. If all are alike, all are dense."""
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    smooth = np.convolve(np.pad(np.log1p(densities), reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    if smooth.max() - smooth.min() < 1.0:
        return np.ones(len(densities), bool)
    border = smooth.mean()
    for _ in range(50):
        moved = (smooth[smooth <= border].mean() + smooth[smooth > border].mean()) / 2
        if abs(moved - border) < 1e-6:
            break
        border = moved
    return smooth > border


def shared_container(outer: list[int], places: np.ndarray, dense: np.ndarray) -> tuple[int, int]:
    """Numbers, in ``places``, of the first and last block of the innermost
    container that holds all dense blocks and more than one block. ``outer`` has
    the container around each one, ``places`` the container of each block."""
    held, wanted = (np.bincount(p, minlength=len(outer)) for p in (places, places[dense]))
    chosen = 0
    for i in range(len(outer) - 1, 0, -1):
        if wanted[i] == dense.sum() and held[i] > 1:
            chosen = i
            break
        held[outer[i]] += held[i]
        wanted[outer[i]] += wanted[i]
    inside = np.arange(len(outer)) == chosen
    for i in range(chosen + 1, len(outer)):
        inside[i] = inside[outer[i]]
    blocks = np.flatnonzero(inside[places])
    return int(blocks[0]), int(blocks[-1])


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by an empty line.

    Each block's density is its characters per tag; blocks inside parts that
    the page declares as navigation, header, footer, sidebar, notice, advert,
    or comments have none and are never text. A form, an article that only its name
    declares so, and parts with names that are often used otherwise are text if they hold a dense block. The dense blocks then name
    the region: the articles that hold one, whole, or on pages that mark no
    article the container that holds them all, with headings right before it.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    if all(skipped for *_, skipped in blocks):
        return ""
    dense = dense_blocks(np.array([0 if skipped else len(text) / (1 + tags) for text, tags, _, skipped in blocks], float))
    container, doubtful = np.array(parser.places).T
    usable = ~np.array([skipped for *_, skipped in blocks])
    dense &= usable
    if dense.any():
        usable &= (doubtful == 0) | np.isin(doubtful, doubtful[dense])
    else:
        dense = usable
    articles = {blocks[i][2] for i in np.flatnonzero(dense)} - {0}
    if articles:
        return "\n\n".join(block[0] for block, use in zip(blocks, usable) if use and block[2] in articles)
    at = np.flatnonzero(usable)
    first, last = shared_container(parser.outer, container[at], dense[at])
    start, end = at[first], at[last]
    while start - 1 in parser.headings and usable[start - 1]:
        start -= 1
    return "\n\n".join(blocks[i][0] for i in range(start, end + 1) if usable[i])


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` but ``html``, and ``text``: the page's main
    text, empty if there is none. Null html counts as empty; repeated rows
    stay; a ``text`` column in ``pages`` is replaced."""
    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", text_of("html")).drop("html")
