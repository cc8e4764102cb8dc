"""Extracts the main text of web pages with a graphical model over the tree of blocks.

Each block element is main text or not. How likely depends on its tag, its names
and its links, and on its parent and children, which are usually of the same
kind. Messages passed up and then down the tree give each block's probability
with the whole page taken into account. The weights are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame

from staybook.llm.textmap import with_text_columns

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Formulas are part of the line they stand in.
INLINE |= set("math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
HIDDEN = set("script style template noscript title textarea select option button svg iframe object canvas head".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: What can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Open elements that end where another one of the key's kind begins.
ENDED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"td", "th", "tr", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
MARK = "data-content"
#: How much an element's own names count against those of its neighbours, so that
#: an article stays one with many adverts inside it.
NAMES = 3.0

MAIN = "article main div.content div.post div.entry div.story section.article div.text div.body".split()
ASIDE = (
    "nav div.menu div.navigation header div.header div.masthead footer div.footer div.copyright aside div.sidebar div.widget "
    "div.ad div.ads div.advert div.advertisement div.banner div.sponsored div.promo div.cookie div.notice div.consent div.popup "
    "div.modal form div.newsletter div.subscribe div.login div.search section.comments div.comment div.comments div.reply "
    "div.disqus div.related div.share div.social div.breadcrumb div.pagination div.tags"
).split()


def example_pages() -> Iterator[str]:
    """Labelled pages: every usual container of main text among, and around, every usual kind of other block."""
    text, links = "<p>" + "word " * 40 + "</p>", "<ul>" + "<li><a>word</a></li>" * 4 + "</ul>"

    def element(kind: str, inner: str, content: int) -> str:
        tag, _, name = kind.partition(".")
        return f'<{tag} class="{name}" {MARK}="{content}">{inner}</{tag}>'

    for main in MAIN:
        for k, other in enumerate(ASIDE):
            short, long = element(other, links if k % 2 else "<p>word word</p>", 0), element(other, text, 0)
            inside = element(main, f"<h1>word</h1>{text * 3}<h2>word</h2>{short}<ul><li>word word</li></ul>{short}{text}", 1)
            yield f"<html><body>{short}<div><div>{inside}</div>{long}</div>{element(ASIDE[k - 1], links, 0)}</body></html>"


class PageTree(HTMLParser):
    """Block elements in page order, each after its parent, and the text blocks between their borders.

    Labels of main text are read from `labelled` pages only.
    """

    def __init__(self, html: str, labelled: bool = False):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.labels = ["page"], [-1], [()], [0]
        self.lengths, self.linked = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._text, self._links, self._hidden = [0], [], 0, 0
        self._annotation, self._labelled, self._inside = False, labelled, Counter()
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._open[-1], text))
        self._text, self._links = [], 0

    def _leave(self) -> None:
        tag = self.tags[self._open.pop()]
        self._inside[tag] -= 1
        self._hidden -= tag in HIDDEN

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment that nobody closes goes on to the end of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Sections such as `<![if ...]>` mean nothing in HTML and count as comments."""
        end = self.parse_bogus_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def _end_head(self) -> None:
        if self.tags[self._open[-1]] == "head":
            self._leave()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        # A formula's annotation says the same again in another notation.
        self._annotation |= tag in ("annotation", "annotation-xml")
        if self._annotation:
            return
        if tag not in IN_HEAD:
            self._end_head()
        if tag in INLINE or tag in EMPTY:
            self._links += tag == "a"
            if tag == "br":
                self._text.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        self._end_block()
        while self.tags[self._open[-1]] in ENDED_BY.get(tag, {"p"}):
            self._leave()
        values = {k: v or "" for k, v in attrs}
        names = re.split(r"[^a-z]+", " ".join(values.get(k, "") for k in ("class", "id", "role")).lower())
        parent = self._open[-1]
        self._open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self.names.append(tuple(sorted({n for n in names if n})))
        self.labels.append(int(values[MARK]) if self._labelled and MARK in values else self.labels[parent])
        self.lengths.append(0)
        self.linked.append(0)
        self._hidden += tag in HIDDEN
        self._inside[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._annotation:
            self._annotation = tag not in ("annotation", "annotation-xml", "math")
            return
        if tag in INLINE or tag in EMPTY:
            self._links -= tag == "a" and self._links > 0
        elif self._inside[tag]:
            self._end_block()
            while self.tags[self._open[-1]] != tag:
                self._leave()
            self._leave()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self._hidden and not self._annotation:
            self._text.append(data)
            self.lengths[self._open[-1]] += len(data)
            self.linked[self._open[-1]] += len(data) if self._links else 0

    def features(self) -> Iterator[tuple[str, ...]]:
        """What each element looks like on its own."""
        for tag, names, length, linked in zip(self.tags, self.names, self.lengths, self.linked):
            size = "long" if length > 120 else "short" if length > 0 else "none"
            yield (f"<{tag}>", *names, f"text {size}", f"links {2 * linked > length}")


@dataclass(frozen=True)
class PageModel:
    """Log odds for main text: of each feature, and of an element whose parent is or is not main text."""

    features: dict[str, float]
    under_main: float
    under_other: float

    def probabilities(self, tree: PageTree) -> list[float]:
        """Each element's probability of being main text, by sum-product message passing."""
        weigh = lru_cache(4096)(lambda found: sum(self.features.get(f, 0.0) for f in found))
        own = [weigh(found) for found in tree.features()]
        message = [0.0] * len(own)
        main, other = (1 / (1 + exp(-x)) for x in (self.under_main, self.under_other))
        for k in range(len(own) - 1, 0, -1):  # children come after their parents
            odds = exp(max(-50.0, min(50.0, own[k])))
            message[k] = log((main * odds + 1 - main) / (other * odds + 1 - other))
            own[tree.parents[k]] += message[k]
        total = own[:1]
        for k in range(1, len(own)):
            odds = exp(max(-50.0, min(50.0, total[tree.parents[k]] - message[k])))
            total.append(own[k] + log((main * odds + other) / ((1 - main) * odds + 1 - other)))
        return [1 / (1 + exp(-max(-50.0, min(50.0, x)))) for x in total]


def train(pages: Iterable[str]) -> PageModel:
    """Counts the model on labelled pages: `data-content` is 1 on main text, 0 on all else, and holds for what is inside."""
    seen, sizes, steps = (Counter(), Counter()), [0, 0], Counter()
    for html in pages:
        tree = PageTree(html, labelled=True)
        for found, label, parent in zip(tree.features(), tree.labels, tree.parents):
            # Inside a region its border decides; the elements in it look alike everywhere.
            if parent < 0 or label != tree.labels[parent]:
                seen[label].update(found)
                sizes[label] += 1
            steps[tree.labels[parent] if parent >= 0 else 0, label] += 1
    share = lambda f, label: (seen[label][f] + 0.5) / (sizes[label] + 1)
    weight = lambda f: NAMES * log(share(f, 1) / share(f, 0))
    features = {f: weight(f) for f in seen[0] | seen[1] if not f.startswith(("text", "links"))}
    features |= {"links True": -0.5, "text long": 0.5}
    odds = lambda parent: log((steps[parent, 1] + 1) / (steps[parent, 0] + 1))
    return PageModel(features, odds(1), odds(0))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return train(example_pages())


def main_text(html: str, model: PageModel) -> str:
    """The blocks of main text in page order, joined by an empty line."""
    tree = PageTree(html)
    chance = model.probabilities(tree)
    return "\n\n".join(text for element, text in tree.blocks if chance[element] >= 0.5)


def extract_main_text(pages: DataFrame, model: PageModel | None = None, html: str = "html") -> DataFrame:
    """Adds the main text of each page as `text`, and its length in characters as `n_chars`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out. White space within a block becomes one space. A page
    without main text, or without html, gets an empty text.
    """
    model = model or default_model()

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = [main_text(x.as_py() or "", model) for x in column]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return with_text_columns(pages, html, compute, "text string, n_chars long")
