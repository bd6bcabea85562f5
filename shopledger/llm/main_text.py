"""Main text of web pages: boosted trees over the nodes of the page, decoded from the top down.

A page becomes a tree of elements. Each gets features: how dense the text below
it is, what its attributes are called, how deep it lies and how it compares
with its siblings. Boosted trees give the odds that a node belongs to the
article. Decoding then picks the most likely labelling in which nothing below a
dropped node is kept, so an advert inside an article goes and a paragraph
inside a menu does not survive on its own.

The trees learn from pages that mark their article themselves: what lies in an
``article`` or ``main`` element counts as content, except for parts whose tag or
attributes name something else.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.boosting import BoostedTrees
from shopledger.llm.tables import read_table
from shopledger.session import work_dir

SAMPLE = 400  # pages the trees learn from, at most

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements without end tags, elements whose content is no text, and elements that start a new block.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NO_TEXT = frozenset("script style title textarea noscript iframe template svg select".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split())
#: A start tag on the left ends an open element on the right, looked for up to the elements named last.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
#: Tags and attribute names of page furniture and of articles.
OTHER_TAGS = frozenset("nav footer aside form menu dialog button header".split())
MAIN_TAGS = frozenset("article main".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li td figcaption dd dt".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer form header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "promoted related replies reply search share sharing sidebar signup social sponsor sponsored subscribe subscription "
    "tags teaser toolbar widget".split())
MAIN_NAMES = frozenset("article body content entry main post story text".split())


class Page:
    """The elements of a page in order, and its pieces of text with their element and block."""

    def __init__(self, html: str):
        self.tags, self.parents, self.names, self.pieces = ["#page"], [-1], [frozenset()], []
        stack, block, at = [0], 0, 0
        for token in self._tokens(html):
            start, end, closing, tag, attributes = token
            if start > at:
                self._text(html[at:start], stack, block)
            at = end
            if tag is None:
                continue
            if tag == "br":
                self.pieces.append((stack[-1], block, " "))
                continue
            block += tag in BLOCK
            if closing:
                self._close({tag}, BLOCK - {tag} if tag not in BLOCK else {"table"} - {tag}, stack)
                continue
            if tag in BLOCK:
                self._close({"p"}, {"table", "td", "th", "button"}, stack)
            if tag in ENDS:
                self._close(*ENDS[tag], stack)
            self._open(tag, attributes, stack)
            if tag not in VOID and tag not in NO_TEXT:
                stack.append(len(self.tags) - 1)
        if len(html) > at:
            self._text(html[at:], stack, block)

    @staticmethod
    def _tokens(html: str):
        at = 0
        while found := TOKEN.search(html, at):
            tag = found[2].lower() if found[2] else None
            at = found.end()
            if tag in NO_TEXT and not found[1] and not found[3].endswith("/"):
                stop = re.compile(f"</{re.escape(tag)}[^>]*(?:>|\\Z)", re.I).search(html, at)
                at = stop.end() if stop else len(html)
            yield found.start(), at, bool(found[1]), tag, found[3]

    def _open(self, tag: str, attributes: str, stack: list[int]) -> None:
        names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
        self.tags.append(tag)
        self.parents.append(stack[-1])
        self.names.append(frozenset(p.lower() for p in NAME_PART.findall(names)))

    def _close(self, tags: set[str], limits: set[str], stack: list[int]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = self.tags[stack[depth]]
            if tag in tags:
                del stack[depth:]
                return
            if tag in limits:
                return

    def _text(self, text: str, stack: list[int], block: int) -> None:
        if self.tags[stack[-1]] in ("#page", "html", "body") and not text.isspace():
            self._open("#text", "", stack)  # loose text is judged by itself, not with the whole page
            self.pieces.append((len(self.tags) - 1, block, text))
        else:
            self.pieces.append((stack[-1], block, text))

    def features(self) -> np.ndarray:
        """One row per element."""
        n, parents = len(self.tags), self.parents
        own, links, inside = np.zeros(n), np.zeros(n), np.ones(n)
        blocks, stops = np.zeros(n), np.zeros(n)
        for node, _, text in self.pieces:
            own[node] += len(text)
            stops[node] += text.count(". ") + text.count(".", -1)
        in_link, depth, in_main, in_other = np.zeros(n, bool), np.zeros(n), np.zeros(n, bool), np.zeros(n, bool)
        order, seen, same = np.zeros(n), np.zeros(n), {}
        named_other = np.array([bool(x & OTHER_NAMES) for x in self.names])
        named_main = np.array([bool(x & MAIN_NAMES) for x in self.names])
        main_tag = np.array([t in MAIN_TAGS for t in self.tags])
        other_tag = np.array([t in OTHER_TAGS for t in self.tags])
        for i in range(1, n):
            up = parents[i]
            depth[i], order[i] = depth[up] + 1, seen[up]
            seen[up] += 1
            same[up, self.tags[i]] = same.get((up, self.tags[i]), 0) + 1
            in_link[i] = in_link[up] or self.tags[i] == "a"
            in_main[i] = in_main[up] or main_tag[up]
            in_other[i] = in_other[up] or other_tag[up] or named_other[up]
            blocks[i] = self.tags[i] in TEXT_TAGS
        links[in_link] = own[in_link]
        for i in range(n - 1, 0, -1):
            for total in (own, links, inside, blocks, stops):
                total[parents[i]] += total[i]
        siblings = seen[parents]
        alike = np.array([0, *(same[parents[i], self.tags[i]] for i in range(1, n))])
        self.size = own
        return np.column_stack([
            np.log1p(own), own / (own[0] + 1), np.log1p(own / inside), links / (own + 1), blocks / inside,
            np.log1p(stops), depth, order, order / (siblings + 1), siblings, alike,
            named_other, named_main, other_tag, main_tag, in_main, in_other, [t in TEXT_TAGS for t in self.tags],
        ]).astype(float)

    def marked(self, unmarked: bool = False) -> tuple[np.ndarray, np.ndarray] | None:
        """(features, labels) of the elements with text when the page marks its article, else None.

        With ``unmarked`` the whole page counts as marked.
        """
        features, n = self.features(), len(self.tags)
        main, other = np.full(n, unmarked), np.zeros(n, bool)
        for i in range(1, n):
            up, tag = self.parents[i], self.tags[i]
            main[i] = main[up] or tag in MAIN_TAGS
            furniture = tag in OTHER_TAGS and not (tag == "header" and main[up])
            other[i] = other[up] or furniture or bool(self.names[i] & OTHER_NAMES)
        label = main & ~other
        if not label.any():
            return None
        for i in range(n - 1, 0, -1):
            label[self.parents[i]] |= label[i]
        return features[self.size > 0], label[self.size > 0]

    def text(self, odds: np.ndarray) -> str:
        """Text of the most likely labelling in which all ancestors of a kept element are kept."""
        n = len(self.tags)
        keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
        keep[0], drop[0] = 0, -np.inf
        for i in range(n - 1, 0, -1):
            keep[self.parents[i]] += max(keep[i], drop[i])
            drop[self.parents[i]] += drop[i]
        kept = np.zeros(n, bool)
        kept[0] = True
        for i in range(1, n):
            kept[i] = kept[self.parents[i]] and keep[i] > drop[i]
        blocks: dict[int, list[str]] = {}
        for node, block, text in self.pieces:
            if kept[node]:
                blocks.setdefault(block, []).append(unescape(text))
        joined = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n\n".join(b for b in joined if b)


def fit_page_trees(pages: DataFrame, sample: int = SAMPLE) -> BoostedTrees:
    """Learn from at most ``sample`` different pages that mark their article, chosen by a hash of their text.

    Where no page marks one, everything outside menus, footers and the like counts as article.
    """
    rows = _labelled_elements(pages.where(f"html RLIKE '(?i)<({'|'.join(MAIN_TAGS)})[^a-z]'"), sample, False)
    rows = rows or _labelled_elements(pages.where("html IS NOT NULL"), sample, True)
    return BoostedTrees().fit(np.array([r.x for r in rows]), np.array([r.y for r in rows]))


def _labelled_elements(pages: DataFrame, sample: int, unmarked: bool) -> list:
    """Features x and label y of all elements with text in ``sample`` different pages."""
    hashed = pages.select("html", F.xxhash64("html").alias("hash"))
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(sample)
    single = hashed.join(F.broadcast(chosen), "hash").dropDuplicates(["hash"])

    def run(batches):
        for batch in batches:
            for html in batch["html"]:
                if found := Page(html).marked(unmarked):
                    yield pd.DataFrame({"x": list(found[0]), "y": found[1].astype(float)})

    return single.select("html").mapInPandas(run, "x array<double>, y double").collect()


def main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """(page_id, url, text) for every row; a NULL or empty page has an empty text."""
    held = pages.sparkSession.sparkContext.broadcast(trees)

    def run(batches):
        for batch in batches:
            parsed = [Page(html or "") for html in batch["html"]]
            features = [page.features() for page in parsed]
            if not parsed:
                continue
            odds = held.value.log_odds(np.concatenate(features))
            parts = np.split(odds, np.cumsum([len(f) for f in features])[:-1])
            yield batch[["page_id", "url"]].assign(text=[p.text(o) for p, o in zip(parsed, parts)])

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    work_dir(spark)
    pages = read_table(spark, folder, "pages")
    return main_text(pages, fit_page_trees(pages)).withColumn("n_chars", F.length("text").cast("long"))
