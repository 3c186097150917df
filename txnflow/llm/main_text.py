"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. Each block has evidence for being part of
the article or of the page around it. Part of it is general: common element
and class names, links, length. The other part is fitted to the pages at hand:
those that mark their article teach a classifier which other names stand
inside and around it. Neighbouring blocks, on the page and under one parent
element, tend to belong together. The labelling that contradicts the least
evidence and separates the fewest neighbours is a minimum cut.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^'">]|"[^"]*"|'[^']*')*+)(?:>|\Z)""", re.S)
_ATTRIBUTES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
# Elements without readable text.
SILENT = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "head", "select", "button", "textarea", "canvas", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
SURROUNDING = {"nav", "footer", "aside", "form", "menu", "dialog", "address"}
CENTRAL = {"article", "main"}
# Words in class names, ids and roles.
SURROUNDING_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "author", "banner", "bio", "breadcrumb", "breadcrumbs", "byline", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "disqus", "footer", "gdpr", "header", "login",
    "masthead", "menu", "meta", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "overlay", "pager", "pagination", "popup",
    "promo", "recommended", "related", "reply", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "topbar", "widget",
}
# Labels of parts that hold other people's or other pages' articles.
FURTHER_WORDS = {"comment", "comments", "disqus", "promo", "recommended", "related", "replies", "reply", "sponsored", "widget"}
# Such labels tell what else a page has, not what the element is.
_FEATURE = re.compile(r"\b(?:has|no|with|without)[-_][a-z]+")
CENTRAL_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}
ADJACENT, SIBLING = 1.0, 1.0
# Pages that the classifier learns from, about; the blocks a name must stand on to count; and its greatest say.
SAMPLE_PAGES, LEAST_BLOCKS, FITTED = 2000, 5, 3.0


@dataclass
class Block:
    """A run of text, the numbers of its element and of that one's parent, and its evidence for (+) or against (-) the article.

    ``names`` are those of all elements around it and of their labels, but for
    the elements that mark an article; ``inside`` tells whether it stands in one.
    """

    text: str
    element: int
    parent: int
    evidence: float
    names: frozenset[str] = frozenset()
    inside: bool = False


def _standing(name: str, attributes: str, inherited: float, nested: bool = False) -> float:
    """Evidence that an element's name and labels give to the text inside.

    A surrounding part stays one (-9), but a wrapper that only its labels, or a
    form around the page, make look like one (-8) can still hold the article.
    ``nested`` tells that the element stands inside an article.
    """
    values = [value.strip("\"'") for _, value in _ATTRIBUTES.findall(attributes)] if attributes else []
    labels = _FEATURE.sub(" ", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", " ".join(values)).lower())
    if name in CENTRAL:
        # An article's labels also name its author and topics, so only how they begin tells a comment or a teaser.
        if inherited < -8 or name == "article" and {re.split(r"[^a-z]", label)[0] for label in labels.split()} & FURTHER_WORDS:
            return -9.0
        return inherited if inherited < -5 and nested else 4.0
    words = set(re.split(r"[^a-z]+", labels))
    if name not in ("html", "body"):
        if inherited < -8 or name in SURROUNDING - {"form"} or words & FURTHER_WORDS:
            return -9.0
        if inherited < -5 or name == "form" or words & SURROUNDING_WORDS or name == "header" and inherited < 3:
            return -8.0
    return max(inherited, 2.0) if words & CENTRAL_WORDS else inherited


def blocks_of(html: str) -> list[Block]:
    """Non-empty text blocks in page order, white space folded and character references decoded."""
    blocks: list[Block] = []
    # Open elements: name, number, evidence, whether silent, names around.
    stack: list[tuple[str, int, float, bool, frozenset[str]]] = [("", 0, 0.0, False, frozenset())]
    pieces: list[str] = []
    linked = elements = at = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            _, element, standing, _, names = stack[-1]
            share = min(1.0, linked / len(text))
            evidence = standing + min(2.0, len(text) / 150) - 4 * share * (len(text) < 400 or share > 0.8)
            inside = any(entry[0] == "article" for entry in stack)
            blocks.append(Block(text, element, stack[-2][1] if len(stack) > 1 else 0, evidence, names, inside))
        pieces.clear()
        linked = 0

    while at <= len(html):
        tag = _TAG.search(html, at)
        if not stack[-1][3]:
            text = html[at : tag.start() if tag else len(html)]
            pieces.append(text)
            linked += len(text) * in_link
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in INLINE:
            if name == "a":
                in_link = not tag[1]
            elif name == "br":
                pieces.append(" ")
            continue
        if not name:
            continue
        if not stack[-1][3]:
            close_block()
        if tag[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in VOID and not tag[3].endswith("/"):
            if stack[-1][0] == "p" or stack[-1][0] == name == "li":
                stack.pop()
            elements += 1
            silent = name in SILENT or stack[-1][3] or bool(tag[3] and _HIDDEN.search(tag[3]))
            if name in ("script", "style", "textarea"):
                # Their content is no markup, so only their own end tag counts.
                end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html) + 1
                continue
            if name == "body":
                stack = stack[:1]
                silent = False
            nested = name == "article" and any(e[0] == "article" for e in stack)
            names = stack[-1][4]
            if name not in CENTRAL:
                labels = " ".join(value for _, value in _ATTRIBUTES.findall(tag[3])) if tag[3] else ""
                names = names.union((name,), re.findall("[a-z]+", labels.lower()))
            stack.append((name, elements, _standing(name, tag[3], stack[-1][2], nested), silent, names))
    close_block()
    return blocks


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source side; a node's evidence is its capacity from the source (+) or to the sink (-).

    Shortest paths are filled until none is left. What the source can still
    reach then is its side of the smallest cut.
    """
    excess = list(evidence)
    near: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    while True:
        came = {i: -1 for i, e in enumerate(excess) if e > 1e-9}
        queue, filled = deque(came), False
        while queue:
            node = queue.popleft()
            for other, capacity in near[node].items():
                if capacity <= 1e-9 or other in came:
                    continue
                came[other] = node
                if excess[other] >= -1e-9:
                    queue.append(other)
                    continue
                path, end = [], other
                while came[end] >= 0:
                    path.append((came[end], end))
                    end = came[end]
                flow = min(excess[end], -excess[other], *(near[a][b] for a, b in path))
                if flow > 1e-9:
                    filled = True
                    excess[end] -= flow
                    excess[other] += flow
                    for a, b in path:
                        near[a][b] -= flow
                        near[b][a] += flow
                del came[other]
        if not filled:
            return [i in came for i in range(len(evidence))]


def _name_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks inside and outside of articles by name; the empty name counts all."""
    counts: Counter[tuple[str, bool]] = Counter()
    for batch in batches:
        for html in batch["html"]:
            blocks = blocks_of(html or "")
            if any(b.inside for b in blocks):
                counts.update((name, b.inside) for b in blocks for name in ("", *b.names))
    yield pd.DataFrame([(name, inside, n) for (name, inside), n in counts.items()], columns=["name", "inside", "n"])


def fit_costs(pages: DataFrame, html: str = "html", sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """How much each name speaks for (+) or against (-) the article: a naive Bayes classifier of blocks.

    It learns from an even share of the pages, about ``sample_pages`` at most,
    that hold an article element. Without such pages there are no costs.
    """
    share = sample_pages / max(sample_pages, pages.count())
    sample = pages.select(F.col(html).alias("html")).where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)))
    counted = sample.mapInPandas(_name_counts, "name string, inside boolean, n long").groupBy("name", "inside").agg(F.sum("n"))
    counts = {(name, inside): n for name, inside, n in counted.collect()}  # names of the sampled pages only

    def odds(name: str) -> float:
        shares = [(counts.get((name, inside), 0) + 1) / (counts.get(("", inside), 0) + 2) for inside in (True, False)]
        return log(shares[0]) - log(shares[1])

    names = {name for name, _ in counts if name}
    return {name: odds(name) for name in names if counts.get((name, True), 0) + counts.get((name, False), 0) >= LEAST_BLOCKS}


def main_text(html: str | None, costs: dict[str, float] | None = None) -> str:
    """The article's blocks joined by line feeds; empty for a null or empty page."""
    blocks = blocks_of(html or "")
    edges = [(i - 1, i, ADJACENT) for i in range(1, len(blocks))]
    latest: dict[int, int] = {}
    for i, block in enumerate(blocks):
        # Siblings have one parent; text of the parent itself stands beside its children.
        for element in {block.element, block.parent}:
            if element in latest:
                edges.append((latest[element], i, SIBLING))
            latest[element] = i
    fitted = [sum(costs.get(name, 0.0) for name in b.names) if costs else 0.0 for b in blocks]
    kept = minimum_cut([b.evidence + max(-FITTED, min(FITTED, f)) for b, f in zip(blocks, fitted, strict=True)], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(df: DataFrame, html: str = "html", out: str = "text", costs: dict[str, float] | None = None) -> DataFrame:
    """Add column ``out`` with the main text of ``html``, empty for null and empty pages.

    ``costs`` come from :func:`fit_costs`. All other columns stay, one named
    ``out`` is replaced.
    """

    @F.pandas_udf("string")
    def extracted(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for page in pages:
            yield pd.Series([main_text(h, costs) for h in page], dtype=object)

    return df.withColumn(out, extracted(F.col(html)))


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, costs=fit_costs(pages)).select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
