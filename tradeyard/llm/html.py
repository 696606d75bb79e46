"""Main text of web pages by wrapper induction.

Pages of one host share a layout. A few pages of each host are parsed and their
trees aligned by simple tree matching. A text that different pages have at the same
place may be template, and is if nearly all pages of the host hold it. All other text
outside menus, adverts and the like is the page's main text, in page order: headlines,
leads and every section, wherever the layout puts them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeyard.sinks.stage import staged

SAMPLED_PAGES = 12  # pages per host that its wrapper is learned from
TEMPLATE_SHARE = 0.9  # of a host's pages hold a block of its template; a few have another layout
MAX_DEPTH = 40  # levels that are aligned; text further down belongs to its ancestor there

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "button", "textarea"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
REGIONS = {"article", "body", "div", "main", "section", "table", "tbody", "td", "tr"}
CLOSES_PARAGRAPH = BLOCKS - {"caption", "td", "th", "tr", "tbody", "thead", "tfoot"}
# class and id words of what surrounds an article
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
SPACE = re.compile(r"\s+")


class Node:
    """An element; ``kind`` is its tag with its class and id, without numbers."""

    __slots__ = ("tag", "kind", "aside", "parent", "children")

    def __init__(self, tag: str, words: str, aside: bool, parent: Node | None) -> None:
        self.tag, self.aside, self.parent, self.children = tag, aside, parent, []
        self.kind = f"{tag} {re.sub(r'[0-9]+', '', words)}".strip() if tag in REGIONS else tag


class TreeBuilder(HTMLParser):
    """Builds a tree from any text; tags left open close with their block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", "", False, None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.open is self.root:
            return
        if tag in CLOSES_PARAGRAPH:
            self.close_nearest({"p"}, BLOCKS - {"p"})
        if tag in ("li", "dt", "dd", "tr", "td", "th"):
            same = {"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}
            self.close_nearest(same, {"ul", "ol", "dl", "table"} | ({"tr"} if tag in ("td", "th") else set()))
        words = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        inside = {"article", "main"} & {n.tag for n in self.path()}
        aside = tag in ASIDE or tag in HIDDEN or (tag == "header" and not inside) or bool(tag not in ("body", "article", "main") and ASIDE_WORDS.search(words))
        node = Node(tag, words, aside, self.open)
        self.open.children.append(node)
        if tag not in VOID:
            self.open = node

    def handle_endtag(self, tag: str) -> None:
        self.close_nearest({tag}, BLOCKS - {"p", "li"} if tag not in BLOCKS else set())

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)

    def path(self) -> Iterator[Node]:
        node = self.open
        while node is not None:
            yield node
            node = node.parent

    def close_nearest(self, tags: set[str], until: set[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``until`` comes first."""
        for node in self.path():
            if node.parent is None:
                return
            if node.tag in tags:
                self.open = node.parent
                return
            if node.tag in until:
                return


def keep_wrappers(root: Node) -> None:
    """Take elements for content again that their class or tag marks as asides, if they hold
    most of a page's text and an article, its title or the main element."""
    order, steps = [], [root]
    while steps:
        node = steps.pop()
        order.append(node)
        steps.extend(x for x in node.children if isinstance(x, Node) and x.tag not in HIDDEN)
    size, leads = {}, {}
    for node in reversed(order):
        own = [x for x in node.children if isinstance(x, Node) and x.tag not in HIDDEN]
        size[node] = sum(size[x] for x in own) + sum(len(x.strip()) for x in node.children if isinstance(x, str))
        leads[node] = any(x.tag in ("h1", "main", "article") or leads[x] for x in own)
    for node in order:
        if node.aside and leads[node] and 2 * size[node] > size[root] and node.tag not in ("nav", "footer", "aside") and "comment" not in node.kind.lower():
            node.aside = False


def parse(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    keep_wrappers(builder.root)
    return builder.root


def blocks(node: Node) -> list[str]:
    """The text of the blocks below ``node`` in page order, without asides; white space is one space."""
    found: list[list[str]] = [[]]
    steps: list = [node]
    while steps:
        step = steps.pop()
        if step is None:
            found.append([])
        elif isinstance(step, str):
            found[-1].append(step)
        elif step.tag == "br":
            found[-1].append(" ")
        elif step is node or not step.aside:
            edge = [None] if step.tag in BLOCKS else []
            steps.extend([*edge, *reversed(step.children), *edge])
    texts = (SPACE.sub(" ", "".join(parts)).strip() for parts in found)
    return [text for text in texts if text]


class Shape:
    """A tree of element runs: neighbouring elements of one kind are one repeated record."""

    __slots__ = ("tag", "kind", "children", "texts")

    def __init__(self, nodes: list[Node], depth: int = 0) -> None:
        self.tag, self.kind = nodes[0].tag, nodes[0].kind
        self.texts = [blocks(n) for n in nodes]
        self.children: list[Shape] = []
        if len(nodes) == 1 and depth < MAX_DEPTH:
            run: list[Node] = []
            for child in [c for c in nodes[0].children if isinstance(c, Node) and not c.aside]:
                if run and run[0].kind != child.kind:
                    self.children.append(Shape(run, depth + 1))
                    run = []
                run.append(child)
            if run:
                self.children.append(Shape(run, depth + 1))


def match(a: Shape, b: Shape) -> tuple[int, list[tuple[Shape, Shape]]]:
    """Simple tree matching: the largest set of node pairs that keeps parents and order."""
    if a.kind != b.kind:
        return 0, []
    table = [[(0, [])] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            size, pairs = match(x, y)
            over = table[i - 1][j - 1]
            table[i][j] = max(table[i - 1][j], table[i][j - 1], (over[0] + size, over[1] + pairs), key=lambda c: c[0])
    size, pairs = table[-1][-1]
    return size + 1, [(a, b), *pairs]


def different(shapes: list[Shape]) -> list[Shape]:
    """One of each group of copied pages, which share over half of their text."""
    kept: list[tuple[Shape, set[str]]] = []
    for shape in shapes:
        texts = {text for part in shape.texts for text in part}
        size = sum(map(len, texts))
        if all(2 * sum(map(len, texts & other)) <= min(size, sum(map(len, other))) for _, other in kept):
            kept.append((shape, texts))
    return [shape for shape, _ in kept]


def repeated_texts(shapes: list[Shape]) -> list[str]:
    """Blocks that stand at the same place of different pages."""
    found: set[str] = set()
    for k, first in enumerate(shapes[:3]):  # a page may lack what the others have
        for other in shapes[k + 1 :]:
            for a, b in match(first, other)[1]:
                own, theirs = ({t for part in s.texts for t in part} - {t for c in s.children for part in c.texts for t in part} for s in (a, b))
                found |= own & theirs
    return sorted(found)


def induce(pages: list[str]) -> list[str]:
    """Texts that may be the template of pages that share a layout."""
    return repeated_texts(different([Shape([parse(page)]) for page in pages]))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Blocks are joined by an empty line.
    A null or empty page and one without main text give an empty text. Pages
    without a url share one wrapper. Repeated rows stay.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    order = Window.partitionBy("host").orderBy(F.xxhash64("page_id"), "page_id")
    named = pages.where("html is not null").select("page_id", host.alias("host"))
    chosen = named.withColumn("place", F.row_number().over(order)).where(f"place <= {SAMPLED_PAGES}").drop("place")
    # staged tables have a known size: while they are small, the pages stay in place
    sample = pages.select("page_id", "html").join(staged(chosen.distinct(), "sample"), "page_id")
    texts = pa.list_(pa.string())

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_text_groups(batches):
            yield pa.RecordBatch.from_arrays([pa.array([group[0]]), pa.array([induce(group[1][:SAMPLED_PAGES])], texts)], ["host", "repeated"])

    ordered = sample.select("host", "html").repartition("host").sortWithinPartitions("host", "html")
    wrappers = staged(ordered.mapInArrow(learn, "host string, repeated array<string>"), "wrappers")

    def read(html: pa.Array) -> pa.Array:
        return pa.array([blocks(parse(h.as_py())) for h in html], texts)

    told = pages.select("page_id", "url", "html", host.alias("host")).join(wrappers, "host", "left")
    found = told.select("page_id", "url", "host", "repeated", F.arrow_udf(read, "array<string>").asNondeterministic()("html").alias("texts"))
    found = staged(found.withColumn("repeated", F.array_intersect("texts", "repeated")), "texts")

    # what nearly every page of a host repeats is template
    total = found.where("size(texts) > 0").groupBy("host").agg(F.count("*").alias("pages"))
    counted = found.select("host", F.explode("repeated").alias("text")).groupBy("host", "text").agg(F.count("*").alias("seen"))
    template = counted.join(total, "host").where(F.col("seen") >= TEMPLATE_SHARE * F.col("pages"))
    template = staged(template.groupBy("host").agg(F.collect_list("text").alias("template")), "template")
    kept = F.when(F.col("template").isNull(), F.col("texts")).otherwise(F.filter("texts", lambda t: ~F.array_contains("template", t)))
    answer = found.join(template, "host", "left").select("page_id", "url", F.coalesce(F.array_join(kept, "\n\n"), F.lit("")).alias("text"))
    return answer.withColumn("n_chars", F.length("text").cast("long"))


def sorted_text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Host and pages, from batches sorted by host."""
    host, held = None, []
    for batch in batches:
        for name, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if held and name != host:
                yield host, held
                held = []
            host = name
            held.append(html)
    if held:
        yield host, held
