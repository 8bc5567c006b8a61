"""The main text of web pages, by wrappers induced from the pages of each host.

Pages of one host come from one template. The most frequent tree of containers among a host's pages is its wrapper;
every page's tree is aligned with it by simple tree matching, which finds the largest common tree that keeps the
order of siblings. Nodes whose text is the same on nearly all pages are the template, varying ones are slots for
content. The smallest container that holds the slots and whatever else a page has of its own is its content region.

Trees and texts are counted by host, so that no task holds all pages of one. Plainly marked furniture (menus, adverts,
comments and so on) never counts as content; where a mark leaves doubt, the wrapper decides.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.tables import stored
from sparkwright.llm.url_rules import url_host

#: Share of a host's pages that have a template's text. Small hosts need it on all, large ones may have some odd pages.
TEMPLATE_PERCENT = 90
#: Trees or nodes whose counts a task holds at once.
COUNTS_HELD = 50_000
#: Containers inside each other that are told apart, and equally named siblings; further ones count as the last.
DEPTH, SIBLINGS = 30, 20
#: Parts that each host's pages are dealt into when they meet their wrapper, if wrappers are too many to broadcast.
PARTS = 32

CONTAINERS = frozenset("div section main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("script style noscript template head title nav footer aside form iframe object svg canvas audio video select button textarea dialog menu".split())
#: Words of a class, id or role that mark furniture.
MARKS = frozenset(
    "nav navbar navigation menu header masthead footer sidebar aside ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "notice notices alert cookie cookies consent gdpr popup modal overlay newsletter subscribe subscription signup login comment comments disqus respond replies "
    "breadcrumb breadcrumbs share sharing social related recommended widget toolbar pagination pager search form complementary contentinfo".split())
#: Words that leave a mark plain beside them, as in site-header or comment-list; others, as in entry-header, make it doubtful.
BESIDE_MARKS = frozenset(
    "site main global top bottom left right primary secondary inner outer box bar block list area wrapper wrap container group panel links items posts buttons "
    "icons mobile sticky fixed slot unit thread reader user".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@lru_cache(10_000)
def marking(names: str) -> int:
    """2 if one of a class, id or role attribute's names plainly marks furniture, 1 if one may, else 0."""
    found = 0
    for name in names.lower().split():
        words = {w for w in re.split(r"[_\W\d]+", name) if w}
        if not MARKS.isdisjoint(words):
            found = max(found, 2 if words <= MARKS | BESIDE_MARKS else 1)
    return found


class Page(HTMLParser):
    """Text blocks of a page outside plain furniture.

    Each block has the path of the block elements around it, their numbers on the page, its text, and whether it stands
    in what may be furniture.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int, int]] = []  # tag, name in paths, marking of it and all around it, number
        self.blocks: list[tuple[tuple[str, ...], tuple[int, ...], str, bool]] = []
        self.labels: list[str] = []  # by number: tag and classes, by which containers of two pages may match
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            around = [(name, number) for _, name, _, number in self.open if name]
            self.blocks.append((tuple(n for n, _ in around), tuple(k for _, k in around), text, bool(self.open) and self.open[-1][2] == 1))
        self.text = []

    def _close(self, at: int) -> None:
        self._end_block()
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag not in INLINE:
            self._end_block()
            shut = CLOSES.get(tag, ()) or {"p"}
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in shut:
                    self._close(at)
                    break
                if self.open[at][0] not in INLINE and self.open[at][0] != "p":
                    break
        if tag in VOID:
            return
        named = {k: v for k, v in attrs if k in ("class", "id", "role") and v}
        around = self.open[-1][2] if self.open else 0
        mark = 0
        if tag in FURNITURE or tag == "header" and not any(t in ("article", "main") for t, *_ in self.open):
            mark = 2
        elif named and tag not in HEADINGS and tag not in ("html", "body", "article", "main"):
            mark = max(map(marking, named.values()))
            if tag in INLINE and mark == 1:  # too small for the wrapper to tell
                mark = 0
        if mark == 2 and around < 2 and tag in INLINE:
            self.text.append(" ")
        words = lambda *keys: sorted({w for k in keys for w in re.split(r"[\s_-]+", named.get(k, "").lower()) if w.isalpha()})
        name = "" if tag in INLINE or tag in ("html", "body") else ".".join([tag, *words("class", "id", "role")])
        self.open.append((tag, name, max(mark, around), len(self.labels)))
        self.labels.append(".".join([tag, *words("class")]) if name else "")

    def handle_endtag(self, tag):
        if tag in ("body", "html"):  # what follows still belongs to the page
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag in INLINE:
                    del self.open[at]
                else:
                    self._close(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data):
        if not (self.open and self.open[-1][2] == 2):
            self.text.append(data)


def place(path: tuple[str, ...]) -> tuple[str, ...]:
    """The containers around a block, and the tag of what stands between them and its text."""
    for at, name in enumerate(path):
        if name.split(".")[0] not in CONTAINERS or at == DEPTH:
            return *path[:at], name.split(".")[0] + "."
    return path


class Node:
    """A container with the kinds of text that stand in it directly, by tag, and the containers inside it."""

    def __init__(self, label: str = ""):
        self.label, self.texts, self.inside = label, {}, []

    def told(self) -> list:
        return [self.label, sorted(self.texts), [n.told() for n in self.inside]]


def container_tree(page: Page) -> tuple[Node, list[tuple[Node, str]]]:
    """The page's containers with a checksum of each kind of text in them, and for each block its node and kind."""
    root, nodes, places = Node(), {}, []
    for path, numbers, text, _ in page.blocks:
        node, kind = root, ""
        for part, number in zip(place(path), numbers):
            if part.endswith("."):
                kind = part
                break
            if number not in nodes:
                alike = [n for n in node.inside if n.label == page.labels[number]]
                if len(alike) < SIBLINGS:
                    alike.append(Node(page.labels[number]))
                    node.inside.append(alike[-1])
                nodes[number] = alike[-1]
            node = nodes[number]
        node.texts[kind] = zlib.crc32(text.encode("utf-8", "replace"), node.texts.get(kind, 0))
        places.append((node, kind))
    return root, places


@lru_cache(1000)
def wrapper_tree(told: str) -> Node:
    """The tree that ``Node.told`` described; its nodes are numbered from the root on."""
    count = iter(range(1 << 62))

    def build(part: list) -> Node:
        node = Node(part[0])
        node.number, node.texts = next(count), dict.fromkeys(part[1])
        node.inside = [build(p) for p in part[2]]
        return node

    return build(json.loads(told))


def tree_match(a: Node, b: Node) -> tuple[int, tuple]:
    """Simple tree matching of two equally labelled nodes: the size of the best match, and its pairs, nested."""
    best = [(0, ())] * (len(b.inside) + 1)  # for the children of a so far and each number of b's
    for child in a.inside:
        row = [best[0]]
        for k, other in enumerate(b.inside):
            found = best[k + 1] if best[k + 1][0] >= row[k][0] else row[k]
            if child.label == other.label:
                size, pairs = tree_match(child, other)
                if best[k][0] + size > found[0]:
                    found = best[k][0] + size, (best[k][1], pairs)
            row.append(found)
        best = row
    return best[-1][0] + 1 + len(a.texts.keys() & b.texts.keys()), (best[-1][1], (a, b))


def aligned(root: Node, wrapper: Node) -> dict[Node, int]:
    """The number of the wrapper's node for each node of a page that has one."""
    found, todo = {}, [tree_match(root, wrapper)[1]]
    while todo:
        pair = todo.pop()
        if pair and isinstance(pair[0], Node):
            found[pair[0]] = pair[1].number
        else:
            todo += pair
    return found


def main_text(page: Page, wrapper: str | None, template: list[str] | None) -> str:
    """The blocks in the smallest container that holds all text outside the template; an article is kept whole.

    A page with no text but the template's, or on a host without a known one, gives its article, or else all blocks.
    What may be furniture is left out if the template has it.
    """
    blocks, fixed = page.blocks, [False] * len(page.blocks)
    if wrapper is not None and template:
        root, places = container_tree(page)
        numbers, known = aligned(root, wrapper_tree(wrapper)), set(template)
        fixed = [f"{numbers.get(node)} {kind}" in known for node, kind in places]
    if wrapper is not None and not all(fixed):
        region = os.path.commonprefix([place(path) for (path, *_), f in zip(blocks, fixed) if not f])
        if region and region[-1].endswith("."):
            region = region[:-1]
        article = next((at for at, name in enumerate(region) if name.split(".")[0] == "article"), len(region))
        region = region[: article + 1]
        return "\n".join(text for (path, _, text, doubt), f in zip(blocks, fixed) if path[: len(region)] == region and not (doubt and f))
    marked = [text for path, _, text, _ in blocks if any(n.split(".")[0] in ("article", "main") for n in path)]
    return "\n".join(marked or [text for _, _, text, _ in blocks])


def _counted(pages: DataFrame, kind: T.StructType, tell) -> DataFrame:
    """Per task the number of pages, and the lowest and highest value, of each (host, key) that ``tell`` finds in a page."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}

        def told():
            columns = zip(*[(*key, *value) for key, value in held.items()])
            return pa.Table.from_arrays([pa.array(c) for c in columns], kind.names).cast(_arrow(kind)).to_batches()

        for batch in batches:
            for host, html, *more in zip(*(column.to_pylist() for column in batch.columns)):
                for key, value in tell(Page(html or ""), *more):
                    known = held.setdefault((host, key), [0, value, value])
                    known[:] = known[0] + 1, min(known[1], value), max(known[2], value)
                if len(held) > COUNTS_HELD:
                    yield from told()
                    held.clear()
        if held:
            yield from told()

    host, key, n, low, high = kind.names
    return pages.mapInArrow(count, kind).groupBy(host, key).agg(F.sum(n).alias(n), F.min(low).alias(low), F.max(high).alias(high))


def _arrow(kind: T.StructType) -> pa.Schema:
    return pa.schema([(f.name, pa.int64() if isinstance(f.dataType, T.LongType) else pa.string()) for f in kind])


def _with_host(pages: DataFrame, learnt: DataFrame) -> DataFrame:
    """``pages`` with what was learnt about their ``_host``; no host's pages meet in one task.

    ``learnt`` is a stored table, so Spark knows its size and broadcasts it if it is small.
    """
    dealt = learnt.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return pages.withColumn("_part", F.pmod(F.xxhash64("_html"), F.lit(PARTS)).cast("int")).join(dealt, ["_host", "_part"], "left").drop("_part")


def wrappers(pages: DataFrame) -> DataFrame:
    """Per host of several pages the most frequent tree of containers; ``pages`` has _host and _html."""
    kind = T.StructType([T.StructField(c, T.LongType() if c == "n" else T.StringType()) for c in ("_host", "shape", "n", "low", "high")])

    def shape(page: Page):
        if page.blocks:
            told = container_tree(page)[0].told()
            bare = lambda part: [part[0], [bare(p) for p in part[2]]]
            yield str(zlib.crc32(json.dumps(bare(told)).encode())), json.dumps(told)

    shapes = _counted(pages, kind, shape)
    found = shapes.groupBy("_host").agg(F.sum("n").alias("_pages"), F.max_by("low", F.struct("n", "shape")).alias("_wrapper"))
    return stored(found.where("_pages > 1"), "page-wrappers")


def templates(pages: DataFrame) -> DataFrame:
    """Per host of several pages its wrapper, and the texts in it that are the same on nearly all pages."""
    kind = T.StructType([T.StructField(c, T.StringType() if c in ("_host", "place") else T.LongType()) for c in ("_host", "place", "n", "low", "high")])
    found = wrappers(pages)

    def texts(page: Page, wrapper: str):
        root, _ = container_tree(page)
        for node, number in aligned(root, wrapper_tree(wrapper)).items():
            for tag, text in node.texts.items():
                yield f"{number} {tag}", text

    known = _with_host(pages, found.select("_host", "_wrapper")).where("_wrapper is not null")
    places = _counted(known.select("_host", "_html", "_wrapper"), kind, texts)
    fixed = places.where("low = high").join(found.select("_host", "_pages"), "_host").where(F.col("n") * 100 >= F.col("_pages") * TEMPLATE_PERCENT)
    fixed = fixed.groupBy("_host").agg(F.collect_list("place").alias("_template"))
    return stored(found.join(fixed, "_host", "left").select("_host", "_wrapper", "_template"), "page-templates")


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Add each page's main text and n_chars, its length in code points.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments; one line for each block, white space inside a block as one space. Pages without a host share one
    template. Null and empty pages have an empty text. Input columns of these names are replaced.
    """
    pages = pages.drop("text", "n_chars")
    given = pages.columns
    pages = pages.withColumns({"_host": F.coalesce(url_host(url), F.lit("")), "_html": F.col(html).cast("string")})
    joined = _with_host(pages, templates(pages.select("_host", "_html"))).select(*given, "_html", "_wrapper", "_template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(Page(h or ""), w, t) for h, w, t in zip(*(batch.column(c).to_pylist() for c in ("_html", "_wrapper", "_template")))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(texts, pa.string())], [*batch.schema.names[:-3], "text"])

    kind = T.StructType([*joined.schema[:-3], T.StructField("text", T.StringType())])
    return joined.mapInArrow(extract, kind).withColumn("n_chars", F.length("text").cast("long"))
