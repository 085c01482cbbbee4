"""Main text of web pages by wrapper induction.

Pages of a host share a template. One page of each host serves as its wrapper. What
an element of the wrapper says on most other pages too is template, and left out
inside articles as well; what varies from page to page is content. In an article, a
heading that repeats stays if what follows it varies. Elements
marked as articles are the slot for it if they hold nearly all varying text of the
host; otherwise the whole page is. Menus, adverts and the like may vary too; they are
known by their elements and names. A name does not count against most of the varying
text: pages are aligned with the wrapper by simple tree matching, which pairs nodes in
order and from the top so that as many as possible are paired, to sum up each block.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from labledger.llm.frames import keep_in_place, read_documents

BROADCAST_BYTES = 64 << 20
CONSTANT_PAGES = 4      # a text on fewer pages of a host is not taken for template
CONSTANT_SHARE = 0.6
ARTICLE_SHARE = 0.9     # of the varying text, for articles to be all of the content

# Elements whose content is never shown, or is not text of the page.
UNSEEN = "script style noscript template iframe svg object canvas title".split()
# Elements and words of class, id and role that mark parts beside the article.
BESIDE = set("nav footer aside form button select textarea dialog menu".split())
BESIDE_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion footer form menu nav navbar navigation newsletter notice notification "
    "popup promo related replies respond search share sharing sidebar social sponsor sponsored subscribe widget".split())
ARTICLE = {"article", "main"}
ARTICLE_WORDS = {"article", "main", "content", "post", "entry", "story"}
# Names with these tell of a state of the page, such as with-sidebar or comments-open.
STATE_WORDS = {"with", "has", "no", "without", "open", "closed"}
# Elements that run along inside a line of text; all others begin a new block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CLOSED_BY_BLOCK = {"p"}
CLOSED_BY_SAME = {"li", "dt", "dd", "tr", "td", "th", "option"}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(UNSEEN) + r")\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


class Node:
    """An element that makes a block; ``parts`` holds its texts and inner blocks in order."""

    __slots__ = ("tag", "parts", "blocks", "number", "beside", "named", "article", "inside")

    def __init__(self, tag: str, attributes: str, inside_article: bool):
        self.tag, self.parts, self.blocks, self.number = tag, [], [], 0
        names, hidden = _marks(attributes) if attributes else ((), False)
        words = [set(re.split(r"[^a-z]+", name)) for name in names]
        self.article = tag in ARTICLE or any(not w.isdisjoint(ARTICLE_WORDS) for w in words)
        # Beside the article by its names only, none of which is plainly that of an article.
        self.named = ARTICLE_WORDS.isdisjoint(names) and any(
            not w.isdisjoint(BESIDE_WORDS) and w.isdisjoint(STATE_WORDS) for w in words)
        self.beside = hidden or tag in BESIDE or (tag == "header" and not inside_article)
        self.named = self.named and not self.beside
        self.beside = self.beside or self.named
        self.inside = inside_article or (self.article and not self.beside)

    def runs(self) -> Iterator[str | Node]:
        """The texts of this block and its inner blocks in order; white space is made single spaces."""
        run: list[str] = []
        for part in [*self.parts, None]:
            if isinstance(part, str):
                run.append(part)
                continue
            if text := " ".join(html.unescape("".join(run)).split()):
                yield text
            if part is not None:
                yield part
            run = []

    def texts(self) -> list[str]:
        return [part for part in self.runs() if isinstance(part, str)]


def parse(page: str) -> list[Node]:
    """The blocks of a page in order, the page itself first."""
    root = Node("html", "", False)
    open_nodes, nodes, at = [root], [root], 0
    for m in _TAG.finditer(page):
        if m.start() > at:
            open_nodes[-1].parts.append(page[at:m.start()])
        at = m.end()
        tag = m[3] and m[3].lower()
        if not tag or tag == "html" or (tag in INLINE):
            continue
        if m[2]:
            depth = next((k for k in range(len(open_nodes) - 1, 0, -1) if open_nodes[k].tag == tag), 0)
            if depth:
                del open_nodes[depth:]
            continue
        if open_nodes[-1].tag in CLOSED_BY_BLOCK and tag not in VOID or (
                tag in CLOSED_BY_SAME and open_nodes[-1].tag == tag):
            open_nodes.pop()
        node = Node(tag, m[4], open_nodes[-1].inside)
        node.number = len(nodes)
        nodes.append(node)
        open_nodes[-1].parts.append(node)
        open_nodes[-1].blocks.append(node)
        if tag not in VOID and not m[4].endswith("/"):
            open_nodes.append(node)
    if at < len(page):
        open_nodes[-1].parts.append(page[at:])
    return nodes


def _marks(attributes: str) -> tuple[list[str], bool]:
    """The names an element has by class, id and role, and whether it is hidden."""
    names, hidden = [], False
    for m in _ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or "").strip("\"'").lower()
        if name in ("class", "id", "role"):
            names += value.split()
        hidden = hidden or name == "hidden" or (name == "aria-hidden" and value.strip() == "true")
    return names, hidden


def align(a: Node, b: Node) -> dict[int, Node]:
    """Simple tree matching: numbers of the nodes of ``a`` with their partners in ``b``."""
    pairs: dict[int, Node] = {}
    weights: dict[tuple[int, int], list[list[int]]] = {}

    def same(x: Node, y: Node) -> bool:
        return x.tag == y.tag and x.beside == y.beside and x.article == y.article

    def weight(x: Node, y: Node) -> int:
        """Most nodes that can be paired when x is paired with y, whose inner blocks are weighed already."""
        if not same(x, y):
            return 0
        return 1 + weights[x.number, y.number][-1][-1] if x.blocks and y.blocks else 1

    todo = [(a, b)] if same(a, b) else []
    while todo:  # inner blocks first
        x, y = todo[-1]
        inner = [(c, d) for c in x.blocks for d in y.blocks
                 if c.blocks and d.blocks and (c.number, d.number) not in weights and same(c, d)]
        if inner:
            todo += inner
            continue
        todo.pop()
        row = [0] * (len(y.blocks) + 1)
        table = weights[x.number, y.number] = [row]
        for child in x.blocks:
            last, row = row, [0]
            for k, other in enumerate(y.blocks):
                row.append(max(last[k + 1], row[k], last[k] + weight(child, other)))
            table.append(row)

    todo = [(a, b)] if same(a, b) else []
    while todo:
        x, y = todo.pop()
        pairs[x.number] = y
        table, i, k = weights.get((x.number, y.number)), len(x.blocks), len(y.blocks)
        while table and i and k:
            if table[i][k] == table[i - 1][k]:
                i -= 1
            elif table[i][k] == table[i][k - 1]:
                k -= 1
            else:
                i, k = i - 1, k - 1
                todo.append((x.blocks[i], y.blocks[k]))
    return pairs


def shown(node: Node, template: frozenset = frozenset(), headings: bool = False) -> Iterator[str]:
    """Texts of a block and those inside it, in page order, without template and parts beside the article.

    With ``headings``, those that are template stay if the text after them is not.
    """
    def opened(block: Node) -> tuple[Iterator[str | Node], bool, bool]:
        return block.runs(), bool(template) and own_text(block) in template, headings and block.tag in HEADINGS

    held: list[str] = []
    open_blocks = [opened(node)]
    while open_blocks:
        runs, constant, heading = open_blocks[-1]
        part = next(runs, None)
        if part is None:
            open_blocks.pop()
        elif isinstance(part, Node):
            if not part.beside:
                open_blocks.append(opened(part))
        elif constant:
            held = [*held, part] if heading else []
        else:
            yield from held
            held = []
            yield part


def own_text(node: Node) -> tuple[str, ...]:
    return node.tag, *node.texts()


def articles(node: Node) -> Iterator[Node]:
    """Marked articles in page order; of nested ones, the outer."""
    open_blocks = [iter(node.blocks)]
    while open_blocks:
        block = next(open_blocks[-1], None)
        if block is None:
            open_blocks.pop()
        elif block.article and not block.beside:
            yield block
        elif not block.beside:
            open_blocks.append(iter(block.blocks))


@lru_cache(maxsize=256)
def _wrapper(page: str) -> tuple[list[Node], frozenset[str]]:
    """The blocks of a wrapper and all its texts."""
    nodes = parse(page)
    return nodes, frozenset(text for node in nodes for text in node.texts())


IN_ARTICLES = -1  # stands for all marked articles of a page, as a node number


def observe(wrapper: str, page: str) -> Iterator[tuple[int, int, int]]:
    """(wrapper node, varying characters, 1 if its own text is on the page too) for possible slots and template."""
    (nodes, texts), own = _wrapper(wrapper), parse(page)
    known = texts if wrapper != page else frozenset()

    def varying(node: Node) -> int:
        return sum(len(text) for text in shown(node) if text not in known)

    yield 0, varying(own[0]), 0
    yield IN_ARTICLES, sum(map(varying, articles(own[0]))), 0
    if any(node.named for node in nodes):
        for number, other in align(nodes[0], own[0]).items():
            if nodes[number].named:
                yield number, varying(other), 0
    if wrapper != page:
        there = {own_text(node) for node in own}
        for node in nodes[1:]:
            if not node.beside and len(text := own_text(node)) > 1:
                yield node.number, 0, int(text in there)


def extract(wrapper: str, in_articles: bool, slots: list[int], template: list[int], page: str) -> str:
    """The text of a page in its marked articles, or in all of it; ``slots`` are content whatever their names."""
    nodes, own = _wrapper(wrapper)[0], parse(page)
    if slots:
        pairs = align(nodes[0], own[0])
        for number in slots:
            if number in pairs:
                pairs[number].beside = False
    places = in_articles and list(articles(own[0])) or own[:1]
    constant = frozenset(own_text(nodes[number]) for number in template)
    return (" ".join(text for place in places for text in shown(place, constant, in_articles))
            or " ".join(text for place in places for text in shown(place)))


def _pairs(pages: DataFrame, per_host: DataFrame, size: int) -> DataFrame:
    """Pages with what is known of their host, which is broadcast only if small enough."""
    return pages.join(F.broadcast(per_host) if size <= BROADCAST_BYTES else per_host, "_host")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of each page in ``html``; ``url`` tells the host.

    Pages without a url form one host. A host's only page is its own wrapper. Text that
    repeats counts as template from ``CONSTANT_PAGES`` pages of a host on; smaller hosts
    keep theirs. Pages may be of any length and nested to any depth. An empty or null page has an empty text; equal pages have equal texts; an input
    column named ``text`` is replaced.
    """
    pages = pages.drop("text")
    source = (pages.withColumn("_host", F.lower(F.coalesce(F.regexp_extract("url", _HOST, 1), F.lit(""))))
              .withColumn("_html", F.coalesce("html", F.lit(""))))
    wrappers = keep_in_place(source.groupBy("_host").agg(F.min_by("_html", F.xxhash64("_html")).alias("_wrapper")))
    size = wrappers.agg(F.sum(F.octet_length("_wrapper"))).first()[0] or 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0, 0])
            for host, wrapper, page in zip(*(c.to_pylist() for c in batch.columns)):
                for node, varying, same in observe(wrapper, page):
                    held = found[host, node]
                    held[0] += varying
                    held[1] += same
                    held[2] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.int32()),
                 *(pa.array([v[i] for v in found.values()], pa.int64()) for i in range(3))],
                names=["_host", "node", "varying", "same", "pages"])

    seen = (_pairs(source.select("_host", "_html"), wrappers, size).select("_host", "_wrapper", "_html")
            .mapInArrow(count, "_host string, node int, varying long, same long, pages long")
            .groupBy("_host", "node").agg(*[F.sum(c).alias(c) for c in ("varying", "same", "pages")]))
    # A block with the name of a part beside the article is content if more varies in it than in all the rest.
    whole = F.max(F.when(F.col("node") == 0, F.col("varying")))
    slots = seen.groupBy("_host").agg(
        (F.max(F.when(F.col("node") == IN_ARTICLES, F.col("varying"))) >= ARTICLE_SHARE * whole).alias("_in_articles"),
        F.filter(F.collect_list(F.when(F.col("node") > 0, F.struct("node", "varying"))),
                 lambda x: x["varying"] > whole)["node"].alias("_slots"),
        F.collect_list(F.when((F.col("same") >= CONSTANT_PAGES) & (F.col("same") >= CONSTANT_SHARE * F.col("pages")),
                              F.col("node"))).alias("_template"))
    known = keep_in_place(wrappers.join(slots, "_host"))

    schema = StructType([*pages.schema, StructField("text", StringType())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *given, page, wrapper, in_articles, slots, template = batch.columns
            texts = [extract(*row) for row in zip(*(c.to_pylist() for c in (wrapper, in_articles, slots, template, page)))]
            yield pa.RecordBatch.from_arrays([*given, pa.array(texts, pa.string())], names=schema.names)

    return (_pairs(source, known, size).select(*pages.columns, "_html", "_wrapper", "_in_articles", "_slots", "_template")
            .mapInArrow(fill, schema))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every page and its length in characters."""
    pages = read_documents(spark, tables, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
