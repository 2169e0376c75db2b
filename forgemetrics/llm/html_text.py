"""The main text of web pages, found with a style tree for each site.

The element trees of a host's pages are merged: elements with the same path of names and
classes become one style node. Entropy tells how much a node matters. One whose presentation
(the elements in it) and content (its text) are the same on most pages belongs to the site's
frame; one that differs from page to page carries content. What markup itself declares, such as
an article, a menu or an advert, is added to the measured importance, and every branch of a
page that stays below a threshold is removed. Boxes and contents can share a path, so a text that
returns on many pages of a host is measured apart from the other texts at its path.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forgemetrics.llm.shared import read_table, staged
from forgemetrics.llm.url_filter import host_of

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 10  # pages from which a node's entropy tells something
COMMON = 0.1  # share of a host's pages from which a text is measured on its own

#: Elements that hold other blocks, and those that are blocks of text themselves.
CONTAINERS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header main menu nav ol"
    " section table tbody tfoot thead ul".split()
)
BLOCKS = CONTAINERS | frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre summary tr".split()
)
ITEMS = frozenset(("dd", "dt", "li", "option", "tr"))
#: Elements whose text never belongs to an article, and those that are empty by definition.
NOISE = frozenset(
    "aside audio button canvas datalist dialog footer form head header iframe label menu nav noscript object select"
    " svg template video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = frozenset("script style textarea title xmp".split())
#: Classes, ids and roles that mark a branch as part of the site's frame, also when joined with
#: each other or with words for a box (cookie-banner, comment-list), but not with any other word.
NOISE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer gdpr header menu modal nav navbar navigation newsletter notice notices"
    " pagination popup promo related replies search share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
BOX_NAMES = frozenset("area bar block box item items list section site slot unit".split())
#: Those of them whose articles are other people's or other pages' texts.
OTHERS_NAMES = frozenset(
    "ad ads advert advertisement adverts comment comments disqus promo related replies sponsor sponsored".split()
)

#: A comment, a declaration, a tag or text. A tag whose quotes don't close ends at the next ``>``.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:(?:[^>"']|"[^"]*"|'[^']*')*+>)|[^>]*>)|[^<]+|<""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile("[a-z]+")


#: What markup declares. Main content stays within FRAME; within OTHERS, unless the page has more
#: of it elsewhere; and never within NEVER.
MAIN, FRAME, OTHERS, NEVER = -1, 1, 2, 3

#: Words from which a block outside the declared main content counts as running text, and how
#: many times longer than that content all such text must be to stay, too.
RUNNING, LONGER = 25, 2
#: Share of a page's main text whose longest blocks tell whether two pages hold the same article.
SAME = 0.8


@dataclass
class Node:
    """An element that can be removed with all it holds. ``declared``: MAIN for main content,
    FRAME, OTHERS or NEVER for what goes, 0 where markup says nothing."""

    name: str
    path: int
    parent: int
    declared: int
    elements: list[str] = field(default_factory=list)
    items: list[int | tuple[int]] = field(default_factory=list)  # nodes, and hashes of texts in tuples


@dataclass
class Page:
    nodes: list[Node]
    blocks: list[tuple[int, str]]  # node and text, in page order


def _signed(data: str) -> int:
    return xxh64_intdigest(data) - (1 << 63)


def _declared(name: str, names: list[str]) -> int:
    if name in NOISE:
        return NEVER
    if name in ("article", "main") or names == ["main"]:
        return MAIN
    if name in ("body", "html"):
        return 0
    found = 0
    for whole in names:
        words = set(NAME_PART.findall(whole))
        if not words.isdisjoint(NOISE_NAMES) and words <= NOISE_NAMES | BOX_NAMES:
            found = max(found, FRAME if words.isdisjoint(OTHERS_NAMES) else OTHERS)
    return found


def parse(html: str | None) -> Page:
    """The removable elements of a page and its blocks of text, white space made single."""
    page = Page([Node("", 0, -1, 0)], [])
    nodes = page.nodes
    text: list[str] = []
    at, now, end = 0, 0, len(html or "")
    last_tag_end = html.rfind(">") if html else -1
    opened: Counter[str] = Counter()

    def close_block() -> None:
        words = unescape("".join(text)).split()
        if words:
            block = " ".join(words)
            page.blocks.append((now, block))
            nodes[now].items.append((_signed(block),))
        text.clear()

    def leave(node: int) -> None:
        nonlocal now
        while now != nodes[node].parent:
            opened[nodes[now].name] -= 1
            now = nodes[now].parent

    while at < end:
        if at > last_tag_end and html[at] == "<" and html[at + 1 : at + 2].strip(" \t\r\n<&0123456789"):
            break  # a tag that was cut off
        token = TOKEN.match(html, at)
        at = token.end()
        closing, name, attributes = token.groups()
        if name is None:
            if token[0][:2] not in ("<!", "<?"):
                text.append(token[0])
            continue
        name = name.lower()
        if closing:
            if name in BLOCKS:
                close_block()
            # An end tag without its start closes nothing; inline ones don't close blocks.
            if nodes[now].name == name or (name in BLOCKS and opened[name]):
                close_block()
                found = now
                while nodes[found].name != name:
                    found = nodes[found].parent
                leave(found)
            continue
        if name in RAW:
            stop = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
            at = html.find(">", stop.end()) + 1 or end if stop else end
            continue
        if name in BLOCKS:
            close_block()
            # A paragraph ends where another block starts, a list item at the next item.
            if nodes[now].name == "p" or (nodes[now].name == name and name in ITEMS):
                leave(now)
            nodes[now].elements.append(name)
        elif name == "br" or name in ("td", "th"):
            text.append(" ")
        if name in VOID:
            continue
        values = ["".join(found[1:]) for found in ATTRIBUTE.findall(attributes)]
        names = " ".join(values).lower().split()
        heading = len(name) == 2 and name[0] == "h" and name != "hr"
        declared = 0 if heading else _declared(name, names)
        if name == "header" and (opened["article"] or opened["main"]):
            declared = FRAME
        elif heading and opened["header"]:
            declared = MAIN if opened["article"] or opened["main"] else 0
        if name in CONTAINERS or declared:
            close_block()
            label = ".".join([name, *sorted(set(NAME_PART.findall(" ".join(names))))])
            nodes.append(Node(name, _signed(f"{nodes[now].path:x}/{label}"), now, declared))
            nodes[now].items.append(len(nodes) - 1)
            now = len(nodes) - 1
            opened[name] += 1
    close_block()
    _spare_wrappers(page)
    return page


def _spare_wrappers(page: Page) -> None:
    """Forms that hold the page itself, as some servers wrap it, are no forms to remove."""
    nodes = page.nodes
    if not any(node.name == "form" for node in nodes):
        return
    sizes, holds = [0] * len(nodes), [node.declared == MAIN for node in nodes]
    for node, text in page.blocks:
        sizes[node] += len(text)
    for at in range(len(nodes) - 1, 0, -1):
        sizes[nodes[at].parent] += sizes[at]
        holds[nodes[at].parent] |= holds[at]
    for node, size, main in zip(nodes, sizes, holds):
        if node.name == "form" and (main or (not holds[0] and 2 * size > sizes[0])):
            node.declared = 0


def _contents(page: Page) -> list[int]:
    """For each node, a hash of the text in it; the first is that of the whole page. Elements
    around a single text don't count."""
    contents: list[int | None] = [None] * len(page.nodes)
    for at in range(len(page.nodes) - 1, -1, -1):
        held = [item[0] if isinstance(item, tuple) else contents[item] for item in page.nodes[at].items]
        held = [content for content in held if content is not None]
        if held:
            contents[at] = held[0] if len(held) == 1 else _signed(" ".join(f"{content:x}" for content in held))
    return [content if content is not None else _signed("") for content in contents]


def _identity(page: Page, whole: int) -> int:
    """A hash that pages with the same article share, whatever stands around it: that of its
    longest blocks. Pages that declare no main content are told apart by their whole text."""
    main = [False]
    for node in page.nodes[1:]:
        main.append(node.declared == MAIN or (node.declared == 0 and main[node.parent]))
    texts = sorted({text for node, text in page.blocks if main[node]}, key=lambda text: (-len(text), text))
    if not texts:
        return whole
    needed, longest = SAME * sum(map(len, texts)), []
    for text in texts:
        longest.append(text)
        needed -= len(text)
        if needed <= 0:
            break
    return _signed("\n".join(longest))


def style_marks(page: Page) -> list[dict]:
    """For each style node of a page, hashes of its presentation, its content and the page's."""
    whole, *contents = _contents(page)
    same = _identity(page, whole)
    return [
        {"node": n.path, "elements": _signed(" ".join(n.elements)), "content": content, "page": same}
        for n, content in zip(page.nodes[1:], contents)
    ]


def _branches(page: Page, low: list[bool], spares: int) -> tuple[list[bool], list[bool]]:
    """For each node, whether it is removed and whether it is main content. Main content stays
    in branches that go for a reason up to ``spares``."""
    reasons, main = [0], [False]
    for node, is_low in zip(page.nodes[1:], low[1:]):
        reason = reasons[node.parent]
        if node.declared == MAIN:
            reason = 0 if reason <= spares else reason
        else:
            reason = max(reason, node.declared, FRAME if is_low else 0)
        reasons.append(reason)
        main.append(not reason and (node.declared == MAIN or main[node.parent]))
    return [reason > 0 for reason in reasons], main


def main_text(page: Page, frame: set[int]) -> str:
    """The blocks that matter, one a line. ``frame`` has the hashes of the site's nodes and texts
    of low importance; only an element declared as main content outweighs it. If a page declares
    such content, that is all, unless it stands only among comments and the like, or is a teaser
    beside much more running text."""
    low = [False] * len(page.nodes)
    if frame:
        for at, (node, content) in enumerate(zip(page.nodes, _contents(page))):
            low[at] = node.path in frame or node.path ^ content in frame
    removed, main = _branches(page, low, FRAME)
    some = any(main)
    if some:
        kept = [(main[node], text) for node, text in page.blocks if not removed[node]]
        beside = sum(len(text) for inside, text in kept if not inside and text.count(" ") >= RUNNING - 1)
        some = beside <= LONGER * sum(len(text) for inside, text in kept if inside)
    else:
        removed, _ = _branches(page, low, OTHERS)
    return "\n".join(text for node, text in page.blocks if not removed[node] and (main[node] or not some))


def site_frames(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``(host, frame)``: the style nodes of each host that hardly differ between its pages.

    ``pages`` has a ``host``. Variants are counted before they are brought together, so a host
    with a third of all pages is spread over its nodes' variants. A node is in the frame only
    if it returns on many pages, which bounds the frame by the elements of a page.
    """

    @F.pandas_udf("array<struct<node: bigint, elements: bigint, content: bigint, page: bigint>>")
    def marks(html: pd.Series) -> pd.Series:
        return pd.Series([style_marks(parse(h)) for h in html])

    # Copies of a page count once: what only they repeat is no frame.
    found = pages.select("host", F.explode(marks(html_col)).alias("m")).select("host", "m.*").distinct()
    many = pages.groupBy("host").agg(F.greatest(F.lit(LEAST_PAGES), F.count(F.lit(1)) * COMMON).alias("many"))
    texts = found.groupBy("host", "node", "content").agg(F.count(F.lit(1)).alias("n")).join(many, "host")
    common = texts.where(F.col("n") >= F.col("many")).select("host", F.col("node").bitwiseXOR(F.col("content")).alias("node"))
    variants = {
        "elements": found.groupBy("host", "node", "elements").agg(F.count(F.lit(1)).alias("n")),
        "content": texts.where(F.col("n") < F.col("many")),
    }
    importance = None
    for counts in variants.values():
        sizes = counts.groupBy("host", "node").agg(
            F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeats")
        )
        spread = (F.log("pages") - F.col("repeats") / F.col("pages")) / F.log("pages")
        # Too few texts besides the common ones tell nothing, so their node stays.
        spread = F.when(F.col("pages") >= LEAST_PAGES, spread).otherwise(1.0)
        sizes = sizes.select("host", "node", "pages", (spread / 2).alias("importance"))
        importance = sizes if importance is None else importance.unionByName(sizes)
    low = (
        importance.groupBy("host", "node")
        .agg(F.sum("importance").alias("importance"), F.max("pages").alias("pages"))
        .where((F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") >= LEAST_PAGES))
        .select("host", "node")
    )
    return low.unionByName(common).groupBy("host").agg(F.collect_set("node").alias("frame"))


def extract_text(
    pages: DataFrame, html_col: str = "html", url_col: str = "url", out_col: str = "main_text"
) -> DataFrame:
    """Add ``out_col``, the main text of every page: its blocks in page order, one a line.

    Null and empty pages have an empty text, as have pages with nothing but a frame; pages of
    null or malformed addresses count as one site; repeated rows each keep their text; a
    column already named ``out_col`` is replaced.
    """
    host, html = host_of(F.col(url_col).cast("string")), F.col(html_col).cast("string")
    frames = staged(site_frames(pages.select(host.alias("host"), html.alias("html"))), "site-frames")

    @F.pandas_udf("string")
    def text(html: pd.Series, frame: pd.Series) -> pd.Series:
        return pd.Series([main_text(parse(h), set(f) if f is not None else set()) for h, f in zip(html, frame)])

    joined = pages.alias("page").join(frames.alias("site"), host_of(F.col(f"page.`{url_col}`").cast("string")) == F.col("site.host"), "left")
    kept = [F.col(f"page.`{c}`") for c in pages.columns if c != out_col]
    found = text(F.col(f"page.`{html_col}`").cast("string"), F.col("site.frame"))
    return joined.select(*kept, found.alias(out_col))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text and how long it is."""
    pages = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), out_col="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
