"""Main text of web pages by wrappers learned from pages of the same host.

A few pages of each host are parsed and aligned by simple tree matching. Nodes
with the same text everywhere belong to the host's template; the smallest node
around the text that varies is where its articles are. Each page's text
is then read from that node, without menus, notices and the like, and without
the text blocks that all aligned pages hold there.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import broadcast_if_small, free_name, saved

#: Comments, declarations and tags. A quote opens a value only behind an equals sign, as browsers read it.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
    r"<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)",
    re.S,
)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements whose content is never text of the page.
RAW = frozenset("script style noscript template iframe object svg annotation annotation-xml textarea select title head".split())
#: Elements that hold menus, forms and other page furniture.
FURNITURE = frozenset("nav footer aside form button dialog menu".split())
#: Words in class, id and role attributes that mark such furniture.
MARKED = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies complementary "
    "disqus footer menu nav navbar navigation newsletter notice notices popup promo promoted related search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Class words that tell how a page is laid out or what is open on it, not what an element holds.
_STATE = re.compile(r"(?:has|with|no)[_-].*|.*[_-](?:open|closed)")
#: Elements that end the block of text before them.
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre "
    "section summary table tbody tfoot thead tr ul".split()
) | FURNITURE
_COMMENTS = re.compile(r"comment|disqus", re.I)
_PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SPACED = frozenset("br td th".split())
#: Elements that an opening tag of the same kind closes.
_CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

#: Levels of a tree; what is nested deeper is put beside the last one, as browsers do at some depth.
_DEEPEST = 200
#: Siblings that are aligned at each end of a longer row of them. Template stands around an article, not amid its paragraphs.
_ALIGNED = 200


@dataclass
class Node:
    """A block element: its name with its classes, the text blocks of its own, its children."""

    name: str
    tag: str
    skipped: bool = False
    marked: bool = False  # skipped for its attributes only
    parts: list = field(default_factory=list)  # text blocks and nodes in page order

    @property
    def nodes(self) -> list[Node]:
        return [x for x in self.parts if isinstance(x, Node)]

    def own_text(self) -> str:
        return " ".join(x for x in self.parts if isinstance(x, str))

    def blocks(self, path: str = "") -> list[tuple[str, str]]:
        """The text blocks inside, without furniture, each behind the names of the nodes around it."""
        out: list[tuple[str, str]] = []
        for part in [] if self.skipped else self.parts:
            out += [(path, part)] if isinstance(part, str) else part.blocks(f"{path} {part.name}")
        return out


def _marks(tag: str, attributes: str) -> list[str]:
    """Values of class, id and role; the ids of headings and paragraphs are names of their text, not of their part in the page."""
    found = _NAMED.findall(attributes) if "=" in attributes else []
    return ["".join(values) for name, *values in found if not (tag in _PROSE and name.lower() == "id")]


def _furniture(tag: str, marks: list[str], within_article: bool) -> bool:
    names = [n for mark in marks for n in mark.lower().split() if not _STATE.fullmatch(n)]
    words = {w for n in names for w in re.split(r"[_-]+", n)}
    return tag in FURNITURE or (tag == "header" and not within_article) or bool(words & MARKED and tag not in ("html", "body", "article", "main"))


def _articles(node: Node, marked: bool) -> bool:
    """Whether an article or main element lies below ``node``, also inside of marked nodes if ``marked``."""
    inner = [n for n in node.nodes if not n.skipped or (marked and n.marked)]
    return any(n.tag in ("article", "main") or _articles(n, marked) for n in inner)


def _open_wrappers(root: Node) -> None:
    """Read marked nodes around the page's only articles: they are its layout, not furniture."""
    open_ = [] if _articles(root, False) else [root]
    while open_:
        for node in open_.pop().nodes:
            if (node.marked or not node.skipped) and _articles(node, True):
                node.skipped = node.marked = False
                open_.append(node)


def parse(page: str | None) -> Node:
    """The tree of a page's block elements; unclosed and stray tags are borne as browsers do."""
    page = page or ""
    root = Node("page", "page")
    stack, text, at = [root], [], 0
    beside: Counter = Counter()  # elements still open around others that stand beside them

    def flush() -> None:
        if joined := " ".join(html.unescape("".join(text)).split()):
            stack[-1].parts.append(joined)
        text.clear()

    while found := _TOKEN.search(page, at):
        text.append(page[at : found.start()])
        at = found.end()
        closing, tag, rest = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW and not closing and tag != "head":
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in _SPACED:
            text.append(" ")
        if tag not in BLOCKS:
            marks = [] if closing or tag in _EMPTY else _marks(tag, rest)
            if not (marks and _furniture(tag, marks, False)):
                if not (closing and stack[-1].tag == tag):
                    continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            flush()
            if beside[tag] and (depth < len(stack) - 1 or len(stack) < _DEEPEST):
                beside[tag] -= 1
            elif depth:
                del stack[depth:]
            continue
        flush()
        while tag in _CLOSED_BY.get(stack[-1].tag, ()):
            stack.pop()
        marks = _marks(tag, rest)
        inside = any(n.tag in ("article", "main") for n in stack)
        node = Node(".".join([tag, *sorted(set(" ".join(marks).split()))]), tag, _furniture(tag, marks, inside))
        node.marked = node.skipped and not _furniture(tag, [], inside)
        if len(stack) >= _DEEPEST:
            around = stack.pop()
            beside[around.tag] += 1
            node.skipped |= around.skipped
        stack[-1].parts.append(node)
        if tag not in _EMPTY:
            stack.append(node)
    text.append(page[at:])
    flush()
    _open_wrappers(root)
    return root


def matched(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most nodes that two trees share in order, and these pairs."""
    if a.name != b.name:
        return 0, []
    left, right = (n if len(n) <= 2 * _ALIGNED else n[:_ALIGNED] + n[-_ALIGNED:] for n in (a.nodes, b.nodes))
    best = [[(0, None)] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            size, pairs = matched(x, y)
            options = [best[i][j + 1], best[i + 1][j], (best[i][j][0] + size, (best[i][j][1], pairs))]
            best[i + 1][j + 1] = max(options, key=lambda o: o[0])
    size, chain = best[-1][-1]
    pairs = [(a, b)]
    while chain:
        chain, own = chain
        pairs += own
    return size + 1, pairs


def _telling(text: str) -> bool:
    """Whether a text block says more than a date, a name or a place in the menu."""
    return len(text.split()) >= 5 and not re.search(r"\s[>»›/|]\s", text)


def article_path(pages: list[str]) -> str:
    """Names from the root to the node that holds a host's articles; empty if there is no telling.

    The first page is aligned with the others. Text that some aligned node
    holds alike in all pages is template; all other text varies.
    """
    first, *others = [parse(p) for p in pages]
    same: Counter = Counter()
    for other in others:
        same.update(id(x) for x, y in matched(first, other)[1] if x.own_text() == y.own_text())

    def varying(node: Node) -> int:
        if node.skipped:
            return 0
        own = 0 if others and same[id(node)] == len(others) else len(node.own_text())
        return own + sum(map(varying, node.nodes))

    # A marked node with most of the varying text is a wrapper too, unless readers wrote that text.
    closed = [first] if others else []
    while closed:
        for node in closed.pop().nodes:
            if node.marked and not _COMMENTS.search(node.name):
                before, node.skipped = varying(first), False
                node.skipped = varying(node) <= before
            if not node.skipped:
                closed.append(node)

    def telling(node: Node) -> bool:
        """Whether ``node`` holds varying text that belongs to an article: a heading, a paragraph or a longer block."""
        if node.skipped:
            return False
        own = varying(node) > sum(map(varying, node.nodes))
        return own and (node.tag in _PROSE or _telling(node.own_text())) or any(map(telling, node.nodes))

    def leaves_out(node: Node, inner: Node) -> bool:
        own = varying(node) > sum(map(varying, node.nodes))
        return own and _telling(node.own_text()) or any(telling(n) for n in node.nodes if n is not inner)

    node, path, total = first, [first.name], varying(first)
    while total and node.tag not in ("article", "main"):
        inner = max(node.nodes, key=varying, default=None)
        if inner is None or inner.tag in ("p", "li", "tr", "table", "ul", "ol", "blockquote"):
            break
        marked_up = varying(inner) >= 0.8 * total and (inner.tag in ("article", "main") or _articles(inner, False))
        if not marked_up and leaves_out(node, inner):
            break
        node = inner
        path.append(node.name)
    return " ".join(path) if len(path) > 2 else ""


def _digest(block: tuple[str, str]) -> int:
    data = "\n".join(block).encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True)


def constant_blocks(pages: list[str], path: str) -> list[int]:
    """Digests of the text blocks, with their places, that the articles of all pages share.

    Fewer than three pages tell nothing. Where the shared blocks are most of
    an article, the pages are copies of each other and nothing is template.
    """
    if len(pages) < 3:
        return []
    found = [[b for node in _article(parse(p), path) for b in node.blocks()] for p in pages]
    shared = set.intersection(*map(set, found))
    size = lambda blocks: sum(len(text) for _, text in blocks)
    if any(2 * size(b for b in own if b in shared) > size(own) for own in found):
        return []
    return sorted(map(_digest, shared))


def _article(root: Node, path: str | None) -> list[Node]:
    """The nodes of a page that hold its article.

    Without a node at ``path``, all of the page's article and main elements
    count, or else its whole body.
    """
    found = [root] if path else []
    for name in (path or "").split(" ")[1:]:
        found = [n for x in found for n in x.nodes if n.name == name]
    if not found:
        open_ = [root]
        while open_:
            node = open_.pop(0)
            if node.tag in ("article", "main") and not node.skipped:
                found.append(node)
            else:
                open_ = ([] if node.skipped else node.nodes) + open_
    for node in found:
        node.skipped = False
    return found or [root]


def main_text(page: str | None, path: str | None, constant: Iterable[int] = ()) -> str:
    """Text blocks of the page's article but the ``constant`` ones, joined by empty lines."""
    blocks, left_out = [b for node in _article(parse(page), path) for b in node.blocks()], set(constant)
    return "\n\n".join(b[1] for b in blocks if not left_out or _digest(b) not in left_out)


def host_of(url: Column) -> Column:
    """The host part of an address, in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))


def wrappers(df: DataFrame, url: str = "url", page: str = "html", samples: int = 5) -> DataFrame:
    """``host``, ``path`` and ``constant``: where each host keeps its articles, and what all of them repeat.

    Learned from at most ``samples`` whole pages a host, drawn by hash; pages
    without a host are not used.
    """
    own = df.select(host_of(F.col(url)).alias("host"), F.col(page).alias("page")).where("host != '' AND page != ''")
    own = own.withColumn("h", F.xxhash64("page"))
    drawn = own.groupBy("host", F.pmod("h", F.lit(samples)).alias("part")).agg(F.min("h").alias("h"))
    pages = own.join(broadcast_if_small(saved(drawn, "sampled_pages")), ["host", "h"]).dropDuplicates(["host", "h"])

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        sampled = group.sort_values("h")["page"].tolist()
        path = article_path(sampled)
        return pd.DataFrame({"host": [group["host"].iat[0]], "path": [path], "constant": [constant_blocks(sampled, path)]})

    return saved(pages.groupBy("host").applyInPandas(learn, "host string, path string, constant array<long>"), "wrappers")


def extracted(df: DataFrame, url: str = "url", page: str = "html", into: str = "main_text") -> tuple[DataFrame, str]:
    """``df`` with a column of each page's main text, and that column's name.

    White space within a block is one space; blocks are joined by two line
    feeds in page order. Null and empty pages, and those without text, give an
    empty text. Pages without a host, or of another form than the host's
    others, are read by their article elements or whole body.
    """
    name, host, path, constant = free_name(df, into), free_name(df, "page_host"), free_name(df, "article_path"), free_name(df, "constant_blocks")
    known = wrappers(df, url, page).select(F.col("host").alias(host), F.col("path").alias(path), F.col("constant").alias(constant))

    @F.pandas_udf("string")
    def read(pages: pd.Series, paths: pd.Series, constants: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, q, () if c is None else c) for p, q, c in zip(pages, paths, constants)], dtype=object)

    joined = df.withColumn(host, host_of(F.col(url))).join(broadcast_if_small(known), host, "left")
    return joined.withColumn(name, read(F.col(page), F.col(path), F.col(constant))).drop(host, path, constant), name
