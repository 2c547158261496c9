"""Main text of web pages by consensus host paths.

Every page's containers are scored by how much running text they hold, and the
best one's path of tags and classes, with digits generalised, gets the page's
vote.  Pages of one host share a layout, so the votes are summed per host, and
all its pages are extracted from the winning path.  A page without that path
falls back on its own best container.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import md5
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import broadcast_if_small, read_table, store

#: Elements that hold no article text.
SKIPPED = set("head script style template noscript iframe svg canvas object button select textarea".split())
#: Elements around page furniture, as a rule.
ASIDES = set("nav header footer aside form dialog menu".split())
#: Elements whose text runs to their own end tag, markup or not.
RAW = set("script style textarea title noscript template iframe".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = set("article body div main section td".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that authors put around an article; they are kept whole.
ARTICLES = set("article main".split())
#: Elements whose class, id or role says what they are for; text elements inside an article may be named anything.
NAMED = set("div section ul ol dl table form span td li".split())
#: Words that name page furniture, alone or inside a longer name, and beginnings that do so too.
FURNITURE_WORDS = set(
    "ad ads banner breadcrumb breadcrumbs consent contentinfo cookie cookies disqus footer form header modal nav notice notices popup recommended related replies reply respond search share sharing sidebar signup social subscribe subscription toolbar widget widgets".split()
)
FURNITURE_STEMS = re.compile(r"adsby|advert|comment|disqus|footer|menu|^nav|nav$|newsletter|promo|sidebar|sponsor")
#: Words that name an article.  Beside "header" they say that it is the article's own; as a whole name they outweigh others.
ARTICLE_WORDS = set("article content entry post story title".split())
#: Beginnings of names that speak of an element's looks or surroundings.
STATE = re.compile(r"^(?:has|is|js|no|with|without)[-_]")
#: Readers' discussions, which may be longer than the article.
DISCUSSION = re.compile(r"comment|disqus|repl(?:y|ies)|respond")
LEGAL_LINE = re.compile(r"(?:©|\(c\)|copyright\b).{0,200}$", re.I)
#: Elements that end where the next of their kind begins.
ITEMS = set("li dt dd tr td th p".split())
#: What may stand in a page's head; anything else ends it.
HEAD_PARTS = set("head title base link meta style script noscript template".split())
#: Paths beyond this length are replaced by a digest.
LONGEST_PATH = 600

# Tags as the HTML standard reads them.  No part gives back what it took, so reading is linear.
_value = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|(?=>))"""
_tag = re.compile(rf"""<(/?+)([a-zA-Z][^\s/>]*+)((?:[\s/]*+[^\s/>][^\s/>=]*+(?:{_value})?+)*+)[\s/]*+>""")
_remark = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)", re.S)
_attribute = re.compile(rf"""([^\s/>][^\s/>=]*+)({_value})?+""")
_letter = re.compile(r"\w")


@dataclass(slots=True, eq=False)
class Node:
    """An element, with the range of the page's blocks that lie in it."""

    tag: str
    path: str
    page: list[tuple[str, bool, bool, Node]]
    parent: Node | None = None
    start: int = 0
    end: int = 0
    #: Whether its text is left out for certain, and whether its marks speak for it.
    skipped: bool = False
    furniture: bool = False
    discussion: bool = False
    has_title: bool = False
    in_article: bool = False
    links: int = 0
    #: Whether any text or heading stands in it outside of links.
    plain: bool = False
    #: Running text inside, before furniture is left out; the rest only of what stays.
    held: int = 0
    text: int = 0
    own_text: int = 0

    @property
    def blocks(self) -> list[str]:
        return [text for text, _, _, leaf in self.page[self.start : self.end] if not leaf.skipped]


@lru_cache(20_000)
def _marks(attributes: str) -> tuple[str, bool, bool, bool, bool]:
    """An element's class for its path, and whether it is hidden, named as furniture, as a header, or as a discussion."""
    found: dict[str, str] = {}
    for m in _attribute.finditer(attributes):
        value = (m[2] or "").lstrip(" \t\r\n\f=")
        found.setdefault(m[1].lower(), value[1:-1] if value[:1] in ("'", '"') else value)
    hidden = (
        "hidden" in found
        or found.get("aria-hidden", "").strip().lower() == "true"
        or bool(re.search(r"(?i)(?:^|[;\s])display\s*:\s*none", found.get("style", "")))
    )
    names = " ".join(found.get(k, "") for k in ("class", "id", "role")).split()
    # Camel case counts as separate words.
    names = [re.sub(r"([a-z])([A-Z])", r"\1-\2", n).lower() for n in names if not STATE.match(n)]
    words = [re.split(r"[-_\d]+", n) for n in names]
    named = [ws for n, ws in zip(names, words) if FURNITURE_WORDS & set(ws) or FURNITURE_STEMS.search(n)]
    header = bool(named) and all("header" in ws and not (FURNITURE_WORDS - {"header"}) & set(ws) for ws in named)
    own = any(n in ARTICLE_WORDS for n in names) or header and any(ARTICLE_WORDS & set(ws) for ws in named)
    first = re.sub(r"\d+", "0", found.get("class", "").strip().lower()).split()
    return ".".join(sorted(first)), hidden, bool(named) and not own, header, any(DISCUSSION.search(n) for n in names)


def _weigh(nodes: list[Node], blocks: list[tuple[str, bool, bool, Node]]) -> list[Node]:
    """Add up what each element holds, and return the containers outside of furniture.

    What is marked as furniture or hidden stays if it holds most of the page's
    running text and its title, as wrappers of whole pages do; if the page has no
    title, a discussion goes all the same.  Lists of nothing but links are furniture
    without any mark.
    """
    for text, running, plain, leaf in blocks:
        leaf.held += len(text) if running else 0
        leaf.plain |= plain
    for node in reversed(nodes):  # children come after their parents
        node.has_title |= node.tag == "h1"
        if node.parent:
            node.parent.held += node.held
            node.parent.plain |= node.plain
            node.parent.has_title |= node.has_title
            node.parent.links += node.links
    certain = [n.skipped for n in nodes]
    for titled in (nodes[0].has_title, False):
        for node, skipped in zip(nodes, certain):
            wraps = 2 * node.held > nodes[0].held and (node.has_title or not (titled or node.discussion))
            menu = node.links > 1 and not node.plain and not node.in_article and node.tag in NAMED
            node.skipped = skipped or (node.parent is not None and node.parent.skipped) or (node.furniture and not wraps) or menu
        # If nothing is left, the title was that of the site, in its header.
        if any(running and not leaf.skipped for _, running, _, leaf in blocks):
            break
    for text, running, _, leaf in blocks:
        if running and not leaf.skipped:
            leaf.text += len(text)
            leaf.own_text += len(text)
    for node in reversed(nodes):
        if node.parent:
            node.parent.text += node.text
            # Own text belongs to the nearest container.
            node.parent.own_text += 0 if node.tag in CONTAINERS else node.own_text
    return [n for n in nodes if n.tag in CONTAINERS and not n.skipped]


def containers(html: str) -> list[Node]:
    """The page's containers in order of their start, with the blocks of text inside each.

    Every page has a body, whether or not it has the tag.  An unfinished tag or
    comment at the end is no text.  Time grows in proportion to the page.
    """
    blocks: list[tuple[str, bool, bool, Node]] = []
    root = Node("body", "/body", blocks)
    nodes, stack, piece = [root], [root], []
    opened: Counter[str] = Counter()
    link, plain = 0, False  # depth of an open link, if any; whether the current block has text outside of links

    def add(text: str) -> None:
        nonlocal plain
        if not stack[-1].skipped:
            piece.append(text)
            plain = plain or not link and bool(_letter.search(text))

    def flush() -> None:
        nonlocal plain
        if piece:
            text = " ".join(unescape("".join(piece)).split())
            piece.clear()
            if text:
                heading = any(opened[h] for h in HEADINGS)
                blocks.append((text, (plain or heading) and not LEGAL_LINE.match(text), plain or heading, stack[-1]))
        plain = False

    def close(tag: str) -> None:
        nonlocal link
        while True:
            node = stack.pop()
            node.end = len(blocks)
            opened[node.tag] -= 1
            if node.tag == tag:
                break
        link = link if link <= len(stack) else 0

    at, end = 0, len(html)
    while at < end:
        mark = html.find("<", at)
        if mark < 0:
            add(html[at:])
            break
        if mark > at:
            add(html[at:mark])
        after = html[mark + 1 : mark + 3]
        if after[:1] in ("!", "?") or after[:1] == "/" and not ("a" <= after[1:].lower() <= "z"):
            at = _remark.match(html, mark).end()
            continue
        if not after or not (after[0] == "/" or "a" <= after[0].lower() <= "z"):
            add("<")
            at = mark + 1
            continue
        m = _tag.match(html, mark)
        if not m:
            break
        at, tag = m.end(), m[2].lower()
        block = tag in BLOCKS or tag in ASIDES or tag in SKIPPED
        if m[1]:
            if block:
                flush()
            if tag == "a":
                link = 0
            elif opened[tag]:
                close(tag)
            continue
        if tag == "br":
            add(" ")
            continue
        if opened["head"] and tag not in HEAD_PARTS:
            flush()
            close("head")
        if block:
            flush()
        if tag in RAW:
            raw_end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*+>", re.I).search(html, at)
            at = raw_end.end() if raw_end else end
            continue
        if tag == "a":
            link = len(stack)
            stack[-1].links += 1
            continue
        if tag in VOID or tag in ("html", "body"):
            continue
        name, hidden, named, header, discussion = _marks(m[3])
        if not block and not hidden:
            continue
        if block and opened["p"]:  # a block ends an open paragraph
            close("p")
        if tag in ITEMS and stack[-1].tag == tag:
            close(tag)
        parent = stack[-1]
        path = f"{parent.path}/{tag}{'.' + name if name else ''}" if block else parent.path
        if len(path) > LONGEST_PATH:
            path = md5(path.encode("utf-8", "surrogatepass")).hexdigest()
        in_article = parent.in_article or tag in ARTICLES
        node = Node(tag, path, blocks, parent, len(blocks), skipped=parent.skipped or tag in SKIPPED or hidden and not block, in_article=in_article)
        if tag not in ARTICLES:
            # An article's own header holds its title.
            heads = in_article and (tag == "header" or header)
            node.furniture = hidden or (tag in ASIDES or named and tag in NAMED) and not heads
            node.discussion = discussion
        stack.append(node)
        nodes.append(node)
        opened[tag] += 1
    flush()
    for node in stack:
        node.end = len(blocks)
    return _weigh(nodes, blocks)


def best_container(nodes: list[Node]) -> Node | None:
    """The page's article or main element, else the innermost container with all its running text.

    An inner container may leave out links and furniture, but no title or lead.
    """
    best = max(nodes, key=lambda n: n.text, default=None)
    for node in nodes:  # inner containers come after those around them
        if best is None or best.tag in ARTICLES:
            break
        if node.text == best.text or node.tag in ARTICLES and 2 * node.text > best.text:
            best = node
    return best


def _with_lead(node: Node) -> Node:
    """The container around ``node`` if text stands in it beside ``node``, as titles and leads do."""
    outer = node.parent
    while outer and outer.tag not in ("body", "html", ""):
        if outer.tag in CONTAINERS and outer.own_text:
            node = outer
        outer = outer.parent
    return node


def page_text(html: str | None, path: str | None) -> str:
    """Blocks under ``path`` in page order; under the page's own best container if it has no such path."""
    nodes = containers(html or "")
    chosen = list({id(n): n for n in (_with_lead(n) for n in nodes if n.path == path and n.end > n.start)}.values())
    if not chosen:
        best = best_container(nodes)
        chosen = [best] if best else []
    return "\n\n".join(block for node in chosen for block in node.blocks)


def host_of(url: Column | str) -> Column:
    """Host of a URL in lower case, without a leading www.; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path that a host's pages vote for, weighted by their text."""

    @F.pandas_udf("path string, weight double")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for pages in batches:
            best = [best_container(containers(html or "")) for html in pages]
            yield pd.DataFrame([(b.path, min(b.text, 2000.0)) if b else (None, 0.0) for b in best], columns=["path", "weight"])

    votes = pages.select(host_of("url").alias("host"), vote("html").alias("v")).where("v.path is not null")
    sums = votes.groupBy("host", "v.path").agg(F.sum("v.weight").alias("weight"))
    return sums.groupBy("host").agg(F.max_by("path", F.struct("weight", "path")).alias("path"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) per row of ``pages`` (page_id, url, html).

    Null and empty pages give empty text.  Pages without a host vote together.
    Other columns are ignored; repeated rows give repeated results.
    """
    winners = broadcast_if_small(store(host_paths(pages), "paths"))

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, paths in batches:
            yield pd.Series([page_text(h, p) for h, p in zip(html, paths)], dtype=object)

    rows = pages.select("page_id", "url", "html", host_of("url").alias("host")).join(winners, "host", "left")
    return rows.select("page_id", "url", extract("html", "path").alias("text"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    texts = extract_pages(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
