"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks. A small classifier prices each block as content and
as boilerplate, from the elements and names around it and the share of links in it,
never from its length; these prices are capacities from the two terminals of a graph.
Edges between neighbouring blocks, stronger the closer they stand in the document
tree, price a change of label. The minimum cut, found by maximum flow, is the
cheapest labelling of all blocks together: a line that is half links goes with what
stands around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from dustline.session import ship_package

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+|[^>]*)>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not text of the page. Without an end tag, RAW ones reach to the end of the page.
RAW = {"script", "style", "title", "iframe", "textarea"}
DRAWN = {"svg", "math"}
OPAQUE = RAW | DRAWN | {"template", "noscript", "object", "select", "canvas", "video", "audio"}
#: Elements without content; a head has no text but that of its opaque elements, and its end tag may be left out.
VOID = {"area", "base", "br", "col", "embed", "head", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: A slash that ends a tag, and does not belong to a value without quotes.
SELF_CLOSED = re.compile(r"""(?<!=)(?:^|["'\s]|(?:^|["'\s])[^\s"'=]+)/$""")
#: Page elements end a drawing that was left open, unless they stand in a part of it made for them.
DRAWING_ENDS = re.compile(
    r"<(?:(/(?:svg|math)\b[^>]*>)|(foreignobject|annotation-xml)\b|(?:/?(?:body|article|main|section|div|table)"
    r"|p|h[1-6]|ul|ol|dl|li|blockquote|pre|span|img|br|hr)\b)", re.IGNORECASE)
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE = {"article", "main"}
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}
#: Words of class, id and role names that mark menus, notices, adverts, comments and the like.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
    "promoted", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "topbar", "widget"}
#: Of these, the ones that tell of a feature when a text follows them, as in "share-quote" or "social-story".
FEATURE_NAMES = {"search", "share", "sharing", "social", "widget"}
TEXT_WORDS = {"article", "post", "quote", "report", "story"}
#: Elements that never hold a page's article, whatever is in them.
FIRM = {"nav", "footer", "menu", "dialog", "button", "header"}
#: A name such as "has-sidebar" or "no-ads" tells of a layout, not of the element itself.
LAYOUT_WORDS = {"has", "with", "no", "without"}
#: What follows these words, as in "category-cookies" or "tag-search", is the topic of the text.
TOPIC_WORDS = {"category", "tag"}
#: Elements that an opening tag of the same group ends, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"ul", "ol", "dl", "table", "tbody", "thead", "div", "section", "article", "main", "body", "nav"}


@dataclass(eq=False)
class Mark:
    """A sign of boilerplate on an element, with the one around it and what the element holds."""

    around: Mark | None
    firm: bool
    wrapper: bool
    article: bool = False
    headline: bool = False
    paragraphs: int = 0
    void: bool = False
    stands: bool = True


@dataclass(eq=False)
class Element:
    """An open element, with what it passes on to the text inside; inline ones share the place of their parent."""

    tag: str
    above: Element | None = None
    depth: int = 0
    article: bool = False
    mark: Mark | None = None
    link: bool = False
    place: Element | None = None


@dataclass
class Block:
    """A run of text between two block-level tags."""

    where: Element
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _mark(tag: str, attributes: str, parent: Element) -> Mark | None:
    """The sign of boilerplate that an element bears itself, if any."""
    found = set()
    if attributes and tag not in ("html", "body"):
        for quoted in NAMES.findall(attributes):
            for name in "".join(quoted).split():
                words = [w.lower() for w in NAME_WORD.findall(name)]
                words = words[: next((i for i, w in enumerate(words) if w in TOPIC_WORDS), len(words))]
                if not LAYOUT_WORDS.intersection(words):
                    own = BOILERPLATE_NAMES.intersection(words)
                    found |= own - FEATURE_NAMES if words and words[-1] in TEXT_WORDS else own
    hidden = bool(attributes) and tag not in ("html", "body") and bool(HIDDEN.search(attributes))
    part = tag in BOILERPLATE or tag == "header" and not parent.article
    if not (found or hidden or part):
        return None
    return Mark(parent.mark, hidden or part and tag in FIRM, part and tag in ("form", "fieldset") and not found)


def _opened(tag: str, attributes: str, parent: Element, marks: list[Mark]) -> Element:
    own = _mark(tag, attributes, parent)
    if own:
        marks.append(own)
    elif parent.mark:
        parent.mark.article |= tag in ARTICLE
        parent.mark.headline |= tag == "h1"
        parent.mark.paragraphs += tag == "p"
    inline = tag in INLINE
    made = Element(tag, parent.place, parent.depth + (not inline), parent.article or tag in ARTICLE, own or parent.mark,
                   parent.link or tag == "a")
    made.place = parent.place if inline else made
    return made


def _end_of_opaque(page: str, tag: str, attributes: str, at: int) -> int:
    """Where the page goes on after an opaque element whose start tag ends at ``at``."""
    if tag in DRAWN:
        if SELF_CLOSED.search(attributes):
            return at
        first = DRAWING_ENDS.search(page, at)
        if first and not first[1] and not first[2]:
            return first.start()
    end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
    return end.end() if end else len(page) if tag in RAW else at


def text_blocks(page: str) -> tuple[list[Block], list[Mark]]:
    """Blocks of a page in order, and the marks on its elements.

    Character references are decoded and white space is joined; empty blocks are left out.
    """
    root = Element("")
    root.place = root
    stack, blocks, marks, at, opened = [root], [], [], 0, Counter()
    block = Block(root, False)

    def add(raw: str) -> None:
        if raw and (block.parts or not raw.isspace()):
            if not block.parts:
                block.where = stack[-1]
                block.heading = any(e.tag in HEADINGS for e in stack[-3:])
            block.parts.append(raw)
            if stack[-1].link:
                block.linked += len(raw.strip())

    def close(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    while match := TAG.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        if tag not in INLINE and block.parts:
            blocks.append(block)
            block = Block(stack[-1], False)
        if match[1]:
            if opened[tag] > 0:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
        elif tag in OPAQUE:
            at = _end_of_opaque(page, tag, match[3], at)
        elif tag not in VOID:
            closes = {"p"} | CLOSES.get(tag, set()) if tag not in INLINE else set()
            for depth in range(len(stack) - 1, 0, -1) if any(opened[one] > 0 for one in closes) else ():
                if stack[depth].tag in closes:
                    close(depth)
                    break
                if stack[depth].tag in CONTAINERS:
                    break
            stack.append(_opened(tag, match[3], stack[-1], marks))
            opened[tag] += 1
    add(page[at:])
    blocks.append(block)
    for one in blocks:
        one.text = " ".join(html.unescape("".join(one.parts)).split())
    return [one for one in blocks if one.text], marks


def void_wrong_marks(blocks: list[Block], marks: list[Mark]) -> None:
    """Take back the marks of elements that hold the page's article.

    A form with an article element or a main heading in it holds the page, not just
    fields. Other marks are doubted only if a page has no text but links outside
    marks: then those go, one after the other, whose elements hold an article, a main
    heading or paragraphs.
    """
    for mark in reversed(marks):
        if mark.around:
            mark.around.article |= mark.article
            mark.around.headline |= mark.headline
            mark.around.paragraphs += mark.paragraphs
    for mark in marks:
        mark.void = mark.wrapper and (mark.article or mark.headline)
    doubtful = sorted((m for m in marks if not m.firm and not m.void and (m.article or m.headline or m.paragraphs > 1)),
                      key=lambda m: (not m.article, not m.headline, -m.paragraphs))
    for least in [None, *doubtful]:
        if least:
            least.void = True
        for mark in marks:
            mark.stands = not mark.void or bool(mark.around and mark.around.stands)
        if any(not (b.where.mark and b.where.mark.stands) and b.linked < len(b.text) for b in blocks):
            return
    for mark in doubtful:
        mark.void = False


def content_score(block: Block) -> float:
    """Log odds that a block, taken alone, is content: the difference of its two label costs.

    A block is content unless something speaks against it: a mark outweighs all else,
    and links outweigh plain text outside an article.
    """
    if block.where.mark and block.where.mark.stands:
        return -10.0
    return 2.0 - 4.0 * min(1.0, block.linked / len(block.text)) + 1.0 * block.heading + 3.0 * block.where.article


def _steps_between(a: Element, b: Element, most: int = 20) -> int:
    """Elements to leave and enter on the way from one place in the tree to another, counted up to ``most``."""
    steps = 0
    while a is not b and steps < most:
        if a.depth >= b.depth:
            a = a.above
        else:
            b = b.above
        steps += 1
    return steps


def _smoothness(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges (block, block, weight) between neighbours, and between blocks of one parent with others in between."""
    edges, last_of = [], {}
    for i, block in enumerate(blocks):
        place = block.where.place
        if i:
            edges.append((i - 1, i, 1.0 / (1 + _steps_between(blocks[i - 1].where.place, place))))
        sibling = last_of.get(id(place.above))
        if sibling is not None and sibling < i - 1:
            edges.append((sibling, i, 0.25))
        last_of[id(place.above)] = i
    return edges


def cheapest_labels(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: whether each node is content, given its score and the price of parting linked nodes.

    Flow runs from nodes that alone would be boilerplate to those that would be
    content, along shortest augmenting paths from one such node after the other. What a
    node with flow left still reaches is boilerplate and takes no part in later
    searches, so the time follows the size of the page. A tie is content.
    """
    links: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        links[a][b] = links[a].get(b, 0.0) + weight
        links[b][a] = links[b].get(a, 0.0) + weight
    demand = [max(0.0, s) for s in scores]
    content = [True] * len(scores)
    for source, score in enumerate(scores):
        supply = -score
        while supply > 1e-9 and content[source]:
            came, queue, sink = {source: source}, deque([source]), None
            while queue and sink is None:
                node = queue.popleft()
                for other, capacity in links[node].items():
                    if capacity > 1e-9 and other not in came and content[other]:
                        came[other] = node
                        if demand[other] > 1e-9:
                            sink = other
                            break
                        queue.append(other)
            if sink is None:
                for node in came:
                    content[node] = False
                break
            path = [sink]
            while path[-1] != source:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(supply, demand[sink], *(links[a][b] for a, b in steps))
            supply -= flow
            demand[sink] -= flow
            for a, b in steps:
                links[a][b] -= flow
                links[b][a] += flow
    return content


def main_text(page: str | None) -> str:
    """The page's content blocks joined by line breaks; empty for a null page or one without content."""
    blocks, marks = text_blocks(page or "")
    void_wrong_marks(blocks, marks)
    labels = cheapest_labels([content_score(b) for b in blocks], _smoothness(blocks))
    return "\n".join(b.text for b, content in zip(blocks, labels) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: (page_id, url, text, n_chars), ``n_chars`` in code points.

    A null page counts as empty and has an empty text. Repeated rows stay repeated; an
    empty table gives an empty result; other columns are not read.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = pages.select("page_id").schema[0].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars bigint")
