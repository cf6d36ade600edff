"""A lenient HTML tree and the extractors run per page inside ``mapInPandas``.

Built on the standard library's ``html.parser`` (script and style contents stay
text, entities are decoded). Leniency rules: void elements never hold children;
an open ``<p>`` closes when a block element starts; an end tag closes the nearest
open element of that name and is ignored when there is none.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Start tags that implicitly close an open paragraph.
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3",
            "h4", "h5", "h6", "header", "hr", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """This node and its descendant elements in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find_first(self, tag: str) -> Node | None:
        for node in self.iter():
            if node is not self and node.tag == tag:
                return node
        return None

    def raw_text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def text(self) -> str:
        """Descendant text, non-breaking spaces as spaces, white-space runs collapsed, trimmed."""
        return re.sub(r"\s+", " ", self.raw_text().replace("\xa0", " ")).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.open: list[Node] = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P and any(n.tag == "p" for n in self.open):
            self._close("p")
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        self._close(tag)

    def _close(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


# --- course cards ----------------------------------------------------------------------------------

def _price(link_text: str) -> int | None:
    words = link_text.split()
    if not words:
        return None
    last = words[-1].lstrip("$").replace(",", "")
    return int(last) if re.fullmatch(r"[0-9]+", last) else None


def course_cards(html: str) -> list[tuple[int, str | None, str | None, int | None]]:
    """(position, title, href, price) per div whose class tokens include 'card'."""
    out = []
    cards = [n for n in parse_html(html).iter() if n.tag == "div" and "card" in n.classes()]
    for pos, card in enumerate(cards):
        h5 = card.find_first("h5")
        link = card.find_first("a")
        out.append((
            pos,
            h5.text() if h5 is not None else None,
            link.attrs.get("href") if link is not None and "href" in link.attrs else None,
            _price(link.text()) if link is not None else None,
        ))
    return out


# --- tables ----------------------------------------------------------------------------------------

def _rows_of(table: Node) -> list[Node]:
    """Rows of this table (directly or inside thead / tbody / tfoot), not of nested tables."""
    rows, stack = [], list(reversed([c for c in table.children if isinstance(c, Node)]))
    while stack:
        node = stack.pop()
        if node.tag == "tr":
            rows.append(node)
        elif node.tag in ("thead", "tbody", "tfoot"):
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))
    return rows


def _span(value: str | None) -> int:
    try:
        n = int((value or "1").strip())
    except ValueError:
        return 1
    return n if n >= 1 else 1


def table_grid(table: Node) -> list[tuple[int, int, bool, str]]:
    """(row, col, is_header, text) for every grid position a cell fills, honouring row and column spans."""
    taken: set[tuple[int, int]] = set()
    out = []
    for r, row in enumerate(_rows_of(table)):
        c = 0
        for cell in (x for x in row.children if isinstance(x, Node) and x.tag in ("td", "th")):
            while (r, c) in taken:
                c += 1
            rs, cs = _span(cell.attrs.get("rowspan")), _span(cell.attrs.get("colspan"))
            text = cell.text()
            for dr in range(rs):
                for dc in range(cs):
                    taken.add((r + dr, c + dc))
                    out.append((r + dr, c + dc, cell.tag == "th", text))
            c += cs
    return out


def tables_of(html: str) -> list[Node]:
    return [n for n in parse_html(html).iter() if n.tag == "table"]


def all_table_cells(html: str) -> list[tuple[int, int, int, bool, str]]:
    return [(t, r, c, h, x) for t, table in enumerate(tables_of(html)) for (r, c, h, x) in table_grid(table)]


def _as_int(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip()
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def group_tables(html: str, marker: str = "wikitable", wanted=("Pos", "Team", "Pts")):
    """(group_label, pos, team, pts) for body rows of each table whose class holds ``marker``."""
    out = []
    standings = [t for t in tables_of(html) if marker in t.classes()]
    for i, table in enumerate(standings):
        label = f"Group {chr(ord('A') + i)}"
        cells = table_grid(table)
        header = {x: c for (r, c, h, x) in cells if h}
        body_rows: dict[int, dict[int, str]] = {}
        for r, row in enumerate(_rows_of(table)):
            if any(isinstance(x, Node) and x.tag == "td" for x in row.children):
                body_rows[r] = {}
        for r, c, _h, x in cells:
            if r in body_rows:
                body_rows[r].setdefault(c, x)
        cols = [header.get(w) for w in wanted]
        for r in sorted(body_rows):
            vals = [body_rows[r].get(c) if c is not None else None for c in cols]
            out.append((label, _as_int(vals[0]), vals[1], _as_int(vals[2])))
    return out


def tables_holding(html: str, words: str) -> list[tuple[list[str], str | None]]:
    """(texts of the first row's cells, text of the first cell with ``words``) per table whose text holds them.

    Of nested tables only the innermost counts. A cell is listed once, whatever it spans.
    """
    held = [t for t in tables_of(html) if words in t.text()]
    outer = set()
    for table in held:
        above = table.parent
        while above is not None:
            outer.add(id(above))
            above = above.parent
    out = []
    for table in held:
        if id(table) not in outer:
            rows = [[c.text() for c in row.children if isinstance(c, Node) and c.tag in ("td", "th")] for row in _rows_of(table)]
            out.append((rows[0] if rows else [], next((text for row in rows for text in row if words in text), None)))
    return out


def records(html: str, tag: str, class_name: str | None, fields: dict[str, tuple[str, str | None]]) -> list[list[str | None]]:
    """One list of values per ``tag`` element with a class: for each field the first such element's text or attribute."""
    out = []
    for node in parse_html(html).iter():
        if node.tag == tag and (class_name is None or class_name in node.classes()):
            found = [(node.find_first(inner), attribute) for inner, attribute in fields.values()]
            out.append([one and (one.text() if attribute is None else one.attrs.get(attribute)) for one, attribute in found])
    return out
