"""The visible text of web pages, laid out as plain text.

A tree builder closes what HTML lets authors leave open (paragraphs, list items, table
rows and cells, options), then the tree is rendered: what a reader would not see is
skipped, blocks stand apart, list items carry their marks, and table cells are aligned
in columns.

What hides text are the attribute ``hidden``, the styles ``display`` and ``visibility``,
and rules of the page's own style sheets for tags, classes and ids.  Rules that depend on
other elements, on a state or on the medium are not applied.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.wordhash import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())    # others end it
UNSEEN = frozenset("head script style template noscript title iframe object audio video canvas svg datalist".split())
RAW = frozenset("script style textarea title iframe noscript xmp".split())
# Blocks and the blank lines around them; the others only begin a new line.
APART = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure article section".split())
BLOCKS = APART | frozenset("html body div main header footer nav aside address form fieldset legend details summary li dt dd "
                           "figcaption hr center caption option select dialog search hgroup menu".split())
# What an opening tag closes, as long as none of the tags in the second set stands between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}), "dd": ({"dt", "dd"}, {"dl", "table"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
_IN_P = ({"p"}, {"table", "td", "th", "button", "li", "dd", "div", "section", "article", "blockquote"})
# In a tag, quotes enclose a value right after "=" only.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([A-Za-z][^\s/<>]*+)"""
                    r"""((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>"'][^\s<>]*+)?+)*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?+""")
_NUMBER = re.compile(r"\s*([+-]?\d{1,9})(?!\d)")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_MAY_HIDE = re.compile("hidden|style", re.I)
_SELECTOR = re.compile(r"([A-Za-z][\w-]*+|\*)?((?:[.#][\w-]++)*+)")
_SEEN = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
WIDE = 40       # longer cells don't widen their column
INDENT = "  "
HELD = 200      # columns that cells of earlier rows may take; further cells take their own row only
BLANKS = 50     # a table with so many times more blanks than text is not aligned
DEEPEST = 20    # lists nested deeper are indented no further


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []


def build(page: str) -> tuple[Node, str]:
    """The tree of a page and its style sheets; end tags without a start are ignored, open elements end with it."""
    root, styles = Node("html"), []
    stack, open_, at = [root], Counter(), 0

    def close(depth: int) -> None:
        open_.subtract(n.tag for n in stack[depth:])
        del stack[depth:]

    def add_text(text: str) -> None:
        if stack[-1].tag == "head" and text.strip():
            close(len(stack) - 1)
        stack[-1].children.append(text)

    while at < len(page):
        m = _TOKEN.search(page, at)
        if not m:
            add_text(page[at:])
            break
        if m.start() > at:
            add_text(page[at:m.start()])
        at = m.end()
        tag = m[2] and m[2].lower()
        if not tag:
            continue
        if m[1]:
            for depth in range(len(stack) - 1, 0, -1) if open_[tag] else ():
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if stack[depth].tag in ("td", "th", "table") and tag not in ("tr", "table", "tbody", "thead", "tfoot"):
                    break
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            close(len(stack) - 1)
        closed, barrier = CLOSES.get(tag) or (_IN_P if tag in BLOCKS else (None, None))
        if closed and any(open_[t] for t in closed):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in barrier:
                    break
                if stack[depth].tag in closed:
                    close(depth)
        node = Node(tag, m[3])
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            stop = end.start() if end else len(page)
            node.children.append(page[at:stop])
            at = end.end() if end else len(page)
            if tag == "style":
                styles += node.children
        elif tag not in VOID:
            stack.append(node)
            open_[tag] += 1
    return root, "\n".join(styles)


class Sheet:
    """Lines of text under way: a page, or a cell of a table."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.mark = ""
        self.indent = 0
        self.gap = False

    def write(self, text: str) -> None:
        self.line.append(text)

    def end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line = []
        if text:
            self._put(text)

    def _put(self, text: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(INDENT * min(max(self.indent - 1, 0), DEEPEST) + (self.mark or INDENT * (self.indent > 0)) + text)
        self.mark = ""

    def as_is(self, text: str) -> None:
        """Lines whose spaces count."""
        self.end_line()
        for line in text.strip("\n").split("\n"):
            if line.strip():
                self._put(line.rstrip())
            else:
                self.gap = True

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


class Table:
    """Cells by row and column; a cell that spans rows or columns keeps the others out of its place."""

    def __init__(self):
        self.rows: list[dict[int, str]] = []
        self.widths: dict[int, int] = {}
        self.held: dict[int, int] = {}      # rows that a column is still taken for
        self.taken: dict[int, int] = {}
        self.next = 0

    def start_row(self) -> None:
        self.taken, self.next = self.held, 0
        self.held = {column: n - 1 for column, n in self.held.items() if n > 1}
        self.rows.append({})

    def add(self, cell: str, columns: int, rows: int) -> None:
        while self.next in self.taken:
            self.next += 1
        if cell:
            self.rows[-1][self.next] = cell
            fits = columns == 1 and len(cell) <= WIDE
            self.widths[self.next] = max(self.widths.get(self.next, 0), len(cell) * fits)
        if rows > 1 and len(self.held) + columns <= HELD:
            self.held |= dict.fromkeys(range(self.next, self.next + columns), rows - 1)
        self.next += columns

    def text(self) -> str:
        """The rows with their columns aligned.  After a cell that reaches into the next one's
        column the row goes on below, and so it does after each cell of a table that would be mostly blanks."""
        starts, start = {}, 0
        for column in sorted(self.widths):
            starts[column] = start
            start += self.widths[column] + 2
        if sum(starts[max(row)] for row in self.rows if row) > BLANKS * sum(len(cell) for row in self.rows for cell in row.values()):
            starts = dict.fromkeys(starts, 0)
        lines = []
        for row in self.rows:
            line = ""
            for column, cell in row.items():
                if line and len(line) + 2 > starts[column]:
                    lines.append(line)
                    line = ""
                line = line.ljust(starts[column]) + cell
            lines.append(line)
        return "\n".join(lines)


def attributes_of(node: Node) -> dict[str, str]:
    """An element's attributes; of those named twice, the first counts."""
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(node.attributes):
        values.setdefault(name.lower(), html.unescape("".join(value)))
    return values


def _number(node: Node, name: str, default: int) -> int:
    m = _NUMBER.match(attributes_of(node).get(name, "")) if node.attributes else None
    return int(m[1]) if m else default


def _span(node: Node, name: str, most: int) -> int:
    """The columns or rows that a cell takes; no rows (0) stands for all that follow."""
    n = _number(node, name, 1)
    return most if n == 0 and name == "rowspan" else min(max(n, 1), most)


class Styles:
    """What decides whether an element is seen: its own attributes and the page's rules."""

    def __init__(self, sheet: str):
        self.rules: dict[str, list[tuple]] = {}     # by the last part of their selector
        pieces, depth, selectors = re.split(r"([{}])", _COMMENT.sub("", sheet)), 0, ""
        for order, (text, brace) in enumerate(zip(pieces[::2], pieces[1::2] + ["}"])):
            depth += 1 if brace == "{" else -(depth > 0)
            if brace == "{" and depth == 1:
                selectors = text.rsplit(";", 1)[-1]
            found = _SEEN.findall(text) if brace == "}" and depth == 0 else None
            if not found:
                continue
            for selector in selectors.split(","):
                simple = _SELECTOR.fullmatch(selector.strip())
                if simple and simple[0]:
                    parts = re.findall(r"[.#][\w-]+", simple[2])
                    tag = [simple[1].lower()] if simple[1] and simple[1] != "*" else []
                    rank = (simple[2].count("#"), simple[2].count("."), len(tag), order)
                    self.rules.setdefault((tag + parts or ["*"])[-1], []).append((rank, {*tag, *parts}, found))

    def of(self, node: Node) -> dict[str, str]:
        """The element's ``display`` and ``visibility``, as far as anything sets them."""
        if not self.rules and not _MAY_HIDE.search(node.attributes):
            return {}
        values = attributes_of(node)
        names = {"*", node.tag, *("." + c for c in values.get("class", "").split()), "#" + values.get("id", "")}
        rules = sorted((rule for name in names for rule in self.rules.get(name, ()) if rule[1] <= names), key=lambda rule: rule[0])
        declared = [d for *_, found in rules for d in found] + _SEEN.findall(values.get("style", ""))
        out = {"display": "none"} if "hidden" in values else {}
        for name, value, _ in sorted(declared, key=lambda d: bool(d[2])):
            out[name.lower()] = value.lower()
        return out


def render(root: Node, styles: Styles) -> str:
    """Lay a tree out as text, without recursion, so that deep nesting is no trouble."""
    sheets, tables, lists = [Sheet()], [], []
    work: list[tuple[Node | str, bool]] = [(root, True)]
    plain, seen = 0, [True]
    while work:
        node, opens = work.pop()
        sheet = sheets[-1]
        if isinstance(node, str):
            if not seen[-1]:
                continue
            text = html.unescape(node)
            if plain:
                sheet.as_is(text)
            else:
                sheet.write(text)
            continue
        tag = node.tag
        if opens:
            style = {} if tag in UNSEEN else styles.of(node)
            if tag in UNSEEN or style.get("display") == "none":
                continue
            if tag == "br":
                sheet.end_line()
                continue
            if tag == "img":
                continue
            if tag in BLOCKS:
                sheet.end_line()
                sheet.gap |= tag in APART and not lists
            if tag in ("ul", "ol", "menu"):
                lists.append(_number(node, "start", 1) if tag == "ol" else None)
                sheet.indent += 1
            elif tag == "li":
                if lists and lists[-1] is not None:
                    number = _number(node, "value", lists[-1])
                    sheet.mark, lists[-1] = f"{number}. ", number + 1
                else:
                    sheet.mark = "- "
            elif tag == "pre":
                plain += 1
            elif tag == "table":
                tables.append(Table())
            elif tag == "tr" and tables:
                tables[-1].start_row()
            elif tag in ("thead", "tbody", "tfoot") and tables:
                tables[-1].held = {}
            elif tag in ("td", "th") and tables:
                if not tables[-1].rows:
                    tables[-1].start_row()
                sheets.append(Sheet())
            visibility = style.get("visibility", "inherit")
            seen.append(seen[-1] if visibility in ("inherit", "unset") else visibility not in ("hidden", "collapse"))
            work.append((node, False))
            work += [(child, True) for child in reversed(node.children)]
            continue
        seen.pop()
        if tag in ("td", "th") and tables:
            cell = " ".join(sheets.pop().text().split())
            tables[-1].add(cell, _span(node, "colspan", 1000), _span(node, "rowspan", 65534))
        elif tag == "table":
            sheet.as_is(tables.pop().text())
        elif tag == "pre":
            plain -= 1
        if tag in BLOCKS:
            sheet.end_line()
            if tag in ("ul", "ol", "menu"):
                lists.pop()
                sheet.indent -= 1
            if tag == "li":
                sheet.mark = ""
            sheet.gap |= tag in APART and not lists
    return sheets[0].text()


def page_text(page: str | None) -> str:
    if not page:
        return ""
    root, styles = build(page)
    return render(root, Styles(styles))


def extract_text(pages: DataFrame, *keep_columns: str) -> DataFrame:
    """The visible text of each whole page.

    ``pages`` needs ``page_id`` and ``html``.  Returns ``page_id``, the columns named in
    ``keep_columns`` and ``text``.  A null or empty page, or one without visible text,
    gives an empty text.
    """
    columns = ["page_id", *keep_columns]
    frame = pages.select(*columns, "html")

    def run(batches):
        for whole in batches:
            for batch in slices(whole, "html"):
                texts = [page_text(p) for p in batch.column("html").to_pylist()]
                yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(texts, pa.string())], [*columns, "text"])

    schema = ", ".join(f"`{c}` {frame.schema[c].dataType.simpleString()}" for c in columns)
    return frame.mapInArrow(run, f"{schema}, text string")
