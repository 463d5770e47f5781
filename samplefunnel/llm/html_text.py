"""The visible text of web pages, laid out roughly as a browser shows it.

A tree builder keeps the stack of open elements, closes those whose end tags are
implied, and folds each element into text as it closes. Blocks stand on lines of
their own, list items keep their markers and indents, and table cells line up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
SPACES = re.compile(r"[ \t\n\r\f]+")
STYLE_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
#: Elements inside more others than this are laid out as part of them, if they show.
MAX_DEPTH = 512
MAX_PADDING = 40

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown.
UNSEEN = set("head title script style template noscript datalist iframe noembed noframes audio video canvas object rp".split())
#: Elements whose content has no tags.
RAW = set("script style title textarea iframe noembed noframes xmp".split())
#: Blank lines asked for around a block: 1 begins a new line, 2 leaves one empty.
BLOCKS = dict.fromkeys("""address article aside body details dd div dt fieldset figcaption footer form header hgroup
    html legend li main nav option search section summary caption center""".split(), 1) | dict.fromkeys(
    "blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 2)
#: What a start tag closes if it is open, and the elements that the search doesn't leave.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "option": ({"option"}, {"select", "datalist"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
          "tr": ({"tr"}, {"table"})} | dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr"}, {"table"}))
CLOSES_P = set(BLOCKS) - {"body", "html", "option", "legend", "caption", "li", "dd", "dt"}
CELLS = {"td", "th", "caption"}


class Flow:
    """Lines of text that grow by runs of words, breaks and finished lines."""

    def __init__(self):
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap, self.indent, self.marker = 0, "", ""

    def text(self, data: str, exact: bool = False) -> None:
        if exact:
            first, *more = data.split("\n")
            self.words.append(first.rstrip("\r").replace(" ", "\xa0"))
            for line in more:
                self.line_break()
                self.words.append(line.rstrip("\r").replace(" ", "\xa0"))
        else:
            self.words.append(data)

    def end_line(self) -> bool:
        line = SPACES.sub(" ", "".join(self.words)).strip(" ")
        self.words = []
        if line:
            self.place([f"{self.marker}{line}" if self.marker else line], bool(self.marker))
        return bool(line)

    def place(self, lines: list[str], marked: bool = False) -> None:
        """Add finished lines after the gap that is due."""
        if self.lines:
            self.lines += [""] * (self.gap - 1)
        indent = self.indent[:-len(self.marker)] if marked else self.indent
        self.lines += [indent + line.replace("\xa0", " ") for line in lines]
        self.gap, self.marker = 1, ""

    def block(self, gap: int) -> None:
        self.end_line()
        self.gap = max(self.gap, gap)

    def line_break(self) -> None:
        if not self.end_line():
            self.gap += 1

    def finish(self) -> list[str]:
        self.end_line()
        return self.lines


class Element:
    """An open element: where its text goes, whether it shows, and its list or table."""

    def __init__(self, tag: str, flow: Flow, shown: bool = True, visible: bool = True, exact: bool = False):
        self.tag, self.flow, self.shown, self.visible, self.exact = tag, flow, shown, visible, exact
        self.indent = flow.indent
        self.number: int | None = None
        self.rows: list[list[tuple[list[str], int]]] = []
        self.below: dict[int, int] = {}
        self.span = (1, 1)


def lay_out(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Rows of cells (lines and columns spanned) as lines with their columns aligned.

    Text over ``MAX_PADDING`` characters doesn't widen its column for other rows.
    """
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for lines, span in row:
            if span == 1:
                widths[column] = max(widths.get(column, 0), min(MAX_PADDING, max(map(len, lines), default=0)))
            column += span
    out = []
    for row in rows:
        for i in range(max((len(lines) for lines, _ in row), default=0)):
            parts, column = [], 0
            for lines, span in row:
                room = sum(widths.get(c, 0) + 2 for c in range(column, column + span)) - 2
                parts.append((lines[i] if i < len(lines) else "").ljust(room))
                column += span
            out.append("  ".join(parts).rstrip())
    return out


class Page:
    """One pass over a page's tags."""

    def __init__(self):
        self.root = Element("", Flow())
        self.open = [self.root]
        self.unseen_rules: set[str] = set()
        self.buried, self.burials = "", 0  # an unseen element too deep to be kept open, and how many of its kind are

    def close(self) -> None:
        """Fold the innermost element into what is around it."""
        e = self.open.pop()
        around = self.open[-1]
        if e.tag in CELLS and e.flow is not around.flow:
            table = next((t for t in reversed(self.open) if t.tag == "table"), None)
            if table and e.shown and e.visible:
                self.add_cell(table, e)
        elif e.shown:
            if e.tag == "table":
                e.flow.block(2)
                lines = lay_out(e.rows)
                if any(lines):
                    e.flow.place(lines)
            if e.tag in BLOCKS:
                e.flow.block(BLOCKS[e.tag] if not (e.tag in ("ul", "ol", "menu") and e.indent) else 1)
                e.flow.indent, e.flow.marker = e.indent, ""

    @staticmethod
    def add_cell(table: Element, cell: Element) -> None:
        if cell.tag == "caption" or not table.rows:
            table.rows.append([])
        row, (columns, rows) = table.rows[-1], cell.span
        at = sum(span for _, span in row)
        while table.below.get(at, 0) > 0:
            table.below[at] -= 1
            row.append(([], 1))
            at += 1
        row.append((cell.flow.finish(), columns))
        if rows > 1:
            table.below.update(dict.fromkeys(range(at, at + columns), rows - 1))

    def close_open(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost of ``tags`` and all inside it, without leaving ``within``."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self.close()
                return
            if self.open[i].tag in within:
                return

    def end(self, tag: str) -> None:
        if self.burials:
            self.burials -= tag == self.buried
        else:
            self.close_open({tag}, set() if tag == "table" or tag in ("body", "html") else CELLS - {tag})

    def start(self, tag: str, raw: str) -> None:
        if self.burials:
            if not (self.buried == "p" and tag in CLOSES_P):
                self.burials += tag == self.buried
                return
            self.burials = 0
        if tag in CLOSES:
            self.close_open(*CLOSES[tag])
        elif tag in CLOSES_P:
            self.close_open({"p"}, CELLS | {"table", "button", "li", "div", "article", "section"})
        if tag == "body":
            self.close_open({"head"}, set())
        around = self.open[-1]
        facts = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(raw)} if raw.strip(" /") else {}
        style = facts.get("style", "").replace(" ", "").lower()
        names = {tag, f"#{facts.get('id')}", *(f".{c}" for c in facts.get("class", "").split())}
        shown = around.shown and not (tag in UNSEEN or "hidden" in facts or "display:none" in style
                                      or tag == "dialog" and "open" not in facts or self.unseen_rules & names)
        visible = (around.visible or "visibility:visible" in style) and "visibility:hidden" not in style
        flow = Flow() if tag in CELLS and any(e.tag == "table" for e in self.open) else around.flow
        e = Element(tag, flow, shown, visible, around.exact or tag in ("pre", "textarea"))
        if shown:
            if tag == "br":
                flow.line_break()
            elif tag in BLOCKS and tag not in CELLS:
                flow.block(BLOCKS[tag] if not (tag in ("ul", "ol", "menu") and flow.indent) else 1)
            if tag == "ol":
                e.number = int(facts["start"]) if facts.get("start", "").isdecimal() else 1
            elif tag == "li" and visible:
                holder = next((x for x in reversed(self.open) if x.tag in ("ul", "ol", "menu")), around)
                flow.marker = "- " if holder.number is None else f"{holder.number}. "
                holder.number = None if holder.number is None else holder.number + 1
                flow.indent += " " * len(flow.marker)
            elif tag == "tr":
                table = next((x for x in reversed(self.open) if x.tag == "table"), None)
                if table:
                    table.rows.append([])
            elif tag in CELLS:
                e.span = tuple(min(1000, max(1, int(n))) if (n := facts.get(k, "1")).isdecimal() and n.isascii() and len(n) < 9 else 1
                               for k in ("colspan", "rowspan"))
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(e)
        elif tag not in VOID and around.shown and not (shown and visible):
            self.buried, self.burials = tag, 1

    def text(self, data: str) -> None:
        e = self.open[-1]
        if e.shown and e.visible and data and not self.burials:
            e.flow.text(unescape(data), e.exact)

    def read(self, html: str) -> str:
        at = 0
        while m := TAG.search(html, at):
            self.text(html[at:m.start()])
            at = m.end()
            tag = (m[2] or "").lower()
            if tag and m[1]:
                self.end(tag)
            elif tag:
                self.start(tag, m[3])
                if tag in RAW:
                    end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
                    stop = end.start() if end else len(html)
                    if tag == "style":
                        for names, rules in STYLE_RULE.findall(html[at:stop]):
                            if "display:none" in rules.replace(" ", "").lower():
                                self.unseen_rules |= {n.strip() for n in names.split(",")}
                    self.text(html[at:stop])
                    at = stop
        self.text(html[at:])
        while len(self.open) > 1:
            self.close()
        return "\n".join(self.root.flow.finish())


def visible_text(html: str | None) -> str | None:
    """The text that a page shows; null for null, empty for a page that shows none."""
    return None if html is None else Page().read(html)


def visible_text_column(html: Column) -> Column:
    """``visible_text`` of each page."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([visible_text(page) for page in pages], dtype="object")

    return texts(html)
