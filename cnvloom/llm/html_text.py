"""Visible text of web pages, laid out as a browser would show it.

A page becomes a tree with the tags that HTML leaves out put back. Each element is laid
out when it closes: hidden ones vanish, inline ones flow on, blocks stand on lines of their
own with a blank line where browsers leave a margin, list items get their mark or number,
and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.S)
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)
#: The most columns and rows that browsers let a cell span.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+)))?")
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript title iframe object svg canvas audio video datalist".split())
RAW = set("script style textarea title iframe".split())
#: End tags that reach from a cell to its table.
TABLE_PARTS = set("table caption thead tbody tfoot tr td th".split())
#: What may stand in a head; all else ends it.
IN_HEAD = set("head base basefont bgsound link meta title noscript noframes style script template".split())
#: Blocks with a margin, and those without.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCK = SPACED | set("html body div article section nav header footer main aside address form fieldset li dt dd tr caption figcaption center details summary option".split())
#: A start tag closes these open elements, if they lie above the nearest of the limits.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "tbody": ({"tr", "td", "th", "thead", "tbody", "caption"}, {"table"}), "body": ({"head"}, set())}
CLOSES |= {"thead": CLOSES["tbody"], "tfoot": CLOSES["tbody"]} | {t: ({"p"}, {"td", "th", "li", "table", "div"}) for t in BLOCK - {"li", "dt", "dd", "tr", "body", "html", "option"}}
CLOSES["option"] = ({"option"}, {"select"})


class _Element:
    """An open element; ``parts`` holds text, finished blocks and the parts of closed inline elements.

    Nothing in a ``hidden`` element shows; what stands in one that is only ``unseen`` may.
    ``number`` is that of a numbered list's item, or of the last item of a list.
    """

    __slots__ = ("tag", "hidden", "unseen", "parts", "rows", "number", "span")

    def __init__(self, tag: str, hidden: bool, unseen: bool = False, number: int | None = None, span: tuple[int, int] = (1, 1)):
        self.tag, self.hidden, self.unseen, self.number, self.span = tag, hidden, unseen, number, span
        self.parts, self.rows = [], []


def _flat(parts: list) -> Iterator:
    stack = [iter(parts)]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
        elif isinstance(part, list):
            stack.append(iter(part))
        else:
            yield part


def _flow(parts: list, keep_space: bool = False) -> str:
    """Lines of an element: runs of text, and blocks ``(text, margin)`` between them."""
    out, run, gap = [], [], 0

    def put(text: str, margin: int) -> None:
        nonlocal gap
        if text:
            out.append("\n" * (1 + max(gap, margin)) if out else "")
            out.append(text)
            gap = margin

    def end_run() -> None:
        text = "".join(run)
        run.clear()
        put(text.strip("\n") if keep_space else "\n".join(" ".join(line.split()) for line in text.split("\r")).strip("\n"), 0)

    for part in _flat(parts):
        if isinstance(part, str):
            run.append(part)
        else:
            end_run()
            put(*part)
    end_run()
    return "".join(out)


def _table(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of cells ``(text, columns, rows)`` aligned; a cell of several lines takes several lines.

    A cell over several columns widens the last of them if its text needs that; below a
    cell over several rows its columns stay empty.
    """
    placed, busy = [], {}
    for row in rows:
        cells, c, below = [], 0, {k: n - 1 for k, n in busy.items() if n > 1}
        for text, across, down in row:
            while c in busy:
                c += 1
            cells.append((c, c + across, text.split("\n")))
            below |= {k: down - 1 for k in range(c, c + across) if down > 1}
            c += across
        placed.append(cells)
        busy = below
    width: dict[int, int] = {}
    for first, end, text in sorted((cell for cells in placed for cell in cells), key=lambda x: (x[1] - x[0], x[0])):
        before = sum(width.get(k, 0) + 2 for k in range(first, end - 1))
        width[end - 1] = max(width.get(end - 1, 0), max(map(len, text)) - before)
    starts = [0]
    for k in range(max(width, default=0)):
        starts.append(starts[-1] + width.get(k, 0) + 2)
    lines = []
    for cells in placed:
        for k in range(max((len(text) for _, _, text in cells), default=0)):
            line = ""
            for first, _, text in cells:
                line = line.ljust(starts[first]) + (text[k] if k < len(text) else "")
            lines.append(line.rstrip())
    return "\n".join(lines)


def _close(stack: list[_Element]) -> None:
    own = stack.pop()
    above = stack[-1]
    if own.hidden:
        return
    if own.tag in ("td", "th"):
        row = next((e for e in reversed(stack) if e.tag in ("tr", "table")), None)
        if row is not None:
            row.rows.append((_flow(own.parts), *own.span))
            return
    if own.tag == "tr":
        table = next((e for e in reversed(stack) if e.tag == "table"), None)
        if table is not None:
            if own.rows:
                table.rows.append(own.rows)
            table.parts.append(own.parts)
            return
        if own.rows:
            above.parts.append((_flow([own.parts, (_table([own.rows]), 0)]), 0))
            return
    if own.tag == "table":
        # Cells outside any row stand in rows of their own.
        rows = [row if isinstance(row, list) else [row] for row in own.rows]
        above.parts.append((_flow([own.parts, (_table(rows), 0)]), 1))
    elif own.tag == "li":
        mark = "- " if own.number is None else f"{own.number}. "
        text = _flow(own.parts)
        above.parts.append((mark + re.sub(r"\n(?!\n)", "\n" + " " * len(mark), text) if text else "", 0))
    elif own.tag in BLOCK:
        above.parts.append((_flow(own.parts, own.tag == "pre"), int(own.tag in SPACED)))
    else:
        above.parts.append(own.parts)


def _opened(stack: list[_Element], name: str) -> int:
    """Depth of the element that an end tag closes, or 0; it reaches out of neither its cell nor its table."""
    for k in range(len(stack) - 1, 0, -1):
        tag = stack[k].tag
        if tag == name:
            return k
        if tag == "table" or tag in ("td", "th", "caption") and name not in TABLE_PARTS and any(e.tag == "table" for e in stack[:k]):
            return 0
    return 0


def _whole(text: str | None, least: int, most: int, otherwise: int | None) -> int | None:
    """An attribute's whole number within its limits."""
    found = re.match(r"\s*([+-]?\d{1,9})", text or "")
    return min(max(int(found[1]), least), most) if found else otherwise


def page_text(page: str) -> str:
    """All visible text of a page."""
    stack, at = [_Element("", False)], 0
    while True:
        tag = TAG.search(page, at)
        text = page[at:tag.start()] if tag else page[at:]
        if stack[-1].tag == "head" and unescape(text).strip(" \t\n\r\f"):
            _close(stack)
        if text and not (stack[-1].hidden or stack[-1].unseen):
            stack[-1].parts.append(unescape(text).replace("\r", " "))
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if stack[-1].tag == "head" and name and not tag[1] and name not in IN_HEAD:
            _close(stack)
        if tag[1]:
            depth = _opened(stack, name)
            while depth and len(stack) > depth:
                _close(stack)
        elif name == "br":
            if not (stack[-1].hidden or stack[-1].unseen):
                stack[-1].parts.append("\r")
        elif name and name not in VOID:
            ends, limits = CLOSES.get(name, ((), ()))
            depth = 0
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in limits:
                    break
                depth = k if stack[k].tag in ends else depth
            while depth and len(stack) > depth:
                _close(stack)
            given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(tag[3])} if tag[3] else {}
            style = given.get("style", "")
            hidden = stack[-1].hidden or name in HIDDEN or "hidden" in given or bool(NOT_SHOWN.search(style))
            seen = VISIBILITY.search(style)
            unseen = seen[1].lower() in ("hidden", "collapse") if seen else stack[-1].unseen
            number, most = None, 10 ** 9
            if name == "ol":
                number = _whole(given.get("start"), -most, most, 1) - 1
            elif name == "li" and (around := next((e for e in reversed(stack) if e.tag in ("ol", "ul")), None)) and around.tag == "ol":
                number = around.number = _whole(given.get("value"), -most, most, around.number + 1)
            if name in RAW:
                end = re.compile(f"</{name}\\b[^>]*>", re.I).search(page, at)
                if name == "textarea" and not (hidden or unseen):
                    typed = unescape(page[at:end.start() if end else len(page)])
                    stack[-1].parts.append(typed.replace("\r\n", "\n").removeprefix("\n").replace("\n", "\r"))
                at = end.end() if end else len(page)
            else:
                # A slash at the end of a tag means nothing: the element stays open.
                span = (_whole(given.get("colspan"), 1, MOST_COLUMNS, 1), _whole(given.get("rowspan"), 1, MOST_ROWS, 1))
                stack.append(_Element(name, hidden, unseen, number, span))
    while len(stack) > 1:
        _close(stack)
    return _flow(stack[0].parts)


def visible_text(html: Column) -> Column:
    """Laid-out text of each page; null for a null page, empty for one without visible text."""
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([None if page is None else page_text(page) for page in column.to_pylist()], pa.string())

    extract.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(extract, "string")(html)


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, text`` of every row of ``pages``."""
    return pages.select(F.col(id_col).alias("page_id"), visible_text(F.col(html_col)).alias("text"))
