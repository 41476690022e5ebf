"""The visible text of web pages, laid out as a browser would show it in a text window.

A page's tags are read into a tree first, with the end tags that HTML lets authors leave out
put in. The tree is then rendered: hidden elements are left out, blocks stand on lines of
their own with an empty line around paragraphs and headings, list items have their bullet or
number, and the cells of a table are padded so that columns line up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel.sources.tables import read_table

#: Cells are padded up to this width; longer ones push the rest of their row aside.
PADDED_WIDTH = 40
#: Tables within tables beyond this depth are laid out as plain blocks.
TABLE_DEPTH = 20

# A tag without an end takes the rest of the page, as in a browser. Nothing here is tried in two ways.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<attributes>(?>[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
HIDDEN_STYLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title".split())
UNSEEN = frozenset("head script style template noscript title datalist iframe object canvas audio video svg math select".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote ul ol dl table pre figure hr fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body div article section nav header footer aside main address li dt dd form figcaption details summary "
    "tr caption thead tbody tfoot option legend center".split()
)
#: What can stand in a page's head; anything else ends it.
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
CELLS = frozenset(["td", "th"])
ROW_GROUPS = frozenset("thead tbody tfoot caption".split())
#: Elements that a new element ends, and those beyond which it does not look for them.
_PARAGRAPH_ENDERS = (BLOCKS - CELLS - ROW_GROUPS - {"tr", "option"}) | {"table"}
IMPLIED_ENDS: dict[str, tuple[frozenset, frozenset]] = {
    **{name: (frozenset(["p"]), frozenset(["table", "td", "th", "button"])) for name in _PARAGRAPH_ENDERS},
    "body": (frozenset(["p", "head"]), frozenset(["table", "td", "th", "button", "template"])),
    "li": (frozenset(["li"]), frozenset(["ul", "ol"])),
    **{name: (frozenset(["dt", "dd"]), frozenset(["dl"])) for name in ("dt", "dd")},
    **{name: (CELLS, frozenset(["table"])) for name in CELLS},
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    **{name: (ROW_GROUPS, frozenset(["table"])) for name in ROW_GROUPS},
    "option": (frozenset(["option"]), frozenset(["select"])),
}


class Element:
    __slots__ = ("name", "attributes", "children")

    def __init__(self, name: str, attributes: dict[str, str]):
        self.name, self.attributes, self.children = name, attributes, []

    def visible(self) -> bool:
        own = self.attributes
        return self.name not in UNSEEN and "hidden" not in own and not HIDDEN_STYLE.search(own.get("style", ""))


def parse(html: str) -> Element:
    """The element tree of a page. End tags without a start are ignored; open elements end with the page."""
    root = Element("html", {})
    path = [root]
    at = 0
    while at < len(html):
        match = MARKUP.search(html, at)
        text = html[at : match.start()] if match else html[at:]
        if text:
            text = unescape(text)
            if path[-1].name == "head" and SPACES.sub("", text):
                path.pop()
            path[-1].children.append(text)
        if not match:
            break
        at = match.end()
        if not match["name"]:
            continue
        name = match["name"].lower()
        if match["end"]:
            places = [i for i in range(len(path) - 1, 0, -1) if path[i].name == name][:1]
            if places and not (name not in ("table", "body", "html") and any(e.name == "table" for e in path[places[0] + 1 :])):
                del path[places[0] :]
            continue
        if path[-1].name == "head" and name not in HEAD_CONTENT:
            path.pop()
        ended, limits = IMPLIED_ENDS.get(name, ((), ()))
        if ended:
            for i in range(len(path) - 1, 0, -1):
                if path[i].name in limits:
                    break
                if path[i].name in ended:
                    del path[i:]
                    break
        attributes = {}
        if match["attributes"].strip(" /"):
            attributes = {k.lower(): unescape(v.strip("\"'")) for k, v in ATTRIBUTE.findall(match["attributes"])}
        element = Element(name, attributes)
        path[-1].children.append(element)
        if name in RAW:
            close = re.compile(rf"</{name}\s*/?>", re.IGNORECASE).search(html, at)
            content = html[at : close.start()] if close else html[at:]
            element.children.append(content if name in ("script", "style") else unescape(content))
            at = close.end() if close else len(html)
        elif name not in VOID:
            path.append(element)
    return root


class _Page:
    """Text under construction; breaks and spaces are only written once something follows."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.margin = 0, False, ""

    def line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str) -> None:
        if self.breaks:
            if self.parts:
                self.parts.append("\n" * self.breaks)
            self.parts.append(self.margin)
        elif not self.parts:
            self.parts.append(self.margin)
        elif self.space:
            self.parts.append(" ")
        self.breaks, self.space = 0, False
        self.parts.append(text)

    def flow(self, text: str) -> None:
        """Running text: white space counts as one space, and as none next to a break."""
        words = SPACES.sub(" ", text)
        inner = words.strip(" ")
        self.space |= words.startswith(" ") and not self.breaks
        if inner:
            self.write(inner)
            self.space = words.endswith(" ")


def _rows(table: Element) -> Iterator[list[Element]]:
    """The cells of each visible row, in order."""
    waiting = [table]
    while waiting:
        element = waiting.pop()
        if element.name == "tr":
            yield [c for c in element.children if isinstance(c, Element) and c.name in CELLS and c.visible()]
        elif element is table or element.name in ROW_GROUPS:
            waiting.extend(c for c in reversed(element.children) if isinstance(c, Element) and c.visible())


def _table(table: Element, depth: int) -> list[str]:
    rows = [[SPACES.sub(" ", render(cell, depth + 1)) for cell in row] for row in _rows(table)]
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        widths[: len(row)] = [max(w, min(len(c), PADDED_WIDTH)) for w, c in zip(widths, row)]
    return ["  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in rows]


def _is_grid(table: Element) -> bool:
    """Whether all of a table's text lies in cells, so that it can be laid out by rows."""
    waiting, found = [table], False
    while waiting:
        for child in waiting.pop().children:
            if isinstance(child, str):
                if child.strip():
                    return False
            elif child.name in CELLS:
                found = True
            elif child.name == "tr" or child.name in ROW_GROUPS - {"caption"}:
                waiting.append(child)
            elif child.visible() and child.name not in ("colgroup", "col"):
                return False
    return found


def render(root: Element, depth: int = 0) -> str:
    """The visible text below an element."""
    page = _Page()
    lists: list[list] = []  # of each open list: the next number (0: bullets) and the margin outside it
    waiting: list[tuple] = [(child, False) for child in reversed(root.children)]
    verbatim = 0
    while waiting:
        node, leaving = waiting.pop()
        if isinstance(node, str):
            if verbatim and node.strip("\n"):
                for number, line in enumerate(node.strip("\n").split("\n")):
                    if number:
                        page.line(1)
                    page.write(line)
            else:
                page.flow(node)
            continue
        name = node.name
        if leaving:
            if name in ("ul", "ol") and lists:
                page.margin = lists.pop()[1]
            verbatim -= name == "pre"
            page.line(2 if name in SPACED and not (name in ("ul", "ol") and lists) else 1)
            continue
        if not node.visible():
            continue
        if name == "br":
            page.line(page.breaks + 1 if page.breaks < 2 else 2)
        elif name == "img" and node.attributes.get("alt", "").strip():
            page.flow(node.attributes["alt"])
        elif name == "table" and depth < TABLE_DEPTH and _is_grid(node):
            page.line(2)
            for line in _table(node, depth):
                if line:
                    page.write(line)
                    page.line(1)
            page.line(2)
        else:
            if name in BLOCKS:
                page.line(2 if name in SPACED and not (name in ("ul", "ol") and lists) else 1)
                waiting.append((node, True))
                verbatim += name == "pre"
            elif name in CELLS:
                page.space = True
            if name in ("ul", "ol"):
                lists.append([int(name == "ol"), page.margin])
                page.margin += "  " if len(lists) > 1 else ""
            elif name == "li":
                number = lists[-1][0] if lists else 0
                page.write(f"{number}. " if number else "- ")
                if number:
                    lists[-1][0] += 1
            waiting.extend((child, False) for child in reversed(node.children))
    return "".join(page.parts)


def page_text(html: str | None) -> str | None:
    """The visible text of a page (None for None)."""
    return None if html is None else render(parse(html))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names[:-1])}
        texts = [page_text(html) for html in batch.column(batch.num_columns - 1).to_pylist()]
        yield pa.record_batch(kept | {"text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the visible ``text`` of every page in place of the column ``html``.

    A NULL page has a NULL text, a page without visible text an empty one. Broken markup is
    read as far as it makes sense and never fails. A column already named ``text`` is replaced.
    """
    source = pages.select(*[c for c in pages.columns if c not in (html, "text")], F.col(html).alias("_page"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.drop("_page").schema]
    return source.mapInArrow(_extract, ", ".join([*fields, "text string"]))


def web_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every web page: ``page_id, url, text``."""
    return extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
