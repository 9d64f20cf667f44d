"""Main text of web pages by composite text density.

The page becomes a tree of elements. Each element's density is its text length
per tag, lowered where much of the text is link text. Summed over the children
of an element, densities single out the one that holds the article: of the
elements at least as dense as the sparsest one on the way from ``body`` to the
densest, the one with the largest sum is taken, and extended to every ancestor
that holds more text as dense as that. Inside it, blocks that are navigation,
notices, adverts, forms or reader comments by their tag, role or class are left
out.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is never text of the page.
_UNSEEN = frozenset(("script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "head",
                     "annotation", "annotation-xml"))
#: Elements that never hold article text.
_FURNITURE = frozenset(("nav", "aside", "footer", "form", "button", "select", "textarea", "menu", "dialog"))
#: Elements without content or end tag.
_VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track",
                   "wbr"))
#: Elements that start and end a block of text.
_BLOCK = frozenset((
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
    "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul"))
#: A start tag on the left ends an open element named on the right.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",), "tbody": ("td", "th", "tr", "thead"), "body": ("head",)}
#: Words in class, id or role that mark a block as page furniture.
_MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|gdpr|"
    r"login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|"
    r"respond|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Parts of a class or id that tell what the page's layout has or lacks: ``with-sidebar``, ``no-comments``, ``nav-open``.
_MODIFIER = re.compile(
    r"(?:^|(?<=[\s_-]))(?:with|without|has|have|no|hide|show)[_-]+\S+|"
    r"(?<!\S)\S+[_-](?:open|opened|closed|collapsed|expanded|enabled|disabled|on|off)(?!\S)", re.I)
#: Page parts whose name also stands in names of the layout around the article, such as ``page-sidebar-left``.
_LAYOUT = re.compile(
    r"[^\s_-][_-]+(?:banner|footer|masthead|menu|nav|navbar|navigation|sidebar|toolbar|widget)(?:$|[\s_-])|"
    r"(?:^|[\s_-])(?:banner|footer|masthead|menu|nav|navbar|navigation|sidebar|toolbar|widget)[_-]+[^\s_-]", re.I)
_PIECE = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|"
    r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
#: Words that, beside one of those above, still name page furniture: ``comments-area``, ``ad-slot-3``.
_PLACES = frozenset(("area", "bar", "block", "bottom", "box", "btn", "button", "buttons", "container", "content", "footer",
                     "form", "global", "header", "icons", "inner", "left", "link", "links", "list", "main", "outer", "page",
                     "panel", "post", "posts", "primary", "right", "secondary", "section", "site", "slot", "text", "title",
                     "top", "unit", "wrap", "wrapper"))
#: Marks that a paragraph can also carry for its subject.
_SUBJECTS = re.compile(r"(?:banner|menu|modal|nav|navigation|related|replies|respond|share|sharing|skip|social|toolbar|widget)", re.I)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)


class _Element:
    __slots__ = ("children", "chars", "density", "doubtful", "furniture", "link_chars", "links", "marks", "name", "parent", "tags")

    def __init__(self, name: str, parent: _Element | None, furniture: bool = False, marks: str = ""):
        self.name, self.parent, self.furniture, self.marks = name, parent, furniture or bool(marks), marks
        self.doubtful = bool(marks) and not any(_names_furniture(n, name) for n in marks.split())
        self.children: list[_Element | str] = []
        self.chars = self.link_chars = self.tags = self.links = 0
        self.density = 0.0


def _attributes(tag: str) -> dict[str, str]:
    """Attribute values by lower-case name; empty for an attribute without a value."""
    return {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(tag)} if tag else {}


def _names_furniture(name: str, element: str) -> bool:
    """Whether a class, id or role names nothing but furniture: ``related-posts`` does, ``related-work`` may be a subject."""
    parts = [p for p in re.split(r"[_-]+", name.lower()) if p and not p.isdigit()]
    marks = [p for p in parts if _MARKED.search(p)]
    if element == "p" and all(_SUBJECTS.fullmatch(p) for p in marks):
        return False
    return bool(marks) and all(p in marks or p in _PLACES for p in parts)


def _is_furniture(name: str, attributes: dict[str, str], inside: _Element) -> bool:
    """Whether an element is furniture by its tag, or hidden."""
    if name in _FURNITURE or name == "header" and inside.name not in ("article", "main", "section"):
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    return ("hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
            or bool(_NO_DISPLAY.search(attributes.get("style", ""))))


def _marks(name: str, attributes: dict[str, str]) -> str:
    """The names by which an element is furniture, unless its text shows otherwise."""
    if not attributes or name in ("html", "body", "article", "main"):
        return ""
    names = (attributes.get(a, "") for a in ("class", "id", "role"))
    return " ".join(n for n in names if _MARKED.search(n) and _MARKED.search(_MODIFIER.sub(" ", n)))


def parse(page: str) -> _Element:
    """The page's element tree; unclosed, misnested and cut-off tags are tolerated."""
    root = here = _Element("html", None)
    at = 0
    while piece := _PIECE.search(page, at):
        if piece.start() > at:
            here.children.append(page[at:piece.start()])
        at = max(piece.end(), piece.start() + 1)
        name = (piece[2] or "").lower()
        if not name:
            continue
        if piece[1]:
            open_ = here
            while open_ is not None and open_.name != name:
                open_ = open_.parent
            if open_ is not None and open_.parent is not None:
                here = open_.parent
            continue
        if name in _UNSEEN and name != "head":
            if not piece[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in _BLOCK:
            open_ = here  # a block ends an open paragraph, and inline elements do not hold it open
            while open_.parent is not None and open_.name not in _BLOCK:
                open_ = open_.parent
            if open_.name == "p":
                here = open_.parent
        while here.parent is not None and here.name in _ENDS.get(name, ()):
            here = here.parent
        attributes = _attributes(piece[3])
        fixed = _is_furniture(name, attributes, here)
        child = _Element(name, here, fixed, "" if fixed else _marks(name, attributes))
        here.children.append(child)
        if name not in _VOID and not piece[3].endswith("/"):
            here = child
    if at < len(page):
        here.children.append(page[at:])
    return root


def _elements(root: _Element) -> list[_Element]:
    """All elements, parents before children."""
    found, todo = [], [root]
    while todo:
        element = todo.pop()
        found.append(element)
        todo.extend(c for c in reversed(element.children) if isinstance(c, _Element))
    return found


def _keep_layout(elements: list[_Element]) -> None:
    """Take marked elements that hold article text, or most of the page's, for what they are.

    A name that may as well be a subject (``share-price``) marks furniture only
    where most of the text is links. Marked elements around most of the page's
    unlinked text are its layout. Reader comments and notices can be longer than
    the article, so an element named after them must also hold the main heading,
    or all of the text.
    """
    if not any(e.marks for e in elements):
        return
    text: dict[int, int] = {}
    plain: dict[int, int] = {}  # without links
    headed = set()
    for e in reversed(elements):
        if e.name == "head" or e.furniture and not e.marks:
            text[id(e)] = plain[id(e)] = 0
            continue
        text[id(e)], plain[id(e)] = (sum(len(c.strip()) if isinstance(c, str) else counts[id(c)] for c in e.children)
                                     for counts in (text, plain))
        if e.name == "a":
            plain[id(e)] = 0
        if e.name in ("h1", "main") or id(e) in headed:
            headed.update((id(e), id(e.parent)))
    whole = plain[id(elements[0])]
    for e in elements:
        own = plain[id(e)]
        if e.marks and (e.doubtful and 2 * own >= text[id(e)]
                        or 2 * own > whole and (own == whole or id(e) in headed or _LAYOUT.search(e.marks))):
            e.furniture = False


def _density(chars: int, link_chars: int, tags: int, links: int, page_share: float) -> float:
    """Composite text density; ``page_share`` is the share of link text in the whole page."""
    if chars <= 0:
        return 0.0
    plain = max(1, chars - link_chars)
    base = math.log(chars / plain * link_chars + page_share * chars + math.e)
    ratio = chars / max(1, link_chars) * max(1, tags) / max(1, links)
    return chars / max(1, tags) * math.log(max(ratio, 1.0) + 1) / math.log(base + math.e - 1)


def _measure(elements: list[_Element], body: _Element) -> float:
    """Fill in each element's counts and density; returns the share of link text in the page."""
    for e in reversed(elements):
        if e.name == "head" or e.furniture:
            e.chars = e.link_chars = e.tags = e.links = 0
            continue
        for c in e.children:
            if isinstance(c, str):
                e.chars += len("".join(c.split()))
            else:
                e.chars, e.link_chars = e.chars + c.chars, e.link_chars + c.link_chars
                e.tags, e.links = e.tags + c.tags + 1, e.links + c.links
        if e.name == "a":
            e.link_chars, e.links = e.chars, e.links + 1
    page_share = body.link_chars / max(1, body.chars)
    for e in elements:
        e.density = _density(e.chars, e.link_chars, e.tags, e.links, page_share)
    return page_share


def _whole_article(part: _Element, body: _Element, threshold: float, page_share: float) -> _Element:
    """The highest ancestor that holds more text of the threshold's density beside the part, or is its article.

    Lists of links that stand beside the text outside an article element are
    menus and become furniture.
    """
    path, top = [part], 0
    while path[-1] is not body and path[-1].parent is not None:
        here, parent = path[-1], path[-1].parent
        path.append(parent)
        blocks = [c for c in parent.children if isinstance(c, _Element) and c.name in _BLOCK]
        loose = [getattr(parent, n) - sum(getattr(c, n) for c in blocks) for n in ("chars", "link_chars", "tags", "links")]
        loose[2] -= len(blocks)  # text that stands in the parent itself, with its inline elements
        if (parent.name in ("article", "main") or _density(*loose, page_share) >= threshold
                or any(c.density >= threshold for c in blocks if c is not here and not c.furniture)):
            top = len(path) - 1
    inside = max((i for i, e in enumerate(path[:top + 1]) if e.name in ("article", "main")), default=0)
    for here, parent in zip(path[inside:top], path[inside + 1:top + 1]):
        for c in parent.children:
            if isinstance(c, _Element) and c is not here and c.links > 1 and c.link_chars > 0.8 * c.chars:
                c.furniture = True
    return path[top]


def main_element(root: _Element) -> _Element:
    """The article: where densities sum highest above the threshold of the body path, with the text around it."""
    elements = _elements(root)
    body = next((e for e in elements if e.name == "body"), root)
    _keep_layout(elements)
    page_share = _measure(elements, body)
    sums = {id(e): sum(c.density for c in e.children if isinstance(c, _Element)) for e in elements}
    inside = [e for e in elements if e.chars and not e.furniture]
    if not inside:
        return body
    densest = max(inside, key=lambda e: sums[id(e)])
    path, step = [], densest
    while step is not None and step is not body.parent:
        path.append(step.density)
        step = step.parent
    threshold = min(path)
    best = max((e for e in inside if e.density >= threshold), key=lambda e: sums[id(e)])
    while best.parent is not None and (best.name not in _BLOCK or best.name == "p"):
        best = best.parent
    return _whole_article(best, body, threshold, page_share)


def block_texts(element: _Element) -> list[str]:
    """Texts of the blocks inside an element, in page order, without furniture."""
    blocks, run = [], []

    def end_block():
        if text := " ".join(html.unescape("".join(run)).split()):
            blocks.append(text)
        run.clear()

    todo: list[_Element | str | None] = [element]
    while todo:
        node = todo.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            run.append(node)
        elif node.name == "br":
            run.append(" ")
        elif node is element or not (node.furniture or node.name == "head"):
            if node.name in _BLOCK:
                end_block()
                todo.append(None)
            todo.extend(reversed(node.children))
        elif node.name in _BLOCK:
            end_block()
    end_block()
    return blocks


def main_text(page: str | None) -> str:
    """The article of a page as blocks joined by line feeds; empty for an empty, null or textless page."""
    return "\n".join(block_texts(main_element(parse(page)))) if page else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars for every page; repeated rows stay, text is never null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(p) for p in b.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("page_id"), b.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")
