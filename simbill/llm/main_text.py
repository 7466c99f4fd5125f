"""Main text of web pages by composite text density.

Every node of the page's tree gets its characters per tag, lowered by the share
of characters that stand in links. Parts that a class, id or role names as menus,
sidebars and the like are left out first, unless they hold most of the page's
text: such a name can also describe what the article's own frame has. The subtree whose children have the largest
sum of densities is the content. The lowest density on the way from the body to
it is the threshold that other parts must reach to belong to the text as well.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Their content is text up to the closing tag, never markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "noframes"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that never hold article text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "option", "dialog", "menu", "svg", "canvas", "object", "audio", "video", "head"}
#: Words in a class, id or role that mark menus, headers, footers, sidebars, notices, adverts and comments.
MARKED = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
    "popup", "promo", "promotion", "related", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: What begins with one of these can be longer than the article, and is left out at any length if other text remains.
REPLIES = ("comment", "disqus")
#: A block that one of these opens ends an open block of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements in which such an open block is looked for, no further up.
BOUNDS = {"ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "div", "article", "section", "main", "body"}


class Node:
    __slots__ = ("tag", "parent", "parts", "skip", "marked", "replies", "free", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, skip: bool):
        self.tag, self.parent, self.skip, self.parts = tag, parent, skip, []
        self.marked = self.replies = False
        self.free = self.chars = self.link_chars = self.link_tags = 0
        self.tags, self.density, self.total = 1, 0.0, 0.0


def tree(page: str) -> tuple[Node, list[Node]]:
    """The page's body and all its nodes in page order; open tags are closed as browsers do."""
    root = here = Node("body", None, False)
    nodes, at, end = [root], 0, len(page)
    # How many elements of each tag are open: in all, and since each open element of BOUNDS.
    opened, near = Counter(), [Counter()]

    def leave(top: Node) -> Node:
        """Close all open elements below ``top``."""
        node = here
        while node is not top:
            opened[node.tag] -= 1
            if node.tag in BOUNDS:
                near.pop()
            else:
                near[-1][node.tag] -= 1
            node = node.parent
        return top

    while at < end:
        m = TOKEN.search(page, at)
        text = page[at : m.start() if m else end]
        if text and not here.skip:
            here.parts.append(text)
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if m[1]:
            if opened[tag]:
                above = here
                while above.tag != tag:
                    above = above.parent
                here = leave(above.parent)
            continue
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else end
            continue
        if tag not in INLINE:  # a block ends an open paragraph, and an open item of its own kind
            ends = {"p", *ENDS.get(tag, ())}
            while any(near[-1][x] for x in ends):
                above = here
                while above.tag not in ends:
                    above = above.parent
                here = leave(above.parent)
        names = [w for g in NAMES.findall(m[3]) for w in "".join(g).lower().split()] if m[3] else []
        page_header = tag == "header" and not (opened["article"] or opened["main"])
        node = Node(tag, here, here.skip or tag in ASIDE or page_header)
        node.marked = any(not MARKED.isdisjoint(re.split(r"[^a-z]+", x)) for x in names)
        node.replies = node.marked and any(x.startswith(REPLIES) for x in names)
        here.parts.append(node)
        nodes.append(node)
        if tag not in VOID and not m[3].endswith("/"):
            here = node
            opened[tag] += 1
            if tag in BOUNDS:
                near.append(Counter())
            else:
                near[-1][tag] += 1
    return root, nodes


def _leave_out_marked(root: Node, nodes: list[Node]) -> None:
    """Skip replies, then other marked nodes, unless they hold all or most of the text outside links."""
    for replies in (True, False):
        if not any(x.marked and x.replies == replies and not x.skip for x in nodes):
            continue
        for node in nodes:
            node.free = 0
        for node in reversed(nodes):
            if not node.skip and node.tag != "a":
                node.free += sum(len(x) for x in node.parts if type(x) is str and not x.isspace())
                if node.parent:
                    node.parent.free += node.free
        for node in nodes:
            most = node.free == root.free if replies else node.free * 2 > root.free
            node.skip |= bool(node.parent and node.parent.skip) or (node.marked and node.replies == replies and not (node.free and most))


def _weigh(root: Node, nodes: list[Node]) -> None:
    for node in reversed(nodes):  # children come after their parents
        if node.skip:
            node.tags = 0
            continue
        if node.tag in INLINE:  # they mark words up, not parts of the page
            node.tags = int(node.tag == "a")
        node.chars += sum(len(x) for x in node.parts if type(x) is str and not x.isspace())
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if up := node.parent:
            up.chars += node.chars
            up.tags += node.tags
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    page_ratio = root.link_chars / max(root.chars, 1)
    for node in nodes:
        if node.chars:
            free = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / free * node.link_chars + page_ratio * node.chars + math.e)
            links = (node.chars / max(node.link_chars, 1)) * (max(node.tags, 1) / max(node.link_tags, 1))
            node.density = node.chars / max(node.tags, 1) * max(math.log(max(links, 1)), 0) / base
            if node.parent and node.tag not in INLINE:
                node.parent.total += node.density


def main_text(page: str) -> str:
    """The article of one page: blocks in page order, joined by an empty line; empty if there is none."""
    root, nodes = tree(page)
    _leave_out_marked(root, nodes)
    _weigh(root, nodes)
    best = max((x for x in nodes if not x.skip and x.tag not in INLINE), key=lambda x: x.total or x.density)
    if not root.chars:
        return ""
    path, node = [], best
    while node:
        path.append(node)
        node = node.parent
    threshold = min(x.density for x in path)
    on_path = set(map(id, path))
    blocks: list[list[str]] = [[]]

    def emit(node: Node, wanted: bool) -> None:
        todo = [(node, wanted, iter(node.parts))]
        while todo:
            node, wanted, parts = todo[-1]
            part = next(parts, None)
            if part is None:
                todo.pop()
                if node.tag not in INLINE:
                    blocks.append([])
            elif type(part) is str:
                if wanted:
                    blocks[-1].append(part)
            elif not part.skip:
                if part.tag not in INLINE:
                    blocks.append([])
                elif part.tag == "br" and wanted:
                    blocks[-1].append(" ")
                todo.append((part, wanted or part is best or (id(part) not in on_path and part.density >= threshold), iter(part.parts)))

    emit(root, best is root)
    return "\n\n".join(x for x in (" ".join(html.unescape("".join(b)).split()) for b in blocks if b) if x)


@F.arrow_udf(T.StringType())
def _texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(x.as_py()) if x.is_valid else "" for x in pages], pa.string())


def extracted(page: Column) -> Column:
    """Main text of each whole page; empty for NULL, for empty pages and for pages without text."""
    return _texts(page)
