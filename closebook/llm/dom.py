"""Parse possibly malformed HTML into a tree of block elements and text nodes."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

TEXT_TAG = "#text"

# Standard HTML elements, grouped by their structural behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# On unterminated markup, each alternative consumes the rest of the page, so nothing is rescanned.
# The standard library's parser takes quadratic time on such input.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""(/$|[^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{1000,}+")


@dataclass(slots=True)
class Node:
    """A block element or the text between block tags. `names` holds its class, id and role."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with a root whose parent is -1.

    Character references are decoded, and whitespace or a single line break collapses to one space.
    Two consecutive line breaks end the text node. Comments, scripts, styles, form controls and
    hidden elements are dropped.
    """
    html = _OVERLONG_REFERENCE.sub("&#0", html)
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            builder.end_element(tag)
        elif tag:
            attrs = dict(_ATTRIBUTE.findall(markup["attributes"]))
            builder.start_element(
                tag, {name.lower(): value for name, value in attrs.items()}
            )
            if "/" in attrs:
                builder.end_element(tag)
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
    builder.add_text(html[position:])
    builder.end_text()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", -1, 0)]
        # Stack of open elements: (tag, index of the node receiving its content, or None if hidden).
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def start_element(self, tag: str, attrs: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        node = self._open[-1][1]
        if node is not None and tag in _BLOCK_TAGS:
            self.end_text()
        if tag == "br" and node is not None:
            self._break_line()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        ):
            node = None
        elif node is not None and tag in _BLOCK_TAGS:
            names = " ".join(
                attrs[name] for name in ("class", "id", "role") if name in attrs
            )
            self.nodes.append(Node(tag, node, self.nodes[node].depth + 1, names))
            node = len(self.nodes) - 1
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def end_element(self, tag: str) -> None:
        while self._open_tags[tag]:
            innermost_tag, node = self._open[-1]
            # An inline element's end tag doesn't close a block that was opened inside it.
            if (
                node is not None
                and innermost_tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
            ):
                return
            if self._close_innermost() == tag:
                return

    def add_text(self, escaped_text: str) -> None:
        if escaped_text and self._open[-1][1] is not None:
            text = unescape(escaped_text)
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(text.strip())

    def end_text(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                parent = next(
                    node for _, node in reversed(self._open) if node is not None
                )
                depth = self.nodes[parent].depth + 1
                self.nodes.append(
                    Node(
                        TEXT_TAG,
                        parent,
                        depth,
                        "",
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._parts, self._link_chars = [], 0

    def _break_line(self) -> None:
        if self._after_break:
            self.end_text()
        self._parts.append(" ")
        self._after_break = True

    def _close_implied(self, tag: str) -> None:
        while (node := self._open[-1][1]) and tag in _CLOSED_BY.get(
            self.nodes[node].tag, ()
        ):
            self._close_innermost()
        if tag in _CLOSED_BY.get(self._open[-1][0], ()):
            self._close_innermost()

    def _close_innermost(self) -> str:
        tag, node = self._open[-1]
        if node is not None and tag in _BLOCK_TAGS:
            self.end_text()
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag
