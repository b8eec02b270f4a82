"""A lenient HTML tree builder that infers omitted optional tags.

It accepts any string and runs in linear time regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Element categories of the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr li main menu nav ol p pre section summary table ul
    xmp""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
CELL_TAGS = ("td", "th")
ROW_GROUP_TAGS = ("thead", "tbody", "tfoot")
TABLE_PART_TAGS = frozenset(("caption", *ROW_GROUP_TAGS, "tr", *CELL_TAGS))
# These elements exist even if their tags are omitted, and head-only content is never rendered.
IMPLIED_TAGS = frozenset(("html", "head", "body"))

# Scope boundaries: nested tags cannot close these elements, unless they are part of the table.
_SCOPE_TAGS = ("table", "template")
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_AUTO_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "option": (("option",), ("select",)),
    "optgroup": (("optgroup",), ("select",)),
    "rt": (("rt", "rp"), ("ruby",)),
    "rp": (("rt", "rp"), ("ruby",)),
}

# No part of these patterns can fail once it starts matching, so they never backtrack.
_MARKUP = re.compile(
    r"""<(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML tree node whose children are elements and text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


def parse(html: str) -> tuple[Element, list[str]]:
    """Parse a page and return its body element and the contents of its screen stylesheets."""
    builder, sheets, position = _TreeBuilder(), [], 0
    while match := _MARKUP.search(html, position):
        builder.text(_decode_entities(html[position : match.start()]))
        position = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in IMPLIED_TAGS:
            continue
        if match["slash"]:
            builder.end(tag)
            continue
        attributes = _parse_attributes(match["attributes"])
        builder.start(tag, attributes, self_closing=match["attributes"].endswith("/"))
        if tag in RAW_TEXT_TAGS and builder.open[-1].tag == tag:
            content = html[position : _RAW_END[tag].search(html, position).start()]
            position += len(content)
            builder.text(_decode_entities(content) if tag == "textarea" else content)
            if tag == "style" and attributes.get("media", "all") in (
                "",
                "all",
                "screen",
            ):
                sheets.append(content)
    builder.text(_decode_entities(html[position:]))
    return builder.open[0], sheets


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    matches = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): _decode_entities("".join(value)) for name, *value in matches}


class _TreeBuilder:
    """Builds the tree using a stack of open elements, tracking the depths of open tags and blocks."""

    def __init__(self) -> None:
        self.open = [Element("body")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

    def text(self, content: str) -> None:
        if content:
            self.open[-1].children.append(content)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in TABLE_PART_TAGS:
            if self._innermost(["table"]) <= self._innermost(["template"]):
                self.text(" ")
                return
            self._make_room_in_table(tag)
        if tag in _AUTO_CLOSE_RULES:
            self._close(*_AUTO_CLOSE_RULES[tag])
        if tag in BLOCK_TAGS:
            self._close(["p"], ["button"])
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self._keep(len(self.open) - 1)
        if tag == "a":
            self.end(tag)

        element = Element(tag, attributes)
        self.open[-1].children.append(element)
        self_closing_foreign = self_closing and (
            tag in ("svg", "math") or self._innermost(["svg", "math"])
        )
        if tag not in VOID_TAGS and not self_closing_foreign:
            self._depths[tag].append(len(self.open))
            if tag in BLOCK_TAGS:
                self._block_depths.append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag in _SCOPE_TAGS:
            self._keep(self._innermost([tag]) or len(self.open))
        elif tag in BLOCK_TAGS or tag in TABLE_PART_TAGS:
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else [tag])
                and tag == "p"
            ):
                self.open[-1].children.append(Element(tag))
        elif (depth := self._innermost([tag])) > self._block_depths[-1]:
            self._keep(depth)
        elif depth > self._innermost(_SCOPE_TAGS):
            # A nested block is still open, so defer closing this element until that block closes.
            self._depths[tag].pop()

    def _make_room_in_table(self, tag: str) -> None:
        parents = ["table"]
        if tag == "tr" or tag in CELL_TAGS:
            parents += ROW_GROUP_TAGS
        if tag in CELL_TAGS:
            parents.append("tr")
        self._keep(self._innermost(parents) + 1)
        if tag in CELL_TAGS and self.open[-1].tag != "tr":
            self.start("tr", {})

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        max_depth = 0
        for tag in tags:
            if (depths := self._depths.get(tag)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str] = ()) -> bool:
        depth = self._innermost(tags)
        in_scope = depth > 0 and depth > self._innermost((*_SCOPE_TAGS, *boundary_tags))
        if in_scope:
            self._keep(depth)
        return in_scope

    def _keep(self, count: int) -> None:
        """Pop the stack down to `count` elements, then pop any whose closing was deferred."""
        while (depth := len(self.open) - 1) > 0:
            depths = self._depths[self.open[-1].tag]
            still_open = bool(depths) and depths[-1] == depth
            if still_open and depth < count:
                return
            self.open.pop()
            if still_open:
                depths.pop()
            if self._block_depths[-1] == depth:
                self._block_depths.pop()
