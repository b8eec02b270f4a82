"""A subset of the CSS cascade covering text visibility and flow."""

import re
from itertools import count
from typing import NamedTuple

from admart.llm.html_tree import Element

PROPERTIES = ("display", "visibility", "white-space")

# Specificity weights of selector components. Inline styles outrank every selector.
_BY_TAG, _BY_MARK, _OWN = 1, {"": 0, ".": 2, "#": 4}, 8
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SELECTOR = re.compile(r"([\w-]*+)((?:[.#][\w-]++)?)")


class _Declaration(NamedTuple):
    """A CSS property value. Declarations compare by cascade precedence, and the greater wins."""

    important: bool
    specificity: int
    position: int
    value: str


class Styles:
    """A page's CSS rules that select by tag, by a single class or id, or by both.

    Other selectors and conditional rules such as `@media` are ignored.
    """

    def __init__(self, sheets: list[str]):
        self._rules: dict[tuple[str, str], dict[str, _Declaration]] = {}
        self._positions = count()
        for sheet in sheets:
            tokens = re.split(r"([{}])", _COMMENT.sub("", sheet))
            preludes = []
            for text, brace in zip(tokens[::2], tokens[1::2]):
                if brace == "{":
                    preludes.append(text.rpartition(";")[2])
                elif preludes and (selectors := preludes.pop()) and not preludes:
                    self._add_rule(selectors, text)

    def of(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property declared for an element."""
        attributes, cascaded = element.attributes, {}
        if self._rules:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            for qualifier in ("", f"#{attributes.get('id', '')}", *classes):
                for tag in ("", element.tag):
                    _apply_cascade(cascaded, self._rules.get((tag, qualifier), {}))
        if "style" in attributes:
            _apply_cascade(cascaded, self._declared(attributes["style"]))
        return {name: declaration.value for name, declaration in cascaded.items()}

    def _add_rule(self, selectors: str, body: str) -> None:
        declarations = self._declared(body)
        for selector in selectors.split(",") if declarations else ():
            if (match := _SELECTOR.fullmatch(selector.strip())) and match[0]:
                tag, qualifier = match.groups()
                specificity = _BY_TAG * bool(tag) + _BY_MARK[qualifier[:1]]
                rule = {
                    name: decl._replace(specificity=specificity)
                    for name, decl in declarations.items()
                }
                _apply_cascade(
                    self._rules.setdefault((tag.lower(), qualifier), {}), rule
                )

    def _declared(self, source: str) -> dict[str, _Declaration]:
        cascaded: dict[str, _Declaration] = {}
        for part in source.lower().split(";"):
            name, _, rest = map(str.strip, part.partition(":"))
            if name in PROPERTIES:
                value, _, flag = map(str.strip, rest.partition("!"))
                declaration = _Declaration(
                    flag == "important", _OWN, next(self._positions), value
                )
                _apply_cascade(cascaded, {name: declaration})
        return cascaded


def _apply_cascade(
    cascaded: dict[str, _Declaration], declarations: dict[str, _Declaration]
) -> None:
    for name, declaration in declarations.items():
        cascaded[name] = max(cascaded.get(name, declaration), declaration)
