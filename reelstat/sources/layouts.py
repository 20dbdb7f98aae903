"""Where page fields are found: selectors with the date from which each one applies.

A redesign of the site is followed by adding lines here, or by passing one's own: old pages are
still read by the selectors of their time. A selector is a list of elements, each inside the one
before, such as ``div.cast-item a``: an element name, classes after dots, or both. ``@name`` at
the end takes an attribute in place of the text. Element names ignore case, classes do not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from functools import lru_cache
from typing import NamedTuple

from reelstat.sources.html_tree import Node
from reelstat.sources.pages import CREDITS, RELEASE, TITLE, YEAR_INDEX

EVER = date(1970, 1, 1)


class Layout(NamedTuple):
    """``field`` of pages of one ``kind`` fetched on ``from_date`` (UTC) or later, until the next one."""

    kind: str
    field: str
    from_date: date
    selector: str


# What the extractors look for.
DEFAULT_LAYOUTS = tuple(
    Layout(kind, field, EVER, selector)
    for kind, field, selector in (
        (YEAR_INDEX, "week_cell", ".date-interval.text-left"),
        (RELEASE, "labelled_value", ".summary-item"),
        (RELEASE, "takings", "span.money"),
        (TITLE, "rating", ".rating-score"),
        (TITLE, "poster", ".poster"),
        (TITLE, "fact", ".meta-item"),
        (TITLE, "budget", ".money-item"),
        (TITLE, "actor", ".cast-item"),
        (CREDITS, "cast", "table.cast-list"),
        (CREDITS, "character", "td.character"),
    )
)
_STEP = re.compile(r"([A-Za-z][A-Za-z0-9-]*)?((?:\.[^\s.@]+)*)")


class Selector:
    def __init__(self, text: str):
        path, _, attribute = text.partition("@")
        self.attribute = attribute.strip().lower() or None
        self.steps = []
        for step in path.split():
            m = _STEP.fullmatch(step)
            if not m or not step:
                raise ValueError(f"not a selector: {text!r}")
            self.steps.append(((m[1] or "").lower(), frozenset(m[2].split(".")[1:])))
        if not self.steps:
            raise ValueError(f"not a selector: {text!r}")

    def _matches(self, node: Node) -> bool:
        steps = self.steps[::-1]
        if not _fits(node, steps[0]):
            return False
        # The nearest ancestor that fits is always a good choice, as only nesting counts.
        for step in steps[1:]:
            node = node.parent
            while node is not None and not _fits(node, step):
                node = node.parent
            if node is None:
                return False
        return True

    def select(self, root: Node) -> Iterator[Node]:
        """Matching elements under ``root`` in page order."""
        return (node for node in root.elements() if self._matches(node))

    def value(self, node: Node) -> str | None:
        """The attribute, or all text inside the element."""
        return node.attrs.get(self.attribute) if self.attribute else node.text()


def _fits(node: Node, step: tuple[str, frozenset]) -> bool:
    tag, classes = step
    return (not tag or node.tag == tag) and (not classes or classes <= node.classes())


@lru_cache(maxsize=1024)
def _compiled(selector: str) -> Selector:
    return Selector(selector)


@lru_cache(maxsize=4096)
def in_force(layouts: tuple[Layout, ...], kind: str, fetched_on: date) -> dict[str, tuple[date, Selector]]:
    """Per field of ``kind`` the selector with the latest start not after ``fetched_on``; of two with one start
    the later in the list."""
    found: dict[str, tuple[date, str]] = {}
    for of, field, start, selector in layouts:
        if of == kind and start <= fetched_on and (field not in found or start >= found[field][0]):
            found[field] = (start, selector)
    return {field: (start, _compiled(selector)) for field, (start, selector) in found.items()}


class Page:
    """A parsed page with the selectors of its kind and day."""

    def __init__(self, doc: Node, kind: str, fetched_on: date, layouts: tuple[Layout, ...]):
        self.doc = doc
        self._selectors = in_force(layouts, kind, fetched_on)

    def all(self, field: str, under: Node | None = None) -> Iterator[Node]:
        """Elements of a field on the page or ``under`` one of its elements; none without a selector."""
        if field in self._selectors:
            yield from self._selectors[field][1].select(under or self.doc)

    def first(self, field: str, under: Node | None = None) -> Node | None:
        return next(self.all(field, under), None)

    def value(self, field: str) -> str | None:
        """The first element's attribute or text."""
        node = self.first(field)
        return None if node is None else self._selectors[field][1].value(node)

    def values(self) -> Iterator[tuple[str, int, str | None, date]]:
        """``(field, position, value, from_date)`` of everything that the selectors find."""
        for field, (start, selector) in self._selectors.items():
            for position, node in enumerate(selector.select(self.doc), 1):
                yield field, position, selector.value(node), start
