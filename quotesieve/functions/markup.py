"""Single-pass CSS selector matching on top of the standard library's HTML parser, without building a DOM tree.

Selectors may use tags, classes, ids, ``:nth-child(n)``, descendants, ``+`` and commas. As in a browser, end tags may be
implied, and an element misplaced between a table's rows or cells doesn't count as their sibling.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

_SELECTOR_STEP_PATTERN = re.compile(
    r"(\+?)([A-Za-z][\w-]*|\*|)((?:[.#][\w-]+)*)(?::nth-child\(([0-9]+)\))?((?:[.#][\w-]+)*)"
)
_ENTITY_PATTERN = re.compile(r"&(#\w+;?|\w+[;=]?)")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table ul".split()
)
_TABLE_SECTION_TAGS = ("tbody", "thead", "tfoot")
_TABLE_STRUCTURE_TAGS = frozenset(("table", "tr", *_TABLE_SECTION_TAGS))
# Valid parent tags for each table element. If none is open, the first one is opened implicitly.
_PARENT_TAGS = {"td": ("tr",), "th": ("tr",), "tr": _TABLE_SECTION_TAGS}
_PARENT_TAGS |= dict.fromkeys((*_TABLE_SECTION_TAGS, "caption", "colgroup"), ("table",))
# A tag inside one of these elements can't close an element outside it.
_SCOPE_BOUNDARY_TAGS = frozenset(("table", "td", "th", "caption"))
# Elements implicitly closed by the next start tag of the same kind, mapped to the scope boundaries that prevent this.
_AUTO_CLOSE_SCOPES = {
    "li": _SCOPE_BOUNDARY_TAGS | {"ol", "ul"},
    "dd": _SCOPE_BOUNDARY_TAGS | {"dl"},
    "dt": _SCOPE_BOUNDARY_TAGS | {"dl"},
    "a": _SCOPE_BOUNDARY_TAGS,
    "option": _SCOPE_BOUNDARY_TAGS,
}

# One tuple of steps per alternative. Each step is (is adjacent sibling, tag, classes and ids, nth-child position).
Selector = tuple[tuple[tuple[bool, str, frozenset[str], int | None], ...], ...]


def selector(text: str) -> Selector:
    """Parse a CSS selector into alternatives and their steps. Unsupported syntax raises ``ValueError``."""

    def parse_step(token: str) -> tuple:
        if token in ("", "+") or not (match := _SELECTOR_STEP_PATTERN.fullmatch(token)):
            raise ValueError(f"unsupported selector: {text!r}")
        names = frozenset(re.findall(r"[.#][\w-]+", match[3] + match[5]))
        return (
            bool(match[1]),
            match[2].strip("*").lower(),
            names,
            match[4] and int(match[4]),
        )

    return tuple(
        tuple(map(parse_step, part.split() or [""]))
        for part in re.sub(r"\s*\+\s*", " +", text).split(",")
    )


def _decode_entities(text: str) -> str:
    # Truncate numeric references: Python won't convert thousands of digits, and eight already exceed the Unicode range.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, indexed in document order. Its descendants have indices in ``range(index + 1, end)``."""

    tag: str
    attrs: list[tuple[str, str | None]]
    index: int
    text_start: int
    # Remaining selector steps that any descendant may match, and those that only the next child may match.
    inside: frozenset
    next_child: frozenset = frozenset()
    n_children: int = 0
    end: int = 0
    text_end: int = 0

    def attribute(self, name: str) -> str | None:
        """Return the value of the first attribute with this name.

        Only complete entities are decoded, so the ``&copy`` in ``?a=1&copy=2`` is preserved.
        """
        raw = next((value or "" for key, value in self.attrs if key == name), None)
        return raw and _ENTITY_PATTERN.sub(
            lambda m: _decode_entities(m[0]) if m[1] in html5 or "#" in m[1] else m[0],
            raw,
        )


def _advance_selectors(
    element: Element, position: int | None, pending: Collection[tuple]
) -> tuple[set[int], frozenset, frozenset]:
    """Return the indices of fully matched selectors, and the remaining steps for descendants and the next sibling."""
    names = {
        f"#{element.attribute('id') or ''}",
        *(f".{name}" for name in (element.attribute("class") or "").split()),
    }
    matched = [
        (selector_index, tuple(rest))
        for selector_index, ((_, tag, required_names, nth), *rest) in pending
        if tag in ("", element.tag)
        and nth in (None, position)
        and required_names <= names
    ]
    descendant_steps, sibling_steps = (
        {(i, rest) for i, rest in matched if rest and rest[0][0] == is_adjacent}
        for is_adjacent in (False, True)
    )
    return (
        {i for i, rest in matched if not rest},
        element.inside | descendant_steps if descendant_steps else element.inside,
        frozenset(sibling_steps),
    )


class Page(HTMLParser):
    """HTML parser that collects each selector's matches in ``found``, in document order and in constant time per tag."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self, html: str, *selectors: Selector):
        super().__init__()
        self.found: list[list[Element]] = [[] for _ in selectors]
        initial_steps = frozenset(
            (i, steps)
            for i, alternatives in enumerate(selectors)
            for steps in alternatives
            if not steps[0][0]
        )
        self._open = [Element("", [], 0, 0, initial_steps)]
        self._depths = defaultdict(list)
        self._n_elements = 1
        self._texts = []
        self._cases = {}
        # Escape ampersands so that the parser doesn't decode parts of a URL as entities.
        self.feed(
            re.sub(r"\r\n?", "\n", html)
            .replace("&", "&amp;")
            .replace("<!-->", "<!---->")
            + "<"
        )
        self._close_from(1)

    def text(self, element: Element) -> str:
        """Return all text inside an element, decoded and untrimmed."""
        return "".join(self._texts[element.text_start : element.text_end])

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking."""
        return end

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do. The base parser would raise an error."""
        return self.parse_bogus_comment(start, report)

    def handle_data(self, data: str) -> None:
        if self.cdata_elem not in ("script", "style"):
            self._texts.append(
                _decode_entities(
                    data.replace("&amp;", "&") if self.cdata_elem else data
                )
            )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if (
            tag in _PARENT_TAGS
            and self._open[-1].tag not in _PARENT_TAGS[tag]
            and (table_depth := self._innermost(("table",)))
        ):
            if self._innermost(_PARENT_TAGS[tag]) < table_depth:
                self.handle_starttag(_PARENT_TAGS[tag][0], [])
            self._close_from(self._innermost(_PARENT_TAGS[tag]) + 1)
        if tag in _AUTO_CLOSE_SCOPES:
            self._close(
                ("dd", "dt") if tag in ("dd", "dt") else (tag,), _AUTO_CLOSE_SCOPES[tag]
            )
        if tag in _BLOCK_TAGS:
            self._close(("p",), _SCOPE_BOUNDARY_TAGS)
        element = Element(
            tag, attrs, self._n_elements, len(self._texts), self._open[-1].inside
        )
        self._match(element, self._open[-1])
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        self._n_elements += 1
        if tag in _VOID_TAGS:
            self._close_from(len(self._open) - 1)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        boundaries = (
            ("table",)
            if tag in _PARENT_TAGS or tag == "table"
            else _AUTO_CLOSE_SCOPES.get(tag, _SCOPE_BOUNDARY_TAGS)
        )
        closed = tag in ("body", "html") or self._close(
            (tag,), boundaries | _BLOCK_TAGS if tag == "span" else boundaries
        )
        if tag == "p" and not closed:
            self.handle_starttag(tag, [])
            self.handle_endtag(tag)

    def _match(self, element: Element, parent: Element) -> None:
        is_child = (
            parent.tag not in _TABLE_STRUCTURE_TAGS
            or element.tag in _PARENT_TAGS
            or element.tag in ("form", "script", "style")
        )
        parent.n_children += is_child
        position, sibling_steps = (
            (parent.n_children, parent.next_child) if is_child else (None, frozenset())
        )
        # Memoize the result: rows and cells are repetitive, so most lookups hit the cache.
        if (
            cache_key := (
                parent.inside,
                sibling_steps,
                position,
                element.tag,
                *element.attrs,
            )
        ) not in self._cases:
            self._cases[cache_key] = _advance_selectors(
                element, position, parent.inside | sibling_steps
            )
        matched_selectors, element.inside, next_sibling_steps = self._cases[cache_key]
        parent.next_child = next_sibling_steps if is_child else parent.next_child
        for selector_index in matched_selectors:
            self.found[selector_index].append(element)

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _close(self, tags: Sequence[str], boundaries: Collection[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants, unless a scope boundary comes first."""
        depth = (
            len(self._open) - 1 if self._open[-1].tag in tags else self._innermost(tags)
        )
        if in_scope := depth > 0 and (
            depth == len(self._open) - 1 or depth >= self._innermost(boundaries)
        ):
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end, element.text_end = self._n_elements, len(self._texts)
            self._depths[element.tag].pop()
