"""Extract columns from a page's ``html``. Python only extracts raw strings; Spark cleans and casts them."""

from bisect import bisect_left
from collections.abc import Mapping
from operator import attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quotesieve.functions.markup import Element, Page, Selector, selector
from quotesieve.functions.tasks import column_function
from quotesieve.schemas import INT, LABELLED_VALUES_TYPE, STRING, record

# CSS selectors for the company links on index pages and the details block on company pages.
_COMPANY_LINK = selector(".bl_12")
_INFO_BLOCK = selector("#company_info")
_DETAIL_LIST = selector(".comdetl")
_ITEM, _LABEL, _VALUE, _ANCHOR = map(selector, ("li", "span", "p", "a"))


def company_links() -> Column:
    """Extract the ``(name, url)`` of each company link on an index page, in document order."""

    def parse(html: str) -> list[tuple[str, str]]:
        page = Page(html, _COMPANY_LINK)
        return [
            (page.text(link), url)
            for link in page.found[0]
            if (url := link.attribute("href")) is not None
        ]

    return column_function(parse, ArrayType(record(name=STRING, url=STRING)))("html")


def extract_link_targets() -> Column:
    """Extract the distinct URLs that a page links to, without resolving relative ones."""

    def parse(html: str) -> list[str]:
        return sorted(
            {anchor.attribute("href") for anchor in Page(html, _ANCHOR).found[0]}
            - {None}
        )

    return column_function(parse, ArrayType(STRING))("html")


def _descendant_range(ancestor: Element, elements: list[Element]) -> range:
    """Return the range of indices in ``elements`` that are descendants of ``ancestor``."""
    return range(
        *(
            bisect_left(elements, index, key=attrgetter("index"))
            for index in (ancestor.index + 1, ancestor.end)
        )
    )


def read_details(html: str) -> list[tuple[str, str]]:
    """Parse the ``(label, value)`` pairs in a company page's last details list, up to the first incomplete item."""
    page = Page(html, _INFO_BLOCK, _DETAIL_LIST, _ITEM, _LABEL, _VALUE)
    details = {}
    blocks, lists, items, labels, values = page.found
    if not (blocks and (list_indices := _descendant_range(blocks[0], lists))):
        return []
    for item in map(
        items.__getitem__, _descendant_range(lists[list_indices[-1]], items)
    ):
        label_indices = _descendant_range(item, labels)
        value_indices = _descendant_range(item, values)
        if not (label_indices and value_indices):
            break
        details[page.text(labels[label_indices[0]]).strip(":")] = values[
            value_indices[0]
        ]
    return [(label, page.text(value)) for label, value in details.items()]


def extract_company_details() -> Column:
    """Apply :func:`read_details` to the ``html`` column."""
    return column_function(read_details, LABELLED_VALUES_TYPE)("html")


def extract_first_text_and_href(
    text_selector: Selector, href_selector: Selector
) -> Column:
    """Extract the ``text`` of the first ``text_selector`` match and the ``href`` of the first ``href_selector`` match."""

    def parse(html: str) -> tuple[str | None, str | None]:
        page = Page(html, text_selector, href_selector)
        texts, links = page.found
        return page.text(texts[0]) if texts else None, (
            links[0].attribute("href") if links else None
        )

    return column_function(parse, record(text=STRING, href=STRING))("html")


def extract_cells(
    kind: Column, selectors: Mapping[str, Mapping[str, Selector]], max_texts: int
) -> Column:
    """Extract a ``(field, n_cells, texts)`` struct for each field in ``selectors[kind]``.

    ``n_cells`` counts all matching cells, and ``texts`` holds the text of the first ``max_texts`` of them.
    """

    def parse(html: str, page_kind: str) -> list[tuple[str, int, list[str]]]:
        page = Page(html, *selectors[page_kind].values())
        field_matches = zip(selectors[page_kind], page.found, strict=True)
        return [
            (field, len(matches), list(map(page.text, matches[:max_texts])))
            for field, matches in field_matches
        ]

    return column_function(
        parse, ArrayType(record(field=STRING, n_cells=INT, texts=ArrayType(STRING)))
    )(F.col("html"), kind)
