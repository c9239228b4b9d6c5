"""Tests for parsing malformed HTML. All pages here, including the invalid ones, are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotesieve.functions.markup import Page, selector
from quotesieve.functions.pages import read_details


def texts(html, css_selector):
    page = Page(html, selector(css_selector))
    return [page.text(element) for element in page.found[0]]


@pytest.mark.parametrize(
    ("html", "wanted", "expected"),
    [
        ("<UL><LI>a<li>b</ul>c", "li", ["a", "b"]),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>", "li:nth-child(2)", ["c", "d"]),
        ("<li><span>k<p>v<li>w", "p", ["v"]),
        ("<p>a<div>b</div>", "p", ["a"]),
        ("<li>a</p>b</li>", "li p", [""]),
        ("<table><tr><th>a<td>b<tr><td>c<td>d</table>e", "td:nth-child(2)", ["b", "d"]),
        ("<table><caption>x<tr><td>a<tr><td>b</table>", "tr:nth-child(2)", ["b"]),
        (
            "<table><thead><tr><td>h<tbody><tr><td>a</table>",
            "tr:nth-child(1)",
            ["h", "a"],
        ),
        (
            "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>",
            "tr td",
            ["abc", "b", "d"],
        ),
        ("<div><table><tr><td>a</div>b<td>c</table>", "td", ["ab", "c"]),
        ("<a href=1>x<a href=2>y", "a", ["x", "y"]),
        ("<i>a<br>b<img src=x><b>c</b></i>", "b:nth-child(3)", ["c"]),
        ("<b/>a</b>b", "b", ["a"]),
        (
            "<script>'<b>x</b>'</SCRIPT ><!-- <b>y</b> --><title><b>z</b></title><b>1</b>",
            "b",
            ["1"],
        ),
        ("<b>1<!-->2<!-- 3 -->4<!-- 5", "b", ["124"]),
        (
            "<b>1 < 2 &amp;&nbsp;&#65;&#x42;&lt;i&gt;\r\n</b>",
            "b",
            ["1 < 2 &\xa0AB<i>\n"],
        ),
        (f"<b>&#{'9' * 5000};</b>", "b", ["\ufffd"]),
        ("<b title='a>b'>x</b><b title=\"y>z", "b", ["x"]),
        (
            "<b class='a\tb'>1</b><b class=ab>2</b><b class=B>3</b><b CLASS=b class=c>4</b>",
            ".b",
            ["1", "4"],
        ),
        ("<i id=x class=y>1</i><b id=x>2</b>", "i#x.y", ["1"]),
        (
            "<p><i class=h>1</i> <i>2</i><i>3</i><i class=h>4</i></p><i>5</i>",
            ".h+ i",
            ["2"],
        ),
        ("<i>1</i><b>2</b>", "b , i, i:nth-child(1)", ["1", "2"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parsing_matches_browser_behaviour(html, wanted, expected):
    assert texts(html, wanted) == expected


@pytest.mark.parametrize(
    "stray", ["<br>", "<div>ad</div>", "<b>", "<a href=x><img>", "</p>", "<p>text"]
)
def test_stray_tag_in_table_does_not_shift_rows_or_cells(stray):
    html = f"<table>{stray}<tr class=h><td>a</tr>{stray}<tr><td>b</td>{stray}<td>c</tr>{stray}<tr><td>d<td>e</table>"
    assert texts(html, "tr:nth-child(3) td") == ["d", "e"]
    assert texts(html, ".h + tr td:nth-child(2)") == ["c"]


def test_stray_link_in_table_is_still_matched():
    assert texts("<table><tr><td>a</tr><a class=x>b</a><tr><td>c</table>", ".x") == [
        "b"
    ]


@pytest.mark.parametrize(
    ("start", "repeated"),
    [
        ("", "<b></i>"),
        ("<i><td>", "<b></i>"),
        ("<p><td>", "<b><hr>"),
        ("", "<div><li></li>"),
    ],
)
def test_unmatched_tags_parse_in_linear_time(start, repeated):
    def measure_parse_time(n_bytes):
        start_time = time.process_time()
        Page(start + repeated * (n_bytes // len(repeated)), selector("div b, b + b"))
        return time.process_time() - start_time

    assert measure_parse_time(1_000_000) < 40 * measure_parse_time(100_000)


@pytest.mark.parametrize(
    ("tag", "expected"),
    [
        ('<a href="?a=1&amp;b=2&copy=3&#38;&notation">', "?a=1&b=2&copy=3&&notation"),
        ("<a data-href=x HREF = /y/ href=z>", "/y/"),
        ("<a href class=x>", ""),
        ("<a title='href=x'>", None),
    ],
)
def test_parses_attributes(tag, expected):
    assert Page(tag, selector("a")).found[0][0].attribute("href") == expected


@pytest.mark.parametrize(
    "text", ["", "a,", "a > b", "a[href]", "li:first-child", "li:nth-child(2n)", "a +"]
)
def test_unsupported_selector_raises(text):
    with pytest.raises(ValueError, match="unsupported selector"):
        selector(text)


TAGS = st.sampled_from(
    "table tbody tr td li ul p a span div script title h1 body br".split()
)
MALFORMED_FRAGMENTS = st.sampled_from(["<", "</", "<![", "<!--", "-->", "<a x='", "x"])
HTML_FRAGMENTS = (
    TAGS.map("<{}>".format) | TAGS.map("</{}>".format) | MALFORMED_FRAGMENTS
)


@settings(deadline=None)
@given(st.lists(HTML_FRAGMENTS | st.text(max_size=3)).map("".join))
def test_arbitrary_input_yields_properly_nested_elements(html):
    (elements,) = Page(html, selector("*")).found
    assert [element.index for element in elements] == list(range(1, len(elements) + 1))
    for outer in elements:
        assert outer.index < outer.end
        assert all(
            inner.end <= outer.end for inner in elements[outer.index : outer.end - 1]
        )


def test_nested_details_parse_in_linear_time():
    def measure_parse_time(depth):
        items = "".join(
            f"<li><span>label {n}:</span><p>{n}</p><ul>" for n in range(depth)
        )
        start_time = time.process_time()
        details = read_details(f"<div id=company_info><ul class=comdetl>{items}")
        assert details == [(f"label {n}", str(n)) for n in range(depth)]
        return time.process_time() - start_time

    assert measure_parse_time(20_000) < 40 * measure_parse_time(2_000)
