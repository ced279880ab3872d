"""Test parsing of malformed HTML. All malformed pages here are synthetic."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagelake.functions.markup import ROOT, Page
from pagelake.operators.fields import (
    Attribute,
    AllMatches,
    FirstMatch,
    ScopedField,
    Text,
)
from tests.support.tree import parse


def texts(html, selector):
    return [
        text
        for (text,) in AllMatches(selector, {"text": Text()}).read(Page(html), ROOT)
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<td><p>A</p><p>B</p></td>", "AB"),
        ("<td>&nbsp;A<!-- <td>c</td> -->B&nbsp;</td>", "AB"),
        ("<td>A<br>B<br/>C</td>", "ABC"),
        ("<td>\x1c A \n B\u3000</td>", "A \n B"),
        ("<td>\u200bA</td>", "\u200bA"),
        ("<td>&lt;b&gt; &amp;amp; &#1050;&#x41a;</td>", "<b> &amp; КК"),
        ("<td>&am<!---->p;</td>", "&amp;"),
        ('<td>A<script>"</td><td>"</script><STYLE>p{}</Style>B</td>', "AB"),
        ("<td>1 < 2 <3</td>", "1 < 2 <3"),
        ("<td><textarea><b></textarea></td>", "<b>"),
        ("<td></td>", ""),
        ("<td>cut off <a href='x>", "cut off"),
        ("<td>cut off <!-- <b>", "cut off"),
        ("<td>cut off <script>x", "cut off"),
    ],
)
def test_extracts_text(html, expected):
    assert texts(html, "td") == [expected]


@pytest.mark.parametrize(
    ("html", "selector", "expected"),
    [
        ("<p>a<p><b>b<br><p>c<div>d</div>", "p", ["a", "b", "c"]),
        ("<ul><li><div>a<li>b</ul>c", "ul>li", ["a", "b"]),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>", "li", ["abc", "b", "c", "d"]),
        (
            "<table><tr><td>a<td><p>b<tr><th>c<td>d</table>e",
            "td:nth-child(2)",
            ["b", "d"],
        ),
        (
            "<table><tr><td><table><tr><td>a</table>b<td>c</table>",
            "td",
            ["ab", "a", "c"],
        ),
        (
            "<table><thead><tr><th>a<tbody><tr><td>b<tr><td>c",
            "tr:nth-child(1)",
            ["a", "b"],
        ),
        ("<dl><dt>a<dd>b<dt>c</dl>", "dl>dt", ["a", "c"]),
        ("<select><option>a<option>b</select>", "option", ["a", "b"]),
        ("<a>a<a>b</a>", "a", ["a", "b"]),
        ("<head><title>a</title><body><p>b", "head", ["a"]),
        ("<div>a</span></td>b</div>c", "div", ["ab"]),
        ("<div><table><tr><td>a</div>b</table>c</div>", "div", ["abc"]),
        ("<body><p>a</body></html>b", "p", ["ab"]),
        ("<DIV><Span>a</SPAN>b</div>", "div>SPAN", ["a"]),
    ],
)
def test_omitted_and_stray_end_tags(html, selector, expected):
    assert texts(html, selector) == expected


@pytest.mark.parametrize(
    ("selector", "expected"),
    [
        (".x.y", ["a"]),
        ("b.x", ["a", "c"]),
        ("[ID]", ["c"]),
        ("b:nth-child(3)", ["b"]),
        ("p > :nth-child(4)", ["c"]),
        ("p>*", ["a", "", "b", "c"]),
        ("div>p>b", []),
    ],
)
def test_selectors(selector, expected):
    html = "<p>t<b class='z y  x'>a</b><br><!-- --><b class='xy X'>b</b><b id class=x>c</b></p>"
    assert texts(html, selector) == expected


@pytest.mark.parametrize(
    "selector",
    ["", "a b", "a,b", "a>", "#id", "a+b", "a[href=x]", "li:nth-child(2n)", "a:hover"],
)
def test_unsupported_selector_is_rejected_at_construction(selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        Text(selector)


@pytest.mark.parametrize(
    ("tag", "expected"),
    [
        ('<a href="/x?a=1&amp;b=2">', "/x?a=1&b=2"),
        ('<a href="/x?a=1&copy=2">', "/x?a=1&copy=2"),
        ("<A HREF = ' /X>y '>", " /X>y "),
        ("<a title=it's href=/x/>", "/x/"),
        ('<a data-href="no" href="1" href="2">', "1"),
        ("<a href>", ""),
        ("<a>", None),
    ],
)
def test_extracts_attributes(tag, expected):
    assert Attribute("href", "a").read(Page(tag), ROOT) == expected


def test_only_the_first_container_is_searched():
    page = Page("<article><p>a</p></article><article><h1>b</h1></article>")
    assert ScopedField("article", Text("h1")).read(page, ROOT) is None
    assert FirstMatch("article", {"p": Text("p"), "h1": Text("h1")}).read(
        page, ROOT
    ) == ("a", None)
    assert FirstMatch("table", {"p": Text("p")}).read(page, ROOT) is None


def test_oversized_entity_decodes_to_replacement_character():
    assert texts(f"<p>&#{'9' * 5000};&amp;", "p") == ["\ufffd&"]


def test_deep_nesting_does_not_hit_recursion_limit():
    assert texts("<div>" * 20_000 + "<i>deep", "div>i") == ["deep"]


def _build_element(tag, classes, children):
    return f"<{tag} class='{classes}'>{''.join(children)}</{tag}>"


WELL_FORMED_HTML = st.recursive(
    st.sampled_from(["a", " ", "&amp;", "б\xa0", "<br>", "<!-- <b> -->"]),
    lambda child_strategy: st.builds(
        _build_element,
        st.sampled_from(["div", "SPAN", "b"]),
        st.sampled_from(["", "x", "x y"]),
        st.lists(child_strategy, max_size=4),
    ),
)


@given(
    WELL_FORMED_HTML,
    st.sampled_from(["div", ".x", "div>span", "b:nth-child(2)", ".y>.x>b"]),
)
def test_matches_standard_library_parser(html, selector):
    expected = [element.raw_text().strip() for element in parse(html).all(selector)]
    assert texts(html, selector) == expected


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' !-&;", "td", "p", "table", "script", "title", "li"])
    )
)
def test_arbitrary_markup_does_not_raise(tokens):
    assert all(isinstance(text, str) for text in texts("".join(tokens), "*"))


@pytest.mark.parametrize(
    ("opening", "filler"),
    [
        ("<b>", "</i>"),
        ("<b>", "<font>x<hr>"),
        ("<b>", "</x{}>"),
        ("<li><ul><b>", "</li><a>"),
    ],
)
def test_parses_megabyte_of_unbalanced_tags_within_time_limit(opening, filler):
    html = opening * 150_000 + "".join(map(filler.format, range(150_000))) + "<u>end"
    start_time = time.process_time()
    assert texts(html, "u") == ["end"]
    assert len(html) > 10**6 and time.process_time() - start_time < 10
