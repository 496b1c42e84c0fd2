"""Compare the markup functions with a real HTML parser. All documents are synthetic."""

import random
import time

import pytest
from pyspark.sql.functions import col, get, struct, transform

from pitchwork.functions import markup
from pitchwork.functions.markup_patterns import with_class
from tests.brute_force.pages import read as read_table
from tests.brute_force.tree import parse
from tests.brute_force.values import first
from tests.support import make_df, records

LEAVES = [
    "Players",
    " a &amp;&nbsp;b ",
    "&lt;div&gt; &lstrok;&#233;&#x1F600; &unknown; R&D",
    "2&#150;1 &#39; &amp ",
    "1 < 2 > 0",
    "<br>",
    "<div/>",
    "<img class=hit alt='<div>'>",
    "<div>Players</div>",
    "<!-- <div class=hit></a> - -->",
    "<script>if (a<b) '</div><a href=x><!--'</script>",
]
ATTRIBUTES = [
    "",
    "",
    " class=hit",
    ' CLASS = "x hit"',
    " class='hit\ty'",
    ' class="hits no-hit"',
    " title='class=hit > </div>'",
    " data-class=hit",
    " id=o'k",
]


def random_markup(rng, depth):
    if depth == 0 or rng.random() < 0.2:
        return rng.choice(LEAVES)
    if rng.random() < 0.2:
        href = rng.choice(
            ['href="/a?b=1&amp;c"', "HREF=/b", "href='/\"c\"'", "href", "name=x"]
        )
        return f"<a{rng.choice(ATTRIBUTES)} {href}>{rng.choice(LEAVES)}</A>"
    tag = rng.choice(["div", "div", "DIV", "span", "divider"])
    content = "".join(random_markup(rng, depth - 1) for _ in range(rng.randrange(4)))
    return f"<{tag}{rng.choice(ATTRIBUTES)}>{content}</{tag.lower()} >"


def random_table(rng):
    def make_cell():
        tag = rng.choice(["td", "td", "th", "TD"])
        attributes = rng.choice([*ATTRIBUTES, " colspan=2", " id=a COLSPAN='3'"])
        texts = [
            "",
            "7",
            "a b",
            "a  b",
            " 7",
            "7\xa0",
            "a\nb",
            "a > b",
            random_markup(rng, 2),
        ]
        prefix = rng.choice(["", "", "\n ", "<!-- <td>old</td> -->"])
        return f"{prefix}<{tag}{attributes}>{rng.choice(texts)}</{tag}>"

    def make_rows():
        lengths = [rng.randrange(6) for _ in range(rng.randrange(3))]
        return "".join(
            f"<tr>{''.join(make_cell() for _ in range(n))}</tr>" for n in lengths
        )

    return f"<table><thead>{make_rows()}</thead>{make_rows()}<tfoot>{make_rows()}</tfoot></table>"


def read(spark, documents):
    html = col("html")
    hit_pattern = with_class("hit")
    return records(
        make_df(spark, "html string", [(document,) for document in documents]).select(
            "html",
            transform(markup.elements(html, hit_pattern), markup.text).alias("hits"),
            markup.text(markup.first_element(html, hit_pattern)).alias("first_hit"),
            markup.text(markup.find_section_by_heading(html, "Players")).alias(
                "section"
            ),
            markup.links(html).alias("links"),
            markup.comments(html).alias("comments"),
            transform(
                markup.table_rows(get(markup.tables(html), 0)),
                lambda row: struct(row["in_header"], markup.by_position(row)),
            ).alias("rows"),
        )
    )


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(3)
    return read(
        spark, ["".join(random_markup(rng, 5) for _ in range(2)) for _ in range(400)]
    )


def test_elements_are_found_at_any_depth(pages):
    for page in pages:
        expected = [element.text for element in parse(page.html).find(word="hit")]
        assert (page.hits, page.first_hit) == (expected, first(expected)), page.html


def test_links_and_comments(pages):
    for page in pages:
        document = parse(page.html)
        assert [
            tuple(link.values()) for link in page.links
        ] == document.links, page.html
        assert page.comments == document.comments, page.html


def test_find_section_by_heading(pages):
    for page in pages:
        divs = parse(page.html).find("div")
        heading = first(div for div in divs if not div.find() and div.text == "Players")
        section = heading and heading.around("div")
        assert page.section == (section and section.text), page.html


def test_table_cells_and_spans(spark):
    rng = random.Random(6)
    for page in read(spark, [random_table(rng) for _ in range(300)]):
        expected = read_table(first(parse(page.html).find("table"))).rows
        assert [tuple(row.values()) for row in page.rows] == expected, page.html


def test_long_and_deeply_nested_pages_do_not_overflow_stack(spark):
    deep_html = "<div class=hit>" + "<div>" * 5_000 + "in" + "</div>" * 5_001 + "out"
    long_html = "<p>x</p>" * 50_000 + "<!--" + "- " * 100_000 + "--><a href=z>end</a>"
    deep_page, long_page = read(spark, [deep_html, long_html])
    assert deep_page.hits == ["in"]
    assert long_page.links == [{"href": "z", "link_text": "end"}]


def test_unclosed_tags_parse_in_linear_time(spark):
    def measure_parse_time(num_items):
        page = (
            "<ul>"
            + "".join(f"<li class=hit><b>{n}</b>" for n in range(num_items))
            + "</li>after"
        )
        start = time.perf_counter()
        assert read(spark, [page])[0].hits == [str(n) for n in range(num_items)]
        return time.perf_counter() - start

    baseline_seconds = measure_parse_time(500)
    assert measure_parse_time(8_000) < 16 * baseline_seconds


def test_malformed_markup_does_not_raise(spark):
    malformed = [
        "<div class=hit>open",
        "</div><div>Players</div></div>",
        "<a href='x",
        "<!--",
        None,
    ]
    malformed += ["<p class=hit>&#99999999999;&#x123456789;</p>", "<table><tr><td>1<td"]
    assert read(spark, malformed)[0].hits == ["open"]
