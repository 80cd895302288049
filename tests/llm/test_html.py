"""Main-text extraction returns the full article without boilerplate. All pages are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm import queries
from fleetlake.llm.html_lines import Page
from fleetlake.llm.html_text import detect_dense_lines, main_text, with_main_text
from tests.helpers import table
from tests.llm.samples import collect_by_id, generate_text, with_conflicting_columns

FIRST = generate_text(60, 1)
SECOND = generate_text(45, 2)
CHATTER = generate_text(150, 3)
BODY = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title {FIRST} Yes. {SECOND} End."
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>Title</h1>
        {BODY}<footer>Posted today</footer></article><aside><p>{CHATTER}</p></aside></main>""",
    "named boxes": f"""<div class="cookieNotice">{CHATTER}</div><div id="page" class="has-sidebar">
        <div class="text"><h1>Title</h1>{BODY}</div>
        <div id="comments"><p>{CHATTER}</p></div></div>""",
    "anonymous boxes": f"""<div><ul>{LINKS}</ul></div><div>Buy our things today</div><div><h1>Title
        </h1>{BODY}</div><div><div><b>ann</b><p>{CHATTER}</p></div></div><div>All rights</div>""",
    "table": f"""<table><tr><td><a href=a>A</a> | <a href=b>B</a> | <a href=c>C</a><td>
        <h1>Title</h1>{FIRST}<br>Yes.<br><br>{SECOND}<br>End.<tr><td>Written by us</table>""",
    "no box": f"<ul>{LINKS}</ul><h1>Title</h1>{BODY}<ul>{LINKS}</ul><p>Imprint</p>",
    "box for each paragraph": f"""<div><h1>Title</h1><div>{FIRST}</div><div>Yes.</div>
        <div>{SECOND}</div><div>End.</div></div><div>All rights</div>""",
    "interrupted": f"""<h1>Title</h1><div class=t><p>{FIRST}<p>Yes.</div>
        <div class="ad-slot">Buy</div>
        <div class=t><p>{SECOND}<form>Mail <input></form><p>End.</div>""",
    "wrapped paragraphs": f"""<div><h1>Title</h1><div><p>{FIRST}</div><div><p>Yes.</div>
        <div><p>{SECOND}</div><div><p>End.</div></div><div><p>All rights</div>""",
    "ending in a table": f"""<div class=a><p>{CHATTER}</div><div class=b><h1>Title</h1><ul><li>
        <b>{FIRST}<li>Yes.</ul><table><tr><td><i>{SECOND}<tr><td class=n>End.</table></div>""",
    "form around all": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "article with a header": f"""<article><header><h1>Title</h1><p>By someone</p></header>{BODY}
        <ul>{LINKS}</ul><section class=comments><article>{CHATTER}</article></section></article>
        <article><h2>Next</h2><p>{CHATTER}</p></article>""",
    "hidden parts": f"""<article><h1>Title</h1><p hidden>no<p style="display: none">no</p>{BODY}
        <script>a = "</p><p>no"</script><style>p {{}}</style><!-- <p>no</p> --><svg><text>no""",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_full_article_without_boilerplate(name):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[name]}"
    assert main_text(page) == ARTICLE


PARTS = [generate_text(50, seed) for seed in "abcd"]
OPENING, CLOSING = (
    "<p>{}</p><p>{}</p>".format(*pair) for pair in (PARTS[:2], PARTS[2:])
)
SPLIT_ARTICLE_LAYOUTS = {
    "no class": f"<h1>Title</h1><div>{OPENING}</div><div>{CLOSING}</div>",
    "two classes": f"""<h1>Title</h1><section class=intro>{OPENING}</section>
        <div class=ad>{CHATTER}</div><section class=body>{CLOSING}</section>""",
    "headline in the first": f"<div><h1>Title</h1>{OPENING}</div><div>{CLOSING}</div>",
    "nested": f"<div><h1>Title</h1><div>{OPENING}</div></div><div><div>{CLOSING}</div></div>",
    "partly boxed": f"<h1>Title</h1><div>{OPENING}</div>{CLOSING}",
    "entries": f"<h1>Title</h1><article>{OPENING}</article><article>{CLOSING}</article>",
}


@pytest.mark.parametrize("around", ["<main>{}</main>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize("name", SPLIT_ARTICLE_LAYOUTS)
def test_extracts_article_split_across_containers(name, around):
    page = f"<ul>{LINKS}</ul>{around.format(SPLIT_ARTICLE_LAYOUTS[name])}<div>All rights</div>"
    assert main_text(page) == " ".join(["Title", *PARTS])
    assert main_text(page.replace("<h1>Title</h1>", "")) == " ".join(PARTS)


@pytest.mark.parametrize("around", ["<main>{}</main>", "{}"])
@pytest.mark.parametrize("headline", ["<h1>Title</h1>", ""])
@pytest.mark.parametrize("words", [1, 40])
def test_teaser_in_article_element_does_not_replace_main_content(
    words, headline, around
):
    teaser = f"<article><h1>Next</h1><p>{generate_text(words, 4)}</p></article>"
    main_content = f"<div>{headline}{BODY}</div>"
    expected = ARTICLE if headline else ARTICLE.removeprefix("Title ")
    for parts in ((main_content, teaser), (teaser, main_content)):
        text = main_text(around.format(f"<ul>{LINKS}</ul>".join(parts)))
        assert expected in text if words > 1 else text == expected


def test_extracts_only_article_element_when_it_has_most_dense_text():
    page = f"<article><h1>Title</h1>{BODY}</article><div><p>{generate_text(30, 4)}</p></div>"
    assert main_text(page) == ARTICLE


def test_smoothing_keeps_short_line_between_long_lines_and_drops_distant_lines():
    boilerplate = "<div><span><i></i><b>x</b></span></div>" * 5
    lines = Page(
        f"{boilerplate}<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>{boilerplate}"
    ).lines
    is_dense = detect_dense_lines(lines, np.ones(len(lines), bool))
    assert is_dense[5:8].all() and not is_dense[:4].any() and not is_dense[-4:].any()


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F642; &amp;amp;\n\t c</p>",
            "a&b <i> é🙂 &amp; c",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a>, then<br>more</p>",
            "unbroken link, then more",
        ),
        ("<pre><code><span class=comment># kept</span> x</code></pre>", "# kept x"),
        (f"<header><h1>Site</h1></header><ul>{LINKS}</ul><footer>Bye</footer>", ""),
        ("only text", "only text"),
        (f"<![odd]><p>a &#{'9' * 5000}; &#{'0' * 5000}65;</p></div></b>", "a � A"),
        ("<div><b>" * 20_000 + "deep", "deep"),
    ],
    ids=range(7),
)
def test_decodes_entities_and_handles_edge_case_markup(page, text):
    assert main_text(page) == text


TAGS = "p div article main h1 a nav header form td li script section b".split()
HTML_FRAGMENTS = [
    *(f"<{t}>" for t in TAGS),
    *(f"</{t}>" for t in TAGS),
    "<div class=x>",
    "<",
    "<![",
    "&#",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(HTML_FRAGMENTS) | st.sampled_from(["w", FIRST]), max_size=40
    ).map("".join)
)
def test_malformed_html_yields_whitespace_normalized_text(page):
    text = main_text(page)
    assert text == " ".join(text.split())


def test_handles_null_duplicate_and_very_long_pages(spark):
    rows = [
        (0, None, "old"),
        (1, "", "old"),
        *[(2, f"<article>{BODY * 3000}", "old")] * 2,
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id long, html string, text string")
    )
    full_text = " ".join([ARTICLE.removeprefix("Title ")] * 3000)
    assert sorted(row.text for row in with_main_text(pages_df).collect()) == [
        "",
        "",
        full_text,
        full_text,
    ]
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_query_returns_article_text_for_every_sample_page(
    spark, medium_tables
):
    expected = {}
    for page in pq.read_table(f"{medium_tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected[page["page_id"]] = " ".join(
            html.unescape(re.sub("<.*?>", " ", article)).split()
        )
    assert (
        collect_by_id(queries.page_texts(spark, medium_tables), "text", "page_id")
        == expected
    )
