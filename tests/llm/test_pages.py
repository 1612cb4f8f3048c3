"""Tests for article extraction from synthetic HTML pages with various layouts."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from opsflow.llm.pages import find_dense_lines, extract_main_text, extract_article
from tests.llm import corpus
from tests.support import table_rows

A, B, C, OTHER = (corpus.generate_text(name, 60) for name in "abcd")
BODY = f"<p>{A}</p><h2>Part two</h2><p>Short.</p><p>{B}</p><ul><li>Point</li></ul><p>{C}</p>"
ARTICLE = ["Title", A, "Part two", "Short.", B, "Point", C]
MENU = "<ul>" + "<li><a href='/'>Somewhere else</a></li>" * 6 + "</ul>"
COMMENT_HTML = (
    f"<div><b>reader</b> <i>today</i><p>{OTHER}</p><a href='#'>Answer</a></div>"
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>
        <header><h1>Title</h1></header>{BODY}<aside>{OTHER}</aside><footer>Tags</footer></article>
        <section>{f"<article><p>{OTHER * 9}</p><p>x</p></article>" * 2}</section></main>""",
    "named": f"""<div class="page with-sidebar"><div id="cookieNotice"><p>{OTHER}</p></div>
        <div class="post"><h1>Title</h1><div class="ad-slot">{OTHER}</div>{BODY}
        <form><p>Sign up</p><textarea>{OTHER}</textarea></form></div>
        <div id="comments">{COMMENT_HTML * 9}</div></div>""",
    "nameless": f"""<div>{MENU}</div><div><div><h1>Title</h1><div>{BODY}</div></div>
        <div>{MENU}<p>About this site</p></div><div>{COMMENT_HTML * 9}</div></div><div>© Nobody</div>""",
    "sections": f"""{MENU}<div><h1>Title</h1><div class="s"><p>{A}<h2>Part two</h2><p>Short.</div>
        <div class="s"><p>{B}<ul><li>Point</ul><p>{C}</div></div>{MENU}""",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<td>Offers<tr><td>© Nobody</table>",
    "flat": f"<body>{MENU}<h1>Title</h1>{BODY}{MENU}<div>© Nobody</div></body>",
    "lead": f"""<div>{MENU}</div><div><h1>Title</h1><p>{A}</p><div><h2>Part two</h2><p>Short.</p>
        <p>{B}</p><ul><li>Point</li></ul><p>{C}</p></div></div><div>{MENU}</div>""",
    "parts of main": f"""{MENU}<main><h1>Title</h1><div class=a><p>{A}</p></div><div class=b>
        <h2>Part two</h2><p>Short.<p>{B}</div><div class=c><ul><li>Point</ul><p>{C}</div></main>""",
    "headed comments": f"""{MENU}<article><h1>Title</h1>{BODY}
        <section><h3>9 Comments</h3>{COMMENT_HTML * 9}</section></article>""",
    "comments beside": f"""{MENU}<div><h2>Title</h2>{BODY}</div>
        <div><h3>Kommentare (9)</h3>{f"<p>{OTHER}</p>" * 9}</div>""",
    "nested articles": f"""{MENU}<article><h1>Title</h1>{BODY}
        <section>{f"<article><p>reader</p><p>{OTHER}</p></article>" * 3}</section></article>""",
    "long comment": f"""{MENU}<div class=a><h1>Title</h1>{BODY}</div>
        <div class=b><div class=c><p>reader<p>{OTHER * 5}</div>{COMMENT_HTML}</div>""",
    "descriptive classes": f"""{MENU}<article class="post has-comments category-social">
        <h2>Title</h2>{BODY}</article><div id=comments>{COMMENT_HTML * 9}</div>""",
    "titled wrapper": f"""{MENU}<div class=sidebar-right><div><h1>Title</h1>{BODY}</div></div>
        <div id=comments>{COMMENT_HTML * 9}</div>""",
    "untitled wrapper": f"""<header><h1>Site</h1></header><div class=content-sidebar-wrap>
        <div class=post><h2>Title</h2>{BODY}</div><aside>{OTHER}</aside></div>""",
    "page in a form": f"<form>{MENU}<div class=post><h2>Title</h2>{BODY}</div></form>",
    "bare notice and sidebar": f"""<div><p>{OTHER}<p>{OTHER}</div><div>{MENU}</div>
        <div><h1>Title</h1>{BODY}</div><div>{MENU}<p>{OTHER}<p>{OTHER}</div>""",
    "entry header": f"""{MENU}<div><div class=entry-header><h1>Title</h1></div>
        <div class=entry-content>{BODY}</div></div>""",
    "header in main": f"{MENU}<main><header><h1>Title</h1></header>{BODY}</main>",
    "box of links": f"<article><h1>Title</h1>{BODY}<div><h3>Read more</h3>{MENU}</div></article>",
    "site name as title": f"""<div><div><h1>Site</h1><p>A motto</p></div>{MENU}
        <div class=post><h2>Title</h2>{BODY}</div></div>""",
}
PAGES_WITHOUT_ARTICLE = [
    f"<header><h1>Site</h1></header>{MENU}<div class=sidebar><h3>About</h3><p>{OTHER}</div>",
    f"{MENU}<div><h2>Comments</h2>{COMMENT_HTML * 3}</div>",
    f"<div class=header><h1>Site</h1></div>{MENU}<div class=cookies><p>{OTHER}</div>",
    "<form><h2>Sign in</h2><p>Name<p>Password</form>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_article(LAYOUTS[layout]).split("\n\n") == ARTICLE


@pytest.mark.parametrize(
    "page", PAGES_WITHOUT_ARTICLE, ids=range(len(PAGES_WITHOUT_ARTICLE))
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_article(page) == ""


def test_smoothing_keeps_short_line_in_dense_region_and_ignores_isolated_line():
    ratios = np.array([1, 1, 12, 1, 1, 1, 300, 200, 4, 250, 300, 0, 0, 1])
    assert list(np.flatnonzero(find_dense_lines(ratios))) == [6, 7, 8, 9, 10]


def test_preserves_linked_paragraphs_headings_with_ids_and_code_comments():
    page = f"""<article><p>{A}<p><a href=x>The source</a><p><a>Back</a> | <a>Next</a>
        <h2 id="related-work">Others</h2><pre>x = 1 <span class="comment"># one</span></pre>"""
    assert extract_article(page).split("\n\n") == [
        A,
        "The source",
        "Others",
        "x = 1 # one",
    ]


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = """<title>no</title><script>let p = "</p>no"</script><![odd]><article><!-- no -->
        <p> a&amp;b &lt;i&gt;\n&#x1F600; <b>bo<i>ld</b>er<br>next <a href=x>link</a><p hidden>no
        <p>one<br> <br>two</span></div><style>no</style><p>cut &copy"""
    assert extract_article(page) == "a&b <i> 😀 bolder next link\n\none\n\ntwo\n\ncut ©"


@given(
    st.lists(
        st.sampled_from(
            [*"<>&/!-[?;# a", "<p>", "</p>", "<td>", "<a>", "</html>", "<li>"]
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_parser_handles_arbitrary_markup(fragments):
    text = extract_article("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_rows(spark):
    schema = pa.schema(
        {"page_id": pa.int64(), "html": pa.string(), "text": pa.string()}
    )
    nested_html = "<div>" * 20_000 + "deep"
    long_html = f"<p>{A}" * 3_000
    rows = [
        (1, None),
        (2, ""),
        (3, MENU),
        (4, nested_html),
        (5, long_html),
        *[(None, "😀", "old")] * 2,
    ]
    actual = extract_main_text(
        corpus.with_conflicting_columns(corpus.make_frame(spark, schema, rows))
    ).collect()
    corpus.assert_conflicting_columns_preserved(actual)
    expected_texts = ["", "", "", "deep", "\n\n".join([A] * 3_000), "😀", "😀"]
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in expected_texts
    ]
