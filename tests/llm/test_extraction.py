import html
import re

import pytest

from brewline.llm.corpus import SCHEMAS
from brewline.llm.extraction import extract_main_text, select_content_paths
from brewline.llm.page_outline import PageOutline
from brewline.llm.queries import page_texts
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.samples import prose, stored, with_conflicting_columns

BOILERPLATE_TEXT = prose(60, "noise")
MENU = "<ul>" + '<li><a href="/">Some section</a>' * 5 + "</ul>"

# Synthetic pages, each with the main text "Title", "One." and "Two." surrounded by boilerplate.
LAYOUTS = {
    "semantic": f"""<title>{BOILERPLATE_TEXT}</title><header><h1>Site</h1>{BOILERPLATE_TEXT}</header><nav>{BOILERPLATE_TEXT}</nav>
        <main><article><header><h1>Title</h1></header><p>One.<aside>{BOILERPLATE_TEXT}</aside><p>Two.
        <footer>{BOILERPLATE_TEXT}</footer></article></main><footer>{BOILERPLATE_TEXT}</footer>""",
    "named": f"""<div id="cookieBar">{BOILERPLATE_TEXT}</div><div class="page with-sidebar">
        <div class="post tag-social"><div class="entry-header"><h1>Title</h1></div>
        <div class="body"><p>One.</p><div class="ad-slot">{BOILERPLATE_TEXT}</div><p>Two.</p></div></div>
        <div class="sidebar"><p>{BOILERPLATE_TEXT}</p></div></div>""",
    "comments": f"""<article><h1>Title</h1><section><p>One.</section><section><p>Two.</section>
        <section id="comments"><article><p>{BOILERPLATE_TEXT}</p></article><form>{BOILERPLATE_TEXT}</form></section>""",
    "wrapped in a form": f"""<form>{MENU}<div><h1>Title</h1>One.<br>Two.{MENU}
        <button>Send</button></div></form>""",
    "nameless": f"<div>{BOILERPLATE_TEXT}</div><div><h1>Title</h1><p>One.<p>Two.</div><div>{BOILERPLATE_TEXT}</div>",
    "grid": '<div class="col-8"><h2>Title</h2><p>One.<p>Two.</div><div class="col-4">Hi.</div>',
    "site name as the only h1": """<div><div id="header"><h1>Site</h1></div><div class="post">
        <h2>Title</h2><div class="text"><p>One.<p>Two.</div></div><div>Imprint.</div></div>""",
    "lesser title in a header": f"""<header><h2>Site</h2></header><article><header><h2>Title</h2>
        </header><p>One.<div class="comments-header"><h3>{BOILERPLATE_TEXT}</h3></div><p>Two.</article>""",
    "heading named after its text": """<article><h1>Title</h1><h2 id="binary-search">One.</h2>
        <p>Two.<h3 class="related-title">More</h3></article>""",
    "highlighted code": f"""<article><h1>Title</h1><pre><b><span class="comment">One.</span></pre>
        <p><code>Two.<div class="comment">{BOILERPLATE_TEXT}</div></article>""",
    "comments with an h1": f"""<article><h1>Title</h1><p>One.<p>Two.<section class="comments">
        <h1>Replies</h1><p>{BOILERPLATE_TEXT}</section></article><div id="sidebar"><h1>Us</h1>{BOILERPLATE_TEXT}</div>""",
    "teaser before the article": f"""<aside><article><h1>Teaser</h1>{BOILERPLATE_TEXT}</article></aside>
        <div class="content-sidebar-wrap"><div><h1>Title</h1><p>One.<p>Two.</div></div>""",
    "table": f"<table><tr><td>{MENU}<td class=x><h2>Title</h2><p>One.<p>Two.</table>",
    "scripts and hidden": f"""<script>let end = "</article>";</script><article><h1>Ti<b>tle</h1>
        <style>p {{}}</style><p>O<!-- {BOILERPLATE_TEXT} -->ne<span hidden>{BOILERPLATE_TEXT}</span>&#46;</i></p>
        <p style="display: none">{BOILERPLATE_TEXT}</p><p>&nbsp;Two.\n</p></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    page = PageOutline(LAYOUTS[layout])
    assert page.text_at(page.best_path()) == "Title\nOne.\nTwo."


def test_extracts_article_text_from_stored_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in stored(medium_dir, "pages", "page_id", "url", "html"):
        article = re.search(r"(?s)<article>(.*)</article>", page)[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, medium_dir).drop("path"), expected)


def test_host_content_path_overrides_incorrect_page_path(spark):
    def build_page(number, text):
        return f'<div class="a n-10{number}"><p>{text}</div><div class="b"><p>{BOILERPLATE_TEXT}</div>'

    texts = ["Short.", "", *(prose(200, n) for n in range(4))]
    rows = [
        (n, f"HTTPS://Example.org:443/{n}", build_page(n, text))
        for n, text in enumerate(texts)
    ]
    second_template = [
        (n, "http://example.org", "<section>Other.</section>") for n in (10, 11)
    ]
    standalone_pages = [
        (20, "https://example.net/", rows[0][2]),
        (21, None, rows[0][2]),
    ]
    pages_df = make_df(
        spark, rows + second_template + standalone_pages, SCHEMAS["pages"]
    )

    assert_rows_equal(
        select_content_paths(pages_df),
        [("example.org", ["body/div.a.n-#", "body/section"])],
    )
    assert_rows_equal(
        extract_main_text(pages_df).select("page_id", "text"),
        [
            *enumerate(texts),
            (10, "Other."),
            (11, "Other."),
            (20, BOILERPLATE_TEXT),
            (21, BOILERPLATE_TEXT),
        ],
    )


def test_returns_one_row_per_edge_case_page(spark):
    long_text = prose(200_000, "long")
    # Synthetic pages, some deliberately malformed, mapped to their expected text.
    cases = {
        None: "",
        "": "",
        f"<nav>{BOILERPLATE_TEXT}</nav>": "",
        "﻿no markup &lt;p&gt; &amp;amp;": "no markup <p> &amp;",
        "<div>" * 5_000 + "deep" + "</span>" * 5_000: "deep",
        f"<p>&#{'9' * 5_000};<![odd]><p class>cut off<a href='": "�\ncut off",
        f"<article><p>{long_text}": long_text,
    }
    rows = [
        (None, url, page) for page in cases for url in (None, "?", "//example.org")
    ] * 2
    extracted_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, SCHEMAS["pages"]))
    )
    expected = [(page_id, url, cases[page]) for page_id, url, page in rows]
    assert_rows_equal(extracted_df.drop("path"), expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], SCHEMAS["pages"])).count() == 0
