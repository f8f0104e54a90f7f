"""Tests for main text extraction, using synthetic HTML pages with known article text."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealtrail.llm import queries
from dealtrail.llm.html_extraction import extract_main_text, vote_on_paths
from dealtrail.llm.page_layout import Page
from dealtrail.sources.frames import create_literal_df
from tests.llm.corpus import LONG_TEXT, prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
MENU_HTML = "<ul>" + '<li><a href="/x">Section</a>' * 5 + "</ul>"
BODY_HTML = "<p>The first paragraph of the article.</p><p>And the second one.</p>"
EXPECTED_TEXT = "The first paragraph of the article. And the second one."


def extract_single_page_text(source: str) -> str:
    page = Page(source)
    return page.text(
        [
            node
            for container in page.best_containers(1)
            for node in page.at_path(container.path)
        ]
    )


def words(seed: int, count: int) -> str:
    return " ".join(prose(random.Random(seed), count))


@pytest.mark.parametrize(
    "source",
    [
        BODY_HTML,
        f"<title>Not this</title><nav>{MENU_HTML}</nav><article>{BODY_HTML}</article><footer>{BODY_HTML * 3}",
        f"<div>{MENU_HTML}</div><div id=c>{BODY_HTML}</div><div class='x'>Imprint</div>",
        f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td class=sidebar>{BODY_HTML * 2}</table>",
        f"<main>{BODY_HTML}<section id=comments><article>{BODY_HTML * 9}</article></section></main>",
        f"<form><div class='content-sidebar'><main>{BODY_HTML}</main><aside>{BODY_HTML}</aside></div></form>",
        f"<article><div class=adBox>Buy</div>{BODY_HTML}<form>Your mail</form>{MENU_HTML}</article>",
        f"<div class='cookie-notice'>{BODY_HTML * 2}</div><div class='post tag-social'>{BODY_HTML}</div>",
        f"<div>{BODY_HTML}<p hidden>no<p style='display: none'>no</p><!-- <p>no</p> --></div>",
        f"<script>a = '</div><p>no'</script><STYLE>p {{}}</STYLE><div title='a>b'>{BODY_HTML}</span>",
        f"<div>{BODY_HTML}<p><select><option>no</select><svg><path/><text>no</text></svg></p></div>",
        f"<header><h1>Site</h1><p>Its motto</p></header><div>{BODY_HTML}</div>",
        f"<div class=main-header><h1>Site</h1></div><div class=story>{BODY_HTML}</div>",
        f"<div><h1>Site</h1></div><div>{BODY_HTML}</div><div><p>About us</div><div>Imprint</div>",
        f"<table><tr><td>Site<tr><td>{MENU_HTML}<td>{BODY_HTML}<td>Buy now<tr><td>Imprint</table>",
        f"<div class=post>{BODY_HTML}<div class=relatedposts>More</div><div id=sitefooter>Us</div>",
    ],
)
def test_removes_boilerplate(source):
    assert extract_single_page_text(source) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>un<b>bro</b>ken<br>line\n\t two<p>next", "unbroken line two next"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x41; 1 < 2", "<b> &amp; éA 1 < 2"),
        (
            "<article><header><h1>Title</h1><p>By me</header><section>Text</section>",
            "Title Text",
        ),
        (
            f"<div class=post><h1>Title</h1><div class=body>{BODY_HTML}</div></div>",
            f"Title {EXPECTED_TEXT}",
        ),
        (
            f"<div><h1>Title</h1>{BODY_HTML}<div id=comments><h1>Yours</h1>{BODY_HTML * 3}",
            f"Title {EXPECTED_TEXT}",
        ),
        (
            f"<h1>Site</h1><div class=post><h2>Title</h2><div class=body>{BODY_HTML}",
            f"Title {EXPECTED_TEXT}",
        ),
        (
            f"<main><header><h1>Title</h1><p>By me</header>{BODY_HTML}</main>",
            f"Title {EXPECTED_TEXT}",
        ),
        (
            f"<div id=post><div id=post-header><h1>Title</div><div id=text>{BODY_HTML}",
            f"Title {EXPECTED_TEXT}",
        ),
        (
            f"<main><h1>A</h1><p>Lead<div class=text>{BODY_HTML}</div><p>End</main>",
            f"A Lead {EXPECTED_TEXT} End",
        ),
        (
            f"<article><h1>Title</h1>{BODY_HTML}</article><article><h2>Next</h2><p>Soon",
            f"Title {EXPECTED_TEXT}",
        ),
        (
            f"<div class=story><div>{BODY_HTML * 2}</div><div><p>End</div></div>",
            f"{EXPECTED_TEXT} {EXPECTED_TEXT} End",
        ),
        (f"<div>{EXPECTED_TEXT}</div><div>End</div>", f"{EXPECTED_TEXT} End"),
        (
            "<div id=post><div id=post-header><h1>A long title</div><p>Hi",
            "A long title Hi",
        ),
        (
            "<article>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table><pre>f</pre>",
            "a b c d e f",
        ),
        (
            "<div><p>See<p><a href=x>this link</a><h2 id=social>Social</h2>",
            "See this link Social",
        ),
    ],
)
def test_preserves_full_article_text(source, text):
    assert extract_single_page_text(source) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from('< > / p a div article td h1 <!-- & # 1 = " x script'.split())
    )
)
def test_normalizes_whitespace_for_malformed_html(fragments):
    text = extract_single_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    pages_df = queries.read_table(spark, data_dir, "pages").select("page_id", "html")
    for row in queries.main_text(spark, data_dir).join(pages_df, "page_id").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)


@pytest.mark.usefixtures("tiny_slices", "no_broadcasts")
def test_host_consensus_overrides_per_page_heuristic(spark):
    """Class names identify neither the user comments on one host nor the boilerplate on the other."""

    def make_page_row(page_id: int, host: str, article: str, boilerplate: str) -> tuple:
        source = f'<div class="k n{page_id}"><p>{article}</div><div class="z"><p>{boilerplate}</div>'
        return page_id, f"https://{host}/{page_id}", source

    articles = {
        page_id: words(page_id, 8 if page_id == 0 else 60) for page_id in range(20)
    }
    rows = [
        *(
            make_page_row(n, "chatty.org", articles[n], words(100 + n, 20))
            for n in range(10)
        ),
        *(
            make_page_row(n, "Formal.org", articles[n], words(999, 150))
            for n in range(10, 20)
        ),
    ]
    assert (
        extract_single_page_text(rows[0][2]) != articles[0]
        and extract_single_page_text(rows[10][2]) != articles[10]
    )
    extracted = extract_main_text(create_literal_df(spark, rows, PAGE_SCHEMA)).collect()
    assert {row.page_id: row.text for row in extracted} == articles
    assert {(row.content_path, row.by_consensus) for row in extracted} == {
        ("body>div.k.n0", True)
    }


def test_supports_multiple_templates_per_host_and_breaks_ties_by_path(spark):
    templates = ["<div class=old>{}</div>", "<div class=new>{}</div>"]
    rows = [
        (n, "http://a.org/", templates[n % 2].format(words(n, 9))) for n in range(8)
    ]
    paths = vote_on_paths(create_literal_df(spark, rows, PAGE_SCHEMA)).collect()
    assert paths == [("a.org", ["body>div.new", "body>div.old"])]


def test_returns_text_for_every_edge_case_page(spark):
    cases = [
        ("http://a.org/", None, ""),
        ("http://a.org/", "", ""),
        ("http://a.org/", f"<nav>{MENU_HTML}</nav><footer>Imprint</footer>", ""),
        (None, BODY_HTML, EXPECTED_TEXT),
        (None, BODY_HTML, EXPECTED_TEXT),
        ("http://b.org/", f"<p>{LONG_TEXT}", LONG_TEXT),
        ("http://c.org/", "<div>" * 20_000 + "deep &#" + "9" * 5_000, "deep \ufffd"),
    ]
    pages_df = create_literal_df(
        spark, [(None, url, source) for url, source, _ in cases], PAGE_SCHEMA
    )
    rows = extract_main_text(
        with_conflicting_columns(pages_df, "text", "host", "paths")
    ).collect()
    assert sorted(((r.url, r.html, r.text) for r in rows), key=repr) == sorted(
        cases, key=repr
    )
    assert {(row.host, row.paths, row["a.b c"]) for row in rows} == {("mine",) * 3}
