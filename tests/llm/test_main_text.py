import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesatlas.llm import queries
from salesatlas.llm.main_text import (
    article_text,
    extract_main_text,
    smooth,
    split_threshold,
)
from tests.llm.corpus import pages, generate_text, with_conflicting_columns
from tests.support.frames import run_duckdb_query, get_final_plan, sql_rows

ONE, TWO, THREE, NOISE = (generate_text(seed, 60) for seed in range(4))
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
ARTICLE = f"Title {ONE} Yes. {TWO}"
NAV_LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS}</nav><main><article>{BODY}</article>
        <section id="comments"><article><p>{NOISE * 5}</p></article></section></main>
        <aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>""",
    "named": f"""<div class="cookieNotice">{NOISE}</div><div id="top">{NAV_LINKS}</div>
        <div class="layout has-sidebar"><div class="post">{BODY}<div class="ad-slot">Buy</div></div>
        <div class="side_bar">More</div></div>""",
    "anonymous": f"""<div>{NAV_LINKS}</div><div><b>Offer</b> <i>today</i></div><div>{NAV_LINKS}</div>
        <div>{BODY}</div><div>{NAV_LINKS}</div><div>&copy; 2024 <a href="/">Site</a></div>""",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{BODY}<td>{NAV_LINKS}<tr><td>All rights kept</table>",
    "flat": f"{NAV_LINKS}<div>Hi</div>{NAV_LINKS}{BODY}{NAV_LINKS}<div>Bye</div>",
    "wrapped in a form": f"<form>{NAV_LINKS}<div>{BODY}</div></form><form><p>Sign in</p></form>",
    "wrapped without a headline": f"""<div class="with-sidebar"><main>{BODY.replace("h1", "h2")}
        <div class="comments"><p>{NOISE * 5}</div></main></div>""",
    "headline apart": f"{NAV_LINKS}<h1>Title</h1><div><p>{ONE}<p>Yes.<p>{TWO}</div>{NAV_LINKS}",
    "line breaks": f"{NAV_LINKS}<div>Title<br>{ONE}<br/><br>Yes.<br>{TWO}</div>{NAV_LINKS}",
    "in parts": f"""<div class="part"><h1>Title</h1><p>{ONE}</p></div><div class="x">{NAV_LINKS}</div>
        <div class="part"><p>Yes.</p><p>{TWO}</p></div>""",
    "in sections": f"""{NAV_LINKS}<div><h1>Title</h1><section id="rise"><p>{ONE}<p>Yes.</section>
        <section id="fall"><p>{TWO}</section></div><div>Bye</div>""",
    "unmarked comments": f"""{NAV_LINKS}<div>{BODY}</div><div><div><b>Someone</b><p>{NOISE * 3}</div>
        <div><b>Other</b><p>{NOISE}</div></div><div><p>{NOISE}<p>All rights kept</div>""",
    "cluttered": f"""<article><header><h1>Title</h1><p>By Someone</p></header><p>{ONE}</p>
        <script>var end = "</p></article>";</script><style>p {{}}</style><!-- <p>old</p> -->
        <p hidden>{NOISE}</p><p>Yes.<span class="ad">Buy</span></p><form><label>Mail</label></form>
        <p>{TWO}</p><button>Like</button>{NAV_LINKS}<footer>Filed under</footer></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = (
        f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
    )
    assert article_text(page) == article_text(f"{page}</body></html>") == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;lt;&#233;&#x41; <a href=x>d</a> </p>",
            "a bc &lt;éA d",
        ),
        (
            "<article><p><a href=x>Just a link</a></p><ul><li>One<li>Two</ul>",
            "Just a link One Two",
        ),
        ("<article><p><b>Open<br><p>tags</i> <![if x]>stay", "Open tags stay"),
        (f"<nav>{NAV_LINKS}</nav><article></article><footer>{NOISE}</footer>", ""),
        (f"<article><h1>A</h1></article><footer>{NOISE}</footer>", "A"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
        ("1 < 2 plain", "1 < 2 plain"),
    ],
)
def test_handles_entities_whitespace_and_malformed_html(page, text):
    assert article_text(page) == text


HTML_FRAGMENTS = """
    <p> </p> <div> </div> <a> </a> <b> </b> <li> <td> <tr> <br> </br> <h1> <nav> </nav> <header>
    <article> </article> <html> </html> <body> </body> <form> <script> <!-- <![ <? < > &# & x word
""".split()


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_returns_normalized_text_for_arbitrary_markup(page):
    text = article_text(page)
    assert text == " ".join(text.split())


@given(st.lists(st.floats(0.1, 9), min_size=1, max_size=20))
def test_split_threshold_minimizes_within_cluster_variance(values):
    points = np.array([0.0, *values])

    def compute_inertia(threshold):
        clusters = (points[points < threshold], points[points >= threshold])
        return sum(len(cluster) * cluster.var() for cluster in clusters)

    assert compute_inertia(split_threshold(np.array(values))) == pytest.approx(
        min(map(compute_inertia, values))
    )


def test_smooth_applies_normalized_gaussian_kernel():
    smoothed = smooth(np.eye(9)[4])
    assert smoothed.sum() == pytest.approx(1)
    assert smoothed[3] == smoothed[5] == pytest.approx(smoothed[4] * np.exp(-0.5))


def test_handles_edge_case_duplicate_and_very_long_pages(spark):
    rows = [(1, None, None), (None, "u", ""), (2, "u", BODY), (2, "u", BODY)]
    rows += [(3, "u", f"<p>{THREE}</p>" * 5000), (4, "u", "<div><b>" * 20_000 + "Deep")]
    expected_texts = ["", "", ARTICLE, ARTICLE, " ".join([THREE] * 5000), "Deep"]
    extracted_df = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "Text")
    )
    run_duckdb_query(
        extracted_df.select("page_id", "text"),
        zip((row[0] for row in rows), expected_texts),
    )
    assert "Exchange" not in get_final_plan(extracted_df)


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_extracts_article_from_each_page(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for page_id, url, page in sql_rows(data_dir, "FROM pages"):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    run_duckdb_query(queries.page_texts(spark, data_dir), expected)


def test_extracts_most_articles_without_semantic_markup(data_root):
    def strip_semantic_markup(page):
        return re.sub(r'(?<=[</])(nav|article|footer|div class="ad")(?=>)', "div", page)

    originals = [
        page
        for (page,) in sql_rows(str(data_root / "sf0.01"), "SELECT html FROM pages")
    ]
    assert (
        np.mean(
            [
                article_text(strip_semantic_markup(p)) == article_text(p)
                for p in originals
            ]
        )
        > 0.95
    )
