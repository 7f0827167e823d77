"""Test article extraction and boilerplate removal on pages the decision tree was not trained on.

All pages here are synthetic test data.
"""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.llm import html_extraction, queries
from farelake.llm.decision_tree import to_sql
from farelake.llm.html_blocks import FEATURES, describe
from farelake.llm.sample_pages import generate_sample_pages
from tests.llm.corpus import table

LEAD_SENTENCE = "The ferry left the harbour an hour late, and nobody on board seemed to mind it at all."
ARTICLE_PARAGRAPHS = [
    f"{LEAD_SENTENCE} {LEAD_SENTENCE}",
    "It rained.",
    f"{LEAD_SENTENCE} {LEAD_SENTENCE} {LEAD_SENTENCE}",
    "The end.",
]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/c">Contact</a></ul>'
COOKIE_NOTICE = (
    "We use cookies to improve this site. By going on you agree that we may store them."
)
USER_COMMENT = "I was on that boat last year and I must say that the coffee was even worse than the wait."

LAYOUTS = {
    "semantic": f"""<header><h1>Gazette</h1></header><nav>{MENU_HTML}</nav><div>{COOKIE_NOTICE}</div><main>
        <article><header><h1>Late ferry</h1><p>By a reporter</p></header>{ARTICLE_HTML}
        <aside>{USER_COMMENT}</aside><footer>Filed under travel</footer>
        <section id="comments"><article><p>{USER_COMMENT} {USER_COMMENT}</p></article></section></article>
        <form><p>{COOKIE_NOTICE}</p><input><button>Send</button></form></main>
        <footer>{COOKIE_NOTICE}</footer>""",
    "named": f"""<body class="has-sidebar"><form id="page"><div id="topNav">{MENU_HTML}</div>
        <div class="cookie-bar"><p>{COOKIE_NOTICE}</p></div><div class="post tag-social">
        <h1>Late ferry</h1>
        <div class="ad-slot">{COOKIE_NOTICE}</div><div class="post-body">{ARTICLE_HTML}</div></div>
        <div class="comment-list">{f"<p>{USER_COMMENT}</p>" * 9}</div></form>""",
    "bare": f"""<div>{MENU_HTML}</div><div>{COOKIE_NOTICE}</div><div><h1>Late ferry</h1>{ARTICLE_HTML}</div>
        <div><h3>Replies</h3>{f"<div><div><a href=/u>kim</a></div><p>{USER_COMMENT}</p></div>" * 3}</div>
        <div>{MENU_HTML}</div><div>Copyright the Gazette. All rights reserved.</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td><h1>Late ferry</h1>{ARTICLE_HTML}<tr><td>Copyright the Gazette""",
    "misnested": f"<b><aside></b>{COOKIE_NOTICE}</aside><article><h1>Late ferry</h1></b>{ARTICLE_HTML}",
    "flat": f"<body><nav>{MENU_HTML}</nav><h1>Late ferry</h1>{ARTICLE_HTML}<footer>{COOKIE_NOTICE}</footer></body>",
    "column frame": f"""<div class="layout sidebar-right"><article><h1>Late ferry</h1>{ARTICLE_HTML}
        </article><aside>{MENU_HTML}</aside></div><div id="comments">{f"<p>{USER_COMMENT}</p>" * 20}</div>""",
    "widget frame": f"""<div class="header"><h1>Gazette</h1></div><div class="widget">
        <div class="post"><h3>Late ferry</h3>{ARTICLE_HTML}</div></div>
        <div class="widget"><div class="content">{COOKIE_NOTICE}</div></div>""",
    "form frame": f"""<form><div id="nav">{MENU_HTML}</div><div id="content"><h2>Late ferry</h2>{ARTICLE_HTML}
        </div><div id="footer">{COOKIE_NOTICE}</div></form>""",
    "long sidebar": f"""<div class="sidebar"><div class="content">{f"<p>{USER_COMMENT}</p>" * 20}</div>
        </div><div><h1>Late ferry</h1>{ARTICLE_HTML}</div>""",
    "plain": f"<title>Gazette</title><h1>Late ferry</h1>{ARTICLE_HTML}",
}


@pytest.fixture(scope="module")
def tree(spark):
    return html_extraction.train_default_tree(spark)


def extract_texts(spark, tree, sources):
    pages_df = table(spark, zip(sources), pa.schema({"html": pa.string()}))
    rows = html_extraction.extract_main_text(
        pages_df.withColumn("text", F.lit(0)), tree
    ).collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a&amp;b &lt;i&gt; &#x1F600;&eacute; &amp;amp;", ["a&b <i> 😀é &amp;"]),
        (
            "<p> in<b>line</b>\n\t<i>text</i><br>on<br> <br>a<p>b",
            ["inline text on", "a", "b"],
        ),
        (
            '<script>x="</p><p>"</script><STYLE>p{}</STYLE>a<!-- <p>no -->b<!-- open',
            ["ab"],
        ),
        (
            '<a title="1 > 0">1 < 2</a><div hidden>no</div><svg/><p>yes<![odd',
            ["1 < 2", "yes"],
        ),
        ("</div></p><td>a<td>b</tr>&#" + "9" * 5000, ["a", "b", "\ufffd"]),
    ],
    ids=["references", "breaks", "raw text", "attributes", "broken"],
)
def test_parses_html_into_text_blocks(source, blocks):
    assert [text for text, _ in describe(source)] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <a href=x> </a> <li> <article> </html> < & x".split())
    )
)
def test_arbitrary_markup_does_not_raise(parts):
    assert all(
        len(features) == len(FEATURES) for _, features in describe(" ".join(parts))
    )


def test_extracts_article_from_every_layout(spark, tree):
    actual = dict(zip(LAYOUTS, extract_texts(spark, tree, LAYOUTS.values())))
    assert actual == dict.fromkeys(
        LAYOUTS, "\n\n".join(["Late ferry", *ARTICLE_PARAGRAPHS])
    )


def test_handles_null_empty_deeply_nested_and_long_pages(spark, tree):
    nested_page = "<article>" + "<div>" * 5000 + ARTICLE_HTML
    long_page = f"<article>{ARTICLE_HTML * 2000}"
    actual = extract_texts(
        spark, tree, [None, None, "", f"<nav>{MENU_HTML}</nav>", nested_page, long_page]
    )
    assert actual == [
        "",
        "",
        "",
        "",
        "\n\n".join(ARTICLE_PARAGRAPHS),
        "\n\n".join(ARTICLE_PARAGRAPHS * 2000),
    ]
    assert extract_texts(spark, tree, []) == []


def test_held_out_accuracy_on_labelled_blocks(spark, tree):
    held_out_df = html_extraction.label_blocks(
        generate_sample_pages(spark, range(1000, 1150))
    )
    assert (
        held_out_df.selectExpr(
            f"avg(int(is_main = {to_sql(tree, 'features')}))"
        ).first()[0]
        > 0.98
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages_df = queries.read_table(spark, sample_dir, "pages").select("page_id", "html")
    for page in (
        queries.main_texts(spark, sample_dir).join(pages_df, "page_id").collect()
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert (
            page.text.split() == html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
