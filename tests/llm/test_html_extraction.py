"""Tests for HTML main text extraction. All pages here are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from returnrisk.llm import queries
from returnrisk.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.corpora import make_corpus_df, random_text
from tests.support import assert_same_rows


def random_sentences(seed: int, count: int) -> str:
    return " ".join(
        f"{random_text(100 * seed + n, 5)}, {random_text(n, 7)}." for n in range(count)
    )


PARAGRAPHS = [
    random_sentences(1, 4),
    "Short.",
    random_sentences(2, 5),
    random_sentences(3, 3),
]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE = "\n".join(["Title", *PARAGRAPHS])
OTHER_TEXT = random_sentences(4, 2)
LINKS = (
    "<ul>" + "<li><a href='/a>b'>Some other story, told at length.</a>" * 30 + "</ul>"
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><h1>Title</h1>{BODY}"
    f"<aside>{OTHER_TEXT}</aside><form><p>{OTHER_TEXT}</p></form></article><footer>{OTHER_TEXT * 20}</footer>",
    "named": f"<div id=cookieNotice>{OTHER_TEXT}</div><div class='page has-sidebar'><div class=post>"
    f"<h1>Title</h1>{BODY}<div class='ad-slot'>{OTHER_TEXT}</div></div>"
    f"<div id=sidebar>{OTHER_TEXT}</div></div><div class=comments><p>{OTHER_TEXT}</p></div>",
    "long comments": f"<main><h1>Title</h1>{BODY}<section id=comments>"
    f"{f'<p>{OTHER_TEXT}</p>' * 50}</main>",
    "meaningless names": f"<div class=k>{LINKS}</div><div class=q><h1>Title</h1><div class=w>{BODY}"
    f"</div></div><div class=z>{f'<div><p>{OTHER_TEXT}</p></div>' * 9}</div><div class=y>{OTHER_TEXT}</div>",
    "no names": f"<div>{LINKS}</div><div><p>{OTHER_TEXT}</p></div><div><h1>Title</h1>{BODY}</div>"
    f"<div><h3>Said by readers</h3><p>{OTHER_TEXT}</p><p>{OTHER_TEXT}</p></div><div>{OTHER_TEXT}</div>",
    "no headline": f"<div class=k><p>Welcome back</p></div><div class=q><h2>Title</h2>{BODY}</div>",
    "site name as headline": f"<div class=c1><h1>Site</h1><p>{random_sentences(5, 1)}</p></div>"
    f"<div class=c2><h2>Title</h2>{BODY}</div><div class=c3><p>{OTHER_TEXT}</p></div>",
    "unnamed comments beside the text": f"<div><h1>Title</h1><div class=c1>{BODY}</div>"
    f"<div class=c2>{f'<div><b>Someone</b><p>{OTHER_TEXT}</p></div>' * 4}</div></div>",
    "in two parts": f"<div class=part><h1>Title</h1>{BODY}</div>".replace(
        "Short.</p>", f"Short.</p></div><div class=k>{LINKS}</div><div class=part>"
    ),
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<tr><td>Made by us</table>",
    "byline": f"<article><header><h1><a href=/>Title</a></h1><p>By us</p></header><div>{BODY}</div>"
    f"</article><div><article><h2>Next</h2><p>{OTHER_TEXT}</p></article></div>",
    "open tags": f"<DIV><H1>Title{BODY.replace('</p>', '<b>')}</span></DIV><div hidden>{OTHER_TEXT}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><html><head><title>Site</title><style>p>a{}</style></head><body>"
    noise = '<script>if (a<b) write("</p><p>No.")</script><!-- <p>No.</p> -->'
    assert extract_page_text(head + noise + LAYOUTS[layout]) == ARTICLE


def test_keeps_headings_lists_and_blockquotes_next_to_paragraphs():
    extra_blocks = (
        "<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>Said</p></blockquote>"
    )
    assert extract_page_text(f"<div>{BODY}{extra_blocks}</div>").split("\n")[-4:] == [
        "Part",
        "one",
        "two",
        "Said",
    ]


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> Fish &amp;\n\tchi<i>ps</i> &lt;b&gt; &#x1F642;&eacute; 1 < 2 <a href=x>a</a><br>b"
    assert extract_page_text(page) == "Fish & chips <b> 🙂é 1 < 2 a\nb"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' x&!", *re.findall("<[^>]*>", "".join(LAYOUTS.values()))]
        ),
        max_size=30,
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(parts)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Home</nav><article></article><div class=ad>Buy now.</div>": "",
        "plain 🙂": "plain 🙂",
        "<div>" * 30_000 + "Deep.": "Deep.",
        "<p>Line." * 50_000: "\n".join(["Line."] * 50_000),
        "<p>Cut." + "<a x='" * 50_000: "Cut.",
    }
    rows = [(n or None, None, page) for n, page in enumerate(cases)] * 2
    result_df = extract_main_text(make_corpus_df(spark, "pages", rows))
    assert_same_rows(
        result_df, [(n, url, cases[page], len(cases[page])) for n, url, page in rows]
    )
    assert extract_main_text(make_corpus_df(spark, "pages", [])).isEmpty()


def test_extracts_article_element_from_every_sample_page(spark, sample_tables):
    expected = []
    for page in pq.read_table(f"{sample_tables}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.html_main_text(spark, sample_tables), expected)
