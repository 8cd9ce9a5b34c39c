"""Test that article text is extracted without boilerplate from synthetic pages with various layouts."""

import pytest

from holdshort.llm.html_text import extract_article_text, extract_main_text
from tests.llm.corpus import make_prose
from tests.support import collect_sorted_rows

FIRST, SECOND, THIRD, NOISE = (make_prose(seed, 70) for seed in range(4))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}"
LINKS = "".join(f'<li><a href="/{n}">{make_prose(n, 12)}</a>' for n in range(30))

LAYOUTS = {
    "semantic tags": f"<header>Site</header><nav><ul>{LINKS}</ul></nav><article>{BODY}</article>"
    f"<aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
    "named boxes": f'<div id="topMenu">Home</div><div class="cookie-notice"><p>{NOISE}</p></div>'
    f'<div class="post">{BODY}</div><div class=sidebar><p>{NOISE}</p></div>',
    "nameless boxes": f"<div><div><ul>{LINKS}</ul></div><div>{BODY}</div><div>All rights reserved.</div></div>",
    "longer comments": f'<main><article>{BODY}</article><section id="comments">'
    + f"<article><p>{NOISE}</p></article>" * 20
    + "</section></main>",
    "clutter inside": f'<article>{BODY}<div class="ad">Buy</div><form><label>Mail</label><input></form>'
    f"<ul>{LINKS}</ul><p hidden>{NOISE}</p><button>Share</button></article>",
    "named wrapper": f'<form><div class="has-sidebar"><div>{BODY}</div><div role="navigation">Up</div></div></form>',
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Copyright, all of it</table>",
    "bare body": f"<html><head><title>Tab</title><style>p {{}}</style></head><body>{BODY}</body></html>",
    "scripts and remarks": f'<script>var end = "</p><p>";</script><!-- <p>{NOISE}</p> --><![if x]><div>{BODY}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]) == ARTICLE


def test_keeps_article_content_in_sibling_elements():
    page = f"<div><h1>Title</h1><div><p>{FIRST}<p>{SECOND}<p>{FIRST}</div><div>Ad</div><div><p>{THIRD}</div></div>"
    assert extract_article_text(page) == f"Title\n{FIRST}\n{SECOND}\n{FIRST}\n{THIRD}"


def test_keeps_all_article_sections():
    page = f"<article><h1>Title</h1><section>{f'<p>{FIRST}' * 30}</section><section>End.</section></article>"
    assert extract_article_text(page).split("\n") == ["Title", *[FIRST] * 30, "End."]


def test_skips_longer_container_with_high_link_density():
    teasers = "".join(f'<p><a href="/{n}">{NOISE}</a> more</p>' for n in range(10))
    assert (
        extract_article_text(f"<div>{teasers}</div><div><p>{FIRST}</p></div>") == FIRST
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> A &amp; B&nbsp;&lt;i&gt;\n&#233;&#x1F600; &amp;amp; &am</p>",
            "A & B <i> é😀 &amp; &am",
        ),
        (
            "<p><b>un<i>broken</b> <a href=x>link</a><br><p>next<br>line",
            "unbroken link\nnext\nline",
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d<table><tr><td>e<td>f</table></div>",
            "a\nb\nc\nd\ne\nf",
        ),
        ("</div></p><P TITLE='a > b'>1 < 2</P><a href=", "1 < 2"),
        ("<p>kept</p><script>never closed", "kept"),
        ("<p>&#" + "9" * 5_000 + ";</p>", "�"),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        ("no markup at all", "no markup at all"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>cut" + "<a b" * 50_000, "cut"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_edge_case_and_malformed_html(html, text):
    assert extract_article_text(html) == text


def test_handles_null_empty_duplicate_and_very_long_pages(table):
    pages = [(0, None), (1, ""), (2, BODY), (2, BODY), (3, f"<p>{FIRST}" * 8_000)]
    texts_df = table(pages, "page_id long, html string").select(
        "page_id", extract_main_text("html").alias("text")
    )
    assert collect_sorted_rows(texts_df) == [
        (0, ""),
        (1, ""),
        (2, ARTICLE),
        (2, ARTICLE),
        (3, "\n".join([FIRST] * 8_000)),
    ]
