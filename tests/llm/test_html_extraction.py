"""Tests for the minimum cut against brute force, and for text extraction from synthetic page layouts."""

import random
import re
from html import unescape
from itertools import combinations

import pytest

from fleetledger.llm.block_classifier import PRIOR_WEIGHTS
from fleetledger.llm.block_training import train_weights
from fleetledger.llm.documents import read_table
from fleetledger.llm.html_extraction import extract_main_text, main_text
from fleetledger.llm.min_cut import find_source_side
from tests.llm.corpus import make_documents, generate_text

HEADLINE = "A made-up headline"
PARAGRAPHS = [
    f"{generate_text(1, 60)}.",
    "Yes.",
    f"{generate_text(2, 40)}.",
    "© 2024. All rights reserved.",
]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
STORY = f"<h1>{HEADLINE}</h1>{BODY}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 4)}' for n in range(5))
    + "</ul>"
)
NOTE = f"<p>{generate_text(3, 30)}.</p>"
COMMENTS = "".join(
    f"<div><b>reader</b><p>{generate_text(10 + n, 70)}.</p></div>" for n in range(5)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{STORY}</article>"
    f'<section id="comments"><article>{COMMENTS}</article></section></main>'
    f"<aside>{NOTE}</aside><footer>{NOTE}</footer>",
    "class names": f'<div class="page has-sidebar"><div class="cookieBanner">{NOTE}</div>'
    f'<div class="post-body">{STORY}<div class="share-bar">{NOTE}</div></div>'
    f'<div class="comment-list">{COMMENTS * 4}</div></div>',
    "no names": f"<div>{LINKS}</div><div>{NOTE}</div>"
    f"<div><div>{STORY}</div><div>{COMMENTS}</div></div>"
    f"<div>{NOTE}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td>{NOTE}<tr><td>{generate_text(4, 12)}</table>",
    "form around all": f"<form><div>{LINKS}</div><div>{STORY}</div><button>Send</button></form>",
    "article with extras": f"<article><header><h1>{HEADLINE}</h1><p>By someone</p></header>{BODY}"
    f"<div>{LINKS}</div><form>{NOTE}</form><p hidden>x</p><footer>{NOTE}</footer></article>",
    "divided by an advert": f'<div class="x"><h1>{HEADLINE}</h1><p>{PARAGRAPHS[0]}</div>'
    f'<div class="y">{NOTE}</div><div class="x"><p>'
    + "<p>".join(PARAGRAPHS[1:])
    + "</div>",
    "divs as paragraphs": f"<div>{LINKS}</div>"
    f"<div><h2>{HEADLINE}</h2>{BODY.replace('p>', 'div>')}</div>"
    f"<div>{generate_text(4, 12)}</div>",
    "unmarked comments in the article": f"<div>{LINKS}</div><div>{STORY}{COMMENTS * 3}</div>",
    "misleading wrapper": f'<div class="content-sidebar-wrap"><div>{STORY}</div>{LINKS}</div>',
    "headline apart": f"<div><div><h1>{HEADLINE}</h1></div>"
    f"<div><div>{BODY}</div></div></div>{NOTE}",
    "sections": f"<div>{NOTE}</div><div><h1>{HEADLINE}</h1>"
    + "".join(f"<div><div><p>{text}</p></div></div>" for text in PARAGRAPHS),
    "unclosed menu": f"<nav>{LINKS}<article>{STORY}</article>",
    "unmarked comments in main": f"<main><div>{STORY}</div><div>{COMMENTS}</div></main>",
}


def test_min_cut_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        gains = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 6)) for _ in range(9)]

        def score_cut(source_side: set[int]) -> int:
            cut_weight = sum(
                weight
                for a, b, weight in edges
                if (a in source_side) != (b in source_side)
            )
            return sum(gains[node] for node in source_side) - cut_weight

        subsets = (
            set(nodes) for size in range(8) for nodes in combinations(range(7), size)
        )
        assert find_source_side(gains, edges) == max(subsets, key=score_cut)


@pytest.fixture(scope="module")
def sample_pages(spark, test_data):
    return read_table(spark, str(test_data / "sf0.01"), "pages")


@pytest.fixture(scope="module", params=["prior", "trained"])
def weights(request, sample_pages):
    return train_weights(sample_pages) if request.param == "trained" else PRIOR_WEIGHTS


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, weights):
    script_and_style = "<script>let a = '<p>x</p>';</script><style>p {}</style>"
    head = f"<title>{HEADLINE} | Site</title>{script_and_style}"
    page = f"<!DOCTYPE html><html><head>{head}</head><body><!-- <p>x --> {LAYOUTS[layout]}</body>"
    assert main_text(page, weights) == "\n".join([HEADLINE, *PARAGRAPHS])


def _make_link_heavy_page(seed: int, tag: str) -> tuple[str, str]:
    """Return the HTML and expected text of a page whose article is mostly links."""
    items = [
        (
            generate_text(seed + n, 30)[:77] + "x",
            generate_text(seed - n, 30)[:21] + "x.",
        )
        for n in range(8)
    ]
    body = "".join(
        f'<p><a href="/">{title}</a> {description}</p>' for title, description in items
    )
    page = (
        f"<div>{LINKS}</div><{tag}><h1>{HEADLINE}</h1>{body}</{tag}><div>{NOTE}</div>"
    )
    return page, "\n".join([HEADLINE, *map(" ".join, items)])


def test_training_on_labeled_pages_generalizes_to_unlabeled_pages(spark):
    labeled_pages = [
        (n, _make_link_heavy_page(20 * n, "article")[0]) for n in range(30)
    ]
    trained_weights = train_weights(
        make_documents(spark, labeled_pages), "text", sample_pages=20
    )
    for page, article in (
        _make_link_heavy_page(20 * n, "div") for n in range(100, 120)
    ):
        assert main_text(page) != article
        assert main_text(page, trained_weights) == article
    docs_with_duplicates = make_documents(
        spark, labeled_pages + labeled_pages[:3] * 20
    ).repartition(5)
    assert (
        train_weights(docs_with_duplicates, "text", sample_pages=20) == trained_weights
    )


def test_training_without_labels_returns_prior_weights(spark):
    unlabeled_pages = [(1, None), (2, ""), (None, LAYOUTS["no names"])]
    for rows in ([], unlabeled_pages):
        assert (
            train_weights(make_documents(spark, rows, "html", "draw"), "text")
            == PRIOR_WEIGHTS
        )


def test_drops_trailing_copyright_line_without_article_container():
    assert main_text(LINKS + STORY) == "\n".join([HEADLINE, *PARAGRAPHS[:-1]])


def test_smoothing_keeps_link_between_content_blocks():
    page = f'<article>{STORY}<p><a href="/">Source</a></p>{BODY}</article>'
    assert "Source" in main_text(page)
    assert "Source" not in main_text(page, smoothness=0)


def test_handles_html_entities_whitespace_and_inline_markup():
    page = '<article><P title="a>b"> 1 &lt; 2 &amp;amp;\n'
    page += "<b>bo</b>ld&nbsp;&#233;<br>3 < 4<br><br>Next"
    assert main_text(page) == "1 < 2 &amp; bold é 3 < 4\nNext"


def test_handles_edge_case_and_very_long_pages(spark):
    sentence = "A sentence that is long enough to count as prose."
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{NOTE}</footer>", ""),
        (sentence, sentence),
        (sentence, sentence),
        (f"</p></div>{sentence}<script>never closed", sentence),
        ("<div>" * 5000 + sentence + "<a href='" * 5000, sentence),
        (f"<p>{sentence}&#{'9' * 5000};", f"{sentence}�"),
        (f"<p>{sentence}" * 20_000, "\n".join([sentence] * 20_000)),
    ]
    rows = [(page_id or None, page) for page_id, (page, _) in enumerate(cases)]
    pages = make_documents(spark, rows, "other").toDF("page_id", "html", "text")
    actual = {row.page_id or 0: row.text for row in extract_main_text(pages).collect()}
    assert actual == {page_id: text for page_id, (_, text) in enumerate(cases)}
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_article_element_from_sample_pages(sample_pages, weights):
    for page in extract_main_text(sample_pages, weights=weights).collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, blocks))
