"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

from __future__ import annotations

import random
import time

import pytest

from spotledger.llm.html_blocks import Token
from spotledger.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from tests.llm.corpus import generate_random_words

FIRST_PARAGRAPH = "The river rose all night and by morning the lower fields lay under a foot of brown water."
SECOND_PARAGRAPH = "Farmers moved their cattle to the ridge, where the old school was opened to take them in."
ASIDE = "Readers of this page may also wish to know of many other things that we have to say here."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE = f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} End."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Part {n}</a></li>' for n in range(6))
    + "</ul>"
)


@pytest.mark.parametrize(
    "html",
    [
        f"<header>{LINKS}</header><article>{BODY}</article><footer>{ASIDE}</footer>",
        f"<main><p>{ASIDE}</p><article>{BODY}</article><section><p>{ASIDE * 9}</section></main>",
        f'<div id="mainMenu">{ASIDE}</div><div class="has-sidebar">{BODY}</div>'
        f'<div class="post-comments"><article><p>{ASIDE * 9}</p></article></div>',
        f"<div><div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>All ours.</div></div>",
        f"<div class=x1><h1>Flood</h1><div class=x2>{FIRST_PARAGRAPH}</div>{LINKS}<div class=x2>{SECOND_PARAGRAPH}<br>"
        f"End.</div></div><div><h3>Your say</h3>{f'<div><b>Someone</b><p>{ASIDE}</div>' * 9}</div>",
        f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}</table>",
        f"<head><title>{ASIDE}</title><BODY><form><input name=q><ARTICLE>{BODY}</ARTICLE></form>",
        f"<article><header><h1>Flood</h1><span>By a writer</span></header><div><p>{FIRST_PARAGRAPH}</div>"
        f'<div class="ad">{ASIDE}</div><aside>{ASIDE}</aside><p hidden>{ASIDE}<p>{SECOND_PARAGRAPH}<p>End.',
        f'<div class="content-sidebar-wrap"><article>{BODY}</article>'
        f'<div class="sidebar"><h1>More</h1><p>{ASIDE}</div></div>',
        f'<article class="post comments-open">{BODY}<div id="comments">{ASIDE * 9}</div></article>',
        f'<form><div id="header"><h1>Site</h1></div><div class="sidebar-right"><div>{BODY}</div>'
        f'<div class="sidebar">{ASIDE}',
        f'<div>{BODY}</div><div class="post-comments"><h1>Your say</h1><p>{ASIDE * 9}</div>',
        f"<article>{BODY}<form action=/send/><p>{ASIDE}</form><script src=/js/>go()</script>",
    ],
)
def test_extracts_article_without_boilerplate(html):
    assert extract_page_text(html) == ARTICLE


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>un<b>bro</b>ken<br>line\n\t two</p><p> three </p>",
            "unbroken line two three",
        ),
        (
            "<p>a &amp;amp; b &lt;i&gt; &#233;&#xE9;&eacute;&nbsp;R&D</p>",
            "a &amp; b <i> ééé R&D",
        ),
        (
            '<p title="a > b">1 < 2 <!-- <p>no -->and<script>x("</p>no")</script> 3',
            "1 < 2 and 3",
        ),
        (
            "<p>see <a href=/x/>this link</a> too</i></span> now</p><a hre",
            "see this link too now",
        ),
        ('<article><p>one<h2><a href="#two">Two</a></h2><p>three', "one Two three"),
        (
            '<article><h2 id="related-work">Others</h2><p>one<h2 id="comments">Talk',
            "Others one",
        ),
        ('<pre>x = 1 <span class="comment"># why</span></pre>', "x = 1 # why"),
        ('<article><p>one <script src="a.js"/>two<svg/> three', "one two three"),
        (f'<div class="site-header"><h1>Site</h1>{ASIDE}</div><p>Closed.', "Closed."),
        (f"<div hidden>{BODY}</div><form>{ASIDE}</form>", ""),
        ("no markup at all", "no markup at all"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        (f"<nav>{LINKS}</nav><style>p {{}}</style>", ""),
        ("", ""),
    ],
)
def test_handles_markup_entities_and_whitespace(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<div>", "</div><b>", '<a b="', "<!--", "<p>word ", "<form><h1>word "],
)
def test_parses_large_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 100_000)
    assert time.process_time() - start_time < 15


def test_fitted_weights_generalize_to_held_out_pages(spark):
    rng = random.Random(4)

    def generate_page() -> tuple[str, str]:
        paragraphs = [
            " ".join(generate_random_words(rng, rng.randint(20, 60))) for _ in range(4)
        ]
        boilerplate = f"<div>{' '.join(generate_random_words(rng, 25))}</div>" * 2
        return f"<div><p>{'</p><p>'.join(paragraphs)}</p></div>{boilerplate}", " ".join(
            paragraphs
        )

    train_df, test_df = (
        spark.createDataFrame(
            [generate_page() for _ in range(40)], "html string, main_text string"
        )
        for _ in range(2)
    )
    weights = fit_weights(train_df)
    assert extract_main_text(test_df).filter("text = main_text").count() == 0
    assert extract_main_text(test_df, weights).filter("text = main_text").count() == 40
    assert all((weights[token] > 0) == token.name.endswith("WORD") for token in Token)


def test_null_html_yields_empty_text_and_prior_weights(spark):
    pages_df = spark.createDataFrame([(None, 7)], "html string, text int")
    assert fit_weights(pages_df) == PRIOR_WEIGHTS
    assert tuple(extract_main_text(pages_df).first()) == (None, "", 0)
