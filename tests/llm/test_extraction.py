"""The pages, with their notices and reader comments, are made up for the tests."""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.frames import rows
from tests.llm.corpus import documents, table
from tillbook.llm import queries
from tillbook.llm.extraction import fit_extractor
from tillbook.llm.extraction.dom import parse
from tillbook.llm.extraction.extractor import decode, join_blocks
from tillbook.llm.extraction.layouts import generate_training_pages

FIRST_PARAGRAPH = "The harbour reopened on Monday after a month of repairs, and the first ferries left on time."
SECOND_PARAGRAPH = "Engineers had replaced two of the three locks, which were built more than a century ago."
BOILERPLATE_TEXT = (
    "This text is long and reads like prose, but it is no part of the story and has to go. "
    * 3
)
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>Yes.</p>"
ARTICLE_TEXT = f"Harbour reopens\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nYes."
NAV_LINKS_HTML = "<ul>" + '<li><a href="/">Section</a></li>' * 5 + "</ul>"

LAYOUTS = {
    "semantic tags": f"""<header><h1>The Daily</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>Comments</h2><article><p>{BOILERPLATE_TEXT}</p></article></section></main>
        <aside><p>{BOILERPLATE_TEXT}</p></aside><footer>{BOILERPLATE_TEXT}</footer>""",
    "class names": f"""<div id="cookie-notice">{BOILERPLATE_TEXT}</div><div class="topMenu">{NAV_LINKS_HTML}</div>
        <div class="wrap has-sidebar"><div class="post-body">{ARTICLE_HTML}</div><div class="sidebar"><p>{BOILERPLATE_TEXT}</div></div>
        <div class="comment-list"><div class="comment"><div class="content"><p>{BOILERPLATE_TEXT}</p></div></div></div>""",
    "no cues": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>© 2025 The Daily</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</tr></table><div><a href='/'>Imprint</a></div>",
    "intrusions": f"""<article><h1>Harbour reopens</h1><div class="share">{NAV_LINKS_HTML}</div><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot"><p>{BOILERPLATE_TEXT}</p></div><p>{SECOND_PARAGRAPH}</p><form><p>{BOILERPLATE_TEXT}</p><input></form><p>Yes.</p>
        <aside>{BOILERPLATE_TEXT}</aside><footer>Filed by the desk.</footer></article>""",
    "inside a form": f"<form id='page'><nav>{NAV_LINKS_HTML}</nav><div id='content'>{ARTICLE_HTML}</div></form>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(documents(spark, []).withColumnRenamed("text", "html"))


def test_decode_finds_highest_scoring_consistent_labeling():
    rng = Random(13)
    for _ in range(100):
        parents = np.array([0, *(rng.randrange(node) for node in range(1, 8))])
        margins = np.array([rng.gauss(0, 1) for _ in parents])
        valid_labelings = [
            labels
            for labels in map(np.array, product([False, True], repeat=8))
            if (labels <= labels[parents]).all()
            and set(parents[1:][labels[parents[1:]]]) <= set(parents[1:][labels[1:]])
        ]
        assert list(decode(parents, margins)) == list(
            max(valid_labelings, key=lambda labels: margins[labels].sum())
        )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a <b>b</b><i>c</i>\n\t d&nbsp;&amp;&#233;&lt;p&gt;<p>e<br>f",
            "a bc d &é<p>\ne\nf",
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p>c --><![if x]>a<![endif]>',
            "a",
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div></b>d", "a\nb\nc\nd"),
        (
            "<p>a<span hidden>x</span>b<button>x</button><div style='display: none'><p>x</div>c",
            "ab\nc",
        ),
        ("<div><b>a</div>b<p>c<span class='ad'>d</span> e", "a\nb\ncd e"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};",
            "A\N{REPLACEMENT CHARACTER}",
            id="endless references",
        ),
    ],
)
def test_parses_markup_into_visible_text_blocks(markup, text):
    assert join_blocks([node for node in parse(markup) if node.text]) == text


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(extractor, layout):
    assert extractor.extract([f"<html><body>{LAYOUTS[layout]}</body></html>"]) == [
        ARTICLE_TEXT
    ]


def test_exact_match_rate_on_held_out_layouts_meets_threshold(extractor):
    pages = generate_training_pages(300, first_seed=10**6)
    expected_texts = [
        join_blocks([node for node in parse(page) if node.text and node.annotation])
        for page in pages
    ]
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(extractor.extract(pages), expected_texts)
            ]
        )
        >= 0.85
    )


def test_extracts_expected_text_from_edge_case_pages(spark, extractor):
    expected_by_html = {
        None: "",
        "": "",
        "<": "<",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{BOILERPLATE_TEXT}</footer>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        "<div>" * 5_000 + f"<article>{ARTICLE_HTML}": ARTICLE_TEXT,
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}": "\n".join(
            [FIRST_PARAGRAPH] * 20_000
        ),
    }
    pages = documents(spark, [*enumerate(expected_by_html)] * 2).withColumnRenamed(
        "text", "html"
    )
    assert rows(pages.select("doc_id", extractor.main_text())) == sorted(
        [*enumerate(expected_by_html.values())] * 2
    )


def test_extracts_exact_article_text_from_supplied_pages(spark, supplied):
    pages = table(queries.main_texts(spark, supplied)).merge(
        pd.read_parquet(f"{supplied}/pages.parquet")
    )
    assert len(pages) == 250
    for page in pages.itertuples():
        blocks = re.split(
            "<[^>]+>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert (page.text, page.n_chars) == (text, len(text))
