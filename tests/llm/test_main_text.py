"""Tests for main text extraction from HTML. All pages are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliovane.llm import queries
from heliovane.llm.html_tokens import LINK_WORD, WORD
from heliovane.llm.main_text import (
    Weights,
    fit_weights,
    label_by_markup,
    extract_page_text,
    find_maximum_subarray,
)
from tests.llm.corpus import make_pages_df, generate_text, write_corpus
from tests.support import assert_same_rows

STORY = generate_text(1, 40)
OTHER = generate_text(2, 60)

CASES = {
    "": "",
    "no markup &amp; a < b": "no markup & a < b",
    f"<title>{OTHER}</title><script>x = '</p>{OTHER}'</SCRIPT ><style>p {{}}</style><!-- <p>{OTHER} -->": "",
    f"<nav>{OTHER}</nav><footer>{OTHER}": "",
    "<p>un<b>cut</b>\n  caf&eacute;&nbsp;&#x1F31E;<br>&lt;p&gt;<p title='a>b'>Next": "uncut café 🌞 <p>\n\nNext",
    f"<header>{OTHER}</header><article><header><h1>Title</h1></header><p>{STORY}<div class='ad-slot'>{OTHER}</div>"
    f"<ul><li>One<li>Two</ul><p>See <a href=/x>this</a></p><section id=comments><article>{OTHER}</article></section>"
    f"<form><p>{OTHER}</form></article><div>{OTHER}</div>": f"Title\n\n{STORY}\n\nOne\n\nTwo\n\nSee this",
    f"<body class=sidebar><div class='page has-sidebar'><div class=cookieNotice>{OTHER}</div><div><p>{STORY}</div>"
    f"<div role=complementary>{OTHER}</div><p hidden>{OTHER}<div><a>Home</a> <a>About</a></div>": STORY,
    f"<main><p class=promo>{OTHER}<p>{STORY}</b></span></main>": STORY,
    f"<form><div class=sidebar-left><h1>On</h1><h2 id=cookies>Cookies</h2><p>{STORY}": f"On\n\nCookies\n\n{STORY}",
    f"<div><p>{OTHER}</div><div><div><article>Read this too</article>": OTHER,
}


def make_page(seed, content_tag="article", boilerplate_tags=("nav", "aside", "footer")):
    rng = random.Random(seed)
    blocks = [
        generate_text(rng.random(), size)
        for size in (6, 80, rng.randint(1, 60), rng.randint(1, 9))
    ]
    menu = "".join(
        f"<li><a href=/{word}>{word}</a></li>"
        for word in generate_text(seed, 6).split()
    )
    nav, notice, footer = (
        f"<{tag}>{inner}</{tag}>"
        for tag, inner in zip(
            boilerplate_tags,
            [menu, generate_text(-seed, 14), generate_text(seed + 1, 12)],
        )
    )
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])
    return (
        f"<body>{nav}{notice}<{content_tag}>{body}</{content_tag}>{footer}</body>",
        "\n\n".join(blocks),
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_maximum_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_maximum_subarray(scores)]) == max_sum


def test_maximum_subarray_returns_first_on_tie():
    assert find_maximum_subarray([1, -1, 2, -5, 2, 0]) == slice(2, 3)


@pytest.mark.parametrize("source", CASES, ids=range(len(CASES)))
def test_removes_boilerplate_and_markup(source):
    assert extract_page_text(source, Weights()) == CASES[source]


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<script>", "<div>", "</p>", "<b><p>", "&#1", "9"],
)
def test_malformed_pages_take_linear_time(piece):
    assert (
        extract_page_text(
            f"<article>{STORY}</article>&#{piece * 100_000}", Weights()
        ).count(STORY)
        <= 1
    )


def test_weights_fitted_on_semantic_markup_generalize_to_unlabelled_pages(spark):
    weights = fit_weights(
        label_by_markup(
            make_pages_df(
                spark, [(seed, None, make_page(seed)[0]) for seed in range(60)]
            )
        )
    )
    assert weights and all(
        (weight > 0) == (kind in (WORD, LINK_WORD))
        for (_, kind), weight in weights.items()
    )

    held_out = [make_page(seed, "div", ["div"] * 3) for seed in range(100, 150)]
    assert (
        sum(extract_page_text(source, weights) == text for source, text in held_out)
        >= 48
    )
    assert (
        sum(extract_page_text(source, Weights()) == text for source, text in held_out)
        < 25
    )


def test_query_returns_every_row(spark, tmp_path):
    paragraphs = [generate_text(seed, 100) for seed in range(3000)]
    cases = [
        *CASES.items(),
        make_page(1),
        make_page(1),
        (None, ""),
        ("<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    rows = [(i // 2 or None, None, *case) for i, case in enumerate(cases)]
    result = queries.page_main_text(
        spark, write_corpus(tmp_path, pages=[row[:3] for row in rows])
    )
    assert_same_rows(result, [(id, url, text, len(text)) for id, url, _, text in rows])


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.page_main_text(spark, write_corpus(tmp_path)).collect() == []
