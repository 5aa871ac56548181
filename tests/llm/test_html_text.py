"""Tests for exact sum-product inference and main-content extraction from HTML pages."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtide.llm.dom import BlockTree
from feedtide.llm.html_text import UNTRAINED_MODEL, main_text, train_extractor
from feedtide.llm.queries import page_main_texts
from feedtide.llm.tables import read_table
from feedtide.llm.tree_model import Forest, sum_product
from tests.llm.corpus import index_by_id, prose, read_table_rows
from tests.tables import make_df

# Synthetic test pages and their expected main text.
ONE = prose(1, 40)
TWO = prose(2, 60)
NOISE = prose(3, 12)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
ARTICLE = f"Title {ONE} Yes. {TWO}"
LINKS = "<ul>" + "<li><a href='/x'>Some link</a>" * 6 + "</ul>"
COMMENTS = f"<article><p>{prose(4, 80)}</p></article>" * 30
PAGES = {
    None: "",
    "": "",
    "plain text": "plain text",
    "<p>a &lt; b &amp;amp; &#233;&#x20AC; 1 < 2</p>": "a < b &amp; é€ 1 < 2",
    f"&#{'9' * 5000};": "\ufffd",
    f"<nav>{LINKS}</nav><footer>{NOISE}</footer>": "",
    "<article><p>un<b>bro</b>ken<br>line \n\t end<p><a title='a>b' href=x>link</a></article>": "unbroken line end link",
    f"<header><h1>Site</h1></header><main>{BODY}</main><aside><p>{ONE}</p></aside>": ARTICLE,
    f"<article>{BODY}<div class='ad'>{NOISE}</div><form>Mail <input></form></article><p>{NOISE}": ARTICLE,
    f"<main>{BODY}</main><article><p>{NOISE}</p></article>": ARTICLE,
    f"<article>{BODY}<section id='comments'>{COMMENTS}</section></article>": ARTICLE,
    f"<div class='cookie-notice'>{NOISE}</div><div id='content'>{BODY}</div><div>{NOISE}</div>": ARTICLE,
    f"<form><div class='page has-sidebar'><div class='post'>{BODY}</div><div>{LINKS}</div></div></form>": ARTICLE,
    f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>{NOISE}</div>": ARTICLE,
    f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>{NOISE}</table>": ARTICLE,
    f"<title>x</title><script>'</p><p>no'</script><!-- <p>no --><article>{BODY}<p hidden>no</i></div>": ARTICLE,
    "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><pre> e\n f</pre></article>": "a b c d e f",
    f"<article><header><h1>Title</h1><p>By Kim</header><p>{ONE}</article>": f"Title {ONE}",
    f"<article><div class=entry-header><h1 class=entry-header>Title</h1>Today</div>{ONE}</article>": f"Title {ONE}",
    f"<article class='post comments-open'><h2>Title</h2><p>{ONE}</article><div>{NOISE}</div>": f"Title {ONE}",
    f"<article>{BODY}<pre>x <span class=comment># why</span></pre></article>": f"{ARTICLE} x # why",
    f"<article>{BODY}<h2 id=related-work>Work</h2><table><tr class=header><th>Year</table>": f"{ARTICLE} Work Year",
    f"<article>{BODY}{COMMENTS}</article><div><article><h2>Next</h2>{NOISE}</article></div>": ARTICLE,
    f"<article><h1>Title</h1><article>{ONE}</article></article>": f"Title {ONE}",
    f"<article>{ONE}</article><article>{TWO}</article>": f"{ONE} {TWO}",
    f"<article>{BODY}<section><h2>3 Comments</h2><p>{NOISE}</section></article>": ARTICLE,
    f"<article><!-->{BODY}<video><p>No video</video><i aria-hidden='true'>icon</i><!-- x --></article>": ARTICLE,
    f"<article>{'<div>' * 3000}deep": "deep",
    f"<article>{f'<p>{ONE}' * 5000}</article>": " ".join([ONE] * 5000),
}


def test_sum_product_matches_brute_force():
    rng = np.random.default_rng(1)
    parents = np.array([0, 0, 0, 1, 1, 3, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0])
    scores = rng.normal(size=(7, 3))
    pair_scores = rng.normal(size=(3, 3))
    marginals = np.zeros((7, 3))
    pair_marginals = np.zeros((3, 3))
    has_parent = depths > 0
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[parents[has_parent]], states[has_parent]
        weight = np.exp(scores[range(7), states].sum() + pair_scores[edge_states].sum())
        marginals[range(7), states] += weight
        np.add.at(pair_marginals, edge_states, weight)
    actual = sum_product(Forest(parents, depths), scores, pair_scores)
    assert actual[0] == pytest.approx(marginals / marginals[0].sum())
    assert actual[1] == pytest.approx(pair_marginals / marginals[0].sum())


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <!-- = ' \" / p a li td div script &# x".split() + [" "]
        )
    )
)
@settings(deadline=None)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes = BlockTree("".join(fragments)).nodes
    assert all(node.parent < index for index, node in enumerate(nodes) if index)


@pytest.mark.parametrize("is_trained", [False, True])
def test_extracts_main_text_across_layouts_and_edge_cases(
    spark, sample_dir, is_trained
):
    model = (
        train_extractor(read_table(spark, sample_dir, "pages"))
        if is_trained
        else UNTRAINED_MODEL
    )
    pages_df = make_df(
        spark, [(page, "clash") for page in PAGES] * 2, "html string, text string"
    )
    assert [text for (text,) in pages_df.select(main_text(model)).collect()] == list(
        PAGES.values()
    ) * 2


def test_supervised_training_improves_held_out_accuracy(spark):
    rng, rows = random.Random(1), []
    for seed in range(120):
        paragraphs = [
            prose(seed * 10 + n, rng.randint(10, 60)) for n in range(rng.randint(2, 5))
        ]
        page = f"<div>{LINKS}</div><div><h2>Posted in news</h2><p>{'<p>'.join(paragraphs)}</div>"
        rows.append((seed, page, " ".join(paragraphs)))
    pages_df = make_df(spark, rows, "page_id long, html string, known string")

    def compute_accuracy(model) -> float:
        held_out_rows = (
            pages_df.filter("page_id >= 80").select("known", main_text(model)).collect()
        )
        return np.mean([expected == actual for expected, actual in held_out_rows])

    assert compute_accuracy(UNTRAINED_MODEL) < 0.5
    assert (
        compute_accuracy(train_extractor(pages_df.filter("page_id < 80"), "known"))
        > 0.95
    )


def test_handles_empty_input(spark):
    pages_df = make_df(spark, [], "html string")
    assert train_extractor(pages_df) is UNTRAINED_MODEL
    assert pages_df.select(main_text(UNTRAINED_MODEL)).collect() == []


def test_report_matches_reference_on_sample_data(spark, large_sample_dir):
    rows_by_id = index_by_id(page_main_texts(spark, large_sample_dir))
    for page in read_table_rows(large_sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows_by_id[page["page_id"]][1:] == (page["url"], text, len(text))
