"""Tests for main text extraction. The inline pages are synthetic, some deliberately malformed."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tests.llm.support import (
    create_df,
    generate_words,
    read_rows,
    text_of,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_tuples
from tillwake.llm.block_features import FEATURES, flatten
from tillwake.llm.decision_tree import classify, fit_tree
from tillwake.llm.labelled_pages import generate_labelled_pages
from tillwake.llm.main_text import fit_block_tree, main_text
from tillwake.llm.queries import page_texts

A, B, C, NOISE = (
    text_of(generate_words(seed, size)) for seed, size in enumerate((60, 45, 70, 35))
)
LINKS = "<ul>" + '<li><a href="/">Some page</a>' * 5 + "</ul>"
COMMENT_HTML = f'<div><div><a href="/">Ann</a> today</div><p>{NOISE}</p></div>'
BODY = (
    f'<h1>Title</h1><p>{A}<p>Yes.<h2>Part</h2><p>{B} <a href="/">more</a></p><p>{C}</p>'
)
MAIN_TEXT = f"Title\n{A}\nYes.\nPart\n{B} more\n{C}"

LAYOUTS = {
    "elements": f"<header><h1>Site</h1><p>{NOISE}</header><nav>{LINKS}</nav><main><article>{BODY}"
    f"</article><aside><article><p>{NOISE}</article></aside></main><footer><p>{NOISE}</footer>",
    "classes": f'<div id="cookieBar">{NOISE}</div><div class="post-body">{BODY}</div>'
    f'<div id="comments">{f"<div><p>{NOISE}</p></div>" * 12}</div>',
    "nested furniture": f'<article>{BODY}<div class="ad-slot">{NOISE}</div><form><p>{NOISE}</form>'
    f'<section class="comments"><article><p>{NOISE}</p></article></section></article>',
    "bare": f"<div>{LINKS}</div><div>{BODY}</div><div><h3>More</h3>{LINKS}</div><div>© 2024</div>",
    "bare comments": f"<div>{LINKS}</div><div>{BODY}</div><div><h3>Replies</h3>"
    f"{f'<div><p>Ann</p><p>{NOISE}</p></div>' * 3}</div>",
    "sections": f"<div><h1>Site</h1>{LINKS}</div><article><header><h1>Title</h1><p>{A}</header>"
    f"<section><p>Yes.</section><section><h2>Part</h2><p>{B} more<p>{C}</section></article>{NOISE}",
    "bare sections": f"<div><h1>Site</h1>{LINKS}</div><div><h1>Title</h1><div><p>{A}<p>Yes.</div>"
    f"<div><h2>Part</h2><div>{B} more</div><div>{C}</div></div></div><div>{NOISE}</div>",
    "title apart": f'<nav>{LINKS}</nav><div><h1>Title</h1><div class="entry-content"><p>{A}<p>Yes.'
    f"<h2>Part</h2><p>{B} more<p>{C}</div></div><footer>{NOISE}</footer>",
    "related links": f"<article>{BODY}<div><h3>See also</h3>{LINKS}</div></article>",
    "nested replies": f"<div>{LINKS}</div><div>{BODY}<div><h3>Replies</h3>{COMMENT_HTML * 3}</div></div>",
    "deep sections": f"<article><h1>Title</h1><div><section><p>{A}<div><p>Yes.</div></section>"
    f"<section><h2>Part</h2><div><p>{B} more<p>{C}</div></section></div></article>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td colspan=2>Contact us</table>",
    "misleading wrappers": f'<body class="sidebar-left"><form><div class="layout sidebar-right">'
    f"<nav>{LINKS}</nav><article>{BODY}</article><aside>{NOISE}</aside></div></form>",
    "unclosed": f"<nav>{LINKS}</nav></div></p><article>{BODY}<a hre",
    "nothing else": BODY,
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_each_layout(tree, name):
    blocks, features = flatten(LAYOUTS[name])
    assert "\n".join(np.array(blocks)[classify(tree, features)]) == MAIN_TEXT


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a\n\t<B>b</B>c &amp;amp; &lt;d&gt; &#233;&#x1F381;",
            ["a bc &amp; <d> é\U0001f381"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ('<p title="1 > 0">a<br>b<br> <br>c<hr>d', ["a b", "c", "d"]),
        (
            '<p>a<span hidden>x</span> b<div style="display: none"><p>y</div>1 < 2',
            ["a b", "1 < 2"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><select><option>x</select>",
            ["a", "b", "c", "d"],
        ),
    ],
)
def test_flatten_splits_html_into_text_blocks(page, blocks):
    assert flatten(page)[0] == blocks


def test_block_features_include_adjacent_blocks():
    _, features = flatten(
        '<p><a href="/">ab</a></p><p>one <a href="/">two</a></p><p>x y z</p>'
    )
    assert features[1, :6].tolist() == [2, 0.5, 1, 1, 3, 0]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    parts=strategies.lists(
        strategies.sampled_from(
            "<p>|</p>|<li>|<td>|<tr>|</div>|<div>|<a href>|</a>|<svg>|<br>|<![|<!--|<|&#|x| |<h1>"
            "|<nav>|<article>|<form>|</body>|<b hidden>|&#99999999999;".split("|")
        )
    )
)
def test_malformed_html_does_not_raise(parts):
    blocks, features = flatten("".join(parts))
    assert features.shape == (len(blocks), len(FEATURES))


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(1).integers(0, 10, (600, 3)).astype(float)
    labels = (features[:, 0] > 3) & (features[:, 2] < 7)
    assert (
        classify(fit_tree(features[:400], labels[:400], 2, 1), features[400:])
        == labels[400:]
    ).all()


def test_classifies_blocks_of_held_out_pages_accurately(spark, tree):
    pages_df = generate_labelled_pages(spark, seed=1)
    pairs = to_tuples(pages_df.select(main_text("html", tree), "text"))
    actual, expected = (
        {b for text in texts for b in text.split("\n")} for texts in zip(*pairs)
    )
    assert len(actual & expected) / len(actual | expected) > 0.95


def test_extracts_article_from_every_corpus_page(spark, test_data):
    expected = []
    for page_id, url, page in read_rows(
        test_data / "sf0.1", "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, str(test_data / "sf0.1")), expected)


def test_handles_edge_case_rows(spark, tmp_path):
    long_page = "<div>" * 5000 + "<article>" + f"<p>{A}" * 5000
    text_by_html = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "<p>\U0001f381": "\U0001f381",
    }
    text_by_html[long_page] = "\n".join([A] * 5000)
    rows = [(None, None, page) for page in text_by_html] * 2
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )
    corpus_dir = write_corpus(
        tmp_path, pages=pages_df.withColumn("text", pages_df.html)
    )
    expected = [(None, None, text, len(text)) for text in text_by_html.values()] * 2
    assert_same_rows(page_texts(spark, corpus_dir), expected)


def test_handles_empty_tables(spark):
    empty_df = create_df(spark, [], "html string, text string")
    assert fit_block_tree(empty_df) is True
    assert empty_df.select(main_text("html", True)).isEmpty()
