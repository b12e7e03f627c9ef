from itertools import product

import numpy as np
import pytest

from gridtide.llm import jobs
from gridtide.llm.html.dom import parse
from gridtide.llm.html.extraction import (
    extract_main_text,
    main_texts,
    starter_model,
    train_extractor,
)
from gridtide.llm.html.layouts import generate_labelled_layouts
from gridtide.llm.html.tree_model import Forest, TreeModel
from tests.llm.corpus import (
    read_input_rows,
    prose,
    collect_sorted_rows,
    with_clashing_columns,
)

# The pages below, including their reader comments, are synthetic test data.
ONE, TWO, THREE, OTHER = (prose(seed, 3) for seed in range(4))
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "Contact us")
)
ARTICLE_HTML = (
    f"<h1>Tide tables</h1><p>{ONE}<p>Yes.<p>{TWO}</p><h2>Later</h2><p>{THREE}</p>"
)
ARTICLE_TEXT = "\n\n".join(["Tide tables", ONE, "Yes.", TWO, "Later", THREE])
COMMENTS_HTML = "".join(
    f"<div><div><b>reader{n}</b> 2 days ago</div><p>{prose(10 + n, 3)}</p></div>"
    for n in range(6)
)
LAYOUTS = {
    "elements": f"<header><h1>Site</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>Comments</h2>{COMMENTS_HTML}</section></main>"
    f"<aside><p>{OTHER}</aside><footer>{OTHER}</footer>",
    "names": f"<div id=cookieBar><p>{OTHER}</div><ul class=topMenu>{NAV_LINKS_HTML}</ul><div class=post_body>{ARTICLE_HTML}</div>"
    f"<div class=sidebar-right><p>{OTHER}<p>{OTHER}</div><div class=commentlist>{COMMENTS_HTML}</div>",
    "no hints": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></div><div>© 2024 Site</div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td colspan=2>All rights reserved</table>",
    "clutter inside": f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><article>"
    + ARTICLE_HTML.replace(
        "<h2>", f"<div class=ad-slot><p>{OTHER}</div><aside>{OTHER}</aside><h2>"
    )
    + f"<form><p>Get our letter<input></form><div id=comments>{COMMENTS_HTML}</div></article>",
    "bare": ARTICLE_HTML,
}


def extract_text_blocks(html: str | None) -> list[str]:
    return [node.text for node in parse(html).nodes if node.text]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp; b&nbsp;&#233;\n <b>c</b>d<br>e<p>f<br> <br>g",
            ["a & b é cd e", "f", "g"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<div hidden><div>x</div>y</div>a<p style='display: none'>z<p>b<select><option>o</select>",
            ["a", "b"],
        ),
        (
            "</div>a</p><div><span hidden>x</div>b<![odd[ x ]]> 1 < 2 <a hre",
            ["a", "b 1 < 2"],
        ),
        ("a<!-- never closed <p>b", ["a"]),
        ("fish &chips", ["fish &chips"]),
    ],
)
def test_parse_handles_malformed_and_hidden_markup(html, expected):
    assert extract_text_blocks(html) == expected


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    model = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    features = rng.normal(size=(7, 4))
    scores = features @ model.node_weights
    node_totals = np.zeros((7, 3))
    edge_totals = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edges = states[parents[parents >= 0]], states[parents >= 0]
        weight = np.exp(
            scores[range(7), states].sum() + model.edge_weights[edges].sum()
        )
        node_totals[range(7), states] += weight
        np.add.at(edge_totals, edges, weight)
    node_marginals, edge_counts = model.marginals(
        Forest(parents, np.array([0, 1, 2, 2, 1, 0, 1])), features
    )
    np.testing.assert_allclose(node_marginals, node_totals / node_totals[0].sum())
    np.testing.assert_allclose(edge_counts, edge_totals / node_totals[0].sum())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(layout):
    assert main_texts([LAYOUTS[layout]], starter_model()) == [ARTICLE_TEXT]


def test_precision_and_recall_on_held_out_layouts():
    pages, expected_texts = zip(*generate_labelled_layouts(300, seed=99))
    pairs = [
        (set(a.split("\n\n")), set(b.split("\n\n")))
        for a, b in zip(main_texts(pages, starter_model()), expected_texts)
    ]
    true_positives = sum(len(predicted & expected) for predicted, expected in pairs)
    assert true_positives > 0.97 * sum(len(predicted) for predicted, _ in pairs)
    assert true_positives > 0.97 * sum(len(expected) for _, expected in pairs)


def test_extractor_learns_from_custom_labels(spark):
    def make_labelled_page(seed):
        aside = prose(f"aside {seed}", 2)
        return f"<article><p>{prose(seed, 4)}</article><aside><p>{aside}</aside>", aside

    model = train_extractor(
        spark.createDataFrame(
            map(make_labelled_page, range(1, 30)), "html string, main_text string"
        ),
        20,
    )
    assert main_texts([make_labelled_page(77)[0]], model) == [make_labelled_page(77)[1]]


def test_handles_edge_case_pages(spark):
    paragraphs = [prose(seed, 2) for seed in range(3000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><footer>© Site</footer>", ""),
        (ONE, ONE),
        ("<div>" * 3000 + ARTICLE_HTML, ARTICLE_TEXT),
        ("<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    rows = [
        *((page_id, None, html) for page_id, (html, _) in enumerate(cases)),
        (None, "u", ARTICLE_HTML),
        (None, "u", ARTICLE_HTML),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    actual = [
        row["text"] for row in collect_sorted_rows(extract_main_text(pages), "page_id")
    ]
    assert actual == [text for _, text in cases] + [ARTICLE_TEXT] * 2


def test_job_extracts_articles_from_input_pages(spark, given):
    rows_by_id = {
        row["page_id"]: row
        for row in collect_sorted_rows(jobs.page_main_text(spark, given), "page_id")
    }
    pages = read_input_rows(given, "pages")
    assert len(rows_by_id) == len(pages) and all(
        row["n_chars"] == len(row["text"]) for row in rows_by_id.values()
    )
    for page in pages:
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        assert rows_by_id[page["page_id"]]["text"] == "\n\n".join(
            extract_text_blocks(article)
        )
