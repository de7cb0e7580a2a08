"""Test that message passing is exact and the trained model generalizes to unseen layouts."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm.corpus import read_table
from closebook.llm.dom import parse_page
from closebook.llm.html_extraction import (
    bootstrap_extractor,
    extract_main_text,
    main_texts,
    train_extractor,
)
from closebook.llm.learning import Weights
from closebook.llm.page_layouts import generate_synthetic_pages
from closebook.llm.queries import page_main_texts
from closebook.llm.tree_crf import Forest, TreeCrf
from tests.comparison import sort_rows, collect_rows
from tests.llm.samples import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string, text string"

# All pages defined here are synthetic.
A, B, C, OTHER = (f"{generate_text(n, n)}." for n in (55, 70, 40, 45))
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Site</a></h1><p>All the news</p></header>
        <div id=cookie-banner><p>{OTHER}</p><button>OK</button></div>
        <main><article><header><h1>Title</h1></header><p>{A}<div class="ad-slot">Buy this now.</div>
        <p>{B}</p><h2>Part</h2><p>{C}</p><div class=share><a>Post</a> <a>Mail</a></div></article>
        <section id=comments><h2>Comments</h2><article><p>{OTHER}<p>{OTHER}</article>
        <form><p>Say something.</p><textarea>Here</textarea></form></section></main>
        <aside><p>{OTHER}</p></aside><footer><p>&copy; Site</p></footer>""",
    "named": f"""<div id=wrap><div id=topMenu><a>Home</a> <a>About</a></div><div class=row>
        <div class="post-content"><h1>Title</h1><p>{A}</p><p>{B}</p><h3>Part</h3><p>{C}</p></div>
        <div class=sidebar><h3>About</h3><p>{OTHER}</p></div></div><div class=comment-list>
        <div class=comment><b>Kim</b><p>{OTHER} {OTHER}</p></div></div>
        <div class=footer>All rights reserved.</div></div>""",
    "nameless": f"""<div class=a1><ul><li><a>Home</a><li><a>About</a></ul></div><div class=b2>
        <div class=c3><h1>Title</h1><p>{A}</p><p>{B}</p><h2>Part</h2><p>{C}</p></div>
        <div class=d4><h3>More</h3><ul><li><a>{generate_text(6)}</a><li><a>{generate_text(7)}</a></ul></div></div>
        <div class=e5>&copy; Site. <a>Terms</a></div>""",
    "misleading": f"""<form id=page><div class="layout has-sidebar"><div class=q><h1>Title</h1>
        <div>{A}<br><br>{B}</div><h2>Part</h2><div>{C}</div></div><div class=r><h3>3 thoughts</h3>
        {f"<div class=s><p><a>Kim</a></p><div class=text><p>{OTHER}</p></div></div>" * 3}</div>
        <div class="widget-content"><p>{OTHER}</p></div></div></form>""",
    "table": f"""<table><tr><td><a>Home</a><br><a>About</a><br><a>Shop</a>
        <td><h1>Title</h1><p>{A}<p>{B}<h2>Part</h2><p>{C}<tr><td colspan=2>&copy; Site</table>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return bootstrap_extractor(spark.createDataFrame([], PAGES_SCHEMA))


def test_marginals_match_brute_force_enumeration():
    shapes = {"node": (7, 3), "edge": (2, 3, 3)}
    weights = Weights(shapes, np.random.default_rng(0).normal(size=39))
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    edge_types = np.array([0, 1, 0, 1, 0, 0, 1])
    forest = Forest(
        parents, np.array([0, 1, 2, 2, 1, 0, 1]), edge_types, np.arange(7), np.arange(8)
    )
    node_mass = np.zeros((7, 3))
    edge_mass = np.zeros((7, 3, 3))
    children = np.flatnonzero(parents >= 0)
    for states in map(np.array, product(range(3), repeat=7)):
        pairs = states[parents[children]], states[children]
        weight = np.exp(
            weights["node"][range(7), states].sum()
            + weights["edge"][edge_types[children], *pairs].sum()
        )
        node_mass[range(7), states] += weight
        edge_mass[children, *pairs] += weight
    node_marginals, edge_marginals = TreeCrf(weights).marginals(forest)
    assert node_marginals == pytest.approx(node_mass / node_mass[0].sum())
    assert edge_marginals == pytest.approx(edge_mass / node_mass[0].sum())


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x41;\n\t c<br>d<p><b>e<i>f</b>g",
            ["a &lt; b éA c d", "efg"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<div>a<p>b</p>c<hr>d</div></div></p>e", ["a", "b", "c", "d", "e"]),
        ("<p hidden>a<p>b<span style='display: none'>c</span>d", ["bd"]),
        ("<b><p>a</b>b</p>1 < 2 <![odd[ x ]]>", ["ab", "1 < 2"]),
        ("<P CLASS=it's>a</P><SCRIPT>b</Script ><p>cut off<div cla", ["a", "cut off"]),
        pytest.param("a&#" + "9" * 5000 + ";", ["a\ufffd"], id="endless reference"),
        *(
            pytest.param("a" + unclosed_tag * 100_000, ["a"], id=unclosed_tag)
            for unclosed_tag in ("<a ", "<!--", '<p a="')
        ),
        ("a<br> <br>b<br>c", ["a", "b c"]),
        ('<p title="a > b">c<svg/>d', ["cd"]),
    ],
)
def test_parses_visible_blocks_from_malformed_html(markup, blocks):
    assert [node.text for node in parse_page(markup) if node.text] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    [text] = main_texts(pa.array([LAYOUTS[layout]]), model)["text"]
    assert text.split("\n\n") == ["Title", A, B, "Part", C]


def test_high_precision_and_recall_on_held_out_synthetic_pages(model):
    markup, expected = zip(*generate_synthetic_pages(200, seed=1))
    actual = main_texts(pa.array(markup), model)["text"]
    actual, expected = (
        {b for text in texts for b in text.split("\n\n")}
        for texts in (actual, expected)
    )
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_training_labels_determine_extracted_text():
    page = f"<article><p>{A}</p></article><aside><p>{B}</p></aside>"
    assert main_texts(pa.array([page]), train_extractor([(page, B)]))["text"] == [B]


def test_returns_one_row_per_edge_case_page(spark, model):
    paragraphs = [f"{generate_text(30, seed)}." for seed in range(3000)]
    cases = [
        (1, None, ""),
        (1, None, ""),
        (None, "", ""),
        (2, "<nav><a>Home</a></nav>", ""),
        (3, f"<article><h1>Title</h1><p>{A}", f"Title\n\n{A}"),
        (4, "<div>" * 3000 + f"<article><p>{A}</p><p>{B}</p></article>", f"{A}\n\n{B}"),
        (5, f"<article><p>{'<p>'.join(paragraphs)}</article>", "\n\n".join(paragraphs)),
        (6, f"<h1>Title</h1><p>{A}</p><p>{B}</p>", f"Title\n\n{A}\n\n{B}"),
    ]
    pages_df = spark.createDataFrame(
        [(i, None, markup, "clash") for i, markup, _ in cases], PAGES_SCHEMA
    )
    assert collect_rows(
        extract_main_text(pages_df, model), "page_id", "text"
    ) == sort_rows(c[::2] for c in cases)
    assert extract_main_text(pages_df.limit(0), model).isEmpty()


def test_sample_page_text_matches_article_elements(spark, sample_data):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    data_dir = str(sample_data / "sf0.1")
    pages = collect_rows(read_table(spark, data_dir, "pages"), "page_id", "html")
    expected = [
        (page_id, text := extract_article_text(markup), len(text))
        for page_id, markup in pages
    ]
    assert (
        collect_rows(page_main_texts(spark, data_dir), "page_id", "text", "n_chars")
        == expected
    )
