import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import generate_text
from tickloom.llm.html_blocks import flatten
from tickloom.llm.html_extraction import (
    load_example_blocks,
    extract_main_text,
    extract_page_blocks,
    train_tree,
)

SCHEMA = "page_id bigint, url string, html string, text int"
ONE = generate_text(1, 50)
TWO = generate_text(2, 35)
NOISE = generate_text(3, 60)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>' for word in generate_text(4, 6).split()
    )
    + "</ul>"
)

# Synthetic HTML pages, each paired with its expected article blocks.
PAGES = [
    (
        f"""<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style><script>x="</p><p>no"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1><p>{NOISE}</p></header><nav>{LINK_LIST_HTML}</nav><!-- <p>no</p> -->
        <div class="cookie-notice">{NOISE}</div><main><article class="post tag-cookies">
        <header><h1>Fish &amp; chips</h1></header><p><b>{ONE}<br><p>Yes.</p><div class=ad>{NOISE}</div>
        <p title="a > b">caf&eacute;\n\t<i>cr</i>&#232;me&nbsp; 1 &lt; 2 < 3</p><p hidden>no</p>
        <form><p>Sign up here<input></form><p>{TWO} <a href=/x>more</a></p>{LINK_LIST_HTML}</article>
        <section id="comments"><article><p>{NOISE}</p></article></section></main>
        <aside><p>{NOISE}</p></aside><footer>&copy; {NOISE}</footer>""",
        ["Fish & chips", ONE, "Yes.", "café crème 1 < 2 < 3", f"{TWO} more"],
    ),
    (
        f"""<div>{LINK_LIST_HTML}</div><div><h2>A plain headline here</h2><p>{ONE}</p><p>Short one.</p><p>{TWO}</p></div>
        <div>{LINK_LIST_HTML}</div><div>All rights reserved</div>""",
        ["A plain headline here", ONE, "Short one.", TWO],
    ),
    (
        f"""<div><p>{generate_text(5, 18)}</p></div><div>{LINK_LIST_HTML}</div><div><p>{ONE}<p>Two words<div>{generate_text(6, 9)}</div>
        <p>{NOISE}<p>{TWO}</div><div><h3>3 replies</h3><div><p>Kim said<p>{generate_text(7, 30)}</div></div>""",
        [ONE, "Two words", NOISE, TWO],
    ),
    (f"<P>{NOISE}</P><ARTICLE><P>Only this</ARTICLE><DIV>{NOISE}</DIV>", ["Only this"]),
    (
        "<article>" + f"<p>{ONE}" * 3000 + "<p>The end<a href='cut off",
        [*[ONE] * 3000, "The end"],
    ),
    (f"<nav>{LINK_LIST_HTML}</nav>", []),
    ("", []),
    (None, []),
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(load_example_blocks(spark))


def test_extracts_only_article_text(spark, tree):
    rows = [
        (page_id, f"u{page_id}", html, 0) for page_id, (html, _) in enumerate(PAGES)
    ]
    expected = [
        (*row[:2], "\n\n".join(blocks)) for row, (_, blocks) in zip(rows, PAGES)
    ]
    pages_df = spark.createDataFrame(
        [*rows, rows[3], (None, None, rows[3][2], None)], SCHEMA
    )
    assert [*map(tuple, extract_main_text(pages_df, tree).collect())] == [
        *expected,
        expected[3],
        (None, None, "Only this"),
    ]


def test_trains_tree_on_custom_labels(spark):
    pages_df = spark.createDataFrame([(1, "u", PAGES[1][0], 0)], SCHEMA)
    labelled_df = extract_page_blocks(pages_df).withColumn(
        "is_main", (F.col("previous_words") > 40) & (F.col("next_words") > 30)
    )
    assert (
        extract_main_text(pages_df, train_tree(labelled_df)).first().text
        == "Short one."
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<a b='", "<!--", "</i><b>", "<", "<script>", "<p><span>", "9"]
)
def test_flatten_handles_malformed_html(piece):
    assert flatten("start &#" + piece * 30_000)[0].text.startswith("start")


def test_empty_input_returns_no_rows(spark, tree):
    assert extract_main_text(spark.createDataFrame([], SCHEMA), tree).isEmpty()
