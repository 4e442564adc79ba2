"""Tests for main text extraction. All pages and their user comments are synthetic."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumavec.llm.page_slots import Page, Template, TokenClass
from lumavec.llm.page_templates import extract_main_text
from lumavec.llm.page_tokens import CLOSE, OPEN, TEXT, tokenize_page
from tests.llm.support import prose, sentence
from tests.support.compare import collect_dicts

PAGE_SCHEMA = "page_id long, url string, html string"
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
LEGAL_HTML = f"<p>{prose('legal', 20)}</p><p>All rights reserved.</p>"
LAYOUTS = {
    "semantic": (
        "<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>x='</p>'</script></head><body>"
        "<header><h1>The site</h1></header><nav><ul>{menu}</ul></nav><!-- <p>old</p> --><main><article><header>"
        "<h1>{title}</h1></header>{body}<div class='ad-slot'>{advert}</div><form><label>Mail</label></form></article>"
        "<section id=comments>{comments}</section></main><aside>{advert}</aside><footer>{legal}</footer></body></html>"
    ),
    "named": (
        "<body class='has-sidebar'><form><div id='cookieNotice'>We use cookies.</div><div class='content-sidebar-wrap'>"
        "<h1>{title}</h1><div class='entry' id='post-{number}'>{body}</div><div class='sidebar'>{advert}</div></div>"
        "<div class='comment-list'>{comments}</div></form>"
    ),
    # No semantic markup: only the template can identify the long legal text and the share prompt as boilerplate.
    "meaningless": (
        "<div class=a><ul>{menu}</ul></div><div class=b><div class=c><h1>{title}</h1>{body}<p>Tell a friend!</p></div>"
        "<div class=d><h2>What readers say</h2>{comments}</div><div class=e><p>{advert}</p></div></div>"
        "<div class=f>{legal}</div>"
    ),
    # The user comments are longer than the article.
    "talkative": "<div class=a><h1>{title}</h1>{body}</div><div class=b><p>{remarks}</div><div class=c>{legal}</div>",
    "plain": "<div><ul>{menu}</ul></div><div><h1>{title}</h1>{body}</div><div><p>{advert}</div><div>{legal}</div>",
    "table": "<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td><p>{advert}<tr><td>{legal}</table>",
}


def make_page_and_article(layout, page_id):
    seed = f"{layout}{page_id}"
    title = sentence(seed, 4)
    lines = prose(seed, 3 + page_id % 5).split("\n")
    comments = [
        f"<div class=g><b>reader</b><p>{prose(f'{seed}c{n}', 2)}</p></div>"
        for n in range(page_id % 4)
    ]
    fields = {
        "title": title,
        "body": "".join(f"<p>{html.escape(line)}</p>" for line in lines),
        "number": page_id,
    }
    fields |= {
        "menu": MENU_HTML,
        "legal": LEGAL_HTML,
        "advert": sentence(f"{seed}ad"),
        "comments": "".join(comments),
    }
    fields["remarks"] = prose(f"{seed}r", 10).replace("\n", "<p>")
    return LAYOUTS[layout].format(**fields), "\n".join([title, *lines])


def extract_text_without_template(markup):
    tokens, blocks = tokenize_page(markup)
    return [
        block
        for block, is_main in zip(blocks, Page(tokens, Template([])).main_blocks()[0])
        if is_main
    ]


def test_extracts_articles_from_all_layouts_and_handles_edge_cases(spark, either_size):
    cases = [
        (f"http://{name}.example/{n}", *make_page_and_article(name, n), True)
        for name in LAYOUTS
        for n in range(8)
    ]
    cases += [
        cases[0],
        ("http://alone.example/", *make_page_and_article("semantic", 3), False),
    ]
    cases += [("http://copies.example/", *make_page_and_article("named", 1), False)] * 6
    base_html, article = make_page_and_article("semantic", 2)
    cases += [
        ("http://reprints.example/", base_html.replace("old", str(n)), article, True)
        for n in range(6)
    ]
    long_text = prose("long", 10_000)
    cases += [(None, None, "", False), ("", "", "", False)]
    cases += [("http://long.example", long_text.replace("\n", "<p>"), long_text, False)]
    pages_df = spark.createDataFrame(
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)], PAGE_SCHEMA
    )

    actual = collect_dicts(
        extract_main_text(pages_df.withColumns({"text": F.lit(1), "host": F.lit(2)}))
    )
    actual = [
        (row["url"], row["text"], row["by_template"])
        for row in sorted(actual, key=lambda row: row["page_id"])
    ]
    assert actual == [(url, text, by_template) for url, _, text, by_template in cases]


def test_minority_layout_on_large_host_gets_separate_template(spark, either_size):
    cases = [
        make_page_and_article(name, n)
        for name, count in (("meaningless", 8), ("semantic", 120))
        for n in range(count)
    ]
    pages_df = spark.createDataFrame(
        [(n, f"http://mixed.example/{n}", page) for n, (page, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    actual = sorted(
        collect_dicts(extract_main_text(pages_df)), key=lambda row: row["page_id"]
    )
    assert [(row["text"], row["by_template"]) for row in actual] == [
        (article, True) for _, article in cases
    ]


def test_handles_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).count() == 0


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a&amp;b &lt;i&gt;\n\t&#233;&nbsp;x<b>y</b>z </p>", ["a&b <i> é xyz"]),
        ("<P title='a > b'>1 < 2<BR>next<p>unclosed <b", ["1 < 2", "next", "unclosed"]),
        (
            "<p>seen<span><button>Click</button></span></p><p hidden>no</p><div style='display: none'>no",
            ["seen"],
        ),
        (
            "<p><a href=/a>A linked paragraph</a></p><ul><li><a href=/b>Menu</a><li>Item",
            ["A linked paragraph", "Item"],
        ),
        ("<nav>Menu</nav><footer>Only furniture</footer>", []),
        ("</div></p>text<script>never closed <p>x", ["text"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["references", "broken", "hidden", "links", "furniture", "stray", "deep"],
)
def test_extracts_text_blocks_without_template(markup, blocks):
    assert extract_text_without_template(markup) == blocks


def test_token_classes_must_be_ordered_and_nested():
    def get_valid_classes(sequence):
        tokens, blocks = tokenize_page("<br>".join(sequence))
        hashes = dict(zip(blocks, tokens["hash"][tokens["kind"] == TEXT].tolist()))
        classes = [
            TokenClass(n, 9, True, [hashes[x] for x in members], [])
            for n, members in enumerate(("ab", "xy"))
        ]
        return set(Page(tokens, Template(classes)).valid_classes())

    assert get_valid_classes("axyxyb") == get_valid_classes("abxy") == {0, 1}
    assert get_valid_classes("axyyxb") == get_valid_classes("axby") == {0}


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ p div td h1 article svg script a <!-- --> = ' &amp; é".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_balanced_tokens(parts):
    tokens, blocks = tokenize_page("".join(parts))
    assert (tokens["kind"] == OPEN).sum() == (tokens["kind"] == CLOSE).sum()
    assert set(extract_text_without_template("".join(parts))) <= set(blocks)
