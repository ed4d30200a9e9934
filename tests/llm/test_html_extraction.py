"""Test main text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stocktide.llm.html_extraction import extract_main_text, find_consensus_paths
from stocktide.llm.page_outline import Outline
from stocktide.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
BODY = generate_text(1, 60)


def extract_single_page_text(html):
    outline = Outline(html)
    return outline.text_at(best.path) if (best := outline.best()) else ""


def make_blog_page(page_id, article):
    """Build a page with opaque class names and a sidebar as long as a short article."""
    return (
        f'<body><div class="k1"><ul>{MENU}</ul></div><div class="k2 item-{page_id}"><p>{article}</p>'
        f'</div><div class="k3"><p>{generate_text(page_id + 99, 40)}</p></div></body>'
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>fish &amp; chips&#33;\n\t<b>bo</b>ld<br>line<p>next",
            "fish & chips! bold line next",
        ),
        ("no markup", "no markup"),
        (
            '<title>T</title><script>"</p>x"</script><style>p{}</style><!-- c --><p>text',
            "text",
        ),
        (f"<nav>{BODY}</nav><footer>{BODY}</footer>", ""),
        (
            f"<header><h1>Site</h1></header><main><p>{BODY}</main><aside>{BODY * 2}</aside>",
            BODY,
        ),
        (
            f"<article><header><h1>Title</h1></header><div>{BODY}</div></article>",
            f"Title {BODY}",
        ),
        (
            f'<div><h1>Title</h1><div class="text">{BODY}</div></div><div>End</div>',
            f"Title {BODY}",
        ),
        (
            f'<article>{BODY}</article><div id="comments"><article>{BODY * 3}</article></div>',
            BODY,
        ),
        (
            f'<article><p>{BODY}<div class="adSlot">Buy</div><form>Join</form><ul>{MENU}</ul>'
            '<p hidden>No</p><div role="alert">Cookies</div><p>See <a href="/">this</a></article>',
            f"{BODY} See this",
        ),
        (
            f'<form><div class="has-sidebar"><h1>Title</h1><p>{BODY}</div></form>',
            f"Title {BODY}",
        ),
        (f"<table><tr><td><ul>{MENU}</ul><td>{BODY}<tr><td>Imprint</table>", BODY),
        (
            f"<section>{BODY}</section><div>Buy</div><section>More</section>",
            f"{BODY} More",
        ),
        (
            f'<div><div class="k">{BODY}</div><div class="k">More</div></div>End',
            f"{BODY} More",
        ),
        (
            f"<div><h1>Title</h1><div>{BODY}</div><div>More</div></div>End",
            f"Title {BODY} More",
        ),
        (f"<div><div>Start</div><div>{BODY}</div><div>End</div></div>", BODY),
        (
            f'<div class="has-comments">{BODY}</div><div class="comments">{BODY}</div>',
            BODY,
        ),
        (
            f'<div><div class="post-header"><h1>Title</h1></div><p>{BODY}</div>',
            f"Title {BODY}",
        ),
        (
            f'<article>{BODY}<div class="k7"><a href="/">Buy</a></div><p><a href="/">Source</a>',
            f"{BODY} Source",
        ),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "\ufffd A"),
        ("<p>1 < 2" + "<a " * 100_000, "1 < 2"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_main_text_from_single_page(html, expected):
    assert extract_single_page_text(html) == expected


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <![x &#x; < a".split()
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_single_page_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize("broadcast_bytes", [1, 2**26])
def test_host_consensus_overrides_single_page_heuristic(
    spark, settings, small_slices, broadcast_bytes
):
    settings(BROADCAST_BYTES_SETTING, broadcast_bytes)
    articles = ["A short note.", "", *(generate_text(n) for n in range(2, 100))]
    assert extract_single_page_text(make_blog_page(0, articles[0])) != articles[0]
    rows = [
        (n, f"https://Blog.test:80/{n}", make_blog_page(n, article))
        for n, article in enumerate(articles)
    ]
    pages_df = spark.createDataFrame(
        [*rows, (100, "http://blog.test/", "<main>Other</main>")], PAGES_SCHEMA
    )
    assert collect_sorted_rows(find_consensus_paths(pages_df)) == [
        ("blog.test", 1, "page>div.item-#.k2", 98)
    ]
    expected = [
        *((n, article, True) for n, article in enumerate(articles)),
        (100, "Other", False),
    ]
    result_df = extract_main_text(pages_df)
    assert collect_sorted_rows(
        result_df, "page_id", "text", "by_consensus"
    ) == sort_rows(expected)


@pytest.mark.parametrize("templates, broadcast_bytes", [(6, 2**26), (40, 1)])
def test_finds_consensus_for_each_host_template(
    spark, settings, templates, broadcast_bytes
):
    settings(BROADCAST_BYTES_SETTING, broadcast_bytes)
    rows = [
        (
            n,
            "//blog.test",
            make_blog_page(n, article).replace("k2", f"t{n}"),
            article,
            True,
        )
        for n in range(templates)
        for article in [
            generate_text(n, 200),
            generate_text(n, 200),
            *["A short note."] * (n == 5),
        ]
    ]
    rows += [
        (None, "//blog.test", None, "", False),
        (98, None, "<p>Alone", "Alone", False),
    ]
    rows += [(99, "//other.test", "<main>Other</main>", "Other", True)] * 2
    result_df = extract_main_text(
        spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA)
    )
    expected = [
        (page_id, text, by_consensus) for page_id, _, _, text, by_consensus in rows
    ]
    assert collect_sorted_rows(
        result_df, "page_id", "text", "by_consensus"
    ) == sort_rows(expected)


def test_ignores_teaser_at_content_path_of_more_common_template(spark):
    pages = [f'<div class="k1">{BODY}</div>'] * 4
    pages += [f'<div class="k1">A teaser</div><div class="k2">{BODY}</div>'] * 2
    rows = [(n, "//blog.test", html) for n, html in enumerate(pages)]
    assert (
        collect_sorted_rows(
            extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)), "text"
        )
        == [(BODY,)] * 6
    )


def test_rejects_wrapper_with_unlabelled_comments_despite_majority_vote(spark):
    articles = [generate_text(n, 30 if n % 4 else 250) for n in range(40)]
    comments = "".join(
        f'<div class="k6"><p>{generate_text(n, 50)}</div>' for n in range(5)
    )
    boilerplate = f'<div class="k5">{comments}</div><div class="k3"><p>{generate_text(99, 30)}</div>'
    pages = [
        f'<div class="k1"><div class="k2"><h1>Title</h1><p>{article}</div>{boilerplate}</div>'
        for article in articles
    ]
    assert sum(Outline(html).best().path == "page>div.k1" for html in pages) == 30
    rows = [(n, "//blog.test", html) for n, html in enumerate(pages)]
    result_df = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert collect_sorted_rows(result_df, "text") == sort_rows(
        (f"Title {article}",) for article in articles
    )


def test_rejects_heading_path_selected_only_for_short_articles(spark):
    articles = [generate_text(n, 200 if n % 2 else 1) for n in range(20)]
    header = '<div class="k2"><h1>A long enough title</h1><p>A lead</div>'
    pages = [f'<div class="k1">{header}<p>{article}</div>' for article in articles]
    rows = [(n, "//blog.test", html) for n, html in enumerate(pages)]
    result_df = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
    expected = [(f"A long enough title A lead {article}",) for article in articles]
    assert collect_sorted_rows(result_df, "text") == sort_rows(expected)


def test_handles_edge_case_pages(spark):
    long_text = generate_text(3, 60_000)
    rows = [
        (1, None, "<p>no address", "no address"),
        (2, "not a url", None, ""),
        (None, "http://a.test/", "", ""),
        (4, "http://a.test/", f"<article>{long_text}</article>", long_text),
        (4, "http://a.test/", f"<article>{long_text}</article>", long_text),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA)
    )
    expected = [(page_id, url, text) for page_id, url, _, text in rows]
    assert collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "url", "text"
    ) == sort_rows(expected)


def test_tied_paths_are_ranked_by_name(spark):
    rows = [
        (n, "//a.test", f"<{tag}>text") for n, tag in enumerate(["main", "div"] * 2)
    ]
    ranked_paths = collect_sorted_rows(
        find_consensus_paths(spark.createDataFrame(rows, PAGES_SCHEMA)), "place", "path"
    )
    assert ranked_paths == [(1, "page>div"), (2, "page>main")]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).isEmpty()
