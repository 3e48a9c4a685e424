"""Tests for main text extraction from HTML. All pages and URLs are fictional."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hashmark.llm import page_diff
from hashmark.llm.page_diff import extract_main_text
from hashmark.llm.page_lines import FURNITURE, extract_page_lines
from tests.llm.made_up import COLLIDING_COLUMN_NAMES, LONG_DOC_WORD_COUNT, prose
from tests.support.frames import collect_sorted_rows, settings, collect_as_dict


@pytest.fixture
def extract(frame):
    def extract_texts_by_id(*rows: tuple) -> dict:
        pages_df = frame("page_id long, url string, html string", *rows)
        return collect_as_dict(extract_main_text(pages_df), "page_id", "text")

    return extract_texts_by_id


def make_page_without_markup_hints(site: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    blocks = [
        f"Welcome to {site}",
        f"{site} has the best stories",
        *paragraphs,
        f"Made by {site}",
    ]
    return "".join(f"<div class=x{i}>{block}</div>" for i, block in enumerate(blocks))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a<b>b</b>\n c<br>d &amp;lt; &#233;&nbsp;e", ["ab c", "d &lt; é e"]),
        (
            '<title>t</title><script>var a="</p>x";</script><style>p{}</style><!-- <p>c -->y',
            ["y"],
        ),
        ('<p title="a > b">1 < 2 <3</p></div></p>', ["1 < 2 <3"]),
        (
            "<header>h</header><nav>n</nav><aside>s</aside><form>f</form>x<footer>f",
            ["x"],
        ),
        ('<p class="top-ad">buy<p>text<ul><li id=menu>m<li>item', ["text", "item"]),
        ('<body class="sidebar"><div class="has-sidebar shadow">text', ["text"]),
        ("<div>teaser</div><article><p>text</p></article><p>comment", ["text"]),
        ("<article><header><h1>Title</h1>by Nobody</header>text", ["Title", "text"]),
        (
            '<article>a<div class="comments"><article><p>first!</article></div>b',
            ["a", "b"],
        ),
        (
            '<form><div id="sidebar-left"><h1>Title</h1>text<div class=ad>buy',
            ["Title", "text"],
        ),
        (
            '<div id=header><h1>Site</h1></div><h1>Title</h1><div class="ad"><h1>Buy',
            ["Title"],
        ),
        ("<form><main><p>text</p></main>search</form>", ["text"]),
        ('<p>a <span hidden>b</span> c<p style="display: none">d', ["a", "c"]),
        (
            '<div><a href="/">Home</a> <a href=/x>News</a></div><p>See <a>this</a>.',
            ["See this."],
        ),
        ("text<script>never closed <p>x", ["text"]),
    ],
)
def test_extracts_content_lines_from_markup(html, expected):
    assert [
        line.text for line in extract_page_lines(html) if line.role != FURNITURE
    ] == expected


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' a&#;-!", "<p", "</p>", "<li>", "<main ", "9" * 5000])
    )
)
def test_arbitrary_markup_yields_normalized_nonempty_lines(fragments):
    for line in extract_page_lines("".join(fragments)):
        assert line.text == " ".join(line.text.split()) != ""


def test_removes_per_section_template_across_runs_and_partitions(
    spark, extract, monkeypatch
):
    monkeypatch.setattr(page_diff, "PAGES_PER_RUN", 3)
    sections = [
        (host, f"part{n}") for host in ("a.example", "b.example") for n in range(10)
    ]
    rows = [
        (
            2 * i + n,
            f"https://{host}/{section}/{n}?x=1",
            make_page_without_markup_hints(host + section, prose((i, n), 30)),
        )
        for i, (host, section) in enumerate(sections)
        for n in range(2)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert extract(*rows) == {n: prose(divmod(n, 2), 30) for n in range(40)}


def test_does_not_compare_pages_across_hosts(extract):
    texts = extract(
        (1, "http://a.example/1", "<div>same</div>one"),
        (2, "HTTPS://user@A.example:8080/2#top", "<div>same</div>two"),
        (3, "http://b.example/1", "<div>same</div>three"),
    )
    assert texts == {1: "one", 2: "two", 3: "same three"}


def test_skips_duplicates_and_near_duplicates_as_reference_pages(extract):
    article = prose("story", 100)
    texts = extract(
        (1, "http://a.example/story", make_page_without_markup_hints("A", article)),
        (
            2,
            "http://a.example/story?print",
            make_page_without_markup_hints("A", article, "Printed"),
        ),
        (3, "http://a.example/talk", make_page_without_markup_hints("A", "Short")),
    )
    assert texts == {1: article, 2: f"{article} Printed", 3: "Short"}


@pytest.mark.parametrize("address", ["story?utm={}", "story/{:03}"])
def test_removes_only_template_from_hundreds_of_duplicates_and_near_duplicates(
    spark, extract, address
):
    article = prose("story", 100)
    content_by_id = {
        n: [article] if n < 200 else [article, f"Seen on day {n}"] for n in range(400)
    }
    rows = [
        (
            n,
            f"http://a.example/{address.format(n)}",
            make_page_without_markup_hints("A", *content_by_id[n]),
        )
        for n in content_by_id
    ]
    content_by_id[400] = [prose("talk", 40)]
    rows.append(
        (
            400,
            "http://a.example/talk",
            make_page_without_markup_hints("A", *content_by_id[400]),
        )
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        texts = extract(*rows)
    assert len(texts) == len(content_by_id)
    assert sum(texts[n] != " ".join(content_by_id[n]) for n in content_by_id) == 0


def test_duplicates_skip_longer_versions_and_failed_fetches_as_reference_pages(extract):
    article = prose("story", 100)
    fetches = [
        html
        for n in range(10)
        for html in (
            make_page_without_markup_hints("A", article),
            None,
            make_page_without_markup_hints("A", article, prose(n, 60)),
        )
    ]
    rows = [(n, "http://a.example/story", html) for n, html in enumerate(fetches)]
    texts = extract(
        *rows,
        (
            30,
            "http://a.example/talk",
            make_page_without_markup_hints("A", prose("talk", 40)),
        ),
    )
    assert {texts[n] for n in range(0, 30, 3)} == {article}


def test_keeps_recrawled_article_but_removes_large_template_when_all_host_pages_are_similar(
    extract,
):
    shared_text = prose("long", 200)
    unique_texts = {n: prose(n, 5) for n in range(6, 12)}
    texts = extract(
        *(
            (n, f"http://a.example/?utm={n}", f"<div>{shared_text}</div>Day {n}")
            for n in range(6)
        ),
        *(
            (n, f"http://b.example/{n}", f"<div>{shared_text}</div>{unique_texts[n]}")
            for n in unique_texts
        ),
    )
    assert texts == {n: f"{shared_text} Day {n}" for n in range(6)} | unique_texts


def test_keeps_shared_article_paragraphs_but_removes_widgets(extract):
    page_template = (
        "<article><h1>{}</h1><p>A saying.</p><div>Tell your friends</div></article>"
    )
    texts = extract(
        *(
            (n, f"http://a.example/{n}", page_template.format(f"Title {n}"))
            for n in (1, 2)
        )
    )
    assert texts == {1: "Title 1 A saying.", 2: "Title 2 A saying."}


def test_handles_edge_cases_and_empty_input(frame):
    long_text = prose("long", LONG_DOC_WORD_COUNT)
    schema = "page_id long, url string, html string"
    duplicate_row = (5, "http://a.example/", "<p>twice")
    pages_df = frame(
        schema,
        (1, None, "<p>no address"),
        (2, "http://a.example/2", None),
        (3, "::", ""),
        (4, "http://a.example/4", "<div>" * 5000 + long_text.replace(". ", ".<p>")),
        (None, "http://a.example/0", "<p>no id"),
        duplicate_row,
        duplicate_row,
    ).withColumns(
        {name: lit("extra") for name in [*COLLIDING_COLUMN_NAMES, "text", "host"]}
    )
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == [
        (1, "no address"),
        (2, ""),
        (3, ""),
        (4, long_text),
        (5, "twice"),
        (5, "twice"),
    ]
    assert collect_sorted_rows(extract_main_text(frame(schema))) == []
