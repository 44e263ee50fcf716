"""Tests for main-text extraction, using synthetic HTML pages."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millwatch.llm import page_pairing, queries
from millwatch.llm.alignment import common_subsequence
from millwatch.llm.html_content import select_content_lines, select_main_lines
from millwatch.llm.html_extraction import extract_main_text
from millwatch.llm.html_lines import parse_page_lines
from tests.checking import assert_same_rows, to_tuples
from tests.frames import make_df
from tests.llm.corpora import with_clashing_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_non_semantic_page(topic, section="News"):
    """Build a page with no semantic markup, so its article can only be found by diffing pages."""
    return (
        f"<title>{topic}</title><div>{section} of the week, brought to you by our whole team</div>"
        f"<div class=x><p>All about {topic}.<div>Print this<p>The end of {topic}.</div></div>"
        f"<div>Readers say</div><div class=y>Nice, {topic}</div><div>All rights reserved</div>"
    )


def make_article(topic):
    return f"All about {topic}. The end of {topic}."


def text_of(page):
    return " ".join(
        line.text
        for line in select_main_lines(select_content_lines(parse_page_lines(page)[1]))
    )


@given(*[st.lists(st.integers(0, 5), max_size=40)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    lcs_lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        is_match = left[i] == right[j]
        lcs_lengths[i + 1, j + 1] = max(
            lcs_lengths[i, j] + is_match, lcs_lengths[i, j + 1], lcs_lengths[i + 1, j]
        )
    indices = common_subsequence(np.array(left), np.array(right))
    remaining = iter(right)
    assert len(indices) == lcs_lengths[-1, -1] and indices == sorted(set(indices))
    assert all(left[index] in remaining for index in indices)


def test_removes_boilerplate_elements_and_preserves_article():
    page = """<html><head><title>T</title><style>p{}</style><script>x="</p>"</script></head>
    <body class="has-sidebar"><header>Site</header><nav><ul><li>Home<li>About</ul></nav>
    <div id="cookie-notice">Cookies</div>
    <article class="tag-social"><header><h1>A &amp; B</h1></header>
    <p>One&nbsp;<b>bold</b>ly\n said<br>twice &lt;p&gt;<!-- no --><span class="ad">Buy</span>
    <p><a href="/x">A link</a><div role="complementary">More</div><p hidden>Unseen</p>
    <table><tr><td>1<td>2</table><form>Subscribe</form><article>First!</article></article>
    <section class="comments">Second!</section><div>Stray</div><footer>End</footer>"""
    assert text_of(page) == "A & B One boldly said twice <p> A link 1 2"


def test_extracts_article_despite_wrappers_and_teasers():
    teaser = "<article class=t><h2>Next</h2><p>A teaser that is longer than the story</article>"
    article = "<div class=entry-header><h1>Title</h1></div><p>Story"
    for page in [
        f"<div class=sidebar-left><main><article>{article}</article>{teaser}</main>Side</div>",
        f"<div class=page-with-sidebar>{article}<div class=site-header>Site</div></div>",
    ]:
        assert text_of(page) == "Title Story"


@pytest.mark.parametrize(
    "page",
    [
        "<a href=#c>Skip to content</a><div class=content-sidebar-wrap><article><p>One<p>Two",
        "<a href=#c>Skip to content</a><div class=content-sidebar-wrap><h1>One</h1><p>Two<nav>Up",
        "<div>Loading</div><form><article><p>One<p>Two</article><footer>End</footer></form>",
        "<article><h2 id=market-share>One</h2><section id=related-work><p>Two</section></article>",
        "<main><h2 id=comments>One</h2><section id=ad-hoc-networks><p>Two</section></main>",
        "<article><p>One<div class=related><h3>More</h3><p><a href=/>Another story</a></div><p>Two",
        "<p>Welcome</p><div class=ad-free><article class=comments-open><h1>One</h1><p>Two",
        "<h1>One</h1><p>Two</p><aside><article><p>A teaser that is longer than the story",
        "<div id=masthead><h1>The name of the site</h1></div><div>One</div><div>Two</div>",
        "<div><a href=/>Home</a></div><p>One Two</p><p><a href=/>Imprint</a>",
    ],
)
def test_boilerplate_keyword_in_class_or_id_does_not_remove_article(page):
    assert text_of(page) == "One Two"


def test_preserves_link_between_paragraphs():
    page = "<div><p>It was decided.<p>See <a href=/r>the full court ruling here</a>.<p>It stands."
    assert text_of(page) == "It was decided. See the full court ruling here. It stands."


@given(
    st.lists(
        st.sampled_from(
            [*'<>/&#;"= x9', "<![", "<!--", "<p", "<script>", "</p>", "&#x"]
        )
    )
)
def test_parser_tolerates_malformed_markup(parts):
    text_of("".join(parts)).encode()


def test_parses_very_long_character_references():
    assert text_of(f"a &#{'9' * 5_000}; &#{'0' * 5_000}66;") == "a � B"


def test_pages_are_diffed_against_nearest_distinct_article_on_same_host(spark):
    rows = [
        (1, "https://a.example/news/1", make_non_semantic_page("cats")),
        (2, "http://A.example/news/1?utm=x#top", make_non_semantic_page("cats")),
        (3, "https://a.example/news/2", make_non_semantic_page("dogs")),
        (4, "https://a.example/sport/1", make_non_semantic_page("golf", "Sport")),
        (5, "https://a.example/sport/2", make_non_semantic_page("judo", "Sport")),
        (6, "https://b.example/news/1", "<p>All about cats.</p>"),
    ]
    result = extract_main_text(
        make_df(spark, rows, PAGES_SCHEMA), neighbours=2, explain=True
    )
    assert_same_rows(
        result.drop("url"),
        [
            (1, make_article("cats"), "/news/2", 4),
            (2, make_article("cats"), "/news/2", 4),
            (3, make_article("dogs"), "/news/1", 4),
            (4, make_article("golf"), "/sport/2", 4),
            (5, make_article("judo"), "/sport/1", 4),
            (6, "All about cats.", None, 0),
        ],
    )


def test_partner_search_skips_any_number_of_duplicates_and_empty_pages(spark):
    rows = [
        (n, f"//a/news/1?utm={n:02}", make_non_semantic_page("cats")) for n in range(40)
    ]
    rows += [(50, f"//a/news/1?void={n}", "") for n in range(9)]
    rows += [
        (51, "//a/news/2", make_non_semantic_page("dogs")),
        (52, "//a/arts", make_non_semantic_page("jazz", "Arts")),
    ]
    rows += [(60 + n, f"//b/{n}", "<p>Only this.") for n in range(3)]
    result = extract_main_text(make_df(spark, rows, PAGES_SCHEMA), explain=True).filter(
        "page_id != 52"
    )
    assert_same_rows(
        result.select("page_id", "text", "partner_path"),
        [
            *[(n, make_article("cats"), "/news/2") for n in range(40)],
            *[(50, "", None)] * 9,
            (51, make_article("dogs"), "/news/1?utm=00"),
            *[(60 + n, "Only this.", None) for n in range(3)],
        ],
    )


def test_partner_search_skips_near_duplicates_and_pages_quoting_full_article(spark):
    topic = "cats" * 50
    near_duplicate_template = make_non_semantic_page(topic).replace(
        "Print this", "Print this<p>Visit {}"
    )
    rows = [(n, f"//a/1?utm={n}", near_duplicate_template.format(n)) for n in range(9)]
    rows += [(10, "//b/1", make_non_semantic_page("cats"))]
    rows += [
        (
            None,
            f"//b/1/{n}",
            make_non_semantic_page(f"reply {n}") + make_non_semantic_page("cats"),
        )
        for n in range(6)
    ]
    rows += [(None, f"//{host}/2", make_non_semantic_page("dogs")) for host in "ab"]
    result = extract_main_text(make_df(spark, rows, PAGES_SCHEMA), explain=True).filter(
        "page_id IS NOT NULL"
    )
    expected = [
        (n, f"All about {topic}. Visit {n} The end of {topic}.", "/2") for n in range(9)
    ]
    expected.append((10, make_article("cats"), "/2"))
    assert_same_rows(result.select("page_id", "text", "partner_path"), expected)


def test_removes_shared_widgets_but_keeps_shared_prose_in_article_element(spark):
    page = "<article><h1>Page {}</h1><div>Print this</div><p>A saying.</p></article>"
    rows = [(n, f"//h/{n}", page.format(n)) for n in (1, 2)]
    result = extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
    assert_same_rows(
        result.select("text"), [("Page 1 A saying.",), ("Page 2 A saying.",)]
    )


def test_preserves_text_of_duplicate_pages_and_removes_notices_shared_across_articles(
    spark,
):
    def make_page(topic, extra_html="", prefix_html=""):
        return f"{prefix_html}<article><h1>{topic}</h1><div>All about {topic}.</div>{extra_html}</article>"

    pages = {
        "//copy/1": make_page("cats"),
        "//copy/1?utm=x": make_page("cats", prefix_html="<nav>Other</nav>"),
    }
    pages["//copy/1?utm=y"] = make_page(
        "cats", "<div class=share><a href=/>Share</a></div>"
    )
    for topic in ("cats", "dogs"):
        pages[f"//pair/{topic}"] = make_page(
            topic, "<p>Subscribe to our newsletter!</p>"
        )
    for topic in ("cats", "dogs", "mice"):
        pages[f"//site/{topic}"] = make_page(
            topic, "<p>Ours is the best paper in town.</p>"
        )
    result = extract_main_text(
        make_df(spark, [(0, *item) for item in pages.items()], PAGES_SCHEMA)
    )
    topics_by_url = {url: "cats" if "copy" in url else url[-4:] for url in pages}
    assert_same_rows(
        result, [(0, url, f"{t} All about {t}.") for url, t in topics_by_url.items()]
    )


def test_comparisons_per_page_are_bounded_on_host_with_empty_listings(
    spark, monkeypatch
):
    calls = spark.sparkContext.accumulator(0)
    original_compare = page_pairing._compare
    monkeypatch.setattr(
        page_pairing, "_compare", lambda *pair: calls.add(1) or original_compare(*pair)
    )
    rows = []
    template = [f"<div>Part {part} of the template</div>" for part in range(200)]
    for n in range(200):
        # On one host every listing is the bare template; on the other, each omits a different part.
        for host, listing in [
            ("same", template),
            ("varied", template[:n] + template[n + 1 :]),
        ]:
            rows.append((None, f"//{host}/{n:03}/list", "".join(listing)))
            rows.append(
                (n, f"//{host}/{n:03}/story", f"<p>Story {n}</p>{''.join(template)}")
            )
    result = extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
    assert_same_rows(
        result, [(n, url, "" if n is None else f"Story {n}") for n, url, _ in rows]
    )
    assert len(rows) <= calls.value <= 4 * len(rows)


def test_finds_nearest_partner_when_host_spans_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    paths = [f"/{n // 2:03}/{n % 2}" for n in range(202)]
    rows = [
        (n, f"//hot.example{path}", make_non_semantic_page(n))
        for n, path in enumerate(paths)
    ]
    result = extract_main_text(make_df(session, rows, PAGES_SCHEMA), explain=True)
    result = result.select("page_id", "text", "partner_path")
    assert_same_rows(result, [(n, make_article(n), paths[n ^ 1]) for n in range(202)])


def test_extraction_handles_edge_case_pages(spark):
    lines = [f"line {n}" for n in range(20_000)]
    long_pages = (
        "<article><p>" + "<p>".join(page_lines) for page_lines in (lines, lines[::-1])
    )
    rows = [
        (None, None, "<p>x"),
        (1, "", None),
        (2, "no url", ""),
        *[(3, "//h/", "plain")] * 2,
    ]
    rows += [(4, f"//long/{n}", page) for n, page in enumerate(long_pages)]
    rows += [(5, "//old/", "<form><h1>All</h1>inside</form>")]
    pages = with_clashing_columns(make_df(spark, rows, PAGES_SCHEMA))
    expected_texts = [
        "x",
        "",
        "",
        "plain",
        "plain",
        " ".join(lines),
        " ".join(lines[::-1]),
        "All inside",
    ]
    assert_same_rows(
        extract_main_text(pages).select("page_id", "url", "text"),
        [(*row[:2], text) for row, text in zip(rows, expected_texts, strict=True)],
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_exact_article_text_from_dataset_pages(spark, data_root):
    expected = []
    for page_id, url, page in to_tuples(
        queries.table(spark, data_root / "sf0.01", "pages")
    ):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    result = queries.page_texts(spark, data_root / "sf0.01")
    assert_same_rows(result.select("page_id", "url", "text", "n_chars"), expected)
