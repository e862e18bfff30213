"""Tests for single-page HTML extraction and host-level consensus. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlake.llm.html_blocks import parse_page
from churnlake.llm.html_extraction import extract_main_text
from tests.helpers import table, collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns

HTML_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Site</title><style>p {}</style><script>let a = "</p>"</script></head>
<body class="sidebar-left"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li>More</ul></nav>
<div id="cookieNotice">We use cookies</div><div class="page has-sidebar"><article><header><h1>Fish &amp; chips</h1>
By someone</header><p>One <b>bo</b>ld\n  step<br>on.<p>Caf&eacute; &#8364;5<div class="ad">Buy</div><!-- note -->
<ul><li>First<li>Second</ul><form>Subscribe <input></form><p hidden>Hidden</p><section id="comments"><p>Me first!</p>
</section></article><aside>Other stories that are much longer</aside></div><footer>Imprint</footer></body></html>"""


def page(number, story, sidebar):
    return f'<div class="wrap"><div class="story story-{number}"><p>{story}</div><div class="box"><p>{sidebar}</div></div>'


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string, text string", rows)
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            HTML_WITH_BOILERPLATE,
            ["Fish & chips", "One bold step on.", "Café €5", "First", "Second"],
        ),
        (f"no  markup &#{'9' * 5000};", ["no markup \ufffd"]),
        ("<nav>only a menu</nav>", []),
        ("<article><p><b>never closed<br><p>next</article>x", ["never closed", "next"]),
        ("</div></p><div>stray <![odd]>ends</span></div>", ["stray ends"]),
        ("<div><a>a long list of links</a></div><div>text</div>", ["text"]),
        (
            "<table><tr><td><a>menu</a><td>the story<tr><td><a>legal</a></table>",
            ["the story"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<main>" + "<p>again" * 50_000, ["again"] * 50_000),
    ],
    ids=range(9),
)
def test_extracts_article_blocks(html, blocks):
    assert parse_page(html).text([]) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "html",
    [
        '<form><nav>Menu</nav><div class="story">{}</div><div class="ad">Buy</div><footer>Imprint</footer></form>',
        '<div class="content-sidebar-wrap"><main>{}<form>Subscribe</form></main><div class="sidebar">Side</div></div>',
        '<main><form><div class="layout-sidebar"><article>{}</article></div></form></main><p>Imprint',
        '<article class="post comments-open">{}<div itemprop="comment">Me first!</div></article>',
        "<header><nav>Menu</nav><article>{}</article>",
        '<article>{}</article><div class="site-footer"><article>A teaser that is much longer than the story</article>',
    ],
)
def test_extracts_article_from_boilerplate_like_wrapper(html):
    assert (
        parse_page(html.format("<h1>Title</h1><p>The whole story.</p>")).text([])
        == "Title\n\nThe whole story."
    )


@pytest.mark.parametrize(
    "html",
    [
        '<article></article><div class="comment-list"><article><header><h3>Someone</h3></header>Me first!</article>',
        "<aside><form><article>A teaser</article></form></aside>",
        '<form><div class="related"><article>A teaser</article></div></form>',
        "<form><p>Subscribe to our letter</p></form>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(html):
    assert parse_page(html).text([]) == ""


def test_includes_preceding_heading_as_title_but_not_site_name():
    story = "The story goes on and on, and is much longer than its title."
    body = f'<div class="photo"></div><div class="body">{story}</div>'
    assert (
        parse_page(f"<div><h1>Title</h1>{body}</div>").text([]) == f"Title\n\n{story}"
    )
    assert (
        parse_page(f"<h1>Site</h1>{body}").text([])
        == parse_page(f"<div><h1>Site</h1></div>{body}").text([])
        == story
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*'<>/&#;![]-="x ', "p", "div", "li", "<a>", "<td>", "</div>", "&#xD800;"]
        )
    )
)
def test_parses_malformed_html_without_error(fragments):
    text = parse_page("".join(fragments)).text([])
    assert all(block == block.strip() for block in text.encode().decode().split("\n\n"))


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_host_consensus_selects_article_over_longer_sidebar(request, session):
    long_sidebar_html = page(
        9, "Brief.", "A box that says much more than the story does."
    )
    rows = [
        (
            n,
            f"https://news.example/{n}",
            page(n, f"The long story number {n}.", "Box"),
            "",
        )
        for n in range(4)
    ]
    rows += [
        (4, "http://me@NEWS.example:80/brief", long_sidebar_html, ""),
        (5, "https://elsewhere.example/", long_sidebar_html, ""),
        (6, "https://news.example/about", "<main>Another layout</main>", ""),
        (7, None, "<p>No address", ""),
        *[(8, "https://news.example/gone", None, "")] * 2,
    ]
    actual = collect_sorted_tuples(
        extract_main_text(pages(request.getfixturevalue(session), rows)),
        "page_id",
        "text",
    )
    edge_case_texts = [
        "Brief.",
        "A box that says much more than the story does.",
        "Another layout",
        "No address",
        "",
        "",
    ]
    assert [text for _, text in actual] == [
        f"The long story number {n}." for n in range(4)
    ] + edge_case_texts


@pytest.mark.parametrize(
    "names", [('class="col col-8"', 'class="col col-4"'), ('id="left"', 'id="right"')]
)
def test_distinguishes_layout_columns_by_numbered_class_or_id(spark, names):
    stories = [
        "A story that is longer than the box.",
        "Another story that is longer still.",
        "Brief.",
    ]
    layout = "<div {}>{story}</div><div {}>About us</div>"
    rows = [
        (n, "https://grid.example/", layout.format(*names, story=story), "")
        for n, story in enumerate(stories)
    ]
    assert collect_sorted_tuples(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == list(enumerate(stories))


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(extract_main_text(pages(spark, []))) == []
