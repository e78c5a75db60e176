"""Test main-text extraction from HTML. All pages here are synthetic."""

import html
import re

import pytest

from tallywatch.llm import jobs
from tallywatch.llm.html_extraction import TemplateParams, extract_main_text
from tallywatch.llm.html_tree import parse_page
from tests.llm.corpora import collect, create_df, sort_rows, generate_text, read_rows

SCHEMA = "page_id long, url string, html string, text string"


def assert_extracted_text(spark, cases, **options):
    """Assert that each (url, html, text) case extracts its text, overwriting the text column."""
    pages_df = create_df(
        spark, [(None, url, page, "old") for url, page, _ in cases], SCHEMA
    )
    actual = collect(extract_main_text(pages_df, **options), "url", "html", "text")
    assert actual == sort_rows(cases)


def build_non_semantic_page(content):
    """Build a page whose markup does not distinguish boilerplate from main content."""
    return f"<div><p>Welcome</p><p>Home | News</p></div><div><p>{content}</p><p>Imprint</p></div>"


@pytest.mark.parametrize(
    "params", [TemplateParams(), TemplateParams(max_broadcast_bytes=0)]
)
def test_removes_only_boilerplate_repeated_within_host(spark, configure, params):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    full_text = "Welcome\nHome | News\nstory\nImprint"
    base_urls = ["http://big.example", "HTTPS://user@BIG.example:8080"]
    cases = [
        (f"{base_urls[i % 2]}/{i}", build_non_semantic_page(f"story {i}"), f"story {i}")
        for i in range(8)
    ]
    cases += [
        (url, build_non_semantic_page("story"), full_text)
        for url in ("http://small.example/", None, "?")
    ]
    cases += [
        ("http://copies.example/", build_non_semantic_page("story"), full_text)
    ] * 8
    for i in range(10):
        quote = "A common saying" if i < 6 else f"saying {i}"
        page = f"<article><h1>title {i}</h1><p>{quote}</p><div>Read us daily</div></article>"
        cases.append((f"http://news.example/{i}", page, f"title {i}\n{quote}"))
    assert_extracted_text(spark, cases, params=params)


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("\ufeffplain  text", "plain text"),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>before</p><main><p>{long_text}</p></main>", long_text),
        (
            "<div><h1>Title</h1><p>The story</p></div><div><p>Nice!</p></div>",
            "Title\nThe story",
        ),
        (
            "<div><h1>Title</h1></div><div><p>The story</div>End",
            "Title\nThe story\nEnd",
        ),
        ("<article><p>The story</p><article>Nice!</article></article>", "The story"),
        (
            "<ul><li><a href=/>Home</a></ul><p>See <a href=/>this</a> page.",
            "See this page.",
        ),
    ]
    assert_extracted_text(
        spark, [(f"http://{i}.example/", *case) for i, case in enumerate(cases)]
    )
    assert_extracted_text(spark, [])


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a &amp;lt; b&#33; &eacute;&nbsp;\n x<br>y", ["a &lt; b! é x y"]),
        (
            "<p><b>one<br><p>t<i>w</i>o</p>three<hr>four",
            ["one", "two", "three", "four"],
        ),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c -->x",
            ["x"],
        ),
        (
            "<header>h</header><nav>n</nav><aside>a</aside><form>f</form><footer>f</footer>x",
            ["x"],
        ),
        (
            "<article><header><h1>title</h2></header>x<footer>f</footer></article>",
            ["title", "x"],
        ),
        (
            "<div class='ad top'>a</div><div id=comments><p>c</div><p class=lead>x",
            ["x"],
        ),
        ("<div class=has-sidebar>x<p hidden>h<p style='display: none'>s</div>", ["x"]),
        ("<ul><li class=ad>a<li>b<ul><li>c</ul><li>d</ul>", ["b", "c", "d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<b><p>one</b> two</p></div></span><![odd]>x", ["one two", "x"]),
        ("<form>search<main><p>x</main>send</form>y", ["x", "y"]),
        ("<svg/><P title='a>b'>x<br/>&#" + "9" * 5000 + ";", ["x \ufffd"]),
        ("<h2 id=related-work>Related work</h2>", ["Related work"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parses_markup_like_a_browser(page, blocks):
    assert [block.text for block in parse_page(page)[1]] == blocks


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<a b='", "<![", "</", "<script>"])
def test_unterminated_markup_consumes_rest_of_page(opening):
    assert [block.text for block in parse_page("1 < 2" + opening * 200_000)[1]] == [
        "1 < 2"
    ]


def test_job_extracts_exact_article_text(spark, sample_dir):
    expected = []
    for page_id, url, page in read_rows(sample_dir, "pages", "page_id", "url", "html"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(jobs.main_texts(spark, sample_dir).collect()) == sorted(expected)
