"""Main text extraction. All pages are made up for the tests."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm import queries
from tablecraft.llm.outline import parse_outline
from tablecraft.llm.site_templates import (
    extract_main_text,
    learn_templates,
    get_main_text,
)
from tests.comparison import assert_rows
from tests.llm.corpus import PAGE_SCHEMA, generate_text, with_conflicting_columns


def make_non_semantic_page(page_id, paragraphs):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return (
        f"<div id=x{page_id}><div>The Daily Example</div><div>Offer {page_id % 4} of the week</div>"
        f"</div><div>{body}<div>Thanks for reading</div></div><div>All about our company</div>"
    )


def extract_without_templates(html):
    return get_main_text(parse_outline(html), set(), set())[0]


def extract_with_templates(table, rows):
    pages = with_conflicting_columns(table(rows, PAGE_SCHEMA).coalesce(3))
    return extract_main_text(pages, learn_templates(pages)).select("page_id", "text")


@pytest.mark.usefixtures("joining")
def test_frequency_based_template_removal_is_scoped_to_host(table):
    def make_paragraphs(page_id):
        quotes = ["Much quoted words."] if page_id % 3 == 0 else []
        return [generate_text(page_id, 20), *quotes, generate_text(-page_id - 1, 20)]

    rows = [
        (n, f"https://A.example/{n}", make_non_semantic_page(n, make_paragraphs(n)))
        for n in range(24)
    ]
    other_host_row = (
        99,
        "http://b.example/",
        "<div>Thanks for reading</div><p>More</p>",
    )
    expected = [(n, "\n".join(make_paragraphs(n))) for n in range(24)]
    assert_rows(
        extract_with_templates(table, [*rows, other_host_row]),
        [*expected, (99, "Thanks for reading\nMore")],
    )


def test_removes_article_text_only_if_present_on_nearly_all_pages(table):
    def make_page(page_id):
        quote = "<p>Quoted.</p>" if page_id % 2 else ""
        return f"<article>{quote}<p>Text {page_id}</p><div>Print this</div></article>"

    rows = [(page_id, "http://a.example/", make_page(page_id)) for page_id in range(12)]
    expected = [
        (page_id, "Quoted.\n" * (page_id % 2) + f"Text {page_id}")
        for page_id in range(12)
    ]
    assert_rows(extract_with_templates(table, rows), expected)


def test_preserves_article_when_all_host_pages_are_duplicates(table):
    html = "<div>Site</div><article><h1>Title</h1><p>Body</p></article>"
    rows = [(page_id, f"http://a.example/{page_id}", html) for page_id in range(10)]
    assert_rows(
        extract_with_templates(table, rows),
        [(page_id, "Title\nBody") for page_id in range(10)],
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>T</title><script>a='</p>'</script><style>p{}</style><!-- c --><p>Text",
            "Text",
        ),
        ("<P>a &amp; b&nbsp;\r\n c&#33;<b>d<br>e<p>f</br>g", "a & b c!d\ne\nf\ng"),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header>Site</header><article><header><h1>T</h1></header>B</article><p>x",
            "T\nB",
        ),
        ("<nav>n</nav><p>Text</p><aside>s</aside><form>f</form><footer>f", "Text"),
        (
            "<div class='cookieNotice'>c</div><p>Text</p><div id=comments><p>First!",
            "Text",
        ),
        (
            "<div class='has-sidebar'><p>Text</p><p hidden>h<p style='display: none'>n",
            "Text",
        ),
        ("<form><nav>n</nav><main>Text</main></form>", "Text"),
        ("<header><h1>A long site name</h1></header><p>Text", "Text"),
        (
            "<div class=sidebar-left><h1>T</h1><p>Text</p><aside>s</aside></div>",
            "T\nText",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>B</a></div><p>A <a href=/>link</a>.",
            "A link.",
        ),
        (
            "<main><article>Text</article><div class=comments><article>Reply</article>",
            "Text",
        ),
        (
            "<template><p>t</p></template><svg><title>t</title></svg><![if x]>Text",
            "Text",
        ),
        ("<div>" * 5000 + "Deep", "Deep"),
    ],
)
def test_extracts_visible_main_text(html, expected):
    assert extract_without_templates(html) == expected


@given(
    st.lists(
        st.sampled_from("<p> </p> <li> <td> </div> <nav> <a <svg> <!-- <![ & x".split())
    )
)
@settings(deadline=None)
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip()
        for line in extract_without_templates(" ".join(fragments)).splitlines()
    )


def test_returns_one_row_per_edge_case_page(spark, data_folder):
    long_text = generate_text(0, 50_000)
    rows = [
        (1, None, "<p>é😀"),
        (2, "no url", None),
        (3, "", ""),
        (None, "//x", f"<p>{long_text}"),
    ]
    actual = queries.page_texts(
        spark, data_folder("pages", [*rows, rows[0]], PAGE_SCHEMA)
    )
    expected = [
        (1, "é😀", 2),
        (1, "é😀", 2),
        (2, "", 0),
        (3, "", 0),
        (None, long_text, len(long_text)),
    ]
    assert_rows(actual.select("page_id", "text", "n_chars"), expected)


def test_empty_input_returns_no_rows(table):
    assert extract_with_templates(table, []).isEmpty()
