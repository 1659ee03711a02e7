"""Test main text extraction from HTML pages, using synthetic sites and malformed markup."""

import html
import re

import pytest

from isotherm.llm import plans
from isotherm.llm.html_extraction import extract_main_text, main_text
from isotherm.llm.html_outline import Outline
from isotherm.llm.tables import SCHEMAS, read_table
from isotherm.sources.literal import create_small_dataframe
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def extract_texts(spark, pages):
    pages_df = create_small_dataframe(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)],
        SCHEMAS["pages"],
    )
    return [row[2] for row in sorted(collect_rows(extract_main_text(pages_df)))]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>un<b>bro</b>ken<br>line<p> next \n\t block </p>tail",
            "unbroken line next block tail",
        ),
        (
            "&lt;b&gt; &amp;amp; &eacute;&#233;&#x1F600; 1 < 2 & 3",
            "<b> &amp; éé😀 1 < 2 & 3",
        ),
        (
            "<head><title>t</title><body>a<SCRIPT>x='</p>'</script><style>p{}</style><!-- <p>c -->b",
            "ab",
        ),
        (
            "<p title='a > b' data-x=\"class=ad\">kept</p><p hidden>gone</p><p>cut <a href='",
            "kept cut",
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>s</aside><form>f</form><footer>f",
            "text",
        ),
        (
            "<div class='cookieNotice'>c</div><div class='read shadow'>text</div><div id=comments><p>r</div>",
            "text",
        ),
        (
            "out<article><header><h1>Title</h1></header><p>a<div class=ad>buy</div>b</article>out",
            "Title a b",
        ),
        (
            "<main>text<section class=comments><article>reply</article></section></main>out",
            "text",
        ),
        (
            "<form><div class=with-sidebar><h1>Title</h1>the whole page</div></form>",
            "Title the whole page",
        ),
        (
            "<div><a>Home</a> <a>About</a></div><ul><li class=ad>buy<li>see <a>this</a></ul>",
            "see this",
        ),
        (
            "<div><div>"
            + "<a>A link</a>" * 50
            + "</div>One sentence among links.</div>",
            "One sentence among links.",
        ),
        (
            "<div>Offer</div><div><div><h1>A long title</h1></div><p>its story</div><p>Hi",
            "A long title its story",
        ),
        (
            "<table><tr><td class=menu>m<td>one<tr><td>two</table><svg/>three",
            "one two three",
        ),
        ("<div>" * 30_000 + "deep" + "</span>" * 30_000, "deep"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(markup, expected):
    assert main_text(Outline(markup), ()) == (expected, 0)


def test_removes_per_host_boilerplate_without_markup_hints(spark, no_broadcasts):
    def make_page(page_no):
        offer = "<p>Offer of the month</p>" * (page_no % 2)
        quote = "<p>A quotation.</p>" * (page_no < 4)
        return f"<div class=c{page_no}><b>The Daily</b> since 1901</div>{offer}<div><p>Story {page_no}.</p>{quote}</div>"

    pages = [
        (f"http://Daily.example/{page_no}", make_page(page_no)) for page_no in range(10)
    ]
    expected = [
        f"Story {page_no}." + " A quotation." * (page_no < 4) for page_no in range(10)
    ]
    other_host_pages = [("http://other.example/", make_page(6)), (None, make_page(6))]
    assert (
        extract_texts(spark, pages + other_host_pages)
        == expected + ["The Daily since 1901 Story 6."] * 2
    )


def test_removes_article_text_only_if_repeated_on_nearly_all_pages(spark):
    def make_page(page_no):
        return f"<article><p>Story {page_no}.{'<p>A stock sentence.' * (page_no < 12)}<p>Tell your friends!</article>"

    pages = [
        (f"http://a.example/{page_no}", make_page(page_no)) for page_no in range(20)
    ]
    assert extract_texts(spark, pages) == [
        f"Story {n}." + " A stock sentence." * (n < 12) for n in range(20)
    ]


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    exact_duplicates = [("http://a.example/", "<p>One.<p>Two.")] * 9 + [
        ("http://a.example/x", "<p>One.<p>Three.")
    ]
    near_duplicates = [
        ("http://b.example/", f"<!-- {page_no} --><p>One.<p>Two.")
        for page_no in range(9)
    ]
    assert (
        extract_texts(spark, exact_duplicates + near_duplicates)
        == ["One. Two."] * 9 + ["One. Three."] + ["One. Two."] * 9
    )


def test_edge_case_rows(spark):
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "http://a/", "<p>😀 " * 100_000, " ".join("😀" * 100_000)),
    ]
    cases += [(3, "http://a/", "twice", "twice")] * 2
    pages = add_conflicting_columns(
        create_small_dataframe(spark, [case[:3] for case in cases], SCHEMAS["pages"]),
        "text",
        "host",
    )
    assert_same_rows(
        extract_main_text(pages),
        [(key, url, text, len(text), 0) for key, url, _, text in cases],
    )


def test_empty_table(spark):
    assert extract_texts(spark, []) == []


def test_sample_pages(spark, larger_sample_dir):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_rows(read_table(spark, larger_sample_dir, "pages"))
    extracted = plans.page_texts(spark, larger_sample_dir).select(
        "page_id", "url", "text"
    )
    assert_same_rows(
        extracted,
        [
            (page_id, url, extract_article_text(markup))
            for page_id, url, markup in pages
        ],
    )
