"""All pages and hosts in these tests are synthetic."""

import html
import re

import pytest

from pulselake.llm import queries
from pulselake.llm.corpus import SCHEMAS
from pulselake.llm.site_templates import extract_main_text
from pulselake.operators import skew
from tests.llm.corpora import collect_and_check_passthrough, make_df, read_rows

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just 1 < 2 words": "just 1 < 2 words",
    "<title>t</title><script>a='</p>'</script><p>a &amp;\n <b>b&#233;<br>c<p>d<!-- <p>x --></b>e": "a & bé c\nde",
    "<header>Site</header><article><header><h1>Head</h1></header><p>Body<span class='ad'>Buy</span>.</p>"
    "<div id=comments>First!</div><form>Mail</form></article><aside>More</aside><p>Rest": "Head\nBody.",
    "<article><h1 id=search>Search</h1><p>Body<article>Hi</article></article><article>Teaser": "Search\nBody",
    "<div>Offer</div><div><div class=post-header><h1>Head</h1></div><section><p>One</section>"
    "<section><p>Two and more</section></div><div><p>A reader says</div>": "Head\nOne\nTwo and more",
    "<div class='page has-sidebar'><ul><li><a href='/a>b'>Home</a><li><a>News</a></ul>"
    "<div>See <a>this</a> story</div>": "See this story",
    "<form><div class=menu>Home</div><main><table><tr><td>a<td>b<tr><td>c</table><p hidden>no</main></form>": "a\nb\nc",
    "<div>" * 5000 + "deep" + "</p>" * 5000 + "<a href='" + "x" * 100: "deep",
    "<article>" + "<p>again</p>" * 20_000: "\n".join(["again"] * 20_000),
}


def extract_texts_by_html(spark, rows):
    actual = collect_and_check_passthrough(
        extract_main_text(make_df(spark, rows, SCHEMAS["pages"], "text", "host"))
    )
    assert len(actual) == len(rows)
    return {row["html"]: row["text"] for row in actual}


def test_extraction_uses_only_markup_when_page_has_no_host(spark):
    assert (
        extract_texts_by_html(
            spark,
            [
                (None, url, page)
                for page in SINGLE_PAGE_CASES
                for url in (None, "no url")
            ],
        )
        == SINGLE_PAGE_CASES
    )


@pytest.mark.parametrize("broadcast_limit", [skew.BROADCAST_LIMIT_BYTES, -1])
def test_removes_unmarked_boilerplate_repeated_within_a_host(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)

    def make_paragraphs(page_id: int) -> list[str]:
        return [
            f"The long story with the number {page_id}",
            *["A much quoted line"] * (page_id % 3 == 0),
        ]

    def make_page(page_id: int) -> str:
        paragraphs = "<p>".join(make_paragraphs(page_id))
        return f"<div>Offer {page_id % 7}</div><div><p>{paragraphs}<p>Do subscribe</div><div>Imprint</div>"

    rows = [
        (
            page_id,
            f"https://{'WWW.' * (page_id % 2)}big.example/{page_id}",
            make_page(page_id),
        )
        for page_id in range(600)
    ]
    rows += [
        (600, "http://small.example/", make_page(601)),
        *[(601, "http://mirror.example/", make_page(602))] * 9,
    ]
    expected = {
        make_page(page_id): "\n".join(make_paragraphs(page_id))
        for page_id in range(600)
    }
    expected |= {
        make_page(
            page_id
        ): f"Offer {page_id % 7}\n{make_paragraphs(page_id)[0]}\nDo subscribe\nImprint"
        for page_id in (601, 602)
    }
    assert extract_texts_by_html(spark, rows) == expected


def test_query_extracts_full_text_of_every_article(spark, small_data):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    actual = queries.page_main_text(spark, small_data).collect()
    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_rows(small_data, "pages", "page_id", "html")
    }
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual) and any(
        row.n_template_blocks for row in actual
    )
