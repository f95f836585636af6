"""Extract the main text of web pages by removing each site's template.

Every element's subtree is hashed, Spark counts how many of a host's pages contain each hash, and recurring
subtrees are removed. This needs no site-specific rules and catches boilerplate that the markup does not identify,
such as a notice inside every article. Boilerplate that varies by page, such as ads and comments, or that comes
from a host with too few pages, cannot be detected by frequency and must be identified from the markup instead.

Articles also quote each other, so subtrees inside the article have a much higher threshold than those outside.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.columns import (
    apply_batch_udf,
    apply_text_udf,
    get_temp_column_name,
    encode_utf8,
    with_struct_fields,
)
from pulselake.llm.html_blocks import Element, Page
from pulselake.llm.joins import join_lookup
from pulselake.operators.skew import enable_skew_split
from pulselake.session import materialize


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum count (``pages``) and fraction (``share``) of a host's pages that must contain a template subtree."""

    pages: int
    share: float

    def is_met(self, matching_pages: Column, total_pages: Column) -> Column:
        return (matching_pages >= self.pages) & (
            matching_pages >= self.share * total_pages
        )


OUTSIDE_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=3, share=0.01)
INSIDE_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=5, share=0.75)

# A headline's container with a smaller share of the prose is just a byline or teaser; the article is an ancestor.
_MIN_ARTICLE_SHARE = 0.25


def extract_main_text(
    pages: DataFrame,
    outside_threshold: RecurrenceThreshold = OUTSIDE_ARTICLE_THRESHOLD,
    inside_threshold: RecurrenceThreshold = INSIDE_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Add the main ``text`` and ``n_template_blocks`` (template block count), using ``url`` and the full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order. Null or empty HTML produces an empty string. A page whose URL is null or has no host has
    no template and is filtered by its markup alone. Pages with the same article are counted once, so duplicate rows
    and mirrors never cause an article to be classified as template. Returns one row per input row.
    """
    template_col = get_temp_column_name(pages, "template")
    templates = detect_site_templates(pages, outside_threshold, inside_threshold).toDF(
        "key", "n_rows", "value"
    )
    joined = join_lookup(
        pages, extract_host(F.col("url")), materialize(templates), template_col
    )
    extracted = apply_batch_udf(
        _extract_batch,
        "text string, n_template_blocks long",
        encode_utf8("html"),
        F.col(template_col),
    )
    return with_struct_fields(joined, extracted).drop(template_col)


def detect_site_templates(
    pages: DataFrame,
    outside_threshold: RecurrenceThreshold,
    inside_threshold: RecurrenceThreshold,
) -> DataFrame:
    """Return one row per ``host`` with ``n_rows`` and ``template``, its template subtree hashes (null if none).

    A template's size is bounded by the host's average subtree count per page divided by the smaller threshold share.
    """
    host_pages = pages.select(extract_host(F.col("url")).alias("host"), "html").filter(
        F.col("host").isNotNull()
    )
    hashed = with_struct_fields(
        host_pages,
        apply_text_udf(_hash_page, "article long, subtrees array<long>", "html"),
    )
    deduplicated = hashed.groupBy("host", "article").agg(
        F.min("subtrees").alias("subtrees"), F.count("*").alias("copies")
    )
    deduplicated = materialize(deduplicated)
    hosts = deduplicated.groupBy("host").agg(
        F.count("*").alias("n_pages"), F.sum("copies").alias("n_rows")
    )
    counts = (
        deduplicated.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    counts = counts.filter(
        F.col("count") >= min(outside_threshold.pages, inside_threshold.pages)
    ).join(enable_skew_split(hosts), "host")
    page_counts = F.col("count"), F.col("n_pages")
    is_template = F.when(
        F.col("subtree").bitwiseAND(1) == 1, inside_threshold.is_met(*page_counts)
    ).otherwise(outside_threshold.is_met(*page_counts))
    templates = (
        counts.filter(is_template)
        .groupBy("host")
        .agg(F.collect_list("subtree").alias("template"))
    )
    return hosts.join(templates, "host", "left").select("host", "n_rows", "template")


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or a leading ``www.``, or null if there is no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]*)",
        1,
    )
    return F.nullif(host, F.lit(""))


class _PageLayout:
    """A parsed page with the indices of its ``article`` blocks and of the blocks eligible for output (``allow``).

    In order of preference, the article is the ``article`` element containing the headline, all ``article`` elements,
    the main element, or the smallest element containing the headline and enough of the page's prose. Without a
    headline, the element with the densest prose is used. As that is only a guess, the surrounding prose is allowed too.
    """

    def __init__(self, markup: bytes) -> None:
        self.page = page = Page(markup.decode(errors="replace"))
        content_blocks = set(range(len(page.blocks))) - page.blocks_in(
            list(_find_boilerplate(page))
        )
        elements = list(filter(page.measure(content_blocks), page.elements))
        headline_blocks = page.blocks_in(
            [element for element in elements if element.tag == "h1"]
        )
        articles = [element for element in elements if element.tag == "article"]
        semantic_elements = (
            list(filter(page.measure(headline_blocks), articles))
            or articles
            or [element for element in elements if element.is_main]
        )
        if semantic_elements:
            self.article = self.allow = (
                page.blocks_in(semantic_elements) & content_blocks
            )
            return

        prose_blocks = {
            block for block in content_blocks if not page.is_mostly_links(block)
        }
        count_body_chars = page.measure(prose_blocks - headline_blocks)
        min_body_chars = _MIN_ARTICLE_SHARE * max(
            map(count_body_chars, elements), default=0
        )
        candidates = [
            element
            for element in filter(page.measure(headline_blocks), elements)
            if count_body_chars(element) >= min_body_chars
        ]
        self.article = (
            page.blocks_in(
                candidates[:1]
                or sorted(elements, key=lambda element: element.prose)[-1:]
            )
            & prose_blocks
        )
        self.allow = self.article if candidates else prose_blocks

    def subtrees(self) -> Iterator[tuple[int, Element]]:
        """Yield (signed hash, element) pairs. The hash's lowest bit is set if the element contains article text."""
        count_article_chars = self.page.measure(self.article)
        return (
            (
                (element.digest & ~1 | (count_article_chars(element) > 0)) - 2**63,
                element,
            )
            for element in self.page.elements
        )

    def main_text(self, template_hashes: Collection[int]) -> tuple[str, int]:
        """Return the text of the allowed blocks outside template subtrees, and the number of template blocks."""
        template_blocks = self.page.blocks_in(
            [
                element
                for digest, element in self.subtrees()
                if digest in template_hashes
            ]
        )
        return "\n".join(
            self.page.blocks[block] for block in sorted(self.allow - template_blocks)
        ), len(template_blocks)


def _find_boilerplate(page: Page) -> Iterator[Element]:
    """Yield boilerplate elements, except those wrapping the main element, or the headline and most of the text."""
    count_chars = page.measure(range(len(page.blocks)))
    main = next((element for element in page.elements if element.is_main), None)
    headline = next(
        (element for element in reversed(page.elements) if element.tag == "h1"), None
    )
    for element in page.elements:
        if element.is_furniture:
            has_most_text = 2 * count_chars(element) > count_chars(page.elements[-1])
            content = main or (
                headline if has_most_text and element.tag != "header" else None
            )
            if not (
                content
                and element.first <= content.first
                and content.end <= element.end
            ):
                yield element


def _hash_page(markup: bytes) -> tuple[int, list[int]]:
    layout = _PageLayout(markup)
    article = "\n".join(layout.page.blocks[block] for block in sorted(layout.article))
    return xxhash.xxh3_64_intdigest(article.encode()) - 2**63, sorted(
        {digest for digest, _ in layout.subtrees()}
    )


def _extract_batch(pages: pa.Array, templates: pa.Array) -> list[tuple[str, int]]:
    hash_sets = (
        frozenset(() if hashes is None else hashes.tolist())
        for hashes in templates.to_numpy(zero_copy_only=False)
    )
    return [
        _PageLayout(markup).main_text(template)
        for markup, template in zip(pages.to_pylist(), hash_sets)
    ]
