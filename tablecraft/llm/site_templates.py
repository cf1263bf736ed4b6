"""Main text extraction from web pages by site template removal.

The first pass hashes every DOM subtree and counts the pages it appears on per host. The second
pass removes recurring subtrees. Boilerplate that frequency alone cannot detect, such as user
comments or the menu of a single-page site, is then removed based on the page's markup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.lookups import skew_safe_left_join
from tablecraft.llm.outline import Element, Outline, parse_outline
from tablecraft.llm.urls import extract_host
from tablecraft.workspace import materialize_as_parquet

# Minimum fraction of the remaining text that declared main elements must contain to be trusted.
MIN_MAIN_TEXT_FRACTION = 0.25

EXTRACTED_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "template_lines": pa.int64(), "marked_lines": pa.int64()}
)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of its site's template.

    A subtree must appear on at least ``min_pages`` pages and an ``around_article`` fraction of the
    host's pages. Inside an article the required fraction is ``within_article``, since a paragraph
    quoted by several articles is still content. These fractions also cap the size of a host's
    template at the subtree count of ``1 / around_article`` average pages.
    """

    min_pages: int = 3
    around_article: float = 0.02
    within_article: float = 0.75
    min_pages_within_article: int = 8


def learn_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return the ``recurring`` and ``pervasive`` subtree hashes for each ``host``.

    Every row counts as a page, including duplicates. Pages without a host have no template. Counts
    are partially aggregated before the shuffle, so skewed hosts are safe.
    """

    @F.arrow_udf("array<long>")
    def hash_subtrees(htmls: pa.Array) -> pa.Array:
        hashes = (
            {el.digest for el in parse_outline(html.as_py()).elements} for html in htmls
        )
        return pa.array(map(list, hashes), pa.list_(pa.int64()))

    with_host = pages.select(extract_host("url").alias("host"), "html").filter(
        F.col("host").isNotNull()
    )
    host_counts = with_host.groupBy("host").agg(F.count("*").alias("host_pages"))
    host_counts = materialize_as_parquet(
        host_counts.filter(F.col("host_pages") >= rule.min_pages), "hosts"
    )
    subtrees = with_host.select(
        "host", F.explode_outer(hash_subtrees("html")).alias("subtree")
    )
    subtree_counts = subtrees.groupBy("host", "subtree").agg(
        F.count("subtree").alias("n_pages")
    )
    candidates = materialize_as_parquet(
        subtree_counts.filter(F.col("n_pages") >= rule.min_pages), "subtrees"
    )

    page_fraction = F.col("n_pages") / F.col("host_pages")
    has_min_support = F.col("n_pages") >= rule.min_pages_within_article
    is_pervasive = has_min_support & (page_fraction >= rule.within_article)
    recurring = skew_safe_left_join(candidates, host_counts, "host", "subtree").filter(
        page_fraction >= rule.around_article
    )
    templates = recurring.groupBy("host").agg(
        F.collect_list("subtree").alias("recurring"),
        F.collect_list(F.when(is_pervasive, F.col("subtree"))).alias("pervasive"),
    )
    return materialize_as_parquet(templates, "templates")


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and the number of lines each step removed.

    The text has one line per block, in document order, with character references decoded and
    whitespace collapsed. Null pages and pages without main text produce an empty string. Long pages
    are not truncated. Duplicate pages keep their article even though it recurs. Each input row
    produces one output row, even if its id or URL is null or duplicated.
    """

    @F.arrow_udf("text string, template_lines long, marked_lines long")
    def extract_text(
        htmls: pa.Array, recurring: pa.Array, pervasive: pa.Array
    ) -> pa.Array:
        outlines = (parse_outline(html.as_py()) for html in htmls)
        return pa.array(
            map(get_main_text, outlines, _iter_sets(recurring), _iter_sets(pervasive)),
            EXTRACTED_TEXT_TYPE,
        )

    with_host = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    with_template = skew_safe_left_join(
        with_host, templates, "host", "page_id", F.size("recurring")
    )
    extracted = with_template.withColumn(
        "found", extract_text("html", "recurring", "pervasive")
    )
    return extracted.select("page_id", "url", "found.*")


def get_main_text(
    page: Outline, recurring: set[int], pervasive: set[int]
) -> tuple[str, int, int]:
    """Return a page's main text and the counts of lines removed by template and by markup."""
    line_lengths = np.array([len(line.text) for line in page.lines], np.int64)

    def build_line_mask(elements: Iterable[Element]) -> np.ndarray:
        mask = np.zeros(len(line_lengths), bool)
        for element in elements:
            mask[element.first : element.end] = True
        return mask

    is_recurring = build_line_mask(el for el in page.elements if el.digest in recurring)
    is_pervasive = build_line_mask(el for el in page.elements if el.digest in pervasive)
    is_boilerplate = build_line_mask(_find_boilerplate(page.elements, line_lengths))
    is_link = np.array([line.is_link for line in page.lines], bool)

    prose_lengths = line_lengths * ~(is_boilerplate | is_link)
    content_lengths = (
        prose_lengths
        if not prose_lengths[~is_recurring].any()
        else prose_lengths * ~is_recurring
    )
    in_article = build_line_mask(_select_main_elements(page.elements, content_lengths))
    if not in_article.any() and content_lengths.any():
        first, last = np.flatnonzero(content_lengths)[[0, -1]]
        in_article[first : last + 1] = True
    if is_pervasive[in_article & ~is_boilerplate].all():
        is_pervasive[:] = False

    is_template = np.where(in_article, is_pervasive, is_recurring)
    removed_by_markup = ~is_template & (is_boilerplate | ~in_article)
    main_lines = (
        line.text
        for line, is_removed in zip(page.lines, is_template | removed_by_markup)
        if not is_removed
    )
    return "\n".join(main_lines), int(is_template.sum()), int(removed_by_markup.sum())


def _find_boilerplate(
    elements: list[Element], line_lengths: np.ndarray
) -> Iterator[Element]:
    """Yield elements marked up as boilerplate, skipping content wrappers such as a page-wide form.

    A wrapper contains either the ``main`` element, or an ``h1`` and most of the page's text.
    """
    last_start = {"main": -1, "h1": -1}
    half_length = line_lengths.sum() / 2
    for element in elements:
        if element.tag in last_start:
            last_start[element.tag] = element.first
        if element.is_furniture and element.first > last_start["main"]:
            has_heading = element.first <= last_start["h1"] and element.tag != "header"
            if not (
                has_heading
                and line_lengths[element.first : element.end].sum() > half_length
            ):
                yield element


def _select_main_elements(
    elements: list[Element], content_lengths: np.ndarray
) -> list[Element]:
    """Select the articles, falling back to all main elements, provided they contain enough text."""
    offsets = np.concatenate([[0], np.cumsum(content_lengths)])
    main_elements = [
        el for el in elements if el.is_main and offsets[el.end] > offsets[el.first]
    ]
    for candidates in (
        [el for el in main_elements if el.tag == "article"],
        main_elements,
    ):
        if (
            sum(offsets[el.end] - offsets[el.first] for el in candidates)
            >= MIN_MAIN_TEXT_FRACTION * offsets[-1]
        ):
            return candidates
    return []


def _iter_sets(list_array: pa.Array) -> Iterator[set[int]]:
    return (
        set(row.values.to_numpy().tolist()) if row.is_valid else set()
        for row in list_array
    )
