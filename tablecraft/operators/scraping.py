"""Extract HTML tables and list items from fetched web pages. Extraction needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.execution import repartition_if_small
from tablecraft.functions.columns import column, prevent_inlining, quote_identifier
from tablecraft.functions.markup import html_item_texts, html_tables
from tablecraft.functions.text import clean_cell_text, strip_whitespace


def extract_table_rows(
    pages: DataFrame, key: str, caption: str, html_col: str = "html"
) -> DataFrame:
    """Extract the rows of each page's first table whose caption contains ``caption``.

    The first body row is returned as ``headers``. Each later row is returned as cleaned ``cells``
    with a zero-based ``row_no``.
    """
    matching_tables = F.filter(
        html_tables(column(html_col)), lambda table: table["caption"].contains(caption)
    )
    rows = F.transform(
        F.get(matching_tables, 0)["rows"],
        lambda cells: F.transform(cells, clean_cell_text),
    )
    parsed = _filter_pages_with_tag(pages, key, html_col, "caption").select(
        quote_identifier(key), prevent_inlining(rows).alias("rows")
    )
    data_rows = F.slice("rows", 2, F.array_size("rows"))
    return parsed.select(
        quote_identifier(key),
        F.get("rows", 0).alias("headers"),
        F.posexplode(data_rows).alias("row_no", "cells"),
    )


def extract_table_cells(
    pages: DataFrame, key: str, caption: str, html_col: str = "html"
) -> DataFrame:
    """Explode the output of ``extract_table_rows`` to one row per cell, with its column header."""
    cells = extract_table_rows(pages, key, caption, html_col).select(
        quote_identifier(key),
        "row_no",
        "headers",
        F.posexplode("cells").alias("column_no", "cell_text"),
    )
    header = F.get("headers", F.col("column_no")).alias("header")
    return cells.select(
        quote_identifier(key), "row_no", "column_no", header, "cell_text"
    )


def extract_list_facts(
    pages: DataFrame,
    key: str,
    phrases: Sequence[str],
    heading: str,
    html_col: str = "html",
) -> DataFrame:
    """Extract list items as ``(category, item_no, fact_text)`` rows.

    Each phrase defines a category with the first item whose leading text contains that phrase.
    ``heading`` defines a category with every item text in the sections under that heading.
    """
    parsed = _filter_pages_with_tag(pages, key, html_col, "li").select(
        quote_identifier(key),
        prevent_inlining(html_item_texts(column(html_col), heading)).alias("nodes"),
    )

    def find_first_match(phrase: str) -> Column:
        matches = F.filter(
            "nodes", lambda node: node["is_lead"] & node["text"].contains(phrase)
        )
        return F.slice(matches, 1, 1)

    nodes_by_category = {phrase: find_first_match(phrase) for phrase in phrases}
    nodes_by_category[heading] = F.filter("nodes", lambda node: node["in_section"])
    category_map = F.map_from_arrays(
        F.lit(list(nodes_by_category)), F.array(*nodes_by_category.values())
    )
    return (
        parsed.select(
            quote_identifier(key), F.explode(category_map).alias("category", "nodes")
        )
        .select(
            quote_identifier(key),
            "category",
            F.posexplode("nodes.text").alias("item_no", "fact_text"),
        )
        .withColumn("fact_text", strip_whitespace(F.col("fact_text")))
    )


def _filter_pages_with_tag(
    pages: DataFrame, key: str, html_col: str, tag: str
) -> DataFrame:
    """Filter out pages without ``tag`` to avoid running the Python parser on them."""
    return repartition_if_small(
        pages.select(quote_identifier(key), quote_identifier(html_col)).filter(
            column(html_col).rlike(f"(?i)<{tag}")
        )
    )
