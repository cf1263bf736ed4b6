"""Tables and facts from web pages. The pages in here are made up for the tests."""

import re
from collections import defaultdict
from statistics import fmean

import pytest

from tablecraft.operators import scraping
from tablecraft.plans import heart_exploration, smoking_pages
from tests import brute_force
from tests.comparison import assert_rows

CAPTION = "<caption>wanted</caption>"

TABLE_CASES = {
    "implied tags": (
        f"<TABLE>{CAPTION}<tr><th>h<TR><td>a<td><p>b<tr><tr><td>",
        ["a", "b", ""],
    ),
    "implied rows": (f"<table>{CAPTION}<td>h</tr><td>a</table><td>outside", ["a"]),
    "head and foot": (
        f"<table>{CAPTION}<thead><tr><td>x<tbody><tr><td>h<tbody><tr><td>a<tfoot><tr><td>x</table>",
        ["a"],
    ),
    "hidden markup": (
        f"<!--<table>{CAPTION}--><script>'<table>{CAPTION}'</script><title><table></title>"
        f"<table>{CAPTION}<tr><td>h<tr><td>a<!--x-->b<script>x</script><![odd]>c",
        ["abc"],
    ),
    "decoys": (
        "<table><caption><b>wanted</b></caption><tr><td>h<tr><td>x</table>"
        "<table><caption>Wanted<tr><td>h<tr><td>x</table>"
        f"<table>{CAPTION}<tr><td>h<tr><td>a</table><table>{CAPTION}<tr><td>h<tr><td>x",
        ["a"],
    ),
    "nested table": (
        f"<table>{CAPTION}<tr><td>h<tr><td>a<table><tr><td>b<td>c</table>d</div><td>e",
        ["abcd", "e"],
    ),
    "entities": (
        f"<table>{CAPTION}<tr><td>h<tr><td> 1&lt;i&gt;2\n\t&amp;&nbsp;3 < 4",
        ["1 2 &3 < 4"],
    ),
    "deep nesting": (
        f"<table>{CAPTION}<tr><td>h<tr><td>{'<span>' * 3000}a<td>b",
        ["a", "b"],
    ),
    "templates and frames": (
        f"<table>{CAPTION}<tr><td>h<tr><td>a<template><td><div>x</template>b"
        "<td>c<iframe><td></iframe>d",
        ["ab", "c d"],
    ),
    "only a header": (f"<table>{CAPTION}<tr><td>h", []),
    "no rows": (f"<table>{CAPTION}", []),
    "no page": (None, []),
}


def test_table_extraction_follows_browser_parsing_rules(table):
    pages_df = table(
        [(name, html) for name, (html, _) in TABLE_CASES.items()],
        "name string, html string",
    )
    actual = defaultdict(list)
    for cell in sorted(
        scraping.extract_table_cells(pages_df, "name", "wanted").collect()
    ):
        assert cell.header == ("h" if cell.column_no == 0 else None)
        actual[cell.name].append(cell.cell_text)
    assert actual == {name: cells for name, (_, cells) in TABLE_CASES.items() if cells}


def test_extracts_list_facts_by_prefix_and_from_sections_after_heading(table):
    html = (
        "<ul><li><a>adult men</a><li>x<b></b>adult men"
        "<li><b></b> adult men 1&nbsp;<li>adult men 2</ul>"
        "<div><ul><li>before</ul></div>"
        "<div><H4>Rates By Age</h4><ul><li>beside</ul></div><ul><li>no div</ul>"
        "<div><p><ul><li>a<ul><li>b</ul>c<!---->d<li> <li></ul><ol><li>ordered</ol></div>"
        "<div><h4>By Age</h4></div><div><ul><li>once</div>"
    )
    pages_df = table([(1, html), (2, None)], "id int, html string")
    result_df = scraping.extract_list_facts(
        pages_df, "id", ["adult men", "adult women"], "By Age"
    )
    age_facts = [
        (1, "By Age", index, text)
        for index, text in enumerate(["a", "b", "c", "d", "", "once"])
    ]
    assert_rows(result_df, [(1, "adult men", 0, "adult men 1"), *age_facts])


def test_list_extraction_handles_line_endings_templates_and_unmatched_end_tags(table):
    expected_by_html = {
        "<li>adult men\r\n1\r2": "adult men\n1\n2",
        "<template><li>adult men hidden</template><li>adult men shown": "adult men shown",
        "<li>adult men</br>more": "adult men",
        "<li>adult men</p>more": "adult men",
    }
    df = table(enumerate(expected_by_html), "id int, html string")
    result_df = scraping.extract_list_facts(df, "id", ["adult men"], "By Age").select(
        "id", "fact_text"
    )
    assert_rows(result_df, enumerate(expected_by_html.values()))


@pytest.fixture(scope="module")
def pages(spark, data_dir):
    return dict(
        smoking_pages.read_pages(spark, data_dir).select("page_id", "html").collect()
    )


@pytest.fixture(scope="module")
def body_rows(pages):
    tables = {
        page_id: brute_force.extract_smoking_table(html)
        for page_id, html in pages.items()
    }
    return [
        (page_id, row_index, dict(enumerate(rows[0])), dict(enumerate(cells)))
        for page_id, rows in tables.items()
        for row_index, cells in enumerate(rows[1:])
    ]


@pytest.fixture(scope="module")
def rates(body_rows):
    return [
        (page_id, row_index, cells[0], headers[10], cells.get(10))
        for page_id, row_index, headers, cells in body_rows
        if cells and 10 in headers
    ]


def test_smoking_page_extraction_matches_python_reference(
    spark, data_dir, pages, body_rows, rates
):
    expected_cells = [
        (page_id, row_index, column_index, headers.get(column_index), text)
        for page_id, row_index, headers, row in body_rows
        for column_index, text in row.items()
    ]
    expected_facts = [
        (page_id, *fact)
        for page_id in pages
        for fact in brute_force.extract_smoking_facts(pages[page_id])
    ]
    assert_rows(smoking_pages.statistics_cells(spark, data_dir), expected_cells)
    assert_rows(smoking_pages.scraped_rates(spark, data_dir), rates)
    assert_rows(smoking_pages.scraped_facts(spark, data_dir), expected_facts)


def test_imputes_unknown_smoking_status_with_age_band_mean_rate(spark, data_dir, rates):
    percentages_by_band = defaultdict(list)
    for *_, age_group, _, rate_text in rates:
        band = re.fullmatch(r"(\d{1,3})(?:[-\N{EN DASH}](\d{1,3})|\+)", age_group)
        if band and re.fullmatch(r"\d+(\.\d+)?", rate_text or ""):
            percentages_by_band[int(band[1]), band[2] and int(band[2])].append(
                float(rate_text)
            )
    bands = sorted(percentages_by_band, key=lambda band: (-band[0], band[1] or 1000))

    def estimate_smoking_rate(smoke, age):
        if smoke in (0, 1):
            return smoke, None, None
        matching_bands = [
            band for band in bands if age and band[0] <= age <= (band[1] or age)
        ]
        return (
            (fmean(percentages_by_band[matching_bands[0]]) / 100, *matching_bands[0])
            if matching_bands
            else (None,) * 3
        )

    exams = heart_exploration.read_exams(spark, data_dir).collect()
    expected = [
        (exam.exam_id, *estimate_smoking_rate(exam.smoke, exam.age)) for exam in exams
    ]
    assert_rows(smoking_pages.exams_with_scraped_rates(spark, data_dir), expected)
