"""Texts that are made up for the tests, from the syllables of invented languages."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
PAGE_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to vu ne".split(),
    "bb": "sch ung ei ber keit ö ach pf lo ne".split(),
    "cc": "да но при ст ов ка ли ме же ты".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "!!! ???",
    "\x00 a\x00",
    "日本語のテキスト 😀",
    "x" * 70_000,
]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row label score found counts hash slot level stratum draw salt kept to a.b".split()
)


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate seeded random text. Texts with different seeds rarely share a word bigram."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return a row per edge-case text, a row with a null ID and two duplicate rows."""
    rows = [
        (first_id + offset, text, None) for offset, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate = (first_id - 1, generate_text("repeated", 30), "aa")
    return [*rows, (None, generate_text("unnamed", 30), "aa"), duplicate, duplicate]


def with_conflicting_columns(df):
    """Add columns whose names may collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )
