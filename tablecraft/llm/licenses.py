"""Detect license notices and SPDX tags in documents, and score how restrictive they are.

All phrases share one Aho-Corasick automaton, so each text is scanned once regardless of the number
of phrases. The scan requires no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablecraft.literals import as_struct
from tablecraft.llm.license_expressions import ExpressionError, evaluate, parse

# Maps common notice phrases (lowercase, without punctuation) to license labels.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "cc0 1 0": "cc0",
    "released into the public domain": "unlicense",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}

# Default policy: the restriction score of each license family, from 0 (unrestricted reuse) to 1.
RESTRICTIONS = {
    "cc0": 0.0,
    "unlicense": 0.0,
    "0bsd": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "zlib": 0.1,
    "apache-2": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.9,
    "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION = 1.0

TAG_PHRASE = "spdx license identifier"
TAG_WORDS = len(TAG_PHRASE.split())
TAG_SEPARATOR_PATTERN = re.compile(r"""[ \t:="']*""")

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = re.compile(r"[a-z0-9\x80-\xff]+")
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(SEPARATORS),
)

FINDINGS_SCHEMA = """
    n_words long,
    notices array<struct<word: long, phrase: string, label: string>>,
    tags array<struct<word: long, expression: string, restriction: double>>,
    labels array<string>,
    restriction double
"""


class LicenseScanner:
    """Scans individual texts for license notices and SPDX tags."""

    def __init__(
        self, notices: Mapping[str, str], restrictions: Mapping[str, float]
    ) -> None:
        self._notices = notices
        self._restrictions = restrictions
        self._automaton = ahocorasick.Automaton()
        for phrase in (*notices, TAG_PHRASE):
            words = _split_words(phrase.encode())
            self._automaton.add_word(_join_space_padded(words), (phrase, len(words)))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> dict:
        """Scan a UTF-8 text and return a dict with the ``FINDINGS_SCHEMA`` fields."""
        words = _split_words(text)
        matches = sorted(self._places(_join_space_padded(words)))
        notices = [
            {"word": word_offset, "phrase": phrase, "label": self._notices[phrase]}
            for word_offset, phrase in matches
            if phrase != TAG_PHRASE
        ]
        tags = list(
            self._tags(
                text,
                [
                    word_offset
                    for word_offset, phrase in matches
                    if phrase == TAG_PHRASE
                ],
            )
        )
        notice_labels = {notice["label"] for notice in notices}
        scores = [
            *map(self._restriction, notice_labels),
            *(tag["restriction"] for tag in tags),
        ]
        return {
            "n_words": len(words),
            "notices": notices,
            "tags": tags,
            "labels": sorted(notice_labels.union(*(tag["labels"] for tag in tags))),
            "restriction": max(scores, default=0.0),
        }

    def _places(self, padded_text: str) -> Iterator[tuple[int, str]]:
        word_count, prev_end = 0, 0
        for end, (phrase, n_words) in self._automaton.iter(padded_text):
            word_count += padded_text.count(" ", prev_end, end)
            prev_end = end
            yield word_count - n_words, phrase

    def _tags(self, text: bytes, word_offsets: list[int]) -> Iterator[dict]:
        """Evaluate the expression after each SPDX tag, using the raw text to keep punctuation."""
        if not word_offsets:
            return
        lowercase_text = text.lower().decode("latin-1")
        word_matches = WORD_PATTERN.finditer(lowercase_text)
        n_consumed = 0
        for word_offset in word_offsets:
            last_tag_word = next(
                islice(word_matches, word_offset + TAG_WORDS - 1 - n_consumed, None)
            )
            n_consumed = word_offset + TAG_WORDS
            try:
                postfix = parse(
                    lowercase_text,
                    TAG_SEPARATOR_PATTERN.match(
                        lowercase_text, last_tag_word.end()
                    ).end(),
                )
                expression, restriction, licenses, _ = evaluate(
                    postfix, self._restriction
                )
            except ExpressionError:
                expression, restriction, licenses = None, UNKNOWN_RESTRICTION, ()
            yield {
                "word": word_offset,
                "expression": expression,
                "restriction": restriction,
                "labels": set(map(self._family, licenses)),
            }

    def _family(self, identifier: str) -> str:
        """Return the longest known label that prefixes an identifier, e.g. gpl for gpl-3.0-only."""
        prefix_ends = [match.end() for match in re.finditer(r"[a-z0-9]+", identifier)]
        known_prefixes = [
            identifier[:end]
            for end in prefix_ends
            if identifier[:end] in self._restrictions
        ]
        return known_prefixes[-1] if known_prefixes else identifier

    def _restriction(self, identifier: str) -> float:
        return self._restrictions.get(self._family(identifier), UNKNOWN_RESTRICTION)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    restrictions: Mapping[str, float] = RESTRICTIONS,
) -> DataFrame:
    """Scan each document for licenses and return ``doc_id`` and the ``FINDINGS_SCHEMA`` fields.

    ``notices`` lists the phrase matches, ignoring case and punctuation between words; ``word`` is a
    zero-based word offset. ``tags`` lists the SPDX tags with their evaluated expressions.
    ``restriction`` is the highest score across notices and tags, or 0 if there are none. Unknown
    licenses score 1, as do malformed tags, whose expression is null.

    Each input row produces one output row, including rows with null or duplicate ids. Null texts
    are treated as empty, and long texts are not truncated.
    """
    return_type = as_struct(FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(notices, restrictions)
        for texts in batches:
            binary_texts = texts.cast(pa.binary()).fill_null(b"")
            yield pa.array(
                [scanner.scan(text.as_py()) for text in binary_texts], arrow_type
            )

    return docs.select("doc_id", scan_batches("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(NORMALIZATION_TABLE).split()


def _join_space_padded(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so that phrases match whole words only."""
    return b" ".join([b"", *words, b""]).decode("latin-1")
