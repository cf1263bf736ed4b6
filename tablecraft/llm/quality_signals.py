"""Text quality signals, computed per row using only Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.nested import bind_once

# Spark regular expressions treat only these six characters as whitespace.
WORD, SPACE_CHARACTERS = r"\S+", " \t\n\x0b\x0c\r"

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\x20\x09-\x0D\p{M}]"

# Matches most of a text but none of the three classes above, so it is stripped before counting.
LOWERCASE_RUN_PATTERN = r"[\x20\p{Ll}]+"

WINDOW_WORDS = 5

# An n-gram is packed into one long for sorting: its hash, then its start index in this many bits.
START_BITS = 32


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts (all longs) over the full text. Null is treated as empty.

    ``n_words`` and ``word_chars`` count words and their code points, which include ``n_symbols``,
    ``n_upper`` (uppercase letters) and ``n_non_letters``. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts the words
    covered by any repeated 5-gram, including its first occurrence.
    """
    body = F.coalesce(text, F.lit(""))
    whitespace = F.lit(SPACE_CHARACTERS)
    words = F.regexp_extract_all(body, F.lit(WORD), 0)
    lines = F.filter(F.split(body, "\n"), lambda line: F.ltrim(line, whitespace) != "")
    other_chars = F.regexp_replace(body, LOWERCASE_RUN_PATTERN, "")

    def build_counts(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": F.regexp_count(parts.others, F.lit(SYMBOL_PATTERN)),
            "n_upper": F.regexp_count(parts.others, F.lit(UPPERCASE_PATTERN)),
            "n_non_letters": F.regexp_count(parts.others, F.lit(NON_LETTER_PATTERN)),
            "n_lines": F.size(parts.lines),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return bind_once(
        F.struct(
            words.alias("words"), lines.alias("lines"), other_chars.alias("others")
        ),
        build_counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Hashing rules out most texts cheaply. Only n-grams with matching hashes are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_sort_key(ngram_hash: Column, start: Column) -> Column:
        return F.shiftleft(ngram_hash, START_BITS) + start

    def resolve_ngram(sort_key: Column) -> Column:
        start = sort_key.bitwiseAND(2**START_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeated_starts(hashes: Column) -> Column:
        candidates = _keep_duplicates_by_key(
            F.transform(hashes, pack_sort_key), lambda n: F.shiftright(n, START_BITS)
        )
        repeated = _keep_duplicates_by_key(
            F.transform(candidates, resolve_ngram), lambda ngram: ngram.words
        )
        has_duplicate_hashes = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(has_duplicate_hashes, F.sort_array(repeated.start))

    last_start = F.size(words) - WINDOW_WORDS
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return F.coalesce(
        bind_once(bind_once(hashes, find_repeated_starts), _count_covered_words),
        F.lit(0),
    )


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the values whose key occurs more than once. It must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            previous = F.get(sorted_values, index - 1)
            following = F.get(sorted_values, index + 1)
            return (key(value) == key(previous)) | (key(value) == key(following))

        return F.filter(sorted_values, is_duplicate)

    return bind_once(F.sort_array(values), keep_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )
