"""Column expressions for tokenizing text and normalizing whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def words(line: Column) -> Column:
    """Split on single spaces, preserving case, punctuation and empty tokens."""
    return F.split(line, " ")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def clean_cell_text(text: Column) -> Column:
    """Collapse and trim whitespace, replace HTML tags with spaces and drop non-breaking spaces."""
    collapsed = F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))
    return F.translate(
        F.regexp_replace(collapsed, r"<[^>]*+>", " "), NO_BREAK_SPACE, ""
    )
