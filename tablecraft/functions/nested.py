"""Column expressions for JSON documents, maps and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL_FIELD = "_end_of_text"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, even if ``func`` references it several times."""
    return F.transform(F.array(value), func)[0]


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse exactly one JSON object as the struct type ``schema``; return null for other input.

    ``from_json`` alone stops at the end of the first object and ignores trailing content. Wrapping
    the text in a JSON array forces it to parse the whole input. The array ends with a sentinel
    containing the text's hash, which the input cannot forge to close the array early.
    """
    digest = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{END_SENTINEL_FIELD}":"'), digest, F.lit('"}]')
    )
    element_schema = schema.replace("<", f"<{END_SENTINEL_FIELD}: string, ", 1)

    def unwrap_object(parsed: Column) -> Column:
        is_valid = (F.size(parsed) == 2) & (
            F.get(parsed, 1)[END_SENTINEL_FIELD] == digest
        )
        return F.when(is_valid, parsed[0].dropFields(END_SENTINEL_FIELD))

    return bind_once(
        F.from_json(wrapped, f"array<{element_schema}>", STRICT_JSON), unwrap_object
    )


def size_or_zero(collection: Column) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return F.greatest(F.size(collection), F.lit(0))


def map_from_entries_last_wins(entries: Column) -> Column:
    """Build a map from an array of ``(key, value)`` structs.

    Duplicate keys keep their last value, null keys are skipped and a null array gives an empty map.
    """

    def build_map(pairs: Column) -> Column:
        keys = pairs["key"]

        def is_last(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            )

        all_unique = F.size(F.array_distinct(keys)) == F.size(keys)
        return F.map_from_entries(
            F.when(all_unique, pairs).otherwise(F.filter(pairs, is_last))
        )

    valid_entries = F.filter(
        F.coalesce(entries, F.array()), lambda entry: entry["key"].isNotNull()
    )
    return bind_once(valid_entries, build_map)


def lookup_with_fallback(key: Column, primary: Column, fallback: Column) -> Column:
    """Return the key's value from ``primary`` if present (even if null), else from ``fallback``."""
    primary_value = F.when(
        F.map_contains_key(primary, key), F.try_element_at(primary, key)
    )
    return primary_value.otherwise(F.try_element_at(fallback, key))
