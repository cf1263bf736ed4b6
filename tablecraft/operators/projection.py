"""Column selection, renaming, casting and filtering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from tablecraft.functions.columns import column, quote_identifier, text_columns
from tablecraft.functions.numeric import FLOAT_PATTERN, double_or_null

# Tokens that common tools write to text files for missing or infinite numbers.
SPECIAL_NUMERIC_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "inf",
    "-inf",
)
INFERENCE_SAMPLE_ROWS = 1000


def select_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Select columns by zero-based position."""
    return df.select(
        *[quote_identifier(df.columns[position]) for position in positions]
    )


def flatten_paths(
    df: DataFrame, paths: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in ``keep`` and nested fields, given as ``{name: "dotted.path"}``."""
    return df.select(
        *map(quote_identifier, keep),
        *[F.col(path).alias(name) for name, path in paths.items()],
    )


def strip_quotes_from_names(df: DataFrame) -> DataFrame:
    """Remove the double quotes that some CSV writers leave in column names."""
    return df.toDF(*[name.replace('"', "") for name in df.columns])


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column; tabs are preserved."""
    return df.withColumns({name: F.trim(column(name)) for name in text_columns(df)})


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns. Integer casts truncate toward zero; values that cannot be cast become null."""
    return df.withColumns(
        {name: _cast(df, name, target_type) for name, target_type in types.items()}
    )


def infer_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast string columns to double if they contain only numbers and tokens such as "NA" or "nan".

    A single such token makes Spark infer the whole column as string. Non-numeric values almost
    always appear in the first rows, so only the remaining candidate columns are scanned in full.
    """
    is_non_numeric = {name: _is_non_numeric(column(name)) for name in text_columns(df)}
    sample = (
        df.select(*is_non_numeric.values()).take(INFERENCE_SAMPLE_ROWS)
        if is_non_numeric
        else []
    )
    candidates = [
        name
        for index, name in enumerate(is_non_numeric)
        if not any(row[index] for row in sample)
    ]
    if candidates:
        flags = df.agg(
            *[F.bool_or(is_non_numeric[name]) for name in candidates]
        ).first()
        candidates = [
            name
            for name, has_non_numeric in zip(candidates, flags)
            if not has_non_numeric
        ]
    return df.withColumns(
        {name: double_or_null(column(name).try_cast("double")) for name in candidates}
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, allow_absent: bool = False
) -> DataFrame:
    """Select the schema's columns by name and cast them as ``cast_columns`` does."""
    missing_columns = set(schema.names) - set(df.columns)
    if missing_columns and not allow_absent:
        raise ValueError(f"the input has no column {sorted(missing_columns)}")
    projections = [
        (
            F.lit(None).cast(field.dataType)
            if field.name in missing_columns
            else _cast(df, field.name, field.dataType)
        )
        for field in schema.fields
    ]
    return df.select(*projections).toDF(*schema.names)


def find(
    df: DataFrame, filters: Mapping[str, object], fields: Sequence[str]
) -> DataFrame:
    """Select ``fields`` from rows matching all equality ``filters``; both accept nested paths."""
    for path, value in filters.items():
        df = df.filter(F.col(path).eqNullSafe(value))
    return df.select(*fields)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(column_name, value)`` rows, so one aggregation can cover many columns."""
    return df.unpivot(
        list(map(quote_identifier, keep)),
        list(map(quote_identifier, columns)),
        "column_name",
        "value",
    )


def _is_non_numeric(value: Column) -> Column:
    return ~(value.rlike(FLOAT_PATTERN) | value.isin(*SPECIAL_NUMERIC_TOKENS))


def _cast(df: DataFrame, name: str, target_type: DataType) -> Column:
    value = column(name)
    source_type = df.schema[name].dataType
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return F.coalesce(
            value.try_cast(target_type), value.try_cast("double").try_cast(target_type)
        )
    return value.try_cast(target_type)
