"""Readers and writers for CSV, JSON, XML, text and Parquet files on Spark-accessible storage."""

from __future__ import annotations

import csv
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablecraft.execution import collect_bounded
from tablecraft.functions.columns import column, quote_identifier, text_columns
from tablecraft.literals import as_struct, create_literal_df
from tablecraft.operators.projection import (
    conform_to_schema,
    infer_numeric_columns,
    strip_quotes_from_names,
)
from tablecraft.sources.filesystem import FileSystem

# Standard CSV: embedded quotes are doubled and surrounding whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a null marker that no value uses, an empty field is null but a quoted "" stays a string.
UNUSED_NULL_MARKER = "\N{SYMBOL FOR NULL}null\N{SYMBOL FOR NULL}"

# Many tools write integers as "63.0" in columns with nulls, which Spark's integer parser rejects.
CSV_PARSE_TYPES = {IntegerType(): DoubleType(), LongType(): StringType()}

# Multiline CSV files are not splittable (one task per file), so cap the size of output files.
MAX_RECORDS_PER_FILE = 1_000_000

MAX_LISTED_FILES = 2_000_000
GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")

SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    infer_types: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a schema applied by position, with inferred types, or as strings.

    Set ``multi_line`` if quoted values may contain newlines; each file is then read by one task.
    """
    df = spark.read.csv(
        path,
        schema=schema,
        header=header,
        inferSchema=infer_types,
        multiLine=multi_line,
        enforceSchema=False,
        nullValue=UNUSED_NULL_MARKER,
        **CSV_DIALECT,
    )
    return infer_numeric_columns(df) if infer_types else df


def read_csv_columns(
    spark: SparkSession,
    path: str,
    columns: Collection[str],
    types: Mapping[str, str] | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read only ``columns`` from CSV files with a header, in file order, ignoring duplicate names.

    Columns are read as strings unless overridden in ``types``.
    """
    header = read_csv(spark, path, multi_line=multi_line).columns
    if missing_columns := set(columns) - set(header):
        raise ValueError(f"{path} has no column {sorted(missing_columns)}")
    column_types = {
        name: (types or {}).get(name, "string") for name in header if name in columns
    }
    schema = as_struct(
        ", ".join(
            f"{quote_identifier(name)} {dtype}" for name, dtype in column_types.items()
        )
    )
    return _read_csv_with_header(spark, path, header, schema, multi_line)


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, matching schema columns by header name; malformed values become null."""
    header = read_csv(spark, path, multi_line=multi_line).columns
    return _read_csv_with_header(spark, path, header, as_struct(schema), multi_line)


def read_mixed_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files with differing headers into one DataFrame, adding a ``file_name`` column.

    Files with the same header share one scan, which splits large files, so multiline values are
    not supported. Names must match exactly. Extra columns are ignored and missing ones are null.
    """
    target_schema = as_struct(schema)
    parse_types = {
        field.name: CSV_PARSE_TYPES.get(field.dataType, field.dataType)
        for field in target_schema
    }

    def read_file_group(header: tuple[str, ...], paths: list[str]) -> DataFrame:
        read_schema = StructType()
        for index, name in enumerate(header):
            read_schema.add(f"_{index}", parse_types.get(name, StringType()))
        options = {"header": True, "nullValue": UNUSED_NULL_MARKER, **CSV_DIALECT}
        projection = [
            F.col(f"_{header.index(name)}").alias(name)
            for name in parse_types
            if name in header
        ]
        return _with_file_name(
            spark.read.csv(paths, read_schema, **options).select(*projection),
            target_schema,
        )

    dfs = [
        read_file_group(*group) for group in _group_files_by_header(spark, path).items()
    ]
    return reduce(
        DataFrame.union,
        dfs or [create_literal_df(spark, [], _schema_with_file_name(target_schema))],
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    whole_file: bool = False,
) -> DataFrame:
    """Read JSON Lines, or one JSON object or array per file if ``whole_file`` is set."""
    return spark.read.json(path, schema=schema, multiLine=whole_file)


def read_xml(
    spark: SparkSession, path: str, schema: StructType | str, row_tag: str = "row"
) -> DataFrame:
    """Read one typed record from each ``row_tag`` element."""
    return spark.read.xml(
        path, rowTag=row_tag, schema=schema, ignoreSurroundingSpaces=False
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read all Parquet files in a directory, merging their schemas."""
    return spark.read.parquet(path, mergeSchema=True)


def read_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read files whose names match ``pattern`` as one ``line`` per row, including blank lines."""
    return spark.read.text(path, pathGlobFilter=pattern).toDF("line")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one ``(file_name, payload)`` row, for formats that need file context."""
    return to_file_payloads(spark.read.text(path, wholetext=True))


def to_file_payloads(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming scan of whole text files to ``(file_name, payload)`` rows."""
    return text_df.select(scanned_file_name(), F.col("value").alias("payload"))


def scanned_file_name() -> Column:
    """Return the decoded source file name, which Spark reports URI-encoded."""
    escaped = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return F.url_decode(escaped).alias("file_name")


def read_mixed_formats(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Union a directory's CSV, JSON and XML files by column name, adding a ``file_name`` column.

    Uses Spark's built-in readers, which split large CSV and JSON files.
    Use ``sources.records`` to read malformed files or to number their records.
    """
    target_schema = as_struct(schema)
    readers = {
        "csv": lambda path: read_mixed_csv(spark, path, target_schema),
        "json": lambda path: _with_file_name(
            read_json(spark, path, target_schema), target_schema
        ),
        "xml": lambda path: _with_file_name(
            read_xml(spark, path, target_schema), target_schema
        ),
    }
    fs = FileSystem(spark, folder)
    dfs = [
        reader(pattern)
        for suffix, reader in readers.items()
        if fs.has_match(pattern := f"{folder}/*.{suffix}")
    ]
    if not dfs:
        raise FileNotFoundError(f"{folder} holds no CSV, JSON or XML file")
    return reduce(DataFrame.unionByName, dfs)


def write_csv(
    df: DataFrame, path: str, *, header: bool = True, replace: bool = False
) -> DataFrame:
    """Write ``df`` to a directory of CSV files and return a DataFrame that reads them back.

    Fails if the directory exists, unless ``replace`` is set.
    """
    writer = df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    writer.csv(path, mode=_save_mode(replace), header=header, **CSV_DIALECT)
    has_string_columns = bool(text_columns(df))
    return read_csv(
        df.sparkSession, path, df.schema, header=header, multi_line=has_string_columns
    )


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a single CSV file with a header, failing if it exists.

    One task writes all rows, so this is intended for extracts read on a single machine.
    """
    parent, _, name = path.rpartition("/")
    staging_dir = f"{parent or '.'}/_{name}-{uuid.uuid4().hex}"
    writer = df.repartition(1).write.option(SUCCESS_MARKER_SETTING, False)
    writer.csv(staging_dir, header=True, **CSV_DIALECT)
    fs = FileSystem(df.sparkSession, path)
    (part_file,) = fs.matching(f"{staging_dir}/part-*")
    fs.rename(part_file, path)
    fs.remove_empty_folder(staging_dir)


def write_parquet(df: DataFrame, path: str, *, replace: bool = False) -> DataFrame:
    """Write ``df`` to a Parquet directory and return a DataFrame that reads it back."""
    df.write.parquet(path, mode=_save_mode(replace))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(
    df: DataFrame,
    path: str,
    template: str,
    columns: Sequence[str],
    *,
    replace: bool = False,
) -> None:
    """Write one line per row, formatting ``columns`` with a printf-style template."""
    line = F.format_string(template, *map(column, columns))
    df.select(line).write.mode(_save_mode(replace)).text(path)


def _read_csv_with_header(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    schema: StructType,
    multi_line: bool,
) -> DataFrame:
    parse_types = {
        field.name: CSV_PARSE_TYPES.get(field.dataType, field.dataType)
        for field in schema
    }
    read_fields = [
        StructField(name, parse_types.get(name.strip('"'), StringType()))
        for name in header
    ]
    df = read_csv(spark, path, StructType(read_fields), multi_line=multi_line)
    return conform_to_schema(strip_quotes_from_names(df), schema)


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group files by their first non-blank line, read on executors from each file's first split."""
    lines_df = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    indexed_df = lines_df.selectExpr(
        "_metadata.file_path", "value", "monotonically_increasing_id() AS at"
    )
    headers_df = indexed_df.groupBy("file_path").agg(F.min_by("value", "at"))
    paths_by_header = defaultdict(list)
    for uri, line in sorted(collect_bounded(headers_df, MAX_LISTED_FILES, "files")):
        paths_by_header[tuple(next(csv.reader([line])))].append(
            GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))
        )
    return paths_by_header


def _schema_with_file_name(schema: StructType) -> StructType:
    return StructType([StructField("file_name", StringType()), *schema.fields])


def _with_file_name(source_df: DataFrame, schema: StructType) -> DataFrame:
    df = source_df.select("*", scanned_file_name())
    return conform_to_schema(df, _schema_with_file_name(schema), allow_absent=True)


def _save_mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"
