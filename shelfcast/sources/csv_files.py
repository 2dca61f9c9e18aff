"""Strict, typed readers for the calendar, sales and price CSV files.

Columns are matched by header name, without schema inference. The job fails if a value does not
match its type or if files in one directory have different headers. For price files that may be
malformed, see :mod:`shelfcast.sources.price_files`.

Files are parsed once, in splittable single-line mode, into a scratch table. Only files with a line
break inside a quoted field are re-read in multiline mode, which Spark cannot split and so runs as
one task per file. Jobs that persist the rows themselves can skip the scratch table by using
:func:`scan_csv_table`.
"""

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.runtime import filesystem
from shelfcast.runtime.scratch import materialize
from shelfcast.sources.schemas import (
    BENEFIT_PREFIX,
    DAY_PREFIX,
    TABLE_SCHEMAS,
    to_ddl,
    require_columns,
)

# RFC 4180 with a header: quotes are escaped by doubling and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_STRICT_READ_OPTIONS = {"enforceSchema": False, "dateFormat": "yyyy-MM-dd"}

_UNPARSED, _FILE = "_unparsed_line", "_file"

# Matches zero or more complete fields, quoted or unquoted, followed by an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = r'^(?:"(?:[^"]++|"")*+",|(?!")[^,]*+,)*+"(?:[^"]++|"")*+$'

# Non-finite values as written by Python tools. NaN and Infinity are always accepted too.
_NON_FINITE_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

# Alternative header names for the date columns in calendar files.
_CALENDAR_ALIASES = {"date": "cal_date", "month": "cal_month", "year": "cal_year"}


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV file or directory using the schema of the input table named ``table``."""
    return _normalize_columns(
        _parse_csv(spark, path, _resolve_header_types(spark, path, table)), table
    )


def scan_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Lazy variant of :func:`read_csv_table`, for jobs that read all rows and columns only once.

    Parsing and validation are deferred to that job. The files are only pre-scanned for unclosed
    quotes, which is much cheaper than materializing a wide table.
    """
    column_types = _resolve_header_types(spark, path, table)
    line = F.col("value")
    has_unclosed_quote = (
        line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    ).alias("unclosed")
    lines_df = spark.read.text(path).select(
        F.input_file_name().alias(_FILE), has_unclosed_quote
    )
    paths_by_multiline = {False: [], True: []}
    for file, has_breaks in (
        lines_df.groupBy(_FILE).agg(F.bool_or("unclosed")).toLocalIterator()
    ):
        paths_by_multiline[has_breaks].append(_escape_glob_path(file))
    dfs = [
        _read_csv_strict(spark, paths, column_types, has_breaks)
        for has_breaks, paths in (
            paths_by_multiline if paths_by_multiline[True] else {False: [path]}
        ).items()
        if paths
    ]
    return _normalize_columns(reduce(DataFrame.union, dfs), table)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files, in the dialect the readers expect."""
    df.write.options(**CSV_DIALECT).csv(path)


def _resolve_header_types(spark: SparkSession, path: str, table: str) -> dict[str, str]:
    """Map each header name to its data type. Raise if the file or a required column is missing."""
    filesystem.require_path(spark, path, f"the {table} file")
    raw_names = spark.read.options(**CSV_DIALECT).csv(path).columns
    names = [_normalize_column_name(table, raw_name) for raw_name in raw_names]
    require_columns(names, TABLE_SCHEMAS[table], path)
    return {
        raw_name: _get_column_type(table, name)
        for raw_name, name in zip(raw_names, names)
    }


def _normalize_columns(df: DataFrame, table: str) -> DataFrame:
    names = [_normalize_column_name(table, raw_name) for raw_name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def _parse_csv(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    options = CSV_DIALECT | _STRICT_READ_OPTIONS | _NON_FINITE_OPTIONS
    source = spark.read.options(**options, columnNameOfCorruptRecord=_UNPARSED)
    source = source.csv(path, to_ddl(column_types | {_UNPARSED: "string"}))
    parsed_df = materialize(source.withColumn(_FILE, F.input_file_name()), "csv")

    # An embedded line break yields a record with too few fields, unless it is in the last field.
    # There it can go undetected only in a string column, so also scan for unclosed quotes then.
    suspect_files_df = parsed_df.filter(F.col(_UNPARSED).isNotNull()).select(_FILE)
    if list(column_types.values())[-1] == "string":
        unclosed_quotes_df = spark.read.text(path).filter(
            F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
        )
        suspect_files_df = suspect_files_df.union(
            unclosed_quotes_df.select(F.input_file_name())
        )
    suspect_files = [file for (file,) in suspect_files_df.distinct().toLocalIterator()]
    valid_df = parsed_df.filter(~F.col(_FILE).isin(suspect_files)).drop(
        _UNPARSED, _FILE
    )
    if not suspect_files:
        return valid_df
    multiline_df = _read_csv_strict(
        spark,
        list(map(_escape_glob_path, suspect_files)),
        column_types,
        has_breaks=True,
    )
    return valid_df.union(materialize(multiline_df, "csv"))


def _read_csv_strict(
    spark: SparkSession,
    paths: list[str],
    column_types: dict[str, str],
    has_breaks: bool,
) -> DataFrame:
    options = CSV_DIALECT | _STRICT_READ_OPTIONS | _NON_FINITE_OPTIONS
    reader = spark.read.options(**options, multiLine=has_breaks, mode="FAILFAST")
    return reader.csv(paths, to_ddl(column_types))


def _escape_glob_path(file: str) -> str:
    """Decode a file URI and escape its glob characters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file))


def _normalize_column_name(table: str, raw_name: str) -> str:
    if table != "retail_calendar":
        return raw_name
    return _CALENDAR_ALIASES.get(raw_name, raw_name.lower())


def _get_column_type(table: str, name: str) -> str:
    if name.startswith(DAY_PREFIX):
        return "bigint"
    if name.startswith(BENEFIT_PREFIX):
        return "int"
    return TABLE_SCHEMAS[table].get(name, "string")
