"""Parse and validate the price files sent by stores, line by line.

Column order varies by file, and any line may be malformed. Spark's CSV reader assumes one header
for all files and tolerates stray quotes, so lines are parsed with a regular expression instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.runtime import filesystem
from shelfcast.runtime.bounded import broadcast_if_small
from shelfcast.runtime.scratch import materialize
from shelfcast.sources.schemas import TABLE_SCHEMAS

PRICE_TYPES = TABLE_SCHEMAS["sell_prices"]

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(PRICE_TYPES)) + r"\z"
_WEEK_PATTERN = r"\A[0-9]{1,9}\z"
_PRICE_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?\z"

# Raw values that represent a missing price.
_NULL_PRICE_VALUES = ("", "NaN")


def read_price_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of text files as ``line_id, file_name, line_no, line_text``.

    Large files are read in splits. Each line number is the line's position in its split plus the
    line counts of the file's preceding splits, so no task has to read an entire file.
    """
    filesystem.require_path(spark, directory, "the price files")
    lines_df = spark.read.text(directory, lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize(lines_df, "price-lines")
    cumulative_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    splits_df = (
        lines_df.groupBy("file_name", "split")
        .agg(F.count("*").alias("size"), F.max("line_id").alias("last_id"))
        .withColumn("last_line_no", cumulative_line_count)
    )
    line_no = F.col("last_line_no") - (F.col("last_id") - F.col("line_id"))
    return lines_df.join(broadcast_if_small(splits_df), ["file_name", "split"]).select(
        "line_id", "file_name", line_no.alias("line_no"), "line_text"
    )


def parse_price_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and add a validation ``status`` and the four typed price columns.

    The status is the first match among ``bad_shape`` (not four correctly quoted fields, or the file
    has no valid header), ``bad_key``, ``bad_price`` and ``ok``. The typed columns are null unless
    the status is ``ok``.
    """
    tokenized_df = lines_df.withColumn("fields", _fields(F.col("line_text")))
    headers_df = (
        tokenized_df.filter(F.col("line_no") == 1)
        .filter(F.sort_array("fields") == F.lit(sorted(PRICE_TYPES)))
        .select("file_name", F.col("fields").alias("headings"))
    )
    raw_columns = {
        name: F.element_at("fields", F.array_position("headings", name).cast("int"))
        for name in PRICE_TYPES
    }
    store, item, week, price = map(F.col, PRICE_TYPES)
    status = (
        F.when(store.isNull(), "bad_shape")
        .when((store == "") | (item == "") | ~week.rlike(_WEEK_PATTERN), "bad_key")
        .when(
            ~price.isin(*_NULL_PRICE_VALUES) & ~price.rlike(_PRICE_PATTERN), "bad_price"
        )
        .otherwise("ok")
    )
    values = [store, item, week, F.when(~price.isin(*_NULL_PRICE_VALUES), price)]
    typed_columns = {
        name: F.when(F.col("status") == "ok", value).cast(data_type)
        for (name, data_type), value in zip(PRICE_TYPES.items(), values)
    }
    return (
        tokenized_df.filter(F.col("line_no") != 1)
        .join(broadcast_if_small(headers_df), "file_name", "left")
        .withColumns(raw_columns)
        .withColumn("status", status)
        .withColumns(typed_columns)
        .select(*lines_df.columns, "status", *PRICE_TYPES)
    )


def _fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if it is malformed."""
    text = F.regexp_replace(line, r"\r\z", "")
    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_FIELD_PATTERN + ",")
    )
    return F.when(text.rlike(_LINE_PATTERN), F.transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
