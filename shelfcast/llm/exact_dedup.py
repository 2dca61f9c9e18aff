"""Skew-resistant exact deduplication using built-in DataFrame operations.

Duplicates are aggregated in three stages. Each stage groups by digest *and* full content, so a
hash collision cannot merge different texts:

1. within each input partition, before the shuffle;
2. within each salt bucket, which holds a bounded number of rows from a few input partitions;
3. across salt buckets, where each text appears once per bucket regardless of its duplicate count.

Only the top-ranked row of each salt group (the winner) retains its content. The other rows get
their result by joining to that row.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import filter_by_row_keys, row_key, materialize, text_or_empty

PARTITIONS_PER_SALT = 4
ROWS_PER_SALT = 500_000

Normalizer = Callable[[Column], Column]

_WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return F.regexp_replace(text, f"[{_WHITE_SPACE}]+", "")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = without_white_space,
    partitions_per_salt: int = PARTITIONS_PER_SALT,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Documents are duplicates if their texts match after ``normalize``, which removes whitespace by
    default. The longest text in code points is kept, with ties broken by smallest id (nulls last).
    Null, empty and blank texts are duplicates of one another. Identical rows are each counted and
    returned, and exactly one row per group is marked ``kept``.
    """
    resolved_df = _resolve_duplicates(docs, normalize, partitions_per_salt)
    group_cols = ["salt_group", "keep_id", "group_size", "text_sha256"]
    winners_df = resolved_df.filter("is_winner").select("row", "kept", *group_cols)
    duplicates_df = resolved_df.filter("not is_winner").select(
        "row", "kept", "salt_group"
    )
    return winners_df.unionByName(
        duplicates_df.join(winners_df.select(*group_cols), "salt_group")
    ).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = without_white_space
) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` marks ``kept``, with all columns."""
    return filter_by_row_keys(
        docs, _resolve_duplicates(docs, normalize, PARTITIONS_PER_SALT).filter("kept")
    )


def _resolve_duplicates(
    docs: DataFrame, normalize: Normalizer, partitions_per_salt: int
) -> DataFrame:
    """Return each row with its ``salt_group``, plus the global result for each group's winner."""
    salted_df = _aggregate_by_salt(docs, normalize, partitions_per_salt)
    # Non-winning rows have no content to compare and pass through as single-row window partitions.
    rank_window = Window.partitionBy("loser", "digest", "content").orderBy("preference")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resolved_df = salted_df.select(
        "preference.row",
        "salt_group",
        F.col("loser").isNull().alias("is_winner"),
        (F.col("loser").isNull() & (F.row_number().over(rank_window) == 1)).alias(
            "kept"
        ),
        F.first("preference.row.doc_id").over(full_window).alias("keep_id"),
        F.sum("copies").over(full_window).alias("group_size"),
        F.col("digest").alias("text_sha256"),
    )
    return materialize(resolved_df, "copies")


def _aggregate_by_salt(
    docs: DataFrame, normalize: Normalizer, partitions_per_salt: int
) -> DataFrame:
    """Run the first two stages as the partial and final steps of a single aggregation.

    Each group collects its row keys into a list, whose size is bounded by :func:`_salt_column`.
    """
    sort_key = F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.col("doc_id").isNull().alias("nameless"),
        row_key().alias("row"),
    )
    salted_df = docs.select(
        sort_key.alias("preference"),
        normalize(text_or_empty()).alias("content"),
        _salt_column(docs, partitions_per_salt).alias("salt"),
    )
    sorted_members = F.sort_array(F.collect_list("preference"))
    groups_df = salted_df.groupBy(
        _digest(F.col("content")).alias("digest"), "salt", "content"
    ).agg(
        F.count("*").alias("copies"),
        sorted_members.alias("members"),
        sorted_members[0]["row"].alias("winner"),
    )
    members_df = groups_df.select(
        F.struct("salt", "winner").alias("salt_group"),
        "digest",
        "content",
        "copies",
        F.posexplode("members").alias("place", "preference"),
    )
    is_winner = F.col("place") == 0
    return members_df.select(
        "preference",
        "salt_group",
        "copies",
        "digest",
        F.when(is_winner, F.col("content")).alias("content"),
        F.when(~is_winner, F.xxhash64("salt_group", "place")).alias("loser"),
    )


def _salt_column(docs: DataFrame, partitions_per_salt: int) -> Column:
    """Build a salt that hashes each group of consecutive input partitions into buckets by id.

    Each bucket holds at most about ``ROWS_PER_SALT`` rows. Rows are counted because duplicates
    compress so well that a partition's byte size is a poor estimate of its row count. The salt is
    independent of row order, so it is deterministic across task retries. Within a partition group,
    rows with the same id get the same salt.
    """
    partition_group = (F.spark_partition_id() / partitions_per_salt).cast("long")
    row_counts = docs.select(partition_group.alias("run")).groupBy("run").count()
    n_buckets = math.ceil(
        (row_counts.agg(F.max("count")).first()[0] or 1) / ROWS_PER_SALT
    )
    return partition_group * n_buckets + F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets))


def _digest(content: Column) -> Column:
    return F.sha2(content, 256)
