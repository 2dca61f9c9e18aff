"""Tests for exact deduplication against hand-computed results and the reference SQL."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import exact_dedup, queries, queries_sql
from shelfcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.llm.made_up_corpus import DOCS_SCHEMA

LONG_TEXT = "many words " * 100_000
# Each case is (doc_id, text, normalized content, keep_id, group_size, kept).
CASES = [
    (None, "a b", "ab", 2, 4, False),
    (None, "nameless", "nameless", None, 1, True),
    (1, "ab", "ab", 2, 4, False),
    (2, "a\tb", "ab", 2, 4, True),
    (3, "a\vb", "ab", 2, 4, False),
    (4, "Ab", "Ab", 4, 1, True),
    (4, "a\u00a0b", "a\u00a0b", 4, 1, True),
    (5, None, "", 7, 3, False),
    (6, "", "", 7, 3, False),
    (7, "\r\n\f", "", 7, 3, True),
    (8, "🙂", "🙂", 8, 2, False),
    (8, "🙂", "🙂", 8, 2, True),
    (9, LONG_TEXT, LONG_TEXT.replace(" ", ""), 9, 1, True),
    (10, LONG_TEXT + "!", LONG_TEXT.replace(" ", "") + "!", 10, 1, True),
]


@pytest.mark.parametrize("partitions_per_salt", [1, 2, 100])
def test_duplicate_groups_match_hand_computed_values(
    frame, many_partitions, partitions_per_salt
):
    df = frame(DOCS_SCHEMA, [case[:2] for case in CASES]).repartition(5)
    actual = find_exact_duplicates(
        df, partitions_per_salt=partitions_per_salt
    ).collect()
    expected = [
        (c[0], *c[3:], hashlib.sha256(c[2].encode()).hexdigest()) for c in CASES
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_hash_collisions_do_not_merge_distinct_texts(docs, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda content: F.length(content).cast("string")
    )
    result_df = find_exact_duplicates(
        docs(["aa", "bb", "a a", "cc", "bb"]), partitions_per_salt=1
    )
    assert [row[1] for row in collect_sorted_rows(result_df)] == [2, 1, 2, 3, 1]


def test_hot_key_is_preaggregated_to_one_row_per_salt(spark):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    df = spark.range(0, 6000, 1, 8).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    salted_df = exact_dedup._aggregate_by_salt(df, exact_dedup.without_white_space, 2)
    assert salted_df.filter("content = 'hot'").count() == 4
    assert "Python" not in get_physical_plan(salted_df)
    hot_key_df = find_exact_duplicates(df, partitions_per_salt=2).filter(
        "doc_id % 3 = 0"
    )
    assert collect_sorted_rows(
        hot_key_df.groupBy("keep_id", "group_size", "kept").count()
    ) == [
        (0, 2000, False, 1999),
        (0, 2000, True, 1),
    ]


def test_duplicates_in_skewed_partition_are_split_across_salts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_SALT", 500)
    df = spark.range(0, 6000, 1, 1).selectExpr("id as doc_id", "'hot' as text")
    salted_df = exact_dedup._aggregate_by_salt(df, exact_dedup.without_white_space, 4)
    sizes = [row.copies for row in salted_df.filter("content = 'hot'").collect()]
    assert len(sizes) == 12 and max(sizes) < 600
    counts_df = (
        find_exact_duplicates(df).groupBy("keep_id", "group_size", "kept").count()
    )
    assert collect_sorted_rows(counts_df) == [
        (0, 6000, False, 5999),
        (0, 6000, True, 1),
    ]


def test_drop_exact_duplicates_keeps_one_full_row_per_group(frame):
    rows = [(1, "a", 9, "x"), (1, "a", 5, "y"), (1, "b", 0, None)]
    rows += [(None, "c", 1, ""), (2, "b", 0, "")]
    df = frame(f"{DOCS_SCHEMA}, row int, `kept.rest` string", rows).repartition(3)
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert get_physical_plan(deduped_df).count("Arguments: hashpartitioning") == 2
    assert collect_sorted_rows(deduped_df) == [
        (None, "c", 1, ""),
        (1, "a", 5, "y"),
        (1, "b", 0, None),
    ]


def test_empty_input_returns_no_rows(docs):
    assert (
        find_exact_duplicates(docs([])).collect()
        == drop_exact_duplicates(docs([])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.EXACT_DUPLICATES_SQL, sample_dir)
    assert_same_rows(queries.exact_copies(spark, sample_dir), expected)
