"""Tests that the Jaccard join finds the same connected components as an all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jaccard, queries, queries_sql
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard import (
    SimilarityConfig,
    choose_size_boundary,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_texts,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.made_up_corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text

PREFIXES_SCHEMA = (
    "node long, component long, size long, n_shared int, prefix array<long>"
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(texts: list, width: int, threshold: str) -> list[tuple]:
    shingle_sets, labels = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in itertools.combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(threshold) * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (index, len(shingle_sets[index]), label) for index, label in enumerate(labels)
    ]


def generate_near_duplicate_texts() -> list[str]:
    """Generate groups of near-duplicates by replacing, inserting or deleting words in earlier texts."""
    rng, texts = random.Random(3), []
    for n_words in (1, 2, 4, 7, 12, 20, 30, 45, 60, 90, 200):
        variants = [[f"w{rng.randrange(12)}" for _ in range(n_words)]]
        for _ in range(20):
            words = list(rng.choice(variants[-3:]))
            for _ in range(rng.choice([1, 1, 2, 3])):
                position = rng.randrange(len(words) + 1)
                word = f"w{rng.randrange(12)}"
                words[position : position + rng.randrange(2)] = [word][
                    : rng.randrange(2)
                ]
            variants.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    return texts + ["a a a", "A a a a", "É b", "é b"] + EDGE_CASE_TEXTS * 2


def test_components_match_brute_force(docs, many_partitions):
    texts = generate_near_duplicate_texts()
    assert collect_sorted_rows(
        find_near_duplicates(docs(texts))
    ) == brute_force_clusters(texts, 5, "0.8")


@pytest.mark.parametrize(
    "width, threshold, subset_size, boundary",
    [(3, "0.9", 2, 0), (3, "0.8", 3, 10**6), (2, "0.75", 2, 25), (1, "0.5", 2, None)],
)
def test_join_matches_brute_force_without_central_pairs(
    docs, monkeypatch, width, threshold, subset_size, boundary
):
    central_pairs = jaccard._central_pairs
    monkeypatch.setattr(
        jaccard, "_central_pairs", lambda df: central_pairs(df).limit(0)
    )
    texts = generate_near_duplicate_texts()
    config = SimilarityConfig(width, float(threshold), subset_size, boundary)
    assert collect_sorted_rows(
        find_near_duplicates(docs(texts), config)
    ) == brute_force_clusters(texts, width, threshold)


def test_each_similar_pair_of_distinct_texts_is_returned_once(docs):
    texts = generate_near_duplicate_texts()
    edges_df, members_df = find_similar_texts(
        docs(texts), SimilarityConfig(2, 0.75, boundary=30)
    )
    text_by_id = {
        text_id: texts[doc_id] or "" for doc_id, text_id in members_df.collect()
    }
    shingle_sets = {text: shingles(text, 2) for text in text_by_id.values()}
    expected = []
    for a, b in itertools.combinations(sorted(shingle_sets), 2):
        if (
            similarity := len(shingle_sets[a] & shingle_sets[b])
            / max(len(shingle_sets[a] | shingle_sets[b]), 1)
        ) >= 0.75:
            expected.append((a, b, similarity))
    actual = [
        (*sorted([text_by_id[a], text_by_id[b]]), similarity)
        for a, b, similarity in edges_df.collect()
    ]
    assert sorted(actual) == expected and len(text_by_id) == len(
        {text or "" for text in texts}
    )


def test_candidate_pair_count_is_linear_for_large_cluster(docs, monkeypatch):
    rng = random.Random(0)
    base_words = generate_text(0, 150).split()
    texts = []
    pair_counts = []
    for index in range(600):
        edit_positions = rng.sample(range(150), 1 + index % 5) if index else []
        texts.append(
            " ".join(
                f"x{index}" if pos in edit_positions else w
                for pos, w in enumerate(base_words)
            )
        )

    def spy_on_links(pairs_df, *args, original_links=jaccard._links):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_links", spy_on_links)
    assert collect_sorted_rows(
        find_near_duplicates(docs(texts), SimilarityConfig(3, 0.9))
    ) == brute_force_clusters(texts, 3, "0.9")
    assert sum(pair_counts) < 10 * len(texts)


def test_size_boundary_is_chosen_by_estimated_cost(frame):
    shared_prefix_rows = [(node, node, 16, 16, [1, 2, 3, 4, 5]) for node in range(100)]
    unique_prefix_rows = [
        (node, node, 1000, 1000, [*range(node, node + 202)]) for node in (1000, 2000)
    ]
    prefixes_df = frame(PREFIXES_SCHEMA, shared_prefix_rows + unique_prefix_rows)
    assert choose_size_boundary(prefixes_df, SimilarityConfig()) == 16
    assert (
        choose_size_boundary(
            prefixes_df.withColumn("component", F.lit(0)), SimilarityConfig()
        )
        == 0
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(frame):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (None, text),
        (5, text + " more"),
        (5, text + " more"),
        (5, other_text),
        (9, other_text.upper()),
    ]
    rows += [(None, "alone"), (1, None), (2, None), (2, None)]
    df = frame(
        f"{DOCS_SCHEMA}, component string, block int",
        [(*row, "mine", 1) for row in rows],
    )
    assert collect_sorted_rows(find_near_duplicates(df).drop("n_shingles")) == [
        (None, None),
        (None, 5),
        (1, 1),
        *[(2, 2)] * 2,
        *[(5, 5)] * 3,
        (9, 5),
    ]
    expected = {
        (None, "alone"),
        (1, None),
        (2, None),
        (5, text + " more"),
        (5, other_text),
    }
    actual = collect_sorted_rows(drop_near_duplicates(df))
    assert len(actual) == len(expected) and set(actual) == {
        (*row, "mine", 1) for row in expected
    }


def test_connected_components_of_path_and_star_graphs_across_many_tasks(frame):
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, -node) for node in range(1, 150)
    ]
    components_df = connected_components(
        frame("a long, b long", edges + [(7000, 7000)]), edges_per_task=20
    )
    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in groups) == [
        [*range(-149, 0), 1000],
        [*range(151)],
    ]
    assert all(component in nodes for component, nodes in groups)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATES_SQL, sample_dir)
    assert_same_rows(queries.near_copies(spark, sample_dir), expected)
