"""Tests for the corpus pipeline's per-stage filtering and resumption, and for queries on empty tables."""

import numpy as np
import pytest

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.frames import materialize
from shelfcast.runtime.bounded import create_small_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.made_up_corpus import DOCS_SCHEMA, generate_text

CLEAN_TEXTS = [generate_text(seed, 150 + 3 * seed) for seed in range(60)]
# Synthetic texts, keyed by the name of the stage that should filter them out.
REJECTED_TEXTS_BY_STAGE = {
    "language_id": [None, "", "12 345 !!", "слова на другом языке"],
    "quality_classifier": [
        generate_text(seed, 90).replace(" ", "### ") for seed in range(60, 80)
    ],
    "exact_dedup": [CLEAN_TEXTS[0], CLEAN_TEXTS[1].replace(" ", "", 1)],
    "jaccard_join": [
        CLEAN_TEXTS[2] + " Kalo.",
        "Suka. " + CLEAN_TEXTS[2],
        CLEAN_TEXTS[3].replace(" ", " ka ", 1),
    ],
}
SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string, score string, row int",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string",
    "embeddings": "vec_id long, embedding array<float>",
}
QUERIES = [
    queries.quality_scores,
    queries.near_copies,
    queries.token_file_index,
    queries.dropout_pieces,
    queries.exact_copies,
    queries.token_counts,
    queries.url_verdicts,
    queries.nearest_vectors,
    queries.predicted_languages,
    queries.packed_pieces,
    corpus_pipeline.run,
]


def write_tables(spark, data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        create_small_dataframe(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("corpus"))


def test_each_stage_removes_only_expected_documents(spark, tmp_path, library_ids):
    cases = [(text, None) for text in CLEAN_TEXTS]
    cases += [
        (text, name)
        for name, texts in REJECTED_TEXTS_BY_STAGE.items()
        for text in texts
    ]
    rows = [
        (n, text, None if rejected_by else "aa", None, n)
        for n, (text, rejected_by) in enumerate(cases)
    ]
    labels = [
        (doc_id, int(rejected_by != "quality_classifier"))
        for doc_id, (_, rejected_by) in enumerate(cases)
    ]
    data_dir = write_tables(
        spark, tmp_path, documents=rows + rows[10:12], labels=labels
    )

    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(run_stage(spark, docs_df, data_dir), name)
        rows = [row for row in rows if cases[row[0]][1] != name]
        assert sorted(set(collect_sorted_rows(docs_df))) == rows, name

    pieces = sorted(corpus_pipeline.run(spark, data_dir).collect())
    expected = [
        token_id
        for text in CLEAN_TEXTS
        for token_id in [*library_ids(queries.BYTE_TOKENIZER, text), 0]
    ]
    assert (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        == expected
    )


def test_resume_reruns_only_incomplete_and_stale_stages(spark, tmp_path, monkeypatch):
    rows = [(n, text, "aa", None, n) for n, text in enumerate(["a b", "ab", "c"])]
    data_dir = write_tables(spark, tmp_path / "data", documents=rows)
    work_dir = str(tmp_path / "work")
    calls = []

    def run_first_stage(spark, docs_df, sf_dir):
        calls.append("first")
        return corpus_pipeline.drop_copies(spark, docs_df, sf_dir)

    def run_second_stage(spark, docs_df, sf_dir):
        calls.append("second")
        should_fail = calls.count("second") == 1
        return (
            docs_df.filter("assert_true(doc_id < 0, 'stopped') is null")
            if should_fail
            else docs_df
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumable(spark, data_dir, work_dir)
    for _ in range(2):
        assert (
            collect_sorted_rows(
                corpus_pipeline.run_resumable(spark, data_dir, work_dir)
            )
            == rows[::2]
        )
    assert calls == ["first", "second", "second"]

    late_rows = [(3, "d", "aa", None, 3)]
    late_df = create_small_dataframe(spark, late_rows, SCHEMAS["documents"])
    late_df.write.parquet(f"{data_dir}/documents.parquet", mode="append")
    assert (
        collect_sorted_rows(corpus_pipeline.run_resumable(spark, data_dir, work_dir))
        == rows[::2] + late_rows
    )
    assert calls[3:] == ["first", "second"]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
