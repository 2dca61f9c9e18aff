"""Tests for snapshot tables, changelogs and the model stores."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError
from shelfcast.functions.json_params import parse_typed_params
from shelfcast.plans.comparison import run_comparison
from shelfcast.queries import comparison_sql
from shelfcast.sources.changelog import ChangeLog
from shelfcast.sources.snapshots import SnapshotTable
from shelfcast.sources.stores import (
    MetricsStore,
    ModelStores,
    ParamsStore,
    PredictionsStore,
)
from shelfcast.sources.tables import read_table
from tests import made_up_chain
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

STORE_CASES = [
    (MetricsStore, "saved_results", comparison_sql.METRICS_STORE_UPSERT),
    (ParamsStore, "saved_results", comparison_sql.PARAMS_STORE_UPSERT),
    (PredictionsStore, "saved_predictions", comparison_sql.PREDICTIONS_STORE_UPSERT),
]


def test_failed_write_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    table = SnapshotTable(spark, str(tmp_path))
    first_version_df = table.write(spark.range(3), {"by": "first"})
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(8).select(
                F.when(F.col("id") < 7, 1).otherwise(F.raise_error("stopped"))
            )
        )
    assert (table.read().count(), table.details()) == (3, {"by": "first"})

    table.write(table.with_stored(spark.range(10, 11)))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (10,)]
    assert first_version_df.count() == 3
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_replace_supersedes_matching_rows_and_compacts_layers(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.snapshots.MAX_LAYERS", 3)
    table, expected, folder_counts = SnapshotTable(spark, str(tmp_path)), {}, []
    for version, keys in enumerate([[1, 2, 3, None], [2], [2, None], [3, 2], [4], []]):
        # After the initial write, each replace deletes its first key instead of rewriting it.
        new_rows = dict.fromkeys(keys[bool(version) :], version)
        expected = {
            key: value for key, value in expected.items() if key not in keys
        } | new_rows
        stored_rows = table.replace(
            {"k": keys}, frame("k int, v int", new_rows.items())
        ).collect()
        assert sorted(map(tuple, stored_rows), key=repr) == sorted(
            expected.items(), key=repr
        )
        folder_counts.append(len(table.live_folders()))
    assert folder_counts == [1, 2, 2, 3, 1, 2]


def test_upsert_does_not_rewrite_other_models_or_weeks(spark, tmp_path):
    def make_predictions(save_id: int, *keys):
        saved_at = datetime(2014, 2, save_id)
        rows = [
            (save_id, model_name, date(2014, 1, day), "D", "S", 1.0, saved_at)
            for model_name, day in keys
        ]
        return spark.createDataFrame(
            made_up_chain.to_arrow_table("saved_predictions", rows)
        )

    store = PredictionsStore(spark, str(tmp_path))
    store.upsert(make_predictions(1, ("a", 7), ("a", 14), ("b", 7)))
    initial_files = set(store.read().inputFiles())
    store.upsert(make_predictions(2, ("a", 14)))
    failing_col = F.raise_error("stopped").cast("double")
    with pytest.raises(Exception, match="stopped"):
        store.upsert(make_predictions(3, ("b", 7)).withColumn("pred_log", failing_col))

    assert [row[-1] for row in collect_sorted_rows(store.read())] == [1, 2, 1]
    assert initial_files < set(store.read().inputFiles())
    assert spark.read.parquet(store.table.current_folder()).count() == 1
    assert (
        set(store.table.read(within={"model_name": ["b"]}).inputFiles())
        == initial_files
    )


def test_params_are_parsed_strictly_without_python_udf(spark, frame, tmp_path):
    # Synthetic payloads; all but the first are intentionally invalid.
    payloads = [
        ' {"a": 1, "b": "1", "a": 2.5e0, "c": {"x": 1, "x": 2}, "d": 1e400, "e": "\\u00e9"}\n'
    ]
    payloads += ['{"a": 1} tail', '{"a": 1},{"b": 2}', '{"a": 1},"x"] [', '{"a": 1']
    payloads += ["[1]", "", "{'a': 1}"]
    results_df = frame("result_id bigint, params_json string", enumerate(payloads))
    results_df = results_df.selectExpr(
        "*", "'m' AS model_name", "TIMESTAMP_NTZ '2020-01-01' AS saved_at"
    )
    store = ParamsStore(spark, str(tmp_path))
    store.upsert(results_df)
    assert store.settings("m") == {
        "a": 2.5,
        "b": "1",
        "c": None,
        "d": float("inf"),
        "e": "é",
    }
    quarantined_df = store.quarantine.read()
    assert quarantined_df.count() == len(payloads) - 1
    assert "Python" not in get_physical_plan(
        quarantined_df.select(parse_typed_params("params_json"))
    )


def test_changelog_compacts_and_replays_batch_idempotently(spark, frame, tmp_path):
    changelog = ChangeLog(spark, str(tmp_path), "k int, v int", ["k"], compact_every=3)
    expected = {}
    for batch_id in (0, 1, 2, 3, 3, 4):
        changes = {0: batch_id, batch_id + 1: None}
        expected |= changes
        assert (
            dict(
                changelog.upsert(
                    frame(changelog.schema, changes.items()), batch_id
                ).collect()
            )
            == changes
        )
        assert dict(changelog.read().collect()) == expected

    assert {
        int(file.split("batch-")[1][:8]) for file in changelog.read().inputFiles()
    } == {3, 4}
    assert dict(changelog.read(n_batches=2).collect()) == {0: 1, 1: None, 2: None}
    assert dict(changelog.read(changed_since=2).collect()) == {
        0: 4,
        3: None,
        4: None,
        5: None,
    }


@pytest.mark.parametrize(
    ("kind", "table", "sql"), STORE_CASES, ids=["metrics", "params", "predictions"]
)
def test_upsert_is_idempotent_and_independent_of_batching(
    spark, chain_dir, tmp_path, kind, table, sql
):
    store = kind(spark, str(tmp_path))
    source_df = read_table(spark, chain_dir, table)
    for bucket in (2, 0, 0, 1):
        store.upsert(source_df.where(F.col(source_df.columns[0]) % 3 == bucket))
    assert_same_rows(store.read(), run_sql(sql, chain_dir))


def test_only_predictions_store_raises_when_missing(spark, tmp_path):
    stores = ModelStores.at(spark, str(tmp_path))
    assert stores.metrics.read().count() == stores.params.read().count() == 0
    with pytest.raises(MissingInputError, match="train a model first"):
        stores.predictions.read()


def test_save_overwrites_all_params_for_model(spark, tmp_path):
    store = ParamsStore(spark, str(tmp_path))
    settings = {
        "c": 0.1,
        "degree": 2,
        "gamma": "scale",
        "quoted": "2",
        "on": False,
        "none": None,
    }
    store.save({"svr": {"old": 1}, "other": {"kept": True}})
    store.save({"svr": settings})
    assert (store.settings("svr"), store.settings("other")) == (
        settings,
        {"kept": True},
    )
    files = Path(store.table.current_folder()).glob("part-*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted(record["model_name"] for record in records) == ["other", "svr"]


def test_malformed_params_are_quarantined_once(spark, frame, tmp_path):
    # Synthetic payloads, intentionally malformed.
    malformed_payloads = ['{"a": NaN}', '{"a": 1}}', '{"a": 01}', "[" * 100_000]
    results_df = frame(
        "result_id bigint, params_json string",
        enumerate(['{"half": "\\ud800"}', *malformed_payloads]),
    )
    results_df = results_df.selectExpr(
        "*", "'m' AS model_name", "TIMESTAMP_NTZ '2020-01-01' AS saved_at"
    )
    store = ParamsStore(spark, str(tmp_path))
    for _ in range(2):
        store.upsert(results_df)
    assert store.settings("m") == {"half": "?"}
    assert sorted(
        row.params_json for row in store.quarantine.read().collect()
    ) == sorted(malformed_payloads)


def test_comparison_writes_wide_tables_ordered_by_model_rank(
    spark, chain_dir, chain_features, tmp_path
):
    store = PredictionsStore(spark, str(tmp_path / "store"))
    features_df = spark.createDataFrame(chain_features)
    with pytest.raises(MissingInputError):
        run_comparison(features_df, store, str(tmp_path))
    store.upsert(read_table(spark, chain_dir, "saved_predictions"))

    ranking_df = run_comparison(
        features_df, store, str(tmp_path), linear_model="prior_linear"
    )

    assert_same_rows(
        ranking_df, run_sql(comparison_sql.MODEL_COMPARISON_RUN, chain_dir)
    )
    long_pdf = run_sql(comparison_sql.RMSE_BY_DEPT, chain_dir).to_pandas()
    expected = long_pdf.pivot(
        index="dept_id", columns="model_place", values="rmse_raw"
    ).reset_index()
    wide_df = SnapshotTable(spark, str(tmp_path / "rmse_by_dept/wide")).read()
    ranked_models = [row.model_name for row in ranking_df.orderBy("place").collect()]
    assert all(
        column.startswith(model)
        for column, model in zip(wide_df.columns[1:], ranked_models)
    )
    assert_same_rows(wide_df, expected.set_axis(wide_df.columns, axis=1))
