"""Raw files are sent to Python UDFs in small batches, not Arrow batches of thousands. All listings are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from lotlens.functions import json_search
from lotlens.plans import batch, cleaning, dashboard, warehouse
from tests.helpers import (
    write_data_folder,
    executed_plan,
    make_df,
    python_nodes_reading_body,
    collect_sorted_tuples,
    capture_write_plans,
)


@pytest.mark.parametrize(
    "search",
    [
        lambda body, _: json_search.first_record_list(body)["fields"],
        json_search.longest_record_list,
        json_search.all_objects,
    ],
)
def test_json_search_reads_each_body_once_in_small_batches(spark, search):
    bodies_df = make_df(
        spark,
        [(i, json.dumps([{"id": i}])) for i in range(350)],
        "number int, body string",
    )
    result_df = bodies_df.coalesce(1).select(
        "number", F.explode(search("body", ["id"])).alias("found")
    )
    assert python_nodes_reading_body(executed_plan(result_df)) == ["BatchEvalPython"]
    assert collect_sorted_tuples(result_df, "number", "found.id") == [
        (i, str(i)) for i in range(350)
    ]


@pytest.fixture
def listed(tmp_path):
    record = {"numeroDolote": "1", "nuContrato": "2"}
    snapshots = [{"path": "SP_1_2026-06-01.json", "body": json.dumps([record])}]
    return write_data_folder(
        tmp_path,
        listing_snapshots=snapshots,
        current_catalog=[{"lote": "1", "contrato": "2"}],
    )


def test_build_warehouse_reads_snapshots_in_small_batches(spark, listed, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    assert ("current_lots", "table", 1) in collect_sorted_tuples(
        warehouse.build_warehouse(spark, listed)
    )
    assert python_nodes_reading_body(*plans) == ["BatchEvalPython"]


def test_current_opportunities_reads_snapshots_in_small_batches(spark, listed):
    lots_df = dashboard.current_opportunities(spark, listed)
    assert python_nodes_reading_body(executed_plan(lots_df)) == ["BatchEvalPython"]
    assert collect_sorted_tuples(lots_df, "lote", "uf") == [("1", "SP")]


def test_post_collection_run_reads_snapshots_in_small_batches(
    spark, test_data, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    counts_df = batch.post_collection_run(spark, str(test_data / "sf0.001"))
    assert set(collect_sorted_tuples(counts_df, "step")) == {
        (step,) for step in range(1, 6)
    }
    assert python_nodes_reading_body(*plans) == ["BatchEvalPython"]


def test_field_profiling_reads_snapshots_in_small_batches(spark, listed, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    profile_df = cleaning.profile_snapshot_fields(spark, listed)
    assert python_nodes_reading_body(*plans) == ["BatchEvalPython"]
    assert collect_sorted_tuples(profile_df, "field", "lote_keys", "contrato_keys") == [
        ("nuContrato", 0, 1),
        ("numeroDolote", 1, 0),
    ]
