"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from lotlens.cli import discover_jobs
from lotlens.operators.catalog_extraction import extract_catalog_lots
from lotlens.operators.documents import group_pages_into_sections, section_key
from lotlens.sources.inputs import Inputs
from lotlens.sources.keyed_table import KeyedTable
from tests.helpers import (
    executed_plan,
    make_df,
    count_scanned_rows,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture
def plan_of(spark, test_data):
    return lambda name: executed_plan(
        discover_jobs()[name](spark, str(test_data / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("classify_metal", "row_no:bigint,descricao:string"),
        ("flag_keywords", "row_no:bigint,descricao:string"),
        ("assign_bands", "row_no:bigint,valor_minimo:double,peso_g:double"),
        ("parse_listing_amounts", "row_no:bigint,valor:string,de_contrato:string"),
    ],
)
def test_row_level_jobs_use_one_column_pruned_scan_without_shuffles_or_python_udfs(
    plan_of, name, columns
):
    plan = plan_of(name)
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]
    assert not re.search("Exchange|Python|Arrow", plan)


def test_description_is_normalized_once_and_unused_labels_are_pruned(plan_of):
    plan = plan_of("gem_value")
    assert plan.count("Normalizer") == 1
    assert "PEDRA" in plan and "PULSEIRA" not in plan


def test_result_payload_is_parsed_once(plan_of):
    plan = plan_of("load_result_index")
    assert len(re.findall(r"parseJson\(concat\(\[, (?:body|_json)#", plan)) == 1
    assert plan.count("ArrowEvalPython") == 1


def test_median_lookups_share_one_scan_of_bids(spark, test_data):
    data_dir = test_data / "sf0.001"
    input_files = discover_jobs()["expected_bids"](spark, str(data_dir)).inputFiles()
    staging_dirs = {
        file.rpartition("/")[0]
        for file in input_files
        if "current_catalog.parquet" not in file
    }
    assert len(staging_dirs) == 1 and not any(
        "winning_bids" in file for file in input_files
    )


@pytest.mark.parametrize(
    "name",
    ["comparable_sales", "strategy_backtest", "market_summary", "buyer_concentration"],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_short_documents_are_parsed_once_after_a_single_shuffle(spark, test_data):
    inputs = Inputs(spark, test_data / "sf0.1")
    for pages_df in (
        inputs["document_pages"],
        inputs.spread("document_pages", section_key()),
    ):
        plan = executed_plan(
            extract_catalog_lots(group_pages_into_sections(pages_df)).rows()
        )
        assert (plan.count("Exchange"), plan.count("split(")) == (1, 1)


def test_keyed_table_applies_semi_join_before_shuffle(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key", "part"])
    for version in range(2):
        table.upsert(
            make_df(
                spark,
                [("a", 1, version), ("b", 1, version)],
                "key string, part int, value int",
            ),
            version,
        )
    plan = executed_plan(table.read(among=make_df(spark, [("a",)], "key string")))
    assert (
        plan.count("LeftSemi") == plan.count("FileScan")
        and plan.count("Exchange hashpartitioning") == 1
    )
    assert plan.index("Exchange hashpartitioning") < plan.rindex("LeftSemi")


def test_keyed_table_read_after_small_upsert_avoids_full_shuffle_and_scan(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(
        spark.range(0, 300_000, numPartitions=2).withColumn("value", F.lit(0)), 0
    )
    table.upsert(spark.range(1).withColumn("value", F.lit(1)), 1)
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        plan = executed_plan(table.read().filter(F.col("id") < 9))
        assert plan.rindex("0-changes") < plan.index("Exchange hashpartitioning")
        matched_df = table.read(among=spark.range(15))
        assert count_scanned_rows(matched_df) < 40_000
        assert collect_sorted_tuples(matched_df) == [
            (key, int(key == 0)) for key in range(15)
        ]


@pytest.mark.parametrize("rows_per_key", [1, 30])
def test_lookup_of_new_keys_scans_small_fraction_of_keyed_table(
    spark, tmp_path, rows_per_key
):
    table = KeyedTable(spark, tmp_path, ["auction", "id"])
    table.upsert(
        spark.range(0, 300_000, numPartitions=4).selectExpr(
            f"id div {rows_per_key} AS auction", "id"
        ),
        0,
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert (
            count_scanned_rows(table.read(among=spark.range(-1000, 0).toDF("auction")))
            < 30_000
        )
        assert (
            table.read(among=spark.range(-20_000, 10).toDF("auction")).count()
            == 10 * rows_per_key
        )


def test_search_price_filter_is_pushed_down_to_catalog_scan(spark, test_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = executed_plan(
            discover_jobs()["search_current"](
                spark, str(test_data / "sf0.001"), sort_by=["price"]
            )
        )
    assert re.search(r"PushedFilters: \[[^]]*LessThanOrEqual\(valor_minimo", plan)
