"""Tests for dashboard queries against a stored warehouse after its raw inputs are removed."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotlens.operators.browsing import CurrentFilters
from lotlens.plans import bidding, buyers, dashboard, market
from lotlens.schemas import BUYER
from lotlens.sources.outputs import Outputs
from tests.helpers import (
    assert_same_rows,
    executed_plan,
    settings,
    run_sql_spec,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def folder(test_data):
    return test_data / "sf0.01"


@pytest.fixture(scope="module")
def built(spark, folder, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("dashboard")
    (out_dir / "raw").symlink_to(folder)
    panels_df = dashboard.dashboard_from_warehouse(
        spark, str(out_dir / "raw"), str(out_dir)
    )
    (out_dir / "raw").unlink()
    return out_dir / "warehouse", panels_df


def test_panels_match_individual_query_results(built, folder):
    def iter_expected_rows(panel, section_col, rank_col, amount_col):
        for row in run_sql_spec(panel, folder).to_pylist():
            lot_values = map(
                row.get,
                (
                    "row_no",
                    "bid_row_no",
                    "lote",
                    "uf",
                    "cidade",
                    "gold_purity",
                    amount_col,
                ),
            )
            yield panel, row[section_col], str(row[rank_col]), *lot_values

    [coverage], facets = (
        run_sql_spec(name, folder).to_pylist()
        for name in ("history_coverage", "facet_values")
    )
    expected = [
        *iter_expected_rows("search_current", "sort_by", "lot_rank", "valor_minimo"),
        *iter_expected_rows("search_history", "sort_by", "lot_rank", "valor_minimo"),
        *iter_expected_rows("buyer_detail", BUYER, "bid_rank", "lance"),
        *[
            (
                "facet_values",
                f"{row['source']}.{row['facet']}",
                row["facet_value"],
                *[None] * 7,
            )
            for row in facets
        ],
        *[
            ("history_coverage", name, str(value), *[None] * 7)
            for name, value in coverage.items()
        ],
    ]
    assert Counter(map(tuple, built[1].collect())) == Counter(expected)


@pytest.mark.parametrize(
    "job",
    [
        dashboard.current_opportunities,
        dashboard.search_history,
        dashboard.metadata_coverage,
        buyers.buyer_detail,
        market.market_summary,
        market.universe,
        bidding.plan_bids,
    ],
)
def test_warehouse_results_match_raw_input_results(spark, built, folder, job):
    assert_same_rows(
        job(spark, str(built[0]), stored=True), run_sql_spec(job.__name__, folder)
    )


@pytest.mark.parametrize(
    ("job", "months"),
    [
        (dashboard.search_history, "2025-03.*2026-03"),
        (dashboard.search_current, "2026-05.*2026-06"),
    ],
)
def test_search_prunes_month_partitions_and_pushes_down_price_filter(
    spark, built, job, months
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = executed_plan(job(spark, str(built[0]), sort_by=["price"], stored=True))
    assert re.search(
        rf"PartitionFilters: \[[^]]*{months}[^]]*\], PushedFilters: .*LessThanOrEqual\(valor_minimo",
        plan,
    )
    assert not re.search("Join|Normalizer|Python", plan)


def test_panels_apply_selections_without_modifying_warehouse(spark, built, tmp_path):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in built[0].rglob("*")}

    mtimes_before = get_file_mtimes()
    history_options = {"history_orders": ["date"], "history_limit": 3}
    selections = dashboard.Panels(
        CurrentFilters(states=["SP"]), ["weight"], 2, buyer="nobody", **history_options
    )
    panels_df = dashboard.answer_panels(
        spark, str(built[0]), str(tmp_path), selections
    ).filter(F.col("row_no").isNotNull())
    assert (
        collect_sorted_tuples(panels_df, "panel", "section")
        == [("search_current", "weight")] * 2 + [("search_history", "date")] * 3
    )
    assert (
        collect_sorted_tuples(Outputs(spark, tmp_path, "csv").read("open_lots"), "uf")
        == [("SP",)] * 2
    )
    assert get_file_mtimes() == mtimes_before
