"""Tests that every job expressible in SQL returns exactly the same rows as its SQL spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from lotlens import specifications
from lotlens.cli import discover_jobs
from lotlens.plans import documents
from lotlens.scale import TASK_ROWS_SETTING
from tests.helpers import assert_same_rows, settings, run_sql_spec

JOBS = discover_jobs()
JOBS_WITH_SQL_SPEC = sorted(JOBS.keys() & specifications.names())


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_spec(spark, test_data, name):
    data_dir = str(test_data / "sf0.01")
    expected = run_sql_spec(name, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, data_dir), expected)


def test_jobs_match_sql_specs_with_nulls_and_duplicates(spark, test_data):
    data_dir = test_data / "odd"
    if not data_dir.exists():
        pytest.skip("TEST_DATA_DIR has no folder odd")

    def get_failure_message(name: str) -> str | None:
        try:
            assert_same_rows(
                JOBS[name](spark, str(data_dir)), run_sql_spec(name, data_dir)
            )
        except AssertionError as error:
            return f"{name}: {error}"
        return None

    with ThreadPoolExecutor(4) as pool:
        assert (
            list(filter(None, pool.map(get_failure_message, JOBS_WITH_SQL_SPEC))) == []
        )


@pytest.mark.parametrize(
    "name",
    [
        "analyze_catalog",
        "auction_scorecard",
        "build_buyers",
        "build_historical_lots",
        "buyer_concentration",
        "comparable_sales",
        "expected_bid_backtest",
        "listing_price_history",
        "market_summary",
        "opportunity_report",
        "plan_bids",
        "premium_by_segment",
        "profile_snapshot_fields",
        "relisted_contracts",
    ],
)
def test_job_matches_sql_spec_with_split_groups_and_auto_broadcast_disabled(
    spark, test_data, name
):
    large_scale_conf = {
        TASK_ROWS_SETTING: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    data_dir = str(test_data / "sf0.01")
    with settings(spark, large_scale_conf):
        assert_same_rows(JOBS[name](spark, data_dir), run_sql_spec(name, data_dir))


def test_ingest_catalogs_matches_sql_spec_and_sets_detail_only_on_errors(
    spark, test_data
):
    data_dir = str(test_data / "sf0.01")
    summary_df = documents.ingest_catalogs(spark, data_dir)
    assert_same_rows(
        summary_df.drop("detail"), run_sql_spec("manifest_statuses", data_dir)
    )
    assert summary_df.filter(
        (F.col("status") == "error") != F.col("detail").isNotNull()
    ).isEmpty()


def test_extraction_audit_matches_sql_spec_and_sets_error_only_on_failures(
    spark, test_data
):
    data_dir = str(test_data / "sf0.01")
    audit_df = documents.audit_extraction(spark, data_dir)
    assert_same_rows(
        audit_df.drop("error"), run_sql_spec("extraction_counts", data_dir)
    )
    assert audit_df.filter(
        (F.col("catalog_failed") | F.col("result_failed")) != F.col("error").isNotNull()
    ).isEmpty()
