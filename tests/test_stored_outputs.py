"""Tests for the outputs that jobs persist in addition to the DataFrame they return."""

import shutil
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotlens.operators.classification import KEYWORD_FLAGS
from lotlens.plans import audits, collection, dashboard, documents, reports
from lotlens.sources.outputs import Outputs
from lotlens.streaming import jobs
from tests.helpers import (
    assert_same_rows,
    settings,
    run_sql_spec,
    collect_sorted_tuples,
)


@pytest.fixture
def folder(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture
def stored(spark, tmp_path):
    return Outputs(spark, tmp_path / "out")


def rewrite_table(table_dir, rows, files):
    """Overwrite the table with `rows`, split across `files` new Parquet files."""
    table_dir.mkdir(exist_ok=True)
    for old_file in table_dir.iterdir():
        old_file.unlink()
    for part in range(files):
        pq.write_table(rows[part::files], table_dir / f"{uuid.uuid4()}.parquet")


def test_parsed_lots_are_stored_with_source_file_raw_text_and_flags(
    spark, folder, stored
):
    documents.parse_catalogs(spark, folder, stored.folder)
    lots_df = stored.read("catalog_lots")
    assert {"tipo_lote", "teor_detectado", *KEYWORD_FLAGS} <= set(lots_df.columns)
    assert all(
        lot.path.endswith(f"/{lot.source_file}") and lot.contrato in lot.raw_text
        for lot in lots_df.collect()
    )


def test_stored_lots_match_summary_after_repeated_ingestion(spark, folder, stored):
    for _ in range(2):
        summary_df = documents.ingest_catalogs(spark, folder, stored.folder)
    lots_by_file = stored.read("current_catalog_lots").groupBy(
        "history_file_id", "history_file_type", "history_pdf_path"
    )
    files_with_lots_df = summary_df.where(F.col("lot_rows") > 0)
    assert collect_sorted_tuples(lots_by_file.count()) == collect_sorted_tuples(
        files_with_lots_df, "file_id", "tipo", "path", "lot_rows"
    )


def test_document_inventory_stores_file_counts_by_type(spark, folder, stored):
    type_counts = Counter(
        row.detected_type
        for row in documents.document_inventory(spark, folder, stored.folder).collect()
    )
    assert (
        dict(collect_sorted_tuples(stored.read("files_per_type"), "label", "frequency"))
        == type_counts
    )


def test_result_analysis_stores_buyers_and_counts(spark, folder, stored):
    bids = documents.analyze_results(spark, folder, stored.folder).toPandas()
    assert stored.read("buyer_summary").toPandas().share.sum() == pytest.approx(1)
    assert dict(collect_sorted_tuples(stored.read("counts"))) == {
        "lots": stored.read("result_catalog_lots").count(),
        "bids": len(bids),
        "matched_bids": bids.catalog_path.count(),
        "buyers": bids.cpf_cnpj_mascarado.nunique(),
    }


def test_union_of_visible_and_catalog_only_equals_merged_result(spark, folder, stored):
    merged_df = reports.listing_visibility(spark, folder, stored.folder)
    visible_df = stored.read("visible")
    catalog_only_df = stored.read("catalog_only")
    assert collect_sorted_tuples(
        visible_df.union(catalog_only_df), *merged_df.columns
    ) == collect_sorted_tuples(merged_df)
    assert (
        0
        < visible_df.count()
        == merged_df.where(F.col("listing_row_no").isNotNull()).count()
    )


def test_every_bid_is_valid_or_quarantined(spark, folder, stored):
    invalid_row_numbers = {
        row.row_no
        for row in audits.validate_bids(spark, folder, stored.folder).collect()
    }
    row_numbers = pq.read_table(f"{folder}/winning_bids.parquet")["row_no"].to_pylist()
    expected = [
        (row_no, "quarantine" if row_no in invalid_row_numbers else "sound")
        for row_no in sorted(row_numbers)
    ]
    assert (
        invalid_row_numbers
        and collect_sorted_tuples(stored.read("checked_bids"), "row_no", "verdict")
        == expected
    )


def test_index_listing_files_stores_canonical_files(spark, folder, stored):
    collection.index_listing_files(spark, folder, stored.folder)
    assert_same_rows(
        stored.read("unique_files"), run_sql_spec("canonical_files", folder)
    )


def test_harvest_output_includes_downloaded_files_and_flags_invalid_payloads(
    spark, test_data, stored
):
    folder = str(test_data / "sf0.01")
    pending_df = collection.harvest_result_files(spark, folder, stored.folder)
    assert stored.read("mentioned_files").count() > pending_df.count()
    payloads = run_sql_spec("named_payloads", folder).to_pylist()
    expected = {
        row["payload_path"]: "invalid" if row["parsed"] is None else "read"
        for row in payloads
    }
    assert (
        dict(
            collect_sorted_tuples(
                stored.read("payload_status"), "payload_path", "status"
            )
        )
        == expected
    )


def test_search_results_are_exported_as_csv(spark, folder, stored):
    result_df = dashboard.search_current(
        spark, folder, stored.folder, sort_by=["price"], limit=3
    )
    assert collect_sorted_tuples(result_df, "lot_rank") == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(
        Outputs(spark, stored.folder, "csv").read("open_lots", result_df.schema)
    ) == collect_sorted_tuples(result_df)


def test_replay_uses_multiple_batches_and_is_idempotent(spark, folder, tmp_path):
    for _ in range(2):
        totals_df = jobs.stream_buyer_totals(spark, folder, str(tmp_path), batches=4)
    assert (
        len(list((tmp_path / "buyer_totals" / "checkpoint" / "commits").glob("[0-9]")))
        == 4
    )
    assert_same_rows(totals_df, run_sql_spec("stream_buyer_totals", folder))


@pytest.mark.parametrize(("given", "expected"), [(None, 11), (3, 3)])
def test_state_partitions_use_argument_or_default_to_session_conf(
    spark, folder, tmp_path, given, expected
):
    with settings(spark, {"spark.sql.shuffle.partitions": 11}):
        windows_df = jobs.stream_listing_activity(
            spark, folder, str(tmp_path), batches=1, state_partitions=given
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "11"
    partition_dirs = (
        tmp_path / "listing_activity" / "checkpoint" / "state" / "0"
    ).glob("[0-9]*")
    assert len(list(partition_dirs)) == expected
    assert_same_rows(windows_df, run_sql_spec("stream_listing_activity", folder))


@pytest.mark.parametrize(
    ("job", "growing"),
    [
        (jobs.stream_result_pages, ["document_pages"]),
        (jobs.stream_latest_lots, ["catalog_lots"]),
        (jobs.stream_buyer_totals, ["winning_bids"]),
        (jobs.stream_sale_status, ["catalog_lots", "winning_bids"]),
        (jobs.stream_bargain_alerts, ["listings"]),
        (jobs.stream_listing_activity, ["listings"]),
    ],
)
def test_resumed_replay_ingests_new_rows(
    spark, test_data, stored, tmp_path, job, growing
):
    """Append three files with a quarter of the rows each, then overwrite the table with the full dataset."""
    source_dir = test_data / "sf0.01"
    if "winning_bids" not in growing:
        shutil.copy(source_dir / "winning_bids.parquet", tmp_path)
    for part in range(4):
        for name in growing:
            rows = pq.read_table(source_dir / f"{name}.parquet")
            table_dir = tmp_path / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            if part < 3:
                pq.write_table(rows[part::4], table_dir / f"{part}.parquet")
            else:
                rewrite_table(table_dir, rows, files=3)
        result_df = job(
            spark, str(tmp_path), stored.folder, batches=1, state_partitions=2
        )
        assert_same_rows(result_df, run_sql_spec(job.__name__, tmp_path))


def test_late_arriving_table_is_ingested_after_interrupted_landing_write(
    spark, folder, stored, tmp_path
):
    assert jobs.stream_listing_activity(
        spark, str(tmp_path), stored.folder, state_partitions=2
    ).isEmpty()
    incomplete_dir = (
        tmp_path / "out" / "listing_activity" / "landing" / "listings" / "000001"
    )
    incomplete_dir.mkdir()
    for target_dir in (tmp_path, incomplete_dir):
        shutil.copy(f"{folder}/listings.parquet", target_dir)
    windows_df = jobs.stream_listing_activity(spark, str(tmp_path), stored.folder)
    assert_same_rows(windows_df, run_sql_spec("stream_listing_activity", folder))


@pytest.mark.parametrize("files", [1, 2, 3])
def test_source_table_rewrite_leaves_no_duplicate_or_stale_rows(
    spark, folder, stored, tmp_path, files
):
    rows = pq.read_table(f"{folder}/listings.parquet")
    for snapshot, expected_restarts in [(rows, 0), (rows, 0), (rows[5:], 1), (rows, 1)]:
        rewrite_table(tmp_path / "listings.parquet", snapshot, files)
        windows_df = jobs.stream_listing_activity(
            spark, str(tmp_path), stored.folder, batches=1, state_partitions=1
        )
        assert_same_rows(windows_df, run_sql_spec("stream_listing_activity", tmp_path))
        assert (
            len(list((tmp_path / "out" / "listing_activity").glob("restart-*")))
            == expected_restarts
        )
