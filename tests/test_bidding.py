"""Tests for price histories and bid plans against hand-computed results for synthetic lots."""

import datetime

import pytest
from pyspark.sql import functions as F

from lotlens.operators.valuation import Pricing
from lotlens.plans import bidding
from lotlens.scale import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING
from tests.helpers import write_data_folder, settings, collect_sorted_tuples


@pytest.mark.parametrize("task_rows", [DEFAULT_TASK_ROWS, 1])
def test_periods_are_ordered_by_fetch_time_and_reverted_price_starts_new_period(
    spark, tmp_path, task_rows
):
    def make_listing(day, price, lot_number="1-a", contract="c"):
        fetched_at = day and datetime.datetime(2026, 5, day, tzinfo=datetime.UTC)
        return {
            "numero_do_lote": lot_number,
            "nu_contrato": contract,
            "valor": f"R$ {price}",
            "fetched_at": fetched_at,
        }

    ignored_listings = [
        make_listing(2, "?"),
        make_listing(None, 7),
        make_listing(2, 7, contract="-"),
        make_listing(2, 7, lot_number=None),
        make_listing(5, 99),
    ]
    listings = [
        *ignored_listings,
        make_listing(9, 10),
        make_listing(3, 10, "1A"),
        make_listing(5, 0),
        make_listing(1, 10),
        make_listing(7, 20),
        make_listing(4, 5, "2"),
    ]
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        history_df = bidding.listing_price_history(
            spark, write_data_folder(tmp_path, listings=listings)
        )
    history_days_df = history_df.withColumns(
        {name: F.day(name) for name in ("valid_from", "last_seen", "valid_to")}
    )
    assert collect_sorted_tuples(history_days_df) == [
        ("1A", "C", 1, 10.0, 1, 3, 5, 2, None),
        ("1A", "C", 2, 0.0, 5, 5, 7, 1, 0.0),
        ("1A", "C", 3, 20.0, 7, 7, 9, 1, None),
        ("1A", "C", 4, 10.0, 9, 9, None, 1, 0.5),
        ("2", "C", 1, 5.0, 4, 4, None, 1, None),
    ]


def test_selects_best_markup_per_lot_and_ranks_bids_by_return(spark, tmp_path):
    def make_catalog_row(lot_number, reserve, description="OURO 900", file_id="2"):
        return {
            "lote": lot_number,
            "descricao": description,
            "valor_minimo": reserve,
            "peso_g": 10.0,
            "history_file_id": file_id,
        }

    catalog = [
        make_catalog_row("dear", 300.0),
        make_catalog_row("cheap", 100.0),
        make_catalog_row("cheap", 1.0, file_id="1"),
        make_catalog_row("tied", 180.0),
        make_catalog_row("loss", 600.0),
        make_catalog_row("never sold", 1.0, "OURO 800"),
        make_catalog_row("free", 0.0),
        make_catalog_row("silver", 1.0, "PRATA"),
        make_catalog_row("ended", 1.0, file_id="3"),
    ]
    end_dates = {"1": "2026-07-01", "2": "2026-07-01", "3": "2026-06-30"}
    listings = [
        {"catalogo": file_id, "source_data_fim": end_date, "numero_do_lote": "other"}
        for file_id, end_date in end_dates.items()
    ]
    # Bidding the reserve price wins half of the historical lots; bidding twice the reserve wins all of them.
    bids = [
        {"descricao": "OURO 900", "valor_minimo": 10.0, "lance": amount}
        for amount in (10.0, 20.0)
    ]
    data_dir = write_data_folder(
        tmp_path, current_catalog=catalog, listings=listings, winning_bids=bids
    )
    pricing = Pricing(spot_24k=90, fee_rate=0.5)
    bid_plan_df = bidding.plan_bids(
        spark, data_dir, datetime.date(2026, 7, 1), pricing, markups=[1, 0]
    )
    assert collect_sorted_tuples(
        bid_plan_df,
        "row_no",
        "decision",
        "bid_markup",
        "cost",
        "expected_gain",
        "plan_rank",
        "running_cost",
    ) == [
        (1, "bid", 0.0, 450.0, 180.0, 3, 1020.0),
        (2, "bid", 1.0, 300.0, 510.0, 1, 300.0),
        (4, "bid", 0.0, 270.0, 270.0, 2, 570.0),
        *[(row_no, "pass", *[None] * 5) for row_no in (5, 6)],
        *[(row_no, "unvalued", *[None] * 5) for row_no in (7, 8)],
    ]


@pytest.mark.parametrize("job", [bidding.listing_price_history, bidding.plan_bids])
def test_returns_no_rows_without_inputs(spark, tmp_path, job):
    assert job(spark, str(tmp_path)).isEmpty()
