"""Tests for audits and market metrics against hand-computed results, covering ties, nulls and edge cases."""

import datetime
import json

import pytest

from lotlens.plans import audits, lots, market
from tests.helpers import write_data_folder, collect_sorted_tuples

A, B, C = "1111111", "2222222", "3333333"
LOT_TEXT = "0001.000001-1 0001.213.00000001-1 R$ 5"


def issued(month: int) -> str:
    return f"2026{month:02d}01000000"


def lot(auction, month, lot_number, price=None, contract=None, **overrides):
    row = {"pdf_path": f"{auction}{issued(month)}.pdf", "lote": lot_number}
    return row | {"valor_minimo": price, "contrato": contract, **overrides}


def bid(auction, lot_number, amount, buyer=None, month=9, **overrides):
    row = {
        "source_file_resultado": f"{auction}{issued(month)}.pdf",
        "lote": lot_number,
        "cpf_cnpj_mascarado": buyer,
    }
    return row | {
        "lance": amount,
        "tarifa": amount * 0.06,
        "total": amount * 1.06,
        **overrides,
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *columns, **tables: collect_sorted_tuples(
        job(spark, write_data_folder(tmp_path, **tables)), *columns
    )


def test_revisions_compare_each_version_with_previous_version(run):
    catalog = [
        *[
            lot(A, 2, "same"),
            lot(A, 2, "priced", 9.0),
            lot(A, 2, "priced", 5.0),
            lot(A, 2, "new", 1.0),
        ],
        *[
            lot(A, 1, "same", descricao="other words"),
            lot(A, 1, "priced"),
            lot(A, 1, "gone", 2.0),
        ],
        *[lot(B, 3, "only version", 1.0), lot("", 4, "no file id", 1.0)],
    ]
    columns = ("issued", "lote", "change_kind", "old_valor_minimo", "new_valor_minimo")
    assert run(audits.catalog_revisions, *columns, catalog_lots=catalog) == [
        (issued(2), "gone", "omitted", 2.0, None),
        (issued(2), "new", "added", None, 1.0),
        (issued(2), "priced", "changed", None, 5.0),
    ]


def test_relisted_contract_offers_are_numbered_sequentially_despite_ties(run):
    catalog = [
        *[
            lot(B, 1, "x", 0.0, "k"),
            lot(A, 1, "y", 80.0, "k"),
            lot(C, 2, "z", 99.0, "k"),
            lot(C, 3, "z", 40.0, "k"),
        ],
        *[
            lot(A, 1, "p", 1.0, "one auction"),
            lot(A, 1, "q", 1.0, "one auction"),
            lot(A, 1, "r"),
            lot(B, 1, "r"),
        ],
    ]
    columns = ("offer_no", "auction", "previous_valor_minimo", "reserve_ratio", "sold")
    assert run(
        audits.relisted_contracts,
        *columns,
        catalog_lots=catalog,
        winning_bids=[bid(C, "z", 50.0)] * 2,
    ) == [
        (1, A, None, None, False),
        (2, B, 80.0, 0.0, False),
        (3, C, 0.0, None, True),
    ]


def test_rematches_bids_that_differ_from_latest_catalog_row(run):
    catalog = [
        lot(A, 2, "a", 9.0),
        lot(A, 2, "a", 4.0),
        lot(A, 1, "a", 2.0),
        lot(A, 1, "free", 0.0),
        lot(A, 1, "blank"),
    ]
    bids = [
        *[
            bid(A, "a", 6.0, valor_minimo=2.0),
            bid(A, "a", 6.0, valor_minimo=4.0, descricao="other words"),
        ],
        *[bid(A, "free", 1.0), bid(A, "blank", 1.0), bid(B, "a", 1.0)],
    ]
    columns = (
        "row_no",
        "reason",
        "old_valor_minimo",
        "catalog_row_no",
        "premium_vs_minimo",
    )
    assert run(
        audits.rematch_stale_bids, *columns, catalog_lots=catalog, winning_bids=bids
    ) == [
        (1, "outdated", 2.0, 2, 0.5),
        (3, "unmatched", None, 4, None),
    ]


def test_reconciles_prices_between_latest_catalog_and_listing_rows(run):
    catalog_prices = [
        ("a.1", 2, 10.004),
        ("A1", 1, 7.0),
        ("b", 1, 10.006),
        ("c", 1, 1.0),
        ("d", 1, None),
        ("-", 1, 1.0),
    ]
    catalog = [
        lot(A, month, lot_number, price, "k", history_file_id=A + issued(month))
        for lot_number, month, price in catalog_prices
    ]
    noon = datetime.datetime(2026, 5, 1, 12, tzinfo=datetime.UTC)
    listing_prices = [
        ("a 1", "R$ 10", noon),
        ("a1", "R$ 3", None),
        ("b", "R$ 1", noon),
        ("b", "R$ 10", noon),
        ("c", "?", noon),
    ]
    listings = [
        {
            "numero_do_lote": lot_number,
            "nu_contrato": "K",
            "valor": price,
            "fetched_at": fetched_at,
        }
        for lot_number, price, fetched_at in [*listing_prices, ("e", None, None)]
    ]
    assert run(
        audits.reconcile_listing_prices,
        "lot_key",
        "status",
        current_catalog=catalog,
        listings=listings,
    ) == [
        ("A1", "same"),
        ("B", "differs"),
        ("C", "unreadable"),
        ("D", "catalog_only"),
        ("E", "listing_only"),
    ]


def test_scorecard_counts_one_sale_per_lot(run):
    catalog = [
        lot(A, 1, "a", 10.0),
        lot(A, 1, "b", 10.0),
        lot(A, 1, "c", 0.0),
        lot(A, 1, "d"),
        lot(B, 1, "a"),
    ]
    bids = [
        *[
            bid(A, "a", 20.0, "x"),
            bid(A, "a", 20.0, "tied later"),
            bid(A, "b", 11.0, "outbid"),
            bid(A, "b", 30.0, "X"),
        ],
        *[bid(A, "c", 50.0), bid(A, "not offered", 9.0, "y"), bid(C, "a", 9.0, "y")],
    ]
    assert run(audits.auction_scorecard, catalog_lots=catalog, winning_bids=bids) == [
        (A, 4, 3, 0.75, 20.0, 100.0, 2.5, 2, 0.3),
        (B, 1, 0, 0.0, 0.0, 0.0, None, 0, None),
    ]


def test_bid_validation_reports_every_violation(run):
    def make_bid_with_reserve(lot_number, buyer="x", auction=A, **overrides):
        return bid(
            auction, lot_number, 100.0, buyer, **{"valor_minimo": 100.0} | overrides
        )

    bids = [
        make_bid_with_reserve("a cent off", tarifa=6.01, total=106.02),
        make_bid_with_reserve("fee", tarifa=6.02, total=106.02),
        make_bid_with_reserve("total", total=106.02),
        make_bid_with_reserve("reserve", valor_minimo=100.01),
        make_bid_with_reserve("nameless", None, auction="", valor_minimo=0.0),
        *[
            make_bid_with_reserve("tie", "x"),
            make_bid_with_reserve("tie", "X"),
            make_bid_with_reserve("tie", "y"),
        ],
        *[make_bid_with_reserve("twice", None), make_bid_with_reserve("twice", None)],
    ]
    assert run(audits.validate_bids, winning_bids=bids) == [
        *[(2, "wrong_fee"), (3, "wrong_total"), (4, "under_reserve")],
        *[(5, "no_buyer"), (5, "no_file_id"), (5, "no_reserve")],
        *[(6, "contested"), (7, "contested"), (7, "repeated"), (8, "contested")],
        *[(9, "no_buyer"), (10, "no_buyer"), (10, "repeated")],
    ]


def test_price_trend_compares_only_with_previous_calendar_month(run):
    sales = [
        (1, 0, 1),
        (2, 10, 1),
        (2, 90, 3),
        (2, 5, 0),
        (3, 30, 1),
        (5, 60, 1),
        (6, 1, None),
    ]
    bids = [
        bid(A, "a", 1.0, month=month, total=total, peso_g=grams)
        for month, total, grams in sales
    ]
    assert [row[1:] for row in run(market.monthly_price_trend, winning_bids=bids)] == [
        ("2026-01", 1, 0.0, 0.0, None),
        ("2026-02", 2, 20.0, 25.0, None),
        ("2026-03", 1, 30.0, 30.0, 1.5),
        ("2026-05", 1, 60.0, 60.0, None),
    ]


def test_sale_stats_group_bids_by_their_own_band(run):
    catalog = [
        lot(A, 1, "a", 499.99, peso_g=3.0),
        lot(A, 1, "b", 500.0, peso_g=3.0),
        lot(A, 1, "c"),
    ]
    bids = [
        bid(B, "x", amount, valor_minimo=500.0, peso_g=4.0, total=amount)
        for amount in (500.0, 1500.0)
    ]
    assert run(market.sweet_spots, catalog_lots=catalog, winning_bids=bids) == [
        ("price_band", "R$0-500", 1, 1, 0, 0.0, None, None),
        ("price_band", "R$20k+", 7, 1, 0, 0.0, None, None),
        ("price_band", "R$500-1k", 2, 1, 2, 2.0, 2.0, 250.0),
        ("weight_band", "100g+", 7, 1, 0, 0.0, None, None),
        ("weight_band", "3-5g", 2, 2, 2, 1.0, 2.0, 250.0),
    ]


def test_segments_tied_to_six_decimals_rank_by_name(run):
    segments = [
        ("ANEL PRATA", 2.0000001, 5),
        ("COLAR OURO", 2.0, 5),
        ("MOEDA COBRE", 7.0, 4),
    ]
    bids = [
        bid(A, text, amount, descricao=text, valor_minimo=1.0)
        for text, amount, count in segments
        for _ in range(count)
    ]
    catalog = [{"descricao": "ANEL"}, {"descricao": "COLAR", "valor_minimo": 0.0}]
    columns = ("chart", "segment_rank", "segment", "lots")
    assert run(
        market.top_segments, *columns, winning_bids=bids, current_catalog=catalog
    ) == [
        *[
            ("material_ratio", 1, "ouro", 5),
            ("material_ratio", 2, "prata", 5),
            ("state_ratio", 1, "NA", 3),
        ],
        *[("type_offer", 1, "colar", 1), ("type_offer", 2, "anel", 1)],
        *[("type_ratio", 1, "anel", 5), ("type_ratio", 2, "colar", 5)],
    ]


def test_outlier_total_affects_only_comparable_lots(run):
    sales = [(1.0, 1e24), (1.05, 2.1), (10.0, 30.0), (10.5, 52.5), (50.0, 1e300)]
    bids = [bid(A, "a", 1.0, peso_g=grams, total=total) for grams, total in sales]
    catalog = [{"peso_g": grams} for grams in (1.0, 10.0, 50.0, 99.0)]
    columns = ("row_no", "comparables", "avg_total_per_g")
    actual = run(
        lots.comparable_sales, *columns, winning_bids=bids, current_catalog=catalog
    )
    assert actual == [
        (1, 2, pytest.approx(5e23)),
        (2, 2, 4.0),
        (3, 1, pytest.approx(2e298)),
        (4, 0, None),
    ]


def test_collection_audit_reports_furthest_stage_per_file(run):
    def make_page(auction, month, text, error=None, folder="resultados"):
        return {
            "path": f"{folder}/{auction}{issued(month)}.pdf",
            "page": 1,
            "text": text,
            "error": error,
        }

    report_text = "CPF/CNPJ: 1\n0001.000001-1 1 2 3"
    pages = [
        make_page(A, 1, LOT_TEXT),
        make_page(A, 2, report_text),
        make_page(B, 1, None, "torn"),
        make_page(B, 2, ""),
    ]
    pages.append(make_page(B, 8, LOT_TEXT, folder="ativos"))
    attempts = [
        (B, 2, True, None),
        (B, 3, False, "SP"),
        (B, 3, True, None),
        (B, 4, False, None),
        ("", 1, True, "SP"),
    ]
    log = [
        {"file_id": auction + issued(month), "download_ok": ok, "uf": uf}
        for auction, month, ok, uf in attempts
    ]
    payload = {
        "path": "saved.json",
        "body": json.dumps({"arquivosPublicados": [{"nome": B + issued(5)}]}),
    }
    tables = {
        "catalog_lots": [lot(A, 1, "a")] * 2 + [lot(C, 1, "a")],
        "winning_bids": [bid("4444444", "a", 1.0)],
    }
    actual = run(
        audits.audit_collection,
        document_pages=pages,
        download_log=log,
        result_payloads=[payload],
        **tables,
    )
    assert [(row[0][0], int(row[0][11:13]), *row[2:]) for row in actual] == [
        ("1", 1, False, False, 3, 0, "loaded", "complete"),
        ("1", 2, False, False, 0, 1, "extractable", "complete"),
        ("2", 1, False, False, 0, 0, "unreadable", "empty"),
        ("2", 2, True, False, 0, 0, "no_rows", "empty"),
        ("2", 3, True, True, 0, 0, "downloaded", "empty"),
        ("2", 4, True, False, 0, 0, "download_failed", "empty"),
        ("2", 5, True, False, 0, 0, "announced", "empty"),
        ("3", 1, False, False, 1, 0, "loaded", "no_results"),
        ("4", 9, False, False, 0, 1, "loaded", "no_catalog"),
    ]


def test_collection_audit_runs_without_index(run):
    assert run(audits.audit_collection, catalog_lots=[lot(A, 1, "a")]) == [
        (A + issued(1), A, False, False, 1, 0, "loaded", "no_results")
    ]
