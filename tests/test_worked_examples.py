"""Tests of market and buyer metrics against hand-calculated values for a synthetic dataset of six bids."""

import json

import pytest

from lotlens.plans import audits, buyers, cleaning, documents, lots, market, warehouse
from lotlens.schemas import BUYER
from tests.helpers import write_data_folder, parse_date, collect_sorted_tuples

JANUARY = "111111120260110000000"
FEBRUARY = "333333320260210000000"
RING = "ANEL DE OURO 750"
NECKLACE = "COLAR DE PRATA COM PÉROLA"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write sample data with bid-to-reserve ratios of 1 and 2 in January, and 3, 3, 1 and null in February."""
    bid_columns = (
        "source_file_resultado",
        "lote",
        BUYER,
        "descricao",
        "valor_minimo",
        "lance",
        "total",
        "peso_g",
    )
    bids = [
        (JANUARY, "a", "A", RING, 100.0, 100.0, 110.0, 1.0),
        (JANUARY, "b", "1/2", RING, 100.0, 200.0, 220.0, 4.0),
        (FEBRUARY, "a", "A", NECKLACE, 50.0, 150.0, 160.0, 2.0),
        (FEBRUARY, "a", "A", NECKLACE, 50.0, 150.0, 160.0, 2.0),
        (FEBRUARY, "b", None, RING, 200.0, 200.0, 210.0, 0.0),
        (FEBRUARY, "c", "a", None, 0.0, 200.0, 200.0, 10.0),
    ]
    offers = [
        (RING, 30.0, 3.0),
        (RING, 60.0, 2.0),
        (RING, 9.0, 0.0),
        ("COLAR DE PLATINA", None, None),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("market"),
        winning_bids=[dict(zip(bid_columns, bid)) for bid in bids],
        current_catalog=[
            dict(zip(("descricao", "valor_minimo", "peso_g"), offer))
            for offer in offers
        ],
        download_log=[{"file_id": JANUARY, "uf": "SP"}],
    )


def assert_rows_approx_equal(actual, *expected):
    assert actual == [pytest.approx(row) for row in expected]


def test_buyer_profiles(spark, folder):
    profiles_df = warehouse.build_buyers(spark, folder)
    profile_columns = [
        BUYER,
        "lotes",
        "lance_total",
        "total_com_tarifa",
        "ratio_medio",
        "total_por_g_mediano",
        "share",
    ]
    assert_rows_approx_equal(
        collect_sorted_tuples(profiles_df, *profile_columns),
        (None, 1, 200, 210, 1, None, 0.2),
        ("1/2", 1, 200, 220, 2, 55, 0.2),
        ("A", 3, 400, 430, 7 / 3, 80, 0.4),
        ("a", 1, 200, 200, None, 20, 0.2),
    )
    assert collect_sorted_tuples(
        profiles_df,
        BUYER,
        "estados",
        "tipos",
        "materiais",
        "primeira_data",
        "ultima_data",
    )[2:] == [
        (
            "A",
            "SP",
            "colar, anel",
            "prata, ouro",
            parse_date("2026-01-10"),
            parse_date("2026-02-10"),
        ),
        ("a", "", "outro", "outro", parse_date("2026-02-10"), parse_date("2026-02-10")),
    ]


def test_buyer_rankings(spark, folder):
    ranked_buyers = collect_sorted_tuples(
        buyers.buyer_concentration(spark, folder),
        "buyer_rank",
        BUYER,
        "cumulative_share",
    )
    assert_rows_approx_equal(
        ranked_buyers, (1, "A", 0.4), (2, "1/2", 0.6), (3, "a", 0.8), (4, None, 1)
    )
    premium_ranking_df = buyers.top_buyers(spark, folder, ["premium_medio"])
    assert_rows_approx_equal(
        collect_sorted_tuples(
            premium_ranking_df, "buyer_rank", BUYER, "buyer_kind", "premium_medio"
        ),
        (1, "A", "CPF", 4 / 3),
        (2, "1/2", "CNPJ", 1),
        (3, None, "CPF", 0),
        (4, "a", "CPF", None),
    )
    assert_rows_approx_equal(
        collect_sorted_tuples(buyers.top_buyer_share(spark, folder, limit=3)),
        (3, 0.8, 3, 1, 1),
    )


def test_metrics_by_state_gems_and_material(spark, folder):
    assert_rows_approx_equal(
        collect_sorted_tuples(market.geography(spark, folder)),
        ("NA", 3, 700, 80, 7 / 3, 2),
        ("SP", 2, 300, 82.5, 1.5, 2),
    )
    assert_rows_approx_equal(
        collect_sorted_tuples(market.gem_value(spark, folder)),
        ("com gemas", 2, 25, 80, 3),
        ("sem gemas", 4, 25, 55, 4 / 3),
    )
    value_by_material_df = (
        market.current_value_by_segment(spark, folder)
        .filter("dimension = 'material'")
        .drop("dimension")
    )
    assert_rows_approx_equal(
        collect_sorted_tuples(value_by_material_df),
        ("ouro", 3, 99, 20, 0.005),
        ("platina", 1, None, None, None),
    )


def test_expected_bids_and_backtest(spark, folder):
    bid_estimates = collect_sorted_tuples(lots.expected_bids(spark, folder))
    assert_rows_approx_equal(
        bid_estimates[::3], (1, 1, 1, 1, 1, 30), (4, 1.5, 3, 3, 2.5, None)
    )
    monthly_backtest = collect_sorted_tuples(
        market.expected_bid_backtest(spark, folder)
    )
    assert_rows_approx_equal(
        monthly_backtest,
        ("2026-01", 2, 1.5, 1.5, 0.5, 0.5),
        ("2026-02", 3, 1.5, 7 / 3, 3.5 / 3, 1 / 3),
    )


def test_catalog_joins_only_bids_from_same_auction(spark, tmp_path):
    first_lot = "0001.000001-1"
    second_lot = "0001.000002-2"
    contract = "0001.213.00000001-1"
    text_by_file_id = {
        JANUARY: f"{first_lot} {contract} R$ 100,00\n{second_lot} {contract} R$ 50,00",
        "111111120260120000000": f"CPF/CNPJ: 1\n{first_lot} 150,00 9,00 159,00\nCPF/CNPJ: 2\n{first_lot} 200,00 12,00 212,00",
        FEBRUARY: f"CPF/CNPJ: 3\n{second_lot} 60,00 3,60 63,60",
    }
    pages = [
        {"path": f"{file_id}.pdf", "page": 1, "text": text}
        for file_id, text in text_by_file_id.items()
    ]
    merged_df = documents.merge_catalog_results(
        spark, write_data_folder(tmp_path, document_pages=pages)
    )
    assert collect_sorted_tuples(
        merged_df, "catalog_seq", "result_seq", BUYER, "vendido", "agio_vs_minimo"
    ) == [
        (1, 1, "1", True, 0.5),
        (1, 2, "2", True, 1.0),
        (2, None, None, False, None),
    ]


def test_links_files_by_stem_and_auction_code(spark, tmp_path):
    same_stem_id = "333333320260301000000"
    unlinked_id = "444444420260301000000"
    auction = {
        "coLeilao": 1,
        "dtInicio": "2026-01-10",
        "arquivosPublicados": [{"nome": JANUARY}, {"nome": FEBRUARY}],
    }
    payloads = [{"path": "saved.json", "body": json.dumps(auction)}]
    catalogs = [{"pdf_path": name} for name in (same_stem_id, unlinked_id, "no id")]
    linked_df = cleaning.link_auction_files(
        spark,
        write_data_folder(tmp_path, result_payloads=payloads, catalog_lots=catalogs),
    )
    expected_linked_rows = [
        (name, JANUARY, 3, 2, 1) for name in (JANUARY, FEBRUARY, same_stem_id)
    ]
    assert collect_sorted_tuples(linked_df) == [
        *expected_linked_rows,
        (unlinked_id, unlinked_id, 1, 1, 0),
    ]


def test_traces_piece_across_contract_correction(spark, tmp_path):
    offers = [
        (JANUARY, "a", "typo"),
        (JANUARY, "a", "c"),
        (FEBRUARY, "z", "c"),
        (FEBRUARY, "a", ""),
        ("none", "a", ""),
    ]
    catalogs = [dict(zip(("pdf_path", "lote", "contrato"), offer)) for offer in offers]
    traced_df = audits.trace_pieces(
        spark, write_data_folder(tmp_path, catalog_lots=catalogs)
    )
    assert collect_sorted_tuples(traced_df) == [
        (1, 1, 2, 2),
        (2, 1, 2, 2),
        (3, 1, 2, 2),
        (4, 4, 1, 0),
        (5, 5, 0, 0),
    ]
