"""Tests for lot-level classification, pricing, scoring and filtering."""

import pytest
from pyspark.sql import functions as F

from lotlens.operators.browsing import CurrentFilters, HistoryFilters
from lotlens.operators.classification import (
    LABEL_COLUMNS,
    assign_bands,
    classify,
    flag_keywords,
    label_missing_bands,
    with_features,
)
from lotlens.operators.key_discovery import discover_join_keys
from lotlens.operators.listings import listing_visibility
from lotlens.operators.market import premium_bands, strategy_backtest
from lotlens.operators.screening import Criteria, screen_by_profiles
from lotlens.operators.valuation import appraise, bid_metrics, score_opportunities
from lotlens.plans import reports
from lotlens.plans.lots import with_comparables
from lotlens.sources.outputs import Outputs
from tests.helpers import write_data_folder, make_df, table, collect_sorted_tuples


def catalog(spark, *lots):
    fields = ("descricao", "valor_minimo", "peso_g", "lote", "contrato")
    return table(spark, "current_catalog", *[dict(zip(fields, lot)) for lot in lots])


def collect_in_row_order(df, *columns):
    return [row[1:] for row in collect_sorted_tuples(df, "row_no", *columns)]


def test_detects_lot_type_and_fineness(spark):
    cases = {
        "UMA MOEDA DE 1915, OURO 986": ("moeda", 0.986),
        "relógio e barra, ouro 800 e OURO\xa0999,9": ("barra", 0.9999),
        "RELOGIO, OURO , 917": ("relogio", 0.917),
        "RELO\u0301GIO, OURO, 999": ("joia", None),
        "OURO 750": ("joia", None),
        None: ("joia", None),
    }
    flagged_df = flag_keywords(catalog(spark, *zip(cases)))
    assert collect_in_row_order(flagged_df, "tipo_lote", "teor_detectado") == list(
        cases.values()
    )


def test_classifies_lots_by_description(spark):
    cases = {
        "PULSEIRA DE COURO": (
            "ouro",
            "ouro sem teor",
            "pulseira",
            "sem gemas",
            "sem defeito",
        ),
        "DOIS ANÉIS, liga 18k, amassados": (
            "outro",
            "750 / 18k",
            "outro",
            "sem gemas",
            "com defeito",
        ),
        "PRATA 900 COM PÉROLA": ("prata", "sem ouro", "outro", "perola", "sem defeito"),
        "OURO 750, PESO LOTE: 900,00G": (
            "ouro",
            "900",
            "outro",
            "sem gemas",
            "sem defeito",
        ),
        "LINGOTE, OURO 9999/1000": (
            "ouro",
            "999 / 24k",
            "lingote",
            "sem gemas",
            "sem defeito",
        ),
        "OURO BAIXO750 Ø585 416_ PAR": (
            "ouro baixo",
            "ouro baixo sem teor",
            "outro",
            "sem gemas",
            "sem defeito",
        ),
        "par de alianc\u0327as, pingente, anel rodinado, pedra, brilhante": (
            "ouro rodinado",
            "sem ouro",
            "anel, pendente, alianca",
            "diamante, pedra",
            "sem defeito",
        ),
        None: ("outro", "sem ouro", "outro", "sem gemas", "sem defeito"),
    }
    assert collect_in_row_order(
        classify(catalog(spark, *zip(cases))), *LABEL_COLUMNS
    ) == list(cases.values())


def test_assigns_boundary_values_to_higher_band_and_nulls_to_top_band(spark):
    lots_df = label_missing_bands(
        assign_bands(
            catalog(spark, ("", 499.99, 3.0), ("", 500.0, 100.0), ("", None, None))
        )
    )
    assert collect_in_row_order(
        lots_df, "price_band", "weight_band", "price_label", "weight_label"
    ) == [
        ("R$0-500", "3-5g", "R$0-500", "3-5g"),
        ("R$500-1k", "100g+", "R$500-1k", "100g+"),
        ("R$20k+", "100g+", "sem preco", "sem peso"),
    ]


def test_appraise_computes_prices_and_scores(spark):
    lots_df = appraise(
        catalog(
            spark,
            ("MOEDA OURO 986", 1000.0, 10.0),
            ("MOEDA OURO 986", 1000.0, 0.0),
            ("RELOGIO", None),
        )
    )
    assert collect_in_row_order(
        lots_df, "custo_objetivo_por_g_fino", "spread_objetivo_vs_spot", "score_basico"
    ) == [
        pytest.approx((112.880325, 0.845157, 7.0), rel=1e-6),
        (None, None, 4.0),
        (None, None, 0.0),
    ]


def test_bid_metrics_preserve_existing_values(spark):
    bids_df = make_df(
        spark,
        [(200.0, 12.0, 100.0, 4.0, 0.25)],
        "lance double, tarifa double, valor_minimo double, peso_g double, premium_vs_minimo double",
    )
    assert collect_sorted_tuples(
        bid_metrics(bids_df), "total", "total_por_g", "ratio"
    ) == [(212.0, 53.0, 1.25)]


def test_premiums_are_not_rounded_and_nulls_fall_in_top_band(spark):
    amounts = [(1050.0, 1000.0), (1200.0, 1000.0), (10.0, 0.0)]
    bids_df = bid_metrics(
        table(
            spark,
            "winning_bids",
            *[{"lance": bid, "valor_minimo": reserve} for bid, reserve in amounts]
        )
    )
    assert collect_sorted_tuples(premium_bands(bids_df), "premium_band") == [
        ("01 <= 10%",),
        ("02 <= 20%",),
        ("05 > 100%",),
    ]
    assert collect_sorted_tuples(strategy_backtest(bids_df, [0.05, 9])) == [
        (0.05, 0, 3, 0.0),
        (9.0, 2, 3, 2 / 3),
    ]


def test_comparable_sales_use_inclusive_bounds_and_tolerate_extreme_outliers(spark):
    sales = [
        (1e-9, 1e6),
        (8.99, 1.0),
        (9.0, 9.0),
        (11.0, 33.0),
        (11.01, 1.0),
        (0.0, 1.0),
        (None, 1.0),
    ]
    bids_df = table(
        spark,
        "winning_bids",
        *[
            {"descricao": "ANEL", "peso_g": grams, "total": total}
            for grams, total in sales
        ]
    )
    lots_df = catalog(
        spark,
        ("ANEL", 1.0, 10.0),
        ("ANEL", 1.0, 50.0),
        ("COLAR", 1.0, 10.0),
        ("ANEL", 1.0, 0.0),
    )
    estimates_df = with_comparables(classify(lots_df), classify(bid_metrics(bids_df)))
    assert collect_in_row_order(estimates_df, "comparables", "estimated_total") == [
        (2, 20.0),
        (0, None),
        (0, None),
        (0, None),
    ]


def test_each_report_criterion_filters_lots(spark):
    lots_df = catalog(
        spark,
        ("MOEDA OURO 986 100%", 1000.0, 10.0, "A", "a"),
        ("ANEL DE PÉROLA", 50.0, None, "B", "b"),
    )
    listing = {
        "numero_do_lote": "A",
        "sg_uf": "sp",
        "no_centralizadora": "Ribeirão",
        "de_local_endereco": "Centro",
    }
    coin_only_criteria = [
        Criteria(contains=["0%", "nada"]),
        Criteria(contains=["moeda", "centro ribeirão"], contains_mode="all"),
        Criteria(not_contains=["pérola", "ribeirao"]),
        Criteria(states=["SP"]),
        Criteria(branches=["RIBEIRÃO"]),
        Criteria(addresses=["cent"]),
        Criteria(min_value=1000, max_value=1000),
        Criteria(min_weight=0),
        Criteria(max_weight=10),
        Criteria(kinds=["moeda"]),
        Criteria(fineness=[0.98605]),
        Criteria(listed=True),
        Criteria(lots=["A"]),
        Criteria(contracts=["a"]),
        Criteria(min_score=7),
        Criteria(min_spread=0),
        Criteria(max_fine_cost=113),
    ]
    profiles = {repr(criteria): criteria for criteria in coin_only_criteria}
    joined_df = listing_visibility(appraise(lots_df), table(spark, "listings", listing))
    screened_df = screen_by_profiles(
        joined_df,
        {**profiles, "all": Criteria(), "unlisted": Criteria(listed=False)},
        "profile",
    )
    expected = [
        *[(name, "A") for name in profiles],
        ("all", "A"),
        ("all", "B"),
        ("unlisted", "B"),
    ]
    assert collect_sorted_tuples(screened_df, "profile", "lote") == sorted(expected)


def test_dashboard_filters_handle_null_numbers_and_wildcards(spark):
    lots_df = catalog(
        spark,
        ("ANEL DE OURO", 100.0, None),
        ("ANEL\\OURO AVARIADO", 100.0, 1.0),
        (None, None, 50.0),
    )
    scored_df = score_opportunities(with_features(lots_df))

    def get_matching_row_nos(filters):
        return [
            row_no
            for (row_no,) in collect_sorted_tuples(
                scored_df.filter(filters.condition()), "row_no"
            )
        ]

    assert get_matching_row_nos(CurrentFilters(min_weight=5, max_per_gram=1)) == [1, 3]
    assert get_matching_row_nos(CurrentFilters(min_value=0)) == [1, 2]
    assert get_matching_row_nos(
        CurrentFilters(text=" an_l%ouro ", defect_statuses=["sem defeito"])
    ) == [1]
    assert get_matching_row_nos(CurrentFilters(excluded_texts=["l\\o", " "])) == [1, 3]
    assert get_matching_row_nos(
        HistoryFilters(min_value=0, max_value=0, max_weight=0)
    ) == [1, 2, 3]
    assert get_matching_row_nos(HistoryFilters(max_value=99)) == [3]


def test_report_without_listings_applies_sort_and_limit(spark, tmp_path):
    lots = [
        {"lote": name, "descricao": "OURO", "peso_g": grams}
        for name, grams in (("a", None), ("b", 1.0), ("c", 2.0))
    ]
    data_dir = write_data_folder(tmp_path, current_catalog=[*lots, {"lote": "d"}])
    store = Outputs(spark, tmp_path / "out")
    report_df = reports.opportunity_report(
        spark, data_dir, store.folder, sort_by="weight", limit=2
    )
    assert collect_sorted_tuples(report_df, "report_rank", "lote") == [
        (1, "c"),
        (2, "b"),
    ]
    summary_columns = (
        "catalog_rows",
        "visible_rows",
        "catalog_only_rows",
        "filtered_rows",
        "sort_by",
        "limit",
    )
    assert collect_sorted_tuples(store.read("summary"), *summary_columns) == [
        (4, 0, 4, 2, "weight", 2)
    ]
    assert store.read("all_ranked").count() == 4
    assert collect_sorted_tuples(
        reports.rank_lots(spark, data_dir, ["unknown"], 1), "sort_by", "lote"
    ) == [("unknown", "a")]


def test_join_key_discovery_picks_leftmost_best_column_and_requires_overlap(spark):
    source_df = make_df(
        spark,
        [("x", "1-a", "1a", 1), ("-", "1-a", "2", 2)],
        "note string, left string, right string, n int",
    )
    target_df = make_df(
        spark, [("1.A", "?"), ("9", None)], "lote string, contrato string"
    )
    candidates_df = discover_join_keys(source_df, target_df, ["lote", "contrato"])
    assert candidates_df.count() == 6
    overlapping_df = candidates_df.filter((F.col("shared_keys") > 0) | F.col("chosen"))
    assert collect_sorted_tuples(overlapping_df) == [
        ("lote", "left", 1, True),
        ("lote", "right", 1, False),
    ]
