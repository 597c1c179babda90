"""Tests for models and approximate aggregations, using brute-force references and held-out auctions."""

import math

import numpy as np
import pandas as pd
import pytest

from lotlens.operators.segments import DIMENSIONS
from lotlens.plans import learning, market
from lotlens.plans.learning import SHARE_COLUMNS, cluster_profiles
from tests.helpers import (
    write_data_folder,
    make_df,
    run_sql_spec,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def folder(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def bids(folder):
    labelled = run_sql_spec("labelled_bids", folder).to_pandas()
    return labelled.assign(
        issued=labelled.source_file_resultado.str.extract(r"(\d{20,})")[0].str[-14:]
    )


@pytest.fixture(scope="module")
def learned(spark, folder, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models"))
    ratio_predictions, sale_predictions = (
        job(spark, folder, model_dir).toPandas()
        for job in (learning.learn_bid_ratio, learning.learn_sale_chance)
    )
    return model_dir, ratio_predictions, sale_predictions


def test_bid_model_beats_median_baseline_on_holdout(learned, bids):
    predictions = learned[1].set_index("row_no").sort_index()
    valid_bids = (
        bids[(bids.valor_minimo > 0) & bids.issued.notna()]
        .set_index("row_no")
        .sort_index()
    )
    train = valid_bids[valid_bids.issued < "20260201"]
    holdout = valid_bids[valid_bids.issued >= "20260201"]
    baseline = (
        sum(
            holdout[name].map(train.groupby(name).ratio.median()).fillna(1.5)
            for name in DIMENSIONS
        )
        / 3
    )
    pd.testing.assert_series_equal(
        predictions.baseline_ratio, baseline, check_names=False, rtol=1e-9
    )
    assert (predictions.predicted_ratio > 0).all()
    assert (predictions.predicted_ratio - holdout.ratio).abs().mean() <= 0.88 * (
        baseline - holdout.ratio
    ).abs().mean()


def test_sale_model_meets_auc_and_calibration_thresholds_on_holdout(learned, folder):
    predictions = learned[2]
    catalog, sales = (
        run_sql_spec(name, folder).to_pandas()
        for name in ("issued_lots", "issued_bids")
    )
    holdout = catalog[
        (catalog.groupby("auction").issued.transform("min") >= "2026")
        & catalog.auction.isin(sales.auction)
    ]
    sold_lots = set(zip(sales.auction, sales.lote))
    expected = {(*lot, lot in sold_lots) for lot in zip(holdout.auction, holdout.lote)}
    assert sorted(
        zip(predictions.auction, predictions.lote, predictions.sold)
    ) == sorted(expected)

    sold_count = predictions.sold.sum()
    auc = (
        predictions.sale_chance.rank()[predictions.sold].mean() - (sold_count + 1) / 2
    ) / (len(predictions) - sold_count)
    assert auc >= 0.65
    assert abs(predictions.sale_chance.mean() - predictions.sold.mean()) <= 0.1


def test_saved_models_score_every_current_lot(spark, learned, folder):
    scored = learning.predict_current_lots(spark, folder, learned[0]).toPandas()
    assert sorted(scored.row_no) == sorted(
        pd.read_parquet(f"{folder}/current_catalog.parquet").row_no
    )
    assert scored.sale_chance.between(0, 1).all() and (scored.predicted_ratio > 0).all()
    assert (scored.predicted_bid.isna() == scored.valor_minimo.isna()).all()


def test_predictions_beat_constant_baseline_on_holdout(spark, bids, tmp_path):
    valid_bids = bids[bids.valor_minimo > 0]
    train = valid_bids[valid_bids.issued < "20260201"]
    holdout = valid_bids[valid_bids.issued >= "20260201"]
    train.to_parquet(tmp_path / "winning_bids.parquet")
    holdout.to_parquet(tmp_path / "current_catalog.parquet")
    scored = (
        learning.predict_current_lots(spark, str(tmp_path))
        .toPandas()
        .merge(holdout, on="row_no")
    )
    baseline_mae = (scored.ratio - scored.ratio.median()).abs().mean()
    assert (scored.predicted_ratio - scored.ratio).abs().mean() <= 0.85 * baseline_mae


def test_bid_model_includes_latest_bids_and_is_robust_to_outliers_and_zero_bids(
    spark, tmp_path
):
    def make_bids(issued, description, *amounts):
        lot = {
            "source_file_resultado": f"1234567{issued}000000.pdf",
            "descricao": description,
            "valor_minimo": 100.0,
        }
        return [lot | {"lance": amount} for amount in amounts]

    history = make_bids("20250101", "ANEL DE PRATA", *[120.0] * 40, 1e7, 0.0)
    history += make_bids("20300101", "MOEDA DE OURO", *[500.0] * 40)
    folder = write_data_folder(
        tmp_path, winning_bids=history, current_catalog=[history[0], history[-1]]
    )
    predicted = collect_sorted_tuples(
        learning.predict_current_lots(spark, folder), "row_no", "predicted_ratio"
    )
    assert predicted == [
        (1, pytest.approx(1.2, rel=0.03)),
        (2, pytest.approx(5, rel=0.03)),
    ]


def test_models_handle_empty_training_data(spark, tmp_path):
    folder = write_data_folder(
        tmp_path,
        current_catalog=[
            {"lote": "a"},
            {"lote": "b", "descricao": "OURO", "peso_g": 0.0},
        ],
    )
    scored = learning.predict_current_lots(spark, folder).toPandas()
    assert (
        list(scored.sale_chance) == [0.5, 0.5]
        and scored.predicted_ratio.between(1, 1.5).all()
    )
    assert (
        learning.fit_ratio_effects(spark, folder).isEmpty()
        and learning.segment_buyers(spark, folder).isEmpty()
    )


def test_ratio_effects_match_reference_median_polish(spark, folder, bids):
    priced = bids[(bids.lance > 0) & (bids.valor_minimo > 0)]
    intercept = np.log(priced.ratio).median()
    residual = np.log(priced.ratio) - intercept
    effects = dict.fromkeys(DIMENSIONS, 0)
    for name in DIMENSIONS * 5:
        step = residual.groupby(priced[name]).median()
        residual, effects[name] = (
            residual - priced[name].map(step),
            effects[name] + step,
        )
    expected = [
        (
            name,
            segment,
            (priced[name] == segment).sum(),
            pytest.approx(math.exp(effect)),
            pytest.approx(math.exp(intercept)),
        )
        for name in sorted(effects)
        for segment, effect in effects[name].items()
    ]
    assert collect_sorted_tuples(learning.fit_ratio_effects(spark, folder)) == expected


def k_means_inertia(points, seed):
    centroids = points.sample(4, random_state=seed)
    for _ in range(20):
        distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        centroids = points.groupby(distances.argmin(axis=1)).mean()
    return distances.min(axis=1).sum()


def test_buyer_segments_converge_with_low_inertia(spark, folder, bids):
    buyers = (
        learning.segment_buyers(spark, folder)
        .toPandas()
        .set_index("cpf_cnpj_mascarado")
        .sort_index()
    )
    described_bids = bids.dropna(subset=["descricao"])
    is_bullion, is_watch = (
        described_bids.descricao.str.upper().str.contains(pattern)
        for pattern in ("MOEDA|BARRA", "REL[OÓ]GIO")
    )
    features = [
        is_bullion,
        is_watch & ~is_bullion,
        described_bids.gem_group != "sem gemas",
        described_bids.gold_purity == "sem ouro",
    ]
    by_buyer = pd.concat(features, axis=1, keys=SHARE_COLUMNS).groupby(
        described_bids.cpf_cnpj_mascarado
    )
    profiles = by_buyer.mean()[by_buyer.size() >= 5]
    pd.testing.assert_frame_equal(buyers[list(SHARE_COLUMNS)], profiles)

    centroids = profiles.groupby(buyers.segment).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    inertia = distances[range(len(buyers)), buyers.segment].sum()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert inertia <= 0.4 * ((profiles - profiles.mean()) ** 2).sum().sum()
    assert inertia <= 1.01 * min(k_means_inertia(profiles, seed) for seed in range(20))


def test_empty_cluster_is_reinitialized_and_identical_profiles_share_a_cluster(spark):
    schema = ", ".join(f"{name} double" for name in SHARE_COLUMNS)
    profiles_df = make_df(
        spark, [(share, 0.0, 0.0, 0.0) for share in (0.0, 0.3, 0.6, 1.0) * 2], schema
    )
    clusters = set(
        collect_sorted_tuples(
            cluster_profiles(profiles_df), SHARE_COLUMNS[0], "segment"
        )
    )
    assert sorted(segment for _, segment in clusters) == [0, 1, 2, 3]


def test_price_quantile_rank_error_is_within_half_a_percent(spark, test_data):
    folder = str(test_data / "sf0.1")
    lots = pd.read_parquet(f"{folder}/catalog_lots.parquet").merge(
        run_sql_spec("classify_metal", folder).to_pandas()
    )
    price_per_gram = (lots.valor_minimo / lots.peso_g)[lots.peso_g > 0].dropna()
    groups = {
        "all": price_per_gram,
        **dict(list(price_per_gram.groupby(lots.gold_purity))),
    }
    actual = market.approx_price_quantiles(spark, folder).collect()
    assert {row.gold_purity: row.lots for row in actual} == {
        name: len(group) for name, group in groups.items()
    }
    for purity, count, *estimates in actual:
        sorted_prices = np.sort(groups[purity])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            rank_bounds = np.clip(
                [
                    math.floor((quantile - 0.005) * count),
                    math.ceil((quantile + 0.005) * count) + 1,
                ],
                1,
                count,
            )
            assert (
                sorted_prices[rank_bounds[0] - 1]
                <= estimate
                <= sorted_prices[rank_bounds[1] - 1]
            )


def test_distinct_counts_are_within_five_percent(spark, test_data, tmp_path):
    folder = str(test_data / "sf0.1")
    lots = run_sql_spec("issued_lots", folder).to_pandas()
    groups = {"all": lots, **dict(list(lots.groupby(lots.issued.str[:6])))}
    actual = {
        month: counts
        for month, *counts in market.approx_distinct_coverage(spark, folder).collect()
    }
    assert actual.keys() == groups.keys()
    for month, rows in groups.items():
        exact_counts = [
            rows.contrato.nunique(),
            len(rows.groupby(["auction", "lote"])),
            rows.auction.nunique(),
        ]
        assert actual[month] == [
            len(rows),
            *[pytest.approx(count, rel=0.05, abs=2) for count in exact_counts],
        ]
    assert collect_sorted_tuples(
        market.approx_distinct_coverage(spark, str(tmp_path))
    ) == [("all", 0, 0, 0, 0)]
