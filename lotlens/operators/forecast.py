"""Forecast lot sale prices from historical bids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.dates import format_year_month
from lotlens.operators.segments import (
    DIMENSIONS,
    SEGMENT_KEYS,
    unpivot_dimensions,
    aggregate_by_segment,
)
from lotlens.scale.joins import lookup
from lotlens.scale.medians import prior_period_medians
from lotlens.scale.scratch import stage

# Fallback bid-to-reserve ratio for segments with no historical bids.
DEFAULT_RATIO = 1.5
EXPECTED_RATIOS = {
    "material": "expected_material_ratio",
    "item_type": "expected_type_ratio",
    "gold_purity": "expected_purity_ratio",
}

# Floating-point tolerance, so that bids at exactly the expected ratio count as wins.
_TIE_TOLERANCE = 1e-9


def segment_ratios(bids: DataFrame) -> DataFrame:
    """Compute the ``median_ratio`` of historical bids for each material, item type and purity."""
    return aggregate_by_segment(bids, ["ratio"], [], {"median_ratio": "ratio"})


def expected_bids(lots: DataFrame, ratios: DataFrame) -> DataFrame:
    """Add the median ratios of each lot's three segments, their mean, and the resulting expected bid."""
    return _with_expected_ratios(lots, ratios).withColumn(
        "expected_bid", F.col("valor_minimo") * F.col("expected_ratio")
    )


def expected_bid_backtest(bids: DataFrame) -> DataFrame:
    """Compare each month's actual ratios with the expected ratios computed from earlier months only."""
    staged_bids = stage(
        bids.select(
            format_year_month("auction_date").alias("auction_month"),
            *DIMENSIONS,
            "ratio"
        ).dropna()
    )
    prior_medians = prior_period_medians(
        unpivot_dimensions(staged_bids),
        SEGMENT_KEYS,
        "auction_month",
        "ratio",
        "median_ratio",
    )
    expected = F.col("expected_ratio")
    actual = F.col("ratio")
    return (
        _with_expected_ratios(staged_bids, prior_medians, ["auction_month"])
        .groupBy("auction_month")
        .agg(
            F.count("*").alias("lots"),
            F.avg(expected).alias("avg_expected_ratio"),
            F.avg(actual).alias("avg_ratio"),
            F.avg(F.abs(expected - actual)).alias("mean_abs_error"),
            F.avg((actual <= expected + _TIE_TOLERANCE).cast("double")).alias(
                "win_rate"
            ),
        )
    )


def _with_expected_ratios(
    lots: DataFrame, ratios: DataFrame, extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    medians = stage(ratios)
    for dimension, ratio_column in EXPECTED_RATIOS.items():
        ratio_lookup = medians.filter(F.col("dimension") == dimension).select(
            *extra_join_keys, "segment", "median_ratio"
        )
        # Safe to broadcast: the size is bounded by the number of labels (times months in a backtest).
        joined = lookup(
            lots,
            F.broadcast(ratio_lookup.toDF(*extra_join_keys, dimension, ratio_column)),
            [*extra_join_keys, dimension],
        )
        lots = joined.fillna({ratio_column: DEFAULT_RATIO})
    return lots.withColumn(
        "expected_ratio",
        sum(map(F.col, EXPECTED_RATIOS.values())) / len(EXPECTED_RATIOS),
    )
