"""Aggregate sale prices and current offers by segment, band, state and month. All medians are exact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens import rules
from lotlens.functions import labels
from lotlens.functions.dates import format_year_month
from lotlens.operators.classification import BAND_COLUMNS
from lotlens.operators.segments import (
    SEGMENT_KEYS,
    unpivot_dimensions,
    aggregate_by_segment,
)
from lotlens.operators.valuation import per_gram
from lotlens.scale.medians import aggregate_with_medians
from lotlens.scale.ordering import top_per_key
from lotlens.schemas import BUYER

MARKUPS = (0.05, 0.10, 0.20, 0.50, 1.00)

# Segments with fewer bids are excluded because their averages are unreliable.
MIN_SEGMENT_BIDS = 5

# Maximum number of segments shown in each overview chart.
CHART_LIMITS = {
    "material_ratio": 15,
    "type_ratio": 15,
    "state_ratio": 15,
    "type_offer": 12,
}

_MEDIAN_PAID = {"median_total_per_g": "total_por_g"}


def premium_bands(lances: DataFrame) -> DataFrame:
    """Aggregate lot counts and amounts paid by premium band. Bids with a null premium fall into the top band."""
    bids = lances.select(
        labels.premium_band(F.col("premium_vs_minimo")).alias("premium_band"),
        "lance",
        "total_por_g",
    )
    return aggregate_with_medians(
        bids,
        ["premium_band"],
        [_lot_count(), F.sum("lance").alias("lance_total")],
        _MEDIAN_PAID,
    )


def strategy_backtest(
    lances: DataFrame, markups: Sequence[float] = MARKUPS
) -> DataFrame:
    """Compute the win rate of bidding the reserve plus each markup. A null premium counts as a loss."""
    outcomes = [
        F.struct(
            F.lit(float(markup)).alias("bid_markup"),
            F.count_if(F.col("premium_vs_minimo") <= markup).alias(
                "lots_that_would_win"
            ),
            F.count("*").alias("total_result_lots"),
        )
        for markup in markups
    ]
    counts = lances.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )
    with_bids = counts.filter(F.col("total_result_lots") > 0)
    return with_bids.withColumn(
        "win_rate", F.col("lots_that_would_win") / F.col("total_result_lots")
    )


def premium_by_segment(
    lances: DataFrame, min_bids: int = MIN_SEGMENT_BIDS
) -> DataFrame:
    """Aggregate bid ratios, premiums and prices paid per gram for each material, item type and purity."""
    segments = aggregate_by_segment(
        lances,
        ["ratio", "premium_vs_minimo", "total_por_g"],
        [_lot_count(), _avg_ratio(), F.avg("premium_vs_minimo").alias("avg_premium")],
        {"median_ratio": "ratio", **_MEDIAN_PAID},
    )
    columns = ["lots", "avg_ratio", "median_ratio", "avg_premium", *_MEDIAN_PAID]
    return segments.filter(F.col("lots") >= min_bids).select(*SEGMENT_KEYS, *columns)


def current_value_by_segment(lots: DataFrame) -> DataFrame:
    """Aggregate the value and weight on offer for each material, item type and purity."""
    segments = aggregate_by_segment(
        lots,
        ["valor_minimo", "peso_g", per_gram("valor_minimo").alias("minimo_por_g")],
        [
            _lot_count(),
            F.sum("valor_minimo").alias("offer_value"),
            (F.sum("peso_g") / 1000).alias("weight_kg"),
        ],
        {"median_min_per_g": "minimo_por_g"},
    )
    return segments.select(
        *SEGMENT_KEYS, "lots", "offer_value", "median_min_per_g", "weight_kg"
    )


def sale_stats_by_band(historical_lots: DataFrame, lances: DataFrame) -> DataFrame:
    """Compute the sale rate and average bid ratio for each price band and weight band.

    The sale rate divides a band's bids by all its historical lots, including those of auctions whose
    results were never collected. It is comparable across bands but understates the true rate.
    """
    offered = (
        unpivot_dimensions(historical_lots, BAND_COLUMNS)
        .groupBy(SEGMENT_KEYS)
        .agg(F.count("*").alias("catalog_lots"))
    )
    sale_aggregates = [F.count("*").alias("sold_lots"), _avg_ratio()]
    sold = aggregate_by_segment(
        lances, ["ratio", "total_por_g"], sale_aggregates, _MEDIAN_PAID, BAND_COLUMNS
    )
    band = F.col("segment")
    band_order = sum(
        F.array_position(F.lit(list(bands)), band)
        for bands in (rules.PRICE_BANDS, rules.WEIGHT_BANDS)
    )
    return (
        offered.join(sold, SEGMENT_KEYS, "left")
        .fillna({"sold_lots": 0})
        .select(
            "dimension",
            band.alias("band"),
            band_order.cast("int").alias("band_order"),
            "catalog_lots",
            "sold_lots",
            (F.col("sold_lots") / F.col("catalog_lots")).alias("sale_rate"),
            "avg_ratio",
            *_MEDIAN_PAID,
        )
    )


def gem_value(lances: DataFrame) -> DataFrame:
    """Compare prices per gram and bid ratios of sold lots with and without gems."""
    bucket = F.when(F.col("gem_group") == rules.NO_GEMS, rules.NO_GEMS).otherwise(
        rules.WITH_GEMS
    )
    reserve_per_gram = per_gram("valor_minimo").alias("minimo_por_g")
    bids = lances.select(
        bucket.alias("gem_bucket"), reserve_per_gram, "total_por_g", "ratio"
    )
    medians = {"median_min_per_g": "minimo_por_g", **_MEDIAN_PAID}
    buckets = aggregate_with_medians(
        bids, ["gem_bucket"], [_lot_count(), _avg_ratio()], medians
    )
    return buckets.select("gem_bucket", "lots", *medians, "avg_ratio")


def geography(lances: DataFrame) -> DataFrame:
    """Aggregate distinct lots, bid totals, prices and distinct buyers by state. ``lances`` should be materialized."""
    bids = lances.withColumn("uf", _state_or_default())
    aggregates = [F.sum("lance").alias("lance_total"), _avg_ratio()]
    prices = aggregate_with_medians(
        bids, ["uf"], aggregates, _MEDIAN_PAID, largest_group=bids.count()
    )
    # Aggregate separately so the median buffers are not shuffled with every distinct value.
    counts = bids.groupBy("uf").agg(
        _distinct_lot_count(), F.count_distinct(BUYER).alias("buyers")
    )
    return prices.join(counts, "uf").select(
        "uf", "lots", "lance_total", *_MEDIAN_PAID, "avg_ratio", "buyers"
    )


def top_segments(lances: DataFrame, current_lots: DataFrame) -> DataFrame:
    """Return the top segments for each chart in ``CHART_LIMITS``, ranked by average bid ratio or value on offer."""
    avg_ratio = F.avg("ratio").alias("measure")
    chart = F.when(F.col("dimension") == "material", "material_ratio").otherwise(
        "type_ratio"
    )
    by_label = (
        unpivot_dimensions(lances, ["material", "item_type"])
        .groupBy(chart.alias("chart"), "segment")
        .agg(avg_ratio, _lot_count())
        .filter(F.col("lots") >= MIN_SEGMENT_BIDS)
    )
    by_state = lances.groupBy(F.lit("state_ratio"), _state_or_default()).agg(
        avg_ratio, _distinct_lot_count()
    )
    offers_by_type = current_lots.groupBy(F.lit("type_offer"), "item_type").agg(
        F.sum("valor_minimo"), _lot_count()
    )

    order = [F.round("measure", 6).desc_nulls_last(), "segment"]
    charts = by_label.union(by_state).union(offers_by_type)
    ranked = top_per_key(
        charts, ["chart"], order, max(CHART_LIMITS.values()), "segment_rank"
    )
    chart_limit = F.map_from_arrays(
        F.lit(list(CHART_LIMITS)), F.lit(list(CHART_LIMITS.values()))
    )[F.col("chart")]
    return ranked.filter(F.col("segment_rank") <= chart_limit).select(
        "chart", "segment_rank", "segment", "measure", "lots"
    )


def monthly_price_trend(lances: DataFrame) -> DataFrame:
    """Compute the price paid per gram by month and purity, and the ratio of its median to the previous calendar month's."""
    month = F.trunc("auction_date", "month").alias("month")
    bids = lances.select("gold_purity", month, "total", "peso_g", "total_por_g")
    monthly_stats = aggregate_with_medians(
        bids.dropna(),
        ["gold_purity", "month"],
        [
            _lot_count(),
            (F.sum("total") / F.sum("peso_g")).alias("weighted_total_per_g"),
        ],
        _MEDIAN_PAID,
    )
    month_index = F.year("month") * 12 + F.month("month")
    prev_month_window = (
        Window.partitionBy("gold_purity").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_stats.select(
        "gold_purity",
        format_year_month("month").alias("auction_month"),
        "lots",
        "median_total_per_g",
        "weighted_total_per_g",
        F.try_divide(
            "median_total_per_g", F.max("median_total_per_g").over(prev_month_window)
        ).alias("month_on_month"),
    )


def _lot_count() -> Column:
    return F.count("*").alias("lots")


def _distinct_lot_count() -> Column:
    return F.count_distinct("auction_key", "lote").alias("lots")


def _avg_ratio() -> Column:
    return F.avg("ratio").alias("avg_ratio")


def _state_or_default() -> Column:
    return F.coalesce("uf", F.lit(rules.NO_STATE))
