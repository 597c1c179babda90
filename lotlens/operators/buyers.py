"""Buyer profiles, spending and market concentration. Bids with a null buyer are grouped as one buyer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.scale.joins import lookup
from lotlens.scale.medians import aggregate_with_medians
from lotlens.scale.ordering import with_sequence_numbers, top_n, top_per_key
from lotlens.schemas import BUYER

# A profile lists the buyer's states and the most frequent values of these columns.
FAVOURITE_COLUMNS = {
    "item_type": "tipos",
    "material": "materiais",
    "gold_purity": "teores",
}
MAX_FAVOURITES = 3
MAX_STATES_LENGTH = 100
PROFILE_INPUT_COLUMNS = (
    BUYER,
    "lance",
    "total",
    "premium_vs_minimo",
    "ratio",
    "total_por_g",
    "auction_date",
    "uf",
    *FAVOURITE_COLUMNS,
)

# Maps each buyer ranking metric to its sort column and decimal places. Rounding prevents
# floating-point summation order from breaking ties.
RANKINGS = {
    "lance_total": ("lance_total", 2),
    "lotes": ("lotes", 0),
    "premium_medio": ("premium_medio", 9),
    "ratio_medio": ("ratio_medio", 9),
    "share": ("lance_total", 2),
}


def buyer_summary(bids: DataFrame) -> DataFrame:
    """Aggregate per buyer: lot count, spending, mean bid, premium and ratio, and ``share`` of total spending."""
    return with_spend_share(bids.groupBy(BUYER).agg(*_spending_aggregates()), bids)


def build_buyer_profiles(bids: DataFrame) -> DataFrame:
    """Return each buyer's summary plus median price per gram, states, favourite categories and active period.

    The ``PROFILE_INPUT_COLUMNS`` of ``bids`` are scanned several times, so they should be materialized.
    """
    date_aggs = [
        F.min("auction_date").alias("primeira_data"),
        F.max("auction_date").alias("ultima_data"),
    ]
    medians = {"total_por_g_mediano": "total_por_g"}
    totals = aggregate_with_medians(
        bids,
        [BUYER],
        [*_spending_aggregates(), *date_aggs],
        medians,
        largest_group=bids.count(),
    )
    return with_spend_share(lookup(totals, _aggregate_preferences(bids), [BUYER]), bids)


def with_spend_share(buyers: DataFrame, bids: DataFrame) -> DataFrame:
    """Set each buyer's ``share`` of the total bid amount in ``bids``; 0 if the total is zero or null."""
    market_total = bids.agg(F.sum("lance")).scalar()
    return buyers.withColumn(
        "share", F.coalesce(F.try_divide("lance_total", market_total), F.lit(0.0))
    )


def ranking(metric: str = "lance_total") -> list[Column]:
    """Return the sort order for a metric in ``RANKINGS``, breaking ties by most lots, then lowest buyer ID."""
    sort_col, decimals = RANKINGS[metric]
    return [
        F.round(sort_col, decimals).desc_nulls_last(),
        F.desc("lotes"),
        F.asc_nulls_last(BUYER),
    ]


def buyer_concentration(buyers: DataFrame) -> DataFrame:
    """Add ``buyer_rank`` by spending and the running total of market share as ``cumulative_share``."""
    return with_sequence_numbers(
        buyers, [], ranking(), "buyer_rank", sums={"cumulative_share": "share"}
    )


def top_buyers(
    buyers: DataFrame, metric: str = "lance_total", count: int = 15
) -> DataFrame:
    """Return the top buyers by ``metric``. Company IDs (CNPJ) contain a slash; individual IDs (CPF) do not."""
    buyer_kind = F.when(F.col(BUYER).contains("/"), "CNPJ").otherwise("CPF")
    return top_n(buyers, ranking(metric), count, "buyer_rank").withColumn(
        "buyer_kind", buyer_kind
    )


def top_buyer_share(buyers: DataFrame, count: int = 6) -> DataFrame:
    """Return the top buyers' combined share and the lot counts of the top three; empty with fewer than three."""
    rank = F.col("buyer_rank")
    lot_count_cols = ("first_lots", "second_lots", "third_lots")
    summary = top_buyers(buyers, count=count).agg(
        F.count("*").alias("top_buyers"),
        F.sum("share").alias("top_share"),
        *[
            F.max(F.when(rank == position, F.col("lotes"))).alias(name)
            for position, name in enumerate(lot_count_cols, 1)
        ],
    )
    return summary.filter(F.col("top_buyers") >= len(lot_count_cols))


def top_buyer_id(buyers: DataFrame) -> Column:
    """Return the non-null buyer ID with the highest spending, as a scalar subquery."""
    return (
        buyers.dropna(subset=[BUYER])
        .orderBy(*ranking())
        .limit(1)
        .select(BUYER)
        .scalar()
    )


def buyer_detail(
    bids: DataFrame, buyer_id: Column | str, count: int = 1000
) -> DataFrame:
    """Return the given buyer's highest winning bids."""
    return top_n(
        bids.filter(F.col(BUYER) == buyer_id),
        [F.desc("lance"), "row_no"],
        count,
        "bid_rank",
    )


def _spending_aggregates() -> list[Column]:
    return [
        F.count("*").alias("lotes"),
        F.sum("lance").alias("lance_total"),
        F.sum("total").alias("total_com_tarifa"),
        F.avg("lance").alias("lance_medio"),
        F.avg("premium_vs_minimo").alias("premium_medio"),
        F.avg("ratio").alias("ratio_medio"),
    ]


def _aggregate_preferences(bids: DataFrame) -> DataFrame:
    """List each buyer's states alphabetically and favourite categories by descending frequency."""
    counts = bids.unpivot(BUYER, ["uf", *FAVOURITE_COLUMNS], "facet", "value").dropna(
        subset=["value"]
    )
    counts = counts.groupBy(BUYER, "facet", "value").count()
    # Each additional state adds at least a separator, so this many always reach MAX_STATES_LENGTH.
    max_states = MAX_STATES_LENGTH // 2 + 1
    sort_keys = [F.when(F.col("facet") != "uf", F.col("count")).desc(), "value"]
    top_values = top_per_key(counts, [BUYER, "facet"], sort_keys, max_states, "place")

    def concat_top_values(facet: str, count: int) -> Column:
        ranked_value = F.when(
            (F.col("facet") == facet) & (F.col("place") <= count),
            F.struct("place", "value"),
        )
        return F.array_join(F.sort_array(F.collect_list(ranked_value))["value"], ", ")

    return top_values.groupBy(BUYER).agg(
        F.left(concat_top_values("uf", max_states), F.lit(MAX_STATES_LENGTH)).alias(
            "estados"
        ),
        *[
            concat_top_values(facet, MAX_FAVOURITES).alias(name)
            for facet, name in FAVOURITE_COLUMNS.items()
        ],
    )
