"""Market summary and data coverage metrics."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens import rules
from lotlens.operators.warehouse_tables import history_date
from lotlens.scale.medians import aggregate_with_medians
from lotlens.schemas import BUYER

FACETS = ("uf", "cidade", "item_type", "material", "gold_purity", "gem_group")
STATUS_COUNTS = {
    "sold_rows": rules.SOLD,
    "unsold_rows": rules.UNSOLD,
    "unknown_rows": rules.NO_RESULT,
}

# Columns of the current lots that the summary metrics require.
OFFER_COLUMNS = (
    "uf",
    "cidade",
    "valor_minimo",
    "peso_g",
    "minimo_por_g",
    "data_inicio_norm",
    "data_fim_norm",
)

_DATE_BOUNDS = (
    "min_history_date",
    "max_history_date",
    "min_current_date",
    "max_current_date",
)


def compute_summary_metrics(
    current_lots: DataFrame, bids: DataFrame, historical_lots: DataFrame
) -> DataFrame:
    """Return a single row with all metrics used by ``market_summary`` and ``universe``.

    ``current_lots`` and ``bids`` are scanned twice, so they should be materialized.
    """
    metric_dfs = [
        *_offer_metrics(current_lots),
        *_bid_metrics(bids),
        _history_metrics(historical_lots),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def market_summary(metrics: DataFrame) -> DataFrame:
    return metrics.fillna(0.0, ["current_offer_value", "lance_total"]).select(
        F.col("current_lots").alias("lots_in_vitrine"),
        "winning_rows",
        "buyer_count",
        "auction_count",
        "current_offer_value",
        "lance_total",
        "current_median_min_per_g",
        "median_premium",
        "avg_ratio",
        "median_total_per_g",
        "active_states",
        "active_cities",
        "current_weight_kg",
        *_DATE_BOUNDS,
    )


def universe(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "historical_catalog_lots",
        "current_lots",
        F.col("winning_rows").alias("arrematacoes"),
        F.col("buyer_count").alias("compradores"),
        F.col("auction_count").alias("leiloes"),
        "historical_states",
        "historical_cities",
        F.col("lance_total").alias("historical_lance_total"),
        "current_offer_value",
        "current_weight_kg",
        "current_median_min_per_g",
        *_DATE_BOUNDS,
    )


def history_coverage(historical_lots: DataFrame) -> DataFrame:
    """Count historical lots and auctions, and how many of them have a known result."""
    return historical_lots.withColumn("date", history_date()).agg(
        F.count("*").alias("lot_rows"),
        F.count_distinct("date").alias("distinct_dates"),
        F.count_distinct("auction_key").alias("auctions"),
        F.count_distinct(
            F.when(F.col("auction_has_results"), F.col("auction_key"))
        ).alias("auctions_with_results"),
        *[
            F.count_if(F.col("sale_status") == status).alias(name)
            for name, status in STATUS_COUNTS.items()
        ],
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def metadata_coverage(current_lots: DataFrame) -> DataFrame:
    """Count current lots, and how many of them have a state, a city and a start date."""
    has_metadata = (
        F.col("uf").isNotNull()
        & F.col("cidade").isNotNull()
        & F.col("data_inicio_norm").isNotNull()
    )
    return current_lots.agg(
        F.count("*").alias("total"), F.count_if(has_metadata).alias("with_uf_city_date")
    )


def facet_values(
    lots: DataFrame, start_date: Column, end_date: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values of each filter facet, plus the date range as ``min_date`` and ``max_date``."""
    date_bounds = {
        "min_date": start_date.cast("string"),
        "max_date": end_date.cast("string"),
    }
    unpivoted = lots.withColumns(date_bounds).unpivot(
        list(by), [*FACETS, *date_bounds], "facet", "facet_value"
    )
    return merge_facets(unpivoted.filter(F.col("facet_value") != "").distinct(), by)


def merge_facets(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the ``facet_values`` of several sets of lots, optionally grouped by the ``by`` columns."""
    facet = F.col("facet")
    value = F.col("facet_value")
    merged_value = F.when(facet == "min_date", F.min(value)).otherwise(F.max(value))
    # Regular facets are deduplicated by value, while each date bound is aggregated to a single row.
    grouped = values.groupBy(*by, facet, F.when(facet.isin(*FACETS), value))
    return grouped.agg(merged_value.alias("facet_value")).select(
        *by, "facet", "facet_value"
    )


def value_counts(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count each attribute's labels and rank them by frequency. Intended for columns with a fixed set of labels."""
    labels = df.unpivot([], list(attributes), "attribute", "label")
    counts = labels.groupBy("attribute", "label").agg(F.count("*").alias("frequency"))
    rank_window = Window.partitionBy("attribute").orderBy(F.desc("frequency"), "label")
    return counts.withColumn("label_rank", F.row_number().over(rank_window))


def _offer_metrics(lots: DataFrame) -> list[DataFrame]:
    totals = lots.agg(
        F.count("*").alias("current_lots"),
        F.sum("valor_minimo").alias("current_offer_value"),
        (F.sum("peso_g") / 1000).alias("current_weight_kg"),
        F.count_distinct("uf").alias("active_states"),
        F.count_distinct("cidade").alias("active_cities"),
        F.min("data_inicio_norm").alias("min_current_date"),
        F.max("data_fim_norm").alias("max_current_date"),
    )
    return _totals_and_medians(
        totals, lots, {"current_median_min_per_g": "minimo_por_g"}
    )


def _bid_metrics(bids: DataFrame) -> list[DataFrame]:
    totals = bids.agg(
        F.count("*").alias("winning_rows"),
        F.count_distinct(BUYER).alias("buyer_count"),
        F.count_distinct("auction_key").alias("auction_count"),
        F.count_distinct("uf").alias("historical_states"),
        F.count_distinct("cidade").alias("historical_cities"),
        F.sum("lance").alias("lance_total"),
        F.avg("ratio").alias("avg_ratio"),
    )
    return _totals_and_medians(
        totals,
        bids,
        {"median_premium": "premium_vs_minimo", "median_total_per_g": "total_por_g"},
    )


def _totals_and_medians(
    totals: DataFrame, df: DataFrame, median_columns: Mapping[str, str]
) -> list[DataFrame]:
    """Return totals and medians. ``totals`` must start with the row count of ``df``, which selects the median algorithm."""
    collected_totals = totals.toArrow()
    medians = aggregate_with_medians(
        df, [], [], median_columns, largest_group=collected_totals[0][0].as_py()
    )
    return [df.sparkSession.createDataFrame(collected_totals), medians]


def _history_metrics(historical_lots: DataFrame) -> DataFrame:
    return historical_lots.agg(
        F.count("*").alias("historical_catalog_lots"),
        F.min(history_date()).alias("min_history_date"),
        F.max(history_date()).alias("max_history_date"),
    )
