"""Market analytics jobs that read directly from a data directory or, with ``stored``, from a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators import coverage, forecast, market
from lotlens.operators.classification import assign_bands, classify
from lotlens.operators.lot_history import issued_lots
from lotlens.operators.valuation import per_gram
from lotlens.plans.derived import Derived
from lotlens.scale.concurrent import run_concurrently
from lotlens.scale.scratch import stage
from lotlens.sources.inputs import Inputs
from lotlens.sources.literals import literal_table
from lotlens.warehouse import Warehouse

OVERALL = "all"
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def market_summary(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Return one row of summary metrics for current lots, historical bids and the period covered."""
    return coverage.market_summary(_load_summary_metrics(spark, data_dir, stored))


def universe(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    """Return one row of market coverage metrics for the collected data."""
    return coverage.universe(_load_summary_metrics(spark, data_dir, stored))


def premium_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lot counts and sales value by band of premium over the reserve price."""
    return market.premium_bands(Derived(spark, data_dir).priced_bids())


def strategy_backtest(
    spark: SparkSession, data_dir: str, markups: Sequence[float] = market.MARKUPS
) -> DataFrame:
    """Compute the historical win rate of bidding the reserve price plus a fixed markup."""
    return market.strategy_backtest(Derived(spark, data_dir).priced_bids(), markups)


def premium_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the premiums that buyers pay by material, item type and gold purity."""
    return market.premium_by_segment(Derived(spark, data_dir).labelled_bids())


def current_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the value and weight of current lots by material, item type and gold purity."""
    return market.current_value_by_segment(Derived(spark, data_dir).labelled_catalog())


def sweet_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sell-through rates and bid-to-reserve ratios across price bands and weight bands."""
    data = Derived(spark, data_dir)
    return market.sale_stats_by_band(
        data.historical_lots(), assign_bands(data.priced_bids())
    )


def gem_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices per gram and ratios of sold lots with and without gems."""
    return market.gem_value(Derived(spark, data_dir).labelled_bids())


def geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales, prices and the number of buyers by state."""
    data = Derived(spark, data_dir)
    return market.geography(data.sales(data.report_files()))


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top materials, item types and states by ratio, and the top item types by current supply."""
    data = Derived(spark, data_dir)
    return market.top_segments(data.lances(), data.labelled_catalog())


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly price paid per gram for each gold purity."""
    return market.monthly_price_trend(Derived(spark, data_dir).lances())


def expected_bid_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the expected-bid rule, using only data from before each month."""
    return forecast.expected_bid_backtest(Derived(spark, data_dir).lances())


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of reserve price per gram for each gold purity over the full catalog history.

    Builds fixed-size, mergeable sketches in a single pass. ``rank_error`` bounds each quantile's relative rank error.
    """
    catalog_lots = Inputs(spark, data_dir).spread("catalog_lots")
    priced = classify(
        catalog_lots.filter(F.col("valor_minimo").isNotNull() & (F.col("peso_g") > 0))
    )
    purity_and_overall = F.explode(F.array("gold_purity", F.lit(OVERALL)))
    values = priced.select(
        purity_and_overall.alias("gold_purity"), per_gram("valor_minimo").alias("value")
    )
    summaries = values.groupBy("gold_purity").agg(
        F.count("*").alias("lots"),
        F.percentile_approx(
            "value", list(QUANTILES.values()), round(1 / rank_error)
        ).alias("quantiles"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return summaries.select("gold_purity", "lots", *quantiles)


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Estimate distinct counts of historical contracts, lots and auctions, per month and overall.

    Uses HyperLogLog sketches with ``2 ** precision`` registers, giving a standard error of 0.8% by default.
    The overall row merges the monthly sketches, so the table is scanned only once.
    """
    catalog_lots = Inputs(spark, data_dir)["catalog_lots"]
    hashes = {
        "contracts": F.when(F.col("contrato").isNotNull(), F.xxhash64("contrato")),
        "lots": F.xxhash64("auction", "lote"),
        "auctions": F.xxhash64("auction"),
    }
    sketches = (
        issued_lots(catalog_lots)
        .groupBy(F.substring("issued", 1, 6).alias("issue_month"))
        .agg(
            F.count("*").alias("rows"),
            *[
                F.hll_sketch_agg(value, precision).alias(name)
                for name, value in hashes.items()
            ],
        )
    )
    default_overall_row = literal_table(
        spark, [(OVERALL, 0)], "issue_month string, rows bigint"
    )
    return (
        sketches.select(
            F.explode(F.array("issue_month", F.lit(OVERALL))).alias("issue_month"),
            "rows",
            *hashes,
        )
        .unionByName(default_overall_row, allowMissingColumns=True)
        .groupBy("issue_month")
        .agg(
            F.sum("rows").alias("catalog_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashes
            ],
        )
    )


def _load_summary_metrics(
    spark: SparkSession, data_dir: str, stored: bool
) -> DataFrame:
    if stored:
        return Warehouse(spark, data_dir)["figures"]
    data = Derived(spark, data_dir)
    jobs = {
        "present": lambda: stage(data.current_lots().select(*coverage.OFFER_COLUMNS)),
        "past": data.sales_and_historical_lots,
    }
    current_lots, (sales, historical_lots) = run_concurrently(data.spark, jobs).values()
    return coverage.compute_summary_metrics(current_lots, sales, historical_lots)
