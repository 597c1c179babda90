"""Buyer analytics jobs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators import buyers
from lotlens.operators.warehouse_tables import build_lances
from lotlens.plans.derived import Derived
from lotlens.scale.scratch import stage
from lotlens.schemas import BUYER
from lotlens.sources.inputs import Inputs
from lotlens.warehouse import Warehouse


def buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lot count, spending, mean bid, premium and market share per buyer."""
    return buyers.buyer_summary(Derived(spark, data_dir).priced_bids())


def buyer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by spending, with individual and cumulative market share."""
    ranked = buyers.buyer_concentration(buyer_summary(spark, data_dir))
    spending_cols = ["lotes", "lance_total", "total_com_tarifa", "lance_medio"]
    return ranked.select(
        "buyer_rank", BUYER, *spending_cols, "share", "cumulative_share"
    )


def top_buyers(
    spark: SparkSession,
    data_dir: str,
    sort_by: Sequence[str] = tuple(buyers.RANKINGS),
    limit: int = 15,
) -> DataFrame:
    """List the top buyers by value, lots, premium, ratio and share."""
    summary = buyer_summary(spark, data_dir)
    rankings = [
        buyers.top_buyers(summary, metric, limit).withColumn("sort_by", F.lit(metric))
        for metric in dict.fromkeys(sort_by)
    ]
    combined = reduce(DataFrame.unionByName, rankings)
    metric_cols = ["lotes", "lance_total", "premium_medio", "ratio_medio", "share"]
    return combined.select("sort_by", "buyer_rank", BUYER, "buyer_kind", *metric_cols)


def top_buyer_share(spark: SparkSession, data_dir: str, limit: int = 6) -> DataFrame:
    """Compute the market share held by the top buyers."""
    return buyers.top_buyer_share(buyer_summary(spark, data_dir), limit)


def buyer_detail(
    spark: SparkSession,
    data_dir: str,
    buyer: str | None = None,
    limit: int = 1000,
    stored: bool = False,
) -> DataFrame:
    """Return a buyer's largest winning bids, defaulting to the highest-spending buyer.

    If ``stored`` is true, ``data_dir`` is a warehouse rather than raw inputs.
    """
    if stored:
        warehouse = Warehouse(spark, data_dir)
        buyer_id = buyers.top_buyer_id(warehouse["buyers"]) if buyer is None else buyer
        buyer_bids = buyers.buyer_detail(warehouse["lances"], buyer_id, limit)
    else:
        data = Derived(spark, data_dir)
        buyer_id = (
            buyers.top_buyer_id(buyer_summary(spark, data_dir))
            if buyer is None
            else buyer
        )
        # Select the top bids first so that only those rows are enriched with location and labels.
        top_bids = stage(buyers.buyer_detail(data["winning_bids"], buyer_id, limit))
        buyer_bids = build_lances(
            top_bids, data.files(top_bids.select("source_file_resultado"))
        )
    lot_cols = [
        "uf",
        "cidade",
        "auction_date",
        "lote",
        "contrato",
        "item_type",
        "material",
        "gold_purity",
    ]
    price_cols = ["lance", "total", "premium_vs_minimo", "total_por_g"]
    return buyer_bids.select(
        "bid_rank", "row_no", BUYER, *lot_cols, *price_cols, "descricao"
    )


def approx_dominant_buyers(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Find buyers who account for at least ``1 / one_in`` of the winning bids with a known buyer.

    The counts are exact: partial aggregation already reduces each task's bids to one row per buyer,
    which is cheaper than a frequent-items sketch plus a second pass.
    """
    winning_bids = Inputs(spark, data_dir)["winning_bids"]
    bids_with_buyer = winning_bids.filter(F.col(BUYER).isNotNull())
    counts = bids_with_buyer.groupBy(BUYER).agg(F.count("*").alias("estimated_lots"))
    counts_with_total = counts.withColumn(
        "bid_rows", bids_with_buyer.agg(F.count("*")).scalar()
    )
    return counts_with_total.filter(
        F.col("estimated_lots") * one_in >= F.col("bid_rows")
    )
