"""Jobs that classify, price and score individual lots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators import classification, forecast, valuation
from lotlens.operators.segments import DIMENSIONS
from lotlens.operators.valuation import DEFAULT_PRICING, Pricing
from lotlens.plans.derived import Derived
from lotlens.scale.joins import lookup
from lotlens.scale.ordering import with_sequence_numbers
from lotlens.scale.scratch import stage
from lotlens.sources.inputs import Inputs

# Subtracting cumulative sums loses precision in floating point but is exact with decimals.
_EXACT_DECIMAL_TYPE = "decimal(38, 15)"
# Amounts at or above this threshold could overflow the decimal type, so they are summed separately as doubles.
_LARGE_VALUE_THRESHOLD = 1e13


def flag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the keywords that affect each historical lot's metal value, and detect its kind and gold fineness."""
    lots = classification.flag_keywords(Inputs(spark, data_dir).spread("catalog_lots"))
    return lots.select(
        "row_no", "tipo_lote", "teor_detectado", *classification.KEYWORD_FLAGS
    )


def classify_metal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each historical lot by material and gold purity."""
    lots = classification.classify(Inputs(spark, data_dir).spread("catalog_lots"))
    return lots.select("row_no", "material", "gold_purity")


def classify_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each historical lot by item type, gem group and defect status."""
    lots = classification.classify(Inputs(spark, data_dir).spread("catalog_lots"))
    return lots.select("row_no", "item_type", "gem_group", "defect_status")


def assign_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each historical lot to a price band and a weight band."""
    lots = classification.label_missing_bands(
        classification.assign_bands(Inputs(spark, data_dir)["catalog_lots"])
    )
    return lots.select(
        "row_no", *classification.BAND_COLUMNS, "price_label", "weight_label"
    )


def price_lots(
    spark: SparkSession, data_dir: str, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    """Compute each current lot's target bid, cost including the fee, cost per gram and discount to the gold price."""
    lots = classification.flag_keywords(Inputs(spark, data_dir)["current_catalog"])
    priced = valuation.price_lots(
        lots.select("row_no", "teor_detectado", "valor_minimo", "peso_g"), pricing
    )
    return priced.drop("valor_minimo", "peso_g")


def score_lots(
    spark: SparkSession, data_dir: str, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    """Score each current lot as a gold purchase, based on its discount, fineness, kind and impurities."""
    return valuation.appraise(
        Inputs(spark, data_dir)["current_catalog"], pricing
    ).select("row_no", "score_basico")


def score_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each current lot by reserve price per gram, purity, gems and defects, and flag clean gold."""
    lots = valuation.score_opportunities(Derived(spark, data_dir).labelled_catalog())
    return lots.select(
        "row_no", "current_min_per_g", "opportunity_score", "clean_gold_flag"
    )


def expected_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current lot's winning bid from the median historical ratios of its segments."""
    data = Derived(spark, data_dir)
    lots = forecast.expected_bids(
        data.labelled_catalog(), forecast.segment_ratios(data.labelled_bids())
    )
    return lots.select(
        "row_no", *forecast.EXPECTED_RATIOS.values(), "expected_ratio", "expected_bid"
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current lot's value from all historical sales with the same labels and a similar weight."""
    data = Derived(spark, data_dir)
    lots = stage(data.labelled_catalog().select("row_no", *DIMENSIONS, "peso_g"))
    valued = with_comparables(lots, data.labelled_bids())
    return valued.select("row_no", "comparables", "avg_total_per_g", "estimated_total")


def with_comparables(
    lots: DataFrame, bids: DataFrame, min_factor: float = 0.9, max_factor: float = 1.1
) -> DataFrame:
    """Value each lot from all bids that match on ``DIMENSIONS`` and have a weight within the given factors of its own.

    A range join of lots to bids would be quadratic in large segments. Instead, the bounds of each weight
    range are sorted together with the bid weights, and a range's totals are computed as the difference
    between the cumulative sums at its upper and lower bounds.
    """
    range_keys = [*DIMENSIONS, "peso_g"]
    weight = F.col("peso_g")
    lower_side = -1
    upper_side = 1
    price_sum = F.sum("total_por_g")
    is_large = F.abs(price_sum) >= _LARGE_VALUE_THRESHOLD
    aggregations = {
        "bids": F.count("*"),
        "paid": F.when(~is_large, price_sum).cast(_EXACT_DECIMAL_TYPE),
        "huge_sums": is_large.cast("long"),
        "huge_paid": F.when(is_large, price_sum),
    }
    sales = (
        bids.filter(weight > 0)
        .groupBy(*DIMENSIONS, weight.alias("at"))
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .withColumn("side", F.lit(0))
    )
    bound_map = F.create_map(
        F.lit(lower_side), weight * min_factor, F.lit(upper_side), weight * max_factor
    )
    bounds = (
        lots.filter(weight > 0)
        .select(*range_keys)
        .distinct()
        .select("*", F.explode(bound_map).alias("side", "at"))
    )
    sales_and_bounds = stage(sales.unionByName(bounds, allowMissingColumns=True))

    sums = {f"all_{name}": name for name in aggregations}
    cumulative = with_sequence_numbers(
        sales_and_bounds, DIMENSIONS, ["at", "side", "peso_g"], "place", sums=sums
    )

    def sum_in_range(column: str) -> Column:
        return F.sum(
            F.when(F.col("side") == upper_side, F.col(column)).otherwise(-F.col(column))
        )

    exact_total = sum_in_range("all_paid").cast("double")
    combined_total = F.coalesce(exact_total, F.lit(0.0)) + sum_in_range("all_huge_paid")
    range_total = F.when(sum_in_range("all_huge_sums") > 0, combined_total).otherwise(
        exact_total
    )
    range_stats = (
        cumulative.filter(F.col("side") != 0)
        .groupBy(*range_keys)
        .agg(sum_in_range("all_bids").alias("comparables"), range_total.alias("paid"))
    )
    avg_price_per_gram = F.try_divide("paid", "comparables")
    return (
        lookup(lots, range_stats, range_keys)
        .withColumns(
            {
                "avg_total_per_g": avg_price_per_gram,
                "estimated_total": avg_price_per_gram * weight,
            }
        )
        .fillna({"comparables": 0})
        .drop("paid")
    )
