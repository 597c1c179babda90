"""Compute prices, premiums and scores. Arithmetic with a null operand or a zero divisor returns null."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens import rules
from lotlens.functions.text import contains_any, case_when, or_empty
from lotlens.operators.classification import flag_keywords

# Bullion score: bonuses, and penalties for keyword flags.
GOOD_SPREAD, GOOD_SPREAD_POINTS = 0.30, 3
FINE_GOLD = (0.9999, 0.999, 0.986, 0.917, 0.900)
FINE_GOLD_POINTS = 2
BULLION_POINTS = 2
IMPURITY_POINTS = {
    "massa": -2,
    "enchimento": -2,
    "metal_nao_nobre": -2,
    "relogio": -2,
    "perola": -1,
}
MAX_SCORE = 10

# Opportunity score: base points keyed by the upper bound of the reserve per gram, then bonuses and a penalty.
PER_GRAM_POINTS = {350: 100, 450: 80, 550: 60, 650: 40, float("inf"): 20}
HIGH_PURITIES = ("999 / 24k", "995", "990", "986", "916 / 22k", "900")
HIGH_PURITY_POINTS = 25
GEM_POINTS = 10
DEFECT_POINTS = -10


@dataclass(frozen=True)
class Pricing:
    """The gold spot price in reais per fine gram, the fee rate, and the bid markup over the reserve."""

    spot_24k: float = 729.0
    fee_rate: float = rules.FEE_RATE
    bid_markup: float = 0.05


DEFAULT_PRICING = Pricing()


def per_gram(amount: Column | str) -> Column:
    return F.try_divide(amount, "peso_g")


def bid_ratio() -> Column:
    return F.try_divide("lance", "valor_minimo")


def price_lots(lots: DataFrame, pricing: Pricing = DEFAULT_PRICING) -> DataFrame:
    """Add the target bid, total and per-gram costs including the fee, and the discount to the lot's gold value."""
    reserve = F.col("valor_minimo")
    grams = F.col("peso_g")
    fineness = F.col("teor_detectado")
    target_bid = reserve * (1 + pricing.bid_markup)
    target_cost = target_bid * (1 + pricing.fee_rate)
    min_cost = reserve * (1 + pricing.fee_rate)
    fine_grams = grams * fineness
    spot_per_gram = fineness * pricing.spot_24k
    return lots.withColumns(
        {
            "lance_objetivo": target_bid,
            "total_objetivo_com_tarifa": target_cost,
            "valor_minimo_com_tarifa": min_cost,
            "peso_fino_estimado_g": fine_grams,
            "spot_por_g_teor": spot_per_gram,
            "custo_minimo_por_g_bruto": per_gram(min_cost),
            "custo_objetivo_por_g_bruto": per_gram(target_cost),
            "custo_minimo_por_g_fino": F.try_divide(min_cost, fine_grams),
            "custo_objetivo_por_g_fino": F.try_divide(target_cost, fine_grams),
            "spread_objetivo_vs_spot": 1
            - F.try_divide(target_cost, grams * spot_per_gram),
        }
    )


def score_lots(priced_lots: DataFrame) -> DataFrame:
    """Add ``score_basico``, which rates the lot as a gold purchase from 0 to 10."""
    points = _sum_points(
        (F.col("spread_objetivo_vs_spot") >= GOOD_SPREAD, GOOD_SPREAD_POINTS),
        (F.col("teor_detectado").isin(*FINE_GOLD), FINE_GOLD_POINTS),
        (F.col("tipo_lote").isin(*rules.BULLION_KINDS), BULLION_POINTS),
        *[
            (F.col(f"contem_{flag}"), penalty)
            for flag, penalty in IMPURITY_POINTS.items()
        ],
    )
    return priced_lots.withColumn(
        "score_basico",
        F.least(F.greatest(points, F.lit(0)), F.lit(MAX_SCORE)).cast("double"),
    )


def appraise(lots: DataFrame, pricing: Pricing = DEFAULT_PRICING) -> DataFrame:
    """Flag, price and score catalog lots."""
    return score_lots(price_lots(flag_keywords(lots), pricing))


def bid_metrics(bids: DataFrame) -> DataFrame:
    """Add ``ratio`` and any missing total, premium and price-per-gram columns."""
    total = (
        F.col("total") if "total" in bids.columns else F.col("lance") + F.col("tarifa")
    )
    metrics = {
        "total": total,
        "premium_vs_minimo": bid_ratio() - 1,
        "lance_por_g": per_gram("lance"),
        "total_por_g": per_gram(total),
    }
    with_metrics = bids.select(
        "*",
        *[
            metric.alias(name)
            for name, metric in metrics.items()
            if name not in bids.columns
        ],
    )
    return with_metrics.withColumn("ratio", 1 + F.col("premium_vs_minimo"))


def score_opportunities(classified_lots: DataFrame) -> DataFrame:
    """Add the reserve per gram, the ``opportunity_score`` and a flag for gold without watches or base metal."""
    reserve_per_gram = per_gram("valor_minimo")
    description = F.col("_upper")
    score = case_when(
        [
            (reserve_per_gram <= upper_bound, points)
            for upper_bound, points in PER_GRAM_POINTS.items()
        ],
        0,
    ) + _sum_points(
        (F.col("gold_purity").isin(*HIGH_PURITIES), HIGH_PURITY_POINTS),
        (F.col("gem_group") != rules.NO_GEMS, GEM_POINTS),
        (F.col("defect_status") == rules.WITH_DEFECT, DEFECT_POINTS),
    )
    is_clean_gold = description.contains("OURO") & ~contains_any(
        description, rules.KEYWORDS["relogio"] + rules.KEYWORDS["metal_nao_nobre"]
    )
    return (
        classified_lots.withColumn("_upper", F.upper(or_empty("descricao")))
        .withColumns(
            {
                "current_min_per_g": reserve_per_gram,
                "opportunity_score": score,
                "clean_gold_flag": is_clean_gold.cast("int"),
            }
        )
        .drop("_upper")
    )


def _sum_points(*scoring_rules: tuple[Column, int]) -> Column:
    """Sum the points of the rules whose condition is true. A null condition contributes zero."""
    return sum(
        F.when(condition, points).otherwise(0) for condition, points in scoring_rules
    )
