"""Bid planning jobs: listing price history and bid selection by expected gain."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions import file_ids
from lotlens.functions.amounts import parse_brl_price
from lotlens.operators.classification import flag_keywords
from lotlens.operators.listings import MATCH_KEYS, with_match_keys
from lotlens.operators.market import MARKUPS
from lotlens.operators.valuation import DEFAULT_PRICING, Pricing, price_lots
from lotlens.operators.warehouse_tables import open_lots
from lotlens.plans.derived import Derived
from lotlens.scale.joins import lookup
from lotlens.scale.ordering import first_per_key, with_sequence_numbers
from lotlens.scale.scratch import stage
from lotlens.sources.inputs import Inputs
from lotlens.warehouse import AS_OF, Warehouse


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history for each listed lot from repeated and late-arriving crawls.

    A validity period runs from a price's first observation to the next price change, so a lot's periods
    have no overlaps or gaps, and reverting to an earlier price starts a new period. Rows missing a match
    key, a timestamp or a parseable price are dropped. Timestamp ties keep the last row to arrive.
    """
    listings = with_match_keys(Inputs(spark, data_dir)["listings"]).withColumn(
        "price", parse_brl_price("valor")
    )
    keyed_listings = listings.filter(
        (F.col("lot_key") != "") & (F.col("contract_key") != "")
    )
    valid_listings = keyed_listings.select(
        *MATCH_KEYS, "fetched_at", "price", "row_no"
    ).dropna()
    observations = stage(
        first_per_key(
            valid_listings, [*MATCH_KEYS, "fetched_at"], [F.desc("row_no")]
        ).drop("row_no")
    )

    # Append a sentinel row per lot (null timestamp and price) so that the last period also ends with a change.
    with_sentinels = observations.unionByName(
        observations.select(MATCH_KEYS).distinct(), allowMissingColumns=True
    )
    lag_cols = {"valor_num": "price", "last_seen": "fetched_at"}
    ordered = with_sequence_numbers(
        with_sentinels,
        MATCH_KEYS,
        [F.asc_nulls_last("fetched_at")],
        "sighting_no",
        previous=lag_cols,
    )
    changes = stage(ordered.filter(~F.col("price").eqNullSafe(F.col("valor_num"))))

    period_start_cols = {
        "valid_from": "fetched_at",
        "first_no": "sighting_no",
        "earlier_price": "valor_num",
    }
    periods = with_sequence_numbers(
        changes, MATCH_KEYS, ["sighting_no"], "change_no", previous=period_start_cols
    )
    return periods.filter(F.col("change_no") > 1).select(
        *MATCH_KEYS,
        (F.col("change_no") - 1).cast("int").alias("version_no"),
        "valor_num",
        "valid_from",
        "last_seen",
        F.col("fetched_at").alias("valid_to"),
        (F.col("sighting_no") - F.col("first_no")).alias("sightings"),
        F.try_divide("valor_num", "earlier_price").alias("price_ratio"),
    )


def plan_bids(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = AS_OF,
    pricing: Pricing = DEFAULT_PRICING,
    markups: Sequence[float] = MARKUPS,
    stored: bool = False,
) -> DataFrame:
    """Select the bid with the highest expected gain for each open lot, and rank the bids for budget allocation.

    Expected gain is the lot's gold value minus its cost including the fee, multiplied by the historical
    win rate of that markup for lots of the same purity. ``decision`` is ``bid``, ``pass``, or ``unvalued`` for
    a lot without a gold value or a reserve. Bids are ranked by expected gain per unit cost; filter on
    ``running_cost`` to get the plan for a given budget. Lots in multiple catalogs are deduplicated to the
    latest version. If ``stored`` is true, ``data_dir`` is a warehouse rather than raw inputs.
    """
    if not markups:
        raise ValueError("There must be at least one markup to choose from.")
    if stored:
        warehouse = Warehouse(spark, data_dir)
        offers = open_lots(warehouse.months("current_lots", as_of), as_of)
        bids = warehouse["lances"]
    else:
        data = Derived(spark, data_dir)
        offers = data.open_lots(as_of, F.lit(True))
        bids = data.labelled_bids()
    latest_offers = first_per_key(
        offers,
        ["lote", "contrato"],
        [file_ids.issued("history_file_id").desc(), F.desc("row_no")],
    )
    metal_value = (F.col("peso_g") * F.col("spot_por_g_teor")).alias("metal_value")
    lot_cols = ["row_no", "lote", "contrato", "gold_purity", "valor_minimo"]
    valued_lots = price_lots(flag_keywords(latest_offers), pricing).select(
        *lot_cols, metal_value
    )

    win_rates = F.array(
        *[
            F.count_if(F.col("premium_vs_minimo") <= markup) / F.count("*")
            for markup in markups
        ]
    )
    # Safe to broadcast: the aggregate has only one row per purity label.
    with_win_rates = lookup(
        valued_lots,
        F.broadcast(bids.groupBy("gold_purity").agg(win_rates.alias("win_rates"))),
        ["gold_purity"],
    )
    is_valued = (F.col("metal_value") > 0) & (F.col("valor_minimo") > 0)
    is_profitable = is_valued & (F.col("best.expected_gain") > 0)
    decision = (
        F.when(is_profitable, "bid").when(is_valued, "pass").otherwise("unvalued")
    )
    with_best_bid = with_win_rates.withColumn(
        "best", _best_bid(markups, pricing.fee_rate)
    )
    lot_decisions = stage(
        with_best_bid.select(*valued_lots.columns, decision.alias("decision"), "best")
    )

    planned_bids = (
        lot_decisions.filter(F.col("decision") == "bid")
        .select("*", "best.*")
        .drop("best")
    )
    roi_order = [(F.col("expected_gain") / F.col("cost")).desc(), "row_no"]
    ranked_bids = with_sequence_numbers(
        planned_bids, [], roi_order, "plan_rank", sums={"running_cost": "cost"}
    )
    skipped_lots = lot_decisions.filter(F.col("decision") != "bid").drop("best")
    return ranked_bids.unionByName(skipped_lots, allowMissingColumns=True)


def _best_bid(markups: Sequence[float], fee_rate: float) -> Column:
    """Return a struct of bid terms for the markup with the highest expected gain, breaking ties by lowest markup."""

    def build_candidate(index: int, markup: float) -> Column:
        bid = F.col("valor_minimo") * (1 + markup)
        win_rate = F.coalesce(F.col("win_rates")[index], F.lit(0.0))
        cost = bid * (1 + fee_rate)
        gain = win_rate * (F.col("metal_value") - cost)
        terms = {
            "bid_markup": F.lit(markup),
            "bid": bid,
            "cost": cost,
            "win_rate": win_rate,
            "expected_gain": gain,
        }
        return F.struct(
            (-gain).alias("loss"),
            F.struct(*[terms[name].alias(name) for name in terms]).alias("terms"),
        )

    return F.array_min(
        F.array(
            *[
                build_candidate(index, float(markup))
                for index, markup in enumerate(markups)
            ]
        )
    )["terms"]
