"""Dashboard queries for open lots and historical results.

When ``stored`` is true, a query's data directory is a warehouse rather than raw inputs, so parsing,
joins and classification are skipped. Searches prune months and files that cannot contain a match, and
the facet values and coverage metrics for historical lots come from monthly summaries.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators import coverage, warehouse_tables
from lotlens.operators.browsing import (
    CURRENT_SORT_ORDERS,
    HISTORY_SORT_ORDERS,
    CurrentFilters,
    HistoryFilters,
    top_n_per_sort_order,
)
from lotlens.operators.classification import BAND_COLUMNS, assign_bands, classify
from lotlens.operators.valuation import score_opportunities
from lotlens.operators.warehouse_tables import history_date, open_lots
from lotlens.plans.buyers import buyer_detail
from lotlens.plans.derived import Derived
from lotlens.plans.documents import build_inventory
from lotlens.plans.warehouse import index_warehouse, store_warehouse
from lotlens.scale.concurrent import run_concurrently
from lotlens.schemas import BUYER
from lotlens.sources.inputs import FileNames, Inputs
from lotlens.sources.outputs import Outputs
from lotlens.sources.table_set import TableSet
from lotlens.warehouse import AS_OF, Warehouse

FINE_GOLD_THIS_MONTH = CurrentFilters(
    start=AS_OF,
    end=datetime.date(2026, 6, 20),
    materials=("ouro",),
    purities=("999 / 24k", "986", "900", "750 / 18k"),
    excluded_texts=("RELÓGIO", "METAL NÃO NOBRE"),
    min_value=0,
    max_value=999_999,
    min_weight=0,
    max_per_gram=700,
)
GOLD_RINGS_IN_THE_SOUTHEAST = HistoryFilters(
    start=datetime.date(2025, 3, 1),
    end=datetime.date(2026, 3, 31),
    states=("SP", "MG", "RJ"),
    text="AN_%OURO",
    min_value=0,
    max_value=20_000,
    min_weight=3,
    max_premium=5,
)


@dataclass(frozen=True)
class Panels:
    """User-selected filters, sort orders and limits for the dashboard panels."""

    current_filters: CurrentFilters = FINE_GOLD_THIS_MONTH
    current_orders: Sequence[str] = tuple(CURRENT_SORT_ORDERS)
    current_limit: int = 800
    history_filters: HistoryFilters = GOLD_RINGS_IN_THE_SOUTHEAST
    history_orders: Sequence[str] = tuple(HISTORY_SORT_ORDERS)
    history_limit: int = 3000
    buyer: str | None = None
    buyer_limit: int = 1000
    as_of: datetime.date = AS_OF


def dashboard_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selections: Panels = Panels(),
    discover_keys: bool = False,
    file_map: str | None = None,
    file_names: FileNames | None = None,
) -> DataFrame:
    """Write and index the ``warehouse`` once, then run all panel queries against it with ``answer_panels``.

    The last three parameters are passed to ``Derived`` to support changed or legacy input layouts.
    """
    outputs = Outputs(spark, out_dir)
    tables = Derived(
        spark,
        data_dir,
        file_names=file_names,
        discover_keys=discover_keys,
        file_map=file_map,
    )
    index_warehouse(spark, store_warehouse(tables, outputs.path("warehouse")))
    return answer_panels(spark, outputs.path("warehouse"), outputs.folder, selections)


def answer_panels(
    spark: SparkSession,
    warehouse_dir: str,
    out_dir: str | None = None,
    selections: Panels = Panels(),
) -> DataFrame:
    """Run both searches and the buyer detail, facet and coverage queries read-only on an existing warehouse.

    Each row is an ``entry`` in a ``section`` of a ``panel``. Matching open lots are exported to ``out_dir``.
    """
    current_args = (
        out_dir,
        selections.current_filters,
        selections.current_orders,
        selections.current_limit,
        selections.as_of,
    )
    args_by_query = {
        search_current: current_args,
        search_history: (
            selections.history_filters,
            selections.history_orders,
            selections.history_limit,
        ),
        buyer_detail: (selections.buyer, selections.buyer_limit),
        facet_values: (selections.as_of,),
        history_coverage: (),
    }
    version = TableSet(spark, warehouse_dir).pointer
    queries = {
        query: partial(query, spark, version, *args, stored=True)
        for query, args in args_by_query.items()
    }
    current_results, history_results, buyer_bids, facets, coverage_metrics = (
        run_concurrently(spark, queries).values()
    )

    def to_panel_entries(
        df: DataFrame,
        section_col: str,
        rank_col: str,
        amount_col: str,
        bid_row_no: Column,
    ) -> DataFrame:
        entry_cols = [
            F.col(section_col).alias("section"),
            F.col(rank_col).cast("string").alias("entry"),
        ]
        lot_cols = [
            "row_no",
            bid_row_no.alias("bid_row_no"),
            "lote",
            "uf",
            "cidade",
            "gold_purity",
        ]
        return df.select(*entry_cols, *lot_cols, F.col(amount_col).alias("amount"))

    null_bid_row_no = F.lit(None).cast("long")
    coverage_strings = coverage_metrics.select(
        [F.col(name).cast("string") for name in coverage_metrics.columns]
    )
    results_by_panel = {
        "search_current": to_panel_entries(
            current_results, "sort_by", "lot_rank", "valor_minimo", null_bid_row_no
        ),
        "search_history": to_panel_entries(
            history_results, "sort_by", "lot_rank", "valor_minimo", F.col("bid_row_no")
        ),
        "buyer_detail": to_panel_entries(
            buyer_bids, BUYER, "bid_rank", "lance", null_bid_row_no
        ),
        "facet_values": facets.select(
            F.concat_ws(".", "source", "facet"), "facet_value"
        ).toDF("section", "entry"),
        "history_coverage": coverage_strings.unpivot(
            [], coverage_strings.columns, "section", "entry"
        ).dropna(),
    }
    panel_dfs = [
        df.select(F.lit(panel).alias("panel"), "*")
        for panel, df in results_by_panel.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), panel_dfs)


def current_opportunities(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = AS_OF,
    stored: bool = False,
    discover_keys: bool = False,
    file_map: str | None = None,
    file_names: FileNames | None = None,
) -> DataFrame:
    """Return open lots with their opportunity scores and expected winning bids.

    The last three parameters are passed to ``Derived`` to support changed or legacy raw input layouts.
    """
    layout_options = {
        "file_names": file_names,
        "discover_keys": discover_keys,
        "file_map": file_map,
    }
    source = (
        Warehouse(spark, data_dir)
        if stored
        else Derived(spark, data_dir, **layout_options)
    )
    bids = source["lances"] if stored else source.labelled_bids()
    lots = warehouse_tables.current_opportunities(
        _load_open_lots(source, as_of), bids, as_of
    )
    lot_cols = [
        "lote",
        "contrato",
        "uf",
        "cidade",
        "data_inicio_norm",
        "data_fim_norm",
        "valor_minimo",
        "peso_g",
    ]
    label_cols = ["material", "gold_purity", "item_type", "gem_group"]
    valuation_cols = [
        "expected_ratio",
        "expected_bid",
        "current_min_per_g",
        "clean_gold_flag",
        "opportunity_score",
    ]
    return lots.select(
        "row_no", *lot_cols, *label_cols, *valuation_cols, "listing_lookup_text"
    )


def search_current(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    filters: CurrentFilters = FINE_GOLD_THIS_MONTH,
    sort_by: Sequence[str] = tuple(CURRENT_SORT_ORDERS),
    limit: int = 800,
    as_of: datetime.date = AS_OF,
    stored: bool = False,
) -> DataFrame:
    """Return the top matching open lots per sort order and export them as the CSV dataset ``open_lots``."""
    source = Warehouse(spark, data_dir) if stored else Derived(spark, data_dir)
    lots = score_opportunities(_load_open_lots(source, as_of, filters)).filter(
        filters.condition()
    )
    lot_cols = [
        "row_no",
        "lote",
        "uf",
        "cidade",
        "data_inicio_norm",
        "gold_purity",
        "valor_minimo",
        "peso_g",
    ]
    projected = lots.select(*lot_cols, "current_min_per_g", "opportunity_score")
    top_lots = top_n_per_sort_order(
        projected, {name: CURRENT_SORT_ORDERS[name] for name in sort_by}, limit
    )
    Outputs(spark, out_dir, "csv").write("open_lots", top_lots)
    return top_lots


def search_history(
    spark: SparkSession,
    data_dir: str,
    filters: HistoryFilters = GOLD_RINGS_IN_THE_SOUTHEAST,
    sort_by: Sequence[str] = tuple(HISTORY_SORT_ORDERS),
    limit: int = 3000,
    stored: bool = False,
) -> DataFrame:
    """Return the top matching historical lots per sort order, with their sale results."""
    history = (
        Warehouse(spark, data_dir).history_candidates(filters)
        if stored
        else _load_historical_lots(spark, data_dir)
    )
    lots = history.filter(filters.condition()).withColumn("data", history_date())
    lot_cols = [
        "row_no",
        "bid_row_no",
        "uf",
        "cidade",
        "data",
        "co_leilao",
        "lote",
        "contrato",
    ]
    label_cols = ["item_type", "material", "gold_purity", "gem_group"]
    price_cols = [
        "valor_minimo",
        "lance",
        "total",
        "peso_g",
        "premium_vs_minimo",
        "total_por_g",
    ]
    detail_cols = [
        *price_cols,
        "sold",
        "sale_status",
        "auction_has_results",
        "descricao",
    ]
    projected = lots.select(*lot_cols, *detail_cols, *(label_cols if stored else ()))
    top_lots = top_n_per_sort_order(
        projected, {name: HISTORY_SORT_ORDERS[name] for name in sort_by}, limit
    )
    # Classify after the limit, so only labels used by the filters are computed over the full raw history.
    return (top_lots if stored else classify(top_lots)).select(
        "sort_by", "lot_rank", *lot_cols, *label_cols, *detail_cols
    )


def facet_values(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = AS_OF,
    stored: bool = False,
) -> DataFrame:
    """Return the available filter values and date bounds for open and historical lots."""
    source = Warehouse(spark, data_dir) if stored else Derived(spark, data_dir)
    current = coverage.facet_values(
        _load_open_lots(source, as_of),
        F.col("data_inicio_norm"),
        F.col("data_fim_norm"),
    )
    date_cols = history_date(), history_date()
    history = (
        source.history_facets()
        if stored
        else coverage.facet_values(source.historical_lots(), *date_cols)
    )
    facets = current.withColumn("source", F.lit("current")).unionByName(
        history.withColumn("source", F.lit("history"))
    )
    return facets.select("source", "facet", "facet_value")


def history_coverage(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Report how much of the historical catalog has a known result."""
    if stored:
        return Warehouse(spark, data_dir).history_coverage()
    return coverage.history_coverage(_load_historical_lots(spark, data_dir))


def metadata_coverage(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Report how many current lots have a state, a city and a start date."""
    lots = (
        Warehouse(spark, data_dir)["current_lots"]
        if stored
        else Derived(spark, data_dir).current_lots()
    )
    return coverage.metadata_coverage(lots)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current lots by price band and weight band, and downloaded files by document type."""
    inputs = Inputs(spark, data_dir)
    band_counts = coverage.value_counts(
        assign_bands(inputs["current_catalog"]), BAND_COLUMNS
    )
    return band_counts.union(
        coverage.value_counts(build_inventory(inputs), ["detected_type"])
    )


def _load_open_lots(
    source: Warehouse | Derived,
    as_of: datetime.date,
    filters: CurrentFilters = CurrentFilters(),
) -> DataFrame:
    """Load open lots, applying only the ``filters`` that can be pushed down before reading or classification."""
    if isinstance(source, Warehouse):
        return open_lots(source.months("current_lots", as_of, filters.end), as_of)
    return source.open_lots(as_of, filters.printed())


def _load_historical_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).historical_lots()
