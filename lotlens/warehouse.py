"""The persisted warehouse: seven tables and sixteen views, queryable with SQL."""

import datetime
import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.text import all_of
from lotlens.operators import buyers, coverage, history_summaries, market, trigrams
from lotlens.operators.browsing import HistoryFilters, search_pattern
from lotlens.operators.screening import within
from lotlens.operators.warehouse_tables import current_opportunities, history_date
from lotlens.scale.concurrent import ThreadSafeMemo
from lotlens.scale.ordering import sort_order
from lotlens.scale.scratch import stage
from lotlens.sources.outputs import Outputs, row_counts
from lotlens.sources.table_set import MONTH, TableSet

# Default reference date for deciding which lots are open. Jobs never take it from the system clock,
# so reruns are deterministic.
AS_OF = datetime.date(2026, 5, 22)

TABLES = (
    "lances",
    "historical_lots",
    "current_lots",
    "buyers",
    "history_periods",
    "history_files",
    "result_files",
)


class Warehouse:
    """Access tables and views as ``warehouse[name]``. Views are built lazily on first access.

    All reads use the latest snapshot at the time the warehouse was opened, regardless of later commits.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime.date = AS_OF):
        self.spark = spark
        self.as_of = as_of
        self.tables = TableSet(spark, folder)
        self._opened = ThreadSafeMemo(self._open)
        self._exported: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._opened[name]

    def months(
        self,
        table: str,
        start: datetime.date | None = None,
        end: datetime.date | None = None,
    ) -> DataFrame:
        """Read a partitioned table, pruned to the months from ``start`` to ``end`` inclusive."""
        return self[table].filter(_month_range_filter(start, end))

    def history_candidates(self, filters: HistoryFilters) -> DataFrame:
        """Read historical lots from the partitions and files that may match. Callers must still apply ``filters``."""
        search_trigrams = trigrams.required_trigrams(search_pattern(filters.text))
        month_filter = _month_range_filter(filters.start, filters.end)
        if not search_trigrams or "history_trigrams" not in self.tables:
            return self["historical_lots"].filter(month_filter)
        file_filter = trigrams.candidate_file_filter(
            self.tables.read("history_trigrams").filter(month_filter), search_trigrams
        )
        return (
            self.tables.read("historical_lots", located=True)
            .filter(month_filter & file_filter)
            .drop("file", "file_row")
        )

    def history_coverage(self) -> DataFrame:
        """Compute coverage from monthly summaries, like ``history_facets``, or scan the lots if not yet indexed."""
        if "monthly_coverage" not in self.tables:
            return coverage.history_coverage(self["historical_lots"])
        return history_summaries.merge_monthly_coverage(
            self.tables.read("monthly_coverage")
        )

    def history_facets(self) -> DataFrame:
        if "monthly_facets" not in self.tables:
            return coverage.facet_values(
                self["historical_lots"], history_date(), history_date()
            )
        return coverage.merge_facets(self.tables.read("monthly_facets"))

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a SQL query over the tables and views, binding ``:name`` placeholders from ``parameters``."""
        for name in set(re.findall(r"\w+", query.lower())) & {*TABLES, *VIEWS}:
            self[name].createOrReplaceTempView(name)
        return self.spark.sql(query, args=parameters)

    def export(self, folder: str, file_format: str = "csv") -> dict[str, DataFrame]:
        """Write each view to a dataset of the same name and return scans of the datasets."""
        views = {name: partial(self.__getitem__, name) for name in VIEWS}
        self._exported = Outputs(self.spark, folder, file_format).write_all(views)
        return self._exported

    def contents(self) -> DataFrame:
        """Return ``name``, ``kind`` and ``row_count`` for each table and view. Exported views are not recomputed."""
        kind = (
            F.when(F.col("name").isin(*TABLES), "table").otherwise("view").alias("kind")
        )
        relations = {
            name: self[name] for name in (*TABLES, *VIEWS) if name not in self._exported
        }
        return row_counts(relations | self._exported).select("name", kind, "row_count")

    def _open(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.tables.read(name)
        return VIEWS[name](self) if name in VIEWS else stage(_SUMMARIES[name](self))


ViewDefinition = Callable[[Warehouse], DataFrame]


def _month_range_filter(
    start: datetime.date | None, end: datetime.date | None
) -> Column:
    return all_of(within(MONTH, *(day and day.isoformat()[:7] for day in (start, end))))


def _single_dimension_view(
    summary: str, dimension: str, order_by: str, label: str = "segment"
) -> ViewDefinition:
    def build_view(db: Warehouse) -> DataFrame:
        df = db[summary].filter(F.col("dimension") == dimension).drop("dimension")
        # There is one row per label from a fixed set, so a single sorted partition is enough.
        return (
            df.withColumnRenamed(label, dimension)
            .coalesce(1)
            .sortWithinPartitions(*sort_order(order_by))
        )

    return build_view


# Small aggregates shared by several views. Each is computed once per Warehouse instance.
_SUMMARIES: dict[str, ViewDefinition] = {
    "figures": lambda db: coverage.compute_summary_metrics(
        db["current_lots"], db["lances"], db["historical_lots"]
    ),
    "premiums": lambda db: market.premium_by_segment(db["lances"]),
    "offers": lambda db: market.current_value_by_segment(db["current_lots"]),
    "bands": lambda db: market.sale_stats_by_band(db["historical_lots"], db["lances"]),
}

VIEWS: dict[str, ViewDefinition] = {
    "v_market_summary": lambda db: coverage.market_summary(db["figures"]),
    "v_universe": lambda db: coverage.universe(db["figures"]),
    "v_buyer_concentration": lambda db: buyers.buyer_concentration(
        db["buyers"]
    ).orderBy("buyer_rank"),
    "v_current_opportunities": lambda db: current_opportunities(
        db.months("current_lots", db.as_of), db["lances"], db.as_of
    ),
    "v_premium_bands": lambda db: market.premium_bands(db["lances"]).orderBy(
        "premium_band"
    ),
    "v_strategy_backtest": lambda db: market.strategy_backtest(db["lances"]),
    "v_gem_value": lambda db: market.gem_value(db["lances"]),
    "v_geography": lambda db: market.geography(db["lances"]).orderBy(F.desc("lots")),
    "v_premium_by_material": _single_dimension_view(
        "premiums", "material", "-avg_ratio"
    ),
    "v_premium_by_type": _single_dimension_view("premiums", "item_type", "-avg_ratio"),
    "v_premium_by_purity": _single_dimension_view(
        "premiums", "gold_purity", "-avg_ratio"
    ),
    "v_current_value_by_material": _single_dimension_view(
        "offers", "material", "-offer_value"
    ),
    "v_current_value_by_type": _single_dimension_view(
        "offers", "item_type", "-offer_value"
    ),
    "v_current_value_by_purity": _single_dimension_view(
        "offers", "gold_purity", "-offer_value"
    ),
    "v_price_sweet_spot": _single_dimension_view(
        "bands", "price_band", "band_order", label="band"
    ),
    "v_weight_sweet_spot": _single_dimension_view(
        "bands", "weight_band", "band_order", label="band"
    ),
}
