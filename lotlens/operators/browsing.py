"""Dashboard filters and sort orders for browsing open and past lots.

Text search on the description is case-insensitive and supports SQL LIKE wildcards: ``%`` matches any
sequence of characters and ``_`` matches a single character. Bounds are inclusive.
"""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.text import all_of, or_empty
from lotlens.operators.screening import build_isin_conditions, within
from lotlens.operators.warehouse_tables import history_date
from lotlens.scale.ordering import sort_order, top_n
from lotlens.scale.scratch import stage

# A leading minus sign means descending. Nulls sort last in both directions.
CURRENT_SORT_ORDERS = {
    "score": ("-opportunity_score", "current_min_per_g", "row_no"),
    "per_gram": ("current_min_per_g", "row_no"),
    "price": ("-valor_minimo", "row_no"),
    "weight": ("-peso_g", "row_no"),
    "date": ("data_inicio_norm", "row_no"),
}
HISTORY_SORT_ORDERS = {
    "price": ("-valor_minimo", "row_no", "bid_row_no"),
    "premium": ("premium_vs_minimo", "row_no", "bid_row_no"),
    "per_gram": ("total_por_g", "row_no", "bid_row_no"),
    "date": ("-data", "row_no", "bid_row_no"),
}


@dataclass(frozen=True)
class _SharedFilters:
    start: datetime.date | None = None
    end: datetime.date | None = None
    states: Sequence[str] = ()
    cities: Sequence[str] = ()
    item_types: Sequence[str] = ()
    materials: Sequence[str] = ()
    purities: Sequence[str] = ()
    gems: Sequence[str] = ()
    text: str = ""
    min_value: float | None = None
    max_value: float | None = None
    min_weight: float | None = None

    def _choices(self) -> list[Column]:
        allowed_values = {
            "uf": self.states,
            "cidade": self.cities,
            "item_type": self.item_types,
            "material": self.materials,
            "gold_purity": self.purities,
            "gem_group": self.gems,
        }
        return build_isin_conditions(allowed_values)


@dataclass(frozen=True)
class CurrentFilters(_SharedFilters):
    """Filters for open lots. Lots with a null weight pass the weight and price-per-gram bounds."""

    excluded_texts: Sequence[str] = ()
    defect_statuses: Sequence[str] = ()
    max_per_gram: float | None = None

    def printed(self) -> Column:
        """Return the part of the predicate that uses only raw catalog columns and can be pushed down to the scan."""
        return all_of(
            [
                *within("valor_minimo", self.min_value, self.max_value),
                *_nullable_range_filters("peso_g", low=self.min_weight),
                *_description_filters([self.text]),
                *[~is_match for is_match in _description_filters(self.excluded_texts)],
            ]
        )

    def condition(self) -> Column:
        return all_of(
            [
                self.printed(),
                *self._choices(),
                *build_isin_conditions({"defect_status": self.defect_statuses}),
                *within("data_inicio_norm", low=self.start),
                *within("data_fim_norm", high=self.end),
                *_nullable_range_filters("current_min_per_g", high=self.max_per_gram),
            ]
        )


@dataclass(frozen=True)
class HistoryFilters(_SharedFilters):
    """Filters for past lots. Nulls pass the numeric bounds, and a maximum weight or value of 0 means no limit."""

    sale_statuses: Sequence[str] = ()
    max_premium: float | None = None
    max_weight: float | None = None

    def condition(self) -> Column:
        return all_of(
            [
                *self._choices(),
                *build_isin_conditions({"sale_status": self.sale_statuses}),
                *_description_filters([self.text]),
                *within(history_date(), self.start, self.end),
                *_nullable_range_filters("premium_vs_minimo", high=self.max_premium),
                *_nullable_range_filters(
                    "peso_g", self.min_weight, self.max_weight or None
                ),
                *_nullable_range_filters(
                    "valor_minimo", self.min_value, self.max_value or None
                ),
            ]
        )


def searchable_description() -> Column:
    return F.upper(or_empty("descricao"))


def search_pattern(term: str) -> str:
    """Normalize a search term for matching against ``searchable_description``."""
    return term.strip().upper()


def top_n_per_sort_order(
    lots: DataFrame, sort_orders: Mapping[str, Sequence[str]], limit: int
) -> DataFrame:
    """Return the top ``limit`` lots for each sort order, with ``sort_by`` and ``lot_rank`` columns prepended."""
    source = stage(lots) if len(sort_orders) > 1 else lots
    rankings = {
        name: top_n(source, sort_order(*sort_keys), limit, "lot_rank")
        for name, sort_keys in sort_orders.items()
    }
    labeled_rankings = [
        ranked.withColumn("sort_by", F.lit(name)) for name, ranked in rankings.items()
    ]
    return reduce(DataFrame.unionByName, labeled_rankings).select(
        "sort_by", "lot_rank", *lots.columns
    )


def _description_filters(terms: Sequence[str]) -> list[Column]:
    patterns = [
        search_pattern(term).replace("\\", "\\\\") for term in terms if term.strip()
    ]
    return [searchable_description().like(f"%{pattern}%") for pattern in patterns]


def _nullable_range_filters(
    col_name: str, low: float | None = None, high: float | None = None
) -> list[Column]:
    return [
        condition | F.col(col_name).isNull()
        for condition in within(col_name, low, high)
    ]
