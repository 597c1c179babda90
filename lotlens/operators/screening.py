"""Filter and rank appraised catalog lots, with or without their listings, for a bid report."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.text import all_of, any_of, contains_all, contains_any, or_empty
from lotlens.scale.ordering import with_sequence_numbers, sort_order, top_n

SCORE = "score_basico"
SPREAD = "spread_objetivo_vs_spot"
FINE_COST = "custo_objetivo_por_g_fino"
SEARCH_COLUMNS = ("descricao", "de_contrato", "de_local_endereco", "no_centralizadora")
FINENESS_TOLERANCE = 0.0001

# Report sort orders. A minus sign means descending; nulls sort last in both directions.
SORT_ORDERS = {
    "score": (f"-{SCORE}", f"-{SPREAD}", f"-{FINE_COST}"),
    "spread": (f"-{SPREAD}", f"-{SCORE}", f"-{FINE_COST}"),
    "cost-fino": (FINE_COST, f"-{SCORE}"),
    "value": ("valor_minimo",),
    "weight": ("-peso_g",),
    "lot": ("lote",),
}


@dataclass(frozen=True)
class Criteria:
    """Filter criteria for lots. Every criterion is optional, bounds are inclusive, and nulls do not match.

    Text matching is literal, case-insensitive and accent-sensitive. ``contains`` and ``not_contains``
    search the concatenated descriptions, pick-up address and branch name.
    """

    contains: Sequence[str] = ()
    contains_mode: Literal["any", "all"] = "any"
    not_contains: Sequence[str] = ()
    states: Sequence[str] = ()
    branches: Sequence[str] = ()
    addresses: Sequence[str] = ()
    min_value: float | None = None
    max_value: float | None = None
    min_weight: float | None = None
    max_weight: float | None = None
    kinds: Sequence[str] = ()
    fineness: Sequence[float] = ()
    listed: bool | None = None
    lots: Sequence[str] = ()
    contracts: Sequence[str] = ()
    min_score: float | None = None
    min_spread: float | None = None
    max_fine_cost: float | None = None

    def condition(self) -> Column:
        contains_fn = {"any": contains_any, "all": contains_all}[self.contains_mode]
        search_text = F.upper(F.concat_ws(" ", *map(or_empty, SEARCH_COLUMNS)))
        fineness_matches = (
            F.abs(F.col("teor_detectado") - target) < FINENESS_TOLERANCE
            for target in self.fineness
        )
        optional_filters = [
            (self.contains, contains_fn(search_text, _upper(self.contains))),
            (self.not_contains, ~contains_any(search_text, _upper(self.not_contains))),
            (self.states, F.upper("sg_uf").isin(_upper(self.states))),
            (
                self.branches,
                contains_any(F.upper("no_centralizadora"), _upper(self.branches)),
            ),
            (
                self.addresses,
                contains_any(F.upper("de_local_endereco"), _upper(self.addresses)),
            ),
            (self.fineness, any_of(fineness_matches)),
            (self.listed is not None, F.col("visivel_na_vitrine") == self.listed),
        ]
        return all_of(
            [
                *build_isin_conditions(
                    {
                        "tipo_lote": self.kinds,
                        "lote": self.lots,
                        "contrato": self.contracts,
                    }
                ),
                *within("valor_minimo", self.min_value, self.max_value),
                *within("peso_g", self.min_weight, self.max_weight),
                *within(SCORE, low=self.min_score),
                *within(SPREAD, low=self.min_spread),
                *within(FINE_COST, high=self.max_fine_cost),
                *[condition for enabled, condition in optional_filters if enabled],
            ]
        )


def build_isin_conditions(allowed_values: Mapping[str, Sequence[str]]) -> list[Column]:
    """Return an ``isin`` condition for each column that has at least one allowed value."""
    return [
        F.col(name).isin(*values) for name, values in allowed_values.items() if values
    ]


def within(
    column: Column | str, low: object = None, high: object = None
) -> list[Column]:
    """Return an inclusive range condition for each bound that is not ``None``."""
    column = F.col(column) if isinstance(column, str) else column
    return [
        condition
        for bound, condition in ((low, column >= low), (high, column <= high))
        if bound is not None
    ]


def screen_by_profiles(
    lots: DataFrame, profiles: Mapping[str, Criteria], profile_column: str
) -> DataFrame:
    """Return one row per lot and matching profile, with the profile name in ``profile_column``. Scans ``lots`` once."""
    matched_profiles = F.array(
        *[F.when(criteria.condition(), name) for name, criteria in profiles.items()]
    )
    exploded = lots.withColumn("_met", matched_profiles).select(
        F.explode_outer("_met").alias(profile_column), *lots.columns
    )
    return exploded.dropna(subset=[profile_column])


def report_order(sort_by: str) -> tuple[str, ...]:
    """Return sort keys from ``SORT_ORDERS`` with ``row_no`` as the tiebreaker. Unknown names default to ``score``."""
    return (*SORT_ORDERS.get(sort_by, SORT_ORDERS["score"]), "row_no")


def rank_report(
    lots: DataFrame, sort_by: str = "score", limit: int | None = None
) -> DataFrame:
    """Add ``report_rank`` to lots joined with their listings, keeping the top ``limit`` rows if given."""
    order = sort_order(*report_order(sort_by), "listing_row_no")
    return (
        with_sequence_numbers(lots, [], order, "report_rank")
        if limit is None
        else top_n(lots, order, limit, "report_rank")
    )


def _upper(terms: Sequence[str]) -> list[str]:
    return [term.upper() for term in terms]
