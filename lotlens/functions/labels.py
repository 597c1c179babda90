"""Column expressions for the classification rules in ``lotlens.rules``. Labels are never null."""

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlens import rules
from lotlens.functions.text import (
    SPACE,
    contains_any,
    case_when,
    with_number_boundaries,
)

Vocabulary = Mapping[str, Sequence[str]]

SEPARATOR = ", "


def material(
    normalized_text: Column, vocabulary: Vocabulary = rules.MATERIALS
) -> Column:
    return case_when(
        [
            (contains_any(normalized_text, keywords), label)
            for label, keywords in vocabulary.items()
        ],
        rules.OTHER,
    )


def gold_purity(
    normalized_text: Column, vocabulary: Vocabulary = rules.PURITIES
) -> Column:
    """Return the label of the highest-purity hallmark in text that mentions gold or a karat mark."""
    label_by_mark = {
        mark: label for label, marks in vocabulary.items() for mark in marks
    }
    karat_marks = [mark for mark in label_by_mark if mark.endswith("K")]
    # Fine gold may also be written in parts per thousand, e.g. 9999/1000, which maps to hallmark 999.
    hallmark_pattern = with_number_boundaries(r"(\d\d[\dK])(?:(?<=999)\d+/1000)?")
    hallmark_label = _highest_priority_value(
        F.regexp_extract_all(normalized_text, F.lit(hallmark_pattern), 1), label_by_mark
    )
    fallback_label = F.when(
        normalized_text.contains("OURO BAIXO"), rules.UNMARKED_LOW_GOLD
    ).otherwise(rules.UNMARKED_GOLD)
    is_gold = normalized_text.contains("OURO") | normalized_text.rlike(
        with_number_boundaries("|".join(karat_marks))
    )
    return F.when(is_gold, F.coalesce(hallmark_label, fallback_label)).otherwise(
        rules.NO_GOLD
    )


def item_type(
    normalized_text: Column, vocabulary: Vocabulary = rules.ITEM_TYPES
) -> Column:
    top_labels = F.substring_index(
        _concat_matching_labels(normalized_text, vocabulary),
        SEPARATOR,
        rules.ITEM_TYPES_PER_LOT,
    )
    return _default_if_empty(top_labels, rules.OTHER)


def gem_group(normalized_text: Column, vocabulary: Vocabulary = rules.GEMS) -> Column:
    return _default_if_empty(
        _concat_matching_labels(normalized_text, vocabulary), rules.NO_GEMS
    )


def defect_status(
    normalized_text: Column, keywords: Sequence[str] = rules.DEFECT_WORDS
) -> Column:
    return F.when(contains_any(normalized_text, keywords), rules.WITH_DEFECT).otherwise(
        rules.NO_DEFECT
    )


def fineness(upper_text: Column) -> Column:
    """Return the highest fineness marked after the word OURO, or null.

    A comma may separate the word from the hallmark, except before 999.
    """
    hallmark_pattern = (
        rf"OURO{SPACE}*+(?:,{SPACE}*+(?!999))?({'|'.join(rules.FINENESS)})"
    )
    return _highest_priority_value(
        F.regexp_extract_all(upper_text, F.lit(hallmark_pattern), 1), rules.FINENESS
    )


def price_band(price: Column) -> Column:
    return _assign_band(price, rules.PRICE_BANDS, operator.lt)


def weight_band(grams: Column) -> Column:
    return _assign_band(grams, rules.WEIGHT_BANDS, operator.lt)


def premium_band(premium: Column) -> Column:
    return _assign_band(premium, rules.PREMIUM_BANDS, operator.le)


def sale_status(is_sold: Column, auction_has_results: Column) -> Column:
    return (
        F.when(is_sold, rules.SOLD)
        .when(auction_has_results, rules.UNSOLD)
        .otherwise(rules.NO_RESULT)
    )


def _assign_band(
    value: Column,
    bands: Mapping[str, float | None],
    compare: Callable[[Column, float], Column],
) -> Column:
    """Return the first band whose upper bound the value satisfies. Nulls fall through to the last band."""
    *bounded_labels, default_label = bands
    return case_when(
        [(compare(value, bands[label]), label) for label in bounded_labels],
        default_label,
    )


def _concat_matching_labels(normalized_text: Column, vocabulary: Vocabulary) -> Column:
    return F.concat_ws(
        SEPARATOR,
        *[
            F.when(contains_any(normalized_text, keywords), label)
            for label, keywords in vocabulary.items()
        ],
    )


def _default_if_empty(text: Column, default: str) -> Column:
    """Replace an empty string with ``default`` without evaluating ``text`` twice."""
    return F.regexp_replace(text, r"\A\z", default)


def _highest_priority_value(
    matched_keys: Column, mapping: Mapping[str, object]
) -> Column:
    """Return the value of the first key in ``mapping`` that appears in ``matched_keys``."""
    keys = F.lit(list(mapping))
    best_key = F.get(F.array_intersect(keys, matched_keys), 0)
    return F.try_element_at(
        F.map_from_arrays(keys, F.lit(list(mapping.values()))), best_key
    )
