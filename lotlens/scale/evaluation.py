"""Avoid rebuilding or re-evaluating expensive column expressions."""

import functools
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the expressions returned by ``build`` per SparkContext, since every Column operation is a JVM call."""

    @functools.lru_cache(maxsize=16)
    def build_cached(context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    return functools.wraps(build)(
        lambda *args: build_cached(SparkSession.active().sparkContext, *args)
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once per row even when used inside a higher-order array function."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as the column ``name`` and drop the rows where it is null.

    Predicate pushdown would inline the whole expression into the filter, but it never crosses the generator.
    """
    return df.withColumn(name, F.explode(F.array(expr))).filter(F.col(name).isNotNull())
