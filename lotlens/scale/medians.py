"""Exact medians for groups of any size.

Spark's ``median`` holds all of a group's distinct values in one task. Only the values near the median
are needed, along with the counts below and above them. When a group may be too large for one task, a
distributed histogram locates the bin containing the median, and all other values are replaced by two
weighted boundary values. This repeats within that bin until the remaining values fit in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.scale import task_rows
from lotlens.scale.joins import stage_hot_keys, lookup
from lotlens.scale.scratch import stage

# Number of bins per unit of the initial log-scale histogram, and of sub-bins when a bin is refined.
CELLS = 1024


def counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return ``rows`` and its count. Input over the per-task limit is staged, so select only the columns needed."""
    row_count = rows.count()
    return (stage(rows) if row_count > task_rows(rows) else rows), row_count


def aggregate_with_medians(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    medians: Mapping[str, str],
    *,
    largest_group: int | None = None,
) -> DataFrame:
    """Group ``rows`` by ``keys`` and compute ``aggregates`` and exact ``medians`` (output name -> input column).

    Medians ignore nulls and average the two middle values of an even count. Without other aggregates,
    a group with only nulls may be omitted. If ``rows`` is cheap to recompute, pass ``largest_group``
    as an upper bound on the group size; otherwise the input goes through ``counted`` first.
    Only groups that exceed the per-task limit incur the extra histogram passes.
    """
    if largest_group is None:
        rows, largest_group = counted(rows)
    native_aggs = [
        *aggregates,
        *[F.median(column).alias(name) for name, column in medians.items()],
    ]
    if largest_group <= task_rows(rows):
        return rows.groupBy(*keys).agg(*native_aggs)
    if not keys:
        return _aggregate_by_histogram(rows, keys, aggregates, medians)

    hot_keys_df = stage_hot_keys(
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > task_rows(rows))
        .select(*keys)
    )
    if hot_keys_df is None:
        return rows.groupBy(*keys).agg(*native_aggs)
    small_groups_df = (
        lookup(rows, hot_keys_df, keys, "left_anti").groupBy(*keys).agg(*native_aggs)
    )
    return small_groups_df.unionByName(
        _aggregate_by_histogram(
            lookup(rows, hot_keys_df, keys, "left_semi"), keys, aggregates, medians
        )
    )


def _aggregate_by_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    medians: Mapping[str, str],
) -> DataFrame:
    group_cols = [*keys, "_measure"]
    measures = F.posexplode(F.array(*medians.values()).cast("array<double>")).alias(
        "_measure", "_value"
    )
    binned_df = _assign_bins(rows.select(*keys, measures), CELLS)
    median_bins = stage(
        _find_median_bins(_histogram(binned_df, group_cols), group_cols)
    )
    narrowed_df = _narrow_candidates(
        lookup(binned_df, median_bins, [*group_cols, "_cell"], "inner"),
        median_bins,
        group_cols,
    )
    medians_df = narrowed_df.groupBy(*keys).agg(
        *[
            _weighted_median(F.col("_measure") == index).alias(name)
            for index, name in enumerate(medians)
        ]
    )
    return (
        lookup(rows.groupBy(*keys).agg(*aggregates), medians_df, keys)
        if aggregates
        else medians_df
    )


def prior_period_medians(
    rows: DataFrame, keys: Sequence[str], period_col: str, value_col: str, name: str
) -> DataFrame:
    """For each key and period, compute the exact median of ``value_col`` over all earlier periods.

    Periods are strings, such as months, and must be few enough to collect to the driver. Only the
    histogram is replicated to later periods, not the input rows. ``rows`` is scanned three times
    and must have no null keys.
    """
    periods = sorted(
        period for (period,) in rows.select(period_col).distinct().collect()
    )
    period_array = F.lit(periods).cast("array<string>")
    later_periods = F.slice(
        period_array,
        F.array_position(period_array, F.col(period_col)).cast("int") + 1,
        len(periods),
    )

    group_cols = [*keys, period_col]
    binned_df = _assign_bins(
        rows.select(*group_cols, F.col(value_col).alias("_value")), CELLS // 8
    )
    replicated_bins = _histogram(binned_df, group_cols).withColumn(
        period_col, F.explode(later_periods)
    )
    median_bins = stage(
        _find_median_bins(_merged(replicated_bins, group_cols), group_cols)
    )
    candidates = binned_df.withColumnRenamed(period_col, "_seen").join(
        median_bins, [*keys, "_cell"]
    )
    narrowed_df = _narrow_candidates(
        candidates.filter(F.col("_seen") < F.col(period_col)), median_bins, group_cols
    )
    return narrowed_df.groupBy(group_cols).agg(
        _weighted_median(F.lit(True)).alias(name)
    )


def _assign_bins(df: DataFrame, resolution: int) -> DataFrame:
    value = F.col("_value")
    bin_index = F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)
    return df.filter(value.isNotNull()).withColumns(
        {"_weight": F.lit(1), "_cell": bin_index}
    )


def _histogram(binned_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return _merged(
        binned_df.withColumns(
            {"_low": F.col("_value"), "_high": F.col("_value"), "_rows": F.lit(1)}
        ),
        group_cols,
    )


def _merged(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("_weight", "_rows")]
    return cells.groupBy(*group_cols, "_cell").agg(
        F.min("_low").alias("_low"), F.max("_high").alias("_high"), *totals
    )


def _find_median_bins(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's median bin (``_cell``), its bounds, and the total weight ``_below`` and ``_above`` it.

    If the median falls between two bins, or in a bin of identical values, the returned bounds are
    already the two middle values and ``_cell`` is null.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_weight = F.sum("_weight").over(group_window.orderBy("_cell"))
    total_weight = F.sum("_weight").over(group_window)
    cumulative_df = histogram.withColumns(
        {
            "_below": cumulative_weight - F.col("_weight"),
            "_above": total_weight - cumulative_weight,
            "_total": total_weight,
        }
    )
    is_unresolved = (F.count("*") == 1) & (F.min("_low") < F.max("_high"))
    return (
        cumulative_df.filter(F.greatest("_below", "_above") * 2 <= F.col("_total"))
        .groupBy(*group_cols)
        .agg(
            F.when(is_unresolved, F.min("_low"))
            .otherwise(F.min("_high"))
            .alias("_low"),
            F.when(is_unresolved, F.max("_high"))
            .otherwise(F.max("_low"))
            .alias("_high"),
            *[
                F.when(is_unresolved, F.min(name)).alias(name)
                for name in ("_cell", "_rows")
            ],
            *[
                F.when(is_unresolved, F.min(name)).otherwise(1).alias(name)
                for name in ("_below", "_above")
            ],
        )
    )


def _narrow_candidates(
    candidates: DataFrame, median_bins: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Reduce each group to weighted values that fit in one task and preserve its median."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    columns = [*group_cols, "_low", "_high", "_value", "_weight"]
    # Each bound gets its own bin, so every iteration makes progress regardless of the distribution.
    refined_bin = F.when(
        value > low, F.floor(F.nanvl((value - low) / (high - low), F.lit(1.0)) * CELLS)
    ).otherwise(-1)
    while True:
        weighted_bounds = median_bins.select(
            "*",
            F.stack(F.lit(2), low, "_below", high, "_above").alias("_value", "_weight"),
        )
        narrowed_df = candidates.select(columns).union(weighted_bounds.select(columns))
        if median_bins.filter(F.col("_rows") > task_rows(median_bins)).isEmpty():
            return narrowed_df
        binned_df = stage(
            narrowed_df.select(
                *group_cols, "_value", "_weight", refined_bin.alias("_cell")
            )
        )
        median_bins = stage(
            _find_median_bins(_histogram(binned_df, group_cols), group_cols)
        )
        candidates = lookup(binned_df, median_bins, [*group_cols, "_cell"], "inner")


def _weighted_median(wanted: Column) -> Column:
    return F.percentile(F.when(wanted, F.col("_value")), 0.5, F.col("_weight"))
