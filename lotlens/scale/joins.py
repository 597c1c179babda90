"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.scale import task_rows
from lotlens.scale.scratch import stage

# Salt buckets are smaller than the per-task limit by this factor, since several may hash to one partition.
_REFINEMENT_FACTOR = 8

_CELL = _ROW, _PARTNER = "_row_share", "_partner_share"


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key (one in total if there are no keys).

    Null keys match each other. Spark broadcasts the lookup table if it is small enough, and otherwise
    splits skewed partitions. It can split them only when both sides come directly from a shuffle,
    which null-safe equality ensures even for a side that was just grouped by the join keys.
    """
    if not keys:
        scalar_row = lookup_df.select(F.struct(*lookup_df.columns)).scalar()
        return df.withColumn("_found", scalar_row).select(*df.columns, "_found.*")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup`` against a materialized table without relying on Spark's skew detection.

    A small lookup table is broadcast. Otherwise, rows with hot keys are salted with a hash of
    ``spread_by``, and the matching lookup row is replicated to every salt bucket.
    """
    if lookup_df.count() <= task_rows(lookup_df):
        return lookup(df, F.broadcast(lookup_df), keys)
    salt_grids = _build_salt_grids(_count_rows_per_key(keys, df, None), keys)
    if salt_grids is None:
        return lookup(df, lookup_df, keys)
    salted_df = _salt_and_replicate(df, salt_grids, keys, _ROW, spread_by)
    replicated_df = _salt_and_replicate(lookup_df, salt_grids, keys, _PARTNER, ())
    return lookup(
        salted_df.drop("_grid"), replicated_df.drop("_grid"), [*keys, *_CELL]
    ).drop(*_CELL)


def skew_safe_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    right_id_cols: Sequence[str],
    left_id_cols: Sequence[str] = (),
) -> DataFrame:
    """Left join to ``right_df``, which may have any number of rows per key. Null keys never match.

    Spark detects skew from a join's input size and never splits its right side. A key with too many
    *output* rows for one task is therefore salted over a grid: both sides are bucketed by a hash of
    their ID columns, and each grid cell joins one bucket from each side. ``left_id_cols`` may be
    omitted if ``left_df`` has one row per key.
    """
    right_df = right_df.dropna(subset=keys)
    salt_grids = _build_salt_grids(
        _count_rows_per_key(keys, left_df if left_id_cols else None, right_df), keys
    )
    if salt_grids is None:
        return left_df.join(right_df, list(keys), "left")

    # An explicit partition count stops AQE from coalescing the salted partitions because of their small input.
    salted_keys = [*keys, *_CELL]
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = _salt_and_replicate(
        left_df, salt_grids, keys, _ROW, left_id_cols
    ).repartition(num_partitions, *salted_keys)
    salted_right = (
        _salt_and_replicate(right_df, salt_grids, keys, _PARTNER, right_id_cols)
        .drop("_grid")
        .repartition(num_partitions, *salted_keys)
    )
    joined_df = salted_left.join(
        salted_right.withColumn("_met", F.lit(True)), salted_keys, "left"
    )
    # A salted key always has a match, so an unmatched replica only hit an empty bucket and can be dropped.
    return joined_df.filter(F.col("_met") | F.col("_grid").isNull()).drop(
        "_grid", "_met", *_CELL
    )


def stage_hot_keys(hot_keys_df: DataFrame) -> DataFrame | None:
    """Stage a table of hot keys, adding a broadcast hint if it is small. Return None if it is empty."""
    return None if hot_keys_df.isEmpty() else broadcast_if_small(stage(hot_keys_df))


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its row count is within the per-task limit."""
    return F.broadcast(stored) if stored.count() <= task_rows(stored) else stored


def _count_rows_per_key(
    keys: Sequence[str], left_df: DataFrame | None, right_df: DataFrame | None
) -> DataFrame:
    """Count left (``_rows``) and right (``_partners``) rows per key in one aggregation. A None side counts as 1."""
    sides = {"_rows": left_df, "_partners": right_df}
    tagged_dfs = {
        name: df.select(*keys, F.lit(name).alias("_side"))
        for name, df in sides.items()
        if df is not None
    }
    counts = [
        (F.count_if(F.col("_side") == name) if name in tagged_dfs else F.lit(1)).alias(
            name
        )
        for name in sides
    ]
    return reduce(DataFrame.union, tagged_dfs.values()).groupBy(*keys).agg(*counts)


def _build_salt_grids(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Compute each side's salt bucket count for keys whose join output exceeds the per-task limit.

    Grid cells are kept as square as possible to minimize replication.
    """
    left_count = F.col("_rows").cast("double")
    right_count = F.col("_partners")
    limit = task_rows(key_counts)
    pairs_per_cell = max(limit / _REFINEMENT_FACTOR, 1)
    left_per_cell = F.least(
        left_count, F.greatest(F.lit(pairs_per_cell**0.5), pairs_per_cell / right_count)
    )
    grid = F.struct(
        F.ceil(left_count / left_per_cell).alias(_ROW),
        F.ceil(right_count * left_per_cell / pairs_per_cell).alias(_PARTNER),
    )
    return stage_hot_keys(
        key_counts.filter(left_count * right_count > limit).select(
            *keys, grid.alias("_grid")
        )
    )


def _salt_and_replicate(
    df: DataFrame,
    salt_grids: DataFrame,
    keys: Sequence[str],
    salt_axis: str,
    id_cols: Sequence[str],
) -> DataFrame:
    """Hash each row to one bucket along ``salt_axis`` of its key's grid and replicate it along the other axis."""

    def get_bucket_count(axis: str) -> Column:
        return F.coalesce(F.col("_grid")[axis], F.lit(1))

    replication_axis = _PARTNER if salt_axis == _ROW else _ROW
    salted_df = lookup(df, salt_grids, keys).withColumn(
        salt_axis, F.pmod(F.xxhash64(*keys, *id_cols), get_bucket_count(salt_axis))
    )
    return salted_df.withColumn(
        replication_axis,
        F.explode(F.sequence(F.lit(0), get_bucket_count(replication_axis) - 1)),
    )
