"""Deduplication, top-N, row numbers and running sums that never sort a large group in one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.scale import task_rows
from lotlens.scale.joins import lookup
from lotlens.scale.scratch import stage

Order = Sequence[Column | str]


def sort_order(*names: str) -> list[Column]:
    """Build sort expressions with nulls last; a leading minus sign means descending."""
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in names
    ]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, with their rank in ``rank_col``.

    For ``n`` up to 1000, Spark applies the limit both before and after the shuffle, so even a hot
    key shuffles at most ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_n(df: DataFrame, order_by: Order, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, with their rank in ``rank_col``. Only those rows move to a single partition."""
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.withColumn(rank_col, _row_number_in_partition().cast("int"))


def with_sequence_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    row_number_col: str,
    *,
    sums: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order_by``, which must have no ties.

    ``sums`` adds running sums and ``previous`` adds lag values; both map output name to input column.
    ``df`` is scanned more than once, so it should be cheap to recompute. If every key fits in one task,
    a plain window is used. Otherwise, or if there are no keys, the rows are range-partitioned into even
    slices that are numbered in parallel, then offset by the totals of the preceding slices.
    """
    builder = _SequenceBuilder(order_by, row_number_col, sums or {}, previous or {})
    if (
        keys
        and df.groupBy(*keys).count().filter(F.col("count") > task_rows(df)).isEmpty()
    ):
        return builder.within(df, keys)
    return builder.continued(stage(builder.within_slices(df, keys)), keys)


def with_global_row_number(
    df: DataFrame, key: str, group_row_number_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``key`` and then by the row number within each key.

    ``df`` should be materialized. Only the per-key counts are sorted.
    """
    key_counts = with_sequence_numbers(
        df.groupBy(key).count(), [], [key], "_key_no", sums={"_through": "count"}
    )
    offsets = key_counts.select(
        key, (F.col("_through") - F.col("count")).alias("_before")
    )
    return (
        lookup(df, offsets, [key])
        .withColumn(output_col, F.col("_before") + F.col(group_row_number_col))
        .drop("_before")
    )


@dataclass
class _SequenceBuilder:
    order: Order
    number: str
    sums: Mapping[str, str]
    previous: Mapping[str, str]

    def within(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.select(
            "*",
            F.row_number().over(window).cast("long").alias(self.number),
            *[
                F.sum(column).over(running_window).alias(name)
                for name, column in self.sums.items()
            ],
            *[
                F.lag(column).over(window).alias(name)
                for name, column in self.previous.items()
            ],
        )

    def within_slices(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        partitioned_df = df.repartitionByRange(*keys, *self.order).withColumn(
            "_slice", F.spark_partition_id()
        )
        if keys or self.sums or self.previous:
            return self.within(partitioned_df, [*keys, "_slice"])
        # Row numbers alone need no window, which avoids a second shuffle.
        return partitioned_df.sortWithinPartitions(*self.order).withColumn(
            self.number, _row_number_in_partition()
        )

    def continued(self, partitioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Adjust each partition's results with the offsets and lag values from the key's preceding partitions."""
        carry = F.col("_carry")
        is_first_row = F.col(self.number) == 1
        totals = {
            name: F.coalesce(F.col(name) + carry[name], name, carry[name])
            for name in (self.number, *self.sums)
        }
        lag_values = {
            name: F.when(is_first_row, carry[name]).otherwise(F.col(name))
            for name in self.previous
        }
        # Safe to broadcast: only one key can span each boundary, so there are fewer rows than shuffle partitions.
        joined_df = lookup(
            partitioned_df,
            F.broadcast(self._carries(partitioned_df, keys)),
            [*keys, "_slice"],
        )
        return joined_df.withColumns(totals | lag_values).drop("_slice", "_carry")

    def _carries(self, partitioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the offsets and lag values to carry into each partition.

        The window runs over one row per key and partition, so a key never has more rows than shuffle partitions.
        """
        last_row = F.struct(
            *dict.fromkeys([self.number, *self.sums, *self.previous.values()])
        )
        last_rows_df = partitioned_df.groupBy(*keys, "_slice").agg(
            F.max_by(last_row, self.number).alias("_end")
        )
        window = Window.partitionBy(*keys).orderBy("_slice")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        carry = F.struct(
            *[
                F.sum(f"_end.{name}").over(preceding_window).alias(name)
                for name in (self.number, *self.sums)
            ],
            *[
                F.lag(f"_end.{column}").over(window).alias(name)
                for name, column in self.previous.items()
            ],
        )
        return last_rows_df.select(*keys, "_slice", carry.alias("_carry")).filter(
            F.col(f"_carry.{self.number}").isNotNull()
        )


def _row_number_in_partition() -> Column:
    # The lower 33 bits of this ID hold the row index within the partition.
    return F.monotonically_increasing_id() % 2**33 + 1
