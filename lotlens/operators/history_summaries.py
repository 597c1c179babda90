"""Monthly pre-aggregates of historical lots that roll up to exact metrics for any set of months.

Row counts are additive, and each date belongs to exactly one month. Auctions can span months, so
each month stores a bitmap of its auction numbers, and the bitmaps are merged for distinct counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.operators.coverage import STATUS_COUNTS
from lotlens.operators.warehouse_tables import history_date

_COUNTS = ("lot_rows", *STATUS_COUNTS)
_BITMAPS = ("auctions", "auctions_with_results")


def assign_auction_numbers(
    lots: DataFrame, existing_numbers: DataFrame | None = None
) -> DataFrame:
    """Assign a surrogate key ``auction_no`` to each ``auction_key``, preserving ``existing_numbers``.

    The numbering is nondeterministic, so materialize the result before using it. Numbers are
    consecutive within a partition, which is enough to keep the bitmaps dense.
    """
    auctions = lots.select("auction_key").distinct()
    generated_number = F.monotonically_increasing_id() + 1
    if existing_numbers is None:
        return auctions.withColumn("auction_no", generated_number)
    max_number = existing_numbers.agg(F.max("auction_no")).first()[0] or 0
    return existing_numbers.union(
        auctions.join(existing_numbers, "auction_key", "left_anti").withColumn(
            "auction_no", generated_number + max_number
        )
    )


def monthly_coverage(lots: DataFrame, auction_numbers: DataFrame) -> DataFrame:
    """Aggregate counts, date bounds, and day and auction bitmaps by ``month`` and auction number ``bucket``."""
    auctions = (
        lots.withColumn("date", history_date())
        .groupBy("month", "auction_key")
        .agg(
            F.count("*").alias("lot_rows"),
            *[
                F.count_if(F.col("sale_status") == status).alias(name)
                for name, status in STATUS_COUNTS.items()
            ],
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
            F.bit_or(F.expr("shiftleft(1L, day(date))")).alias("days"),
            F.bool_or("auction_has_results").alias("has_results"),
        )
    )
    bit_position = F.bitmap_bit_position("auction_no")
    bucket = F.bitmap_bucket_number("auction_no").alias("bucket")
    return (
        auctions.join(auction_numbers, "auction_key")
        .groupBy("month", bucket)
        .agg(
            *[F.sum(name).alias(name) for name in _COUNTS],
            F.min("min_date").alias("min_date"),
            F.max("max_date").alias("max_date"),
            F.bit_or("days").alias("days"),
            F.bitmap_construct_agg(bit_position).alias("auctions"),
            F.bitmap_construct_agg(F.when(F.col("has_results"), bit_position)).alias(
                "auctions_with_results"
            ),
        )
    )


def merge_monthly_coverage(monthly_summaries: DataFrame) -> DataFrame:
    """Roll up monthly summaries into the row that ``history_coverage`` would return for the same lots."""
    date_counts = monthly_summaries.groupBy("month").agg(
        F.bit_count(F.bit_or("days")).alias("distinct_dates")
    )
    auction_counts = monthly_summaries.groupBy("bucket").agg(
        *[F.bitmap_count(F.bitmap_or_agg(name)).alias(name) for name in _BITMAPS]
    )
    lot_metrics = monthly_summaries.select(*_COUNTS, "min_date", "max_date")
    combined = lot_metrics.unionByName(
        date_counts, allowMissingColumns=True
    ).unionByName(auction_counts, allowMissingColumns=True)
    sum_columns = ["lot_rows", "distinct_dates", *_BITMAPS, *STATUS_COUNTS]
    date_bounds = [
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    ]
    return combined.agg(
        *[F.sum(name).alias(name) for name in sum_columns], *date_bounds
    ).fillna(0)
