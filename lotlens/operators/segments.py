"""Segment lots and bids along several dimensions at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from lotlens.scale.medians import aggregate_with_medians, counted

# Label columns used to segment the market. Their possible values give about 600 segments in total.
DIMENSIONS = ("material", "item_type", "gold_purity")
SEGMENT_KEYS = ["dimension", "segment"]


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Unpivot the dimension columns into ``dimension`` and ``segment``, repeating each row once per dimension."""
    return df.unpivot(
        [name for name in df.columns if name not in dimensions],
        list(dimensions),
        *SEGMENT_KEYS
    )


def aggregate_by_segment(
    df: DataFrame,
    measures: Sequence[Column | str],
    aggregates: Sequence[Column],
    medians: Mapping[str, str],
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Compute aggregates and exact medians of ``measures`` per segment. Labels are evaluated only once per row."""
    projected, count = counted(df.select(*dimensions, *measures))
    return aggregate_with_medians(
        unpivot_dimensions(projected, dimensions),
        SEGMENT_KEYS,
        aggregates,
        medians,
        largest_group=count,
    )
