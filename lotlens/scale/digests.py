"""Compare wide rows by SHA-256 digests truncated to 128 bits, to avoid shuffling the full rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HALF_DIGITS = 16

# JSON serialization truncates timestamps to milliseconds by default.
_MICROSECOND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": f"{_MICROSECOND_FORMAT}XXXXX",
    "timestampNTZFormat": _MICROSECOND_FORMAT,
}


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 16-byte hash of the values in ``columns``. Null equals only null, and -0.0 is normalized to 0.0."""
    dtypes = dict(df.dtypes)
    values = [
        (F.col(name) + 0.0).alias(name) if dtypes[name] in ("float", "double") else name
        for name in columns
    ]
    return F.unhex(
        F.substring(
            F.sha2(F.to_json(F.struct(*values), _TIMESTAMP_FORMAT_OPTIONS), 256),
            1,
            2 * _HALF_DIGITS,
        )
    )


def differing_groups(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keys`` of groups whose rows differ between the two tables, including in duplicate counts.

    Digests are summed map-side, so each task shuffles one row per group. Without keys, the whole table is one group.
    """
    signed = old_df.withColumn("_sign", F.lit(-1)).unionByName(
        new_df.withColumn("_sign", F.lit(1))
    )
    digests = signed.select(
        *keys, "_sign", F.hex(row_digest(signed, old_df.columns)).alias("_digest")
    )

    def sum_signed_half(start: int) -> Column:
        digest_half = F.conv(F.substring("_digest", start, _HALF_DIGITS), 16, 10).cast(
            "decimal(20, 0)"
        )
        return F.sum(digest_half * F.col("_sign"))

    differs = (sum_signed_half(1) != 0) | (sum_signed_half(1 + _HALF_DIGITS) != 0)
    return (
        digests.groupBy(*keys)
        .agg(differs.alias("_differs"))
        .filter(F.col("_differs"))
        .drop("_differs")
    )
