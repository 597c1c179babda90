"""Shared helpers for corpus jobs: row keys, filtering by keep/drop decisions, and sampling for classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.scale.joins import salted_lookup
from lotlens.scale.scratch import stage

# Only ASCII whitespace is treated as a word delimiter.
WHITE_SPACE = " \t\n\v\f\r"


def row_key(*extra_columns: str) -> Column:
    """Build a row key that tolerates duplicate or null IDs. Rows equal in ID, text and ``extra_columns`` share a key."""
    return F.struct(
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text", *extra_columns).alias("content"),
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase ``name`` until it is not a substring of any column name in ``df``."""
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` marked ``kept`` in ``decisions`` (one row per document).

    Only keys with rows to drop are joined, which avoids shuffling the text as long as there are few of them.
    """
    key_stats = decisions.groupBy("row_key").agg(
        F.bool_or("kept").alias("some"), F.count("*").alias("rows")
    )
    key_col = unique_column_name(docs, "_row_key")
    affected_keys = stage(
        key_stats.filter(~F.col("some") | (F.col("rows") > 1)).select(
            F.col("row_key").alias(key_col), "some"
        )
    )
    unaffected_docs = docs.join(
        affected_keys.select(key_col), row_key() == F.col(key_col), "left_anti"
    )
    duplicate_keys = affected_keys.filter(F.col("some")).select(key_col)
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_docs = docs.join(duplicate_keys, row_key() == F.col(key_col))
    return unaffected_docs.union(duplicate_docs.dropDuplicates([key_col]).drop(key_col))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``; false for a null ID."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def bounded_sample(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct, untruncated examples (``label``, UTF-8 ``text``) totalling at most ``max_bytes`` of text.

    Each label gets an equal quota, filled in text hash order so that the sample is reproducible. Null
    labels, empty texts and individual texts larger than the quota are excluded.
    """
    labelled = examples.filter(F.col("label").isNotNull()).select(
        "label", F.col("text").cast("binary")
    )
    quota = max_bytes // max(examples.select("label").dropna().distinct().count(), 1)
    candidates = labelled.filter(F.length("text").between(1, quota)).withColumn(
        "draw", uniform("text")
    )

    # Downsample each label to about twice its quota to keep the window partitions below small.
    rate = F.greatest(F.min("draw"), 2 * quota / F.sum(F.length("text")))
    rates = stage(candidates.groupBy("label").agg(rate.alias("rate")))
    downsampled = (
        salted_lookup(candidates, rates, ["label"], ["draw"])
        .filter(F.col("draw") <= F.col("rate"))
        .distinct()
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    return (
        downsampled.withColumn("filled", cumulative_bytes)
        .filter(F.col("filled") <= quota)
        .select("label", "text")
    )
