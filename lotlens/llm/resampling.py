"""Select documents similar to a target dataset using importance resampling (DSIR; Xie et al., 2023).

Word n-grams are hashed into buckets. A bucket's *log ratio* compares its probability in the target and in
the corpus, and a document's *weight* is the sum of its features' log ratios. Adding Gumbel noise and taking
the top scores gives a weighted sample without replacement. All values are in thousandths of a nat.

Each text is scanned once, using overlapping regex matches that yield the n-gram spans
without building a list of words. Only the bucket counts are retained, and they are reused for both
the corpus statistics and the document weights. No text is shuffled.

The job entry point is ``resample_documents``, at the end of the module.
"""

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.text import or_empty
from lotlens.llm.documents import row_key, unique_column_name
from lotlens.llm.tasks import each_value, to_list_array, share, split_batches
from lotlens.scale.ordering import with_sequence_numbers
from lotlens.scale.scratch import stage

MAX_BUCKETS = 1 << 22

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_MULTI_SPACE_PATTERN = re.compile(rb"  +")

_BATCH_BYTES = 2 << 20
_FEATURE_COUNTS_SCHEMA = "doc_id long, content long, n_words long, n_features long, buckets array<int>, counts array<int>"


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings: n-grams of ``min_words`` to ``max_words`` words, bucketed by CRC-32."""

    min_words: int = 1
    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.min_words <= self.max_words and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Runs need at least one word, and buckets must be from 1 to {MAX_BUCKETS}."
            )

    def scanners(self) -> list["regex.Pattern"]:
        """Return one pattern per n-gram length, matching whole words in the output of ``normalize_text``."""
        patterns = (
            b" ".join([b"[^ ]++"] * length)
            for length in range(self.min_words, self.max_words + 1)
        )
        return [
            regex.compile(b"(?<![^ ])" + pattern + b"(?![^ ])") for pattern in patterns
        ]


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024


def normalize_text(text: bytes) -> bytes:
    """Lowercase UTF-8 text and separate its words with single spaces. Non-ASCII characters are left unchanged."""
    return _MULTI_SPACE_PATTERN.sub(b" ", text.translate(_NORMALIZATION_TABLE)).strip(
        b" "
    )


def feature_hashes(text: bytes, patterns: Iterable["regex.Pattern"]) -> np.ndarray:
    """Return the CRC-32 of every word n-gram in text produced by ``normalize_text``."""
    matches = chain.from_iterable(
        pattern.finditer(text, overlapped=True, concurrent=False)
        for pattern in patterns
    )
    return np.fromiter(map(zlib.crc32, map(itemgetter(0), matches)), np.uint32)


def count_features(
    docs_df: DataFrame, features: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return each row's key, ``n_words``, ``n_features``, non-empty ``buckets`` and their ``counts``."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        patterns = features.scanners()

        def featurize_text(text: bytes) -> tuple:
            normalized = normalize_text(text)
            bucket_ids = feature_hashes(normalized, patterns) % features.buckets
            return (
                normalized.count(b" ") + bool(normalized),
                len(bucket_ids),
                *np.unique(bucket_ids, return_counts=True),
            )

        for batch in split_batches(batches, _BATCH_BYTES):
            n_words, n_features, buckets, counts = zip(
                *map(featurize_text, each_value(batch["text"]))
            )
            size_cols = {
                "n_words": pa.array(n_words, pa.int64()),
                "n_features": pa.array(n_features, pa.int64()),
            }
            list_cols = {
                "buckets": to_list_array(buckets, np.int32),
                "counts": to_list_array(counts, np.int32),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "content": batch["content"],
                    **size_cols,
                    **list_cols,
                }
            )

    keyed_df = docs_df.select(
        row_key().alias("key"), or_empty("text").cast("binary").alias("text")
    )
    texts_df = keyed_df.select(
        F.col("key.doc_id").cast("long").alias("doc_id"), "key.content", "text"
    )
    return texts_df.mapInArrow(featurize_batches, _FEATURE_COUNTS_SCHEMA)


def bucket_totals(counts_df: DataFrame, features: FeatureConfig) -> np.ndarray:
    """Sum feature counts per bucket across all rows. Map-side aggregation avoids skew from frequent words."""
    totals_df = (
        counts_df.select(F.inline(F.arrays_zip("buckets", "counts")))
        .groupBy("buckets")
        .agg(F.sum("counts"))
    )
    bucket_ids, sums = (column.to_numpy() for column in totals_df.toArrow().columns)
    dense_totals = np.zeros(features.buckets, np.int64)
    dense_totals[bucket_ids] = sums
    return dense_totals


def bucket_log_ratios(
    corpus_totals: np.ndarray, target_totals: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio, with add-one (Laplace) smoothing."""
    corpus_size, target_size = (
        float(totals.sum() + len(totals)) for totals in (corpus_totals, target_totals)
    )
    ratios = (target_totals + 1.0) * corpus_size / ((corpus_totals + 1.0) * target_size)
    return np.array(
        [math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64
    )


def importance_ranks(
    docs_df: DataFrame,
    target_df: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score``, ``rank`` and ``row_key`` for every row.

    ``target_df`` only needs a ``text`` column. Sampled rows are ranked from 1 by score, with ties going to the
    smaller ID; other rows have a null rank. Noise is derived from the seed and ID, so results are deterministic.

    Null text is treated as empty and has weight 0, and long text is not truncated. A null ID is hashed as an
    empty string and sorts last in a tie. Duplicate rows are all counted and get consecutive ranks. An empty target
    is treated as a uniform distribution. Other columns are ignored, and empty input returns no rows.
    """
    corpus_counts_df = stage(count_features(docs_df, features))
    target_counts_df = count_features(
        target_df.select(F.lit(0).alias("doc_id"), "text"), features
    )
    log_ratios = bucket_log_ratios(
        bucket_totals(corpus_counts_df, features),
        bucket_totals(target_counts_df, features),
    )
    weighted_df = corpus_counts_df.withColumn(
        "weight", _weight(docs_df.sparkSession, log_ratios)
    ).drop("buckets", "counts")
    scored_df = stage(
        weighted_df.withColumn("score", F.col("weight") + _gumbel_noise(draw.seed))
    )

    is_eligible = F.col("n_words") >= draw.min_words
    sample_size = scored_df.filter(is_eligible).count() * draw.percent // 100
    order_by = [F.desc("score"), F.asc_nulls_last("doc_id"), "content"]
    ranked_df = with_sequence_numbers(
        scored_df.filter(is_eligible), [], order_by, "place"
    )
    rank = F.when(F.col("place") <= sample_size, F.col("place")).alias("rank")
    return ranked_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_words",
        "n_features",
        "weight",
        "score",
        rank,
        F.struct("doc_id", "content").alias("row_key"),
    )


def select_sampled_rows(docs_df: DataFrame, ranks_df: DataFrame) -> DataFrame:
    """Return the full ``docs_df`` row for each ``importance_ranks`` row with a non-null rank."""
    key_col = unique_column_name(docs_df, "_row_key")
    count_col = unique_column_name(docs_df, "_copies")
    sampled_df = (
        ranks_df.dropna(subset=["rank"])
        .groupBy(F.col("row_key").alias(key_col))
        .agg(F.count("*").alias(count_col))
    )
    matched_df = docs_df.join(
        stage(sampled_df), row_key() == F.col(key_col)
    ).dropDuplicates([key_col])
    return matched_df.withColumn(
        count_col, F.explode(F.sequence(F.lit(1), count_col))
    ).drop(key_col, count_col)


def resample(
    docs_df: DataFrame,
    target_df: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows of ``docs_df`` sampled by ``importance_ranks``, with all columns unchanged."""
    return select_sampled_rows(
        docs_df, importance_ranks(docs_df, target_df, features, draw)
    )


def _weight(spark: SparkSession, log_ratios: np.ndarray) -> Column:
    shared_ratios = share(spark, log_ratios)

    @F.arrow_udf("long")
    def sum_log_ratios(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        prefix_sums = np.cumsum(
            np.append(
                0,
                shared_ratios.value[buckets.flatten().to_numpy()]
                * counts.flatten().to_numpy(),
            )
        )
        offsets = buckets.offsets.to_numpy()
        return pa.array(np.diff(prefix_sums[offsets - offsets[0]]))

    return sum_log_ratios("buckets", "counts")


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), or_empty(F.col("doc_id").cast("string"))), 256
    )
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_path: str | None = None,
    features: FeatureConfig = FeatureConfig(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Weight each document by its similarity to a target dataset and draw a ranked, weighted sample.

    The target is the Parquet table at ``target_path``, defaulting to ``benchmark.parquet`` in ``data_dir``. If
    ``out_dir`` is set, write the sampled documents there as ``documents.parquet``.
    """
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ranks_df = importance_ranks(
        docs_df,
        spark.read.parquet(target_path or f"{data_dir}/benchmark.parquet"),
        features,
        draw,
    )
    if out_dir:
        select_sampled_rows(docs_df, ranks_df).write.parquet(
            f"{out_dir}/documents.parquet"
        )
    return ranks_df.select("doc_id", "n_features", "weight", "score", "rank")
