"""Training corpus pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage but
the last preserves the input columns. Texts are never truncated, all columns are nullable, and empty
input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotlens.llm.byte_bpe import ByteBpe, encode, with_digests
from lotlens.llm.exact_duplicates import drop_exact_duplicates
from lotlens.llm.mixing import SOURCE_WEIGHTS, cyclic_weights, mix
from lotlens.llm.simhash import SimHash, drop_near_duplicates
from lotlens.llm.toxicity import drop_toxic, fit_toxicity_with_holdout
from lotlens.scale.scratch import stage_step


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null and empty texts are kept, and nothing is dropped if there are no toxic labels. Duplicate rows
    are kept or dropped together.
    """
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, fit_toxicity_with_holdout(docs, labels_df))


def without_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest ID.

    Null, empty and blank texts form one group. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Texts without words form one cluster, null IDs sort last, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimHash(shingle_words=4, max_distance=4))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source's share of words matches its weight.

    Null is treated as a separate source, texts without words are dropped, and duplicate rows are
    sampled identically.
    """
    return mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, token count and digests for verifying the encode/decode round trip.

    Null and empty texts have no tokens. Duplicate documents each produce a row.
    """
    return with_digests(
        encode(docs.select("doc_id", "text"), ByteBpe.from_file(), decode_again=True)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_duplicates),
    ("simhash_near_dedup", without_near_duplicates),
    ("mix_sources", mixed),
    ("byte_bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage_fn in STAGES:
        docs = stage_step(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
