"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only DataFrame functions.

A shard holds the rows whose hash starts with its prefix. Starting from the empty prefix, a bucket
is split on the next bit only while it exceeds the size limit, so shards that still fit stay stable as
the corpus grows. Splits are computed from per-prefix aggregates, ten bits per pass; the texts are
shuffled once, on write. The directory has a page per pass, so one deep bucket does not double its size.

The job entry point is ``shard_documents``, at the end of the module.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm.documents import unique_column_name
from lotlens.scale.scratch import new_output_folder, stage

SHARD_BYTES = 64 << 20

_HASH_BITS = 60
_BITS_PER_PASS = 10


@dataclass(frozen=True)
class ShardAssignment:
    rows: DataFrame  # the documents, each with its ``shard`` name
    directory: DataFrame  # ``shard``, ``depth``, ``prefix``, ``shard_bytes`` and ``shard_rows`` per shard
    listing: DataFrame  # manifest of each row's key, ``n_bytes`` and directory entry; does not scan the text


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[str] = ("doc_id",),
    name: str = "shard",
) -> ShardAssignment:
    """Hash-partition ``docs`` by ``key`` into shards of at most ``max_bytes`` of UTF-8 text.

    A shard's name is ``p`` followed by its prefix bits. Rows with equal keys, including null, share a shard
    unless they alone exceed the limit, in which case they are salted nondeterministically across shards
    under their prefix. A shard exceeds the limit only when it holds a single oversized text.
    Null and empty texts count as zero bytes. All columns are preserved, and the shard is added as column
    ``name``, replacing any existing column of that name. Empty input produces no shards.
    """
    hash_col = unique_column_name(docs, "_hash")
    bucket_col = unique_column_name(docs, "_bucket")
    hashed = docs.withColumn(
        hash_col, F.shiftrightunsigned(F.xxhash64(*key), 64 - _HASH_BITS)
    )
    assigned, sizes, buckets = _assign_buckets(
        hashed, key, hash_col, bucket_col, max_bytes
    )

    bucket = F.col(bucket_col)
    is_skewed = (bucket["shard_bytes"] > max_bytes) & (bucket["shard_rows"] > 1)
    if not buckets.filter(is_skewed).isEmpty():
        salt = F.shiftrightunsigned(
            F.xxhash64(F.monotonically_increasing_id()), 64 - _HASH_BITS
        )
        salted_hash = F.col(hash_col).bitwiseXOR(_drop_low_bits(salt, bucket["depth"]))
        # Materialize the nondeterministic salts before anything depends on them.
        overflow = stage(
            assigned.filter(is_skewed)
            .withColumn(hash_col, salted_hash)
            .drop(bucket_col)
        )
        df_pairs = zip(
            (assigned, sizes, buckets),
            _assign_buckets(overflow, key, hash_col, bucket_col, max_bytes),
        )
        assigned, sizes, buckets = (
            original.filter(~is_skewed).union(salted) for original, salted in df_pairs
        )

    shard = F.concat(
        F.lit("p"), F.lpad(F.bin(bucket["prefix"]), bucket["depth"], F.lit("0"))
    )
    entry_cols = [shard.alias("shard"), f"{bucket_col}.*"]
    listing = sizes.select("key.*", F.col("bytes").alias("n_bytes"), *entry_cols)
    return ShardAssignment(
        assigned.withColumn(name, shard).drop(hash_col, bucket_col),
        buckets.select(entry_cols),
        listing,
    )


def _assign_buckets(
    df: DataFrame, key: Sequence[str], hash_col: str, bucket_col: str, max_bytes: int
) -> list[DataFrame]:
    """Return the rows and their keys and sizes, both with ``bucket_col`` added, and the distinct buckets."""
    text_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")
    )
    sizes = stage(
        df.select(
            F.struct(*key).alias("key"), F.col(hash_col).alias("hash"), text_bytes
        )
    )
    pages = _build_hash_directory(sizes, max_bytes)
    slot_col = unique_column_name(df, "_slot")
    entry_cols = [unique_column_name(df, f"_entry{depth}") for depth in pages]

    def join_buckets(table: DataFrame, lookup_col: str) -> DataFrame:
        for entry_col, (depth, page) in zip(entry_cols, pages.items()):
            table = table.join(
                page.toDF(slot_col, entry_col),
                _hash_prefix(lookup_col, depth) == F.col(slot_col),
                "left",
            ).drop(slot_col)
        return table.withColumn(bucket_col, F.coalesce(*entry_cols)).drop(*entry_cols)

    buckets = (
        reduce(DataFrame.union, pages.values())
        .select(F.col("bucket").alias(bucket_col))
        .distinct()
    )
    return [join_buckets(df, hash_col), join_buckets(sizes, "hash"), buckets]


def _build_hash_directory(sizes: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Build directory pages mapping ``slot`` to ``bucket``, keyed by the number of hash bits that index them.

    A page has the depth of its deepest bucket. A shallower bucket fills all slots that start with its prefix.
    """
    pages = {}
    for max_depth in range(_BITS_PER_PASS, _HASH_BITS + 1, _BITS_PER_PASS):
        sizes = sizes.withColumn("prefix", _hash_prefix("hash", max_depth))
        buckets = stage(_split(sizes, max_depth, max_bytes))
        leaves = buckets.filter(F.col("settled")).drop("settled")
        oversized = buckets.filter(~F.col("settled"))
        (depth,), finished = leaves.agg(F.max("depth")).first(), oversized.isEmpty()
        if depth is not None or finished:
            num_slots = F.pow(2, (depth or 0) - F.col("depth")).cast("long")
            slots = F.sequence(
                F.col("prefix") * num_slots, (F.col("prefix") + 1) * num_slots - 1
            )
            pages[depth or 0] = stage(
                leaves.select(
                    F.explode(slots).alias("slot"), F.struct("*").alias("bucket")
                )
            )
        if finished:
            break
        sizes = stage(sizes.join(oversized, "prefix", "left_semi"))
    return pages


def _split(sizes: DataFrame, max_depth: int, max_bytes: int) -> DataFrame:
    """Split buckets up to ``max_depth`` prefix bits, marking those that need no further split as ``settled``."""
    aggs = {
        "bytes": F.sum("bytes"),
        "rows": F.sum("rows"),
        "low": F.min("low"),
        "high": F.max("high"),
    }
    agg_cols = [agg.alias(name) for name, agg in aggs.items()]
    row_stats = sizes.withColumns(
        {"rows": F.lit(1), "low": F.col("hash"), "high": F.col("hash")}
    )
    min_depth = max_depth - _BITS_PER_PASS + 1 if max_depth > _BITS_PER_PASS else 0
    prefix_stats = row_stats.groupBy("prefix").agg(*agg_cols)
    exploded = prefix_stats.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    candidates = exploded.groupBy(
        "depth",
        _drop_low_bits(F.col("prefix"), max_depth - F.col("depth")).alias("prefix"),
    ).agg(*agg_cols)

    def is_leaf(stats: Mapping[str, Column]) -> Column:
        return (stats["bytes"] <= max_bytes) | (stats["low"] == stats["high"])

    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_splits = (F.col("depth") == 0) | ~is_leaf(
        {name: agg.over(sibling_window) for name, agg in aggs.items()}
    )
    leaf_flag = is_leaf({name: F.col(name) for name in aggs})
    flagged = candidates.withColumns({"settled": leaf_flag, "made": parent_splits})
    return flagged.filter(
        F.col("made") & (F.col("settled") | (F.col("depth") == max_depth))
    ).select(
        "depth",
        "prefix",
        F.col("bytes").alias("shard_bytes"),
        F.col("rows").alias("shard_rows"),
        "settled",
    )


def _hash_prefix(hash_col: str, depth: int) -> Column:
    return F.shiftright(hash_col, _HASH_BITS - depth)


def _drop_low_bits(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)


def _write_partition_id(shard_col: str, depth: int) -> Column:
    """Map each shard of at most ``depth`` bits to its own partition, its first slot. Hash-partition deeper shards."""
    prefix_bits = F.substr(shard_col, F.lit(2))
    first_slot = F.conv(F.rpad(prefix_bits, depth, "0"), 2, 10).cast("int")
    return F.when(F.length(prefix_bits) <= depth, first_slot).otherwise(
        F.pmod(F.hash(shard_col), 1 << depth)
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment.

    Creates the folders ``shards``, with one Parquet file per shard, and ``directory`` under ``out_dir``. Partition
    folders are named ``shard=...``, with underscores added if the documents already have a column of that name.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    shard_col = (
        unique_column_name(docs, "shard")
        if "shard" in map(str.lower, docs.columns)
        else "shard"
    )
    shards = assign_shards(docs, max_bytes, name=shard_col)

    out_dir = out_dir or new_output_folder(spark)
    shards.directory.write.parquet(f"{out_dir}/directory")
    depth = max(spark.read.parquet(f"{out_dir}/directory").count() - 1, 1).bit_length()
    partitioned = shards.rows.repartitionById(
        1 << depth, _write_partition_id(shard_col, depth)
    )
    partitioned.write.partitionBy(shard_col).parquet(f"{out_dir}/shards")
    return shards.listing
