import struct
from collections import Counter

import pytest
import xxhash
from pyspark.errors import AnalysisException

from lotlens.llm.sharding import assign_shards, shard_documents
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    sorted_tuples,
)


def split_recursively(rows, max_size, prefix=""):
    if len(rows) == 1 or sum(len(text) for _, text in rows) <= max_size:
        return {doc_id: f"p{prefix}" for doc_id, _ in rows}
    buckets = {"0": [], "1": []}
    for row in rows:
        buckets[
            f"{xxhash.xxh64_intdigest(struct.pack('<q', row[0]), 42):064b}"[len(prefix)]
        ].append(row)
    return split_recursively(buckets["0"], max_size, prefix + "0") | split_recursively(
        buckets["1"], max_size, prefix + "1"
    )


def test_only_oversized_buckets_split(spark):
    rows = [
        (doc_id, "x" * (5000 if doc_id % 500 == 0 else 900 if doc_id % 9 == 0 else 7))
        for doc_id in range(3000)
    ]
    expected = split_recursively(rows, 1000)
    assert (
        min(map(len, expected.values())) < 10 and max(map(len, expected.values())) > 12
    )
    assert (
        dict(
            collect_sorted_tuples(
                assign_shards(documents(spark, rows), 1000).rows, "doc_id", "shard"
            )
        )
        == expected
    )


def test_shards_respect_size_limit_with_edge_case_rows_and_hot_key(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(7, "é" * 50)] * 200,
        *[(None, "no id " * 9)] * 50,
        (8, "long " * 400_000),
    ]
    docs_df = documents(spark, rows)
    shards = assign_shards(docs_df, 1000)
    assignments = collect_sorted_tuples(shards.rows, "doc_id", "text", "shard")
    assert sorted_tuples(row[:2] for row in assignments) == sorted_tuples(rows)

    shard_sizes = Counter()
    row_counts = Counter(shard for _, _, shard in assignments)
    for _, text, shard in assignments:
        shard_sizes[shard] += len((text or "").encode())
    assert [
        (size, row_counts[shard]) for shard, size in shard_sizes.items() if size > 1000
    ] == [(2_000_000, 1)]
    assert not [
        (left, right)
        for left in shard_sizes
        for right in shard_sizes
        if left != right and right.startswith(left)
    ]
    directory_rows = collect_sorted_tuples(
        shards.directory, "shard", "shard_bytes", "shard_rows"
    )
    assert directory_rows == sorted(
        (shard, shard_sizes[shard], row_counts[shard]) for shard in shard_sizes
    )
    assert_conflicting_columns_unchanged(shards.rows.drop("shard"), docs_df)
    expected_listing = [
        (doc_id, len((text or "").encode()), shard)
        for doc_id, text, shard in assignments
    ]
    assert sorted_tuples(
        collect_sorted_tuples(shards.listing, "doc_id", "n_bytes", "shard")
    ) == sorted_tuples(expected_listing)


def test_existing_shard_column_is_preserved_and_listing_does_not_scan_text(
    spark, tmp_path
):
    documents(spark, [(1, "text", "mine")], "shard string").drop("a.b").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    listing_df = shard_documents(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_tuples(listing_df, "doc_id", "n_bytes", "shard") == [
        (1, 4, "p")
    ]
    assert not [file for file in listing_df.inputFiles() if str(tmp_path) in file]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/shards"), "shard", "shard_"
    ) == [("mine", "p")]


def test_empty_input_produces_no_shards(spark, tmp_path):
    documents(spark, []).drop("a.b").write.parquet(f"{tmp_path}/documents.parquet")
    assert shard_documents(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/out/directory").isEmpty()


def test_job_writes_one_file_per_shard_and_does_not_overwrite(
    spark, test_data, tmp_path
):
    data_dir = str(test_data / "sf0.001")
    listing = shard_documents(spark, data_dir, str(tmp_path), 100_000).collect()
    partition_dirs = sorted(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert (
        partition_dirs == sorted({f"shard={row.shard}" for row in listing})
        and len(partition_dirs) > 4
    )
    assert max(row.shard_bytes for row in listing) <= 100_000
    stored_df = spark.read.parquet(str(tmp_path / "shards")).drop("shard")
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        shard_documents(spark, data_dir, str(tmp_path))
