import contextlib
import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from lotlens.llm.vector_codes import (
    OWNER_KEY,
    Codebooks,
    ClusterMembers,
    QuantizerConfig,
    compress_vectors,
    decode,
    encode,
    initialize_members,
    train_codebooks,
    updated,
)
from tests.helpers import executed_plan, make_df, settings, collect_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<float>, label int"
SMALL_QUANTIZER = QuantizerConfig(parts=2, entries=5, rounds=3)


def reference_quantization(rows, quantizer=QuantizerConfig()):
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    subvector_dim = math.ceil(
        max(len(vector) for _, vector, _ in valid_rows) / quantizer.parts
    )

    def split_vector(vector):
        quantized = [math.floor(256 * x) for x in vector] + [
            0
        ] * subvector_dim * quantizer.parts
        return [
            quantized[position * subvector_dim :][:subvector_dim]
            for position in range(quantizer.parts)
        ]

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, split_vector(row[1])))
    vectors = [split_vector(vector) for _, vector, _ in valid_rows]
    codebooks = [list(subvectors) for subvectors in zip(*vectors[: quantizer.entries])]
    for codebook, subvectors in list(zip(codebooks, zip(*vectors))) * quantizer.rounds:
        assignments = [
            find_nearest_centroid(subvector, codebook)[1] for subvector in subvectors
        ]
        for index in set(assignments):
            members = [
                subvector
                for subvector, cluster_id in zip(subvectors, assignments)
                if cluster_id == index
            ]
            codebook[index] = [
                sum(components) // len(members) for components in zip(*members)
            ]

    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    encoded_rows, label_errors = [], Counter()
    for (vec_id, _, label), vector in zip(valid_rows, vectors):
        distances, code = zip(*map(find_nearest_centroid, vector, codebooks))
        encoded_rows.append((vec_id, bytes(code).hex(), sum(distances), label))
        label_errors[label] += sum(distances)
    return sorted_tuples(
        (*row, label_errors[label], digest) for *row, label in encoded_rows
    )


def make_low_cardinality_rows(count):
    """Generate rows with few distinct components, so duplicate centroids, distance ties and negative means are common."""
    rng = random.Random(0)
    components = [step / 256 for step in range(-3, 3)]
    return [
        (vec_id, rng.choices(components, k=4), rng.choice([1, 2, None]))
        for vec_id in range(count)
    ]


def run_compression(spark, data_dir, rows, quantizer=SMALL_QUANTIZER):
    make_df(spark, rows, SCHEMA).repartition(3).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return sorted_tuples(
        compress_vectors(spark, str(data_dir), quantizer=quantizer).collect()
    )


@pytest.mark.parametrize("rounds", [0, 1, 3])
def test_codes_match_brute_force_on_ties_and_edge_cases(spark, tmp_path, rounds):
    invalid_rows = [
        (-9, None, 1),
        (-8, [0.0, None], 1),
        (-7, [math.nan] * 4, 1),
        (-6, [-math.inf] * 9, None),
    ]
    edge_cases = [
        (None, [1.0] * 4, 1),
        (-1, [0.5] * 4, 2),
        (-1, [0.5] * 4, 2),
        (-1, [-0.25], 2),
        (500, [], None),
    ]
    rows = [*make_low_cardinality_rows(150), *invalid_rows, *edge_cases]
    quantizer = QuantizerConfig(parts=2, entries=5, rounds=rounds)
    assert run_compression(spark, tmp_path, rows, quantizer) == reference_quantization(
        rows, quantizer
    )


def test_quantization_error_is_zero_with_fewer_vectors_than_centroids(spark, tmp_path):
    rows = [(1, [0.5, -0.5, 0.25], 7), (2, [0.0, 1.0, 2.0], 7)]
    actual = run_compression(spark, tmp_path, rows)
    assert [row[:4] for row in actual] == [(1, "0000", 0, 0), (2, "0101", 0, 0)]
    assert actual == reference_quantization(rows, SMALL_QUANTIZER)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    assert run_compression(spark, tmp_path, rows) == []
    assert compress_vectors(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="too large"):
        train_codebooks(make_df(spark, [(1, [-1e30], 1)], SCHEMA))


def test_only_reassigned_members_move_and_owner_totals_avoid_shuffle(spark):
    vectors_df = make_df(
        spark,
        enumerate([[0], [1], [2], [3], [20], [22]]),
        "vec_id long, vector array<long>",
    )
    codebooks = Codebooks(np.array([[[0], [1]]]), 1)
    with contextlib.closing(ClusterMembers(spark)) as members:
        members.admit(initialize_members(vectors_df, codebooks, members.buckets))
        codebooks = updated(codebooks, members)
        assert codebooks.entries.tolist() == [[[0], [9]]]
        members.reassign(codebooks)
        assert collect_sorted_tuples(members.migrants(), "entry", "part") == [
            (0, [1]),
            (0, [2]),
            (0, [3]),
        ]
        assert collect_sorted_tuples(members.residents().groupBy("entry").count()) == [
            (0, 4),
            (1, 2),
        ]
        assert "Exchange" not in executed_plan(members.owner_totals(1))
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("lloyd")
    ]


def test_skewed_cluster_is_split_across_owner_keys(spark):
    skewed_df = spark.range(4000).selectExpr("id AS vec_id", "array(5L) AS vector")
    owner_counts_df = (
        initialize_members(skewed_df, Codebooks(np.array([[[5], [9]]]), 1), buckets=20)
        .groupBy(*OWNER_KEY)
        .count()
    )
    assert (
        max(count for (count,) in collect_sorted_tuples(owner_counts_df, "count"))
        < 4000 / 20
    )


def test_encode_preserves_other_columns_and_adds_extra_dimensions_to_error(spark):
    vectors_df = with_conflicting_columns(
        make_df(spark, make_low_cardinality_rows(30), SCHEMA).drop("label")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        codebooks = train_codebooks(vectors_df, SMALL_QUANTIZER)
    assert_conflicting_columns_unchanged(
        encode(vectors_df, codebooks).drop("code", "error"), vectors_df
    )
    unseen_df = make_df(
        spark, [(1, [0.0] * 4, 0), (2, [0.0] * 4 + [3 / 256], 0)], SCHEMA
    ).selectExpr("*", "'x' AS error")
    (_, base_error), (_, extra_dim_error) = collect_sorted_tuples(
        encode(unseen_df, codebooks), "vec_id", "error"
    )
    assert extra_dim_error == base_error + 9


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_job_matches_brute_force_and_stored_codes_decode(
    spark, test_data, tmp_path, name
):
    if not (test_data / name).exists():
        pytest.skip(f"TEST_DATA_DIR has no folder {name}")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{test_data}/{name}/embeddings.parquet"),
        "vec_id",
        "embedding",
        "label",
    )
    assert sorted_tuples(
        compress_vectors(spark, str(test_data / name), str(tmp_path)).collect()
    ) == reference_quantization(rows)

    vectors_by_id = {vec_id: vector for vec_id, vector, _ in rows}
    codebooks = Codebooks.from_table(spark.read.parquet(f"{tmp_path}/codebooks"))
    for row in decode(spark.read.parquet(f"{tmp_path}/codes"), codebooks).collect():
        residuals = np.floor(np.array(vectors_by_id[row.vec_id]) * 256) - np.floor(
            np.array(row.decoded) * 256
        )
        assert (residuals**2).sum() == row.error
