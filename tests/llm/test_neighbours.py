import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotlens.llm.neighbours import (
    Graph,
    HnswConfig,
    build_index,
    find_nearest_neighbours,
    compute_recall,
    search,
)
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns


def vectors(spark, rows, element_type="float"):
    return with_conflicting_columns(
        make_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


@pytest.mark.parametrize("clusters", [1, 60])
def test_hnsw_graph_has_high_recall(clusters):
    rng = np.random.default_rng(0)
    config = HnswConfig()
    centres = 20 * rng.normal(size=(clusters, 64))
    points = rng.choice(centres, 4100) + rng.normal(size=(4100, 64))
    queries, points = points[:100], points[100:]
    graph = Graph.build(points, config.links, config.build_beam, rng)
    assert [layer.shape[1] for layer in graph.layers()[:3]] == [32, 16, 16]
    assert all(layer.max() < len(layer) for layer in graph.layers())
    ground_truth = [
        np.linalg.norm(points - query, axis=1).argsort()[:10] for query in queries
    ]
    assert (
        np.mean(
            list(map(np.isin, ground_truth, graph.search(queries, config.search_beam)))
        )
        > 0.95
    )


def test_index_covers_all_rows_and_search_merges_shards(spark):
    vectors_df = vectors(
        spark,
        enumerate(np.random.default_rng(1).normal(size=(3000, 32)).tolist()),
        "double",
    )
    index_df = build_index(vectors_df, HnswConfig(shard_values=32_000, min_shards=1))
    assert index_df.count() == 3
    assert collect_sorted_tuples(index_df.select(F.explode("ids"))) == [
        (vec_id,) for vec_id in range(3000)
    ]
    queries_df = vectors_df.filter(F.col("vec_id") % 50 == 0)
    assert (
        compute_recall(index_df, queries_df)
        > 0.95
        > compute_recall(index_df, queries_df, settings=HnswConfig(search_beam=1))
    )


def test_query_batching_does_not_change_results(spark):
    vectors_df = vectors(
        spark, enumerate(np.random.default_rng(2).normal(size=(700, 4)).tolist())
    )
    index_df = build_index(vectors_df)
    assert collect_sorted_tuples(
        search(index_df, vectors_df, 3, HnswConfig(shard_values=1000))
    ) == collect_sorted_tuples(search(index_df, vectors_df, 3))


def test_search_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [1, 2]),
        (2, [1, -2]),
        (4, [1, 0]),
        (5, [1, 0, 0]),
    ]
    vectors_df = vectors(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_embeddings, 10)]
    )
    index_df = build_index(vectors_df)
    result_df = search(index_df, vectors_df.filter(~F.col("vec_id").isin(2, 3, 4)))
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 4, 0.0),
        (1, 2, 2, 2.0),
        (1, 3, 3, 2.0),
    ]
    assert search(index_df, vectors_df.limit(0)).isEmpty()
    assert search(build_index(vectors_df.limit(0)), vectors_df).isEmpty()


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    vectors_df = vectors(
        spark, [(vec_id, [1.0, float(vec_id * (vec_id % 2))]) for vec_id in range(4000)]
    )
    actual = collect_sorted_tuples(
        search(build_index(vectors_df), vectors_df.filter(F.col("vec_id") == 4)),
        "rank",
        "vec_id",
    )
    assert actual == list(enumerate([0, 2, *range(6, 22, 2)], 1))


def test_job_returns_exact_distances_with_high_recall(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    embeddings = dict(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = find_nearest_neighbours(spark, data_dir).collect()
    distances = [
        math.dist(embeddings[row.query_id], embeddings[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(distances, rel=1e-12)
    ground_truth = {
        (query_id, vec_id)
        for query_id in embeddings
        if query_id % 100 == 0
        for vec_id in sorted(
            embeddings,
            key=lambda vec_id: math.dist(embeddings[query_id], embeddings[vec_id]),
        )[1:11]
    }
    assert len(actual) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.95 * len(ground_truth)
