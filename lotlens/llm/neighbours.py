"""Approximate nearest neighbour search: build an HNSW graph per shard and merge the per-shard results.

Vectors are rows of ``vec_id`` and ``embedding``. A row is dropped if its ID is null, or if its embedding
is null, empty, all zeros, or contains a null or non-finite value. Rows are deduplicated.
Only vectors of the same dimension are compared, and other columns are ignored.

In this implementation of the hierarchical navigable small-world graph (Malkov and Yashunin, 2018), nodes
are numbered from the top layer down, so each layer holds a prefix of them and has a fixed-width adjacency
table, padded with -1. Searches and insertions are batched so that NumPy can vectorize them.

The job entry point is ``find_nearest_neighbours``, at the end of the module.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.tasks import iter_rows, to_list_array, is_run_start, concat_ranges
from lotlens.scale.joins import salted_lookup
from lotlens.scale.ordering import top_per_key
from lotlens.scale.scratch import stage, stage_step

_BATCH_SIZE = 256  # searches per vectorized batch
_STRIDE = 4  # nodes expanded per search in each iteration
_VALUES_PER_BATCH = 1 << 18

_QUERY_BLOCK_SIZE = 256


@dataclass(frozen=True)
class Graph:
    vectors: np.ndarray
    layer_sizes: np.ndarray  # nodes per layer, bottom layer first
    neighbours: (
        np.ndarray
    )  # flattened, concatenated adjacency tables; the bottom layer's is twice as wide

    @classmethod
    def build(
        cls,
        vectors: np.ndarray,
        num_links: int,
        beam_width: int,
        rng: np.random.Generator,
    ) -> "Graph":
        """Index distinct, shuffled ``vectors``, linking each to ``num_links`` of ``beam_width`` candidates per layer."""
        levels = rng.geometric(1 - 1 / num_links, len(vectors))
        layer_sizes = np.bincount(levels)[:0:-1].cumsum()[::-1]
        graph = cls(
            vectors,
            layer_sizes,
            np.full((layer_sizes.sum() + layer_sizes[0]) * num_links, -1, np.int32),
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            # Nodes in the same batch cannot link to each other, so keep batches small relative to the graph.
            nodes = np.arange(
                num_inserted,
                min(
                    num_inserted + min(num_inserted // 8 + 1, _BATCH_SIZE), len(vectors)
                ),
            )
            graph._insert(nodes, num_links, beam_width)
            num_inserted += len(nodes)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` nearest nodes found for each query, padded with -1."""
        bottom_layer, *upper_layers = self.layers()
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            entry_points = np.zeros(len(batch), np.int32)
            for layer in reversed(upper_layers):
                entry_points = self._explore(layer, batch, entry_points, 1)[:, 0]
            results.append(self._explore(bottom_layer, batch, entry_points, beam_width))
        return np.concatenate(results)

    def layers(self) -> list[np.ndarray]:
        """Return each layer's adjacency table as a view of ``neighbours`` with one row per node."""
        layer_ends = self.layer_sizes.cumsum() + self.layer_sizes[0]
        tables = np.split(
            self.neighbours, layer_ends[:-1] * (len(self.neighbours) // layer_ends[-1])
        )
        return [
            table.reshape(size, -1) for table, size in zip(tables, self.layer_sizes)
        ]

    def squared_distances(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the squared Euclidean distance from each ``queries[rows[i]]`` to node ``nodes[i]``."""
        sq_distances = np.empty(len(nodes))
        batch_size = _VALUES_PER_BATCH // queries.shape[1] + 1
        for start in range(0, len(nodes), batch_size):
            batch_slice = slice(start, start + batch_size)
            diffs = self.vectors.take(nodes[batch_slice], axis=0)
            diffs -= queries.take(rows[batch_slice], axis=0)
            sq_distances[batch_slice] = np.einsum("ij,ij->i", diffs, diffs)
        return sq_distances

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search, expanding each beam's nearest unexpanded nodes until none remain."""
        query_indices = np.arange(len(queries))
        nodes = np.full((len(queries), beam_width), -1, np.int32)
        distances = np.full((len(queries), beam_width), np.inf)
        nodes[:, 0], distances[:, 0] = entry_points, self.squared_distances(
            queries, query_indices, entry_points
        )
        frontier = nodes >= 0
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[query_indices, entry_points] = visited[:, -1] = True
        while len(active := np.flatnonzero(frontier.any(axis=1))):
            discovered = []
            for _ in range(min(_STRIDE, beam_width)):
                # An exhausted beam selects its first node again, whose neighbours are all already visited.
                position = frontier[active].argmax(axis=1)
                frontier[active, position] = False
                neighbours = layer[nodes[active, position]]
                discovered.append(
                    np.where(visited[active[:, None], neighbours], -1, neighbours)
                )
                visited[active[:, None], neighbours] = True
            new_nodes = np.hstack(discovered)
            rows, columns = np.nonzero(new_nodes >= 0)
            new_distances = np.full(new_nodes.shape, np.inf)
            new_distances[rows, columns] = self.squared_distances(
                queries, active[rows], new_nodes[rows, columns]
            )
            top_indices = np.argsort(
                np.hstack([distances[active], new_distances]), axis=1
            )[:, :beam_width]
            for state, new_values in (
                (nodes, new_nodes),
                (distances, new_distances),
                (frontier, new_nodes >= 0),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new_values]), top_indices, axis=1
                )
        return nodes

    def _insert(self, nodes: np.ndarray, num_links: int, beam_width: int) -> None:
        entry_points = np.zeros(len(nodes), np.int32)
        for layer in reversed(self.layers()):
            new_nodes = nodes[nodes < len(layer)]
            candidates = self._explore(
                layer,
                self.vectors[nodes],
                entry_points,
                max(beam_width, num_links) if len(new_nodes) else 1,
            )
            entry_points = candidates[:, 0]
            if len(new_nodes):
                selected = layer[new_nodes, :num_links] = self._diverse(
                    new_nodes, candidates[: len(new_nodes)], num_links
                )
                self._link_back(
                    layer,
                    selected[selected >= 0],
                    np.repeat(new_nodes, (selected >= 0).sum(axis=1)),
                )

    def _link_back(
        self, layer: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Add each source to its target's adjacency list, pruning lists that exceed the maximum degree."""
        order = np.argsort(targets, kind="stable")
        group_starts = np.flatnonzero(is_run_start(targets[order]))
        nodes = targets[order][group_starts]
        counts = np.diff(group_starts, append=len(order))
        max_degree = layer.shape[1]
        candidates = np.pad(
            layer[nodes], ((0, 0), (0, counts.max())), constant_values=-1
        )
        degrees = (candidates >= 0).sum(axis=1)
        candidates[
            np.repeat(np.arange(len(nodes)), counts), concat_ranges(degrees, counts)
        ] = sources[order]
        overflows = degrees + counts > max_degree
        candidates[overflows, :max_degree] = self._diverse(
            nodes[overflows], candidates[overflows], max_degree
        )
        layer[nodes] = candidates[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` candidates per node: first those closer to it than to any already selected, then the nearest."""
        selected = np.empty((len(nodes), count), np.int32)
        batch_size = (
            4
            * _VALUES_PER_BATCH
            // (candidates.shape[1] * max(candidates.shape[1], self.vectors.shape[1]))
            + 1
        )
        for start in range(0, len(nodes), batch_size):
            batch = candidates[start : start + batch_size]
            batch_slice = slice(start, start + batch_size)
            diffs = self.vectors[batch] - self.vectors[nodes[batch_slice], None]
            dot_products = diffs @ diffs.transpose(0, 2, 1)
            sq_distances = np.where(
                batch >= 0, dot_products.diagonal(axis1=1, axis2=2), np.inf
            )
            rows = np.arange(len(batch))
            eligible_distances = sq_distances.copy()
            is_pruned = np.ones(batch.shape, bool)
            for _ in range(count):
                nearest = eligible_distances.argmin(axis=1)
                is_pruned[rows, nearest] &= np.isinf(eligible_distances[rows, nearest])
                eligible_distances[
                    2 * dot_products[rows, nearest] >= sq_distances[rows, nearest, None]
                ] = np.inf
            selected[batch_slice] = np.take_along_axis(
                batch, np.lexsort((sq_distances, is_pruned))[:, :count], axis=1
            )
        return selected


@dataclass(frozen=True)
class HnswConfig:
    links: int = 16  # per node and layer; twice as many in the bottom layer
    build_beam: int = 64
    search_beam: int = 160
    shard_values: int = (
        1 << 21
    )  # target shard size (rows times dimension); one task holds a shard in memory
    min_shards: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.links < 2:
            raise ValueError("A graph needs at least two links per node.")


def build_index(
    vectors_df: DataFrame, settings: HnswConfig = HnswConfig()
) -> DataFrame:
    """Build and stage an index of all valid vectors, with one row of flat arrays per shard.

    Vectors are hash-partitioned, so shards are balanced for any data distribution. Identical vectors in a
    shard share a node: ``ids`` lists the IDs in node order, and ``copies`` holds the number of IDs per node.
    """
    valid_df = _filter_valid_vectors(vectors_df)
    array_type = dict(valid_df.dtypes)["embedding"]

    def build_graph(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        rng = np.random.default_rng(settings.seed)
        vectors = (
            shard["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), -1)
        )
        unique_vectors, inverse_indices = np.unique(
            vectors, axis=0, return_inverse=True
        )
        permutation = rng.permutation(len(unique_vectors))
        nodes = np.argsort(permutation)[inverse_indices]
        unique_vectors = unique_vectors[permutation]
        graph = Graph.build(
            unique_vectors.astype(np.float64), settings.links, settings.build_beam, rng
        )
        arrays = {
            "ids": to_list_array([ids[np.lexsort((ids, nodes))]], np.int64),
            "vectors": to_list_array([unique_vectors.ravel()], unique_vectors.dtype),
            "copies": to_list_array([np.bincount(nodes)], np.int32),
            "layer_sizes": to_list_array([graph.layer_sizes], np.int32),
            "neighbours": to_list_array([graph.neighbours], np.int32),
        }
        return pa.table(
            {name: shard[name][:1] for name in ("length", "shard")} | arrays
        )

    shards_per_dim = F.greatest(
        F.ceil(F.sum("length") / settings.shard_values), F.lit(settings.min_shards)
    )
    sharded_df, num_shards = _assign_partitions(valid_df, shards_per_dim, "shard")
    schema = (
        f"length int, shard long, ids array<long>, vectors {array_type}, "
        "copies array<int>, layer_sizes array<int>, neighbours array<int>"
    )
    # Graph building is CPU-heavy for its input size, so shards must not be coalesced into a few tasks.
    repartitioned_df = sharded_df.repartition(4 * num_shards + 1, "length", "shard")
    return stage(
        repartitioned_df.groupBy("length", "shard").applyInArrow(build_graph, schema)
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    count: int = 10,
    settings: HnswConfig = HnswConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the ``count`` nearest vectors found per query.

    The score is the Euclidean distance between the original vectors in double precision; ties go to the
    smaller ID. A query never matches its own ID and gets fewer rows if there are fewer candidates.
    Queries with the same ID share one result list. An empty index or query set returns no rows.
    """
    return _search_shards(
        index_df,
        queries_df,
        count,
        max(settings.search_beam, count + 1),
        settings.shard_values,
    )


def compute_recall(
    index_df: DataFrame,
    queries_df: DataFrame,
    count: int = 10,
    settings: HnswConfig = HnswConfig(),
) -> float:
    """Compute the recall of ``search`` against a brute-force search of every shard."""
    approx_df = (
        search(index_df, queries_df, count, settings)
        .select("query_id", "vec_id", F.lit(1).alias("found"))
        .distinct()
    )
    joined_df = _search_shards(
        index_df, queries_df, count, None, settings.shard_values
    ).join(approx_df, ["query_id", "vec_id"], "left")
    return joined_df.agg(
        F.coalesce(F.try_divide(F.count("found"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _search_shards(
    index_df: DataFrame,
    queries_df: DataFrame,
    count: int,
    beam_width: int | None,
    values_per_pass: int,
) -> DataFrame:
    """Search all shards and merge the results. Each task reads a graph, then the query blocks of that dimension.

    Every query is replicated to every shard, so queries are processed in passes of one shard's size. This
    limits each pass's shuffle to twice the index size.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(
            iter_rows(batches), lambda row: (row["length"], row["shard"])
        ):
            # An empty shard receives queries but has no graph row.
            if not (shard := next(rows))["asks"]:
                graph = Graph(
                    _to_vector_matrix(shard), shard["layer_sizes"], shard["neighbours"]
                )
                for block in rows:
                    yield from _search_query_block(
                        shard,
                        graph,
                        block["ids"],
                        _to_vector_matrix(block),
                        count,
                        beam_width,
                    )

    def run_search_pass(pass_df: DataFrame) -> DataFrame:
        replicated_df = salted_lookup(pass_df, shards_df, ["length"], ["block"]).select(
            "length",
            F.explode(F.sequence(F.lit(0), "last_shard")).alias("shard"),
            F.col("rows.vec_id").alias("ids"),
            F.flatten("rows.embedding").alias("vectors"),
            F.lit(True).alias("asks"),
        )
        combined_df = index_df.withColumn("asks", F.lit(False)).unionByName(
            replicated_df, allowMissingColumns=True
        )
        sorted_df = combined_df.repartition(
            index_df.count() + 1, "length", "shard"
        ).sortWithinPartitions("length", "shard", "asks")
        return select_top_k(
            sorted_df.mapInArrow(
                search_partition, "query_id long, vec_id long, score double"
            )
        )

    def select_top_k(candidates_df: DataFrame) -> DataFrame:
        top_k_df = top_per_key(
            candidates_df, ["query_id"], ["score", "vec_id"], count, "rank"
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    partitioned_df, _ = _assign_partitions(
        _filter_valid_vectors(queries_df),
        F.ceil(F.count("*") / _QUERY_BLOCK_SIZE),
        "block",
    )
    blocks_df = stage(
        partitioned_df.groupBy("length", "block").agg(
            F.collect_list(F.struct("vec_id", "embedding")).alias("rows")
        )
    )
    shards_df = stage(
        index_df.groupBy("length").agg(F.max("shard").alias("last_shard"))
    )
    num_passes = (
        blocks_df.agg(
            F.ceil(F.sum(F.size("rows") * F.col("length")) / values_per_pass)
        ).first()[0]
        or 1
    )
    if num_passes == 1:
        return run_search_pass(blocks_df)
    pass_dfs = (
        blocks_df.filter(F.col("block") % num_passes == pass_index)
        for pass_index in range(num_passes)
    )
    result_dfs = [
        stage_step(index_df.sparkSession, partial(run_search_pass, pass_df))
        for pass_df in pass_dfs
    ]
    return select_top_k(reduce(DataFrame.union, result_dfs))


def _to_vector_matrix(row: dict) -> np.ndarray:
    return row["vectors"].reshape(-1, row["length"]).astype(np.float64)


def _search_query_block(
    shard: dict,
    graph: Graph,
    query_ids: np.ndarray,
    queries: np.ndarray,
    count: int,
    beam_width: int | None,
) -> Iterator[pa.RecordBatch]:
    """Search a shard for a block of queries. Without ``beam_width``, scan every node to get ground truth for recall."""
    if beam_width:
        yield _build_top_k_batch(
            shard, graph, query_ids, queries, graph.search(queries, beam_width), count
        )
        return
    for query_id, query in zip(query_ids[:, None], queries[:, None]):
        yield _build_top_k_batch(
            shard, graph, query_id, query, np.arange(len(graph.vectors))[None], count
        )


def _build_top_k_batch(
    shard: dict,
    graph: Graph,
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Return the ``count`` nearest vector IDs among each query's candidate nodes."""
    rows = np.nonzero(candidates >= 0)[0]
    nodes = candidates[candidates >= 0]
    distances = np.sqrt(graph.squared_distances(queries, rows, nodes))
    ids_per_node = np.minimum(shard["copies"][nodes], count + 1)
    ids = shard["ids"][
        concat_ranges(
            (np.cumsum(shard["copies"]) - shard["copies"])[nodes], ids_per_node
        )
    ]
    rows = np.repeat(rows, ids_per_node)
    distances = np.repeat(distances, ids_per_node)
    order = np.lexsort((ids, distances, rows))
    order = order[ids[order] != query_ids[rows[order]]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < count
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": ids[top_k],
            "score": distances[top_k],
        }
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
    )
    if typed_df.dtypes[1][1] != "array<float>":
        typed_df = typed_df.withColumn(
            "embedding", F.col("embedding").cast("array<double>")
        )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.withColumn("length", F.size("embedding"))


def _assign_partitions(
    valid_df: DataFrame, num_partitions: Column, partition_col: str
) -> tuple[DataFrame, int]:
    """Deduplicate rows and hash them into ``num_partitions`` per dimension; also return the total partition count."""
    partition_counts_df = stage(
        valid_df.groupBy("length").agg(num_partitions.alias("groups"))
    )
    joined_df = salted_lookup(
        valid_df.distinct(), partition_counts_df, ["length"], ["vec_id"]
    )
    assigned_df = joined_df.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id", "embedding"), "groups")
    ).drop("groups")
    return assigned_df, partition_counts_df.agg(F.sum("groups")).first()[0] or 0


def find_nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 10,
    every: int = 100,
    settings: HnswConfig = HnswConfig(),
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of those whose ID is a multiple of ``every``.

    If ``out_dir`` is set, write the index to a new ``index`` subdirectory for later calls to ``search``.
    """
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index_df = build_index(vectors_df, settings)
    if out_dir:
        index_df.write.parquet(f"{out_dir}/index")
    queries_df = vectors_df.filter(F.col("vec_id") % every == 0)
    return search(index_df, queries_df, count, settings)
