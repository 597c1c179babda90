"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

The 64 bits are split into blocks. Fingerprints that differ in at most r bits agree in all but r blocks,
so they are equal under some combination of blocks, a *mask*. Each mask partitions the distinct fingerprints
into shards, each shard is indexed as BK-trees, and a fingerprint probes only the trees of its own
shards. No match is missed. Tasks emit only the edges needed to connect the matches they found.

A large cluster of near duplicates skews its shards, which are then split into parts. Searching within each
part already connects most of the cluster, so only fingerprints outside it probe the other parts.

The job entry point is ``find_near_duplicates``, at the end of the module.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from lotlens.llm.documents import filter_kept_rows, row_key
from lotlens.llm.tasks import (
    chunk_at_whitespace,
    iter_rows,
    each_value,
    to_list_array,
    is_run_start,
    concat_ranges,
)
from lotlens.scale.components import connected_components
from lotlens.scale.scratch import stage

_NUM_DISTANCES = 65
_VISITS_PER_BATCH = 1 << 16
_INITIAL_PROBES = 32

_FINGERPRINT_BITS = 64
_SEED = 42
_NODE_BYTES = 16
_SHARD_KEY = ["mask", "shard"]

# Masks are made wide enough that a tree of unrelated fingerprints has at most about this many nodes.
_TREE_NODES = 256


@dataclass(frozen=True)
class Forest:
    """Burkhard-Keller trees stored in flat arrays, one per distinct fingerprint value under ``mask``.

    ``nodes`` lists the fingerprints in level order, roots first. Every non-root node has an entry in
    ``edges``: its parent's index times 65 plus its Hamming distance to that parent. The entries are
    sorted, so a parent's children within a distance range are contiguous.
    """

    mask: np.uint64
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, fingerprints: np.ndarray, mask: np.uint64) -> "Forest":
        """Build a forest from distinct ``fingerprints``. The first in each slot is the node; the rest form its subtree."""
        pending, slots = fingerprints, fingerprints & mask
        nodes, edges, num_nodes = [], [], 0
        while len(pending):
            order = np.argsort(slots, kind="stable")
            pending, slots = pending[order], slots[order]
            is_first = is_run_start(slots)
            nodes.append(pending[is_first])
            edges.append(slots[is_first] if num_nodes else np.empty(0, np.int64))
            parents = (np.cumsum(is_first) - 1)[~is_first]
            pending = pending[~is_first]
            slots = (num_nodes + parents) * _NUM_DISTANCES + np.bitwise_count(
                pending ^ nodes[-1][parents]
            )
            num_nodes += len(nodes[-1])
        return cls(mask, np.concatenate(nodes), np.concatenate(edges))

    def within(
        self,
        probes: np.ndarray,
        radius: int,
        should_prune: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probe and node indices for pairs equal under the mask and at most ``radius`` bits apart.

        By the triangle inequality, only edges within ``radius`` of a probe's distance to a node can lead to a match.
        ``should_prune`` takes probe and node indices and returns which subtrees to skip.
        """
        num_roots = len(self.nodes) - len(self.edges)
        root_keys = self.nodes[:num_roots] & self.mask
        root = np.minimum(np.searchsorted(root_keys, probes & self.mask), num_roots - 1)
        has_tree = root_keys[root] == probes & self.mask
        stack = [(np.flatnonzero(has_tree), root[has_tree])]
        while stack:
            probe, node = stack.pop()
            if should_prune:
                should_visit = ~should_prune(probe, node)
                probe = probe[should_visit]
                node = node[should_visit]
            distance = np.bitwise_count(probes[probe] ^ self.nodes[node]).astype(
                np.int64
            )
            yield probe[distance <= radius], node[distance <= radius]
            low = np.searchsorted(
                self.edges, node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                self.edges,
                node * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            probe = np.repeat(probe, high - low)
            node = num_roots + concat_ranges(low, high - low)
            for start in range(0, len(probe), _VISITS_PER_BATCH):
                stack.append(
                    (
                        probe[start : start + _VISITS_PER_BATCH],
                        node[start : start + _VISITS_PER_BATCH],
                    )
                )

    def connect(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all probes and nodes, and the smallest fingerprint connected to each by matches within ``radius``.

        A subtree entirely in a probe's component adds no connections, so it is pruned. Probes run in batches
        of doubling size; the first few connect most of a dense cluster, which later batches can then skip.
        """
        values = np.union1d(probes, self.nodes)
        node_indices = np.searchsorted(values, self.nodes)
        labels = np.arange(len(values))
        shuffled = np.random.default_rng(0).permutation(probes)
        for batch in filter(
            len,
            np.split(shuffled, _INITIAL_PROBES << np.arange(len(probes).bit_length())),
        ):
            probe_indices, is_uniform = np.searchsorted(
                values, batch
            ), self._uniform_subtrees(labels[node_indices])

            def should_prune(probe: np.ndarray, node: np.ndarray) -> np.ndarray:
                return is_uniform[node] & (
                    labels[node_indices[node]] == labels[probe_indices[probe]]
                )

            for probe, node in self.within(batch, radius, should_prune):
                _unite(labels, probe_indices[probe], node_indices[node])
        return values, values[labels]

    def _uniform_subtrees(self, labels: np.ndarray) -> np.ndarray:
        """Return, for each node, whether all its descendants share its label."""
        num_roots = len(self.nodes) - len(self.edges)
        parents = self.edges // _NUM_DISTANCES
        is_uniform = np.ones(len(labels), bool)
        mixed_nodes = parents[labels[num_roots:] != labels[parents]]
        while len(mixed_nodes):
            is_uniform[mixed_nodes] = False
            ancestors = parents[mixed_nodes[mixed_nodes >= num_roots] - num_roots]
            mixed_nodes = ancestors[is_uniform[ancestors]]
        return is_uniform


@dataclass(frozen=True)
class SimHash:
    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = (
        1 << 15
    )  # a shard with more fingerprints is stored and searched in parts
    broadcast_bytes: int = (
        16 << 20
    )  # above this total tree size, use a shuffle join instead of a broadcast

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < _FINGERPRINT_BITS:
            raise ValueError(
                f"SimHash needs shingle_words >= 1 and 0 <= max_distance < {_FINGERPRINT_BITS}."
            )


def near_duplicate_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``kept`` for every row of ``docs``.

    Fingerprints match at a Hamming distance of at most ``max_distance``. A component holds all transitively
    matched rows and is identified by its smallest ID, nulls last. Exactly one row with that ID is
    ``kept``, even among duplicate rows. Null, empty and blank texts have fingerprint zero and match
    like any other; long texts are processed in full, in chunks. Other columns are ignored, and empty
    input produces empty output.
    """
    return _compute_dedup_decisions(docs, settings).drop("row_key")


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return the row that ``near_duplicate_groups`` keeps for each component, with all columns unchanged."""
    return filter_kept_rows(docs, _compute_dedup_decisions(docs, settings))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the text's shingles.

    Words are ASCII-lowercased and joined by spaces, and every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    bit_counts, num_shingles, words = np.zeros(_FINGERPRINT_BITS, np.int64), 0, []
    for chunk in chunk_at_whitespace(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), _SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def find_spanning_edges(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return edges ``a``, ``b`` that form the same connected components as all near-duplicate pairs would.

    Expects a materialized DataFrame of distinct ``fingerprint`` values.
    """
    count = fingerprints.count()
    masks = _build_blocking_masks(count, settings.max_distance)
    trees = stage(
        _build_shard_trees(
            fingerprints,
            masks,
            2 * count // settings.shard_size + 1,
            settings.shard_size,
        )
    )

    def search_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            forest = Forest(
                _to_unsigned(row["mask"]), _to_unsigned(row["nodes"]), row["edges"]
            )
            values, labels = np.array(
                forest.connect(_to_unsigned(row["probes"]), settings.max_distance)
            ).view(np.int64)
            yield pa.record_batch(
                {"a": values[values != labels], "b": labels[values != labels]}
            )

    def find_edges(probes: DataFrame) -> DataFrame:
        can_broadcast = count * len(masks) * _NODE_BYTES <= settings.broadcast_bytes
        joined = probes.join(
            F.broadcast(trees) if can_broadcast else trees, [*_SHARD_KEY, "part"]
        )
        return joined.select("mask", "nodes", "edges", "probes").mapInArrow(
            search_trees, "a long, b long"
        )

    local_edges = find_edges(
        trees.select(*_SHARD_KEY, "part", F.col("nodes").alias("probes"))
    )
    skewed_trees = trees.filter(F.col("parts") > 1)
    if skewed_trees.isEmpty():
        return local_edges
    local_edges = stage(local_edges)
    return local_edges.union(
        find_edges(
            _build_probe_blocks(
                skewed_trees, connected_components(local_edges), settings.shard_size
            )
        )
    )


def _compute_dedup_decisions(docs: DataFrame, settings: SimHash) -> DataFrame:
    def fingerprint_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                map(
                    fingerprint,
                    each_value(batch["text"]),
                    repeat(settings.shingle_words),
                ),
                np.uint64,
            )
            yield pa.record_batch(
                {"row_key": batch["row_key"], "fingerprint": values.view(np.int64)}
            )

    texts = docs.select(
        row_key().alias("row_key"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    schema = StructType([texts.schema["row_key"]]).add("fingerprint", LongType())
    fingerprints = stage(
        texts.mapInArrow(fingerprint_texts, schema).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )

    doc_id = F.col("row_key.doc_id")
    sort_key = F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, "row_key.content", "serial"
    )
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(find_spanning_edges(distinct, settings)).toDF(
        "fingerprint", "component"
    )
    members = stage(distinct.join(components, "fingerprint"))
    canonical_rows = members.groupBy(F.col("component").alias("led")).agg(
        F.min("first").alias("leader")
    )
    # Null-safe equality gives each side its own shuffle, which Spark needs to split a skewed join key.
    resolved = members.join(
        canonical_rows, F.col("component").eqNullSafe(F.col("led")), "left"
    ).select("fingerprint", "leader")
    canonical_lookup = distinct.join(resolved, "fingerprint", "left").withColumnRenamed(
        "fingerprint", "judged"
    )

    canonical = F.coalesce("leader", "first")
    return fingerprints.join(
        canonical_lookup, F.col("fingerprint").eqNullSafe(F.col("judged")), "left"
    ).select(
        doc_id,
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        canonical["doc_id"].alias("component_id"),
        (canonical["serial"] == F.col("serial")).alias("kept"),
        "row_key",
    )


def _build_blocking_masks(count: int, radius: int) -> list[int]:
    """Return signed masks such that any two fingerprints within ``radius`` are equal under at least one."""
    min_bits = min(math.log2(max(count / _TREE_NODES, 1)), _FINGERPRINT_BITS - radius)
    num_blocks = next(
        n
        for n in range(radius + 1, _FINGERPRINT_BITS + 1)
        if _FINGERPRINT_BITS * (1 - radius / n) >= min_bits
    )
    block_masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            list(map(sum, combinations(block_masks, num_blocks - radius))), np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_shard_trees(
    fingerprints: DataFrame, masks: list[int], num_shards: int, shard_size: int
) -> DataFrame:
    """Build one forest row per ``mask``, ``shard`` and ``part``, with the shard's part count in ``parts``."""

    def build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            forest = Forest.grow(
                _to_unsigned(row.pop("members")), _to_unsigned(row["mask"])
            )
            arrays = {
                "nodes": to_list_array([forest.nodes], np.int64),
                "edges": to_list_array([forest.edges], np.int64),
            }
            yield pa.record_batch(
                {name: [value] for name, value in row.items()} | arrays
            )

    masked = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    )
    sharded = masked.withColumn(
        "shard",
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))), num_shards),
    )
    part_counts = sharded.groupBy(_SHARD_KEY).agg(
        F.ceil(F.count("*") / shard_size).alias("parts")
    )
    skewed_shards = stage(
        part_counts.filter(F.col("parts") > 1).select(
            F.struct(*_SHARD_KEY).alias("crowded"), "parts"
        )
    )
    # Join on a struct: with plain key columns, the groupBy would keep all parts of a shard in the join's task.
    with_parts = sharded.join(
        skewed_shards, F.struct(*_SHARD_KEY) == F.col("crowded"), "left"
    ).fillna({"parts": 1})
    part = F.pmod(F.xxhash64("mask", "fingerprint"), "parts").alias("part")
    grouped = with_parts.groupBy(*_SHARD_KEY, "parts", part).agg(
        F.collect_list("fingerprint").alias("members")
    )
    schema = "mask long, shard long, parts long, part long, nodes array<long>, edges array<long>"
    return grouped.mapInArrow(build_trees, schema)


def _build_probe_blocks(
    skewed_trees: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Build blocks of ``probes`` for every part of a shard from the members outside its current largest component.

    Any edge between two components has at least one endpoint among these members.
    """
    nodes = skewed_trees.select(*_SHARD_KEY, "parts", F.explode("nodes").alias("node"))
    members = stage(nodes.join(components, "node", "left"))
    sizes = members.groupBy(*_SHARD_KEY, "component").agg(
        F.count("*").alias("all"), F.count("component").alias("linked")
    )
    num_blocks = F.ceil((F.sum("all") - F.max("linked")) / block_size).alias("blocks")
    shard_key = F.struct(*_SHARD_KEY)
    largest = stage(
        sizes.groupBy(shard_key.alias("crowded")).agg(
            F.max_by("component", "linked").alias("largest"), num_blocks
        )
    )
    is_outside_largest = F.coalesce(F.col("component") != F.col("largest"), F.lit(True))
    probe_nodes = members.join(largest, shard_key == F.col("crowded"), "left").filter(
        is_outside_largest
    )
    block_id = F.pmod(F.xxhash64("node"), "blocks")
    probes = probe_nodes.groupBy(*_SHARD_KEY, "parts", block_id).agg(
        F.collect_list("node").alias("probes")
    )
    part_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    return probes.select(*_SHARD_KEY, part_ids, "probes").repartition(
        *_SHARD_KEY, "part"
    )


def _unite(heads: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``left``, ``right`` pair in place; ``heads`` maps each element to its set's minimum."""
    while (is_disjoint := heads[left] != heads[right]).any():
        left = heads[left[is_disjoint]]
        right = heads[right[is_disjoint]]
        np.minimum.at(heads, np.maximum(left, right), np.minimum(left, right))
        while (heads != heads[heads]).any():
            heads[:] = heads[heads]


def _to_unsigned(signed: np.ndarray | int) -> np.ndarray:
    return np.int64(signed).view(np.uint64)


def find_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SimHash = SimHash(),
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID among its near duplicates.

    If ``out_dir`` is set, also write one document per group to a new ``documents.parquet`` there.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    if not out_dir:
        return near_duplicate_groups(docs, settings)
    decisions = stage(_compute_dedup_decisions(docs, settings))
    filter_kept_rows(docs, decisions).write.parquet(f"{out_dir}/documents.parquet")
    return decisions.drop("row_key")
