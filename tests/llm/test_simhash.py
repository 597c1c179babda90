import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lotlens.llm import simhash
from lotlens.llm.simhash import (
    Forest,
    SimHash,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.helpers import executed_plan, make_df, settings, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    sorted_tuples,
    prose,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= 4
    ]


def reference_clusters(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = connected_components(fingerprints, find_near_pairs(fingerprints))
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def clustered_fingerprints() -> list[int]:
    """Generate unrelated fingerprints plus random walks with steps both within and beyond the Hamming radius."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(900):
        start = rng.choice(fingerprints[:2] + fingerprints[-3:])
        fingerprints.append(
            start ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted({*fingerprints, 0, 2**64 - 1})


def test_groups_match_brute_force(spark):
    long_text = prose(1, 250_000)
    edited_rows = [
        (doc_id, prose(doc_id % 3, 900) + prose(doc_id, doc_id))
        for doc_id in range(10, 70)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *edited_rows,
        (1, "One Two"),
        (2, "one\ttwo "),
        (3, "É"),
        (4, "é"),
        (5, long_text),
        (6, f"new {long_text}"),
    ]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted_tuples(row[:3] for row in actual) == sorted_tuples(
        reference_clusters(rows)
    )

    fingerprints = {int(row.fingerprint, 16) for row in actual}
    components = connected_components(fingerprints, find_near_pairs(fingerprints))
    retained_rows = [row for row in actual if row.kept]
    assert sorted(
        min(components[int(row.fingerprint, 16)]) for row in retained_rows
    ) == sorted(set(map(min, components.values())))
    assert all(row.doc_id == row.component_id for row in retained_rows)


def test_connect_finds_two_dense_clusters_with_near_linear_work(monkeypatch):
    def run_connect(count):
        rng, fingerprints = random.Random(count), set()
        while len(fingerprints) < count:
            fingerprints.add(
                rng.choice([0, 0xFFFFF << 24])
                | sum(1 << bit for bit in range(24) if rng.random() < 0.12)
            )
        nodes = np.array(list(fingerprints), np.uint64)
        batch_sizes.clear()
        return (
            fingerprints,
            *Forest.grow(nodes, np.uint64(0)).connect(nodes, 4),
            sum(batch_sizes),
        )

    def unite_spy(roots, left, right):
        batch_sizes.append(len(left))
        original_unite(roots, left, right)

    batch_sizes, original_unite = [], simhash._unite
    monkeypatch.setattr(simhash, "_unite", unite_spy)
    fingerprints, members, roots, union_count = run_connect(2000)
    components = connected_components(fingerprints, find_near_pairs(fingerprints))
    assert dict(zip(members.tolist(), roots.tolist())) == {
        fingerprint: min(components[fingerprint]) for fingerprint in fingerprints
    }
    assert run_connect(16_000)[-1] < 16 * union_count


def test_bk_tree_radius_search_matches_brute_force():
    fingerprints = np.array(clustered_fingerprints(), np.uint64)
    tree = Forest.grow(fingerprints, np.uint64(0))
    parents, distances = np.divmod(tree.edges, 65)
    assert (np.bitwise_count(tree.nodes[1:] ^ tree.nodes[parents]) == distances).all()
    pairs = [
        pair
        for probe, node in tree.within(fingerprints, 4)
        for pair in zip(fingerprints[probe], tree.nodes[node])
    ]
    assert sorted(pair for pair in pairs if pair[0] < pair[1]) == find_near_pairs(
        fingerprints.tolist()
    )


@pytest.mark.parametrize(
    "limit, join", [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_oversized_shards_preserve_connectivity(spark, limit, join):
    fingerprints = np.array(clustered_fingerprints(), np.uint64).view(np.int64).tolist()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edges_df = find_spanning_edges(
            make_df(spark, zip(fingerprints), "fingerprint long"),
            SimHash(4, 4, 40, limit),
        )
        assert join in executed_plan(edges_df)
    assert connected_components(
        fingerprints, edges_df.collect()
    ) == connected_components(fingerprints, find_near_pairs(fingerprints))


@pytest.mark.parametrize("count", [0, 10**7, 10**10, 10**12])
def test_blocking_masks_tolerate_any_four_bit_flips(count):
    masks = simhash._build_blocking_masks(count, 4)
    rng = random.Random(count)
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 1000
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_deduplication_keeps_one_full_row_per_component(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (2, prose(0, 3000)), (1, prose(0, 3001))]
    )
    deduped_df = drop_near_duplicates(docs_df)
    expected = [
        EDGE_CASE_ROWS[0],
        EDGE_CASE_ROWS[3],
        *EDGE_CASE_ROWS[6:],
        (1, prose(0, 3001)),
    ]
    assert sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == sorted_tuples(expected)
    assert_conflicting_columns_unchanged(deduped_df, docs_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert sorted_tuples(
        find_near_duplicates(spark, data_dir).drop("kept").collect()
    ) == sorted_tuples(reference_clusters(rows))
