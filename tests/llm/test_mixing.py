from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from lotlens.llm.documents import row_key, uniform
from lotlens.llm.mixing import MixConfig, cyclic_weights, mix, mix_sources, plan_mix
from tests.helpers import make_df, settings, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    sorted_tuples,
)


def make_source_documents(spark, rows):
    return documents(spark, rows, "source string")


def weighted(spark, *weights):
    return make_df(spark, weights, "source string, weight double")


def redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped_sources = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped_sources
        )
        budget_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped_sources
        )
        sources_over_cap = {
            source
            for source in sizes
            if weights[source] * budget_per_weight > 3 * sizes[source]
        }
        if sources_over_cap <= capped_sources:
            return {
                source: min(weights[source] * budget_per_weight, 3 * sizes[source])
                for source in sizes
            }
        capped_sources |= sources_over_cap


def assert_on_target(plan, weights):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in redistributed_targets(sizes, weights).items():
        rows = by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3 for row in rows
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 for row in rows if row.size
        )


def test_weights_cycle_over_sources_in_code_point_order(spark):
    docs = make_source_documents(
        spark,
        [(1, "x", source) for source in ["b", None, "B", "😀", "\uffee", "b", ""]],
    )
    expected = [
        ("", 5.0),
        ("B", 2.0),
        ("b", 1.0),
        ("\uffee", 5.0),
        ("😀", 2.0),
        (None, 1.0),
    ]
    assert sorted_tuples(cyclic_weights(docs, (5, 2, 1)).collect()) == sorted_tuples(
        expected
    )


def test_deep_tree_meets_twice_redistributed_targets_deterministically(spark):
    counts = {"tiny": 3, "small": 100, None: 250, "hot": 700}
    weights = {"tiny": 5.0, "small": 2.0, None: 2.0, "hot": 1.0}
    rows = [
        (doc_id, "w " * (1 + doc_id * 7 % 40), source)
        for source in counts
        for doc_id in range(counts[source])
    ]
    docs = make_source_documents(spark, rows)
    weights_df = weighted(spark, *weights.items())
    config = MixConfig(fan_in=6)
    plan = plan_mix(docs, weights_df, config).collect()
    assert_on_target(plan, weights)
    assert {row.copies for row in plan if row.source in ("tiny", "small")} == {3}
    with settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.lotlens.taskRows": "3"}
    ):
        assert sorted_tuples(
            plan_mix(
                make_source_documents(spark, rows[::-1]), weights_df, config
            ).collect()
        ) == sorted_tuples(plan)


def reference_pivotal_sample(units, draws):
    """Run sequential pivotal sampling on ``[size, ID, mass]`` units. Return the selected IDs and the residual unit."""
    pivot, *candidates = sorted(units, reverse=True)
    selected_ids = set()
    for candidate in candidates:
        max_gain = min(pivot[0] - pivot[2], candidate[2])
        max_loss = min(candidate[0] - candidate[2], pivot[2])
        recipient, donor, transfer = (
            (pivot, candidate, max_gain)
            if draws[candidate[1]] * (max_gain + max_loss) < max_loss
            else (candidate, pivot, max_loss)
        )
        recipient[2], donor[2] = recipient[2] + transfer, donor[2] - transfer
        selected_ids |= {recipient[1]} if recipient[2] == recipient[0] else set()
        pivot = donor if recipient[2] == recipient[0] else recipient
    return selected_ids, pivot


def test_tree_rounding_matches_sequential_pivotal_sampling(spark):
    sizes = {doc_id: 1 + doc_id * 7 % 40 for doc_id in range(200)}
    docs = make_source_documents(
        spark, [(doc_id, "w " * size, "only") for doc_id, size in sizes.items()]
    )
    key = row_key("source")
    draw_columns = [uniform(F.lit(f"0/{level}"), key) for level in range(2)]
    ids, leaves, *draws = zip(
        *docs.select(
            "doc_id", F.pmod(F.xxhash64(F.lit(0), key), 10), *draw_columns
        ).collect()
    )

    blocks = defaultdict(list)
    for doc_id, leaf in zip(ids, leaves):
        blocks[leaf].append([sizes[doc_id], doc_id, sizes[doc_id] / 4])
    selected_at_leaves, residuals = zip(
        *(
            reference_pivotal_sample(block, dict(zip(ids, draws[0])))
            for block in blocks.values()
        )
    )
    selected_at_root, (size, residual_id, mass) = reference_pivotal_sample(
        residuals, dict(zip(ids, draws[1]))
    )
    rounded_up_ids = selected_at_root.union(
        *selected_at_leaves, {residual_id} if 2 * mass >= size else ()
    )

    plan = plan_mix(
        docs, weighted(spark, ("only", 1.0)), MixConfig(budget=1.25, fan_in=20)
    )
    assert collect_sorted_tuples(plan, "doc_id", "copies") == [
        (doc_id, 1 + (doc_id in rounded_up_ids)) for doc_id in sizes
    ]


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = make_source_documents(
        spark,
        [(doc_id, "w " * (1, 10, 100)[doc_id % 3], "only") for doc_id in range(9000)],
    )
    plan = plan_mix(
        docs, weighted(spark, ("only", 1.0)), MixConfig(budget=1.3)
    ).collect()
    for size in (1, 10, 100):
        assert mean(row.copies for row in plan if row.size == size) == pytest.approx(
            1.3, abs=0.03
        )


def test_mix_replicates_full_rows_according_to_plan(spark):
    rows = [
        *[(*row, None) for row in EDGE_CASE_ROWS],
        (1, "word " * 300_000, "unlisted"),
        (2, "", "wordless"),
    ]
    docs = make_source_documents(spark, rows)
    mixed = mix(docs, weighted(spark, (None, 1.0), ("wordless", 1.0), ("absent", 9.0)))
    assert Counter(collect_sorted_tuples(mixed, "doc_id", "text")) == Counter(
        [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()] * 3
    )
    assert_conflicting_columns_unchanged(mixed, docs)


def test_empty_input_returns_no_rows(spark):
    docs = make_source_documents(spark, [])
    assert mix(docs, cyclic_weights(docs, (1,))).isEmpty()


def test_job_meets_every_target(spark, test_data):
    plan = mix_sources(spark, str(test_data / "sf0.01")).collect()
    texts = collect_sorted_tuples(
        spark.read.parquet(f"{test_data}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    assert sorted((row.doc_id, row.size) for row in plan) == [
        (doc_id, len(text.encode().split())) for doc_id, text in texts
    ]
    sources = sorted({row.source for row in plan})
    assert_on_target(
        plan, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
