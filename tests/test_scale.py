"""Skew-safe operators match their naive equivalents, even when low thresholds force them to split the data."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lotlens.filesystem import OwnedDirectory
from lotlens.scale import TASK_ROWS_SETTING, medians, scratch
from lotlens.scale.components import connected_components, assign_linked_groups
from lotlens.scale.concurrent import run_concurrently
from lotlens.scale.joins import lookup, skew_safe_left_join, salted_lookup
from lotlens.scale.ordering import first_per_key, with_sequence_numbers
from tests.helpers import executed_plan, make_df, settings, collect_sorted_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(params=[9, 10_000], ids=["split", "whole"])
def either_task_size(spark, request):
    with settings(spark, {TASK_ROWS_SETTING: request.param}):
        yield


def make_edge_case_groups():
    rng = random.Random(11)
    return {
        "even": [rng.lognormvariate(0, 2) for _ in range(600)],
        "odd": [rng.uniform(-5, 5) for _ in range(401)],
        "tied": [1.0] * 300 + [rng.random() * 2 for _ in range(100)],
        "gap in the middle": [
            rng.random() + offset for offset in (0, 1e6) for _ in range(50)
        ],
        "outliers": [1 + rng.random() * 1e-3 for _ in range(200)] + [1e9, math.inf],
        None: [float(i) for i in range(50)] + [None] * 70,
        "small": [2.0, 4.0],
        "only nulls": [None] * 30,
    }


def reference_median(values):
    non_null = [value for value in values if value is not None]
    return statistics.median(non_null) if non_null else None


def test_medians_are_exact(spark, monkeypatch, either_task_size):
    monkeypatch.setattr(medians, "CELLS", 8)
    groups = make_edge_case_groups()
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    result_df = medians.aggregate_with_medians(
        df.withColumn("y", -F.col("x")),
        ["key"],
        [F.count("*")],
        {"of_x": "x", "of_y": "y"},
    )
    expected = {
        key: (len(xs), reference_median(xs), reference_median([x and -x for x in xs]))
        for key, xs in groups.items()
    }
    assert {
        key: tuple(aggregates) for key, *aggregates in result_df.collect()
    } == expected


def test_prior_period_medians_are_exact(spark, monkeypatch, either_task_size):
    monkeypatch.setattr(medians, "CELLS", 16)
    rng = random.Random(2)
    months = ["2025-11", "2026-01", "2026-02", "2026-07"]
    rows = [
        (str(key), rng.choice(months), x)
        for key, values in make_edge_case_groups().items()
        for x in values
    ]
    df = make_df(spark, rows, "key string, month string, x double")
    expected = {
        (
            key,
            month,
            reference_median(
                [
                    x
                    for row_key, row_month, x in rows
                    if row_key == key and row_month < month
                ]
            ),
        )
        for key in map(str, make_edge_case_groups())
        for month in months
    }
    result_df = medians.prior_period_medians(df, ["key"], "month", "x", "median")
    assert collect_sorted_tuples(result_df) == sorted(
        row for row in expected if row[2] is not None
    )


def test_global_median_is_returned_with_other_aggregates(spark, either_task_size):
    df = spark.range(100).select(F.col("id").cast("double").alias("x"))
    assert collect_sorted_tuples(
        medians.aggregate_with_medians(df, [], [F.count("*")], {"m": "x"})
    ) == [(100, 49.5)]
    assert collect_sorted_tuples(
        medians.aggregate_with_medians(df.limit(0), [], [F.count("*")], {"m": "x"})
    ) == [(0, None)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_sequences_continue_across_partitions(spark, keys, either_task_size):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "a", "z", None]),
            position,
            rng.choice([None, 1, 5]),
        )
        for position in range(500)
    ]
    expected, history = [], defaultdict(list)
    for key, position, amount in reversed(rows):
        prior_amounts = history[key if keys else ()]
        running_total = sum(filter(None, [*prior_amounts, amount])) or None
        expected.append(
            (
                position,
                len(prior_amounts) + 1,
                running_total,
                prior_amounts[-1] if prior_amounts else None,
            )
        )
        prior_amounts.append(amount)

    with settings(spark, NO_COALESCE_CONF):
        df = make_df(spark, rows, "key string, at int, amount long")
        numbered_df = with_sequence_numbers(
            df,
            keys,
            [F.desc("at")],
            "number",
            sums={"total": "amount"},
            previous={"before": "amount"},
        )
        assert collect_sorted_tuples(
            numbered_df, "at", "number", "total", "before"
        ) == sorted(expected)


def test_first_per_key_discards_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    result_df = first_per_key(df, ["key"], [F.desc("id")])
    assert collect_sorted_tuples(result_df) == [(98, 0), (99, 1)]
    assert "row_number(), 1, Partial" in executed_plan(result_df)


@pytest.mark.parametrize("row_id", [[], ["a"]])
def test_skew_safe_join_matches_plain_left_join(spark, either_task_size, row_id):
    left_rows = list(enumerate(["hot", "hot", "rare", "alone", None]))
    right_rows = list(enumerate(["hot"] * 40 + ["rare", "unwanted"] + [None] * 10))
    joined_df = skew_safe_left_join(
        make_df(spark, left_rows, "a int, key string"),
        make_df(spark, right_rows, "b int, key string"),
        ["key"],
        ["b"],
        row_id,
    )
    expected = [
        (a, b)
        for a, key in left_rows
        for b in [b for b, right_key in right_rows if key and key == right_key]
        or [None]
    ]
    assert collect_sorted_tuples(joined_df, "a", "b") == expected


def test_high_fanout_key_is_split_across_partitions_despite_small_inputs(spark):
    left_df, right_df = (
        spark.range(3000).select(
            F.col("id").alias(name), (F.col("id") < 0).alias("key")
        )
        for name in "ab"
    )
    joined_df = skew_safe_left_join(left_df, right_df, ["key"], ["b"], ["a"])
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum(left_df.a * right_df.b)
    )
    _, counts, sums = zip(*partition_stats_df.collect())
    assert (sum(counts), sum(sums)) == (3000**2, sum(range(3000)) ** 2)
    assert max(counts) < 3000**2 / 4


def test_all_hot_keys_are_split_regardless_of_key_count(spark):
    left_df = spark.range(1500).toDF("key")
    right_df = spark.range(60_000).withColumn("key", F.col("id") % 1500)
    with settings(spark, {TASK_ROWS_SETTING: 16}):
        joined_df = skew_safe_left_join(left_df, right_df, ["key"], ["id"]).withColumn(
            "task", F.spark_partition_id()
        )
        key_stats_df = joined_df.groupBy("key").agg(
            F.count_distinct("task") > 1, F.count("*"), F.count_distinct("id")
        )
        assert collect_sorted_tuples(key_stats_df) == [
            (key, True, 40, 40) for key in range(1500)
        ]


def test_medians_for_small_groups_in_large_table_avoid_join(spark):
    df = spark.range(100).select(
        (F.col("id") % 20).alias("key"), F.col("id").cast("double").alias("x")
    )
    with settings(spark, {TASK_ROWS_SETTING: 9}):
        result_df = medians.aggregate_with_medians(
            df, ["key"], [], {"m": "x"}, largest_group=100
        )
    assert "Join" not in executed_plan(result_df) and collect_sorted_tuples(
        result_df
    ) == [(key, key + 40.0) for key in range(20)]


def test_salted_lookup_returns_each_row_once(spark, either_task_size):
    rows = list(enumerate(["hot"] * 40 + [None] * 20 + ["3", "absent"]))
    values = {"hot": -1, None: -2} | {str(i): i for i in range(20)}
    lookup_df = make_df(spark, values.items(), "key string, value int")
    result_df = salted_lookup(
        make_df(spark, rows, "id int, key string"), lookup_df, ["key"], ["id"]
    )
    assert collect_sorted_tuples(result_df) == [
        (row_id, key, values.get(key)) for row_id, key in rows
    ]


def test_lookup_against_aggregated_table_uses_aqe_skew_join(spark):
    df = spark.range(0, 60_000, numPartitions=6).select(
        "id", F.when(F.col("id") % 3 == 0, F.col("id")).alias("key")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        result_df = lookup(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(result_df)
        assert collect_sorted_tuples(result_df.select("count").distinct()) == [
            (1,),
            (40_000,),
        ]


def group_by_label(labelled_df):
    members = defaultdict(set)
    for member, label in labelled_df.collect():
        members[label].add(member)
    return sorted(map(sorted, members.values()))


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = list(range(300))
    star = list(range(1000, 1200))
    random.Random(1).shuffle(chain)
    edges = [
        *itertools.pairwise(chain),
        *[(1000, node) for node in star],
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
    ]
    components_df = connected_components(
        make_df(spark, [*edges, (5000, 5000), (6000, None)], "a int, b int")
    )
    assert group_by_label(components_df) == [[-3, -2, -1], sorted(chain), star]


def test_linked_groups_match_on_either_key_and_ignore_nulls(spark):
    keys = [
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        (None, "y"),
        (None, "a"),
        (None, "a"),
        (None, None),
        (None, None),
        ("6", None),
    ]
    df = make_df(
        spark,
        [(row_id, *pair) for row_id, pair in enumerate(keys)],
        "id int, first string, second string",
    )
    result_df = assign_linked_groups(df, "first", "second", "id", "group").select(
        "id", "group"
    )
    assert group_by_label(result_df) == [[0, 1, 2, 3], [4, 5], [6], [7], [8]]


def make_stub_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        scratch.shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(scratch.shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_stub_session("yarn"))


def test_temporary_staging_removes_only_files_staged_in_context(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.temporary_staging(spark):
        [file] = scratch.stage(spark.range(0, 3, numPartitions=1)).inputFiles()
        assert Path(file.removeprefix("file://")).exists()
    assert not Path(file.removeprefix("file://")).exists()
    assert outer_df.count() == 3


def test_stage_step_removes_intermediate_files(spark):
    intermediate_dfs = []

    def step():
        intermediate_dfs.append(scratch.stage(spark.range(3)))
        return intermediate_dfs[0].filter(F.col("id") > 0)

    assert collect_sorted_tuples(scratch.stage_step(spark, step)) == [(1,), (2,)]
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )


def test_owned_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedDirectory(spark, str(tmp_path))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "bad": lambda: 1 / 0,
                "good": lambda: results.append(spark.range(4).count()),
            },
        )
    assert results == [4]
