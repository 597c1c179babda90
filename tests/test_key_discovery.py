"""Tests for join key discovery on listings with renamed or nested key fields. All records are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotlens.operators.key_discovery import TargetKeys, infer_feed_keys
from lotlens.operators.listings import conform_snapshots
from lotlens.plans import cleaning, dashboard, warehouse
from lotlens.plans.derived import Derived
from lotlens.scale.bloom import bloom_semi_join, bloom_anti_join
from lotlens.sources.outputs import Outputs
from lotlens.warehouse import Warehouse
from tests.helpers import write_data_folder, collect_sorted_tuples


def make_snapshots(**bodies):
    return [
        {"path": f"{state}_1_2026-06-01.json", "body": json.dumps(body)}
        for state, body in bodies.items()
    ]


@pytest.fixture(scope="module")
def changed_site(tmp_path_factory):
    """Write flat listings with only a nested lot number, snapshots with both join keys renamed, and a lot-file map."""
    data_dir = tmp_path_factory.mktemp("changed")
    flat_listings = {
        "peca": [{"n": "1-a"}],
        "source_uf": ["MG"],
        "dataFim": ["02/06/2026"],
        "novo": [2.5],
    }
    pq.write_table(pa.table(flat_listings), data_dir / "listings.parquet")
    (data_dir / "lot_file_map.csv").write_text(
        "first_row_no,file_id,uf,data_fim\n10,7,BA,\n9,7,RJ,2026-06-03\n"
    )
    records = [
        {"id": lot, "x": {"y": {"z": lot}}, "ref": contract}
        for lot, contract in [("1A", 11), ("2B", 22)]
    ]
    lots = [("1.A", "1-1"), ("2.B", "2-2"), ("2.B", "other")]
    catalog = [
        {"lote": lot, "contrato": contract, "history_file_id": "7"}
        for lot, contract in lots
    ]
    return write_data_folder(
        data_dir,
        current_catalog=catalog,
        listing_snapshots=make_snapshots(SP={"itens": records}),
    )


def test_lots_join_to_listings_on_renamed_and_nested_keys(spark, changed_site):
    lots_df = warehouse.build_current_lots(spark, changed_site, discover_keys=True)
    assert collect_sorted_tuples(lots_df, "row_no", "uf", "listing_lote_id") == [
        (1, "MG", None),
        (2, "SP", "2B"),
        (3, "RJ", None),
    ]
    assert (
        collect_sorted_tuples(warehouse.build_current_lots(spark, changed_site), "uf")
        == [("RJ",)] * 3
    )


def test_warehouse_and_current_opportunities_support_key_discovery(
    spark, changed_site, tmp_path
):
    warehouse.build_warehouse(spark, changed_site, str(tmp_path), discover_keys=True)
    dashboard_df = dashboard.current_opportunities(
        spark, changed_site, discover_keys=True
    )
    for lots_df in (
        dashboard_df,
        Warehouse(spark, tmp_path)["v_current_opportunities"],
    ):
        assert collect_sorted_tuples(lots_df, "row_no", "uf") == [
            (1, "MG"),
            (2, "SP"),
            (3, "RJ"),
        ]


def test_listings_union_preserves_undeclared_fields(spark, changed_site):
    assert [
        row.fields
        for row in Derived(spark, changed_site)
        .all_listings()
        .orderBy("origin", "seq")
        .head(2)
    ] == [
        {"peca.n": "1-a", "source_uf": "MG", "dataFim": "02/06/2026", "novo": "2.5"},
        {"id": "1A", "x.y.z": "1A", "ref": "11"},
    ]


def test_key_inference_breaks_ties_by_first_appearance(spark, tmp_path):
    snapshots = make_snapshots(
        SP=[{"a": "1", "m": "1", "z": "1"}], MG=[{"other": "2"}, {"z": None, "a": None}]
    )
    tables = Derived(
        spark,
        write_data_folder(
            tmp_path, current_catalog=[{"lote": "1"}], listing_snapshots=snapshots
        ),
    )
    feed = infer_feed_keys(
        conform_snapshots(tables.snapshot_listings()),
        TargetKeys(tables["current_catalog"]),
    )
    assert (feed.lot_column, feed.contract_column, feed.match_keys) == (
        "z",
        None,
        ["lot_key"],
    )


def test_field_profile_matches_expected_counts(spark, tmp_path):
    sp_records = [
        {"n": "1-a", "r": {"uf": "SP", "e": {}}},
        {"n": "1A", "r": {"uf": ""}},
        {"n": 22, "r": None},
    ]
    snapshots = [
        *make_snapshots(SP=sp_records, MG=[{"n": 2.5, "N": [], "r.uf": True}]),
        {"path": "broken", "body": "[{"},
    ]
    catalog = [{"lote": "1.A", "contrato": "2-2"}, {"lote": "22"}]
    data_dir = write_data_folder(
        tmp_path, current_catalog=catalog, listing_snapshots=snapshots
    )
    assert collect_sorted_tuples(
        cleaning.profile_snapshot_fields(spark, data_dir, f"{data_dir}/out")
    ) == [
        ("N", 1, 1, 1, "list", 0, 0, 0),
        ("n", 2, 4, 4, "number, text", 3, 2, 1),
        ("r", 1, 1, 0, "null", 0, 0, 0),
        ("r.uf", 2, 3, 2, "boolean, text", 1, 0, 0),
    ]
    stored_rows = (
        Outputs(spark, f"{data_dir}/out")
        .read("snapshot_records")
        .orderBy("path", "seq")
        .collect()
    )
    assert [row.seq for row in stored_rows] == [1, 1, 2, 3]
    assert [row.fields for row in stored_rows[1:3]] == [
        {"n": "1-a", "r.uf": "SP"},
        {"n": "1A", "r.uf": ""},
    ]


def test_non_overlapping_fields_are_mostly_filtered_before_shuffle(spark):
    target_keys = TargetKeys(
        spark.range(20_000).selectExpr(
            "concat('L-', id) AS lote", "string(null) AS contrato"
        )
    )
    explode_expr = "explode(map('lot', 'l' || id, 'id', 'x' || id)) AS (field, value)"
    values_df = spark.range(10_000, 110_000).selectExpr(explode_expr)
    candidate_counts = dict(
        collect_sorted_tuples(
            target_keys.candidates(values_df).groupBy("field").count()
        )
    )
    assert (
        10_000 <= candidate_counts["lot"] < 10_100
        and candidate_counts.get("id", 0) < 100
    )
    assert collect_sorted_tuples(target_keys.shared_with(values_df)) == [
        ("lote", "lot", 10_000)
    ]


def test_other_key_formats_are_filtered_before_shuffle_when_bloom_filter_is_saturated(
    spark,
):
    lots_df = spark.range(100_000).selectExpr(
        "format_string('%04d.%06d-0', id % 20, id) AS lote"
    )
    target_keys = TargetKeys(lots_df, ["lote"], filter_words=64)
    formats = {
        "lot": "%04d%06d0",
        "other_branches": "9%03d%06d0",
        "shorter": "%04d%06d",
        "lettered": "%04dX%06d",
    }
    map_entries = ", ".join(
        f"'{name}', format_string('{fmt}', id % 20, id)"
        for name, fmt in formats.items()
    )
    values_df = spark.range(90_000, 110_000).selectExpr(
        f"explode(map({map_entries})) AS (field, value)"
    )
    assert collect_sorted_tuples(
        target_keys.candidates(values_df).select("field").distinct()
    ) == [("lot",)]
    assert collect_sorted_tuples(target_keys.shared_with(values_df)) == [
        ("lote", "lot", 10_000)
    ]


@pytest.mark.parametrize(("words", "most_strangers"), [(1, 50_000), (250, 500)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_strangers
):
    matched_df = bloom_semi_join(spark.range(51_000), spark.range(1000), "id", words)
    [(true_positives, false_positives)] = collect_sorted_tuples(
        matched_df.agg(F.count_if(F.col("id") < 1000), F.count_if(F.col("id") >= 1000))
    )
    assert true_positives == 1000 and 0 < false_positives <= most_strangers
    assert (
        bloom_anti_join(spark.range(51_000), spark.range(1000), "id", words).count()
        == 50_000 - false_positives
    )
