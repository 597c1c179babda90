"""Tests for atomic warehouse publishing and incremental refresh with late-arriving data. All auctions are synthetic."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotlens import warehouse_updates
from lotlens.operators.browsing import HistoryFilters
from lotlens.plans import warehouse
from lotlens.plans.derived import Derived
from lotlens.scale import TASK_ROWS_SETTING
from lotlens.sources.table_set import TableSet, next_version, find_unreferenced_folders
from lotlens.warehouse import TABLES, Warehouse
from lotlens.warehouse_updates import store_table
from tests.helpers import (
    assert_same_rows,
    write_data_folder,
    parse_date,
    settings,
    collect_sorted_tuples,
)


def file(auction_digit, issue_month_day):
    return f"{auction_digit * 7}2026{issue_month_day}000000"


def lot(row_no, name, lot_number, reserve_price=100.0, description="ANEL"):
    return {
        "row_no": row_no,
        "pdf_path": f"pdf/{name}.pdf",
        "lote": lot_number,
        "valor_minimo": reserve_price,
        "descricao": description,
    }


def bid(row_no, name, lot_number, buyer, amount):
    report_fields = {
        "source_file_resultado": f"{name}.pdf",
        "cpf_cnpj_mascarado": buyer,
    }
    return {
        "row_no": row_no,
        **report_fields,
        "lote": lot_number,
        "lance": amount,
        "total": amount,
    }


def make_payload(path, auction_code, start_date, files):
    entries = [
        {"nome": name, "tipoArquivo": file_type} for name, file_type in files.items()
    ]
    return {
        "path": path,
        "body": json.dumps(
            {
                "coLeilao": auction_code,
                "dtInicio": start_date,
                "arquivosPublicados": entries,
            }
        ),
    }


# One auction per month from January to March, plus a catalog without an ID.
INITIAL_BATCH = {
    "catalog_lots": [
        lot(1, file("1", "0105"), "a"),
        lot(2, file("1", "0105"), "b"),
        lot(3, file("3", "0205"), "a"),
        lot(4, file("3", "0207"), "a", 90.0),
        lot(5, file("4", "0305"), "a"),
        lot(6, "nameless", "a"),
    ],
    "winning_bids": [bid(1, file("1", "0110"), "a", "X", 300.0)],
    "result_payloads": [
        make_payload("b.json", "9", "2026-03-09", {file("4", "0305"): "Catálogo"})
    ],
    "download_log": [],
}
LATE_CATALOG_BATCH = {
    "catalog_lots": [
        lot(7, file("1", "0401"), "b", 80.0, "BROCHE"),
        lot(8, file("1", "0401"), "c"),
    ]
}
INCREMENTAL_BATCHES = [
    {
        "winning_bids": [
            bid(2, file("3", "0210"), "a", None, 100.0),
            bid(3, "unnamed", "a", "X", 100.0),
        ]
    },
    # Reassign the superseded catalog to its own auction and list a result report for another auction.
    {
        "result_payloads": [
            make_payload("a.json", "5", "2025-12-01", {file("3", "0205"): "Catálogo"}),
            make_payload("c.json", "9", "2026-03-09", {file("4", "0320"): "Resultado"}),
        ],
        "download_log": [{"row_no": 1, "file_id": file("1", "0110"), "uf": "SP"}],
    },
    # Corrections: remove a payload's file reference and reassign a bid to another buyer.
    {
        "result_payloads": [{"path": "a.json", "body": ""}],
        "winning_bids": [bid(2, file("3", "0210"), "a", "Y", 1.0)],
    },
]


def rebuild_warehouse(spark, folder, *batches):
    """Build a warehouse from scratch from ``INITIAL_BATCH`` with ``batches`` upserted in order."""
    merged_tables = {
        name: {row.get("row_no") or row["path"]: row for row in rows}
        for name, rows in INITIAL_BATCH.items()
    }
    for name, rows in (table for batch in batches for table in batch.items()):
        merged_tables[name] |= {row.get("row_no") or row["path"]: row for row in rows}
    input_dir = write_data_folder(
        folder / "inputs",
        **{name: rows.values() for name, rows in merged_tables.items()},
    )
    return Warehouse(
        spark,
        warehouse.store_warehouse(Derived(spark, input_dir), str(folder / "warehouse")),
    )


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    folder = rebuild_warehouse(spark, tmp_path_factory.mktemp("first")).tables.folder
    warehouse.index_warehouse(spark, folder)
    return folder


@pytest.fixture
def stored(first_build, tmp_path):
    return str(shutil.copytree(first_build, tmp_path / "stored"))


def refresh(spark, stored, batch, name="batch"):
    return warehouse.refresh_warehouse(
        spark, stored, write_data_folder(Path(stored).parent / name, **batch)
    )


def assert_same_warehouse(actual, expected):
    def get_comparison_dfs(reader):
        brooch_filters = HistoryFilters(text="broche")
        brooches_df = reader.history_candidates(brooch_filters).filter(
            brooch_filters.condition()
        )
        return [
            *map(reader.__getitem__, TABLES),
            reader.history_coverage(),
            reader.history_facets(),
            brooches_df,
        ]

    for actual_df, expected_df in zip(
        get_comparison_dfs(actual), get_comparison_dfs(expected)
    ):
        assert_same_rows(actual_df, expected_df.toArrow())


def file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_late_catalog_rewrites_only_affected_partitions(spark, stored):
    tables_before = TableSet(spark, stored)
    initial_mtimes = file_mtimes(stored)
    changes_df = refresh(spark, stored, LATE_CATALOG_BATCH)
    assert collect_sorted_tuples(
        changes_df.filter("auction_key = '1111111'"),
        "lote",
        "outcome",
        "catalog_date",
        "buyer_share",
    ) == [
        ("a", "kept", parse_date("2026-01-05"), 1.0),
        ("b", "changed", parse_date("2026-04-01"), None),
        ("c", "added", parse_date("2026-04-01"), None),
    ]
    assert (
        collect_sorted_tuples(changes_df.filter("auction_key != '1111111'"), "outcome")
        == [("kept",)] * 3
    )

    tables_after = TableSet(spark, stored)
    rewritten_partitions = {
        name: set(
            dict(tables_after.parts(name).items() - tables_before.parts(name).items())
        )
        for name in TABLES
    }
    assert rewritten_partitions == dict.fromkeys(TABLES, set()) | {
        "historical_lots": {"2026-01", "2026-04"}
    }
    assert initial_mtimes.items() <= file_mtimes(stored).items()

    refreshed_mtimes = file_mtimes(stored)
    assert (
        collect_sorted_tuples(refresh(spark, stored, LATE_CATALOG_BATCH), "outcome")
        == [("kept",)] * 6
    )
    assert file_mtimes(stored) == refreshed_mtimes


def test_incremental_refresh_matches_full_rebuild(spark, stored, tmp_path):
    bid_batch, index_batch, correction_batch = INCREMENTAL_BATCHES
    sale_changes_df = refresh(
        spark, stored, LATE_CATALOG_BATCH | bid_batch, "bids"
    ).filter("auction_key = '3333333'")
    assert collect_sorted_tuples(
        sale_changes_df, "bid_row_no", "outcome", "sale_status", "buyer_share"
    ) == [
        (None, "removed", None, None),
        (2, "added", "vendido", 0.2),
    ]
    index_changes_df = refresh(spark, stored, index_batch, "indexes").filter(
        "outcome != 'kept'"
    )
    assert collect_sorted_tuples(
        index_changes_df, "auction_key", "outcome", "row_no", "sale_status"
    ) == [
        ("|5|2025-12-01", "added", 3, "sem resultado coletado"),
        ("|9|2026-03-09", "changed", 5, "nao vendido"),
    ]
    assert_same_warehouse(
        Warehouse(spark, stored),
        rebuild_warehouse(
            spark, tmp_path / "two", LATE_CATALOG_BATCH, bid_batch, index_batch
        ),
    )
    refresh(spark, stored, correction_batch, "corrections")
    for table in ("historical_lots", "history_trigrams"):
        assert "2025-12" not in TableSet(spark, stored).parts(table)
    assert_same_warehouse(
        Warehouse(spark, stored),
        rebuild_warehouse(
            spark, tmp_path / "three", LATE_CATALOG_BATCH, *INCREMENTAL_BATCHES
        ),
    )


def test_empty_warehouse_refresh_matches_full_build_without_broadcast_joins(
    spark, first_build, tmp_path
):
    folder = str(tmp_path / "grown")
    warehouse.index_warehouse(
        spark, warehouse.store_warehouse(Derived(spark, tmp_path), folder)
    )
    with settings(
        spark, {TASK_ROWS_SETTING: 1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert (
            collect_sorted_tuples(refresh(spark, folder, INITIAL_BATCH), "outcome")
            == [("added",)] * 5
        )
    assert_same_warehouse(Warehouse(spark, folder), Warehouse(spark, first_build))


def test_failed_build_or_refresh_rolls_back_and_retry_succeeds(
    spark, stored, tmp_path, monkeypatch
):
    def store_and_fail(draft, name, *args):
        written_df = store_table(draft, name, *args)
        if name == "historical_lots":
            assert Warehouse(spark, stored)[name].count() == 5 != written_df.count()
            raise OSError("made-up failure after the past lots were written")
        return written_df

    initial_mtimes = file_mtimes(stored)
    with monkeypatch.context() as patcher:
        for module in (warehouse, warehouse_updates):
            patcher.setattr(module, "store_table", store_and_fail)
        with pytest.raises(OSError, match="made-up"):
            warehouse.build_warehouse(
                spark,
                write_data_folder(tmp_path / "other", **LATE_CATALOG_BATCH),
                stored,
            )
        with pytest.raises(OSError, match="made-up"):
            refresh(spark, stored, LATE_CATALOG_BATCH)
    assert file_mtimes(stored) == initial_mtimes

    orphaned_partition = Path(
        stored, "data/000002-killed/historical_lots/month=2026-01"
    )
    orphaned_partition.mkdir(parents=True)
    (orphaned_partition / "part-0.parquet").write_text("cut off")
    snapshot = Warehouse(spark, stored)
    refresh(spark, stored, LATE_CATALOG_BATCH)
    assert (
        snapshot["historical_lots"].count(),
        Warehouse(spark, stored)["historical_lots"].count(),
    ) == (5, 6)


def test_standalone_historical_lots_build_uses_full_scan_and_cannot_be_refreshed(
    spark, stored, tmp_path
):
    warehouse.build_historical_lots(
        spark, write_data_folder(tmp_path / "other", **LATE_CATALOG_BATCH), stored
    )
    reopened = Warehouse(spark, stored)
    assert (
        reopened["lances"].count(),
        reopened.history_coverage().first().lot_rows,
    ) == (1, 2)
    assert reopened.history_candidates(HistoryFilters(text="broche")).count() == 2
    with pytest.raises(FileNotFoundError, match="auction_files"):
        refresh(spark, stored, LATE_CATALOG_BATCH)


def test_concurrent_writers_publish_only_first_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), next_version(spark, tmp_path) as slow_writer:
        slow_writer.write("numbers", spark.range(1))
        with next_version(spark, tmp_path) as fast_writer:
            fast_writer.write("numbers", spark.range(2))
    assert TableSet(spark, tmp_path).read("numbers").count() == 2


def test_finds_folders_unreferenced_by_recent_versions(spark, tmp_path):
    def publish_version(months, replaced_months):
        with next_version(spark, tmp_path) as draft:
            draft.write_months(
                "table",
                spark.range(1).withColumn("month", F.explode(F.lit(months))),
                replaced_months,
            )
        return draft

    first_version, second_version, _, _ = publish_version(["a", "b"], None), *(
        publish_version(["b"], ["b"]) for _ in range(3)
    )
    with next_version(spark, tmp_path):
        assert find_unreferenced_folders(spark, str(tmp_path)) == [
            f"{tmp_path}/{second_version.parts('table')['b']}"
        ]
    assert TableSet(spark, first_version.pointer).data_folders() == {
        TableSet(spark, tmp_path).parts("table")["a"]
    }
