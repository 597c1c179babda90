"""Tests for building and querying the warehouse, and for the batch pipeline that populates it."""

import json

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lotlens.plans import batch, documents, warehouse
from lotlens.schemas import INPUT_SCHEMAS
from lotlens.warehouse import TABLES, VIEWS, Warehouse
from tests.helpers import (
    assert_same_rows,
    write_data_folder,
    parse_date,
    run_sql_spec,
    collect_sorted_tuples,
)


def test_current_lot_location_falls_back_from_listing_to_catalog_file(spark, tmp_path):
    search_metadata = {
        "source_uf": "MG",
        "source_cidade": "SERRA",
        "source_data_inicio": "2026-05-08",
        "source_data_fim": "2026-05-09",
    }
    listings = [
        {"numero_do_lote": "other", "catalogo": "7", **search_metadata},
        {
            "id": "first",
            "numero_do_lote": " 0290 45-3",
            "nu_contrato": "c1",
            "data_inicio": "25/05/2026",
            "data_fim": "?",
        }
        | {"source_uf": "SP", "catalogo": "7", "url_imagem_frente": "/a.jpg"},
        {
            "id": "second",
            "numero_do_lote": "0290.45-3",
            "nu_contrato": "C.1",
            "source_uf": "RJ",
        },
    ]
    lots = [
        {"lote": lot, "contrato": "C.1", "history_file_id": "7"}
        for lot in ("0290.45-3", "unlisted")
    ]
    folder = write_data_folder(tmp_path, current_catalog=lots, listings=listings)
    current_lots_df = warehouse.build_current_lots(
        spark, folder, base_url="https://x.example"
    )
    assert collect_sorted_tuples(
        current_lots_df, "row_no", "uf", "cidade", "data_inicio_norm", "data_fim_norm"
    ) == [
        (1, "SP", "SERRA", parse_date("2026-05-25"), None),
        (2, "MG", "SERRA", parse_date("2026-05-08"), parse_date("2026-05-09")),
    ]
    assert collect_sorted_tuples(
        current_lots_df,
        "row_no",
        "listing_lote_id",
        "listing_catalogo_url",
        "listing_url_imagem_frente",
    ) == [
        (1, "first", "https://x.example/pdf/7.pdf", "https://x.example/fotos/a.jpg"),
        (2, None, None, None),
    ]


def test_result_index_overrides_file_ids_and_determines_unsold_status(spark, tmp_path):
    def make_file_id(number):
        return f"0012026121220260109{number:06d}"

    files_by_auction = {
        1: {1: "Catálogo", 11: "Ata"},
        2: {2: "Catálogo", 12: "Mapa de RESULTADOS"},
        3: {3: "Catálogo"},
    }
    auctions = [
        {
            "coLeilao": f" 00{number}/2026",
            "codigoCentralizadora": "0012" if number < 3 else None,
            "dtInicio": f"2{number}/01/2026",
            "arquivosPublicados": [
                {"nome": make_file_id(file_no), "tipoArquivo": file_type}
                for file_no, file_type in files.items()
            ],
        }
        for number, files in files_by_auction.items()
    ]
    offered_lots = [
        (make_file_id(1), "a"),
        (make_file_id(1), "b"),
        (make_file_id(2), "a"),
        (make_file_id(3), "a"),
        (make_file_id(4), "a"),
        ("nameless", "a"),
    ]
    folder = write_data_folder(
        tmp_path,
        result_payloads=[{"path": "saved.json", "body": json.dumps(auctions)}],
        catalog_lots=[
            {"pdf_path": f"pdf/{name}.pdf", "lote": lot} for name, lot in offered_lots
        ],
        winning_bids=[
            {
                "source_file_resultado": f"{make_file_id(11)}.pdf",
                "lote": "a",
                "lance": 1.0,
            }
        ],
    )
    lots_df = warehouse.build_historical_lots(spark, folder)
    assert collect_sorted_tuples(
        lots_df, "row_no", "auction_key", "catalog_date", "auction_date", "sale_status"
    ) == [
        (
            1,
            "0012|001/2026|2026-01-21",
            parse_date("2026-01-21"),
            parse_date("2026-01-21"),
            "vendido",
        ),
        (2, "0012|001/2026|2026-01-21", parse_date("2026-01-21"), None, "nao vendido"),
        (3, "0012|002/2026|2026-01-22", parse_date("2026-01-22"), None, "nao vendido"),
        (
            4,
            "|003/2026|2026-01-23",
            parse_date("2026-01-23"),
            None,
            "sem resultado coletado",
        ),
        (5, "001", parse_date("2026-12-12"), None, "sem resultado coletado"),
        (6, "", None, None, "sem resultado coletado"),
    ]


def test_empty_input_creates_all_tables_and_views(spark, tmp_path):
    counts = dict(
        collect_sorted_tuples(
            warehouse.build_warehouse(spark, str(tmp_path)), "name", "row_count"
        )
    )
    assert counts == dict.fromkeys([*TABLES, *VIEWS], 0) | {
        "v_market_summary": 1,
        "v_universe": 1,
    }


@pytest.fixture(scope="module")
def finished_batch(spark, test_data, tmp_path_factory):
    """Run the batch over an interrupted run's partial output; return the output directory and row counts."""
    output_dir = tmp_path_factory.mktemp("batch")
    for partial_dir in ("results/matched_bids", "warehouse/lances"):
        (output_dir / partial_dir).mkdir(parents=True)
        (output_dir / partial_dir / "part-0.parquet").write_text("cut off")
    return output_dir, batch.post_collection_run(
        spark, str(test_data / "sf0.01"), str(output_dir)
    )


@pytest.fixture(scope="module")
def parsed_by_sql(test_data, tmp_path_factory):
    """Build the expected inputs for downstream batch steps, using the SQL specs to produce the parsed tables."""
    source_dir = test_data / "sf0.01"
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }
    lots, bids = (
        run_sql_spec(name, source_dir)
        .sort_by([("path", "ascending"), ("seq", "ascending")])
        .to_pylist()
        for name in ("parse_catalogs", "analyze_results")
    )
    file_ids = {file["path"]: file["file_id"] for file in tables["file_manifest"]}
    tables["catalog_lots"] = [
        lot | {"pdf_path": lot["path"]}
        for lot in lots
        if lot["path"].startswith("resultados/")
    ]
    tables["winning_bids"] = [
        bid | {"source_file_resultado": bid["path"].rpartition("/")[2]} for bid in bids
    ]
    tables["current_catalog"] = [
        lot | {"history_file_id": file_ids[lot["path"]]}
        for lot in lots
        if lot["path"] in file_ids
    ]
    return write_data_folder(tmp_path_factory.mktemp("parsed"), **tables), tables


def test_batch_row_counts_match_sql_specs(finished_batch, parsed_by_sql):
    (_, counts_df), (folder, tables) = finished_batch, parsed_by_sql
    gold_report = run_sql_spec("opportunity_report", folder)
    warehouse_tables = ("lances", "historical_lots", "current_lots", "buyers")
    expected = [
        (1, "result_catalog_lots", len(tables["catalog_lots"])),
        (1, "matched_bids", len(tables["winning_bids"])),
        (2, "current_catalog_lots", len(tables["current_catalog"])),
        (2, "parse_summary", len(tables["file_manifest"])),
        (3, "gold_report", len(gold_report)),
        (4, "heavy_gold_report", len(gold_report.filter(pc.field("peso_g") >= 20))),
        *[
            (5, name, len(run_sql_spec(f"build_{name}", folder)))
            for name in warehouse_tables
        ],
        *[
            (5, f"v_{name}", len(run_sql_spec(name, folder)))
            for name in ("current_opportunities", "geography")
        ],
    ]
    assert collect_sorted_tuples(counts_df) == sorted(expected)


@pytest.mark.parametrize(
    ("view", "statement"),
    [
        ("historical_lots", "build_historical_lots"),
        ("buyers", "build_buyers"),
        *[
            (f"v_{name}", name)
            for name in (
                "market_summary",
                "universe",
                "buyer_concentration",
                "current_opportunities",
            )
        ],
        *[
            (f"v_{name}", name)
            for name in ("premium_bands", "strategy_backtest", "gem_value", "geography")
        ],
    ],
)
def test_reopened_warehouse_matches_sql_specs(
    spark, finished_batch, parsed_by_sql, view, statement
):
    expected = run_sql_spec(statement, parsed_by_sql[0])
    assert_same_rows(
        Warehouse(spark, finished_batch[0] / "warehouse")[view].select(
            expected.column_names
        ),
        expected,
    )


def test_warehouse_supports_parameterized_sql(spark, finished_batch, parsed_by_sql):
    reopened = Warehouse(spark, finished_batch[0] / "warehouse")
    actual_df = reopened.sql(
        "SELECT lots, median_ratio FROM V_PREMIUM_BY_MATERIAL WHERE material = :wanted",
        wanted="ouro",
    )
    segments = run_sql_spec("premium_by_segment", parsed_by_sql[0])
    assert_same_rows(
        actual_df,
        segments.filter(pc.field("segment") == "ouro").select(["lots", "median_ratio"]),
    )
    future_warehouse = Warehouse(
        spark, finished_batch[0] / "warehouse", as_of=parse_date("2100-01-01")
    )
    assert future_warehouse.sql("SELECT * FROM v_current_opportunities").isEmpty()


def test_batch_exports_every_view_and_logs_every_step(finished_batch):
    output_dir, _ = finished_batch
    assert {path.name for path in (output_dir / "exports").iterdir()} == set(VIEWS)
    assert (
        next((output_dir / "exports" / "v_gem_value").glob("*.csv"))
        .read_text()
        .startswith("gem_bucket,lots,")
    )
    [log_file] = (output_dir / "logs").glob("*.log")
    assert [line.split()[1] for line in log_file.read_text().splitlines()] == [
        "start",
        *["step"] * 5,
        "end",
    ]


def test_batch_stops_at_first_failing_step(spark, tmp_path):
    with pytest.raises(documents.NothingExtractedError):
        batch.post_collection_run(spark, str(tmp_path), str(tmp_path / "out"))
    assert {path.name for path in (tmp_path / "out").iterdir()} == {"logs", "results"}
    assert (
        "step 1 analyze_results failed"
        in next((tmp_path / "out" / "logs").glob("*.log")).read_text()
    )
