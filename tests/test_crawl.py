"""Tests for building the lot-to-file map and file manifest from a crawl's saved API responses."""

import json

import pyarrow.parquet as pq

from lotlens.plans import collection, documents
from lotlens.sources.outputs import Outputs
from tests.helpers import (
    assert_same_rows,
    write_data_folder,
    run_sql_spec,
    collect_sorted_tuples,
)


def test_small_crawl_produces_file_map_and_ingestible_manifest(spark, tmp_path):
    def make_response(
        endpoint, body, search_id=0, city_code="7", start_date="2026-05-01"
    ):
        request = {
            "search_id": search_id,
            "pagina": 1,
            "codigo_cidade": city_code,
            "data_inicio": start_date,
        }
        return {
            "endpoint": endpoint,
            "body": json.dumps(body) if body else "<html>",
            **request,
        }

    def make_period(end_day):
        return {"inicio": "01/05/2026", "fim": f"2026-05-{end_day}"}

    listing = {
        "numeroDolote": "a",
        "arquivosPublicados": [{"nome": "1", "tipo": "d'água"}],
    }
    stringified_files_listing = {
        "numeroDolote": "b",
        "catalogo": "1",
        "arquivosPublicados": "[{'id': 2}]",
    }
    responses = [
        *[
            make_response("periodos", [make_period(20)]),
            make_response("periodos", [make_period(30), make_period(10)]),
        ],
        make_response("periodos", [make_period(25)], city_code=None),
        *[
            make_response("vitrine", [listing] * 2, 5),
            make_response("vitrine", [stringified_files_listing], 9, city_code=None),
            make_response("vitrine", None, 3),
        ],
    ]
    page = {
        "path": "ativos/pdf/catalogo/1.pdf",
        "page": 1,
        "text": "0001.000001-1 0001.213.00000001-1 R$ 5",
    }
    data_dir = write_data_folder(
        tmp_path, api_responses=responses, document_pages=[page]
    )
    store = Outputs(spark, tmp_path / "out")
    columns = (
        "search_id",
        "seq",
        "tipo",
        "file_id",
        "data_fim",
        "download_ok",
        "canonical",
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            collection.build_crawl_tables(spark, data_dir, store.folder), *columns
        ) == [
            (5, 1, "d'água", "1", "2026-05-10", False, False),
            (9, 1, "arquivo_publicado", "2", "2026-05-01", False, True),
            (9, 1, "catalogo", "1", "2026-05-01", True, True),
        ]
    assert collect_sorted_tuples(store.read("failed_searches"), "search_id") == [(3,)]
    assert collect_sorted_tuples(
        store.read("listings"), "row_no", "search_id", "seq"
    ) == [(1, 5, 1), (2, 5, 2), (3, 9, 1)]
    summary_df = documents.ingest_catalogs(
        spark, data_dir, file_manifest=store.path("file_manifest")
    )
    assert collect_sorted_tuples(summary_df, "file_id", "status") == [
        ("1", "parsed"),
        ("2", "missing"),
    ]


def test_stored_tables_match_individual_job_specs(spark, test_data, tmp_path):
    data_dir = test_data / "sf0.01"
    store = Outputs(spark, tmp_path / "out")
    collection.build_crawl_tables(spark, str(data_dir), store.folder)
    listings = store.read("listings").toArrow()
    pq.write_table(listings, tmp_path / "listings.parquet")
    (tmp_path / "document_pages.parquet").symlink_to(
        data_dir / "document_pages.parquet"
    )
    expected_tables = {
        "cities": run_sql_spec("refresh_cities", data_dir),
        "periods": run_sql_spec("load_periods", data_dir),
        "listings": run_sql_spec("load_listing_pages", data_dir),
        "lot_file_map": run_sql_spec("index_listing_files", tmp_path),
        "file_manifest": run_sql_spec("canonical_files", tmp_path),
    }
    for name, expected in expected_tables.items():
        assert_same_rows(store.read(name).select(expected.column_names), expected)
