"""Tests for reading input tables and raw files and for writing outputs. The malformed payloads are synthetic."""

import csv
import datetime
import io
import json
import re
from collections import Counter

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotlens.plans import cleaning, collection, lots, warehouse
from lotlens.schemas import INPUT_SCHEMAS
from lotlens.sources import api_responses
from lotlens.sources.csv_files import (
    CATALOG_EXPORT_SCHEMA,
    CATALOG_FILES,
    NULL_VALUES,
    scan_table,
)
from lotlens.sources.inputs import Inputs
from lotlens.sources.keyed_table import KeyedTable
from lotlens.sources.outputs import FORMAT_OPTIONS, Outputs
from tests.helpers import (
    assert_same_rows,
    write_data_folder,
    parse_date,
    make_df,
    settings,
    run_sql_spec,
    table,
    collect_sorted_tuples,
)


def save(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())


def test_missing_table_is_empty_but_missing_folder_raises(spark, tmp_path):
    listings_df = Inputs(spark, tmp_path)["listings"]
    assert (listings_df.count(), listings_df.schema) == (0, INPUT_SCHEMAS["listings"])
    with pytest.raises(FileNotFoundError):
        Inputs(spark, tmp_path / "mistyped")


def test_scan_table_reads_first_existing_csv_by_column_name(spark, tmp_path):
    save(
        tmp_path,
        {
            "b.csv": '\ufeffpeso_g,extra,lote,descricao\r\n2.5,x,007,"a\n""b"" \\"\r\n12d,x,NA,\r\n',
            "c.csv": "lote\n9",
        },
    )
    result_df = scan_table(
        spark, [str(tmp_path / f"{name}.csv") for name in "abc"], CATALOG_EXPORT_SCHEMA
    )
    assert collect_sorted_tuples(result_df) == [
        (None,) * 6,
        (None, "007", None, 'a\n"b" \\', None, 2.5),
    ]


def test_listings_csv_accepts_source_column_names(spark, tmp_path):
    save(tmp_path, {"listings.csv": "numeroDolote,source_uf\nfirst,SP\nsecond,MG\n"})
    assert collect_sorted_tuples(
        Inputs(spark, tmp_path)["listings"], "row_no", "numero_do_lote"
    ) == [(0, "first"), (1, "second")]


def test_reads_preferred_file_per_export_folder_using_its_own_header(spark, tmp_path):
    files = {
        "a/catalog_lots_clean.csv": '\ufeff"descricao",valor_minimo,lote\r\n'
        '"x,\r\n""y""\\", 1e2 ,"NA"\r\n\r\n a\rb ,"1,5",7',
        "a/catalog_lots_old.csv": "lote\nolder\n",
        "b/catalog_lots.csv": "lote\n",
        "b/catalog_lots_old.csv": "lote\nhidden\n",
        "c+ é/catalog_lots_old.csv": "other,peso_g,contrato\n,3,nan\n,3,nan\n",
        "d/notes.csv": "lote\nunrelated\n",
        "e/catalog_lots.csv": "",
        "e/catalog_lots_old.csv": "lote\nhidden by an empty file\n",
    }
    save(tmp_path / "csv_exports", files)
    assert collect_sorted_tuples(collection.load_catalog_csv(spark, str(tmp_path))) == [
        ("a/catalog_lots_clean.csv", None, "", "", 'x,\r\n"y"\\', 100.0, None),
        ("a/catalog_lots_clean.csv", None, "7", "", " a\rb ", None, None),
        *[("c+ é/catalog_lots_old.csv", None, "", "", None, None, 3.0)] * 2,
    ]


def test_multiline_csv_export_is_read_in_multiple_partitions(spark, tmp_path):
    records = [(str(i), 'a "b",\n\n' * (i % 3) + "c") for i in range(3000)]
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([("lote", "descricao"), *records])
    save(tmp_path / "csv_exports", {"catalog_lots.csv": buffer.getvalue()})
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": "8k", "spark.lotlens.taskRows": 500},
    ):
        inputs = Inputs(spark, tmp_path)
        assert (
            inputs.csv_records(
                "csv_exports", inputs.saved_paths("csv_exports")
            ).rdd.getNumPartitions()
            > 5
        )
        assert collect_sorted_tuples(
            collection.load_catalog_csv(spark, str(tmp_path)), "lote", "descricao"
        ) == sorted(records)


def test_large_csv_table_is_classified_in_multiple_partitions(spark, tmp_path):
    save(
        tmp_path,
        {"catalog_lots.csv": "descricao\n" + "UM ANEL DE OURO BRANCO 750\n" * 100_000},
    )
    classified_df = lots.classify_metal(spark, str(tmp_path))
    assert classified_df.rdd.getNumPartitions() >= min(
        spark.sparkContext.defaultParallelism, 8
    )
    assert classified_df.select("row_no").distinct().count() == 100_000


@pytest.mark.parametrize("suffix", ["parquet", "csv"])
def test_undeclared_listing_columns_provide_join_keys_and_locations(
    spark, tmp_path, suffix
):
    listing = {
        "item.no": ["0290 45-3"],
        "siglaUf": ["MG"],
        "source_uf": ["SP"],
        "codigoCidade": [28],
    }
    write = pq.write_table if suffix == "parquet" else pyarrow.csv.write_csv
    write(pa.table(listing), tmp_path / f"listings.{suffix}")
    catalog = [
        {"lote": lot, "contrato": "C.1", "history_file_id": "7"}
        for lot in ("0290.45-3", "unlisted")
    ]
    folder = write_data_folder(tmp_path, current_catalog=catalog)
    save(tmp_path, {"map.csv": "file_id,uf,cidade\n7,RJ,LAGOA\n7,BA,LATER\n"})

    join_key_df = cleaning.discover_join_key(spark, folder).filter(F.col("chosen"))
    assert collect_sorted_tuples(join_key_df) == [("lote", "item.no", 1, True)]
    assert collect_sorted_tuples(
        cleaning.union_listings(spark, folder), "uf", "codigo_cidade"
    ) == [("MG", "28")]
    current_lots_df = warehouse.build_current_lots(
        spark, folder, discover_keys=True, file_map=f"{folder}/map.csv"
    )
    assert collect_sorted_tuples(current_lots_df, "row_no", "uf", "cidade") == [
        (1, "MG", "LAGOA"),
        (2, "RJ", "LAGOA"),
    ]


def test_parses_deeply_nested_json_and_skips_malformed_json(spark, tmp_path):
    def nest_json(depth, inner):
        return '{"a": ' * depth + inner + "}" * depth

    payloads, snapshots, responses = [], [], []
    for i, (depth, invalid_token) in enumerate(
        [(600, ""), (1100, ""), (20_000, ""), (20_000, ","), (90_000, "]")]
    ):
        file = json.dumps({"nome": f"{i:020d}"})
        records = nest_json(
            depth, f'[{{"id": {i}, "more": {nest_json(depth, "1")}}}{invalid_token}]'
        )
        auction = f'{{"arquivosPublicados": [{file}], "other": {nest_json(depth, file.replace("00", "11") + invalid_token)}}}'
        payloads.append({"path": str(i), "body": auction})
        snapshots.append({"path": str(i), "body": records})
        responses.append(
            {"endpoint": "vitrine", "search_id": i, "pagina": 1, "body": records}
        )
        responses.append(
            {
                "endpoint": "periodos",
                "body": f'[{{"inicio": "2026-01-01", "other": {records}}}]',
            }
        )
    folder = write_data_folder(
        tmp_path,
        result_payloads=payloads,
        listing_snapshots=snapshots,
        api_responses=responses,
    )

    assert collect_sorted_tuples(
        collection.load_result_index(spark, folder), "file_id"
    ) == [(digit.zfill(20),) for digit in "012"]
    assert collection.harvest_result_files(spark, folder).count() == 6
    assert collection.load_periods(spark, folder).count() == 3
    for job in (collection.load_listing_snapshots, collection.load_listing_pages):
        assert collect_sorted_tuples(job(spark, folder), "id") == [
            ("0",),
            ("1",),
            ("2",),
        ]


@pytest.mark.parametrize(
    "member",
    [f'"x": "{"y" * 21_000_000}"', f'"x": {"9" * 1500}', f'"{"k" * 60_000}": 1'],
    ids=["string", "number", "key"],
)
def test_oversized_json_member_does_not_drop_other_fields(spark, tmp_path, member):
    def make_body(members, invalid_token=""):
        return f"[{{{member}, {members}}}{invalid_token}]"

    file_ids = ["1" * 38, "2" * 39, "3" * 2000]
    files = ", ".join(f'{{"nome": {file_id}}}' for file_id in file_ids)
    payloads = [
        {
            "path": "valid",
            "body": make_body(f'"coLeilao": 7, "arquivosPublicados": [{files}]'),
        },
        {
            "path": "malformed",
            "body": make_body(f'"arquivosPublicados": [{{"nome": {"4" * 20}}}]', ","),
        },
    ]
    members_by_endpoint = {
        "ufs": '"sigla": "SP"',
        "cidades": '"codigo": 5, "nome": "VILA"',
        "periodos": '"inicio": "2026-01-02"',
    }
    responses = [
        {"endpoint": endpoint, "uf": "SP", "body": make_body(members, invalid_token)}
        for invalid_token in ("", ",")
        for endpoint, members in members_by_endpoint.items()
    ]
    folder = write_data_folder(
        tmp_path, result_payloads=payloads, api_responses=responses
    )
    assert collect_sorted_tuples(
        collection.load_result_index(spark, folder), "file_id", "co_leilao"
    ) == [(n, "7") for n in file_ids]
    assert collect_sorted_tuples(
        collection.load_periods(spark, folder), "response_no", "data_inicio"
    ) == [(3, parse_date("2026-01-02"))]
    assert collect_sorted_tuples(
        collection.refresh_cities(spark, folder), "codigo", "nome"
    ) == [("5", "VILA")]


def test_refresh_cities_retains_cities_from_previous_crawls(spark, tmp_path):
    def run_refresh(*cities):
        endpoint_bodies = [
            ("ufs", '[{"sigla": "", "uf": "sp"}]'),
            ("cidades", json.dumps(cities)),
            ("cidades", "{}"),
        ]
        responses = [
            {"endpoint": endpoint, "uf": "Sp", "body": body}
            for endpoint, body in endpoint_bodies
        ]
        existing_cities = [
            {"codigo": code, "nome": "VILA", "source_uf": "SP"} for code in "123"
        ]
        folder = write_data_folder(
            tmp_path / "in", api_responses=responses, cities=existing_cities
        )
        return collect_sorted_tuples(
            collection.refresh_cities(spark, folder, str(tmp_path / "out")),
            "codigo",
            "nome",
            "outcome",
        )

    first_run = run_refresh(
        *[
            {"codigo": code, "nome": name}
            for code, name in [(1, "VILA"), (2, "Vila"), (4, None), ("4", "X")]
        ]
    )
    assert first_run[:2] == [("1", "VILA", "unchanged"), ("2", "Vila", "updated")]
    assert first_run[2:] == [("3", "VILA", "unseen"), ("4", "X", "inserted")]
    expected = [*[(*city[:2], "unseen") for city in first_run], ("5", None, "inserted")]
    for _ in range(2):
        assert run_refresh({"codigo": 5}, {"codigo": ""}) == expected


def test_catalog_export_parsing_matches_python_csv_module(spark, test_data):
    folder = test_data / "sf0.01"
    bodies = dict(
        zip(*pq.read_table(folder / "csv_exports.parquet").to_pydict().values())
    )
    preferred_paths = {
        path.rpartition("/")[0]: path
        for name in reversed(CATALOG_FILES)
        for path in bodies
        if path.endswith(f"/{name}")
    }

    def parse_float(cell):
        return (
            float(cell)
            if re.fullmatch(
                r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", (cell or "").strip(), re.I
            )
            else None
        )

    expected = []
    for path in preferred_paths.values():
        for record in csv.DictReader(
            io.StringIO(bodies[path].removeprefix("\ufeff"), newline="")
        ):
            file, lot, contract, description, price, grams = (
                None if record.get(name) in NULL_VALUES else record.get(name)
                for name in CATALOG_EXPORT_SCHEMA.names
            )
            expected.append(
                (
                    path,
                    file,
                    lot or "",
                    contract or "",
                    description,
                    parse_float(price),
                    parse_float(grams),
                )
            )
    assert Counter(
        collect_sorted_tuples(collection.load_catalog_csv(spark, str(folder)))
    ) == Counter(expected)


def test_reads_payloads_and_snapshots_from_json_folders(spark, tmp_path):
    file_id = "0" * 20
    auction = {
        "co_leilao": 7,
        "dtInicio": "23/01/2026",
        "arquivosPublicados": f"[{{'nome': '{file_id}.pdf'}}, 3]",
    }
    files = {
        "result_payloads/resultados_MG_28_2025-01-01_2026-05-22.json": json.dumps(
            auction, indent=2
        ),
        "result_payloads/broken.json": "[{",
        "listing_snapshots/x/SP_91_2026-05-25.json": json.dumps(
            {"data": {"lotes": [{"numeroDolote": 12}]}}
        ),
        "listing_snapshots/broken.json": "<html>",
    }
    save(tmp_path, files)
    for table_name in ("result_payloads", "listing_snapshots"):
        (tmp_path / table_name / "binary.json").write_bytes(b"\xff\xfe[")
        (tmp_path / table_name / "bottomless.json").write_text("[" * 100_000)
    folder = write_data_folder(tmp_path, cities=[{"codigo": "91", "nome": "VILA"}])
    index_df = collection.load_result_index(spark, folder)
    assert collect_sorted_tuples(
        index_df, "file_id", "co_leilao", "dt_inicio", "uf"
    ) == [(file_id, "7", parse_date("2026-01-23"), "MG")]
    listings_df = collection.load_listing_snapshots(spark, folder)
    assert collect_sorted_tuples(
        listings_df, "path", "numero_do_lote", "source_cidade"
    ) == [("x/SP_91_2026-05-25.json", "12", "VILA")]


def test_periods_respects_per_response_limit(spark):
    periods = [
        {"fim": "01/01/2026"},
        {"inicioLance": "", "inicio": "2026-02-03"},
        {"inicio": "04/05/2026"},
    ]
    responses_df = table(
        spark, "api_responses", {"endpoint": "periodos", "body": json.dumps(periods)}
    )
    limited_df = api_responses.periods(responses_df, max_per_answer=2)
    assert collect_sorted_tuples(limited_df, "seq", "data_inicio", "data_fim") == [
        (2, parse_date("2026-02-03"), parse_date("2026-02-03"))
    ]


def test_search_with_unreadable_page_is_reported_without_failing_others(
    spark, tmp_path
):
    record = {"id": "b", "novo": True, "arquivosPublicados": [{"nome": "1"}]}
    attempts = [
        (1, 2, "<html>"),
        (1, 2, json.dumps([record])),
        (1, 1, '[{"id": "a"}]'),
        (2, 1, '[{"id": "c"}]'),
        (2, 2, None),
    ]
    responses = [
        {"endpoint": "vitrine", "search_id": search_id, "pagina": page, "body": body}
        for search_id, page, body in attempts
    ]
    outputs = Outputs(spark, tmp_path / "out")
    listings_df = collection.load_listing_pages(
        spark, write_data_folder(tmp_path, api_responses=responses), outputs.folder
    )
    assert collect_sorted_tuples(listings_df, "search_id", "seq", "id") == [
        (1, 1, "a"),
        (1, 2, "b"),
    ]
    assert collect_sorted_tuples(outputs.read("failed_searches")) == [(2, 1, 2)]
    stored_row = outputs.read("listings").filter(F.col("id") == "b").first()
    assert (
        json.loads(stored_row.record_json),
        json.loads(stored_row.arquivos_publicados),
    ) == (record, [{"nome": "1"}])


def test_edge_case_values_round_trip_in_all_export_formats(spark, tmp_path):
    texts = [
        ' "a", b\\ ',
        "x\r\ny\rz\n",
        "\\",
        '"',
        "#1",
        "\ufeffé",
        "\t",
        "NA",
        "null",
        '\\"',
        '""',
        "",
        None,
    ]
    timestamp = datetime.datetime(2026, 5, 1, 2, 3, 4, 567891, datetime.UTC)
    folder = write_data_folder(
        tmp_path / "in",
        current_catalog=[
            {"lote": text, "descricao": text, "valor_minimo": 0.1 + 0.2}
            for text in texts
        ],
        listings=[{"de_contrato": text, "fetched_at": timestamp} for text in texts],
    )
    for _ in range(2):
        exported_df = warehouse.export_tables(spark, folder, str(tmp_path / "out"))
    assert_same_rows(exported_df, run_sql_spec("export_tables", folder))


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_read_rejects_dataset_without_success_marker(spark, tmp_path, file_format):
    outputs = Outputs(spark, tmp_path, file_format)
    outputs.write("numbers", spark.range(3))
    assert outputs.read("numbers").count() == 3
    (tmp_path / "numbers" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        outputs.read("numbers")


def test_keyed_table_supports_upsert_delete_retry_and_compaction(spark, tmp_path):
    def make_batch(*pairs):
        return make_df(spark, pairs, "key string, value int")

    keyed_table = KeyedTable(spark, tmp_path, ["key"], compact_after=2)
    assert keyed_table.latest_version() is None
    keyed_table.upsert(make_batch(("a", 1), ("b", 1), (None, 1)), 0)
    keyed_table.upsert(make_batch(("a", 9), ("lost", 9)), 1)
    keyed_table.upsert(make_batch(("a", None)), 1)
    keyed_table.upsert(make_batch((None, 3)), 2, deleted=make_batch(("b", 0)))
    keyed_table.upsert(make_batch(("c", 4)), 3)

    reopened = KeyedTable(spark, tmp_path, ["key"])
    assert collect_sorted_tuples(reopened.read()) == [(None, 3), ("a", None), ("c", 4)]
    assert collect_sorted_tuples(reopened.read(through=1)) == [
        (None, 1),
        ("a", None),
        ("b", 1),
    ]
    assert {file.split("/")[-2] for file in reopened.read().inputFiles()} == {
        "000000000002-snapshot",
        "000000000003-changes",
    }


def test_keyed_table_removes_only_obsolete_folders_it_created(spark, tmp_path):
    KeyedTable(spark, tmp_path, ["id"]).upsert(spark.range(1), 0)
    keyed_table = KeyedTable(spark, tmp_path, ["id"], compact_after=2)
    for version in range(1, 5):
        keyed_table.upsert(spark.range(version, version + 1), version)
    remaining_folders = sorted(folder.name[11:] for folder in tmp_path.iterdir())
    assert remaining_folders == [
        "0-changes",
        "2-snapshot",
        "3-changes",
        "4-changes",
        "4-snapshot",
    ]
    assert (keyed_table.read().count(), keyed_table.read(through=3).count()) == (5, 4)


def test_small_changes_are_merged_without_rewriting_large_keyed_table(spark, tmp_path):
    def make_batch(start, end, value):
        return spark.range(start, end, numPartitions=1).withColumn(
            "value", F.lit(value)
        )

    keyed_table = KeyedTable(spark, tmp_path, ["id"], compact_after=2)
    keyed_table.upsert(make_batch(0, 100_000, 0), 0)
    for version in (1, 2, 3, 3):
        keyed_table.upsert(
            make_batch(0, 4 - version, version),
            version,
            deleted=make_batch(10 + version, 11 + version, 0),
        )
    result_df = KeyedTable(spark, tmp_path, ["id"]).read()
    assert {file.split("/")[-2][11:] for file in result_df.inputFiles()} == {
        "0-changes",
        "3-merged",
    }
    assert (
        collect_sorted_tuples(result_df.filter("value > 0")),
        result_df.count(),
    ) == ([(0, 3), (1, 2), (2, 1)], 99_997)
