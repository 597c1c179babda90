"""Tests for live tables with late data, duplicate records and interrupted micro-batches."""

import datetime
import uuid
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotlens.streaming import live_tables
from lotlens.streaming.arrivals import read_file_stream
from tests.helpers import make_input_table, settings, table, collect_sorted_tuples


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Write input rows, then restart the live table, simulating a crash before its last batch was committed."""

    def run(live_table_factory, **tables):
        streams = []
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_input_table(name, rows),
                tmp_path / name / f"{uuid.uuid4()}.parquet",
            )
            streams.append(read_file_stream(spark, tmp_path / name, name))
        commits_dir = tmp_path / "live" / "checkpoint" / "commits"
        for last_commit in sorted(commits_dir.glob("[0-9]"))[-1:]:
            last_commit.unlink()
            (commits_dir / f".{last_commit.name}.crc").unlink()
        return live_table_factory(*streams, folder=str(tmp_path / "live")).catch_up()

    return run


def file(auction, day):
    return f"{auction * 7}202601{day:02d}000000.pdf"


def bid(auction, lot, amount, buyer="x"):
    return {
        "source_file_resultado": file(auction, 20),
        "lote": lot,
        "lance": amount,
        "cpf_cnpj_mascarado": buyer,
    }


def test_late_pages_assign_buyers_renumber_and_retract_bids(deliver):
    def process_batch(*pages):
        rows = [dict(zip(("path", "page", "text", "error"), page)) for page in pages]
        return collect_sorted_tuples(
            deliver(live_tables.result_bids, document_pages=rows),
            "path",
            "seq",
            "page",
            "cpf_cnpj_mascarado",
        )

    bid_line = "0001.000001-1 1 2 3"
    assert process_batch(("a", 3, bid_line), ("b", 1, f"CPF/CNPJ: 9 {bid_line}")) == [
        ("b", 1, 1, "9")
    ]
    late_pages = [
        ("a", 1, f"CPF/CNPJ: 1\n{bid_line}"),
        ("a", 2, "CPF/CNPJ: 2"),
        ("a", 3, bid_line),
    ]
    assert process_batch(*late_pages) == [
        ("a", 1, 1, "1"),
        ("a", 2, 3, "2"),
        ("b", 1, 1, "9"),
    ]
    assert process_batch(("a", 400, None, "truncated")) == [("b", 1, 1, "9")]


def test_older_catalog_updates_first_issued_without_overwriting_latest_record(deliver):
    def process_batch(*versions):
        rows = [
            {"pdf_path": path, "lote": "a", "valor_minimo": price}
            for path, price in versions
        ]
        return collect_sorted_tuples(
            deliver(live_tables.latest_lots, catalog_lots=rows),
            "issued",
            "first_issued",
            "valor_minimo",
        )

    assert process_batch((file("1", 5), 5.0), (file("1", 5), None), ("no id", 1.0)) == [
        ("20260105000000", "20260105000000", None)
    ]
    assert process_batch((file("1", 2), 2.0)) == [
        ("20260105000000", "20260102000000", None)
    ]


def test_buyer_totals_deduplicates_republished_bids(deliver):
    initial_df = deliver(
        live_tables.buyer_totals,
        winning_bids=[bid("1", "a", 5.0), bid("1", "a", 5.0), bid("1", "b", 2.0, None)],
    )
    assert collect_sorted_tuples(initial_df) == [("X", 1, 5.0, 5.0, 1)]
    updated_df = deliver(
        live_tables.buyer_totals,
        winning_bids=[bid("1", "a", 5.0, "X"), bid("1", "b", 1.0), bid("2", "a", 5.0)],
    )
    assert collect_sorted_tuples(updated_df) == [("X", 3, 11.0, 5.0, 2)]


def test_sale_status_handles_out_of_order_bids_and_lots(deliver):
    def process_batch(lots, bids):
        rows = [{"pdf_path": file(auction, 1), "lote": lot} for auction, lot in lots]
        status_df = deliver(
            live_tables.sale_status, catalog_lots=rows, winning_bids=bids
        )
        return collect_sorted_tuples(status_df, "lote", "bid_rows", "sale_status")

    assert process_batch([("1", "a")], [bid("2", "b", 1.0)]) == [
        ("a", 0, "sem resultado coletado")
    ]
    assert process_batch(
        [("2", "b"), ("2", "c"), ("3", "d")],
        [bid("2", "b", 1.0), bid("1", "unknown", 1.0)],
    ) == [
        ("a", 0, "nao vendido"),
        ("b", 2, "vendido"),
        ("c", 0, "nao vendido"),
        ("d", 0, "sem resultado coletado"),
    ]


def test_bargain_alert_is_emitted_once_per_price_even_if_benchmark_changes(
    spark, deliver
):
    def process_batch(*offers, sale_price):
        sales = [
            {"descricao": metal, "total": sale_price, "peso_g": 1.0}
            for metal in ("OURO", "PRATA") * 5
        ]
        live_table_factory = partial(
            live_tables.bargain_alerts,
            winning_bids=table(spark, "winning_bids", *sales),
        )
        rows = [
            {"id": "a", "valor": f"R$ {price}", "de_contrato": f"{metal} PESO LOTE: 1G"}
            for metal, price in offers
        ]
        return collect_sorted_tuples(
            deliver(live_table_factory, listings=rows), "valor_num"
        )

    offers = [
        ("OURO", 50),
        ("OURO", 50),
        ("OURO", 57),
        ("OURO", 0),
        ("PRATA", 1),
        ("OURO 750", 1),
    ]
    assert process_batch(*offers, sale_price=100.0) == [(50.0,)]
    assert process_batch(("OURO", 50), sale_price=100.0) == [(50.0,)]
    assert process_batch(("OURO", 50), ("OURO", 40), sale_price=110.0) == [
        (40.0,),
        (50.0,),
    ]


def test_listing_arriving_days_late_is_counted_in_its_event_time_window(deliver):
    def process_batch(*events):
        rows = [
            {
                "fetched_at": datetime.datetime.fromisoformat(f"2026-05-{day_time}Z"),
                "valor": price,
            }
            for day_time, price in events
        ]
        windows_df = deliver(
            live_tables.listing_activity, listings=[*rows, {"valor": "R$ 9"}]
        )
        return collect_sorted_tuples(
            windows_df.select(
                F.date_format("window_start", "dd HH"),
                "listing_rows",
                "offer_value",
                "unpriced_rows",
            )
        )

    assert process_batch(("01T05:59:59", "R$ 1"), ("09T06:00:00", "?")) == [
        ("01 00", 1, 1.0, 0),
        ("09 06", 1, 0.0, 1),
    ]
    assert process_batch(("01T00:00:00", "R$ 2")) == [
        ("01 00", 2, 3.0, 0),
        ("09 06", 1, 0.0, 1),
    ]
