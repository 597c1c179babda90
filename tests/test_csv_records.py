"""Test that CSVs split across tasks at any byte offset parse as in Python's csv module. Edge-case files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from lotlens.sources.csv_files import read_csv_as_strings
from lotlens.sources.csv_records import parse_body_records, read_file_records
from lotlens.sources.inputs import Inputs
from tests.helpers import make_df, count_shuffled_rows, settings, collect_sorted_tuples


def parse_with_stdlib(text):
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]


def to_csv_text(records, **options):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **options).writerows(records)
    return buffer.getvalue()


def make_well_formed_csv():
    rng = random.Random(1)
    tokens = ["a", "é😀", ",", '"', "\n", "\r\n", "\n\n", " ", "\\"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(1500)
    ]
    records[700][1] = "a cell that is longer than several ranges,\n" * 400
    return "\ufeff" + to_csv_text([["first\nname", "b", "c"], *records])


def make_csv_with_stray_quotes():
    rng = random.Random(2)
    tokens = ["a", "bc", ",", ",", '"', '"', '""', "\n", "\r\n"]
    return "".join(rng.choices(tokens, k=25_000)) + 'x"x\n"never closed\nto the end'


@pytest.mark.parametrize(
    "text",
    [make_well_formed_csv(), make_csv_with_stray_quotes()],
    ids=["well formed", "stray quotes"],
)
def test_file_split_across_tasks_matches_stdlib_parser(spark, tmp_path, text):
    (tmp_path / "big.csv").write_bytes(text.encode())
    expected = list(enumerate(parse_with_stdlib(text)))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with settings(spark, small_split_conf):
        records_df = read_file_records(spark, str(tmp_path / "big.csv"))
    assert len(records_df.inputFiles()) > 10
    assert collect_sorted_tuples(records_df, "record_no", "cells") == expected
    whole_file_df = make_df(spark, [("big.csv", text)], "path string, body string")
    assert (
        collect_sorted_tuples(parse_body_records(whole_file_df), "record_no", "cells")
        == expected
    )


def test_shuffles_only_records_crossing_split_boundaries(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        to_csv_text([[index, "two\nlines"] for index in range(20_000)])
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "40k",
            "spark.sql.adaptive.enabled": False,
        },
    ):
        records_df = read_file_records(spark, str(tmp_path / "big.csv"))
        assert records_df.count() == 20_000
        assert 0 < count_shuffled_rows(records_df) <= 20


def test_reads_each_file_in_directory_with_its_own_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text("\nlote,LOTE,\n7,8,9\n\n1\n")
    (tmp_path / "2.csv").write_text("lote\n")
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b'uf,lote\n"S\nP",NA'))
    (tmp_path / "4.csv").write_text("")
    df = read_csv_as_strings(spark, str(tmp_path))
    assert df.columns == ["lote", "LOTE_1", "_2", "uf", "row_no"]
    assert collect_sorted_tuples(df, "row_no", "lote", "_2", "uf") == [
        ("0", "7", "9", None),
        ("1", "1", None, None),
        ("2", None, None, "S\nP"),
    ]
    assert read_csv_as_strings(spark, str(tmp_path / "4.csv")).isEmpty()


def test_uses_first_existing_file_even_without_records(spark, tmp_path):
    for name, text in {
        "filled.csv": "lote\n7\nNA\n",
        "bare.csv": "lote\n",
        "catalog_lots.csv": "lote\nusual",
    }.items():
        (tmp_path / name).write_text(text)

    def read_lots(*file_names):
        return collect_sorted_tuples(
            Inputs(spark, tmp_path, file_names={"catalog_lots": file_names})[
                "catalog_lots"
            ],
            "lote",
        )

    assert read_lots("absent.csv", "filled.csv", "bare.csv") == [("",), ("7",)]
    assert read_lots("bare.csv", "filled.csv") == read_lots("absent.csv") == []
    with pytest.raises(ValueError, match="mistyped"):
        Inputs(spark, tmp_path, file_names={"mistyped": ["filled.csv"]})


def test_derives_column_only_when_missing_from_file(spark, tmp_path):
    path = f"pdf/{'1' * 20}.pdf"
    (tmp_path / "lacking.csv").write_text(f"lance,tarifa,pdf_path\n100,6,{path}\n")
    (tmp_path / "having.csv").write_text(
        f"lance,tarifa,total,pdf_path,history_file_id\n100,6,,{path},\n"
    )

    def read_derived_columns(file_name):
        inputs = Inputs(
            spark,
            tmp_path,
            file_names=dict.fromkeys(["winning_bids", "current_catalog"], [file_name]),
        )
        [bid] = collect_sorted_tuples(
            inputs["winning_bids"], "total", F.col("source_file_resultado") == path
        )
        return (
            *bid,
            *collect_sorted_tuples(
                inputs["current_catalog"], "history_file_id", "history_pdf_path"
            )[0],
        )

    assert read_derived_columns("lacking.csv") == (106.0, True, "1" * 20, path)
    assert read_derived_columns("having.csv") == (None, True, None, path)
