"""Chunked and whole-file reads return the same records. All files, including the malformed ones, are synthetic."""

import json
import random

from pyspark.sql import functions as F

from lotlens.sources import saved_records
from lotlens.sources.listing_records import snapshot_listings
from lotlens.sources.result_payloads import published_files
from tests.helpers import table, collect_sorted_tuples

DEEPLY_NESTED_JSON = '{"id": "deep", "a": ' * 40 + '[{"id": "inner"}]' + "}" * 40


def objects(count, start=0):
    def make_record(record_id):
        files = [
            {"nome": f"{record_id:024d}", "tipo": "Edital"},
            {"nome": 10**24 + record_id},
        ]
        return {
            "id": record_id,
            "coLeilao": f'}},{{"é\\ [{record_id}💍',
            "a": {"b": "x"},
            "arquivosPublicados": files,
        }

    return " ,\n".join(
        json.dumps(make_record(record_id), ensure_ascii=False)
        for record_id in range(start, start + count)
    )


def make_edge_case_files():
    many_records = objects(250)
    few_records = objects(3, 1000)
    bodies = [
        *[f" [ {objects(count)} ] " for count in (0, 1, 100, 101, 200)],
        f'{{"other": [{few_records}], "data": {{"z": [{few_records}], "itens": [{many_records}]}}}}',
        f'{{"lotes": [{many_records}], "lotes": [{few_records}]}}',
        f'{{"lotes": [{many_records}, 1], "nested": [[{many_records}]], "text": "[{{}},{{}}]", "last": [{few_records}]}}',
        f"[{many_records}, {DEEPLY_NESTED_JSON}, {few_records}]",
        f'[1, {few_records}, null, [{few_records}], "x", {many_records}, {{}}]',
        f'{{"lotes": [{few_records}], "other": [{many_records}, {{"id": 01}}]}}',
        *[
            f"[{many_records}{suffix}"
            for suffix in (
                "",
                ",]",
                "]]",
                "] x",
                ', {"id": NaN}]',
                ', {"id": "]',
                ",\f{}]",
                "{}]",
            )
        ],
        *[objects(1), few_records, '{"id": 1, {"id": 2}}', "<html>", "", None],
    ]
    valid_json = f'[{objects(2)}, {{"a": [{{}}, {{}}]}}]'
    rng = random.Random(1)
    for offset in rng.choices(range(len(valid_json)), k=300):
        bodies.append(
            valid_json[:offset]
            + rng.choice(["", *'[]{}",:\\'])
            + valid_json[offset + rng.randrange(2) :]
        )
    files = [
        {"path": f"SP_{i}_2026-06-01.json", "body": body}
        for i, body in enumerate(bodies)
    ]
    return [
        *files,
        *files[:6],
        {"path": files[3]["path"], "body": "[{}, {1}]"},
        {"path": None, "body": f"[{few_records}]"},
    ]


def assert_chunked_read_matches(monkeypatch, read):
    def collect_schema_and_rows():
        df = read()
        return df.dtypes, collect_sorted_tuples(df.select(F.to_json(F.struct("*"))))

    expected = collect_schema_and_rows()
    assert len(expected[1]) > 1000
    for whole_file_bytes in (0, 10_000):
        monkeypatch.setattr(saved_records, "WHOLE_FILE_BYTES", whole_file_bytes)
        assert collect_schema_and_rows() == expected


def test_chunked_snapshot_read_returns_same_listings(spark, monkeypatch):
    snapshots_df = table(spark, "listing_snapshots", *make_edge_case_files())
    cities_df = table(spark, "cities", {"codigo": "4", "nome": "Vila Nova"})
    assert_chunked_read_matches(
        monkeypatch, lambda: snapshot_listings(snapshots_df, cities_df)
    )


def test_chunked_payload_read_returns_same_published_files(spark, monkeypatch):
    payloads_df = table(spark, "result_payloads", *make_edge_case_files())
    assert_chunked_read_matches(monkeypatch, lambda: published_files(payloads_df))
