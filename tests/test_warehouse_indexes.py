"""Tests that summary tables, Bloom filters and the trigram index match a full scan while reading less data."""

import duckdb
import pytest
from pyspark.sql import functions as F

from lotlens import rules
from lotlens.operators import buyers, coverage
from lotlens.operators.browsing import HistoryFilters
from lotlens.operators.trigrams import candidate_file_filter, required_trigrams
from lotlens.operators.warehouse_tables import history_date
from lotlens.schemas import BUYER
from lotlens.sources.table_set import next_version
from lotlens.warehouse import Warehouse
from lotlens.warehouse_updates import refresh_history_indexes, store_table
from tests.helpers import (
    assert_same_rows,
    count_scanned_rows,
    settings,
    collect_sorted_tuples,
)

ROW_COUNT = 120_000
RARE_TEXTS = {
    7: "Relógio de BOLSO\nsuíço",
    50_000: "tiara 100% ouro_velho \\ straße",
    50_001: "coroa 😀 imperial",
    90_000: None,
    90_001: "xy",
}


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    """Index a year of synthetic lots whose 70,000 auctions span multiple months and more than one bitmap."""
    row_id = F.col("id")

    def cycle_values(*values):
        return F.array(*map(F.lit, values))[row_id % len(values)]

    rare_text_map = F.create_map(
        *[F.lit(part) for entry in RARE_TEXTS.items() for part in entry]
    )
    auction_date = F.date_add(
        F.lit("2025-01-01").cast("date"), (row_id % 365).cast("int")
    )
    columns = {
        "row_no": row_id,
        "auction_key": (row_id % 70_001).cast("string"),
        "auction_date": F.when(row_id % 1000 > 0, auction_date),
        "catalog_date": F.when(row_id % 2000 > 0, F.date_sub(auction_date, 9)),
        "auction_has_results": row_id % 70_001 % 3 == 0,
        "sale_status": cycle_values(
            rules.SOLD, rules.UNSOLD, rules.UNSOLD, rules.NO_RESULT
        ),
        "descricao": F.when(row_id.isin(*RARE_TEXTS), rare_text_map[row_id]).otherwise(
            cycle_values("anel de ouro", "colar de prata")
        ),
        **{
            name: cycle_values(None, "", name, name.upper(), "é")
            for name in coverage.FACETS
        },
        BUYER: F.when(row_id % 3 == 0, "dealer").otherwise(
            F.concat(F.lit("buyer "), row_id % 40_000)
        ),
        "lance": row_id / 2,
    }
    lots_df = spark.range(ROW_COUNT).withColumns(columns)
    with next_version(spark, tmp_path_factory.mktemp("indexed")) as draft:
        store_table(draft, "lances", lots_df)
        store_table(draft, "historical_lots", lots_df)
        refresh_history_indexes(draft)
    return Warehouse(spark, draft.pointer)


def test_coverage_and_facets_read_only_summary_tables(indexed):
    lots_df = indexed["historical_lots"]
    full_scan_dfs = coverage.history_coverage(lots_df), coverage.facet_values(
        lots_df, history_date(), history_date()
    )
    for actual_df, expected_df in zip(
        (indexed.history_coverage(), indexed.history_facets()), full_scan_dfs
    ):
        assert_same_rows(actual_df, expected_df.toArrow())
        assert not [
            file for file in actual_df.inputFiles() if "historical_lots" in file
        ]


def test_low_volume_buyer_lookup_skips_most_bids(spark, indexed):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        buyer_bids_df = buyers.buyer_detail(indexed["lances"], "buyer 20001")
        assert count_scanned_rows(buyer_bids_df) < ROW_COUNT / 50
    assert collect_sorted_tuples(buyer_bids_df, "bid_rank", "row_no") == [
        (1, 100_001),
        (2, 60_001),
    ]
    files = [file.removeprefix("file://") for file in indexed["lances"].inputFiles()]
    bloom_probe_sql = "SELECT count(*) FILTER (NOT bloom_filter_excludes) FROM parquet_bloom_probe(?, ?, 'buyer 20001')"
    assert len(files) >= 13 and duckdb.execute(
        bloom_probe_sql, [files, BUYER]
    ).fetchone() == (2,)


def test_required_trigrams_exclude_wildcards_and_short_literals():
    assert required_trigrams("AN_%OURO_É 1%") == {"OUR", "URO", "É 1"}


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        (" relógio ", 1),
        ("relogio", 0),
        ("bolso_suíço", 1),
        ("rel%suí", 1),
        ("suí%rel", 0),
        ("o \\ STRASSE", 1),
        ("a 😀 i", 1),
        ("coroa _ imp", 1),
        ("xy", 1),
        ("AN_%OURO", 59_998),
        ("%", ROW_COUNT),
    ],
)
def test_indexed_search_matches_full_scan(indexed, text, matches):
    filters = HistoryFilters(text=text)
    source_dfs = indexed.history_candidates(filters), indexed["historical_lots"]
    actual, expected = (
        collect_sorted_tuples(
            df.filter(filters.condition()).agg(F.count("*"), F.sum("row_no"))
        )
        for df in source_dfs
    )
    assert actual == expected and actual[0][0] == matches


@pytest.mark.parametrize(
    ("text", "most_rows"), [("relógio", ROW_COUNT / 10), ("platina", 0)]
)
def test_rare_term_search_prunes_files(spark, indexed, text, most_rows):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert (
            count_scanned_rows(
                indexed.history_candidates(HistoryFilters(text=text)).select("row_no")
            )
            <= most_rows
        )


def test_file_pruning_is_skipped_when_candidates_exceed_max_files(indexed):
    file_filter = candidate_file_filter(
        indexed.tables.read("history_trigrams"), required_trigrams("ANEL"), max_files=3
    )
    assert (
        indexed.tables.read("historical_lots", located=True).filter(file_filter).count()
        == ROW_COUNT
    )
