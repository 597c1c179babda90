"""Tests for extracting lots and bids from page text. All documents, including the malformed ones, are synthetic."""

import random

import pytest

from lotlens.operators.bid_extraction import extract_winning_bids
from lotlens.operators.catalog_extraction import extract_catalog_lots
from lotlens.operators.documents import group_pages_into_sections
from lotlens.operators.inventory import document_inventory, extraction_audit
from lotlens.operators.valuation import Pricing
from lotlens.plans import documents
from lotlens.sources.inputs import Inputs
from lotlens.sources.outputs import Outputs
from tests.helpers import (
    assert_same_rows,
    write_data_folder,
    run_sql_spec,
    table,
    collect_sorted_tuples,
)

LOT_1 = "0001.000001-1"
LOT_2 = "0001.000002-2"
CONTRACT = "0001.213.00000001-1"
FILE_STEM = "5559999"


def pages(path, *texts):
    return [
        {"path": path, "page": page_number, "text": text}
        for page_number, text in enumerate(texts, 1)
    ]


def past(issue_date):
    return f"resultados/pdf/{FILE_STEM}{issue_date}120000.pdf"


def test_lot_block_spans_pages_and_strips_only_first_lot_contract_and_price(spark):
    texts = (
        f"caução R$ 50,00\n{LOT_1} {CONTRACT} UM ANEL,",
        None,
        f"PESO LOTE: 2,50G R$\xa01.200,00 antes R$ 9,00 de X{LOT_2}\n{LOT_2} SEM PREÇO {CONTRACT}",
    )
    duplicated_reversed_pages = pages("a", *texts)[::-1] * 2
    lots_df = extract_catalog_lots(
        group_pages_into_sections(
            table(spark, "document_pages", *duplicated_reversed_pages)
        )
    ).rows()
    description = f"UM ANEL, PESO LOTE: 2,50G antes R$ 9,00 de X{LOT_2}"
    assert collect_sorted_tuples(lots_df.drop("raw_text")) == [
        ("a", 1, LOT_1, CONTRACT, description, 1200.0, 2.5)
    ]


def test_buyer_is_forward_filled_from_its_line_across_pages_but_not_documents(spark):
    report_pages = pages(
        "a",
        f"{LOT_1} 1,0, 1 1\r\n{LOT_2} 1 2 3 CPF/CNPJ: 11.xxx/1-1 CPF/CNPJ: 99",
        f"CPF/CNPJ:\n22\rlote{LOT_1}\t1.500,00 90,00 1.590,00 {LOT_2} 7 7 7\n{LOT_2} 4 5\n6",
    )
    sections = group_pages_into_sections(
        table(spark, "document_pages", *report_pages, *pages("b", f"{LOT_1} 1 2 3"))
    )
    assert collect_sorted_tuples(extract_winning_bids(sections).rows()) == [
        ("a", 1, 1, "11.xxx/1-1", LOT_2, 1.0, 2.0, 3.0),
        ("a", 2, 2, "11.xxx/1-1", LOT_1, 1500.0, 90.0, 1590.0),
    ]


def test_malformed_number_fails_one_extractor_and_page_error_fails_both(spark):
    valid_text = f"{LOT_1} {CONTRACT} R$ 5\nCPF/CNPJ: 1\n{LOT_2} 1 2 3"
    rows = [
        *pages("bad price", valid_text, f"{LOT_2} {CONTRACT} R$ 1,00,"),
        *pages("bad total", valid_text, f"{LOT_2} 1 2 ..."),
        *pages("broken", valid_text),
        {"path": "broken", "page": 2, "error": "truncated"},
        *pages("prose", "EDITAL"),
    ]
    sections = group_pages_into_sections(table(spark, "document_pages", *rows))
    assert collect_sorted_tuples(
        extraction_audit(extract_catalog_lots(sections), extract_winning_bids(sections))
    ) == [
        ("bad price", 2, 0, 1, True, False, f"unreadable number in lot {LOT_2}"),
        ("bad total", 2, 1, 0, False, True, f"unreadable number in lot {LOT_2}"),
        ("broken", 2, 0, 0, True, True, "page 2: truncated"),
        ("prose", 1, 0, 0, False, False, None),
    ]


@pytest.fixture(scope="module")
def jumbled_documents(tmp_path_factory):
    """Generate non-contiguous pages of random catalog and report tokens, so any element can cross a section boundary."""
    rng = random.Random(9)
    tokens = [
        LOT_1,
        CONTRACT,
        "R$",
        "R$ 7,5",
        "PESO LOTE:",
        "3,5G",
        "ANEL",
        "\n",
        "\r\n",
        f"{LOT_2} 1 2,5 3",
    ] * 25
    tokens += ["CPF/CNPJ: 1-X", "CPF/CNPJ:2/3", "EDITAL", f"é{LOT_1}"] * 6 + [
        "R$ ,,",
        f"{LOT_2} 1 2 ,",
    ]
    rows = [
        {
            "path": f"doc{doc_id}",
            "page": page_number,
            "text": " ".join(rng.choices(tokens, k=rng.randrange(6))) or None,
            "error": "unreadable" if rng.random() < 0.005 else None,
        }
        for doc_id in range(80)
        for page_number in rng.sample(range(1, 30), rng.randrange(1, 22))
        if doc_id % 8 or page_number < 3
    ]
    manifest = [
        {
            "file_id": str(doc_id),
            "tipo": "x",
            "download_ok": True,
            "path": f"doc{doc_id}",
        }
        for doc_id in range(82)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("jumbled"),
        document_pages=rows + rows[::5],
        file_manifest=manifest,
    )


@pytest.mark.parametrize("section_pages", [1, 3, 64])
def test_results_are_independent_of_section_size(
    spark, jumbled_documents, section_pages
):
    inputs = Inputs(spark, jumbled_documents)
    sections = group_pages_into_sections(inputs["document_pages"], section_pages)
    lot_extraction = extract_catalog_lots(sections)
    bid_extraction = extract_winning_bids(sections)
    results_by_job = {
        "parse_catalogs": lot_extraction.rows().drop("raw_text"),
        "parse_results": bid_extraction.rows(),
        "extraction_counts": extraction_audit(lot_extraction, bid_extraction).drop(
            "error"
        ),
        "document_inventory": document_inventory(inputs["file_manifest"], sections),
    }
    for name, actual_df in results_by_job.items():
        expected = run_sql_spec(name, jumbled_documents)
        assert expected.num_rows > 40
        assert_same_rows(actual_df, expected)


def test_catalog_analysis_writes_subsets_and_parameters(spark, tmp_path):
    text = f"{LOT_1} {CONTRACT} R$ 100 UM ANEL\n{LOT_2} {CONTRACT} R$ 1.000 MOEDA, OURO 986, PESO LOTE: 10G"
    data_dir = write_data_folder(tmp_path / "in", document_pages=pages("a", text))
    store = Outputs(spark, tmp_path / "out")
    ranking_df = documents.analyze_catalog(
        spark,
        data_dir,
        store.folder,
        Pricing(spot_24k=500.0, fee_rate=0.5, bid_markup=1.0),
    )
    assert collect_sorted_tuples(
        ranking_df, "lot_rank", "lote", "total_objetivo_com_tarifa"
    ) == [(1, LOT_2, 3000.0), (2, LOT_1, 300.0)]
    assert [store.read(name).count() for name in ("coins", "bars", "gold_986")] == [
        1,
        0,
        1,
    ]
    assert collect_sorted_tuples(store.read("summary")) == [
        ("a", 2, 1, 0, 1, 500.0, 0.5, 1.0)
    ]


def test_result_analysis_raises_without_bids_but_keeps_partial_output(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "in",
        document_pages=pages(past("20260101"), f"{LOT_1} {CONTRACT} R$ 5"),
    )
    store = Outputs(spark, tmp_path / "out")
    with pytest.raises(documents.NothingExtractedError, match="1 lots and 0 bids"):
        documents.analyze_results(spark, data_dir, store.folder)
    output_tables = ("result_catalog_lots", "result_bids", "extraction_summary")
    assert [store.read(name).count() for name in output_tables] == [1, 0, 1]


def test_late_catalog_upsert_is_idempotent_even_after_interrupted_write(
    spark, tmp_path
):
    existing_lots = [
        {
            "pdf_path": past("20260101"),
            "lote": LOT_1,
            "valor_minimo": 1.0,
            "peso_g": 9.0,
        },
        {"pdf_path": past("20260102"), "lote": LOT_2, "valor_minimo": 2.0},
    ]
    late_pages = pages(
        past("20260102"),
        *[f"{lot} {CONTRACT} R$ 5" for lot in (LOT_1, LOT_2, "0001.000003-3")],
    )
    data_dir = write_data_folder(
        tmp_path / "in", catalog_lots=existing_lots, document_pages=late_pages
    )
    out_dir = tmp_path / "out"
    expected = [
        (LOT_1, "updated", 5.0, None),
        (LOT_2, "kept", 2.0, None),
        ("0001.000003-3", "inserted", 5.0, None),
    ]
    columns = ("lote", "outcome", "valor_minimo", "peso_g")
    assert (
        collect_sorted_tuples(
            documents.upsert_late_catalogs(spark, data_dir, str(out_dir)), *columns
        )
        == expected
    )

    partial_write_dir = out_dir / "past_lots" / "000000000002-changes"
    partial_write_dir.mkdir()
    (partial_write_dir / "part-0.parquet").write_text("cut off")
    assert (
        collect_sorted_tuples(
            documents.upsert_late_catalogs(spark, data_dir, str(out_dir)), *columns
        )
        == expected
    )


def test_new_lot_keeps_inserted_outcome_when_next_batch_updates_it(spark, tmp_path):
    existing_lots = [{"pdf_path": past("20260101"), "lote": LOT_1, "valor_minimo": 1.0}]
    for issue_date, price in (("20260102", 2), ("20260103", 3)):
        late_pages = pages(
            past(issue_date),
            *[f"{lot} {CONTRACT} R$ {price}" for lot in (LOT_1, LOT_2)],
        )
        data_dir = write_data_folder(
            tmp_path / issue_date, catalog_lots=existing_lots, document_pages=late_pages
        )
        merged_df = documents.upsert_late_catalogs(
            spark, data_dir, str(tmp_path / "out")
        )
        expected = [(LOT_1, "updated", price), (LOT_2, "inserted", price)]
        assert (
            collect_sorted_tuples(merged_df, "lote", "outcome", "valor_minimo")
            == expected
        )
