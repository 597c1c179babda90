"""Jobs that process the page text of downloaded documents."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions import file_ids
from lotlens.functions.text import file_name
from lotlens.operators import inventory, lot_history
from lotlens.operators.bid_extraction import bid_extractor, extract_winning_bids
from lotlens.operators.buyers import buyer_summary, ranking
from lotlens.operators.catalog_extraction import extract_catalog_lots, lot_extractor
from lotlens.operators.coverage import value_counts
from lotlens.operators.documents import (
    Extraction,
    Sections,
    group_pages_into_sections,
    section_key,
)
from lotlens.operators.screening import FINE_COST, SCORE, SPREAD
from lotlens.operators.valuation import (
    DEFAULT_PRICING,
    Pricing,
    appraise,
    bid_metrics,
    bid_ratio,
)
from lotlens.scale.joins import lookup, skew_safe_left_join
from lotlens.scale.ordering import first_per_key, with_sequence_numbers, sort_order
from lotlens.scale.scratch import stage, temporary_staging
from lotlens.schemas import BUYER, LOT_VALUE_COLUMNS
from lotlens.sources.inputs import Inputs
from lotlens.sources.keyed_table import KeyedTable
from lotlens.sources.outputs import Outputs, row_counts

# Download folder for past auction documents.
PAST_AUCTIONS_FOLDER = "resultados/"


class NothingExtractedError(RuntimeError):
    """Raised when extraction yields no lots or no bids, leaving nothing to match."""


def parse_catalogs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract catalog lots from the page text of all documents and write them to ``catalog_lots``."""
    with temporary_staging(spark):
        lot_extraction = extract_catalog_lots(_sections(Inputs(spark, data_dir)))
        lots = Outputs(spark, out_dir).write(
            "catalog_lots", inventory.catalog_table(lot_extraction.rows())
        )
        return lots.select("path", "seq", "lote", *LOT_VALUE_COLUMNS)


def parse_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract winning bids from the page text of result reports and write them to ``bids``."""
    with temporary_staging(spark):
        bid_extraction = extract_winning_bids(_sections(Inputs(spark, data_dir)))
        return Outputs(spark, out_dir).write("bids", bid_extraction.rows())


def ingest_catalogs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_manifest: str | None = None,
) -> DataFrame:
    """Parse the files in the download manifest and return the parse status of each.

    ``file_manifest`` is the path to a stored manifest that overrides the one in the data folder. Writes
    ``current_catalog_lots`` and ``parse_summary``.
    """
    with temporary_staging(spark):
        overrides = (
            {"file_manifest": spark.read.parquet(file_manifest)}
            if file_manifest
            else None
        )
        inputs = Inputs(spark, data_dir, overrides)
        manifest = inputs["file_manifest"]
        lot_extraction = extract_catalog_lots(_manifest_sections(inputs)).staged()
        tables = {
            "current_catalog_lots": inventory.manifest_lots(manifest, lot_extraction),
            "parse_summary": inventory.parse_summary(manifest, lot_extraction),
        }
        return Outputs(spark, out_dir).write_all(tables)["parse_summary"]


def document_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each downloaded file exists, its length and its detected document type.

    Writes ``document_inventory`` and ``files_per_type``.
    """
    with temporary_staging(spark):
        outputs = Outputs(spark, out_dir)
        files = outputs.write(
            "document_inventory", build_inventory(Inputs(spark, data_dir))
        )
        outputs.write("files_per_type", value_counts(files, ["detected_type"]))
        return files


def audit_extraction(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Run both extractors on every document and report their results or failure reasons."""
    return inventory.extraction_audit(
        *_extract_lots_and_bids(Inputs(spark, data_dir), folder)
    )


def analyze_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pricing: Pricing = DEFAULT_PRICING,
) -> DataFrame:
    """Appraise lots against the gold price and rank them within each catalog.

    Writes ``ranking``, the subsets ``coins``, ``bars`` and ``gold_986``, and a ``summary`` per catalog.
    """
    with temporary_staging(spark):
        outputs = Outputs(spark, out_dir)
        lot_extraction = extract_catalog_lots(_sections(Inputs(spark, data_dir)))
        lots = stage(appraise(lot_extraction.rows().drop("raw_text"), pricing))
        ranked = with_sequence_numbers(
            lots, ["path"], sort_order(f"-{SCORE}", f"-{SPREAD}", "seq"), "lot_rank"
        )
        ranked = outputs.write(
            "ranking", ranked.withColumn("lot_rank", F.col("lot_rank").cast("int"))
        )

        subset_filters = {
            "coins": F.col("tipo_lote") == "moeda",
            "bars": F.col("tipo_lote") == "barra",
            "gold_986": F.col("teor_detectado") == 0.986,
        }
        summary = ranked.groupBy("path").agg(
            F.count("*").alias("lots"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in subset_filters.items()
            ],
            *[F.lit(value).alias(name) for name, value in asdict(pricing).items()],
        )
        outputs.write_all(
            {"summary": summary}
            | {
                name: ranked.filter(condition)
                for name, condition in subset_filters.items()
            }
        )
        lot_cols = [
            "path",
            "seq",
            "lote",
            "valor_minimo",
            "peso_g",
            "tipo_lote",
            "teor_detectado",
        ]
        return ranked.select(
            *lot_cols, "total_objetivo_com_tarifa", FINE_COST, SPREAD, SCORE, "lot_rank"
        )


def merge_catalog_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each catalog to its auction's result reports to show which lots sold and at what premium.

    Writes ``catalog_lots``, ``bids`` and ``merged``.
    """
    with temporary_staging(spark):
        outputs = Outputs(spark, out_dir)
        lots, bids = (
            extraction.rows()
            for extraction in _extract_lots_and_bids(Inputs(spark, data_dir))
        )
        tables = outputs.write_all(
            {"catalog_lots": inventory.catalog_table(lots), "bids": bids}
        )
        joined = match_catalog_to_bids(
            tables["catalog_lots"].drop("raw_text"), tables["bids"]
        )
        merged = outputs.write("merged", joined)
        source_cols = ["catalog_path", "catalog_seq", "result_path", "result_seq"]
        sale_cols = [BUYER, "lance", "total", "vendido", "agio_vs_minimo"]
        return merged.select(
            *source_cols, "lote", "contrato", "valor_minimo", *sale_cols
        )


def analyze_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str = PAST_AUCTIONS_FOLDER,
) -> DataFrame:
    """Match the winning bids from past auctions in ``folder`` to the latest catalogs in the same folder.

    Writes ``result_catalog_lots``, ``result_bids`` and ``extraction_summary`` first, so they can be
    inspected if lots or bids are missing. Then writes ``matched_bids``, ``buyer_summary`` and ``counts``.
    """
    with temporary_staging(spark):
        outputs = Outputs(spark, out_dir)
        lots, bids = _store_extractions(
            outputs, *_extract_lots_and_bids(Inputs(spark, data_dir), folder)
        )

        enriched_bids = outputs.write("matched_bids", match_bids_to_catalog(bids, lots))
        buyers = outputs.write(
            "buyer_summary", buyer_summary(enriched_bids).orderBy(*ranking())
        )
        matched_bids = enriched_bids.dropna(subset=["catalog_path"])
        tables_to_count = {
            "lots": lots,
            "bids": bids,
            "matched_bids": matched_bids,
            "buyers": buyers,
        }
        outputs.write("counts", row_counts(tables_to_count))
        bid_cols = ["path", "seq", "auction_key", BUYER, "lote", "lance", "total"]
        return enriched_bids.select(
            *bid_cols,
            "catalog_path",
            *LOT_VALUE_COLUMNS,
            "premium_vs_minimo",
            "lance_por_g",
            "total_por_g",
        )


def upsert_late_catalogs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str = PAST_AUCTIONS_FOLDER,
) -> DataFrame:
    """Incrementally upsert newly downloaded catalogs into the ``past_lots`` table.

    The first run initializes the table from previously parsed lots. Only changed rows are written.
    """
    with temporary_staging(spark):
        inputs = Inputs(spark, data_dir)
        table = KeyedTable(
            spark, Outputs(spark, out_dir).path("past_lots"), lot_history.LOT_KEYS
        )
        if table.latest_version() is None:
            initial_offers = lot_history.get_latest_offers(inputs["catalog_lots"])
            table.upsert(
                initial_offers.select(
                    *table.keys,
                    "issued",
                    *LOT_VALUE_COLUMNS,
                    F.lit("kept").alias("outcome"),
                ),
                version=0,
            )
        incoming_offers = stage(
            lot_history.get_latest_extracted_offers(
                extract_catalog_lots(_sections(inputs, folder)).rows()
            )
        )
        changes = lot_history.get_offers_to_upsert(
            table.read(among=incoming_offers.select(*table.keys)), incoming_offers
        )
        table.upsert(changes, table.latest_version() + 1)
        return table.read()


def build_inventory(inputs: Inputs) -> DataFrame:
    return inventory.document_inventory(
        inputs["file_manifest"], _manifest_sections(inputs)
    )


def _sections(inputs: Inputs, folder: str = "") -> Sections:
    return group_pages_into_sections(
        inputs.spread("document_pages", section_key()).filter(
            F.col("path").startswith(folder)
        )
    )


def _extract_lots_and_bids(inputs: Inputs, folder: str = "") -> list[Extraction]:
    return Extraction.run_each(
        _sections(inputs, folder), [lot_extractor(), bid_extractor()]
    )


def _manifest_sections(inputs: Inputs) -> Sections:
    return group_pages_into_sections(
        inventory.manifest_pages(inputs["document_pages"], inputs["file_manifest"])
    )


def _store_extractions(
    outputs: Outputs, lot_extraction: Extraction, bid_extraction: Extraction
) -> tuple[DataFrame, DataFrame]:
    lots, bids, summary = outputs.write_all(
        {
            "result_catalog_lots": inventory.catalog_table(lot_extraction.rows()),
            "result_bids": bid_extraction.rows().withColumn(
                "source_file", file_name("path")
            ),
            "extraction_summary": inventory.extraction_audit(
                lot_extraction, bid_extraction
            ),
        }
    ).values()
    counts = summary.agg(
        F.sum("catalog_rows").alias("lots"), F.sum("result_rows").alias("bids")
    ).first()
    if not (counts.lots and counts.bids):
        raise NothingExtractedError(
            f"Found {counts.lots or 0} lots and {counts.bids or 0} bids; see {outputs.path('extraction_summary')}"
        )
    return lots, bids


def match_bids_to_catalog(bids: DataFrame, lots: DataFrame) -> DataFrame:
    """Enrich each bid with its lot's values from the auction's latest catalog, and compute its premium.

    Documents with no auction key in their name are treated as one auction. Bids are never duplicated or dropped.
    """
    file_id = file_ids.file_id("path")
    join_keys = ["auction_key", "lote"]
    auction_key = file_ids.first_prefix(file_id)
    recency_order = [
        file_ids.first_stamp(file_id).desc_nulls_first(),
        F.desc("path"),
        F.desc("seq"),
    ]
    latest_lots = first_per_key(
        lots.withColumn("auction_key", auction_key), join_keys, recency_order
    )
    lot_values = latest_lots.select(
        *join_keys, F.col("path").alias("catalog_path"), *LOT_VALUE_COLUMNS
    )
    return bid_metrics(
        lookup(bids.withColumn("auction_key", auction_key), lot_values, join_keys)
    )


def match_catalog_to_bids(lots: DataFrame, bids: DataFrame) -> DataFrame:
    """Left join lots from every catalog version to their bids. Unmatched lots appear once, with ``vendido`` false."""

    def prepare_join_side(df: DataFrame, prefix: str) -> DataFrame:
        keyed = df.withColumn("auction", file_ids.stem(file_ids.file_id("path")))
        return keyed.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("path", "seq", "source_file")}
        )

    bid_id_cols = ["result_path", "result_seq"]
    lot_id_cols = ["catalog_path", "catalog_seq"]
    joined = skew_safe_left_join(
        prepare_join_side(lots, "catalog"),
        prepare_join_side(bids, "result"),
        ["auction", "lote"],
        bid_id_cols,
        lot_id_cols,
    )
    return joined.withColumns(
        {"vendido": F.col("result_seq").isNotNull(), "agio_vs_minimo": bid_ratio() - 1}
    )
