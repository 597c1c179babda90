"""Jobs that clean listings and link files and lots to their auctions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.dates import extract_date
from lotlens.functions.text import folded, spaced
from lotlens.operators import auction_files, listings, warehouse_tables
from lotlens.operators.key_discovery import (
    CATALOG_KEYS,
    TargetKeys,
    discover_join_keys,
    profile_fields,
)
from lotlens.plans.derived import Derived
from lotlens.scale.scratch import stage
from lotlens.schemas import LOT_VALUE_COLUMNS, LOCATION_DATE_COLUMNS
from lotlens.sources.inputs import Inputs
from lotlens.sources.outputs import Outputs


def parse_listing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's Brazilian-formatted price and weight strings into numbers."""
    return listings.parse_amounts(Inputs(spark, data_dir)["listings"]).select(
        "row_no", "valor_num", "peso_g"
    )


def normalize_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize listing text: clean whitespace for display, unaccented uppercase for rules, and join keys."""
    keyed_listings = listings.with_match_keys(Inputs(spark, data_dir)["listings"])
    text_cols = [
        spaced("de_contrato").alias("spaced"),
        folded("de_contrato").alias("folded"),
    ]
    return keyed_listings.select("row_no", *text_cols, *listings.MATCH_KEYS)


def normalize_listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract dates from each listing's free-form date strings."""
    date_cols = ("data_inicio", "data_fim", "data_de_lance", "data_resultado")
    return Inputs(spark, data_dir)["listings"].select(
        "row_no",
        *[extract_date(name).alias(f"{name}_norm") for name in date_cols],
        extract_date("data_fim", day_first=True).alias("data_fim_day_first"),
    )


def resolve_links(
    spark: SparkSession, data_dir: str, base_url: str = listings.BASE_URL
) -> DataFrame:
    """Resolve each listing's image paths and file IDs to absolute URLs."""
    resolved = listings.resolve_links(Inputs(spark, data_dir)["listings"], base_url)
    return resolved.select("row_no", *listings.IMAGE_COLUMNS, *listings.LINK_COLUMNS)


def union_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the flat listings and the snapshots, with standardized location and date columns."""
    listing_cols = [
        "id",
        "numero_do_lote",
        "nu_contrato",
        "valor",
        "catalogo",
        "url_imagem_frente",
    ]
    return (
        Derived(spark, data_dir)
        .all_listings()
        .select("origin", "path", "seq", *listing_cols, *LOCATION_DATE_COLUMNS)
    )


def discover_join_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which listing columns hold lot and contract numbers from their value overlap with the catalog."""
    inputs = Inputs(spark, data_dir)
    return discover_join_keys(
        inputs.as_stored("listings"), inputs["current_catalog"], CATALOG_KEYS
    )


def profile_snapshot_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every field in the listing snapshots: its fill rate and whether it identifies lots.

    This exposes schema drift: fields the website has added, moved or renamed. Writes ``snapshot_records``
    with the ``path``, ``seq`` and all ``fields`` of each record, including unrecognized ones.
    """
    data = Derived(spark, data_dir)
    flattened = data.snapshot_listings().select("path", "seq", "fields", "json_types")
    records = Outputs(spark, out_dir).write("snapshot_records", flattened)
    return profile_fields(records, TargetKeys(data["current_catalog"]))


def decode_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file ID, auction prefix and timestamp from every file name, using each decoding rule."""
    data = Derived(spark, data_dir)
    file_names = data.parsed_file_names().union(data["document_pages"].select("path"))
    return auction_files.decode_file_ids(file_names.distinct(), "name")


def merge_file_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the download log and the result index into one file index, keeping all files from both."""
    data = Derived(spark, data_dir)
    merged = auction_files.merge_file_indexes(
        data["download_log"], stage(data.result_index())
    )
    download_cols = [
        "log_row_no",
        "uf",
        "cidade",
        "codigo_cidade",
        "file_name",
        "download_ok",
        "path",
    ]
    return merged.select(
        "file_id",
        *download_cols,
        "tipo_arquivo",
        "co_leilao",
        "dt_inicio",
        "dt_fim",
        "codigo_centralizadora",
    )


def assign_auction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each parsed file an auction key, date and location from the indexes, falling back to its file ID."""
    data = Derived(spark, data_dir)
    files = auction_files.auction_files(
        data.parsed_file_names(), data["download_log"], data.result_index()
    )
    auction_cols = [
        "auction_key",
        "from_metadata",
        "auction_date",
        "uf",
        "cidade",
        "co_leilao",
    ]
    return files.filter(F.col("named") & F.col("file_id").isNotNull()).select(
        "file_id", *auction_cols
    )


def link_auction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files from the same auction, even if postponement or renumbering gave them different keys."""
    data = Derived(spark, data_dir)
    return auction_files.link_auction_files(
        data.parsed_file_names(), data.result_index()
    )


def latest_lot_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest catalog row per auction and lot, as the warehouse does, with source row counts."""
    data = Derived(spark, data_dir)
    lots = data["catalog_lots"]
    versions = warehouse_tables.lot_versions(lots, data.files(lots.select("pdf_path")))
    return warehouse_tables.latest_versions_with_counts(
        versions, ["row_no", "catalog_ts", *LOT_VALUE_COLUMNS]
    )
