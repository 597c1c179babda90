"""Jobs that load raw crawl output into tables and identify pending downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators import listing_files
from lotlens.operators.auction_files import pending_downloads
from lotlens.scale.concurrent import run_concurrently
from lotlens.scale.ordering import with_global_row_number
from lotlens.scale.scratch import stage, temporary_staging
from lotlens.schemas import LOCATION_DATE_COLUMNS
from lotlens.sources import api_responses, result_payloads
from lotlens.sources.csv_files import parse_catalog_exports, preferred_files
from lotlens.sources.inputs import Inputs
from lotlens.sources.keyed_table import KeyedTable
from lotlens.sources.listing_records import snapshot_listings
from lotlens.sources.outputs import Outputs


def build_crawl_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all crawl tables from the saved API responses and return the lot-to-file mapping.

    Writes ``states``, ``cities``, ``periods``, ``failed_searches``, ``listings``, ``lot_file_map`` and a
    ``file_manifest`` for ``ingest_catalogs``. Each mapping entry references its first source listing.
    """
    with temporary_staging(spark):
        inputs = Inputs(spark, data_dir)
        outputs = Outputs(spark, out_dir)
        steps = {
            "cities": lambda: refresh_cities(spark, data_dir, outputs.folder),
            "periods": lambda: load_periods(spark, data_dir, outputs.folder),
            "pages": lambda: stage(
                api_responses.listing_pages(inputs["api_responses"])
            ),
        }
        _, periods, pages = run_concurrently(spark, steps).values()
        outputs.write("failed_searches", api_responses.failed_searches(pages))
        search_results = stage(
            api_responses.with_window_end(api_responses.search_listings(pages), periods)
        )
        listings = outputs.write(
            "listings",
            with_global_row_number(search_results, "search_id", "seq", "row_no"),
        )

        with_lineage = listings.withColumn(
            "row_no", F.struct("row_no", "search_id", "seq")
        )
        entries = listing_files.lot_file_map(
            with_lineage, inputs["document_pages"]
        ).select("first_row_no.*", "*")
        file_map = stage(
            entries.withColumn("first_row_no", F.col("row_no")).drop("row_no")
        )
        tables = {
            "lot_file_map": listing_files.mark_canonical(file_map),
            "file_manifest": listing_files.canonical_files(file_map),
        }
        entry_cols = [
            "tipo",
            "file_id",
            *LOCATION_DATE_COLUMNS,
            "lote",
            "contrato",
            "download_ok",
            "path",
            "canonical",
        ]
        return outputs.write_all(tables)["lot_file_map"].select(
            "search_id", "seq", *entry_cols
        )


def refresh_cities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest saved state and city responses into the city list. Writes ``states`` and ``cities``.

    Cities are upserted into ``crawled_cities``, so those from earlier crawls are retained. Outcomes are
    computed against the city list in ``data_dir``, so reruns are idempotent.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    states = outputs.write("states", api_responses.states(inputs["api_responses"]))
    city_table = KeyedTable(spark, outputs.path("crawled_cities"), ["codigo"])
    upserted = city_table.upsert(
        api_responses.cities(inputs["api_responses"], states),
        (city_table.latest_version() or 0) + 1,
    )
    return outputs.write(
        "cities",
        api_responses.merge_cities(inputs["cities"], upserted, city_table.read()),
    )


def load_periods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_per_response: int | None = None,
) -> DataFrame:
    """Load each city's saved bidding windows, handling varying keys and date formats. Writes ``periods``."""
    periods = api_responses.periods(
        Inputs(spark, data_dir)["api_responses"], max_per_response
    )
    return Outputs(spark, out_dir).write("periods", periods)


def load_listing_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble the saved pages of each listing search into listings tagged with their city.

    Writes ``failed_searches`` and ``listings``, the latter partitioned by ``city=<code>``.
    """
    with temporary_staging(spark):
        pages = stage(
            api_responses.listing_pages(Inputs(spark, data_dir)["api_responses"])
        )
        outputs = Outputs(spark, out_dir)
        city_code = F.col("source_codigo_cidade")
        outputs.write("failed_searches", api_responses.failed_searches(pages))
        listings_by_city = (
            api_responses.search_listings(pages)
            .withColumn("city", city_code)
            .hint("rebalance", "city")
        )
        listings = outputs.write("listings", listings_by_city, partition_by=["city"])
        listing_cols = ["id", "numero_do_lote", "nu_contrato", "valor", "de_contrato"]
        return listings.select(
            "search_id",
            "seq",
            "pagina",
            *listing_cols,
            "source_uf",
            "source_cidade",
            city_code
        )


def index_listing_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map listed lots to the files they reference, with each file's download status.

    Writes ``lot_file_map`` and ``unique_files``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    file_map = outputs.write(
        "lot_file_map",
        listing_files.lot_file_map(inputs["listings"], inputs["document_pages"]),
    )
    outputs.write("unique_files", listing_files.canonical_files(file_map))
    return file_map


def canonical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the files referenced by listings, keeping each file's highest-priority type."""
    inputs = Inputs(spark, data_dir)
    return listing_files.canonical_files(
        listing_files.lot_file_map(inputs["listings"], inputs["document_pages"])
    )


def harvest_result_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List files referenced anywhere in the saved result payloads that have not been downloaded yet.

    Writes ``mentioned_files`` (regardless of download status) and ``payload_status``.
    """
    with temporary_staging(spark):
        inputs = Inputs(spark, data_dir)
        mentions = stage(
            result_payloads.mentions_per_payload(inputs.spread("result_payloads"))
        )
        tables = {
            "mentioned_files": result_payloads.mentioned_files(mentions),
            "payload_status": result_payloads.payload_status(mentions),
        }
        return pending_downloads(
            Outputs(spark, out_dir).write_all(tables)["mentioned_files"],
            inputs["download_log"],
        )


def load_result_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved result payloads into one row per published file, with its auction metadata."""
    return result_payloads.result_index(
        Inputs(spark, data_dir).spread("result_payloads")
    )


def load_listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse listing snapshots of unknown schema into rows, deriving location and date from the file name."""
    inputs = Inputs(spark, data_dir)
    listing_cols = [
        "id",
        "numero_do_lote",
        "nu_contrato",
        "valor",
        "catalogo",
        "url_imagem_frente",
    ]
    source_cols = [
        "source_uf",
        "source_codigo_cidade",
        "source_cidade",
        "source_data_inicio",
        "source_data_fim",
    ]
    listings = snapshot_listings(inputs.spread("listing_snapshots"), inputs["cities"])
    return listings.select("path", "seq", *listing_cols, *source_cols)


def load_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the preferred catalog CSV export from each directory, handling varying layouts."""
    inputs = Inputs(spark, data_dir)
    selected_files = stage(preferred_files(inputs.saved_paths("csv_exports")))
    return parse_catalog_exports(inputs.csv_records("csv_exports", selected_files))
