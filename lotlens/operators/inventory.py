"""Classify downloaded documents and report their parsing status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.text import (
    contains_all,
    contains_any,
    file_name,
    case_when,
    or_empty,
    spaced,
)
from lotlens.operators.classification import flag_keywords
from lotlens.operators.documents import Extraction, Sections, page_error, section_text
from lotlens.scale.joins import lookup
from lotlens.scale.ordering import top_per_key

# Detect the type from the first pages only, because later pages mention other document types.
SAMPLE_PAGES = 10
SAMPLE_CHARACTERS = 3000


def document_type(upper_text: Column) -> Column:
    """Detect the document type from marker phrases in uppercase text, using the first matching rule."""
    return case_when(
        [
            (
                contains_any(
                    upper_text, ["RELAÇÃO DE VENCEDORES", "RELACAO DE VENCEDORES"]
                ),
                "resultado_vencedores",
            ),
            (
                upper_text.contains("RESULTADO")
                & contains_any(upper_text, ["CPF", "CNPJ", "ARREMATA"]),
                "resultado_possivel",
            ),
            (
                contains_any(
                    upper_text, ["CATÁLOGO ATUALIZADO", "CATALOGO ATUALIZADO"]
                ),
                "catalogo_atualizado",
            ),
            (
                contains_all(upper_text, ["LOTE / CONTRATO", "DESCRIÇÃO", "VALOR"]),
                "catalogo",
            ),
            (
                contains_any(
                    upper_text, ["EDITAL", "LICITAÇÃO DE JÓIAS", "LICITACAO DE JOIAS"]
                ),
                "edital",
            ),
        ],
        "desconhecido",
    )


def document_inventory(manifest: DataFrame, sections: Sections) -> DataFrame:
    """Return a presence flag, page count, detected type and text sample for each file in the manifest."""
    documents = sections.of_short_documents.select(
        "path", F.size("pages").alias("page_count"), "pages"
    )
    if sections.of_long_documents is not None:
        documents = documents.unionByName(_leading_sections(sections.of_long_documents))
    is_decoded = F.col("error").isNull()
    document_metadata = (
        documents.withColumn("pages", F.slice("pages", 1, SAMPLE_PAGES))
        .select(
            "path",
            "page_count",
            page_error().alias("error"),
            section_text().alias("text"),
        )
        .withColumn("upper", F.upper("text"))
        .select(
            "path",
            F.when(is_decoded, F.col("page_count").cast("int")).alias("page_count"),
            F.when(is_decoded, document_type(F.col("upper")))
            .otherwise("error")
            .alias("detected_type"),
            F.when(is_decoded, F.left(spaced("text"), F.lit(SAMPLE_CHARACTERS))).alias(
                "sample_text"
            ),
        )
    )
    return lookup(manifest, document_metadata, ["path"]).select(
        "file_id",
        F.col("tipo").alias("tipo_original"),
        "download_ok",
        "path",
        F.col("detected_type").isNotNull().alias("present"),
        "page_count",
        F.coalesce("detected_type", F.lit("missing")).alias("detected_type"),
        or_empty("sample_text").alias("sample_text"),
    )


def catalog_table(lots: DataFrame) -> DataFrame:
    """Prepare extracted lots for storage by adding the source file name and keyword flags."""
    return flag_keywords(lots.withColumn("source_file", file_name("path")))


def manifest_pages(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    return lookup(pages, manifest.select("path").distinct(), ["path"], "left_semi")


def manifest_lots(manifest: DataFrame, catalogs: Extraction) -> DataFrame:
    """Return the lots of every file in the manifest, with the file's ID, type and path."""
    files = manifest.select(
        "path",
        F.col("file_id").alias("history_file_id"),
        F.col("tipo").alias("history_file_type"),
        F.col("path").alias("history_pdf_path"),
    )
    return catalog_table(catalogs.rows().join(files, "path"))


def parse_summary(manifest: DataFrame, catalogs: Extraction) -> DataFrame:
    """Return the parsing ``status``, lot count, total reserve price and any error for each file in the manifest."""
    reserve_totals = (
        catalogs.rows()
        .groupBy("path")
        .agg(F.sum("valor_minimo").alias("reserve_total"))
    )
    files = lookup(
        manifest, catalogs.documents().join(reserve_totals, "path", "left"), ["path"]
    )
    row_count, error = F.col("rows"), F.col("error")
    failure_cases = [
        (row_count.isNull(), "missing"),
        (error.isNotNull(), "error"),
        (row_count == 0, "no_catalog_rows"),
    ]
    return files.select(
        "file_id",
        "tipo",
        "path",
        case_when(failure_cases, "parsed").alias("status"),
        F.coalesce(row_count, F.lit(0)).alias("lot_rows"),
        "reserve_total",
        error.alias("detail"),
    )


def extraction_audit(catalogs: Extraction, results: Extraction) -> DataFrame:
    """Return each extractor's row count and failure flag per document, along with any error message."""
    catalog_stats = catalogs.documents().withColumnsRenamed(
        {"rows": "catalog_rows", "error": "catalog_error"}
    )
    result_stats = results.documents().withColumnsRenamed(
        {"rows": "result_rows", "error": "result_error"}
    )
    return catalog_stats.join(result_stats.drop("pages"), "path").select(
        "path",
        "pages",
        "catalog_rows",
        "result_rows",
        F.col("catalog_error").isNotNull().alias("catalog_failed"),
        F.col("result_error").isNotNull().alias("result_failed"),
        F.coalesce("catalog_error", "result_error").alias("error"),
    )


def _leading_sections(sections: DataFrame) -> DataFrame:
    """Return each long document's page count and enough leading pages to cover the sample."""
    page_counts = sections.groupBy("path").agg(
        F.sum(F.size("pages.page")).alias("page_count")
    )
    truncated_sections = sections.withColumn("pages", F.slice("pages", 1, SAMPLE_PAGES))
    first_sections = top_per_key(
        truncated_sections, ["path"], ["section"], SAMPLE_PAGES, "place"
    )
    first_pages = first_sections.groupBy("path").agg(
        F.sort_array(F.flatten(F.collect_list("pages"))).alias("pages")
    )
    return page_counts.join(first_pages, "path")
