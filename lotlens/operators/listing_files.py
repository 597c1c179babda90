"""Map listings to the notices, catalogs and other files they reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.json_values import (
    Objects,
    replace_single_quotes,
    first_non_empty_field,
    with_parsed_objects,
)
from lotlens.functions.text import case_when, null_if_empty, sanitize_file_name
from lotlens.scale.evaluation import built_once
from lotlens.scale.joins import lookup
from lotlens.scale.ordering import first_per_key
from lotlens.schemas import LOCATION_DATE_COLUMNS, build_schema

# JSON keys the website uses for a published file's ID and type, and the fallback type.
FILE_ID_KEYS = ("nome", "id", "arquivo")
FILE_TYPE_KEYS = ("tipoArquivo", "tipo", "descricao")
DEFAULT_FILE_TYPE = "arquivo_publicado"

# Listing columns that hold a file ID. Their names are also the preferred file types, in priority order.
FILE_COLUMNS = ("edital", "catalogo")

_PUBLISHED_FILES_SHAPE = Objects(FILE_ID_KEYS + FILE_TYPE_KEYS)
_FILE_LOCATION_SCHEMA = build_schema("file_id", *LOCATION_DATE_COLUMNS)


def explode_listing_files(listings: DataFrame) -> DataFrame:
    """Return one row per listing and referenced file, with the location and dates of the listing's search."""
    return (
        with_parsed_objects(
            listings,
            "published",
            replace_single_quotes("arquivos_publicados"),
            _PUBLISHED_FILES_SHAPE,
        )
        .select(
            "row_no",
            F.inline(_listing_file_refs()),
            *[F.col(f"source_{name}").alias(name) for name in LOCATION_DATE_COLUMNS],
            F.col("numero_do_lote").alias("lote"),
            F.col("nu_contrato").alias("contrato"),
        )
        .dropna(subset=["file_id"])
    )


def lot_file_map(listings: DataFrame, downloaded_files: DataFrame) -> DataFrame:
    """Return distinct lot-file pairs, with each file's expected path and whether it is in ``downloaded_files``."""
    file_refs = explode_listing_files(listings)
    distinct_refs = file_refs.groupBy(*file_refs.drop("row_no").columns).agg(
        F.min("row_no").alias("first_row_no")
    )
    refs_with_path = distinct_refs.withColumn(
        "path",
        F.format_string("ativos/pdf/%s/%s.pdf", sanitize_file_name("tipo"), "file_id"),
    )
    downloaded_paths = (
        downloaded_files.select("path")
        .distinct()
        .withColumn("download_ok", F.lit(True))
    )
    joined = lookup(refs_with_path, downloaded_paths, ["path"]).fillna(
        {"download_ok": False}
    )
    return joined.select(
        "first_row_no",
        "tipo",
        "file_id",
        *LOCATION_DATE_COLUMNS,
        "lote",
        "contrato",
        "download_ok",
        "path",
    )


def canonical_files(file_map: DataFrame) -> DataFrame:
    """Deduplicate by ``file_id``, keeping the highest-priority type and preferring a downloaded copy on ties."""
    return _canonical_entries(file_map).select("file_id", "tipo", "download_ok", "path")


def mark_canonical(file_map: DataFrame) -> DataFrame:
    """Add a ``canonical`` flag marking the entry that ``canonical_files`` selects for each file."""
    join_keys = ["file_id", "first_row_no", "tipo"]
    canonical_flags = _canonical_entries(file_map).select(
        *join_keys, F.lit(True).alias("canonical")
    )
    return lookup(file_map, canonical_flags, join_keys).fillna({"canonical": False})


def file_locations_from_map(file_map: DataFrame) -> DataFrame:
    """Return the location and dates of the first entry per ``file_id`` in a stored map. Missing columns are null."""
    order_column = "first_row_no" if "first_row_no" in file_map.columns else "row_no"
    return first_per_key(
        file_map, ["file_id"], [F.col(order_column).try_cast("long")]
    ).to(_FILE_LOCATION_SCHEMA)


def file_locations_from_listings(listings: DataFrame) -> DataFrame:
    """Return the location and dates of the first listing that references each ``file_id``."""
    # All listings of an auction reference the same files, so deduplicate first to parse each list only once.
    first_listings = first_per_key(
        listings, [*FILE_COLUMNS, "arquivos_publicados"], ["row_no"]
    )
    return first_per_key(
        explode_listing_files(first_listings), ["file_id"], ["row_no"]
    ).select("file_id", *LOCATION_DATE_COLUMNS)


def _canonical_entries(file_map: DataFrame) -> DataFrame:
    file_type = F.col("tipo")
    type_priority = case_when(
        [
            *[(file_type == name, rank) for rank, name in enumerate(FILE_COLUMNS)],
            (file_type == DEFAULT_FILE_TYPE, 3),
        ],
        2,
    )
    return first_per_key(
        file_map,
        ["file_id"],
        [type_priority, F.desc("download_ok"), "first_row_no", "tipo"],
    )


@built_once
def _listing_file_refs() -> Column:
    def build_file_ref(file_type: Column, file_id: Column) -> Column:
        return F.struct(file_type.alias("tipo"), file_id.alias("file_id"))

    def parse_published_file(entry: Column) -> Column:
        return build_file_ref(
            F.coalesce(
                first_non_empty_field(entry, *FILE_TYPE_KEYS), F.lit(DEFAULT_FILE_TYPE)
            ),
            first_non_empty_field(entry, *FILE_ID_KEYS),
        )

    column_refs = F.array(
        *[build_file_ref(F.lit(name), null_if_empty(name)) for name in FILE_COLUMNS]
    )
    published_refs = F.coalesce(
        F.transform("published", parse_published_file), F.array()
    )
    return F.concat(column_refs, published_refs)
