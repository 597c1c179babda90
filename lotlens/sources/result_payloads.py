"""Extraction of file references from saved search responses for past auctions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions import file_ids
from lotlens.functions.dates import ISO_DATE, extract_date
from lotlens.functions.json_search import all_objects
from lotlens.functions.json_values import (
    Objects,
    first_non_empty_field,
    with_parsed_objects,
)
from lotlens.functions.text import (
    first_match,
    extract_from_file_name,
    sanitize_file_name,
)
from lotlens.scale.batches import apply_udf_in_bounded_batches
from lotlens.scale.evaluation import built_once, with_non_null_column
from lotlens.scale.ordering import first_per_key
from lotlens.sources.saved_records import explode_records

# Payload file names encode the state, city code and date range of the search.
PAYLOAD_NAME_PATTERN = rf"resultados_([A-Z]{{2}})_(\d+)_({ISO_DATE})_({ISO_DATE})\.json"
SEARCH_FIELDS = ("uf", "codigo_cidade", "data_inicio", "data_fim")

# The website's key aliases for each field; the first non-empty value is used.
AUCTION_KEYS = {
    "co_leilao": ("coLeilao", "co_leilao"),
    "dt_inicio": ("dtInicio", "dataInicio", "inicioLance"),
    "dt_fim": ("dtFim", "dataFim", "fimLance"),
    "codigo_centralizadora": ("codigoCentralizadora",),
    "no_unidade": ("noUnidade",),
}
ENTRIES_KEY = "arquivosPublicados"
ENTRY_ID_KEYS = ("nome", "documento", "arquivo")
ENTRY_TYPE_KEYS = ("tipoArquivo", "tipo", "descricao")
MENTION_ID_KEYS = ("documento", "file_id", "arquivo", "nome")
MENTION_NAME_KEYS = ("nome", "nomeArquivo", "tipoArquivo", "descricao", "tipo")

_AUCTION_SHAPE = Objects(
    texts=[key for aliases in AUCTION_KEYS.values() for key in aliases],
    lists={ENTRIES_KEY: Objects(ENTRY_ID_KEYS + ENTRY_TYPE_KEYS)},
    lone=True,
)


def result_index(payloads: DataFrame) -> DataFrame:
    """Return one row per published file, with the auction code, dates and branch from its first occurrence."""
    return first_mentions(published_files(payloads))


def published_files(payloads: DataFrame) -> DataFrame:
    """Return every entry that references a file, with its auction, payload ``path`` and position in the body."""
    # A non-array body is a single auction, whose nested arrays must not be split into chunks.
    is_array = F.col("body").rlike(r"\A\s*\[")
    entries = (
        explode_records(
            payloads.select("path", "body"),
            _with_auctions,
            "coLeilao",
            divisible=is_array,
        )
        .withColumnRenamed("record", "auction")
        .withColumns(_auction_text_columns())
        .withColumns({name: extract_date(name) for name in ("dt_inicio", "dt_fim")})
        .select(
            "path",
            "place",
            *AUCTION_KEYS,
            F.posexplode(f"auction.{ENTRIES_KEY}").alias("entry_place", "entry"),
        )
        .withColumn("tipo_arquivo", first_non_empty_field("entry", *ENTRY_TYPE_KEYS))
    )
    file_id = first_match(
        first_non_empty_field("entry", *ENTRY_ID_KEYS), file_ids.FILE_ID
    )
    return with_non_null_column(entries, "file_id", file_id).drop("entry")


def first_mentions(files: DataFrame) -> DataFrame:
    """Build the ``result_index`` by deduplicating ``published_files`` to the first occurrence of each file ID."""
    state, city_code, *_ = _search_fields("path")
    return first_per_key(files, ["file_id"], ["path", "place", "entry_place"]).select(
        "file_id",
        "tipo_arquivo",
        *AUCTION_KEYS,
        state,
        city_code,
        F.col("path").alias("resultados_json_path"),
    )


def mentions_per_payload(payloads: DataFrame) -> DataFrame:
    """Return ``payload_path`` and the distinct ``files`` referenced at any depth (null for an invalid payload)."""

    def extract_mention(obj: Column) -> Column:
        file_id = first_non_empty_field(obj, *MENTION_ID_KEYS)
        file_name = first_non_empty_field(obj, *MENTION_NAME_KEYS)
        return F.struct(file_id.alias("file_id"), file_name.alias("file_name"))

    def is_file(mention: Column) -> Column:
        return (
            mention["file_id"].rlike(rf"\A{file_ids.FILE_ID}\z")
            & mention["file_name"].isNotNull()
        )

    files = F.filter(
        F.transform(
            all_objects("body", MENTION_ID_KEYS + MENTION_NAME_KEYS), extract_mention
        ),
        is_file,
    )
    bodies = payloads.select(F.col("path").alias("payload_path"), "body")
    return apply_udf_in_bounded_batches(
        bodies, "body", "files", F.array_distinct(files)
    )


def mentioned_files(mentions: DataFrame) -> DataFrame:
    """Return one row per payload and file, with the search parameters and the download target path."""
    files = mentions.select("payload_path", *_search_fields("payload_path"), "files")
    target_path = F.format_string(
        "resultados/pdf/%s_%s.pdf", "file_id", sanitize_file_name("file_name")
    )
    return files.select("payload_path", F.inline("files"), *SEARCH_FIELDS).withColumn(
        "target_path", target_path
    )


def payload_status(mentions: DataFrame) -> DataFrame:
    status = F.when(F.col("files").isNull(), "invalid").otherwise("read")
    return mentions.select(
        "payload_path", status.alias("status"), F.array_size("files").alias("files")
    )


def _with_auctions(payloads: DataFrame) -> DataFrame:
    return with_parsed_objects(payloads, "records", "body", _AUCTION_SHAPE)


@built_once
def _auction_text_columns() -> dict[str, Column]:
    return {
        name: first_non_empty_field("auction", *keys)
        for name, keys in AUCTION_KEYS.items()
    }


def _search_fields(path_column: str) -> list[Column]:
    return [
        extract_from_file_name(path_column, PAYLOAD_NAME_PATTERN, group).alias(name)
        for group, name in enumerate(SEARCH_FIELDS, 1)
    ]
