"""Schemas of the input tables. Column names stay in Portuguese, as published by the auction house.

lote: lot number. contrato: pawn contract. valor_minimo: reserve price. peso_g: gross weight in grams.
lance, tarifa, total: winning bid, fee and their sum. uf, cidade: state and city.
``row_no`` is a unique sequence number in ingestion order.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maps each listing column to its field name in the website's JSON.
LISTING_FIELD_NAMES = {
    "id": "id",
    "numero_do_lote": "numeroDolote",
    "nu_contrato": "nuContrato",
    "co_leilao": "coLeilao",
    "valor": "valor",
    "de_contrato": "deContrato",
    "de_local_endereco": "deLocalEndereco",
    "no_centralizadora": "noCentralizadora",
    "sg_uf": "sgUf",
    "data_inicio": "dataInicio",
    "data_fim": "dataFim",
    "data_de_lance": "dataDeLance",
    "data_divulgacao": "dataDivulgacao",
    "data_resultado": "dataResultado",
    "edital": "edital",
    "catalogo": "catalogo",
    "arquivos_publicados": "arquivosPublicados",
    "url_imagem_capa": "urlImagemCapa",
    "url_imagem_frente": "urlImagemFrente",
    "url_imagem_frente_p": "urlImagemFrenteP",
    "url_imagem_verso": "urlImagemVerso",
    "url_imagem_verso_p": "urlImagemVersoP",
}

# Aliases for a listing's own location and date fields; the first non-null value is used.
LOCATION_DATE_ALIASES = {
    "uf": ("uf", "siglaUf"),
    "cidade": ("cidade", "nome_cidade", "nomeCidade", "nome"),
    "codigo_cidade": ("codigo_cidade", "codigoCidade", "codigo"),
    "data_inicio": ("data_inicio", "dataInicio", "dataInicioLance", "inicioLance"),
    "data_fim": ("data_fim", "dataFim", "dataFimLance", "fimLance"),
}

# A column has the same type in every table; unlisted columns are strings.
COLUMN_TYPES: dict[str, DataType] = {
    "row_no": LongType(),
    "response_no": LongType(),
    "search_id": LongType(),
    "page": IntegerType(),
    "pagina": IntegerType(),
    "valor_minimo": DoubleType(),
    "peso_g": DoubleType(),
    "lance": DoubleType(),
    "tarifa": DoubleType(),
    "total": DoubleType(),
    "download_ok": BooleanType(),
    "fetched_at": TimestampType(),
}

LOT_VALUE_COLUMNS = ("contrato", "descricao", "valor_minimo", "peso_g")
LOCATION_DATE_COLUMNS = tuple(LOCATION_DATE_ALIASES)
BUYER = "cpf_cnpj_mascarado"


def build_schema(*columns: str) -> StructType:
    return StructType(
        [StructField(name, COLUMN_TYPES.get(name, StringType())) for name in columns]
    )


INPUT_SCHEMAS = {
    "catalog_lots": build_schema(
        "row_no", "source_file", "lote", *LOT_VALUE_COLUMNS, "pdf_path"
    ),
    "winning_bids": build_schema(
        "row_no",
        "source_file_resultado",
        "page",
        BUYER,
        "lote",
        "lance",
        "tarifa",
        "total",
        *LOT_VALUE_COLUMNS,
    ),
    "current_catalog": build_schema(
        "row_no",
        "source_file",
        "lote",
        *LOT_VALUE_COLUMNS,
        "history_file_id",
        "history_file_type",
        "history_pdf_path",
    ),
    "listings": build_schema(
        "row_no",
        *LISTING_FIELD_NAMES,
        *[f"source_{name}" for name in LOCATION_DATE_COLUMNS],
        "fetched_at",
    ),
    "document_pages": build_schema("path", "page", "text", "error"),
    "file_manifest": build_schema("file_id", "tipo", "download_ok", "path"),
    "download_log": build_schema(
        "row_no", *LOCATION_DATE_COLUMNS, "file_id", "file_name", "download_ok", "path"
    ),
    "result_payloads": build_schema("path", "body"),
    "listing_snapshots": build_schema("path", "body"),
    "csv_exports": build_schema("path", "body"),
    "api_responses": build_schema(
        "response_no",
        "search_id",
        "endpoint",
        "uf",
        "cidade",
        "codigo_cidade",
        "data_inicio",
        "pagina",
        "fetched_at",
        "body",
    ),
    "cities": build_schema("codigo", "nome", "sigla_uf", "source_uf"),
}
