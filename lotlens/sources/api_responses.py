"""Parse saved API responses into tables of states, cities, bidding windows and listing pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.dates import extract_date
from lotlens.functions.json_search import longest_record_list
from lotlens.functions.json_values import (
    Objects,
    first_non_empty_field,
    with_parsed_objects,
)
from lotlens.scale.batches import apply_udf_in_bounded_batches
from lotlens.scale.evaluation import with_non_null_column
from lotlens.scale.joins import lookup
from lotlens.scale.ordering import first_per_key, with_sequence_numbers
from lotlens.schemas import LISTING_FIELD_NAMES
from lotlens.sources.listing_records import listing_columns

# Aliases the API uses for each field; the first non-empty value is used.
STATE_KEYS = ("sigla", "siglaUf", "uf")
START_KEYS = (
    "inicioLance",
    "dataInicioLance",
    "dataInicio",
    "dtInicio",
    "inicio",
    "data_inicio",
)
END_KEYS = ("fimLance", "dataFimLance", "dataFim", "dtFim", "fim", "data_fim")

_STATES_SHAPE = Objects(STATE_KEYS)
_CITIES_SHAPE = Objects(("codigo", "nome", "siglaUf"))
_WINDOWS_SHAPE = Objects(START_KEYS + END_KEYS)

_LOCATION_COLUMNS = ("uf", "cidade", "codigo_cidade")


def states(responses: DataFrame) -> DataFrame:
    """Return the distinct states (``uf``) from the latest response that is a JSON array."""
    latest_response = (
        _parse_list_responses(responses, "ufs", _STATES_SHAPE)
        .orderBy(F.desc("response_no"))
        .limit(1)
    )
    items = latest_response.select(F.explode("items").alias("item"))
    return (
        with_non_null_column(
            items, "uf", F.upper(first_non_empty_field("item", *STATE_KEYS))
        )
        .select("uf")
        .distinct()
    )


def cities(responses: DataFrame, known_states: DataFrame) -> DataFrame:
    """Return the cities in each known state's latest response, deduplicated by city code.

    Duplicates are resolved by latest response, then by last position within the response.
    """
    city_responses = _parse_list_responses(responses, "cidades", _CITIES_SHAPE).select(
        F.upper("uf").alias("uf"), "response_no", "items"
    )
    latest_responses = first_per_key(
        city_responses, ["uf"], [F.desc("response_no")]
    ).join(known_states, "uf", "left_semi")
    cities_df = latest_responses.select(
        "uf", "response_no", F.posexplode("items").alias("place", "item")
    ).select(
        first_non_empty_field("item", "codigo").alias("codigo"),
        "item.nome",
        F.col("item.siglaUf").alias("sigla_uf"),
        F.col("uf").alias("source_uf"),
        "response_no",
        "place",
    )
    deduplicated_df = first_per_key(
        cities_df.dropna(subset=["codigo"]),
        ["codigo"],
        [F.desc("response_no"), F.desc("place")],
    )
    return deduplicated_df.drop("response_no", "place")


def merge_cities(
    stored: DataFrame, incoming: DataFrame, crawled: DataFrame
) -> DataFrame:
    """Upsert all cities ``crawled`` so far into ``stored``; ``outcome`` compares ``incoming`` with ``stored``."""
    attributes = F.struct("nome", "sigla_uf", "source_uf")
    sources = {"old": stored, "new": incoming, "latest": crawled}
    old_df, new_df, latest_df = (
        df.select("codigo", attributes.alias(name)) for name, df in sources.items()
    )
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(new.isNull(), "unseen")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
    )
    joined_df = old_df.join(latest_df, "codigo", "full").join(new_df, "codigo", "left")
    merged_df = joined_df.withColumn("city", F.coalesce("latest", old))
    return merged_df.select(
        "codigo", "city.*", outcome.otherwise("updated").alias("outcome")
    )


def periods(responses: DataFrame, max_per_answer: int | None = None) -> DataFrame:
    """Return one row per bidding window that has a start date. The end date defaults to the start date."""
    period_responses = _parse_list_responses(responses, "periodos", _WINDOWS_SHAPE)
    bidding_windows = period_responses.select(
        "response_no", *_LOCATION_COLUMNS, F.posexplode("items").alias("place", "item")
    )
    if max_per_answer is not None:
        bidding_windows = bidding_windows.filter(F.col("place") < max_per_answer)
    raw_dates_df = bidding_windows.withColumns(
        {
            "start": first_non_empty_field("item", *START_KEYS),
            "end": first_non_empty_field("item", *END_KEYS),
        }
    )
    parsed_df = with_non_null_column(
        raw_dates_df, "data_inicio", extract_date("start", day_first=True)
    )
    end_date = F.coalesce(extract_date("end", day_first=True), "data_inicio")
    return parsed_df.select(
        "response_no",
        (F.col("place") + 1).alias("seq"),
        *_LOCATION_COLUMNS,
        "data_inicio",
        end_date.alias("data_fim"),
    )


def listing_pages(responses: DataFrame) -> DataFrame:
    """Return the latest attempt at each listing search page, with its ``records`` (null if unparseable)."""
    attempts = responses.filter(
        (F.col("endpoint") == "vitrine") & F.col("pagina").isNotNull()
    )
    json_keys = list(LISTING_FIELD_NAMES.values())
    file_list_key = LISTING_FIELD_NAMES["arquivos_publicados"]
    records = longest_record_list(
        "body", json_keys, whole="record_json", lists=[file_list_key]
    )
    pages = first_per_key(
        attempts, ["search_id", "pagina"], [F.desc("response_no")]
    ).select(
        "search_id",
        "pagina",
        *[
            F.col(name).alias(f"source_{name}")
            for name in (*_LOCATION_COLUMNS, "data_inicio")
        ],
        "fetched_at",
        "body",
    )
    return apply_udf_in_bounded_batches(pages, "body", "records", records).withColumn(
        "record_count", F.array_size("records")
    )


def failed_searches(pages: DataFrame) -> DataFrame:
    """Return the searches that have an unparseable page and must be fetched again."""
    invalid_by_search = pages.filter(F.col("record_count").isNull()).groupBy(
        "search_id"
    )
    return invalid_by_search.agg(
        F.count("*").alias("invalid_pages"), F.min("pagina").alias("first_invalid_page")
    )


def search_listings(pages: DataFrame) -> DataFrame:
    """Return one row per record of each complete search, numbered across pages. Scans ``pages`` several times."""
    page_keys = ["search_id", "pagina"]
    complete_search_pages = lookup(
        pages.select(*page_keys, "record_count"),
        failed_searches(pages),
        ["search_id"],
        "left_anti",
    )
    running_counts = with_sequence_numbers(
        complete_search_pages,
        ["search_id"],
        ["pagina"],
        "page_no",
        sums={"through": "record_count"},
    )
    offsets = running_counts.select(
        *page_keys, (F.col("through") - F.col("record_count")).alias("offset")
    )
    records = pages.join(offsets, page_keys).select(
        "*", F.posexplode("records").alias("place", "record")
    )
    return records.select(
        "search_id",
        (F.col("offset") + F.col("place") + 1).cast("int").alias("seq"),
        "pagina",
        *listing_columns("record"),
        *[name for name in pages.columns if name.startswith("source_")],
        "fetched_at",
        "record.record_json",
    )


def with_window_end(listings: DataFrame, bidding_windows: DataFrame) -> DataFrame:
    """Add ``source_data_fim``, the end date of the searched city's bidding window.

    Uses the latest matching row from ``periods`` and falls back to the start date.
    """
    join_keys = ["source_codigo_cidade", "source_data_inicio"]
    valid_windows = bidding_windows.dropna(subset=["codigo_cidade"])
    latest_windows = first_per_key(
        valid_windows,
        ["codigo_cidade", "data_inicio"],
        [F.desc("response_no"), F.desc("seq")],
    )
    end_dates = latest_windows.select(
        "codigo_cidade",
        *[F.col(name).cast("string") for name in ("data_inicio", "data_fim")],
    )
    joined_df = lookup(
        listings, end_dates.toDF(*join_keys, "source_data_fim"), join_keys
    )
    return joined_df.withColumn(
        "source_data_fim", F.coalesce("source_data_fim", "source_data_inicio")
    )


def _parse_list_responses(
    responses: DataFrame, endpoint: str, shape: Objects
) -> DataFrame:
    """Parse the endpoint's responses into ``items``, keeping only those that are JSON arrays."""
    endpoint_responses = responses.filter(F.col("endpoint") == endpoint)
    return with_parsed_objects(endpoint_responses, "items", "body", shape).filter(
        F.col("items").isNotNull()
    )
