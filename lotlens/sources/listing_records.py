"""Parsing of listings from the website's JSON records and from saved per-city snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.dates import ISO_DATE
from lotlens.functions.json_search import first_record_list
from lotlens.functions.text import extract_from_file_name
from lotlens.scale.batches import apply_udf_in_bounded_batches
from lotlens.scale.evaluation import built_once
from lotlens.scale.joins import lookup
from lotlens.schemas import LISTING_FIELD_NAMES, LOCATION_DATE_COLUMNS
from lotlens.sources.saved_records import explode_records

# Snapshot file names encode the state, city code and bidding date.
SNAPSHOT_NAME_PATTERN = rf"([A-Z]{{2}})_(\d+)_({ISO_DATE})\.json"


@built_once
def listing_columns(members: str) -> list[Column]:
    """Return the declared fields of the struct or map column ``members``, aliased to their column names."""
    return [
        F.col(members)[key].alias(name) for name, key in LISTING_FIELD_NAMES.items()
    ]


def snapshot_listings(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per snapshot record, with the location and date parsed from the file name.

    In addition to the declared columns, the ``fields`` map holds every field of the record, declared or
    not, keyed by dotted path, and ``json_types`` holds their types.
    """
    state, city_code, date = (
        extract_from_file_name("path", SNAPSHOT_NAME_PATTERN, group)
        for group in (1, 2, 3)
    )
    with_source = snapshots.withColumns(
        {
            "source_uf": state,
            "source_codigo_cidade": city_code,
            "source_data_inicio": date,
            "source_data_fim": date,
        }
    )
    city_names = cities.select(
        F.col("codigo").alias("source_codigo_cidade"),
        F.col("nome").alias("source_cidade"),
    )
    source_columns = [f"source_{name}" for name in LOCATION_DATE_COLUMNS]
    files = lookup(with_source, city_names, ["source_codigo_cidade"]).select(
        "path", *source_columns, "body"
    )
    return (
        explode_records(files, _with_records, "fields.id")
        .select("path", (F.col("place") + 1).alias("seq"), *source_columns, "record.*")
        .select(
            "path",
            "seq",
            *listing_columns("fields"),
            *source_columns,
            "fields",
            "json_types",
        )
    )


def _with_records(files: DataFrame) -> DataFrame:
    return apply_udf_in_bounded_batches(
        files, "body", "records", first_record_list("body")
    )
