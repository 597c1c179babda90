"""Readers for historical CSV exports, whose columns may be reordered or missing."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

from lotlens import filesystem
from lotlens.functions.amounts import parse_plain_number
from lotlens.functions.text import file_name, or_empty
from lotlens.scale.joins import salted_lookup
from lotlens.scale.ordering import first_per_key
from lotlens.scale.scratch import stage
from lotlens.schemas import build_schema
from lotlens.sources.csv_records import read_file_records
from lotlens.sources.literals import empty_table

# Strings that export tools write for a missing value.
NULL_VALUES = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Catalog export file names, in order of preference.
CATALOG_FILES = ("catalog_lots.csv", "catalog_lots_clean.csv", "catalog_lots_old.csv")
CATALOG_EXPORT_SCHEMA = build_schema(
    "source_file", "lote", "contrato", "descricao", "valor_minimo", "peso_g"
)


class ColumnFallback(NamedTuple):
    """Rule for deriving a missing column from other columns in the file. Defaults to coalescing them."""

    columns: Sequence[str]
    formula: Callable[..., Column] = F.coalesce


def scan_table(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    fallbacks: Mapping[str, Sequence[ColumnFallback]] | None = None,
) -> DataFrame:
    """Read the first existing path, even if it has no records, and conform it to ``schema``.

    Columns are matched by name. A missing column is derived from the first of its ``fallbacks`` whose
    source columns are present, and is otherwise null. A file without ``row_no`` is numbered in read
    order. Returns an empty DataFrame if none of ``paths`` exists.
    """
    path = filesystem.first_existing_path(spark, paths)
    if path is None:
        return empty_table(spark, schema)
    raw_df = read_csv_as_strings(spark, path)

    def resolve_column(field: StructField) -> Column:
        if field.name in raw_df.columns:
            return _cast_column(field.name, field.dataType)
        for source_cols, formula in (fallbacks or {}).get(field.name, ()):
            if set(source_cols) <= set(raw_df.columns):
                return formula(
                    *[
                        _cast_column(source.name, source.dataType)
                        for source in build_schema(*source_cols)
                    ]
                )
        return F.lit(None).cast(field.dataType)

    return raw_df.select([resolve_column(field).alias(field.name) for field in schema])


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with all columns as strings, converting ``NULL_VALUES`` to null.

    ``row_no`` is added if it is missing. A column name that is empty, or differs from an earlier
    one only in case, is suffixed with its index.
    """
    records = read_file_records(spark, path)
    headers = (
        records.filter(F.col("record_no") == 0)
        .groupBy("cells")
        .agg(F.min("path").alias("path"))
        .collect()
    )
    names = list(
        dict.fromkeys(
            name
            for header in sorted(headers, key=lambda row: row.path)
            for name in header.cells
        )
    )
    lowercase_names = [name.lower() for name in names]
    aliases = [
        name if name and lowercase_names.index(name.lower()) == i else f"{name}_{i}"
        for i, name in enumerate(names)
    ]
    row_no_cols = (
        [] if "row_no" in lowercase_names else [F.col("row_no").cast("string")]
    )
    return _with_header_positions(records, names).select(
        *[_cell(i).alias(alias) for i, alias in enumerate(aliases)], *row_no_cols
    )


def preferred_files(
    paths_df: DataFrame, preferred_names: Sequence[str] = CATALOG_FILES
) -> DataFrame:
    """Return the ``path`` of each directory's preferred file. Selection is by name only, so the file may be empty."""
    priority = F.array_position(F.lit(list(preferred_names)), file_name("path"))
    candidates = paths_df.filter(priority > 0).withColumn(
        "folder", F.regexp_extract("path", r"(?s)\A.*/", 0)
    )
    return first_per_key(candidates, ["folder"], [priority]).select("path")


def parse_catalog_exports(records: DataFrame) -> DataFrame:
    """Parse records into ``path`` and the ``CATALOG_EXPORT_SCHEMA`` columns, using each file's own header."""
    names = CATALOG_EXPORT_SCHEMA.names
    raw_df = _with_header_positions(records, names).select(
        "path", *[_cell(i).alias(name) for i, name in enumerate(names)]
    )
    lots = raw_df.withColumns(
        {
            field.name: _cast_column(field.name, field.dataType)
            for field in CATALOG_EXPORT_SCHEMA
        }
    )
    return lots.withColumns({key: or_empty(key) for key in ("lote", "contrato")})


def _with_header_positions(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the data rows with ``places``, the index of each of ``names`` in the file's header (-1 if missing)."""
    positions = F.array(*[F.array_position("cells", name) - 1 for name in names]).cast(
        "array<int>"
    )
    header_positions = stage(
        records.filter(F.col("record_no") == 0).select(
            "path", positions.alias("places")
        )
    )
    return salted_lookup(
        records.filter(F.col("record_no") > 0),
        header_positions,
        ["path"],
        spread_by=["record_no"],
    )


def _cell(index: int) -> Column:
    value = F.get("cells", F.col("places")[index])
    return F.when(~value.isin(*NULL_VALUES), value)


def _cast_column(name: str, data_type: DataType) -> Column:
    return (
        parse_plain_number(name)
        if data_type == DoubleType()
        else F.col(name).try_cast(data_type)
    )
