"""Readers for the input tables of a data folder, each with its declared schema."""

import operator
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens import filesystem
from lotlens.functions.file_ids import file_id
from lotlens.functions.text import or_empty
from lotlens.scale.concurrent import ThreadSafeMemo
from lotlens.scale.joins import lookup, salted_lookup
from lotlens.schemas import INPUT_SCHEMAS, LISTING_FIELD_NAMES
from lotlens.sources.csv_files import ColumnFallback, read_csv_as_strings, scan_table
from lotlens.sources.csv_records import parse_body_records, read_file_records

FileNames = Mapping[str, Sequence[str]]

# Inputs with a (path, body) schema that may also be supplied as a folder of raw files.
SAVED_FILE_GLOBS = {
    "result_payloads": "*.json",
    "listing_snapshots": "*.json",
    "csv_exports": "*.csv",
}

# Fallbacks for columns missing from older CSV exports, in priority order.
COLUMN_FALLBACKS = {
    "total": [ColumnFallback(["lance", "tarifa"], operator.add)],
    "source_file_resultado": [
        ColumnFallback([name])
        for name in ("result_file_id", "source_file", "pdf_path_resultado", "pdf_path")
    ],
    "pdf_path": [
        ColumnFallback(["history_pdf_path"]),
        ColumnFallback(["history_file_id"]),
    ],
    "history_pdf_path": [ColumnFallback(["pdf_path"])],
    "history_file_id": [
        ColumnFallback(["pdf_path"], file_id),
        ColumnFallback(["history_pdf_path"], file_id),
    ],
    **{name: [ColumnFallback([key])] for name, key in LISTING_FIELD_NAMES.items()},
}

# An optional table with no fixed schema that maps each catalog file to its location and dates.
FILE_MAP = "lot_file_map"

SOURCE_FILE = "_source_file"

_CSV_SUFFIXES = (".csv", ".csv.gz")
_SCAN_TASK_BYTES = 4 << 20
_TEXT_TASK_BYTES = 256 << 10


class Inputs:
    """``inputs[name]`` reads ``name.parquet``, falling back to the raw file folder ``name``, then ``name.csv``.

    ``file_names`` overrides a table's candidate paths, relative to the folder. The first that exists
    is used even if it has no records. A missing table is treated as empty, since a crawl may collect
    only part of the data. The folder itself must exist, so that a mistyped path cannot overwrite valid
    outputs with empty ones. ``replaced`` supplies DataFrames that override the folder's tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        replaced: Mapping[str, DataFrame] | None = None,
        file_names: FileNames | None = None,
    ):
        self.spark = spark
        self.folder = str(folder)
        self._replaced = replaced or {}
        self._file_names = file_names or {}
        self._csv_tables = ThreadSafeMemo(self._csv_table)
        if unknown_tables := self._file_names.keys() - {*INPUT_SCHEMAS, FILE_MAP}:
            raise ValueError(f"There are no input tables {sorted(unknown_tables)}")
        if not filesystem.exists(spark, self.folder):
            raise FileNotFoundError(f"There is no data folder {folder}")

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name].to(INPUT_SCHEMAS[name])
        path = self.path(name)
        if path is None or path.endswith(_CSV_SUFFIXES):
            return self._csv_tables[name]
        if self._is_folder_of_files(name):
            return read_raw_files(self.spark, path, SAVED_FILE_GLOBS[name])
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)

    def path(self, name: str) -> str | None:
        """Return the table's path, or None if it does not exist."""
        return filesystem.first_existing_path(self.spark, self._candidates(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with its stored columns and column order instead of the declared schema."""
        if name in self._replaced:
            return self._replaced[name]
        path = self.path(name)
        return read_untyped_table(self.spark, path) if path else self[name]

    def with_source_file(self, name: str) -> DataFrame:
        """Read the table and add ``SOURCE_FILE``: each row's Parquet file path, size and modification time, or null."""
        path = None if name in self._replaced else self.path(name)
        modified_at = F.unix_micros("_metadata.file_modification_time")
        signature = F.concat_ws(
            " ", "_metadata.file_path", "_metadata.file_size", modified_at
        )
        has_metadata = path is not None and not path.endswith(_CSV_SUFFIXES)
        return self[name].withColumn(
            SOURCE_FILE, signature if has_metadata else F.lit(None).cast("string")
        )

    def saved_paths(self, name: str) -> DataFrame:
        """Return the ``path`` of every raw file, including empty files."""
        if not self._is_folder_of_files(name):
            return self[name].select("path")
        uris = self.spark.read.text(
            self.path(name), **_recursive_glob_options(SAVED_FILE_GLOBS[name])
        ).inputFiles()
        uris_df = self.spark.createDataFrame(
            pa.table({"uri": pa.array(uris, pa.string())})
        )
        return uris_df.select(
            relative_path(self.spark, self.path(name), "uri").alias("path")
        )

    def csv_records(self, name: str, selected_files: DataFrame) -> DataFrame:
        """Return ``path``, ``record_no`` and ``cells`` for the raw CSV files whose ``path`` is in ``selected_files``.

        Files in a folder are split across tasks like plain text and never loaded into a single row.
        """
        if not self._is_folder_of_files(name):
            return parse_body_records(
                lookup(self[name], selected_files, ["path"], "left_semi")
            )
        records = read_file_records(
            self.spark,
            self.path(name),
            **_recursive_glob_options(SAVED_FILE_GLOBS[name]),
        )
        with_relative_paths = records.withColumn(
            "path", relative_path(self.spark, self.path(name), "path")
        )
        flagged = salted_lookup(
            with_relative_paths,
            selected_files.withColumn("chosen", F.lit(True)),
            ["path"],
            spread_by=["record_no"],
        )
        return flagged.filter(F.col("chosen")).drop("chosen")

    def spread(self, name: str, keys: Sequence[Column | str] = ()) -> DataFrame:
        """Return the table with enough partitions for CPU-heavy text parsing or labelling.

        Spark assigns each task at least 4 MB of a file, but that much compressed text takes many seconds
        to process. A table too small to use half the cores is therefore repartitioned by ``keys``, which
        default to its first column, a unique key. Large tables are never shuffled for this.
        """
        path = None if name in self._replaced else self.path(name)
        size_bytes = filesystem.size(self.spark, path) if path else 0
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism, size_bytes // _TEXT_TASK_BYTES
        )
        if num_partitions < 2 * (size_bytes // _SCAN_TASK_BYTES + 1):
            return self[name]
        return self[name].repartition(
            num_partitions, *keys or INPUT_SCHEMAS[name].names[:1]
        )

    def _candidates(self, name: str) -> list[str]:
        default_names = [
            f"{name}.parquet",
            *([name] if name in SAVED_FILE_GLOBS else []),
            f"{name}.csv",
        ]
        files = self._file_names.get(name, default_names)
        return [
            f"{self.folder}/{file}"
            for file in ([files] if isinstance(files, str) else files)
        ]

    def _csv_table(self, name: str) -> DataFrame:
        df = scan_table(
            self.spark, self._candidates(name), INPUT_SCHEMAS[name], COLUMN_FALLBACKS
        )
        return df.withColumn("lote", or_empty("lote")) if "lote" in df.columns else df

    def _is_folder_of_files(self, name: str) -> bool:
        path = (
            self.path(name)
            if name in SAVED_FILE_GLOBS and name not in self._replaced
            else None
        )
        return path is not None and not path.endswith((".parquet", *_CSV_SUFFIXES))


def read_untyped_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet or CSV table with no declared schema, adding ``row_no`` in read order if it is missing."""
    df = (
        read_csv_as_strings(spark, path)
        if path.endswith(_CSV_SUFFIXES)
        else spark.read.parquet(path)
    )
    row_no = (
        F.col("row_no").try_cast("long")
        if "row_no" in df.columns
        else F.monotonically_increasing_id()
    )
    return df.withColumn("row_no", row_no)


def read_raw_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the relative ``path`` and ``body`` of every non-empty file that matches the glob ``pattern``."""
    files = spark.read.text(folder, wholetext=True, **_recursive_glob_options(pattern))
    return files.select(
        relative_path(spark, folder).alias("path"),
        F.make_valid_utf8("value").alias("body"),
    )


def relative_path(
    spark: SparkSession, folder: str, uri_column: str = "_metadata.file_path"
) -> Column:
    """Convert ``uri_column`` (by default the scanned file's URI) to a path relative to ``folder``."""
    # Spark reports paths as URIs, with or without an empty authority. Plus signs must not be decoded as spaces.
    path = F.url_decode(
        F.replace(
            F.regexp_replace(uri_column, "^([^/]*):///", "$1:/"),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    return F.substr(path, F.lit(len(filesystem.qualify_path(spark, folder)) + 2))


def _recursive_glob_options(pattern: str) -> dict[str, object]:
    return {"pathGlobFilter": pattern, "recursiveFileLookup": True}
