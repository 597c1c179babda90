"""Resolve the auction, location and date of each file from a past auction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions import file_ids
from lotlens.functions.text import (
    contains_any,
    null_if_empty,
    or_empty,
    trim_whitespace,
)
from lotlens.scale import task_rows
from lotlens.scale.components import assign_linked_groups
from lotlens.scale.joins import lookup, salted_lookup
from lotlens.scale.ordering import first_per_key
from lotlens.scale.scratch import stage

# Keywords in a file's declared type that identify it as a result report.
RESULT_KEYWORDS = ("resultado", "cpf", "cnpj")

# Columns present in both indexes. Non-null values from the download log take precedence.
_SHARED_FIELDS = ("uf", "codigo_cidade")


def decode_file_ids(df: DataFrame, file_col: str) -> DataFrame:
    """Extract the file ID from ``file_col`` and add the fields parsed by each rule in ``file_ids``."""
    with_ids = df.withColumn("file_id", file_ids.file_id(file_col))
    return with_ids.withColumns(
        {
            "first_prefix": file_ids.first_prefix("file_id"),
            "first_stamp": file_ids.first_stamp("file_id"),
            "valid_prefix": file_ids.valid_prefix("file_id"),
            "valid_stamp": file_ids.valid_stamp("file_id"),
            "valid_date": file_ids.timestamp_to_date(file_ids.valid_stamp("file_id")),
            "stem": file_ids.stem("file_id"),
            "issued": file_ids.issued("file_id"),
        }
    )


def metadata_key() -> Column:
    """Build the ``branch|auction code|start date`` key of a result index row; null if the code or date is missing."""
    separator = F.lit("|")
    code = null_if_empty(trim_whitespace("co_leilao"))
    return F.concat(
        trim_whitespace(or_empty("codigo_centralizadora")),
        separator,
        code,
        separator,
        F.col("dt_inicio").cast("string"),
    )


def merge_file_indexes(download_log: DataFrame, result_index: DataFrame) -> DataFrame:
    """Join each download attempt to its file's index row and append indexed files with no attempts.

    Uses a lookup and an anti join because Spark cannot split a skewed key in a full outer join.
    """
    attempts = _prepare_download_attempts(download_log)
    index = _prefix_shared_columns(result_index)
    unattempted = index.join(
        attempts.select("file_id").distinct(), "file_id", "left_anti"
    )
    return _coalesce_shared_columns(
        lookup(attempts, index, ["file_id"]).unionByName(
            unattempted, allowMissingColumns=True
        )
    )


def auction_files(
    file_names: DataFrame, download_log: DataFrame, result_index: DataFrame
) -> DataFrame:
    """Return index metadata, ``auction_key`` and ``auction_date`` per ``file_id`` in the single-column ``file_names``.

    Index values take precedence, followed by values parsed from the ID; the key defaults to an empty
    string. Names without an ID collapse into one row with a null ID. Indexed files missing from ``file_names``
    are also included, with ``named`` null. All three inputs are shuffled once, by file ID.
    """
    referenced_ids = _distinct_file_ids(file_names).withColumn("named", F.lit(True))
    first_attempts = first_per_key(
        _prepare_download_attempts(download_log), ["file_id"], ["log_row_no"]
    )
    joined = referenced_ids.join(first_attempts, "file_id", "left").join(
        _prefix_shared_columns(result_index), "file_id", "full"
    )
    files = _coalesce_shared_columns(joined).withColumn("key", metadata_key())
    return files.withColumns(
        {
            "auction_key": or_empty(
                F.coalesce("key", file_ids.valid_prefix("file_id"))
            ),
            "from_metadata": F.col("key").isNotNull(),
            "auction_date": F.coalesce(
                "dt_inicio", file_ids.timestamp_to_date(file_ids.valid_stamp("file_id"))
            ),
        }
    ).drop("key", "log_row_no", "download_ok")


def with_file_metadata(df: DataFrame, file_col: str, files: DataFrame) -> DataFrame:
    """Join materialized ``auction_files`` rows on the file in ``file_col``, salted because one catalog can be huge."""
    with_ids = df.withColumn("file_id", file_ids.file_id(file_col))
    if files.count() > task_rows(files):
        # The indexes cover all file types. The subset referenced by df may still be small enough to broadcast.
        files = stage(
            lookup(
                files, _distinct_file_ids(df.select(file_col)), ["file_id"], "left_semi"
            )
        )
    return salted_lookup(
        with_ids, files.drop("named"), ["file_id"], spread_by=["row_no"]
    )


def auctions_with_reports(files: DataFrame) -> DataFrame:
    """Return the ``auction_key`` of each indexed file whose declared type is a result report."""
    is_report = F.col("from_metadata") & contains_any(
        F.lower("tipo_arquivo"), RESULT_KEYWORDS
    )
    return files.filter(is_report).select("auction_key")


def parsed_file_names(catalog_lots: DataFrame, winning_bids: DataFrame) -> DataFrame:
    return catalog_lots.select(F.col("pdf_path").alias("name")).union(
        winning_bids.select("source_file_resultado")
    )


def pending_downloads(
    referenced_files: DataFrame, download_log: DataFrame
) -> DataFrame:
    """Return the referenced files that have no successful download, with their ``failed_attempts`` count."""
    join_keys = ["file_id", "file_name"]
    attempts = download_log.groupBy(*join_keys).agg(
        F.count("*").alias("failed_attempts"), F.max("download_ok").alias("fetched")
    )
    download_status = lookup(referenced_files, attempts, join_keys).fillna(
        {"failed_attempts": 0, "fetched": False}
    )
    return download_status.filter(~F.col("fetched")).drop("fetched")


def link_auction_files(file_names: DataFrame, result_index: DataFrame) -> DataFrame:
    """Group files by their underlying auction, linking those that share an ID stem or a metadata key.

    A postponed auction keeps its stem but gets a new key, and a renumbered one does the opposite.
    """
    distinct_ids = _distinct_file_ids(file_names).dropna()
    file_keys = result_index.select("file_id", metadata_key().alias("key")).join(
        distinct_ids, "file_id", "full"
    )
    files = assign_linked_groups(
        file_keys.withColumn("stem", file_ids.stem("file_id")),
        "stem",
        "key",
        "file_id",
        "group",
    )
    group_stats = files.groupBy("group").agg(
        F.min("file_id").alias("group_id"),
        F.count("*").alias("group_files"),
        F.count_distinct("stem").alias("group_stems"),
        F.count_distinct("key").alias("group_keys"),
    )
    return lookup(files.select("file_id", "group"), group_stats, ["group"]).drop(
        "group"
    )


def _distinct_file_ids(file_names: DataFrame) -> DataFrame:
    return file_names.select(
        file_ids.file_id(file_names[0]).alias("file_id")
    ).distinct()


def _prepare_download_attempts(download_log: DataFrame) -> DataFrame:
    return download_log.withColumn(
        "file_id", file_ids.file_id("file_id")
    ).withColumnRenamed("row_no", "log_row_no")


def _prefix_shared_columns(result_index: DataFrame) -> DataFrame:
    return result_index.withColumnsRenamed(
        {name: f"indexed_{name}" for name in _SHARED_FIELDS}
    )


def _coalesce_shared_columns(files: DataFrame) -> DataFrame:
    coalesced = files.withColumns(
        {name: F.coalesce(name, f"indexed_{name}") for name in _SHARED_FIELDS}
    )
    return coalesced.drop(*[f"indexed_{name}" for name in _SHARED_FIELDS])
