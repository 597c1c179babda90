"""Track lots across catalog versions and auctions using the stem and issue timestamp of their file IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions import file_ids
from lotlens.scale.joins import lookup
from lotlens.scale.ordering import first_per_key
from lotlens.schemas import LOT_VALUE_COLUMNS

LOT_KEYS = ["auction", "lote"]


def with_issue_metadata(df: DataFrame, path_column: str) -> DataFrame:
    """Add ``auction`` and the ``issued`` timestamp from the file ID in ``path_column``, or nulls if there is no ID."""
    with_file_id = df.withColumn("_file_id", file_ids.file_id(path_column))
    metadata = {
        "auction": file_ids.stem("_file_id"),
        "issued": file_ids.issued("_file_id"),
    }
    return with_file_id.withColumns(metadata).drop("_file_id")


def filter_with_issue_metadata(df: DataFrame, path_column: str) -> DataFrame:
    """Keep the rows that have a file ID and apply ``with_issue_metadata``."""
    return with_issue_metadata(
        df.filter(F.col(path_column).rlike(file_ids.FILE_ID)), path_column
    )


def issued_lots(catalog_lots: DataFrame) -> DataFrame:
    return filter_with_issue_metadata(catalog_lots, "pdf_path")


def issued_bids(winning_bids: DataFrame) -> DataFrame:
    return filter_with_issue_metadata(winning_bids, "source_file_resultado")


def get_latest_offers(catalog_lots: DataFrame) -> DataFrame:
    """Return one row per auction and lot, from the most recently issued catalog."""
    return _latest_per_lot(issued_lots(catalog_lots))


def get_latest_extracted_offers(extracted_lots: DataFrame) -> DataFrame:
    """Like ``get_latest_offers``, but for lots extracted directly from documents."""
    return first_per_key(
        filter_with_issue_metadata(extracted_lots, "path"),
        LOT_KEYS,
        [F.desc("issued"), F.desc("path"), F.desc("seq")],
    )


def get_offers_to_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return offers missing from or newer than ``stored``, with an ``outcome`` relative to its initial state."""
    stored_issue = F.col("stored_issue")
    joined = incoming.join(
        stored.select(*LOT_KEYS, F.col("issued").alias("stored_issue"), "outcome"),
        LOT_KEYS,
        "left",
    )
    changes = joined.filter(stored_issue.isNull() | (F.col("issued") > stored_issue))
    outcome = F.when(F.col("outcome") != "inserted", "updated").otherwise("inserted")
    return changes.select(
        *LOT_KEYS, "issued", *LOT_VALUE_COLUMNS, outcome.alias("outcome")
    )


def mark_sold(offers: DataFrame, winning_bids: DataFrame) -> DataFrame:
    sales = (
        issued_bids(winning_bids)
        .select(*LOT_KEYS)
        .distinct()
        .withColumn("sold", F.lit(True))
    )
    return offers.join(sales, LOT_KEYS, "left").fillna({"sold": False})


def concluded_offers(catalog_lots: DataFrame, winning_bids: DataFrame) -> DataFrame:
    """Return the latest offers of auctions with at least one bid, adding ``sold`` and the auction's ``first_issued``."""
    lots = issued_lots(catalog_lots)
    auctions = lots.groupBy("auction").agg(F.min("issued").alias("first_issued"))
    concluded = auctions.join(
        issued_bids(winning_bids).select("auction").distinct(), "auction"
    )
    return mark_sold(
        _latest_per_lot(lookup(lots, concluded, ["auction"], "inner")), winning_bids
    )


def _latest_per_lot(lots: DataFrame) -> DataFrame:
    return first_per_key(lots, LOT_KEYS, [F.desc("issued"), F.desc("row_no")])
