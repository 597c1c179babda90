"""Build the warehouse tables of winning bids, historical lots and current lots.

Labelling is the most expensive step, so it runs while partitions are still balanced, before any join
on a potentially skewed file or auction key, unless a later filter would drop many rows.
"""

import datetime
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions import file_ids, labels
from lotlens.functions.dates import extract_date
from lotlens.functions.text import or_empty
from lotlens.operators.auction_files import auctions_with_reports, with_file_metadata
from lotlens.operators.classification import FEATURE_COLUMNS, with_features
from lotlens.operators.forecast import expected_bids, segment_ratios
from lotlens.operators.key_discovery import TargetKeys, infer_feed_keys
from lotlens.operators.listing_files import file_locations_from_map
from lotlens.operators.listings import (
    BASE_URL,
    IMAGE_COLUMNS,
    LINK_COLUMNS,
    MATCH_KEYS,
    Feed,
    conform_flat,
    resolve_links,
    search_url,
    with_match_keys,
)
from lotlens.operators.valuation import bid_metrics, per_gram, score_opportunities
from lotlens.scale.joins import broadcast_if_small, lookup, skew_safe_left_join
from lotlens.scale.ordering import first_per_key
from lotlens.scale.scratch import stage
from lotlens.schemas import BUYER, LOT_VALUE_COLUMNS, LOCATION_DATE_COLUMNS

AUCTION_LOT_KEYS = ["auction_key", "lote"]
SALE_COLUMNS = (
    BUYER,
    "lance",
    "total",
    "premium_vs_minimo",
    "total_por_g",
    "auction_date",
)
HISTORY_COLUMNS = (
    *(
        "row_no",
        "bid_row_no",
        *AUCTION_LOT_KEYS,
        *LOT_VALUE_COLUMNS,
        "uf",
        "cidade",
        "co_leilao",
        "catalog_date",
        *FEATURE_COLUMNS,
    ),
    *(*SALE_COLUMNS, "sold", "auction_has_results", "sale_status"),
)

# Listing columns joined onto current lots, mapped to their output names.
LISTING_DETAILS = {
    "origin": "listing_origin",
    "seq": "listing_seq",
    "id": "listing_lote_id",
    "co_leilao": "listing_leilao",
    "valor": "listing_valor",
    "data_divulgacao": "listing_data_divulgacao",
    "data_resultado": "listing_data_resultado",
    "data_de_lance": "listing_data_lance",
    "de_contrato": "listing_descricao",
    "de_local_endereco": "listing_local_retirada",
    "no_centralizadora": "listing_centralizadora",
    "edital": "listing_edital_file_id",
    "catalogo": "listing_catalogo_file_id",
    **{name: f"listing_{name}" for name in (*IMAGE_COLUMNS, *LINK_COLUMNS)},
}

# Columns whose length varies between adjacent rows, ordered from least to most variable.
_VARIABLE_LENGTH_COLUMNS = (
    *FEATURE_COLUMNS,
    "sale_status",
    BUYER,
    "listing_valor",
    "listing_descricao",
    "descricao",
)


def shuffle_with_compact_layout(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that shuffles whole rows, temporarily moving variable-length columns to the end.

    Values shared by adjacent rows, such as file metadata, then keep the same offsets and compress far better.
    """
    leading_columns = [
        name for name in df.columns if name not in _VARIABLE_LENGTH_COLUMNS
    ]
    return transform(
        df.select(
            *leading_columns,
            *[name for name in _VARIABLE_LENGTH_COLUMNS if name in df.columns],
        )
    ).select(df.columns)


def build_lances(winning_bids: DataFrame, files: DataFrame) -> DataFrame:
    """Enrich each winning bid with its auction, location, date, premium and labels."""
    bids = with_features(bid_metrics(winning_bids)).withColumn(
        "contrato", or_empty("contrato")
    )
    return with_file_metadata(bids, "source_file_resultado", files).withColumnRenamed(
        "file_id", "result_file_id"
    )


def lot_versions(catalog_lots: DataFrame, files: DataFrame) -> DataFrame:
    """Enrich each catalog row with its auction and its catalog's location, date and timestamp."""
    enriched = with_file_metadata(
        catalog_lots,
        "pdf_path",
        files.withColumn("catalog_ts", file_ids.valid_stamp("file_id")),
    )
    return enriched.withColumnsRenamed(
        {"file_id": "catalog_file_id", "auction_date": "catalog_date"}
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest row per auction and lot. A null timestamp counts as latest; the highest ``row_no`` breaks ties."""
    newest_first = [column.desc() for column in _recency_columns()]
    return shuffle_with_compact_layout(
        versions, lambda df: first_per_key(df, AUCTION_LOT_KEYS, newest_first)
    )


def latest_versions_with_counts(
    versions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from ``latest_versions``, with the row count per key before deduplication as ``version_rows``."""
    latest = F.max_by(F.struct(*columns), F.struct(*_recency_columns())).alias("latest")
    lots = versions.groupBy(*AUCTION_LOT_KEYS).agg(
        latest, F.count("*").alias("version_rows")
    )
    return lots.select(*AUCTION_LOT_KEYS, "latest.*", "version_rows")


def build_historical_lots(
    catalog_lots: DataFrame, lances: DataFrame, files: DataFrame
) -> DataFrame:
    """Left join the latest version of each historical lot to its bids, adding labels and ``sale_status``.

    A lot without a bid is marked unsold only if its auction has known results. ``lances`` is
    read three times, so it should be materialized.
    """
    # Flag the files rather than the lots to avoid shuffling the largest table on its most skewed key.
    concluded = (
        lances.select("auction_key").union(auctions_with_reports(files)).distinct()
    )
    flagged_files = stage(
        lookup(files, concluded.withColumn("concluded", F.lit(True)), ["auction_key"])
    )
    offers = with_features(latest_versions(lot_versions(catalog_lots, flagged_files)))
    sales = lances.select(
        *AUCTION_LOT_KEYS, F.col("row_no").alias("bid_row_no"), *SALE_COLUMNS
    )
    lots = skew_safe_left_join(offers, sales, AUCTION_LOT_KEYS, ["bid_row_no"])

    is_sold = F.col("bid_row_no").isNotNull()
    has_results = F.col("concluded").isNotNull()
    status_columns = {
        "sold": is_sold,
        "auction_has_results": has_results,
        "sale_status": labels.sale_status(is_sold, has_results),
    }
    return lots.withColumns({"contrato": or_empty("contrato"), **status_columns}).drop(
        "concluded"
    )


def history_date() -> Column:
    """Return a historical lot's sale date, falling back to its catalog date."""
    return F.coalesce("auction_date", "catalog_date")


def enrich_current_lots(
    catalog: DataFrame,
    feeds: Sequence[Feed],
    file_locations: DataFrame,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Enrich each active catalog row with the location, dates and links of its first matching listing.

    ``feeds`` are given in priority order, and each is joined on its available keys. Many lots are never
    listed, so missing locations and dates fall back to those of the catalog file.
    """
    fallback = file_locations.select(
        F.col("file_id").alias("history_file_id"),
        F.struct(*LOCATION_DATE_COLUMNS).alias("file"),
    )
    # Join the files first, before the listings' long text and URL columns widen the rows.
    with_fallback = lookup(
        catalog, broadcast_if_small(stage(fallback)), ["history_file_id"]
    )
    with_listings = _with_first_listing(
        with_match_keys(with_fallback, "lote", "contrato"), feeds, base_url
    )
    enriched = with_listings.withColumns(
        {name: F.coalesce(name, f"file.{name}") for name in LOCATION_DATE_COLUMNS}
    )
    return enriched.drop("file", *MATCH_KEYS).withColumns(
        {
            "contrato": or_empty("contrato"),
            "current_file_id": file_ids.file_id("history_file_id"),
            "data_inicio_norm": extract_date("data_inicio"),
            "data_fim_norm": extract_date("data_fim"),
            "listing_search_url": search_url(base_url),
            "minimo_por_g": per_gram("valor_minimo"),
        }
    )


def enrich_lots_from_feed(
    catalog: DataFrame, stored_listings: DataFrame, file_map: DataFrame
) -> DataFrame:
    """Run ``enrich_current_lots`` using listings with an unknown schema and a stored lot-to-file map.

    ``lot_column`` and ``contract_column`` name the inferred join key fields. Without a contract column the
    join uses only the lot, and without a lot column all enrichment comes from the map.
    """
    feed = infer_feed_keys(conform_flat(stored_listings), TargetKeys(catalog))
    enriched = enrich_current_lots(catalog, [feed], file_locations_from_map(file_map))
    inferred_keys = {
        "lot_column": feed.lot_column,
        "contract_column": feed.contract_column,
    }
    return enriched.withColumns(
        {name: F.lit(column).cast("string") for name, column in inferred_keys.items()}
    )


def open_lots(current_lots: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return lots whose bidding ends on or after ``as_of``, excluding those with a null end date."""
    return current_lots.filter(
        F.col("data_fim_norm") >= F.lit(as_of.isoformat()).cast("date")
    )


def current_opportunities(
    current_lots: DataFrame, lances: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Return open lots with their expected bid, opportunity score, and website search URL and search text."""
    lots = score_opportunities(
        expected_bids(open_lots(current_lots, as_of), segment_ratios(lances))
    )
    parts = map(or_empty, ("uf", "cidade", "lote", "contrato"))
    lookup_text = F.format_string("%s %s lote %s contrato %s", *parts)
    return lots.withColumns(
        {
            "listing_oficial_url": F.col("listing_search_url"),
            "listing_lookup_text": lookup_text,
        }
    )


def _with_first_listing(
    lots: DataFrame, feeds: Sequence[Feed], base_url: str
) -> DataFrame:
    """Join each lot to its highest-priority listing. Consecutive feeds with the same join keys share one join."""
    joinable_feeds = [feed for feed in feeds if feed.match_keys] or [
        Feed(feeds[0].listings.limit(0))
    ]
    detail_columns = [*LOCATION_DATE_COLUMNS, *LISTING_DETAILS.values()]
    for index, (join_keys, feed_group) in enumerate(
        groupby(joinable_feeds, lambda feed: feed.match_keys)
    ):
        listings = with_match_keys(
            reduce(DataFrame.union, [feed.listings for feed in feed_group])
        )
        deduplicated = resolve_links(
            first_per_key(listings, join_keys, ["origin", "path", "seq"]), base_url
        )
        listing_details = deduplicated.withColumnsRenamed(LISTING_DETAILS).select(
            *join_keys, *detail_columns
        )
        if index == 0:
            lots = lookup(lots, listing_details, join_keys)
        else:
            joined = lookup(
                lots,
                listing_details.select(
                    *join_keys, F.struct(*detail_columns).alias("later")
                ),
                join_keys,
            )
            first_match_exprs = {
                name: F.nvl2("listing_origin", name, f"later.{name}")
                for name in detail_columns
            }
            lots = joined.withColumns(first_match_exprs).drop("later")
    return lots


def _recency_columns() -> list[Column]:
    # Timestamps are digit strings, so the alphabetic placeholder sorts after them.
    return [F.coalesce("catalog_ts", F.lit("unstamped")), F.col("row_no")]
