"""Tables derived from a data folder's inputs and shared across jobs."""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from lotlens.operators import listings, warehouse_tables
from lotlens.operators.auction_files import auction_files, parsed_file_names
from lotlens.operators.classification import with_features
from lotlens.operators.key_discovery import TargetKeys, infer_feed_keys
from lotlens.operators.listing_files import (
    file_locations_from_listings,
    file_locations_from_map,
)
from lotlens.operators.valuation import bid_metrics
from lotlens.operators.warehouse_tables import AUCTION_LOT_KEYS, SALE_COLUMNS
from lotlens.scale.concurrent import run_concurrently
from lotlens.scale.scratch import stage
from lotlens.sources.inputs import FILE_MAP, FileNames, Inputs, read_untyped_table
from lotlens.sources.listing_records import snapshot_listings
from lotlens.sources.result_payloads import result_index


class Derived(Inputs):
    """Access to a data folder's input tables by name, and to the tables derived from them.

    ``discover_keys`` infers the lot and contract number fields of the listings and snapshots from their
    values, to handle schema drift on the website. ``file_map`` is the path to a stored lot-to-file map,
    which also provides locations for files that no listing references any longer. It defaults to the
    folder's ``lot_file_map`` table. If that is missing, the map is derived from the listings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        replaced: Mapping[str, DataFrame] | None = None,
        file_names: FileNames | None = None,
        discover_keys: bool = False,
        file_map: str | None = None,
    ):
        super().__init__(spark, folder, replaced, file_names)
        self._discover_keys = discover_keys
        self._file_map = file_map

    def result_index(self) -> DataFrame:
        return result_index(self.spread("result_payloads"))

    def files(self, file_names_df: DataFrame) -> DataFrame:
        """Return each file's auction, location and date, staged so the table's size determines the join strategy."""
        return stage(
            auction_files(file_names_df, self["download_log"], self.result_index())
        )

    def report_files(self) -> DataFrame:
        return self.files(self["winning_bids"].select("source_file_resultado"))

    def parsed_file_names(self) -> DataFrame:
        return parsed_file_names(self["catalog_lots"], self["winning_bids"])

    def snapshot_listings(self) -> DataFrame:
        return snapshot_listings(self.spread("listing_snapshots"), self["cities"])

    def all_listings(self) -> DataFrame:
        return listings.union_listings(
            self.as_stored("listings"), self.snapshot_listings()
        )

    def feeds(self) -> list[listings.Feed]:
        """Return all listing feeds. Flat listings and snapshots differ in schema, so key discovery runs separately."""
        if not self._discover_keys:
            return [listings.Feed(self.all_listings())]
        target_keys = TargetKeys(self["current_catalog"])
        inference_tasks = {
            "csv": lambda: infer_feed_keys(
                listings.conform_flat(self.as_stored("listings")), target_keys
            ),
            "snapshot": lambda: infer_feed_keys(
                stage(listings.conform_snapshots(self.snapshot_listings())), target_keys
            ),
        }
        return list(run_concurrently(self.spark, inference_tasks).values())

    def priced_bids(self) -> DataFrame:
        return bid_metrics(self["winning_bids"])

    def labelled_bids(self) -> DataFrame:
        """Return bids with premiums and labels, for jobs that need no auction or location metadata."""
        return with_features(bid_metrics(self.spread("winning_bids")))

    def labelled_catalog(self) -> DataFrame:
        """Return the current catalog with labels, for jobs that need no listing data."""
        return with_features(self.spread("current_catalog"))

    def lances(self) -> DataFrame:
        return warehouse_tables.build_lances(
            self.spread("winning_bids"), self.report_files()
        )

    def sales(self, files: DataFrame) -> DataFrame:
        """Return the key, location and numeric columns of ``lances``, staged for jobs that read them repeatedly."""
        lances = warehouse_tables.build_lances(self["winning_bids"], files)
        return stage(
            lances.select(
                "row_no", *AUCTION_LOT_KEYS, *SALE_COLUMNS, "uf", "cidade", "ratio"
            )
        )

    def sales_and_historical_lots(self) -> tuple[DataFrame, DataFrame]:
        files = self.files(self.parsed_file_names())
        sales = self.sales(files)
        return sales, warehouse_tables.build_historical_lots(
            self["catalog_lots"], sales, files
        )

    def historical_lots(self) -> DataFrame:
        return self.sales_and_historical_lots()[1]

    def current_lots(self, base_url: str = listings.BASE_URL) -> DataFrame:
        return self.placed(self.labelled_catalog(), base_url)

    def open_lots(self, as_of: datetime.date, catalog_filter: Column) -> DataFrame:
        """Return open lots whose catalog row matches ``catalog_filter``, filtering before classification."""
        filtered_catalog = self.spread("current_catalog").filter(catalog_filter)
        return with_features(
            warehouse_tables.open_lots(self.placed(filtered_catalog), as_of)
        )

    def placed(
        self, catalog: DataFrame, base_url: str = listings.BASE_URL
    ) -> DataFrame:
        """Enrich catalog rows with listing metadata, falling back to the lot-to-file map."""
        map_path = self._file_map or self.path(FILE_MAP)
        file_locations = (
            file_locations_from_map(read_untyped_table(self.spark, map_path))
            if map_path
            else file_locations_from_listings(self["listings"])
        )
        return warehouse_tables.enrich_current_lots(
            catalog, self.feeds(), file_locations, base_url
        )
