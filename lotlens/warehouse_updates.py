"""Write warehouse tables and their indexes, and apply late-arriving batches incrementally.

In addition to its seven tables, the warehouse stores the ``SOURCES`` that historical lots are derived from.
A late file can change an auction's key, which affects the latest catalog version, the join between bids
and lots, and their month partitions. A batch is therefore applied by identifying the affected auctions,
rebuilding only those from their sources, and overwriting the partitions that contain changed rows.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions import file_ids
from lotlens.functions.dates import format_year_month
from lotlens.operators import coverage, history_summaries, warehouse_tables
from lotlens.operators.auction_files import (
    auction_files,
    merge_file_indexes,
    parsed_file_names,
)
from lotlens.operators.browsing import searchable_description
from lotlens.operators.buyers import (
    PROFILE_INPUT_COLUMNS,
    build_buyer_profiles,
    with_spend_share,
)
from lotlens.operators.trigrams import trigram_index
from lotlens.operators.warehouse_tables import (
    AUCTION_LOT_KEYS,
    HISTORY_COLUMNS,
    history_date,
    shuffle_with_compact_layout,
)
from lotlens.scale.concurrent import run_concurrently
from lotlens.scale.digests import differing_groups, row_digest
from lotlens.scale.joins import broadcast_if_small, lookup
from lotlens.scale.scratch import stage
from lotlens.schemas import BUYER, INPUT_SCHEMAS
from lotlens.sources.inputs import Inputs
from lotlens.sources.result_payloads import first_mentions, published_files
from lotlens.sources.table_set import MONTH, Transaction, TableSet

SOURCES = ("catalog_rows", "download_log", "published_files", "auction_files")
INDEXES = ("auction_numbers", "monthly_coverage", "monthly_facets", "history_trigrams")

# Partition value for rows without a date.
UNDATED_MONTH = "0000-00"

# Month partition expression for each large table.
_MONTH_EXPRESSIONS = {
    "lances": lambda: format_year_month("auction_date"),
    "historical_lots": lambda: format_year_month(history_date()),
    "current_lots": lambda: format_year_month("data_fim_norm"),
    "history_trigrams": lambda: F.col(MONTH),
    # Unlike the auction date, the date in a catalog's file name cannot be changed by a later file.
    "catalog_rows": lambda: file_ids.issue_month("file_id"),
}

# Tables queried by a single column are sorted by it and written with small pages to enable page skipping.
_SORT_COLUMNS = {"lances": BUYER, "history_trigrams": "trigram"}
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}
_WRITE_OPTIONS = {
    # A Bloom filter also skips files without a given buyer. Parquet omits it for dictionary-encoded columns.
    "lances": {
        **_SMALL_PAGE_OPTIONS,
        f"parquet.bloom.filter.enabled#{BUYER}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.enable.dictionary#{BUYER}": False,
    },
    "history_trigrams": _SMALL_PAGE_OPTIONS,
}


def store_table(
    draft: Transaction,
    name: str,
    rows: DataFrame,
    months: Collection[str] | None = None,
    kept: DataFrame | None = None,
) -> DataFrame:
    """Overwrite a table, or only the given ``months`` of a partitioned one, and return the full table.

    ``kept`` holds existing rows to retain in those months. They are already partitioned, so they skip the shuffle.
    """
    if name not in _MONTH_EXPRESSIONS:
        return draft.write(name, rows)
    with_month = _with_month(name, rows)
    # Rebalance so each task writes few partitions and skewed months are split. Catalog rows are already clustered.
    clustered = (
        with_month
        if name == "catalog_rows"
        else shuffle_with_compact_layout(
            with_month, lambda df: df.hint("rebalance", MONTH)
        )
    )
    if kept is not None:
        clustered = kept.unionByName(clustered)
    ordered = (
        clustered.sortWithinPartitions(MONTH, _SORT_COLUMNS[name])
        if name in _SORT_COLUMNS
        else clustered
    )
    return draft.write_months(name, ordered, months, **_WRITE_OPTIONS.get(name, {}))


def catalog_rows(catalog_lots: DataFrame) -> DataFrame:
    return catalog_lots.withColumn("file_id", file_ids.file_id("pdf_path"))


def refresh_history_indexes(
    draft: Transaction, months: Collection[str] | None = None
) -> None:
    """Refresh the ``INDEXES`` from the stored historical lots for ``months``, or for all months by default."""
    lots = draft.read("historical_lots", months, located=True)

    def store_summary(name: str, rows: DataFrame) -> None:
        draft.write(
            name,
            (
                rows
                if months is None
                else rows.union(draft.read(name).filter(~F.col(MONTH).isin(*months)))
            ),
        )

    def store_coverage() -> None:
        existing_numbers = None if months is None else draft.read("auction_numbers")
        auction_numbers = draft.write(
            "auction_numbers",
            history_summaries.assign_auction_numbers(lots, existing_numbers),
        )
        store_summary(
            "monthly_coverage",
            history_summaries.monthly_coverage(lots, auction_numbers),
        )

    def store_facets() -> None:
        store_summary(
            "monthly_facets",
            coverage.facet_values(lots, history_date(), history_date(), by=[MONTH]),
        )

    def store_trigrams() -> None:
        store_table(
            draft,
            "history_trigrams",
            trigram_index(lots, searchable_description()),
            months,
        )

    run_concurrently(
        draft.spark,
        {
            "trigrams": store_trigrams,
            "coverage": store_coverage,
            "facets": store_facets,
        },
    )


def apply_batch(draft: Transaction, batch: Inputs) -> None:
    """Upsert late-arriving ``catalog_lots``, ``winning_bids``, ``result_payloads`` and ``download_log`` rows.

    The resulting tables match a full rebuild from all data received. Rows are upserted by file and
    ``row_no``, and payloads by path, so applying a batch is idempotent.
    Tables with one row per file or buyer are read in full, and partitioned tables only for the affected months.
    If bids change, a few columns of their other partitions are also scanned to rebuild those buyers' profiles.
    """
    old_files = draft.read("auction_files")
    late_names = parsed_file_names(batch["catalog_lots"], batch["winning_bids"])
    late_file_ids = stage(
        late_names.select(file_ids.file_id("name").alias("file_id")).distinct()
    )
    files, changed_auctions = _refresh_files(
        draft,
        batch,
        old_files.filter(F.col("named")).select("file_id").union(late_file_ids),
    )

    late_files = lookup(files, late_file_ids, ["file_id"], "left_semi")
    affected_auctions = broadcast_if_small(
        stage(late_files.select("auction_key").union(changed_auctions).distinct())
    )
    affected_files = stage(files.join(affected_auctions, "auction_key", "left_semi"))
    # Bids and lots inherit their dates from their files, so these partitions hold the auctions' existing rows.
    months = _distinct_months(
        old_files.join(affected_auctions, "auction_key", "left_semi"),
        format_year_month("auction_date"),
    )

    refresh_tasks = {
        "catalog": partial(
            _refresh_catalog, draft, batch["catalog_lots"], affected_files
        ),
        "bids": partial(
            _refresh_bids,
            _RefreshScope(draft, "lances", affected_auctions, months),
            batch["winning_bids"],
            affected_files,
        ),
    }
    catalog, (lances, changed_bids) = run_concurrently(
        draft.spark, refresh_tasks
    ).values()

    def refresh_lots() -> None:
        lots = stage(
            warehouse_tables.build_historical_lots(catalog, lances, affected_files)
        )
        rewritten_months = _distinct_months(
            _RefreshScope(draft, "historical_lots", affected_auctions, months).replace(
                lots
            )
        )
        if rewritten_months and all(name in draft for name in INDEXES):
            refresh_history_indexes(draft, rewritten_months)

    run_concurrently(
        draft.spark,
        {"lots": refresh_lots, "buyers": partial(_refresh_buyers, draft, changed_bids)},
    )


def diff_lots(before: TableSet, after: TableSet) -> DataFrame:
    """Return every historical lot in either version with its ``outcome``: added, removed, changed or kept.

    The other ``HISTORY_COLUMNS`` and ``buyer_share`` come from ``after`` and are null for removed lots.
    Partitions shared by both versions are not compared. In the rest, digests identify the changed
    auctions, and only their lots are shuffled.
    """
    key_columns = [*AUCTION_LOT_KEYS, "bid_row_no"]
    value_columns = [name for name in HISTORY_COLUMNS if name not in key_columns]
    old_parts, new_parts = (
        tables.parts("historical_lots").items() for tables in (before, after)
    )
    shared_parts = dict(old_parts & new_parts)
    rewritten_parts = dict(old_parts ^ new_parts)
    old_lots, new_lots = (
        tables.read("historical_lots", rewritten_parts).select(
            *key_columns, *value_columns
        )
        for tables in (before, after)
    )
    changed_auctions = broadcast_if_small(
        stage(differing_groups(old_lots, new_lots, ["auction_key"]))
    )

    def build_join_side(stored: DataFrame, name: str, *extra_columns: str) -> DataFrame:
        lots = lookup(stored, changed_auctions, ["auction_key"], "left_semi")
        return lots.select(
            F.struct(*key_columns).alias("key"),
            row_digest(lots, value_columns).alias(name),
            *extra_columns,
        )

    old_digest = F.col("old")
    new_digest = F.col("new")
    outcome = (
        F.when(old_digest.isNull(), "added")
        .when(new_digest.isNull(), "removed")
        .when(old_digest == new_digest, "kept")
        .otherwise("changed")
    )
    joined = build_join_side(old_lots, "old").join(
        build_join_side(new_lots, "new", *value_columns), "key", "full"
    )
    compared_lots = joined.select("key.*", outcome, *value_columns)
    shared_lots = after.read("historical_lots", shared_parts).select(
        *key_columns, *value_columns
    )
    unaffected_lots = shared_lots.union(
        lookup(new_lots, changed_auctions, ["auction_key"], "left_anti")
    )
    unchanged_lots = unaffected_lots.select(
        *key_columns, F.lit("kept").alias("outcome"), *value_columns
    )
    lots = lookup(
        unchanged_lots.union(compared_lots),
        broadcast_if_small(after.read("buyers").select(BUYER, "share")),
        [BUYER],
    )
    return lots.withColumn("buyer_share", F.when(F.col("sold"), F.col("share"))).drop(
        "share"
    )


class _RefreshScope:
    """The rows of a partitioned table that match ``keys``. All of them must be in the ``months`` partitions."""

    def __init__(
        self, draft: Transaction, name: str, keys: DataFrame, months: Collection[str]
    ):
        self._draft = draft
        self._name = name
        self._keys = keys
        self._months = months

    def rows(self) -> DataFrame:
        return self._stored(self._months, "left_semi")

    def replace(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Replace the rows in scope with the staged ``rows``. Return the month and ``extra_columns`` of changed rows."""
        with_month = _with_month(self._name, rows)
        changes = stage(
            differing_groups(self.rows(), with_month, [MONTH, *extra_columns])
        )
        if months := _distinct_months(changes):
            replacement_rows = with_month.filter(F.col(MONTH).isin(*months))
            store_table(
                self._draft,
                self._name,
                replacement_rows,
                months,
                self._stored(months, "left_anti"),
            )
        return changes

    def _stored(self, months: Collection[str], how: str) -> DataFrame:
        return lookup(
            self._draft.read(self._name, months), self._keys, self._keys.columns, how
        )


def _refresh_files(
    draft: Transaction, batch: Inputs, parsed_file_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Refresh and return ``auction_files``, plus the keys of auctions with added, removed or changed files."""

    def write_if_changed(name: str, rows: DataFrame) -> DataFrame:
        stored = draft.read(name)
        return (
            stored
            if differing_groups(stored, rows).isEmpty()
            else draft.write(name, rows)
        )

    def refresh_log() -> DataFrame:
        return write_if_changed(
            "download_log",
            _upsert(draft.read("download_log"), batch["download_log"], ["row_no"]),
        )

    def refresh_index() -> DataFrame:
        payloads = batch.spread("result_payloads")
        unaffected_files = lookup(
            draft.read("published_files"),
            payloads.select("path"),
            ["path"],
            "left_anti",
        )
        return stage(
            first_mentions(
                write_if_changed(
                    "published_files",
                    unaffected_files.union(stage(published_files(payloads))),
                )
            )
        )

    log, index = run_concurrently(
        draft.spark, {"log": refresh_log, "index": refresh_index}
    ).values()
    old_files = draft.read("auction_files")
    tables = {
        "auction_files": auction_files(parsed_file_ids, log, index),
        "result_files": merge_file_indexes(log, index),
    }
    files, _ = run_concurrently(
        draft.spark,
        {name: partial(write_if_changed, name, tables[name]) for name in tables},
    ).values()
    return files, differing_groups(old_files, files, ["auction_key"])


def _refresh_catalog(
    draft: Transaction, late: DataFrame, files: DataFrame
) -> DataFrame:
    """Upsert the ``late`` catalog rows and return all catalog rows for ``files``."""
    parsed_files = files.filter(F.col("named"))
    issue_months = _distinct_months(parsed_files, file_ids.issue_month("file_id"))
    scope = _RefreshScope(
        draft,
        "catalog_rows",
        broadcast_if_small(parsed_files.select("file_id")),
        issue_months,
    )
    rows = stage(
        _upsert(scope.rows().drop(MONTH), catalog_rows(late), ["file_id", "row_no"])
    )
    scope.replace(rows)
    return rows.drop("file_id")


def _refresh_bids(
    scope: _RefreshScope, late: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the ``late`` bids and rebuild all bids in ``scope``. Return them and the buyers of changed bids."""
    existing_bids = scope.rows().select(INPUT_SCHEMAS["winning_bids"].names)
    lances = stage(
        warehouse_tables.build_lances(
            _upsert(existing_bids, late, ["source_file_resultado", "row_no"]), files
        )
    )
    return lances, scope.replace(lances, BUYER)


def _refresh_buyers(draft: Transaction, changed_bids: DataFrame) -> None:
    """Rebuild the profiles of buyers with changed bids. For other buyers, only recompute the spend share."""
    if not changed_bids.isEmpty():
        affected_buyers = broadcast_if_small(
            stage(changed_bids.select(BUYER).distinct())
        )
        buyer_bids = stage(
            lookup(
                draft.read("lances").select(*PROFILE_INPUT_COLUMNS),
                affected_buyers,
                [BUYER],
                "left_semi",
            )
        )
        unaffected_buyers = lookup(
            draft.read("buyers"), affected_buyers, [BUYER], "left_anti"
        )
        spending = buyer_bids.select("lance").union(
            unaffected_buyers.select("lance_total")
        )
        draft.write(
            "buyers",
            with_spend_share(
                unaffected_buyers.unionByName(build_buyer_profiles(buyer_bids)),
                spending,
            ),
        )


def _upsert(stored: DataFrame, late: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup(stored, late.select(*keys), keys, "left_anti").unionByName(late)


def _with_month(name: str, rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        MONTH, F.coalesce(_MONTH_EXPRESSIONS[name](), F.lit(UNDATED_MONTH))
    )


def _distinct_months(rows: DataFrame, month: Column | str = MONTH) -> list[str]:
    """Collect the distinct months to the driver, which is safe because months have low cardinality."""
    return [
        value
        for (value,) in rows.select(F.coalesce(month, F.lit(UNDATED_MONTH)))
        .distinct()
        .collect()
    ]
