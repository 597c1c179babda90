"""Live table definitions. Each function takes streams and a folder for the output table and its checkpoint.

Catalogs and reports can arrive months late, so there are no watermarks and state is never evicted; on
a cluster use the RocksDB state store. Each micro-batch writes only its changed rows, under its batch
ID, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotlens import rules
from lotlens.functions import labels
from lotlens.operators.bid_extraction import extract_winning_bids, is_bid_relevant_page
from lotlens.operators.classification import classify
from lotlens.operators.documents import group_pages_into_sections
from lotlens.operators.listings import parse_amounts
from lotlens.operators.lot_history import LOT_KEYS, issued_bids, issued_lots
from lotlens.operators.valuation import per_gram
from lotlens.scale.joins import lookup
from lotlens.scale.medians import aggregate_with_medians
from lotlens.scale.scratch import stage, temporary_staging
from lotlens.schemas import BUYER, LOT_VALUE_COLUMNS
from lotlens.sources.keyed_table import KeyedTable
from lotlens.streaming.arrivals import checkpoint_path, deduplicate_stream

# A bargain costs at most this fraction of the benchmark price for its purity, given enough bids for a benchmark.
BARGAIN_PRICE_RATIO = 0.6
MIN_BENCHMARK_BIDS = 5


@dataclass(frozen=True)
class LiveTable:
    """A streaming table: ``writer`` updates it once started with any trigger, and ``read`` returns its contents."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def latest_lots(catalog_lots: DataFrame, folder: str) -> LiveTable:
    """Track the latest version of each lot and when its first catalog was issued."""
    latest = F.max_by(
        F.struct("issued", "row_no", *LOT_VALUE_COLUMNS), F.struct("issued", "row_no")
    ).alias("newest")
    lots = (
        issued_lots(catalog_lots)
        .groupBy(*LOT_KEYS)
        .agg(latest, F.min("issued").alias("first_issued"))
    )
    value_cols = [f"newest.{name}" for name in ("row_no", *LOT_VALUE_COLUMNS)]
    return _build_upsert_table(
        lots.select(*LOT_KEYS, "newest.issued", "first_issued", *value_cols),
        LOT_KEYS,
        folder,
    )


def buyer_totals(winning_bids: DataFrame, folder: str) -> LiveTable:
    """Aggregate wins, spending and auction count per buyer, deduplicating republished bids.

    Each bid produces two events: a win, and an attendance with only buyer and auction. Deduplicating
    the events gives a distinct auction count without storing a set per buyer.
    """
    table = KeyedTable(winning_bids.sparkSession, f"{folder}/table", ["buyer"])
    is_win = F.col("lance").isNotNull()
    # Metric name -> (per-event value, aggregate function).
    metrics = {
        "wins": (is_win.cast("long"), F.sum),
        "lance_total": (F.col("lance"), F.sum),
        "max_lance": (F.col("lance"), F.max),
        "auctions": ((~is_win).cast("long"), F.sum),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        amounts = batch_df.select(
            "buyer", *[expr.alias(name) for name, (expr, _) in metrics.items()]
        )
        if batch_id > 0:
            amounts = amounts.unionByName(
                table.read(batch_id - 1, among=batch_df.select("buyer").distinct())
            )
        agg_exprs = [
            agg_func(name).alias(name) for name, (_, agg_func) in metrics.items()
        ]
        table.upsert(amounts.groupBy("buyer").agg(*agg_exprs), batch_id)

    bids = issued_bids(winning_bids.dropna(subset=[BUYER]))
    win_and_attendance = F.explode(
        F.array(F.struct("lote", "lance"), F.lit(None))
    ).alias("win")
    events = bids.select(F.upper(BUYER).alias("buyer"), "auction", win_and_attendance)
    unique_events = deduplicate_stream(
        events.select("buyer", "auction", "win.*"), ["buyer", *LOT_KEYS, "lance"]
    )
    return LiveTable(
        _foreach_batch_writer(unique_events, folder, _with_staged_batch(process_batch)),
        table.read,
    )


def listing_activity(
    listings: DataFrame, folder: str, window: str = "6 hours"
) -> LiveTable:
    """Aggregate listing count, offered value and unparseable prices by state and fetch-time window."""
    state = F.coalesce("source_uf", F.lit(rules.NO_STATE)).alias("uf")
    window_stats = (
        parse_amounts(listings)
        .groupBy(F.window("fetched_at", window)["start"].alias("window_start"), state)
        .agg(
            F.count("*").alias("listing_rows"),
            F.coalesce(F.sum("valor_num"), F.lit(0.0)).alias("offer_value"),
            (F.count("*") - F.count("valor_num")).alias("unpriced_rows"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return _build_upsert_table(window_stats, ["window_start", "uf"], folder)


def bargain_alerts(
    listings: DataFrame,
    winning_bids: DataFrame,
    folder: str,
    share: float = BARGAIN_PRICE_RATIO,
    fee_rate: float = rules.FEE_RATE,
) -> LiveTable:
    """Alert once per listing and price when its cost per gram is at most ``share`` of its purity's median."""
    offers = parse_amounts(listings.dropna(subset=["id"])).select(
        "id", "valor_num", "peso_g", "de_contrato"
    )
    with_cost = classify(offers, "de_contrato").withColumn(
        "cost_per_g", per_gram(F.col("valor_num") * (1 + fee_rate))
    )
    offer_keys = ["id", "valor_num", "peso_g", "gold_purity"]
    # Safe to broadcast: there is at most one benchmark per purity label.
    joined = with_cost.join(
        F.broadcast(stage(_benchmarks(winning_bids))), "gold_purity"
    )
    is_bargain = (F.col("valor_num") > 0) & (
        F.col("cost_per_g") <= F.col("benchmark_per_g") * share
    )
    alerts = deduplicate_stream(
        joined.filter(is_bargain).select(*offer_keys, "cost_per_g", "benchmark_per_g"),
        offer_keys,
    )
    return _build_upsert_table(alerts, offer_keys, folder)


def sale_status(
    catalog_lots: DataFrame, winning_bids: DataFrame, folder: str
) -> LiveTable:
    """Track each catalogued lot's bids and sale status, whether the lot or its bid arrives first."""
    spark = catalog_lots.sparkSession
    table = KeyedTable(spark, f"{folder}/table", LOT_KEYS)
    concluded_auctions = KeyedTable(spark, f"{folder}/auctions_with_bids", ["auction"])
    has_bids = F.col("bid_rows") > 0

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lots = batch_df.filter(F.col("catalogued")).drop("catalogued")
        newly_concluded = batch_df.filter(has_bids).select("auction").distinct()
        if batch_id > 0:
            # An auction's first bid also marks its pending lots as unsold.
            newly_concluded = newly_concluded.join(
                concluded_auctions.read(batch_id - 1), "auction", "left_anti"
            )
            pending_lots = table.read(batch_id - 1, among=newly_concluded)
            lots = lots.unionByName(
                pending_lots.join(lots, LOT_KEYS, "left_anti").drop("sale_status")
            )
        concluded_auctions.upsert(newly_concluded, batch_id)
        lots = lookup(
            lots,
            concluded_auctions.read(batch_id).withColumn("concluded", F.lit(True)),
            ["auction"],
        )
        status = labels.sale_status(has_bids, F.col("concluded"))
        table.upsert(lots.withColumn("sale_status", status).drop("concluded"), batch_id)

    events = issued_lots(catalog_lots).select(
        *LOT_KEYS, F.lit(True).alias("catalogued")
    )
    events = events.unionByName(
        issued_bids(winning_bids).select(*LOT_KEYS, "lance"), allowMissingColumns=True
    )
    lots = events.groupBy(*LOT_KEYS).agg(
        F.count("lance").alias("bid_rows"),
        F.max("lance").alias("best_lance"),
        F.max("catalogued").alias("catalogued"),
    )
    return LiveTable(
        _foreach_batch_writer(lots, folder, _with_staged_batch(process_batch)),
        table.read,
    )


def result_bids(document_pages: DataFrame, folder: str) -> LiveTable:
    """Extract winning bids from all report pages received so far.

    A late page can change any bid in its document, so relevant pages are persisted and each
    micro-batch reprocesses the affected documents. Bids from rejected documents are deleted.
    """
    spark = document_pages.sparkSession
    table = KeyedTable(spark, f"{folder}/table", ["path", "seq"])
    pages = KeyedTable(spark, f"{folder}/pages", ["path", "page"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_staging(spark):
            affected_paths = (
                pages.upsert(batch_df.dropDuplicates(pages.keys), batch_id)
                .select("path")
                .distinct()
            )
            results = extract_winning_bids(
                group_pages_into_sections(pages.read(batch_id, among=affected_paths))
            ).staged()
            rejected_paths = results.documents().dropna(subset=["error"]).select("path")
            bids_to_delete = (
                table.read(batch_id - 1, among=rejected_paths) if batch_id > 0 else None
            )
            table.upsert(results.rows(), batch_id, bids_to_delete)

    return LiveTable(
        _foreach_batch_writer(
            document_pages.filter(is_bid_relevant_page()), folder, process_batch
        ),
        table.read,
    )


def _benchmarks(winning_bids: DataFrame) -> DataFrame:
    bids = classify(winning_bids.filter(F.col("peso_g") > 0)).select(
        "gold_purity", per_gram("total").alias("paid")
    )
    purity_stats = aggregate_with_medians(
        bids, ["gold_purity"], [F.count("*").alias("bids")], {"benchmark_per_g": "paid"}
    )
    return purity_stats.filter(
        (F.col("bids") >= MIN_BENCHMARK_BIDS) & (F.col("gold_purity") != rules.NO_GOLD)
    )


def _build_upsert_table(
    changes: DataFrame, keys: Sequence[str], folder: str
) -> LiveTable:
    table = KeyedTable(changes.sparkSession, f"{folder}/table", keys)
    return LiveTable(_foreach_batch_writer(changes, folder, table.upsert), table.read)


def _foreach_batch_writer(
    changes: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    writer = changes.writeStream.option("checkpointLocation", checkpoint_path(folder))
    return writer.outputMode("update").foreachBatch(process_batch)


def _with_staged_batch(
    process_batch: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Materialize each micro-batch so ``process_batch`` can reread it while streaming state is updated only once."""

    def process_staged_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_staging(batch_df.sparkSession):
            process_batch(stage(batch_df), batch_id)

    return process_staged_batch
