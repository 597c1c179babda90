"""Jobs that populate a live table by replaying a data folder's tables as streams.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and ingests new rows, whether
the source tables were appended to or rewritten. ``state_partitions`` defaults to the session's
shuffle partitions. It cannot be changed after the first run, so choose it for the table's eventual
size.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotlens.session import with_settings
from lotlens.sources.inputs import Inputs
from lotlens.sources.outputs import Outputs
from lotlens.streaming import live_tables
from lotlens.streaming.arrivals import REPLAY_BATCHES, replay_as_streams


def stream_result_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Extract winning bids from out-of-order report pages, correcting them when a late page arrives."""
    replay = _Replay(spark, data_dir, out_dir, "result_bids", batches, state_partitions)
    return replay.fill(live_tables.result_bids, "document_pages")


def stream_latest_lots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the latest version of each lot as catalog rows arrive."""
    replay = _Replay(spark, data_dir, out_dir, "latest_lots", batches, state_partitions)
    return replay.fill(live_tables.latest_lots, "catalog_lots")


def stream_buyer_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain running totals per buyer as bids arrive, deduplicating republished bids."""
    replay = _Replay(
        spark, data_dir, out_dir, "buyer_totals", batches, state_partitions
    )
    return replay.fill(live_tables.buyer_totals, "winning_bids")


def stream_sale_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain each lot's sale status from the catalog and result streams."""
    replay = _Replay(spark, data_dir, out_dir, "sale_status", batches, state_partitions)
    return replay.fill(live_tables.sale_status, "catalog_lots", "winning_bids")


def stream_bargain_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Emit a single alert when a listing is priced far below past sales of gold of the same purity."""
    replay = _Replay(
        spark, data_dir, out_dir, "bargain_alerts", batches, state_partitions
    )
    return replay.fill(
        partial(
            live_tables.bargain_alerts,
            winning_bids=replay.inputs.spread("winning_bids"),
        ),
        "listings",
    )


def stream_listing_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Monitor a running crawl: listing count, offered value and unparseable prices per state and six-hour window."""
    replay = _Replay(
        spark, data_dir, out_dir, "listing_activity", batches, state_partitions
    )
    return replay.fill(live_tables.listing_activity, "listings")


class _Replay:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        name: str,
        batches: int,
        partitions: int | None,
    ):
        session = (
            with_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)})
            if partitions
            else spark
        )
        self._folder = Outputs(spark, out_dir).path(name)
        self.inputs = Inputs(session, data_dir)
        self._batches = batches

    def fill(
        self, build_live_table: Callable[..., live_tables.LiveTable], *tables: str
    ) -> DataFrame:
        streams, folder = replay_as_streams(
            self.inputs, tables, self._folder, self._batches
        )
        return build_live_table(*streams, folder=folder).catch_up()
