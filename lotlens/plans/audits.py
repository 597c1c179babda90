"""Jobs that reconcile tables against each other and track lot history."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens import rules
from lotlens.functions import file_ids
from lotlens.functions.text import all_of, case_when, null_if_empty
from lotlens.operators.listings import MATCH_KEYS, parse_amounts, with_match_keys
from lotlens.operators.lot_history import (
    LOT_KEYS,
    issued_bids,
    issued_lots,
    mark_sold,
    get_latest_offers,
    with_issue_metadata,
)
from lotlens.operators.valuation import bid_ratio
from lotlens.plans import cleaning, documents
from lotlens.scale.components import assign_linked_groups
from lotlens.scale.joins import lookup
from lotlens.scale.medians import aggregate_with_medians
from lotlens.scale.ordering import first_per_key, with_sequence_numbers
from lotlens.scale.scratch import stage
from lotlens.schemas import BUYER
from lotlens.sources.inputs import Inputs
from lotlens.sources.outputs import Outputs

# Amounts are rounded to the cent, so a sum may be off by one cent.
TOLERANCE = 0.0101

# File processing stages, ordered from least to most complete.
STAGES = (
    "announced",
    "download_failed",
    "downloaded",
    "no_rows",
    "unreadable",
    "extractable",
    "loaded",
)

# Columns compared to detect corrections. Descriptions are excluded because they can contain page headers.
COMPARED_COLUMNS = ("contrato", "valor_minimo", "peso_g")

# Two prices are considered equal if they differ by less than this.
_HALF_CENT = 0.005


def validate_bids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fee_rate: float = rules.FEE_RATE,
) -> DataFrame:
    """Validate winning bids, quarantine the invalid ones, and return one row per failed check.

    Writes all bids to ``checked_bids`` in a single write, partitioned into ``verdict=sound`` and ``verdict=quarantine``.
    """
    winning_bids = Inputs(spark, data_dir)["winning_bids"]
    buyer = F.upper(BUYER)
    dedup_keys = [*LOT_KEYS, "buyer", "lance"]
    keyed_bids = issued_bids(winning_bids).withColumn("buyer", buyer)
    duplicate_counts = keyed_bids.groupBy(*dedup_keys).agg(
        F.min("row_no").alias("first_row_no"), F.count("*").alias("copies")
    )
    buyer_conflicts = keyed_bids.groupBy(*LOT_KEYS).agg(
        (F.min("buyer") < F.max("buyer")).alias("contested")
    )

    bids = with_issue_metadata(winning_bids, "source_file_resultado").withColumn(
        "buyer", buyer
    )
    bids = lookup(bids, duplicate_counts.filter(F.col("copies") > 1), dedup_keys)
    bids = lookup(bids, buyer_conflicts.filter(F.col("contested")), LOT_KEYS)
    bid = F.col("lance")
    fee = F.col("tarifa")
    reserve = F.col("valor_minimo")
    fault_conditions = {
        "no_file_id": F.col("auction").isNull(),
        "no_buyer": F.col(BUYER).isNull(),
        "no_reserve": reserve.isNull() | (reserve == 0),
        "under_reserve": bid < reserve,
        "wrong_fee": F.abs(fee - bid * fee_rate) > TOLERANCE,
        "wrong_total": F.abs(F.col("total") - (bid + fee)) > TOLERANCE,
        "repeated": F.col("row_no") > F.col("first_row_no"),
        "contested": F.col("contested"),
    }
    faults = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in fault_conditions.items()]
        )
    )
    verdict = F.when(F.size("faults") > 0, "quarantine").otherwise("sound")
    checked_bids = bids.select(
        *winning_bids.columns, faults.alias("faults")
    ).withColumn("verdict", verdict)

    stored_bids = Outputs(spark, out_dir).write(
        "checked_bids", checked_bids, partition_by=["verdict"]
    )
    return stored_bids.filter(F.col("verdict") == "quarantine").select(
        "row_no", F.explode("faults").alias("fault")
    )


def audit_collection(
    spark: SparkSession, data_dir: str, folder: str = documents.PAST_AUCTIONS_FOLDER
) -> DataFrame:
    """Trace each past auction file from announcement to parsed rows, and report missing data per auction.

    Returns one row per file ID found in any table, with its row counts and furthest ``stage``. The two
    large tables are pre-aggregated by file name.
    """
    inputs = Inputs(spark, data_dir)
    catalog_lots = inputs["catalog_lots"]
    winning_bids = inputs["winning_bids"]
    file_index = cleaning.merge_file_indexes(spark, data_dir)
    extraction_audit = documents.audit_extraction(spark, data_dir, folder)

    download_ok = F.col("download_ok")
    download_stage = case_when(
        [(download_ok, "downloaded"), (~download_ok, "download_failed")], "announced"
    )
    has_rows = F.col("catalog_rows") + F.col("result_rows") > 0
    has_error = F.col("error").isNotNull()
    extraction_stage = case_when(
        [(has_rows, "extractable"), (has_error, "unreadable")], "no_rows"
    )
    loaded_stage = F.lit("loaded")
    row_count = F.col("count")
    result_file_col = "source_file_resultado"
    stage_dfs = [
        _file_stage_records(
            file_index,
            "file_id",
            download_stage,
            indexed=F.lit(True),
            has_state=F.col("uf").isNotNull(),
        ),
        _file_stage_records(
            extraction_audit,
            "path",
            extraction_stage,
            lot_rows=F.col("catalog_rows"),
            bid_rows=F.col("result_rows"),
        ),
        _file_stage_records(
            catalog_lots.groupBy("pdf_path").count(),
            "pdf_path",
            loaded_stage,
            lot_rows=row_count,
        ),
        _file_stage_records(
            winning_bids.groupBy(result_file_col).count(),
            result_file_col,
            loaded_stage,
            bid_rows=row_count,
        ),
    ]
    stage_records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stage_dfs
    ).dropna(subset=["file_id"])
    files = stage(
        stage_records.groupBy("file_id").agg(
            file_ids.stem("file_id").alias("auction"),
            *[(F.count_if(name) > 0).alias(name) for name in ("indexed", "has_state")],
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("lot_rows", "bid_rows")
            ],
            F.element_at(F.lit(list(STAGES)), F.max("progress")).alias("stage"),
        )
    )
    has_lots = F.sum("lot_rows") > 0
    has_bids = F.sum("bid_rows") > 0
    auction_gap = case_when(
        [
            (has_lots & has_bids, "complete"),
            (has_lots, "no_results"),
            (has_bids, "no_catalog"),
        ],
        "empty",
    )
    return lookup(
        files,
        files.groupBy("auction").agg(auction_gap.alias("auction_gap")),
        ["auction"],
    )


def rematch_stale_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejoin stored bids to the latest catalog and return those made stale by a late-arriving catalog."""
    inputs = Inputs(spark, data_dir)
    catalog_lots = inputs["catalog_lots"]
    winning_bids = inputs["winning_bids"]
    bids = issued_bids(winning_bids).select(
        "row_no", *LOT_KEYS, "lance", F.struct(*COMPARED_COLUMNS).alias("old")
    )
    offers = get_latest_offers(catalog_lots).select(
        *LOT_KEYS, F.col("row_no").alias("catalog_row_no"), *COMPARED_COLUMNS
    )
    never_matched = all_of(F.col("old")[name].isNull() for name in COMPARED_COLUMNS)
    return (
        lookup(bids, offers, LOT_KEYS, "inner")
        .filter(F.col("old") != F.struct(*COMPARED_COLUMNS))
        .select(
            "row_no",
            F.when(never_matched, "unmatched").otherwise("outdated").alias("reason"),
            F.col("old.valor_minimo").alias("old_valor_minimo"),
            "catalog_row_no",
            *COMPARED_COLUMNS,
            (bid_ratio() - 1).alias("premium_vs_minimo"),
        )
    )


def reconcile_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lot's latest website listing price with its reserve price in the latest catalog."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs["current_catalog"]
    listings = inputs["listings"]

    def get_latest_records(df: DataFrame, timestamp: Column) -> DataFrame:
        valid_df = df.filter((F.col("lot_key") != "") & (F.col("contract_key") != ""))
        return first_per_key(
            valid_df, MATCH_KEYS, [timestamp.desc_nulls_last(), F.desc("row_no")]
        )

    latest_catalog = get_latest_records(
        with_match_keys(catalog, "lote", "contrato"), file_ids.issued("history_file_id")
    )
    latest_listings = get_latest_records(with_match_keys(listings), F.col("fetched_at"))
    joined = latest_catalog.select(
        *MATCH_KEYS, "valor_minimo", F.lit(True).alias("printed")
    ).join(
        parse_amounts(latest_listings).select(
            *MATCH_KEYS, "valor_num", F.lit(True).alias("shown")
        ),
        MATCH_KEYS,
        "full",
    )
    price_diff = F.abs(F.col("valor_minimo") - F.col("valor_num"))
    status = case_when(
        [
            (F.col("shown").isNull(), "catalog_only"),
            (F.col("printed").isNull(), "listing_only"),
            (price_diff.isNull(), "unreadable"),
            (price_diff < _HALF_CENT, "same"),
        ],
        "differs",
    )
    return joined.select(
        *MATCH_KEYS, "valor_minimo", "valor_num", status.alias("status")
    )


def catalog_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each catalog version against the previous one and return the added, omitted and changed lots."""
    catalog_lots = Inputs(spark, data_dir)["catalog_lots"]
    lots = issued_lots(catalog_lots)
    version_keys = ["auction", "issued"]
    versions = stage(lots.select(*version_keys).distinct())
    updates = with_sequence_numbers(
        versions, ["auction"], ["issued"], "version_no", previous={"replaced": "issued"}
    ).dropna()
    # A version takes part in at most two comparisons, once as the newer side and once as the older.
    issued_by_side = F.create_map(F.lit("new"), "issued", F.lit("old"), "replaced")
    version_sides = updates.select(
        "auction",
        F.col("issued").alias("update"),
        F.explode(issued_by_side).alias("side", "issued"),
    )

    def get_last_row(side: str) -> Column:
        return F.max_by(
            F.struct(*COMPARED_COLUMNS), F.when(F.col("side") == side, F.col("row_no"))
        ).alias(side)

    lots_with_side = lookup(lots, version_sides, version_keys, "inner")
    lot_pairs = lots_with_side.groupBy("auction", "update", "lote").agg(
        get_last_row("old"), get_last_row("new")
    )
    old, new = F.col("old"), F.col("new")
    return lot_pairs.filter(~old.eqNullSafe(new)).select(
        "auction",
        F.col("update").alias("issued"),
        "lote",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "omitted")
        .otherwise("changed")
        .alias("change_kind"),
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for name in COMPARED_COLUMNS
            for side in ("old", "new")
        ],
    )


def relisted_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer history of pawn contracts listed in multiple auctions, with reserve changes and sale status."""
    inputs = Inputs(spark, data_dir)
    catalog_lots = inputs["catalog_lots"]
    winning_bids = inputs["winning_bids"]
    flagged_offers = mark_sold(
        get_latest_offers(catalog_lots).dropna(subset=["contrato"]), winning_bids
    )
    offers = stage(
        flagged_offers.select("contrato", *LOT_KEYS, "issued", "valor_minimo", "sold")
    )
    relisted_flags = offers.groupBy("contrato").agg(
        (F.min("auction") < F.max("auction")).alias("relisted")
    )
    relisted_offers = lookup(
        offers, relisted_flags.filter(F.col("relisted")), ["contrato"], "left_semi"
    )
    lag_cols = {"previous_valor_minimo": "valor_minimo"}
    numbered = with_sequence_numbers(
        relisted_offers,
        ["contrato"],
        ["issued", *LOT_KEYS],
        "offer_no",
        previous=lag_cols,
    )
    return numbered.select(
        "contrato",
        F.col("offer_no").cast("int"),
        *LOT_KEYS,
        "issued",
        "valor_minimo",
        "previous_valor_minimo",
        F.try_divide("valor_minimo", "previous_valor_minimo").alias("reserve_ratio"),
        "sold",
    )


def auction_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each past auction: lots offered, lots sold, and the top buyer's share of sales."""
    inputs = Inputs(spark, data_dir)
    catalog_lots = inputs["catalog_lots"]
    winning_bids = inputs["winning_bids"]
    sales = first_per_key(
        issued_bids(winning_bids), LOT_KEYS, [F.desc("lance"), "row_no"]
    ).select(*LOT_KEYS, BUYER, "lance")
    offers = get_latest_offers(catalog_lots).select(*LOT_KEYS, "valor_minimo")
    outcomes = offers.join(sales, LOT_KEYS, "left").withColumn("ratio", bid_ratio())
    lots = stage(outcomes.drop("lote"))

    agg_exprs = [
        F.count("*").alias("lots"),
        F.count("lance").alias("sold_lots"),
        (F.count("lance") / F.count("*")).alias("sale_rate"),
        F.coalesce(F.sum("valor_minimo"), F.lit(0.0)).alias("reserve_total"),
        F.coalesce(F.sum("lance"), F.lit(0.0)).alias("lance_total"),
    ]
    auction_stats = aggregate_with_medians(
        lots,
        ["auction"],
        agg_exprs,
        {"median_ratio": "ratio"},
        largest_group=lots.count(),
    )
    buyer_spending = (
        lots.dropna(subset=[BUYER])
        .groupBy("auction", BUYER)
        .agg(F.sum("lance").alias("spent"))
    )
    buyer_stats = buyer_spending.groupBy("auction").agg(
        F.count("*").alias("buyers"), F.max("spent").alias("spent")
    )
    scorecard = auction_stats.join(buyer_stats, "auction", "left").fillna({"buyers": 0})
    return scorecard.withColumn(
        "top_buyer_share", F.try_divide("spent", "lance_total")
    ).drop("spent")


def trace_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows that describe the same piece across catalog corrections and later auctions.

    Rows form connected components by contract, which recurs in later auctions, and by auction and lot,
    which stay the same when a contract number is corrected.
    """
    catalog_lots = Inputs(spark, data_dir)["catalog_lots"]
    keyed_lots = with_issue_metadata(catalog_lots, "pdf_path").select(
        "row_no",
        "auction",
        null_if_empty("contrato").alias("contrato"),
        F.concat("auction", F.lit(" "), "lote").alias("offer"),
    )
    linked_lots = assign_linked_groups(
        keyed_lots, "contrato", "offer", "row_no", "piece"
    )
    pieces = linked_lots.groupBy("piece").agg(
        F.min("row_no").alias("piece_id"),
        F.count_distinct("auction").alias("piece_auctions"),
        F.count_distinct("contrato").alias("piece_contracts"),
    )
    return lookup(linked_lots.select("row_no", "piece"), pieces, ["piece"]).drop(
        "piece"
    )


def _file_stage_records(
    df: DataFrame, file_col: str, file_stage: Column, **extra_cols: Column
) -> DataFrame:
    progress = (
        F.array_position(F.lit(list(STAGES)), file_stage).cast("int").alias("progress")
    )
    return df.select(
        file_ids.file_id(file_col).alias("file_id"),
        progress,
        *[extra_cols[name].alias(name) for name in extra_cols],
    )
