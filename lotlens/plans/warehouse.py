"""Jobs for single-table and full warehouse builds, incremental refreshes and table exports.

Warehouse writes are atomic: a job publishes all of its tables as one new version, or none of them.
"""

import datetime
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.text import null_if_empty
from lotlens.operators import auction_files, warehouse_tables
from lotlens.operators.buyers import PROFILE_INPUT_COLUMNS, build_buyer_profiles
from lotlens.operators.classification import FEATURE_COLUMNS
from lotlens.operators.listings import BASE_URL
from lotlens.plans.derived import Derived
from lotlens.scale.concurrent import run_concurrently
from lotlens.scale.scratch import stage, temporary_staging
from lotlens.schemas import BUYER, LOT_VALUE_COLUMNS
from lotlens.sources.api_responses import periods
from lotlens.sources.inputs import FileNames, Inputs
from lotlens.sources.outputs import FORMAT_OPTIONS, Outputs, row_counts
from lotlens.sources.result_payloads import first_mentions, published_files
from lotlens.sources.table_set import TableSet, next_version
from lotlens.warehouse import AS_OF, Warehouse
from lotlens.warehouse_updates import (
    INDEXES,
    SOURCES,
    apply_batch,
    catalog_rows,
    refresh_history_indexes,
    diff_lots,
    store_table,
)


def build_lances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the ``lances`` table: winning bids with auction, location, date, premium and labels."""
    lances = _replace_table(
        spark, out_dir, "lances", Derived(spark, data_dir).lances, outdated=SOURCES
    )
    auction_cols = [
        "result_file_id",
        "auction_key",
        "auction_date",
        "uf",
        "cidade",
        "co_leilao",
    ]
    bid_cols = [
        BUYER,
        "lote",
        "contrato",
        "descricao",
        "lance",
        "total",
        "valor_minimo",
        "peso_g",
    ]
    metric_cols = ["premium_vs_minimo", "ratio", "lance_por_g", "total_por_g"]
    return lances.select(
        "row_no", *auction_cols, *bid_cols, *metric_cols, *FEATURE_COLUMNS
    )


def build_historical_lots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the ``historical_lots`` table: the latest version of each lot, with labels and sale status."""
    build = Derived(spark, data_dir).historical_lots
    lots = _replace_table(
        spark, out_dir, "historical_lots", build, outdated=SOURCES + INDEXES
    )
    return lots.select(*warehouse_tables.HISTORY_COLUMNS)


def build_current_lots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = BASE_URL,
    discover_keys: bool = False,
    file_map: str | None = None,
) -> DataFrame:
    """Build the ``current_lots`` table: active catalog rows with location, dates, URLs and labels.

    ``discover_keys`` and ``file_map`` are passed to ``Derived``.
    """
    data = Derived(spark, data_dir, discover_keys=discover_keys, file_map=file_map)
    lots = _replace_table(
        spark, out_dir, "current_lots", partial(data.current_lots, base_url)
    )
    auction_cols = [
        "uf",
        "cidade",
        "codigo_cidade",
        "data_inicio_norm",
        "data_fim_norm",
    ]
    listing_cols = [
        "listing_lote_id",
        "listing_catalogo_url",
        "listing_url_imagem_frente",
    ]
    return lots.select(
        "row_no",
        "lote",
        *LOT_VALUE_COLUMNS,
        *auction_cols,
        *listing_cols,
        *FEATURE_COLUMNS,
        "minimo_por_g"
    )


def build_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the ``buyers`` table: spending, premiums paid, states, top categories and active period."""
    data = Derived(spark, data_dir)
    buyers = _replace_table(
        spark,
        out_dir,
        "buyers",
        lambda: build_buyer_profiles(
            stage(data.lances().select(*PROFILE_INPUT_COLUMNS))
        ),
    )
    spending_cols = [
        "lotes",
        "lance_total",
        "total_com_tarifa",
        "lance_medio",
        "premium_medio",
        "ratio_medio",
    ]
    activity_cols = [
        "estados",
        "tipos",
        "materiais",
        "teores",
        "primeira_data",
        "ultima_data",
    ]
    return buyers.select(
        BUYER, *spending_cols, "total_por_g_mediano", *activity_cols, "share"
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_dir: str | None = None,
    as_of: datetime.date = AS_OF,
    base_url: str = BASE_URL,
    discover_keys: bool = False,
    file_map: str | None = None,
    file_names: FileNames | None = None,
) -> DataFrame:
    """Rebuild the warehouse in ``out_dir``, export its views as CSV, and return the row count of each object.

    To load a directory with a legacy layout, pass each input's ``file_names`` in order of preference,
    along with ``discover_keys`` and ``file_map`` (see ``Derived``).
    """
    with temporary_staging(spark):
        outputs = Outputs(spark, out_dir)
        data = Derived(
            spark,
            data_dir,
            file_names=file_names,
            discover_keys=discover_keys,
            file_map=file_map,
        )
        warehouse = Warehouse(
            spark, store_warehouse(data, outputs.folder, base_url), as_of
        )
        index_and_export(warehouse, export_dir or outputs.path("exports"))
        return warehouse.contents()


def index_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Build the monthly summaries and text index for a warehouse's historical lots, and return their row counts.

    Without them, the dashboard falls back to table scans with the same results. A refresh keeps them up to date.
    """
    with next_version(spark, warehouse_dir) as draft:
        refresh_history_indexes(draft)
    return row_counts({name: draft.read(name) for name in INDEXES})


def refresh_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    batch_dir: str,
    file_names: FileNames | None = None,
) -> DataFrame:
    """Merge late-arriving catalogs, bids and file indexes into a warehouse, and return a diff of its historical lots.

    ``batch_dir`` is a data directory whose row numbers continue from earlier loads. The refresh is
    idempotent and rewrites only the months that change.
    """
    previous = TableSet(spark, warehouse_dir)
    with temporary_staging(spark), next_version(spark, previous.pointer) as draft:
        apply_batch(draft, Inputs(spark, batch_dir, file_names=file_names))
    key_cols = [*warehouse_tables.AUCTION_LOT_KEYS, "bid_row_no"]
    value_cols = [
        "row_no",
        "catalog_date",
        "auction_date",
        "uf",
        "valor_minimo",
        "lance",
        "sale_status",
        "buyer_share",
    ]
    return diff_lots(previous, draft).select(*key_cols, "outcome", *value_cols)


def export_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    formats: Sequence[str] = tuple(FORMAT_OPTIONS),
) -> DataFrame:
    """Export the current catalog and listings in each format, and return the rows read back from the exports."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    tables = {name: inputs[name] for name in ("current_catalog", "listings")}
    stores = {
        name: Outputs(spark, outputs.path(name), file_format=name) for name in formats
    }
    exports = run_concurrently(
        spark,
        {name: partial(store.write_all, tables) for name, store in stores.items()},
    )

    def read_exports(table: str) -> DataFrame:
        dfs = [
            exported[table].withColumn("file_format", F.lit(name))
            for name, exported in exports.items()
        ]
        return reduce(DataFrame.unionByName, dfs).withColumn("table_name", F.lit(table))

    common_cols = ["table_name", "file_format", "row_no", "lote", "descricao"]
    listings = read_exports("listings").withColumnsRenamed(
        {"numero_do_lote": "lote", "de_contrato": "descricao"}
    )
    catalog = read_exports("current_catalog").select(*common_cols, "valor_minimo")
    combined = catalog.unionByName(
        listings.select(*common_cols, "data_fim", "fetched_at"),
        allowMissingColumns=True,
    )
    # CSV does not distinguish empty strings from nulls, so normalize them to null for every format.
    return combined.withColumns(
        {name: null_if_empty(name) for name in ("lote", "descricao", "data_fim")}
    )


def store_warehouse(data: Derived, folder: str, base_url: str = BASE_URL) -> str:
    """Atomically replace the seven tables and their sources, and return the new version's path.

    ``historical_lots`` and ``buyers`` are built from the stored bids.
    """
    with temporary_staging(data.spark), next_version(data.spark, folder) as draft:
        draft.leave_out(*INDEXES)
        store = partial(store_table, draft)

        def store_historical_lots(lances: DataFrame, files: DataFrame) -> None:
            store(
                "historical_lots",
                warehouse_tables.build_historical_lots(
                    data["catalog_lots"], lances, files
                ),
            )

        def store_history_tables() -> None:
            log = data["download_log"]
            file_index = first_mentions(
                store(
                    "published_files", published_files(data.spread("result_payloads"))
                )
            )
            files = store(
                "auction_files",
                auction_files.auction_files(data.parsed_file_names(), log, file_index),
            )
            lances = store(
                "lances",
                warehouse_tables.build_lances(data.spread("winning_bids"), files),
            )
            downstream_jobs = {
                "historical_lots": partial(store_historical_lots, lances, files),
                "buyers": lambda: store("buyers", build_buyer_profiles(lances)),
                "result_files": lambda: store(
                    "result_files", auction_files.merge_file_indexes(log, file_index)
                ),
            }
            run_concurrently(data.spark, downstream_jobs)

        independent_jobs = {
            "past": store_history_tables,
            "current_lots": lambda: store("current_lots", data.current_lots(base_url)),
            "history_periods": lambda: store(
                "history_periods", periods(data["api_responses"])
            ),
            "history_files": lambda: store("history_files", data["file_manifest"]),
            "catalog_rows": lambda: store(
                "catalog_rows", catalog_rows(data["catalog_lots"])
            ),
            "download_log": lambda: store("download_log", data["download_log"]),
        }
        run_concurrently(data.spark, independent_jobs)
    return draft.pointer


def index_and_export(warehouse: Warehouse, export_dir: str) -> dict[str, DataFrame]:
    """Concurrently index and export an already published warehouse, and return DataFrames over the exported views."""
    jobs = {
        "index": partial(index_warehouse, warehouse.spark, warehouse.tables.pointer),
        "export": partial(warehouse.export, export_dir),
    }
    return run_concurrently(warehouse.spark, jobs)["export"]


def _replace_table(
    spark: SparkSession,
    folder: str | None,
    name: str,
    build: Callable[[], DataFrame],
    outdated: Sequence[str] = (),
) -> DataFrame:
    """Rebuild one table and publish a new version, dropping the ``outdated`` tables that the rebuild invalidates."""
    with temporary_staging(spark), next_version(
        spark, Outputs(spark, folder).folder
    ) as draft:
        draft.leave_out(*outdated)
        return store_table(draft, name, build())
