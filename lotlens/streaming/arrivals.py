"""Streaming sources for the input tables."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens import filesystem
from lotlens.scale.scratch import stage, temporary_staging
from lotlens.schemas import INPUT_SCHEMAS
from lotlens.sources.inputs import SOURCE_FILE, Inputs

REPLAY_BATCHES = 3

_RESTART_PATTERN = re.compile(r"restart-\d+")


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of ``table``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(INPUT_SCHEMAS[table]).load(
        str(folder), "parquet", **options
    )


def replay_as_streams(
    inputs: Inputs,
    tables: Sequence[str],
    folder: str,
    num_batches: int = REPLAY_BATCHES,
) -> tuple[list[DataFrame], str]:
    """Replay stored tables in about ``num_batches`` micro-batches. Return the streams and the live table's folder.

    Spark tracks streamed files only by name, so it would ingest a rewritten table twice. The streams
    therefore read from a landing zone to which each run appends only new rows, regardless of the source
    file layout. A stream cannot retract rows, so if any were deleted from a source table, the live table
    is rebuilt in the subfolder ``restart-<number>``.
    """
    restarts = [
        name
        for name in filesystem.children(inputs.spark, folder)
        if _RESTART_PATTERN.fullmatch(name)
    ]
    source_dfs = {table: inputs.with_source_file(table) for table in tables}
    for live_table_dir in (
        "/".join([folder, *restarts[-1:]]),
        f"{folder}/restart-{len(restarts) + 1:06d}",
    ):
        landing_zones = {
            table: _LandingZone(inputs.spark, live_table_dir, table) for table in tables
        }
        with temporary_staging(inputs.spark):
            if all(
                landing_zones[table].top_up(source_dfs[table], num_batches)
                for table in tables
            ):
                return [
                    zone.stream(num_batches) for zone in landing_zones.values()
                ], live_table_dir
    raise FileExistsError(f"Another run is filling {live_table_dir}")


def checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Requires ``update`` output mode.

    Spark's streaming deduplication shuffles every duplicate to one task, whereas partial aggregation
    drops duplicates before the shuffle. A key is new if all its rows so far share one batch timestamp.
    """
    value_aggs = [
        F.any_value(name).alias(name) for name in stream.columns if name not in keys
    ]
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    aggregated = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *value_aggs)
    )
    return aggregated.filter(F.col("_is_new")).select(stream.columns)


class _LandingZone:
    """A table's rows stored as numbered incremental loads, with a manifest of the source files ingested."""

    def __init__(self, spark: SparkSession, live_table_dir: str, table: str):
        self._spark = spark
        self._folder = f"{live_table_dir}/landing/{table}"
        self._table = table
        self._deliveries = filesystem.list_complete_datasets(spark, self._folder)
        self._is_lost = not self._deliveries and filesystem.exists(
            spark, checkpoint_path(live_table_dir)
        )

    def top_up(self, source_df: DataFrame, num_files: int) -> bool:
        """Append new rows in about ``num_files`` files. Return False if previously streamed rows are missing."""
        if self._is_lost:
            return False
        source_files = stage(source_df.select(SOURCE_FILE).distinct())
        new_rows = (
            self._unseen(source_df, source_files)
            if self._deliveries
            else source_df.drop(SOURCE_FILE)
        )
        if new_rows is None:
            return False
        row_count = new_rows.count()
        # An incomplete load is overwritten. A load without a manifest is reconciled row by row on the next run.
        if row_count or not self._deliveries:
            self._deliveries.append(f"{len(self._deliveries):06d}")
            writer = new_rows.write.option(
                "maxRecordsPerFile", math.ceil(row_count / num_files)
            )
            writer.parquet(f"{self._folder}/{self._deliveries[-1]}", "overwrite")
        source_files.write.parquet(self._last_note(), "overwrite")
        return True

    def stream(self, num_batches: int) -> DataFrame:
        latest_files = self._landed(self._deliveries[-1:]).inputFiles()
        return read_file_stream(
            self._spark,
            f"{self._folder}/*",
            self._table,
            math.ceil(len(latest_files) / num_batches),
        )

    def _unseen(
        self, source_df: DataFrame, source_files: DataFrame
    ) -> DataFrame | None:
        """Return the rows not yet ingested, or None if ingested rows were deleted from the source.

        If every ingested file is known to be unchanged, only the new files are read.
        """
        if filesystem.is_complete(self._spark, self._last_note()):
            ingested_files = self._spark.read.schema(source_files.schema).parquet(
                self._last_note()
            )
            # Safe to collect: the driver already holds the table's file listing.
            previous, current = (
                set(df.toArrow()[SOURCE_FILE].to_pylist())
                for df in (ingested_files, source_files)
            )
            if previous <= current and None not in current:
                return source_df.filter(
                    F.col(SOURCE_FILE).isin(current - previous)
                ).drop(SOURCE_FILE)
        source_rows = source_df.drop(SOURCE_FILE)
        ingested_rows = self._landed(self._deliveries)
        return (
            stage(source_rows.exceptAll(ingested_rows))
            if ingested_rows.exceptAll(source_rows).isEmpty()
            else None
        )

    def _landed(self, load_ids: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(INPUT_SCHEMAS[self._table]).parquet(
            *[f"{self._folder}/{name}" for name in load_ids]
        )

    def _last_note(self) -> str:
        return f"{self._folder}-sources/{self._deliveries[-1]}"
