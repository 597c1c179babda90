"""Atomic multi-table Parquet commits: data is written to a new folder, then a manifest is published.

The manifest ``versions/<number>.json`` maps each table, or each partition of a table with a ``month``
column, to a folder under ``data``. Readers load the latest manifest, so they see a consistent snapshot
of all tables, and an interrupted write has no visible effect. Data is never overwritten; a new version
references the unchanged partitions of the previous one.
"""

import contextlib
import json
import re
import uuid
from collections.abc import Collection, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlens import filesystem
from lotlens.sources.literals import empty_table

MONTH = "month"

_UNPARTITIONED = ""
# Each version's partitions are retained, so storage size matters more than compression time.
_COMPRESSION = "zstd"
_MANIFEST_PATTERN = re.compile(r"(?s)(.*)/versions/(\d+)\.json")


class TableSet:
    """The latest snapshot of the tables in ``folder``. Pass a manifest path to open a specific version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        manifest_match = _MANIFEST_PATTERN.fullmatch(str(folder))
        self.folder = manifest_match[1] if manifest_match else str(folder)
        self.version = (
            int(manifest_match[2])
            if manifest_match
            else max(list_versions(spark, self.folder), default=0)
        )
        self._tables = (
            json.loads(filesystem.read_text(spark, self.pointer))
            if self.version
            else {}
        )

    @property
    def pointer(self) -> str:
        """The manifest path that pins this version, regardless of later commits."""
        return _manifest_path(self.folder, self.version)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def parts(self, name: str) -> dict[str, str]:
        """Map each month partition of a table to its data folder. An unpartitioned table has one entry."""
        if name not in self:
            raise FileNotFoundError(
                f"{self.folder} has no table {name}; run the job that builds it"
            )
        return self._tables[name]["parts"]

    def read(
        self, name: str, months: Collection[str] | None = None, located: bool = False
    ) -> DataFrame:
        """Read a table or selected months. ``located`` adds ``file`` (relative path) and ``file_row`` (row index)."""
        partitions = {
            month: data_dir
            for month, data_dir in self.parts(name).items()
            if months is None or month in months
        }
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not partitions:
            return empty_table(
                self.spark,
                (
                    schema.add("file", "string").add("file_row", "long")
                    if located
                    else schema
                ),
            )

        def read_data_dir(data_dir: str) -> DataFrame:
            base_path = f"{self.folder}/{data_dir}/{name}"
            paths = [
                f"{base_path}/{MONTH}={month}" if month else base_path
                for month in partitions
                if partitions[month] == data_dir
            ]
            df = (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
            if not located:
                return df
            relative_path = F.substring_index("_metadata.file_path", "/", -2)
            return df.withColumns(
                {"file": relative_path, "file_row": F.col("_metadata.row_index")}
            )

        return reduce(
            DataFrame.union, map(read_data_dir, sorted(set(partitions.values())))
        )

    def data_folders(self) -> set[str]:
        return {
            data_dir for name in self._tables for data_dir in self.parts(name).values()
        }


class Transaction(TableSet):
    """The next, uncommitted version. It reads its own writes, which are not yet visible to other readers."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._published = dict(self._tables)
        self._data = f"data/{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        self._own = filesystem.OwnedDirectory(spark, f"{self.folder}/{self._data}")

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace an unpartitioned table and return a scan of it."""
        rows.write.parquet(f"{self._own.path}/{name}", compression=_COMPRESSION)
        return self._record(name, rows, {_UNPARTITIONED: self._data})

    def write_months(
        self,
        name: str,
        rows: DataFrame,
        months: Collection[str] | None,
        **options: object,
    ) -> DataFrame:
        """Replace the ``months`` partitions, or all of them if None, and return a scan of the whole table.

        ``rows`` must belong to those partitions. Any of them that receives no rows is dropped.
        """
        table_path = f"{self._own.path}/{name}"
        rows.write.options(**options).parquet(
            table_path, partitionBy=MONTH, compression=_COMPRESSION
        )
        partition_specs = (
            child.partition("=")
            for child in filesystem.children(self.spark, table_path)
        )
        written = {
            month: self._data for column, _, month in partition_specs if column == MONTH
        }
        unchanged = (
            {}
            if months is None
            else {
                key: data_dir
                for key, data_dir in self.parts(name).items()
                if key not in months
            }
        )
        return self._record(name, rows, unchanged | written)

    def leave_out(self, *names: str) -> None:
        for name in names:
            self._tables.pop(name, None)

    def publish(self) -> None:
        """Commit a new version if anything changed. Raise FileExistsError if another writer committed first."""
        if self._tables == self._published:
            self.discard()
            return
        temp_manifest = f"{self._own.path}/_version.json"
        filesystem.write_text(self.spark, temp_manifest, json.dumps(self._tables))
        try:
            filesystem.rename_no_overwrite(
                self.spark, temp_manifest, _manifest_path(self.folder, self.version + 1)
            )
        except FileExistsError:
            self.discard()
            raise
        self.version += 1

    def discard(self) -> None:
        self._own.remove()

    def _record(
        self, name: str, rows: DataFrame, partitions: dict[str, str]
    ) -> DataFrame:
        self._tables[name] = {"schema": rows.schema.jsonValue(), "parts": partitions}
        return self.read(name)


@contextlib.contextmanager
def next_version(spark: SparkSession, folder: str) -> Iterator[Transaction]:
    """Yield a transaction that commits when the block exits and rolls back if it raises."""
    transaction = Transaction(spark, folder)
    try:
        yield transaction
    except BaseException:
        transaction.discard()
        raise
    transaction.publish()


def list_versions(spark: SparkSession, folder: str) -> list[int]:
    manifest_paths = (
        f"/versions/{name}" for name in filesystem.children(spark, f"{folder}/versions")
    )
    return sorted(
        int(match[2])
        for match in map(_MANIFEST_PATTERN.fullmatch, manifest_paths)
        if match
    )


def find_unreferenced_folders(
    spark: SparkSession, folder: str, keep: int = 2
) -> list[str]:
    """List data folders not used by the latest ``keep`` versions or an active writer. Nothing is deleted."""
    snapshots = [
        TableSet(spark, _manifest_path(folder, version))
        for version in list_versions(spark, folder)[-max(keep, 1) :]
    ]
    referenced = {
        data_dir for snapshot in snapshots for data_dir in snapshot.data_folders()
    }
    next_version_prefix = f"data/{snapshots[-1].version + 1 if snapshots else 0:06d}"
    data_dirs = (
        f"data/{name}" for name in filesystem.children(spark, f"{folder}/data")
    )
    return [
        f"{folder}/{data_dir}"
        for data_dir in data_dirs
        if data_dir not in referenced and data_dir < next_version_prefix
    ]


def _manifest_path(folder: str, version: int) -> str:
    return f"{folder}/versions/{version:06d}.json"
