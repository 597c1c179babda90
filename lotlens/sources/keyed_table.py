"""Upserts on plain Parquet, with a cost proportional to the size of the change rather than the table."""

import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlens import filesystem
from lotlens.scale.joins import lookup
from lotlens.scale.ordering import first_per_key

_VERSION_DIR_PATTERN = re.compile(r"(\d+)-(changes|merged|snapshot)")

# Rows are sorted by a hash of the first key column and stored in small pages to allow page skipping. A Bloom
# filter prunes whole row groups, with a false positive rate low enough for lookups of thousands of new keys.
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 1000,
    "parquet.bloom.filter.enabled#_hash": True,
    "parquet.bloom.filter.fpp#_hash": 1e-6,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#_hash": 10,
    "parquet.bloom.filter.max.bytes": 8 << 20,
}
_MAX_HASH_RANGES = 128
_MAX_LOOKUP_KEYS = 10_000

# The full table is rewritten only once the changes reach this fraction of its size.
_SNAPSHOT_RATIO = 0.25


class KeyedTable:
    """A merge-on-read table of versioned change sets, from which readers get the latest row per key.

    A version is visible only once Spark has finished writing it, and rewriting it overwrites it, so
    writes are atomic and retries are idempotent. After ``compact_after`` change sets, they are compacted
    into one, or merged with the base table into a snapshot if they have grown large. Superseded folders
    are no longer read; those written by this instance are deleted at the next compaction, when their
    readers have long finished.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 20,
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = keys
        self._compact_after = compact_after
        self._schema: StructType | None = None
        self._own_parts: dict[str, filesystem.OwnedDirectory] = {}

    def latest_version(self) -> int | None:
        parts = self._live_parts()
        return _version(parts[-1]) if parts else None

    def read(
        self, through: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or the table as of version ``through``.

        ``among`` must contain the first key column, may contain others, and is evaluated twice. The result
        is semi-joined with it, and only matching pages are scanned unless it has too many keys to push down.
        """
        parts = self._live_parts(through)
        if not parts:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return self._newest_rows(parts, among)

    def upsert(
        self, updates: DataFrame, version: int, deleted: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``updates`` (one row per key), delete the keys in ``deleted``, and return a scan of ``updates``."""
        changes = updates.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        new_part = self._write(changes, version, "changes")
        live_parts = self._live_parts(version)
        if len(live_parts) > self._compact_after:
            self._compact(live_parts, version)
            for stale_part in [
                part
                for part in self._own_parts
                if _version(part) < version and part not in live_parts
            ]:
                self._own_parts.pop(stale_part).remove()
        return self._newest_rows([new_part])

    def _compact(self, live_parts: Sequence[str], version: int) -> None:
        base_bytes, *change_bytes = (
            filesystem.size(self.spark, f"{self.path}/{part}") for part in live_parts
        )
        if sum(change_bytes) >= base_bytes * _SNAPSHOT_RATIO:
            kind = "snapshot"
            compacted = self._newest_rows(live_parts).withColumn(
                "_deleted", F.lit(False)
            )
        elif len(live_parts) > 2:
            kind = "merged"
            compacted = first_per_key(
                self._scan(live_parts[1:]), self.keys, [F.desc("_version")]
            )
        else:
            return
        self._write(
            compacted.repartitionByRange(self._hash(), *self.keys), version, kind
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> str:
        versioned = df.withColumns(
            {"_version": F.lit(version).cast("long"), "_hash": self._hash()}
        )
        part = f"{version:012d}-{kind}"
        folder = f"{self.path}/{part}"
        if not filesystem.exists(self.spark, folder):
            self._own_parts[part] = filesystem.OwnedDirectory(self.spark, folder)
        versioned.sortWithinPartitions("_hash").write.options(
            **_PARQUET_OPTIONS
        ).parquet(folder, mode="overwrite")
        self._schema = versioned.schema
        return part

    def _hash(self) -> Column:
        return F.xxhash64(self.keys[0])

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.load(
            [f"{self.path}/{part}" for part in parts], "parquet", self._schema
        )

    def _newest_rows(
        self, parts: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, sorting only the changes and anti-joining the usually larger base part."""
        hash_filter = (
            None
            if among is None
            else _hash_pushdown_filter(among.select(self._hash()).distinct())
        )

        def scan_matching(selected_parts: Sequence[str]) -> DataFrame:
            if among is None:
                return self._scan(selected_parts)
            return lookup(
                self._scan(selected_parts).filter(hash_filter),
                among,
                among.columns,
                "left_semi",
            )

        df = scan_matching(parts[:1])
        if len(parts) > 1:
            changes = scan_matching(parts[1:])
            unchanged = lookup(df, changes.select(*self.keys), self.keys, "left_anti")
            df = unchanged.unionByName(
                first_per_key(changes, self.keys, [F.desc("_version")])
            )
        return df.filter(~F.col("_deleted")).drop("_version", "_deleted", "_hash")

    def _live_parts(self, through: int | None = None) -> list[str]:
        """List the base (latest snapshot or first part), then the latest merged change set and any later changes."""
        parts = [
            name
            for name in filesystem.list_complete_datasets(self.spark, self.path)
            if _VERSION_DIR_PATTERN.fullmatch(name)
            and (through is None or _version(name) <= through)
        ]
        since_snapshot = _parts_since_last(parts, "snapshot")
        return since_snapshot[:1] + _parts_since_last(since_snapshot[1:], "merged")


def _parts_since_last(parts: list[str], kind: str) -> list[str]:
    return parts[
        max(
            (index for index, name in enumerate(parts) if name.endswith(kind)),
            default=0,
        ) :
    ]


def _hash_pushdown_filter(hashes: DataFrame) -> Column:
    """Build a pushdown predicate that matches all ``hashes``.

    Parquet prunes row groups by an IN list but pages only by ranges, so the predicate has both. The ranges
    exclude the widest gaps. Falls back to a full scan if there are too many hashes to push down.
    """
    sorted_hashes = sorted(hashes.limit(_MAX_LOOKUP_KEYS + 1).toArrow()[0].to_pylist())
    if not 0 < len(sorted_hashes) <= _MAX_LOOKUP_KEYS:
        return F.lit(bool(sorted_hashes))
    widest_gaps = sorted(pairwise(sorted_hashes), key=lambda gap: gap[0] - gap[1])[
        : _MAX_HASH_RANGES - 1
    ]
    bounds = sorted(
        [
            sorted_hashes[0],
            *(bound for gap in widest_gaps for bound in gap),
            sorted_hashes[-1],
        ]
    )
    ranges_sql = " OR ".join(
        f"_hash >= {low}L AND _hash <= {high}L"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(
        f"({ranges_sql}) AND _hash IN ({', '.join(f'{value}L' for value in sorted_hashes)})"
    )


def _version(part: str) -> int:
    return int(_VERSION_DIR_PATTERN.fullmatch(part)[1])
