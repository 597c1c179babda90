"""Parallel parsing of CSV text into records and cells, with support for line breaks in quoted cells.

Spark's CSV reader assigns a multiline file to a single task. This module instead reads it as plain text
lines, split into byte ranges. The first pass computes each range's quote state transition: whether it ends
inside a quoted cell and how many records it starts, for both possible start states (outside or inside
quotes). A prefix scan over the transitions resolves each range's actual start state. The second pass
assembles lines into records locally, so only the fragments of the few records that cross a range or batch
boundary are shuffled.

Cells are parsed as in Python's ``csv`` module: a quote that does not open its cell is a literal character.
Lines end in LF or CRLF, and blank lines are skipped.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.scale.scratch import stage
from lotlens.session import with_settings

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_BLANK = ("", "\r")
_CELL = r'(?:"[^"]*+"?+)*+[^,\n]*+'
_CLOSED_CELL = r'(?:"[^"]*+")*+(?!")[^,]*+'
_QUOTED_AND_REST = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_TRANSITIONS_SCHEMA = (
    "path string, start long, ends_inside array<boolean>, records array<long>"
)
_FRAGMENTS_SCHEMA = "path string, record_no long, row_no long, start long, part long, whole boolean, text string"

Range = tuple[str, int]


def read_file_records(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Return ``path`` (a URI), ``record_no``, ``row_no`` and ``cells`` for each record in a file or folder.

    Each file's header has ``record_no`` 0. ``row_no`` numbers the data records across all files from 0, in
    path order. The result is staged. ``options`` are passed to Spark's text reader.
    """
    # Both passes must use the same byte ranges, even if executors are added or removed between them.
    min_partitions = spark.conf.get(
        _MIN_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    line = F.col("line")
    lines = (
        with_settings(spark, {_MIN_PARTITIONS_SETTING: min_partitions})
        .read.text(path, lineSep="\n", **options)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.make_valid_utf8("value").alias("line"),
        )
    )
    flagged_lines = lines.withColumns(
        {
            "opens": line.contains('"') & _ends_inside_quotes(line),
            "stays": ~line.contains('"')
            | _ends_inside_quotes(F.concat(F.lit('"'), line)),
            "blank": line.isin(*_BLANK),
        }
    )
    # Safe to collect: one row per byte range, and the driver already holds every range to schedule the scan.
    transitions = (
        flagged_lines.drop("line")
        .mapInArrow(_compute_range_transitions, _TRANSITIONS_SCHEMA)
        .collect()
    )
    start_states = spark.sparkContext.broadcast(
        dict(_resolve_range_start_states(transitions))
    )
    fragments = flagged_lines.mapInArrow(
        lambda batches: _build_record_fragments(batches, start_states.value),
        _FRAGMENTS_SCHEMA,
    )

    is_complete = F.col("whole")
    record_keys = ["path", "record_no", "row_no"]
    parsed_columns = {
        "cells": F.when(is_complete, _split_cells(F.col("text"))),
        "text": F.when(~is_complete, F.col("text")),
    }
    staged = stage(fragments.withColumns(parsed_columns), spark)
    start_states.destroy()
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "part", "text")))["text"], "\n"
    )
    reassembled = (
        staged.filter(~is_complete).groupBy(*record_keys).agg(_split_cells(record_text))
    )
    return staged.filter(is_complete).select(*record_keys, "cells").union(reassembled)


def parse_body_records(files: DataFrame) -> DataFrame:
    """Parse each file's CSV ``body`` column into one row per record, with ``path``, ``record_no`` and ``cells``."""
    raw_records = F.regexp_extract_all(
        F.ltrim("body", F.lit(_BYTE_ORDER_MARK)), F.lit(f"(?:{_CELL},)*+{_CELL}"), 0
    )
    records = F.posexplode(
        F.filter(raw_records, lambda text: ~text.isin(*_BLANK))
    ).alias("record_no", "text")
    return files.select("path", records).select(
        "path", "record_no", _split_cells(F.col("text")).alias("cells")
    )


def _ends_inside_quotes(line: Column) -> Column:
    return ~line.rlike(rf"\A(?:{_CLOSED_CELL},)*+{_CLOSED_CELL}\z")


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        quoted, rest = (
            F.regexp_extract(cell, _QUOTED_AND_REST, group) for group in (1, 2)
        )
        return F.when(
            cell.startswith('"'),
            F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest),
        ).otherwise(cell)

    comma_prefixed = F.concat(F.lit(","), F.rtrim(record, F.lit("\r")))
    return F.transform(
        F.regexp_extract_all(comma_prefixed, F.lit(f",({_CELL})"), 1), unquote
    )


def _group_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Range, Iterator[pa.RecordBatch]]]:
    """Group lines by byte range, relying on a task reading each range in order."""

    def slice_batches() -> Iterator[tuple[Range, pa.RecordBatch]]:
        for batch in filter(len, batches):
            range_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("path", "start")
                )
            )
            for first, end in pairwise(
                [0, *np.flatnonzero(range_changed) + 1, len(batch)]
            ):
                yield (
                    batch["path"][first].as_py(),
                    batch["start"][first].as_py(),
                ), batch[first:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(slice_batches(), itemgetter(0))
    )


def _track_quote_state(
    lines: pa.RecordBatch, in_quotes: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-quotes state before each line and after the last, and a mask of lines that start a record.

    Each line preserves the state, toggles it, or resets it to a value independent of the previous state.
    """
    opens_quote, stays_quoted, is_blank = (
        np.asarray(lines[name]) for name in ("opens", "stays", "blank")
    )
    toggles = np.cumsum(np.append(False, opens_quote & ~stays_quoted))
    last_reset = np.maximum.accumulate(
        np.arange(len(toggles)) * np.append(True, opens_quote == stays_quoted)
    )
    states = (
        np.append(in_quotes, opens_quote)[last_reset] + toggles - toggles[last_reset]
    ) % 2 == 1
    return states, ~states[:-1] & ~is_blank


def _compute_range_transitions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (path, start), range_batches in _group_by_range(batches):
        in_quotes, record_counts = [False, True], [0, 0]
        for lines in range_batches:
            for case in range(2):
                states, starts_record = _track_quote_state(lines, in_quotes[case])
                in_quotes[case], record_counts[case] = bool(states[-1]), record_counts[
                    case
                ] + int(starts_record.sum())
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "path": path,
                    "start": start,
                    "ends_inside": in_quotes,
                    "records": record_counts,
                }
            ]
        )


def _resolve_range_start_states(
    transitions: Iterable[tuple],
) -> Iterator[tuple[Range, tuple[bool, int, int]]]:
    """Yield each range's initial quote state, record offset in its file, and row offset from preceding files."""
    row_offset = 0
    for _, ranges in groupby(sorted(transitions), itemgetter(0)):
        in_quotes, record_offset = False, 0
        for path, start, ends_inside, record_counts in ranges:
            yield (path, start), (in_quotes, record_offset, row_offset)
            in_quotes, record_offset = (
                ends_inside[in_quotes],
                record_offset + record_counts[in_quotes],
            )
        row_offset += max(record_offset - 1, 0)


def _build_record_fragments(
    batches: Iterable[pa.RecordBatch], start_states: dict
) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's lines into one fragment per batch."""
    for (path, start), range_batches in _group_by_range(batches):
        in_quotes, record_offset, row_offset = start_states[path, start]
        for batch_index, lines in enumerate(range_batches):
            states, starts_record = _track_quote_state(lines, in_quotes)
            line_indices = np.flatnonzero(starts_record | states[:-1])
            record_numbers, first_indices = np.unique(
                record_offset - 1 + np.cumsum(starts_record)[line_indices],
                return_index=True,
            )
            offsets = np.append(first_indices, len(line_indices)).astype(np.int32)
            fragments = {
                "path": pa.repeat(path, len(record_numbers)),
                "record_no": record_numbers,
                "row_no": row_offset + record_numbers - 1,
                "start": pa.repeat(start, len(record_numbers)),
                "part": pa.repeat(batch_index, len(record_numbers)),
                "whole": starts_record[line_indices[first_indices]]
                & ~states[line_indices[offsets[1:] - 1] + 1],
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, lines["line"].take(line_indices)),
                    "\n",
                ),
            }
            yield pa.record_batch(fragments)
            in_quotes = states[-1]
            record_offset = record_offset + starts_record.sum()
