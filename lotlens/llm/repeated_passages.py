"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A suffix array of the whole corpus would not fit on one machine. Duplicate passages have the same
anchor, so text is instead partitioned by anchor and each task builds suffix arrays over whole
groups. Anchors are counted first, and text with a unique anchor is never sorted. A group too large
for one task is salted into buckets (``share``); the first occurrence of each window in a bucket moves
on to another pass with a longer anchor, until the anchor covers the whole window. Hashes are only used
for partitioning: every match is found by comparing bytes, and there are no false negatives.

A *window* is a substring of the minimum length. Its *anchor* is the smallest hash of the shorter substrings
inside it (a minimizer; Roberts et al., 2004), so equal windows have equal anchors. A *segment*
holds consecutive windows of a document that have the same anchor. The LPF computation
follows Crochemore and Ilie (2008).

The job entry point is ``remove_repeated_passages``, at the end of the module.
"""

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotlens.llm.tasks import (
    TextChunks,
    chunk_at_whitespace,
    each_value,
    iter_text_chunks,
    is_run_start,
    batch_by_size,
    split_batches,
)
from lotlens.scale.bloom import bloom_semi_join, bloom_anti_join
from lotlens.scale.scratch import stage, stage_step

_KEY_BITS = 63

# Match kinds for a run of windows: has an earlier duplicate, has a later duplicate, or needs another pass.
HAS_EARLIER, HAS_LATER, UNSETTLED = range(3)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_BITS = 24
_MAX_RUN_LENGTH = 1024

_CHUNK_BYTES = 1 << 17
_BATCH_BYTES = 2 << 20
# Each segment counts as at least this many window lengths when sizing buckets, which also limits rows per bucket.
_MIN_SEGMENT_WINDOWS = 16
_WORD_BYTES = 2
_MAX_ID = 2**63 - 1

_DOCUMENT_KEY = ["doc", "content"]
_CHUNK_KEY = [*_DOCUMENT_KEY, "piece"]
_RUNS_SCHEMA = "doc long, content long, piece long, start long, windows long, anchor long, hits long"
_SEGMENTS_SCHEMA = "doc long, content long, start long, data binary, anchor long, share long, hits long, partial boolean, twin boolean"
_MATCHES_SCHEMA = "doc long, content long, kind int, start long, end long, data binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary, "
    "repeats_words boolean"
)


class SuffixArray:
    """Suffix array over ``texts``, concatenated with a separator after each.

    Built by generalized prefix doubling: each round ranks longer prefixes by packing as many previous
    ranks as fit in an integer. The rank arrays are retained for longest common prefix (LCP) queries.
    """

    def __init__(self, texts: Sequence[bytes]):
        lengths = np.fromiter(map(len, texts), np.int64)
        separators = np.cumsum(lengths + 1) - 1
        self.starts = separators - lengths
        size = separators[-1] + 1
        self._remaining = np.repeat(separators, lengths + 1) - np.arange(size)

        # Rank 0 is the end sentinel, one position past the last separator.
        ranks = (
            np.frombuffer(b"\0".join([*texts, b"\0"]), np.uint8).astype(np.int32) + 2
        )
        ranks[separators], ranks[size] = 1, 0
        self._ranks = {1: ranks}
        prefix_length = 1
        while prefix_length == 1 or (
            prefix_length < lengths.max() and ranks.max() < size
        ):
            rank_bits = int(ranks.max()).bit_length()
            keys = np.zeros(size, np.int64)
            for step in range(_KEY_BITS // rank_bits):
                next_ranks = ranks[step * prefix_length : size]
                keys <<= rank_bits
                keys[: len(next_ranks)] |= next_ranks
            prefix_length *= _KEY_BITS // rank_bits
            self.order = np.argsort(keys)
            ranks = self._ranks[prefix_length] = np.zeros(size + 1, np.int32)
            ranks[self.order] = np.cumsum(is_run_start(keys[self.order]))

    def longest_previous_factors(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and start of each position's longest earlier match, or 0 and -1 if under ``min_length``.

        Among the suffixes that start earlier, the longest match is one of the two nearest in suffix order.
        Matches never extend past the end of a text.
        """
        order = self.order[self._remaining[self.order] >= min_length].astype(np.int32)
        lengths = np.zeros(len(self.order), np.int64)
        sources = np.full(len(self.order), -1)
        for positions in (order, order[::-1]):
            nearest = _previous_smaller(positions)
            later = positions[nearest >= 0]
            earlier = positions[nearest[nearest >= 0]]
            lcp = self._common_prefix(later, earlier)
            is_longer = (lcp >= min_length) & (lcp > lengths[later])
            lengths[later[is_longer]], sources[later[is_longer]] = (
                lcp[is_longer],
                earlier[is_longer],
            )
        return lengths, sources

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.zeros(len(left), np.int64)
        for prefix_length, ranks in reversed(self._ranks.items()):
            matching = np.flatnonzero(ranks[left + lcp] == ranks[right + lcp])
            while len(matching):
                lcp[matching] += prefix_length
                matching = matching[
                    ranks[left[matching] + lcp[matching]]
                    == ranks[right[matching] + lcp[matching]]
                ]
        return np.minimum(lcp, self._remaining[left])


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous smaller value, or -1, by binary lifting over range minima."""
    sparse_table = [np.concatenate([[-1], values], dtype=values.dtype)]
    while (width := 1 << (len(sparse_table) - 1)) * 2 <= len(values):
        next_level = sparse_table[-1].copy()
        np.minimum(
            sparse_table[-1][width:], sparse_table[-1][:-width], out=next_level[width:]
        )
        sparse_table.append(next_level)
    positions = np.arange(len(values))
    for level, minima in reversed(list(enumerate(sparse_table))):
        positions -= (minima[positions] > values) * (1 << level)
    return positions - 1


class Runs(NamedTuple):
    """Runs of consecutive windows with the same anchor, stored as parallel arrays."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    hits: (
        np.ndarray
    )  # anchor occurrences in the run; more than one only for periodic text


class Segment(NamedTuple):
    doc: int
    content: int
    start: int
    data: bytes
    anchor: int
    share: int
    hits: int
    partial: bool  # this anchor's segments are split across multiple buckets
    twin: bool  # the source row is duplicated in the input


def compute_anchor_runs(pieces: TextChunks, width: int, anchor_bytes: int) -> Runs:
    """Group all windows of ``width`` bytes into runs by anchor, using anchors of length ``anchor_bytes``."""
    data = np.frombuffer(pieces.data, np.uint8).astype(np.uint64) + 1
    hashes = _sliding_window_reduce(
        data * _HASH_MULTIPLIER,
        anchor_bytes,
        lambda a, b, length: a * pow(_HASH_MULTIPLIER, length, 1 << 64) + b,
    )
    packed_hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_window_reduce(
        packed_hashes, width - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
    )

    chunk_starts = pieces.starts
    chunk_stops = pieces.starts + pieces.lengths - width + 1
    is_boundary = is_run_start(minimizers)
    is_boundary[chunk_starts], is_boundary[chunk_stops[:-1]] = True, True
    starts = np.flatnonzero(is_boundary)
    window_counts = np.diff(starts, append=len(minimizers))
    chunk_ids = np.searchsorted(chunk_starts, starts, "right") - 1
    in_bounds = starts < chunk_stops[chunk_ids]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    chunk_ids = chunk_ids[in_bounds]
    anchors = hashes[minimizers[starts] & ((1 << _POSITION_BITS) - 1)].view(np.int64)

    run_starts = np.flatnonzero(
        is_run_start(chunk_ids, anchors, starts // _MAX_RUN_LENGTH)
    )
    return Runs(
        pieces.rows[chunk_ids[run_starts]],
        starts[run_starts] + (pieces.offsets - chunk_starts)[chunk_ids[run_starts]],
        np.add.reduceat(window_counts, run_starts),
        anchors[run_starts],
        np.diff(run_starts, append=len(starts)),
    )


def find_matches(
    segments: Iterable[Segment], width: int
) -> Iterator[tuple[Segment, int, int, int]]:
    """Compare segments and yield the segment, match kind and byte range of each duplicate or unresolved run."""
    first_seen: dict[bytes, Segment] = {}
    duplicates = set()
    for segment in sorted(segments):
        if first_seen.setdefault(segment.data, segment) is not segment:
            yield segment, HAS_EARLIER, 0, len(segment.data)
        if first_seen[segment.data] is not segment or segment.twin:
            duplicates.add(segment.data)
    yield from ((first_seen[data], HAS_LATER, 0, len(data)) for data in duplicates)

    anchor_counts = Counter()
    for segment in first_seen.values():
        anchor_counts[segment.anchor] += segment.hits
    for segment in first_seen.values():
        if anchor_counts[segment.anchor] == 1 and segment.partial:
            yield segment, UNSETTLED, 0, len(segment.data)
    if candidates := [
        segment for segment in first_seen.values() if anchor_counts[segment.anchor] > 1
    ]:
        yield from _factorize_segments(candidates, width)


def _factorize_segments(
    segments: list[Segment], width: int
) -> Iterator[tuple[Segment, int, int, int]]:
    """Find matches with a suffix array. Segments must be in corpus order so lower offsets mean earlier occurrences."""
    suffix_array = SuffixArray([segment.data for segment in segments])
    lengths, sources = suffix_array.longest_previous_factors(width)
    masks = np.zeros((3, len(lengths)), bool)
    masks[HAS_EARLIER] = lengths > 0
    # A window's second occurrence can only match its first, so every first occurrence appears in sources.
    masks[HAS_LATER, sources[lengths > 0]] = True
    for segment, start in zip(segments, suffix_array.starts):
        masks[UNSETTLED, start : start + len(segment.data) - width + 1] = (
            segment.partial
        )
    masks[[HAS_LATER, UNSETTLED]] &= lengths == 0

    for kind, mask in enumerate(masks):
        starts, stops = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        segment_ids = np.searchsorted(suffix_array.starts, starts, "right") - 1
        starts = starts - suffix_array.starts[segment_ids]
        ends = stops - suffix_array.starts[segment_ids] + width - 1
        for segment_id, start, end in zip(
            segment_ids.tolist(), starts.tolist(), ends.tolist()
        ):
            yield segments[segment_id], kind, start, end


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each window of ``width`` values by combining windows of doubling length; the last two may overlap."""
    length = 1
    while length < width:
        step = min(length, width - length)
        values = combine(values[:-step], values[step:], length)
        length = length + step
    return values


def remove_repeats(
    docs_df: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    share_bytes: int = 1 << 20,
    min_words: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings; return each row's ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    earlier: in the same document, including overlaps, or in one with a smaller ID. If ``keep_first`` is
    false, all occurrences are removed. Substrings are matched on the original input and never cross documents.
    Removed spans are maximal, have an exclusive ``end``, and may split a character. ``share_bytes`` is the
    approximate limit on text per suffix array; it does not affect the result.

    A passage of many short words can still fall below ``min_bytes``. If ``min_words`` is set, the same
    search also runs over a two-byte hash of each word, and ``repeats_words`` flags repeated n-grams of that length.
    This removes nothing. It has no false negatives, but one in 20,000 repeats that are a word short is also flagged.

    Null text is treated as empty, long text is not truncated, and null IDs sort last. Rows with the same ID and
    text get the same result: with ``keep_first`` they count as one document, otherwise as duplicates of each other.
    Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1 or (min_words is not None and min_words < 1):
        raise ValueError("min_bytes and min_words must be positive.")
    doc_id = F.col("doc_id").cast("long")
    texts = docs_df.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("content"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    is_duplicate = F.col("kind").isin(
        [HAS_EARLIER] if keep_first else [HAS_EARLIER, HAS_LATER]
    )

    def find_docs_with_repeated_ngrams() -> DataFrame:
        matches_df = _find_all_matches(
            stage(_encode_word_hashes(texts)), min_words * _WORD_BYTES, share_bytes // 4
        )
        return matches_df.where(is_duplicate).select(_DOCUMENT_KEY).distinct()

    flagged_df = (
        stage_step(docs_df.sparkSession, find_docs_with_repeated_ngrams)
        if min_words
        else texts.select(_DOCUMENT_KEY).limit(0)
    )
    duplicates_df = _find_all_matches(texts, min_bytes, share_bytes).where(is_duplicate)
    spans_df = duplicates_df.select(
        *_DOCUMENT_KEY, F.struct("start", "end").alias("span")
    )
    repeats_df = spans_df.unionByName(flagged_df, allowMissingColumns=True)
    doc_repeats_df = repeats_df.groupBy(_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans"),
        F.bool_or(F.col("span").isNull()).alias("flagged"),
    )
    # A join key other than the grouping columns forces a separate shuffle, which Spark needs to handle duplicate-row skew.
    doc_repeats_df = doc_repeats_df.select(
        F.struct(*_DOCUMENT_KEY).alias("marked"), "spans", "flagged"
    )
    affected_df = bloom_semi_join(texts, repeats_df, "content").join(
        doc_repeats_df, F.struct(*_DOCUMENT_KEY) == F.col("marked"), "left"
    )
    all_texts_df = affected_df.unionByName(
        bloom_anti_join(texts, repeats_df, "content"), allowMissingColumns=True
    )
    cleaned_df = _flat_map_rows(
        all_texts_df.select("doc_id", "data", "spans", "flagged"),
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return cleaned_df if min_words else cleaned_df.drop("repeats_words")


def _encode_word_hashes(texts: DataFrame) -> DataFrame:
    def hash_words(doc: int, content_hash: int, data: bytes) -> Iterator[tuple]:
        words = chain.from_iterable(map(bytes.split, chunk_at_whitespace(data)))
        yield doc, content_hash, np.fromiter(map(zlib.crc32, words), np.uint32).astype(
            f"<u{_WORD_BYTES}"
        ).tobytes()

    return _flat_map_rows(
        texts.select(*_DOCUMENT_KEY, "data"),
        hash_words,
        "doc long, content long, data binary",
    )


def _find_all_matches(texts: DataFrame, width: int, share_bytes: int) -> DataFrame:
    """Find matches in passes, with anchors covering a quarter, three quarters, and then all of the window."""
    pieces = texts.where(F.length("data") >= width).select(
        *_DOCUMENT_KEY, F.lit(0).cast("long").alias("piece"), "data"
    )
    # First-pass pieces are whole texts; keying on their constant offset would only prevent partitioning reuse.
    key, pass_results = _DOCUMENT_KEY, []
    for pass_index in count():
        anchor_bytes = min(max(width * (2 * pass_index + 1) // 4, 1), width)
        # With full-window anchors, each bucket leaves one occurrence. Growing buckets ensure termination despite hash collisions.
        bucket_bytes = share_bytes << max(pass_index - 2, 0)
        pass_results.append(
            stage_step(
                texts.sparkSession,
                partial(
                    _run_search_pass, pieces, key, width, anchor_bytes, bucket_bytes
                ),
            )
        )
        unresolved_df = pass_results[-1].where(F.col("kind") == UNSETTLED)
        if unresolved_df.isEmpty():
            return reduce(DataFrame.union, pass_results)
        key = _CHUNK_KEY
        pieces = unresolved_df.select(
            *_DOCUMENT_KEY, F.col("start").alias("piece"), "data"
        )


def _run_search_pass(
    pieces: DataFrame, key: list[str], width: int, anchor_bytes: int, share_bytes: int
) -> DataFrame:
    return _compared(
        _find_candidate_segments(pieces, key, width, anchor_bytes, share_bytes), width
    )


def _find_candidate_segments(
    pieces: DataFrame, key: list[str], width: int, anchor_bytes: int, share_bytes: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once. A ``piece`` is identified by its offset in the document."""

    def find_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in iter_text_chunks(
                each_value(batch["data"]), width, _CHUNK_BYTES
            ):
                rows, *run_columns = compute_anchor_runs(chunks, width, anchor_bytes)
                column_names = [*_CHUNK_KEY, "start", "windows", "anchor", "hits"]
                yield pa.record_batch(
                    [*batch.select(_CHUNK_KEY).take(rows).columns, *run_columns],
                    column_names,
                )

    def extract_segments(
        doc: int,
        content_hash: int,
        offset: int,
        data: bytes,
        is_duplicate: bool,
        runs: list,
    ) -> Iterator[tuple]:
        for run in runs:
            start, num_windows, *metadata = run.values()
            yield doc, content_hash, offset + start, data[
                start : start + num_windows + width - 1
            ], *metadata, is_duplicate

    runs_df = stage(pieces.mapInArrow(find_anchors, _RUNS_SCHEMA))
    estimated_bytes = F.greatest(
        F.col("windows") + width, F.lit(_MIN_SEGMENT_WINDOWS * width)
    )
    num_buckets = F.ceil(F.sum(estimated_bytes) / share_bytes).alias("shares")
    anchor_stats_df = runs_df.groupBy(F.col("anchor").alias("counted")).agg(
        num_buckets, F.sum("hits").alias("places")
    )
    # Null-safe equality forces a separate shuffle on each side, which Spark needs to split a skewed key.
    repeated_runs_df = runs_df.join(
        anchor_stats_df.where(F.col("places") > 1),
        F.col("anchor").eqNullSafe(F.col("counted")),
    )
    salt = F.pmod(F.xxhash64(*_CHUNK_KEY, "start"), "shares").alias("share")
    run_struct = F.struct(
        "start",
        "windows",
        "anchor",
        salt,
        "hits",
        (F.col("shares") > 1).alias("partial"),
    )
    candidates_df = stage(
        repeated_runs_df.groupBy(key).agg(F.collect_set(run_struct).alias("wanted"))
    )
    dedup_aggs = [
        F.any_value(name).alias(name) for name in ("piece", "data") if name not in key
    ]
    deduped_df = (
        bloom_semi_join(pieces, candidates_df, "content")
        .groupBy(key)
        .agg(*dedup_aggs, (F.count("*") > 1).alias("twin"))
    )
    return _flat_map_rows(
        deduped_df.join(candidates_df, key), extract_segments, _SEGMENTS_SCHEMA
    )


def _compared(segments_df: DataFrame, width: int) -> DataFrame:
    """Find matches in every bucket. Each task streams its buckets, batching small ones into one suffix array."""
    schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

    def compare_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = map(
            Segment._make,
            chain.from_iterable(
                map(_batch_to_tuples, split_batches(batches, _BATCH_BYTES))
            ),
        )
        groups = (
            list(group)
            for _, group in groupby(
                segments, lambda segment: (segment.anchor, segment.share)
            )
        )
        for group_batch in batch_by_size(
            groups,
            lambda group: sum(len(segment.data) for segment in group),
            _CHUNK_BYTES,
        ):
            matches = [
                (
                    seg.doc,
                    seg.content,
                    kind,
                    seg.start + start,
                    seg.start + end,
                    seg.data[start:end] * (kind == UNSETTLED),
                )
                for seg, kind, start, end in find_matches(
                    chain.from_iterable(group_batch), width
                )
            ]
            yield _tuples_to_batch(matches, schema)

    partitioned_df = segments_df.repartition("anchor", "share").sortWithinPartitions(
        "anchor", "share"
    )
    return partitioned_df.mapInArrow(compare_segments, _MATCHES_SCHEMA)


def _remove_spans(
    doc_id: int | None, data: bytes, spans: list[dict] | None, flagged: bool | None
) -> Iterator[tuple]:
    merged = []
    for span in spans or []:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    boundaries = [
        0,
        *(offset for span in merged for offset in span.values()),
        len(data),
    ]
    cleaned_data = b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    yield doc_id, len(data), len(data) - len(cleaned_data), merged, cleaned_data, bool(
        flagged
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over rows in Python, where slicing is cheap; Spark would copy the whole text for each slice."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def flat_map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            yield _tuples_to_batch(
                [result for row in _batch_to_tuples(batch) for result in func(*row)],
                schema,
            )

    return df.mapInArrow(flat_map_batches, schema_ddl)


def _batch_to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _tuples_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def remove_repeated_passages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_bytes: int = 400,
    keep_first: bool = False,
    min_words: int | None = 51,
) -> DataFrame:
    """Remove duplicate passages and return each document's counts, removed spans and remaining text.

    In ``text``, a character split by a span is replaced with U+FFFD. ``repeats_words`` flags documents with
    a repeated passage of ``min_words``, even one with too few bytes to be removed; None skips that second search.
    If ``out_dir`` is set, write the removed ``spans`` and the ``kept`` bytes to a new ``passages`` subdirectory.
    """
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned_df = remove_repeats(docs_df, min_bytes, keep_first, min_words=min_words)
    if out_dir:
        cleaned_df.write.parquet(f"{out_dir}/passages")
        cleaned_df = spark.read.parquet(f"{out_dir}/passages")
    return cleaned_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
        "spans",
        *(["repeats_words"] if min_words else []),
    )
