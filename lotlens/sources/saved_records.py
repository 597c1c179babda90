"""Extraction of records from saved JSON files, parsing large files in chunks.

Spark splits the arrays of a large file into chunks of consecutive objects and replaces each chunk with a
small placeholder object. What remains is the file's skeleton. The file is valid if and only if the skeleton
and all chunks are. The skeleton's records identify which chunks hold the file's records, and in which order.
"""

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.scale.batches import BATCH_BYTES
from lotlens.scale.evaluation import evaluate_once
from lotlens.scale.ordering import with_sequence_numbers
from lotlens.scale.scratch import stage

Reader = Callable[[DataFrame], DataFrame]

WHOLE_FILE_BYTES = BATCH_BYTES
MAX_CHUNK_OBJECTS = 100
# Chunking stops at an array element nested deeper than this; the rest of the file stays in the skeleton.
MAX_CHUNK_DEPTH = 32

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_OBJECT_PATTERN = reduce(
    lambda inner, _: rf'\{{(?:[^"{{}}]++|{_STRING_PATTERN}|{inner})*+\}}',
    range(MAX_CHUNK_DEPTH),
    "(?!)",
)
_CHUNK_PATTERN = rf"[\[,]\s*+{_OBJECT_PATTERN}(?:\s*+,\s*+{_OBJECT_PATTERN}){{0,{MAX_CHUNK_OBJECTS - 1}}}+"
_BETWEEN_CHUNKS_PATTERN = rf'(?:[^"\[,]++|{_STRING_PATTERN}|[\[,](?!\s*+\{{))++'

_CHUNK_MARKER = uuid.uuid4().hex


def explode_records(
    files: DataFrame, reader: Reader, field_path: str, divisible: Column | bool = True
) -> DataFrame:
    """Return one row per record, replacing the file's ``body`` with ``record`` and its zero-based index ``place``.

    ``reader`` adds ``records``: a struct per element of one array in ``body``, or null if the body is invalid.
    Its choice of array must not depend on array lengths. ``field_path`` is the dotted path, within that
    struct, of any field parsed as a string. Files that are not ``divisible`` are parsed without chunking.
    """
    needs_chunking = (
        (F.octet_length("body") > WHOLE_FILE_BYTES) & divisible
    ).eqNullSafe(True)

    def read_whole(df: DataFrame) -> DataFrame:
        return reader(df).select(
            *files.drop("body").columns,
            F.posexplode("records").alias("place", "record"),
        )

    if files.filter(needs_chunking).isEmpty():
        return read_whole(files)
    return read_whole(files.filter(~needs_chunking)).union(
        _read_in_chunks(files.filter(needs_chunking), reader, field_path)
    )


def _read_in_chunks(files: DataFrame, reader: Reader, field_path: str) -> DataFrame:
    passthrough_columns = files.drop("body").columns
    chunk_keys = ["_file", "_run"]
    files_with_id = files.withColumn("_file", F.monotonically_increasing_id())
    chunks = stage(
        files_with_id.select(
            *passthrough_columns,
            "_file",
            F.inline(_split_into_chunks(field_path.rpartition(".")[2])),
        )
    )
    records = reader(chunks).select(
        *passthrough_columns,
        *chunk_keys,
        F.posexplode_outer("records").alias("place", "record"),
    )
    # Treat each skeleton record as a single-record chunk with a negative ID.
    staged = stage(records.withColumn("_run", F.coalesce("_run", -1 - F.col("place"))))

    in_skeleton = F.col("_run") < 0
    invalid_files = staged.filter(F.col("place").isNull()).select("_file")
    chunk_id = F.regexp_extract(
        f"record.{field_path}", rf"\A{_CHUNK_MARKER}(\d+)", 1
    ).try_cast("int")
    skeleton = staged.filter(in_skeleton).select(
        "_file", F.coalesce(chunk_id, "_run").alias("_run"), "place"
    )
    chunk_sizes = stage(
        skeleton.join(invalid_files, "_file", "left_anti").join(
            staged.groupBy(*chunk_keys).count(), chunk_keys
        )
    )
    end_offsets = with_sequence_numbers(
        chunk_sizes, ["_file"], ["place"], "_run_no", sums={"_through": "count"}
    )
    start_offsets = end_offsets.select(
        *chunk_keys, (F.col("_through") - F.col("count")).alias("_before")
    )
    position = F.col("_before") + F.when(in_skeleton, 0).otherwise(F.col("place"))
    return staged.join(start_offsets, chunk_keys).select(
        *passthrough_columns, position.cast("int").alias("place"), "record"
    )


def _split_into_chunks(key: str) -> Column:
    """Return (``_run``, ``body``) structs: the skeleton with a null chunk ID, then each chunk as a JSON array."""

    def build_skeleton_and_chunks(segments: Column) -> Column:
        def extract_chunk(segment: Column, index: Column) -> Column:
            # The last segment is the unsplittable remainder, even if it starts like a chunk.
            is_chunk = segment.rlike(r"\A[\[,]\s*+\{") & (index < F.size(segments) - 1)
            placeholder = F.format_string(
                f'%s{{"{key}":"{_CHUNK_MARKER}%d"}}', F.left(segment, F.lit(1)), index
            )
            json_array = F.concat(F.lit("["), F.substr(segment, F.lit(2)), F.lit("]"))
            chunk = F.when(
                is_chunk, F.struct(index.alias("_run"), json_array.alias("body"))
            )
            return F.struct(
                F.when(is_chunk, placeholder).otherwise(segment).alias("left"),
                chunk.alias("cut"),
            )

        def assemble_parts(pairs: Column) -> Column:
            skeleton = F.struct(
                F.lit(None).cast("int").alias("_run"),
                F.array_join(pairs["left"], "").alias("body"),
            )
            return F.concat(F.array(skeleton), F.array_compact(pairs["cut"]))

        return evaluate_once(F.transform(segments, extract_chunk), assemble_parts)

    return evaluate_once(
        F.regexp_extract_all(
            "body", F.lit(f"(?s){_CHUNK_PATTERN}|{_BETWEEN_CHUNKS_PATTERN}|.+"), 0
        ),
        build_skeleton_and_chunks,
    )
