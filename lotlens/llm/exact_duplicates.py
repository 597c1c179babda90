"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Texts are split at content-defined boundaries. The chunks are deduplicated by content, which is the
only step that shuffles text, and assigned short IDs that are verified to be collision-free. Each
document is then represented by its recipe, the ordered list of its chunk IDs, at about 1% of its
size. Equal recipes guarantee equal texts; the match is not probabilistic.

The job entry point is ``find_exact_duplicates``, at the end of the module.
"""

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.documents import WHITE_SPACE, filter_kept_rows, row_key
from lotlens.scale.scratch import stage

# DuckDB SQL equivalent of ``find_exact_duplicates``, assuming unique IDs.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER copies AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size,
       row_number() OVER copies = 1 AS kept,
       sha256(squeezed) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed FROM documents)
WINDOW copies AS (PARTITION BY squeezed ORDER BY length(coalesce(text, '')) DESC, doc_id NULLS LAST)
"""

_ID_BYTES = 8
_DIGEST_BYTES = 32
_ONE_CHARACTER_PER_BYTE = "ISO-8859-1"


@dataclass(frozen=True)
class ContentDefinedChunker:
    """Splits text after each run of ``window`` bytes in which the hash of the n-th byte has its n-th bit set.

    About one position in ``2 ** window`` matches, regardless of earlier content, so an insertion shifts only
    nearby boundaries. The search starts ``min_bytes`` into the chunk; no chunk exceeds ``max_bytes``.
    """

    min_bytes: int = 512
    max_bytes: int = 8192
    window: int = 9

    def chunks(self, text: Column) -> Column:
        """Split the text's UTF-8 bytes into an array of chunks. Empty text yields an empty array."""
        boundary = "".join(map(_hash_bit_byte_class, range(self.window)))
        pattern = f"(?s).{{{self.min_bytes},{self.max_bytes - self.window}}}?{boundary}|.{{1,{self.max_bytes}}}"
        matches = F.regexp_extract_all(
            F.decode(text.cast("binary"), _ONE_CHARACTER_PER_BYTE), F.lit(pattern), 0
        )
        return F.transform(
            matches, lambda chunk: F.encode(chunk, _ONE_CHARACTER_PER_BYTE)
        )


def exact_duplicate_groups(
    docs: DataFrame,
    chunker: ContentDefinedChunker = ContentDefinedChunker(),
    id_bytes: int = _ID_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs``.

    Texts are compared and hashed with ASCII whitespace removed, so null, empty and blank texts form
    one group. Long texts are never truncated. Each group keeps the row with the most code points,
    breaking ties by smallest ID, nulls last. Exactly one row is ``kept`` even if rows are identical.
    Other columns are ignored, and empty input yields empty output.
    Chunk IDs are ``id_bytes`` bytes long, and are widened if needed to avoid collisions in the corpus.
    """
    return _compute_dedup_decisions(docs, chunker, id_bytes).drop("row_key")


def drop_exact_duplicates(
    docs: DataFrame,
    chunker: ContentDefinedChunker = ContentDefinedChunker(),
    id_bytes: int = _ID_BYTES,
) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` keeps, with all columns unchanged."""
    return filter_kept_rows(docs, _compute_dedup_decisions(docs, chunker, id_bytes))


def build_chunk_recipes(
    docs: DataFrame,
    chunker: ContentDefinedChunker = ContentDefinedChunker(),
    id_bytes: int = _ID_BYTES,
) -> DataFrame:
    """Return ``row_key``, ``code_points``, ``text_sha256`` and the ``recipe`` of collision-free chunk IDs per row."""
    text = F.coalesce("text", F.lit(""))
    normalized_text = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text
    )
    texts = docs.select(
        row_key().alias("row_key"),
        F.length(text).alias("code_points"),
        normalized_text.alias("squeezed"),
    )
    chunks = chunker.chunks(F.col("squeezed"))

    # Use explode_outer so Spark does not chunk every text a second time to check for an empty array.
    distinct_chunks = texts.select(F.explode_outer(chunks).alias("chunk")).distinct()
    width = _find_collision_free_width(
        stage(distinct_chunks.select(_digest(F.col("chunk")).alias("digest"))), id_bytes
    )
    recipe = F.transform(chunks, lambda chunk: F.substring(_digest(chunk), 1, width))
    return texts.select(
        "row_key",
        "code_points",
        F.sha2("squeezed", 256).alias("text_sha256"),
        recipe.alias("recipe"),
    )


def _compute_dedup_decisions(
    docs: DataFrame, chunker: ContentDefinedChunker, id_bytes: int
) -> DataFrame:
    recipes = stage(
        build_chunk_recipes(docs, chunker, id_bytes).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    doc_id = F.col("row_key.doc_id")
    sort_key = F.struct(
        (-F.col("code_points")).alias("shortness"),
        doc_id.isNull().alias("unnamed"),
        doc_id,
        "serial",
    )
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("winner"), F.count("*").alias("group_size")
    )
    duplicate_groups = groups.filter(F.col("group_size") > 1).withColumnRenamed(
        "recipe", "copied"
    )
    canonical = F.coalesce("winner", sort_key)
    # Null-safe equality forces a separate shuffle on each side, which Spark needs to split skewed join keys.
    return recipes.join(
        duplicate_groups, F.col("recipe").eqNullSafe(F.col("copied")), "left"
    ).select(
        doc_id,
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical["serial"] == F.col("serial")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def _find_collision_free_width(digests: DataFrame, width: int) -> int:
    """Double ``width`` until the ``width``-byte prefixes of ``digests`` (one row per distinct chunk) are unique."""
    while (
        not digests.groupBy(F.substring("digest", 1, width))
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        if width >= _DIGEST_BYTES:
            raise ValueError("Two different chunks have the same SHA-256 digest.")
        width *= 2
    return width


def _digest(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def _hash_bit_byte_class(bit: int) -> str:
    hashes = (
        int.from_bytes(hashlib.sha256(bytes([byte])).digest()) for byte in range(256)
    )
    return (
        "["
        + "".join(
            f"\\x{byte:02x}" for byte, hashed in enumerate(hashes) if hashed >> bit & 1
        )
        + "]"
    )


def find_exact_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and select one to keep from each group.

    If ``out_dir`` is set, write the deduplicated documents to a new ``documents.parquet`` there.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    if not out_dir:
        return exact_duplicate_groups(docs)
    decisions = stage(
        _compute_dedup_decisions(docs, ContentDefinedChunker(), _ID_BYTES)
    )
    filter_kept_rows(docs, decisions).write.parquet(f"{out_dir}/documents.parquet")
    return decisions.drop("row_key")
