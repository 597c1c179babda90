"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

The job entry point is ``tokenize_documents``, at the end of the module.
"""

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from lotlens.llm.tasks import each_value, to_list_array, share, split_batches

RANK_FILE = "byte_bpe_50k.tiktoken"

# The published pre-tokenization pattern for these vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode whitespace characters, equivalent to \s in SPLIT_PATTERN.
_SPACE = "\t\n\v\f\r" + "".join(filter(str.isspace, map(chr, range(ord(" "), 0x3001))))

# Chunk boundaries that no SPLIT_PATTERN match or lookahead crosses: where whitespace begins, and where
# punctuation follows a digit or a Latin, kana, Han or Hangul letter.
_SAFE_BOUNDARY_PATTERN = re.compile(
    rf"(?<=[^{_SPACE}])[{_SPACE}]|(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥가-힣])[!-/:-@、。，]"
)
_WHITESPACE_PATTERN = re.compile(rf"[{_SPACE}]+(?![^{_SPACE}])")

_BATCH_BYTES = 2 << 20
_TOKEN_IDS_FIELD = StructField("token_ids", ArrayType(IntegerType()))
_DECODED_FIELD = StructField("decoded", BinaryType())


class ByteBpe:
    """A byte-level BPE tokenizer. Text is passed to tiktoken in chunks of about ``piece_chars`` characters."""

    def __init__(self, ranks: dict[bytes, int], piece_chars: int = 1 << 15):
        self._split = tiktoken.Encoding(
            "split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._ranks = ranks
        self._unsplit: tiktoken.Encoding | None = None
        self._piece_chars = piece_chars

    @classmethod
    def from_file(
        cls, rank_file: str | None = None, piece_chars: int = 1 << 15
    ) -> "ByteBpe":
        """Load a file with one base64 token and rank per line. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        pairs = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, piece_chars
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the same token IDs as tiktoken would for the unchunked text, without special tokens."""
        return np.concatenate(list(self._encoded_pieces(text)))

    def decode(self, token_ids: np.ndarray) -> bytes:
        return self._split.decode_bytes(token_ids.tolist())

    def _encoded_pieces(self, text: str) -> Iterator[np.ndarray]:
        """Yield the token IDs of each chunk.

        Whitespace runs at a chunk boundary skip pre-tokenization, as they could overflow tiktoken's regex stack.
        """
        start = 0
        while (end := start + self._piece_chars) < len(text):
            if whitespace_match := _WHITESPACE_PATTERN.match(text, end):
                prefix = text[start:end].rstrip(_SPACE)
                yield self._split.encode_to_numpy(prefix, disallowed_special=())
                yield self._merged(text[start + len(prefix) : whitespace_match.end()])
                start = whitespace_match.end()
            elif boundary := _SAFE_BOUNDARY_PATTERN.search(text, end):
                yield self._split.encode_to_numpy(
                    text[start : boundary.start()], disallowed_special=()
                )
                start = boundary.start()
            else:
                break
        yield self._split.encode_to_numpy(text[start:], disallowed_special=())

    def _merged(self, pretoken: str) -> np.ndarray:
        if self._unsplit is None:
            self._unsplit = tiktoken.Encoding(
                "whole",
                pat_str="(?s).+",
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._unsplit.encode_to_numpy(pretoken, disallowed_special=())


def encode(
    docs: DataFrame, tokenizer: ByteBpe, decode_again: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, row by row and without a shuffle.

    ``decode_again`` also applies ``decode`` in the same pass. Null and empty texts produce empty arrays.
    Long texts are chunked only at boundaries that cannot change the IDs. Special tokens are encoded as
    ordinary text, and invalid UTF-8 bytes become U+FFFD. Other columns and duplicate rows pass through,
    but existing columns named like the outputs are overwritten. Empty input produces empty output.
    """
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            encoded = _encode_batch(batch, shared_tokenizer.value)
            yield (
                _decode_batch(encoded, shared_tokenizer.value)
                if decode_again
                else encoded
            )

    output_fields = (
        [_TOKEN_IDS_FIELD, _DECODED_FIELD] if decode_again else [_TOKEN_IDS_FIELD]
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    input_df = docs.drop(*(field.name for field in output_fields)).withColumn(
        "text", text_bytes
    )
    return _map_in_arrow(
        input_df, encode_batches, [*input_df.drop("text").schema, *output_fields]
    )


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``token_ids``, which may end in an incomplete UTF-8 sequence.

    An empty array decodes to empty bytes. A null array, or one containing a null or unknown ID, decodes to
    null. Other columns and duplicate rows pass through, but an existing ``decoded`` column is overwritten.
    """
    shared_tokenizer = share(df.sparkSession, tokenizer)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _decode_batch(batch, shared_tokenizer.value)
            for batch in split_batches(batches, _BATCH_BYTES)
        )

    encoded_df = df.drop(_DECODED_FIELD.name)
    return _map_in_arrow(
        encoded_df, decode_batches, [*encoded_df.schema, _DECODED_FIELD]
    )


def _map_in_arrow(
    df: DataFrame, map_fn: Callable, output_fields: list[StructField]
) -> DataFrame:
    """Run ``mapInArrow`` with temporary aliases for pass-through columns, since it cannot handle every name."""

    def alias_names(names: list[str]) -> list[str]:
        aliases = map("other_{}".format, count())
        return [
            (
                name
                if name in ("text", _TOKEN_IDS_FIELD.name, _DECODED_FIELD.name)
                else next(aliases)
            )
            for name in names
        ]

    output_names = [field.name for field in output_fields]
    schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(alias_names(output_names), output_fields)
        ]
    )
    return (
        df.toDF(*alias_names(df.columns)).mapInArrow(map_fn, schema).toDF(*output_names)
    )


def _encode_batch(batch: pa.RecordBatch, tokenizer: ByteBpe) -> pa.RecordBatch:
    token_ids = [
        tokenizer.encode(text.decode(errors="replace"))
        for text in each_value(batch["text"])
    ]
    return batch.append_column(
        _TOKEN_IDS_FIELD.name, to_list_array(token_ids, np.int32)
    ).drop_columns(["text"])


def _decode_batch(batch: pa.RecordBatch, tokenizer: ByteBpe) -> pa.RecordBatch:
    def try_decode(token_ids: pa.ListScalar) -> bytes | None:
        if not token_ids.is_valid or token_ids.values.null_count:
            return None
        try:
            return tokenizer.decode(token_ids.values.to_numpy())
        except (KeyError, OverflowError):
            return None

    return batch.append_column(
        _DECODED_FIELD.name,
        pa.array(map(try_decode, batch[_TOKEN_IDS_FIELD.name]), pa.binary()),
    )


def with_digests(tokens_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``n_tokens``, SHA-256 digests of the IDs and ``decoded`` bytes, and ``token_ids``."""
    return tokens_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def tokenize_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rank_file: str | None = None,
) -> DataFrame:
    """Encode and decode every document, returning its token count and the digests of both results.

    If ``out_dir`` is set, these are also written with ``token_ids`` to a new ``tokens`` directory under it.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokens_df = with_digests(
        encode(docs, ByteBpe.from_file(rank_file), decode_again=True)
    )
    if out_dir:
        tokens_df.write.parquet(f"{out_dir}/tokens")
        tokens_df = spark.read.parquet(f"{out_dir}/tokens")
    return tokens_df.drop("token_ids")
