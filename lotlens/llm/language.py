"""Language identification: predict the language whose context tree encodes a text in the fewest bits.

The trees use byte-level prediction by partial matching (PPM) with Moffat's escape method C, exclusions
and static counts. A byte is encoded in the longest context in which it was observed. Each longer known
context first emits an escape and excludes the bytes observed in it. A *gram* is a byte plus its context,
packed into an integer with the predicted byte in the least significant position.

The job entry point is ``identify_languages``, at the end of the module.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.documents import bounded_sample, in_fold
from lotlens.llm.tasks import (
    each_value,
    iter_text_chunks,
    is_run_start,
    concat_ranges,
    share,
)

MAX_ORDER = 6

# Pads the context at the start of a text. This byte never occurs in UTF-8.
_START_PADDING = b"\xff"
_CHUNK_BYTES = 1 << 20

UNDETERMINED = "und"

_PASSAGE_CHARS = 16_384


def iter_ngram_batches(
    texts: Iterable[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield one gram per byte of ``texts``, in batches of (grams, source text indices, gram count per index)."""
    for chunk in iter_text_chunks(
        (_START_PADDING * order + text for text in texts), order + 1, _CHUNK_BYTES
    ):
        byte_windows = np.ndarray(
            len(chunk.data), ">u8", chunk.data + bytes(7), strides=1
        )
        counts = chunk.lengths - order
        yield (
            byte_windows[concat_ranges(chunk.starts, counts)] >> 8 * (7 - order)
        ).astype(np.int64), chunk.rows, counts


@dataclass(frozen=True)
class _ContextLevel:
    """All contexts of one length and their observed grams, both sorted."""

    contexts: np.ndarray
    totals: np.ndarray  # occurrence count of each context
    kinds: np.ndarray  # number of distinct bytes observed after each context
    ruled_out: (
        np.ndarray
    )  # total count of those bytes in the parent (one byte shorter) context
    grams: np.ndarray
    counts: np.ndarray


class ContextTree:
    """PPM contexts of every length up to ``order``, built from the counts of at least one gram of that order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            suffixes, inverse = np.unique(
                _last_bytes(grams, depth + 1), return_inverse=True
            )
            suffix_counts = parent_counts = np.bincount(inverse, counts)
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(suffixes, depth))
                ]
            starts = np.flatnonzero(is_run_start(suffixes >> 8))
            totals = np.add.reduceat(suffix_counts, starts)
            excluded_totals = np.add.reduceat(parent_counts, starts)
            num_symbols = np.diff(starts, append=len(suffixes))
            self._levels.append(
                _ContextLevel(
                    suffixes[starts] >> 8,
                    totals,
                    num_symbols,
                    excluded_totals,
                    suffixes,
                    suffix_counts,
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's last byte under an ideal arithmetic coder."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_totals = np.zeros(len(grams))
        num_excluded = np.zeros(len(grams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(grams[pending], depth + 1)
            context_idx, has_context = _search_sorted(level.contexts, suffixes >> 8)
            gram_idx, has_gram = _search_sorted(level.grams, suffixes)
            num_symbols = level.kinds[context_idx] - num_excluded
            weight = np.where(has_gram, level.counts[gram_idx], num_symbols)
            total_weight = level.totals[context_idx] - excluded_totals + num_symbols
            emits_code = has_context & (num_symbols > 0)
            bits[pending[emits_code]] += np.log2(
                total_weight[emits_code] / weight[emits_code]
            )
            excluded_totals = (has_context * level.ruled_out[context_idx])[~has_gram]
            num_excluded = (has_context * level.kinds[context_idx])[~has_gram]
            pending = pending[~has_gram]
        bits[pending] += np.log2(256 - num_excluded)
        return bits


def _last_bytes(grams: np.ndarray, num_bytes: int) -> np.ndarray:
    return grams & ((1 << 8 * num_bytes) - 1)


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, rows, counts in iter_ngram_batches(each_value(texts), self.order):
            encoded = pa.array(grams).dictionary_encode()
            distinct_grams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for column, tree in enumerate(self.trees.values()):
                segment_bits = np.add.reduceat(
                    tree.code_lengths(distinct_grams)[indices],
                    np.cumsum(counts) - counts,
                )
                np.add.at(bits[:, column], rows, segment_bits)
        return bits


def fit_language_model(
    docs: DataFrame, order: int = 4, sample_bytes: int = 16 << 20
) -> LanguageModel:
    """Fit a tree with contexts of up to ``order`` bytes for each ``lang`` in ``docs``.

    Counts come from a sample of at most ``sample_bytes`` of text, split equally across languages, which
    also bounds the size of the broadcast model. Long texts are split into passages before sampling.
    Rows with a null language or no text are ignored, and duplicates are counted once.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")

    def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (
            pair for batch in batches for pair in zip(*map(each_value, batch.columns))
        )
        for language, pairs in groupby(examples, key=lambda pair: pair[0]):
            for grams, _, _ in iter_ngram_batches((text for _, text in pairs), order):
                distinct_grams, counts = np.unique(grams, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(distinct_grams)),
                        "gram": distinct_grams,
                        "seen": counts,
                    }
                )

    split_text = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    passages = F.when(F.octet_length("text") > _PASSAGE_CHARS, split_text).otherwise(
        F.array("text")
    )
    examples = docs.select(
        F.col("lang").cast("string").alias("label"),
        F.explode_outer(passages).alias("text"),
    )
    partial_counts = bounded_sample(examples, sample_bytes).mapInArrow(
        count_grams, "lang string, gram long, seen long"
    )
    gram_counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    by_language = (
        gram_counts.group_by("lang", use_threads=False)
        .aggregate([("gram", "list"), ("seen", "list")])
        .sort_by("lang")
    )
    trees = {
        language.as_py(): ContextTree(
            grams.values.to_numpy(), counts.values.to_numpy(), order
        )
        for language, grams, counts in zip(
            by_language["lang"], by_language["gram_list"], by_language["seen_list"]
        )
    }
    return LanguageModel(order, trees)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``code_bits`` for every row, based only on its full text.

    The score is the language's posterior probability under a uniform prior; ties go to the first
    language. Texts that are null or have no letters get ``und`` with score 0 and null bits, as do all
    texts if the model has no languages. Long texts are scored in chunks. Duplicate rows are preserved,
    IDs may be null, other columns are ignored, and empty input yields empty output.
    """
    broadcast_model = share(docs.sparkSession, model)

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array(list(broadcast_model.value.trees) or [UNDETERMINED])
        for batch in batches:
            bits = (
                broadcast_model.value.code_lengths(batch["text"])
                if broadcast_model.value.trees
                else np.zeros((len(batch), 1))
            )
            min_bits = bits.min(axis=1)
            score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            columns = [
                batch["doc_id"],
                batch["judged"],
                languages.take(bits.argmin(axis=1)),
                score,
                min_bits,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "judged", "lang", "score", "bits"]
            )

    is_scorable = F.coalesce(
        F.col("text").rlike(r"\p{L}") & F.lit(bool(model.trees)), F.lit(False)
    )
    text = F.when(is_scorable, F.col("text")).otherwise("").cast("binary")
    texts = docs.select("doc_id", is_scorable.alias("judged"), text.alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, judged boolean, lang string, score double, bits double"
    return texts.mapInArrow(predict_batches, schema).select(
        "doc_id",
        F.when(F.col("judged"), F.col("lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("judged"), F.col("score")).otherwise(0.0).alias("score"),
        F.when(F.col("judged"), F.col("bits")).alias("code_bits"),
    )


def identify_languages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every document's language. A quarter are excluded from training and flagged as ``held_out``.

    If ``out_dir`` is set, write the predictions to a new ``languages`` directory there.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = in_fold(2, 4)
    model = fit_language_model(docs.filter(~held_out))
    predictions = identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )
    if out_dir:
        predictions.write.parquet(f"{out_dir}/languages")
        return spark.read.parquet(f"{out_dir}/languages")
    return predictions
