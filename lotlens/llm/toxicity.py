"""Toxicity classification by compression distance: toxic windows compress better with a toxic dictionary.

Zstandard trains one dictionary on the toxic texts and another on the ordinary (non-toxic) ones. Every window
of a text is compressed with the ordinary dictionary alone, and again with the toxic one added. Toxic text is
mostly ordinary words, so only the additional savings from the toxic dictionary separate the classes.
A window is flagged if its savings reach a threshold, and logistic regression maps a text's flagged and total
window counts to a probability. The dictionary sizes, the threshold and the regression coefficients are
calibrated on texts held out from dictionary training.

All text first goes through a word-replacing transform (Skibiński et al., 2005), here to fixed-length
hashes. On plain text, chance syllable matches save more bytes than an insult does.

The job entry point is ``score_toxicity``, at the end of the module.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress, groupby, product

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotlens.llm.documents import bounded_sample, in_fold, unique_column_name
from lotlens.llm.tasks import (
    chunk_at_whitespace,
    iter_rows,
    each_value,
    batch_by_size,
    share,
)
from lotlens.scale.scratch import stage

# The (fold, number of folds) whose toxicity labels are held out for model evaluation.
_HOLDOUT_FOLD = (0, 5)

# Maximum number of labels, and bytes of their texts, in the training sample.
SAMPLE_ROWS = 8000
SAMPLE_BYTES = 16 << 20

CODE_BYTES = 8
WINDOW_BYTES = 16 * CODE_BYTES

# Per-window savings are clipped to between 0 and LEVELS - 1 bytes.
LEVELS = 8

_WORD_PATTERN = re.compile(r"\w{1,24}|[^\w\s]{1,24}")
_STEM_BYTES = 5
_WORD_CACHE_SIZE = 400_000
_WINDOWS_PER_BATCH = 1 << 15

# Zstandard stores a window uncompressed if the gain is small. This padding makes every window worth compressing.
_TAIL_PADDING = bytes(24)

# A repeated run of this many codes counts as a duplicate passage.
_PASSAGE_CODES = 6

# The trainer selects the best code from each equal-sized chunk of its input. Longer chunks bring it
# closer to selecting the most frequent codes, so the input is repeated, up to a limit.
_CHUNK_CODES = 512
_TRAINING_CODES = 6 << 20

# The trainer drops its first selections to make room for the header. This many filler codes absorb the loss.
_FILLER_CODES = 64

# Extra capacity for the few selected segments that span two codes.
_SPARE_CODES = 4

# A dictionary is sized to hold the codes that reach a minimum frequency in its texts. These are the
# candidate (toxic, ordinary) frequency cutoffs.
_CUTOFF_PAIRS = [
    (toxic, ordinary)
    for ordinary in (3, 6, 12, 24, 48)
    for toxic in (4, 8, 16, 32, 64)
    if toxic > ordinary
]

_NUM_FOLDS = 5
_RIDGE_PENALTY = 0.05
_NEWTON_STEPS = 30
_LOSS_TOLERANCE = 1e-4
_TRIAL_SCHEMA = "fold int, pair int, toxic binary, ordinary binary, reaching array<int>"

# Smoothing term added to a text's window count, so that very short texts are scored alike.
_SHORT_TEXT_LENGTH = 10

# The word codes of one text, in chunks.
TransformedText = Iterable[bytes]


class WordCodes(dict):
    """Cache of word hashes. Longer words are prefixed with their stem's hash, so inflected forms partially match."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        word_bytes = word.encode()
        stem_hash = (
            xxhash.xxh3_64_digest(word_bytes[:_STEM_BYTES] + b"-")
            if len(word_bytes) > _STEM_BYTES
            else b""
        )
        code = self[word] = stem_hash + xxhash.xxh3_64_digest(word_bytes)
        return code

    def transformed(self, text: bytes) -> TransformedText:
        """Yield chunks of codes for the text's lowercased words and punctuation runs, split every 24 characters."""
        for chunk in chunk_at_whitespace(text):
            yield b"".join(
                map(
                    self.__getitem__,
                    _WORD_PATTERN.findall(chunk.decode(errors="replace").lower()),
                )
            )


def windows(text: TransformedText) -> Iterator[list[bytes]]:
    """Split the full text into consecutive windows of about ten words, yielded in batches."""
    remainder = b""
    for chunk in text:
        buffer = remainder + chunk
        aligned_end = len(buffer) - len(buffer) % WINDOW_BYTES
        remainder = buffer[aligned_end:]
        yield [
            buffer[start : start + WINDOW_BYTES] + _TAIL_PADDING
            for start in range(0, aligned_end, WINDOW_BYTES)
        ]
    if remainder:
        yield [remainder + _TAIL_PADDING]


class TrainingText:
    """The transformed texts of one class. Passages are deduplicated to avoid inflating word frequencies."""

    def __init__(self, texts: Iterable[TransformedText]):
        codes = np.frombuffer(b"".join(chain.from_iterable(texts)), np.uint64)
        self._codes = codes[~_duplicate_passage_mask(codes)]

    def room_for(self, min_count: int) -> int:
        """Return the dictionary size, in bytes, needed for the codes that occur at least ``min_count`` times."""
        return CODE_BYTES * int(
            (np.unique_counts(self._codes).counts >= min_count).sum()
        )

    def dictionary(self, size: int) -> bytes:
        """Train a dictionary with about ``size`` bytes of content using Zstandard's COVER trainer."""
        if not (size and len(self._codes)):
            return b""
        num_entries = size // CODE_BYTES + _SPARE_CODES
        rng = np.random.default_rng(0)
        num_copies = max(
            min(num_entries * _CHUNK_CODES, _TRAINING_CODES) // len(self._codes), 1
        )
        codes_per_chunk = num_copies * len(self._codes) // num_entries + 1
        filler = [rng.bytes(CODE_BYTES) * codes_per_chunk for _ in range(_FILLER_CODES)]
        samples = filler + [
            rng.permutation(self._codes).tobytes() for _ in range(num_copies)
        ]
        capacity = (num_entries + _FILLER_CODES) * CODE_BYTES
        return zstandard.train_dictionary(
            capacity, samples, k=CODE_BYTES, d=6, f=22, split_point=1.0
        ).as_bytes()


def _duplicate_passage_mask(codes: np.ndarray) -> np.ndarray:
    if len(codes) < _PASSAGE_CODES:
        return np.zeros(len(codes), bool)
    ngrams = np.lib.stride_tricks.sliding_window_view(codes, _PASSAGE_CODES)
    hashes = ngrams @ (
        np.random.default_rng(0).integers(1 << 63, size=_PASSAGE_CODES, dtype=np.uint64)
        | 1
    )
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return np.convolve(is_duplicate, np.ones(_PASSAGE_CODES, bool))


@dataclass(frozen=True)
class DictionaryPair:
    toxic: bytes
    ordinary: bytes


class CompressionSavings:
    """Measures the bytes that each pair's toxic dictionary saves per window over its ordinary dictionary alone."""

    def __init__(self, pairs: Sequence[DictionaryPair]):
        # Ties go to the nearer match, so content present in both dictionaries costs the same either way.
        self._compared = [(pair.ordinary, pair.toxic + pair.ordinary) for pair in pairs]
        self._frames = {
            content: _build_compressor(content)
            for content in set(chain.from_iterable(self._compared))
        }

    def reaching(self, texts: Iterable[TransformedText], num_texts: int) -> np.ndarray:
        """Count each text's windows that save at least ``level`` bytes, indexed as ``[pair, text, level]``."""
        histograms = np.zeros((len(self._compared), num_texts, LEVELS), np.int32)
        indexed_chunks = (
            (row, chunk) for row, text in enumerate(texts) for chunk in windows(text)
        )
        for batch in batch_by_size(
            indexed_chunks, lambda entry: len(entry[1]), _WINDOWS_PER_BATCH
        ):
            rows, chunks = zip(*batch)
            window_rows = np.repeat(rows, list(map(len, chunks)))
            lengths = self._lengths(list(chain.from_iterable(chunks)))
            for counts, (ordinary, combined) in zip(histograms, self._compared):
                np.add.at(
                    counts,
                    (
                        window_rows,
                        np.clip(lengths[ordinary] - lengths[combined], 0, LEVELS - 1),
                    ),
                    1,
                )
        return histograms[..., ::-1].cumsum(axis=-1, dtype=np.int32)[..., ::-1]

    def _lengths(self, batch: Sequence[bytes]) -> dict[bytes, np.ndarray]:
        return {
            content: np.fromiter(map(len, map(compressor, batch)), int)
            for content, compressor in self._frames.items()
        }


def _build_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=4,
        hash_log=20,
        chain_log=20,
        window_log=21,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary.ljust(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress


@dataclass(frozen=True)
class ToxicityModel:
    pairs: tuple[DictionaryPair, ...]
    threshold: int  # minimum bytes saved for a window to be flagged
    curve: np.ndarray

    def scores(self, window_counts: np.ndarray) -> np.ndarray:
        """Convert the output of ``CompressionSavings.reaching`` to probabilities; a text with no windows scores 0."""
        return _logistic(
            _build_features(window_counts, self.threshold) @ self.curve
        ) * (window_counts[0, :, 0] > 0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    dictionary_bytes: int = 512 << 10,
    dictionary_pairs: int = 1,
) -> ToxicityModel:
    """Train on the ``docs`` labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``); conflicting labels resolve to 1.

    Training uses a stratified sample of at most ``sample_rows`` labels and ``sample_bytes`` of whole texts,
    half per class, reweighted to the true class proportions. Other label values, null IDs and labels
    without a matching document are ignored. Each dictionary has at most ``dictionary_bytes`` of content.
    Additional ``dictionary_pairs``, of different sizes, improve accuracy slightly, but each costs two more
    compression passes over all text. Without toxic examples the model flags nothing.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where(F.col("toxic").isin(0, 1))
        .dropna()
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    doc_labels = stage(
        matched_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    )
    class_counts = dict(doc_labels.groupBy("label").count().collect())
    ordinary, toxic = (
        doc_labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows // 2)
        for label in (0, 1)
    )
    examples = stage(
        docs.select("doc_id", "text").join(F.broadcast(ordinary.union(toxic)), "doc_id")
    )
    sample = bounded_sample(examples, sample_bytes).withColumn(
        "order", F.xxhash64("label", "text")
    )
    texts, sample_labels = (
        sample.toArrow().sort_by("order").select(["text", "label"]).columns
    )

    is_toxic = sample_labels.to_numpy() == 1
    weights = (
        np.where(is_toxic, class_counts.get(1, 0), class_counts.get(0, 0))
        / np.bincount(is_toxic)[is_toxic.astype(int)]
    )
    trials = _run_cross_validation(
        docs.sparkSession, texts.to_pylist(), is_toxic, dictionary_bytes
    )
    return _select_and_calibrate(
        trials,
        is_toxic,
        weights * len(weights) / max(weights.sum(), 1),
        dictionary_pairs,
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add column ``name`` with each document's toxicity probability, computed from its full text alone.

    Null and blank texts score 0, and long texts are processed in chunks. Duplicate rows and other
    columns pass through, but an existing column called ``name`` is replaced. Empty input produces empty output.
    """
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        savings = CompressionSavings(broadcast_model.value.pairs)
        word_codes = WordCodes()
        for texts in batches:
            window_counts = savings.reaching(
                map(word_codes.transformed, each_value(texts)), len(texts)
            )
            yield pa.array(broadcast_model.value.scores(window_counts))

    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter on the column and again for its value.
    return docs.withColumn(
        name,
        score_texts.asNondeterministic()(F.coalesce("text", F.lit("")).cast("binary")),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``min_score``, with all columns unchanged."""
    score_col = unique_column_name(docs, "_score")
    return (
        with_toxicity(docs, model, score_col)
        .where(F.col(score_col) < min_score)
        .drop(score_col)
    )


def _run_cross_validation(
    spark: SparkSession, texts: list[bytes], is_toxic: np.ndarray, max_bytes: int
) -> list[dict]:
    """Return the out-of-fold window counts (``reaching``) for each ``fold`` and dictionary ``pair``.

    Each fold runs as one task. An extra task trains on all texts and returns the final dictionaries.
    """
    broadcast_texts = share(spark, texts)

    def evaluate_fold(fold: int) -> Iterator[dict]:
        encoded = list(map(list, map(WordCodes().transformed, broadcast_texts.value)))
        held_out = _fold_mask(len(is_toxic), fold)
        classes = zip((is_toxic, ~is_toxic), zip(*_CUTOFF_PAIRS))
        toxic, ordinary = (
            _train_class_dictionaries(encoded, in_class, held_out, cutoffs, max_bytes)
            for in_class, cutoffs in classes
        )
        pairs = [
            DictionaryPair(toxic[toxic_cutoff], ordinary[ordinary_cutoff])
            for toxic_cutoff, ordinary_cutoff in _CUTOFF_PAIRS
        ]
        grouped_savings = (
            CompressionSavings(list(group))
            for _, group in groupby(pairs, lambda pair: pair.ordinary)
        )
        window_counts = np.concatenate(
            [
                savings.reaching(compress(encoded, held_out), held_out.sum())
                for savings in grouped_savings
            ]
        )
        for index, (pair, counts) in enumerate(zip(pairs, window_counts)):
            yield {"fold": fold, "pair": index, "reaching": counts.ravel()} | (
                vars(pair) if fold == _NUM_FOLDS else {}
            )

    def run_folds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(evaluate_fold(row["id"])), schema)
            for row in iter_rows(batches)
        )

    schema = to_arrow_schema(StructType.fromDDL(_TRIAL_SCHEMA))
    trials = (
        spark.range(0, _NUM_FOLDS + 1, numPartitions=_NUM_FOLDS + 1)
        .mapInArrow(run_folds, _TRIAL_SCHEMA)
        .toArrow()
    )
    broadcast_texts.destroy()
    return list(iter_rows(trials.to_batches()))


def _train_class_dictionaries(
    texts: Sequence[TransformedText],
    in_class: np.ndarray,
    held_out: np.ndarray,
    cutoffs: Iterable[int],
    max_bytes: int,
) -> dict[int, bytes]:
    """Train a dictionary per cutoff on the class minus ``held_out`` texts. The full class sets its size in every fold."""
    full_corpus, train_corpus = (
        TrainingText(compress(texts, mask)) for mask in (in_class, in_class & ~held_out)
    )
    return {
        cutoff: train_corpus.dictionary(min(full_corpus.room_for(cutoff), max_bytes))
        for cutoff in set(cutoffs)
    }


def _select_and_calibrate(
    trials: Sequence[dict], is_toxic: np.ndarray, weights: np.ndarray, num_pairs: int
) -> ToxicityModel:
    """Greedily select ``num_pairs`` dictionary pairs and the threshold by cross-validated log loss."""
    window_counts = np.zeros((len(_CUTOFF_PAIRS), len(is_toxic), LEVELS))
    for trial in trials:
        window_counts[trial["pair"], _fold_mask(len(is_toxic), trial["fold"])] = trial[
            "reaching"
        ].reshape(-1, LEVELS)
    selected: list[int] = []
    for _ in range(num_pairs):
        fits = {
            (pair, threshold): _fit_logistic_regression(
                _build_features(window_counts[[*selected, pair]], threshold),
                is_toxic,
                weights,
            )
            for pair, threshold in product(range(len(_CUTOFF_PAIRS)), range(1, LEVELS))
            if pair not in selected
        }
        pair, threshold = min(fits, key=lambda candidate: fits[candidate][1])
        selected.append(pair)
    final_trials = {
        trial["pair"]: trial for trial in trials if trial["fold"] == _NUM_FOLDS
    }
    pairs = tuple(
        DictionaryPair(final_trials[index]["toxic"], final_trials[index]["ordinary"])
        for index in selected
    )
    return ToxicityModel(pairs, threshold, fits[pair, threshold][0])


def _fold_mask(num_rows: int, fold: int) -> np.ndarray:
    return np.arange(num_rows) % _NUM_FOLDS == fold


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression and return its coefficients and loss.

    An empty, non-toxic example is appended to determine the fit when there is no data.
    """
    features = np.vstack([features, _build_features(np.zeros((1, 1, LEVELS)), 1)])
    is_toxic, weights = np.append(is_toxic, False), np.append(weights, 1.0)

    def loss(coefs: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ coefs))
            + _RIDGE_PENALTY * coefs @ coefs / 2
        )

    coefs = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (weights * (probs - is_toxic)) + _RIDGE_PENALTY * coefs
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < _LOSS_TOLERANCE:
            break
        coefs = min((coefs - step / divisor for divisor in (1, 4, 16)), key=loss)
    return coefs, loss(coefs)


def _build_features(window_counts: np.ndarray, threshold: int) -> np.ndarray:
    """Build an intercept and log-scaled features: flagged windows (mean over pairs), text length, and their ratio."""
    flagged = window_counts[..., threshold].mean(axis=0)
    length = 1 + window_counts[0, :, 0] / _SHORT_TEXT_LENGTH
    return np.column_stack(
        [
            np.ones(len(length)),
            np.log1p(flagged),
            np.log(length),
            np.log1p(flagged / length),
        ]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_toxicity_with_holdout(
    docs: DataFrame, labels: DataFrame, **limits: int
) -> ToxicityModel:
    """Run ``fit_toxicity``, excluding the fifth of the labels held out for evaluation."""
    return fit_toxicity(docs, labels.where(~in_fold(*_HOLDOUT_FOLD)), **limits)


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Score every document for toxicity; a fifth are marked ``held_out`` and their labels excluded from training.

    If ``out_dir`` is set, also write the scores to a new ``toxicity`` folder there.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity_with_holdout(
        docs, labels, sample_rows=sample_rows, sample_bytes=sample_bytes
    )
    scores = with_toxicity(docs, model).select(
        "doc_id",
        in_fold(*_HOLDOUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
    if out_dir:
        scores.write.parquet(f"{out_dir}/toxicity")
        return spark.read.parquet(f"{out_dir}/toxicity")
    return scores
