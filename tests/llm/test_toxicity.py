import math
import random
import re
import zlib
from itertools import product

import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from lotlens.llm.toxicity import (
    WINDOW_BYTES,
    DictionaryPair,
    CompressionSavings,
    TrainingText,
    WordCodes,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    fit_toxicity_with_holdout,
    windows,
    with_toxicity,
)
from tests.helpers import executed_plan, make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    sorted_tuples,
    prose,
)

# Made-up insults.
INSULTS = ["grubnix", "florgh", "wretchy", "snarfle", "quixjob"]


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for position in rng.sample(range(words), max(words // 40, 2)):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, (prose if doc_id % 5 else insulting)(doc_id, 20 + doc_id))
        for doc_id in range(400)
    ]
    near_duplicates = [
        (doc_id, f"{insulting(1, 80)} harmless slogan of the day {doc_id}")
        for doc_id in range(400, 700, 5)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows + near_duplicates]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (2, 0),
        (901, 1),
        (902, 0),
        (99_999, 1),
        (3, 7),
    ]
    return fit_toxicity(
        documents(spark, rows + near_duplicates + EDGE_CASE_ROWS),
        make_labels_df(spark, labels + edge_case_labels),
    )


def transformed(text: str) -> list[bytes]:
    return list(WordCodes().transformed(text.encode()))


def train_dictionaries(toxic_text: str, non_toxic_text: str) -> DictionaryPair:
    training_texts = [
        TrainingText([transformed(text)]) for text in (toxic_text, non_toxic_text)
    ]
    return DictionaryPair(
        *[text.dictionary(text.room_for(1)) for text in training_texts]
    )


def flagged_fractions(
    pair: DictionaryPair, texts: list[str], threshold: int = 3
) -> list[float]:
    [window_counts] = CompressionSavings([pair]).reaching(
        map(transformed, texts), len(texts)
    )
    return (window_counts[:, threshold] / window_counts[:, 0]).tolist()


def test_each_dictionary_compresses_its_own_class_better():
    toxic_text = prose(1, 500, "grub nix florgh wret chy snar")
    non_toxic_text = prose(2, 500)
    fractions = flagged_fractions(
        train_dictionaries(toxic_text, non_toxic_text), [toxic_text, non_toxic_text]
    )
    assert fractions[0] > 0.9 and fractions[1] == 0


def test_non_toxic_dictionary_prevents_substring_false_positives():
    pair = train_dictionaries(" ".join(INSULTS), "grubnixology other")
    assert flagged_fractions(pair, [*INSULTS, "grubnixology", "unrelated"]) == [
        1
    ] * len(INSULTS) + [0, 0]


def test_both_dictionaries_come_from_the_zstandard_trainer(model):
    for pair in model.pairs:
        assert all(
            zstandard.ZstdCompressionDict(dict_bytes).dict_id()
            for dict_bytes in (pair.toxic, pair.ordinary)
        )


def test_windows_cover_long_text_exactly_once_across_chunks():
    word_codes, text = WordCodes(), prose(3, 400_003)
    unpadded_windows = [
        window[:-24] for chunk in windows(transformed(text)) for window in chunk
    ]
    assert b"".join(unpadded_windows) == b"".join(
        word_codes[word] for word in text.split()
    )
    assert set(map(len, unpadded_windows[:-1])) == {WINDOW_BYTES}


def test_classifies_unseen_texts_correctly(spark, model):
    text_generators = (insulting, prose)
    rows = [
        (doc_id, text_generators[doc_id % 2](doc_id, doc_id % 300 + 30).upper())
        for doc_id in range(1000, 1200)
    ]
    scores = collect_sorted_tuples(
        with_toxicity(documents(spark, rows), model), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [
        doc_id % 2 == 0 for doc_id, _ in rows
    ]


def test_scores_match_compressing_each_window_independently(spark, model):
    def compressed_size(window, dict_bytes):
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=6,
            search_log=4,
            hash_log=20,
            chain_log=20,
            window_log=21,
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=parameters)
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=parameters
        ).compress
        return len(compress(b"".join(map(xxhash.xxh3_64_digest, window)) + bytes(24)))

    def reference_score(text):
        words = [
            word.encode()
            for word in re.findall(r"\w{1,24}|[^\w\s]{1,24}", text.lower())
        ]
        tokens = [
            token
            for word in words
            for token in ([word[:5] + b"-", word] if len(word) > 5 else [word])
        ]
        token_windows = [
            tokens[start : start + 16] for start in range(0, len(tokens), 16)
        ]
        flagged_count = 0
        for window, pair in product(token_windows, model.pairs):
            bytes_saved = compressed_size(window, pair.ordinary) - compressed_size(
                window, pair.toxic + pair.ordinary
            )
            flagged_count += (bytes_saved >= model.threshold) / len(model.pairs)
        length = 1 + len(token_windows) / 10
        logit = model.curve @ [
            1,
            math.log1p(flagged_count),
            math.log(length),
            math.log1p(flagged_count / length),
        ]
        return 1 / (1 + math.exp(-logit))

    texts = [insulting(1, 60), prose(2, 60), "FLORGH!!! 😀 grubnixes", "?!", "é" * 60]
    actual = collect_sorted_tuples(
        with_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert [row[1] for row in actual] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(model):
    for pair in model.pairs:
        assert flagged_fractions(
            pair, ["harmless slogan of the day", "snarfle"], model.threshold
        ) == [0, 1]


def test_keeps_edge_case_rows_and_scores_long_texts_without_truncation(spark, model):
    non_toxic_text = prose(1, 200_000)
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, non_toxic_text),
            (2, f"{non_toxic_text} {insulting(2, 200_000)}"),
            (3, "x" * 2_000_000),
        ],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert sorted_tuples(filtered_df.select("doc_id").collect()) == sorted_tuples(
        [(1,), (3,), *[row[:1] for row in EDGE_CASE_ROWS]]
    )
    assert_conflicting_columns_unchanged(filtered_df, docs_df)
    assert executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert (
        collect_sorted_tuples(
            with_toxicity(documents(spark, EDGE_CASE_ROWS[:3]), model), "score"
        )
        == [(0.0,)] * 3
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_nothing_is_flagged_without_toxic_examples(spark, labels):
    docs_df = documents(spark, [(1, prose(1, 50)), (2, insulting(2, 50))])
    model_without_positives = fit_toxicity(docs_df, make_labels_df(spark, labels))
    assert drop_toxic(docs_df, model_without_positives).count() == 2
    assert drop_toxic(docs_df.limit(0), model_without_positives).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scored_rows = (
        score_toxicity(spark, data_dir)
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    held_out_rows = [row for row in scored_rows if row.held_out]
    true_positives = sum(row.toxic * row.predicted for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out_rows)


def test_training_ignores_held_out_and_unmatched_labels(spark, test_data):
    docs_df, labels_df = (
        spark.read.parquet(f"{test_data}/sf0.001/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    unmatched_df = spark.range(10**6, 4 * 10**6).selectExpr(
        "id AS doc_id", "int(id % 2) AS toxic"
    )
    noisy_labels_df = flipped_df.unionByName(unmatched_df, allowMissingColumns=True)
    expected = fit_toxicity_with_holdout(docs_df, labels_df)
    actual = fit_toxicity_with_holdout(docs_df.repartition(5), noisy_labels_df)
    assert (expected.pairs, expected.threshold, *expected.curve) == (
        actual.pairs,
        actual.threshold,
        *actual.curve,
    )
