import zlib
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from lotlens.llm.documents import bounded_sample
from lotlens.llm.language import (
    ContextTree,
    fit_language_model,
    iter_ngram_batches,
    identify,
    identify_languages,
)
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne su ra", "bb": "ak ol im én us ar"}


def reference_bit_cost(training: list[bytes], text: bytes, order: int) -> float:
    def iter_contexts(data):
        padded = b"\xff" * order + data
        for end in range(order, len(padded)):
            yield padded[end], [
                padded[end - depth : end] for depth in range(order, -1, -1)
            ]

    next_byte_counts = defaultdict(Counter)
    for byte, contexts in (entry for data in training for entry in iter_contexts(data)):
        for context in contexts:
            next_byte_counts[context][byte] += 1

    def compute_code_length(byte, contexts):
        bits, excluded = 0.0, set()
        for context in contexts:
            candidates = {
                symbol: count
                for symbol, count in next_byte_counts[context].items()
                if symbol not in excluded
            }
            if candidates:
                bits += log2(
                    (sum(candidates.values()) + len(candidates))
                    / candidates.get(byte, len(candidates))
                )
            if byte in candidates:
                return bits
            excluded |= set(candidates)
        return bits + log2(256 - len(excluded))

    return sum(compute_code_length(*entry) for entry in iter_contexts(text))


@pytest.fixture(scope="module")
def training():
    return [
        (doc_id, prose(doc_id, 30, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for doc_id in range(10)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    ignored_rows = [(1, "zzz", None), (2, None, "cc"), (3, "", "cc"), training[0]]
    return fit_language_model(documents(spark, training + ignored_rows, "lang string"))


def test_code_lengths_match_reference(model, training):
    texts = [
        text.encode()
        for text in [
            prose(77, 40),
            prose(78, 40, SYLLABLES["bb"]),
            "k",
            "",
            "\0 字 zzz",
        ]
    ]
    training_by_lang = {
        lang: [text.encode() for _, text, label in training if label == lang]
        for lang in SYLLABLES
    }
    expected = [
        [reference_bit_cost(training_by_lang[lang], text, 4) for lang in SYLLABLES]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_each_byte_of_long_text_is_scored_once(model):
    phrase = b"kalo mine "
    bits_two, bits_three, bits_long = model.code_lengths(
        pa.array([phrase * 2, phrase * 3, phrase * 300_000])
    )
    assert bits_long == pytest.approx(
        bits_two + (bits_three - bits_two) * 299_998, rel=1e-9
    )


@pytest.mark.parametrize("context", [b"abr", b"xra", b"zzz"])
def test_probabilities_sum_to_one(context):
    tree = ContextTree(
        *np.unique(
            next(iter_ngram_batches([b"abracadabra rat"], 3))[0], return_counts=True
        ),
        3,
    )
    assert np.exp2(
        -tree.code_lengths((int.from_bytes(context) << 8) + np.arange(256))
    ).sum() == pytest.approx(1)


def test_identify_handles_edge_case_rows(spark, model):
    mostly_bb_text = prose(1, 20_000, SYLLABLES["aa"]) + prose(
        2, 300_000, SYLLABLES["bb"]
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, "123 …!"),
        (2, mostly_bb_text),
        (3, prose(99, 5, SYLLABLES["aa"])),
    ]
    predictions = collect_sorted_tuples(
        identify(documents(spark, rows), model), "doc_id", "lang_pred", "score"
    )
    assert len(predictions) == len(rows)
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (None, 1, 901, 902, 903)
    ]
    assert [row[:2] for row in predictions if row[0] in (2, 3)] == [
        (2, "bb"),
        (3, "aa"),
    ]
    assert all(0.5 <= score <= 1 for _, lang, score in predictions if lang != "und")
    assert identify(documents(spark, []), model).isEmpty()


def test_ties_break_alphabetically_and_untrained_model_returns_und(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "yy")], "lang string")
    assert (
        collect_sorted_tuples(
            identify(docs, fit_language_model(docs)), "lang_pred", "score"
        )
        == [("yy", 0.5)] * 2
    )
    assert (
        collect_sorted_tuples(
            identify(docs, fit_language_model(docs.limit(0))), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )


def test_bounded_sample_applies_per_label_quota(spark):
    rows = [
        *[("hot", f"{i:010}") for i in range(5000)],
        ("rare", "one text"),
        ("rare", "x" * 2000),
    ]
    sample = collect_sorted_tuples(
        bounded_sample(make_df(spark, rows, "label string, text string"), 2000)
    )
    assert Counter(label for label, _ in sample) == {"hot": 100, "rare": 1}


def test_job_is_accurate_on_held_out_documents(spark, test_data):
    folder = str(test_data / "sf0.01")
    true_labels = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "lang"
        )
    )
    predictions = identify_languages(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )
