import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings, strategies

from lotlens.llm.resampling import (
    SamplingConfig,
    FeatureConfig,
    normalize_text,
    feature_hashes,
    importance_ranks,
    resample,
    resample_documents,
)
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    sorted_tuples,
    prose,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def extract_ngrams(text, features):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    lengths = range(features.min_words, features.max_words + 1)
    return [
        " ".join(words[start : start + n])
        for n in lengths
        for start in range(len(words) - n + 1)
    ]


def reference_scores(rows, target, features=FeatureConfig(), draw=SamplingConfig()):
    def hash_to_buckets(text):
        return [
            zlib.crc32(ngram.encode()) % features.buckets
            for ngram in extract_ngrams(text, features)
        ]

    corpus_counts = Counter(
        bucket for _, text in rows for bucket in hash_to_buckets(text)
    )
    target_counts = Counter(
        bucket for text in target for bucket in hash_to_buckets(text)
    )
    smoothed_totals = (
        corpus_counts.total() + features.buckets,
        target_counts.total() + features.buckets,
    )
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1.0)
                * smoothed_totals[0]
                / ((count + 1.0) * smoothed_totals[1])
            )
        )
        for bucket, count in corpus_counts.items()
    }
    scored_rows = []
    for doc_id, text in rows:
        digest = hashlib.sha256(
            f"{draw.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        weight = sum(map(log_ratios.get, doc_buckets := hash_to_buckets(text)))
        scored_rows.append(
            [doc_id, len(doc_buckets), weight, weight + gumbel_noise, None]
        )
    eligible_rows = [
        row
        for row, (_, text) in zip(scored_rows, rows)
        if len(extract_ngrams(text, FeatureConfig())) >= draw.min_words
    ]
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(
        eligible_rows[: len(eligible_rows) * draw.percent // 100], 1
    ):
        row[4] = rank
    return sorted_tuples(scored_rows)


def texts(spark, values):
    return make_df(spark, [(value,) for value in values], "text string")


@settings(max_examples=300, deadline=None, database=None)
@given(strategies.text("aZ9 _.\n\0\x7fÉ\xa0字😀", max_size=30) | strategies.text())
def test_overlapping_scan_finds_all_ngrams(text):
    features = FeatureConfig(1, 3)
    hashes = feature_hashes(normalize_text(text.encode()), features.scanners())
    assert hashes.tolist() == [
        zlib.crc32(ngram.encode()) for ngram in extract_ngrams(text, features)
    ]


@pytest.mark.parametrize("features", [FeatureConfig(), FeatureConfig(2, 3, buckets=7)])
@pytest.mark.parametrize("target", [[prose(0, 99, "ka lo"), None, ""], []])
def test_ranks_match_brute_force_on_edge_case_rows(spark, features, target):
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, prose(doc_id, doc_id).title()) for doc_id in range(60)],
        (60, prose(60, 200_000)),
    ]
    sampling_config = SamplingConfig(percent=90, min_words=4, seed=5)
    ranks_df = importance_ranks(
        documents(spark, rows), texts(spark, target), features, sampling_config
    )
    assert sorted_tuples(collect_sorted_tuples(ranks_df, *COLUMNS)) == reference_scores(
        rows, target, features, sampling_config
    )


def test_score_ties_are_broken_by_smallest_id(spark):
    rows = [(doc_id, "same words") for doc_id in range(1500)]
    sampling_config = SamplingConfig(percent=50, min_words=2)
    expected = reference_scores(rows, ["words"], draw=sampling_config)
    assert len({row[3] for row in expected if row[4]}) < 750
    ranks_df = importance_ranks(
        documents(spark, rows), texts(spark, ["words"]), draw=sampling_config
    )
    assert sorted_tuples(collect_sorted_tuples(ranks_df, *COLUMNS)) == expected


def test_resample_selects_rows_similar_to_target_and_preserves_columns(spark):
    similar_rows = [(doc_id, prose(doc_id, 40, "xu yo wi")) for doc_id in range(4)]
    docs_df = documents(
        spark,
        [
            *similar_rows,
            similar_rows[0],
            *[(doc_id, prose(doc_id, 40)) for doc_id in range(4, 49)],
            *EDGE_CASE_ROWS,
        ],
    )
    sample_df = resample(docs_df, texts(spark, [prose(99, 5000, "xu yo wi")]))
    assert collect_sorted_tuples(sample_df, "doc_id", "text") == [
        similar_rows[0],
        *similar_rows,
    ]
    assert_conflicting_columns_unchanged(sample_df, docs_df)
    assert resample(docs_df.limit(0), docs_df).isEmpty()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_job_matches_brute_force_and_writes_sample(spark, test_data, tmp_path, name):
    if not (test_data / name).exists():
        pytest.skip(f"TEST_DATA_DIR has no folder {name}")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{test_data}/{name}/documents.parquet"), "doc_id", "text"
    )
    target = [
        text
        for (text,) in collect_sorted_tuples(
            spark.read.parquet(f"{test_data}/{name}/benchmark.parquet"), "text"
        )
    ]
    result_df = resample_documents(spark, str(test_data / name), str(tmp_path))
    assert set(dict(result_df.dtypes).values()) == {"bigint"}
    assert sorted_tuples(result_df.collect()) == reference_scores(rows, target)
    stored_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(stored_df, "doc_id") == collect_sorted_tuples(
        result_df.dropna(subset=["rank"]), "doc_id"
    )
