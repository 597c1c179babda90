import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings, strategies

from lotlens.llm.repeated_passages import (
    SuffixArray,
    remove_repeated_passages,
    remove_repeats,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_tuples, prose


def reference_passage_removal(rows, min_bytes, keep_first):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts, first_occurrences = Counter(), {}
    for doc_id, data in sorted(
        encoded_rows, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        for start in range(len(data) - min_bytes + 1):
            counts[data[start : start + min_bytes]] += 1
            first_occurrences.setdefault(
                data[start : start + min_bytes], (doc_id, start)
            )
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if (
                first_occurrences[window] != (doc_id, start)
                if keep_first
                else counts[window] > 1
            ):
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained_bytes


def run_passage_removal(spark, rows, *options):
    result_rows = remove_repeats(documents(spark, rows), *options).collect()
    return sorted_tuples(
        (*row[:3], list(map(tuple, row.spans)), row.kept) for row in result_rows
    )


def make_corpus_with_repeats() -> list[tuple]:
    """Build a corpus with repeats near the minimum length, a passage in most documents, and periodic texts."""
    rng = random.Random(0)
    source_text = prose(0, 60)
    common_passage = prose(1, 8)
    rows = []
    for doc_id in range(120):
        start = rng.randrange(len(source_text))
        shared_passage = source_text[start : start + rng.randint(12, 30)]
        rows.append(
            (
                doc_id,
                f"{prose(doc_id + 9, 5)}{shared_passage}é{prose(doc_id + 999, 3)}{common_passage * (doc_id % 3)}{doc_id}",
            )
        )
    periodic_texts = ["a" * 16, "b" * 17, "xyz" * 2000, "c" * 5000]
    cross_boundary_texts = ["split between tw", "o documents here", "between two docu"]
    return [
        *EDGE_CASE_ROWS,
        *rows,
        *enumerate(periodic_texts + cross_boundary_texts, 200),
        (None, common_passage),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=4
    )
)
def test_longest_previous_factors_match_brute_force(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    lengths, sources = SuffixArray(texts).longest_previous_factors(1)
    for position, (suffix, length, source) in enumerate(
        zip(suffixes, lengths, sources, strict=True)
    ):
        assert length == max(
            (
                len(os.path.commonprefix([suffix, previous]))
                for previous in suffixes[:position]
            ),
            default=0,
        )
        assert not length or (
            source < position and suffixes[source].startswith(suffix[:length])
        )


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("share_bytes", [1 << 20, 300])
def test_removal_matches_brute_force_regardless_of_partitioning(
    spark, keep_first, share_bytes
):
    rows = make_corpus_with_repeats()
    assert run_passage_removal(
        spark, rows, 16, keep_first, share_bytes
    ) == sorted_tuples(reference_passage_removal(rows, 16, keep_first))


def test_detects_passages_at_any_offset_in_long_text(spark):
    long_text = prose(5, 400_000)
    offsets = [0, 2**17 - 200, 2**20 - 1, len(long_text) - 400]
    rows = [
        (1, long_text),
        *[(2 + start, f"#{long_text[start : start + 400]}#") for start in offsets],
        (0, long_text[9000:9399]),
    ]
    spans = {row[0]: row[3] for row in run_passage_removal(spark, rows, 400, False)}
    assert spans == {0: [], 1: [(start, start + 400) for start in offsets]} | {
        2 + start: [(1, 401)] for start in offsets
    }


def test_empty_input_returns_no_rows(spark):
    assert run_passage_removal(spark, []) == []


def flag_repeated_ngrams(rows, ngram_size):
    words_per_doc = [(text or "").encode().split() for _, text in rows]
    ngrams_per_doc = [
        list(zip(*(words[offset:] for offset in range(ngram_size))))
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    return [any(counts[ngram] > 1 for ngram in ngrams) for ngrams in ngrams_per_doc]


def test_passage_of_many_short_words_is_flagged_but_not_removed(spark):
    def make_row(seed, passage):
        return (
            seed,
            f"{prose(seed, 30)} <{seed} {passage} {seed}> {prose(-seed - 9, 30)}",
        )

    long_passage, short_passage = (
        " ".join(f"{letter}{i}" for i in range(count))
        for letter, count in [("a", 51), ("b", 50)]
    )
    rows = [
        make_row(1, long_passage),
        make_row(2, long_passage.replace(" ", "\n")),
        make_row(3, short_passage),
        make_row(4, short_passage),
        (5, None),
    ]
    result_df = remove_repeats(documents(spark, rows), keep_first=False, min_words=51)
    assert collect_sorted_tuples(result_df, "doc_id", "n_removed", "repeats_words") == [
        (doc_id, 0, doc_id < 3) for doc_id, _ in rows
    ]


def test_job_removes_all_occurrences(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            *id_and_counts,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            retained_bytes.decode(errors="replace"),
            spans,
            flagged,
        )
        for (*id_and_counts, spans, retained_bytes), flagged in zip(
            reference_passage_removal(rows, 400, False), flag_repeated_ngrams(rows, 51)
        )
    ]
    actual = remove_repeated_passages(spark, data_dir).collect()
    assert sorted_tuples(
        (*row[:6], list(map(tuple, row.spans)), row.repeats_words) for row in actual
    ) == sorted_tuples(expected)
