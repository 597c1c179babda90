import base64
import hashlib
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from lotlens.llm.byte_bpe import (
    RANK_FILE,
    SPLIT_PATTERN,
    ByteBpe,
    decode,
    encode,
    tokenize_documents,
)
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    sorted_tuples,
    prose,
)


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file()


@pytest.fixture(scope="module")
def finely_cut():
    return ByteBpe.from_file(piece_chars=3)


@settings(max_examples=500, deadline=None, database=None)
@given(
    text=strategies.text(
        "aesltr'1 ,.\n\t\r\x1c\x85\xa0\u2028\u3000\u0301é字。😀", max_size=60
    )
    | strategies.text()
)
def test_chunking_preserves_token_ids(library, finely_cut, text):
    assert finely_cut.encode(text).tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("length", [100, 60_000, 70_000])
def test_rare_characters_match_tiktoken_for_any_prefix_length(
    library, vocabulary, length
):
    for rare_char in "\u0558\u088f\u1c89\U00010d4a\U000323b0":
        text = f"{'я' * length}{rare_char}'s"
        assert vocabulary.encode(text).tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize(
    ("run", "length"), [*[(run, 1_100_000) for run in "a7="], (" \n\u3000", 90_000)]
)
def test_long_character_runs_match_tiktoken(library, vocabulary, run, length):
    for text in (f"x{run * length}y z", f"x {run * length}"):
        assert vocabulary.encode(text).tolist() == library.encode_ordinary(text)


def test_whitespace_run_that_overflows_tiktoken_is_encoded_as_one_match(
    library, vocabulary
):
    x_id, double_newline_id, newline_id, y_id = (
        library.encode_single_token(token) for token in ("x", "\n\n", "\n", "y")
    )
    assert vocabulary.encode("x" + "\n" * 1_100_001 + "y").tolist() == [
        x_id,
        *[double_newline_id] * 550_000,
        newline_id,
        y_id,
    ]


@pytest.mark.parametrize("run", [" ", "\xa0", "a", "字"])
def test_million_character_run_round_trips(vocabulary, run):
    text = f"x{run * 1_100_000}y z"
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, library, vocabulary):
    rows = [*EDGE_CASE_ROWS, (1, "<|endoftext|>"), (2, prose(0, 500_000))]
    docs = documents(spark, rows)
    result = decode(
        encode(
            docs.withColumns({"token_ids": F.lit(1), "decoded": F.lit(1)}), vocabulary
        ),
        vocabulary,
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted_tuples(
        result.select("doc_id", "token_ids", "decoded").collect()
    ) == sorted_tuples(expected)
    assert_conflicting_columns_unchanged(
        result.drop("token_ids", "decoded"), docs.drop("text")
    )
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).isEmpty()


def test_decode_returns_raw_bytes_or_null(spark, library, vocabulary):
    token_id_lists = [
        [library.encode_single_token(b"\xf0")],
        [],
        None,
        [1, None],
        [10**8],
        [-1],
    ]
    decoded = decode(
        make_df(spark, enumerate(token_id_lists), "place int, token_ids array<int>"),
        vocabulary,
    )
    assert [row[1] for row in collect_sorted_tuples(decoded, "place", "decoded")] == [
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_job_returns_token_counts_and_digests(spark, library, test_data):
    def build_expected_row(doc_id, text):
        token_ids = library.encode_ordinary(text)
        hash_inputs = (" ".join(map(str, token_ids)), text)
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    docs = pq.read_table(
        test_data / "sf0.001" / "documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    actual = tokenize_documents(spark, str(test_data / "sf0.001")).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        build_expected_row(**doc) for doc in docs
    )
