import hashlib
import re
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotlens.llm.exact_duplicates import (
    EXACT_DUPLICATES_SQL,
    ContentDefinedChunker,
    build_chunk_recipes,
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_exact_duplicates,
)
from tests.helpers import assert_same_rows, evaluate
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    sorted_tuples,
    prose,
)

SMALL_CHUNKS = ContentDefinedChunker(min_bytes=4, max_bytes=40, window=3)
LONG_TEXT = prose(0, 200_000)
ROWS = [
    *EDGE_CASE_ROWS,
    *[(doc_id, prose(doc_id % 7, 300)) for doc_id in range(20)],
    (30, "ab c"),
    (31, "a bc"),
    (32, "a\tb\nc"),
    (33, "a\N{NO-BREAK SPACE}bc"),
    (34, "ABC"),
    (40, LONG_TEXT),
    (41, LONG_TEXT.replace(" ", "\r\n")),
    (42, LONG_TEXT + "!"),
]


def reference_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[normalized].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    for normalized, members in groups.items():
        members.sort(key=lambda member: member[:3])
        digest = hashlib.sha256(normalized.encode()).hexdigest()
        for rank, member in enumerate(members):
            yield member[3], members[0][3], len(members), rank == 0, digest


def test_groups_match_brute_force(spark):
    assert sorted_tuples(
        exact_duplicate_groups(documents(spark, ROWS)).collect()
    ) == sorted_tuples(reference_duplicates(ROWS))


def test_chunk_ids_are_widened_on_collision(spark):
    rows = [(doc_id, f"{doc_id % 900}") for doc_id in range(1000)]
    docs = documents(spark, rows)
    assert (
        len(build_chunk_recipes(docs, SMALL_CHUNKS, id_bytes=1).first().recipe[0]) == 4
    )
    assert sorted_tuples(
        exact_duplicate_groups(docs, SMALL_CHUNKS, id_bytes=1).collect()
    ) == sorted_tuples(reference_duplicates(rows))


def test_documents_with_reordered_chunks_are_not_duplicates(spark):
    first, second, *_ = evaluate(
        spark, SMALL_CHUNKS.chunks(F.col("value")), [prose(1, 99).replace(" ", "")]
    )[0]
    docs = documents(
        spark, [(1, (first + second).decode()), (2, (second + first).decode())]
    )
    recipe_a, recipe_b = (
        row.recipe for row in build_chunk_recipes(docs, SMALL_CHUNKS).collect()
    )
    assert recipe_a == recipe_b[::-1]
    assert [
        row.kept for row in exact_duplicate_groups(docs, SMALL_CHUNKS).collect()
    ] == [True, True]


@pytest.mark.parametrize(
    "syllables",
    [
        "ka lo mi ne su ra ti vo pe du",
        "山 川 田 中 人 口 木 火 水 金 土 日 月 花 鳥 風",
    ],
)
def test_insertion_changes_only_nearby_chunks(spark, syllables):
    text = prose(2, 20_000, syllables).replace(" ", "")
    before, after, empty = evaluate(
        spark,
        ContentDefinedChunker().chunks(F.col("value")),
        [text, "inserted" + text, ""],
    )
    assert b"".join(before) == text.encode() and empty == []
    assert max(map(len, before)) <= ContentDefinedChunker().max_bytes
    assert len(set(before) & set(after)) > 0.8 * len(before)


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "a b"), (2, "a  b"), (3, "ab")])
    deduplicated = drop_exact_duplicates(docs)
    assert sorted_tuples(
        deduplicated.select("doc_id", "text").collect()
    ) == sorted_tuples([*EDGE_CASE_ROWS[2:4], *EDGE_CASE_ROWS[6:], (2, "a  b")])
    assert_conflicting_columns_unchanged(deduplicated, docs)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, test_data):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(test_data / "sf0.01" / "documents.parquet")
        )
        expected = pa.table(connection.sql(EXACT_DUPLICATES_SQL))
    assert_same_rows(find_exact_duplicates(spark, str(test_data / "sf0.01")), expected)
