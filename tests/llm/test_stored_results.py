"""Test that the output each job writes to ``out_dir`` matches the summary it returns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotlens.llm.byte_bpe import ByteBpe, decode, tokenize_documents
from lotlens.llm.exact_duplicates import find_exact_duplicates
from lotlens.llm.language import identify_languages
from lotlens.llm.mixing import mix_sources
from lotlens.llm.neighbours import find_nearest_neighbours, search
from lotlens.llm.repeated_passages import remove_repeated_passages
from lotlens.llm.simhash import find_near_duplicates
from lotlens.llm.toxicity import score_toxicity
from lotlens.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, sorted_tuples, prose

# Synthetic documents. The first two are exact duplicates.
ROWS = [(1, prose(1, 200)), (2, prose(1, 200)), (3, prose(3, 200)), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    source = F.when(F.col("doc_id") == 3, "books").otherwise("web")
    docs_df = make_df(spark, ROWS, "doc_id long, text string").withColumns(
        {"lang": F.lit("xx"), "source": source}
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, [(1, 0), (3, 0)], "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize("job", [find_exact_duplicates, find_near_duplicates])
def test_stores_one_document_per_duplicate_group(spark, data_dir, tmp_path, job):
    deduped_df = job(spark, data_dir, str(tmp_path)).filter(F.col("kept"))
    stored_ids = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/documents.parquet"), "doc_id"
    )
    assert stored_ids == collect_sorted_tuples(deduped_df, "doc_id")
    assert [stored_ids.count((doc_id,)) for doc_id in (1, 2, 3, 904)] == [1, 0, 1, 2]


@pytest.mark.parametrize(
    ("job", "name"), [(identify_languages, "languages"), (score_toxicity, "toxicity")]
)
def test_every_row_has_a_stored_prediction(spark, data_dir, tmp_path, job, name):
    job(spark, data_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/{name}").filter(
        F.col("score").between(0, 1)
    )
    assert sorted_tuples(collect_sorted_tuples(stored_df, "doc_id")) == sorted_tuples(
        row[:1] for row in ROWS
    )


def test_stored_tokens_decode_to_original_text(spark, data_dir, tmp_path):
    tokenize_documents(spark, data_dir, str(tmp_path))
    decoded_rows = decode(
        spark.read.parquet(f"{tmp_path}/tokens"), ByteBpe.from_file()
    ).collect()
    texts = [(row.doc_id, bytes(row.decoded).decode()) for row in decoded_rows]
    assert sorted_tuples(texts) == sorted_tuples(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_stores_first_occurrence_of_repeated_passage(spark, data_dir, tmp_path):
    remove_repeated_passages(spark, data_dir, str(tmp_path), keep_first=True)
    retained_bytes = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/passages"), "doc_id", "kept"
        )
    )
    assert [bytes(retained_bytes[doc_id]).decode() for doc_id in (1, 2, 3)] == [
        ROWS[0][1],
        "",
        ROWS[2][1],
    ]


def test_stored_mix_respects_weights_table(spark, data_dir, tmp_path):
    make_df(spark, [("books", 1.0)], "source string, weight double").write.parquet(
        f"{tmp_path}/weights"
    )
    plan_df = mix_sources(spark, data_dir, str(tmp_path), f"{tmp_path}/weights")
    assert Counter(
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/documents.parquet"), "doc_id", "text"
        )
    ) == {ROWS[2]: 3}
    assert collect_sorted_tuples(
        plan_df.filter(F.col("copies") > 0), "doc_id", "copies"
    ) == [(3, 3)]


def test_stored_index_can_be_reloaded_and_queried(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    make_df(
        spark, [(vec_id, [vec_id, 1.0]) for vec_id in range(40)], schema
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    find_nearest_neighbours(spark, str(tmp_path), str(tmp_path))
    result_df = search(
        spark.read.parquet(f"{tmp_path}/index"),
        make_df(spark, [(99, [7.25, 1.0])], schema),
        3,
    )
    assert collect_sorted_tuples(result_df, "rank", "vec_id") == [
        (1, 7),
        (2, 8),
        (3, 6),
    ]


def test_verdicts_use_stored_rules_and_redirects(spark, tmp_path):
    # Synthetic URLs.
    pages = [(1, "http://short.test/a", None), (2, "http://short.test/b", None)]
    make_df(spark, pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    make_df(spark, [("block", "bad.test", "/")], RULE_SCHEMA).write.parquet(
        f"{tmp_path}/rules"
    )
    redirects_df = make_df(
        spark,
        [("http://short.test/a", "https://www.bad.test/x")],
        "url string, location string",
    )
    redirects_df.write.parquet(f"{tmp_path}/redirects")
    filter_urls(
        spark,
        str(tmp_path),
        str(tmp_path),
        f"{tmp_path}/rules",
        f"{tmp_path}/redirects",
    )
    stored_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert collect_sorted_tuples(stored_df, "page_id", "verdict", "inherited_rule") == [
        (1, "block", "bad.test/"),
        (2, "allow", None),
    ]
