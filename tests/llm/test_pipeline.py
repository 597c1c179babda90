import hashlib
from collections import Counter

import corpus_pipeline
from lotlens.scale.scratch import stage
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm import test_exact_duplicates, test_simhash
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose


def test_each_stage_consumes_previous_stage_output(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_tuples(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    toxicity_labels = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "toxic"
        )
    )
    counts_before, counts_after = (
        Counter(toxicity_labels.get(doc_id) for doc_id, _ in rows)
        for rows in (raw, filtered)
    )
    assert (
        counts_after[1] < 0.15 * counts_before[1]
        and counts_after[0] > 0.97 * counts_before[0]
    )
    assert set(dict(exact_deduped)) == {
        row[1] for row in test_exact_duplicates.reference_duplicates(filtered)
    }
    assert set(dict(near_deduped)) == {
        row[2] for row in test_simhash.reference_clusters(exact_deduped)
    }
    assert len(raw) > len(filtered) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) in (2, 3)
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in mixed
    ]
    assert collect_sorted_tuples(stage_dfs[-1], "doc_id", "decoded_sha256") == digests


def run_pipeline(spark, data_dir, rows, labels):
    documents(spark, rows, "source string").write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [(*row, None) for row in [*EDGE_CASE_ROWS, (1, prose(1, 300_000))]]
    result_df = run_pipeline(spark, tmp_path, rows, [(904, 0), (None, None)])
    assert collect_sorted_tuples(result_df, "doc_id") == [
        (None,),
        (-905,),
        (1,),
        (904,),
        (904,),
    ]


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).isEmpty()
