import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotlens.llm.line_quality import (
    QualityRules,
    check_quality,
    clean_documents,
    first_failed_rule,
    with_quality,
)
from tests.helpers import evaluate, executed_plan, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    sorted_tuples,
    prose,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic web page lines, mapped to the first rule they fail (None if they pass).
LINE_CASES = {
    "The ring was sold on Monday.": None,
    '  He asked: "Is it gold?"  \r': None,
    "これは指輪です。": None,
    "Smith & Sons paid 5% more than the reserve, and $3 in fees.": None,
    "It fell by 5%.": None,
    "Either this / or that is what the buyers / wanted most of all in that long and rainy week.": None,
    "Home is where the heart is.": None,
    f"{prose(1, 40)} and so the privacy policy changed.": None,
    "Home | Rings | Gold coins | Contact us.": "navigation",
    "Shop » Watches » Sale": "navigation",
    "« Read more…": "navigation",
    "© 2026 Example. All Rights Reserved.": "boilerplate",
    "This site uses cookies!": "boilerplate",
    "Latest offers": "punctuation",
    '")': "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "gold### rings$$$ for&&& sale.": "punctuation",
}


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def run_quality_check(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return check_quality(spark, str(folder))


def test_reports_first_failed_rule_for_each_line(spark):
    assert (
        dict(
            zip(
                LINE_CASES,
                evaluate(spark, first_failed_rule(F.col("value")), LINE_CASES),
            )
        )
        == LINE_CASES
    )


def test_phrase_lists_can_be_overridden_or_disabled(spark):
    rule = first_failed_rule(
        F.col("value"), QualityRules(link_labels=(), notices=["(c) ÉDITEUR"])
    )
    assert evaluate(spark, rule, ["Home.", "All rights reserved.", "(c) éditeur."]) == [
        None,
        None,
        "boilerplate",
    ]


def test_base_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "a b",
        "é😀",
        "#",
        "<",
        "\N{NO-BREAK SPACE}",
        " ",
        " ",
        "\t",
        "\n",
        "\r\n",
        "\v",
        "\x1c",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(300)]
    half_repeated = " ".join(["x y z w v"] * 5 + [f"u{i}" for i in range(25)])
    rows += [
        (300, "a a a"),
        (301, "a a a a"),
        (302, half_repeated),
        (303, f"v {half_repeated}"),
        *EDGE_CASE_ROWS,
    ]
    expected = [reference_quality_metrics(*row) for row in rows]
    assert [row[-2:] for row in expected[300:304]] == [
        (0, True),
        (4, True),
        (25, False),
        (26, True),
    ]
    assert sorted_tuples(
        collect_sorted_tuples(run_quality_check(spark, tmp_path, rows), *BASE_COLUMNS)
    ) == sorted_tuples(expected)


def test_long_texts_are_measured_without_truncation(spark, tmp_path):
    long_text = prose(1, 300_000)
    rows = [
        (1, f"{long_text}."),
        (2, long_text.replace(" ", ".\n", 100_000)),
        (3, "ab " * 300_000),
        (4, '"' * 2_000_000),
    ]
    result = run_quality_check(spark, tmp_path, rows)
    assert collect_sorted_tuples(result, *BASE_COLUMNS, "kept") == [
        (*reference_quality_metrics(*row), row[0] == 1) for row in rows
    ]


def test_removes_failing_lines_and_drops_documents_over_removal_threshold(spark):
    body = f"{prose(2, 200)[:699]}."
    rows = [
        (1, f"Home | Rings | Coins\n{body}\n\n{body[:80]}!\nAll rights reserved."),
        (2, f"{body}\n{'x' * 300}"),
        (3, f"{body}\n{'x' * 301}"),
        (4, "Too short, though it is prose."),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, [*rows, rows[1]])
    cleaned = clean_documents(docs)
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == [
        (1, f"{body}\n\n{body[:80]}!"),
        (2, body),
        (2, body),
    ]
    assert_conflicting_columns_unchanged(cleaned, docs)
    counts = (
        with_quality(docs.filter("doc_id = 1"))
        .select("quality.lines.*")
        .drop("clean_text")
    )
    assert collect_sorted_tuples(counts) == [(4, 0, 1, 1, 0, 821, 40)]
    assert clean_documents(docs.limit(0)).isEmpty()


def test_quality_is_evaluated_once_without_python_udfs_or_shuffles(spark, test_data):
    plan = executed_plan(
        clean_documents(spark.read.parquet(f"{test_data}/sf0.001/documents.parquet"))
    )
    assert plan.count("sort_array") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_job_matches_brute_force_and_writes_passing_documents(
    spark, test_data, tmp_path, name
):
    if not (test_data / name).exists():
        pytest.skip(f"TEST_DATA_DIR has no folder {name}")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{test_data}/{name}/documents.parquet"), "doc_id", "text"
    )
    result = check_quality(spark, str(test_data / name), str(tmp_path))
    assert collect_sorted_tuples(result, *BASE_COLUMNS) == [
        reference_quality_metrics(*row) for row in rows
    ]
    assert result.filter("base_failed and kept").isEmpty()
    written_docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(written_docs, "doc_id") == collect_sorted_tuples(
        result.filter("kept"), "doc_id"
    )


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, test_data):
    folder = str(test_data / "sf0.01")
    labeled_results = check_quality(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        collect_sorted_tuples(
            labeled_results.filter("not base_failed")
            .groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
