"""Line-level quality filtering: remove non-prose lines, then reject documents with too much text removed.

The line rules follow those published for web corpora (Raffel et al., 2020; Penedo et al., 2023).
Each document is evaluated within its own row using built-in functions, so there is no shuffle, and
a text of n words takes O(n log n) time.

The job entry point is ``check_quality``, at the end of the module.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.text import case_when, or_empty
from lotlens.llm.documents import unique_column_name
from lotlens.scale.evaluation import evaluate_once
from lotlens.scale.scratch import stage

# Terminal punctuation, and the closing quotes and brackets that may follow it.
SENTENCE_TERMINATORS = ".!?…:;。！？؟।"
CLOSING_PUNCTUATION = "\"')]»”’」』"

# Menu and breadcrumb separators, and link labels that count as navigation when alone on a line.
MENU_SEPARATORS = "|>»›·•/"
LINK_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "share",
    "print",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "learn more",
    "click here",
    "back to top",
    "skip to content",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "enable javascript",
    "lorem ipsum",
)

SYMBOL_PATTERN = "[#*$%&|<>]"
RULES = ("navigation", "boilerplate", "punctuation")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NOISE_PATTERN = rf"{SYMBOL_PATTERN}+|[!?]{{2,}}"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. Percentages are integers, so every comparison is exact."""

    min_menu_separators: int = 2
    max_menu_item_words: int = 3
    link_labels: Sequence[str] = LINK_LABELS
    notices: Sequence[str] = BOILERPLATE_PHRASES
    max_notice_chars: int = (
        200  # longer lines are treated as prose that only mentions the phrase
    )
    max_noise_percent: int = (
        30  # runs of symbols, or of ! and ?, per 100 words in a line
    )
    max_lost_percent: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule in ``RULES`` that a line fails, or null if it passes them all.

    Navigation matches a standalone link label, or short items between whitespace-delimited separators. Boilerplate
    matches a short line containing a notice. Punctuation matches a line that is noisy or lacks terminal punctuation.
    """
    num_words = _count_matches(line, _WORD_PATTERN)

    def is_menu(num_separators: Column) -> Column:
        has_short_items = (
            num_words - num_separators
            <= (num_separators + 1) * rules.max_menu_item_words
        )
        return (num_separators >= rules.min_menu_separators) & has_short_items

    def is_noisy(num_runs: Column) -> Column:
        return (num_runs > 1) & (num_runs * 100 > num_words * rules.max_noise_percent)

    is_short = F.length(line) <= rules.max_notice_chars
    num_separators = _count_matches(line, rf"\s[{re.escape(MENU_SEPARATORS)}](?!\S)")
    is_label = is_short & line.rlike(
        rf"(?iu)\A\P{{L}}*+{_build_phrase_pattern(rules.link_labels)}\P{{L}}*+\z"
    )
    is_notice = is_short & line.rlike(
        rf"(?iu)(?<!\p{{L}}){_build_phrase_pattern(rules.notices)}(?!\p{{L}})"
    )
    last_char = F.right(
        F.rtrim(line, F.lit(f"{CLOSING_PUNCTUATION} \t\v\f\r\N{NO-BREAK SPACE}")),
        F.lit(1),
    )
    fails_punctuation = ~last_char.isin(*SENTENCE_TERMINATORS) | evaluate_once(
        _count_matches(line, _NOISE_PATTERN), is_noisy
    )
    return case_when(
        zip(
            [
                is_label | evaluate_once(num_separators, is_menu),
                is_notice,
                fails_punctuation,
            ],
            RULES,
            strict=True,
        )
    )


def clean_lines(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of ``clean_text`` (the text with failing lines removed) and metrics for non-blank lines.

    ``line_chars`` counts the characters in non-blank lines and ``lost_chars`` those removed. Blank lines are preserved.
    """

    def classify_line(line: Column) -> Column:
        kind = F.when(
            line.rlike(_WORD_PATTERN),
            F.coalesce(first_failed_rule(line, rules), F.lit("prose")),
        ).otherwise("blank")
        return F.struct(line.alias("line"), kind.alias("kind"))

    def summarize_lines(classified_lines: Column) -> Column:
        def filter_lines(*kinds: str) -> Column:
            return F.filter(classified_lines, lambda entry: entry["kind"].isin(*kinds))[
                "line"
            ]

        non_blank_lines = filter_lines("prose", *RULES)
        counts = {
            "n_lines": F.size(non_blank_lines),
            "n_dup_lines": F.size(non_blank_lines)
            - F.size(F.array_distinct(non_blank_lines)),
            **{f"n_{rule}_lines": F.size(filter_lines(rule)) for rule in RULES},
            "line_chars": _count_characters(non_blank_lines),
            "lost_chars": _count_characters(filter_lines(*RULES)),
        }
        return F.struct(
            F.array_join(filter_lines("prose", "blank"), "\n").alias("clean_text"),
            *_to_long_columns(counts),
        )

    return evaluate_once(
        F.transform(F.split(text, "\n"), classify_line), summarize_lines
    )


def compute_word_metrics(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols`` and ``n_repeat_words``."""

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": _count_characters(words),
            "n_symbols": _count_matches(text, SYMBOL_PATTERN),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(*_to_long_columns(counts))

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), build_metrics
    )


def with_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), quality_col: str = "quality"
) -> DataFrame:
    """Add a ``quality_col`` struct of ``words`` (``compute_word_metrics``), ``lines`` (``clean_lines``) and quality flags.

    ``base_failed`` is true if the original text has too few words or too much repetition. ``kept`` is true
    if it passes those checks and cleaning removes at most ``max_lost_percent`` of its line characters.

    Null text is treated as empty and fails the word count check. Long texts are never truncated. Duplicate rows and
    other columns pass through, but an existing ``quality_col`` is replaced. Empty input yields empty output.
    """

    def add_quality_flags(metrics: Column) -> Column:
        word_metrics = metrics["words"]
        line_metrics = metrics["lines"]
        is_repetitive = (
            word_metrics["n_repeat_words"] * 100
            > word_metrics["n_words"] * rules.max_repeat_percent
        )
        base_failed = (word_metrics["n_words"] < rules.min_words) | is_repetitive
        within_loss_limit = (
            line_metrics["lost_chars"] * 100
            <= line_metrics["line_chars"] * rules.max_lost_percent
        )
        return metrics.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & within_loss_limit
        )

    text = or_empty("text")
    doc_metrics = F.struct(
        compute_word_metrics(text).alias("words"),
        clean_lines(text, rules).alias("lines"),
    )
    # The generator blocks predicate pushdown, which would evaluate each text twice: once to filter and once to project.
    return docs.withColumn(
        quality_col, F.explode(F.transform(F.array(doc_metrics), add_quality_flags))
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that ``with_quality`` keeps, with cleaned ``text`` and all other columns unchanged."""
    quality_col = unique_column_name(docs, "_quality")
    return _filter_and_clean(with_quality(docs, rules, quality_col), quality_col)


def _filter_and_clean(annotated_docs: DataFrame, quality_col: str) -> DataFrame:
    return (
        annotated_docs.filter(F.col(quality_col)["kept"])
        .withColumn("text", F.col(quality_col)["lines"]["clean_text"])
        .drop(quality_col)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""
    last_start = F.size(words) - _WINDOW_WORDS

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(
            " ", *[words[start + offset] for offset in range(_WINDOW_WORDS)]
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def get_word_positions(idx: Column) -> Column:
            starts = (sorted_ngrams[idx - 1]["start"], sorted_ngrams[idx]["start"])
            return F.array(
                *[start + offset for start in starts for offset in range(_WINDOW_WORDS)]
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), last_start),
            lambda idx: sorted_ngrams[idx]["text"] == sorted_ngrams[idx - 1]["text"],
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return evaluate_once(
        F.sort_array(F.transform(F.sequence(F.lit(0), last_start), build_ngram)),
        count_covered_words,
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _count_characters(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts))


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _to_long_columns(counts: dict[str, Column]) -> list[Column]:
    return [count.cast("long").alias(name) for name, count in counts.items()]


def check_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics for every document, remove its non-prose lines, and flag whether to keep it.

    If ``out_dir`` is set, write the kept documents with their cleaned text to ``documents.parquet`` there.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    quality_col = unique_column_name(docs, "_quality")
    annotated_docs = with_quality(docs, rules, quality_col)
    if out_dir:
        annotated_docs = stage(
            annotated_docs.withColumn("text", F.lit(None).cast("string"))
        )
        _filter_and_clean(annotated_docs, quality_col).write.parquet(
            f"{out_dir}/documents.parquet"
        )
    flattened = annotated_docs.select(
        "doc_id",
        f"{quality_col}.words.*",
        f"{quality_col}.lines.*",
        f"{quality_col}.base_failed",
        f"{quality_col}.kept",
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    line_cols = [
        "n_lines",
        *[f"n_{rule}_lines" for rule in RULES],
        "line_chars",
        "lost_chars",
    ]
    return flattened.select("doc_id", *base_cols, "kept", *line_cols)
