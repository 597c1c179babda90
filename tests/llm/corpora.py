"""Small test corpora. All texts, insults, labels and addresses in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score _score kept size row_key _row_key _keeps_one _decided_row _copies copies _hash _bucket _slot _entry0 "
    "_lookup__slot bucket depth hash bytes fingerprint recipe label data doc spans length address rule weight a.b "
    "quality _quality key content rank place counts buckets position entry salt part vector status"
).split()

# Null, empty and whitespace-only texts, null and duplicate IDs, a duplicate row, and non-ASCII characters.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f"),
    (None, "a text without an id"),
    (None, None),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (904, "the same id on another text"),
    (-905, "Ünï\0cödé\N{NO-BREAK SPACE}字 😀"),
]


def prose(
    seed: int, words: int, syllables: str = "ka lo mi ne su ra ti vo pe du ba zo"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text``, ``extra_schema`` and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_df(
            spark,
            rows,
            ", ".join(filter(None, ["doc_id long, text string", extra_schema])),
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).select(
        "*", *[F.lit("other").alias(name) for name in CONFLICTING_COLUMNS]
    )


def sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_conflicting_columns_unchanged(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert {row[name] for row in result.collect() for name in CONFLICTING_COLUMNS} <= {
        "other"
    }
