"""A trigram index for file pruning in text searches.

A row can match only if it contains every trigram of the pattern's literal parts. Trigrams are indexed
per stripe of a file's rows, so they must also occur in the same stripe. The index can return false
positives, so candidate files are still searched with the full pattern.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each index row holds a bitmask with one bit for each of the 64 stripes in a file section.
STRIPE_ROWS = 128
_SECTION_ROWS = 64 * STRIPE_ROWS

# Above this many candidate files, the search is not selective enough for pruning to help.
MAX_LISTED_FILES = 20_000


def trigram_index(df: DataFrame, text: Column) -> DataFrame:
    """Index the trigrams of ``text``, with one ``stripes`` bitmask per ``month``, ``trigram``, ``file`` and ``section``."""
    trigram = F.explode(F.regexp_extract_all("text", F.lit("(?s)(?=(...))."), 1)).alias(
        "trigram"
    )
    section = F.floor(F.col("file_row") / _SECTION_ROWS).alias("section")
    stripe_bit = F.expr(
        f"shiftleft(1L, int(file_row % {_SECTION_ROWS} div {STRIPE_ROWS}))"
    ).alias("stripe")
    exploded = df.select(
        "month", "file", section, stripe_bit, text.alias("text")
    ).select("*", trigram)
    return exploded.groupBy("month", "trigram", "file", "section").agg(
        F.bit_or("stripe").alias("stripes")
    )


def required_trigrams(pattern: str) -> set[str]:
    """Return the trigrams a string must contain to match ``pattern``, where ``%`` and ``_`` are wildcards."""
    return {
        literal[start : start + 3]
        for literal in re.split("[%_]", pattern)
        for start in range(len(literal) - 2)
    }


def candidate_file_filter(
    index: DataFrame, trigrams: set[str], max_files: int = MAX_LISTED_FILES
) -> Column:
    """Build a predicate for files with all ``trigrams`` in one stripe. Skips pruning above ``max_files`` candidates."""
    by_section = index.filter(F.col("trigram").isin(trigrams)).groupBy(
        "file", "section"
    )
    section_matches = by_section.agg(
        ((F.count("*") == len(trigrams)) & (F.bit_and("stripes") != 0)).alias("has_all")
    )
    files = [
        file
        for (file,) in section_matches.filter(F.col("has_all"))
        .select("file")
        .distinct()
        .take(max_files + 1)
    ]
    return F.col("file").isin(files) if len(files) <= max_files else F.lit(True)
