"""Text cleaning and matching. Whitespace follows the Unicode definition, which includes the no-break space."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"

_SPACE_CHARACTERS = "\t\n\v\f\r" + "".join(
    filter(str.isspace, map(chr, range(ord(" "), 0x3001)))
)


def with_number_boundaries(pattern: str) -> str:
    """Wrap a pattern so that matches must start with a digit and have no adjacent word characters."""
    return rf"(?=\d)(?<!{WORD_CHARACTER})(?:{pattern})(?!{WORD_CHARACTER})"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def trim_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit(_SPACE_CHARACTERS))


def spaced(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim. Null becomes an empty string."""
    whitespace_pattern = f"{SPACE}(?:{SPACE}+|(?<! ))"
    return F.trim(F.regexp_replace(or_empty(text), whitespace_pattern, " "))


def folded(text: Column | str) -> Column:
    """Normalize to Unicode NFKD, strip combining marks and uppercase. Null becomes an empty string.

    Spark has no normalization function but bundles ICU, which runs in the JVM. Java method calls
    block predicate pushdown, so filter rows before normalizing them.
    """
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        or_empty(text),
        F.lit(True),
    )
    return or_empty(F.upper(F.regexp_replace(decomposed, r"\p{M}", "")))


def normalize_join_key(text: Column | str) -> Column:
    """Uppercase and keep only A-Z and 0-9, so that identifiers with inconsistent punctuation match."""
    return F.regexp_replace(F.upper(or_empty(text)), "[^A-Z0-9]+", "")


def sanitize_file_name(text: Column | str) -> Column:
    """Replace each sequence of characters that are unsafe in a file name with a single underscore."""
    return F.regexp_replace(text, r"[^A-Za-z0-9_.\-]+", "_")


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return a capture group (possibly empty) from the first match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def extract_from_file_name(path: Column | str, pattern: str, group: int) -> Column:
    """Return a capture group if ``pattern`` matches the entire file name, otherwise null."""
    return first_match(file_name(path), rf"\A{pattern}\z", group)


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    return any_of(F.contains(text, F.lit(term)) for term in terms)


def contains_all(text: Column, terms: Iterable[str]) -> Column:
    return all_of(F.contains(text, F.lit(term)) for term in terms)


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first)).otherwise(
        otherwise
    )
