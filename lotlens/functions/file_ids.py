"""Parse the auction stem and issue timestamp from a file ID.

An ID is the first sequence of 20 or more digits in a file name. There are three parsing strategies:

* trailing: the last 14 digits are the issue timestamp, and the rest is the auction stem;
* first: the timestamp starts at the first candidate date, i.e. ``20`` followed by six digits;
* valid: like first, but a candidate must have a month of 1-12 and a day of 1-31.

Stems often contain date-like digits, so the strategies can disagree. The last two are retained because
existing auction keys were generated with them. Scans run left to right and skip rejected candidates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlens.functions.text import first_match, null_if_empty

FILE_ID = r"\d{20,}"
TIMESTAMP_DIGITS = 14

_CANDIDATE_DATE_PATTERN = r"20\d{6}"
_PLAUSIBLE_DATE_PATTERN = r"20\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])"
_TIME_PATTERN = r"(?:\d{6})?"


def file_id(name: Column | str) -> Column:
    return F.regexp_substr(name, F.lit(FILE_ID))


def stem(identifier: Column | str) -> Column:
    return F.left(identifier, F.length(identifier) - TIMESTAMP_DIGITS)


def issued(identifier: Column | str) -> Column:
    return F.right(identifier, F.lit(TIMESTAMP_DIGITS))


def issue_month(identifier: Column | str) -> Column:
    """Return the issue month as yyyy-MM, or null if the timestamp does not start with a plausible date."""
    return F.regexp_replace(
        first_match(issued(identifier), rf"\A{_PLAUSIBLE_DATE_PATTERN}"),
        r"(\d{4})(\d\d)\d\d",
        "$1-$2",
    )


def first_prefix(identifier: Column | str) -> Column:
    return first_match(identifier, rf"\A(\d*?){_CANDIDATE_DATE_PATTERN}", 1)


def first_stamp(identifier: Column | str) -> Column:
    return _pad_timestamp(
        F.regexp_extract(identifier, _CANDIDATE_DATE_PATTERN + _TIME_PATTERN, 0)
    )


def valid_prefix(identifier: Column | str) -> Column:
    return first_match(
        identifier,
        rf"\A((?:(?!{_PLAUSIBLE_DATE_PATTERN})(?:{_CANDIDATE_DATE_PATTERN}|\d))*+){_PLAUSIBLE_DATE_PATTERN}",
        1,
    )


def valid_stamp(identifier: Column | str) -> Column:
    """Extract the last plausible date and its time. Relies on a repeated regex group keeping its last capture."""
    return _pad_timestamp(
        F.regexp_extract(
            identifier,
            rf"\A(?:({_PLAUSIBLE_DATE_PATTERN}{_TIME_PATTERN})|{_CANDIDATE_DATE_PATTERN}{_TIME_PATTERN}|\d)*+",
            1,
        )
    )


def timestamp_to_date(timestamp: Column | str) -> Column:
    return F.regexp_replace(timestamp, r"(\d{4})(\d\d)(\d\d)\d*", "$1-$2-$3").try_cast(
        "date"
    )


def _pad_timestamp(digits: Column) -> Column:
    return F.rpad(null_if_empty(digits), TIMESTAMP_DIGITS, "0")
