"""Extract dates from free-form text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlens.functions.text import first_match

ISO_DATE = r"\d{4}-\d{2}-\d{2}"
DAY_FIRST_DATE = r"(\d{2})/(\d{2})/(\d{4})"


def extract_date(text: Column | str, day_first: bool = False) -> Column:
    """Extract the first yyyy-MM-dd date, falling back to the first dd/MM/yyyy date only if there is no match.

    ``day_first`` reverses the format precedence. Invalid dates return null.
    """
    iso_match = first_match(text, ISO_DATE)
    day_first_as_iso = F.regexp_replace(
        first_match(text, DAY_FIRST_DATE), DAY_FIRST_DATE, "$3-$2-$1"
    )
    date_str = (
        F.coalesce(day_first_as_iso, iso_match)
        if day_first
        else F.coalesce(iso_match, day_first_as_iso)
    )
    # Reject year 0: Spark accepts it, but it is not a valid calendar year and clients cannot represent it.
    return F.replace(date_str, F.lit("0000-"), F.lit("?")).try_cast("date")


def format_year_month(date: Column | str) -> Column:
    return F.date_format(date, "yyyy-MM")
