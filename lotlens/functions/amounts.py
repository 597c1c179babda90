"""Parse numbers from text. Malformed values return null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlens.functions.text import trim_whitespace

NUMBER_PATTERN = r"[\d.,]+"

# Matches the weight in a lot description, e.g. "PESO DO LOTE: 2,50G".
WEIGHT_PATTERN = rf"(?iu)PESO\s*[^:]{{0,50}}\s*LOTE\s*:\s*({NUMBER_PATTERN})\s*G"


def parse_number_token(token: Column | str) -> Column:
    """Parse a numeric token with dots as thousands separators and a comma as the decimal separator."""
    return F.replace(F.replace(token, F.lit(".")), F.lit(","), F.lit(".")).try_cast(
        "double"
    )


def parse_brazilian_number(text: Column | str) -> Column:
    """Parse ``1.234,56`` as 1234.56. Return null unless the entire trimmed text is a number in this format."""
    return parse_number_token(
        F.regexp_extract(trim_whitespace(text), rf"\A{NUMBER_PATTERN}\z", 0)
    )


def parse_brl_price(text: Column | str) -> Column:
    """Parse ``R$ 1.234,56`` as 1234.56. Return null unless the text starts with the currency symbol."""
    return parse_brazilian_number(F.regexp_extract(text, r"(?s)\AR\$(.*)", 1))


def extract_weight_text(description: Column | str) -> Column:
    """Extract the unparsed weight in grams from a whitespace-normalized description; empty string if absent."""
    return F.regexp_extract(description, WEIGHT_PATTERN, 1)


def parse_plain_number(text: Column | str) -> Column:
    """Parse a number with optional sign, decimal point and exponent. A cast alone would also accept ``12d``."""
    pattern = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
    return F.regexp_extract(trim_whitespace(text), pattern, 0).try_cast("double")
