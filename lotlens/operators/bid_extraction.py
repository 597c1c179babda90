"""Extract winning bids from the page text of result reports.

Each buyer header is followed by that buyer's lots, one per line, with bid, fee and total. A header
applies from its own line onward, across pages. Only the first header and first bid on a line are parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.amounts import NUMBER_PATTERN, parse_number_token
from lotlens.functions.text import SPACE, all_of
from lotlens.operators.catalog_extraction import LOT_NUMBER_PATTERN
from lotlens.operators.documents import (
    SECTION_KEYS,
    Extraction,
    Extractor,
    Sections,
    context_page,
    preceding_sections_window,
    extract_if_contains,
    section_text,
)
from lotlens.scale.evaluation import built_once
from lotlens.schemas import BUYER

BUYER_LABEL = "CPF/CNPJ:"
AMOUNT_COLUMNS = ("lance", "tarifa", "total")

_INLINE_SPACE_PATTERN = rf"[{SPACE}&&[^\r\n]]"
_BUYER_HEADER_PATTERN = rf"{BUYER_LABEL}{_INLINE_SPACE_PATTERN}*([\dXx./-]+)"
_BID_PATTERN = (
    f"({LOT_NUMBER_PATTERN})"
    + f"{_INLINE_SPACE_PATTERN}+({NUMBER_PATTERN})" * len(AMOUNT_COLUMNS)
)
_BID_LINE_PATTERN = rf"\n(-?\d+)\|[^\n]*?{_BID_PATTERN}"


def extract_winning_bids(sections: Sections) -> Extraction:
    """Extract rows of ``page``, the masked buyer ID, ``lote``, ``lance``, ``tarifa`` and ``total``."""
    return Extraction.run(sections, bid_extractor())


def bid_extractor() -> Extractor:
    return Extractor(_extract_section_bids(), _forward_fill_buyer)


def is_bid_relevant_page() -> Column:
    """Check whether a page can affect its document's bids: it has a buyer header, a bid or an error."""
    return F.col("error").isNotNull() | F.col("text").rlike(
        f"{_BUYER_HEADER_PATTERN}|{_BID_PATTERN}"
    )


@built_once
def _extract_section_bids() -> Column:
    """Split the text before each buyer header line and parse the bids in each single-buyer block."""
    text = F.array_join(F.transform("pages", _prefix_lines_with_page), "")
    blocks = F.transform(
        F.split(text, rf"(?=\n[^\n]*?{_BUYER_HEADER_PATTERN})"), _parse_buyer_block
    )
    buyer_blocks = F.filter(blocks, lambda block: block["buyer"] != "")
    bids = F.flatten(
        F.transform(
            buyer_blocks,
            lambda block: F.transform(
                block["lines"], lambda line: _parse_bid(block["buyer"], line)
            ),
        )
    )
    return extract_if_contains(BUYER_LABEL, F.transform(bids, _with_readable_flag))


def _prefix_lines_with_page(page: Column) -> Column:
    """Prefix each line of the page's text with a newline, the page number and ``|``."""
    prefix = F.format_string("\n%d|", page["page"])
    return F.regexp_replace(page["text"], F.lit(r"[\r\n]+|\A"), prefix)


def _parse_buyer_block(text: Column) -> Column:
    return F.struct(
        F.regexp_extract(text, _BUYER_HEADER_PATTERN, 1).alias("buyer"),
        F.regexp_extract_all(text, F.lit(_BID_LINE_PATTERN), 0).alias("lines"),
    )


def _parse_bid(buyer: Column, line: Column) -> Column:
    page, lot, *tokens = (
        F.regexp_extract(line, _BID_LINE_PATTERN, group)
        for group in range(1, 3 + len(AMOUNT_COLUMNS))
    )
    amounts = [
        parse_number_token(token).alias(name)
        for token, name in zip(tokens, AMOUNT_COLUMNS, strict=True)
    ]
    return F.struct(
        page.cast("int").alias("page"), buyer.alias(BUYER), lot.alias("lote"), *amounts
    )


def _with_readable_flag(bid: Column) -> Column:
    return bid.withField(
        "readable", all_of(bid[name].isNotNull() for name in AMOUNT_COLUMNS)
    )


def _forward_fill_buyer(sections: DataFrame) -> DataFrame:
    """Prepend the last buyer header from the preceding sections to each section."""
    buyer_ids = F.regexp_extract_all(
        section_text(), F.lit(rf"{_BUYER_HEADER_PATTERN}[^\r\n]*"), 1
    )
    last_buyers = sections.select(
        *SECTION_KEYS, F.try_element_at(buyer_ids, F.lit(-1)).alias("buyer")
    )
    previous_buyers = last_buyers.select(
        *SECTION_KEYS,
        F.last("buyer", ignorenulls=True)
        .over(preceding_sections_window())
        .alias("buyer"),
    )
    header = context_page(F.concat(F.lit(BUYER_LABEL), "buyer"))
    return sections.join(previous_buyers, SECTION_KEYS).withColumn(
        "pages", F.concat(F.array(header), "pages")
    )
