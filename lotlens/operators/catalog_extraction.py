"""Extract catalog lots from page text.

A lot's text block runs from its lot number to the next lot number and can span pages. A block is
valid if it also has a contract number and a price. The remaining text is the description.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.amounts import (
    NUMBER_PATTERN,
    parse_number_token,
    extract_weight_text,
)
from lotlens.functions.text import spaced, with_number_boundaries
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

# Lot and contract number formats.
LOT_NUMBER_PATTERN = r"\d{4}\.\d{6}-\d"
LOT_NUMBER_LENGTH = 13
CONTRACT_NUMBER_PATTERN = r"\d{4}\.\d{3}\.\d{8}-\d"

_BOUNDED_LOT_PATTERN = with_number_boundaries(LOT_NUMBER_PATTERN)
_BOUNDED_CONTRACT_PATTERN = with_number_boundaries(CONTRACT_NUMBER_PATTERN)
_PRICE_PATTERN = rf"R\$ *({NUMBER_PATTERN})"


def extract_catalog_lots(sections: Sections) -> Extraction:
    """Extract ``lote``, ``contrato``, ``descricao``, ``valor_minimo``, ``peso_g`` and ``raw_text`` for each lot."""
    return Extraction.run(sections, lot_extractor())


def lot_extractor() -> Extractor:
    return Extractor(_extract_section_lots(), _append_continuations)


@built_once
def _extract_section_lots() -> Column:
    # The leading space guarantees a chunk before the first lot, so index 0 is always safe to drop.
    chunks = F.split(
        F.concat(F.lit(" "), spaced(section_text())), f"(?={_BOUNDED_LOT_PATTERN})"
    )
    blocks = F.transform(F.filter(chunks, lambda _, index: index > 0), _parse_block)
    valid_blocks = F.filter(
        blocks, lambda block: (block["contrato"] != "") & (block["price"] != "")
    )
    blocks_with_weight = F.transform(
        valid_blocks,
        lambda block: block.withField(
            "weight", extract_weight_text(block["descricao"])
        ),
    )
    return extract_if_contains("R$", F.transform(blocks_with_weight, _parse_lot))


def _parse_block(text: Column) -> Column:
    description = F.substr(text, F.lit(LOT_NUMBER_LENGTH + 1))
    for pattern in (_BOUNDED_CONTRACT_PATTERN, _PRICE_PATTERN):
        description = F.regexp_replace(
            description, f"(?s){pattern}(?<after>.*)", " ${after}"
        )
    return F.struct(
        F.rtrim(text).alias("raw_text"),
        F.regexp_extract(text, _BOUNDED_CONTRACT_PATTERN, 0).alias("contrato"),
        F.regexp_extract(text, _PRICE_PATTERN, 1).alias("price"),
        F.trim(F.regexp_replace(description, "  +", " ")).alias("descricao"),
    )


def _parse_lot(block: Column) -> Column:
    price = parse_number_token(block["price"])
    grams = parse_number_token(block["weight"])
    return F.struct(
        F.left(block["raw_text"], F.lit(LOT_NUMBER_LENGTH)).alias("lote"),
        block["contrato"].alias("contrato"),
        block["descricao"].alias("descricao"),
        price.alias("valor_minimo"),
        grams.alias("peso_g"),
        block["raw_text"].alias("raw_text"),
        (price.isNotNull() & (grams.isNotNull() | (block["weight"] == ""))).alias(
            "readable"
        ),
    )


def _append_continuations(sections: DataFrame) -> DataFrame:
    """Append to each section any text from later sections that continues its last block."""
    block_starts = sections.select(
        *SECTION_KEYS,
        F.when(section_text().rlike(_BOUNDED_LOT_PATTERN), F.col("section")).alias(
            "opens_block"
        ),
    )
    owner_sections = block_starts.select(
        *SECTION_KEYS,
        F.max("opens_block").over(preceding_sections_window()).alias("owner"),
    ).dropna()
    leading_texts = sections.select(
        *SECTION_KEYS, F.split(section_text(), _BOUNDED_LOT_PATTERN, 2)[0].alias("head")
    ).join(owner_sections, SECTION_KEYS)
    continuations = leading_texts.groupBy("path", F.col("owner").alias("section")).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("section", "head")))["head"], "\n"
        ).alias("rest")
    )
    joined = sections.join(continuations, SECTION_KEYS, "left")
    return joined.withColumn(
        "pages", F.array_append("pages", context_page(F.col("rest")))
    )
