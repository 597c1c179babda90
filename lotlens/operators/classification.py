"""Classify lots by description, reserve price and weight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens import rules
from lotlens.functions import labels
from lotlens.functions.text import contains_any, case_when, folded, or_empty
from lotlens.scale.evaluation import built_once

KEYWORD_FLAGS = tuple(f"contem_{name}" for name in rules.KEYWORDS)
LABEL_COLUMNS = ("material", "gold_purity", "item_type", "gem_group", "defect_status")
BAND_COLUMNS = ("price_band", "weight_band")
FEATURE_COLUMNS = (*LABEL_COLUMNS, *BAND_COLUMNS)


def flag_keywords(lots: DataFrame, text_column: str = "descricao") -> DataFrame:
    """Add the ``contem_*`` keyword flags, the lot type ``tipo_lote`` and the fineness ``teor_detectado``."""
    flagged = lots.withColumn("_upper", F.upper(or_empty(text_column))).withColumns(
        _keyword_columns()
    )
    lot_type = case_when(
        [(F.col(f"contem_{kind}"), kind) for kind in rules.LOT_KINDS],
        rules.DEFAULT_LOT_KIND,
    )
    return flagged.withColumn("tipo_lote", lot_type).drop("_upper")


def classify(lots: DataFrame, text_column: str = "descricao") -> DataFrame:
    """Add the ``LABEL_COLUMNS``. The text is normalized once, and Spark prunes unused label columns."""
    return (
        lots.withColumn("_folded", folded(text_column))
        .withColumns(_label_columns())
        .drop("_folded")
    )


def assign_bands(lots: DataFrame) -> DataFrame:
    """Add the ``BAND_COLUMNS``. Null values fall into the highest band."""
    return lots.withColumns(_band_columns())


def label_missing_bands(banded_lots: DataFrame) -> DataFrame:
    """Add ``price_label`` and ``weight_label`` from the bands, using a placeholder for a null price or weight."""
    return banded_lots.withColumns(
        {
            "price_label": F.nvl2("valor_minimo", "price_band", F.lit(rules.NO_PRICE)),
            "weight_label": F.nvl2("peso_g", "weight_band", F.lit(rules.NO_WEIGHT)),
        }
    )


def with_features(lots: DataFrame) -> DataFrame:
    return assign_bands(classify(lots))


@built_once
def _keyword_columns() -> dict[str, Column]:
    upper_text = F.col("_upper")
    flags = {
        f"contem_{name}": contains_any(upper_text, spellings)
        for name, spellings in rules.KEYWORDS.items()
    }
    return {"teor_detectado": labels.fineness(upper_text), **flags}


@built_once
def _label_columns() -> dict[str, Column]:
    text = F.col("_folded")
    return {
        "material": labels.material(text),
        "gold_purity": labels.gold_purity(text),
        "item_type": labels.item_type(text),
        "gem_group": labels.gem_group(text),
        "defect_status": labels.defect_status(text),
    }


@built_once
def _band_columns() -> dict[str, Column]:
    return {
        "price_band": labels.price_band(F.col("valor_minimo")),
        "weight_band": labels.weight_band(F.col("peso_g")),
    }
