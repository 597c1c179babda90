"""Jobs that filter and rank the current catalog for prospective bidders."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators import listings, screening
from lotlens.operators.browsing import top_n_per_sort_order
from lotlens.operators.classification import KEYWORD_FLAGS
from lotlens.operators.screening import FINE_COST, SCORE, SPREAD, Criteria
from lotlens.operators.valuation import DEFAULT_PRICING, Pricing, appraise
from lotlens.scale.ordering import sort_order
from lotlens.scale.scratch import stage, temporary_staging
from lotlens.schemas import LOT_VALUE_COLUMNS
from lotlens.sources.inputs import Inputs
from lotlens.sources.outputs import Outputs

CLEAN_GOLD = Criteria(contains=("OURO",), not_contains=("RELÓGIO", "METAL NÃO NOBRE"))

SAVED_SEARCHES = {
    "bullion": Criteria(contains=("moeda", "barra"), not_contains=("prata",)),
    "white_gold": Criteria(contains=("ouro branco", "diamante"), contains_mode="all"),
    "literal": Criteria(contains=("100%", "praça")),
    "no_gold": Criteria(not_contains=("ouro", "pérola")),
}
SAVED_PROFILES = {
    "regional": Criteria(
        states=("SP", "MG", "RJ"),
        addresses=("centro",),
        branches=("lagoa", "ribeirão", "alto"),
        min_value=500,
        max_value=20_000,
        min_weight=3,
        max_weight=100,
    ),
    "bullion": Criteria(
        kinds=("moeda", "barra"),
        fineness=(0.999, 0.986, 0.917, 0.9),
        min_score=4,
        min_spread=0.1,
        max_fine_cost=640,
    ),
    "heavy_unlisted": Criteria(listed=False, min_weight=20),
}

_ROW_ID_COLUMNS = ("row_no", "listing_row_no")

# Output columns of the filtered report: lot attributes, listing details and costs.
_LOT_COLUMNS = (
    "lote",
    *LOT_VALUE_COLUMNS,
    "tipo_lote",
    "teor_detectado",
    "peso_fino_estimado_g",
    *KEYWORD_FLAGS,
)
_LISTING_COLUMNS = (
    "visivel_na_vitrine",
    "sg_uf",
    "no_centralizadora",
    "de_local_endereco",
    *listings.IMAGE_COLUMNS,
)
_COST_COLUMNS = (
    "lance_objetivo",
    "total_objetivo_com_tarifa",
    "custo_objetivo_por_g_bruto",
    FINE_COST,
    SPREAD,
    SCORE,
)


def listing_visibility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag the current lots listed on the website. Writes ``merged``, ``visible`` and ``catalog_only``."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    merged = outputs.write(
        "merged",
        listings.listing_visibility(inputs["current_catalog"], inputs["listings"]),
    )
    is_visible = F.col("visivel_na_vitrine")
    outputs.write_all(
        {
            "visible": merged.filter(is_visible),
            "catalog_only": merged.filter(~is_visible),
        }
    )
    listing_cols = ["nu_contrato", "valor", "catalogo", "url_imagem_capa"]
    return merged.select(
        *_ROW_ID_COLUMNS, "lote", "contrato", "valor_minimo", *listing_cols, is_visible
    )


def opportunity_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pricing: Pricing = DEFAULT_PRICING,
    criteria: Criteria = CLEAN_GOLD,
    sort_by: str = "score",
    limit: int | None = None,
) -> DataFrame:
    """Price, score, filter and rank the current catalog, by default selecting gold without watches or base metal.

    Writes ``filtered``, ``all_ranked`` and ``summary``. The listings input is optional.
    """
    with temporary_staging(spark):
        report = write_report(
            Inputs(spark, data_dir),
            Outputs(spark, out_dir),
            pricing,
            criteria,
            sort_by,
            limit,
        )
        lot_cols = ["lote", "sg_uf", "visivel_na_vitrine", "valor_minimo", "peso_g"]
        return report.select(
            "report_rank",
            *_ROW_ID_COLUMNS,
            *lot_cols,
            "total_objetivo_com_tarifa",
            FINE_COST,
            SPREAD,
            SCORE,
        )


def search_text(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, Criteria] = SAVED_SEARCHES,
) -> DataFrame:
    """Search current lots and their listings for literal terms, evaluating all searches in a single pass."""
    matches = screening.screen_by_profiles(
        _appraise_and_join_listings(Inputs(spark, data_dir)), searches, "search_name"
    )
    return matches.select("search_name", *_ROW_ID_COLUMNS, "lote")


def filter_lots(
    spark: SparkSession,
    data_dir: str,
    profiles: Mapping[str, Criteria] = SAVED_PROFILES,
    pricing: Pricing = DEFAULT_PRICING,
) -> DataFrame:
    """Filter current lots by buying profile, evaluating all profiles in a single pass."""
    matches = screening.screen_by_profiles(
        _appraise_and_join_listings(Inputs(spark, data_dir), pricing),
        profiles,
        "profile",
    )
    return matches.select(
        "profile", *_ROW_ID_COLUMNS, "lote", "valor_minimo", "peso_g", SCORE
    )


def rank_lots(
    spark: SparkSession,
    data_dir: str,
    sort_by: Sequence[str] = tuple(screening.SORT_ORDERS),
    limit: int = 100,
    pricing: Pricing = DEFAULT_PRICING,
) -> DataFrame:
    """Return the top current lots for each report sort order."""
    lots = appraise(Inputs(spark, data_dir)["current_catalog"], pricing)
    projected = lots.select(
        "row_no", "lote", "valor_minimo", "peso_g", SCORE, SPREAD, FINE_COST
    )
    return top_n_per_sort_order(
        projected, {name: screening.report_order(name) for name in sort_by}, limit
    )


def write_report(
    inputs: Inputs,
    outputs: Outputs,
    pricing: Pricing = DEFAULT_PRICING,
    criteria: Criteria = CLEAN_GOLD,
    sort_by: str = "score",
    limit: int | None = None,
) -> DataFrame:
    """Write the three opportunity report tables and return the ``filtered`` table."""
    merged = _appraise_and_join_listings(inputs, pricing).drop("arquivos_publicados")
    lots = stage(
        merged.withColumn(
            "meets_criteria", F.coalesce(criteria.condition(), F.lit(False))
        )
    )
    meets_criteria = F.col("meets_criteria")
    is_visible = F.col("visivel_na_vitrine")
    summary = lots.agg(
        F.count_if(is_visible).alias("visible_rows"),
        F.count_if(~is_visible).alias("catalog_only_rows"),
        F.least(F.count_if(meets_criteria), F.lit(limit)).alias("filtered_rows"),
    ).select(
        inputs["current_catalog"].agg(F.count("*")).scalar().alias("catalog_rows"),
        "*",
        *[F.lit(value).alias(name) for name, value in asdict(pricing).items()],
        F.lit(json.dumps(asdict(criteria), ensure_ascii=False)).alias("criteria"),
        F.lit(sort_by).alias("sort_by"),
        F.lit(limit).cast("int").alias("limit"),
    )
    filtered = lots.filter(meets_criteria).select(
        *_ROW_ID_COLUMNS, *_LOT_COLUMNS, *_LISTING_COLUMNS, *_COST_COLUMNS
    )
    tables = {
        "filtered": lambda: screening.rank_report(filtered, sort_by, limit),
        "all_ranked": lots.orderBy(
            *sort_order(f"-{SCORE}", f"-{SPREAD}", *_ROW_ID_COLUMNS)
        ),
        "summary": summary,
    }
    return outputs.write_all(tables)["filtered"]


def _appraise_and_join_listings(
    inputs: Inputs, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    return listings.listing_visibility(
        appraise(inputs["current_catalog"], pricing), inputs["listings"]
    )
