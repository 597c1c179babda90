"""Clean website listings, conform them to a common schema and join them to the catalog."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlens.functions.amounts import (
    parse_number_token,
    parse_brl_price,
    extract_weight_text,
)
from lotlens.functions.text import (
    normalize_join_key,
    null_if_empty,
    spaced,
    trim_whitespace,
)
from lotlens.scale.evaluation import built_once
from lotlens.scale.joins import skew_safe_left_join
from lotlens.schemas import LISTING_FIELD_NAMES, LOCATION_DATE_ALIASES
from lotlens.sources.literals import nested_literal

BASE_URL = "https://arquivos.example"
IMAGE_COLUMNS = (
    "url_imagem_capa",
    "url_imagem_frente",
    "url_imagem_frente_p",
    "url_imagem_verso",
    "url_imagem_verso_p",
)
LINK_COLUMNS = ("edital_url", "catalogo_url", "search_url")
MATCH_KEYS = ["lot_key", "contract_key"]

_CONFORMED_COLUMNS = [
    "origin",
    "path",
    "seq",
    *(LISTING_FIELD_NAMES | LOCATION_DATE_ALIASES),
    "fields",
]


class Feed(NamedTuple):
    """Listings in the ``union_listings`` schema, with the source fields that hold their join keys."""

    listings: DataFrame
    lot_column: str | None = "numero_do_lote"
    contract_column: str | None = "nu_contrato"

    @property
    def match_keys(self) -> list[str]:
        """The available join keys: lot and contract, lot only, or none. A contract alone can match several offers."""
        return MATCH_KEYS[: 2 if self.contract_column else 1] if self.lot_column else []


def parse_amounts(listings: DataFrame) -> DataFrame:
    """Add the listed price as ``valor_num`` and the weight stated in the description as ``peso_g``."""
    return listings.withColumns(
        {
            "valor_num": parse_brl_price("valor"),
            "peso_g": parse_number_token(extract_weight_text(spaced("de_contrato"))),
        }
    )


def with_match_keys(
    df: DataFrame,
    lot_column: str = "numero_do_lote",
    contract_column: str = "nu_contrato",
) -> DataFrame:
    """Add the join keys ``lot_key`` and ``contract_key``, normalized to ignore punctuation."""
    return df.withColumns(
        {
            "lot_key": normalize_join_key(lot_column),
            "contract_key": normalize_join_key(contract_column),
        }
    )


def search_url(base_url: str = BASE_URL) -> Column:
    return F.lit(f"{base_url}/busca")


def resolve_links(listings: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Convert image paths to absolute URLs, and add links to the notice, the catalog and the search page."""

    def image_url(name: str) -> Column:
        path = trim_whitespace(name)
        return F.when(
            path.startswith("/"), F.concat(F.lit(f"{base_url}/fotos"), path)
        ).otherwise(null_if_empty(path))

    def document_url(name: str) -> Column:
        return F.when(
            trim_whitespace(name) != "",
            F.concat(F.lit(f"{base_url}/pdf/"), name, F.lit(".pdf")),
        )

    links = dict(
        zip(
            LINK_COLUMNS,
            [document_url("edital"), document_url("catalogo"), search_url(base_url)],
            strict=True,
        )
    )
    return listings.withColumns(
        {name: image_url(name) for name in IMAGE_COLUMNS} | links
    )


def conform_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Set each target column by coalescing its aliases that exist in ``df``, cast to string.

    An alias can be the dotted path of a nested field.
    """
    field_exprs = dict(_leaf_field_exprs(df.schema))
    candidates = {
        target: [field_exprs[name] for name in names if name in field_exprs]
        for target, names in aliases.items()
    }
    coalesced = {
        target: f"coalesce({', '.join([*exprs, 'string(null)'])})"
        for target, exprs in candidates.items()
    }
    return df.withColumns({target: F.expr(expr) for target, expr in coalesced.items()})


def field_map(df: DataFrame) -> Column:
    """Build a map from the dotted path of every leaf field in ``df`` to its value as a string."""
    field_exprs = dict(_leaf_field_exprs(df.schema))
    values = F.expr(f"array({', '.join(field_exprs.values())})").cast("array<string>")
    return F.map_from_arrays(nested_literal(list(field_exprs), "array<string>"), values)


def conform_flat(listings: DataFrame) -> DataFrame:
    """Conform listings with a ``row_no`` to the ``union_listings`` schema. Also accepts the website's column names."""
    aliases = {name: [name, key] for name, key in LISTING_FIELD_NAMES.items()}
    aliases |= {
        name: [*keys, f"source_{name}"] for name, keys in LOCATION_DATE_ALIASES.items()
    }
    conformed = conform_columns(
        listings.withColumn("fields", field_map(listings.drop("row_no"))), aliases
    )
    return conformed.withColumns(
        {"origin": F.lit("csv"), "path": F.lit(""), "seq": F.col("row_no")}
    ).select(_CONFORMED_COLUMNS)


def conform_snapshots(snapshot_listings: DataFrame) -> DataFrame:
    """Conform snapshot records to the ``union_listings`` schema."""
    return snapshot_listings.withColumns(_snapshot_columns()).select(_CONFORMED_COLUMNS)


def union_listings(listings: DataFrame, snapshot_listings: DataFrame) -> DataFrame:
    """Union flat listings and snapshot records. Sorting by ``origin``, ``path``, ``seq`` gives their precedence.

    A listing's own location and dates override those of the search that returned it. The ``fields``
    map preserves every source field, recognized or not, under its original name.
    """
    return conform_flat(listings).union(conform_snapshots(snapshot_listings))


def listing_visibility(lots: DataFrame, listings: DataFrame) -> DataFrame:
    """Left join lots to listings on the exact lot number, and flag matches in ``visivel_na_vitrine``."""
    projected = listings.select(
        F.col("row_no").alias("listing_row_no"), *LISTING_FIELD_NAMES
    )
    listings_by_lot = projected.withColumnRenamed("numero_do_lote", "lote")
    joined = skew_safe_left_join(
        lots, listings_by_lot, ["lote"], ["listing_row_no"], ["row_no"]
    )
    return joined.withColumn("visivel_na_vitrine", F.col("listing_row_no").isNotNull())


@built_once
def _snapshot_columns() -> dict[str, Column]:
    location_date_exprs = {
        name: F.coalesce(*[F.col("fields")[key] for key in keys], f"source_{name}")
        for name, keys in LOCATION_DATE_ALIASES.items()
    }
    return location_date_exprs | {
        "origin": F.lit("snapshot"),
        "seq": F.col("seq").cast("long"),
    }


def _leaf_field_exprs(
    schema: StructType, parent_path: Sequence[str] = ()
) -> Iterator[tuple[str, str]]:
    """Yield each non-struct field's dotted path and the SQL that casts it to string. Names may contain any character."""
    for field in schema:
        path = [*parent_path, field.name]
        if isinstance(field.dataType, StructType):
            yield from _leaf_field_exprs(field.dataType, path)
        else:
            quoted = ".".join(f"`{name.replace('`', '``')}`" for name in path)
            yield ".".join(path), f"string({quoted})"
