"""Discover the lot and contract number fields in records of unknown schema by value overlap with the catalog.

Each record has a ``fields`` map from dotted path to text, so a join key can be found under any name and at
any depth. Values are compared after ``normalize_join_key``; null and empty keys are ignored.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lotlens.functions.json_search import JSON_TYPES
from lotlens.functions.text import normalize_join_key, null_if_empty
from lotlens.operators.listings import Feed, field_map
from lotlens.scale.bloom import FILTER_WORDS, bloom_semi_join
from lotlens.scale.evaluation import with_non_null_column
from lotlens.scale.joins import lookup
from lotlens.scale.ordering import first_per_key
from lotlens.scale.scratch import stage
from lotlens.sources.literals import literal_table

CATALOG_KEYS = ("lote", "contrato")

# Leading characters preserved in a key pattern. In a lot or contract number they identify the branch.
_PATTERN_PREFIX_LENGTH = 4


class TargetKeys:
    """Distinct join keys from a table's target columns, staged once and reused across source comparisons."""

    def __init__(
        self,
        df: DataFrame,
        targets: Sequence[str] = CATALOG_KEYS,
        filter_words: int = FILTER_WORDS,
    ):
        self.targets = list(targets)
        self._filter_words = filter_words
        values = df.select(
            F.explode(field_map(df.select(self.targets))).alias("target", "value")
        )
        self._keys = stage(_with_match_key(values).distinct())
        self._longest = self._keys.agg(F.max(F.length("key"))).first()[0] or 0

    def candidates(self, values: DataFrame) -> DataFrame:
        """Return ``field`` and ``key`` for the ``values`` that may match a target key, with few false positives.

        Applies two Bloom filters of bounded size. The full-key filter saturates beyond about ten million keys.
        The key-pattern filter does not grow with the number of auctions, so it still rejects other value formats.
        """
        # A value with more alphanumeric characters than the longest target key cannot match.
        too_long = F.col("value").rlike(
            rf"\A(?:\P{{Alnum}}*+\p{{Alnum}}){{{self._longest + 1}}}+"
        )
        candidate_keys = _with_match_key(
            values.select("field", "value").filter(~too_long)
        )
        for key_expr in (_key_pattern(F.col("key")), F.col("key")):
            candidate_keys = bloom_semi_join(
                candidate_keys, self._keys, key_expr, self._filter_words
            )
        return candidate_keys

    def shared_with(self, values: DataFrame) -> DataFrame:
        """Return the exact count of distinct ``shared_keys`` for each overlapping ``target`` and ``field`` pair."""
        matches = self.candidates(values).distinct().join(self._keys, "key")
        return matches.groupBy("target", "field").agg(F.count("*").alias("shared_keys"))


def discover_join_keys(
    source: DataFrame, target: DataFrame, target_columns: Sequence[str]
) -> DataFrame:
    """Count the distinct keys that each string column of ``source`` shares with each of ``target_columns``.

    ``chosen`` flags the column with the largest overlap; ties go to the leftmost column. This rediscovers
    the lot and contract number columns when the website renames its fields.
    """
    strings_df = source.drop(
        *[field.name for field in source.schema if field.dataType != StringType()]
    )
    overlap_counts = TargetKeys(target, target_columns).shared_with(
        strings_df.select(_explode_fields(field_map(strings_df)))
    )
    column_pairs = literal_table(
        source.sparkSession,
        [
            (target_column, source_column, index)
            for target_column in target_columns
            for index, source_column in enumerate(strings_df.columns)
        ],
        "target string, field string, place int",
    )
    pair_counts = column_pairs.join(overlap_counts, ["target", "field"], "left").fillna(
        0
    )
    rank = F.row_number().over(
        Window.partitionBy("target").orderBy(F.desc("shared_keys"), "place")
    )
    is_best_match = (rank == 1) & (F.col("shared_keys") > 0)
    return pair_counts.select(
        "target",
        F.col("field").alias("source_column"),
        "shared_keys",
        is_best_match.alias("chosen"),
    )


def infer_feed_keys(listings: DataFrame, target_keys: TargetKeys) -> Feed:
    """Populate the listings' lot and contract numbers from the fields that overlap most with the catalog.

    Ties are broken by first occurrence, ordered by ``path``, ``seq`` and position in the
    record. ``listings`` is scanned twice, so it should be cheap to read.
    """
    overlap_counts = stage(
        target_keys.shared_with(listings.select(_explode_fields("fields")))
    )
    field_positions = listings.select(
        "path", "seq", F.posexplode(F.map_keys("fields")).alias("place", "field")
    )
    order_columns = ["path", "seq", "place"]
    first_occurrences = first_per_key(
        field_positions.join(overlap_counts, "field", "left_semi"),
        ["field"],
        order_columns,
    )
    best_matches = first_per_key(
        overlap_counts.join(first_occurrences, "field"),
        ["target"],
        [F.desc("shared_keys"), *order_columns],
    )
    lot_field, contract_field = map(
        dict(best_matches.select("target", "field").collect()).get, CATALOG_KEYS
    )
    key_fields = {"numero_do_lote": lot_field, "nu_contrato": contract_field}
    key_columns = {
        name: F.col("fields")[F.lit(field).cast("string")]
        for name, field in key_fields.items()
    }
    return Feed(listings.withColumns(key_columns), lot_field, contract_field)


def profile_fields(records: DataFrame, target_keys: TargetKeys) -> DataFrame:
    """Profile each ``field`` of materialized records: frequency, completeness and key overlap with each target.

    ``files`` and ``records`` count occurrences including nulls, while ``filled`` excludes nulls and empty
    strings. Distinct file and value counts are exact, and each uses a separate aggregation.
    """
    field_entries = F.arrays_zip(
        F.map_keys("fields").alias("field"),
        F.map_values("fields").alias("value"),
        "json_types",
    )
    values = records.select(
        "path", F.inline(field_entries).alias("field", "value", "json_type")
    )
    json_type = F.col("json_type")
    type_names = sorted(set(JSON_TYPES.values()))
    file_stats = values.groupBy("field", "path").agg(
        F.count("*").alias("records"),
        F.count_if((json_type != "null") & ~F.col("value").eqNullSafe("")).alias(
            "filled"
        ),
        *[F.bool_or(json_type == name).alias(f"has_{name}") for name in type_names],
    )
    field_stats = file_stats.groupBy("field").agg(
        F.count("*").alias("files"),
        *[F.sum(name).alias(name) for name in ("records", "filled")],
        F.concat_ws(
            ", ", *[F.when(F.bool_or(f"has_{name}"), name) for name in type_names]
        ).alias("json_types"),
    )
    distinct_counts = (
        values.filter(F.col("value") != "")
        .groupBy("field")
        .agg(F.count_distinct("value").alias("distinct_texts"))
    )
    pivoted = (
        target_keys.shared_with(values)
        .groupBy("field")
        .pivot("target", target_keys.targets)
        .sum("shared_keys")
    )
    overlap_counts = pivoted.withColumnsRenamed(
        {target: f"{target}_keys" for target in target_keys.targets}
    )
    return lookup(
        lookup(field_stats, distinct_counts, ["field"]), overlap_counts, ["field"]
    ).fillna(0)


def _explode_fields(fields: Column | str) -> Column:
    return F.explode(fields).alias("field", "value")


def _key_pattern(key: Column) -> Column:
    """Keep the key's prefix and mask the rest, replacing digits with ``9`` and letters with ``A``."""
    mask_chars = "9" * len(string.digits) + "A" * len(string.ascii_uppercase)
    prefix = F.left(key, F.lit(_PATTERN_PREFIX_LENGTH))
    suffix = F.substr(key, F.lit(_PATTERN_PREFIX_LENGTH + 1))
    return F.concat(
        prefix, F.translate(suffix, string.digits + string.ascii_uppercase, mask_chars)
    )


def _with_match_key(values: DataFrame) -> DataFrame:
    return with_non_null_column(
        values, "key", null_if_empty(normalize_join_key("value"))
    ).drop("value")
