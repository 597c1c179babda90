"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame functions.

Upsampling a source by 1.4 gives each document one copy, plus a second with probability 0.4. Independent
Bernoulli draws would miss the target by a margin that grows with the source. The pivotal method
(Deville and Tillé, 1998) instead transfers word-weighted probability mass between two unresolved
documents, randomly and without bias, until one is resolved, which preserves the source's total. Small
blocks are sampled in parallel, and each passes its one unresolved document up a reduction tree.

The job entry point is ``mix_sources``, at the end of the module.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.documents import WHITE_SPACE, row_key, uniform, unique_column_name
from lotlens.scale.joins import salted_lookup
from lotlens.scale.ordering import with_sequence_numbers
from lotlens.scale.scratch import stage

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


@dataclass(frozen=True)
class MixConfig:
    budget: float = (
        1.0  # target word count of the mix, as a multiple of the corpus word count
    )
    max_copies: int = 3  # maximum copies of a document, and therefore of a source
    seed: int = 0
    fan_in: int = 128  # documents per node of the reduction tree

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "A mix needs budget >= 0, max_copies >= 1 and fan_in >= 2."
            )


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    numbered = with_sequence_numbers(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "place"
    )
    weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_idx).alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` for every row.

    Sizes are in words. The budget is allocated by ``weights`` (``source``, ``weight``); each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed. A source's last
    unresolved document is rounded to the nearest whole copy, so the sum of ``taken`` is within half that
    document's size of the target. Results are deterministic regardless of partitioning.

    A null source is treated like any other, and sources without a positive weight contribute nothing. Null
    and blank texts have size 0 and get no copies; long texts are never truncated. Rows with the same
    ID, source and text are rounded together as one document of their combined size. IDs may be null.
    Other columns are ignored, and empty input yields empty output.
    """
    return _build_mix_plan(docs, weights, config).drop("row_key")


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, with all columns unchanged."""
    return _replicate_rows(docs, _build_mix_plan(docs, weights, config))


def _replicate_rows(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the planned copy counts, joining only the keys of dropped or replicated rows to the documents."""
    key_col = unique_column_name(docs, "_row_key")
    copies_col = unique_column_name(docs, "_copies")
    copy_counts = stage(
        plan.filter(F.col("copies") != 1)
        .select("row_key", "copies")
        .distinct()
        .toDF(key_col, copies_col)
    )
    joined = docs.join(copy_counts, row_key("source") == F.col(key_col), "left")
    replicas = F.explode(F.array_repeat(F.lit(True), F.coalesce(copies_col, F.lit(1))))
    return joined.withColumn(copies_col, replicas).drop(key_col, copies_col)


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    num_words = F.coalesce(
        F.regexp_count("text", F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)
    ).cast("long")
    doc_sizes = stage(
        docs.select(
            row_key("source").alias("row_key"), "source", num_words.alias("size")
        )
    )
    source_targets = _compute_source_targets(doc_sizes, weights, config)
    docs_with_targets = salted_lookup(
        doc_sizes, source_targets, ["source"], ["row_key"]
    )
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )

    leaf = F.pmod(F.xxhash64(F.lit(config.seed), "row_key"), F.col("leaves"))
    unresolved = (
        docs_with_targets.filter(rate % 1 > 0)
        .groupBy("source", leaf.alias("node"), "row_key")
        .agg(
            F.sum("size").alias("size"), (F.sum("size") * F.max(rate % 1)).alias("mass")
        )
    )
    rounded_up_keys = _select_rounded_up_keys(
        unresolved, source_targets.agg(F.max("leaves")).first()[0] or 1, config
    )
    copies = (F.floor(rate) + F.coalesce("extra", F.lit(0))).cast("int")
    return docs_with_targets.join(
        rounded_up_keys.withColumn("extra", F.lit(1)), "row_key", "left"
    ).select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "row_key",
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` word count and number of reduction tree ``leaves``."""
    num_leaves = F.ceil(F.count("*") / config.fan_in).alias("leaves")
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), num_leaves
    )
    source_weights = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stage(
        totals.join(
            source_weights, F.col("source").eqNullSafe(F.col("weighted")), "left"
        ).drop("weighted")
    )

    weight = F.greatest("weight", F.lit(0.0))
    max_words = F.col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        # Sum as decimals so the result does not depend on aggregation order.
        uncapped_weight = F.sum(
            F.when(~is_capped, weight).cast("decimal(38, 18)")
        ).cast("double")
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _select_rounded_up_keys(
    unresolved: DataFrame, num_nodes: int, config: MixConfig
) -> DataFrame:
    """Return the ``row_key`` of each document whose ``mass`` (probability times ``size``) is rounded up to a full copy."""
    # Process long documents first so that short ones absorb the remainder.
    candidates = F.sort_array(
        F.collect_list(F.struct("size", "row_key", "mass")), asc=False
    )
    keys_by_level = []
    while True:
        blocks = unresolved.groupBy("source", "node").agg(candidates.alias("queue"))
        outcome = _pivotal_sample_block(
            F.col("queue"), F.lit(f"{config.seed}/{len(keys_by_level)}")
        )
        level = stage(blocks.select("source", "node", outcome.alias("outcome")))
        keys_by_level.append(level.select(F.explode("outcome.raised").alias("row_key")))
        unresolved = level.select(
            "source",
            F.floor(F.col("node") / config.fan_in).alias("node"),
            "outcome.held.*",
        )
        if num_nodes == 1:
            root_keys = unresolved.filter(F.col("mass") * 2 >= F.col("size")).select(
                "row_key"
            )
            return reduce(DataFrame.union, keys_by_level, root_keys)
        num_nodes = -(-num_nodes // config.fan_in)


def _pivotal_sample_block(candidates: Column, seed: Column) -> Column:
    """Run pivotal sampling on a block, returning the rounded-up keys (``raised``) and the unresolved document (``held``)."""

    def round_pair(acc: Column, candidate: Column) -> Column:
        pivot = acc["held"]
        rounded_up_keys = acc["raised"]
        total_mass = pivot["mass"] + candidate["mass"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            recipient_rounded_up = F.struct(
                F.concat(rounded_up_keys, F.array(recipient["row_key"])).alias(
                    "raised"
                ),
                donor.withField("mass", total_mass - recipient["size"]).alias("held"),
            )
            donor_rounded_down = F.struct(
                rounded_up_keys.alias("raised"),
                recipient.withField("mass", total_mass).alias("held"),
            )
            return F.when(
                total_mass >= recipient["size"], recipient_rounded_up
            ).otherwise(donor_rounded_down)

        gain = F.least(pivot["size"] - pivot["mass"], candidate["mass"])
        loss = F.least(candidate["size"] - candidate["mass"], pivot["mass"])
        pivot_gains = uniform(seed, candidate["row_key"]) * (gain + loss) < loss
        return F.when(pivot_gains, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    initial_state = F.struct(
        F.slice(candidates["row_key"], 1, 0).alias("raised"),
        candidates[0].alias("held"),
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, round_pair
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weights_path: str | None = None,
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Compute each document's copy count so that per-source word counts follow the target weights.

    ``weights_path`` points to a Parquet table of ``source`` and ``weight`` that overrides ``SOURCE_WEIGHTS``.
    If ``out_dir`` is set, write the mixed corpus to a new ``documents.parquet`` there.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    weights = (
        spark.read.parquet(weights_path)
        if weights_path
        else cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    if not out_dir:
        return plan_mix(docs, weights, config)
    plan = stage(_build_mix_plan(docs, weights, config))
    _replicate_rows(docs, plan).write.parquet(f"{out_dir}/documents.parquet")
    return plan.drop("row_key")
