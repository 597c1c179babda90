"""Jobs that train models on past auctions. The two predictors are evaluated on auctions after a cutoff.

Both predictors are linear models over a lot's description, reserve price and weight. Spark ML trains
them from per-partition sums, so training scales with the cluster.
"""

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotlens import rules
from lotlens.functions.labels import SEPARATOR
from lotlens.operators import forecast, lot_history
from lotlens.operators.classification import (
    KEYWORD_FLAGS,
    LABEL_COLUMNS,
    classify,
    flag_keywords,
)
from lotlens.operators.forecast import DEFAULT_RATIO
from lotlens.operators.segments import DIMENSIONS, SEGMENT_KEYS, unpivot_dimensions
from lotlens.operators.valuation import bid_ratio
from lotlens.scale.concurrent import run_concurrently
from lotlens.scale.medians import aggregate_with_medians
from lotlens.scale.scratch import stage, temporary_staging
from lotlens.schemas import BUYER
from lotlens.sources.inputs import Inputs
from lotlens.sources.literals import nested_literal, literal_table
from lotlens.sources.outputs import Outputs

BID_RATIO_MODEL = "bid_ratio_model"
SALE_CHANCE_MODEL = "sale_chance_model"

_MEASURES = ("valor_minimo", "peso_g")
_VOCABULARY = [
    *rules.MATERIALS,
    *rules.PURITIES,
    rules.NO_GOLD,
    rules.UNMARKED_LOW_GOLD,
    *rules.ITEM_TYPES,
    *rules.GEMS,
    rules.WITH_DEFECT,
    *KEYWORD_FLAGS,
    *[f"no {name}" for name in _MEASURES],
]

# Columns used to build the feature vector of a classified lot.
MODEL_INPUT_COLUMNS = (*LABEL_COLUMNS, *KEYWORD_FLAGS, *_MEASURES)

# Larger log-ratio residuals are penalized linearly, limiting the influence of outliers from bidding wars and typos.
_HUBER_DELTA = 0.1
_IRLS_ITERATIONS = 3

_RIDGE_PENALTY = 0.002
_ITERATIONS = 30

SWEEPS = 5

SHARE_COLUMNS = ("bullion_share", "watch_share", "gem_share", "no_gold_share")
MIN_LOTS = 5
_K_MEANS_ITERATIONS = 50

Centroids = dict[int, list[float]]


def learn_bid_ratio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "20260201000000",
) -> DataFrame:
    """Train a model of the winning bid-to-reserve ratio on reports issued before ``cutoff``, and save it.

    Returns the actual ratio, the three-median baseline and the model's prediction for each holdout bid.
    """
    bids = _load_past_bids(Inputs(spark, data_dir))
    before_cutoff = F.col("issued") < cutoff
    model = fit_bid_ratio(bids.filter(before_cutoff))
    model.write().overwrite().save(Outputs(spark, out_dir).path(BID_RATIO_MODEL))

    baseline = forecast.expected_bids(
        bids.filter(~before_cutoff), forecast.segment_ratios(bids.filter(before_cutoff))
    )
    predictions = predict_bid_ratio(model, baseline)
    return predictions.select(
        "row_no",
        "ratio",
        F.col("expected_ratio").alias("baseline_ratio"),
        "predicted_ratio",
    )


def learn_sale_chance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "20260101000000",
) -> DataFrame:
    """Train a sale probability model on auctions first catalogued before ``cutoff``, and save it.

    Returns the holdout lots with their actual outcome and predicted probability. Auctions without any
    bids are excluded, since their results were probably never collected.
    """
    offers = _load_past_offers(Inputs(spark, data_dir))
    before_cutoff = F.col("first_issued") < cutoff
    model = fit_sale_chance(offers.filter(before_cutoff))
    model.write().overwrite().save(Outputs(spark, out_dir).path(SALE_CHANCE_MODEL))

    predictions = predict_sale_chance(model, offers.filter(~before_cutoff))
    return predictions.select(*lot_history.LOT_KEYS, "sold", "sale_chance")


def predict_current_lots(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each current lot's winning bid and sale probability with models trained on the full history.

    Set ``model_dir`` to load saved models instead. On later auctions, the predicted ratio's mean
    absolute error should be at most 0.85 times that of the best constant baseline.
    """
    inputs = Inputs(spark, data_dir)
    if model_dir is None:
        training_tasks = {
            BID_RATIO_MODEL: lambda: fit_bid_ratio(_load_past_bids(inputs)),
            SALE_CHANCE_MODEL: lambda: fit_sale_chance(_load_past_offers(inputs)),
        }
        ratio_model, sale_model = run_concurrently(spark, training_tasks).values()
    else:
        ratio_model = LinearRegressionModel.load(f"{model_dir}/{BID_RATIO_MODEL}")
        sale_model = LogisticRegressionModel.load(f"{model_dir}/{SALE_CHANCE_MODEL}")
    lots = predict_bid_ratio(
        ratio_model, with_labels_and_flags(inputs.spread("current_catalog"))
    )
    lots = predict_sale_chance(sale_model, lots)
    predicted_bid = (F.col("valor_minimo") * F.col("predicted_ratio")).alias(
        "predicted_bid"
    )
    return lots.select(
        "row_no",
        "lote",
        "valor_minimo",
        "predicted_ratio",
        predicted_bid,
        "sale_chance",
    )


def fit_ratio_effects(
    spark: SparkSession, data_dir: str, sweeps: int = SWEEPS
) -> DataFrame:
    """Estimate the separate effects of material, type and purity on the bid ratio.

    Raw segment medians are confounded: coins sell for more partly because they are fine gold. Tukey's median
    polish estimates each segment's ``multiplier`` on the ``base_ratio``. Only the effects are collected to
    the driver between steps; their number is bounded by the label vocabularies.
    """
    winning_bids = Inputs(spark, data_dir).spread("winning_bids")
    valid_bids = winning_bids.filter((F.col("lance") > 0) & (F.col("valor_minimo") > 0))
    bids = stage(
        classify(valid_bids).select(*DIMENSIONS, F.log(bid_ratio()).alias("y"))
    )
    segment_counts = unpivot_dimensions(bids).groupBy(SEGMENT_KEYS).count().collect()
    bid_count = sum(count for *_, count in segment_counts) // len(DIMENSIONS)

    def collect_medians(keys: list[str], value: Column) -> list[Row]:
        with temporary_staging(spark):
            values = bids.select(*keys, value.alias("value"))
            return aggregate_with_medians(
                values, keys, [], {"median": "value"}, largest_group=bid_count
            ).collect()

    # Spark map lookups are linear scans, so put the most frequent segments first.
    effects: dict[str, dict[str, float]] = {dimension: {} for dimension in DIMENSIONS}
    for dimension, segment, _ in sorted(segment_counts, key=lambda row: -row["count"]):
        effects[dimension][segment] = 0.0

    [(base_log_ratio,)] = collect_medians([], F.col("y"))
    for dimension in DIMENSIONS * sweeps:
        residual = (
            F.col("y")
            - F.lit(base_log_ratio)
            - sum(_lookup_effect(name, effects[name]) for name in DIMENSIONS)
        )
        for segment, median in collect_medians([dimension], residual):
            effects[dimension][segment] += median

    rows = [
        (*row, math.exp(effects[row.dimension][row.segment]), math.exp(base_log_ratio))
        for row in segment_counts
    ]
    schema = "dimension string, segment string, lots bigint, multiplier double, base_ratio double"
    return literal_table(spark, rows, schema)


def segment_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into four segments by their purchases of bullion, watches, gems and other metals."""
    return cluster_profiles(
        build_buyer_profiles(Inputs(spark, data_dir).spread("winning_bids"))
    )


def _load_past_bids(inputs: Inputs) -> DataFrame:
    """Load bids with a positive reserve. Those without a file ID have a null ``issued``, so cutoff splits drop them."""
    valid_bids = inputs.spread("winning_bids").filter(F.col("valor_minimo") > 0)
    classified_bids = with_labels_and_flags(
        lot_history.with_issue_metadata(valid_bids, "source_file_resultado")
    )
    return stage(
        classified_bids.select(
            "row_no", "issued", bid_ratio().alias("ratio"), *MODEL_INPUT_COLUMNS
        )
    )


def _load_past_offers(inputs: Inputs) -> DataFrame:
    classified_offers = with_labels_and_flags(
        lot_history.concluded_offers(inputs["catalog_lots"], inputs["winning_bids"])
    )
    return stage(
        classified_offers.select(
            *lot_history.LOT_KEYS, "first_issued", "sold", *MODEL_INPUT_COLUMNS
        )
    )


def with_labels_and_flags(lots: DataFrame) -> DataFrame:
    """Add the labels and flags in ``MODEL_INPUT_COLUMNS``. This is expensive, so run it once and stage the result."""
    return classify(flag_keywords(lots))


def with_feature_vector(classified_lots: DataFrame) -> DataFrame:
    """Add the sparse ``features`` vector: multi-hot encoded labels and keywords, plus log price and log weight.

    The vocabulary is fixed by ``lotlens.rules``, so no fitting is needed and unknown tokens are ignored. A
    saved model is valid only for the vocabulary that it was trained with.
    """
    flag_tokens = [F.when(F.col(flag), flag) for flag in KEYWORD_FLAGS]
    missing_indicators = [
        F.when(F.log(name).isNull(), f"no {name}") for name in _MEASURES
    ]
    # Splitting on a single character avoids compiling a regex for every row.
    tokens = F.split(
        F.replace(
            F.concat_ws(",", *LABEL_COLUMNS, *flag_tokens, *missing_indicators),
            F.lit(SEPARATOR),
            F.lit(","),
        ),
        ",",
    )
    log_features = {
        f"_log_{name}": F.coalesce(F.log(name), F.lit(0.0)) for name in _MEASURES
    }

    vectorizer = CountVectorizerModel.from_vocabulary(
        _VOCABULARY, inputCol="_words", outputCol="_counts"
    )
    assembler = VectorAssembler(
        inputCols=["_counts", *log_features], outputCol="features"
    )
    prepared = classified_lots.withColumns({"_words": tokens, **log_features})
    return assembler.transform(vectorizer.transform(prepared)).select(
        *classified_lots.columns, "features"
    )


def build_training_set(
    classified_lots: DataFrame, label: Column, priors: list[float]
) -> DataFrame:
    """Return ``features`` and ``label`` for each lot, plus one synthetic example with null inputs per prior label.

    The priors allow a model to be fitted and make reasonable predictions with little or no history.
    """
    prior_examples = literal_table(
        classified_lots.sparkSession, zip(priors), "label double"
    )
    examples = classified_lots.select(
        *MODEL_INPUT_COLUMNS, label.cast("double").alias("label")
    )
    return with_feature_vector(
        examples.unionByName(prior_examples, allowMissingColumns=True)
    ).select("features", "label")


def fit_bid_ratio(bids: DataFrame) -> LinearRegressionModel:
    """Fit a linear regression to the log of ``ratio``, where the effects of purity, gems and size are additive.

    Minimizes Huber loss with a few passes of iteratively reweighted least squares (IRLS). Zero bids are
    excluded because they are not valid prices and their logarithm is undefined.
    """
    examples = build_training_set(
        bids.filter(F.col("ratio") > 0), F.log("ratio"), [math.log(DEFAULT_RATIO), 0.0]
    )
    regression = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    weight = _HUBER_DELTA / F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(_HUBER_DELTA)
    )
    model = regression.fit(examples.withColumn("weight", F.lit(1.0)))
    for _ in range(_IRLS_ITERATIONS):
        model = regression.fit(
            model.transform(examples).select(
                "features", "label", weight.alias("weight")
            )
        )
    return model


def predict_bid_ratio(model: LinearRegressionModel, lots: DataFrame) -> DataFrame:
    """Add ``predicted_ratio``, the expected ratio of winning bid to reserve price."""
    predictions = model.transform(with_feature_vector(lots))
    return predictions.select(
        *lots.columns, F.exp("prediction").alias("predicted_ratio")
    )


def fit_sale_chance(offers: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression for ``sold`` on lots from auctions with known results."""
    examples = build_training_set(offers, F.col("sold"), [0.0, 1.0])
    return LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, maxIter=_ITERATIONS, tol=1e-4
    ).fit(examples)


def predict_sale_chance(model: LogisticRegressionModel, lots: DataFrame) -> DataFrame:
    """Add ``sale_chance``, the predicted sale probability from 0 to 1."""
    predictions = model.transform(with_feature_vector(lots))
    return predictions.select(
        *lots.columns, vector_to_array("probability")[1].alias("sale_chance")
    )


def _lookup_effect(dimension: str, effects: dict[str, float]) -> Column:
    return nested_literal(effects, "map<string, double>")[F.col(dimension)]


def build_buyer_profiles(
    winning_bids: DataFrame, min_lots: int = MIN_LOTS
) -> DataFrame:
    """Compute ``SHARE_COLUMNS`` per buyer with at least ``min_lots`` lots, ignoring null buyers and descriptions."""
    conditions = [
        F.col("tipo_lote").isin(*rules.BULLION_KINDS),
        F.col("tipo_lote") == "relogio",
        F.col("gem_group") != rules.NO_GEMS,
        F.col("gold_purity") == rules.NO_GOLD,
    ]
    shares = [
        F.avg(condition.cast("double")).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions, strict=True)
    ]
    bids = with_labels_and_flags(winning_bids.dropna(subset=[BUYER, "descricao"]))
    return (
        bids.groupBy(BUYER)
        .agg(F.count("*").alias("lotes"), *shares)
        .filter(F.col("lotes") >= min_lots)
    )


def cluster_profiles(profiles: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Assign ``segment`` using k-means. Each iteration is one aggregation that collects only the four centroids.

    Each buyer is initially assigned to the segment of their share with the highest z-score, so results are
    deterministic. Interpret each final segment using its members' mean shares.
    """
    profiles = stage(profiles)
    segment = _initial_segment(profiles)
    centroids = {}
    for _ in range(_K_MEANS_ITERATIONS):
        new_centroids = _compute_centroids(profiles, segment)
        if _has_converged(centroids, new_centroids, tolerance):
            break
        centroids = new_centroids
        segment = _nearest_centroid(centroids)["segment"]
    return profiles.withColumn("segment", segment)


def _initial_segment(profiles: DataFrame) -> Column:
    means, stddevs = profiles.agg(
        F.array(*map(F.avg, SHARE_COLUMNS)), F.array(*map(F.stddev_pop, SHARE_COLUMNS))
    ).first()
    column_stats = zip(SHARE_COLUMNS, means, stddevs, strict=True)
    z_scores = F.array(
        *[
            (F.col(name) - (mean or 0)) / (stddev or 1)
            for name, mean, stddev in column_stats
        ]
    )
    return F.array_position(z_scores, F.array_max(z_scores)).cast("int") - 1


def _compute_centroids(profiles: DataFrame, segment: Column) -> Centroids:
    """Compute each segment's centroid. Reinitialize an empty segment to the profile farthest from all centroids."""
    centroids = dict(
        profiles.groupBy(segment).agg(F.array(*map(F.avg, SHARE_COLUMNS))).collect()
    )
    for empty_segment in [
        segment_id
        for segment_id in range(len(SHARE_COLUMNS))
        if centroids and segment_id not in centroids
    ]:
        distance = _nearest_centroid(centroids)["distance"]
        farthest = (
            profiles.filter(distance > 0)
            .orderBy(distance.desc(), *SHARE_COLUMNS)
            .select(*SHARE_COLUMNS)
            .first()
        )
        if farthest:
            centroids[empty_segment] = list(farthest)
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its ``segment``."""

    def distance_to_centroid(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            F.array(*SHARE_COLUMNS),
            centroid["at"],
            lambda share, coord: F.pow(share - coord, 2),
        )
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(
            distance.alias("distance"), centroid["segment"].alias("segment")
        )

    centroid_records = [
        {"segment": segment, "at": coords} for segment, coords in centroids.items()
    ]
    return F.array_min(
        F.transform(
            nested_literal(
                centroid_records, "array<struct<segment: int, at: array<double>>>"
            ),
            distance_to_centroid,
        )
    )


def _has_converged(previous: Centroids, current: Centroids, tolerance: float) -> bool:
    return previous.keys() == current.keys() and all(
        math.dist(previous[key], current[key]) <= tolerance for key in current
    )
