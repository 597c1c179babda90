"""Compress vectors to one byte per subvector, using codebooks trained by k-means (Lloyd's algorithm).

This is product quantization (Jégou et al., 2011) in exact integer arithmetic. Each subvector (``part``)
is a *member* of the cluster of its nearest centroid (``entry``). Members are kept on shared storage in a
table bucketed by ``OWNER_KEY``: subvector position, centroid ID and a salt that splits skewed clusters.
As a result, partial sums need no shuffle, only members that change cluster are shuffled in the next
iteration, and no members are lost when an executor fails.

The entry point is ``compress_vectors``, at the end of the module.
"""

import contextlib
import hashlib
import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.tasks import share
from lotlens.scale.joins import salted_lookup
from lotlens.scale.scratch import new_table_path, stage, temporary_staging

OWNER_KEY = ("position", "entry", "salt")

_ENCODED_TYPE = pa.struct([("code", pa.binary()), ("error", pa.int64())])


@dataclass(frozen=True)
class QuantizerConfig:
    """Quantizer settings. A component x maps to floor(``scale`` * x), and each code is ``parts`` bytes long."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if not (
            self.parts > 0
            and 0 < self.entries <= 256
            and self.rounds >= 0
            and self.scale > 0
        ):
            raise ValueError(
                "parts and scale must be positive, entries from 1 to 256, and rounds not negative."
            )


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subvector position; ``entries[position, entry]`` is an integer centroid."""

    entries: np.ndarray
    scale: int

    def nearest(
        self, position: int, subvectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid ID and squared distance. Ties resolve to the lowest ID."""
        centroids = self.entries[position]
        centroid_ids = (
            (centroids * centroids).sum(axis=1) - 2 * subvectors @ centroids.T
        ).argmin(axis=1)
        return centroid_ids, ((subvectors - centroids[centroid_ids]) ** 2).sum(axis=1)

    def digest(self) -> str:
        """Return the SHA-256 of all centroid components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def to_table(self, spark: SparkSession) -> DataFrame:
        positions, centroid_ids = np.indices(self.entries.shape[:2], np.int32).reshape(
            2, -1
        )
        centroids = pa.array(
            self.entries[positions, centroid_ids].tolist(), pa.list_(pa.int64())
        )
        table = pa.table(
            {"position": positions, "entry": centroid_ids, "part": centroids}
        )
        return spark.createDataFrame(table).withColumn("scale", F.lit(self.scale))

    @classmethod
    def from_table(cls, df: DataFrame) -> "Codebooks":
        """Load codebooks from a non-empty DataFrame produced by ``to_table``."""
        rows = sorted(df.select("position", "entry", "part", "scale").collect())
        last = rows[-1]
        return cls(
            np.array([row.part for row in rows]).reshape(
                last.position + 1, last.entry + 1, -1
            ),
            last.scale,
        )


class ClusterMembers:
    """All subvectors and their cluster assignments, stored in a table bucketed by ``OWNER_KEY``."""

    def __init__(self, spark: SparkSession):
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._spark = spark
        self._table = _new_table_name()

    def residents(self) -> DataFrame:
        return (
            self._spark.table(self._table)
            .filter(F.col("status") == "resident")
            .select(*OWNER_KEY, "part")
        )

    def migrants(self) -> DataFrame:
        """Return the members that changed cluster in the last ``reassign``, with their new centroid IDs."""
        moved = self._spark.table(self._table).filter(F.col("status") == "left")
        return moved.withColumn("entry", F.col("next_entry")).select(*OWNER_KEY, "part")

    def admit(self, members: DataFrame) -> None:
        """Repartition members by bucket key and append them. This is the only step that shuffles members."""
        partitioned = members.repartition(self.buckets, *OWNER_KEY)
        self._store(
            partitioned.withColumns(
                {"next_entry": F.col("entry"), "status": F.lit("resident")}
            ),
            self._table,
        )

    def reassign(self, codebooks: Codebooks) -> None:
        """Reassign each member to its nearest centroid. Unchanged members are rewritten without a shuffle."""
        assignments = self.residents().withColumn(
            "next_entry", _nearest_centroid(self._spark, codebooks)
        )
        status = F.when(F.col("next_entry") == F.col("entry"), "resident").otherwise(
            "left"
        )
        next_table = _new_table_name()
        self._store(assignments.withColumn("status", status), next_table)
        self.close()
        self._table = next_table
        self.admit(self.migrants())

    def owner_totals(self, width: int) -> DataFrame:
        """Aggregate the member count (``members``) and element-wise ``sums`` per ``OWNER_KEY``."""
        return (
            self.residents()
            .groupBy(*OWNER_KEY)
            .agg(
                F.count("*").alias("members"),
                _elementwise_sum("part", width).alias("sums"),
            )
        )

    def close(self) -> None:
        """Drop the table from the catalog. Its files are cleaned up with the other staged tables."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def _store(self, members: DataFrame, table_name: str) -> None:
        writer = (
            members.write.format("parquet")
            .partitionBy("status")
            .bucketBy(self.buckets, *OWNER_KEY)
        )
        if self._spark.catalog.tableExists(table_name):
            writer.saveAsTable(table_name, mode="append")
        else:
            writer.saveAsTable(table_name, path=new_table_path(self._spark))


def train_codebooks(
    vectors: DataFrame, quantizer: QuantizerConfig = QuantizerConfig()
) -> Codebooks:
    """Train codebooks with Lloyd's algorithm on all valid rows of ``vectors`` (``vec_id``, ``embedding``).

    Centroids are initialized from the vectors with the smallest IDs; null IDs sort last, and ties are
    broken by component values. The number of centroids is capped by the number of vectors and may be zero.
    Each iteration sets a centroid to the floored mean of its members; empty clusters keep their centroid.
    Vectors are zero-padded to a common length divisible by the number of subvectors. Duplicates are included.
    Raises ValueError if components are large enough for a squared distance to overflow 64 bits.
    """
    spark = vectors.sparkSession
    valid_vectors = vectors.filter(_is_valid_vector()).select("vec_id", "embedding")
    width = _subvector_width(valid_vectors, quantizer)
    int_vectors = valid_vectors.select(
        "vec_id",
        _scale_to_integers(quantizer.scale, quantizer.parts * width).alias("vector"),
    )
    seeds = (
        int_vectors.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(quantizer.entries)
        .collect()
    )
    initial_centroids = np.array([seed.vector for seed in seeds], np.int64).reshape(
        len(seeds), quantizer.parts, width
    )
    codebooks = Codebooks(initial_centroids.transpose(1, 0, 2), quantizer.scale)
    if not (seeds and quantizer.rounds):
        return codebooks

    with temporary_staging(spark), contextlib.closing(ClusterMembers(spark)) as members:
        members.admit(initialize_members(int_vectors, codebooks, members.buckets))
        for _ in range(quantizer.rounds - 1):
            codebooks = updated(codebooks, members)
            members.reassign(codebooks)
        return updated(codebooks, members)


def initialize_members(
    int_vectors: DataFrame, codebooks: Codebooks, buckets: int
) -> DataFrame:
    """Split each integer ``vector`` into subvectors and assign their initial ``OWNER_KEY``."""
    num_subvectors, _, width = codebooks.entries.shape
    # Even if one cluster contains every vector, each salted key holds only half an average bucket's rows.
    num_salts = math.ceil(2 * buckets / num_subvectors)
    subvectors = F.array(
        *[
            F.slice("vector", position * width + 1, width)
            for position in range(num_subvectors)
        ]
    )
    salted = int_vectors.withColumn(
        "salt", F.pmod(F.hash("vec_id", "vector"), num_salts)
    )
    members = salted.select("salt", F.posexplode(subvectors).alias("position", "part"))
    return members.withColumn(
        "entry", _nearest_centroid(int_vectors.sparkSession, codebooks)
    ).select(*OWNER_KEY, "part")


def updated(codebooks: Codebooks, members: ClusterMembers) -> Codebooks:
    """Recompute each centroid as the mean of its members. Only the partial aggregates are shuffled."""
    centroids = codebooks.entries.copy()
    width = centroids.shape[2]
    totals = (
        members.owner_totals(width)
        .groupBy("position", "entry")
        .agg(F.sum("members"), _elementwise_sum("sums", width))
    )
    for position, centroid_id, count, sums in totals.collect():
        centroids[position, centroid_id] = np.array(sums) // count
    return Codebooks(centroids, codebooks.scale)


def encode(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each valid vector's ``code`` (one byte per subvector) and its total squared quantization ``error``.

    Rows whose vector is null or has a null or non-finite component are dropped. Short vectors are
    zero-padded, and components beyond the codebooks' dimension add to the error. Duplicate rows and extra
    columns are preserved, but existing ``code`` and ``error`` columns are replaced. Empty input produces empty output.
    """
    num_subvectors, _, width = codebooks.entries.shape
    shared = share(vectors.sparkSession, codebooks)

    @F.arrow_udf("struct<code: binary, error: long>")
    def encode_vectors(int_vectors: pa.Array) -> pa.Array:
        subvectors = (
            int_vectors.flatten()
            .to_numpy()
            .reshape(len(int_vectors), num_subvectors, width)
        )
        centroid_ids, distances = zip(
            *(
                shared.value.nearest(pos, subvectors[:, pos])
                for pos in range(num_subvectors)
            )
        )
        codes = [
            code.tobytes() for code in np.column_stack(centroid_ids).astype(np.uint8)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(codes, pa.binary()), pa.array(sum(distances))],
            fields=_ENCODED_TYPE,
        )

    tail = F.slice(
        _scale_to_integers(codebooks.scale),
        num_subvectors * width + 1,
        F.size("embedding"),
    )
    truncation_error = F.aggregate(
        tail, F.lit(0).cast("long"), lambda acc, x: acc + x * x
    )
    resized_vector = F.slice(
        _scale_to_integers(codebooks.scale, num_subvectors * width),
        1,
        num_subvectors * width,
    )
    encoded = vectors.filter(_is_valid_vector()).withColumn(
        "code", encode_vectors(resized_vector)
    )
    error = F.col("code.error") + F.when(
        F.size("embedding") > num_subvectors * width, truncation_error
    ).otherwise(0)
    return encoded.withColumn("error", error).withColumn("code", F.col("code.code"))


def decode(
    encoded: DataFrame, codebooks: Codebooks, output_col: str = "decoded"
) -> DataFrame:
    """Reconstruct each vector from ``code`` into ``output_col``, using the midpoint of each quantization interval."""
    shared = share(encoded.sparkSession, codebooks)

    def decode_vector(code: bytes | None) -> np.ndarray | None:
        if code is None:
            return None
        centroids = shared.value.entries[
            np.arange(len(code)), np.frombuffer(code, np.uint8)
        ]
        return (centroids.ravel() + 0.5) / shared.value.scale

    @F.arrow_udf("array<double>")
    def decode_vectors(codes: pa.Array) -> pa.Array:
        return pa.array(map(decode_vector, codes.to_pylist()), pa.list_(pa.float64()))

    return encoded.withColumn(output_col, decode_vectors("code"))


def _is_valid_vector() -> Column:
    """Check that all components are finite. Spark orders NaN above infinity, and nulls propagate to the result."""
    return F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )


def _scale_to_integers(scale: int, min_length: int = 0) -> Column:
    scaled = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    return F.concat(
        scaled, F.array_repeat(F.lit(0).cast("long"), min_length - F.size("embedding"))
    )


def _subvector_width(valid_vectors: DataFrame, quantizer: QuantizerConfig) -> int:
    row_max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    max_length, max_abs = valid_vectors.agg(
        F.max(F.size("embedding")), F.max(row_max_abs)
    ).first()
    width = max(math.ceil((max_length or 0) / quantizer.parts), 1)
    if (
        2 * ((max_abs or 0) * quantizer.scale + 1)
    ) ** 2 * width * quantizer.parts >= 2**63:
        raise ValueError(
            f"A component of size {max_abs} is too large for the scale {quantizer.scale}."
        )
    return width


def _nearest_centroid(spark: SparkSession, codebooks: Codebooks) -> Column:
    shared = share(spark, codebooks)

    @F.arrow_udf("int")
    def find_nearest_centroids(positions: pa.Array, subvectors: pa.Array) -> pa.Array:
        positions_np = positions.to_numpy()
        subvectors_np = subvectors.flatten().to_numpy().reshape(len(subvectors), -1)
        centroid_ids = np.empty(len(subvectors), np.int32)
        for position in np.unique(positions_np):
            mask = positions_np == position
            centroid_ids[mask], _ = shared.value.nearest(position, subvectors_np[mask])
        return pa.array(centroid_ids)

    return find_nearest_centroids("position", "part")


def _elementwise_sum(array_col: str, width: int) -> Column:
    return F.array(*[F.sum(F.col(array_col)[i]) for i in range(width)])


def _new_table_name() -> str:
    return f"lloyd_members_{uuid.uuid4().hex}"


def compress_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quantizer: QuantizerConfig = QuantizerConfig(),
) -> DataFrame:
    """Return each valid vector's code and quantization error, its label's total error and the codebook digest.

    If ``out_dir`` is set, the codes and codebooks are written to new ``codes`` and ``codebooks`` subdirectories.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "label", "embedding"
    )
    codebooks = train_codebooks(vectors, quantizer)
    codes = encode(vectors, codebooks).drop("embedding")
    if out_dir:
        codebooks.to_table(spark).write.parquet(f"{out_dir}/codebooks")
        codes.write.parquet(f"{out_dir}/codes")
    codes = spark.read.parquet(f"{out_dir}/codes") if out_dir else stage(codes)
    label_errors = stage(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return salted_lookup(codes, label_errors, ["label"], spread_by=["vec_id"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )
