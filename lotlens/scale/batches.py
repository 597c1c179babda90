"""Limit the byte size of Python UDF batches, regardless of the number and length of input strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON parsed into Python objects uses several times the memory of the raw string.
BATCH_BYTES = 2 << 20

_PLAIN_BATCH_ROWS = "spark.sql.execution.python.udf.maxRecordsPerBatch"
_ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def apply_udf_in_bounded_batches(
    df: DataFrame,
    input_col: str,
    output_col: str,
    udf_expr: Column,
    arrow: bool = False,
) -> DataFrame:
    """Replace ``input_col`` with ``output_col``, computed by ``udf_expr``, a null-safe Python or Arrow UDF call on it.

    Spark sizes batches by row count, so each long string is followed by null padding rows in proportion to
    its length. This limits a batch to ``BATCH_BYTES`` plus one string. Set ``arrow`` for an Arrow UDF.
    """
    batch_rows = int(
        df.sparkSession.conf.get(_ARROW_BATCH_ROWS if arrow else _PLAIN_BATCH_ROWS)
    )
    batch_fraction = F.least(
        F.zeroifnull(F.octet_length("_text")) / BATCH_BYTES, F.lit(1)
    )
    padding = F.array_repeat(
        F.lit(None).cast("string"), (batch_fraction * batch_rows).cast("int")
    )
    exploded_input = F.posexplode(F.array_prepend(padding, F.col("_text"))).alias(
        "_place", input_col
    )
    padded = df.withColumnRenamed(input_col, "_text").select("*", exploded_input)
    # Drop the padding rows with a generator, because Spark would push a filter down below the UDF.
    result = F.explode(F.when(F.col("_place") == 0, F.array(udf_expr)))
    return (
        padded.withColumn("_found", result)
        .drop("_text", "_place", input_col)
        .withColumnRenamed("_found", output_col)
    )
