"""Nested literals and small DataFrames of parameters or counts, built without starting Python workers."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """Encode nested lists and dicts as a single literal, which is far cheaper to build than one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(nested_literal(records, ArrayType(struct_type)))
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return literal_table(spark, [], schema).limit(0)
