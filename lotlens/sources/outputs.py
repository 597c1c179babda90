"""A job's output folder: one dataset per name, overwritten on each run."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlens import filesystem
from lotlens.scale.concurrent import run_concurrently
from lotlens.scale.scratch import new_output_folder
from lotlens.sources.literals import literal_table

_SCHEMA_FILE = "_schema.json"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

# Options that let each format round-trip its data. By default Spark's CSV writer trims cells
# and escapes with backslashes, and both text formats truncate timestamps to milliseconds.
FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": _TIMESTAMP_FORMAT,
    },
    "json": {"timestampFormat": _TIMESTAMP_FORMAT},
    "parquet": {},
}


class Outputs:
    """Read and write datasets in ``folder``, which defaults to scratch space kept until the process exits."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = str(folder or new_output_folder(spark))
        self._format = file_format
        self._options = FORMAT_OPTIONS[file_format]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the dataset and return a scan of it."""
        df.write.partitionBy(*partition_by).save(
            self.path(name), self._format, "overwrite", **self._options
        )
        if partition_by:
            # Save the schema: an empty dataset has no files to infer it from, and partition paths carry no types.
            filesystem.write_text(
                self.spark, f"{self.path(name)}/{_SCHEMA_FILE}", df.schema.json()
            )
        return self._scan(name, df.schema)

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write the tables concurrently. A table whose planning triggers Spark jobs can be passed as a callable."""

        def write_table(name: str) -> DataFrame:
            return self.write(
                name, tables[name]() if callable(tables[name]) else tables[name]
            )

        return run_concurrently(
            self.spark, {name: partial(write_table, name) for name in tables}
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a dataset from an earlier run. Raise ``FileNotFoundError`` if it is missing or incomplete."""
        if not filesystem.is_complete(self.spark, self.path(name)):
            raise FileNotFoundError(
                f"{self.path(name)} is missing or unfinished; run the job that writes it"
            )
        schema_path = f"{self.path(name)}/{_SCHEMA_FILE}"
        if schema is None and filesystem.exists(self.spark, schema_path):
            schema = StructType.fromJson(
                json.loads(filesystem.read_text(self.spark, schema_path))
            )
        return self._scan(name, schema)

    def _scan(self, name: str, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(
            self.path(name), self._format, schema, **self._options
        )


def row_counts(
    tables: Mapping[str, DataFrame], label_column: str = "name"
) -> DataFrame:
    """Return one row per table with its ``row_count``, computed in a single aggregation."""
    labelled = [
        df.select(F.lit(name).alias(label_column), F.lit(1).alias("mark"))
        for name, df in tables.items()
    ]
    combined = reduce(DataFrame.unionByName, labelled)
    zero_counts = literal_table(
        combined.sparkSession, [(name, 0) for name in tables], combined.schema
    )
    return (
        combined.union(zero_counts)
        .groupBy(label_column)
        .agg(F.sum("mark").alias("row_count"))
    )
