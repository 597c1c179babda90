"""Helpers for building test tables and comparing results. All test lots, buyers and documents are synthetic."""

import contextlib
import datetime
import math
import re
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotlens import specifications
from lotlens.schemas import INPUT_SCHEMAS


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows. Missing columns are null and row numbers start at 1."""
    records = [
        {"row_no": row_number, "response_no": row_number, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, rows), INPUT_SCHEMAS[name])


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_input_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` for each of ``values``, exposed as the column ``value``."""
    df = make_df(spark, enumerate(values), f"place int, value {data_type}").select(
        "place", expression
    )
    return [result for _, result in sorted(df.collect(), key=lambda row: row[0])]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def python_nodes_reading_body(*plans: str) -> list[str]:
    """Return the physical plan nodes that pass the raw ``body`` column to a Python UDF."""
    return re.findall(r"(\w+EvalPython) \[\w+\(body#", "\n".join(plans))


def capture_write_plans(monkeypatch) -> list[str]:
    """Return a list that captures the physical plan of every subsequent DataFrame write."""
    plans = []
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
    return plans


def with_length_logging(func: Callable, folder: Path) -> Callable:
    """Create ``folder`` and wrap ``func`` to log the length of each input text there, in one file per task."""
    folder.mkdir()

    def wrapper(text: str | None, *args: object) -> object:
        with open(folder / str(TaskContext.get().taskAttemptId()), "a") as log_file:
            print(len(text or ""), file=log_file)
        return func(text, *args)

    return wrapper


def read_batch_lengths(folder: Path, batch_size: int) -> list[int]:
    """Return the total text length of each batch from the logs written by ``with_length_logging``."""
    lengths_by_task = [
        list(map(int, file.read_text().split())) for file in folder.iterdir()
    ]
    return [
        sum(lengths[start : start + batch_size])
        for lengths in lengths_by_task
        for start in range(0, len(lengths), batch_size)
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the shuffle records written by the query. AQE must be disabled."""

    def sum_shuffle_records(node) -> int:
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql_spec(name: str, folder: Path | str) -> pa.Table:
    """Run the SQL specification ``name`` in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for input_name in INPUT_SCHEMAS:
            path = Path(folder) / f"{input_name}.parquet"
            connection.register(
                input_name,
                (
                    pq.read_table(path)
                    if path.exists()
                    else make_input_table(input_name, [])
                ),
            )
        return pa.table(connection.sql(specifications.statement(name)))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles to nine digits."""
    actual_table = actual.toArrow()
    assert (actual_table.schema.names, actual_table.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows, expected_rows = (
        sorted(zip(*arrow_table.to_pydict().values()), key=_sort_key)
        for arrow_table in (actual_table, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_table.column_names}\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first so that floating-point error cannot change the row order."""
    exact_values = [
        (False, "") if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    return [
        exact_values,
        [round(value, 6) if isinstance(value, float) else -math.inf for value in row],
    ]


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)
