"""End-to-end post-crawl batch pipeline, from page text to reports and the warehouse."""

import datetime
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens import filesystem
from lotlens.operators.screening import Criteria
from lotlens.operators.valuation import DEFAULT_PRICING, Pricing
from lotlens.plans import documents, reports
from lotlens.plans.derived import Derived
from lotlens.plans.warehouse import index_and_export, store_warehouse
from lotlens.scale.concurrent import run_concurrently
from lotlens.scale.ordering import with_global_row_number
from lotlens.scale.scratch import stage, temporary_staging
from lotlens.schemas import INPUT_SCHEMAS
from lotlens.sources.literals import literal_table
from lotlens.sources.outputs import Outputs, row_counts
from lotlens.warehouse import AS_OF, Warehouse

HEAVY_GOLD = replace(reports.CLEAN_GOLD, min_weight=20)


def post_collection_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime.date = AS_OF,
    pricing: Pricing = DEFAULT_PRICING,
    discover_keys: bool = False,
    file_map: str | None = None,
) -> DataFrame:
    """Run the five post-crawl steps in order and return the row counts of their main outputs.

    The run stops at the first failed step and writes a log under ``logs``. Every step overwrites
    its outputs, so a failed run can be recovered by rerunning it. ``discover_keys`` and ``file_map``
    are passed to the warehouse build.
    """
    with temporary_staging(spark):
        batch = _BatchSteps(
            spark,
            data_dir,
            Outputs(spark, out_dir),
            as_of,
            pricing,
            discover_keys,
            file_map,
        )
        steps = (
            batch.analyze_results,
            batch.ingest_catalogs,
            batch.gold_report,
            batch.heavy_gold_report,
            batch.build_warehouse,
        )
        log, counts = _RunLog(spark, batch.outputs.path("logs")), []
        log.note("start")
        for step_no, step in enumerate(steps, 1):
            try:
                step_counts = dict(row_counts(step()).collect())
            except Exception as error:
                log.note(f"step {step_no} {step.__name__} failed: {error}")
                raise
            log.note(f"step {step_no} {step.__name__}: {step_counts}")
            counts += [
                (step_no, name, row_count) for name, row_count in step_counts.items()
            ]
        log.note("end")
        return literal_table(spark, counts, "step int, output string, row_count bigint")


@dataclass
class _BatchSteps:
    """Pipeline steps. Each writes to its own directory and returns its main outputs, read back from storage."""

    spark: SparkSession
    data_dir: str
    outputs: Outputs
    as_of: datetime.date
    pricing: Pricing
    discover_keys: bool
    file_map: str | None

    def analyze_results(self) -> dict[str, DataFrame]:
        documents.analyze_results(
            self.spark, self.data_dir, self.outputs.path("results")
        )
        return {
            name: self.outputs.read(f"results/{name}")
            for name in ("result_catalog_lots", "matched_bids")
        }

    def ingest_catalogs(self) -> dict[str, DataFrame]:
        documents.ingest_catalogs(
            self.spark, self.data_dir, self.outputs.path("catalogs")
        )
        return {
            name: self.outputs.read(f"catalogs/{name}")
            for name in ("current_catalog_lots", "parse_summary")
        }

    def gold_report(self) -> dict[str, DataFrame]:
        return self._report("gold_report", reports.CLEAN_GOLD)

    def heavy_gold_report(self) -> dict[str, DataFrame]:
        return self._report("heavy_gold_report", HEAVY_GOLD)

    def build_warehouse(self) -> dict[str, DataFrame]:
        lots = self.outputs.read("results/result_catalog_lots").withColumn(
            "pdf_path", F.col("path")
        )
        bids = self.outputs.read("results/matched_bids").withColumnRenamed(
            "source_file", "source_file_resultado"
        )
        historical = {"catalog_lots": lots, "winning_bids": bids}
        input_tables = run_concurrently(
            self.spark,
            {name: partial(_as_input, name, df) for name, df in historical.items()},
        )
        input_tables["current_catalog"] = self._current_catalog

        data = Derived(
            self.spark,
            self.data_dir,
            input_tables,
            discover_keys=self.discover_keys,
            file_map=self.file_map,
        )
        warehouse = Warehouse(
            self.spark,
            store_warehouse(data, self.outputs.path("warehouse")),
            self.as_of,
        )
        views = index_and_export(warehouse, self.outputs.path("exports"))
        tables = {
            name: warehouse[name]
            for name in ("lances", "historical_lots", "current_lots", "buyers")
        }
        return tables | {
            name: views[name] for name in ("v_current_opportunities", "v_geography")
        }

    def _report(self, name: str, criteria: Criteria) -> dict[str, DataFrame]:
        inputs = Derived(
            self.spark, self.data_dir, {"current_catalog": self._current_catalog}
        )
        outputs = Outputs(self.spark, self.outputs.path(name))
        return {name: reports.write_report(inputs, outputs, self.pricing, criteria)}

    @cached_property
    def _current_catalog(self) -> DataFrame:
        return _as_input(
            "current_catalog", self.outputs.read("catalogs/current_catalog_lots")
        )


def _as_input(name: str, extracted: DataFrame) -> DataFrame:
    """Conform extracted rows to the schema of input table ``name``, assigning ``row_no`` by path and seq."""
    return stage(
        with_global_row_number(extracted, "path", "seq", "row_no").to(
            INPUT_SCHEMAS[name]
        )
    )


class _RunLog:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = f"{folder}/run-{_now():%Y%m%dT%H%M%S%f}.log"
        self._text = ""

    def note(self, message: str) -> None:
        # Object stores do not support appends, so rewrite the whole log each time; it is small.
        self._text += f"{_now():%Y-%m-%dT%H:%M:%SZ} {message}\n"
        filesystem.write_text(self._spark, self._path, self._text)


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.UTC)
