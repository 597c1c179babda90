"""Process documents whose pages arrive as unordered, possibly duplicated rows.

Pages are grouped into sections of bounded length, so no task ever holds an entire long document.
Most documents fit in one section and need a single shuffle. For longer ones, the extractor propagates
context between sections, and row numbers and errors are derived from per-section summaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotlens.functions.text import or_empty
from lotlens.scale.joins import lookup
from lotlens.scale.scratch import stage

SECTION_PAGES = 64
SECTION_KEYS = ["path", "section"]


class Sections(NamedTuple):
    """Document sections, as rows of ``path``, ``section`` and sorted, deduplicated ``pages``."""

    of_short_documents: DataFrame
    of_long_documents: DataFrame | None


class Extractor(NamedTuple):
    found: Column  # Array of rows extracted from a section, each with at least ``lote`` and ``readable``
    add_context: Callable[
        [DataFrame], DataFrame
    ]  # Lets sections of long documents be parsed independently


def section_key(pages_per_section: int = SECTION_PAGES) -> list[Column]:
    return [F.col("path"), F.ceil(F.col("page") / pages_per_section).alias("section")]


def group_pages_into_sections(
    pages: DataFrame, pages_per_section: int = SECTION_PAGES
) -> Sections:
    def group_pages(df: DataFrame) -> DataFrame:
        page = F.struct("page", or_empty("text").alias("text"), "error")
        return df.groupBy(section_key(pages_per_section)).agg(
            F.sort_array(F.collect_set(page)).alias("pages")
        )

    # This filter is cheap: it is pushed down to Parquet statistics, and long documents are rare.
    overflow_pages = pages.filter(~F.col("page").between(1, pages_per_section))
    if overflow_pages.isEmpty():
        return Sections(group_pages(pages), None)
    long_document_paths = stage(overflow_pages.select("path").distinct())
    short_documents, long_documents = (
        group_pages(lookup(pages, long_document_paths, ["path"], how))
        for how in ("left_anti", "left_semi")
    )
    return Sections(short_documents, stage(long_documents))


def section_text() -> Column:
    return F.array_join("pages.text", "\n")


def extract_if_contains(marker: str, extracted_rows: Column) -> Column:
    """Evaluate ``extracted_rows`` only if the section text contains ``marker``; otherwise return an empty array."""
    return F.when(section_text().contains(marker), extracted_rows).otherwise(F.array())


def context_page(text: Column) -> Column:
    """Build a synthetic page for text carried over from another section."""
    return F.struct(
        F.lit(0).alias("page"),
        or_empty(text).alias("text"),
        F.lit(None).cast("string").alias("error"),
    )


def page_error() -> Column:
    """Return the section's first page error, prefixed with its page number, or null if there is none."""
    messages = F.transform(
        "pages",
        lambda page: F.concat(
            F.format_string("page %d: ", page["page"]), page["error"]
        ),
    )
    return F.get(F.array_compact(messages), 0)


def preceding_sections_window() -> WindowSpec:
    """Return a window over a document's preceding sections. Use it only for small summaries, never for page text."""
    return (
        Window.partitionBy("path")
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class Extraction:
    """The results of running an extractor over all documents.

    A page error or a single unparseable number rejects the whole document: its text was decoded
    incorrectly, so its other numbers cannot be trusted either.
    """

    def __init__(self, sections: DataFrame):
        self._sections = sections

    @classmethod
    def run(cls, sections: Sections, extractor: Extractor) -> Self:
        short_documents = _with_page_count_and_error(
            sections.of_short_documents
        ).withColumn("found", extractor.found)
        return cls._completed(short_documents, sections, extractor)

    @classmethod
    def run_each(
        cls, sections: Sections, extractors: Sequence[Extractor]
    ) -> list[Self]:
        """Run several extractors and stage their results, reading and shuffling the pages only once."""
        result_columns = {
            f"found_{index}": extractor.found
            for index, extractor in enumerate(extractors)
        }
        short_documents = stage(
            _with_page_count_and_error(sections.of_short_documents)
            .withColumns(result_columns)
            .drop("pages")
        )
        return [
            cls._completed(
                short_documents.withColumnRenamed(name, "found"), sections, extractor
            )
            for name, extractor in zip(result_columns, extractors, strict=True)
        ]

    @classmethod
    def _completed(
        cls, short_documents: DataFrame, sections: Sections, extractor: Extractor
    ) -> Self:
        """Parse any long documents, union them with the parsed short documents and record errors for both."""
        first_invalid_row = F.get(F.filter("found", lambda row: ~row["readable"]), 0)
        error = F.coalesce(
            "error",
            F.concat(F.lit("unreadable number in lot "), first_invalid_row["lote"]),
        )
        output_columns = [
            *SECTION_KEYS,
            "page_count",
            error.alias("error"),
            "found",
            F.size("found").alias("size"),
        ]

        parsed = short_documents.select(*output_columns, F.lit(0).alias("offset"))
        if sections.of_long_documents is not None:
            long_documents = extractor.add_context(
                _with_page_count_and_error(sections.of_long_documents)
            )
            parsed = parsed.unionByName(
                _with_offset_and_document_error(
                    stage(
                        long_documents.withColumn("found", extractor.found).select(
                            *output_columns
                        )
                    )
                )
            )
        return cls(parsed)

    def staged(self) -> Self:
        """Return a materialized copy that can be reused without parsing again."""
        return type(self)(stage(self._sections))

    def rows(self) -> DataFrame:
        """Return ``path``, ``seq`` and the extracted fields for every row of the error-free documents."""
        valid_rows = F.posexplode(
            F.when(F.col("error").isNull(), F.col("found"))
        ).alias("place", "row")
        seq = (F.col("offset") + F.col("place") + 1).cast("int").alias("seq")
        return (
            self._sections.select("path", "offset", valid_rows)
            .select("path", seq, "row.*")
            .drop("readable")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``path``, its ``pages`` and ``rows`` counts, and its ``error``."""
        return self._sections.groupBy("path").agg(
            F.sum("page_count").alias("pages"),
            F.sum(F.when(F.col("error").isNull(), F.col("size")).otherwise(0)).alias(
                "rows"
            ),
            F.min("error").alias("error"),
        )


def _with_page_count_and_error(sections: DataFrame) -> DataFrame:
    return sections.withColumns({"page_count": F.size("pages"), "error": page_error()})


def _with_offset_and_document_error(sections: DataFrame) -> DataFrame:
    """Add ``offset``, the row count of the preceding sections, and set ``error`` to the document's first error."""
    document_window = preceding_sections_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    section_summaries = sections.select(
        *SECTION_KEYS,
        F.coalesce(F.sum("size").over(preceding_sections_window()), F.lit(0)).alias(
            "offset"
        ),
        F.first("error", ignorenulls=True).over(document_window).alias("error"),
    )
    return sections.drop("error").join(section_summaries, SECTION_KEYS)
