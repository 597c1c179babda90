"""Tests that an incremental refresh shuffles only changed data. All lots and files are synthetic."""

from pyspark.sql import functions as F

from lotlens.operators.auction_files import with_file_metadata
from lotlens.operators.warehouse_tables import HISTORY_COLUMNS
from lotlens.scale import TASK_ROWS_SETTING
from lotlens.scale.digests import differing_groups
from lotlens.sources.table_set import next_version
from lotlens.warehouse_updates import diff_lots, store_table
from tests.helpers import (
    parse_date,
    executed_plan,
    make_df,
    count_shuffled_rows,
    settings,
    collect_sorted_tuples,
)

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_differing_groups_compares_row_values_and_duplicate_counts(spark):
    cases = {
        "reordered": (
            [("a", "b", 1.0), ("c", "d", 2.0)],
            [("c", "d", 2.0), ("a", "b", 1.0)],
        ),
        "equal numbers": (
            [("a", "b", 0.0), ("a", "b", float("nan"))],
            [("a", "b", -0.0), ("a", "b", float("nan"))],
        ),
        "emptied": ([(None, "b", 1.0)], [("", "b", 1.0)]),
        "moved null": ([("a", None, 1.0)], [(None, "a", 1.0)]),
        "swapped": (
            [("a", "b", 1.0), ("c", "d", 2.0)],
            [("a", "b", 2.0), ("c", "d", 1.0)],
        ),
        "tripled": ([("a", "b", 1.0)], [("a", "b", 1.0)] * 3),
        None: ([], [(None, None, None)]),
    }
    schema = "key string, first string, second string, amount double"
    old_df, new_df = (
        make_df(
            spark, [(key, *row) for key in cases for row in cases[key][side]], schema
        )
        for side in (0, 1)
    )
    assert collect_sorted_tuples(differing_groups(old_df, new_df, ["key"])) == [
        (key,) for key in (None, *list(cases)[2:-1])
    ]
    assert (
        differing_groups(old_df, new_df).count(),
        differing_groups(old_df, old_df).count(),
    ) == (1, 0)


def test_diff_lots_shuffles_only_changed_auctions(spark, tmp_path):
    def write_version(first_price):
        columns = {name: F.lit("x") for name in HISTORY_COLUMNS} | {
            "month": F.lit("2026-01"),
            "sold": F.lit(False),
        }
        columns |= {
            "auction_key": F.expr("string(id div 10)"),
            "lote": F.col("id").cast("string"),
        }
        columns["valor_minimo"] = F.when(F.col("id") == 0, first_price).otherwise(1.0)
        with next_version(spark, tmp_path) as draft:
            draft.write_months(
                "historical_lots", spark.range(2000).withColumns(columns), None
            )
            draft.write(
                "buyers",
                make_df(spark, [("x", 1.0)], "cpf_cnpj_mascarado string, share double"),
            )
        return draft

    before = write_version(1.0)
    after = write_version(2.0)
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        changes_df = diff_lots(before, after)
        assert count_shuffled_rows(changes_df) == 20
    assert collect_sorted_tuples(changes_df.groupBy("outcome").count()) == [
        ("changed", 1),
        ("kept", 1999),
    ]


def test_month_partition_rewrite_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch
):
    lots_df = spark.range(1000).withColumn(
        "data_fim_norm", F.lit(parse_date("2026-01-05"))
    )
    with next_version(spark, tmp_path) as draft:
        stored_df = store_table(draft, "current_lots", lots_df)
        monkeypatch.setattr(draft, "write_months", lambda name, rows, months: rows)
        rewritten_df = store_table(
            draft,
            "current_lots",
            lots_df.filter("id < 3"),
            ["2026-01"],
            stored_df.filter("id >= 3"),
        )
        unshuffled_plan, shuffled_plan = executed_plan(rewritten_df).split("Exchange")
        assert "FileScan" in unshuffled_plan and "FileScan" not in shuffled_plan
        assert collect_sorted_tuples(rewritten_df, "id") == [
            (lot_id,) for lot_id in range(1000)
        ]


def test_file_metadata_join_avoids_shuffle_when_few_files_are_referenced(spark):
    files_df = spark.range(100).select(
        F.format_string("%025d", "id").alias("file_id"), F.col("id").alias("number")
    )
    input_df = spark.range(1000).select(
        F.col("id").alias("row_no"),
        F.expr("format_string('%025d.pdf', id % 2) AS path"),
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF | {TASK_ROWS_SETTING: 10}):
        joined_df = with_file_metadata(input_df, "path", files_df)
        assert count_shuffled_rows(joined_df) == 0
        assert collect_sorted_tuples(joined_df, "row_no", "number") == [
            (row_no, row_no % 2) for row_no in range(1000)
        ]
