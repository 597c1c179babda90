"""Tests for running jobs by name from the CLI."""

import pytest

from lotlens import cli
from lotlens.operators.browsing import CurrentFilters
from lotlens.operators.screening import Criteria
from lotlens.sources.outputs import Outputs
from tests.helpers import write_data_folder, parse_date, collect_sorted_tuples


def test_options_are_coerced_to_job_parameter_types():
    raw_options = [
        "out_dir=2026",
        "limit=5",
        'sort_by=["price"]',
        "as_of=2026-01-02",
        'filters={"end": "2026-03-04", "text": "x"}',
    ]
    assert cli.parse_job_options(
        cli.discover_jobs()["search_current"], raw_options
    ) == {
        "out_dir": "2026",
        "limit": 5,
        "sort_by": ["price"],
        "as_of": parse_date("2026-01-02"),
        "filters": CurrentFilters(end=parse_date("2026-03-04"), text="x"),
    }


def test_parses_named_criteria_and_wraps_single_term_in_list():
    options = cli.parse_job_options(
        cli.discover_jobs()["search_text"],
        ['searches={"coins": {"contains": "moeda"}}'],
    )
    assert options == {"searches": {"coins": Criteria(contains=["moeda"])}}


def test_rejects_unknown_option_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["geography", "anywhere", "limit=5"])
    assert "geography has no option 'limit'" in capsys.readouterr().err


def test_save_option_writes_job_result(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, winning_bids=[{"lance": 3.0, "valor_minimo": 2.0}]
    )
    cli.main(
        [
            "strategy_backtest",
            data_dir,
            "markups=[0.25, 0.5]",
            "--save",
            str(tmp_path),
            "--format",
            "json",
        ]
    )
    saved_df = Outputs(spark, tmp_path, "json").read("strategy_backtest")
    assert collect_sorted_tuples(saved_df, "bid_markup", "win_rate") == [
        (0.25, 0.0),
        (0.5, 1.0),
    ]
