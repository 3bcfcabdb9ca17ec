"""Test the command-line interface."""

import pytest

from shelfwise.cli import main
from shelfwise.sales.queries import category_performance
from tests.support import assert_same_rows, collect_tuples


def test_passes_options_to_query_and_writes_result(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "toys")
    options = ["--category", "toys", "--start", "2022-06-01", "--output", output_dir]
    main(["category_performance", sample_dir, *options])
    expected = collect_tuples(
        category_performance(spark, sample_dir, "Toys", "2022-06-01")
    )
    assert expected
    assert_same_rows(collect_tuples(spark.read.parquet(output_dir)), expected)


def test_prints_rows_when_output_option_is_omitted(spark, sample_dir, capsys):
    main(["monthly_sales_growth", sample_dir, "--show", "3"])
    assert "mom_growth_percent" in capsys.readouterr().out


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "dead_stock_alerts" in capsys.readouterr().out


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["check_unique_sku", str(tmp_path)])
    assert "products is missing" in capsys.readouterr().err
