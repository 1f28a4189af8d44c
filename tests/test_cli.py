"""Test the command-line interface."""

import logging

import pytest
from trendmart.catalog import all_jobs
from trendmart.cli import main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_sql_command_queries_warehouse_loaded_by_daily_job(tiny_dir, root, capsys):
    main(["daily", str(root), "--graph", tiny_dir, "--date", "2025-01-01"])
    query = "SELECT sum(request_count) AS requests FROM data_mart.Trends_Aggregate WHERE trend = :trend"
    main(["sql", str(root), query, "--date", "2025-01-01", "--param", "trend", "food"])
    assert "|       5|" in capsys.readouterr().out
