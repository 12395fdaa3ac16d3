"""The command line runs the daily jobs on the session it finds."""

from __future__ import annotations

import pytest

from storeroom import cli


def test_cancelled_orders_command(spark, small_dir, capsys):
    cli.main(["cancelled-orders", "--data", small_dir, "--run-date", "20240115"])
    assert "run_date=20240115" in capsys.readouterr().out


def test_customer_load_command(spark, small_dir, capsys):
    cli.main(["customer-load", "--data", small_dir, "--run-date", "20240115", "--as-of", "20240201"])
    out = capsys.readouterr().out
    assert "not acknowledged" in out and "receipts" not in out


def test_retention_plan_command(spark, small_dir, capsys):
    cli.main(["retention", "--data", small_dir, "--as-of", "2024-02-01"])
    assert "archive" in capsys.readouterr().out


def test_bad_run_date_is_rejected(spark, small_dir):
    with pytest.raises(ValueError):
        cli.main(["cancelled-orders", "--data", small_dir, "--run-date", "2024-01-15"])
