"""The command-line runner lists the jobs and runs one over a tables folder."""

from __future__ import annotations

from cartlytics.__main__ import jobs, main
from tests.conftest import data_dir


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "cart_summary" in out and "hourly_cart_summary_load" in out
    assert {"cart_summary", "train_abandonment_model", "archive_event_stream"} <= set(jobs())


def test_runs_a_job(spark, capsys):
    assert main(["run", "daily_cart_funnel", "--tables", data_dir("sf0.001"), "--show", "2"]) == 0
    assert "n_carts" in capsys.readouterr().out


def test_passes_job_parameters(spark, capsys):
    assert main(["run", "events_of_type", "--tables", data_dir("sf0.001"),
                 "--param", "event_type=cartBuy", "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "cartBuy" in out and "productAdded" not in out
