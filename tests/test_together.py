"""Independent jobs at the same time."""

import threading

import pytest

from tillflow.plans import daily_run
from tillflow.sources.together import run_together


def test_jobs_overlap_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=60)  # passed only by two jobs at once

    def rows(n: int) -> int:
        both.wait()
        return spark.range(n).count()

    assert run_together(spark, [lambda: rows(3), lambda: rows(5)]) == [3, 5]
    assert run_together(spark, []) == []


def test_a_failed_job_is_raised_after_the_others_end(spark):
    ended = []

    def fail() -> None:
        raise ValueError("no table")

    with pytest.raises(ValueError, match="no table"):
        run_together(spark, [fail, lambda: ended.append(spark.range(4).count())])
    assert ended == [4]


def test_silver_tables_of_a_daily_run_are_made_together(spark, monkeypatch, tmp_path):
    silver = ("dim_customer", "dim_product", "order_split", "click_sessions")
    at_once = threading.Barrier(len(silver), timeout=60)
    for stage in daily_run.STAGES:
        monkeypatch.setattr(daily_run.DailyRun, stage, lambda run, wait=stage in silver: wait and at_once.wait())
    raw = type("Raw", (), {"signature": lambda self: "made-up"})()
    lake = daily_run.Lake(spark, str(tmp_path))
    assert daily_run.run_daily(raw, lake, "b1", daily_run.LOAD_TS, daily_run.AS_OF).count() == 0
